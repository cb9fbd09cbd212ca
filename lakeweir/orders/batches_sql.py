"""DuckDB SQL equivalents of the queries in :mod:`.batches`."""

from lakeweir.orders import shared_sql as q

_COLUMNS = q.ORDER_COLUMNS.split(", ")

CONFORM_TO_SCHEMA = """
SELECT file_id, line_no, replicadmstimestamp, TRY_CAST(c.invoiceid AS INTEGER) AS invoiceid,
    itemid::VARCHAR AS itemid, category, price::FLOAT AS price, quantity::BIGINT AS quantity,
    strftime(orderdate, '%Y-%m-%d') AS orderdate, NULL::BOOLEAN AS gift,
    if(c.invoiceid NOT BETWEEN -2147483648 AND 2147483647, 1, 0) AS lost_values
FROM order_changes c"""

_NUMERIC_DEFAULTS = {"invoiceid": "0", "itemid": "0", "price": "0", "quantity": "1"}
_FILLED_COLUMNS = ", ".join(
    f"coalesce(c.{name}, {_NUMERIC_DEFAULTS.get(name, repr(''))}) AS {name}"
    for name in _COLUMNS
)
FILL_SCHEMA_DEFAULTS = f"""
SELECT file_id, line_no, {_FILLED_COLUMNS},
    {" + ".join(f"(c.{name} IS NULL)::INTEGER" for name in _COLUMNS)} AS defaults_used
FROM ({q.cast_to_order_schema(q.CHANGES, "file_id", "line_no")}) c"""

SCHEMA_VIOLATION_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS rows_checked,
        count(*) - count({name}) AS null_rows, count(*) FILTER ({name}::VARCHAR = '') AS empty_rows
    FROM {table}"""
    for table in ("order_changes", "silver_orders")
    for name in _COLUMNS
)

TRANSFORM_CLEAN_FILTER = f"""
SELECT file_id, line_no, {q.KEY_COLUMNS}, nullif(lower(trim(category, ' ')), '') AS category,
    nullif(upper(trim(destinationstate, ' ')), '') AS destinationstate,
    strftime(orderdate, '%Y-%m') AS order_month, price * quantity AS amount
FROM order_changes WHERE {q.KEY_NOT_NULL} AND quantity > 0 AND {q.NOT_DELETED}"""

TRANSFORM_JOIN_LOOKUP = f"""
SELECT file_id, line_no, {q.KEY_COLUMNS}, destinationstate, sales_region, price * quantity * tax_rate AS tax
FROM order_changes LEFT JOIN state_regions ON state_code = trim(upper(destinationstate), ' ')"""

TRANSFORM_AGGREGATE = f"""
SELECT (grouping(destinationstate) + grouping(shippingtype))::INTEGER AS total_level,
    destinationstate, shippingtype, count(*) AS order_lines, count(DISTINCT invoiceid) AS invoices,
    sum(quantity)::BIGINT AS units, sum(price * quantity) AS amount
FROM ({q.newest(q.where(q.CHANGES, q.KEY_NOT_NULL))}) WHERE {q.NOT_DELETED}
GROUP BY ROLLUP (destinationstate, shippingtype) HAVING count(*) > 0"""

RANK_CHANGES = f"""
SELECT file_id, line_no, {q.KEY_COLUMNS}, replicadmstimestamp, row_number() OVER (
    PARTITION BY {q.KEY_COLUMNS} ORDER BY replicadmstimestamp DESC NULLS LAST, file_id DESC, line_no DESC
) AS row_num
FROM order_changes"""

LATEST_CHANGE_PER_KEY = q.newest(q.CHANGES)
