"""DuckDB reference SQL for the queries in :mod:`.reports` that have exact results."""

from lakeweir.orders import shared_sql as q

_DAILY = "SELECT *, modified_at::DATE AS day FROM order_changes JOIN landing_files USING (file_id)"
_CHANGED_COLUMNS = "concat_ws(',', {})".format(
    ", ".join(
        f"if(bool_or(t.{name} IS DISTINCT FROM s.{name}), '{name}', NULL)"
        for name in q.VALUE_COLUMNS.split(", ")
    )
)

MERGE_DRY_RUN = f"""
SELECT s.invoiceid, s.itemid,
    CASE WHEN count(t.itemid) = 0 THEN 'insert' WHEN {_CHANGED_COLUMNS} = '' THEN 'unchanged'
        ELSE 'update' END AS merge_action,
    count(t.itemid) AS matched_rows,
    if(count(t.itemid) > 0, {_CHANGED_COLUMNS}, NULL) AS changed_columns
FROM ({q.cast_to_order_schema(q.newest(q.CHANGES))}) s LEFT JOIN silver_orders t ON {q.KEY_JOIN_CONDITION}
GROUP BY s.invoiceid, s.itemid"""

MERGE_RUN_METRICS = f"""
WITH daily_keys AS MATERIALIZED (SELECT DISTINCT day, {q.KEY_COLUMNS} FROM ({_DAILY})),
matches AS (
    SELECT day, count(*) AS batch_keys, count(*) FILTER (
        EXISTS (SELECT 1 FROM silver_orders t WHERE {q.KEY_JOIN_CONDITION})
        OR EXISTS (SELECT 1 FROM daily_keys t WHERE {q.KEY_JOIN_CONDITION} AND t.day < s.day)
    ) AS matched_keys
    FROM daily_keys s GROUP BY day),
volumes AS (
    SELECT day, count(DISTINCT file_id) AS files, count(*) AS records FROM ({_DAILY}) GROUP BY day)
SELECT day AS run_date, files, records, batch_keys, matched_keys,
    batch_keys - matched_keys AS inserted_rows,
    ((SELECT count(*) FROM silver_orders) + sum(inserted_rows) OVER (ORDER BY day))::BIGINT
        AS target_rows
FROM volumes JOIN matches USING (day)"""

RECONCILE_SOURCE_TARGET = f"""
SELECT coalesce(s.invoiceid, t.invoiceid) AS invoiceid, coalesce(s.itemid, t.itemid) AS itemid,
    CASE WHEN count(t.itemid) = 0 THEN 'missing' WHEN count(s.itemid) = 0 THEN 'surplus'
        WHEN {_CHANGED_COLUMNS} <> '' THEN 'different' END AS finding,
    count(t.itemid) AS target_rows
FROM ({q.cast_to_order_schema(q.LIVE_SOURCE_ROWS)}) s
FULL JOIN ({q.where(q.INITIAL_ORDERS, q.KEY_NOT_NULL)}) t ON {q.KEY_JOIN_CONDITION}
GROUP BY 1, 2 HAVING finding IS NOT NULL"""

STALE_OVERWRITE_AUDIT = f"""
SELECT {q.KEY_COLUMNS}, max(day) AS last_run_date,
    first(replicadmstimestamp ORDER BY day DESC, replicadmstimestamp DESC NULLS LAST)
        AS kept_timestamp,
    max(replicadmstimestamp) AS newest_timestamp,
    first(day ORDER BY replicadmstimestamp DESC NULLS LAST, day) AS newest_run_date
FROM ({_DAILY}) WHERE {q.KEY_NOT_NULL} GROUP BY {q.KEY_COLUMNS}
HAVING kept_timestamp IS DISTINCT FROM newest_timestamp"""

TIED_CHANGES_AUDIT = f"""
SELECT {q.KEY_COLUMNS}, replicadmstimestamp, count(*) AS tied_records,
    count(DISTINCT ({q.VALUE_COLUMNS})) AS variants
FROM (
    SELECT * FROM order_changes
    QUALIFY rank() OVER (PARTITION BY {q.KEY_COLUMNS} ORDER BY replicadmstimestamp DESC NULLS LAST) = 1)
GROUP BY {q.KEY_COLUMNS}, replicadmstimestamp HAVING variants > 1"""

TARGET_DUPLICATE_KEYS = f"""
SELECT {q.KEY_COLUMNS},
    CASE WHEN NOT ({q.KEY_NOT_NULL}) THEN 'null_key' WHEN variants = 1 THEN 'repeated'
        ELSE 'conflicting' END AS finding,
    row_count, variants
FROM (
    SELECT {q.KEY_COLUMNS}, count(*) AS row_count, count(DISTINCT ({q.VALUE_COLUMNS})) AS variants
    FROM silver_orders GROUP BY {q.KEY_COLUMNS})
WHERE row_count > 1 OR NOT ({q.KEY_NOT_NULL})"""

APPROX_HOT_KEYS = f"""
SELECT {q.KEY_COLUMNS}, count(*) AS approx_records, (SELECT count(*) FROM order_changes) AS total_records
FROM order_changes GROUP BY {q.KEY_COLUMNS}
HAVING count(*) * 1000 >= (SELECT count(*) FROM order_changes)"""
