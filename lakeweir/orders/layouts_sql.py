"""DuckDB reference SQL for the queries in :mod:`.layouts`."""

from lakeweir.orders import shared_sql as q

OVERWRITE_PARTITIONS = f"""
WITH batch AS (
    SELECT * FROM ({q.cast_to_order_schema(q.where(q.newest(q.CHANGES), q.NOT_DELETED))})
    WHERE destinationstate IN (
        SELECT state_code FROM state_regions
        WHERE sales_region = (SELECT min(sales_region) FROM state_regions)))
SELECT * FROM silver_orders ANTI JOIN batch USING (destinationstate)
UNION ALL SELECT * FROM batch"""

REPARTITION_TARGET = f"""
SELECT *, year({q.parse_as_type("orderdate", "DATE")})::INTEGER AS order_year FROM silver_orders"""

UPDATE_MOVES_PARTITIONS = """
SELECT * REPLACE (nullif(upper(trim(destinationstate, ' ')), '') AS destinationstate)
FROM silver_orders"""

DELETE_EXPIRED_ORDERS = f"""
SELECT * FROM ({REPARTITION_TARGET})
WHERE order_year IS NULL OR TRY_CAST(orderdate AS DATE) >= DATE '2024-03-01'"""
