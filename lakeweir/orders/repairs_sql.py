"""DuckDB reference SQL for the queries in :mod:`.repairs`."""

from lakeweir.orders import shared_sql as q

BACKFILL_MISSED_FILES = q.merge_if_newer(
    [q.filter_by_modified_time(q.where(q.CHANGES, q.KEY_NOT_NULL), q.DAWN, q.END)]
)

REPAIR_REPEATED_ROWS = f"""
WITH uniform AS (
    SELECT * FROM (SELECT DISTINCT * FROM silver_orders WHERE {q.KEY_NOT_NULL})
    QUALIFY count(*) OVER (PARTITION BY {q.KEY_COLUMNS}) = 1)
SELECT * FROM uniform
UNION ALL SELECT * FROM silver_orders ANTI JOIN uniform USING ({q.KEY_COLUMNS})"""
