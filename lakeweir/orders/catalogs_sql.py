"""DuckDB SQL equivalents of the queries in :mod:`.catalogs`."""

from lakeweir.orders import shared_sql as q

_APPENDED = q.cast_to_order_schema(
    q.filter_by_modified_time(q.CHANGES, q.DAWN, q.MARCH_11)
)
_MERGED = q.merge_latest(_APPENDED, q.CHANGES, [(q.MARCH_11, q.MARCH_30)])
_LAST_BATCH = q.cast_to_order_schema(
    q.filter_by_modified_time(q.CHANGES, q.MARCH_30, q.END)
)

CATALOG_TARGET_JOB = f"""
SELECT 1 AS run_no, * FROM ({_APPENDED})
UNION ALL SELECT 2, * FROM ({_MERGED})
UNION ALL SELECT 3, * FROM ({_LAST_BATCH})
UNION ALL SELECT 3, * FROM ({_MERGED}) WHERE NOT EXISTS ({_LAST_BATCH})"""

_RUN_TIMES = (q.MARCH_11, q.MARCH_11, "TIMESTAMP '2025-03-31'", q.END, q.END)


def _build_source_run_ctes(n: int, moment: str) -> str:
    """Build the CTEs that derive ``run<n>`` from the previous run."""
    processed_snapshots = q.ancestors(
        f"SELECT saved AS snapshot_id FROM run{n - 1} WHERE saved IS NOT NULL"
    )
    return f"""
    kind{n} AS MATERIALIZED (
        SELECT saved, target_rows, units, ({q.snapshot_at(moment)}) AS latest, CASE
            WHEN NOT EXISTS ({q.snapshot_at(moment)}) THEN 'none'
            WHEN {n == len(_RUN_TIMES)} OR saved IS NULL THEN 'full'
            WHEN saved = ({q.snapshot_at(moment)}) THEN 'none'
            WHEN saved IN ({q.lineage_at(moment)}) THEN 'incremental'
            ELSE 'error' END AS read_kind
        FROM run{n - 1}),
    read{n} AS (
        SELECT count(*) AS rows_read, coalesce(sum(quantity), 0)::BIGINT AS units_read FROM (
            SELECT quantity FROM ({q.visible_at(moment)}), kind{n} WHERE read_kind = 'full'
            UNION ALL
            SELECT quantity FROM bronze_orders, kind{n} WHERE read_kind = 'incremental'
            AND added_in IN (SELECT snapshot_id FROM bronze_snapshots WHERE commit_kind = 'append')
            AND added_in IN ({q.lineage_at(moment)})
            AND added_in NOT IN (SELECT member FROM ({processed_snapshots})))),
    run{n} AS MATERIALIZED (
        SELECT {n} AS run_no, latest AS snapshot_id, read_kind, rows_read,
            if(read_kind = 'full', 0, target_rows) + rows_read AS target_rows,
            if(read_kind = 'full', 0, units) + units_read AS units,
            if(read_kind IN ('full', 'incremental'), latest, saved) AS saved
        FROM kind{n}, read{n})"""


_RUN_NUMBERS = range(1, len(_RUN_TIMES) + 1)
CATALOG_SOURCE_JOB = f"""
WITH run0 AS (SELECT NULL::BIGINT AS saved, 0::BIGINT AS target_rows, 0::BIGINT AS units),
{",".join(map(_build_source_run_ctes, _RUN_NUMBERS, _RUN_TIMES))}
{" UNION ALL ".join(f"SELECT * EXCLUDE (saved) FROM run{n}" for n in _RUN_NUMBERS)}"""
