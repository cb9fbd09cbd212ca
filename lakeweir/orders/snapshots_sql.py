"""DuckDB reference SQL for the queries in :mod:`.snapshots`."""

from lakeweir.orders import shared_sql as q

SNAPSHOT_HISTORY = """
SELECT snapshot_id, made_current_at,
    lead(made_current_at) OVER (ORDER BY made_current_at, snapshot_id) AS replaced_at,
    row_number() OVER (ORDER BY made_current_at DESC, snapshot_id DESC) = 1 AS is_latest,
    commit_kind,
    (SELECT count(*) FROM bronze_orders WHERE added_in = entry.snapshot_id) AS rows_added,
    (SELECT count(*) FROM bronze_orders WHERE removed_in = entry.snapshot_id) AS rows_removed
FROM bronze_history entry LEFT JOIN bronze_snapshots USING (snapshot_id)"""

SNAPSHOT_LINEAGE = f"""
WITH members AS MATERIALIZED (
    SELECT member AS snapshot_id, depth FROM ({q.ancestors(q.snapshot_at(q.END))})),
lineages AS MATERIALIZED ({q.ancestors("SELECT snapshot_id FROM members")}),
visible AS (
    SELECT added.origin AS snapshot_id, row_id
    FROM bronze_orders JOIN lineages added ON added.member = added_in
    ANTI JOIN lineages removed ON removed.origin = added.origin AND removed.member = removed_in)
SELECT snapshot_id, depth, count(row_id) AS table_rows
FROM members LEFT JOIN visible USING (snapshot_id) GROUP BY snapshot_id, depth"""

SNAPSHOT_READ_AS_OF = (
    f"SELECT row_id, added_in, {q.RECORD_COLUMNS} FROM ({q.visible_at(q.MARCH_21)})"
)

SNAPSHOT_INCREMENTAL_READ = f"""
SELECT row_id, added_in, {q.RECORD_COLUMNS} FROM ({q.appended_between(q.MARCH_11, q.MARCH_21)})"""

SNAPSHOT_NET_CHANGES = f"""
WITH at_start AS ({q.visible_at(q.MARCH_11)}), at_end AS ({q.visible_at(q.END)})
SELECT row_id, 'insert' AS change_type, {q.RECORD_COLUMNS} FROM at_end ANTI JOIN at_start USING (row_id)
UNION ALL
SELECT row_id, 'delete', {q.RECORD_COLUMNS} FROM at_start ANTI JOIN at_end USING (row_id)"""

SNAPSHOT_WITHDRAWN_ROWS = f"""
SELECT row_id, added_in, {q.RECORD_COLUMNS} FROM bronze_orders
WHERE added_in IN (SELECT snapshot_id FROM bronze_history)
    AND added_in NOT IN ({q.lineage_at(q.END)})"""
