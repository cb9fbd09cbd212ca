"""DuckDB reference SQL for the queries in :mod:`.jobs`."""

from lakeweir.orders import shared_sql as q
from lakeweir.orders.files_sql import CSV_READ_BY_HEADER

_HAD_SNAPSHOT = f"EXISTS ({q.snapshot_at(q.MARCH_11)})"
_FIRST_READ = q.visible_at(q.MARCH_11)
_SECOND_READ = f"""
{q.where(q.appended_between(q.MARCH_11, q.END), _HAD_SNAPSHOT)}
UNION ALL {q.where(q.visible_at(q.END), f"NOT {_HAD_SNAPSHOT}")}"""

TABLE_MERGE_JOB = q.apply_upserts(
    q.EMPTY_ORDERS,
    [
        q.cast_to_order_schema(q.newest(batch_sql, "row_id DESC"))
        for batch_sql in (_FIRST_READ, _SECOND_READ)
    ],
)

TABLE_APPEND_JOB = f"""
SELECT row_id, 1 AS run_no, {q.RECORD_COLUMNS} FROM ({_FIRST_READ})
UNION ALL SELECT row_id, 2, {q.RECORD_COLUMNS} FROM ({_SECOND_READ})"""

TABLE_OVERWRITE_JOB = f"""
SELECT invoiceid, count(*) AS order_lines, sum(quantity)::BIGINT AS units,
    sum(price * quantity) AS amount, min(orderdate) AS first_orderdate
FROM ({q.LIVE_SOURCE_ROWS}) GROUP BY invoiceid"""

PARQUET_OVERWRITE_JOB = q.cast_to_order_schema(
    q.where(q.newest(q.CHANGES), q.NOT_DELETED)
)

SOURCE_PREVIEW_JOB = f"""
{q.filter_by_modified_time(q.CHANGES, q.MARCH_21, q.END)} ORDER BY file_id, line_no LIMIT 20"""

_FILES_WITH_RECORDS = """
SELECT * FROM landing_files
JOIN (SELECT file_id, count(*) AS records FROM order_changes GROUP BY file_id) USING (file_id)"""

LATE_FILE_LEDGER_JOB = f"""
SELECT file_id, file_path, modified_at,
    CASE WHEN landed_at <= {q.MARCH_11} THEN 1 WHEN landed_at <= {q.MARCH_21} THEN 2 ELSE 3 END
        AS run_no,
    records
FROM ({_FILES_WITH_RECORDS})"""

BACKLOG_CATCH_UP_JOB = f"""
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY modified_at, file_id) AS place,
        (sum(size_bytes) OVER () + 9) // 10 AS budget
    FROM ({_FILES_WITH_RECORDS})),
taken(place, run_no, run_bytes) AS (
    SELECT place, 1, size_bytes FROM queue WHERE place = 1
    UNION ALL
    SELECT queue.place,
        if(run_bytes + size_bytes > budget, run_no + 1, run_no),
        if(run_bytes + size_bytes > budget, size_bytes, run_bytes + size_bytes)
    FROM taken JOIN queue ON queue.place = taken.place + 1)
SELECT run_no, arg_min(file_id, place) AS first_file_id, arg_max(file_id, place) AS last_file_id,
    count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes, sum(records)::BIGINT AS records
FROM taken JOIN queue USING (place) GROUP BY run_no"""

UNCOMMITTED_TRIAL_JOB = f"""
WITH files AS (
    SELECT records, CASE
        WHEN modified_at <= {q.MARCH_11} THEN 1 WHEN modified_at <= {q.MARCH_21} THEN 2 ELSE 3
    END AS delivery
    FROM ({_FILES_WITH_RECORDS})),
runs(run_no, reads, in_main, in_trial) AS (VALUES
    (1, [1], [1], [0]),
    (2, [2], [1], [2]),
    (3, [2, 3], [1, 2, 3], [2]),
    (4, [0], [1, 2, 3], [2]))
SELECT run_no,
    count(*) FILTER (list_contains(reads, delivery)) AS files_read,
    sum(if(list_contains(reads, delivery), records, 0))::BIGINT AS records_read,
    sum(if(list_contains(in_main, delivery), records, 0))::BIGINT AS main_rows,
    sum(if(list_contains(in_trial, delivery), records, 0))::BIGINT AS trial_rows
FROM runs LEFT JOIN files ON true GROUP BY run_no"""

SCHEMA_EVOLUTION_JOB = q.apply_upserts(
    f"SELECT *, NULL::VARCHAR AS couponcode FROM ({q.EMPTY_ORDERS})",
    [
        q.cast_to_order_schema(
            q.newest(q.filter_by_modified_time(CSV_READ_BY_HEADER, *run)), coupon_expr
        )
        for run, coupon_expr in zip(q.TWO_RUNS, ["NULL::VARCHAR", "couponcode"])
    ],
)

CHANGE_FEED_REPLICA_JOB = q.merge_with_deletes(
    q.EMPTY_ORDERS, q.where(q.CHANGES, q.KEY_NOT_NULL), q.THREE_RUNS
)
