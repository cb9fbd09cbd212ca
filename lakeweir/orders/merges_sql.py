"""DuckDB reference SQL for the queries in :mod:`.merges`."""

from __future__ import annotations

from lakeweir.orders import shared_sql as q

_LATEST_CHANGES = q.cast_to_order_schema(q.newest(q.CHANGES))
_KEYED_CHANGES = q.where(q.CHANGES, q.KEY_NOT_NULL)
_LISTED_CHANGES = q.filter_by_modified_time(_KEYED_CHANGES, q.DAWN, q.END)

MERGE_COPY_ON_WRITE = f"""
WITH s AS ({q.newest(q.filter_by_modified_time(q.CHANGES, q.MARCH_30, q.END))}),
pairs AS (
    SELECT t.destinationstate AS old, s.destinationstate AS new
    FROM silver_orders t JOIN s ON {q.KEY_JOIN_CONDITION}),
events(destinationstate, event) AS (
    SELECT destinationstate, 'before' FROM silver_orders
    UNION ALL SELECT s.destinationstate, 'insert' FROM s ANTI JOIN silver_orders t ON {q.KEY_JOIN_CONDITION}
    UNION ALL SELECT old, if(old IS DISTINCT FROM new, 'out', 'update') FROM pairs
    UNION ALL SELECT new, 'in' FROM pairs WHERE old IS DISTINCT FROM new)
SELECT destinationstate,
    count(*) FILTER (event = 'before') AS rows_before,
    count(*) FILTER (event = 'insert') AS inserted,
    count(*) FILTER (event = 'update') AS updated,
    count(*) FILTER (event = 'out') AS moved_out,
    count(*) FILTER (event = 'in') AS moved_in,
    rows_before + inserted + moved_in - moved_out AS rows_after,
    bool_or(event <> 'before') AS rewritten
FROM events GROUP BY destinationstate"""

MERGE_ON_READ = q.merge_latest(q.INITIAL_ORDERS, q.CHANGES, q.THREE_RUNS)

_AFTER_TWO_OF_THREE = q.merge_latest(q.INITIAL_ORDERS, q.CHANGES, q.THREE_RUNS[:2])
MERGE_ON_READ_COMPACTION = f"""
{q.aggregate_by_state(_AFTER_TWO_OF_THREE, "before")}
UNION ALL {q.aggregate_by_state(_AFTER_TWO_OF_THREE, "compacted")}
UNION ALL {q.aggregate_by_state(MERGE_ON_READ, "final")}"""

MERGE_USER_STATEMENT = f"""
WITH s AS ({q.cast_to_order_schema(q.newest(q.CHANGES), "op")})
SELECT t.* REPLACE (
    coalesce(s.price, t.price) AS price,
    if(s.price IS NULL, t.quantity, s.quantity) AS quantity)
FROM silver_orders t LEFT JOIN s ON {q.KEY_JOIN_CONDITION}
WHERE s.quantity IS NULL OR s.quantity > 0
UNION ALL
SELECT s.* EXCLUDE (op) FROM s ANTI JOIN silver_orders t ON {q.KEY_JOIN_CONDITION} WHERE {q.NOT_DELETED}"""

MERGE_WITH_DELETES = q.merge_with_deletes(q.INITIAL_ORDERS, q.CHANGES, q.TWO_RUNS)

MERGE_RECENCY_GUARD = q.merge_if_newer(
    [q.filter_by_modified_time(_KEYED_CHANGES, *run) for run in q.THREE_RUNS]
)

_WITH_TOMBSTONES = q.apply_upserts(
    "SELECT *, NULL::TIMESTAMP AS replicadmstimestamp, true AS is_live FROM silver_orders",
    [
        q.cast_to_order_schema(
            q.newest(_LISTED_CHANGES), "replicadmstimestamp", q.NOT_DELETED
        )
    ],
)
MERGE_WITH_TOMBSTONES = (
    f"SELECT * EXCLUDE (is_live) FROM ({_WITH_TOMBSTONES}) WHERE is_live"
)

MERGE_NULL_SAFE_KEYS = q.apply_upserts(
    q.INITIAL_ORDERS,
    [_LATEST_CHANGES],
    on="t.invoiceid IS NOT DISTINCT FROM s.invoiceid AND t.itemid IS NOT DISTINCT FROM s.itemid",
)

MERGE_INSERT_ONLY = q.apply_upserts(
    q.INITIAL_ORDERS,
    [
        q.cast_to_order_schema(
            q.newest(q.filter_by_modified_time(_KEYED_CHANGES, *run))
        )
        for run in q.TWO_RUNS
    ],
    when="false",
)

MERGE_FULL_SYNC = f"""
SELECT s.* FROM ({q.cast_to_order_schema(q.LIVE_SOURCE_ROWS)}) s LEFT JOIN silver_orders t ON {q.KEY_JOIN_CONDITION}"""


def _change_feed(run_no: int) -> str:
    target = (
        f"({q.merge_latest(q.INITIAL_ORDERS, q.CHANGES, q.TWO_RUNS[: run_no - 1])}) t"
    )
    source = f"({q.cast_to_order_schema(q.newest(q.filter_by_modified_time(q.CHANGES, *q.TWO_RUNS[run_no - 1])))}) s"
    change_condition = " OR ".join(
        f"t.{name} IS DISTINCT FROM s.{name}" for name in q.VALUE_COLUMNS.split(", ")
    )
    updates = f"FROM {target} JOIN {source} ON {q.KEY_JOIN_CONDITION} WHERE {change_condition}"
    return f"""
        SELECT {run_no} AS run_no, 'insert' AS change_type, s.*
        FROM {source} ANTI JOIN {target} ON {q.KEY_JOIN_CONDITION}
        UNION ALL SELECT {run_no}, 'before', t.* {updates}
        UNION ALL SELECT {run_no}, 'after', s.* {updates}"""


MERGE_CHANGE_FEED = f"{_change_feed(1)} UNION ALL {_change_feed(2)}"

INCREMENTAL_SUMMARY_REFRESH = f"""
SELECT destinationstate, category, count(*) AS order_lines,
    sum(coalesce(quantity, 0))::BIGINT AS units
FROM ({MERGE_ON_READ}) GROUP BY destinationstate, category"""

MERGE_VERSION_HISTORY = f"""
WITH moments AS (
    SELECT *, {q.NOT_DELETED} AS is_live, struct_pack({q.VALUE_COLUMNS}) AS content
    FROM ({q.filter_by_modified_time(_KEYED_CHANGES, q.DAWN, q.END)})
    WHERE replicadmstimestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY {q.KEY_COLUMNS}, replicadmstimestamp ORDER BY file_id DESC, line_no DESC) = 1),
remaining AS (
    SELECT * FROM moments
    WINDOW in_time AS (PARTITION BY {q.KEY_COLUMNS} ORDER BY replicadmstimestamp)
    QUALIFY NOT (is_live AND lag(is_live, 1, false) OVER in_time
        AND content IS NOT DISTINCT FROM lag(content) OVER in_time))
SELECT {q.KEY_COLUMNS}, replicadmstimestamp AS valid_from,
    lead(replicadmstimestamp) OVER (PARTITION BY {q.KEY_COLUMNS} ORDER BY replicadmstimestamp) AS valid_to,
    {q.VALUE_COLUMNS}
FROM remaining QUALIFY is_live"""
