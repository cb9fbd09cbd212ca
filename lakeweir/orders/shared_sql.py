"""DuckDB SQL helpers for defining the expected results of the order queries.

They favor obvious correctness over performance and share no logic with the Spark code.
"""

from __future__ import annotations

from collections.abc import Sequence

KEY_COLUMNS = "invoiceid, itemid"
VALUE_COLUMNS = (
    "category, price, quantity, orderdate, destinationstate, shippingtype, referral"
)
ORDER_COLUMNS = f"{KEY_COLUMNS}, {VALUE_COLUMNS}"
RECORD_COLUMNS = f"op, replicadmstimestamp, {ORDER_COLUMNS}"
KEY_NOT_NULL = "invoiceid IS NOT NULL AND itemid IS NOT NULL"
NOT_DELETED = "op IS DISTINCT FROM 'D'"
KEY_JOIN_CONDITION = "t.invoiceid = s.invoiceid AND t.itemid = s.itemid"
IS_NEWER = (
    "t.replicadmstimestamp IS NULL OR s.replicadmstimestamp > t.replicadmstimestamp"
)

MARCH_11, MARCH_21, MARCH_30 = (f"TIMESTAMP '2025-03-{day}'" for day in (11, 21, 30))
DAWN = "TIMESTAMP '-infinity'"
END = "TIMESTAMP 'infinity'"
TWO_RUNS = ((DAWN, MARCH_11), (MARCH_11, END))
THREE_RUNS = ((DAWN, MARCH_11), (MARCH_11, MARCH_21), (MARCH_21, END))

CHANGES = "SELECT * FROM order_changes"
INITIAL_ORDERS = "SELECT * FROM silver_orders"
EMPTY_ORDERS = "SELECT * FROM silver_orders WHERE false"


def where(query: str, condition: str) -> str:
    """Filter a query by a condition."""
    return f"SELECT * FROM ({query}) WHERE {condition}"


def filter_by_modified_time(query: str, start: str, end: str) -> str:
    """Select rows from files modified in the interval ``(start, end]``."""
    time_filter = f"modified_at > {start} AND modified_at <= {end}"
    file_ids = f"SELECT file_id FROM landing_files WHERE {time_filter}"
    return where(query, f"file_id IN ({file_ids})")


def newest(query: str, tie_breakers: str = "file_id DESC, line_no DESC") -> str:
    """Select the latest record for each order line."""
    return f"""SELECT * FROM ({query}) QUALIFY row_number() OVER (
        PARTITION BY {KEY_COLUMNS} ORDER BY replicadmstimestamp DESC NULLS LAST, {tie_breakers}) = 1"""


def cast_to_order_schema(query: str, *extra_columns: str) -> str:
    """Cast records to the order table's schema, followed by any extra columns."""
    return f"""SELECT {KEY_COLUMNS}, category, price::FLOAT AS price, quantity,
        strftime(orderdate, '%Y-%m-%d') AS orderdate, destinationstate, shippingtype,
        {", ".join(["referral", *extra_columns])} FROM ({query})"""


def apply_upserts(
    target: str,
    sources: Sequence[str],
    on: str = KEY_JOIN_CONDITION,
    when: str = "true",
) -> str:
    """Upsert each source into the target in order. Both sides must have the same columns."""
    ctes = [f"t0 AS MATERIALIZED ({target})"]
    for index, source in enumerate(sources, start=1):
        t, s = f"t{index - 1} t", f"s{index} s"
        ctes += [
            f"s{index} AS MATERIALIZED ({source})",
            f"""t{index} AS MATERIALIZED (
                SELECT t.* FROM {t} ANTI JOIN {s} ON {on} AND ({when})
                UNION ALL SELECT s.* FROM {t} JOIN {s} ON {on} AND ({when})
                UNION ALL SELECT s.* FROM {s} ANTI JOIN {t} ON {on})""",
        ]
    return f"WITH {', '.join(ctes)} SELECT * FROM t{len(sources)}"


def merge_latest(target: str, changes: str, runs: Sequence[tuple[str, str]]) -> str:
    """Upsert each run's latest change per order line into the order table."""
    return apply_upserts(
        target,
        [
            cast_to_order_schema(newest(filter_by_modified_time(changes, *run)))
            for run in runs
        ],
    )


def merge_if_newer(batches: Sequence[str]) -> str:
    """Upsert batches into the order table, keeping each row's change time to skip stale changes."""
    initial_orders = (
        "SELECT *, NULL::TIMESTAMP AS replicadmstimestamp FROM silver_orders"
    )
    sources = [
        cast_to_order_schema(newest(batch), "replicadmstimestamp") for batch in batches
    ]
    return apply_upserts(initial_orders, sources, when=IS_NEWER)


def merge_with_deletes(
    target: str, changes: str, runs: Sequence[tuple[str, str]]
) -> str:
    """Like :func:`merge_latest`, but remove order lines whose latest change is a delete."""
    for run in runs:
        latest = newest(filter_by_modified_time(changes, *run))
        remaining = f"SELECT t.* FROM ({target}) t ANTI JOIN ({latest}) s ON {KEY_JOIN_CONDITION} AND s.op = 'D'"
        target = apply_upserts(
            remaining, [cast_to_order_schema(where(latest, NOT_DELETED))]
        )
    return target


def aggregate_by_state(orders: str, stage: str) -> str:
    """Count rows and sum units per destination state."""
    return f"""SELECT '{stage}' AS stage, destinationstate, count(*) AS row_count,
        sum(quantity)::BIGINT AS units FROM ({orders}) GROUP BY destinationstate"""


def snapshot_at(timestamp: str) -> str:
    """Select the ID of the snapshot that was current at a timestamp."""
    return f"""SELECT snapshot_id FROM bronze_history WHERE made_current_at <= {timestamp}
        ORDER BY made_current_at DESC, snapshot_id DESC LIMIT 1"""


def ancestors(snapshots: str) -> str:
    """For each snapshot (``origin``), select every ``member`` of its lineage with its depth."""
    return f"""WITH RECURSIVE chain(origin, member, depth, seen) AS (
            SELECT snapshot_id, snapshot_id, 0, [snapshot_id] FROM ({snapshots})
            UNION ALL
            SELECT origin, parent_id, depth + 1, list_append(seen, parent_id)
            FROM chain JOIN bronze_snapshots ON snapshot_id = member
            WHERE parent_id IS NOT NULL AND NOT list_contains(seen, parent_id))
        SELECT origin, member, depth FROM chain"""


def lineage_at(timestamp: str) -> str:
    """Select the lineage of the snapshot that was current at a timestamp."""
    return f"SELECT member FROM ({ancestors(snapshot_at(timestamp))})"


def visible_at(timestamp: str) -> str:
    """Select the rows of the source table as of a timestamp."""
    return f"""SELECT * FROM bronze_orders WHERE added_in IN ({lineage_at(timestamp)})
        AND (removed_in IS NULL OR removed_in NOT IN ({lineage_at(timestamp)}))"""


def appended_between(start: str, end: str) -> str:
    """Select the rows appended to the source table between two timestamps."""
    return f"""SELECT * FROM bronze_orders WHERE added_in IN (
        SELECT snapshot_id FROM bronze_snapshots WHERE commit_kind = 'append'
        AND snapshot_id IN ({lineage_at(end)}) AND snapshot_id NOT IN ({lineage_at(start)}))"""


LIVE_SOURCE_ROWS = where(
    newest(where(visible_at(END), KEY_NOT_NULL), "row_id DESC"), NOT_DELETED
)

_DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "INTEGER": "-?[0-9]+",
    "BIGINT": "-?[0-9]+",
    "DOUBLE": r"-?[0-9]+(\.[0-9]+)?",
    "DATE": _DATE_PATTERN,
    "TIMESTAMP": _DATE_PATTERN
    + r" ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](\.[0-9]{1,6})?",
}
_FIELD_TYPES = {
    "replicadmstimestamp": "TIMESTAMP",
    "invoiceid": "BIGINT",
    "itemid": "BIGINT",
    "price": "DOUBLE",
    "quantity": "INTEGER",
    "orderdate": "DATE",
}
FIELDS = RECORD_COLUMNS.split(", ")


def parse_as_type(expr: str, sql_type: str) -> str:
    """Cast a string expression to ``sql_type``, returning null if it is malformed."""
    year_check = (
        f"AND {expr} NOT LIKE '0000%'" if sql_type in ("DATE", "TIMESTAMP") else ""
    )
    return f"""CASE WHEN regexp_full_match({expr}, '{_TYPE_PATTERNS[sql_type]}') {year_check}
        THEN TRY_CAST({expr} AS {sql_type}) END"""


def parse_field(expr: str, name: str) -> str:
    """Parse a string expression as the named field's type. Empty strings become null."""
    return (
        parse_as_type(expr, _FIELD_TYPES[name])
        if name in _FIELD_TYPES
        else f"nullif({expr}, '')"
    )


SPLIT_LINES = """SELECT *, string_split(body, chr(9)) AS f FROM (
    SELECT *, regexp_replace(line_text, '\\r$', '') AS body FROM order_csv_lines)"""
RECORD_LINES = where(SPLIT_LINES, "line_no > 1 AND body <> ''")

_VALUES_BY_POSITION = ", ".join(
    f"{parse_field(f'f[{index}]', name)} AS {name}"
    for index, name in enumerate(FIELDS, start=1)
)
CSV_RECORDS = f"SELECT file_id, line_no, {_VALUES_BY_POSITION} FROM ({RECORD_LINES})"
VALID_CSV_RECORDS = where(
    f"{CSV_RECORDS} WHERE len(f) = {len(FIELDS)}",
    " AND ".join(f"{name} IS NOT NULL" for name in FIELDS[1:]),
)
