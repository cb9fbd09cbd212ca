"""Generate a small order feed consisting mostly of edge cases.

All data is synthetic, including the malformed CSV lines, job specs and schemas.
"""

from __future__ import annotations

import json
import random
from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lakeweir.orders.feed import TABLE_SCHEMAS

HEADER = "\t".join(
    "Op replicadmstimestamp invoiceid itemid category price quantity orderdate destinationstate "
    "shippingtype referral".split()
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_TEXTS = [None, "", " ", "toys", "Toys ", "caf\u00e9", "cafe\u0301"]
_TEXTS += ['a"b;c\\', "x\ty\r\nz\r", "null"]
_STATES = [None, "", "BX", "BX", "bx", " BX", "07", "N/A"]
_LARGE_INT = 9_007_199_254_740_993
_ROOT = "s3://landing.example/"


def march(day: int, hour: int = 0, **more: int) -> datetime:
    """Return a timestamp in March 2025, the feed's month, plus an optional timedelta offset."""
    return datetime(2025, 3, day, hour) + timedelta(**more)


def write_edge_case_feed(output_dir: Path, seed: int = 1) -> None:
    """Generate every table of the edge-case feed and write it as Parquet."""
    rng = random.Random(seed)
    tables = {
        "landing_files": _landing_files(),
        "order_changes": [
            (file_id, line_no, *_random_change_record(rng))
            for file_id in (1, 2, 3, 4, 5, 6, 7, 8, 9, 99)
            for line_no in range(1, rng.randint(2, 50))
        ],
        "order_csv_lines": _csv_lines(rng),
        "silver_orders": _initial_orders(rng),
        **_source_table(rng),
        "job_specs": _job_specs(),
        "job_runs": [
            (1, march(2), march(2, 1)),
            (2, march(11), march(11, seconds=1)),
            (3, march(12), None),
            (5, march(21, 5), march(25)),
            (4, march(21, 5), march(21, 6)),
            (6, march(25), march(26)),
        ],
        "schema_files": _schema_files(),
        "state_regions": [
            ("BX", "East", 0.05),
            ("07", "East", None),
            ("ZZ", "central", 0.1),
        ],
    }
    for name, rows in tables.items():
        write_table(output_dir, name, rows)


def write_table(output_dir: Path, name: str, rows: Iterable[Sequence]) -> None:
    """Write one feed table as Parquet using its declared schema."""
    columns = [column.split() for column in TABLE_SCHEMAS[name].split(",")]
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
    )


def _random_key(rng: random.Random) -> tuple:
    if rng.random() < 1 / 3:
        return 7, 1
    return rng.choice([None, -1, 2**40, *range(1, 14)]), rng.choice([None, 1, 1, 2, 3])


def _random_change_record(rng: random.Random) -> tuple:
    # 02:30 on March 9 falls in the DST gap of the test session's time zone.
    timestamps = [
        None,
        march(1),
        march(9, 2, minutes=30),
        march(9, 3),
        march(15, microseconds=1),
    ]
    random_values = (
        rng.choice(_TEXTS),
        rng.choice([None, 0.0, -1.5, 0.1, 19.99, 16777217.0]),
        rng.choice([None, 0, -2, 1, 3, 2**31 - 1]),
        rng.choice([None, date(2021, 1, 3), date(2024, 2, 29)]),
        rng.choice(_STATES),
        rng.choice([None, "", "Air", "air"]),
        rng.choice([*_TEXTS, "long " * 500]),
    )
    default_values = ("toys", 19.99, 1, date(2024, 2, 29), "BX", "Air", "toys")
    changed_at = rng.choice(
        [*timestamps, march(rng.randint(1, 31), rng.randint(0, 23))]
    )
    op = rng.choice([None, "I", "U", "U", "D", "d", ""])
    return (
        op,
        changed_at,
        *_random_key(rng),
        *rng.choice([random_values, random_values, default_values]),
    )


def _initial_orders(rng: random.Random) -> list[tuple]:
    dates = [
        None,
        "",
        "2024-02-29",
        "2023-02-29",
        "2023-02-28",
        "2023-03-01",
        "2021-1-3",
        "n/a",
    ]
    records = [_random_change_record(rng)[2:] for _ in range(60)]
    rows = [(*record[:5], rng.choice(dates), *record[6:]) for record in records]
    return [
        *rows,
        *rows[:6],
        (500, 1, "toys", 1.0, 1, " 2024-02-29", "only/here", "Air", None),
    ]


def _landing_files() -> list[tuple]:
    """Build the file listing. File 99 has records but is omitted; some timestamps equal run boundaries."""
    files = [
        (1, "raw/a/1.parquet", 900, march(1), march(1, 1)),
        (2, "raw/a/2 +.parquet", 10, march(11), march(11)),
        (3, "raw/b/3.parquet", 10, march(11, seconds=1), march(11, 2)),
        (4, "raw/b/4.parquet", 0, march(2), march(20)),
        (5, "raw_old/5.parquet", 95, march(21), march(21)),
        (6, "raw/b/6.parquet", 40, march(21), march(24)),
        (7, "raw/c/7.parquet", 40, march(30), march(30)),
        (8, "raw/c/8.parquet", 40, march(31), march(31)),
        (9, "Raw/9.parquet", 40, march(31), march(31, 5)),
        (10, "raw/_SUCCESS", 0, march(3), march(3)),
        (11, "raw/_tmp/.1.crc", 8, march(3), march(3)),
        (12, "raw/_tmp/12.parquet", 0, march(3), march(3)),
        *[
            (n, f"raw/csv/{n}.csv", 50, march(n - 15), march(n - 15))
            for n in range(20, 31)
        ],
    ]
    rows = [(file_id, _ROOT + path, *metadata) for file_id, path, *metadata in files]
    return [*rows, (13, "s3a://landing.example/raw/13.csv", 5, march(4), march(4))]


def _csv_line(rng: random.Random) -> str:
    invoice_id, item_id = (
        "" if part is None else str(part) for part in _random_key(rng)
    )
    fields = ["U", f"2025-03-0{rng.randint(8, 9)} 02:30:00", invoice_id, item_id]
    fields += [
        "toys",
        "1.50",
        str(rng.randint(0, 9)),
        "2024-02-29",
        rng.choice(["BX", "07"]),
    ]
    fields += ["Air", ' "web\\']
    malformed_values = [
        "",
        " 1",
        "+1",
        "1e3",
        "12,50",
        "1.",
        "-0",
        "2147483648",
        "9" * 20,
        "\u0663",
        "NaN",
    ]
    malformed_values += ["2025-02-30", "2025-3-1", "2025-03-01 24:00:00"]
    malformed_values += ["2025-03-01 10:00:00.1234567", "a\rb"]
    if rng.random() < 0.5:
        fields[rng.randrange(len(fields))] = rng.choice(malformed_values)
    line = "\t".join(fields)
    malformed_lines = [
        "",
        HEADER,
        f"{line}\tSAVE5",
        f"{line}\t",
        line[:30],
        line.replace("\t", ","),
    ]
    return (rng.choice(malformed_lines) if rng.random() < 0.3 else line) + rng.choice(
        ["", "\r"]
    )


def _csv_lines(rng: random.Random) -> list[tuple]:
    def make_body() -> list[str]:
        return [_csv_line(rng) for _ in range(25)]

    duplicate_content = [f"{HEADER}\r", *make_body()]
    files = {
        20: duplicate_content,
        21: [f"\N{BYTE ORDER MARK}{HEADER.upper()}", *make_body()],
        22: [
            f"{HEADER}\tcouponcode\r",
            *[f"{line.rstrip(chr(13))}\tSAVE5" for line in make_body()],
        ],
        23: [
            HEADER.replace("shippingtype\treferral", "referral\tshippingtype\t\tprice"),
            *make_body(),
        ],
        24: [HEADER],
        27: [
            f"{HEADER}\tcouponcode",
            *[f"{line.rstrip(chr(13))}\tTAKE2" for line in make_body()],
        ],
        28: duplicate_content,
        30: ["", *make_body()],
        98: duplicate_content,
    }
    lines = [
        (file_id, n, text)
        for file_id, texts in files.items()
        for n, text in enumerate(texts, 1)
    ]
    with_gaps = [(29, 3 * n - 2, text) for n, text in enumerate(duplicate_content, 1)]
    without_header = [(25, n, text) for n, text in enumerate(make_body(), 5)]
    return [*lines, *with_gaps, *without_header]


def _source_table(rng: random.Random) -> dict[str, list[tuple]]:
    """Build the bronze source table with its snapshots and history.

    Snapshots 30 and 31 are rolled back, 90 never becomes current, and -5 is not listed.
    """
    commits = [
        (_LARGE_INT, -5, "append"),
        (20, _LARGE_INT, "overwrite"),
        (30, 20, "append"),
        (31, 30, "delete"),
        (_LARGE_INT + 1, 20, "append"),
        (4, _LARGE_INT + 1, "replace"),
        (3, 4, "overwrite"),
        (60, 3, "append"),
        (90, 60, "append"),
    ]
    history = [
        (_LARGE_INT, 1),
        (20, 5),
        (30, 11),
        (31, 12),
        (20, 13),
        (_LARGE_INT + 1, 14),
        (4, 21),
        (3, 28),
    ]
    snapshot_ids = [-5, *(snapshot for snapshot, *_ in commits)]
    return {
        "bronze_snapshots": [
            (*commit, march(n)) for n, commit in enumerate(commits, 1)
        ],
        "bronze_history": [
            (snapshot, march(day)) for snapshot, day in [*history, (60, 28)]
        ],
        "bronze_orders": [
            (
                row_id,
                rng.choice(snapshot_ids),
                rng.choice([None] * 20 + snapshot_ids),
                *_random_change_record(rng),
            )
            for row_id in range(200)
        ],
    }


def _job_specs() -> list[tuple]:
    def make_spec(output_config: object = "", **input_options: object) -> str:
        table = {"catalog_name": "lake", "database": "trade", "table": "bronze_orders"}
        return json.dumps(
            {"input_config": {**table, **input_options}, "output_config": output_config}
        )

    def make_output(table_name: str, **options: object) -> dict:
        return {
            "catalog_name": "lake",
            "database": "trade",
            "table_name": table_name,
            **options,
        }

    raw_path = f"{_ROOT}raw/"
    march_11_checkpoint = '{"last_processed_time": 1741651200}'
    merge_output = make_output(
        "merged", mode="merge", merge_query="upsert.sql", table_type="mOr"
    )
    return [
        ("cut_off", make_spec(type="csv", path=raw_path)[:-9], None),
        ("two_documents", make_spec(type="csv", path=raw_path) + "{}", None),
        ("no_object", "[1]", None),
        ("no_type", "{}", None),
        ("padded_type", make_spec(type=" csv", path=raw_path), None),
        ("no_path", make_spec(type="csv", path=None), None),
        ("other_store", make_spec(type="parquet", path="gs://bucket/raw"), None),
        (
            "miscased_mode",
            make_spec(make_output("a", mode="Append"), type="table"),
            None,
        ),
        (
            "no_statement",
            make_spec(make_output("b", mode="merge", merge_query=""), type="TABLE"),
            "{}",
        ),
        (
            "resumed",
            make_spec(merge_output, type="Parquet", path=raw_path, protocol="s3a"),
            march_11_checkpoint,
        ),
        (
            "prefix",
            make_spec(
                make_output("c", mode=None), type="csv", path="s3a://landing.example/ra"
            ),
            None,
        ),
        (
            "trial",
            make_spec(type="csv", path=raw_path, mode="full", commit_checkpoint="true"),
            "{",
        ),
        (
            "damaged",
            make_spec(type="parquet", path=raw_path, commit_checkpoint=False),
            "[]",
        ),
        (
            "time_as_text",
            make_spec(type="parquet", path=raw_path),
            '{"last_processed_time": "1741651200"}',
        ),
        (
            "behind",
            make_spec(make_output("d"), type="table"),
            f'{{"last_processed_snapshot": {_LARGE_INT + 1}}}',
        ),
        ("caught_up", make_spec(type="table"), '{"last_processed_snapshot": 60}'),
        ("abandoned", make_spec(type="table"), '{"last_processed_snapshot": 30}'),
        ("reloading", make_spec(type="table", mode="full"), "7"),
        ("unreadable", make_spec(type="table"), ""),
    ]


def _schema_files() -> list[tuple]:
    date_type = {"type": "int", "logicalType": "date"}
    avro_types = [
        "long",
        "Long",
        "bytes",
        "date",
        "null",
        ["int"],
        ["null"],
        [],
        ["null", date_type],
        date_type,
    ]
    avro_types += [
        {"type": "long"},
        ["null", ["int"]],
        ["double", "null", "int"],
        5,
        None,
    ]
    fields = [{"name": "same", "type": avro_type} for avro_type in avro_types]
    return [
        (
            "all_kinds.avsc",
            json.dumps({"fields": [*fields, {"name": "untyped"}, {"type": "int"}]}),
        ),
        ("cut_off.avsc", '{"fields": [{"name": "a"'),
        ("no_fields.avsc", '{"fields": []}'),
        ("no_list.avsc", '{"fields": {"name": "a", "type": "int"}}'),
    ]
