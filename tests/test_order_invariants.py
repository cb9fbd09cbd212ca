"""Order load invariants that hold regardless of batching or replays, tested on synthetic data."""

from __future__ import annotations

from datetime import date
from pathlib import Path

import pytest

from lakeweir.orders import merges
from lakeweir.orders.feed import TABLE_SCHEMAS, THREE_RUNS, TWO_RUNS, OrderFeed
from lakeweir.orders.lake import OrderLake, load_conf_schema, read_target
from lakeweir.orders.repairs import backfill_missed_files
from tests.odd_feed import march
from tests.support import (
    NO_BROADCAST_CONF,
    multiset,
    create_df,
    plan_of,
    session_settings,
    collect_stage_metrics,
)


def change(file_id: int, invoice_id: int, op: str, category: str) -> tuple:
    values = (category, 1.0, 1, date(2025, 3, 1), "AB", "post", "web")
    return (file_id, invoice_id % 1_000 + 1, op, march(1), invoice_id, 1, *values)


@pytest.fixture(scope="module")
def tied_feed(spark, tmp_path_factory) -> str:
    """Write a feed with tied timestamps. Files arrive as 2, 3, 1; the legacy job missed file 3."""
    changes = [
        change(2, 1, "U", "loses"),
        change(3, 1, "U", "wins"),
        change(1, 1, "D", "loses"),
    ]
    changes += [change(2, 2, "U", "loses"), change(3, 2, "D", "wins")]
    days_by_file = {2: (5, 5), 3: (15, 18), 1: (25, 25)}
    tables = {
        "order_changes": changes,
        "landing_files": [
            (n, f"raw/{n}", 1, *map(march, days)) for n, days in days_by_file.items()
        ],
        "job_runs": [(day, march(day), march(day)) for day in (6, 16, 26)],
        "silver_orders": [],
    }
    feed_dir = tmp_path_factory.mktemp("tied_feed")
    for name, rows in tables.items():
        create_df(spark, TABLE_SCHEMAS[name], *rows).write.parquet(
            f"{feed_dir}/{name}.parquet"
        )
    return str(feed_dir)


@pytest.mark.parametrize("runs", [[None], TWO_RUNS, THREE_RUNS])
def test_tombstone_merge_is_independent_of_run_boundaries(spark, tied_feed, runs):
    orders_df = merges.merge_with_tombstones(spark, tied_feed, runs)

    assert multiset(orders_df.select("invoiceid", "category")) == multiset(
        [(1, "wins")]
    )


def test_backfill_matches_load_with_no_missed_files(spark, tied_feed):
    orders_df = backfill_missed_files(spark, tied_feed)

    assert multiset(orders_df.select("invoiceid", "category")) == multiset(
        [(1, "wins"), (2, "wins")]
    )


def test_replay_leaves_summary_unchanged_and_rewrites_no_files(spark, feeds):
    feed = OrderFeed(spark, feeds["odd"])
    summary = merges.order_summary(OrderLake(spark), feed.opening_orders())
    assert not feed.changes().where("invoiceid IS NULL").isEmpty()

    merges.merge_and_refresh(summary, feed.changes(), run_no=1)
    first_run_rows = multiset(summary.table.read())
    merges.merge_and_refresh(summary, feed.changes(), run_no=1)

    assert multiset(summary.table.read()) == first_run_rows
    assert summary.source.log.read(0).pieces < summary.source.log.read().pieces


def test_incremental_inserts_and_updates_match_single_batch(spark, tmp_path):
    inserts = [
        (7, 1, "lamps", 12.5, 2, "2030-11-02", "AB", "post", "web"),
        (7, 2, "rugs", 80.0, 1, "2030-11-02", "AB", "post", "web"),
        (8, 1, "mugs", 3.25, 6, "2030-12-24", "ZY", "van", "friend"),
    ]
    update = (7, 2, "mats", 8.0, 3, "2030-11-03", "ZY", "van", None)
    batches = [
        [("", "2031-01-05 08:00:00.5", *row) for row in inserts],
        [
            ("U", "2031-01-07 08:00:00", *update),
            ("U", "2031-01-06 08:00:00", *inserts[1]),
        ],
    ]
    lake = OrderLake(spark, str(tmp_path))
    table_states = []
    Path(lake.csv_landing).mkdir(parents=True)
    for batch_id, records in enumerate(batches):
        rows = [load_conf_schema("change_record").columns.names, *records]
        lines = ["\t".join(str(value or "") for value in row) + "\r\n" for row in rows]
        Path(lake.csv_landing, f"{batch_id}.csv").write_text("".join(lines), newline="")
        lake.job("csv_two_step_merge").run()
        table_states.append(multiset(lake.table("orders").read()))
    single_batch_job = OrderLake(spark).job(
        "csv_two_step_merge", csv_landing=lake.csv_landing
    )
    single_batch_job.run()

    assert table_states == [
        multiset(inserts),
        multiset([inserts[0], update, inserts[2]]),
    ]
    assert (
        multiset(read_target(single_batch_job)) == table_states[1]
        and lake.job("csv_two_step_merge").run() is None
    )


def test_invoice_surrogate_keys_are_consecutive_and_stable_on_replay(spark, tmp_path):
    first_ids = [5, -(2**62), 2**21, 2**42 + 1, 2**21 - 1]
    second_ids = [2**42, 5, -1]
    lake = OrderLake(spark, str(tmp_path))
    for file_id, invoice_ids in enumerate([first_ids, second_ids, second_ids]):
        changes = [change(file_id, invoice_id, "U", "") for invoice_id in invoice_ids]
        changes_df = create_df(spark, TABLE_SCHEMAS["order_changes"], *changes)
        changes_df.write.parquet(f"{lake.parquet_landing}/{file_id}")
        lake.job("invoice_dimension").run()

    invoice_keys_df = lake.table("invoices").read().select("invoice_key", "invoiceid")
    assert multiset(invoice_keys_df) == multiset(
        enumerate([*sorted(first_ids), -1, 2**42], start=1)
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(3, "BroadcastHashJoin"), (2, "ShuffledHashJoin")]
)
def test_records_are_assigned_to_runs_without_sorting(
    spark, tied_feed, monkeypatch, limit, join
):
    monkeypatch.setattr(
        "lakeweir.orders.feed.MOST_FILES_TO_BROADCAST", limit, raising=False
    )
    with session_settings(spark, NO_BROADCAST_CONF):
        batches = OrderFeed(spark, tied_feed).deliveries(THREE_RUNS)
        file_ids = [[row.file_id for row in batch_df.collect()] for batch_df in batches]

    assert file_ids == [[2, 2], [3, 3], [1]]
    assert all(join in plan and "Sort" not in plan for plan in map(plan_of, batches))


@pytest.mark.parametrize("copies", [0, 25])
def test_replay_with_null_keys_scans_changes_once_and_adds_no_rows(
    spark, tmp_path, copies
):
    def create_order_line(
        invoice_id: int | None, item_id: int | None, category: str | None
    ) -> tuple:
        return (invoice_id, item_id, category, *[None] * 6)

    target_rows = [
        create_order_line(None, 5, "old"),
        create_order_line(None, 5, "old"),
        create_order_line(None, 6, ""),
    ]
    latest_rows = [
        create_order_line(None, 5, None),
        create_order_line(None, None, ""),
        create_order_line(1, 5, "new"),
    ]
    changes = [(1, n, "D", march(1), *row) for n, row in enumerate(latest_rows)]
    changes = [
        *changes,
        (2, 1, "U", None, *create_order_line(None, 5, "loses")),
    ] * copies
    for name, rows in {"order_changes": changes, "silver_orders": target_rows}.items():
        create_df(spark, TABLE_SCHEMAS[name], *rows).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    merged_rows = []
    stages = collect_stage_metrics(
        spark,
        lambda: merged_rows.extend(
            merges.merge_null_safe_keys(spark, str(tmp_path)).collect()
        ),
    )
    assert multiset(merged_rows) == multiset(
        [*latest_rows, latest_rows[0], target_rows[2]] if copies else target_rows
    )
    assert sum(stage.inputRecords() >= 100 for stage in stages) == (1 if copies else 0)
