"""Input tables of the order system's change feed, and the order line column definitions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakeweir import storage
from lakeweir.functions.columns import all_not_null
from lakeweir.functions.times import utc_literal
from lakeweir.operators.latest import latest_per_key
from lakeweir.sources.archive import ArchiveStore
from lakeweir.sources.snapshots import SnapshotTable

KEY = ("invoiceid", "itemid")
STATE = "destinationstate"
VALUE_COLUMNS = (
    "category",
    "price",
    "quantity",
    "orderdate",
    STATE,
    "shippingtype",
    "referral",
)
CHANGE_TIME = "replicadmstimestamp"
LINE_ID = ("file_id", "line_no")
IS_DELETE = "op <=> 'D'"

# Ordering columns that determine the latest change, for the files and for the source table.
FILE_ORDER = (CHANGE_TIME, *LINE_ID)
TABLE_ORDER = (CHANGE_TIME, "row_id")

# Run times (UTC) of the March 2025 loads. None means a run after all data has arrived.
MARCH_11, MARCH_21, MARCH_30 = (datetime(2025, 3, day) for day in (11, 21, 30))
TWO_RUNS = (MARCH_11, None)
THREE_RUNS = (MARCH_11, MARCH_21, None)

Schedule = Sequence[datetime | None]

MOST_FILES_TO_BROADCAST = 2**21

_RECORD_SCHEMA = """op string, replicadmstimestamp timestamp_ntz, invoiceid bigint, itemid bigint,
    category string, price double, quantity int, orderdate date, destinationstate string,
    shippingtype string, referral string"""

TABLE_SCHEMAS = {
    "order_changes": f"file_id bigint, line_no bigint, {_RECORD_SCHEMA}",
    "order_csv_lines": "file_id bigint, line_no bigint, line_text string",
    "landing_files": """file_id bigint, file_path string, size_bytes bigint,
        modified_at timestamp_ntz, landed_at timestamp_ntz""",
    "silver_orders": """invoiceid bigint, itemid bigint, category string, price float,
        quantity int, orderdate string, destinationstate string, shippingtype string,
        referral string""",
    "bronze_orders": f"row_id bigint, added_in bigint, removed_in bigint, {_RECORD_SCHEMA}",
    "bronze_snapshots": """snapshot_id bigint, parent_id bigint, commit_kind string,
        committed_at timestamp_ntz""",
    "bronze_history": "snapshot_id bigint, made_current_at timestamp_ntz",
    "job_specs": "job_name string, spec_json string, checkpoint_json string",
    "job_runs": "run_id bigint, listed_at timestamp_ntz, committed_at timestamp_ntz",
    "schema_files": "schema_name string, schema_json string",
    "state_regions": "state_code string, sales_region string, tax_rate double",
}


@dataclass(frozen=True)
class OrderFeed:
    """A directory with one ``<name>.parquet`` file or directory per table in ``TABLE_SCHEMAS``.

    Changes come from three sources: Parquet files (``order_changes``), tab-separated files
    (``order_csv_lines``), both listed in ``landing_files``, and a snapshot-versioned table
    (``bronze_*``). ``silver_orders`` is the initial order table, before any changes are loaded.
    """

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the storage path of a table."""
        return f"{self.folder.rstrip('/')}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            storage.literal(self.path(name))
        )

    def changes(self) -> DataFrame:
        """Return the change records from all Parquet files."""
        return self.table("order_changes")

    def csv_lines(self) -> DataFrame:
        """Return the raw lines from all tab-separated files."""
        return self.table("order_csv_lines")

    def inventory(self) -> DataFrame:
        """Return the file listing of the landing zone."""
        return self.table("landing_files")

    def opening_orders(self) -> DataFrame:
        """Return the initial order table, before the first load."""
        return self.table("silver_orders")

    def timed_opening_orders(self) -> DataFrame:
        """Return the initial orders with a null change timestamp, so any change is newer."""
        return self.opening_orders().withColumn(
            CHANGE_TIME, lit(None).cast("timestamp_ntz")
        )

    def versioned_opening_orders(self) -> DataFrame:
        """Return the initial orders with all ``FILE_ORDER`` columns null, including tiebreakers."""
        null_line_id = dict.fromkeys(LINE_ID, lit(None).cast("bigint"))
        return self.timed_opening_orders().withColumns(null_line_id)

    def source_table(self) -> SnapshotTable:
        """Return the snapshot-versioned source table."""
        table_names = ("bronze_orders", "bronze_snapshots", "bronze_history")
        return SnapshotTable(*map(self.table, table_names))

    def live_source_rows(self) -> DataFrame:
        """Return the latest version of each order line in the source table, excluding deletes."""
        valid_df = self.source_table().read().where(all_not_null(KEY))
        return latest_per_key(valid_df, KEY, TABLE_ORDER).where(f"NOT {IS_DELETE}")

    def change_files(self) -> ArchiveStore:
        """Return the Parquet files as a store that a job can read."""
        return ArchiveStore(self.inventory(), self.changes())

    def csv_files(self) -> ArchiveStore:
        """Return the tab-separated files as a store that a job with a ``line_parser`` can read."""
        return ArchiveStore(self.inventory(), self.csv_lines())

    def deliveries(
        self, schedule: Schedule, content: DataFrame | None = None
    ) -> list[DataFrame]:
        """Return one batch per run, with the content of the files modified since the previous run.

        ``content`` defaults to the Parquet records. Files missing from the inventory are excluded.
        A hash join on file ID streams the content, so no task has to buffer and sort it.
        """
        content, inventory = (
            self.changes() if content is None else content
        ), self.inventory()
        cutoffs = [
            lit(False),
            *(is_at_or_before("modified_at", run_time) for run_time in schedule),
        ]
        join_strategy = (
            "broadcast"
            if inventory.count() <= MOST_FILES_TO_BROADCAST
            else "shuffle_hash"
        )
        return [
            content.join(
                inventory.where(within_cutoff & ~within_prev_cutoff).hint(
                    join_strategy
                ),
                "file_id",
                "semi",
            )
            for within_prev_cutoff, within_cutoff in pairwise(cutoffs)
        ]


def is_at_or_before(column: str, run_time: datetime | None) -> Column:
    """Build the predicate ``column <= run_time``, which is always true if ``run_time`` is None."""
    return lit(True) if run_time is None else col(column) <= utc_literal(run_time)
