"""Spark catalog tables managed by a table format such as Apache Iceberg."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from lakeweir.functions.columns import quote, quote_identifiers
from lakeweir.operators.bounded import create_empty_df
from lakeweir.operators.merge import Merge
from lakeweir.operators.merge_statement import build_merge_statement
from lakeweir.operators.transform import private_view
from lakeweir.schemas.conform import enforce_schema
from lakeweir.sinks.commits import WriterProgress
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sources.lineage import Ancestry, latest_snapshot


class CatalogTable:
    """A catalog-managed table with the same interface as the path-based ``Table``.

    Merges and incremental reads require a table format that supports them. Writer progress is not
    stored, so a job that fails between its write and its checkpoint repeats the write on restart.

    :param provider: format used to create the table. Defaults to the catalog's format.
    """

    def __init__(self, spark: SparkSession, name: str, provider: str | None = None):
        self.spark = spark
        self.name = ".".join(quote_identifiers(name.split(".")))
        self.provider = provider

    def exists(self) -> bool:
        """Return whether the table exists in the catalog."""
        return self.spark.catalog.tableExists(self.name)

    def create_if_missing(self, definition: TableDefinition) -> CatalogTable:
        """Create an empty table if it does not exist."""
        if self.exists():
            return self
        writer = create_empty_df(self.spark, definition.schema).writeTo(self.name)
        if self.provider:
            writer = writer.using(self.provider)
        for key, value in table_properties(definition).items():
            writer = writer.tableProperty(key, value)
        if definition.partition_by:
            writer = writer.partitionedBy(*quote_identifiers(definition.partition_by))
        writer.option("compression", definition.compression).create()
        return self

    def add_missing_columns(self, schema: StructType) -> None:
        """Add any columns in ``schema`` that are missing from the table."""
        existing_names = {name.lower() for name in self.read().columns}
        missing = [
            field for field in schema if field.name.lower() not in existing_names
        ]
        if missing:
            columns = ", ".join(
                f"{quote(f.name)} {f.dataType.simpleString()}" for f in missing
            )
            self.spark.sql(f"ALTER TABLE {self.name} ADD COLUMNS ({columns})")

    def receipt(self, writer_id: str) -> None:
        """Return None, since catalog tables do not store writer progress."""

    def current_snapshot(self) -> int | None:
        """Return the current snapshot ID, or None if the table has no commits."""
        return latest_snapshot(self.spark.table(f"{self.name}.history"))

    def descends_from(self, snapshot: int, ancestor: int) -> bool:
        """Return whether ``snapshot`` is ``ancestor`` or one of its descendants."""
        ancestry = Ancestry(self.spark.table(f"{self.name}.snapshots"))
        return ancestry.descends_from(snapshot, ancestor)

    def read(self, snapshot: int | None = None) -> DataFrame:
        """Read the table at a snapshot, defaulting to the current one."""
        options = {} if snapshot is None else {"versionAsOf": snapshot}
        return self.spark.read.options(**options).table(self.name)

    def read_appended(self, start_snapshot: int, end_snapshot: int) -> DataFrame:
        """Read rows appended after ``start_snapshot``, up to and including ``end_snapshot``."""
        options = {"start-snapshot-id": start_snapshot, "end-snapshot-id": end_snapshot}
        return self.spark.read.options(**options).table(self.name)

    def append(self, df: DataFrame, progress: WriterProgress | None = None) -> None:
        """Append rows, matching columns by name."""
        self._fit(df).writeTo(self.name).append()

    def overwrite(self, df: DataFrame, progress: WriterProgress | None = None) -> None:
        """Replace all rows, keeping the table's partitioning and properties."""
        self._fit(df).writeTo(self.name).overwrite(lit(True))

    def merge(
        self, df: DataFrame, spec: Merge, progress: WriterProgress | None = None
    ) -> None:
        """Merge a batch using the table format's ``MERGE INTO`` support."""
        with private_view(spec.source_rows(df)) as source_view:
            self.spark.sql(build_merge_statement(spec, self.name, source_view))

    def _fit(self, df: DataFrame) -> DataFrame:
        return enforce_schema(df, self.read().schema)


def table_properties(definition: TableDefinition) -> dict[str, str]:
    """Convert a definition's storage settings to Iceberg table properties."""
    strategy = "merge-on-read" if definition.merges_on_read else "copy-on-write"
    return {
        "format-version": "2",
        "write.parquet.compression-codec": definition.compression,
        **{
            f"write.{operation}.mode": strategy
            for operation in ("delete", "update", "merge")
        },
        **definition.properties,
    }
