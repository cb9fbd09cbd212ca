"""Table definitions: schema, partitioning and storage settings."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql.types import StructField, StructType

from lakeweir.errors import SchemaError, SpecError

COPY_ON_WRITE, MERGE_ON_READ = "COW", "MOR"
DEFAULT_COMPRESSION = "zstd"

# The Parquet codecs that Spark can write without extra libraries.
COMPRESSIONS = ("gzip", "lz4", "lz4_raw", "none", "snappy", "uncompressed", "zstd")


@dataclass(frozen=True)
class TableDefinition:
    """The schema and storage settings of a table.

    :param table_type: ``MOR`` (case-insensitive) for merge-on-read; anything else is copy-on-write.
    :param change_feed: whether to store the rows changed by each merge for downstream jobs.
    :param properties: arbitrary properties stored with the table.
    """

    schema: StructType
    partition_by: Sequence[str] = ()
    table_type: str = COPY_ON_WRITE
    compression: str = DEFAULT_COMPRESSION
    change_feed: bool = False
    properties: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        column_names = {name.lower() for name in self.schema.names}
        if unknown := [
            name for name in self.partition_by if name.lower() not in column_names
        ]:
            raise SchemaError(f"the partition columns {unknown} are not in the schema")
        if self.compression.lower() not in COMPRESSIONS:
            raise SpecError(
                "compression", f"{self.compression!r} is not one of {COMPRESSIONS}"
            )

    @property
    def merges_on_read(self) -> bool:
        """Whether merges write their changes separately instead of rewriting existing files."""
        return self.table_type.upper() == MERGE_ON_READ

    @property
    def partition_fields(self) -> list[StructField]:
        """The schema fields for the partition columns."""
        fields_by_name = {column.name.lower(): column for column in self.schema}
        return [fields_by_name[name.lower()] for name in self.partition_by]

    def to_json(self) -> dict:
        """Serialize the definition to a JSON-compatible dict."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_json(cls, data: dict) -> TableDefinition:
        """Deserialize a definition produced by :meth:`to_json`."""
        schema = StructType.fromJson(data["schema"])
        partition_by = tuple(data["partition_by"])
        return cls(**{**data, "schema": schema, "partition_by": partition_by})
