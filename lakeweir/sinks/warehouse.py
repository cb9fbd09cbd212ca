"""Resolve tables by name."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from lakeweir.errors import SpecError, TableError
from lakeweir.sinks.catalog import CatalogTable
from lakeweir.sinks.session_catalog import SessionTable
from lakeweir.sinks.table import Table
from lakeweir.sources.snapshots import SnapshotTable
from lakeweir.sources.tables import VersionedTable

SESSION_CATALOG = "spark_catalog"
FOLDER_CATALOGS_SETTING = "spark.lakeweir.folderCatalogs"
DEFAULT_FOLDER_CATALOG = "lake"

# Name suffixes of the two metadata tables for a session catalog table with snapshots.
SNAPSHOTS_SUFFIX = "_snapshots"
HISTORY_SUFFIX = "_history"


@dataclass(frozen=True)
class Warehouse:
    """Resolves table names of the form ``catalog.database.table``.

    Names in a catalog registered with the session resolve to catalog tables. Names in one of the
    session's folder catalogs (``lake`` by default) resolve to the folder table at
    ``<root>/<catalog>/<database>/<table>``. Any other name raises an error.

    :param root: the warehouse directory. Defaults to the session's ``spark.sql.warehouse.dir``.
    :param mounted: external tables that can be read under the given names.
    """

    spark: SparkSession
    root: str | None = None
    mounted: Mapping[str, VersionedTable] = field(default_factory=dict)

    def source(self, name: str) -> VersionedTable:
        """Resolve a source table for incremental reads. It must exist unless it is a folder table.

        A session catalog table supports snapshots if it holds all rows ever written and has the
        metadata tables ``<name>_snapshots`` and ``<name>_history``; see :class:`SnapshotTable`.
        """
        table = self.mounted.get(name) or self.table(name)
        required_tables = [table]
        if isinstance(table, SessionTable):
            required_tables += [
                self.table(name + suffix)
                for suffix in (SNAPSHOTS_SUFFIX, HISTORY_SUFFIX)
            ]
        for required_table in required_tables:
            if isinstance(required_table, CatalogTable) and not required_table.exists():
                raise TableError(f"the catalog has no table {required_table.name}")
        return (
            SnapshotTable(*(t.read() for t in required_tables))
            if len(required_tables) > 1
            else table
        )

    def table(self, name: str, provider: str | None = None) -> Table | CatalogTable:
        """Resolve a target table for writing. It does not have to exist yet.

        :param provider: the format used to create a catalog table, overriding the catalog default.
        """
        catalog = name.partition(".")[0]
        if self.spark.conf.get(f"spark.sql.catalog.{catalog}", None) not in (
            None,
            "builtin",
        ):
            return CatalogTable(self.spark, name, provider)
        if catalog == SESSION_CATALOG:
            return SessionTable(self.spark, name, provider or "parquet")
        return self.folder_table(name)

    def folder_table(self, name: str) -> Table:
        """Resolve a table in one of the folder catalogs."""
        parts = name.lower().split(".")
        if not all(parts) or "/" in name:
            raise SpecError("table_name", f"{name!r} is not a table name")
        catalogs = self.spark.conf.get(FOLDER_CATALOGS_SETTING, DEFAULT_FOLDER_CATALOG)
        if parts[0] not in map(str.strip, catalogs.lower().split(",")):
            hint = f"the session does not define it, and {FOLDER_CATALOGS_SETTING} is {catalogs!r}"
            raise SpecError(
                "catalog_name", f"the catalog of {name!r} is unknown: {hint}"
            )
        root = self.root or self.spark.conf.get("spark.sql.warehouse.dir")
        return Table(self.spark, "/".join([root.rstrip("/"), *parts]))
