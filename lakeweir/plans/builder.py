"""Build jobs from their specs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakeweir import storage
from lakeweir.errors import SpecError
from lakeweir.operators.bounded import create_empty_df
from lakeweir.operators.merge_statement import parse_merge_statement
from lakeweir.operators.transform import apply_transform
from lakeweir.plans.checkpoint import Checkpoint
from lakeweir.plans.job import Job, Run, Target
from lakeweir.plans.spec import FileInput, JobSpec, Output, TableInput
from lakeweir.schemas.avro import DeclaredSchema
from lakeweir.sessions import clone_session
from lakeweir.sinks.definition import TableDefinition
from lakeweir.sinks.table import Table
from lakeweir.sinks.warehouse import Warehouse
from lakeweir.sources.archive import ArchiveStore
from lakeweir.sources.batch import Source
from lakeweir.sources.files import FileSource, FileStore
from lakeweir.sources.folder import FolderStore
from lakeweir.sources.formats import LineFormat, SparkFormat
from lakeweir.sources.tables import ChangeFeedSource, TableSource


def run_spec(spark: SparkSession, spec_path: str) -> Run | None:
    """Run the job in a spec file once, in a cloned session with the spec's Spark config."""
    spec = JobSpec.load(spark, spec_path)
    return build_job(spec, Warehouse(clone_session(spark, spec.spark))).run()


def build_job(
    spec: JobSpec, warehouse: Warehouse, archive: ArchiveStore | None = None
) -> Job:
    """Load the files referenced by a spec and build its job. Nothing is written.

    :param archive: store for a file job to read from instead of the spec's input folder.
    """
    spark, config = warehouse.spark, spec.input
    checkpoint = Checkpoint(spark, spec.checkpoint_path)
    quarantine_table = None
    if isinstance(config, TableInput):
        source = _build_table_source(warehouse, config)
    else:
        max_bytes = None if spec.full_refresh else config.max_bytes_per_run
        source = FileSource(
            _build_file_store(spark, config, archive),
            checkpoint.ledger_folder,
            max_bytes,
        )
        if config.quarantine_table:
            quarantine_table = warehouse.folder_table(config.quarantine_table)
    return Job(
        source=source,
        checkpoint=checkpoint,
        target=_build_target(warehouse, spec.output) if spec.output else None,
        transform=_build_transform(warehouse, spec),
        full_refresh=spec.full_refresh,
        commit_checkpoint=spec.commit_checkpoint,
        quarantine_table=quarantine_table,
    )


def _build_table_source(warehouse: Warehouse, config: TableInput) -> Source:
    table = warehouse.source(config.table)
    if not config.read_changes:
        return TableSource(table, config.follow_rollbacks, config.snapshot_column)
    if not isinstance(table, Table):
        raise SpecError("read_changes", f"{config.table} is no folder table")
    return ChangeFeedSource(table)


def _build_file_store(
    spark: SparkSession, config: FileInput, archive: ArchiveStore | None
) -> FileStore:
    schema = (
        DeclaredSchema.load(spark, config.schema).columns if config.schema else None
    )
    path, options = config.path, config.csv_options
    if not config.line_parser:
        return archive or FolderStore(
            spark, path, SparkFormat(config.type, options, schema)
        )
    sep = options.get("sep", options.get("delimiter", ",")).replace("\\t", "\t")
    line_format = LineFormat(
        schema, sep, config.line_parser, validate=bool(config.quarantine_table)
    )
    return (
        replace(archive, decode=line_format.parse)
        if archive
        else FolderStore(spark, path, line_format)
    )


def _build_transform(
    warehouse: Warehouse, spec: JobSpec
) -> Callable[[DataFrame], DataFrame]:
    query = spec.transform_query
    if spec.transform_file:
        query = storage.read_text(warehouse.spark, spec.transform_file)

    def read_lookup_table(name: str) -> DataFrame:
        table = warehouse.mounted.get(name) or warehouse.table(name)
        if spec.output and name == spec.output.table and not table.exists():
            return create_empty_df(
                warehouse.spark,
                _build_table_definition(warehouse.spark, spec.output).schema,
            )
        return table.read()

    def transform(batch: DataFrame) -> DataFrame:
        tables = {
            view: read_lookup_table(name) for view, name in spec.lookup_tables.items()
        }
        return apply_transform(batch, query, tables=tables)

    return transform


def _build_target(warehouse: Warehouse, output: Output) -> Target:
    spark = warehouse.spark
    table = warehouse.table(output.table, output.provider)
    merge = None
    if output.merge_query:
        statement = storage.read_text(spark, output.merge_query)
        merge = parse_merge_statement(spark, statement, output.table)
    definition = (
        _build_table_definition(spark, output)
        if output.add_columns or not table.exists()
        else None
    )
    return Target(
        table=table,
        mode=output.mode,
        merge=merge,
        definition=definition,
        add_columns=output.add_columns,
        compact_after_merges=output.compact_after_merges,
        skip_empty=output.skip_empty,
    )


def _build_table_definition(spark: SparkSession, output: Output) -> TableDefinition:
    if not output.schema:
        raise SpecError(
            "schema", f"creating or widening {output.table} takes a schema file"
        )
    return TableDefinition(
        schema=DeclaredSchema.load(spark, output.schema).columns,
        partition_by=output.partition_by,
        table_type=output.table_type,
        compression=output.compression,
        change_feed=output.change_feed,
        properties=output.properties,
    )
