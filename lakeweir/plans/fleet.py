"""Cross-job reports built from a registry of job specs and checkpoints.

The registry has ``job_name``, ``spec_json`` and ``checkpoint_json``, which is null before a job's
first run. The reports are read-only and do not read any job's input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit, to_json, when

from lakeweir.functions import paths
from lakeweir.functions.documents import (
    is_object,
    get_json_field,
    get_json_number,
    parse_json_document,
    get_json_string,
)
from lakeweir.functions.text import ascii_lower
from lakeweir.functions.times import epoch_seconds
from lakeweir.plans.job import APPEND, MERGE, WRITE_MODES
from lakeweir.plans.spec import FILE_TYPES, FULL_MODE, SOURCE_TYPES, TABLE_TYPE
from lakeweir.sinks.definition import COPY_ON_WRITE, DEFAULT_COMPRESSION, MERGE_ON_READ
from lakeweir.sources.ledger import LAST_PROCESSED_TIME_KEY
from lakeweir.sources.snapshots import SnapshotTable
from lakeweir.sources.tables import LAST_PROCESSED_SNAPSHOT_KEY


def validate_specs(registry: DataFrame) -> DataFrame:
    """Return each job's first validation ``problem``, or its main settings with defaults applied."""
    path = _input_setting("path")
    write_mode = _output_setting("mode", APPEND)
    has_invalid_path = (path == "") | ~paths.has_landing_scheme(path)
    problem = (
        when(~is_object(col("spec")), "json")
        .when(~col("source_type").isin(*SOURCE_TYPES), "source_type")
        .when(col("source_type").isin(*FILE_TYPES) & has_invalid_path, "path")
        .when(~write_mode.isin(*WRITE_MODES), "write_mode")
        .when(
            (write_mode == MERGE) & (_output_setting("merge_query") == ""),
            "merge_query",
        )
    )
    commit_setting = to_json(
        get_json_field(col("spec"), "input_config.commit_checkpoint")
    )
    is_merge_on_read = (
        ascii_lower(_output_setting("table_type")) == MERGE_ON_READ.lower()
    )
    table_type = when(is_merge_on_read, MERGE_ON_READ).otherwise(COPY_ON_WRITE)
    is_valid = col("problem").isNull()
    has_target = is_valid & is_object(get_json_field(col("spec"), "output_config"))
    return (
        _parse_registry(registry)
        .withColumn("problem", problem)
        .select(
            "job_name",
            "problem",
            when(is_valid, col("source_type")).alias("source_type"),
            when(is_valid, col("full_refresh")).alias("full_refresh"),
            when(
                is_valid, commit_setting.isNull() | commit_setting.isin("null", "true")
            ).alias("commits"),
            when(has_target, write_mode).alias("write_mode"),
            when(has_target, table_type).alias("table_type"),
            when(has_target, _output_setting("compression", DEFAULT_COMPRESSION)).alias(
                "compression"
            ),
        )
    )


def pending_files(registry: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return the inventory files modified after each file job's checkpoint time.

    Joining on the path prefix alone would require a cross join of jobs and files. Instead, each
    file is exploded into its ancestor folders and equi-joined on the job prefix's parent folder.
    """
    jobs = (
        _parse_registry(registry)
        .where(col("source_type").isin(*FILE_TYPES) & (_input_setting("path") != ""))
        .where("full_refresh OR NOT is_damaged")
        .select(
            "job_name",
            "full_refresh",
            paths.as_s3a(_input_setting("path")).alias("prefix"),
            (_input_setting("protocol") == "s3a").alias("wants_s3a"),
            coalesce(
                get_json_number(col("checkpoint"), LAST_PROCESSED_TIME_KEY), lit(0.0)
            ).alias("read_until"),
        )
        .withColumn("folder", paths.parent_folder(col("prefix")))
    )
    path = col("file_path")
    s3a_path = col("s3a_path")
    return (
        inventory.where(~paths.is_marker_file(path))
        .withColumn("s3a_path", paths.as_s3a(path))
        .withColumn("folder", explode(paths.ancestor_folders(s3a_path)))
        .join(jobs, "folder")
        .where(s3a_path.startswith(col("prefix")))
        .where(
            col("full_refresh")
            | (epoch_seconds(col("modified_at")) > col("read_until"))
        )
        .withColumn("read_path", when(col("wants_s3a"), s3a_path).otherwise(path))
        .select("job_name", "file_id", "read_path")
    )


def pending_snapshots(registry: DataFrame, table: SnapshotTable) -> DataFrame:
    """Return the type and row count of each table job's next read from ``table``.

    ``next_read`` is ``full``, ``incremental``, ``none``, or ``error`` for a checkpoint that is
    corrupt or references a snapshot outside the current lineage.
    """
    current_id = table.current_snapshot()
    last_processed_id = get_json_string(col("checkpoint"), LAST_PROCESSED_SNAPSHOT_KEY)
    is_full = col("full_refresh") | (~col("is_damaged") & last_processed_id.isNull())
    start_id = when(is_full, lit(current_id)).otherwise(
        last_processed_id.try_cast("bigint")
    )
    next_read = (
        when(lit(current_id is None), "none")
        .when(col("is_full"), "full")
        .when(col("depth") == 0, "none")
        .when(col("depth") > 0, "incremental")
        .otherwise("error")
    )
    return (
        _parse_registry(registry)
        .where(col("source_type") == TABLE_TYPE)
        .select("job_name", is_full.alias("is_full"), start_id.alias("snapshot_id"))
        .join(table.describe_lineage(current_id), "snapshot_id", "left")
        .withColumn("next_read", next_read)
        .selectExpr(
            "job_name",
            "next_read",
            """CASE next_read
                WHEN 'full' THEN table_rows
                WHEN 'incremental' THEN rows_appended_since
                WHEN 'none' THEN 0
            END AS rows_to_read""",
        )
    )


def _parse_registry(registry: DataFrame) -> DataFrame:
    checkpoint_json = col("checkpoint_json")
    return registry.withColumns(
        {
            "spec": parse_json_document(col("spec_json")),
            "checkpoint": parse_json_document(checkpoint_json),
        }
    ).withColumns(
        {
            "source_type": ascii_lower(_input_setting("type")),
            "full_refresh": _input_setting("mode") == FULL_MODE,
            "is_damaged": checkpoint_json.isNotNull() & ~is_object(col("checkpoint")),
        }
    )


def _input_setting(name: str) -> Column:
    return coalesce(get_json_string(col("spec"), f"input_config.{name}"), lit(""))


def _output_setting(name: str, default: str = "") -> Column:
    return coalesce(get_json_string(col("spec"), f"output_config.{name}"), lit(default))
