"""Parse and validate JSON job specs. See the README for all settings."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession

from lakeweir import storage
from lakeweir.errors import SpecError
from lakeweir.functions.paths import LANDING_SCHEMES, check_scheme, get_scheme
from lakeweir.plans.job import APPEND, MERGE, WRITE_MODES
from lakeweir.sinks.definition import COPY_ON_WRITE, DEFAULT_COMPRESSION, MERGE_ON_READ
from lakeweir.sources.formats import LINE_PARSERS

FILE_TYPES = ("csv", "parquet")
TABLE_TYPE = "table"
SOURCE_TYPES = (*FILE_TYPES, TABLE_TYPE)
FULL_MODE = "full"
DEFAULT_CHECKPOINT = "checkpoint.json"

Settings = Mapping[str, Any]


@dataclass(frozen=True)
class FileInput:
    """Settings for a ``csv`` or ``parquet`` source."""

    type: str
    path: str
    csv_options: Settings
    schema: str | None
    line_parser: str | None
    quarantine_table: str | None
    max_bytes_per_run: int | None


@dataclass(frozen=True)
class TableInput:
    """Settings for a ``table`` source."""

    table: str
    follow_rollbacks: bool
    snapshot_column: str | None
    read_changes: bool
    type: str = TABLE_TYPE


@dataclass(frozen=True)
class Output:
    """Settings for a job's target table."""

    table: str
    provider: str | None
    mode: str
    skip_empty: bool
    merge_query: str | None
    schema: str | None
    partition_by: Sequence[str]
    table_type: str
    compression: str
    change_feed: bool
    add_columns: bool
    compact_after_merges: int | None
    properties: Mapping[str, str]


@dataclass(frozen=True)
class JobSpec:
    """A validated job spec with defaults applied."""

    spark: Settings
    input: FileInput | TableInput
    full_refresh: bool
    transform_query: str | None
    transform_file: str | None
    lookup_tables: Mapping[str, str]
    checkpoint_path: str
    commit_checkpoint: bool
    output: Output | None

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> JobSpec:
        """Read and validate a spec file."""
        return cls.parse(storage.read_text(spark, path))

    @classmethod
    def parse(cls, text: str, schemes: Sequence[str] = LANDING_SCHEMES) -> JobSpec:
        """Parse and validate a JSON spec without accessing storage. Nulls are treated as unset.

        :param schemes: URI schemes allowed for the landing path.
        """
        try:
            config = json.loads(text, object_hook=_drop_null_settings)
        except ValueError as error:
            raise SpecError("json", f"the spec is not valid JSON: {error}") from error
        if not isinstance(config, dict):
            raise SpecError("json", "the spec is not a JSON object")
        source = config.get("input_config")
        target = config.get("output_config")
        if not isinstance(source, dict):
            raise SpecError("source_type", "the spec has no input_config")
        if source.get("transform_query") and source.get("transform_file"):
            raise SpecError(
                "transform_file", "give transform_query or transform_file, not both"
            )
        return cls(
            input=_parse_input(source, schemes),
            output=_parse_output(target) if isinstance(target, dict) else None,
            spark={**_endpoint_settings(source), **config.get("spark", {})},
            full_refresh=source.get("mode") == FULL_MODE,
            transform_query=source.get("transform_query"),
            transform_file=source.get("transform_file"),
            lookup_tables=source.get("lookup_tables", {}),
            checkpoint_path=source.get("checkpoint_path", DEFAULT_CHECKPOINT),
            commit_checkpoint=source.get("commit_checkpoint", True) is True,
        )


def _drop_null_settings(settings: dict) -> dict:
    return {key: value for key, value in settings.items() if value is not None}


def _parse_input(settings: Settings, schemes: Sequence[str]) -> FileInput | TableInput:
    source_type = str(settings.get("type")).lower()
    if source_type in FILE_TYPES:
        return _parse_file_input(settings, source_type, schemes)
    if source_type not in (TABLE_TYPE, "iceberg"):
        raise SpecError(
            "source_type", f"{settings.get('type')!r} is not one of {SOURCE_TYPES}"
        )
    return TableInput(
        table=_get_table_name(settings, "table"),
        follow_rollbacks=settings.get("follow_rollbacks") is True,
        snapshot_column=settings.get("snapshot_column"),
        read_changes=settings.get("read_changes") is True,
    )


def _parse_file_input(
    settings: Settings, source_type: str, schemes: Sequence[str]
) -> FileInput:
    path = _get_required(settings, "path")
    check_scheme(path, schemes)
    if settings.get("protocol") == "s3a" and get_scheme(path) == "s3":
        path = "s3a" + path.removeprefix("s3")

    line_parser = settings.get("line_parser")
    if line_parser is not None:
        if source_type != "csv" or line_parser not in LINE_PARSERS:
            raise SpecError(
                "line_parser", f"line_parser is one of {LINE_PARSERS}, for csv only"
            )
        _get_required(settings, "schema")
    elif settings.get("quarantine_table"):
        raise SpecError(
            "quarantine_table", "only a line_parser can set bad lines aside"
        )

    return FileInput(
        type=source_type,
        path=path,
        csv_options=settings.get("csv_options", {}) if source_type == "csv" else {},
        schema=settings.get("schema"),
        line_parser=line_parser,
        quarantine_table=settings.get("quarantine_table"),
        max_bytes_per_run=_get_positive_int(settings, "max_bytes_per_run"),
    )


def _parse_output(settings: Settings) -> Output:
    mode = settings.get("mode", APPEND)
    if mode not in WRITE_MODES:
        raise SpecError("write_mode", f"{mode!r} is not one of {WRITE_MODES}")
    merge_query = _get_required(settings, "merge_query") if mode == MERGE else None
    partition = settings.get("partition", "")
    partition_columns = (
        partition.split(",") if isinstance(partition, str) else partition
    )
    is_merge_on_read = str(settings.get("table_type")).upper() == MERGE_ON_READ
    return Output(
        table=_get_table_name(settings, "table_name"),
        provider=settings.get("provider"),
        mode=mode,
        skip_empty=settings.get("skip_empty") is True,
        merge_query=merge_query,
        schema=settings.get("schema"),
        partition_by=tuple(
            column.strip() for column in partition_columns if column.strip()
        ),
        table_type=MERGE_ON_READ if is_merge_on_read else COPY_ON_WRITE,
        compression=str(settings.get("compression", DEFAULT_COMPRESSION)),
        change_feed=settings.get("change_feed") is True,
        add_columns=settings.get("add_columns") is True,
        compact_after_merges=_get_positive_int(settings, "compact_after_merges"),
        properties=settings.get("properties", {}),
    )


def _endpoint_settings(settings: Settings) -> dict[str, str]:
    """Return the Spark settings for a custom S3-compatible endpoint, such as MinIO."""
    minio_config = settings.get("minio_config")
    if not minio_config:
        return {}
    return {
        "spark.hadoop.fs.s3a.endpoint": _get_required(minio_config, "endpoint_url"),
        "spark.hadoop.fs.s3a.access.key": _get_required(minio_config, "access_key"),
        "spark.hadoop.fs.s3a.secret.key": _get_required(minio_config, "secret_key"),
        "spark.hadoop.fs.s3a.path.style.access": "true",
    }


def _get_table_name(settings: Settings, table_key: str) -> str:
    return ".".join(
        _get_required(settings, key) for key in ("catalog_name", "database", table_key)
    )


def _get_positive_int(settings: Settings, key: str) -> int | None:
    value = settings.get(key)
    if value is not None and (type(value) is not int or value <= 0):
        raise SpecError(key, f"{key} must be a positive integer")
    return value


def _get_required(settings: Settings, key: str) -> str:
    if settings.get(key, "") == "":
        raise SpecError(key, f"the setting {key} is missing or empty")
    return str(settings[key])
