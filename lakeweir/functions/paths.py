"""Helpers for validating and parsing landing file paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    left,
    length,
    regexp_replace,
    split,
    substring,
    substring_index,
    transform,
)

from lakeweir.errors import SpecError

# Supported URI schemes for landing folders. Paths without a scheme are also accepted.
LANDING_SCHEMES = ("s3", "s3a", "file")

# Directories that Hadoop, Spark and Hive use for uncommitted output and commit logs.
_STAGING_DIR_PATTERN = (
    r"/(_temporary|_spark_metadata|(__magic|\.spark-staging|\.hive-staging)[^/]*)/"
)


def get_scheme(path: str) -> str | None:
    """Return the URI scheme (the text before ``://``), or None if there is none."""
    scheme, separator, _ = path.partition("://")
    return scheme if separator else None


def check_scheme(path: str, schemes: Sequence[str] = LANDING_SCHEMES) -> None:
    """Raise ``SpecError`` if the landing path has an unsupported URI scheme."""
    if get_scheme(path) not in (None, *schemes):
        raise SpecError(
            "path", f"the scheme of {path!r} must be absent or one of {schemes}"
        )


def has_landing_scheme(path: Column) -> Column:
    """Check whether the path's scheme is supported or absent, as in :func:`check_scheme`."""
    return ~path.contains("://") | substring_index(path, "://", 1).isin(
        *LANDING_SCHEMES
    )


def as_s3a(path: Column) -> Column:
    """Normalize ``s3://`` to ``s3a://``; both refer to the same object store."""
    return regexp_replace(path, r"\As3://", "s3a://")


def is_marker_file(path: Column) -> Column:
    """Check whether the path is a marker or hidden file, such as ``_SUCCESS`` or a ``.crc``."""
    return substring(substring_index(path, "/", -1), 1, 1).isin("_", ".")


def is_staging_file(path: Column) -> Column:
    """Check whether the file is in a writer's staging directory, such as ``_temporary``."""
    return path.rlike(_STAGING_DIR_PATTERN)


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return left(path, length(path) - length(substring_index(path, "/", -1)))


def ancestor_folders(path: Column) -> Column:
    """Return the distinct :func:`parent_folder` values of all prefixes of the path."""
    parts = split(path, "/", -1)
    return transform(
        parts,
        lambda _, depth: array_join(array_append(F.slice(parts, 1, depth), ""), "/"),
    )
