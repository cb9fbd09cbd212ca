"""Input file formats. Each one reads a file selection into records."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from lakeweir.sources import delimited
from lakeweir.sources.folder import FileSelection, ReadResult
from lakeweir.sources.lines import read_lines

BY_POSITION, BY_HEADER = "position", "header"
LINE_PARSERS = (BY_POSITION, BY_HEADER)


@dataclass(frozen=True)
class SparkFormat:
    """A format that Spark reads natively, such as ``parquet`` or ``csv``.

    Options are passed to Spark's reader unchanged. Providing a schema skips schema inference.
    """

    name: str
    options: Mapping[str, Any] = field(default_factory=dict)
    schema: StructType | None = None

    def __call__(self, selection: FileSelection) -> ReadResult:
        reader = selection.files.sparkSession.read.format(self.name).options(
            **self.options
        )
        return ReadResult(
            selection.load(reader.schema(self.schema) if self.schema else reader, "*")
        )


@dataclass(frozen=True)
class LineFormat:
    """Unquoted delimited files with a header, parsed strictly; see :mod:`.delimited`.

    Records include ``file_id`` (the source file's URI) and ``line_no``. Together these break ties
    between changes with the same timestamp.

    :param parser: resolve columns by ``position``, or by name from each file's ``header``.
    :param validate: reject malformed lines instead of setting their invalid fields to null.
    """

    schema: StructType
    sep: str = delimited.TAB
    parser: str = BY_POSITION
    validate: bool = False

    def __call__(self, selection: FileSelection) -> ReadResult:
        return self.parse(read_lines(selection))

    def parse(self, lines: DataFrame) -> ReadResult:
        """Parse numbered lines into records."""
        by_header = self.parser == BY_HEADER
        if self.validate:
            result = delimited.validate_lines(
                lines, self.schema, self.sep, by_header=by_header
            )
            return ReadResult(*result)
        parse = delimited.parse_by_header if by_header else delimited.parse_by_position
        return ReadResult(parse(lines, self.schema, self.sep))
