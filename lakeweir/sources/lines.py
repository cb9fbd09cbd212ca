"""Read text files as numbered lines."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, split

from lakeweir.functions.text import strip_trailing_char
from lakeweir.operators.bounded import create_literal_df
from lakeweir.sources.folder import FileSelection
from lakeweir.workspace import pin_scan_partitions

MAX_WHOLE_FILE_BYTES = 16 * 1024 * 1024

# Spark's default file open cost of 4 MiB would create a task for every 32 small files. With
# hundreds of files per task, spread across many nodes, data locality lookups bring no benefit.
_PACK_BY_SIZE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.files.openCostInBytes": "16k",
    "spark.sql.sources.ignoreDataLocality": "true",
}

# Extensions that Spark decompresses on read, where file size is a poor estimate of data size.
_COMPRESSED_FILE_PATTERN = (
    r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)\z"
)
_FILE_ID = "_metadata.file_path AS file_id"


def read_lines(
    selection: FileSelection, max_whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read every line of the files as ``file_id``, ``line_no`` (1-based) and ``line_text``.

    Only a line feed ends a line, so carriage returns stay in the text. Small files are read
    whole and split within one task. Large files are read in blocks across multiple tasks.
    """
    spark = selection.files.sparkSession
    is_small = (col("size_bytes") <= max_whole_file_bytes) & ~col("file_path").rlike(
        _COMPRESSED_FILE_PATTERN
    )
    line_dfs = [
        create_literal_df(spark, [], "file_id string, line_no bigint, line_text string")
    ]

    small_files = selection.where(is_small)
    large_files = selection.where(~is_small)
    # Use binaryFile because the text reader copies the entire Hadoop configuration for every file.
    content_exprs = (_FILE_ID, "string(content) AS value")
    if (
        contents := small_files.load_raw(
            "binaryFile", *content_exprs, settings=_PACK_BY_SIZE_SETTINGS
        )
    ) is not None:
        line_dfs.append(_split_into_lines(contents))

    position_exprs = (
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS serial",
    )
    if (
        lines := large_files.load_raw(
            "text", _FILE_ID, *position_exprs, "value", lineSep="\n"
        )
    ) is not None:
        line_dfs.append(_assign_line_numbers(lines))
    return reduce(DataFrame.unionByName, line_dfs)


def _split_into_lines(contents: DataFrame) -> DataFrame:
    body = strip_trailing_char(col("value"), "\n")
    lines = contents.select("file_id", posexplode(split(body, "\n", -1)))
    return lines.selectExpr("file_id", "pos + 1L AS line_no", "col AS line_text")


def _assign_line_numbers(lines: DataFrame) -> DataFrame:
    """Number each line by its position in its block plus the line count of earlier blocks."""
    # Generated ids and block boundaries are specific to a scan, so both passes must share one.
    lines = pin_scan_partitions(lines)
    running_window = Window.partitionBy("file_id").orderBy("block")
    blocks = (
        lines.groupBy("file_id", "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last_serial"))
        .withColumn("shift", F.sum("lines").over(running_window) - col("last_serial"))
    )
    # Collects only one row per block, as in the scan plan. Spark broadcasts them if small enough.
    offset_rows = blocks.select("file_id", "block", "shift").collect()
    offsets = create_literal_df(
        lines.sparkSession, offset_rows, "file_id string, block long, shift long"
    )
    lines_with_offset = lines.join(offsets, ["file_id", "block"])
    return lines_with_offset.selectExpr(
        "file_id", "serial + shift AS line_no", "value AS line_text"
    )
