"""Metadata file I/O (specs, schemas, checkpoints, commits) for any Hadoop file system.

Paths resolve exactly as they do for ``spark.read``, with the same connectors and credentials.
This module never reads or writes table data.
"""

from __future__ import annotations

import errno
import os
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession

S3_SCHEMES = ("s3", "s3a")

_CONDITIONAL_PUT = "fs.option.create.conditional.overwrite"
_WRITE_CONFLICT_EXCEPTIONS = (
    "FileAlreadyExistsException",
    "RemoteFileChangedException",
)
_LINK_UNSUPPORTED_ERRNOS = (errno.EPERM, errno.ENOTSUP, errno.ENOSYS)

_create_lock = threading.Lock()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether the path exists. Errors other than "not found" are propagated."""
    fs, location = _locate(spark, path)
    return fs.exists(location)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    return _locate(spark, path)[1].toString()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a UTF-8 file into a string."""
    fs, location = _locate(spark, path)
    if not fs.exists(location):
        raise FileNotFoundError(errno.ENOENT, os.strerror(errno.ENOENT), path)
    stream = fs.open(location)
    try:
        return _get_java_class(spark, "org.apache.commons.io.IOUtils").toString(
            stream, "UTF-8"
        )
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a UTF-8 file atomically. See :func:`write_bytes`."""
    write_bytes(spark, path, text.encode("utf-8"))


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Create or overwrite a file atomically, so readers never see a partial write."""
    fs, location = _locate(spark, path)
    if _scheme(fs) in S3_SCHEMES:
        _write_and_close(fs.create(location, True), content)
        return
    temp_path = _write_temp_file(fs, location, content)
    if not fs.rename(temp_path, location):
        _atomic_replace(spark, fs, temp_path, location)


def write_text_if_absent(spark: SparkSession, path: str, text: str) -> bool:
    """Create a file unless it exists. Only one concurrent writer to a path gets True."""
    fs, location = _locate(spark, path)
    content = text.encode("utf-8")
    with _create_lock:
        if fs.exists(location):
            return False
        if _scheme(fs) in S3_SCHEMES:
            return _put_if_absent(fs, location, content)
        temp_path = _write_temp_file(fs, location, content)
        try:
            if _scheme(fs) == "file":
                return _link_if_absent(fs, temp_path, location)
            return fs.rename(temp_path, location)
        finally:
            fs.delete(temp_path, False)


@contextmanager
def scratch_folder(
    spark: SparkSession, parent: str, keep_on_error: bool = False
) -> Iterator[str]:
    """Yield a unique temporary path under ``parent`` and delete it recursively on exit."""
    folder = f"{parent.rstrip('/')}/scratch-{uuid.uuid4().hex}"
    fs, location = _locate(spark, folder)
    try:
        yield folder
    except BaseException as error:
        if keep_on_error:
            error.add_note(f"the rows that were being written are kept in {folder}")
        else:
            fs.delete(location, True)
        raise
    fs.delete(location, True)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern, relative to ``folder``."""
    fs, location = _locate(spark, f"{literal(folder)}/{pattern}")
    paths = _get_java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
        fs.globStatus(location)
    )
    # Serialize the array as "{path,path}" to fetch all paths in a single Py4J call.
    joined_paths = _get_java_class(
        spark, "org.apache.commons.lang3.ArrayUtils"
    ).toString(paths)
    return sorted(
        f",{joined_paths[1:-1]}".split(f",{qualify_path(spark, folder)}/")[1:]
    )


def get_input_files(df: DataFrame) -> set[str]:
    """Return the same URIs as ``df.inputFiles()``, fetched in a single Py4J call."""
    files = df._jdf.inputFiles()
    joined_uris = _get_java_class(
        df.sparkSession, "org.apache.hadoop.util.StringUtils"
    ).join("\n", files)
    return set(joined_uris.split("\n")) - {""}


def has_match(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, location = _locate(spark, pattern)
    return len(fs.globStatus(location) or ()) > 0


def has_folder(spark: SparkSession, pattern: str) -> bool:
    """Return whether any directory matches a glob pattern, checking all matches in one JVM call."""
    fs, location = _locate(spark, pattern)
    if not (matches := fs.globStatus(location)):
        return False
    load_class = _get_java_class(spark, "java.lang.Class").forName
    method = load_class("org.apache.hadoop.fs.FileStatus").getMethod(
        "isDirectory", None
    )
    is_directory = _get_java_class(
        spark, "java.lang.invoke.MethodHandleProxies"
    ).asInterfaceInstance(
        load_class("org.apache.commons.collections4.Predicate"),
        _get_java_class(spark, "java.lang.invoke.MethodHandles")
        .publicLookup()
        .unreflect(method),
    )
    iterator_utils = _get_java_class(
        spark, "org.apache.commons.collections4.IteratorUtils"
    )
    return iterator_utils.matchesAny(
        iterator_utils.arrayIterator(matches), is_directory
    )


def folder_depth(spark: SparkSession, pattern: str) -> int:
    """Return the maximum subdirectory depth under the paths matching a glob pattern.

    Local paths use OS directory listings, which include entry types; Hadoop would stat each entry.
    """
    fs, location = _locate(spark, pattern)
    if _scheme(fs) == "file":
        directories = [
            match for match in fs.globStatus(location) or () if match.isDirectory()
        ]
        return max(
            (_depth_on_disk(d.getPath().toUri().getPath()) for d in directories),
            default=0,
        )
    depth = 0
    while has_folder(spark, pattern.rstrip("/") + "/*" * (depth + 1)):
        depth += 1
    return depth


def size_of(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a directory."""
    fs, location = _locate(spark, folder)
    return fs.getContentSummary(location).getLength()


def literal(path: str) -> str:
    """Escape glob metacharacters so that Spark readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _get_java_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)


def _locate(spark: SparkSession, path: str):
    location = _get_java_class(spark, "org.apache.hadoop.fs.Path")(path)
    fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getClass().getSimpleName() in ("LocalFileSystem", "ProxyLocalFileSystem"):
        # Skip checksum sidecar files so that metadata files can be edited by hand.
        fs = fs.getRawFileSystem()
    return fs, fs.makeQualified(location)


def _scheme(fs) -> str:
    return fs.getUri().getScheme()


def _depth_on_disk(folder: str) -> int:
    """Return a local directory's depth, treating a concurrently deleted directory as empty."""
    try:
        with os.scandir(folder) as entries:
            subdirs = [entry.path for entry in entries if entry.is_dir()]
    except FileNotFoundError:
        return 0
    return max((1 + _depth_on_disk(path) for path in subdirs), default=0)


def _write_and_close(stream, content: bytes) -> None:
    try:
        stream.write(content)
    finally:
        stream.close()


def _write_temp_file(fs, location, content: bytes):
    temp_path = location.suffix(f".{uuid.uuid4().hex}.draft")
    _write_and_close(fs.create(temp_path, False), content)
    return temp_path


def _atomic_replace(spark: SparkSession, fs, draft, location) -> None:
    """Replace a file via ``FileContext``, the only way to do so atomically on HDFS."""
    rename_enum = _get_java_class(spark, "org.apache.hadoop.fs.Options$Rename")
    options = spark.sparkContext._gateway.new_array(rename_enum, 1)
    options[0] = rename_enum.OVERWRITE
    context_class = _get_java_class(spark, "org.apache.hadoop.fs.FileContext")
    context_class.getFileContext(fs.getUri(), fs.getConf()).rename(
        draft, location, options
    )


def _link_if_absent(fs, draft, location) -> bool:
    """Hard-link a temp file into place, since a POSIX rename would silently overwrite the target."""
    try:
        os.link(draft.toUri().getPath(), location.toUri().getPath())
    except FileExistsError:
        return False
    except OSError as error:
        if error.errno not in _LINK_UNSUPPORTED_ERRNOS:
            raise
        return fs.rename(draft, location)
    return True


def _put_if_absent(fs, location, content: bytes) -> bool:
    try:
        _write_and_close(
            fs.createFile(location)
            .overwrite(False)
            .opt(_CONDITIONAL_PUT, True)
            .build(),
            content,
        )
    except Py4JJavaError as error:
        if (
            error.java_exception.getClass().getSimpleName()
            in _WRITE_CONFLICT_EXCEPTIONS
        ):
            return False
        raise
    return True
