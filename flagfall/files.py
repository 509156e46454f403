"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timezone
from functools import cache, partial
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CORRUPT_FILE_ERRORS = ("ChecksumException", "EOFException")
_MOVE_THREADS = 16
_MOVES_PER_BATCH = 16


def join(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *filter(None, parts)])


def from_uri(uri: str) -> str:
    """Decode a file URI, such as ``_metadata.file_path``, and escape glob characters so it matches only that file."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


@cache
def _get_java_member(jvm, name: str, member: str | None = None):
    """Return a Java class or one of its static members. Cached because the lookup costs more than the call."""
    java_class = getattr(jvm, name)
    return getattr(java_class, member) if member else java_class


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_java_member(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its scheme, so it resolves identically on every node."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def is_same_path(spark: SparkSession, path: str, other: str) -> bool:
    return qualify_path(spark, path) == qualify_path(spark, other)


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def get_disk_usage(spark: SparkSession, folder: str) -> tuple[int, int]:
    """Return the number of files under a directory and their total size in bytes."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getFileCount(), summary.getLength()


def ensure_directory(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        fs.mkdirs(hadoop_path)


def finish_moves(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    """Rename each source to its target, skipping existing targets so that retries are idempotent.

    Renames block on file system I/O, so batches run concurrently, in no guaranteed order.
    No rename is still in progress when this function returns or raises.
    """
    batches = [
        moves[start : start + _MOVES_PER_BATCH]
        for start in range(0, len(moves), _MOVES_PER_BATCH)
    ]
    with ThreadPoolExecutor(_MOVE_THREADS) as pool:
        list(pool.map(partial(_move_sequentially, spark), batches))


def _move_sequentially(spark: SparkSession, moves: Sequence[tuple[str, str]]) -> None:
    fs = resolve_hadoop_path(spark, moves[0][0])[0]
    path_class = _get_java_member(spark._jvm, "org.apache.hadoop.fs.Path")
    for target_dir in {target.rpartition("/")[0] for _, target in moves}:
        fs.mkdirs(path_class(target_dir))
    for source, target in moves:
        target_path = path_class(target)
        if not fs.exists(target_path) and not fs.rename(
            path_class(source), target_path
        ):
            raise OSError(f"cannot move {source} to {target}")


def glob_paths(spark: SparkSession, root: str, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob, relative to ``root``, or an empty list if ``root`` does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, join(root, pattern))
    # Concatenate the paths in the JVM, because thousands of individual Py4J calls would take seconds.
    paths = _get_java_member(spark._jvm, "org.apache.hadoop.fs.FileUtil", "stat2Paths")(
        fs.globStatus(hadoop_path)
    )
    joined_paths = (
        _get_java_member(spark._jvm, "scala.Predef", "genericWrapArray")(
            paths
        ).mkString("\0")
        if paths
        else ""
    )
    depth = pattern.count("/") + 1
    return sorted(
        "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0") if path
    )


def read_bytes(spark: SparkSession, path: str) -> bytes | None:
    """Return the contents of a small file, or None if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str):
    """Parse a small JSON file, returning None if it is missing, truncated or corrupt."""
    try:
        return json.loads(read_bytes(spark, path) or b"null")
    except ValueError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in _CORRUPT_FILE_ERRORS:
            return None
        raise


def write_json(spark: SparkSession, path: str, value) -> None:
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    content = json.dumps(value).encode()
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def make_timestamp_label() -> str:
    """Return the current UTC time as a sortable label for directory names."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}"


class ManagedDirectory:
    """A newly created directory with a unique name. These are the only directories the library deletes.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.name = f"{label}-{uuid.uuid4().hex}"
        self.path = join(parent, self.name)
        self._system, self._hadoop_path = resolve_hadoop_path(spark, self.path)
        self._system.mkdirs(self._hadoop_path)

    def __enter__(self) -> ManagedDirectory:
        return self

    def __exit__(self, *_) -> None:
        self.remove()

    def remove(self) -> None:
        self._system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._hadoop_path)
