"""Utilities for any Hadoop-compatible file system, limited to metadata and small payloads."""

import json
import logging
import os
import re
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)


def join(folder: str, *names: str) -> str:
    """Join path segments onto a folder path."""
    return "/".join([folder.rstrip("/"), *names])


def escape_glob(path: str) -> str:
    """Escape wildcard characters, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including the file system scheme Spark would use."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def split(spark: SparkSession, path: str) -> tuple[str, str]:
    """Split a path into its fully qualified parent folder and base name."""
    folder, _, name = qualify_path(spark, path).rpartition("/")
    return folder + "/", name


def local_path(spark: SparkSession, path: str) -> str | None:
    """Return the local POSIX path, or None if there is none or JVM file names are not UTF-8."""
    fs, hadoop_path = _resolve(spark, path)
    uri = fs.makeQualified(hadoop_path).toUri()
    is_local = uri.getScheme() == "file" and os.name == "posix"
    return uri.getPath() if is_local and _file_name_encoding(spark) == "UTF-8" else None


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or folder exists."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.exists(hadoop_path)


def list_entries(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    fs, hadoop_path = _resolve(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def list_visible_entries(spark: SparkSession, folder: str) -> list[str]:
    """Like ``list_entries``, but exclude names that Spark readers treat as hidden."""
    return [
        name for name in list_entries(spark, folder) if not name.startswith((".", "_"))
    ]


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the recursive size of a folder, in bytes."""
    fs, hadoop_path = _resolve(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder. The target must not exist."""
    fs, target_path = _resolve(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(_hadoop_path(spark, source), target_path):
        raise OSError(f"could not move {source} to {target}")


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.createNewFile(hadoop_path)


def write_json(spark: SparkSession, path: str, value: object) -> None:
    """Write a small value, such as a list of file names, to a new JSON file."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.create(hadoop_path, False)) as stream:
        stream.write(json.dumps(value).encode())


def read_json(spark: SparkSession, path: str, default: Any = None) -> Any:
    """Read a small JSON file, returning ``default`` if it does not exist."""
    fs, hadoop_path = _resolve(spark, path)
    if not fs.exists(hadoop_path):
        return default
    with closing(fs.open(hadoop_path)) as stream:
        return json.loads(stream.readAllBytes())


def read_head(spark: SparkSession, path: str, size: int) -> bytes:
    """Read up to ``size`` bytes from the start of a file, for format detection."""
    fs, hadoop_path = _resolve(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readNBytes(size))


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents if they do not exist."""
    fs, hadoop_path = _resolve(spark, path)
    fs.mkdirs(hadoop_path)


def make_transient_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a unique folder that is deleted on application exit, leaving ``parent`` intact."""
    folder = join(parent, f"{prefix}-{uuid4().hex}")
    fs, hadoop_path = _resolve(spark, folder)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return folder


@contextmanager
def temporary_folder(spark: SparkSession, parent: str, prefix: str) -> Iterator[str]:
    """Yield a unique folder that is deleted on context exit, leaving ``parent`` intact."""
    folder = join(parent, f"{prefix}-{uuid4().hex}")
    cleanup = reserve_path(spark, folder)
    make_folder(spark, folder)
    try:
        yield folder
    finally:
        cleanup()


def reserve_path(spark: SparkSession, path: str) -> Callable[[], object]:
    """Check that a unique path is unused and return a callback that deletes it recursively."""
    fs, hadoop_path = _resolve(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    return lambda: fs.delete(hadoop_path, True)


def check_locale(spark: SparkSession, folder: str) -> None:
    """Warn about a non-UTF-8 locale for a local folder, or raise if it also has non-ASCII names.

    Without a UTF-8 locale, Java corrupts non-ASCII file names on write and skips them on read.
    """
    if os.name != "posix" or _file_name_encoding(spark) == "UTF-8":
        return
    fs, hadoop_path = _resolve(spark, folder)
    if fs.getScheme() == "file":
        message = f"accented names in {folder} need a UTF-8 locale; start Spark with LC_ALL=C.UTF-8"
        path = hadoop_path.toUri().getPath()
        if os.path.isdir(path) and not all(name.isascii() for name in os.listdir(path)):
            raise OSError(message)
        log.warning(message)


def _file_name_encoding(spark: SparkSession) -> str:
    return getattr(spark._jvm, "java.lang.System").getProperty("sun.jnu.encoding")


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)


def _resolve(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )
