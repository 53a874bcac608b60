"""File and directory operations on any file system Spark is configured for. None of them delete data."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Spark skips names that start with an underscore, so uncommitted output is invisible to readers.
STAGING_PREFIX = "_staging-"


def get_fs_and_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified ``path``, including its file system scheme."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?{}\[\]]", r"\\\g<0>", path)


def _matches(spark: SparkSession, folder: str, pattern: str) -> Sequence[JavaObject]:
    fs, glob_path = get_fs_and_path(spark, f"{escape_glob(folder)}/{pattern}")
    return fs.globStatus(glob_path) or ()


def list_names(spark: SparkSession, folder: str, pattern: str = "*") -> list[str]:
    """Return the sorted names in ``folder`` matching a glob ``pattern``, or an empty list if ``folder`` is missing."""
    return [status.getPath().getName() for status in _matches(spark, folder, pattern)]


def find_last_path(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the full path of the last match of a glob ``pattern`` under ``folder``, or None."""
    statuses = _matches(spark, folder, pattern)
    return statuses[-1].getPath().toString() if statuses else None


def count_names(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the names that :func:`list_names` would return, without fetching each one."""
    return len(_matches(spark, folder, pattern))


def find_last_name(spark: SparkSession, folder: str, pattern: str) -> str | None:
    """Return the last name that :func:`list_names` would return, without fetching the others."""
    path = find_last_path(spark, folder, pattern)
    return path and posixpath.basename(path)


def get_size_bytes(spark: SparkSession, path: str) -> int:
    """Return the total size in bytes of the file or directory tree at ``path``."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def raise_if_exists(spark: SparkSession, path: str) -> None:
    """Raise ``FileExistsError`` if ``path`` exists."""
    if exists(spark, path):
        raise FileExistsError(f"{path} exists already")


def publish(spark: SparkSession, finished: str, target: str) -> None:
    """Rename the completed staging path ``finished`` to ``target``, which must not exist."""
    raise_if_exists(spark, target)
    fs, hadoop_path = get_fs_and_path(spark, target)
    if not fs.exists(parent := fs.makeQualified(hadoop_path).getParent()):
        fs.mkdirs(parent)
    if not fs.rename(get_fs_and_path(spark, finished)[1], hadoop_path):
        raise OSError(f"could not rename {finished} to {target}")


def new_staging_path(target: str) -> str:
    """Return a unique hidden path in the same directory as ``target``."""
    return posixpath.join(
        posixpath.dirname(target.rstrip("/")), STAGING_PREFIX + uuid.uuid4().hex
    )


@contextmanager
def staged(spark: SparkSession, target: str) -> Iterator[str]:
    """Yield a hidden staging path next to ``target``, and rename it to ``target`` if the block succeeds."""
    raise_if_exists(spark, target)
    staging_path = new_staging_path(target)
    yield staging_path
    publish(spark, staging_path, target)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file, such as a store's settings."""
    with staged(spark, path) as staging_path:
        fs, hadoop_path = get_fs_and_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(text.encode())


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small file written by :func:`write_text`."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()
