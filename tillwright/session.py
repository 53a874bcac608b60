"""Spark session defaults and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tillwright.sources import files

DEFAULT_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression triples the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Each application has a single user, so isolation is unnecessary, and per-session class loaders slow down codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}

SMALL_TASK_BYTES = 16 << 20

_MATERIALIZED_PATHS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    app_name: str = "tillwright",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Return a session with the library's defaults, overridden by ``settings``."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def using_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply SQL settings that Spark only supports per session, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def use_small_tasks(
    spark: SparkSession, min_partitions: int = 1
) -> AbstractContextManager[None]:
    """Temporarily cap task input at about :data:`SMALL_TASK_BYTES`, with at least ``min_partitions`` per shuffle.

    Spark sizes tasks by compressed bytes, which makes them far too large for steps that explode each row into many.
    """
    size_keys = (
        "spark.sql.files.maxPartitionBytes",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    )
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: min(parse_bytes(spark.conf.get(name)), SMALL_TASK_BYTES)
        for name in size_keys
    }
    settings["spark.sql.shuffle.partitions"] = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")), min_partitions
    )
    return using_settings(spark, {name: str(value) for name, value in settings.items()})


def get_shared_dir(spark: SparkSession) -> str:
    """Return the folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="tillwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique scratch path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` so that downstream steps see the same rows even if executors are lost."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back, as an alternative to :func:`checkpoint_dataframe`.

    Downstream steps get column pruning and accurate size statistics for join planning, which suits large
    intermediate results and loops. The table is deleted by :func:`release_materialized`, or otherwise when the
    application exits.
    """
    path = new_scratch_path(df.sparkSession, "stage")
    with eager_shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    # The write fails if the path already exists, so only the newly created directory can be deleted.
    fs, hadoop_path = files.get_fs_and_path(df.sparkSession, path)
    fs.deleteOnExit(hadoop_path)
    materialized_df = df.sparkSession.read.schema(df.schema).parquet(path)
    _MATERIALIZED_PATHS[materialized_df] = path
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the files of :func:`materialize` results that will not be read again. Other DataFrames are ignored."""
    for df in dfs:
        if path := _MATERIALIZED_PATHS.pop(df, None):
            fs, hadoop_path = files.get_fs_and_path(df.sparkSession, path)
            fs.cancelDeleteOnExit(hadoop_path)
            fs.delete(hadoop_path, True)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files as each write in this context finishes, instead of waiting for garbage collection."""
    return using_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )
