"""Shared streaming components: file stream sources and exactly-once micro-batch writes.

No job uses a watermark, because late rows must never be dropped. Each job keeps its checkpoint and its tables
in one directory, and writes every micro-batch under that batch's label, so replayed batches are skipped.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from functools import partial
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery
from pyspark.sql.types import StructType

from tillwright.functions.dates import utc_day
from tillwright.functions.money import money_sum
from tillwright.operators.joins import flag_matches
from tillwright.schemas import DATE, DOUBLE, LONG, TABLE_SCHEMAS, build_schema
from tillwright.session import checkpoint_dataframe, using_settings
from tillwright.sources import files
from tillwright.sources.clustered import write_clustered
from tillwright.sources.tables import Table, empty_dataframe, write_parquet

# Keep unbounded state on the executors' disks rather than on their heaps.
ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Every micro-batch commits every state partition, which is wasteful for low-cardinality keys like region or month.
# Partial aggregation still runs in the input partitions, before the shuffle.
SMALL_STATE_SETTINGS = {"spark.sql.shuffle.partitions": "4"}


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader for new files of any age. By default Spark ignores those a week older than the newest."""
    return spark.readStream.option("maxFileAge", "36500d")


def read_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read a Parquet directory, or a single Parquet file, as a stream."""
    # Spark accepts a single file only when its path is a glob pattern.
    path = path.rstrip("/")
    return (
        create_file_stream_reader(spark)
        .options(**options)
        .schema(schema)
        .parquet(f"{files.escape_glob(path[:-1])}[{path[-1]}]")
    )


def add_to_totals(totals: Table, deltas_df: DataFrame, label: str) -> None:
    """Add ``deltas_df`` to the running totals in a keyed table, upserting only the affected keys."""
    measures = [field for field in totals.schema if field.name not in totals.key]
    sums = [
        (money_sum if field.dataType == DOUBLE else F.sum)(field.name).alias(field.name)
        for field in measures
    ]
    existing_df = totals.read_matching(deltas_df, totals.key)
    totals.append(
        existing_df.unionByName(deltas_df).groupBy(*totals.key).agg(*sums), label
    )


class StreamJob(ABC):
    """Base class for streaming jobs that read rows with the ``source_table`` schema and write results to ``folder``."""

    source_table: ClassVar[str]
    interval_seconds: ClassVar[int] = 60
    settings: ClassVar[dict[str, str]] = {}

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder
        self._tables: list[Table] = []

    def start(
        self, source: str | DataFrame, interval_seconds: int | None = None
    ) -> StreamingQuery:
        """Start the query on a Parquet directory or any streaming DataFrame, with a processing-time trigger."""
        return self._start(
            source,
            processingTime=f"{interval_seconds or self.interval_seconds} seconds",
        )

    def catch_up(self, source: str | DataFrame) -> DataFrame:
        """Process all data that arrived since the last run, stop, and return the :meth:`result`."""
        self._start(source, availableNow=True).awaitTermination()
        return self.result()

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the stored result."""

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming query."""
        return stream_df

    @abstractmethod
    def store(self, batch_df: DataFrame, label: str) -> None:
        """Write one micro-batch of :meth:`transform` output to the job's tables."""

    def table(
        self,
        name: str,
        schema: StructType,
        key: Sequence[str] = (),
        is_sorted: bool = False,
    ) -> Table:
        """Declare a table that is read while the job runs, and so is compacted as micro-batches accumulate.

        ``is_sorted`` sorts it by key, which enables data skipping when a micro-batch reads it. Only the last
        micro-batch can be replayed, so older labels are not retained.
        """
        layout = partial(write_clustered, sort_by=key) if is_sorted else write_parquet
        self._tables.append(
            Table(
                self.spark, f"{self.folder}/{name}", schema, key, layout, kept_labels=1
            )
        )
        return self._tables[-1]

    def log(self, name: str, schema: StructType) -> Table:
        """Declare an append-only table that the job never compacts."""
        return Table(self.spark, f"{self.folder}/{name}", schema)

    def _start(self, source: str | DataFrame, **trigger: str | bool) -> StreamingQuery:
        stream_df = (
            read_stream(self.spark, source, TABLE_SCHEMAS[self.source_table])
            if isinstance(source, str)
            else source
        )
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode("update")
            .foreachBatch(self._process)
            .trigger(**trigger)
        )
        with using_settings(self.spark, self.settings):
            return writer.start(checkpointLocation=f"{self.folder}/checkpoint")

    def _process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store(batch_df, f"stream_{batch_id}")
        for table in self._tables:
            table.compact_if_due()


class AggregateJob(StreamJob):
    """A job whose :meth:`transform` aggregates by ``key``. Updated groups are upserted."""

    key: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.groups = self.table(
            "result",
            self.transform(
                empty_dataframe(spark, TABLE_SCHEMAS[self.source_table])
            ).schema,
            self.key,
        )

    def result(self) -> DataFrame:
        return self.groups.read()

    def store(self, batch_df: DataFrame, label: str) -> None:
        if self.groups.has_batch(label):
            # Spark commits the aggregation's state only if the replayed batch is computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.groups.append(batch_df, label)


class DeduplicatingJob(StreamJob):
    """A job that distinguishes new rows from duplicates, however late the duplicates arrive.

    Previously seen IDs are stored in a table, since streaming state would have to hold them forever. Duplicates
    share the same event time, so a micro-batch looks up only the days that it contains.
    """

    id_column: ClassVar[str]
    time_column: ClassVar[str]
    remembered: ClassVar[StructType] = build_schema()

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.seen = self.table(
            "seen", build_schema(self.remembered, day=DATE, **{self.id_column: LONG})
        )

    @abstractmethod
    def apply(self, df: DataFrame, label: str) -> None:
        """Write a deduplicated micro-batch, which includes the ``day``, ``copies`` and ``is_new`` columns."""

    def seen_on_days_of(self, df: DataFrame) -> DataFrame:
        """Return the records seen in earlier micro-batches for the days present in ``df``."""
        if self.seen.location() is None:
            return self.seen.read()
        days = [day for (day,) in df.select("day").distinct().collect()]
        return self.seen.read().filter(col("day").isin(days))

    def store(self, batch_df: DataFrame, label: str) -> None:
        if self.seen.has_batch(label):
            return
        distinct_df = batch_df.groupBy(*batch_df.columns).agg(
            count("*").alias("copies")
        )
        df = checkpoint_dataframe(
            distinct_df.withColumns(
                {"day": utc_day(self.time_column), "is_new": lit(True)}
            )
        )
        if self.seen.location():
            flagged_df = flag_matches(
                df, self.seen_on_days_of(df), self.id_column, "was_seen"
            )
            df = checkpoint_dataframe(
                flagged_df.withColumn("is_new", ~col("was_seen")).drop("was_seen")
            )
        self.apply(df, label)
        # Write the seen IDs last, so that a replay after an interruption flags the same rows as new.
        self.seen.append(df.filter("is_new").sortWithinPartitions("day"), label)
