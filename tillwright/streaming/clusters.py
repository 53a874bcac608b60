"""Streaming jobs that incrementally update cluster metrics from probes, which may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_max,
    array_min,
    array_union,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lit,
    size,
    struct,
    when,
    window,
)
from pyspark.sql.types import ArrayType

from tillwright.functions.columns import percent
from tillwright.functions.dates import MINUTE, utc_floor
from tillwright.operators.health import (
    LOADING,
    SERIES_KEYS,
    cluster_health,
    classify_probes,
)
from tillwright.operators.joins import null_safe_join
from tillwright.operators.ordered import with_preceding_aggregates
from tillwright.operators.telemetry import latest_usage
from tillwright.schemas import (
    DATE,
    LONG,
    PROBE_ORDER_COLUMNS,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillwright.session import checkpoint_dataframe
from tillwright.streaming.base import AggregateJob, DeduplicatingJob, add_to_totals

# Number of earliest days per micro-batch to read with point lookups; the rest are read in one range scan.
OLD_DAYS = 32


class ClusterHealth(AggregateJob):
    """Track the latest service statuses and overall health of each cluster."""

    source_table = "cluster_snapshots"
    interval_seconds = 30
    key = ("cluster_id",)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return cluster_health(stream_df)


class ClusterMetrics(AggregateJob):
    """Track the last known good capacity metrics for each service, retaining them when later probes fail."""

    source_table = "cluster_snapshots"
    key = SERIES_KEYS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return latest_usage(stream_df)


class ErrorRates(DeduplicatingJob):
    """Compute each cluster's probe failure rate over five-minute windows that slide every minute."""

    source_table = "cluster_snapshots"
    id_column = "snapshot_id"
    time_column = "ts"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        windows_schema = build_schema(
            cluster_id=LONG, window_start=TIMESTAMP, probes=LONG, errors=LONG
        )
        self.windows = self.table(
            "result", windows_schema, key=("window_start", "cluster_id")
        )

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("snapshot_id", "cluster_id", "ts", "failed")

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        minute_counts_df = (
            batch_df.filter("is_new")
            .groupBy("cluster_id", utc_floor("ts", MINUTE).alias("minute"))
            .agg(count("*").alias("probes"), count_if("failed").alias("errors"))
        )
        window_start = window("minute", "5 minutes", "1 minute")["start"].alias(
            "window_start"
        )
        add_to_totals(
            self.windows,
            minute_counts_df.select("cluster_id", window_start, "probes", "errors"),
            batch_label,
        )

    def result(self) -> DataFrame:
        return self.windows.read().withColumn("error_pct", percent("errors", "probes"))


class StatusChanges(DeduplicatingJob):
    """Maintain a status change log for each service. A late probe may insert, update or retract entries.

    A new probe affects only its own entry and that of the next probe. Adjacent probes either fall on the same day or
    are the first or last probe of the nearest probed day on either side, so the rest of the history is not scanned.
    """

    source_table = "cluster_snapshots"
    interval_seconds = 30
    id_column = "snapshot_id"
    time_column = "ts"
    remembered = build_schema(
        cluster_id=LONG, service=STRING, ts=TIMESTAMP, status=STRING
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        probe_schema = build_schema(ts=TIMESTAMP, snapshot_id=LONG, status=STRING)
        day_bounds_schema = build_schema(
            cluster_id=LONG,
            service=STRING,
            day=DATE,
            first=probe_schema,
            last=probe_schema,
        )
        self.day_ends = self.table(
            "day_ends", day_bounds_schema, key=("day", *SERIES_KEYS), is_sorted=True
        )
        calendars_schema = build_schema(
            cluster_id=LONG, service=STRING, days=ArrayType(DATE)
        )
        self.calendars = self.table("calendars", calendars_schema, key=SERIES_KEYS)
        entries_schema = build_schema(
            snapshot_id=LONG,
            cluster_id=LONG,
            service=STRING,
            ts=TIMESTAMP,
            old_status=STRING,
            new_status=STRING,
        )
        self.entries = self.table("result", entries_schema, key=("snapshot_id",))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return classify_probes(stream_df)

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        new_df = batch_df.filter("is_new").select(*self.seen.schema.names)
        series_day_keys = self.day_ends.key
        same_day_df = null_safe_join(
            self.seen_on_days_of(new_df),
            new_df.select(*series_day_keys).distinct(),
            series_day_keys,
            "left_semi",
        )
        new_days_df = new_df.groupBy(*SERIES_KEYS).agg(
            collect_set("day").alias("new_days")
        )
        calendars_df = checkpoint_dataframe(
            null_safe_join(
                new_days_df,
                self.calendars.read_matching(new_df, SERIES_KEYS),
                SERIES_KEYS,
                "left",
            )
        )
        adjacent_days_df = self.day_ends.read_matching(
            _find_adjacent_days(calendars_df), series_day_keys, stragglers=OLD_DAYS
        )
        neighbours_df = same_day_df.unionByName(
            adjacent_days_df.select(*series_day_keys, inline(array("first", "last")))
        )

        is_new = col("is_new")
        timeline_df = new_df.withColumn("is_new", lit(True)).unionByName(
            neighbours_df.distinct().withColumn("is_new", lit(False))
        )
        lagged_df = with_preceding_aggregates(
            timeline_df,
            SERIES_KEYS,
            PROBE_ORDER_COLUMNS,
            latest={"old_status": col("status"), "after_new": is_new},
        )
        entries_df = lagged_df.fillna(LOADING, ["old_status"]).withColumnRenamed(
            "status", "new_status"
        )
        # Rewrite an existing probe's entry even if it is no longer a status change, to retract the previous entry.
        is_affected = when(is_new, col("old_status") != col("new_status")).otherwise(
            col("after_new")
        )
        self.entries.append(entries_df.filter(is_affected), batch_label)

        probe_struct = struct(*PROBE_ORDER_COLUMNS, "status")
        probes_by_day = same_day_df.unionByName(new_df).groupBy(*series_day_keys)
        self.day_ends.append(
            probes_by_day.agg(
                F.min(probe_struct).alias("first"), F.max(probe_struct).alias("last")
            ),
            batch_label,
        )
        existing_days = coalesce("days", array())
        changed_calendars_df = calendars_df.filter(
            size(array_except("new_days", existing_days)) > 0
        )
        self.calendars.append(
            changed_calendars_df.withColumn(
                "days", array_union(existing_days, "new_days")
            ),
            batch_label,
        )

    def result(self) -> DataFrame:
        return self.entries.read().filter(col("old_status") != col("new_status"))


def _find_adjacent_days(calendars_df: DataFrame) -> DataFrame:
    """Return the nearest earlier and later dates in ``days`` for each date in a series' ``new_days``."""
    new_day = col("new_day")
    previous_day = array_max(F.filter("days", lambda day: day < new_day))
    next_day = array_min(F.filter("days", lambda day: day > new_day))
    exploded_df = calendars_df.withColumn("new_day", explode("new_days"))
    return exploded_df.select(
        *SERIES_KEYS, explode(array_compact(array(previous_day, next_day))).alias("day")
    )
