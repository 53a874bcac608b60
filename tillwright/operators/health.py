"""Service status, cluster health, outages and availability from the captured probes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillwright.functions.columns import all_of, any_of, percent
from tillwright.functions.dates import seconds_between, utc_day
from tillwright.operators.ordered import with_preceding_aggregates
from tillwright.operators.telemetry import latest_value
from tillwright.schemas import PROBE_ORDER_COLUMNS

# Cluster services and their possible statuses. A service is loading until its first probe.
SERVICES = ("hdfs", "yarn", "spark", "mongodb")
ONLINE = "online"
OFFLINE = "offline"
ERROR = "error"
LOADING = "loading"

SERIES_KEYS = ("cluster_id", "service")


def classify_probes(snapshots: DataFrame) -> DataFrame:
    """Classify each probe: a failed request is an error, HTTP 200 is online, and anything else is offline."""
    status = (
        when(col("failed"), ERROR)
        .when(col("http_status") == 200, ONLINE)
        .otherwise(OFFLINE)
    )
    return snapshots.select(
        "snapshot_id", "cluster_id", "ts", "service", status.alias("status")
    )


def service_status(snapshots: DataFrame) -> DataFrame:
    """Apply :func:`classify_probes` and deduplicate redelivered snapshots."""
    return classify_probes(snapshots).distinct()


def cluster_health(snapshots: DataFrame) -> DataFrame:
    """Return each cluster's latest status per service and its ``overall`` status.

    ``overall`` is online if all services are online, error if any has an error, and loading otherwise.
    This uses a single aggregation, so it also supports streaming DataFrames.
    """
    latest_statuses = [
        coalesce(
            latest_value(when(col("service") == service, col("status"))), lit(LOADING)
        ).alias(service)
        for service in SERVICES
    ]
    overall_status = (
        when(all_of(col(service) == ONLINE for service in SERVICES), ONLINE)
        .when(any_of(col(service) == ERROR for service in SERVICES), ERROR)
        .otherwise(LOADING)
    )
    return (
        classify_probes(snapshots)
        .groupBy("cluster_id")
        .agg(*latest_statuses)
        .withColumn("overall", overall_status)
    )


def service_outages(snapshots: DataFrame) -> DataFrame:
    """Return the start, recovery time and duration of each outage (consecutive non-online probes of a service).

    An outage's probes and its recovery probe share the same preceding online probe, which is the grouping key.
    """
    is_online = col("status") == ONLINE
    lag_exprs = {
        "was_online": is_online,
        "last_online": when(is_online, col("snapshot_id")),
    }
    probes = with_preceding_aggregates(
        service_status(snapshots), SERIES_KEYS, PROBE_ORDER_COLUMNS, latest=lag_exprs
    ).fillna(True, ["was_online"])
    return (
        probes.filter(~(is_online & col("was_online")))
        .groupBy(*SERIES_KEYS, "last_online")
        .agg(
            F.min(when(col("was_online"), col("snapshot_id"))).alias(
                "first_snapshot_id"
            ),
            F.min("ts").alias("started_at"),
            F.min(when(is_online, col("ts"))).alias("recovered_at"),
            count_if(~is_online).alias("probes"),
            count_if(col("status") == ERROR).alias("errors"),
        )
        .select(
            "first_snapshot_id",
            *SERIES_KEYS,
            "started_at",
            "recovered_at",
            "probes",
            "errors",
        )
        .withColumn("duration_seconds", seconds_between("started_at", "recovered_at"))
    )


def service_availability(snapshots: DataFrame) -> DataFrame:
    """Compute probe counts by status, availability and the longest probe gap per cluster, service and UTC day."""
    keys = [*SERIES_KEYS, "day"]
    statuses = service_status(snapshots).withColumn("day", utc_day("ts"))
    probes = with_preceding_aggregates(
        statuses, keys, PROBE_ORDER_COLUMNS, latest={"previous_ts": col("ts")}
    )
    counts = {
        status: count_if(col("status") == status) for status in (ONLINE, ERROR, OFFLINE)
    }
    return probes.groupBy(*keys).agg(
        F.count("*").alias("probes"),
        *[count.alias(f"{status}_probes") for status, count in counts.items()],
        percent(counts[ONLINE], F.count("*")).alias("availability_pct"),
        F.max(seconds_between("previous_ts", "ts")).alias("longest_gap_seconds"),
    )
