"""Streaming jobs that incrementally update sales metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from tillwright.functions.columns import null_as_false
from tillwright.functions.dates import HOUR, seconds_between, utc_floor
from tillwright.functions.money import (
    UNITS_TYPE,
    decompose_amount,
    exact_sum,
    money_sum,
)
from tillwright.operators.dashboard import month_totals, region_totals
from tillwright.operators.filters import clean_sales, completed_sales
from tillwright.operators.joins import with_category
from tillwright.operators.ordered import latest_per_key
from tillwright.operators.quality import has_negative, has_null
from tillwright.operators.reports import value_segment
from tillwright.operators.validation import is_valid
from tillwright.schemas import (
    ARRIVAL_ORDER,
    DATE,
    DOUBLE,
    INCOMING_SALES,
    INT,
    LONG,
    STRING,
    TIMESTAMP,
    build_schema,
)
from tillwright.session import checkpoint_dataframe
from tillwright.sources.tables import Table
from tillwright.streaming.base import (
    ROCKSDB_STATE_SETTINGS,
    SMALL_STATE_SETTINGS,
    AggregateJob,
    DeduplicatingJob,
    StreamJob,
    add_to_totals,
)

LATE_AFTER_SECONDS = 24 * HOUR

# Number of lowest sale IDs per micro-batch to read with point lookups; the rest are read in one range scan.
OLD_CORRECTIONS = 256


def is_late() -> Column:
    """Return whether a record was received more than a day after the sale. A null sale date is not late."""
    return null_as_false(seconds_between("date", "received_at") > LATE_AFTER_SECONDS)


class SalesByRegion(AggregateJob):
    """Aggregate sales by region for the dashboard."""

    source_table = "sales_data"
    key = ("region",)
    settings = SMALL_STATE_SETTINGS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return region_totals(stream_df)


class MonthlyTrends(AggregateJob):
    """Aggregate sales by month for the dashboard. A sale updates its event-time month however late it arrives."""

    source_table = "sales_data"
    key = ("year", "month")
    settings = SMALL_STATE_SETTINGS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return month_totals(stream_df)


class CustomerSegments(AggregateJob):
    """Compute each customer's spend and value segment from clean sales. State for idle customers never expires."""

    source_table = "sales_data"
    key = ("customer_id",)
    settings = ROCKSDB_STATE_SETTINGS

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return (
            clean_sales(stream_df)
            .groupBy("customer_id")
            .agg(
                count("*").alias("order_frequency"),
                money_sum("total_amount").alias("total_spent"),
                F.max("date").alias("last_sale_at"),
            )
            .withColumn("customer_segment", value_segment("total_spent"))
        )


class CategoryHourly(DeduplicatingJob):
    """Aggregate clean orders and revenue by hour and product category, routing late records to the ``late`` table.

    If ``products`` is a stored table, it is reloaded for each micro-batch to pick up catalogue changes.
    """

    source_table = "incoming_sales"
    id_column = "row_id"
    time_column = "received_at"

    def __init__(
        self, spark: SparkSession, folder: str, products: DataFrame | Table
    ) -> None:
        super().__init__(spark, folder)
        self.products = products
        self.late = self.log("late", INCOMING_SALES)
        hourly_schema = build_schema(
            hour_start=TIMESTAMP, category=STRING, order_count=LONG, revenue=DOUBLE
        )
        self.hours = self.table("result", hourly_schema, key=("hour_start", "category"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return clean_sales(stream_df, "date")

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        new_df = batch_df.filter("is_new")
        self.late.append(new_df.filter(is_late()), batch_label)
        products_df = (
            self.products.read() if isinstance(self.products, Table) else self.products
        )
        deltas_df = with_category(new_df.filter(~is_late()), products_df).select(
            utc_floor("date", HOUR).alias("hour_start"),
            "category",
            lit(1).alias("order_count"),
            col("total_amount").alias("revenue"),
        )
        add_to_totals(self.hours, deltas_df, batch_label)

    def result(self) -> DataFrame:
        return self.hours.read()


class QualityMonitor(DeduplicatingJob):
    """Count unique records, redeliveries, late records and records with null or negative values by arrival date."""

    source_table = "incoming_sales"
    id_column = "row_id"
    time_column = "received_at"

    _FAULTS = {
        "null_records": has_null,
        "negative_records": has_negative,
        "late_records": is_late,
    }

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        daily_schema = build_schema(
            day=DATE,
            total_records=LONG,
            redeliveries=LONG,
            **dict.fromkeys(self._FAULTS, LONG),
        )
        self.days = self.table("result", daily_schema, key=("day",))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(
            "row_id",
            "received_at",
            *[check().alias(name) for name, check in self._FAULTS.items()],
        )

    def apply(self, batch_df: DataFrame, batch_label: str) -> None:
        new_record_count = col("is_new").cast("bigint")
        deltas_df = batch_df.select(
            "day",
            new_record_count.alias("total_records"),
            (col("copies") - new_record_count).alias("redeliveries"),
            *[
                (col(name) & col("is_new")).cast("bigint").alias(name)
                for name in self._FAULTS
            ],
        )
        add_to_totals(self.days, deltas_df, batch_label)

    def result(self) -> DataFrame:
        return self.days.read()


class CorrectedRevenue(StreamJob):
    """Aggregate completed orders and revenue by region, using only the latest valid version of each sale.

    The ``current`` table stores those versions. A correction retracts the old version from the totals and adds the
    new one, so the totals are never recomputed. Exact arithmetic keeps them independent of batch boundaries.
    Versions are sorted by sale ID; each micro-batch uses point lookups for its lowest IDs and a range scan for the rest.
    """

    source_table = "incoming_sales"

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.current = self.table(
            "current", INCOMING_SALES, key=("sale_id",), is_sorted=True
        )
        totals_schema = build_schema(
            region=STRING, magnitude=INT, order_count=LONG, units=UNITS_TYPE
        )
        self.regions = self.table("result", totals_schema, key=("region", "magnitude"))

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_valid())

    def store(self, batch_df: DataFrame, batch_label: str) -> None:
        def compute_deltas(versions_df: DataFrame, sign: int) -> DataFrame:
            signed_df = completed_sales(versions_df).withColumn(
                "amount", col("total_amount") * sign
            )
            return signed_df.select(
                "region", lit(sign).alias("order_count"), *decompose_amount("amount")
            )

        upserts_df = checkpoint_dataframe(
            latest_per_key(batch_df, ["sale_id"], ARRIVAL_ORDER)
        )
        deltas_df = compute_deltas(upserts_df, 1)
        if self.current.location():
            previous_version = struct(
                struct(*ARRIVAL_ORDER).alias("arrival"),
                "region",
                "status",
                "total_amount",
            )
            existing_df = self.versions_of(upserts_df).select(
                "sale_id", previous_version.alias("before")
            )
            is_newer = col("before").isNull() | (
                struct(*ARRIVAL_ORDER) > col("before.arrival")
            )
            upserts_df = checkpoint_dataframe(
                upserts_df.join(existing_df, "sale_id", "left").filter(is_newer)
            )
            deltas_df = compute_deltas(upserts_df, 1).unionByName(
                compute_deltas(upserts_df.select("before.*"), -1)
            )
        add_to_totals(self.regions, deltas_df, batch_label)
        # Upsert last so that replaying an interrupted batch retracts the same versions.
        self.current.append(upserts_df, batch_label)

    def result(self) -> DataFrame:
        agg_exprs = F.sum("order_count").alias("order_count"), exact_sum().alias(
            "total_sales"
        )
        return (
            self.regions.read()
            .filter(col("order_count") > 0)
            .groupBy("region")
            .agg(*agg_exprs)
        )

    def versions_of(self, sales_df: DataFrame) -> DataFrame:
        """Return the current stored versions of the given sales."""
        return self.current.read_matching(sales_df, ["sale_id"], OLD_CORRECTIONS)
