"""Customer analysis: RFM scores, cohort retention, segment migration and identity resolution."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    lit,
    months_between,
    nullif,
    trim,
    when,
)

from tillwright.functions.columns import null_as_false, null_as_zero, percent
from tillwright.functions.dates import (
    midnight,
    format_year_month,
    utc_day,
    utc_month,
    in_date_range,
)
from tillwright.functions.money import money_sum, to_rounded_cents
from tillwright.functions.text import ascii_lower
from tillwright.operators.components import component_roots
from tillwright.operators.filters import clean_sales
from tillwright.operators.joins import join_many_to_one, stack
from tillwright.operators.ordered import with_preceding_aggregates
from tillwright.operators.reports import value_segment
from tillwright.session import checkpoint_dataframe

INACTIVE = "Inactive"


def purchase_profiles(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's recency in days, frequency and total spend from clean sales before ``as_of``."""
    return (
        clean_sales(sales, "customer_id")
        .filter(col("date") < midnight(as_of))
        .groupBy("customer_id")
        .agg(
            datediff(lit(as_of), F.max(utc_day("date"))).alias("recency_days"),
            count("*").alias("frequency"),
            money_sum("total_amount").alias("total_spent"),
        )
    )


def customer_rfm(sales: DataFrame, as_of: date, num_buckets: int = 5) -> DataFrame:
    """Assign RFM scores from 1 to ``num_buckets`` based on the share of customers who rank strictly lower.

    Exact quantile thresholds are computed from histograms, which avoids sorting the customers and gives
    tied values the same score.
    """
    profiles = checkpoint_dataframe(purchase_profiles(sales, as_of))
    metrics = {
        "r_score": -col("recency_days"),
        "f_score": col("frequency"),
        "m_score": to_rounded_cents("total_spent"),
    }
    values = profiles.select(
        *[metric.cast("double").alias(score) for score, metric in metrics.items()]
    )
    histogram = (
        values.unpivot([], list(metrics), "score", "merit")
        .groupBy("score", "merit")
        .count()
    )
    ranked = with_preceding_aggregates(
        histogram, ["score"], ["merit"], totals={"worse": col("count")}
    )
    customer_count = profiles.count()

    def quantile_threshold(score: str, quantile: int) -> Column:
        reaches_quantile = (col("score") == score) & (
            col("worse") * num_buckets >= quantile * customer_count
        )
        return F.min(when(reaches_quantile, col("merit")))

    quantiles = range(1, num_buckets)
    thresholds = ranked.agg(
        *[
            array(*[quantile_threshold(score, q) for q in quantiles])
            for score in metrics
        ]
    ).first()
    scores = {
        score: sum(
            (null_as_false(metric >= lit(cutoff)).cast("int") for cutoff in cutoffs),
            lit(1),
        )
        for (score, metric), cutoffs in zip(metrics.items(), thresholds)
    }
    return profiles.withColumns(scores)


def cohort_retention(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Compute active customers, retention and revenue by registration month and months since registration."""
    registered = customers.filter(col("registration_date").isNotNull())
    cohort_members = registered.select(
        "customer_id", utc_month("registration_date").alias("cohort")
    )
    cohort_sizes = cohort_members.groupBy("cohort").agg(count("*").alias("cohort_size"))
    monthly_spend = (
        clean_sales(sales, "date")
        .groupBy("customer_id", utc_month("date").alias("month"))
        .agg(money_sum("total_amount").alias("spend"))
    )
    cohort_activity = (
        monthly_spend.join(cohort_members, "customer_id")
        .filter(col("month") >= col("cohort"))
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_customers"), money_sum("spend").alias("revenue"))
    )
    return cohort_activity.join(cohort_sizes, "cohort").select(
        format_year_month("cohort").alias("cohort"),
        months_between("month", "cohort").cast("int").alias("month_offset"),
        "cohort_size",
        "active_customers",
        percent("active_customers", "cohort_size").alias("retention_pct"),
        "revenue",
    )


def segment_migration(sales: DataFrame, from_year: int, to_year: int) -> DataFrame:
    """Compute customer counts and revenue for each value segment transition between two years."""
    years = {"from": from_year, "to": to_year}
    in_year = {
        period: in_date_range("date", date(year, 1, 1), date(year + 1, 1, 1))
        for period, year in years.items()
    }
    spend = (
        clean_sales(sales, "customer_id")
        .filter(in_year["from"] | in_year["to"])
        .groupBy("customer_id")
        .agg(
            *[
                money_sum("total_amount", in_year[period]).alias(period)
                for period in years
            ]
        )
    )
    segments = [
        when(col(period).isNull(), INACTIVE)
        .otherwise(value_segment(period))
        .alias(f"{period}_segment")
        for period in years
    ]
    revenue = [
        null_as_zero(money_sum(period)).alias(f"{period}_revenue") for period in years
    ]
    return spend.groupBy(*segments).agg(count("*").alias("customer_count"), *revenue)


def customer_identity_groups(*tables: DataFrame) -> DataFrame:
    """Group customer ids linked directly or transitively by email, using the minimum id as the group id.

    Email matching ignores surrounding spaces and ASCII case. Each id is linked only to the minimum id for its
    email, so a placeholder shared by millions of accounts produces one edge per id rather than one per pair.
    """
    email = nullif(ascii_lower(trim("email")), lit("")).alias("email")
    accounts = stack(table.select("customer_id", email) for table in tables).filter(
        col("customer_id").isNotNull()
    )
    email_groups = accounts.groupBy("email").agg(
        F.min("customer_id").alias("first_id"), count("*").alias("accounts")
    )
    shared_emails = email_groups.filter(
        col("email").isNotNull() & (col("accounts") > 1)
    )
    members = component_roots(
        join_many_to_one(accounts, shared_emails, ["email"]).select(
            "customer_id", "first_id"
        )
    )

    group_sizes = members.groupBy("root").agg((count("*") + 1).alias("size"))
    grouped = join_many_to_one(members, group_sizes, ["root"]).unionByName(
        group_sizes.withColumn("node", col("root"))
    )
    customer_ids = accounts.select("customer_id").distinct()
    return customer_ids.join(grouped, col("customer_id") == col("node"), "left").select(
        "customer_id",
        coalesce("root", "customer_id").alias("group_id"),
        coalesce("size", lit(1)).alias("group_size"),
    )
