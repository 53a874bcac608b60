"""Product demand forecasting for the coming weeks."""

from __future__ import annotations

import math
import statistics
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    ceil,
    col,
    collect_list,
    concat,
    datediff,
    inline,
    lit,
    median,
    percentile,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from tillwright.functions.columns import null_as_zero
from tillwright.functions.dates import midnight, utc_day
from tillwright.operators.filters import clean_sales
from tillwright.session import materialize, release_materialized

PERIOD_DAYS = 28
PERIODS_PER_YEAR = 13

# Lookback windows, in periods, over which a product's share of all checkouts is measured.
LOOKBACK_WINDOWS = {"last_period": 1, "last_half_year": 6, "all_time": math.inf}

# The number of recent periods that are backtested to fit the weight of each lookback window.
TRAINING_PERIODS = 4

# Decile midpoints. The mean of these quantiles approximates the true mean but is robust to outliers.
_QUANTILES = [(decile + 0.5) / 10 for decile in range(10)]

# Weight of the global units-per-checkout prior, in periods of a product's own history.
_PRIOR_PERIODS = 3


def demand_forecast(sales: DataFrame, products: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each product's units for the 28 days from ``cutoff``, with actuals for that period and the previous one.

    The forecast is expected checkouts times units per checkout. Total checkouts follow last year's seasonality, and a
    product's share of the total is a weighted average of its short- and long-term shares, with weights fitted by
    regression. Units per checkout is a median across the product's periods. This makes the model independent of the
    unit of measure and robust to mistyped quantities and large numbers of duplicate rows.
    """
    # Period 0 starts at the cutoff, period 1 ends at it, and higher numbers are earlier periods.
    period = ceil(datediff(lit(cutoff), utc_day("date")) / PERIOD_DAYS).alias("period")
    checkouts = (
        clean_sales(sales, "product_id")
        .filter(
            (col("date") < midnight(cutoff + timedelta(PERIOD_DAYS)))
            & (col("quantity") > 0)
        )
        .groupBy("product_id", "customer_id", "date")
        .agg(F.sum("quantity").alias("units"))
    )
    robust_mean = aggregate(
        percentile("units", _QUANTILES), lit(0.0), lambda acc, x: acc + x
    ) / len(_QUANTILES)
    aggregations = (
        F.sum("units").alias("units"),
        F.count("*").alias("checkouts"),
        robust_mean.alias("typical"),
    )
    period_stats = materialize(
        checkouts.groupBy("product_id", period).agg(*aggregations)
    )

    is_past = col("period") > 0
    global_stats = (
        period_stats.filter(is_past)
        .groupBy("period")
        .agg(F.sum("checkouts"), median("typical"))
        .collect()
    )
    period_totals = {index: count for index, count, _ in global_stats}
    prior = statistics.median([units for _, _, units in global_stats] or [0.0])
    unit_samples = concat(
        collect_list(when(is_past, col("typical"))), lit([prior] * _PRIOR_PERIODS)
    )
    backtest_examples = [
        struct(
            _sum_over_periods("checkouts", index, index).alias("label"),
            *_checkout_estimates(period_totals, index, period_totals.get(index, 0)),
        )
        for index in range(1, TRAINING_PERIODS + 1)
    ]
    features = materialize(
        period_stats.groupBy("product_id").agg(
            _sum_over_periods("units", 1, 1).alias("previous_units"),
            _sum_over_periods("units", 0, 0).alias("actual_units"),
            sort_array(unit_samples)[shiftright(size(unit_samples), 1)].alias(
                "units_per_checkout"
            ),
            *_checkout_estimates(
                period_totals, 0, _forecast_total_checkouts(period_totals)
            ),
            array(*backtest_examples).alias("hindsight"),
        )
    )
    release_materialized(period_stats)
    weights = _fit_weights(features.select(inline("hindsight")))
    forecast = sum(
        col(name) * weight for name, weight in zip(LOOKBACK_WINDOWS, weights)
    ) * col("units_per_checkout")
    return products.join(features, "product_id", "left").select(
        "product_id",
        null_as_zero("previous_units").alias("previous_units"),
        null_as_zero("actual_units").alias("actual_units"),
        null_as_zero(forecast).alias("forecast_units"),
    )


def _sum_over_periods(column: str, first_period: int, last_period: float) -> Column:
    return null_as_zero(
        F.sum(when(col("period").between(first_period, last_period), col(column)))
    )


def _checkout_estimates(
    period_totals: dict[int, int], period: int, expected_total: float
) -> list[Column]:
    """Return aggregates that estimate a product's checkouts in ``period`` from its share in each lookback window."""
    estimates = []
    for name, lookback in LOOKBACK_WINDOWS.items():
        window_total = sum(
            count
            for index, count in period_totals.items()
            if period < index <= period + lookback
        )
        scale = expected_total / window_total if window_total else 0.0
        estimates.append(
            (
                _sum_over_periods("checkouts", period + 1, period + lookback) * scale
            ).alias(name)
        )
    return estimates


def _forecast_total_checkouts(period_totals: dict[int, int]) -> float:
    """Scale the last period's checkouts by last year's seasonal change, if the history goes back far enough."""
    year_ago, year_ago_lag1, year_ago_lag2 = (
        period_totals.get(PERIODS_PER_YEAR + lag) for lag in range(3)
    )
    return period_totals.get(1, 0) * (
        year_ago / year_ago_lag1
        if year_ago and year_ago_lag1 and year_ago_lag2
        else 1.0
    )


def _fit_weights(examples: DataFrame) -> list[float]:
    """Fit a weight per lookback window. High-volume products are down-weighted, as larger counts vary more."""
    mean_estimate = sum(map(col, LOOKBACK_WINDOWS)) / len(LOOKBACK_WINDOWS)
    weighted = examples.filter(mean_estimate > 0).withColumn(
        "weight", 1 / (mean_estimate + 1)
    )
    uniform_weights = [1 / len(LOOKBACK_WINDOWS)] * len(LOOKBACK_WINDOWS)
    if weighted.filter(col("label") > 0).isEmpty():
        return uniform_weights
    training = VectorAssembler(
        inputCols=list(LOOKBACK_WINDOWS), outputCol="features"
    ).transform(weighted)
    regression = LinearRegression(
        weightCol="weight", fitIntercept=False, solver="normal"
    )
    # With a short history the windows are nearly collinear and may get offsetting coefficients, so negative
    # weights are clipped to zero. Weights are rounded because their last digits depend on row order.
    weights = [
        max(round(float(weight), 6), 0.0)
        for weight in regression.fit(training).coefficients
    ]
    return (
        [weight / sum(weights) for weight in weights]
        if any(weights)
        else uniform_weights
    )
