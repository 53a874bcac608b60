"""Repeat purchase propensity scoring."""

from __future__ import annotations

import math
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    exp,
    inline,
    lit,
    log,
    log1p,
    percentile,
    struct,
    when,
)

from tillwright.functions.dates import midnight, utc_day
from tillwright.operators.filters import clean_sales
from tillwright.session import materialize, release_materialized

DAYS_PER_YEAR = 365

# History length is this quantile of customer tenure, so outlying old dates are ignored.
_HISTORY_QUANTILE = 0.9

_FEATURES = (
    "recency",
    "tenure",
    "idle_share",
    "visits",
    "recent_visits",
    "year_visits",
)

# Prior coefficients: the odds increase with the number of visits and the length of the label window,
# and decrease with the time since the last visit.
_PRIOR_WEIGHTS = {"visits": 1.0, "recency": -0.25, "exposure": 1.0}
_PRIOR_INTERCEPT = -1.0
_REG_PARAM = 0.001


def repeat_purchase_scores(
    sales: DataFrame, cutoff: date, horizon_days: int = 90
) -> DataFrame:
    """Return each customer's probability of a clean sale in the ``horizon_days`` from ``cutoff``, and the outcome.

    A logistic regression is trained on two earlier snapshots whose labels were known by ``cutoff``: the latest possible
    one, and the same day a year earlier to capture seasonality. If the history is shorter than two horizons, the latest
    snapshot is at its midpoint and has a shorter label window. Odds are assumed proportional to the window length,
    which holds for exponentially distributed purchase rates. Sales from ``cutoff`` on affect only ``bought_again``.
    """
    visits = materialize(
        clean_sales(sales, "customer_id")
        .filter(col("date") < midnight(cutoff + timedelta(horizon_days)))
        .groupBy(
            "customer_id", datediff(lit(cutoff), utc_day("date")).alias("days_before")
        )
        .agg(count("*").alias("orders"))
    )
    tenures = (
        visits.filter(col("days_before") > 0)
        .groupBy("customer_id")
        .agg(F.max("days_before").alias("days"))
    )
    history_days = tenures.agg(percentile("days", _HISTORY_QUANTILE)).first()[0] or 0
    latest_offset = max(1, min(horizon_days, int(history_days) // 2))

    snapshot_windows = sorted(
        {
            (0, horizon_days),
            (latest_offset, latest_offset),
            (max(DAYS_PER_YEAR, horizon_days), horizon_days),
        }
    )
    snapshots = array(
        *[
            _features_and_label(offset_days, label_days, horizon_days)
            for offset_days, label_days in snapshot_windows
        ]
    )
    customer_snapshots = visits.groupBy("customer_id").agg(snapshots.alias("at"))
    examples = materialize(
        customer_snapshots.select("customer_id", inline("at")).filter(
            col("past_orders") > 0
        )
    )
    release_materialized(visits)
    # Regularise more strongly towards the prior when extrapolating from a shorter label window.
    score = _fit_model(
        examples.filter(col("shift") > 0),
        _REG_PARAM * (horizon_days / latest_offset) ** 2,
    ).alias("score")
    return examples.filter(col("shift") == 0).select(
        "customer_id", "past_orders", "bought_again", score
    )


def _features_and_label(offset_days: int, label_days: int, horizon_days: int) -> Column:
    """Return an aggregate struct of a customer's features and label as of ``offset_days`` before the cutoff."""
    age_days = col("days_before") - offset_days
    recency = F.min(when(age_days > 0, age_days))
    tenure = F.max(when(age_days > 0, age_days))
    return struct(
        lit(offset_days).alias("shift"),
        F.sum(when(age_days > 0, col("orders"))).alias("past_orders"),
        bool_or(age_days.between(1 - label_days, 0)).alias("bought_again"),
        lit(math.log(label_days / horizon_days)).alias("exposure"),
        log(recency / horizon_days).alias("recency"),
        log(tenure / horizon_days).alias("tenure"),
        (recency / tenure).alias("idle_share"),
        log1p(count_if(age_days > 0)).alias("visits"),
        log1p(count_if(age_days.between(1, horizon_days))).alias("recent_visits"),
        log1p(count_if(age_days.between(1, DAYS_PER_YEAR))).alias("year_visits"),
    )


def _fit_model(examples: DataFrame, reg_param: float) -> Column:
    """Fit a logistic regression with the prior as offset, and return the predicted probability as an expression.

    Pseudo-observations labelled 0.5, one per feature, keep the fit near the prior when data is scarce or lacks variance.
    """
    prior = sum(
        (col(name) * weight for name, weight in _PRIOR_WEIGHTS.items()),
        _PRIOR_INTERCEPT,
    )
    labelled = examples.select(
        *_FEATURES,
        col("bought_again").cast("double").alias("label"),
        prior.alias("prior"),
    )
    pseudo_features = [
        (col("id") == index).cast("double") * 2 for index in range(len(_FEATURES))
    ]
    pseudo_observations = examples.sparkSession.range(
        len(_FEATURES) + 1, numPartitions=1
    ).select(*pseudo_features, lit(0.5), lit(0.0))
    training = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(labelled.union(pseudo_observations))
    model = GeneralizedLinearRegression(
        family="binomial", offsetCol="prior", regParam=reg_param
    ).fit(training)
    # Round the coefficients because their last digits depend on row order.
    intercept, *weights = (
        round(float(value), 6) for value in (model.intercept, *model.coefficients)
    )
    logit = sum(
        (col(name) * weight for name, weight in zip(_FEATURES, weights)),
        prior + intercept,
    )
    return 1 / (1 + exp(-logit))
