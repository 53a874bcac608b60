"""Tests that compare sketches with exact results and evaluate trained models on held-out sales."""

import math
from collections import defaultdict
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    datediff,
    expr,
    lit,
    sort_array,
    xxhash64,
)

from tests.compare import assert_rows_equal, stages_run
from tests.rows import (
    NAN,
    parse_timestamp,
    make_df,
    make_snapshot,
    make_snapshots_df,
    make_sale,
    make_sales_df,
    make_storage_payload,
)
from tillwright.functions.dates import midnight
from tillwright.models import recommendations
from tillwright.models.capacity import capacity_forecast, telemetry_anomaly_scores
from tillwright.models.customer_clusters import customer_clusters
from tillwright.models.demand import demand_forecast
from tillwright.models.recommendations import (
    SIGNIFICANCE_Z_SCORE,
    POPULARITY_PURCHASES,
    POPULARITY_WEIGHT,
    product_recommendations,
)
from tillwright.models.repeat_purchase import repeat_purchase_scores
from tillwright.operators import sketches
from tillwright.operators.filters import clean_sales
from tillwright.plans import telemetry
from tillwright.plans.analytics import AS_OF, CUTOFF
from tillwright.schemas import PRODUCTS
from tillwright.sources.collections import read_table

YEAR_MONTH = "date_format(date, 'yyyy-MM') AS year_month"


@pytest.fixture(scope="module")
def sales(spark, small_data):
    edge_cases = [
        make_sale(
            customer_id="",
            product_id="P001",
            quantity=2**31 - 1,
            date=parse_timestamp("2025-09-30 23:59:59.999999"),
        ),
        make_sale(
            customer_id="",
            product_id="P002",
            quantity=None,
            date=parse_timestamp("2025-10-01"),
        ),
        make_sale(customer_id=None, region=None, date=None),
        make_sale(product_id=None, total_amount=NAN),
    ]
    return read_table(spark, small_data, "sales_data").union(
        make_sales_df(spark, *edge_cases, *edge_cases)
    )


@pytest.fixture(scope="module")
def products(spark, small_data):
    return read_table(spark, small_data, "product_data")


@pytest.fixture(scope="module")
def clean(sales):
    """Return the cleaned sales as a pandas DataFrame, with ``day`` as the offset in days from the cutoff."""
    return (
        clean_sales(sales).withColumn("day", datediff("date", lit(CUTOFF))).toPandas()
    )


@pytest.fixture(scope="module")
def past(sales):
    return sales.where(col("date") < midnight(CUTOFF)).repartition(5)


@pytest.fixture(scope="module")
def busy_month(spark):
    """Return one month of sales with far more distinct customers, products and amounts than any sketch can hold."""
    return spark.range(300_000, numPartitions=7).selectExpr(
        "concat('C', id % 120000) AS customer_id",
        "CASE WHEN id % 1000 < 10 THEN 'enough' WHEN id % 1000 < 17 THEN 'too few' ELSE string(id) END AS product_id",
        "exp(pmod(hash(id), 100000) / 1e4) AS total_amount",
        "TIMESTAMP '2030-01-01' AS date",
        "if(id % 7 < 3, 'North', NULL) AS region",
        "'completed' AS status",
    )


def test_approx_percentiles_are_within_rank_error_bound(sales, busy_month):
    all_sales = sales.unionByName(busy_month, allowMissingColumns=True)
    groups = (
        clean_sales(all_sales)
        .groupBy(expr(YEAR_MONTH), "region")
        .agg(sort_array(collect_list("total_amount")))
    )
    amounts = {
        (month, region): np.array(values) for month, region, values in groups.collect()
    }
    estimates = sketches.approx_amount_percentiles(all_sales).collect()
    assert len(estimates) == len(amounts)
    for row in estimates:
        values = amounts[row.year_month, row.region]
        assert (row.order_count, row.min_amount, row.max_amount) == (
            len(values),
            values[0],
            values[-1],
        )
        for name, quantile in sketches.PERCENTILES.items():
            ranks = np.flatnonzero(values == row[name]) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_approx_best_sellers_has_no_false_negatives(sales, busy_month):
    all_sales = sales.unionByName(busy_month, allowMissingColumns=True)
    exact = (
        clean_sales(all_sales, "product_id", "date")
        .groupBy(expr(YEAR_MONTH), "product_id")
        .count()
        .toPandas()
    )
    exact["orders"] = exact.groupby("year_month")["count"].transform("sum")
    merged = exact.merge(
        sketches.approx_best_sellers(all_sales).toPandas(), how="outer"
    )
    reported = merged[merged.approx_orders.notna()]
    omitted = merged[merged.approx_orders.isna()]
    assert (omitted["count"] * 100 < omitted.orders).all()
    assert (reported["count"] >= 0.008 * reported.orders).all() and (
        reported.month_orders == reported.orders
    ).all()
    assert (
        (reported.approx_orders - reported["count"]).abs() <= 0.002 * reported.orders
    ).all()


def test_clusters_are_converged_reproducible_and_beat_spend_quintiles(sales):
    clustered = customer_clusters(sales, AS_OF)
    assert_rows_equal(customer_clusters(sales.repartition(5), AS_OF), clustered)
    customers = clustered.toPandas()
    features = np.log(customers[["frequency", "total_spent", "recency_days"]])
    features = (features - features.mean()) / features.std(ddof=0)

    def compute_inertia(labels):
        return (
            ((features - features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = features.groupby(customers.cluster).mean().to_numpy()
    nearest_cluster = (
        ((features.to_numpy()[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
    )
    assert sorted(customers.cluster.unique()) == [0, 1, 2, 3, 4]
    assert (nearest_cluster == customers.cluster).mean() >= 0.95
    assert compute_inertia(customers.cluster) < compute_inertia(
        pd.qcut(customers.total_spent, 5, labels=False)
    )


def test_identical_customers_can_be_clustered(spark):
    clustered = customer_clusters(
        make_sales_df(spark, *[make_sale(customer_id=name) for name in "abc"]), AS_OF
    )
    assert [0 <= row.cluster <= 4 for row in clustered.collect()] == [True] * 3


def roc_auc(scores, labels):
    positives = labels.sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * (~labels).sum()
    )


def test_repeat_purchase_scores_beat_baselines_without_data_leakage(sales, past, clean):
    scored = (
        repeat_purchase_scores(sales, CUTOFF)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    history = clean[clean.day < 0].groupby("customer_id")
    assert scored.past_orders.equals(history.size())
    assert (
        scored.bought_again
        == scored.index.isin(clean.customer_id[clean.day.between(0, 89)])
    ).all()
    assert scored.score.between(0, 1).all()
    assert (
        (scored.score - scored.bought_again) ** 2
    ).mean() < 0.9 * scored.bought_again.var(ddof=0)
    recency_auc = roc_auc(history.date.max(), scored.bought_again)
    assert roc_auc(scored.score, scored.bought_again) > recency_auc
    past_only_scored = (
        repeat_purchase_scores(past, CUTOFF)
        .toPandas()
        .set_index("customer_id")
        .sort_index()
    )
    assert past_only_scored.score.equals(scored.score)


def test_repeat_purchase_scores_beat_baselines_with_history_shorter_than_horizon(
    spark, medium_data
):
    recent_sales = read_table(spark, medium_data, "sales_data").where(
        col("date") >= midnight(CUTOFF - timedelta(88))
    )
    last_sales = (
        clean_sales(recent_sales)
        .where(col("date") < midnight(CUTOFF))
        .groupBy("customer_id")
        .agg(F.max("date"))
    )
    scored = (
        repeat_purchase_scores(recent_sales, CUTOFF)
        .join(last_sales, "customer_id")
        .toPandas()
    )
    assert len(scored) > 1000
    assert (
        (scored.score - scored.bought_again) ** 2
    ).mean() < 0.95 * scored.bought_again.var(ddof=0)
    recency_auc = roc_auc(scored["max(date)"], scored.bought_again)
    assert roc_auc(scored.score, scored.bought_again) > recency_auc


def test_demand_forecast_scales_linearly_with_quantity(sales, products):
    typical_sales = sales.where(col("quantity").between(1, 1000))
    unscaled, scaled = (
        demand_forecast(df, products, CUTOFF)
        .toPandas()
        .set_index("product_id")
        .sort_index()
        for df in (
            typical_sales,
            typical_sales.withColumn("quantity", col("quantity") * 500),
        )
    )
    assert np.allclose(scaled, unscaled * 500)
    assert (scaled.forecast_units - scaled.actual_units).abs().sum() < (
        scaled.previous_units - scaled.actual_units
    ).abs().sum()


def test_demand_forecast_beats_previous_period_baseline_without_data_leakage(
    sales, past, products, clean
):
    forecast = (
        demand_forecast(sales, products, CUTOFF)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    for column, day_range in {
        "previous_units": (-28, -1),
        "actual_units": (0, 27),
    }.items():
        units = (
            clean[clean.day.between(*day_range) & (clean.quantity > 0)]
            .groupby("product_id")
            .quantity.sum()
        )
        assert (forecast[column] == units.reindex(forecast.index, fill_value=0)).all()
    assert (
        len(forecast) == products.count()
        and forecast.forecast_units.between(0, 1e4).all()
    )
    inliers = forecast[forecast.previous_units < 1e6]
    errors = (
        inliers[["forecast_units", "previous_units"]]
        .sub(inliers.actual_units, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_units < 0.9 * errors.previous_units
    past_only_forecast = (
        demand_forecast(past, products, CUTOFF)
        .toPandas()
        .set_index("product_id")
        .sort_index()
    )
    assert past_only_forecast.forecast_units.equals(forecast.forecast_units)


def test_demand_forecast_is_robust_to_duplicate_rows(spark, sales, products):
    duplicates = make_sales_df(
        spark,
        *[make_sale(product_id="P123", date=parse_timestamp("2025-08-20"))] * 15_000,
    )
    baseline, with_duplicates = (
        demand_forecast(df, products, CUTOFF)
        .toPandas()
        .set_index("product_id")
        .forecast_units
        for df in (sales, sales.union(duplicates))
    )
    assert (with_duplicates - baseline).abs().sum() < 0.05 * baseline.sum()


def test_models_handle_uniform_purchase_history(spark):
    customers_per_day = {"2025-06-20": 40, "2025-08-20": 20}
    rows = [
        make_sale(
            customer_id=f"C{n}", product_id=f"P{n % 2}", date=parse_timestamp(day)
        )
        for day in customers_per_day
        for n in range(customers_per_day[day])
    ]
    sales = make_sales_df(spark, *rows)
    products = make_df(spark, PRODUCTS, [{"product_id": f"P{n}"} for n in range(3)])
    assert (
        repeat_purchase_scores(sales, CUTOFF).where("score BETWEEN 0 AND 1").count()
        == 40
    )
    assert (
        demand_forecast(sales, products, CUTOFF)
        .where("forecast_units BETWEEN 0 AND 40")
        .count()
        == 3
    )


def test_recommendations_beat_popularity_baseline_without_data_leakage(
    sales, past, products, clean
):
    valid_sales = clean[clean.product_id.isin(products.toPandas().product_id)].dropna(
        subset=["customer_id", "date"]
    )
    history = valid_sales[valid_sales.day < 0].drop_duplicates(
        ["customer_id", "product_id"]
    )
    purchased = history.groupby("customer_id").product_id.agg(set)
    held_out = defaultdict(
        set,
        valid_sales[valid_sales.day >= 0].groupby("customer_id").product_id.agg(set),
    )
    popular = list(
        history.groupby("product_id")
        .size()
        .sort_values(ascending=False, kind="stable")
        .index
    )

    recommended = product_recommendations(sales, products, CUTOFF)
    by_customer = (
        recommended.toPandas()
        .sort_values(["customer_id", "position"])
        .groupby("customer_id")
        .agg(list)
    )
    assert by_customer.index.equals(purchased.index)
    hits = baseline_hits = 0
    for customer, positions, product_ids, scores in by_customer.itertuples():
        candidates = [
            product for product in popular if product not in purchased[customer]
        ]
        assert positions == [1, 2, 3, 4, 5][: len(candidates)] and scores == sorted(
            scores, reverse=True
        )
        assert len(set(product_ids) & set(candidates)) == len(product_ids) and all(
            map(math.isfinite, scores)
        )
        hits += len(held_out[customer].intersection(product_ids))
        baseline_hits += len(held_out[customer].intersection(candidates[:5]))
    assert hits > 1.2 * baseline_hits
    assert_rows_equal(product_recommendations(past, products, CUTOFF), recommended)


def test_recommendations_match_brute_force_catalogue_scoring(sales, past, products):
    valid_sales = clean_sales(past, "customer_id").join(
        products, "product_id", "left_semi"
    )
    tie_break = xxhash64("customer_id", "product_id").alias("tie_break")
    history = (
        valid_sales.select("customer_id", "date", tie_break, "product_id")
        .distinct()
        .toPandas()
    )
    history = history.sort_values(list(history.columns))
    purchases = pd.crosstab(history.customer_id, history.product_id)
    popularity = (purchases > 0).sum() / (purchases > 0).sum().sum()

    previous = (
        history.groupby("customer_id")
        .product_id.shift()
        .where(lambda lagged: lagged != history.product_id)
    )
    transitions = pd.crosstab(previous, history.product_id).reindex(
        index=popularity.index, columns=popularity.index
    )
    transitions = transitions.fillna(0) + transitions.fillna(0).T
    expected = np.outer(transitions.sum(axis=1), popularity)
    excess = (
        transitions - expected - SIGNIFICANCE_Z_SCORE * np.sqrt(expected) - 1
    ).clip(lower=0)
    prior = purchases.sum(axis=1) * POPULARITY_WEIGHT + POPULARITY_PURCHASES
    scores = purchases @ excess.div(
        transitions.sum(axis=1).clip(lower=1), axis=0
    ) + np.outer(prior, popularity)
    top_scores = -np.sort(-scores.where(purchases == 0).to_numpy())[:, :5]

    recommended = product_recommendations(sales, products, CUTOFF).toPandas()
    by_position = recommended.pivot(
        index="customer_id", columns="position", values="score"
    )
    assert np.allclose(by_position, top_scores, rtol=1e-4, equal_nan=True)


def test_related_products_are_recommended_despite_high_fan_out(spark):
    purchases = [
        (f"c{n}", product)
        for n in range(600)
        for product in ("hub", f"follower{n % 100}")
    ]
    purchases += [(f"other{n}", f"popular{n % 5}") for n in range(9000)] + [
        ("newcomer", "hub")
    ]
    sales = make_sales_df(
        spark,
        *[
            make_sale(customer_id=customer, product_id=product)
            for customer, product in purchases
        ],
    )
    recommended = product_recommendations(
        sales, sales.select("product_id").distinct(), CUTOFF, n=6
    )
    sixth = recommended.where("customer_id = 'newcomer' AND position = 6").first()
    assert sixth.product_id == "follower0" and sixth.score > 2 * 1.5 * 6 / len(
        purchases
    )


def test_best_seller_buyers_are_not_cross_joined_with_related_products(spark):
    num_buyers, num_related = 4_000, 1_000
    purchases = [
        (f"c{n}", product)
        for n in range(num_buyers)
        for product in ("hub", f"follower{n % num_related}")
    ]
    purchases += [(f"other{n}", f"popular{n % 5}") for n in range(60_000)]
    sales = make_sales_df(
        spark,
        *[
            make_sale(customer_id=customer, product_id=product)
            for customer, product in purchases
        ],
    )
    sales = sales.localCheckpoint()
    with stages_run(spark) as stages:
        recommended = product_recommendations(
            sales, sales.select("product_id").distinct(), CUTOFF, n=3
        ).toPandas()
    assert recommended[
        recommended.customer_id == "c7"
    ].product_id.sort_values().tolist() == ["popular0", "popular1", "popular2"]
    assert (
        max(stage.shuffleWriteRecords() for stage in stages)
        < num_buyers * num_related / 4
    )


def test_recommendations_are_independent_of_candidate_batch_size(spark, monkeypatch):
    rng = np.random.default_rng(1)
    purchases = [
        (f"c{n}", f"p{n % 12}-{product}")
        for n in range(1_500)
        for product in rng.geometric(0.25, 5)
    ]
    sales = make_sales_df(
        spark,
        *[
            make_sale(customer_id=customer, product_id=product)
            for customer, product in purchases
        ],
    )

    def collect_recommendations(batch_size):
        monkeypatch.setattr(recommendations, "LEADS_AT_ONCE", batch_size)
        return sorted(
            product_recommendations(
                sales, sales.select("product_id").distinct(), CUTOFF
            ).collect()
        )

    expected = collect_recommendations(1_000)
    monkeypatch.setattr(recommendations, "_PRODUCTS_PER_PART", 4)
    assert collect_recommendations(3) == expected


def test_fewer_products_are_recommended_only_when_candidates_run_out(spark):
    purchases = {"all": "abc", "one": "a"}
    sales = make_sales_df(
        spark,
        *[
            make_sale(customer_id=c, product_id=p)
            for c, basket in purchases.items()
            for p in basket
        ],
    )
    products = make_df(spark, PRODUCTS, [{"product_id": name} for name in "abcd"])
    assert_rows_equal(
        product_recommendations(sales, products, CUTOFF).drop("score"),
        [("one", 1, "b"), ("one", 2, "c")],
    )


def test_capacity_forecast_fits_linear_trend(spark):
    usage_by_cluster = {
        1: [100, 200, 300],
        2: [10**15 + 1] * 3,
        3: [300, 200, 100],
        4: [100],
    }
    probes = [
        make_snapshot(
            cluster * 10 + n,
            n * 43_200,
            payload=make_storage_payload(value, 1000),
            cluster_id=cluster,
        )
        for cluster, values in usage_by_cluster.items()
        for n, value in enumerate(values)
    ]
    forecast = capacity_forecast(make_snapshots_df(spark, *probes, probes[0])).drop(
        "used_capacity", "total_capacity"
    )
    assert_rows_equal(
        forecast, [(1, 3, 200.0, 3.5), (2, 3, 0.0, None), (3, 3, -200.0, None)]
    )


def test_only_injected_anomalies_are_flagged(spark):
    def make_hourly_probes(cluster, hour):
        cores = 95 if (cluster, hour) == (1, 30) else {1: 20, 2: 93}[cluster] + hour % 5
        errors = 9 if (cluster, hour) == (2, 11) else hour % 2
        payload = "<html>" if hour == 5 else {"cores": 100, "coresused": cores}
        return [
            make_snapshot(
                cluster * 10_000 + hour * 10 + n,
                hour * 3600 + n,
                "spark",
                status,
                payload,
                cluster,
            )
            for n, status in enumerate(["error"] * errors + ["online"] * (10 - errors))
        ]

    probes = [
        row
        for cluster in (1, 2)
        for hour in range(48)
        for row in make_hourly_probes(cluster, hour)
    ]
    hourly_scores = telemetry_anomaly_scores(
        make_snapshots_df(spark, *probes, *probes[:50])
    ).toPandas()
    assert (
        len(hourly_scores) == 96
        and np.isfinite(hourly_scores.score).all()
        and (hourly_scores.probes == 10).all()
    )
    anomalies = hourly_scores[hourly_scores.is_anomaly].sort_values("cluster_id")[
        ["cluster_id", "hour_start", "cause"]
    ]
    expected = [
        [1, pd.Timestamp("2025-12-19 06:00"), "cores_pct"],
        [2, pd.Timestamp("2025-12-18 11:00"), "error_pct"],
    ]
    assert anomalies.values.tolist() == expected


def test_flagged_hours_are_rare_and_agree_with_incident_log(spark, small_data):
    counts = telemetry.incident_coverage(spark, small_data).toPandas().sum()
    assert (
        counts.confirmed > 0.5 * counts.flagged
        and counts.confirmed > 0.5 * counts.reported
    )
    assert counts.flagged < 0.1 * counts.hours
