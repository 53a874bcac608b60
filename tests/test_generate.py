"""Tests that generated data is complete, uniformly distributed, consistent and reproducible."""

import math
from collections import Counter

import pytest

from tests.compare import assert_rows_equal
from tests.rows import NAN, make_df
from tillwright.operators import generate
from tillwright.operators.validation import is_valid
from tillwright.plans import loading
from tillwright.schemas import PRODUCTS, SALES
from tillwright.session import using_settings
from tillwright.sources.collections import read_table


def assert_uniform(values, n_outcomes):
    """Assert that values are uniformly distributed, using a chi-squared test with a five-sigma tolerance."""
    counts = Counter(values)
    expected = counts.total() / n_outcomes
    assert len(counts) == n_outcomes
    assert sum(
        (count - expected) ** 2 / expected for count in counts.values()
    ) < n_outcomes + 5 * math.sqrt(2 * n_outcomes)


def test_generate_products(spark):
    products = generate.generate_products(spark, 20_000).toPandas()
    assert list(products.product_id) == [f"P{n:03d}" for n in range(1, 20_001)]
    assert (
        products.price.between(10, 1000).all()
        and (products.price.round(2) == products.price).all()
    )
    assert (products.stock.min(), products.stock.max()) == (10, 500)
    assert_uniform(products.stock, 491)
    assert_uniform(zip(products.category, products.price > 505), 10)


def test_generate_customers(spark):
    customers = generate.generate_customers(spark, 20_000).toPandas()
    assert list(customers.customer_id) == [f"C{n:04d}" for n in range(1, 20_001)]
    seventh_customer = customers.drop(columns=["region", "registration_date"]).iloc[6]
    assert list(seventh_customer) == [
        "C0007",
        "Customer 7",
        "customer7@example.com",
        0,
        "active",
    ]
    dates = customers.registration_date
    assert (
        (dates.dt.year == 2023) & (dates.dt.day <= 28) & (dates == dates.dt.normalize())
    ).all()
    assert_uniform(dates, 12 * 28)
    assert_uniform(zip(customers.region, dates.dt.month), 60)


def test_generate_sales_samples_independently_from_valid_rows(spark):
    prices = {
        "a": 0.0,
        "b": 2.5,
        "c": 0.1,
        "negative": -1.0,
        "unreadable": NAN,
        "missing": None,
    }
    products = make_df(
        spark,
        PRODUCTS,
        [
            {"product_id": product_id, "price": price}
            for product_id, price in prices.items()
        ],
    )
    sales = generate.generate_sales(
        products, generate.generate_customers(spark, 4), 20_000
    ).toPandas()
    assert sorted(sales.sale_id) == [f"S{n:06d}" for n in range(1, 20_001)]
    assert (sales.unit_price == sales.product_id.map(prices)).all()
    assert (sales.total_amount == sales.quantity * sales.unit_price).all()
    assert_uniform(
        zip(sales.product_id, sales.customer_id, sales.quantity, sales.region),
        3 * 4 * 5 * 5,
    )
    assert_uniform(
        zip(sales.payment_method, sales.date.dt.month, sales.customer_id), 4 * 12 * 4
    )
    assert generate.generate_sales(
        products.where("price < 0"), generate.generate_customers(spark, 4), 9
    ).isEmpty()


def test_generated_rows_depend_on_seed_not_partitioning(spark, many_partitions):
    def collect_sales(n_partitions, seed):
        settings = dict.fromkeys(
            ["spark.sql.shuffle.partitions", "spark.sql.leafNodeDefaultParallelism"],
            n_partitions,
        )
        with using_settings(spark, settings):
            products = generate.generate_products(spark, 30)
            customers = generate.generate_customers(spark, 40)
            return sorted(
                generate.generate_sales(products, customers, 200, seed).collect()
            )

    assert (
        collect_sales("1", seed=1)
        == collect_sales("7", seed=1)
        != collect_sales("7", seed=2)
    )


def test_sample_sales_match_join_based_generation(spark):
    profile = generate.SAMPLE_PROFILE
    products = generate.generate_products(spark, 30)
    customers = generate.generate_customers(spark, 40, profile=profile)
    expected = generate.generate_sales(products, customers, 200, profile=profile)
    assert_rows_equal(generate.generate_sample_sales(spark, 200, 30, 40), expected)


def test_sample_store_is_consistent(spark, tiny_data):
    sample = loading.sample_data_job(spark, tiny_data)
    is_consistent = (
        "unit_price = product_price AND region = customer_region AND year(date) = 2025"
    )
    assert sample.columns == [*SALES.names, "product_price", "customer_region"]
    assert (
        sample.where(is_consistent).where(is_valid()).count()
        == read_table(spark, tiny_data, "sales_data").count()
    )
    assert_uniform(sample.toPandas().payment_method, 3)
