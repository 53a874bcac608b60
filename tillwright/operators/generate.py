"""Reproducible sample data of any size: the same seed and counts give the same rows on any cluster."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from tillwright.functions.draws import RowRandom, format_serial_id
from tillwright.functions.money import finite
from tillwright.operators.filters import COMPLETED
from tillwright.operators.ordered import with_row_number

# Values and inclusive ranges to sample from when generating rows.
REGIONS = ("North", "South", "East", "West", "Central")
CATEGORIES = ("Electronics", "Furniture", "Appliances", "Sports", "Books")
PAYMENT_METHODS = ("credit_card", "debit_card", "cash", "bank_transfer")
PRICE_RANGE = (10, 1000)
STOCK_RANGE = (10, 500)
QUANTITY_RANGE = (1, 5)

DEFAULT_SEED = 42


def _date_range(
    first_year: int, last_year: int, last_day_of_month: int = 31
) -> tuple[date, ...]:
    start = date(first_year, 1, 1)
    end = date(last_year + 1, 1, 1)
    days = (start + timedelta(offset) for offset in range((end - start).days))
    return tuple(day for day in days if day.day <= last_day_of_month)


@dataclass(frozen=True)
class GenerationProfile:
    """Settings for generated registration dates, sale dates, payment methods and sale regions."""

    registration_days: tuple[date, ...]
    sale_days: tuple[date, ...]
    payment_methods: tuple[str, ...]
    buy_in_home_region: bool


SEED_PROFILE = GenerationProfile(
    _date_range(2023, 2023, 28),
    _date_range(2023, 2023, 28),
    PAYMENT_METHODS,
    buy_in_home_region=False,
)
SAMPLE_PROFILE = GenerationProfile(
    _date_range(2024, 2025),
    _date_range(2025, 2025),
    PAYMENT_METHODS[:3],
    buy_in_home_region=True,
)


def generate_products(
    spark: SparkSession, n: int, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate a catalogue of ``n`` products with ids starting at ``P001``."""
    product_number = col("id")
    rng = RowRandom(seed, product_number)
    return spark.range(1, n + 1).select(
        _product_id(product_number),
        concat(lit("Product "), product_number.cast("string")).alias("name"),
        rng.choice("category", CATEGORIES).alias("category"),
        _price(product_number, seed),
        rng.integer("stock", *STOCK_RANGE).cast("int").alias("stock"),
    )


def generate_customers(
    spark: SparkSession,
    n: int,
    seed: int = DEFAULT_SEED,
    profile: GenerationProfile = SEED_PROFILE,
) -> DataFrame:
    """Generate ``n`` customers with unique emails and ids starting at ``C0001``."""
    customer_number = col("id")
    return spark.range(1, n + 1).select(
        _customer_id(customer_number),
        concat(lit("Customer "), customer_number.cast("string")).alias("name"),
        concat(
            lit("customer"), customer_number.cast("string"), lit("@example.com")
        ).alias("email"),
        _home_region(customer_number, seed),
        RowRandom(seed, customer_number)
        .midnight("registration", profile.registration_days)
        .alias("registration_date"),
        lit(0.0).alias("total_purchases"),
        lit("active").alias("status"),
    )


def generate_sales(
    products: DataFrame,
    customers: DataFrame,
    n: int,
    seed: int = DEFAULT_SEED,
    profile: GenerationProfile = SEED_PROFILE,
) -> DataFrame:
    """Generate ``n`` completed sales for existing products and customers, or no rows if either input is empty.

    Products without a finite, non-negative price are excluded. Both inputs are sampled uniformly by row number
    in id order, so neither join has hot keys.
    """
    priced_products = products.filter(finite("price") >= 0).select(
        "product_id", "price"
    )
    indexed_products = with_row_number(
        priced_products, priced_products.columns, "product_number"
    )
    indexed_customers = with_row_number(
        customers.select("customer_id", "region"),
        ["customer_id", "region"],
        "customer_number",
    )
    sale_keys = _sample_sale_keys(
        products.sparkSession, n, priced_products.count(), customers.count(), seed
    )
    return _build_sales(
        sale_keys.join(indexed_products, "product_number").join(
            indexed_customers, "customer_number"
        ),
        seed,
        profile,
    )


def generate_sample_sales(
    spark: SparkSession,
    n: int,
    n_products: int,
    n_customers: int,
    seed: int = DEFAULT_SEED,
    profile: GenerationProfile = SAMPLE_PROFILE,
) -> DataFrame:
    """Generate ``n`` sales for the products and customers generated with the same seed.

    Prices and regions are derived from the product and customer numbers, so no join or shuffle is needed.
    """
    product_number = col("product_number")
    customer_number = col("customer_number")
    sampled_df = _sample_sale_keys(spark, n, n_products, n_customers, seed).select(
        "id",
        _product_id(product_number),
        _price(product_number, seed),
        _customer_id(customer_number),
        _home_region(customer_number, seed),
    )
    return _build_sales(sampled_df, seed, profile)


def _product_id(product_number: Column) -> Column:
    return format_serial_id("P", product_number, 3).alias("product_id")


def _customer_id(customer_number: Column) -> Column:
    return format_serial_id("C", customer_number, 4).alias("customer_id")


def _price(product_number: Column, seed: int) -> Column:
    low, high = PRICE_RANGE
    return (
        RowRandom(seed, product_number).integer("price", low * 100, high * 100) / 100
    ).alias("price")


def _home_region(customer_number: Column, seed: int) -> Column:
    return (
        RowRandom(seed, customer_number).choice("home_region", REGIONS).alias("region")
    )


def _sample_sale_keys(
    spark: SparkSession, n: int, n_products: int, n_customers: int, seed: int
) -> DataFrame:
    rng = RowRandom(seed, col("id"))
    return spark.range(1, 1 + (n if n_products and n_customers else 0)).select(
        "id",
        rng.integer("product", 1, n_products).alias("product_number"),
        rng.integer("customer", 1, n_customers).alias("customer_number"),
    )


def _build_sales(
    sampled_df: DataFrame, seed: int, profile: GenerationProfile
) -> DataFrame:
    rng = RowRandom(seed, col("id"))
    quantity = rng.integer("quantity", *QUANTITY_RANGE).cast("int")
    return sampled_df.select(
        format_serial_id("S", col("id"), 6).alias("sale_id"),
        "product_id",
        "customer_id",
        quantity.alias("quantity"),
        col("price").alias("unit_price"),
        (quantity * col("price")).alias("total_amount"),
        rng.midnight("date", profile.sale_days).alias("date"),
        (
            col("region")
            if profile.buy_in_home_region
            else rng.choice("region", REGIONS)
        ).alias("region"),
        rng.choice("payment_method", profile.payment_methods).alias("payment_method"),
        lit(COMPLETED).alias("status"),
    )
