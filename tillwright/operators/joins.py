"""Skew-tolerant joins between sales and dimension tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftright,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tillwright.functions.columns import all_of, null_as_false

# Maximum number of hot keys to salt, and maximum salt buckets per key. Any remaining key accounts for under
# two percent of the rows and is left to adaptive query execution (AQE).
MAX_HOT_KEYS = 64
MAX_SALTS = 2_048

# Maximum Bloom filter size in 64-bit words. False positives increase when several values share a word.
BLOOM_FILTER_WORDS = 1 << 20

_HOT_KEY_CACHE_SIZE = 256
_HOT_KEY_CACHE: WeakKeyDictionary[SparkSession, dict] = WeakKeyDictionary()


def stack(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. All inputs must have the same columns."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Also useful for joining distinct rows to their own aggregate. A plain equi-join reuses the aggregate's
    partitioning, which prevents AQE from splitting a hot key; a null-safe join forces a new shuffle.
    """
    right_aliases = {
        key: _unique_column_name(f"_right_{key}", left, right) for key in keys
    }
    condition = all_of(
        col(key).eqNullSafe(col(right_key)) for key, right_key in right_aliases.items()
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )


def join_many_to_one(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run a skew-tolerant :func:`null_safe_join` (inner, left, semi or anti) where ``right`` has one row per key.

    ``right`` is broadcast if it is within ``spark.sql.autoBroadcastJoinThreshold``. Otherwise hot keys in ``left``
    are detected in one pass and salted, and the matching ``right`` row is replicated for each salt.
    AQE alone is not enough: it detects skew by compressed size, and identical rows compress to almost nothing.
    """
    if fits_broadcast(right):
        return null_safe_join(left, broadcast(right), keys, how)
    if fits_broadcast(left):
        return null_safe_join(left, right, keys, how)
    if left.select(*keys).dtypes != right.select(*keys).dtypes:
        # Skip salting: equal keys of different types hash differently, so hot keys would not match across sides.
        return null_safe_join(left, right, keys, how)
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_hashes = [
        key_hash
        for key_hash, share in _get_hot_keys(left.select(*keys))
        if share > 1 / (2 * num_partitions)
    ]
    if not hot_hashes:
        return null_safe_join(left, right, keys, how)

    salt_col = _unique_column_name("_salt", left, right)
    num_salts = when(
        xxhash64(*keys).isin(hot_hashes), min(num_partitions, MAX_SALTS)
    ).otherwise(1)
    salted_left = left.withColumn(salt_col, spark_partition_id() % num_salts)
    replicated_right = right.withColumn(
        salt_col, explode(sequence(lit(0), num_salts - 1))
    )
    return null_safe_join(salted_left, replicated_right, [*keys, salt_col], how).drop(
        salt_col
    )


def _get_hot_keys(keys_df: DataFrame) -> list[tuple[int, float]]:
    """Return the hash and approximate share of rows for each of the most frequent keys in ``keys_df``.

    These affect only the query plan, never the result, so they are cached per session and recomputed when the
    table's estimated size changes.
    """
    cache = _HOT_KEY_CACHE.setdefault(keys_df.sparkSession, {})
    cache_key = (keys_df.semanticHash(), _estimated_bytes(keys_df))
    if cache_key not in cache:
        top_k = call_function(
            "approx_top_k", xxhash64(*keys_df.columns), lit(MAX_HOT_KEYS)
        )
        total_rows, key_counts = keys_df.agg(count("*"), top_k).first()
        if len(cache) >= _HOT_KEY_CACHE_SIZE:
            cache.pop(next(iter(cache)), None)
        cache[cache_key] = [
            (key_hash, row_count / total_rows)
            for key_hash, row_count in key_counts or ()
        ]
    return cache[cache_key]


def _unique_column_name(name: str, *dfs: DataFrame) -> str:
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def _estimated_bytes(df: DataFrame) -> int:
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return (
        _estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose ``key`` may be in ``keys_df`` and definite non-matches.

    The bounded-size Bloom filter allows false positives, so the first DataFrame still needs an exact join.
    """
    key_hash = xxhash64(col(key).try_cast(df.schema[key].dataType))
    word_col = _unique_column_name("_word", df)
    bits_col = _unique_column_name("_bits", df)
    word_index = pmod(key_hash, lit(BLOOM_FILTER_WORDS))
    bit_positions = [
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (40, 46, 52)
    ]
    bit1, bit2, bit3 = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in bit_positions
    )
    mask = bit1.bitwiseOR(bit2).bitwiseOR(bit3)
    bloom_filter = keys_df.groupBy(word_index.alias(word_col)).agg(
        bit_or(mask).alias(bits_col)
    )
    joined = df.join(broadcast(bloom_filter), word_index == col(word_col), "left")
    might_contain = null_as_false(col(bits_col).bitwiseAND(mask) == mask)
    return joined.filter(might_contain).drop(word_col, bits_col), joined.filter(
        ~might_contain
    ).drop(word_col, bits_col)


def flag_matches(
    batch: DataFrame, target: DataFrame, key: str, flag_col: str
) -> DataFrame:
    """Add ``flag_col`` to ``batch``, indicating whether the row's ``key`` has a null-safe match in ``target``.

    If the batch can be broadcast, Spark applies the semi join before deduplicating the target keys, so a large
    table is not shuffled for a small batch. Otherwise both sides are deduplicated first, and hot keys are salted.
    """
    matches = null_safe_join(
        target.select(key).distinct(), batch.select(key).distinct(), [key], "left_semi"
    )
    return join_many_to_one(
        batch, matches.withColumn(flag_col, lit(True)), [key], "left"
    ).fillna(False, [flag_col])


def lookup(
    left: DataFrame,
    right: DataFrame,
    local_field: str,
    foreign_field: str,
    as_field: str,
) -> DataFrame:
    """Add a sorted array of matching right rows to each left row, using null-safe equality.

    Unmatched rows get an empty array. Each array must fit in a single row, so ``right`` should have few rows
    per key; use a regular join for keys with many matches.
    """
    join_key = col(foreign_field).alias(local_field)
    matches = right.groupBy(join_key).agg(
        sort_array(collect_list(struct(*right.columns))).alias("_matches")
    )
    joined = join_many_to_one(left, matches, [local_field], "left")
    return joined.withColumn(as_field, coalesce("_matches", array())).drop("_matches")


def unwind(df: DataFrame, field: str) -> DataFrame:
    """Explode the array in ``field`` into one row per element, dropping rows with an empty or null array."""
    return df.withColumn(field, explode(field))


def sales_with_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich sales with product catalogue details. Sales of unknown products are dropped."""
    details = products.select(
        "product_id", col("name").alias("product_name"), "category", "price", "stock"
    )
    return join_many_to_one(sales, details, ["product_id"])


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the catalogue ``category`` of each row's product, or null for an unknown product."""
    return join_many_to_one(
        df, products.select("product_id", "category"), ["product_id"], "left"
    )
