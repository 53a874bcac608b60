"""Exchanging the store's three tables with a document database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, xxhash64

from tillwright.jobs.store_setup import init_store
from tillwright.operators.joins import null_safe_join, split_by_bloom_filter, stack
from tillwright.operators.ordered import explode_sequence
from tillwright.schemas import TABLE_SCHEMAS
from tillwright.session import materialize, release_materialized
from tillwright.sources.document_database import DocumentDatabase, to_json_compatible
from tillwright.sources.store import DEFAULT_CONSTRAINTS, STORE_TABLES, SalesStore


def sync_store(store: SalesStore, database: DocumentDatabase) -> DataFrame:
    """Fill whichever tables the store lacks from the database, then :func:`write_back` what was loaded since."""
    bootstrap_store(store, database)
    return write_back(
        {name: store.table(name).read() for name in STORE_TABLES}, database
    )


def bootstrap_store(store: SalesStore, database: DocumentDatabase) -> None:
    """Set the store up from the database's collections, unless it has all its tables already."""
    if not all(store.table(name).location() for name in STORE_TABLES):
        # Checking keys and laying a table out take several passes, and the database is asked only for the first.
        copies = {
            name: materialize(rows) for name, rows in read_collections(database).items()
        }
        init_store(store, copies)
        release_materialized(*copies.values())


def read_collections(database: DocumentDatabase) -> dict[str, DataFrame]:
    """The product, customer and sales collections as typed tables, from which a store can be set up."""
    return {name: database.read(name, TABLE_SCHEMAS[name]) for name in STORE_TABLES}


def write_back(
    tables: Mapping[str, DataFrame], database: DocumentDatabase
) -> DataFrame:
    """Insert the rows that each collection lacks, and return how many documents it was sent and now holds.

    Products and customers are recognised by their unique keys. Sales have none, so they are recognised by a hash
    of all their fields and their copies counted. A run that stopped halfway therefore continues where it was.
    """

    def send(name: str, rows: DataFrame) -> DataFrame:
        schema = TABLE_SCHEMAS[name]
        missing = to_json_compatible(rows.select(*schema.names))
        present = to_json_compatible(database.read(name, schema))
        if not present.isEmpty():
            # The difference is stored first, because a live collection changes while it is being written to.
            missing = materialize(
                _find_missing_rows(
                    missing, present, DEFAULT_CONSTRAINTS[name].unique_keys
                )
            )
        database.append(name, missing)
        return database.read(name, schema, schema.names[:1]).agg(
            lit(name).alias("collection"),
            lit(missing.count()).cast("bigint").alias("written"),
            count("*").alias("documents"),
        )

    return stack(send(name, rows) for name, rows in tables.items())


def _find_missing_rows(
    rows: DataFrame, present: DataFrame, keys: Sequence[str]
) -> DataFrame:
    for key in keys:
        rows = null_safe_join(rows, present.select(key).distinct(), [key], "left_anti")
    return rows if keys else _except_all_by_hash(rows, present)


def _except_all_by_hash(rows: DataFrame, others: DataFrame) -> DataFrame:
    """Like ``exceptAll``, which would shuffle all rows whole and rebuild the copies of one in a single task.

    Copies are counted by a 128-bit hash, and only rows that may have a surplus are shuffled.
    """
    # Hashes skip nulls, so which fields are null is hashed too.
    fields = [*rows.columns, *map(isnull, rows.columns)]
    digest = {"_high": xxhash64(*fields), "_low": xxhash64(*reversed(fields))}
    hashed = rows.withColumns(digest)
    signed = hashed.select(*digest, lit(1).alias("_copies"))
    signed = signed.union(others.withColumns(digest).select(*digest, lit(-1)))
    # Copies are rare, but one row may have very many, so each task sums its own first.
    counts = signed.groupBy(*digest).agg(F.sum("_copies").alias("_copies"))
    surplus = materialize(counts.filter(col("_copies") > 0))
    candidates, _ = split_by_bloom_filter(hashed, surplus, "_high")
    once = candidates.distinct().join(surplus, list(digest)).drop(*digest)
    return explode_sequence(once, col("_copies"), "_copy").select(*rows.columns)
