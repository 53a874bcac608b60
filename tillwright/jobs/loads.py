"""Validate batches of deliveries against table constraints and append the valid rows.

Invalid rows never fail the batch. Loads are idempotent: replaying a delivery after an interruption, a successful load
or a later correction stores nothing and returns the original outcome.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count_if, lit, nullif, when

from tillwright.operators.uniqueness import resolve_key_conflicts
from tillwright.operators.validation import (
    CUSTOMER_CONSTRAINTS,
    PRODUCT_CONSTRAINTS,
    SALE_CONSTRAINTS,
    Constraints,
    validate_rows,
)
from tillwright.schemas import ARRIVAL_ORDER, DELIVERY_ID
from tillwright.session import materialize
from tillwright.sources.ledger import DeliveryLedger, normalize_deliveries
from tillwright.sources.tables import Table

LOADED, REJECTED = "loaded", "rejected"

_PRODUCT_OUTCOMES = {
    "missing_product_id": "missing_id",
    "stored_product_id": "already_stored",
    "repeated_product_id": "repeated",
}
_CUSTOMER_OUTCOMES = {
    "missing_customer_id": "missing_id",
    "stored_customer_id": "id_taken",
    "repeated_customer_id": "id_taken",
    "stored_email": "email_taken",
    "repeated_email": "email_taken",
}


def quarantine(rejected: DataFrame, rejects_path: str) -> None:
    """Append rejected deliveries to the table at ``rejects_path``, skipping those already quarantined."""
    Table(rejected.sparkSession, rejects_path, rejected.schema).append_new(
        rejected, DELIVERY_ID.names
    )


def validate_and_load(
    batch: DataFrame, table: Table, rejects_path: str, constraints: Constraints
) -> DataFrame:
    """Append the deliveries that satisfy the constraints and quarantine the rest.

    Return all deliveries with their ``violations`` and an ``is_new`` flag. A unique key conflict is reported as
    ``stored_<key>`` against an existing row, or ``repeated_<key>`` against an earlier row in the batch. Any
    ``violations`` already set on the input, such as document parse errors, take precedence.
    """
    ledger = DeliveryLedger(table)
    is_valid = col("violations") == ""
    prior_violations = col("_recorded")
    incoming = ledger.with_decisions(
        normalize_deliveries(batch).distinct(), "_recorded"
    )
    new_rows = _check_constraints(
        incoming.filter(prior_violations.isNull()), table, constraints
    )
    combined = new_rows.unionByName(
        incoming.filter(prior_violations.isNotNull()).withColumn(
            "violations", prior_violations
        )
    )
    validated = materialize(
        combined.withColumn("is_new", prior_violations.isNull()).drop("_recorded")
    )

    if table.location() is None or not validated.filter("is_new").isEmpty():
        table.append(
            validated.filter(is_valid & col("is_new")),
            ledger.record(validated.filter("is_new")),
        )
    # Include earlier rejects, in case the run that rejected them was interrupted before quarantining them.
    quarantine(validated.filter(~is_valid).drop("is_new"), rejects_path)
    return validated


def count_load_outcomes(validated: DataFrame) -> DataFrame:
    """Summarize :func:`validate_and_load` output as one row of ``loaded``, ``rejected`` and ``offered_before`` counts."""
    is_new = col("is_new")
    is_valid = col("violations") == ""
    conditions = {
        LOADED: is_new & is_valid,
        REJECTED: is_new & ~is_valid,
        "offered_before": ~is_new,
    }
    return validated.agg(
        *(count_if(condition).alias(name) for name, condition in conditions.items())
    )


def _check_constraints(
    deliveries: DataFrame, table: Table, constraints: Constraints
) -> DataFrame:
    input_violations = (
        nullif("violations", lit(""))
        if "violations" in deliveries.columns
        else lit(None)
    )
    validated = validate_rows(
        deliveries.withColumn("_given", input_violations), constraints.rules
    )
    validated = validated.withColumn(
        "violations", coalesce("_given", "violations")
    ).drop("_given")
    if not constraints.unique_keys:
        return validated
    is_valid = col("violations") == ""
    resolved = resolve_key_conflicts(
        validated.filter(is_valid),
        table.read(),
        constraints.unique_keys,
        [*ARRIVAL_ORDER, "feed"],
    )
    key_violation = concat(
        when(col("taken_by_stored"), "stored_").otherwise("repeated_"), "taken_key"
    )
    resolved = resolved.withColumn(
        "violations", coalesce(key_violation, "violations")
    ).select(*validated.columns)
    return resolved.unionByName(validated.filter(~is_valid))


def load_products(
    batch: DataFrame,
    table: Table,
    rejects_path: str,
    constraints: Constraints = PRODUCT_CONSTRAINTS,
) -> DataFrame:
    """Append the first delivery of each new product id, and return every delivery's ``outcome``."""
    validated = validate_and_load(batch, table, rejects_path, constraints)
    return validated.select("row_id", "product_id", _outcome_column(_PRODUCT_OUTCOMES))


def load_customers(
    batch: DataFrame,
    table: Table,
    rejects_path: str,
    constraints: Constraints = CUSTOMER_CONSTRAINTS,
) -> DataFrame:
    """Append customers, enforcing unique ids and emails as row-by-row inserts would, and return each ``outcome``."""
    validated = validate_and_load(batch, table, rejects_path, constraints)
    return validated.select(
        "row_id", "customer_id", "email", _outcome_column(_CUSTOMER_OUTCOMES)
    )


def load_sales(
    batch: DataFrame,
    table: Table,
    rejects_path: str,
    constraints: Constraints = SALE_CONSTRAINTS,
) -> DataFrame:
    """Append the sales that pass validation, and return every delivery with its ``outcome``."""
    return validate_and_load(batch, table, rejects_path, constraints).select(
        *[name for name in batch.columns if name != "received_at"], _outcome_column({})
    )


def _outcome_column(outcome_by_violation: Mapping[str, str]) -> Column:
    outcome = when(col("violations") == "", LOADED)
    for violation, name in outcome_by_violation.items():
        outcome = outcome.when(col("violations") == violation, name)
    return outcome.otherwise(REJECTED).alias("outcome")
