"""Field-level validation rules for typed rows and raw JSON documents."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, lit, when
from pyspark.sql.types import StructType

from tillwright.functions.columns import all_of, any_of, prevent_inlining
from tillwright.functions.json_values import (
    is_missing_or_null,
    parse_variant_fields,
    parse_strict_json,
)
from tillwright.functions.money import is_finite
from tillwright.schemas import SALES

NOT_OBJECT = "not_object"


@dataclass(frozen=True)
class Rule:
    """A required field. If ``minimum`` is set, the value must be a number greater than or equal to it."""

    field: str
    minimum: float | None = None


@dataclass(frozen=True)
class Constraints:
    """Table constraints for new rows. Each unique key is a single column and is enforced independently."""

    rules: tuple[Rule, ...] = ()
    unique_keys: tuple[str, ...] = ()


# Validation rules a sale must pass to be loaded into the store.
SALE_RULES = (
    Rule("sale_id"),
    Rule("product_id"),
    Rule("customer_id"),
    Rule("quantity", minimum=1),
    Rule("total_amount", minimum=0),
    Rule("date"),
)

SALE_CONSTRAINTS = Constraints(SALE_RULES)
PRODUCT_CONSTRAINTS = Constraints((Rule("product_id"),), unique_keys=("product_id",))
CUSTOMER_CONSTRAINTS = Constraints(
    (Rule("customer_id"),), unique_keys=("customer_id", "email")
)


def _in_range(rule: Rule) -> Column:
    if rule.minimum is None:
        return lit(True)
    return (col(rule.field) >= rule.minimum) & is_finite(col(rule.field).cast("double"))


def is_valid(rules: Sequence[Rule] = SALE_RULES) -> Column:
    """Return whether a typed row satisfies all rules. The result is never null."""
    return all_of(col(rule.field).isNotNull() & _in_range(rule) for rule in rules)


def validate_rows(df: DataFrame, rules: Sequence[Rule] = SALE_RULES) -> DataFrame:
    """Add ``violations``: the comma-separated rule violations, or an empty string for a valid row.

    All ``missing_<field>`` violations come first, then ``range_<field>`` for values below the minimum, NaN or infinite.
    """
    missing = [
        when(col(rule.field).isNull(), f"missing_{rule.field}") for rule in rules
    ]
    out_of_range = [when(~_in_range(rule), f"range_{rule.field}") for rule in rules]
    return df.withColumn("violations", concat_ws(",", *missing, *out_of_range))


def validate_documents(
    documents: DataFrame,
    body_column: str = "body",
    rules: Sequence[Rule] = SALE_RULES,
    schema: StructType = SALES,
) -> DataFrame:
    """Parse the raw JSON in ``body_column``, and add the typed fields of ``schema`` and a ``violations`` column.

    A body that is not a single well-formed object gets the violation ``not_object``. Otherwise each field with a rule
    gets at most one: ``missing_<field>``, ``type_<field>`` or ``range_<field>``. Other fields are not validated.
    """
    fields = col("_fields")
    required_fields = [rule.field for rule in rules]

    def check_rule(rule: Rule) -> Column:
        name = rule.field
        null_reason = when(
            is_missing_or_null(col("_raw")[name]), f"missing_{name}"
        ).otherwise(f"type_{name}")
        violation = when(fields[name].isNull(), null_reason)
        return (
            violation
            if rule.minimum is None
            else violation.when(fields[name] < rule.minimum, f"range_{name}")
        )

    violations = when(fields.isNull(), NOT_OBJECT).otherwise(
        concat_ws(",", *map(check_rule, rules))
    )
    return (
        documents.withColumn(
            "_fields", prevent_inlining(parse_strict_json(body_column, schema))
        )
        .withColumn(
            "_raw",
            when(
                any_of(fields[name].isNull() for name in required_fields),
                parse_variant_fields(body_column, required_fields),
            ),
        )
        .select(*documents.columns, "_fields.*", violations.alias("violations"))
    )
