"""Deterministic random values and serial IDs for synthetic data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    expr,
    get,
    greatest,
    length,
    lit,
    lpad,
    pmod,
    timestamp_seconds,
    xxhash64,
)

from tillwright.functions.dates import DAY


def format_serial_id(prefix: str, number: Column, min_digits: int) -> Column:
    """Format an ID such as ``P007``, zero-padding the number to ``min_digits`` without truncating it."""
    number_str = number.cast("string")
    return concat(
        lit(prefix),
        lpad(number_str, greatest(length(number_str), lit(min_digits)), "0"),
    )


@dataclass(frozen=True, eq=False)
class RowRandom:
    """Generator of independent, uniformly distributed random values keyed by row number.

    Each value comes from a hash of the seed, a salt and the row number. Unlike ``rand(seed)``, it does not depend
    on partitioning or task retries, and a row's values can be recomputed anywhere from its number alone.
    """

    seed: int
    number: Column

    def integer(self, salt: str, low: int, high: int) -> Column:
        """Return a random integer between ``low`` and ``high``, inclusive."""
        hashed = xxhash64(lit(f"{self.seed}/{salt}"), self.number.cast("bigint"))
        return pmod(hashed, lit(high - low + 1)) + low

    def choice(self, salt: str, values: Sequence[str]) -> Column:
        """Return a random element of ``values``."""
        return get(
            lit(list(values)), self.integer(salt, 0, len(values) - 1).cast("int")
        )

    def midnight(self, salt: str, days: Sequence[date]) -> Column:
        """Return the UTC midnight timestamp of a random date from ``days``."""
        epoch_days = expr(
            f"array({', '.join(f'{(day - date(1970, 1, 1)).days}L' for day in days)})"
        )
        return timestamp_seconds(
            get(epoch_days, self.integer(salt, 0, len(days) - 1).cast("int")) * DAY
        )
