"""Number formatting for the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    format_number,
    get,
    lit,
    regexp_replace,
    replace,
)

from tillwright.functions.columns import rounded_percent

# Byte units are powers of 1024. The thousands separator is a narrow no-break space.
BYTE_UNITS = ("B", "KB", "MB", "GB", "TB")
THOUSANDS_SEPARATOR = "\N{NARROW NO-BREAK SPACE}"


def format_bytes(byte_count: Column) -> Column:
    """Format a byte count in the largest applicable unit, with up to two decimals: ``0 B``, ``1.5 KB``, ``2048 TB``."""
    unit_sizes = [1024**unit_index for unit_index in range(len(BYTE_UNITS))]
    unit_index = sum((byte_count >= size).cast("int") for size in unit_sizes[1:])
    hundredths = rounded_percent(byte_count, get(lit(unit_sizes), unit_index))
    number_str = (
        (hundredths.cast("decimal(19,0)") / 100).cast("decimal(19,2)").cast("string")
    )
    return concat(
        regexp_replace(number_str, r"\.00$|0$", ""),
        lit(" "),
        get(lit(list(BYTE_UNITS)), unit_index),
    )


def format_grouped(value: Column) -> Column:
    """Format an integer with thousands separators."""
    return replace(format_number(value, 0), lit(","), lit(THOUSANDS_SEPARATOR))
