"""Delimited text I/O: write reports for other tools and parse the lines they send."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    date_format,
    get,
    lit,
    replace,
    size,
    when,
)
from pyspark.sql.types import StructField, StructType

from tillwright.functions.columns import all_of, null_as_false
from tillwright.functions.text import split_csv_line, parse_text_field
from tillwright.schemas import STRING, TIMESTAMP
from tillwright.sources import files

_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXXXX"

# Values that must be quoted. Spark's CSV writer does not quote a leading byte order mark, which readers then drop.
_NEEDS_QUOTES_PATTERN = r'\A\z|\A[\s\uFEFF]|\s\z|["\r\n]'


def write_report(df: DataFrame, path: str, sep: str = ",", quote: bool = True) -> None:
    """Write ``df`` as headerless delimited text to a new directory, raising an error if ``path`` exists.

    Reading the files in name order preserves the order of a sorted ``df``, and the directory appears only once all
    files are written. Nulls become empty fields. Values are quoted as needed to round-trip through
    :func:`read_report`; ``quote=False`` disables quoting, for readers that only split on the separator.
    """

    def format_field(field: StructField) -> Column:
        value = df[field.name]
        text = (
            date_format(value, _TIMESTAMP_FORMAT)
            if field.dataType == TIMESTAMP
            else value.cast("string")
        )
        if quote:
            quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
            text = when(
                text.contains(sep) | text.rlike(_NEEDS_QUOTES_PATTERN), quoted
            ).otherwise(text)
        return coalesce(text, lit(""))

    with files.staged(df.sparkSession, path) as staging_path:
        df.select(concat_ws(sep, *map(format_field, df.schema))).write.text(
            staging_path
        )


def read_report(
    spark: SparkSession, path: str, schema: StructType, sep: str = ","
) -> DataFrame:
    """Read a quoted report, distinguishing nulls from empty strings."""
    # Spark also reads a quoted empty field as null, unless nullValue is set to a sentinel that never occurs.
    reader = spark.read.options(
        escape='"',
        lineSep="\n",
        nullValue=uuid.uuid4().hex,
        timestampFormat=_TIMESTAMP_FORMAT,
    )
    return reader.csv(path, schema, sep=sep, multiLine=True, mode="FAILFAST")


def parse_lines(lines: DataFrame, schema: StructType, line: str = "value") -> DataFrame:
    """Parse the CSV column ``line``, replacing it with the typed columns of ``schema`` and ``bad_line``.

    Empty fields become null and whitespace is not trimmed. A line with a stray quote, the wrong number of fields or
    an unparseable value is corrupt: its raw text is kept in ``bad_line`` and its typed columns are null.
    """
    passthrough_cols = [name for name in lines.columns if name != line]
    raw_fields = {
        name: get("_fields", index) for index, name in enumerate(schema.names)
    }
    parsed_fields = {
        f.name: parse_text_field(raw_fields[f.name], f.dataType)
        for f in schema
        if f.dataType != STRING
    }
    all_parsed = all_of(
        col(name).isNotNull() | raw_fields[name].isNull() for name in parsed_fields
    )
    is_valid = col("_readable")
    typed_cols = [
        when(is_valid, col(name) if name in parsed_fields else text).alias(name)
        for name, text in raw_fields.items()
    ]
    return (
        lines.withColumn("_fields", split_csv_line(col(line)))
        .withColumns(parsed_fields)
        .withColumn(
            "_readable", null_as_false((size("_fields") == len(schema)) & all_parsed)
        )
        .select(
            *passthrough_cols, *typed_cols, when(~is_valid, col(line)).alias("bad_line")
        )
    )
