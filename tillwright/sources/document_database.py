"""Document database access through a Spark data source."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_millis, unix_millis
from pyspark.sql.types import StructType

from tillwright.functions.money import finite
from tillwright.schemas import DOUBLE, TIMESTAMP
from tillwright.sources import files
from tillwright.sources.collections import append_collection, read_collection
from tillwright.sources.tables import empty_dataframe


@dataclass(frozen=True)
class DocumentDatabase:
    """A data source ``format`` and a function that maps a collection name to its data source options."""

    spark: SparkSession
    format: str
    options_for: Callable[[str], dict[str, str]]

    @classmethod
    def mongodb(cls, spark: SparkSession, database: str) -> DocumentDatabase:
        """Use a live MongoDB database. The session needs the MongoDB Spark connector and its connection settings."""
        return cls(
            spark, "mongodb", lambda name: {"database": database, "collection": name}
        )

    @classmethod
    def json_folder(
        cls, spark: SparkSession, folder: str, **options: str
    ) -> DocumentDatabase:
        """Use an export with one JSON Lines directory per collection, with ``options`` such as ``compression``."""
        return cls(spark, "json", lambda name: {**options, "path": f"{folder}/{name}"})

    def read(
        self, name: str, schema: StructType, columns: Sequence[str] | None = None
    ) -> DataFrame:
        """Read a collection with ``schema``, optionally selecting ``columns``. A missing collection reads as empty."""
        options = self.options_for(name)
        path = options.pop("path", None)
        if path and not files.exists(self.spark, path):
            return empty_dataframe(
                self.spark,
                StructType([schema[field] for field in columns or schema.names]),
            )
        return read_collection(
            self.spark, path, schema, self.format, columns, **options
        )

    def append(self, name: str, df: DataFrame) -> None:
        """Append ``df`` to a collection."""
        options = self.options_for(name)
        append_collection(df, options.pop("path", None), self.format, **options)


def to_json_compatible(df: DataFrame) -> DataFrame:
    """Restrict values to what a JSON document can represent: finite numbers and millisecond-precision timestamps."""
    converters = {
        DOUBLE: finite,
        TIMESTAMP: lambda name: timestamp_millis(unix_millis(name)),
    }
    return df.select(
        *[
            converters.get(field.dataType, col)(field.name).alias(field.name)
            for field in df.schema
        ]
    )
