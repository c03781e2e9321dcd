"""CSV hand-off files between jobs: explicit schema, header, an optional leading row-number column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, path: str, schema: T.StructType, row_number_column: str | None = None,
             null_value: str = "") -> DataFrame:
    """Read with a fixed schema (no inference pass); drop the leading row-number column if named."""
    fields = list(schema.fields)
    if row_number_column:
        fields = [T.StructField(row_number_column, T.LongType())] + fields
    df = (spark.read.schema(T.StructType(fields)).option("header", True).option("nullValue", null_value)
          .option("multiLine", True).option("escape", '"').csv(path))
    return df.drop(row_number_column) if row_number_column else df
