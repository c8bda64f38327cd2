"""Generic readers for files the lake exchanges, always with a declared schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from shelfwise.sources.stock import CSV_READ_OPTIONS


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV with header written by the lake (quotes doubled, spaces and line
    breaks kept, empty unquoted fields null, ``""`` the empty string)."""
    return spark.read.options(**CSV_READ_OPTIONS, multiLine=True).schema(schema).csv(path)


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """JSON Lines (one record per line, splittable); malformed records fail."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def read_parquet(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Parquet, with the declared schema when given."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(path)
