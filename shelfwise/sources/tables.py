"""Access to a folder of Parquet tables with declared schemas.

A lake folder holds one Parquet dataset per table (``<root>/<name>.parquet``).
Reads always pass the declared schema, so column pruning and filter pushdown
reach the Parquet scan and no schema inference pass runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfwise import schemas


class Tables:
    """Named tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        schema = schemas.TABLES.get(name)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def read_incoming(self, name: str) -> DataFrame:
        """A table as its file has it, for a master batch that may lack columns
        or hold other types; ``conform_master`` brings it into shape."""
        return self.spark.read.parquet(self.path(name))

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
