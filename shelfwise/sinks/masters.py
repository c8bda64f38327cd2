"""The master store: where conformed master tables are written and read.

A store is either a folder of Parquet tables (one sub-folder per table) or
a JDBC database.  Both support replacing a table and appending rows.  With
JDBC, string columns can be given database types through
``column_types`` (Spark's ``createTableColumnTypes``), and filters on the
read are pushed down to the database.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


@dataclass(frozen=True)
class MasterStore:
    """``path`` for a Parquet store, or ``url`` (plus ``properties``) for JDBC."""

    path: str | None = None
    url: str | None = None
    properties: dict = field(default_factory=dict)
    column_types: dict = field(default_factory=dict)

    def __post_init__(self):
        if (self.path is None) == (self.url is None):
            raise ValueError("a master store needs exactly one of path or url")

    def table_path(self, table: str) -> str:
        return f"{self.path.rstrip('/')}/{table}"

    def write(self, df: DataFrame, table: str, mode: str = "overwrite") -> None:
        """Replace (``overwrite``) or ``append`` a master table."""
        if mode not in ("overwrite", "append"):
            raise ValueError(f"unsupported write mode {mode!r}")
        if self.url is not None:
            writer = df.write.mode(mode)
            if table in self.column_types and mode == "overwrite":
                writer = writer.option("createTableColumnTypes", self.column_types[table])
            writer.jdbc(self.url, table, properties=dict(self.properties))
        else:
            df.write.mode(mode).parquet(self.table_path(table))

    def read(self, spark: SparkSession, table: str, schema=None) -> DataFrame:
        """Read a master table back (with its declared schema for Parquet)."""
        if self.url is not None:
            return spark.read.jdbc(self.url, table, properties=dict(self.properties))
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(self.table_path(table))
