"""Folder layout of the lake written by the daily job.

Four zones, as the daily job hands data from step to step: ``raw`` (landed
inputs), ``processed`` (order lines and the sales aggregate), ``output``
(reorder plan and purchase orders) and ``logs`` (exception reports).
Every dated dataset is partitioned by ``business_date``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise import schemas
from shelfwise.functions.dates import as_date
from shelfwise.sinks.files import path_exists
from shelfwise.sources.files import read_csv


# Raw orders keep the microseconds of their arrival.
RAW_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
                    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}

# A gzip file is read by one task, so it holds some 100 MB of text at most.
PACKED_JSON_OPTIONS = {**RAW_JSON_OPTIONS, "compression": "gzip", "maxRecordsPerFile": "200000"}


@dataclass(frozen=True)
class Lake:
    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def raw_orders(self) -> str:
        return self.path("raw/orders")

    @property
    def raw_orders_rejected(self) -> str:
        return self.path("raw/orders_rejected")

    # A stream's file log must describe its whole folder, so streams and batch
    # runs land in folders of their own.
    @property
    def streamed_orders(self) -> str:
        return self.path("raw/streamed_orders")

    @property
    def streamed_orders_rejected(self) -> str:
        return self.path("raw/streamed_orders_rejected")

    @property
    def raw_stock(self) -> str:
        return self.path("raw/stock")

    @property
    def order_lines(self) -> str:
        return self.path("processed/order_lines")

    @property
    def sales(self) -> str:
        return self.path("processed/sales")

    @property
    def sales_json(self) -> str:
        return self.path("processed/sales_json")

    @property
    def sales_csv(self) -> str:
        return self.path("output/sales")

    @property
    def plan(self) -> str:
        return self.path("output/reorder_plan")

    @property
    def plan_rejected(self) -> str:
        return self.path("output/reorder_plan_rejected")

    @property
    def purchase_orders(self) -> str:
        return self.path("output/purchase_orders")

    @property
    def purchase_manifest(self) -> str:
        return self.path("output/purchase_manifest")

    @property
    def order_documents(self) -> str:
        return self.path("output/order_documents")

    @property
    def exceptions(self) -> str:
        return self.path("logs/exceptions")

    # Readers of what the steps wrote -------------------------------------

    def read_sales(self, spark: SparkSession, dates=None) -> DataFrame:
        return _dated(spark.read.schema(schemas.SALES).parquet(self.sales), schemas.SALES, dates)

    def read_lines(self, spark: SparkSession, dates=None) -> DataFrame:
        return _dated(spark.read.schema(schemas.ORDER_LINES).parquet(self.order_lines),
                      schemas.ORDER_LINES, dates)

    def read_plan(self, spark: SparkSession, dates=None) -> DataFrame:
        return _dated(read_csv(spark, self.plan, schemas.PLAN), schemas.PLAN, dates)

    def read_manifest(self, spark: SparkSession, dates=None) -> DataFrame:
        df = spark.read.schema(schemas.MANIFEST).parquet(self.purchase_manifest)
        return _dated(df, schemas.MANIFEST, dates)

    def read_purchase_lines(self, spark: SparkSession, dates=None) -> DataFrame:
        return _dated(read_csv(spark, self.purchase_orders, schemas.PURCHASE_LINES), schemas.PURCHASE_LINES, dates)

    def read_exception_reports(self, spark: SparkSession, dates=None) -> DataFrame:
        schema = T.StructType(schemas.EXCEPTION_REPORT.fields
                              + [T.StructField("business_date", T.DateType())])
        df = spark.read.schema(schema).json(self.exceptions)
        if dates:
            df = df.where(F.col("business_date").isin([as_date(d) for d in dates]))
        return df.select(*[f.name for f in schemas.EXCEPTION_REPORT.fields])

    def has(self, spark: SparkSession, folder: str, dates) -> list:
        """Requested dates whose folder under ``folder`` is missing."""
        return [d for d in dates
                if not path_exists(spark, f"{folder}/business_date={as_date(d).isoformat()}")]


def _dated(df: DataFrame, schema, dates) -> DataFrame:
    if dates:
        df = df.where(F.col("business_date").isin([as_date(d) for d in dates]))
    return df.select(*[f.name for f in schema.fields])
