"""A dated history that readers always see whole.

Every write puts its files in a batch folder of its own, ``<root>/batch-…/day=D``,
where nobody looks yet.  Then one small file in ``<root>/current`` that lists the
folders of each date is renamed into place, and the highest number counts.  So
all dates of a write switch at once, and a run killed at any point leaves
readers with the old files or the new ones.  One writer at a time is assumed;
a second one fails at the rename instead of losing the first one's work.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import as_date

FILE_BYTES = 128 << 20

_COMPACT = "compact"


class DatedHistory:
    """Rows by ``business_date`` under ``root``, appended in batches and compacted now and then."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType):
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema
        self._made: set[str] = set()
        self._replaced: list[str] = []
        self._path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _state(self) -> tuple[int, dict[str, list[str]]]:
        """Number and content of the current list: the folders of each date."""
        folder = self._path(f"{self.root}/current")
        found = self._fs.listStatus(folder) if self._fs.exists(folder) else []
        numbers = [int(name) for name in (f.getPath().getName() for f in found) if name.isdigit()]
        if not numbers:
            return 0, {}
        stream = self._fs.open(self._path(f"{self.root}/current/{max(numbers):09d}"))
        try:
            return max(numbers), json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def _switch(self, number: int, folders: dict[str, list[str]]) -> None:
        """Make ``folders`` the current list, unless another writer has gone beyond ``number``."""
        draft = self._path(f"{self.root}/current/_{uuid.uuid4().hex}")
        stream = self._fs.create(draft, False)
        stream.write(json.dumps(folders, sort_keys=True).encode())
        stream.close()
        target = self._path(f"{self.root}/current/{number + 1:09d}")
        if self._fs.exists(target) or not self._fs.rename(draft, target):
            raise RuntimeError(f"{self.root} was changed by another writer")

    def _write(self, rows: DataFrame, kind: str, *parts: str) -> dict[str, str]:
        """Write a batch by ``day`` and ``parts``; returns its folder for each date."""
        batch = f"{kind}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy("day", *parts).parquet(f"{self.root}/{batch}")
        names = [f.getPath().getName() for f in self._fs.listStatus(self._path(f"{self.root}/{batch}"))]
        found = {name[4:]: f"{batch}/{name}" for name in names if name.startswith("day=")}
        self._made.update(found.values())
        return found

    def read(self, dates=None) -> DataFrame:
        """The current rows, of some dates only if given; folders of other dates are not listed."""
        _, folders = self._state()
        wanted = folders if dates is None else {as_date(d).isoformat() for d in dates} & set(folders)
        paths = [f"{self.root}/{folder}" for day in sorted(wanted) for folder in folders[day]]
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).option("recursiveFileLookup", True).parquet(*paths)

    def append(self, rows: DataFrame, arrival: str) -> None:
        """Add rows with files of their own for each date and value of the column ``arrival``."""
        number, folders = self._state()
        rows = rows.withColumns({"day": F.col("business_date"), "arrived": F.col(arrival)}).select(
            *self.schema.names, "day", "arrived")
        for day, folder in self._write(rows.hint("rebalance", "day", "arrived"), "batch", "arrived").items():
            folders[day] = [*folders.get(day, []), folder]
        self._switch(number, folders)

    def file_counts(self) -> DataFrame:
        """``business_date, files, bytes`` of each date with rows."""
        files = (self.read().groupBy("business_date", F.col("_metadata.file_path").alias("file"))
                 .agg(F.first("_metadata.file_size").alias("size")) if self._state()[1] else
                 self.spark.createDataFrame([], "business_date date, file string, size long"))
        return files.groupBy("business_date").agg(F.count(F.lit(1)).alias("files"), F.sum("size").alias("bytes"))

    def compact(self, file_bytes: int = FILE_BYTES) -> list[str]:
        """Rewrite each date in one file, or in files of about ``file_bytes`` if it is larger.

        Returns the dates rewritten; a date that nothing was added to since it was
        last compacted is left alone.  Rows of a large date are dealt out by their
        place in the old files, so repeated rows spread as well.
        """
        number, folders = self._state()
        due = sorted(day for day, found in folders.items() if len(found) > 1 or not found[0].startswith(_COMPACT))
        if not due:
            return []
        # One row for each date reaches the driver.
        sizes = {r["business_date"].isoformat(): r["bytes"] for r in self.file_counts().collect()}
        pieces = {day: max(1, math.ceil(sizes.get(day, 0) / file_bytes)) for day in due}
        wanted = self.spark.createDataFrame([(as_date(day), n) for day, n in pieces.items()], "business_date date, pieces int")
        rows = (self.read(due).select("*", F.col("_metadata.row_index").alias("row_index"))
                .join(F.broadcast(wanted), "business_date")
                .select(*self.schema.names, F.col("business_date").alias("day"),
                        F.pmod("row_index", "pieces").cast("int").alias("piece")))
        written = self._write(rows.repartition(sum(pieces.values()), "day", "piece"), _COMPACT, "piece")
        self._replaced += [folder for day in due for folder in folders[day]]
        self._switch(number, folders | {day: [written[day]] for day in due})
        return due

    def remove_replaced(self) -> list[str]:
        """Remove the replaced folders that this object wrote; returns the others.

        Folders of earlier runs may still have readers, so their removal is left to
        whoever knows how long a query may take.
        """
        left = []
        for folder in self._replaced:
            if folder in self._made:
                self._fs.delete(self._path(f"{self.root}/{folder}"), True)
            else:
                left.append(folder)
        self._replaced = []
        return left
