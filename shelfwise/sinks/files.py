"""Dated file outputs that a rerun replaces whole.

Every dated output lives under ``<path>/<date_col>=YYYY-MM-DD/``.  Writing a
set of dates replaces exactly those dates: other dates stay untouched, a
rerun never doubles a date, and a date whose new result is empty is
cleared rather than left with the former run's files.  All removal is done
by Spark's own overwrite of the date folders being written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfwise.functions.dates import as_date
from shelfwise.sources.stock import CSV_OPTIONS


def _date_dir(path: str, date_col: str, d) -> str:
    return f"{path.rstrip('/')}/{date_col}={as_date(d).isoformat()}"


def present_dates(df: DataFrame, date_col: str = "business_date") -> set[dt.date]:
    """Dates that have rows in ``df`` (at most one row per date reaches the driver)."""
    return {r[0] for r in df.select(date_col).distinct().collect() if r[0] is not None}


@contextmanager
def open_files(spark: SparkSession, most: int = 100) -> Iterator[None]:
    """Let a writing task keep up to ``most`` files open at once.

    It then puts each row in the file of its folder as it comes.  Otherwise, and
    beyond that number, Spark sorts all rows of a task by folder first.
    """
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name)
    spark.conf.set(name, most)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def replace_dates(df: DataFrame, path: str, fmt: str, dates=None,
                  date_col: str = "business_date", options: dict | None = None,
                  one_file_per_date: bool = False, sort=None, gather: bool = True) -> None:
    """Write ``df`` partitioned by ``date_col``, replacing the dates written.

    One distributed write with dynamic partition overwrite replaces every
    date that has rows.  Requested ``dates`` whose files are still those of an
    earlier run had none and are cleared, without a second pass over ``df``.  With
    ``one_file_per_date`` (for outputs bounded per date) each date is one
    file, sorted by ``sort`` so readers can skip by Parquet statistics.
    Otherwise the rows of a date are gathered in as many files as their size
    calls for: adaptive execution splits large dates and joins small ones.
    Without ``gather`` each task writes the rows that it holds, one file for each
    of its dates, which spares large raw tables a shuffle of all they hold.
    """
    options = options or {}
    spark = df.sparkSession
    folders = {_date_dir(path, date_col, d): as_date(d) for d in dates or []}
    before = {folder: data_files(spark, folder) for folder in folders}
    out = (df.repartition(date_col).sortWithinPartitions(date_col, *(sort or []))
           if one_file_per_date else df.hint("rebalance", date_col) if gather else df)
    with nullcontext() if one_file_per_date or gather else open_files(spark):
        (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .options(**options).partitionBy(date_col).format(fmt).save(path))
    for folder, old in before.items():
        now = data_files(spark, folder)
        if not now or old & now:
            clear_date(df.drop(date_col), folder, fmt, options)


def clear_date(template: DataFrame, folder: str, fmt: str, options: dict | None = None) -> None:
    """Replace a date folder with an empty result, leaving no data file.

    An empty write partitioned by one of its own columns creates no file at
    all, so a report that no longer fires disappears instead of turning
    into an empty document.
    """
    atomic = [f.name for f in template.schema.fields
              if not isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType))]
    writer = (template.limit(0).write.mode("overwrite").options(**(options or {}))
              .option("partitionOverwriteMode", "static"))
    if atomic:
        writer = writer.partitionBy(atomic[0])
    writer.format(fmt).save(folder)


def replace_dates_nested(df: DataFrame, path: str, fmt: str, dates, sub_col: str,
                         date_col: str = "business_date", sort=None,
                         options: dict | None = None) -> None:
    """Write one file per (date, ``sub_col``) value, replacing whole dates.

    One distributed write, partitioned by date and ``sub_col`` with dynamic
    overwrite, replaces every (date, value) folder that has rows; rows are
    clustered per folder and sorted by ``sort`` inside the file.  Sub-folders
    of the requested dates that still hold files of an earlier run (for
    example a supplier without lines in a rerun) are then cleared, so each
    requested date holds exactly the new result.
    """
    options = options or {}
    spark = df.sparkSession
    folders = [_date_dir(path, date_col, d) for d in sorted({as_date(x) for x in dates or []})]
    before = {folder: data_files(spark, folder) for folder in folders}
    # An explicit partition count keeps adaptive execution from merging a
    # small result into one task that would then create every file alone;
    # a few dozen tasks per date spread the file creation.
    sc = df.sparkSession.sparkContext
    n = min(8 * sc.defaultParallelism,
            max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
                64 * max(1, len(folders))))
    out = (df.repartition(n, date_col, sub_col)
           .sortWithinPartitions(date_col, sub_col, *(sort or [])))
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .options(**options).partitionBy(date_col, sub_col).format(fmt).save(path))
    template = df.drop(date_col, sub_col)
    for folder, old in before.items():
        left = old & data_files(spark, folder) if old else old
        for stale in sorted({name.rpartition("/")[0] for name in left}):
            clear_date(template, f"{folder}/{stale}", fmt, options)
        if not path_exists(spark, folder):
            clear_date(template, folder, fmt, options)


def name_files(spark: SparkSession, path: str, names: dict, sub_col: str,
               date_col: str = "business_date", at_once: int = 16) -> None:
    """Rename the single file of each (date, ``sub_col``) folder to its name in ``names``.

    ``names`` maps (date, value) to a file name, one for each folder that
    ``replace_dates_nested`` filled.  Spark's writer cannot name files, so
    they are renamed in the file system that holds them, several at a time.
    A rerun of a date writes its folders anew, which removes the old names.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(path).getFileSystem(conf)
    prefix = f"{sub_col}="

    def rename(folder: str, name: str) -> None:
        data = [f.getPath() for f in fs.listStatus(hadoop_path(folder))
                if not f.getPath().getName().startswith(("_", "."))]
        if len(data) != 1:
            raise RuntimeError(f"{folder} holds {len(data)} data files instead of one")
        if data[0].getName() != name and not fs.rename(data[0], hadoop_path(f"{folder}/{name}")):
            raise RuntimeError(f"could not rename {data[0]} to {name}")

    with ThreadPoolExecutor(at_once) as pool:
        waiting = []
        for day in sorted({d for d, _ in names}):
            folder = _date_dir(path, date_col, day)
            for sub in list_folders(spark, folder):
                name = names.get((day, unquote(sub[len(prefix):]))) if sub.startswith(prefix) else None
                if name:
                    waiting.append(pool.submit(rename, f"{folder}/{sub}", name))
        for renamed in waiting:
            renamed.result()


def write_csv_by_date(df: DataFrame, path: str, dates=None, date_col: str = "business_date",
                      sort=None) -> None:
    """CSV with header per date: quotes doubled, surrounding spaces kept.

    With ``sort``, each date is written by one task as one file in that
    order (meant for outputs bounded per date, like the plan).
    """
    replace_dates(df, path, "csv", dates, date_col, options=CSV_OPTIONS,
                  one_file_per_date=bool(sort), sort=sort)


def read_dated(spark: SparkSession, path: str, fmt: str, schema, date_col: str = "business_date",
               dates=None, options: dict | None = None) -> DataFrame:
    """Read a dated output back with its declared schema (the date column
    comes from the folder names), optionally only some dates."""
    reader = spark.read.options(**(options or {})).schema(schema).format(fmt)
    df = reader.load(path)
    if dates:
        df = df.where(F.col(date_col).isin([as_date(d) for d in dates]))
    return df


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked of the file system that holds it."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def data_files(spark: SparkSession, folder: str) -> set[str]:
    """Paths, relative to ``folder``, of the data files in it and its direct
    sub-folders (none when it does not exist).

    Thousands of names come back in a few calls, as one text."""
    jvm = spark.sparkContext._jvm
    hadoop, root = jvm.org.apache.hadoop, jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(root):
        return set()
    # Listing a file gives the file itself, listing a folder what is in it.
    entries = hadoop.fs.FileUtil.stat2Paths(fs.listStatus(hadoop.fs.FileUtil.stat2Paths(fs.listStatus(root))))
    start = len(fs.makeQualified(root).toString()) + 1
    names = jvm.scala.Predef.genericWrapArray(entries).mkString("\n").split("\n")
    return {name[start:] for name in names if name and not name.rpartition("/")[2].startswith(("_", "."))}


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (none when it does not exist)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return [st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory()]
