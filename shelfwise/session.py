"""Session helpers: where a job may write, and size-checked broadcasts.

Jobs that materialise intermediate results write them under the shared
folder the cluster names in ``spark.checkpoint.dir`` (or under an explicit
``shelfwise.work.dir``).  Every run takes a fresh sub-folder, so a job never
has to delete anything it did not create itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORK_DIR_CONF = "shelfwise.work.dir"

# Master tables are broadcast only when they hold at most this many rows;
# beyond it the join falls back to a shuffle join planned by Spark.  The
# widest master row the jobs broadcast (a product with a long name) is a
# few hundred bytes, so the bound keeps a broadcast under about 100 MB.
DEFAULT_BROADCAST_ROWS = 250_000

# Order lines that a task groups at once; they take some 100 MB.
ROWS_A_TASK = 400_000


def _checkpoint_dir(spark: SparkSession) -> str | None:
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    conf = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    return conf or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint folder.

    When the session has none (a local test session), a private folder is
    created and set; on a cluster the setting must name a shared folder.
    """
    current = _checkpoint_dir(spark)
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a shared folder for the cluster")
    local = tempfile.mkdtemp(prefix="shelfwise-ckpt-")
    spark.sparkContext.setCheckpointDir(local)
    return _checkpoint_dir(spark) or local


def work_root(spark: SparkSession) -> str:
    """Folder under which jobs write their outputs and intermediate tables."""
    explicit = spark.conf.get(WORK_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    return ensure_checkpoint_dir(spark).rstrip("/") + "/shelfwise"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of job ``name``."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame, *keys: str, rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """Deal ``df`` out by ``keys`` to as many tasks as its number of rows calls for.

    Grouping and joining by these keys then needs no further shuffle, and what a
    task holds in memory does not grow with the table.  The rows are counted first.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows_a_task))
    return df.repartition(tasks, *keys)


def checked_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when its row count is within ``max_rows``.

    Meant for master tables; counting them reads Parquet footers only.  A
    larger table is returned unchanged, so Spark plans a shuffle join and
    AQE may still convert it at run time.
    """
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df
