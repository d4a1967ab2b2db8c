"""Session settings and shared working folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

#: Messages that a task holds in memory, with their texts, when it sorts or groups them.
ROWS_IN_TASK = 500_000


def use_utc(spark: SparkSession) -> None:
    """Read and label all reading times in UTC.

    Event times are parsed, and hour labels written, in the session time zone,
    so every job that must give UTC results pins it.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, landing folders and written tables go under it, so
    every executor sees them and they survive the loss of an executor. When the
    setting is absent and Spark runs in local mode (tests, a laptop), a fresh
    temporary folder is taken and recorded in the session; on a cluster the
    setting is required.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster "
                "before running streaming or table-writing jobs"
            )
        root = tempfile.mkdtemp(prefix="meterstream-")
        spark.conf.set(CHECKPOINT_DIR_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root, for one run."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def tasks_for(rows: DataFrame) -> int:
    """Partitions to shuffle ``rows`` to: as many as the session has, and more where one would get over ``ROWS_IN_TASK``."""
    return max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-rows.count() // ROWS_IN_TASK))


def dealt_out(rows: DataFrame, *keys: str, tasks: int | None = None) -> DataFrame:
    """``rows`` divided by ``keys`` among ``tasks`` (by default ``tasks_for``); as they are if Spark's own number of partitions is enough."""
    tasks = tasks or tasks_for(rows)
    few = tasks <= int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows if few else rows.repartition(tasks, *keys)


def one_part(rows: DataFrame) -> DataFrame:
    """``rows``, a few, as one partition, for a small table in one file.

    They are shuffled to it. With ``coalesce`` one task would also do all the work
    before, and hold the memory of every partition's aggregation.
    """
    return rows.repartition(1)


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` written to a new table in the shared folder, and read back."""
    path = fresh_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
