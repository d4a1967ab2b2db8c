"""Read the monitoring job's live per-household state as an ordinary table.

The state lives in the streaming query's checkpoint; Spark's state data
source reads it by checkpoint path, while the query runs or after it stopped,
without touching the query. A lookup therefore sees the state as of the last
committed micro-batch, or of an earlier one with ``batch_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.operators.statistics import seeded_max, seeded_min
from meterstream.schemas import STATS_COLUMNS

FOLD_OPERATOR = "applyInPandasWithState"


def _operator_id(spark: SparkSession, checkpoint: str, name: str) -> int:
    meta = spark.read.format("state-metadata").load(checkpoint)
    ids = [r.operatorId for r in meta.where(F.col("operatorName") == name).select("operatorId").collect()]
    if not ids:
        raise ValueError(f"no {name} state in checkpoint {checkpoint}")
    return min(ids)


def read_raw_state(spark: SparkSession, checkpoint: str, batch_id: int | None = None) -> DataFrame:
    """``household`` and the stored fields of the running-statistics state."""
    reader = spark.read.format("statestore").option("operatorId", str(_operator_id(spark, checkpoint, FOLD_OPERATOR)))
    if batch_id is not None:
        reader = reader.option("batchId", str(batch_id))
    raw = reader.load(checkpoint)
    return raw.where("key.rejected_in is null").select(F.col("key.household").alias("household"), "value.groupState.*")


def read_state_changes(spark: SparkSession, checkpoint: str, first: int, last: int) -> DataFrame:
    """What micro-batches ``first`` to ``last`` wrote to the state: ``batch_id``, ``household`` and the stored fields."""
    reader = spark.read.format("statestore").option("operatorId", str(_operator_id(spark, checkpoint, FOLD_OPERATOR)))
    feed = reader.option("readChangeFeed", "true").option("changeStartBatchId", str(first)).option("changeEndBatchId", str(last)).load(checkpoint)
    written = feed.where("change_type = 'update' and key.rejected_in is null")
    return written.select("batch_id", F.col("key.household").alias("household"), "value.groupState.*")


def read_state(
    spark: SparkSession, checkpoint: str, batch_id: int | None = None, zero_seed: bool = True
) -> DataFrame:
    """Per-household statistics held by a monitoring job's state.

    ``household, voltage_sum, reading_count, average_voltage,
    minimum_voltage, maximum_voltage``; extremes are seeded at zero unless
    ``zero_seed=False``. ``batch_id`` reads the state as it stood after that
    committed micro-batch, as far back as the checkpoint keeps it.
    """
    return with_statistics(read_raw_state(spark, checkpoint, batch_id), zero_seed)


def with_statistics(raw: DataFrame, zero_seed: bool = True) -> DataFrame:
    """Statistics columns from the stored fields of the state."""
    return raw.select(
        "household",
        "voltage_sum",
        "reading_count",
        (F.col("voltage_sum") / F.col("reading_count")).alias("average_voltage"),
        seeded_min(F.col("voltage_min"), zero_seed).alias("minimum_voltage"),
        seeded_max(F.col("voltage_max"), zero_seed).alias("maximum_voltage"),
    ).select(*STATS_COLUMNS)


def committed_batches(spark: SparkSession, checkpoint: str) -> tuple[int, int]:
    """The first and last micro-batch whose state the checkpoint still holds."""
    meta = spark.read.format("state-metadata").load(checkpoint)
    row = meta.where(F.col("operatorName") == FOLD_OPERATOR).select("minBatchId", "maxBatchId").first()
    if row is None:
        raise ValueError(f"no {FOLD_OPERATOR} state in checkpoint {checkpoint}")
    return row.minBatchId, row.maxBatchId
