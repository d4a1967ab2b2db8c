"""Whole-history voltage statistics of a stream, kept by Spark's own aggregation in its checkpoint.

The stream has no other output: its state is the table of statistics, read
by checkpoint path while the stream runs or after it stopped. A stream that is
started again on the same checkpoint goes on from there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterstream.functions.decoding import decode_readings
from meterstream.operators.stats_table import finish
from meterstream.streaming.monitoring import start_stream


def start_household_stats(messages: DataFrame, checkpoint: str, partitions: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Start (or resume) keeping the statistics of every household in a message stream.

    ``messages`` holds every message once, as topic folders do. ``partitions``
    is the number of state partitions of a new checkpoint.
    """
    v = F.col("voltage")
    # Spark names what it stores after the aggregates, so no two of them may store the same name. The variance
    # stores the number and the mean, for sums that are too large for a decimal.
    summary = decode_readings(messages, on_error="drop").groupBy("household").agg(F.try_sum(v.try_cast("decimal(38,18)")), F.count(v), F.min(v), F.max(v), F.var_pop(v))
    writer = summary.writeStream.format("noop").outputMode("update").option("checkpointLocation", checkpoint)
    return start_stream(messages.sparkSession, writer.trigger(availableNow=True) if available_now else writer, partitions)


def read_household_stats(spark: SparkSession, checkpoint: str, zero_seed: bool = True) -> DataFrame:
    """The statistics columns of every household, as of the last committed micro-batch."""
    state = spark.read.format("statestore").load(checkpoint)
    summary = state.select(
        "key.household",
        F.when(~F.col("value.isEmpty"), F.col("value.sum")).alias("exact_sum"),
        (F.col("value.avg") * F.col("value.n")).alias("double_sum"),
        F.greatest(F.abs("value.min"), F.abs("value.max")).alias("max_abs"),
        F.col("value.count").alias("reading_count"),
        F.col("value.min").alias("voltage_min"),
        F.col("value.max").alias("voltage_max"),
    )
    return finish(summary, zero_seed=zero_seed)
