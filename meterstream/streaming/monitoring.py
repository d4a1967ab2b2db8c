"""The voltage monitoring job: reading topic in, one JSON result per reading out.

The job consumes the reading topic from its earliest offset, validates and
decodes every message, declares a 10-second watermark on the event time,
keeps running voltage statistics per household in checkpointed state, and for
each valid reading appends its rendered result; invalid messages are set aside
in a quarantine with their error kind and raw text. Stopping and restarting
from the same checkpoint continues exactly where the job stopped.

Both outputs come from one streaming query with one stateful operator (one
read and one decode of each message). Each micro-batch is written with ``foreachBatch``: into folders, a
batch replaces its own sub-folder, so a batch replayed after a failure
overwrites what it wrote before and every result appears once; into Kafka,
delivery is at least once.

A topic folder must deliver each partition's messages in order. If a file is
missing or comes late, the job stops with an error before it writes the results
of that micro-batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterstream.functions.decoding import decode_readings
from meterstream.functions.rendering import render_results
from meterstream.functions.times import hour_label, with_watermark
from meterstream.operators.statistics import seeded_max, seeded_min
from meterstream.sources.topic import headers, read_messages
from meterstream.streaming.positions import check_delivery
from meterstream.streaming.running_state import HISTORY_SCHEMA, running_fold

RESULT = "result"
REJECT = "reject"

# Each micro-batch saves only its changes, which lookups then read.
CHANGELOG = "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled"

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

OUTPUT_COLUMNS = (
    "kind",
    "partition",
    "offset",
    "household",
    "hour",
    "reading_count",
    "average_voltage",
    "minimum_voltage",
    "maximum_voltage",
    "result",
    "error",
    "raw_value",
    "key",
)


@dataclass(frozen=True)
class MonitoringJob:
    """Where a monitoring job reads, writes and keeps its progress.

    ``topic`` is the reading topic (a folder, or a Kafka topic with
    ``source_format="kafka"``); ``results`` and ``quarantine`` are folders
    (or, with ``sink_format="kafka"``, topics); ``checkpoint`` holds consumed
    offsets and the per-household state. ``state_partitions`` fixes the
    number of state partitions when the checkpoint is new (a checkpoint keeps
    the number it was started with); by default the session's shuffle
    partition count is used. ``history`` is a folder of statistics per household
    (``running_state.HISTORY_SCHEMA``) that a new checkpoint starts with; it is
    counted once, and the job keeps naming it when it resumes.
    """

    topic: str
    results: str
    quarantine: str
    checkpoint: str
    source_format: str = "parquet"
    sink_format: str = "parquet"
    source_options: tuple[tuple[str, str], ...] = ()
    sink_options: tuple[tuple[str, str], ...] = ()
    watermark_delay: str = "10 seconds"
    zero_seed: bool = True
    state_partitions: int | None = None
    history: str | None = None


def monitoring_stream(
    messages: DataFrame, watermark_delay: str = "10 seconds", zero_seed: bool = True, history: DataFrame | None = None
) -> DataFrame:
    """Results and rejected messages of a message stream, tagged by ``kind``.

    Every message is read and decoded once; valid and rejected messages go
    through the same per-household stateful operator, which folds the valid
    readings and passes the rejected ones through untouched.
    """
    decoded = with_watermark(decode_readings(messages, on_error="flag"), watermark_delay)
    folded = running_fold(decoded, with_rejects=True, history=history)
    valid = F.col("error").isNull()
    rows = render_results(
        folded.select(
            "partition",
            "offset",
            "household",
            hour_label(F.timestamp_seconds("event_second")).alias("hour"),
            "reading_count",
            (F.col("voltage_sum") / F.col("reading_count")).alias("average_voltage"),
            seeded_min(F.col("voltage_min"), zero_seed).alias("minimum_voltage"),
            seeded_max(F.col("voltage_max"), zero_seed).alias("maximum_voltage"),
            "error",
            F.col("raw_value").cast("string").alias("raw_value"),
            F.col("key").cast("string").alias("key"),
        )
    )
    return rows.select(
        F.when(valid, F.lit(RESULT)).otherwise(F.lit(REJECT)).alias("kind"),
        "partition",
        "offset",
        "household",
        "hour",
        "reading_count",
        "average_voltage",
        "minimum_voltage",
        "maximum_voltage",
        F.when(valid, F.col("result")).alias("result"),
        "error",
        "raw_value",
        "key",
    )


def _write_batch(job: MonitoringJob):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            if job.source_format != "kafka":
                check_delivery(batch, batch_id, job.topic, f"{job.checkpoint}/delivered")
            results = batch.where(F.col("kind") == RESULT).select(
                F.lit(None).cast("binary").alias("key"),
                "result",
                "partition",
                "offset",
                "household",
                "hour",
                "reading_count",
                "average_voltage",
                "minimum_voltage",
                "maximum_voltage",
            )
            rejected = batch.where(F.col("kind") == REJECT).select("partition", "offset", "error", "raw_value", "key")
            if job.sink_format == "kafka":
                opts = dict(job.sink_options)
                results.select("key", F.col("result").alias("value")).write.format("kafka").options(
                    **{**opts, "topic": job.results}
                ).save()
                rejected.select(
                    F.col("key").cast("binary").alias("key"),
                    F.col("raw_value").alias("value"),
                    headers(("error", "partition", "offset")).alias("headers"),
                ).write.format("kafka").options(**{**opts, "topic": job.quarantine}).save()
                return
            results.write.mode("overwrite").format(job.sink_format).save(f"{job.results}/batch={batch_id}")
            rejected.write.mode("overwrite").format(job.sink_format).save(f"{job.quarantine}/batch={batch_id}")
        finally:
            batch.unpersist()

    return write


def start_monitoring(spark: SparkSession, job: MonitoringJob, available_now: bool = True) -> StreamingQuery:
    """Start (or resume from its checkpoint) the monitoring job.

    With ``available_now`` the job consumes what the topic holds and stops;
    otherwise it runs until stopped.
    """
    messages = read_messages(spark, job.topic, streaming=True, format=job.source_format, options=dict(job.source_options))
    history = spark.readStream.schema(HISTORY_SCHEMA).parquet(job.history) if job.history else None
    out = monitoring_stream(messages, job.watermark_delay, job.zero_seed, history)
    writer = out.writeStream.foreachBatch(_write_batch(job)).option("checkpointLocation", job.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return start_stream(spark, writer, job.state_partitions)


def start_stream(spark: SparkSession, writer, partitions: int | None) -> StreamingQuery:
    """Start a stream that shuffles to ``partitions`` partitions and keeps its state in RocksDB.

    RocksDB holds the state on the executors' disks and not on their heaps, so
    the number of households is not bound by memory. A streaming query copies
    the session's settings when it starts, so they are changed only around
    ``start`` and the caller's session is left as it was.
    """
    settings = {"spark.sql.streaming.stateStore.providerClass": ROCKSDB, CHANGELOG: "true"}
    if partitions:
        settings["spark.sql.shuffle.partitions"] = str(partitions)
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return writer.start()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_results(spark: SparkSession, results: str) -> DataFrame:
    """Everything the job has published into a results folder."""
    return spark.read.parquet(results).drop("batch")


def read_quarantine(spark: SparkSession, quarantine: str) -> DataFrame:
    """Every rejected message the job has set aside."""
    return spark.read.parquet(quarantine).drop("batch")
