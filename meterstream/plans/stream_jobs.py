"""Streaming jobs over the reading topic, and reads of their state.

Every job here consumes an offline reading topic (a folder with Kafka's
columns) as a stream, from its earliest offset, with a checkpoint. To run on
a dump of the topic, the dump is loaded into a fresh topic folder in arrival
slices (by broker timestamp), and the stream is started once per slice with
an ``availableNow`` trigger, resuming from its checkpoint each time, exactly
as a job that is stopped and restarted while the topic grows. Streams,
checkpoints and outputs live in fresh folders under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterstream.functions.decoding import decode_readings
from meterstream.functions.rendering import render_lookups
from meterstream.functions.times import with_hour
from meterstream.operators.lookup import ANSWER_COLUMNS, lookup_households
from meterstream.operators.stats_table import StatsTable, summarize
from meterstream.plans.tables import table, topic_dump
from meterstream.schemas import RUNNING_COLUMNS, STATS_COLUMNS
from meterstream.session import fresh_dir, use_utc
from meterstream.sources.topic import append_messages, read_messages
from meterstream.streaming.lookup_table import LookupTable
from meterstream.streaming.monitoring import (
    MonitoringJob,
    read_quarantine,
    read_results,
    start_monitoring,
    start_stream,
)
from meterstream.streaming.positions import first_deliveries
from meterstream.streaming.state import committed_batches, read_state
from meterstream.streaming.stats_state import read_household_stats, start_household_stats

# Broker time at which the restart scenario stops the job.
RESTART_AT = "2025-01-20 00:00:00"


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish; raise its error if it failed."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def state_partitions(spark: SparkSession) -> int:
    """State partitions for a new checkpoint: twice the cores the session has."""
    return max(2 * spark.sparkContext.defaultParallelism, 1)


def arrival_cuts(dump: DataFrame, slices: int) -> list:
    """Broker times splitting the dump into about equal arrival slices."""
    if slices <= 1:
        return []
    micros = dump.select(F.unix_micros("timestamp").cast("double").alias("t"))
    qs = micros.approxQuantile("t", [i / slices for i in range(1, slices)], 0.001)
    return sorted({int(q) for q in qs})


def arrival_slices(dump: DataFrame, cuts: list) -> list[DataFrame]:
    """The dump cut at broker times (microseconds since the epoch).

    Copies of a message share their broker time, so they fall in one slice.
    """
    t = F.unix_micros("timestamp")
    bounds = [None, *cuts, None]
    parts = []
    for lo, hi in zip(bounds[:-1], bounds[1:]):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (t >= F.lit(lo))
        if hi is not None:
            cond = cond & (t < F.lit(hi))
        parts.append(dump.where(cond))
    return parts


@dataclass(frozen=True)
class Replay:
    """A monitoring job that consumed a dump of the reading topic."""

    job: MonitoringJob
    runs: int


def monitor_dump(spark: SparkSession, data_dir: str, slices: int = 3, cuts: list | None = None) -> Replay:
    """Load the topic dump in arrival slices and run the monitoring job after each."""
    base = fresh_dir(spark, "monitoring")
    job = MonitoringJob(
        topic=f"{base}/topic",
        results=f"{base}/results",
        quarantine=f"{base}/quarantine",
        checkpoint=f"{base}/checkpoint",
        state_partitions=state_partitions(spark),
    )
    dump = topic_dump(spark, data_dir)
    parts = arrival_slices(dump, arrival_cuts(dump, slices) if cuts is None else cuts)
    for part in parts:
        append_messages(part, job.topic)
        run_to_end(start_monitoring(spark, job))
    return Replay(job, len(parts))


def voltage_monitoring_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All results the monitoring job published over the whole topic."""
    replay = monitor_dump(spark, data_dir)
    return read_results(spark, replay.job.results).select("partition", "offset", "result")


def voltage_monitoring_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results of a job stopped at a broker time and restarted from its checkpoint."""
    use_utc(spark)
    cut = spark.sql(f"select unix_micros(timestamp'{RESTART_AT}') as t").first().t
    replay = monitor_dump(spark, data_dir, cuts=[cut])
    return read_results(spark, replay.job.results).select("partition", "offset", "result")


def running_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every running result emitted by the stream, across all micro-batches."""
    replay = monitor_dump(spark, data_dir)
    return read_results(spark, replay.job.results).select(*RUNNING_COLUMNS)


def result_stream_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The result folder read back: one keyless JSON line per valid message."""
    replay = monitor_dump(spark, data_dir)
    return read_results(spark, replay.job.results).select("key", "result")


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages the streaming job set aside, with error kind and raw text."""
    replay = monitor_dump(spark, data_dir)
    return read_quarantine(spark, replay.job.quarantine)


def state_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live per-household statistics, read from the stream's checkpoint."""
    replay = monitor_dump(spark, data_dir)
    return read_state(spark, replay.job.checkpoint)


def state_snapshot_true_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live state with the true voltage extremes."""
    replay = monitor_dump(spark, data_dir)
    return read_state(spark, replay.job.checkpoint, zero_seed=False)


def state_snapshot_at_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """The state as it stood after an earlier committed micro-batch (the first by default)."""
    replay = monitor_dump(spark, data_dir)
    first, _ = committed_batches(spark, replay.job.checkpoint)
    return read_state(spark, replay.job.checkpoint, batch_id=first if batch_id is None else batch_id)


def lookup_households_as_of_batch(spark: SparkSession, data_dir: str, batch_id: int | None = None) -> DataFrame:
    """Lookup answers from the state after an earlier committed micro-batch."""
    requests = table(spark, data_dir, "lookup_keys").select("request_id", "key")
    stats = state_snapshot_at_batch(spark, data_dir, batch_id)
    return lookup_households(stats, requests).select("request_id", *ANSWER_COLUMNS)


def answers_while_running(spark: SparkSession, data_dir: str, cuts: list) -> list[DataFrame]:
    """Answers to every lookup request, read from the state of one running stream.

    The topic dump arrives in slices, cut at broker times. After each slice has
    been consumed and committed, a lookup table takes in the households that
    changed, and the requests are answered from it, while the stream stays active.
    """
    base = fresh_dir(spark, "live")
    job = MonitoringJob(f"{base}/topic", f"{base}/results", f"{base}/quarantine", f"{base}/checkpoint", state_partitions=state_partitions(spark))
    requests = table(spark, data_dir, "lookup_keys").select("request_id", "key")
    table_of_state = LookupTable(spark, job.checkpoint, f"{base}/lookups")
    query, answers = None, []
    try:
        for number, part in enumerate(arrival_slices(topic_dump(spark, data_dir), cuts), 1):
            append_messages(part, job.topic)
            query = query or start_monitoring(spark, job, available_now=False)
            query.processAllAvailable()
            table_of_state.refresh()
            answered = lookup_households(table_of_state.stats(), requests)
            answered.write.parquet(f"{base}/answers/{number}")
            if not query.isActive:
                raise RuntimeError("the stream ended before its state was read")
            answers.append(spark.read.parquet(f"{base}/answers/{number}"))
    finally:
        if query is not None:
            query.stop()
    return answers


def lookup_households_while_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lookup request answered twice by one running stream: when it has consumed all messages before a broker time, and all there are."""
    use_utc(spark)
    cut = spark.sql(f"select unix_micros(timestamp'{RESTART_AT}') as t").first().t
    first, second = (
        answers.select("request_id", F.lit(number).alias("read"), "key", "found", "reading_count", "average_voltage", "minimum_voltage", "maximum_voltage")
        for number, answers in enumerate(answers_while_running(spark, data_dir, [cut]), 1)
    )
    return first.union(second)


def state_query_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer every lookup request from the state of the monitoring job while it runs."""
    (answers,) = answers_while_running(spark, data_dir, [])
    return render_lookups(answers).select("request_id", "found", "answer")


def reading_stream_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the topic consumed once by a stream, read back from its sink."""
    base = fresh_dir(spark, "topic-stream")
    topic, out, checkpoint = f"{base}/topic", f"{base}/consumed", f"{base}/checkpoint"
    dump = topic_dump(spark, data_dir)
    for part in arrival_slices(dump, arrival_cuts(dump, 3)):
        append_messages(part, topic)
        stream = read_messages(spark, topic, streaming=True)
        query = (
            stream.writeStream.format("parquet")
            .option("path", out)
            .option("checkpointLocation", checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        run_to_end(query)
    consumed = spark.read.parquet(out)
    return consumed.select("partition", "offset", "key", "value", "topic", "timestamp")


def _merged_stream(spark: SparkSession, data_dir: str, keys: tuple[str, ...]) -> StatsTable:
    """Voltage statistics per ``keys``, kept in a table while the topic is consumed as a stream.

    Each micro-batch is aggregated by itself and merged into the table, so a
    late reading changes the row it belongs to, and only new readings are worked on.
    """
    base = fresh_dir(spark, "stats-stream")
    topic = f"{base}/topic"
    stats = StatsTable(spark, f"{base}/stats", keys)

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            stats.merge(summarize(first_deliveries(batch, batch_id, f"{base}/positions"), keys), batch_id)
        finally:
            batch.unpersist()

    dump = topic_dump(spark, data_dir)
    for part in arrival_slices(dump, arrival_cuts(dump, 3)):
        append_messages(part, topic)
        readings = with_hour(decode_readings(read_messages(spark, topic, streaming=True), on_error="drop"))
        writer = (
            readings.select("partition", "offset", "voltage", *keys)
            .writeStream.foreachBatch(merge)
            .option("checkpointLocation", f"{base}/checkpoint")
            .trigger(availableNow=True)
        )
        run_to_end(start_stream(spark, writer, state_partitions(spark)))
    return stats


def household_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history statistics of every household, kept in the state of a stream over the topic."""
    base = fresh_dir(spark, "household-stats")
    topic, checkpoint = f"{base}/topic", f"{base}/checkpoint"
    dump = topic_dump(spark, data_dir)
    for part in arrival_slices(dump, arrival_cuts(dump, 3)):
        append_messages(part, topic)
        run_to_end(start_household_stats(read_messages(spark, topic, streaming=True), checkpoint, state_partitions(spark)))
    return read_household_stats(spark, checkpoint).select(*STATS_COLUMNS)


def hourly_voltage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """An hourly voltage report per household, kept while the topic is consumed.

    A reading counts in the hour it was taken, however late it arrives. The
    report has the true extremes and no rows for hours without readings.
    """
    report = _merged_stream(spark, data_dir, ("household", "hour")).stats(zero_seed=False)
    return report.select("household", "hour", "reading_count", "average_voltage", "minimum_voltage", "maximum_voltage")


def household_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """A stored statistics table built from the first batch, then merged with the second.

    The second batch is merged twice; the repeat is recognised and changes
    nothing.
    """
    base = fresh_dir(spark, "stats-table")
    stats = StatsTable(spark, f"{base}/stats")
    readings = decode_readings(topic_dump(spark, data_dir), on_error="drop").dropDuplicates(["partition", "offset"])
    early = F.col("timestamp") < F.lit(RESTART_AT).cast("timestamp")
    stats.merge(summarize(readings.where(early)), 0)
    second = summarize(readings.where(~early))
    stats.merge(second, 1)
    stats.merge(second, 1)
    return stats.stats().select(*STATS_COLUMNS)
