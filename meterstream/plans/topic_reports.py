"""Batch jobs over a dump of the reading topic.

Each function takes a session and the folder holding the input tables and
returns a DataFrame; nothing is collected. They answer, on a bounded dump of
the topic, what the monitoring job answers on the live stream: which messages
are valid, each reading's event time and hour, the running statistics after
every reading, whole-history statistics, late readings and lookups.

A dump can hold the same message twice (re-delivered copies share their
partition and offset); every job counts a message once.
"""

from __future__ import annotations

import logging
import re

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.functions.decoding import INVALID_MESSAGE, decode_readings, distinct_messages
from meterstream.functions.rendering import render_lookups, render_results
from meterstream.functions.times import hour_label, with_event_time_ms, with_watermark
from meterstream.operators.lookup import ANSWER_COLUMNS, lookup_household, lookup_households
from meterstream.operators.statistics import (
    household_stats,
    late_readings,
    latest_results,
    running_stats,
)
from meterstream.plans.tables import table, topic_dump
from meterstream.schemas import READING_COLUMNS, RUNNING_COLUMNS, STATS_COLUMNS
from meterstream.session import stored, tasks_for

logger = logging.getLogger(__name__)

MESSAGE_KEY = ("partition", "offset")


def flagged_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct message decoded, with ``error`` set where validation fails."""
    return decode_readings(distinct_messages(topic_dump(spark, data_dir)), on_error="flag")


def valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of every delivered row; copies are still present."""
    return decode_readings(topic_dump(spark, data_dir), on_error="drop")


def decode_readings_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct message as a typed reading plus its validation outcome."""
    return flagged_messages(spark, data_dir).select(*READING_COLUMNS, "error")


def strict_failure(messages: DataFrame) -> str | None:
    """Why strict decoding of ``messages`` fails, naming an invalid message, or None if all are valid."""
    try:
        decode_readings(messages, on_error="fail").write.format("noop").mode("overwrite").save()
    except PySparkException as failure:
        named = re.search(INVALID_MESSAGE + r" at partition \S+ offset \S+: \w+", str(failure))
        if named is None:
            raise
        return named.group()
    return None


def decode_readings_strictly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message decoded as strictly as the monitoring job does.

    Strict decoding fails on a topic that holds an invalid message. That failure
    is logged with the message it names; then the invalid messages are set
    aside and the others decoded strictly, wherever they stand.
    """
    messages = distinct_messages(topic_dump(spark, data_dir))
    failure = strict_failure(messages)
    if failure is not None:
        logger.warning("%s; decoding goes on without the invalid messages", failure)
        flagged = decode_readings(messages.withColumn("message", F.struct(*messages.columns)), on_error="flag")
        messages = flagged.where(F.col("error").isNull()).select("message.*")
    return decode_readings(messages, on_error="fail").select(*READING_COLUMNS)


def bad_message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Invalid messages, written to a quarantine table with their error kind, raw value and key text, and read back."""
    dump = topic_dump(spark, data_dir)
    return _quarantined(decode_readings(dump, on_error="flag"), tasks_for(dump))


def _quarantined(decoded: DataFrame, tasks: int | None = None) -> DataFrame:
    rejected = distinct_messages(decoded.where(F.col("error").isNotNull()).select("partition", "offset", "error", "value", "key"), tasks)
    texts = [F.col("value").cast("string").alias("raw_value"), F.col("key").cast("string").alias("key")]
    return stored(rejected.select("partition", "offset", "error", *texts), "quarantine")


def decode_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct messages and households per validation outcome (null = valid)."""
    # household is the readable household text, also for rejected messages.
    return flagged_messages(spark, data_dir).groupBy("error").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("household").alias("households"),
    )


def event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of each valid distinct message, also as epoch milliseconds."""
    readings = with_event_time_ms(distinct_readings(spark, data_dir, "event_time"))
    return readings.select("partition", "offset", "event_time", "event_time_ms")


def hour_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hour label of each valid distinct message."""
    readings = distinct_readings(spark, data_dir, "event_time")
    return readings.select("partition", "offset", hour_label(F.col("event_time")).alias("hour"))


def _running(readings: DataFrame, zero_seed: bool) -> DataFrame:
    return running_stats(
        readings,
        zero_seed=zero_seed,
        copy_of=MESSAGE_KEY,
        keep=("partition", "offset", "household", "voltage", "event_time"),
    )


def running_voltage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each valid reading, its household's average and zero-seeded extremes so far."""
    return _running(valid_readings(spark, data_dir), zero_seed=True).select(*RUNNING_COLUMNS)


def running_voltage_stats_true_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics with the true minimum and maximum."""
    return _running(valid_readings(spark, data_dir), zero_seed=False).select(*RUNNING_COLUMNS)


def rendered_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The JSON line the monitoring job publishes for each valid reading."""
    return _rendered(valid_readings(spark, data_dir))


def _rendered(readings: DataFrame) -> DataFrame:
    return render_results(_running(readings, zero_seed=True)).select("partition", "offset", "result")


def monitoring_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole monitoring output recomputed in one batch: the quarantine and the results are written, and the results read back.

    Both come from one stored decoding of the topic, which keeps the raw texts of invalid messages only.
    """
    invalid = F.col("error").isNotNull()
    raw = [F.when(invalid, F.col(name)).alias(name) for name in ("value", "key")]
    messages = decode_readings(topic_dump(spark, data_dir), on_error="flag")
    decoded = stored(messages.select(*MESSAGE_KEY, "household", "voltage", "event_time", "error", *raw), "decoded-messages")
    _quarantined(decoded)
    return stored(_rendered(decoded.where(~invalid)), "results")


def distinct_readings(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """``partition, offset`` and ``columns`` of each valid message, copies dropped.

    Copies are identical, so this is a hash aggregate on a few decoded
    columns: it shuffles on the whole key, which spreads a busy household
    over all tasks, and combines copies within a task before the shuffle.
    """
    return valid_readings(spark, data_dir).select(*MESSAGE_KEY, *columns).distinct()


def _stats(spark: SparkSession, data_dir: str, zero_seed: bool) -> DataFrame:
    readings = distinct_readings(spark, data_dir, "household", "voltage")
    return household_stats(readings, zero_seed=zero_seed).select(*STATS_COLUMNS)


def household_voltage_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history statistics per household, extremes seeded at zero."""
    return _stats(spark, data_dir, zero_seed=True)


def household_voltage_stats_true_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history statistics per household with the true extremes."""
    return _stats(spark, data_dir, zero_seed=False)


def late_readings_kept(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running results of readings more than 10 seconds behind their household's watermark."""
    readings = with_watermark(distinct_readings(spark, data_dir, "household", "voltage", "event_time"))
    late = late_readings(readings)
    return late.select(
        "partition",
        "offset",
        "household",
        "hour",
        F.col("lag_seconds").cast("long").alias("lag_seconds"),
        "average_voltage",
        "minimum_voltage",
        "maximum_voltage",
    )


def latest_result_per_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each household's last published result: statistics and hour of its last arrival."""
    readings = distinct_readings(spark, data_dir, "household", "voltage", "event_time")
    return latest_results(readings)


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers to every lookup request from the current household statistics."""
    requests = table(spark, data_dir, "lookup_keys").select("request_id", "key")
    answers = lookup_households(household_voltage_stats(spark, data_dir), requests)
    return answers.select("request_id", *ANSWER_COLUMNS)


def lookup_single_household(spark: SparkSession, data_dir: str, household: str = "household_1") -> DataFrame:
    """The answer for one literal household key."""
    return lookup_household(spark, household_voltage_stats(spark, data_dir), household)


def rendered_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each lookup answer as the JSON text the state query service returns."""
    return render_lookups(lookup_requests(spark, data_dir)).select("request_id", "answer")
