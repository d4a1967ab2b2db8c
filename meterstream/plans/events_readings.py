"""Read the shared ``events`` table as meter readings.

Each event is a reading of household ``'household_' || user_id`` with voltage
``value``, arrival position ``event_id`` and event time ``ts`` cut to the
second. Events missing the user, the time or the value are left out, and an
event repeated in every column counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.operators.blocks import stretch
from meterstream.operators.statistics import running_stats
from meterstream.plans.tables import table
from meterstream.session import use_utc

EVENT_COLUMNS = ("event_id", "ts", "user_id", "event_type", "value", "props")


def events_as_readings(events: DataFrame) -> DataFrame:
    """``household, seq, event_time, voltage`` plus the event's own columns."""
    return events.where(
        F.col("user_id").isNotNull() & F.col("ts").isNotNull() & F.col("value").isNotNull()
    ).select(
        *EVENT_COLUMNS,
        F.concat(F.lit("household_"), F.col("user_id").cast("string")).alias("household"),
        F.col("event_id").alias("seq"),
        F.date_trunc("second", F.col("ts").cast("timestamp")).alias("event_time"),
        F.col("value").alias("voltage"),
    )


def events_running_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running voltage result of every event read as a meter reading.

    Readings are folded per household in ``(seq, ts, value)`` order. Events
    repeated in every column count once.
    """
    use_utc(spark)
    events = table(spark, data_dir, "events")
    readings = events_as_readings(events)
    running = running_stats(readings, order=("seq", "ts", "value"), copy_of=EVENT_COLUMNS, run=stretch(["seq"]))
    return running.select(
        "seq", "household", "hour", "average_voltage", "minimum_voltage", "maximum_voltage"
    )
