"""Event time and hour labels of readings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.schemas import HOUR_PATTERN


def hour_label(event_time: Column) -> Column:
    """The hour a moment falls in, as ``yyyy-MM-dd HH:00:00`` text.

    The label is the reading's own hour; it never depends on other readings,
    so a late reading keeps its own label.
    """
    return F.date_format(F.date_trunc("hour", event_time), HOUR_PATTERN)


def with_event_time_ms(readings: DataFrame, event_time: str = "event_time") -> DataFrame:
    """Add ``event_time_ms``, the event time in milliseconds since the epoch."""
    return readings.withColumn("event_time_ms", F.unix_millis(F.col(event_time)))


def with_hour(readings: DataFrame, event_time: str = "event_time") -> DataFrame:
    """Add ``hour``, the hour label of each reading's event time."""
    return readings.withColumn("hour", hour_label(F.col(event_time)))


def with_watermark(readings: DataFrame, delay: str = "10 seconds", event_time: str = "event_time") -> DataFrame:
    """Declare the out-of-order bound of a reading stream.

    The watermark trails the greatest event time seen by ``delay``. The
    running statistics use no event-time timeout, so nothing is dropped for
    lateness: the watermark only informs operators that want it.
    """
    return readings.withWatermark(event_time, delay)
