"""Forecast of each household's hourly voltage from its level and its daily course."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A household's own course at an hour counts as much as that of all households once it has this many readings then.
OWN_COURSE_READINGS = 20


def _median(x: str):
    # Bounded memory, and partly computed before the shuffle, however many readings a household has.
    return F.percentile_approx(x, 0.5, 10_000)


def hourly_forecast(readings: DataFrame, start: dt.datetime, days: int = 7) -> DataFrame:
    """The voltage expected in each hour of the ``days`` from ``start``, and what was then read.

    ``readings`` has ``household``, ``event_time`` and ``voltage`` (finite). Only
    those before ``start`` shape ``predicted_voltage``: the household's median, and
    how far readings at this hour of the day lie from it, in the household and in
    all households. ``actual_voltage`` is the hour's mean, null without readings.
    Every household with a reading before ``start`` has a row for every hour.
    """
    begin = F.lit(start)
    past = readings.where(F.col("event_time") < begin)
    levels = past.groupBy("household").agg(_median("voltage").alias("level"))
    by_hour = past.groupBy("household", F.hour("event_time").alias("clock")).agg(_median("voltage").alias("median"), F.count("*").alias("n"))
    courses = by_hour.join(levels, "household").select("household", "clock", "n", (F.col("median") - F.col("level")).alias("own"))
    common = courses.groupBy("clock").agg(_median("own").alias("common"))  # at most 24 rows

    hours = F.sequence(begin, begin + F.expr(f"interval {24 * days - 1} hours"), F.expr("interval 1 hour"))
    wanted = levels.select("household", "level", F.explode(hours).alias("hour")).withColumn("clock", F.hour("hour"))
    share = F.coalesce("n", F.lit(0)) / (F.coalesce("n", F.lit(0)) + OWN_COURSE_READINGS)
    course = share * F.coalesce("own", F.lit(0.0)) + (1 - share) * F.coalesce("common", F.lit(0.0))
    expected = F.col("level") + course
    finite = F.abs(expected) < float("inf")

    week = readings.where((F.col("event_time") >= begin) & (F.col("event_time") < begin + F.expr(f"interval {days} days")))
    actual = week.groupBy("household", F.date_trunc("hour", "event_time").alias("hour")).agg(F.avg("voltage").alias("actual_voltage"))
    predicted = wanted.join(courses, ["household", "clock"], "left").join(F.broadcast(common), "clock", "left")
    return predicted.select("household", "hour", F.when(finite, expected).otherwise(F.col("level")).alias("predicted_voltage")).join(
        actual, ["household", "hour"], "left"
    )
