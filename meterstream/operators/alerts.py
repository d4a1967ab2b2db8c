"""Voltage alerts: unbroken runs of readings outside a household's limits.

Readings are first cut into runs within each household's day, which holds a
bounded number of them, as reading times have whole seconds. Only the first and
last run of a day can go on in another one, so alerts over several days come from
two short rows for each day, however many readings a household has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LOW_LIMIT, HIGH_LIMIT = 207.0, 253.0

DAY = ("household", "day")

ALERT_COLUMNS = ("household", "started_at", "ended_at", "readings", "lowest_voltage", "highest_voltage")


def day_runs(archive: DataFrame, low: float = LOW_LIMIT, high: float = HIGH_LIMIT) -> DataFrame:
    """One row per household and day with its ``runs`` of readings in or outside the limits, in time order.

    ``archive`` has one reading for each ``household`` and ``event_time``, with its
    ``day`` and ``voltage``. A run's ``ended_at`` is the next run's start, null for
    the last of the day.
    """
    in_time = Window.partitionBy(*DAY).orderBy("event_time")
    marked = archive.select(*DAY, "event_time", "voltage", (~F.col("voltage").between(low, high)).alias("outside"))
    turns = F.coalesce(F.col("outside") != F.lag("outside").over(in_time), F.lit(True))
    numbered = marked.withColumn("turn", turns.cast("int")).withColumn("run", F.sum("turn").over(in_time))
    runs = numbered.groupBy(*DAY, "run").agg(
        F.min("event_time").alias("started_at"),
        F.first("outside").alias("outside"),
        F.count("*").alias("readings"),
        F.min("voltage").alias("lowest_voltage"),
        F.max("voltage").alias("highest_voltage"),
    )
    ended = runs.withColumn("ended_at", F.lead("started_at").over(Window.partitionBy(*DAY).orderBy("run")))
    fields = ("started_at", "ended_at", "run", "outside", "readings", "lowest_voltage", "highest_voltage")
    return ended.groupBy(*DAY).agg(F.sort_array(F.collect_list(F.struct(*fields))).alias("runs"))


def alerts(days: DataFrame) -> DataFrame:
    """One row per alert, from the runs of each household's days.

    An alert starts with its first reading outside the limits and ends with the
    next one within them; ``ended_at`` is null while there is none.
    """
    runs = days.select("household", F.inline("runs"))
    at_edge = (F.col("run") == 1) | F.col("ended_at").isNull()
    within_day = runs.where(F.col("outside") & ~at_edge)

    in_time = Window.partitionBy("household").orderBy("started_at")
    goes_on = F.lag(F.col("outside") & F.col("ended_at").isNull()).over(in_time)
    edges = runs.where(at_edge).withColumns(
        {
            "begins": (~(F.col("outside") & F.coalesce(goes_on, F.lit(False)))).cast("int"),
            "ended_at": F.coalesce("ended_at", F.lead(F.when(~F.col("outside"), F.col("started_at"))).over(in_time)),
        }
    )
    over_days = (
        edges.withColumn("alert", F.sum("begins").over(in_time))
        .where("outside")
        .groupBy("household", "alert")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("readings").alias("readings"),
            F.min("lowest_voltage").alias("lowest_voltage"),
            F.max("highest_voltage").alias("highest_voltage"),
        )
    )
    return within_day.select(*ALERT_COLUMNS).unionByName(over_days.select(*ALERT_COLUMNS))
