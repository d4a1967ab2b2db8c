"""Answer "what are this household's statistics now?" for one key or many."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ANSWER_COLUMNS = ("key", "found", "average_voltage", "minimum_voltage", "maximum_voltage")


def lookup_households(stats: DataFrame, requests: DataFrame, key: str = "key") -> DataFrame:
    """Join lookup requests to per-household statistics.

    ``stats`` has ``household, average_voltage, minimum_voltage,
    maximum_voltage`` and perhaps ``reading_count`` (one row per household,
    extremes already seeded as wanted); ``requests`` has a ``key`` column and any others, which pass
    through. Keys match a household exactly: case, white space and Unicode
    form all matter. Null and empty keys miss. Every request gives one row,
    with ``found`` and, on a hit, the statistics; on a miss they are
    null. Repeated keys are answered each time.

    A left join on the key: Spark broadcasts the statistics when they are
    small and otherwise shuffles both sides, splitting a request key asked
    very often with adaptive skew handling.
    """
    answers = stats.select(
        F.col("household").alias("_household"),
        "average_voltage",
        "minimum_voltage",
        "maximum_voltage",
        *[c for c in ("reading_count",) if c in stats.columns],
    )
    cond = (requests[key] == answers["_household"]) & (requests[key] != F.lit(""))
    joined = requests.join(answers, cond, "left")
    return joined.withColumn("found", F.col("_household").isNotNull()).drop("_household")


def lookup_household(spark: SparkSession, stats: DataFrame, household: str | None) -> DataFrame:
    """Answer a single literal key: exactly one row, hit or miss.

    The key filter is pushed down to the statistics before the join, so only
    the matching household is read past the scan or state reader.
    """
    request = spark.createDataFrame([(household,)], "key string")
    match = stats.where(F.col("household") == F.lit(household)) if household else stats.limit(0)
    return lookup_households(match, request).select(*ANSWER_COLUMNS)
