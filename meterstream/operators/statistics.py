"""Voltage statistics per household: running, whole-history and late readings.

The monitoring job keeps, per household, the sum, count, minimum and maximum
of all voltages it has read, and publishes after every reading the average,
minimum and maximum so far. Minimum and maximum start from 0.0, so by default
the minimum of positive voltages is 0.0 and the maximum of negative ones is
0.0 (``zero_seed=True``); ``zero_seed=False`` gives the true extremes.

Two plans compute these:

* ``running_stats`` emits one row per reading. The sum adds one voltage at a
  time in arrival order in double precision, which is an inherently ordered
  fold; ``operators.blocks`` runs it block by block, so that a household of any
  size is spread over many tasks.
* ``household_stats`` gives one row per household. It is an ordinary grouped
  aggregate with map-side partial aggregation, so a household holding a third
  of all rows costs no more than any other; its sum is exact (a decimal sum
  rounded once to double), so it does not depend on how rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.functions.times import hour_label
from meterstream.operators.blocks import BLOCK_ROWS, running_fold

# Largest magnitude summed exactly as decimal(38,18) without risk of overflow.
_EXACT_SUM_LIMIT = 1e19


def seeded_min(x: Column, zero_seed: bool = True) -> Column:
    """The smaller of 0.0 and ``x`` when seeded, else ``x``."""
    return F.least(F.lit(0.0), x) if zero_seed else x


def seeded_max(x: Column, zero_seed: bool = True) -> Column:
    """The larger of 0.0 and ``x`` when seeded, else ``x``."""
    return F.greatest(F.lit(0.0), x) if zero_seed else x


def exact_sum(x: Column) -> list[Column]:
    """Aggregates whose combination (``finish_exact_sum``) is an exact sum.

    Values are summed as ``decimal(38,18)``, which holds every double voltage
    in its shortest decimal form, so the result is independent of the order
    Spark adds partial sums in. Groups holding a magnitude too large for the
    decimal fall back to the double sum.
    """
    return [
        F.try_sum(x.try_cast("decimal(38,18)")).alias("_exact_sum"),
        F.sum(x).alias("_double_sum"),
        F.max(F.abs(x)).alias("_max_abs"),
    ]


def finish_exact_sum() -> Column:
    exact_ok = (F.col("_max_abs") < F.lit(_EXACT_SUM_LIMIT)) & F.col("_exact_sum").isNotNull()
    return F.when(exact_ok, F.col("_exact_sum").cast("double")).otherwise(F.col("_double_sum"))


def running_stats(
    readings: DataFrame,
    key: str = "household",
    value: str = "voltage",
    order: Sequence[str] = ("partition", "offset"),
    zero_seed: bool = True,
    copy_of: Sequence[str] | None = None,
    event_time: str | None = "event_time",
    run: Column | None = None,
    keep: Sequence[str] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """One row per reading with the household's statistics up to and including it.

    Adds ``average_voltage``, ``minimum_voltage``, ``maximum_voltage`` and,
    when ``event_time`` names a column, the reading's own ``hour`` label.
    Readings are folded in ``order`` (arrival order), never in event-time
    order; nothing resets by hour. ``copy_of`` names columns that only
    re-delivered copies share; copies are equal in every column and count once.
    ``run`` and ``block_rows`` say how a household's readings are split
    (``operators.blocks``); no choice changes a result. ``keep`` limits the
    columns carried through (all by default).
    """
    rows = _narrowed(readings, [key, value, *order, *([event_time] if event_time else [])], copy_of, keep)
    return _published(running_fold(rows, key, value, order, run=run, block_rows=block_rows), zero_seed, event_time)


def _narrowed(readings: DataFrame, needed: Sequence[str], copy_of: Sequence[str] | None, keep: Sequence[str] | None) -> DataFrame:
    """The columns to carry through, with copies dropped by a hash over all of them, which spreads a busy household."""
    rows = readings if keep is None else readings.select(*dict.fromkeys([*keep, *needed, *(copy_of or ())]))
    return rows.distinct() if copy_of else rows


def _published(folded: DataFrame, zero_seed: bool, event_time: str | None) -> DataFrame:
    """The published statistics from a running fold."""
    out = folded.withColumns(
        {
            "average_voltage": F.col("_sum") / F.col("_n"),
            "minimum_voltage": seeded_min(F.col("_min"), zero_seed),
            "maximum_voltage": seeded_max(F.col("_max"), zero_seed),
        }
    ).drop("_sum", "_n", "_min", "_max")
    return out.withColumn("hour", hour_label(F.col(event_time))) if event_time else out


def household_stats(
    readings: DataFrame,
    key: str = "household",
    value: str = "voltage",
    zero_seed: bool = True,
) -> DataFrame:
    """Whole-history statistics per household.

    ``household, voltage_sum, reading_count, average_voltage, minimum_voltage,
    maximum_voltage``; households without readings are absent.
    """
    v = F.col(value)
    agg = readings.groupBy(key).agg(
        *exact_sum(v),
        F.count(F.lit(1)).alias("reading_count"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    )
    return agg.select(
        F.col(key).alias("household"),
        finish_exact_sum().alias("voltage_sum"),
        "reading_count",
        (finish_exact_sum() / F.col("reading_count")).alias("average_voltage"),
        seeded_min(F.col("_min"), zero_seed).alias("minimum_voltage"),
        seeded_max(F.col("_max"), zero_seed).alias("maximum_voltage"),
    )


def latest_results(
    readings: DataFrame,
    key: str = "household",
    value: str = "voltage",
    order: Sequence[str] = ("partition", "offset"),
    zero_seed: bool = True,
    event_time: str = "event_time",
) -> DataFrame:
    """Each household's last published result, without replaying every result.

    The last running result of a household is its whole-history statistics
    plus the hour label and offset of its last reading in arrival order, so
    this is one grouped aggregate with partial aggregation rather than a
    per-reading window.
    """
    v = F.col(value)
    last = F.max_by(F.struct(F.col(order[-1]).alias("offset"), F.col(event_time).alias("t")), F.struct(*order))
    agg = readings.groupBy(key).agg(
        *exact_sum(v),
        F.count(F.lit(1)).alias("_n"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
        last.alias("_last"),
    )
    return agg.select(
        F.col(key).alias("household"),
        F.col("_last.offset").alias("last_offset"),
        hour_label(F.col("_last.t")).alias("hour"),
        (finish_exact_sum() / F.col("_n")).alias("average_voltage"),
        seeded_min(F.col("_min"), zero_seed).alias("minimum_voltage"),
        seeded_max(F.col("_max"), zero_seed).alias("maximum_voltage"),
    )


def late_readings(
    readings: DataFrame,
    delay_seconds: int = 10,
    key: str = "household",
    value: str = "voltage",
    order: Sequence[str] = ("partition", "offset"),
    zero_seed: bool = True,
    event_time: str = "event_time",
    run: Column | None = None,
    keep: Sequence[str] | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Running results of readings that arrive behind the watermark.

    A reading is late when its event time is more than ``delay_seconds``
    before the greatest event time of its household's earlier arrivals, which
    is where a watermark of that delay would stand. Late readings still count
    in every statistic; this view only shows which they were, with
    ``lag_seconds`` behind that greatest earlier event time. The lateness test
    shares the running fold's partitioning and order, so it adds no shuffle.
    """
    rows = _narrowed(readings, [key, value, *order, event_time], None, keep)
    folded = running_fold(rows, key, value, order, time=event_time, run=run, block_rows=block_rows)
    lag = F.unix_seconds(F.col("_latest")) - F.unix_seconds(F.col(event_time))
    late = folded.withColumn("lag_seconds", lag).where(F.col("lag_seconds") > delay_seconds).drop("_latest")
    return _published(late, zero_seed, event_time)
