"""Running statistics computed block by block equal a plain fold over each household."""

from __future__ import annotations

from collections import defaultdict

import pytest
from helpers import message, topic_frame
from pyspark.sql import functions as F

from meterstream.functions.decoding import decode_readings
from meterstream.operators.statistics import late_readings, running_stats
from meterstream.plans import meter_loads, topic_reports

POSITION = ("partition", "offset")


def _folded(readings, order):
    """Per position: household, average and zero-seeded extremes, adding one voltage at a time."""
    households = defaultdict(list)
    for r in {tuple(r[c] for c in (*order, "household", "voltage")) for r in readings.collect()}:
        households[r[-2]].append((r[:-2], r[-1]))
    out = {}
    for household, rows in households.items():
        total, low, high = 0.0, 0.0, 0.0
        for n, (position, voltage) in enumerate(sorted(rows), 1):
            total, low, high = total + voltage, min(low, voltage), max(high, voltage)
            out[position] = (household, total / n, low, high)
    return out


def _published(running, order):
    rows = running.collect()
    out = {tuple(r[c] for c in order): (r.household, r.average_voltage, r.minimum_voltage, r.maximum_voltage) for r in rows}
    assert len(out) == len(rows)
    return out


@pytest.mark.parametrize("which,size", [("small_dir", 25), ("odd_dir", 300), ("odd_dir", 200_000)])
def test_topic_blocks_equal_a_plain_fold(spark, request, which, size):
    readings = topic_reports.valid_readings(spark, request.getfixturevalue(which))
    keep = (*POSITION, "household", "voltage", "event_time")
    running = running_stats(readings, copy_of=POSITION, keep=keep, block_rows=size)
    assert _published(running, POSITION) == _folded(readings, POSITION)


def test_files_that_share_a_modification_time_are_split(spark, small_dir):
    order = meter_loads.PUBLISH_ORDER
    readings = meter_loads.file_readings(spark, small_dir).withColumn("modified_at", F.lit("2025-01-01").cast("timestamp"))
    assert _published(running_stats(readings, order=order, block_rows=30), order) == _folded(readings, order)


def test_signed_voltages_copies_and_far_dates(spark):
    # Made-up readings: one household, re-delivered copies, negative voltages, one date beyond nanosecond clocks.
    values = [message(household="h", time=f"1:{i:02d}:00", voltage=str((-1) ** i * (i + 0.1))) for i in range(50)]
    values[20] = message(household="h", date="1/1/2300", voltage="7")
    frame = topic_frame(spark, values)
    readings = decode_readings(frame.unionByName(frame.where("offset % 3 = 0")), on_error="drop")
    running = running_stats(readings, copy_of=POSITION, block_rows=4)
    assert _published(running, POSITION) == _folded(readings, POSITION)
    assert running.where("offset = 20").first().hour == "2300-01-01 17:00:00"
    late = late_readings(readings.distinct(), block_rows=4)
    assert sorted(r.offset for r in late.collect()) == list(range(21, 50))


def test_nan_is_the_same_in_every_block_size(spark):
    # Made-up readings; the sixth has no usable value.
    rows = [("h", 0, i, float("nan") if i == 5 else float(i)) for i in range(12)]
    readings = spark.createDataFrame(rows, "household string, partition int, offset long, voltage double")
    results = [
        sorted(str(tuple(r)) for r in running_stats(readings, event_time=None, block_rows=size).collect()) for size in (3, 100)
    ]
    assert results[0] == results[1]


def test_late_readings_do_not_depend_on_blocks(spark, odd_dir):
    readings = topic_reports.distinct_readings(spark, odd_dir, "household", "voltage", "event_time")
    small, whole = (sorted(map(tuple, late_readings(readings, block_rows=size).collect())) for size in (300, 10**9))
    assert small == whole and small
