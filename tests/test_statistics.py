"""Running and whole-history voltage statistics, rendering and lookups."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from helpers import message, topic_frame

import model
from meterstream.functions.decoding import decode_readings
from meterstream.functions.rendering import render_lookups, render_results
from meterstream.operators.lookup import lookup_household, lookup_households
from meterstream.operators.statistics import household_stats, late_readings, latest_results, running_stats
from meterstream.plans import events_readings, topic_reports

# (household, date, time, voltage) in arrival order; made-up readings.
GOLDEN = [
    ("household_1", "16/12/2006", "17:58:00", 240.0),
    ("household_2", "16/12/2006", "17:58:00", 390.5),
    ("household_1", "16/12/2006", "17:59:00", 240.25),
    ("household_2", "16/12/2006", "17:59:00", 400.5),
    ("household_1", "16/12/2006", "18:00:00", 245.75),
    ("household_1", "16/12/2006", "9:05:00", 230.0),
    ("household_3", "1/1/2007", "0:00:00", -5.0),
]

GOLDEN_RESULTS = [
    '{"household":"household_1","hour":"2006-12-16 17:00:00","average_voltage":240.00,"minimum_voltage":0.00,"maximum_voltage":240.00}',
    '{"household":"household_2","hour":"2006-12-16 17:00:00","average_voltage":390.50,"minimum_voltage":0.00,"maximum_voltage":390.50}',
    '{"household":"household_1","hour":"2006-12-16 17:00:00","average_voltage":240.13,"minimum_voltage":0.00,"maximum_voltage":240.25}',
    '{"household":"household_2","hour":"2006-12-16 17:00:00","average_voltage":395.50,"minimum_voltage":0.00,"maximum_voltage":400.50}',
    '{"household":"household_1","hour":"2006-12-16 18:00:00","average_voltage":242.00,"minimum_voltage":0.00,"maximum_voltage":245.75}',
    '{"household":"household_1","hour":"2006-12-16 09:00:00","average_voltage":239.00,"minimum_voltage":0.00,"maximum_voltage":245.75}',
    '{"household":"household_3","hour":"2007-01-01 00:00:00","average_voltage":-5.00,"minimum_voltage":-5.00,"maximum_voltage":0.00}',
]


@pytest.fixture(scope="module")
def golden(spark):
    values = [message(household=h, date=d, time=t, voltage=v) for h, d, t, v in GOLDEN]
    return decode_readings(topic_frame(spark, values), on_error="drop")


def test_golden_results(golden):
    rows = render_results(running_stats(golden)).orderBy("offset").collect()
    assert [r.result for r in rows] == GOLDEN_RESULTS


def test_true_extremes(golden):
    rows = running_stats(golden, zero_seed=False).orderBy("offset").collect()
    assert [(r.minimum_voltage, r.maximum_voltage) for r in rows][-2:] == [(230.0, 245.75), (-5.0, -5.0)]


def test_golden_final_state(golden):
    seeded = {r.household: r for r in household_stats(golden).collect()}
    true = {r.household: r for r in household_stats(golden, zero_seed=False).collect()}
    assert (seeded["household_1"].voltage_sum, seeded["household_1"].reading_count) == (956.0, 4)
    assert (seeded["household_2"].voltage_sum, seeded["household_2"].reading_count) == (791.0, 2)
    assert (seeded["household_1"].minimum_voltage, seeded["household_1"].maximum_voltage) == (0.0, 245.75)
    assert (seeded["household_3"].minimum_voltage, seeded["household_3"].maximum_voltage) == (-5.0, 0.0)
    assert (true["household_1"].minimum_voltage, true["household_3"].maximum_voltage) == (230.0, -5.0)


def test_golden_lookups(spark, golden):
    # Made-up lookup keys, including near misses.
    keys = [(1, "household_1"), (2, "nobody"), (3, "Household_1"), (4, " household_1"), (5, ""), (6, None), (7, 'a"b\\c\td')]
    requests = spark.createDataFrame(keys, "request_id long, key string")
    answers = {r.request_id: r for r in render_lookups(lookup_households(household_stats(golden), requests)).collect()}
    assert answers[1].answer == '{"key":"household_1", "average_voltage":239.00, "minimum_voltage":0.00, "maximum_voltage":245.75}'
    assert answers[2].answer == '{"key":"nobody", "message":"No state found for the given key."}'
    assert [answers[i].found for i in range(1, 8)] == [True, False, False, False, False, False, False]
    assert answers[6].answer == '{"key":null, "message":"No state found for the given key."}'
    assert answers[7].answer == '{"key":"a\\"b\\\\c\\td", "message":"No state found for the given key."}'


def test_single_lookup(spark, golden):
    hit = lookup_household(spark, household_stats(golden), "household_1").collect()
    miss = lookup_household(spark, household_stats(golden), "nobody").collect()
    assert len(hit) == 1 and hit[0].found and hit[0].average_voltage == 239.0
    assert len(miss) == 1 and not miss[0].found and miss[0].average_voltage is None


def test_latest_result(golden):
    rows = {r.household: r for r in latest_results(golden).collect()}
    assert rows["household_1"].last_offset == 5
    assert rows["household_1"].hour == "2006-12-16 09:00:00"
    assert rows["household_1"].average_voltage == 239.0


def test_late_reading_counts(golden):
    late = late_readings(golden).collect()
    assert [(r.offset, r.lag_seconds) for r in late] == [(5, 8 * 3600 + 55 * 60)]
    assert late[0].average_voltage == 239.0


def test_copies_count_once(spark):
    values = [message(voltage="240.0"), message(voltage="250.0")]
    frame = topic_frame(spark, values)
    readings = decode_readings(frame.unionByName(frame), on_error="drop")
    rows = running_stats(readings, copy_of=("partition", "offset")).orderBy("offset").collect()
    assert [r.average_voltage for r in rows] == [240.0, 245.0]


def test_two_decimal_rounding(spark):
    from pyspark.sql import functions as F

    from meterstream.functions.rendering import two_decimals

    values = [240.125, 2.675, 0.005, -0.001, 0.0, -5.0, 1e-5]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.t for r in df.select(two_decimals(F.col("x")).alias("t")).collect()]
    assert got == [model.two_decimals(v) for v in values]
    assert got == ["240.13", "2.68", "0.01", "0.00", "0.00", "-5.00", "0.00"]


def test_common_numbers_are_written_as_decimals(spark):
    """Formatting is slow and is left to numbers that a decimal has no room for; both give the same text."""
    from pyspark.sql import functions as F

    from meterstream.functions.rendering import two_decimals

    df = spark.range(20_000).select(((F.col("id") - 5_000) / 1000 * F.pow(F.lit(10.0), F.col("id") % 17)).alias("x"))
    df = df.union(spark.createDataFrame([(float("nan"),), (float("inf"),), (None,)], "x double"))
    texts = df.select("x", two_decimals(F.col("x")).alias("t"), F.format_string("%.2f", "x").alias("formatted"))
    assert "as decimal(18,2)" in texts._jdf.queryExecution().optimizedPlan().toString()
    assert texts.where("t != replace(formatted, '-0.00', '0.00') and formatted != t").count() == 0


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_running_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    rows = pq.read_table(f"{data_dir}/reading_messages.parquet").to_pylist()
    valid = []
    for r in model.distinct_messages(rows):
        d = model.decode(r["value"])
        if d["error"] is None:
            valid.append({**d, "partition": r["partition"], "offset": r["offset"]})
    expected, state = model.running(valid)
    got = {(r.partition, r.offset): r for r in topic_reports.rendered_results(spark, data_dir).collect()}
    assert len(got) == len(expected)
    for e in expected:
        assert got[(e["partition"], e["offset"])].result == model.result_line(e)
    running = {(r.partition, r.offset): r for r in topic_reports.running_voltage_stats(spark, data_dir).collect()}
    for e in expected:
        g = running[(e["partition"], e["offset"])]
        assert (g.average_voltage, g.minimum_voltage, g.maximum_voltage) == (
            e["average_voltage"], e["minimum_voltage"], e["maximum_voltage"])
    stats = {r.household: r for r in topic_reports.household_voltage_stats(spark, data_dir).collect()}
    assert set(stats) == set(state)
    for h, (s, n, lo, hi) in state.items():
        assert stats[h].reading_count == n
        assert math.isclose(stats[h].voltage_sum, s, rel_tol=1e-12)
        assert (stats[h].minimum_voltage, stats[h].maximum_voltage) == (min(0.0, lo), max(0.0, hi))


def test_events_running_results_brute_force(spark, small_dir):
    events = pq.read_table(f"{small_dir}/events.parquet").to_pylist()
    distinct = {tuple(sorted(e.items(), key=lambda kv: kv[0])) for e in events
                if e["user_id"] is not None and e["ts"] is not None and e["value"] is not None}
    rows = [dict(t) for t in distinct]
    rows.sort(key=lambda e: (e["event_id"], e["ts"], e["value"]))
    readings = [{"household": f"household_{e['user_id']}", "voltage": e["value"], "seq": e["event_id"],
                 "event_time": e["ts"].replace(microsecond=0)} for e in rows]
    expected, _ = model.running(readings)
    want = sorted((e["seq"], e["household"], model.hour(e["event_time"]), e["average_voltage"],
                   e["minimum_voltage"], e["maximum_voltage"]) for e in expected)
    got = sorted(tuple(r) for r in events_readings.events_running_results(spark, small_dir).collect())
    assert got == want
