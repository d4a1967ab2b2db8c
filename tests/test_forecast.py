"""The hourly forecast: better than each household's median, complete, and blind to what comes later."""

from __future__ import annotations

import datetime as dt
import statistics

import pytest

from meterstream.operators.forecast import hourly_forecast


def test_later_readings_do_not_matter(spark):
    """A household with a daily course, one with a single reading, and one that is read only later."""
    start = dt.datetime(2025, 1, 27, tzinfo=dt.timezone.utc)
    past = [("course", start - dt.timedelta(hours=h), 230.0 + (h % 24 < 12) * 4) for h in range(1, 2401)] + [("one", start - dt.timedelta(days=9), 0.0)]
    later = [("course", start, 10.0), ("course", start + dt.timedelta(minutes=59), 20.0), ("new", start, 1.0), ("one", start + dt.timedelta(days=7), 5.0)]
    schema = "household string, event_time timestamp, voltage double"
    without = {(r.household, r.hour): r.predicted_voltage for r in hourly_forecast(spark.createDataFrame(past, schema), start).collect()}
    rows = hourly_forecast(spark.createDataFrame(past + later, schema), start).collect()
    assert {(r.household, r.hour): r.predicted_voltage for r in rows} == without and len(without) == 336
    assert [(r.household, r.hour.hour, r.actual_voltage) for r in rows if r.actual_voltage is not None] == [("course", 0, 15.0)]
    course = {hour.hour: voltage for (household, hour), voltage in without.items() if household == "course"}
    assert min(course[h] for h in range(13, 24)) > max(course[h] for h in range(1, 12)) + 2
