"""Decoding and validation of reading messages."""

from __future__ import annotations

import datetime as dt

import pyarrow.parquet as pq
import pytest
from helpers import ABSENT, message, topic_frame

import model
from meterstream import session
from meterstream.functions.decoding import decode_readings, distinct_messages
from meterstream.plans import topic_reports
from meterstream.schemas import DECIMAL_SHAPE, MEASURES

# Each case changes one thing in a valid message; the values are made up for the test.
CASES = [
    ("valid", message(), None, 240.0),
    ("bare number", message(voltage=390.5), None, 390.5),
    ("voltage absent", message(voltage=ABSENT), None, 0.0),
    ("voltage null", message(voltage=None), None, 0.0),
    ("voltage empty", message(voltage=""), None, 0.0),
    ("question mark", message(voltage="?"), "bad_number", None),
    ("NaN text", message(voltage="NaN"), "bad_number", None),
    ("Infinity text", message(voltage="Infinity"), "bad_number", None),
    ("boolean", message(voltage=True), "bad_number", None),
    ("other measure bad", message(global_intensity="x1"), "bad_number", None),
    ("truncated", message()[:40], "malformed_json", None),
    ("not an object", "[1, 2]", "malformed_json", None),
    ("empty text", "", "malformed_json", None),
    ("extra field", message(x=1), "unknown_field", None),
    ("iso date", message(date="2007-01-01"), "bad_timestamp", None),
    ("impossible date", message(date="31/4/2007"), "bad_timestamp", None),
    ("hour 24", message(time="24:00:00"), "bad_timestamp", None),
    ("three-digit day", message(date="007/1/2007"), "bad_timestamp", None),
    ("zero-padded", message(date="07/01/2007", time="09:05:00"), None, 240.0),
    ("household absent", message(household=ABSENT), "missing_household", None),
    ("household null", message(household=None), "missing_household", None),
    ("extra field wins over bad number", message(voltage="?", x=1), "unknown_field", None),
]


@pytest.fixture(scope="module")
def decoded(spark):
    frame = topic_frame(spark, [c[1] for c in CASES])
    rows = decode_readings(frame, on_error="flag").orderBy("offset").collect()
    return {CASES[r.offset][0]: r for r in rows}


@pytest.mark.parametrize("name,value,error,voltage", CASES, ids=[c[0] for c in CASES])
def test_validation_outcome(decoded, name, value, error, voltage):
    row = decoded[name]
    assert row.error == error
    if error is None:
        assert row.voltage == voltage
        assert row.seq == row.offset


def test_event_time_and_absent_date(spark):
    frame = topic_frame(spark, [message(date="1/1/2007", time="0:00:00"), message(date=ABSENT), message(time=ABSENT)])
    rows = decode_readings(frame, on_error="drop").orderBy("offset").collect()
    assert rows[0].event_time == dt.datetime(2007, 1, 1, 0, 0)
    assert rows[1].event_time == dt.datetime(1970, 1, 1)
    assert rows[2].event_time == dt.datetime(1970, 1, 1)


def test_text_fields_kept_exactly(spark):
    # Made-up household names with case, spaces and accents.
    names = ["Household_1", " household_1", "ménage_é", "tab\there"]
    rows = decode_readings(topic_frame(spark, [message(household=n) for n in names]), on_error="drop")
    assert sorted(r.household for r in rows.collect()) == sorted(names)


def test_fail_mode_stops_at_invalid_message(spark):
    frame = topic_frame(spark, [message(), message(voltage="?")])
    with pytest.raises(Exception, match="invalid reading message"):
        decode_readings(frame, on_error="fail").collect()


def test_fail_mode_passes_valid_messages(spark):
    frame = topic_frame(spark, [message(), message(voltage=230.5)])
    assert [r.voltage for r in decode_readings(frame, on_error="fail").orderBy("offset").collect()] == [240.0, 230.5]


def test_copies_collapse(spark):
    frame = topic_frame(spark, [message(), message()])
    doubled = frame.unionByName(frame)
    assert distinct_messages(doubled).count() == 2


def _expected(data_dir):
    rows = pq.read_table(f"{data_dir}/reading_messages.parquet").to_pylist()
    out = {}
    for r in model.distinct_messages(rows):
        out[(r["partition"], r["offset"])] = model.decode(r["value"])
    return out


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_flagged_matches_model(spark, request, which):
    data_dir = request.getfixturevalue(which)
    expected = _expected(data_dir)
    got = {(r.partition, r.offset): r for r in topic_reports.decode_readings_flagged(spark, data_dir).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        g = got[k]
        assert g.error == e["error"], k
        if e["error"] is None:
            for c in ("household", "date", "time", "event_time", *model.MEASURES):
                assert getattr(g, c) == e[c], (k, c)


def test_error_summary_counts(spark, small_dir):
    expected = _expected(small_dir)
    got = {r.error: r for r in topic_reports.decode_error_summary(spark, small_dir).collect()}
    kinds = {e["error"] for e in expected.values()}
    assert set(got) == kinds
    for kind in kinds:
        of_kind = [e for e in expected.values() if e["error"] == kind]
        assert got[kind].messages == len(of_kind)
        assert got[kind].households == len({e["household"] for e in of_kind if e["household"] is not None})


def test_quarantine_and_valid_partition_the_messages(spark, small_dir):
    flagged = topic_reports.decode_readings_flagged(spark, small_dir)
    quarantine = topic_reports.bad_message_quarantine(spark, small_dir)
    valid = flagged.where("error is null").select("partition", "offset")
    bad = quarantine.select("partition", "offset")
    assert valid.intersect(bad).count() == 0
    assert valid.union(bad).distinct().count() == flagged.count()
    assert quarantine.where("raw_value is null").count() == 0


def test_strict_decoding_names_an_invalid_message(spark):
    good = topic_frame(spark, [message(voltage="1"), message(voltage="2")])
    bad = topic_frame(spark, [message(voltage="?")], partition=3, start=7)
    assert topic_reports.strict_failure(good) is None
    assert topic_reports.strict_failure(good.unionByName(bad)) == "invalid reading message at partition 3 offset 7: bad_number"


def test_copies_are_sought_after_messages_are_dealt_out(spark):
    """No aggregation before the shuffle, which would hold all texts of an input file."""
    plan = distinct_messages(topic_frame(spark, [message()]))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan
    assert "HashAggregate" not in plan[plan.index("Exchange hashpartitioning") :]


def test_each_measure_is_parsed_once(spark):
    """The text of a measure is matched against the shape of a number in one place of the plan."""
    name = "spark.sql.debug.maxToStringFields"
    before = spark.conf.get(name)
    try:
        spark.conf.set(name, "1000")
        plan = decode_readings(topic_frame(spark, [message()]), on_error="flag")._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.set(name, before)
    assert plan.count(DECIMAL_SHAPE) == len(MEASURES)


def test_more_messages_are_dealt_to_more_tasks(spark, monkeypatch):
    monkeypatch.setattr(session, "ROWS_IN_TASK", 2)
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    once = topic_frame(spark, [message()] * (2 * tasks + 1))
    rows = distinct_messages(once.unionByName(once))
    assert rows.rdd.getNumPartitions() == 2 * tasks + 1
    assert rows.count() == 2 * tasks + 1


def test_replay_decodes_the_topic_once(spark, small_dir, monkeypatch):
    calls = []

    def counted(messages, on_error="fail"):
        calls.append(on_error)
        return decode_readings(messages, on_error)

    monkeypatch.setattr(topic_reports, "decode_readings", counted)
    replayed = topic_reports.monitoring_replay(spark, small_dir)
    assert calls == ["flag"]
    rendered = topic_reports.rendered_results(spark, small_dir)
    assert sorted(replayed.collect()) == sorted(rendered.collect())
