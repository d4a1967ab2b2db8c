"""The jobs against the SQL statement of their results, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from meterstream.plans import events_readings, meter_loads, result_sql, stream_jobs, topic_reports

TABLES = ("reading_messages", "meter_lines", "meter_files", "fanout_profiles", "lookup_keys", "events")

PAIRS = {
    "decode_readings_flagged": (topic_reports.decode_readings_flagged, result_sql.DECODE_READINGS_FLAGGED_SQL),
    "bad_message_quarantine": (topic_reports.bad_message_quarantine, result_sql.BAD_MESSAGE_QUARANTINE_SQL),
    "decode_error_summary": (topic_reports.decode_error_summary, result_sql.DECODE_ERROR_SUMMARY_SQL),
    "event_time": (topic_reports.event_time, result_sql.EVENT_TIME_SQL),
    "hour_label": (topic_reports.hour_labels, result_sql.HOUR_LABEL_SQL),
    "running_stats": (topic_reports.running_voltage_stats, result_sql.RUNNING_STATS_SQL),
    "running_stats_true_extremes": (
        topic_reports.running_voltage_stats_true_extremes, result_sql.RUNNING_STATS_TRUE_EXTREMES_SQL),
    "render_results": (topic_reports.rendered_results, result_sql.RENDER_RESULTS_SQL),
    "household_stats": (topic_reports.household_voltage_stats, result_sql.HOUSEHOLD_STATS_SQL),
    "household_stats_true_extremes": (
        topic_reports.household_voltage_stats_true_extremes, result_sql.HOUSEHOLD_STATS_TRUE_EXTREMES_SQL),
    "lookup_households": (topic_reports.lookup_requests, result_sql.LOOKUP_HOUSEHOLDS_SQL),
    "latest_result_per_household": (
        topic_reports.latest_result_per_household, result_sql.LATEST_RESULT_PER_HOUSEHOLD_SQL),
    "meter_file_scan": (meter_loads.meter_file_scan, result_sql.METER_FILE_SCAN_SQL),
    "tag_household": (meter_loads.tag_household, result_sql.TAG_HOUSEHOLD_SQL),
    "meter_file_reject_report": (meter_loads.meter_file_reject_report, result_sql.METER_FILE_REJECT_REPORT_SQL),
    "meter_file_household_stats": (
        meter_loads.meter_file_household_stats, result_sql.METER_FILE_HOUSEHOLD_STATS_SQL),
    "meter_file_running_stats": (meter_loads.meter_file_running_stats, result_sql.METER_FILE_RUNNING_STATS_SQL),
    "events_running_results": (events_readings.events_running_results, result_sql.EVENTS_RUNNING_RESULTS_SQL),
    "late_readings_kept": (topic_reports.late_readings_kept, result_sql.LATE_READINGS_KEPT_SQL),
    "encode_readings": (meter_loads.encode_meter_readings, result_sql.ENCODE_READINGS_SQL),
    "decode_readings": (topic_reports.decode_readings_strictly, result_sql.DECODE_READINGS_SQL),
    "publish_readings": (meter_loads.publish_readings, result_sql.PUBLISH_READINGS_SQL),
    "render_lookups": (topic_reports.rendered_lookups, result_sql.RENDER_LOOKUPS_SQL),
    "lookup_single_household": (topic_reports.lookup_single_household, result_sql.LOOKUP_SINGLE_HOUSEHOLD_SQL),
}


def _duck(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, float) and math.isnan(value):
        return "nan"
    return value


def _rows(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


@pytest.fixture(scope="module")
def ducks(small_dir, odd_dir):
    return {"small": (small_dir, _duck(small_dir)), "odd": (odd_dir, _duck(odd_dir))}


@pytest.mark.parametrize("which", ["small", "odd"])
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_result_sql(spark, ducks, which, name):
    data_dir, con = ducks[which]
    job, sql = PAIRS[name]
    got = _rows(job(spark, data_dir).collect())
    want = _rows(con.execute(sql).fetchall())
    assert len(got) == len(want)
    assert got == want


def test_statistics_as_of_the_first_batch(spark, small_dir):
    """The earlier state has fewer readings of no household more, and lookups answer from it."""
    early = {r.household: r.reading_count for r in stream_jobs.state_snapshot_at_batch(spark, small_dir).collect()}
    final = {r.household: r.reading_count for r in topic_reports.household_voltage_stats(spark, small_dir).collect()}
    assert early.keys() <= final.keys() and all(n <= final[k] for k, n in early.items()) and sum(early.values()) < sum(final.values())
    answers = stream_jobs.lookup_households_as_of_batch(spark, small_dir).collect()
    assert answers and all(r.found == (r.key in early) for r in answers)
