"""Meter file scanning, tagging, fan-out, encoding and the loader."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from meterstream.plans import meter_loads
from meterstream.sources.topic import publish, read_messages

HEADER = "date;time;global_active_power;global_reactive_power;voltage;global_intensity;sub_metering_1;sub_metering_2;sub_metering_3"

# Made-up meter files: path -> lines.
FILES = {
    "a.txt": [
        HEADER,
        "16/12/2006;17:58:00;2.400;0.100;240.000;10.000;0.000;1.000;17.000",
        "16/12/2006;17:59:00;2.500;0.120;240.250;10.400;0.000;2.000;16.000;extra",
        "  16/12/2006;18:00:00;?;?;?;?;?;?;?\t\r",
        "",
        "16/12/2006;18:01:00;2.5",
    ],
    "b.txt": ["16/12/2006;17:58:00;1;1;230;1;1;1;1", "16/12/2006;17:59:00;1;1;231;1;1;1;1"],
    "header_only.txt": [HEADER],
}


@pytest.fixture(scope="module")
def lines(spark):
    rows = [(p, i + 1, line) for p, ls in FILES.items() for i, line in enumerate(ls)]
    return spark.createDataFrame(rows, "file_path string, line_no long, line string")


def test_scan_matches_model(spark, small_dir):
    expected = model.scan_lines(pq.read_table(f"{small_dir}/meter_lines.parquet").to_pylist())
    got = {(r.file_path, r.line_no): r for r in meter_loads.meter_file_scan(spark, small_dir).collect()}
    assert set(got) == set(expected)
    for k, e in expected.items():
        assert all(getattr(got[k], f) == e[f] for f in model.METER_FIELDS), k


def test_reject_report_matches_model(spark, small_dir):
    files = {r["file_path"]: r["household"] for r in pq.read_table(f"{small_dir}/meter_files.parquet").to_pylist()}
    scanned = model.scan_lines(pq.read_table(f"{small_dir}/meter_lines.parquet").to_pylist())
    expected = {k: model.reject_reason(e, files[k[0]]) for k, e in scanned.items()}
    expected = {k: v for k, v in expected.items() if v}
    got = {(r.file_path, r.line_no): r.reason for r in meter_loads.meter_file_reject_report(spark, small_dir).collect()}
    assert got == expected


def test_publish_keeps_household_order(spark, tmp_path):
    msgs = spark.createDataFrame(
        [(b"h1", b"{}", 3), (b"h1", b"{}", 1), (b"h2", b"{}", 2), (b"h1", b"{}", 2)], "key binary, value binary, n int"
    )
    dest = str(tmp_path / "topic")
    publish(msgs, dest, order=("n",), partitions=4)
    publish(msgs.where("n = 3"), dest, order=("n",), partitions=4)
    written = read_messages(spark, dest).collect()
    parts = {r.key: r.partition for r in written}
    assert all(r.partition == parts[r.key] for r in written)
    h1 = sorted((r.offset for r in written if r.key == b"h1"))
    assert len(h1) == 4 and len(set(h1)) == 4
    by_partition = {}
    for r in written:
        by_partition.setdefault(r.partition, []).append(r.offset)
    assert all(sorted(o) == list(range(len(o))) for o in by_partition.values())


def test_publish_numbers_a_busy_partition_densely_in_order(spark, tmp_path):
    rows = [(b"busy", f"{i}".encode(), i) for i in range(5000)] + [(b"quiet", b"x", i) for i in range(10)]
    msgs = spark.createDataFrame(rows, "key binary, value binary, n int").repartition(7)
    for name, block in [("busy", None), ("busy-blocked", F.floor(F.col("n") / F.lit(64)))]:
        dest = str(tmp_path / name)
        publish(msgs, dest, order=("n",), partitions=3, run=block)
        written = read_messages(spark, dest).where("key = X'62757379'").orderBy("offset").collect()
        assert [r.offset for r in written] == list(range(5000))
        assert [int(r.value) for r in written] == list(range(5000))


def test_file_running_stats_order(spark, small_dir):
    files = {r["file_path"]: r for r in pq.read_table(f"{small_dir}/meter_files.parquet").to_pylist()}
    scanned = model.scan_lines(pq.read_table(f"{small_dir}/meter_lines.parquet").to_pylist())
    accepted = []
    for k, e in scanned.items():
        h = files[k[0]]["household"]
        if model.reject_reason(e, h) is None:
            accepted.append({**e, "file_path": k[0], "line_no": k[1], "household": h,
                             "modified_at": files[k[0]]["modified_at"],
                             "voltage": 0.0 if e["voltage"] == "" else float(e["voltage"]),
                             "event_time": model.parse_moment(e["date"], e["time"])})
    accepted.sort(key=lambda r: (r["modified_at"], r["file_path"], r["line_no"]))
    expected, _ = model.running(accepted)
    got = {(r.file_path, r.line_no): r for r in meter_loads.meter_file_running_stats(spark, small_dir).collect()}
    assert len(got) == len(expected)
    for e in expected:
        g = got[(e["file_path"], e["line_no"])]
        assert (g.average_voltage, g.minimum_voltage, g.maximum_voltage, g.hour) == (
            e["average_voltage"], e["minimum_voltage"], e["maximum_voltage"], model.hour(e["event_time"]))


def test_load_job_reads_back_fan_out(spark, small_dir):
    fanned = sorted(
        (r.household, r.file_path, r.line_no, r.copy, r.voltage)
        for r in meter_loads.fan_out_households(spark, small_dir).collect()
    )
    loaded = sorted(tuple(r) for r in meter_loads.meter_file_load_job(spark, small_dir).collect())
    assert loaded == fanned


def test_published_seq_follows_file_order(spark, small_dir):
    rows = meter_loads.publish_readings(spark, small_dir).collect()
    encoded = meter_loads.encode_meter_readings(spark, small_dir).collect()
    assert len(rows) == len(encoded)
    per_key = {}
    for r in rows:
        per_key.setdefault(r.key, []).append(r.seq)
    assert all(sorted(s) == list(range(len(s))) for s in per_key.values())


def test_modified_at_is_timestamp(spark, small_dir):
    listing = meter_loads.meter_files(spark, small_dir)
    assert dict(listing.dtypes)["modified_at"] == "timestamp"
    assert isinstance(listing.first().modified_at, dt.datetime)


def test_lines_join_their_file_without_a_sort(spark, small_dir):
    """The table of files is small, so lines need not be shuffled to meet it."""
    plan = meter_loads.tag_household(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
