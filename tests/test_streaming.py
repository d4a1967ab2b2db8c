"""The streaming monitoring job: stream equals batch, restarts, late data, state reads."""

from __future__ import annotations

import datetime as dt
import time
from pathlib import Path

import pytest
from helpers import message, topic_frame
from pyspark.sql import functions as F

from meterstream.functions.decoding import decode_readings
from meterstream.functions.rendering import render_results
from meterstream.operators.statistics import household_stats, running_stats
from meterstream import session
from meterstream.plans import stream_jobs, topic_reports
from meterstream.session import fresh_dir
from meterstream.sources import topic as topics
from meterstream.sources.topic import append_messages, publish, read_messages
from meterstream.streaming.monitoring import MonitoringJob, read_quarantine, read_results, start_monitoring
from meterstream.streaming.state import committed_batches, read_state
from meterstream.streaming.stats_state import read_household_stats, start_household_stats


def _job(spark):
    base = fresh_dir(spark, "test-monitoring")
    return MonitoringJob(f"{base}/topic", f"{base}/results", f"{base}/quarantine", f"{base}/checkpoint")


def _segments(spark):
    """Three arrivals of made-up readings; the last brings a reading hours late."""
    first = [message(household=h, time=f"17:{m:02d}:00", voltage=str(230 + m)) for m in range(10) for h in ("h1", "h2")]
    second = [message(household="h1", time=f"18:{m:02d}:00", voltage=str(240 + m)) for m in range(10)]
    second.append(message(voltage="?", household="h1"))
    third = [message(household="h1", time="9:00:00", voltage="200.5"), message(household="h3", voltage="-5")]
    frames, offset = [], 0
    for seg in (first, second, third):
        frames.append(topic_frame(spark, seg, start=offset))
        offset += len(seg)
    return frames


def test_stream_equals_batch_with_late_reading(spark):
    job = _job(spark)
    frames = _segments(spark)
    for frame in frames:
        append_messages(frame, job.topic)
        stream_jobs.run_to_end(start_monitoring(spark, job))
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    batch = render_results(running_stats(decode_readings(everything, on_error="drop")))
    want = {(r.partition, r.offset): r.result for r in batch.collect()}
    got = read_results(spark, job.results).collect()
    assert len(got) == len(want)
    assert {(r.partition, r.offset): r.result for r in got} == want
    late = [r for r in got if r.result.startswith('{"household":"h1","hour":"2006-12-16 09:00:00"')]
    assert len(late) == 1
    assert [r.error for r in read_quarantine(spark, job.quarantine).collect()] == ["bad_number"]
    first, last = committed_batches(spark, job.checkpoint)
    assert last - first >= 2


def test_redelivered_offset_counts_once(spark):
    job = _job(spark)
    frame = topic_frame(spark, [message(voltage="240"), message(voltage="250")])
    append_messages(frame, job.topic)
    stream_jobs.run_to_end(start_monitoring(spark, job))
    append_messages(frame.where("offset = 1"), job.topic)
    stream_jobs.run_to_end(start_monitoring(spark, job))
    assert read_results(spark, job.results).count() == 2
    state = read_state(spark, job.checkpoint).collect()
    assert [(r.reading_count, r.voltage_sum) for r in state] == [(2, 490.0)]


def test_redelivered_rejected_message_quarantined_once(spark):
    job = _job(spark)
    frame = topic_frame(spark, [message(voltage="240"), message(voltage="?"), message(x=1)])
    append_messages(frame, job.topic)
    stream_jobs.run_to_end(start_monitoring(spark, job))
    append_messages(frame.where("offset >= 1"), job.topic)
    stream_jobs.run_to_end(start_monitoring(spark, job))
    errors = sorted(r.error for r in read_quarantine(spark, job.quarantine).collect())
    assert errors == ["bad_number", "unknown_field"]
    assert read_results(spark, job.results).count() == 1


def test_state_readable_while_running_and_as_of_batch(spark):
    job = _job(spark)
    frames = _segments(spark)
    append_messages(frames[0], job.topic)
    query = start_monitoring(spark, job, available_now=False)
    try:
        query.processAllAvailable()
        append_messages(frames[1], job.topic)
        deadline = time.time() + 60
        while time.time() < deadline:
            query.processAllAvailable()
            if read_results(spark, job.results).count() >= 30:
                break
            time.sleep(0.5)
        assert query.isActive
        live = {r.household: r for r in read_state(spark, job.checkpoint).collect()}
        assert live["h1"].reading_count == 20 and live["h2"].reading_count == 10
        first, _ = committed_batches(spark, job.checkpoint)
        early = {r.household: r for r in read_state(spark, job.checkpoint, batch_id=first).collect()}
        assert early["h1"].reading_count == 10
        assert query.isActive
    finally:
        query.stop()


def test_new_checkpoint_replays_everything(spark):
    job = _job(spark)
    frames = _segments(spark)
    for frame in frames:
        append_messages(frame, job.topic)
    stream_jobs.run_to_end(start_monitoring(spark, job))
    fresh = MonitoringJob(job.topic, job.results + "-again", job.quarantine + "-again", job.checkpoint + "-again")
    stream_jobs.run_to_end(start_monitoring(spark, fresh))
    assert read_results(spark, fresh.results).count() == read_results(spark, job.results).count() == 32


def test_state_equals_batch_statistics(spark, small_dir):
    replay = stream_jobs.monitor_dump(spark, small_dir, slices=3)
    assert replay.runs == 3
    state = {r.household: r for r in read_state(spark, replay.job.checkpoint).collect()}
    batch = {r.household: r for r in topic_reports.household_voltage_stats(spark, small_dir).collect()}
    assert set(state) == set(batch)
    for h, b in batch.items():
        s = state[h]
        assert (s.reading_count, s.minimum_voltage, s.maximum_voltage) == (b.reading_count, b.minimum_voltage, b.maximum_voltage)
        assert s.voltage_sum == pytest.approx(b.voltage_sum, rel=1e-12)
    running = {(r.partition, r.offset): r for r in topic_reports.running_voltage_stats(spark, small_dir).collect()}
    streamed = {(r.partition, r.offset): r for r in read_results(spark, replay.job.results).collect()}
    assert set(running) == set(streamed)
    assert all(running[k].average_voltage == streamed[k].average_voltage for k in running)


def test_upsert_equals_whole_history(spark, small_dir):
    got = sorted(tuple(r) for r in stream_jobs.household_stats_upsert(spark, small_dir).collect())
    want = sorted(tuple(r) for r in topic_reports.household_voltage_stats(spark, small_dir).collect())
    assert got == want


def test_stream_aggregation_equals_batch(spark, small_dir):
    got = sorted(tuple(r) for r in stream_jobs.household_stats_stream(spark, small_dir).collect())
    want = sorted(tuple(r) for r in topic_reports.household_voltage_stats(spark, small_dir).collect())
    assert got == want


def test_stream_source_delivers_each_message_once(spark, small_dir):
    consumed = stream_jobs.reading_stream_source(spark, small_dir)
    dump = topic_reports.topic_dump(spark, small_dir)
    assert consumed.count() == consumed.select("partition", "offset").distinct().count()
    assert consumed.count() == dump.select("partition", "offset").distinct().count()
    assert dict(consumed.dtypes)["timestamp"] == "timestamp"
    assert consumed.where(F.col("timestamp") < F.lit(dt.datetime(2000, 1, 1))).count() == 0


def _run_in_parts(spark, frames, **options):
    job = _job(spark)
    job = MonitoringJob(job.topic, job.results, job.quarantine, job.checkpoint, source_options=tuple(options.items()))
    for frame in frames:
        append_messages(frame, job.topic)
        stream_jobs.run_to_end(start_monitoring(spark, job))
    return job


def test_many_small_micro_batches_lose_nothing(spark, small_dir):
    dump = topic_reports.topic_dump(spark, small_dir)
    job = _run_in_parts(spark, [dump], maxFilesPerTrigger="1")
    got = {(r.partition, r.offset): r.average_voltage for r in read_results(spark, job.results).collect()}
    want = {(r.partition, r.offset): r.average_voltage for r in topic_reports.running_voltage_stats(spark, small_dir).collect()}
    assert got == want


def test_busy_partition_is_written_by_many_tasks_and_read_in_order(spark):
    """One topic partition in many files, of which each micro-batch takes one; publishing a segment again adds nothing."""
    job = _job(spark)
    job = MonitoringJob(job.topic, job.results, job.quarantine, job.checkpoint, source_options=(("maxFilesPerTrigger", "1"),))
    numbers = spark.range(400).select("id", F.lit("h1").cast("binary").alias("key"), F.format_string(message(voltage="%d"), "id").cast("binary").alias("value"))
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        for segment, low in (("s0", 0), ("s1", 200), ("s1", 200)):
            publish(numbers.where(f"id >= {low} and id < {low + 200}"), job.topic, order=("id",), partitions=3, segment=segment)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(list(Path(job.topic).glob("segment=*/part-*"))) == 6
    stream_jobs.run_to_end(start_monitoring(spark, job))
    rows = read_results(spark, job.results).orderBy("offset").select("offset", "average_voltage", "maximum_voltage").collect()
    assert [tuple(r) for r in rows] == [(k, k / 2, float(k)) for k in range(400)]


def test_household_that_changes_partition_loses_nothing(spark):
    before = topic_frame(spark, [message(voltage="230")] * 3, partition=7)
    after = topic_frame(spark, [message(voltage="240")] * 4, partition=3)
    job = _run_in_parts(spark, [before, after])
    assert read_results(spark, job.results).count() == 7
    assert [r.reading_count for r in read_state(spark, job.checkpoint).collect()] == [7]


def test_stream_judges_messages_like_the_batch(spark):
    """Made-up messages that are valid in odd ways or broken in ways a parser may miss."""
    good = message()
    values = [
        message(date="1/1/2300"),
        good.encode()[:-5] + "é".encode()[:1],
        good.replace('"', "'"),
        good + " and more",
        good + "] " + good,
        good + good,
        message(voltage="240.0\n"),
        good,
    ]
    frame = topic_frame(spark, values)
    job = _run_in_parts(spark, [frame, frame.where("offset < 6")])
    rejected = {r.offset: r.error for r in read_quarantine(spark, job.quarantine).collect()}
    assert read_quarantine(spark, job.quarantine).count() == len(rejected)
    assert rejected == {1: "malformed_json", 2: "malformed_json", 3: "malformed_json", 4: "malformed_json", 5: "malformed_json", 6: "bad_number"}
    flagged = decode_readings(frame, on_error="flag").where("error is not null").collect()
    assert {r.offset: r.error for r in flagged} == rejected
    assert sorted(r.offset for r in read_results(spark, job.results).collect()) == [0, 7]


def test_lookups_answered_while_the_stream_runs(spark, small_dir):
    answers = stream_jobs.lookup_households_while_running(spark, small_dir).collect()
    last = {r.request_id: r for r in answers if r.read == 2}
    want = {r.request_id: (r.found, r.minimum_voltage, r.maximum_voltage) for r in topic_reports.lookup_requests(spark, small_dir).collect()}
    assert {k: (r.found, r.minimum_voltage, r.maximum_voltage) for k, r in last.items()} == want
    first = {r.request_id: r.reading_count or 0 for r in answers if r.read == 1}
    assert first.keys() == last.keys() and sum(first.values()) < sum(r.reading_count or 0 for r in last.values())


@pytest.mark.parametrize("comes_late", [False, True])
def test_missing_or_late_file_stops_the_stream(spark, comes_late):
    """The second of three arrivals is moved away before the stream reads the topic, or while it reads the third."""
    job = _job(spark)
    frames = _segments(spark)
    for k, frame in enumerate(frames):
        append_messages(frame, job.topic, segment=f"s{k}")
    folder, aside = Path(job.topic) / "segment=s1", Path(f"{job.topic}-aside")
    index, index_aside = Path(job.topic) / "_offsets" / "segment=s1", Path(f"{job.topic}-index-aside")
    folder.rename(aside)
    if comes_late:
        index.rename(index_aside)
        stream_jobs.run_to_end(start_monitoring(spark, job))
        aside.rename(folder)
        index_aside.rename(index)
    with pytest.raises(Exception, match="a file is missing or came late"):
        stream_jobs.run_to_end(start_monitoring(spark, job))


def test_offsets_are_never_given_twice(spark, monkeypatch):
    """A publish that ends between its messages and its index entry, and one after it."""
    folder = fresh_dir(spark, "crash")
    messages = topic_frame(spark, [message(household=f"h{k}") for k in range(40)]).select("key", "value")
    publish(messages, folder, partitions=3)

    def broken(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as patched:
        patched.setattr(topics, "_write_index", broken)
        with pytest.raises(OSError):
            publish(messages, folder, partitions=3)
    publish(messages, folder, partitions=3)
    rows = read_messages(spark, folder).groupBy("partition").agg(F.count("*").alias("n"), F.count_distinct("offset").alias("offsets"), F.max("offset").alias("last")).collect()
    assert sum(r.n for r in rows) == 120 and all(r.n == r.offsets == r.last + 1 for r in rows)


def test_statistics_go_on_from_the_checkpoint_alone(spark):
    base = fresh_dir(spark, "stats-state")
    frames = _segments(spark)
    for frame in (frames[0], frames[0].unionByName(frames[1]), frames[2]):
        append_messages(frame, f"{base}/topic")
        stream_jobs.run_to_end(start_household_stats(read_messages(spark, f"{base}/topic", streaming=True), f"{base}/checkpoint", 3))
    everything = decode_readings(frames[0].unionByName(frames[1]).unionByName(frames[2]), on_error="drop")
    for seed in (True, False):
        assert sorted(map(tuple, read_household_stats(spark, f"{base}/checkpoint", seed).collect())) == sorted(map(tuple, household_stats(everything, zero_seed=seed).collect()))


def test_micro_batches_are_bounded_by_size_and_have_all_partitions(spark, monkeypatch):
    """A topic larger than a micro-batch is taken in several, each with messages of every partition."""
    monkeypatch.setattr(topics, "BATCH_BYTES", 1)
    monkeypatch.setattr(session, "ROWS_IN_TASK", 20)
    values = [[message(household=f"h{p}", voltage=str(v)) for v in range(200)] for p in (0, 1)]
    job = _run_in_parts(spark, [topic_frame(spark, values[0], partition=0).unionByName(topic_frame(spark, values[1], partition=1))])
    results = spark.read.parquet(job.results)
    batches = results.groupBy("batch").agg(F.count_distinct("partition").alias("partitions")).collect()
    assert len(batches) > 10
    assert sum(batch.partitions == 2 for batch in batches) > len(batches) // 2
    got = sorted((r.partition, r.offset, r.average_voltage) for r in results.collect())
    assert got == [(p, k, k / 2) for p in (0, 1) for k in range(200)]
