"""The lookup table: current after every refresh, from changed households alone, one bucket for one key."""

from __future__ import annotations

from helpers import message, topic_frame

from meterstream.plans.stream_jobs import run_to_end
from meterstream.session import fresh_dir
from meterstream.sources.topic import append_messages
from meterstream.streaming.lookup_table import LookupTable
from meterstream.streaming.monitoring import MonitoringJob, start_monitoring
from meterstream.streaming.state import committed_batches, read_state


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_refresh_takes_only_changed_households(spark):
    base = fresh_dir(spark, "lookup-table")
    job = MonitoringJob(f"{base}/topic", f"{base}/results", f"{base}/quarantine", f"{base}/checkpoint", state_partitions=3)
    table = LookupTable(spark, job.checkpoint, f"{base}/lookups", buckets=4)
    arrivals = [[(f"h{k}", "230") for k in range(20)], [("h3", "250"), ("new", "-1"), ("h3", "210")], [("h3", "?"), ("h4", "240")]]
    offset, changed = 0, []
    for arrival in arrivals:
        append_messages(topic_frame(spark, [message(household=h, voltage=v) for h, v in arrival], start=offset), job.topic)
        offset += len(arrival)
        run_to_end(start_monitoring(spark, job))
        done, (_, last) = table.log.last_batch(), committed_batches(spark, job.checkpoint)
        changed.append(sorted(r.household for r in table.changes(done, last).collect()))
        assert table.refresh() == last == table.refresh()
        for seed in (True, False):
            assert _rows(table.stats(seed)) == _rows(read_state(spark, job.checkpoint, zero_seed=seed))
    assert changed[0] == sorted(f"h{k}" for k in range(20))
    assert changed[1:] == [["h3", "new"], ["h4"]]

    found = table.lookup("h3")
    assert [tuple(r) for r in found.collect()] == [("h3", True, 230.0, 0.0, 250.0)]
    for key in ("nobody", "", None, "H3"):
        assert [tuple(r) for r in table.lookup(key).collect()] == [(key, False, None, None, None)]
    read = {name.split("bucket=")[1].split("/")[0] for name in table.log.rows().where("bucket = 1").inputFiles() if "bucket=" in name}
    assert len(read) <= 4
