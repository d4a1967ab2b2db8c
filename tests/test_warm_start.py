"""A monitoring job that starts with the history of landed meter files in its state."""

from __future__ import annotations

import duckdb
import pytest

from meterstream.plans import result_sql, topic_reports, topic_upkeep
from meterstream.plans.stream_jobs import run_to_end


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_warm_start_equals_result_sql(spark, request, which):
    """Averages may differ in their last bits, as the history's sum has no order."""
    folder = request.getfixturevalue(which)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in ("reading_messages", "meter_lines", "meter_files"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    want = {r[:2]: r[2:] for r in con.execute(result_sql.WARM_START_SQL).fetchall()}
    rows = topic_upkeep.monitoring_warm_start_job(spark, folder).collect()
    got = {tuple(r)[:2]: tuple(r)[2:] for r in rows}
    assert len(rows) == len(got) and got.keys() == want.keys()
    for key, (*exact, average, low, high) in got.items():
        assert (*exact, low, high) == (*want[key][:3], *want[key][4:])
        assert average == pytest.approx(want[key][3], rel=1e-12)
    cold = {(r.partition, r.offset): r.average_voltage for r in topic_reports.running_voltage_stats(spark, folder).collect()}
    assert cold.keys() == got.keys() and any(got[k][3] != v for k, v in cold.items())
