"""Builders for small hand-made inputs."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from meterstream.schemas import MEASURES, TOPIC_SCHEMA


def message(household="household_1", date="16/12/2006", time="17:58:00", voltage="240.000", **changes) -> str:
    """A reading message value as the loader writes it, with fields changed or removed."""
    fields = {"date": date, "time": time}
    for m in MEASURES:
        fields[m] = "1.000"
    fields["voltage"] = voltage
    fields["household"] = household
    for k, v in changes.items():
        fields[k] = v
    for k in [k for k, v in fields.items() if v is _ABSENT]:
        del fields[k]
    return json.dumps(fields)


_ABSENT = object()
ABSENT = _ABSENT


def topic_frame(spark: SparkSession, values, partition: int = 0, start: int = 0) -> DataFrame:
    """Topic rows for message values (text or bytes), consecutive offsets in one partition."""
    import datetime as dt

    rows = []
    for i, v in enumerate(values):
        raw = v.encode("utf-8") if isinstance(v, str) else v
        key = None
        try:
            key = json.loads(v).get("household", "").encode("utf-8") if isinstance(v, str) else None
        except (ValueError, AttributeError):
            key = None
        rows.append((key, raw, "household_power_consumption", partition, start + i, dt.datetime(2025, 1, 1), 0))
    return spark.createDataFrame(rows, TOPIC_SCHEMA)
