"""A plain-Python model of the decoding and statistics rules, for tests.

It works one message at a time with the standard library, independently of
the Spark plans, so that tests can compare the two on small tables.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import re

MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)
ALLOWED = {"date", "time", *MEASURES, "household"}
DECIMAL = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")
DATE_TIME = re.compile(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2}):([0-9]{2})")
EPOCH = dt.datetime(1970, 1, 1)


def _number(v):
    """(value, ok) for one measure."""
    if v is None or v == "":
        return 0.0, True
    if isinstance(v, bool):
        return None, False
    if isinstance(v, (int, float)):
        x = float(v)
    elif isinstance(v, str) and DECIMAL.fullmatch(v):
        x = float(v)
    else:
        return None, False
    return (x, True) if math.isfinite(x) else (None, False)


def parse_moment(date, time):
    m = DATE_TIME.fullmatch(f"{date} {time}")
    if not m:
        return None
    d, mo, y, h, mi, s = (int(g) for g in m.groups())
    try:
        return dt.datetime(y, mo, d, h, mi, s)
    except ValueError:
        return None


def decode(value: bytes | None) -> dict:
    """The reading of one message value, with ``error`` set when it fails."""
    text = value.decode("utf-8", errors="replace") if value is not None else None
    try:
        obj = json.loads(text) if text is not None else None
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return {"error": "malformed_json", "household": None}
    household = obj.get("household")
    if household is not None and not isinstance(household, str):
        household = json.dumps(household)
    if set(obj) - ALLOWED:
        return {"error": "unknown_field", "household": household}
    if household is None:
        return {"error": "missing_household", "household": None}
    out = {"household": household, "date": obj.get("date"), "time": obj.get("time")}
    for m in MEASURES:
        x, ok = _number(obj.get(m))
        if not ok:
            return {"error": "bad_number", "household": household}
        out[m] = x
    if out["date"] is None or out["time"] is None:
        out["event_time"] = EPOCH
    else:
        moment = parse_moment(out["date"], out["time"])
        if moment is None:
            return {"error": "bad_timestamp", "household": household}
        out["event_time"] = moment
    out["error"] = None
    return out


def distinct_messages(rows):
    """One row per (partition, offset), in (partition, offset) order."""
    seen = {}
    for r in rows:
        seen.setdefault((r["partition"], r["offset"]), r)
    return [seen[k] for k in sorted(seen)]


def hour(moment: dt.datetime) -> str:
    return moment.strftime("%Y-%m-%d %H:00:00")


def running(readings, zero_seed=True):
    """Running statistics per household, folding in the given order."""
    state = {}
    out = []
    for r in readings:
        h = r["household"]
        s, n, lo, hi = state.get(h, (0.0, 0, math.inf, -math.inf))
        v = r["voltage"]
        s, n, lo, hi = s + v, n + 1, min(lo, v), max(hi, v)
        state[h] = (s, n, lo, hi)
        out.append(
            {
                **r,
                "average_voltage": s / n,
                "minimum_voltage": min(0.0, lo) if zero_seed else lo,
                "maximum_voltage": max(0.0, hi) if zero_seed else hi,
            }
        )
    return out, state


def two_decimals(x: float) -> str:
    """Half-up rounding from the shortest decimal form, '-0.00' written '0.00'."""
    from decimal import ROUND_HALF_UP, Decimal

    text = str(Decimal(repr(x)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
    return "0.00" if text == "-0.00" else text


def json_text(s) -> str:
    return json.dumps(s, ensure_ascii=False)


def result_line(r) -> str:
    return (
        '{"household":' + json_text(r["household"]) + ',"hour":"' + hour(r["event_time"]) + '"'
        + ',"average_voltage":' + two_decimals(r["average_voltage"])
        + ',"minimum_voltage":' + two_decimals(r["minimum_voltage"])
        + ',"maximum_voltage":' + two_decimals(r["maximum_voltage"]) + "}"
    )


METER_FIELDS = ("date", "time") + MEASURES


def scan_lines(lines):
    """Meter lines -> {(file_path, line_no): nine fields (+ field count)}."""
    first = {}
    for r in lines:
        p = r["file_path"]
        first[p] = min(first.get(p, r["line_no"]), r["line_no"])
    out = {}
    for r in lines:
        if r["line_no"] == first[r["file_path"]]:
            continue
        text = r["line"].strip(" \t\r")
        if not text:
            continue
        pieces = text.split(";")
        row = {name: (pieces[i] if i < len(pieces) else None) for i, name in enumerate(METER_FIELDS)}
        row["field_count"] = len(pieces)
        out[(r["file_path"], r["line_no"])] = row
    return out


def finite_decimal(text):
    if text is None or not DECIMAL.fullmatch(text):
        return None
    x = float(text)
    return x if math.isfinite(x) else None


def reject_reason(row, household):
    if household is None:
        return "unassigned_file"
    if row["field_count"] < 9:
        return "short_line"
    for m in MEASURES:
        if row[m] != "" and finite_decimal(row[m]) is None:
            return "bad_number"
    if parse_moment(row["date"], row["time"]) is None:
        return "bad_timestamp"
    return None
