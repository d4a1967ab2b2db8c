"""SQL (DuckDB) stating what the jobs return.

Each constant is a DuckDB query over the input tables registered as views
under their own names (``reading_messages``, ``meter_lines``, ...). Tests run
them next to the Spark jobs and compare the rows. Running sums are folded
with ``list_reduce`` over the ordered window list so that DuckDB adds in the
same order as the jobs do; whole-history sums add exact decimals; two-decimal
texts are rounded half up from the shortest decimal form.
"""

from __future__ import annotations

from meterstream.schemas import DATE_TIME_SHAPE, DECIMAL_SHAPE, MEASURES, MESSAGE_FIELDS, METER_FIELDS

_ALLOWED = ", ".join(f"'{f}'" for f in MESSAGE_FIELDS)


def _measure_sql(m: str) -> str:
    t = f"json_type(json_extract(jv, '$.{m}'))"
    s = f"json_extract_string(jv, '$.{m}')"
    return (
        f"CASE WHEN {t} IS NULL OR {t} = 'NULL' THEN 0.0 "
        f"WHEN {t} = 'VARCHAR' THEN CASE WHEN {s} = '' THEN 0.0 "
        f"WHEN regexp_full_match({s}, '{DECIMAL_SHAPE}') THEN try_cast({s} AS DOUBLE) END "
        f"WHEN {t} IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT', 'UHUGEINT') THEN try_cast({s} AS DOUBLE) END"
    )


_MEASURE_VALUES = ",\n    ".join(f"CASE WHEN is_obj THEN {_measure_sql(m)} END AS m_{m}" for m in MEASURES)
_ALL_FINITE = " AND ".join(f"coalesce(isfinite(m_{m}), false)" for m in MEASURES)
_READING_MEASURES = ",\n    ".join(f"CASE WHEN error IS NULL THEN m_{m} END AS {m}" for m in MEASURES)

# Every distinct message with its validation outcome and, when valid, its reading.
DECODED_MESSAGES_SQL = f"""
WITH msgs AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS v FROM reading_messages
),
valid AS (
  SELECT "partition", "offset", v, coalesce(json_valid(v), false) AS ok FROM msgs
),
typed AS (
  SELECT "partition", "offset", v, ok AND json_type(CASE WHEN ok THEN v ELSE '{{}}' END) = 'OBJECT' AS is_obj FROM valid
),
parsed AS (
  SELECT "partition", "offset", v, is_obj, CASE WHEN is_obj THEN v ELSE '{{}}' END AS jv FROM typed
),
fields AS (
  SELECT "partition", "offset", v, is_obj,
    CASE WHEN is_obj THEN json_keys(jv) END AS keys,
    CASE WHEN is_obj THEN json_extract_string(jv, '$.household') END AS household_text,
    CASE WHEN is_obj THEN json_extract_string(jv, '$.date') END AS date_text,
    CASE WHEN is_obj THEN json_extract_string(jv, '$.time') END AS time_text,
    {_MEASURE_VALUES}
  FROM parsed
),
checked AS (
  SELECT *,
    CASE WHEN date_text IS NULL OR time_text IS NULL THEN TIMESTAMP '1970-01-01 00:00:00'
         WHEN regexp_full_match(date_text || ' ' || time_text, '{DATE_TIME_SHAPE}')
         THEN try_strptime(date_text || ' ' || time_text, '%d/%m/%Y %H:%M:%S') END AS moment
  FROM fields
),
decoded AS (
  SELECT *,
    CASE WHEN NOT is_obj THEN 'malformed_json'
         WHEN len(list_filter(keys, lambda k: NOT list_contains([{_ALLOWED}], k))) > 0 THEN 'unknown_field'
         WHEN household_text IS NULL THEN 'missing_household'
         WHEN NOT ({_ALL_FINITE}) THEN 'bad_number'
         WHEN moment IS NULL THEN 'bad_timestamp' END AS error
  FROM checked
),
readings AS (
  SELECT "partition", "offset", household_text AS household,
    CASE WHEN error IS NULL THEN date_text END AS date,
    CASE WHEN error IS NULL THEN time_text END AS time,
    {_READING_MEASURES},
    CASE WHEN error IS NULL THEN moment END AS event_time,
    CASE WHEN error IS NULL THEN "offset" END AS seq,
    error, v AS raw_value
  FROM decoded
)
"""

_FLAGGED_COLUMNS = ", ".join(
    ['"partition"', '"offset"', "household", "date", "time", *MEASURES, "event_time", "seq", "error"]
)

DECODE_READINGS_FLAGGED_SQL = DECODED_MESSAGES_SQL + f"SELECT {_FLAGGED_COLUMNS} FROM readings"

BAD_MESSAGE_QUARANTINE_SQL = DECODED_MESSAGES_SQL + """
SELECT r."partition", r."offset", r.error, r.raw_value,
  (SELECT any_value(decode(m.key)) FROM reading_messages m
   WHERE m."partition" = r."partition" AND m."offset" = r."offset") AS key
FROM readings r WHERE r.error IS NOT NULL
"""

DECODE_ERROR_SUMMARY_SQL = DECODED_MESSAGES_SQL + """
SELECT error, count(*) AS messages, count(DISTINCT household) AS households FROM readings GROUP BY error
"""

EVENT_TIME_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", event_time, epoch_ms(event_time) AS event_time_ms FROM readings WHERE error IS NULL
"""

HOUR_LABEL_SQL = DECODED_MESSAGES_SQL + """
SELECT "partition", "offset", strftime(event_time, '%Y-%m-%d %H:00:00') AS hour FROM readings WHERE error IS NULL
"""


def _running_sql(seeded: bool) -> str:
    lo = "least(0.0, min(voltage) OVER w)" if seeded else "min(voltage) OVER w"
    hi = "greatest(0.0, max(voltage) OVER w)" if seeded else "max(voltage) OVER w"
    return DECODED_MESSAGES_SQL + f"""
SELECT "partition", "offset", household, strftime(event_time, '%Y-%m-%d %H:00:00') AS hour,
  list_reduce(list(voltage) OVER w, lambda a, b: a + b) / count(*) OVER w AS average_voltage,
  {lo} AS minimum_voltage,
  {hi} AS maximum_voltage
FROM readings WHERE error IS NULL
WINDOW w AS (PARTITION BY household ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


RUNNING_STATS_SQL = _running_sql(True)
RUNNING_STATS_TRUE_EXTREMES_SQL = _running_sql(False)

_TWO = "round(({x})::VARCHAR::DECIMAL(38, 20), 2)::VARCHAR"

RENDER_RESULTS_SQL = DECODED_MESSAGES_SQL + f"""
, running AS ({_running_sql(True).split(DECODED_MESSAGES_SQL, 1)[1]})
SELECT "partition", "offset",
  '{{"household":' || to_json(household) || ',"hour":"' || hour || '","average_voltage":'
  || {_TWO.format(x="average_voltage")} || ',"minimum_voltage":' || {_TWO.format(x="minimum_voltage")}
  || ',"maximum_voltage":' || {_TWO.format(x="maximum_voltage")} || '}}' AS result
FROM running
"""


def _stats_sql(seeded: bool) -> str:
    lo = "least(0.0, min(voltage))" if seeded else "min(voltage)"
    hi = "greatest(0.0, max(voltage))" if seeded else "max(voltage)"
    total = "CAST(sum(CAST(CAST(voltage AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE)"
    return DECODED_MESSAGES_SQL + f"""
SELECT household, {total} AS voltage_sum, count(*) AS reading_count,
  {total} / count(*) AS average_voltage, {lo} AS minimum_voltage, {hi} AS maximum_voltage
FROM readings WHERE error IS NULL GROUP BY household
"""


HOUSEHOLD_STATS_SQL = _stats_sql(True)
HOUSEHOLD_STATS_TRUE_EXTREMES_SQL = _stats_sql(False)

LOOKUP_HOUSEHOLDS_SQL = f"""
WITH stats AS ({_stats_sql(True)})
SELECT k.request_id, k.key, s.household IS NOT NULL AS found,
  s.average_voltage, s.minimum_voltage, s.maximum_voltage
FROM lookup_keys k LEFT JOIN stats s ON k.key = s.household AND k.key <> ''
"""

LATEST_RESULT_PER_HOUSEHOLD_SQL = DECODED_MESSAGES_SQL + """
SELECT household, arg_max("offset", ("partition", "offset")) AS last_offset,
  strftime(arg_max(event_time, ("partition", "offset")), '%Y-%m-%d %H:00:00') AS hour,
  CAST(sum(CAST(CAST(voltage AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS average_voltage,
  least(0.0, min(voltage)) AS minimum_voltage, greatest(0.0, max(voltage)) AS maximum_voltage
FROM readings WHERE error IS NULL GROUP BY household
"""

_FIELD_PICKS = ", ".join(f"p[{i + 1}] AS {name}" for i, name in enumerate(METER_FIELDS))

# Kept lines of every meter file, split into the nine text fields.
METER_FILE_SCAN_SQL = f"""
WITH firsts AS (SELECT file_path, min(line_no) AS first_no FROM meter_lines GROUP BY file_path),
body AS (
  SELECT l.file_path, l.line_no, regexp_replace(l.line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t
  FROM meter_lines l JOIN firsts f ON l.file_path = f.file_path WHERE l.line_no <> f.first_no
),
parts AS (SELECT file_path, line_no, string_split(t, ';') AS p FROM body WHERE t <> '')
SELECT file_path, line_no, {_FIELD_PICKS} FROM parts
"""

TAG_HOUSEHOLD_SQL = f"""
WITH scanned AS ({METER_FILE_SCAN_SQL})
SELECT s.file_path, s.line_no, f.household, {", ".join("s." + n for n in METER_FIELDS)}
FROM scanned s LEFT JOIN meter_files f ON s.file_path = f.file_path
"""

_BAD_MEASURE = " OR ".join(
    f"(p[{i + 3}] <> '' AND NOT coalesce(regexp_full_match(p[{i + 3}], '{DECIMAL_SHAPE}')"
    f" AND isfinite(try_cast(p[{i + 3}] AS DOUBLE)), false))"
    for i in range(len(MEASURES))
)

_CHECKED_LINES = f"""
WITH firsts AS (SELECT file_path, min(line_no) AS first_no FROM meter_lines GROUP BY file_path),
body AS (
  SELECT l.file_path, l.line_no, regexp_replace(l.line, '^[ \\t\\r]+|[ \\t\\r]+$', '', 'g') AS t
  FROM meter_lines l JOIN firsts f ON l.file_path = f.file_path WHERE l.line_no <> f.first_no
),
parts AS (SELECT file_path, line_no, string_split(t, ';') AS p FROM body WHERE t <> ''),
checked AS (
  SELECT p.file_path, p.line_no, f.household, f.modified_at, p.p,
    CASE WHEN f.household IS NULL THEN 'unassigned_file'
         WHEN len(p.p) < 9 THEN 'short_line'
         WHEN {_BAD_MEASURE} THEN 'bad_number'
         WHEN NOT coalesce(regexp_full_match(p.p[1] || ' ' || p.p[2], '{DATE_TIME_SHAPE}'), false)
           OR try_strptime(p.p[1] || ' ' || p.p[2], '%d/%m/%Y %H:%M:%S') IS NULL THEN 'bad_timestamp' END AS reason
  FROM parts p LEFT JOIN meter_files f ON p.file_path = f.file_path
),
accepted AS (
  SELECT file_path, line_no, household, modified_at,
    CASE WHEN p[5] = '' THEN 0.0 ELSE CAST(p[5] AS DOUBLE) END AS voltage,
    strptime(p[1] || ' ' || p[2], '%d/%m/%Y %H:%M:%S') AS event_time
  FROM checked WHERE reason IS NULL
)
"""

METER_FILE_REJECT_REPORT_SQL = _CHECKED_LINES + "SELECT file_path, line_no, reason FROM checked WHERE reason IS NOT NULL"

METER_FILE_HOUSEHOLD_STATS_SQL = _CHECKED_LINES + """
SELECT household,
  CAST(sum(CAST(CAST(voltage AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) AS voltage_sum,
  count(*) AS reading_count,
  CAST(sum(CAST(CAST(voltage AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS average_voltage,
  least(0.0, min(voltage)) AS minimum_voltage, greatest(0.0, max(voltage)) AS maximum_voltage
FROM accepted GROUP BY household
"""

METER_FILE_RUNNING_STATS_SQL = _CHECKED_LINES + """
SELECT file_path, line_no, household, strftime(event_time, '%Y-%m-%d %H:00:00') AS hour,
  list_reduce(list(voltage) OVER w, lambda a, b: a + b) / count(*) OVER w AS average_voltage,
  least(0.0, min(voltage) OVER w) AS minimum_voltage,
  greatest(0.0, max(voltage) OVER w) AS maximum_voltage
FROM accepted
WINDOW w AS (PARTITION BY household ORDER BY modified_at, file_path, line_no
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

# Running voltage results of the events table read as meter readings.
EVENTS_RUNNING_RESULTS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, ts, user_id, event_type, value, props FROM events
  WHERE user_id IS NOT NULL AND ts IS NOT NULL AND value IS NOT NULL
)
SELECT event_id AS seq, 'household_' || user_id AS household,
  strftime(date_trunc('hour', ts), '%Y-%m-%d %H:00:00') AS hour,
  list_reduce(list(value) OVER w, lambda a, b: a + b) / count(*) OVER w AS average_voltage,
  least(0.0, min(value) OVER w) AS minimum_voltage,
  greatest(0.0, max(value) OVER w) AS maximum_voltage
FROM e
WINDOW w AS (PARTITION BY user_id ORDER BY event_id, ts, value ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def _state_sql(seeded: bool) -> str:
    lo = "least(0.0, min(voltage))" if seeded else "min(voltage)"
    hi = "greatest(0.0, max(voltage))" if seeded else "max(voltage)"
    total = 'list_reduce(list(voltage ORDER BY "partition", "offset"), lambda a, b: a + b)'
    return DECODED_MESSAGES_SQL + f"""
SELECT household, {total} AS voltage_sum, count(*) AS reading_count,
  {total} / count(*) AS average_voltage, {lo} AS minimum_voltage, {hi} AS maximum_voltage
FROM readings WHERE error IS NULL GROUP BY household
"""


# The live state: each household's voltages folded one at a time in arrival order.
STATE_SNAPSHOT_SQL = _state_sql(True)
STATE_SNAPSHOT_TRUE_EXTREMES_SQL = _state_sql(False)

RESULT_STREAM_SINK_SQL = f"SELECT CAST(NULL AS BLOB) AS key, result FROM ({RENDER_RESULTS_SQL})"

MONITORING_RESULTS_SQL = RENDER_RESULTS_SQL

READING_STREAM_SOURCE_SQL = """
SELECT DISTINCT "partition", "offset", key, value, topic, "timestamp" FROM reading_messages
"""

LATE_READINGS_KEPT_SQL = DECODED_MESSAGES_SQL + """
, ordered AS (
  SELECT "partition", "offset", household, event_time, strftime(event_time, '%Y-%m-%d %H:00:00') AS hour,
    list_reduce(list(voltage) OVER w, lambda a, b: a + b) / count(*) OVER w AS average_voltage,
    least(0.0, min(voltage) OVER w) AS minimum_voltage,
    greatest(0.0, max(voltage) OVER w) AS maximum_voltage,
    max(event_time) OVER (PARTITION BY household ORDER BY "partition", "offset"
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM readings WHERE error IS NULL
  WINDOW w AS (PARTITION BY household ORDER BY "partition", "offset" ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT "partition", "offset", household, hour, CAST(epoch(before_max) - epoch(event_time) AS BIGINT) AS lag_seconds,
  average_voltage, minimum_voltage, maximum_voltage
FROM ordered WHERE epoch(before_max) - epoch(event_time) > 10
"""

_LOOKUP_TEXT = (
    "CASE WHEN found THEN '{\"key\":' || coalesce(to_json(key)::VARCHAR, 'null') || ', \"average_voltage\":' || "
    + _TWO.format(x="average_voltage")
    + " || ', \"minimum_voltage\":' || " + _TWO.format(x="minimum_voltage")
    + " || ', \"maximum_voltage\":' || " + _TWO.format(x="maximum_voltage")
    + " || '}' ELSE '{\"key\":' || coalesce(to_json(key)::VARCHAR, 'null') || "
    + "', \"message\":\"No state found for the given key.\"}' END"
)

RENDER_LOOKUPS_SQL = f"SELECT request_id, {_LOOKUP_TEXT} AS answer FROM ({LOOKUP_HOUSEHOLDS_SQL})"

STATE_QUERY_JOB_SQL = f"""
WITH stats AS ({_state_sql(True)}),
answers AS (
  SELECT k.request_id, k.key, s.household IS NOT NULL AS found,
    s.average_voltage, s.minimum_voltage, s.maximum_voltage
  FROM lookup_keys k LEFT JOIN stats s ON k.key = s.household AND k.key <> ''
)
SELECT request_id, found, {_LOOKUP_TEXT} AS answer FROM answers
"""

LOOKUP_SINGLE_HOUSEHOLD_SQL = f"""
WITH stats AS ({_stats_sql(True)})
SELECT 'household_1' AS key, s.household IS NOT NULL AS found,
  s.average_voltage, s.minimum_voltage, s.maximum_voltage
FROM (SELECT 1) one LEFT JOIN stats s ON s.household = 'household_1'
"""

_JSON_FIELDS = ", ".join(
    [f"CASE WHEN {n} IS NOT NULL THEN '\"{n}\":' || to_json({n})::VARCHAR END" for n in METER_FIELDS]
    + ["'\"household\":' || to_json(household)::VARCHAR"]
)

# Keyed messages of every assigned meter line: null fields left out, household last.
ENCODE_READINGS_SQL = f"""
WITH tagged AS ({TAG_HOUSEHOLD_SQL})
SELECT file_path, line_no, encode(household) AS key, encode('{{' || concat_ws(',', {_JSON_FIELDS}) || '}}') AS value
FROM tagged WHERE household IS NOT NULL
"""

PUBLISH_READINGS_SQL = f"""
WITH tagged AS ({TAG_HOUSEHOLD_SQL}),
listed AS (SELECT t.*, f.modified_at FROM tagged t JOIN meter_files f ON t.file_path = f.file_path)
SELECT encode(household) AS key, encode('{{' || concat_ws(',', {_JSON_FIELDS}) || '}}') AS value,
  row_number() OVER (PARTITION BY household ORDER BY modified_at, file_path, line_no) - 1 AS seq
FROM listed WHERE household IS NOT NULL
"""

_READING_COLUMNS = ", ".join(['"partition"', '"offset"', "household", "date", "time", *MEASURES, "event_time", "seq"])

# The reading of every valid message.
DECODE_READINGS_SQL = DECODED_MESSAGES_SQL + f"SELECT {_READING_COLUMNS} FROM readings WHERE error IS NULL"

HOURLY_VOLTAGE_SQL = DECODED_MESSAGES_SQL + """
SELECT household, strftime(event_time, '%Y-%m-%d %H:00:00') AS hour, count(*) AS reading_count,
  CAST(sum(CAST(CAST(voltage AS VARCHAR) AS DECIMAL(38, 18))) AS DOUBLE) / count(*) AS average_voltage,
  min(voltage) AS minimum_voltage, max(voltage) AS maximum_voltage
FROM readings WHERE error IS NULL GROUP BY household, hour
"""

# Readings of meter files whose household and time no valid message has, each time once.
MISSING_FILE_READINGS_SQL = _CHECKED_LINES + f"""
, known AS ({DECODED_MESSAGES_SQL} SELECT household, event_time FROM readings WHERE error IS NULL)
SELECT file_path, line_no, household, event_time, voltage
FROM accepted a
WHERE NOT EXISTS (SELECT 1 FROM known k WHERE k.household = a.household AND k.event_time = a.event_time)
QUALIFY row_number() OVER (PARTITION BY household, event_time ORDER BY modified_at, file_path, line_no) = 1
"""

#: Running statistics that go on from the readings only the meter files have.
WARM_START_SQL = f"""
WITH history AS (
  SELECT household, sum(voltage) AS total, count(*) AS n, min(voltage) AS low, max(voltage) AS high
  FROM ({MISSING_FILE_READINGS_SQL}) GROUP BY household
), readings AS ({DECODE_READINGS_SQL}), running AS (
  SELECT r."partition", r."offset", r.household, strftime(r.event_time, '%Y-%m-%d %H:00:00') AS hour,
    coalesce(any_value(h.n) OVER w, 0) + count(*) OVER w AS reading_count,
    coalesce(any_value(h.total) OVER w, 0) + sum(r.voltage) OVER w AS total,
    least(0.0, any_value(h.low) OVER w, min(r.voltage) OVER w) AS minimum_voltage,
    greatest(0.0, any_value(h.high) OVER w, max(r.voltage) OVER w) AS maximum_voltage
  FROM readings r LEFT JOIN history h USING (household)
  WINDOW w AS (PARTITION BY r.household ORDER BY r."partition", r."offset")
)
SELECT "partition", "offset", household, hour, reading_count, total / reading_count AS average_voltage, minimum_voltage, maximum_voltage FROM running
"""
