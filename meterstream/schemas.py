"""Column names, schemas and fixed texts shared by every job.

A reading is one line of a household electricity meter: a day-first date, a
time, and seven measures. Only ``voltage`` is aggregated; the other measures
travel with the reading unchanged.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The seven measures of a meter line, in file order.
MEASURES = (
    "global_active_power",
    "global_reactive_power",
    "voltage",
    "global_intensity",
    "sub_metering_1",
    "sub_metering_2",
    "sub_metering_3",
)

# The nine positional fields of a meter file line.
METER_FIELDS = ("date", "time") + MEASURES

# The fields of a reading message; the household comes last.
MESSAGE_FIELDS = METER_FIELDS + ("household",)

# Text format of the date and time fields, and of the hour label.
DATE_TIME_PATTERN = "d/M/yyyy H:mm:ss"
HOUR_PATTERN = "yyyy-MM-dd HH:00:00"

# Day and month of one or two digits, a four-digit year, an hour of one or two
# digits, then two-digit minutes and seconds.
DATE_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}\z"

# A decimal number as text: optional sign, digits with an optional fraction,
# optional exponent.
DECIMAL_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# Topic that the loader writes and the monitoring job reads.
READING_TOPIC = "household_power_consumption"

# Answer of the state query service for a key with no state.
MISS_MESSAGE = "No state found for the given key."

# Validation outcomes of a message, in the order they are checked.
MALFORMED_JSON = "malformed_json"
UNKNOWN_FIELD = "unknown_field"
MISSING_HOUSEHOLD = "missing_household"
BAD_NUMBER = "bad_number"
BAD_TIMESTAMP = "bad_timestamp"

# Reasons a meter file line is not loaded, in the order they are checked.
UNASSIGNED_FILE = "unassigned_file"
SHORT_LINE = "short_line"

# Columns of a message on the reading topic (a subset of Kafka's).
TOPIC_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# A decoded reading.
READING_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("household", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("time", T.StringType()),
    ]
    + [T.StructField(m, T.DoubleType()) for m in MEASURES]
    + [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)

READING_COLUMNS = tuple(READING_SCHEMA.fieldNames())

# Per-household statistics, as the live state and the batch aggregate give them.
STATS_COLUMNS = (
    "household",
    "voltage_sum",
    "reading_count",
    "average_voltage",
    "minimum_voltage",
    "maximum_voltage",
)

# One running result per reading.
RUNNING_COLUMNS = (
    "partition",
    "offset",
    "household",
    "hour",
    "average_voltage",
    "minimum_voltage",
    "maximum_voltage",
)
