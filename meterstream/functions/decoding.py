"""Turn reading messages into typed readings, validating each one.

A message value is a UTF-8 JSON object with the date, the time, the seven
measures and the household. Measures usually arrive as quoted text
(``"240.000"``) and sometimes as bare JSON numbers; both are accepted. A measure
that is absent, null or empty counts as 0.0, and a reading without a date or a
time is stamped at the epoch, as the monitoring job has always done.

Every check is a column expression, so decoding runs inside whole-stage code
generation on the executors and never touches Python.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterstream.functions.columns import evaluate_once
from meterstream.schemas import (
    BAD_NUMBER,
    BAD_TIMESTAMP,
    DATE_TIME_PATTERN,
    DATE_TIME_SHAPE,
    DECIMAL_SHAPE,
    MALFORMED_JSON,
    MEASURES,
    MESSAGE_FIELDS,
    MISSING_HOUSEHOLD,
    READING_COLUMNS,
    UNKNOWN_FIELD,
)
from meterstream.session import tasks_for

# Field name -> text of its value, for each object of a JSON array.
# A bare JSON number comes back as the shortest text of its double, so it
# parses back to exactly the same double; a quoted number keeps its text.
_TEXT_MAPS = T.ArrayType(T.MapType(T.StringType(), T.StringType()))

# How the failure of a strict decoding begins; the message's position and error kind follow.
INVALID_MESSAGE = "invalid reading message"

# Closes the array that a message is parsed in, to show that all of it was read.
_END_KEY = "end of message"


def json_fields(text: Column) -> Column:
    """The fields of a text that is one JSON object and nothing else, or null.

    Spark's parser stops behind the first complete value and so accepts any
    text after it. As the first of two elements of an array, the text must end
    where its object does.
    """
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"' + _END_KEY + '":""}]')), _TEXT_MAPS, {"allowSingleQuotes": "false"})
    return F.when((F.size(parsed) == 2) & F.map_contains_key(parsed[1], _END_KEY), parsed[0])


def parse_decimal(text: Column) -> Column:
    """The double written by a decimal text, or null when it is not one."""
    return F.when(text.rlike(DECIMAL_SHAPE), text.try_cast("double"))


def parse_date_time(date: Column, time: Column) -> Column:
    """The moment written by day-first ``date`` and ``time`` texts, or null.

    Day, month and hour take one or two digits; impossible dates such as
    31 April are null, as are ISO dates and ``24:00:00``.
    """
    text = F.concat(date, F.lit(" "), time)
    return F.when(text.rlike(DATE_TIME_SHAPE), F.try_to_timestamp(text, F.lit(DATE_TIME_PATTERN)))


def _measure(text: Column) -> Column:
    """The value of a measure's text, or null when it is no number."""
    return F.when(text.isNull() | (text == ""), F.lit(0.0)).otherwise(parse_decimal(text))


def _is_finite(value: Column) -> Column:
    """Whether a measure's value is a number other than NaN and the infinities."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != F.lit(float("inf")))


def decode_readings(messages: DataFrame, on_error: str = "fail") -> DataFrame:
    """Decode topic messages into readings.

    ``messages`` has the topic columns ``value``, ``partition`` and ``offset``
    (plus any others, which pass through). The result has the reading columns
    ``partition, offset, household, date, time``, the seven measures,
    ``event_time`` and ``seq`` (the offset, the arrival position).

    ``on_error`` decides what happens to a message that fails validation:

    * ``"fail"`` stops the job at such a message, like the monitoring job;
    * ``"flag"`` keeps every message and adds ``error``, the first failing
      check (``malformed_json``, ``unknown_field``, ``missing_household``,
      ``bad_number``, ``bad_timestamp``) or null; reading columns of a flagged
      message are null, except ``household`` when it could be read;
    * ``"drop"`` keeps only the valid readings.
    """
    if on_error not in ("fail", "flag", "drop"):
        raise ValueError(f"on_error must be 'fail', 'flag' or 'drop', not {on_error!r}")
    text = F.col("value").cast("string")
    # Each JSON text is parsed once, in a projection of its own, and so is each field of it.
    parsed = messages.withColumn("_fields", json_fields(text))
    f = F.col("_fields")

    allowed = F.array(*[F.lit(x) for x in MESSAGE_FIELDS])
    date, time = f["date"], f["time"]
    undated = date.isNull() | time.isNull()
    values = parsed.select(
        *messages.columns,
        f.isNull().alias("_malformed"),
        (F.size(F.array_except(F.map_keys(f), allowed)) > 0).alias("_unknown"),
        f["household"].alias("_household"),
        date.alias("_date"),
        time.alias("_time"),
        *[_measure(f[m]).alias(f"_v_{m}") for m in MEASURES],
        F.when(undated, F.timestamp_seconds(F.lit(0))).otherwise(parse_date_time(date, time)).alias("_event_time"),
    )
    all_finite = reduce(and_, [_is_finite(F.col(f"_v_{m}")) for m in MEASURES])
    checked = values.withColumn(
        "_error",
        F.when(F.col("_malformed"), F.lit(MALFORMED_JSON))
        .when(F.col("_unknown"), F.lit(UNKNOWN_FIELD))
        .when(F.col("_household").isNull(), F.lit(MISSING_HOUSEHOLD))
        .when(~all_finite, F.lit(BAD_NUMBER))
        .when(F.col("_event_time").isNull(), F.lit(BAD_TIMESTAMP)),
    )
    error = F.col("_error")

    def ok(c: Column) -> Column:
        return F.when(error.isNull(), c)

    kept = [c for c in messages.columns if c not in READING_COLUMNS]
    decoded = evaluate_once(
        checked,
        ["partition", "offset", *kept],
        {
            "error": error,
            "household": F.col("_household"),
            "date": ok(F.col("_date")),
            "time": ok(F.col("_time")),
            **{m: ok(F.col(f"_v_{m}")) for m in MEASURES},
            "event_time": ok(F.col("_event_time")),
            "seq": ok(F.col("offset")),
        },
    )

    passthrough = kept
    if on_error == "flag":
        return decoded.select(*READING_COLUMNS, "error", *passthrough)
    if on_error == "drop":
        return decoded.where(F.col("error").isNull()).select(*READING_COLUMNS, *passthrough)
    failing = F.when(
        F.col("error").isNotNull(),
        F.raise_error(
            F.concat(
                F.lit(INVALID_MESSAGE + " at partition "),
                F.col("partition").cast("string"),
                F.lit(" offset "),
                F.col("offset").cast("string"),
                F.lit(": "),
                F.col("error"),
            )
        ),
    ).otherwise(F.lit(True))
    return decoded.where(failing.cast("boolean")).select(*READING_COLUMNS, *passthrough)


def distinct_messages(messages: DataFrame, tasks: int | None = None) -> DataFrame:
    """One row per (partition, offset): re-delivered copies collapse.

    Copies of a message are identical in every column, so dropping repeated
    rows keeps exactly one row per message. Messages are dealt out by their
    position first: copies are rare, and looking for them where the rows are
    read would hold all texts of an input file in one task's memory. The number
    of partitions grows with the number of messages and is given, as Spark would
    otherwise merge them to a size that is small only while the texts are
    compressed. ``tasks`` saves counting ``messages`` where that is costly.
    """
    return messages.repartition(tasks or tasks_for(messages), "partition", "offset").distinct()


def finite_decimal(text: Column) -> Column:
    """The number written by a decimal text if it is finite, else null."""
    v = parse_decimal(text)
    return F.when(~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v)


def voltage_text(value: Column) -> Column:
    """The voltage field of a message value as text (a bare number as its shortest text)."""
    return json_fields(value.cast("string"))["voltage"]
