"""JSON texts published by the monitoring job and the state query service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.schemas import MISS_MESSAGE


def two_decimals(x: Column) -> Column:
    """A number as text with exactly two decimals.

    Rounds half up from the number's shortest decimal form (240.125 gives
    240.13), uses '.' whatever the locale, and writes negative zero as 0.00.
    """
    text = F.format_string("%.2f", x)
    formatted = F.when(text == "-0.00", F.lit("0.00")).otherwise(text)
    # A decimal is rounded alike and written three times as fast, but has no room for huge numbers, NaN and null.
    return F.when(F.abs(x) < 1e15, x.cast("decimal(18,2)").cast("string")).otherwise(formatted)


def json_string(x: Column) -> Column:
    """A text as a JSON string literal, quotes included; null gives ``null``.

    Quotes, backslashes and control characters are escaped; other characters
    are written as they are.
    """
    array_text = F.to_json(F.array(x))
    return array_text.substr(F.lit(2), F.length(array_text) - 2)


def result_json(household: Column, hour: Column, average: Column, minimum: Column, maximum: Column) -> Column:
    """The compact result line of the monitoring job for one reading."""
    return F.concat(
        F.lit('{"household":'),
        json_string(household),
        F.lit(',"hour":'),
        json_string(hour),
        F.lit(',"average_voltage":'),
        two_decimals(average),
        F.lit(',"minimum_voltage":'),
        two_decimals(minimum),
        F.lit(',"maximum_voltage":'),
        two_decimals(maximum),
        F.lit("}"),
    )


def render_results(running: DataFrame) -> DataFrame:
    """Add ``result``, the published JSON line, to running statistics."""
    return running.withColumn(
        "result",
        result_json(
            F.col("household"),
            F.col("hour"),
            F.col("average_voltage"),
            F.col("minimum_voltage"),
            F.col("maximum_voltage"),
        ),
    )


def lookup_json(key: Column, found: Column, average: Column, minimum: Column, maximum: Column) -> Column:
    """The state query service's answer: statistics for a hit, a message for a miss.

    Unlike the result line, a space follows each comma.
    """
    hit = F.concat(
        F.lit('{"key":'),
        json_string(key),
        F.lit(', "average_voltage":'),
        two_decimals(average),
        F.lit(', "minimum_voltage":'),
        two_decimals(minimum),
        F.lit(', "maximum_voltage":'),
        two_decimals(maximum),
        F.lit("}"),
    )
    miss = F.concat(F.lit('{"key":'), json_string(key), F.lit(f', "message":"{MISS_MESSAGE}"}}'))
    return F.when(found, hit).otherwise(miss)


def render_lookups(answers: DataFrame) -> DataFrame:
    """Add ``answer``, the rendered JSON text, to lookup answers."""
    return answers.withColumn(
        "answer",
        lookup_json(
            F.col("key"),
            F.col("found"),
            F.col("average_voltage"),
            F.col("minimum_voltage"),
            F.col("maximum_voltage"),
        ),
    )
