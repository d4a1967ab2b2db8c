"""Batch jobs of the file loader: landed meter files to readings and messages.

Meter files land in a folder; a listing gives each file's household (null for
unassigned meters) and modification time. The loader skips each file's first
line, splits the rest into nine text fields, tags them with the household,
optionally adds profile copies, and publishes keyed JSON messages in the
order (file modification time, file path, line number) per household. The
same lines can also be checked and aggregated directly, without the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.functions.columns import evaluate_once
from meterstream.functions.decoding import finite_decimal, parse_date_time, parse_decimal, voltage_text
from meterstream.operators import households
from meterstream.operators.blocks import number_within, stretch
from meterstream.operators.households import FANNED_COLUMNS, encode_fanned, encode_readings
from meterstream.operators.statistics import household_stats, running_stats
from meterstream.plans.tables import meter_files, meter_lines, table
from meterstream.schemas import (
    BAD_NUMBER,
    BAD_TIMESTAMP,
    MEASURES,
    METER_FIELDS,
    SHORT_LINE,
    STATS_COLUMNS,
    UNASSIGNED_FILE,
)
from meterstream.session import fresh_dir
from meterstream.sources.meter_files import scan, scan_meter_lines
from meterstream.sources.topic import header, header_map, publish, read_messages

# Order in which the loader publishes a household's readings.
PUBLISH_ORDER = ("modified_at", "file_path", "line_no")


def meter_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every kept line of the landed files as nine text fields."""
    return scan(meter_lines(spark, data_dir))


def _tagged(spark: SparkSession, data_dir: str, keep: tuple[str, ...] = ("household",)) -> DataFrame:
    """Scanned lines with the listing's columns in ``keep`` (one join for both)."""
    return scan_meter_lines(meter_lines(spark, data_dir), meter_files(spark, data_dir), keep=keep)


def tag_household(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every scanned line with the household of its file (null when unassigned)."""
    cols = ["file_path", "line_no", "household", *METER_FIELDS]
    return _tagged(spark, data_dir).select(*cols)


def fan_out_households(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Each assigned reading plus one copy per fan-out profile."""
    profiles = table(spark, data_dir, "fanout_profiles")
    return households.fan_out_households(_tagged(spark, data_dir), profiles, seed).select(*FANNED_COLUMNS)


def encode_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed JSON messages of every assigned scanned line."""
    return encode_readings(tag_household(spark, data_dir)).select("file_path", "line_no", "key", "value")


def publish_readings(spark: SparkSession, data_dir: str, destination: str | None = None) -> DataFrame:
    """Publish the encoded lines to an offline topic and read back what was written.

    Returns ``key, value, seq``, seq being the message's position among its
    household's messages (from 0), which follows (file modification time,
    file path, line number).
    """
    destination = destination or fresh_dir(spark, "reading-topic")
    messages = encode_readings(_tagged(spark, data_dir, keep=("household", "modified_at")))
    publish(messages, destination, order=PUBLISH_ORDER, run=stretch(PUBLISH_ORDER))
    written = read_messages(spark, destination)
    # Numbered stretch by stretch of offsets, so a busy household is spread over many tasks.
    position = ("partition", "offset")
    numbered = number_within(written, "key", position, stretch(position), "seq")
    return numbered.select("key", "value", "seq")


def reject_reason() -> F.Column:
    """Why a scanned, tagged line cannot become a reading, or null."""
    bad_number = F.lit(False)
    for m in MEASURES:
        text = F.col(m)
        v = parse_decimal(text)
        finite = ~F.isnan(v) & (F.abs(v) != F.lit(float("inf")))
        bad_number = bad_number | ((text != "") & F.coalesce(~finite, F.lit(True)))
    return (
        F.when(F.col("household").isNull(), F.lit(UNASSIGNED_FILE))
        .when(F.col("field_count") < len(METER_FIELDS), F.lit(SHORT_LINE))
        .when(bad_number, F.lit(BAD_NUMBER))
        .when(parse_date_time(F.col("date"), F.col("time")).isNull(), F.lit(BAD_TIMESTAMP))
    )


def _checked(spark: SparkSession, data_dir: str) -> DataFrame:
    tagged = _tagged(spark, data_dir, keep=("household", "modified_at"))
    return evaluate_once(tagged, tagged.columns, {"reason": reject_reason()})


def meter_file_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot become readings, with the first reason that applies."""
    return _checked(spark, data_dir).where(F.col("reason").isNotNull()).select("file_path", "line_no", "reason")


def accepted_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scanned lines that can become readings, with their household and the file's ``modified_at``."""
    return _checked(spark, data_dir).where(F.col("reason").isNull())


def file_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines as readings: ``voltage`` (0.0 when empty) and ``event_time``."""
    voltage = F.when(F.col("voltage") == "", F.lit(0.0)).otherwise(parse_decimal(F.col("voltage")))
    return accepted_lines(spark, data_dir).withColumns(
        {"voltage": voltage, "event_time": parse_date_time(F.col("date"), F.col("time"))}
    )


def meter_file_household_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-history statistics per household straight from the landed files."""
    return household_stats(file_readings(spark, data_dir)).select(*STATS_COLUMNS)


def meter_file_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running statistics per household in the order the loader publishes."""
    readings = file_readings(spark, data_dir)
    running = running_stats(readings, order=PUBLISH_ORDER)
    return running.select(
        "file_path", "line_no", "household", "hour", "average_voltage", "minimum_voltage", "maximum_voltage"
    )


def meter_file_load_job(spark: SparkSession, data_dir: str, destination: str | None = None, seed: int = 0) -> DataFrame:
    """The loader end to end: files to tagged, fanned-out, published messages.

    Returns what was written, read back: ``household, file_path, line_no,
    copy, voltage``; the file and line travel as message headers.
    """
    destination = destination or fresh_dir(spark, "reading-topic")
    tagged = _tagged(spark, data_dir, keep=("household", "modified_at"))
    profiles = table(spark, data_dir, "fanout_profiles")
    fanned = households.fan_out_households(tagged, profiles, seed, keep=MEASURES + ("modified_at",))
    messages = encode_fanned(fanned, keep=("modified_at",))
    publish(
        messages,
        destination,
        order=PUBLISH_ORDER,
        header_columns=("file_path", "line_no", "copy"),
        run=stretch(PUBLISH_ORDER),
    )
    return read_back_loaded(spark, destination)


def read_back_loaded(spark: SparkSession, destination: str) -> DataFrame:
    """Decode what the loader published: household, source line, copy flag, voltage."""
    written = read_messages(spark, destination, with_headers=True).withColumns(
        {"_h": header_map(), "_voltage": voltage_text(F.col("value"))}
    )
    return written.select(
        F.col("key").cast("string").alias("household"),
        header("file_path", F.col("_h")).alias("file_path"),
        header("line_no", F.col("_h")).cast("long").alias("line_no"),
        (header("copy", F.col("_h")) == F.lit("true")).alias("copy"),
        finite_decimal(F.col("_voltage")).alias("voltage"),
    )
