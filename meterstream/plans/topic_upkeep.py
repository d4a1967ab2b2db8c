"""Jobs that look after the reading topic: growing it, filling its gaps, repairing messages.

Each takes the topic as a dump (``reading_messages``) and works on an offline
topic folder under ``spark.checkpoint.dir``. The jobs that publish can be given
the folder of an earlier run: what that run published is not published again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.functions.decoding import decode_readings, distinct_messages, json_fields, parse_date_time
from meterstream.operators.blocks import stretch
from meterstream.operators.households import encode_readings, message_value
from meterstream.operators.stats_table import finish, summarize
from meterstream.plans.meter_loads import PUBLISH_ORDER, accepted_lines, file_readings
from meterstream.plans.stream_jobs import RESTART_AT, arrival_cuts, arrival_slices, run_to_end, state_partitions
from meterstream.plans.tables import topic_dump
from meterstream.schemas import MEASURES, METER_FIELDS
from meterstream.session import dealt_out, fresh_dir, stored, tasks_for
from meterstream.sources.topic import append_messages, has_messages, header, header_map, publish, read_messages
from meterstream.streaming.monitoring import MonitoringJob, read_results, start_monitoring

# Where a message that is published anew was first delivered. Both travel as headers.
SOURCE = ("source_partition", "source_offset")

ISO_DATE = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})\z"


def _source_headers() -> tuple[Column, Column]:
    fields = header_map()
    return header(SOURCE[0], fields).cast("int").alias(SOURCE[0]), header(SOURCE[1], fields).cast("long").alias(SOURCE[1])


def topic_resize_job(spark: SparkSession, data_dir: str, partitions: int = 20) -> DataFrame:
    """Monitoring results of a topic that gets more partitions while the job is in use.

    The job consumes the messages before a broker time. Later ones are published
    to a partition that their key alone chooses among ``partitions``, so most
    households move, and the job goes on from its checkpoint. Results carry the
    ``partition`` and ``offset`` of the dump; ``new_partition`` is where the
    message was consumed. A message without a key goes where its household does.
    """
    dump = topic_dump(spark, data_dir)
    base = fresh_dir(spark, "topic-resize")
    job = MonitoringJob(f"{base}/topic", f"{base}/results", f"{base}/quarantine", f"{base}/checkpoint", state_partitions=state_partitions(spark))
    before = F.col("timestamp") < F.lit(RESTART_AT).cast("timestamp")
    append_messages(dump.where(before), job.topic)
    run_to_end(start_monitoring(spark, job))

    # Publishing reads the messages several times, so copies are sought once.
    later = stored(distinct_messages(dump.where(~before)), "later-messages").select("key", "value", "timestamp", F.col("partition").alias(SOURCE[0]), F.col("offset").alias(SOURCE[1]))
    household = F.encode(json_fields(F.col("value").cast("string"))["household"], "UTF-8")
    publish(
        later,
        job.topic,
        order=SOURCE,
        partitions=partitions,
        header_columns=SOURCE,
        run=stretch(SOURCE),
        partition_key=F.coalesce("key", household),
        timestamp=F.col("timestamp"),
    )
    run_to_end(start_monitoring(spark, job))

    moved = read_messages(spark, job.topic, with_headers=True).where(F.col("headers").isNotNull())
    results = read_results(spark, job.results).select("partition", "offset", "result")
    traced = results.join(moved.select("partition", "offset", *_source_headers()), ["partition", "offset"], "left")
    return traced.select(
        F.coalesce(SOURCE[0], "partition").alias("partition"),
        F.coalesce(SOURCE[1], "offset").alias("offset"),
        F.col("partition").alias("new_partition"),
        "result",
    )


def missing_readings(lines: DataFrame, messages: DataFrame, keep: tuple[str, ...]) -> DataFrame:
    """The ``lines`` whose household and time no valid one of ``messages`` has: ``household`` and the columns ``keep``.

    Of lines with the same household and time, the first in publishing order is
    taken. The more lines and messages there are, the more tasks compare them.
    """
    moment = ["household", "event_time"]
    tasks = max(tasks_for(lines), tasks_for(messages))
    known = dealt_out(decode_readings(messages, on_error="drop").select(*moment), *moment, tasks=tasks)
    first = F.min(F.struct(*PUBLISH_ORDER, *keep)).alias("line")
    return dealt_out(lines, *moment, tasks=tasks).join(known, moment, "left_anti").groupBy(*moment).agg(first).select("household", "line.*")


def publish_missing(lines: DataFrame, topic: str) -> str:
    """Publish the meter lines whose household and time no valid message of ``topic`` has.

    Returns the id of the segment written, which is empty when nothing is missing.
    """
    timed = lines.withColumn("event_time", parse_date_time(F.col("date"), F.col("time")))
    # Publishing reads the messages several times, so the topic is searched once.
    missing = stored(missing_readings(timed, read_messages(lines.sparkSession, topic), METER_FIELDS), "missing-readings")
    return publish(
        encode_readings(missing), topic, order=PUBLISH_ORDER, header_columns=("file_path", "line_no"), run=stretch(PUBLISH_ORDER), tasks=tasks_for(missing)
    )


def meter_backfill_job(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Fill the gaps of the reading topic from landed meter files; the messages published, read back.

    Without ``topic``, the dump is loaded into a new one first. A second run on
    the same topic finds nothing missing.
    """
    if topic is None:
        topic = fresh_dir(spark, "backfilled-topic")
        append_messages(topic_dump(spark, data_dir), topic)
    segment = publish_missing(accepted_lines(spark, data_dir), topic)
    readings = decode_readings(read_messages(spark, f"{topic}/segment={segment}", with_headers=True))
    fields = header_map()
    return readings.select(
        header("file_path", fields).alias("file_path"),
        header("line_no", fields).cast("long").alias("line_no"),
        "household",
        "event_time",
        "voltage",
    )


def warm_started_job(spark: SparkSession, data_dir: str, slices: int = 2) -> MonitoringJob:
    """A monitoring job whose state began with the readings that only landed meter files have.

    They are summed up per household and not published. The topic then arrives
    in ``slices``, and the job resumes from its checkpoint for each.
    """
    base = fresh_dir(spark, "warm-start")
    job = MonitoringJob(
        f"{base}/topic", f"{base}/results", f"{base}/quarantine", f"{base}/checkpoint", state_partitions=state_partitions(spark), history=f"{base}/history"
    )
    dump = topic_dump(spark, data_dir)
    missing = missing_readings(file_readings(spark, data_dir), dump, ("voltage",))
    totals = finish(summarize(missing), zero_seed=False)
    totals.select(
        "household", "voltage_sum", "reading_count", F.col("minimum_voltage").alias("voltage_min"), F.col("maximum_voltage").alias("voltage_max")
    ).write.parquet(job.history)
    for part in arrival_slices(dump, arrival_cuts(dump, slices)):
        append_messages(part, job.topic)
        run_to_end(start_monitoring(spark, job))
    return job


def monitoring_warm_start_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running results of every message of the topic, counted on from the history in landed meter files."""
    results = read_results(spark, warm_started_job(spark, data_dir).results)
    return results.select("partition", "offset", "household", "hour", "reading_count", "average_voltage", "minimum_voltage", "maximum_voltage")


def corrected_value(value: Column, key: Column) -> Column:
    """A message value without the faults that have a known remedy; null when it is no JSON object.

    Unknown fields go, a missing household is the message key, and an ISO date is
    written day first. Everything else stays as it is.
    """
    fields = json_fields(value.cast("string"))
    date = fields["date"]
    part = [F.regexp_extract(date, ISO_DATE, group) for group in (1, 2, 3)]
    day_first = F.concat_ws("/", part[2].try_cast("int"), part[1].try_cast("int"), part[0])
    corrected = {
        "date": F.when(date.rlike(ISO_DATE), day_first).otherwise(date),
        "time": fields["time"],
        **{measure: fields[measure] for measure in MEASURES},
        "household": F.coalesce(fields["household"], key.cast("string")),
    }
    return F.when(fields.isNotNull(), message_value(corrected))


def quarantine_repair_job(spark: SparkSession, data_dir: str, topic: str | None = None) -> DataFrame:
    """Correct quarantined messages, publish those that are valid now, and keep the others in quarantine.

    One row per message that was in quarantine: ``error`` is its first fault and
    ``remaining_error`` the one left after correction. Published readings are
    read back from ``topic`` (a new one by default); a second run on that topic
    publishes none of them again.
    """
    topic = topic or fresh_dir(spark, "repaired-topic")
    dump = topic_dump(spark, data_dir)
    decoded = decode_readings(dump, on_error="flag").where(F.col("error").isNotNull())
    rejected = distinct_messages(
        decoded.select(F.col("partition").alias(SOURCE[0]), F.col("offset").alias(SOURCE[1]), F.col("error").alias("first_error"), "key", "value"),
        tasks_for(dump),
    )
    corrected = rejected.select(
        F.col(SOURCE[0]).alias("partition"),
        F.col(SOURCE[1]).alias("offset"),
        *SOURCE,
        "first_error",
        "key",
        F.coalesce(corrected_value(F.col("value"), F.col("key")), "value").alias("value"),
        F.col("value").alias("raw_value"),
    )
    checked = stored(decode_readings(corrected, on_error="flag"), "checked-again")

    valid = checked.where(F.col("error").isNull())
    if has_messages(spark, topic):
        valid = valid.join(read_messages(spark, topic, with_headers=True).select(*_source_headers()), list(SOURCE), "left_anti")
    repaired = valid.select(F.encode("household", "UTF-8").alias("key"), "value", *SOURCE, "first_error")
    publish(repaired, topic, order=SOURCE, header_columns=(*SOURCE, "first_error"), run=stretch(SOURCE))

    left = checked.where(F.col("error").isNotNull())
    quarantine = stored(left.select("partition", "offset", "first_error", "error", "raw_value", "key"), "quarantine")
    published = decode_readings(read_messages(spark, topic, with_headers=True)).select(
        *_source_headers(), header("first_error", header_map()).alias("error"), "household", "event_time", "voltage"
    )
    return published.select(
        F.col(SOURCE[0]).alias("partition"), F.col(SOURCE[1]).alias("offset"), "error", F.lit(None).cast("string").alias("remaining_error"), "household", "event_time", "voltage"
    ).unionByName(
        quarantine.select("partition", "offset", F.col("first_error").alias("error"), F.col("error").alias("remaining_error")), allowMissingColumns=True
    )
