"""The reading topic: Kafka, or an offline folder.

Jobs talk to topics through these functions. With ``format="kafka"`` they use
Spark's Kafka connector (its package must be on the classpath). Otherwise a
topic is a folder of Parquet files with Kafka's columns (``key, value, topic,
partition, offset, timestamp, timestampType``), which Spark reads as a table or
as a file stream. Each publish writes one new segment folder
(``segment=<id>``), as a producer appends to a log, so a stream over the
folder sees every publish once and in order. A segment that is there is never
written again, which makes a retried publish harmless. The folder's file system
must be able to rename folders and date files, as HDFS and local disks are. Next to
the data, ``_offsets`` is an index with one row per partition and file: the
first and last offset and the number of messages. New messages are numbered
from it without rereading the topic, and streams check by it that they have got
every message. A segment that a failed publish left without its entry gets one
before the next is written, so no offset is ever given twice.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterstream.schemas import READING_TOPIC, TOPIC_SCHEMA
from meterstream.session import one_part, tasks_for

#: Size of the topic files in a micro-batch, about eight million readings; a larger file is one by itself.
BATCH_BYTES = 256 * 2**20

TOPIC_COLUMNS = tuple(TOPIC_SCHEMA.fieldNames())

# Offline topics written by ``publish`` also keep Kafka's message headers.
HEADER_TYPE = T.ArrayType(
    T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())])
)
TOPIC_SCHEMA_WITH_HEADERS = T.StructType([*TOPIC_SCHEMA.fields, T.StructField("headers", HEADER_TYPE)])


def headers(columns: tuple[str, ...]) -> F.Column:
    """Kafka message headers carrying the given columns as UTF-8 text."""
    return F.array(
        *[F.struct(F.lit(c).alias("key"), F.encode(F.col(c).cast("string"), "UTF-8").alias("value")) for c in columns]
    )


def header_map(headers_col: str = "headers") -> F.Column:
    """Message headers as a map from header name to its (last) value."""
    return F.map_from_entries(F.col(headers_col))


def header(name: str, headers_map: F.Column) -> F.Column:
    """The text of one message header, or null."""
    return headers_map[name].cast("string")


def read_messages(
    spark: SparkSession,
    source: str,
    streaming: bool = False,
    format: str = "parquet",
    options: dict[str, str] | None = None,
    with_headers: bool = False,
) -> DataFrame:
    """Read a topic from its earliest offset, as a table or a stream.

    ``source`` is the topic name for Kafka (give ``kafka.bootstrap.servers``
    in ``options``) or the folder of an offline topic. A stream's checkpoint
    records the consumed offsets (Kafka) or files (folder), so a restarted
    stream continues where it stopped. A micro-batch takes files of a folder up
    to ``BATCH_BYTES``, so that its memory does not grow with the topic, unless
    ``options`` bound it. ``with_headers`` adds the message headers as ``headers``.
    """
    opts = dict(options or {})
    columns = [*TOPIC_COLUMNS, *(["headers"] if with_headers else [])]
    reader = spark.readStream if streaming else spark.read
    if format == "kafka":
        opts.setdefault("subscribe", source)
        opts.setdefault("startingOffsets", "earliest")
        if with_headers:
            opts.setdefault("includeHeaders", "true")
        return reader.format("kafka").options(**opts).load().select(*columns)
    if streaming and not {"maxFilesPerTrigger", "maxBytesPerTrigger"} & set(opts):
        opts["maxBytesPerTrigger"] = str(BATCH_BYTES)
    schema = TOPIC_SCHEMA_WITH_HEADERS if with_headers else TOPIC_SCHEMA
    return reader.format(format).schema(schema).options(**opts).load(source).select(*columns)


def new_segment() -> str:
    """A fresh segment id; ids sort in the order they were made."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def topic_partition(key: F.Column, partitions: int) -> F.Column:
    """The topic partition of a message: a hash of its key, so one key stays in one partition."""
    return F.pmod(F.xxhash64(key), F.lit(partitions)).cast("int")


def publish(
    messages: DataFrame,
    destination: str,
    order: tuple[str, ...] = (),
    format: str = "parquet",
    topic: str = READING_TOPIC,
    partitions: int = 12,
    options: dict[str, str] | None = None,
    header_columns: tuple[str, ...] = (),
    segment: str | None = None,
    run: F.Column | None = None,
    partition_key: F.Column | None = None,
    timestamp: F.Column | None = None,
    tasks: int | None = None,
) -> str:
    """Append keyed messages (``key, value``) to a topic.

    Messages with the same key go to the same topic partition, in ``order``
    (columns of ``messages``), so each household's messages keep their order.
    For Kafka the connector assigns offsets. For a folder, each message gets
    the next offset of its partition after those already in the folder; all new
    files appear together, so a failed publish adds no message. ``header_columns`` travel with each
    message as headers (for example the file and line a reading came from).
    ``segment`` names the segment to write (a fresh one by default); if it is
    there already, nothing is written. ``run``, a value
    that does not decrease along ``order`` (see ``operators.blocks.stretch``),
    lets a busy partition be numbered run by run in parallel;
    without it each partition is numbered in one task, as a broker appends
    one log per partition. ``partition_key`` chooses the partition in place of
    ``key``. In a folder, messages are stamped with ``timestamp``, by default
    the time of publishing, and written by at least ``tasks`` tasks. Returns the segment id.
    """
    opts = dict(options or {})
    if header_columns:
        messages = messages.withColumn("headers", headers(header_columns))
    partition = topic_partition(F.col("key") if partition_key is None else partition_key, partitions)
    segment = segment or new_segment()
    if format == "kafka":
        opts.setdefault("topic", topic)
        if partition_key is not None:
            messages = messages.withColumn("partition", partition)
        ordered = messages.repartition(partitions, "key" if partition_key is None else "partition")
        if order:
            ordered = ordered.sortWithinPartitions(*order)
        sent = ["key", "value", *(["headers"] if header_columns else []), *(["partition"] if partition_key is not None else [])]
        ordered.select(*sent).write.format("kafka").options(**opts).save()
        return segment
    spark = messages.sparkSession
    start = _next_offsets(spark, destination)
    if segment in _segments(spark, destination):
        return segment
    staged = messages.withColumn("partition", partition)
    ordering = [*order, "key"] if order else ["key"]
    if run is not None:
        from meterstream.operators.blocks import number_within

        numbered = number_within(staged, "partition", ordering, run, "_n")
    else:
        w = Window.partitionBy("partition").orderBy(*ordering)
        numbered = staged.withColumn("_n", F.row_number().over(w) - 1)
    if start is not None:
        numbered = numbered.join(start, "partition", "left")
        offset = F.col("_n") + F.coalesce(F.col("_next"), F.lit(0))
    else:
        offset = F.col("_n")
    out = numbered.select(
        "key",
        "value",
        F.lit(topic).alias("topic"),
        "partition",
        offset.cast("long").alias("offset"),
        (F.current_timestamp() if timestamp is None else timestamp).alias("timestamp"),
        F.lit(0).alias("timestampType"),
        (F.col("headers") if header_columns else F.lit(None).cast(HEADER_TYPE)).alias("headers"),
    )
    _write_segment(out, destination, segment, format, opts, tasks)
    return segment


def _write_segment(out: DataFrame, destination: str, segment: str, format: str, opts: dict, tasks: int | None = None) -> None:
    """Write one segment and record which offsets it holds.

    Files are cut by offset, so many tasks write a busy partition, and each file
    has messages of all partitions. They are written aside, dated in the order of
    their offsets, and moved into the topic together: a stream takes files by date,
    so it meets each partition's messages in order even if it takes a few files at
    a time, and every micro-batch has work for all tasks. ``tasks`` is the number
    of files where it is over Spark's own number of partitions.
    """
    spark = out.sparkSession
    Path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    aside, path = Path(f"{destination}/_new-{uuid.uuid4().hex}"), Path(f"{destination}/segment={segment}")
    started = time.time_ns() // 1_000_000
    many = tasks and tasks > int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = out.repartitionByRange(*([tasks] if many else []), "offset", "partition").sortWithinPartitions("partition", "offset")
    ordered.write.format(format).options(**opts).save(aside.toString())

    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    files = {file.getPath().getName(): file.getPath() for file in fs.globStatus(Path(aside, "part-*"))}
    # Dates lie within the time of writing, so they follow those of earlier segments.
    taken = time.time_ns() // 1_000_000 - started
    for k, name in enumerate(sorted(files, key=lambda name: (int(name.split("-")[1]), name)), 1):
        fs.setTimes(files[name], started + taken * k // len(files), -1)
    if fs.exists(path) or not fs.rename(aside, path):
        raise OSError(f"could not move {aside} to {path}")
    _write_index(spark.read.format(format).load(path.toString()), destination, segment)


def _write_index(written: DataFrame, destination: str, segment: str) -> None:
    """Record which offsets of each partition the files of a segment hold."""
    ranges = written.groupBy("partition", F.col("_metadata.file_name").alias("file")).agg(
        F.min("offset").alias("first"), F.max("offset").alias("last"), F.count("*").alias("messages")
    )
    one_part(ranges).write.mode("overwrite").parquet(f"{destination}/_offsets/segment={segment}")


def _segments(spark: SparkSession, folder: str) -> set[str]:
    """The ids of the complete segments in a folder."""
    pattern = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/segment=*/_SUCCESS")
    found = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(pattern)
    return {status.getPath().getParent().getName().removeprefix("segment=") for status in found or []}


def has_messages(spark: SparkSession, destination: str) -> bool:
    """Whether anything was ever published to an offline topic."""
    return bool(_segments(spark, destination))


def complete_index(spark: SparkSession, destination: str) -> None:
    """Give every segment without an entry in the offset index one, as a failed publish leaves it. For the topic's writer only."""
    for segment in sorted(_segments(spark, destination) - _segments(spark, f"{destination}/_offsets")):
        _write_index(spark.read.schema(TOPIC_SCHEMA).parquet(f"{destination}/segment={segment}"), destination, segment)


def offset_index(spark: SparkSession, destination: str) -> DataFrame | None:
    """The offsets in each file of an offline topic: ``segment, partition, first, last, messages``, or None if it has no index."""
    if not _segments(spark, f"{destination}/_offsets"):
        return None
    return spark.read.schema("segment string, partition int, first long, last long, messages long").parquet(f"{destination}/_offsets")


def _next_offsets(spark: SparkSession, destination: str) -> DataFrame | None:
    """``partition, _next``: the first free offset of each partition, or None if empty."""
    complete_index(spark, destination)
    offsets = offset_index(spark, destination)
    if offsets is None:
        return None
    return offsets.groupBy("partition").agg((F.max("last") + 1).alias("_next"))


def append_messages(
    messages: DataFrame, destination: str, format: str = "parquet", segment: str | None = None
) -> None:
    """Append messages that already carry their topic columns to an offline topic.

    Used to load a dump of a topic (one row per delivered message) back into a
    folder: copies delivered twice collapse to one record per (partition,
    offset), as the broker stores them, and messages up to the last offset that
    the topic has of their partition are not written again.
    """
    from meterstream.functions.decoding import distinct_messages

    segment = segment or new_segment()
    start = _next_offsets(messages.sparkSession, destination)
    if segment in _segments(messages.sparkSession, destination):
        return
    tasks = tasks_for(messages)
    rows = distinct_messages(messages.select(*TOPIC_COLUMNS), tasks)
    if start is not None:
        rows = rows.join(start, "partition", "left").where(F.col("_next").isNull() | (F.col("offset") >= F.col("_next"))).select(*TOPIC_COLUMNS)
    _write_segment(rows, destination, segment, format, {}, tasks)
