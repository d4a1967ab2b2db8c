"""Count every message of a topic once, however often it is delivered.

A topic partition delivers its messages in offset order, so the last offset of
each partition tells which messages of a micro-batch are new. That is one row
per topic partition, where remembering every message would grow for ever.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterstream.session import one_part
from meterstream.sources.topic import offset_index


class MissingMessages(RuntimeError):
    """A topic folder has messages that its stream was not given in order."""


def check_delivery(batch: DataFrame, batch_id: int, topic: str, folder: str) -> None:
    """Raise ``MissingMessages`` unless all messages of ``topic`` up to those of this micro-batch have been delivered.

    ``batch`` has every message that a micro-batch counted, by ``partition`` and
    ``offset``. ``folder`` keeps how many there were so far in each partition,
    and the last offset. The topic's offset index says how many there should be
    up to there; both are a few rows for each partition. A segment that is not in
    the index yet is checked with the next micro-batch.
    """
    spark = batch.sparkSession
    seen = batch.groupBy("partition").agg(F.max("offset").alias("last_offset"), F.count("*").alias("delivered"))
    if batch_id > 0:
        before = spark.read.schema("partition int, last_offset long, delivered long").parquet(f"{folder}/batch={batch_id - 1}")
        seen = seen.unionByName(before).groupBy("partition").agg(F.max("last_offset").alias("last_offset"), F.sum("delivered").alias("delivered"))
    one_part(seen).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    seen = spark.read.schema("partition int, last_offset long, delivered long").parquet(f"{folder}/batch={batch_id}")
    index = offset_index(spark, topic)
    if index is None:
        return
    due = index.join(seen, "partition").where("first <= last_offset").groupBy("partition", "last_offset", "delivered").agg(F.sum("messages").alias("due"))
    wrong = due.where("due > delivered").first()
    if wrong is not None:
        raise MissingMessages(
            f"partition {wrong.partition} of {topic} holds {wrong.due} messages up to offset {wrong.last_offset}, but {wrong.delivered} were delivered in order: a file is missing or came late"
        )


def first_deliveries(batch: DataFrame, batch_id: int, folder: str) -> DataFrame:
    """The rows of a micro-batch whose ``(partition, offset)`` no earlier one held, each once.

    ``folder`` keeps the last offsets as they stood after each micro-batch. A
    micro-batch that is replayed after a failure starts from those of the one
    before it, and so gives the same rows again. ``batch`` is read twice;
    persist it.
    """
    ends = batch.groupBy("partition").agg(F.max("offset").alias("last_offset"))
    rows = batch.dropDuplicates(["partition", "offset"])
    if batch_id > 0:
        before = batch.sparkSession.read.schema("partition int, last_offset long").parquet(f"{folder}/batch={batch_id - 1}")
        ends = ends.unionByName(before).groupBy("partition").agg(F.max("last_offset").alias("last_offset"))
        is_new = F.col("last_offset").isNull() | (F.col("offset") > F.col("last_offset"))
        rows = rows.join(before, "partition", "left").where(is_new).drop("last_offset")
    one_part(ends).write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return rows
