"""A reproducible shuffle of rows into shards of equal size."""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterstream.llm.tables import table

#: Steps of the Feistel network; each changes one half of a number by the other.
STEPS = 6
#: Rows numbered together in one task.
BLOCK_ROWS = 20_000


def _halves(rows: int) -> tuple[int, int]:
    """The smallest near-square ``high * low`` that holds all row numbers."""
    high = isqrt(max(rows, 1) - 1) + 1
    return high, -(-max(rows, 1) // high)


def _permuted(place: Column, halves: tuple[int, int], seed: int) -> Column:
    """The image of ``place``, a number below ``high * low``, under a permutation of these numbers."""
    high, low = (F.lit(h).cast("long") for h in halves)

    def step(pair: Column, k: Column) -> Column:
        to_high = k % 2 == 1
        drawn = F.xxhash64(F.lit(seed), k, F.when(to_high, pair["low"]).otherwise(pair["high"]))
        return F.struct(
            F.when(to_high, (pair["high"] + F.pmod(drawn, high)) % high).otherwise(pair["high"]).alias("high"),
            F.when(to_high, pair["low"]).otherwise((pair["low"] + F.pmod(drawn, low)) % low).alias("low"),
        )

    pair = F.struct(F.floor(place / low).alias("high"), (place % low).alias("low"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(STEPS - 1)), pair, step, lambda pair: pair["high"] * low + pair["low"])


def _longest_walk(spark: SparkSession, rows: int, seed: int) -> int:
    """How often at most the permutation must be applied until every row number is below ``rows``.

    Only the few numbers from ``rows`` up to ``high * low`` lead on to another step.
    """
    halves, steps = _halves(rows), 1
    outside = spark.range(rows, halves[0] * halves[1])
    while outside.head(1):
        outside = outside.select(_permuted(F.col("id"), halves, seed).alias("id")).where(F.col("id") >= rows)
        steps += 1
    return steps


def shuffled_shards(df: DataFrame, shards: int, seed: int = 0, name_shard: str = "shard", name_slot: str = "slot") -> DataFrame:
    """Add to every row its shard and its place there, as a seeded random shuffle of all rows deals them out.

    Rows are numbered in an order that depends on their contents alone. A
    Feistel network permutes these numbers: row number n goes to place p(n),
    which is slot ``p(n) // shards`` of shard ``p(n) % shards``. The network
    permutes slightly more numbers than there are rows; a number that lands
    beyond the last row is sent on until it lands on one. So shards differ by
    at most one row, slots have no gaps, and the same rows and seed give the
    same places on any cluster.

    All columns take part in the numbering, so pass the columns that identify
    a row; null values are values like others. Rows that are equal in all
    columns get different places. Columns named ``name_shard`` or
    ``name_slot`` are replaced. An empty table stays empty.
    """
    spark = df.sparkSession
    rows = df.count()
    columns = [F.col(f"`{c}`") for c in df.columns if c not in (name_shard, name_slot)]
    blocks = max(1, rows // BLOCK_ROWS)
    # Within a struct, no column name can clash with those used here.
    held = df.select(F.struct(*columns).alias("row"), F.xxhash64(*columns).alias("key")).withColumn("block", F.pmod("key", F.lit(blocks)))
    before = held.groupBy("block").agg(F.count("*").alias("rows"))
    before = before.select("block", (F.sum("rows").over(Window.orderBy("block")) - F.col("rows")).alias("before"))
    within = F.row_number().over(Window.partitionBy("block").orderBy("key", "row"))
    numbered = held.withColumn("place", within - 1).join(before, "block").withColumn("place", F.col("place") + F.col("before"))
    halves, steps = _halves(rows), _longest_walk(spark, max(rows, 1), seed)
    place = F.aggregate(
        F.sequence(F.lit(1), F.lit(steps)),
        _permuted(F.col("place"), halves, seed),
        lambda at, _: F.when(at < rows, at).otherwise(_permuted(at, halves, seed)),
    )
    placed = numbered.select("row", place.alias("place"))
    return placed.select("row.*", (F.col("place") % shards).cast("int").alias(name_shard), F.floor(F.col("place") / shards).alias(name_slot))


def text_size(text: Column) -> Column:
    """UTF-8 bytes of a text and one for its end; null is no text."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long")


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """All ``documents`` dealt into shards whose row counts differ by at most one."""
    text = F.col("text")
    docs = table(spark, data_dir, "documents").select(
        "doc_id", text_size(text).alias("size"), F.crc32(F.coalesce(text, F.lit("")).cast("binary")).alias("text_crc32")
    )
    return shuffled_shards(docs, shards).select("*", F.lit("rows").alias("law"), F.lit(None).cast("int").alias("grown_shard"))
