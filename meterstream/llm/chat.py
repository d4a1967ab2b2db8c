"""Chat logs reduced to their longest snapshots and rendered as training text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterstream.llm.tables import table, written

#: Turn numbers of one conversation whose hashes are added up together in one task.
TURNS_IN_PART = 100


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """The turns of those conversations that are not the beginning of a longer one.

    A chat that is logged again after every answer leaves many snapshots, each
    the beginning of the next. ``turns`` has ``conv_id, turn, role, text``;
    other columns are ignored. Every turn gets a hash of its place, role and
    text, and every beginning of a conversation the sum of these hashes up to
    there. A conversation whose whole sum is another's sum at an earlier turn
    than its last goes; of equal conversations the smallest ``conv_id`` stays.

    Only the order of turn numbers matters, so logs that count from different
    numbers, or leave some out, are equal. Turns that repeat a row in full count
    once; turns with the same number share their place. Null roles and texts differ from empty ones. Turns without
    a number come first, and turns without a ``conv_id`` form one conversation.
    """
    turns = turns.select("conv_id", "turn", "role", "text").distinct()
    part = F.coalesce(F.floor(F.col("turn") / TURNS_IN_PART), F.lit(-(2**62)))
    ranked = turns.withColumn("part", part).withColumn("rank", F.dense_rank().over(Window.partitionBy("conv_id", "part").orderBy("turn")))
    ranks = ranked.groupBy(F.col("conv_id").alias("of"), F.col("part").alias("of_part")).agg(F.max("rank").alias("ranks"))
    ranks = ranks.withColumn("before", F.sum("ranks").over(Window.partitionBy("of").orderBy("of_part")) - F.col("ranks"))
    placed = ranked.join(ranks, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))).withColumn("place", F.col("rank") + F.col("before"))
    marked = (F.struct("place", "role", "text"), F.struct("text", F.lit("again"), "role", "place"))
    hashed = written(
        placed.select("conv_id", F.col("place").alias("turn"), "part", *(F.xxhash64(m).cast("decimal(20,0)").alias(h) for m, h in zip(marked, "xy"))),
        "turn-hashes",
    )
    in_order = Window.partitionBy("conv_id").orderBy("part")
    parts = hashed.groupBy("conv_id", "part").agg(F.sum("x").alias("px"), F.sum("y").alias("py"), F.count("*").alias("pn"), F.max("turn").alias("last"))
    parts = parts.select(
        "conv_id",
        "part",
        *((F.sum(p).over(in_order) - F.col(p)).alias(p) for p in ("px", "py", "pn")),
        F.max("last").over(Window.partitionBy("conv_id")).alias("last"),
    )
    so_far = Window.partitionBy("conv_id", "part").orderBy("turn")
    sums = hashed.select("conv_id", "part", "turn", F.sum("x").over(so_far).alias("x"), F.sum("y").over(so_far).alias("y"), F.count("*").over(so_far).alias("n"))
    same = sums["conv_id"].eqNullSafe(parts["conv_id"]) & (sums["part"] == parts["part"])
    beginning = [(F.col(a) + F.col(p)).cast("decimal(38,0)").alias(a) for a, p in (("x", "px"), ("y", "py"), ("n", "pn"))]
    beginnings = written(sums.join(parts, same).select(sums["conv_id"], F.col("turn").eqNullSafe(F.col("last")).alias("whole"), *beginning), "beginnings")
    key = ["x", "y", "n"]
    whole = beginnings.where("whole").groupBy(*key).agg(F.min("conv_id").alias("conv_id"))
    longest = whole.join(beginnings.where("not whole").select(*key).distinct(), key, "left_anti").select(F.col("conv_id").alias("_longest"))
    return turns.join(longest, turns["conv_id"].eqNullSafe(F.col("_longest")), "left_semi")


def rendered_conversations(turns: DataFrame) -> DataFrame:
    """Conversations as text: ``<|im_start|>``, the role, a new line, the turn's text and ``<|im_end|>``, turn by turn.

    Returns ``conv_id, turns, text``, one row for each conversation. A missing
    role is ``unknown``, a missing text is empty.
    """
    line = F.concat(F.lit("<|im_start|>"), F.coalesce("role", F.lit("unknown")), F.lit("\n"), F.coalesce("text", F.lit("")), F.lit("<|im_end|>\n"))
    grouped = turns.select("conv_id", F.struct("turn", line.alias("line")).alias("said")).groupBy("conv_id")
    lines = F.sort_array(F.collect_list("said"))
    return grouped.agg(F.count("*").alias("turns"), F.array_join(F.transform(lines, lambda said: said["line"]), "").alias("text"))


def chat_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The longest snapshots of all ``conversations``, as training text."""
    return rendered_conversations(maximal_conversations(table(spark, data_dir, "conversations")))
