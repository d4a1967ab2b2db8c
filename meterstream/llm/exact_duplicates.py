"""Exact duplicate texts, found by merging sorted runs of digests in rounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.tables import ascii_lower, table, written

#: Runs merged into one in each round.
FAN_IN = 32

_DIGEST = ["digest", "check", "size"]


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = FAN_IN) -> DataFrame:
    """Which rows of ``docs`` hold the same text, and which one of each group stays.

    Texts are equal when they are identical after lower-casing A-Z; null counts
    as empty. Returns one row per input row: ``id_col``, ``keep_id`` (the
    largest id of the group), ``group_size``, ``kept`` and ``text_sha256`` (of
    the lower-cased text). Exactly one row of a group is kept: among rows that
    repeat an id, any one of them; a row without an id stays only if no other
    row of its group has one. Other columns of ``docs`` are not read.

    Each input partition is a run of digests, sorted and free of repetitions.
    Round by round, ``fan_in`` neighbouring runs are merged, and every digest keeps
    its count and the largest id so far, until one run is left. The answer goes
    back to the rows by way of the first runs, so the copies of one text, be
    they a third of all rows, never meet in one task. A group's members agree
    in SHA-256, in a second digest and in length.
    """
    text = ascii_lower(F.coalesce(F.col(text_col).cast("string"), F.lit("")))
    digests = written(
        docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
            "id",
            F.monotonically_increasing_id().alias("row"),
            F.spark_partition_id().alias("run"),
            F.unhex(F.sha2("text", 256)).alias("digest"),
            F.xxhash64("text").alias("check"),
            F.octet_length("text").alias("size"),
        ),
        "digests",
    )
    first = written(_merged(digests.withColumn("last", F.struct("id", "row")).withColumn("n", F.lit(1).cast("long"))), "digest-runs")
    merged, runs = first, (digests.agg(F.max("run")).first()[0] or 0) + 1
    while runs > 1:
        merged = written(_merged(merged.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))), "digest-runs")
        runs = -(-runs // fan_in)
    answers = first.select("run", *_DIGEST).join(merged.select(*_DIGEST, "last", "n"), _DIGEST)
    return digests.join(answers, ["run", *_DIGEST]).select(
        F.col("id").alias(id_col),
        F.col("last.id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("last.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def _merged(runs: DataFrame) -> DataFrame:
    """One sorted run for each ``run``, with every digest once.

    A task gets its share of a run's digests in sorted order.
    The aggregate takes equal neighbours together as they pass, without a hash
    table, and leaves the run sorted.
    """
    return runs.groupBy("run", *_DIGEST).agg(F.max("last").alias("last"), F.sum("n").alias("n"))


def without_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns.

    Rows are matched by id and text together, so the copies of a common text
    are spread over many tasks. Of rows that repeat both, one is left.
    """
    result = exact_duplicates(docs, id_col, text_col)
    kept = result.where("kept").select(F.struct(F.col(id_col).alias("id"), "text_sha256").alias("kept"))
    sha = F.sha2(ascii_lower(F.coalesce(F.col(text_col).cast("string"), F.lit(""))), 256)
    # Within a struct, no column name can clash with those used here.
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), sha.alias("sha"))
    left = rows.join(kept, F.col("id").eqNullSafe(F.col("kept.id")) & (F.col("sha") == F.col("kept.text_sha256")), "left_semi")
    if result.groupBy(id_col, "text_sha256").count().where("count > 1").head(1):
        left = left.dropDuplicates(["id", "sha"])
    return left.select("row.*")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``, and the row of each that stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


#: The same groups as a single aggregate, in DuckDB's SQL.
EXACT_COPIES_SQL = """
WITH d AS (
  SELECT doc_id, sha256(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')) AS text_sha256
  FROM documents
)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size, doc_id = max(doc_id) OVER g AS kept, text_sha256
FROM d WINDOW g AS (PARTITION BY text_sha256)
"""
