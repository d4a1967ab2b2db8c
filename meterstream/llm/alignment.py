"""Aligning the tokens that two tokenizers make of the same texts."""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterstream.llm.tables import table, written
from meterstream.llm.text_arrays import slices

#: How a byte-level tokenizer divides a text before it merges bytes: endings behind an apostrophe, then letters, digits,
#: or other marks with one space before them, then white space.
DIVISION = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Bytes of text whose links are counted together.
BLOCK_BYTES = 4 << 20

MEASURES = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")


class Aligner:
    """Encodes texts with both tokenizers and finds where their tokens end together."""

    def __init__(self, ranks: bytes, pieces: bytes):
        import sentencepiece
        import tiktoken

        merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.a = tiktoken.Encoding("bytes", pat_str=DIVISION, mergeable_ranks=merges, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_proto=pieces)
        bytes_a = [b""] * (max(merges.values()) + 1)
        for token, rank in merges.items():
            bytes_a[rank] = token
        names = [self.b.id_to_piece(k) for k in range(self.b.get_piece_size())]
        # A byte piece reads <0xHH>.
        bytes_b = [bytes([int(name[3:5], 16)]) if self.b.is_byte(k) else name.replace("▁", " ").encode() for k, name in enumerate(names)]
        self.bytes = bytes_a, bytes_b
        self.sizes = tuple(np.array([len(token) for token in own]) for own in self.bytes)
        # Each id as text with what follows it: a token of the same side, the other side, the next group or nothing.
        self.texts = np.array([f"{k}{mark}" for mark in (",", "|", ";", "") for k in range(max(map(len, self.bytes)))], dtype=object)

    def __call__(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """For each text the numbers of tokens of A and B and of groups; all links as pairs of ids; and the groups as text."""
        spaced = [" " + text if text else "" for text in texts]
        ids = [self.a.encode_ordinary(text) for text in spaced], self.b.encode(texts, num_threads=1)
        for k, text in enumerate(spaced):
            if any(b"".join(map(own.__getitem__, side[k])) != text.encode() for own, side in zip(self.bytes, ids)):
                ids[0][k], ids[1][k] = [], []
        counts = [np.array([len(own) for own in side]) for side in ids]
        a, b = (np.fromiter(chain.from_iterable(side), dtype=np.int64, count=n.sum()) for side, n in zip(ids, counts))
        ends = [np.cumsum(sizes[own]) for sizes, own in zip(self.sizes, (a, b))]
        ended = np.zeros((2, ends[0][-1] + 1 if len(a) else 1), dtype=bool)
        for side, at in zip(ended, ends):
            side[at] = True
        cut_a, cut_b = ended[1][ends[0]], ended[0][ends[1]]
        last_a, last_b = np.flatnonzero(cut_a), np.flatnonzero(cut_b)

        groups = np.diff(np.searchsorted(last_a, np.concatenate(([0], np.cumsum(counts[0])))))
        parts = np.empty(len(a) + len(b), dtype=object)
        before_b, before_a = np.concatenate(([0], last_b + 1)), last_a + 1
        width = len(self.texts) // 4
        final = np.zeros(len(b), dtype=bool)
        final[np.cumsum(counts[1])[counts[1] > 0] - 1] = True
        parts[np.arange(len(a)) + before_b[np.cumsum(cut_a) - cut_a]] = self.texts[a + width * cut_a]
        parts[np.arange(len(b)) + before_a[np.cumsum(cut_b) - cut_b]] = self.texts[b + width * np.where(final, 3, 2 * cut_b)]
        tokens, written_out, at = parts.tolist(), [], 0
        for n in (counts[0] + counts[1]).tolist():
            written_out.append("".join(tokens[at : at + n]))
            at += n
        return counts[0], counts[1], groups, a[last_a] << 32 | b[last_b], written_out


def _text_key(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def aligned_tokens(docs: DataFrame, ranks: str, pieces: str, id_col: str = "doc_id", text_col: str = "text", digest: bool = False) -> DataFrame:
    """How the tokens of two tokenizers lie to each other in every text of ``docs``.

    A is the byte-level tokenizer of the rank file ``ranks``, applied to a space
    and the text; B is the sentence-piece model ``pieces``, which adds that
    space itself. Both paths are read on Spark's driver. Where tokens of both
    end at the same byte, the text is cut into groups, and the two tokens that
    end there are a link. Returns one row per input row: ``id_col``, ``n_a``,
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links whose pair of ids is
    the most frequent one of its B id in all of ``docs``), ``count_sum`` (how
    often each link's pair is linked in all of ``docs``, added up) and
    ``groups`` (as ``a1,a2|b1;a3|b2,b3``), or with ``digest`` its SHA-256 as
    ``groups_sha256``.

    Texts that are null or empty, or that a tokenizer changes, have no tokens:
    their numbers are 0 and their groups an empty text, also with ``digest``.
    Rows may repeat ids or lack them. Other columns are not read.

    Equal texts are brought together first and encoded once. Links are counted
    in blocks of texts, weighted by the copies of each text; only a block's
    distinct pairs travel to the corpus-wide counts and back to the block.
    """
    spark = docs.sparkSession
    files = []
    for path in (ranks, pieces):
        with open(path, "rb") as file:
            files.append(file.read())
    shared = spark.sparkContext.broadcast({"files": files})

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizers = shared.value  # stays with the worker from one task to the next
        if "aligner" not in tokenizers:
            tokenizers["aligner"] = Aligner(*tokenizers["files"])
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for first, texts in slices(batch.column(1), BLOCK_BYTES):
                n_a, n_b, n_groups, links, groups = tokenizers["aligner"](texts.to_pylist())
                if digest:
                    groups = [hashlib.sha256(own.encode()).hexdigest() if own else "" for own in groups]
                copies = batch.column(2).slice(first, len(texts)).to_numpy(zero_copy_only=False)
                pairs, places = np.unique(links, return_inverse=True)
                times = np.bincount(places, np.repeat(copies, n_groups), len(pairs)).astype(np.int64)
                places = np.split(places.astype(np.int32), np.cumsum(n_groups)[:-1])
                n = len(texts) + 1  # the last row is the block's own, with its distinct pairs
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([block] * n, pa.int64()),
                        pa.concat_arrays([batch.column(0).slice(first, len(texts)), pa.nulls(1, batch.column(0).type)]),
                        *(pa.array([*own.tolist(), None], pa.int64()) for own in (n_a, n_b, n_groups)),
                        pa.array([*groups, None], pa.string()),
                        pa.array([*(own.tobytes() for own in places), None], pa.binary()),
                        pa.array([None] * (n - 1) + [pairs], pa.list_(pa.int64())),
                        pa.array([None] * (n - 1) + [times], pa.list_(pa.int64())),
                    ],
                    names=schema.names,
                )
                block += 1

    schema = T.StructType.fromDDL("block long, key binary, n_a long, n_b long, n_groups long, groups string, places binary, pairs array<long>, times array<long>")
    text = F.col(text_col).cast("string")
    distinct = docs.where(text != "").groupBy(text.alias("text")).agg(F.count("*").alias("copies"))
    aligned = written(distinct.select(_text_key(F.col("text")).alias("key"), "text", "copies").mapInArrow(align, schema), "aligned-texts")

    linked = aligned.where("pairs is not null").select("block", "times", F.posexplode("pairs").alias("place", "pair"))
    linked = linked.select("block", "place", "pair", F.col("times")[F.col("place")].alias("times"))
    counts = written(linked.groupBy("pair").agg(F.sum("times").alias("count")), "pair-counts")
    other = F.col("pair").bitwiseAND(0xFFFFFFFF).alias("b")
    highest = counts.groupBy(other).agg(F.max("count").alias("highest"))
    # One row for each id of B's vocabulary at most.
    counts = counts.select("*", other).join(F.broadcast(highest), "b").select("pair", "count", (F.col("count") == F.col("highest")).alias("best"))
    answers = linked.select("block", "place", "pair").join(counts, "pair").groupBy("block").agg(F.sort_array(F.collect_list(F.struct("place", "count", "best"))).alias("found"))
    answers = answers.select(F.col("block").alias("of_block"), "found.count", "found.best")

    def measure(texts: pa.Table, answer: pa.Table) -> pa.Table:
        count, best = (answer.column(name)[0].values.to_numpy(zero_copy_only=False).astype(np.int64) for name in ("count", "best")) if len(answer) else np.zeros((2, 0), dtype=np.int64)
        places = [np.frombuffer(own.as_buffer(), dtype=np.int32) for own in texts.column("places")]
        sums = [pa.array([int(value[own].sum()) for own in places], pa.int64()) for value in (best, count)]
        return pa.table([*texts.drop_columns(["block", "places"]).columns, *sums], names=measured.names)

    texts = aligned.where("key is not null").select("block", "key", "n_a", "n_b", "n_groups", "groups", "places")
    measured = T.StructType([*(f for f in texts.schema if f.name not in ("block", "places")), T.StructField("n_best", T.LongType()), T.StructField("count_sum", T.LongType())])
    # A group is one block: texts of about BLOCK_BYTES, or a single longer one.
    measures = texts.groupBy("block").cogroup(answers.groupBy("of_block")).applyInArrow(measure, measured)

    rows = docs.select(F.col(id_col).alias("id"), F.when(text != "", _text_key(text)).alias("key"))
    found = rows.join(written(measures, "alignment-measures").withColumn("n_links", F.col("n_groups")), "key", "left")
    return found.select(
        F.col("id").alias(id_col),
        *(F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in MEASURES),
        F.coalesce("groups", F.lit("")).alias("groups_sha256" if digest else "groups"),
    )


def document_alignment(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a sentence-piece tokenizer lie to each other in all ``documents``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    ranks, pieces = (os.path.join(folder, name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return aligned_tokens(table(spark, data_dir, "documents"), ranks, pieces, digest=True)
