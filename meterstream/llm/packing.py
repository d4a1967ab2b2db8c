"""Packing documents into as few training sequences as possible."""

from __future__ import annotations

import os
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql import types as T

from meterstream.llm.bpe import BytePairs, Encoder
from meterstream.llm.tables import sent_to_tasks, table, written
from meterstream.llm.text_arrays import slices


def _fixed_pairs(counts: np.ndarray, capacity: int) -> Iterator[tuple[list[int], int]]:
    """Martello and Toth's reduction: sequences that some best packing surely has; ``counts`` loses their pieces.

    From the longest piece down, a piece is fixed alone if no other fits beside
    it, and with the longest that fits if that fills the sequence, or if no two
    others fit. Whatever else could lie there would fit in the other's place.
    """
    for size in range(capacity, 0, -1):
        while counts[size]:
            rest = capacity - size
            counts[size] -= 1  # one of them lies there already
            fitting = np.flatnonzero(counts[: rest + 1])
            counts[size] += 1
            if not len(fitting):
                yield [size], int(counts[size])
                counts[size] = 0
                continue
            mate, least = int(fitting[-1]), int(fitting[0])
            second = least if counts[least] - (least == size) > 1 else int(fitting[1]) if len(fitting) > 1 else capacity
            if mate != rest and least + second <= rest:
                break
            times = int(counts[size] // 2 if mate == size else min(counts[size], counts[mate]))
            yield [size, mate], times
            counts[size] -= times
            counts[mate] -= times


def _best_fits(counts: np.ndarray, capacity: int) -> Iterator[tuple[list[int], int]]:
    """Sequences for what is left: from the longest piece down, each goes to the fullest open sequence that holds it."""
    # By the room left in them, the open sequences: their pieces, and how many are alike.
    opened: list[list[tuple[list[int], int]]] = [[] for _ in range(capacity + 1)]
    for size in np.flatnonzero(counts)[::-1].tolist():
        pieces = int(counts[size])
        while pieces:
            room = next((r for r in range(size, capacity) if opened[r]), capacity)
            sizes, times = opened[room].pop() if opened[room] else ([], pieces)
            each = min(room // size, pieces)  # a sequence just added to is the fullest as long as it has room
            filled = min(times, pieces // each)
            if times > filled and room < capacity:
                opened[room].append((sizes, times - filled))
            opened[room - each * size].append((sizes + [size] * each, filled))
            pieces -= each * filled
    for alike in opened:
        yield from alike


def pack_sizes(sizes: dict[int, int], capacity: int) -> list[tuple[list[int], int]]:
    """How to pack pieces into sequences, given how many there are of each size: the sizes in a sequence, and how often it is made.

    The work depends on the number of different sizes, not on that of pieces.
    """
    counts = np.zeros(capacity + 1, dtype=np.int64)
    for size, n in sizes.items():
        counts[size] = n
    return [*_fixed_pairs(counts, capacity), *_best_fits(counts, capacity)]


def _places(patterns: list[tuple[list[int], int]]) -> Iterator[tuple[int, int, int, int, int, int]]:
    """For the pieces of each size, by number: which go to which sequences and where in them.

    Yields size, first number, number behind the last, pieces in a sequence, first sequence and first offset.
    """
    taken: dict[int, int] = {}
    sequence = 0
    for sizes, times in patterns:
        offset = 0
        for size in sorted(set(sizes), reverse=True):
            each, first = sizes.count(size), taken.get(size, 0)
            taken[size] = first + each * times
            yield size, first, taken[size], each, sequence, offset
            offset += each * size
        sequence += times


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Where the token ids of every document lie in packed sequences of at most ``capacity`` ids.

    ``tokenizer`` is the path of a byte-pair tokenizer file, read on Spark's
    driver. A document is its text's ids and ``end_id``; null counts as empty,
    so every row has at least one id. Documents longer than ``capacity`` are
    cut from the end, so only the first piece may be shorter. Returns one row
    per piece: ``id_col``, ``piece``, ``start``, ``length``, ``ids_crc32``
    (of little-endian 32-bit ids), ``sequence_id`` and ``offset``. Rows that
    repeat an id are documents of their own. Other columns are not read.

    Only the number of pieces of each length goes to Spark's driver, which
    finds the sequences' make-up. Pieces of a length are numbered partition by
    partition, and the numbers lead each to its place; texts are never moved.
    """
    spark = docs.sparkSession
    pairs = sent_to_tasks(spark, BytePairs(tokenizer))
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, run, numbers = Encoder(pairs()), TaskContext.get().partitionId(), [0] * (capacity + 1)
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                names, rows = batch.column(0).slice(first, len(texts)), []
                for k, ids in enumerate(encoder.encode(texts.to_pylist())):
                    ids += end
                    size, start = len(ids) // 4, 0
                    for piece in range(-(-size // capacity)):
                        length = (size - start - 1) % capacity + 1
                        rows.append((k, piece, start, length, crc32(ids[4 * start : 4 * (start + length)]), run, numbers[length]))
                        numbers[length] += 1
                        start += length
                k, *columns = zip(*rows)
                types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
                yield pa.RecordBatch.from_arrays([names.take(pa.array(k)), *map(pa.array, columns, types)], names=schema.names)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    fields = "piece int, start long, length long, ids_crc32 long, run int, number long"
    schema = T.StructType([rows.schema["id"], *T.StructType.fromDDL(fields).fields])
    pieces = written(rows.mapInArrow(cut, schema), "pieces")

    runs = pieces.groupBy("length", "run").agg(F.count("*").alias("n"))
    runs = runs.select("length", "run", (F.sum("n").over(Window.partitionBy("length").orderBy("run")) - F.col("n")).alias("before"))
    sizes = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    places = spark.createDataFrame(list(_places(pack_sizes(sizes, capacity))), "length long, low long, high long, each long, sequence long, place long")
    numbered = pieces.join(runs, ["length", "run"]).withColumn("number", F.col("number") + F.col("before"))
    # A place covers one length in one make-up: a few ten thousand rows at most, however many documents there are.
    placed = numbered.join(F.broadcast(places), "length").where("number >= low and number < high")
    return placed.select(
        F.col("id").alias(id_col),
        "piece",
        "start",
        "length",
        "ids_crc32",
        F.expr("sequence + (number - low) div each").alias("sequence_id"),
        F.expr("place + (number - low) % each * length").alias("offset"),
    )


def document_sequences(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of at most 1024 ids."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return packed_documents(table(spark, data_dir, "documents"), tokenizer)
