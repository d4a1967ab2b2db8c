"""Exact search for the vectors with the highest inner products."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from meterstream.llm.tables import table, written

#: Vectors in a block, and queries in a block; a task compares one block of each.
BLOCK_VECTORS, BLOCK_QUERIES = 16_384, 1_024
#: The longest vectors, which every query meets first to learn what it must beat.
FIRST_VECTORS = 2_048
#: Vectors compared at once.
_STEP = 2_048


def whole_vectors(vector: Column, scale: int = 64) -> Column:
    """``floor(scale * x)`` for every component of ``vector``; null if it or a component is null or not finite."""
    doubles = vector.cast("array<double>")
    bad = F.exists(doubles, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.when(~bad, F.transform(doubles, lambda x: F.floor(x * scale).cast("double")))


def _matrix(lists: pa.Array, width: int) -> np.ndarray:
    """Rows of numbers as a matrix; shorter rows are filled up with zeros."""
    out = np.zeros((len(lists), width))
    sizes = np.diff(lists.offsets.to_numpy())
    out[np.arange(width) < sizes[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
    return out


def _best(queries: np.ndarray, found: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Which of the (query, id, score) triples are among their query's ``k`` best; ties go to the smaller id."""
    order = np.lexsort((found, -scores, queries))
    ordered = queries[order]
    begins = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    place = np.arange(len(ordered)) - np.repeat(begins, np.diff(np.append(begins, len(ordered))))
    return order[place < k]


class _Queries:
    """A block of queries, the score each must reach, and its best vectors so far."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, leading: int, k: int, least: np.ndarray | None = None):
        self.ids, self.vectors, self.rotation, self.leading, self.k = ids, vectors, rotation, leading, k
        self.lengths = np.linalg.norm(vectors, axis=1)
        rotated = vectors @ rotation
        self.front, self.rest = rotated[:, :leading], np.linalg.norm(rotated[:, leading:], axis=1)
        self.least = np.full(len(ids), -np.inf) if least is None else least.copy()
        self.found = tuple(np.zeros(0, dtype=np.int64) for _ in range(3))

    def meet(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compare the queries with vectors that come by descending length.

        A vector's inner product is at most the sum over the leading rotated
        components and the product of what is left of both lengths.
        """
        for a in range(0, len(ids), _STEP):
            part, names = vectors[a : a + _STEP], ids[a : a + _STEP]
            lengths = np.linalg.norm(part, axis=1)
            slack = 1e-6 * (1 + self.lengths * lengths.max())
            open_ = np.flatnonzero(self.lengths * lengths.max() + slack >= self.least)
            if not len(open_):
                continue
            rotated = part @ self.rotation
            bounds = self.front[open_] @ rotated[:, : self.leading].T
            bounds += self.rest[open_, None] * np.linalg.norm(rotated[:, self.leading :], axis=1)
            q, v = np.nonzero(bounds + slack[open_, None] >= self.least[open_, None])
            q = open_[q]
            other = self.ids[q] != names[v]
            q, v = q[other], v[other]
            scores = np.concatenate([np.einsum("ij,ij->i", self.vectors[q[i : i + 65536]], part[v[i : i + 65536]]) for i in range(0, len(q), 65536)] or [np.zeros(0)])
            merged = [np.concatenate(x) for x in zip(self.found, (q, names[v], scores.astype(np.int64)))]
            kept = _best(*merged, self.k)
            self.found = tuple(x[kept] for x in merged)
            counts = np.bincount(self.found[0], minlength=len(self.ids))
            lowest = np.full(len(self.ids), np.inf)
            np.minimum.at(lowest, self.found[0], self.found[2])
            self.least = np.where(counts == self.k, np.maximum(self.least, lowest), self.least)


def _rotation(vectors: DataFrame, width: int) -> tuple[np.ndarray, int]:
    """The right singular vectors of all ``vectors``, and how many of them hold most of the squared length."""

    def squares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(range(width), pa.int32()), pa.array(list(total))], names=["row", "products"])

    parts = vectors.select("vector").mapInArrow(squares, "row int, products array<double>")
    sums = parts.select("row", F.posexplode("products").alias("column", "product")).groupBy("row", "column").agg(F.sum("product").alias("product"))
    gram = np.zeros((width, width))
    for r in sums.collect():
        gram[r["row"], r["column"]] = r["product"]
    _, values, rotation = np.linalg.svd(gram, hermitian=True)
    held = np.cumsum(values) / max(values.sum(), 1e-300)
    return rotation.T, int(min(width, np.searchsorted(held, 0.8) + 1))


def top_products(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector_col: str = "vector") -> DataFrame:
    """For each query, the ``k`` other vectors with the highest inner products, exactly.

    ``vector_col`` holds arrays of whole numbers as doubles; products must stay
    below 2**53. Rows for which ``is_query`` holds are the queries, and every
    row but the query's own is searched. Returns ``query_id, rank, vec_id,
    score``; equal scores are ranked by id. Rows with a null id or vector take
    no part; missing components of shorter vectors count as zero. With fewer
    than ``k`` other rows, all are returned.

    Vectors are sorted by length and stored in blocks. Every query first meets
    the longest vectors, which gives it a score to reach. After that a block of
    queries meets a block of vectors only where the product of their lengths
    can reach it, and there most pairs fall away after a few components.
    """
    spark = vectors.sparkSession
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    usable = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"), F.coalesce(is_query, F.lit(False)).alias("query"))
    usable = written(usable.where("id is not null and vector is not null").withColumn("length", F.sqrt(length)), "vectors")
    rows, width, queries = usable.agg(F.count("*"), F.max(F.size("vector")), F.count_if("query")).first()
    if not queries:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, 1)
    rotation, leading = _rotation(usable, width)
    longest = usable.orderBy(F.desc("length"), "id").limit(FIRST_VECTORS).select("id", "vector").toArrow().combine_chunks().to_batches()[0]
    first = spark.sparkContext.broadcast((longest.column(0).to_numpy(), _matrix(longest.column(1), width)))

    def packed(size: int):
        """Rows in blocks of ``size``, by descending length, each as its ids and numbers, with the longest length."""

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            block: list[pa.RecordBatch] = []
            for batch in batches:
                for a in range(0, batch.num_rows, size):
                    block.append(batch.slice(a, size))
                    if sum(b.num_rows for b in block) >= size:
                        yield closed(block)
                        block = []
            if block:
                yield closed(block)

        def closed(block: list[pa.RecordBatch]) -> pa.RecordBatch:
            ids = np.concatenate([b.column(0).to_numpy() for b in block])
            numbers = np.concatenate([_matrix(b.column(1), width) for b in block])
            least, reach = np.full(len(ids), -np.inf), float(block[0].column(2)[0].as_py())
            if size == BLOCK_QUERIES:
                own = _Queries(ids, numbers, rotation, leading, k)
                own.meet(*first.value)
                least = own.least
                reach = float((least / np.maximum(own.lengths, 1e-9)).min())  # no shorter vector can matter
            columns = [[ids.tobytes()], [numbers.tobytes()], [least.tobytes()], [reach]]
            return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["ids", "numbers", "least", "reach"])

        return pack

    block = "ids binary, numbers binary, least binary, reach double"
    by_length = usable.repartitionByRange(max(1, -(-rows // BLOCK_VECTORS)), F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    vector_blocks = written(by_length.select("id", "vector", "length").mapInArrow(packed(BLOCK_VECTORS), block).withColumn("block", F.monotonically_increasing_id()), "vector-blocks")
    asked = usable.where("query").repartitionByRange(max(1, -(-queries // BLOCK_QUERIES)), F.desc("length"), "id").sortWithinPartitions(F.desc("length"), "id")
    query_blocks = written(asked.select("id", "vector", "length").mapInArrow(packed(BLOCK_QUERIES), block).withColumn("asked", F.monotonically_increasing_id()), "query-blocks")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for q_ids, q_numbers, least, ids, numbers in zip(*(c.to_pylist() for c in batch.columns)):
                own = _Queries(np.frombuffer(q_ids, np.int64), np.frombuffer(q_numbers).reshape(-1, width), rotation, leading, k, np.frombuffer(least))
                own.meet(np.frombuffer(ids, np.int64), np.frombuffer(numbers).reshape(-1, width))
                q, found, scores = own.found
                yield pa.RecordBatch.from_arrays([pa.array(own.ids[q]), pa.array(found), pa.array(scores)], names=["query_id", "vec_id", "score"])

    # Pairs of blocks, not of rows: their numbers are matched first, then each pair fetches its two blocks.
    reaching = F.col("v.reach") >= F.col("q.reach") * (1 - 1e-6) - 1e-6
    pairs = query_blocks.select("asked", "reach").alias("q").join(vector_blocks.select("block", "reach").alias("v"), reaching).select("asked", "block")
    pairs = pairs.repartition(max(1, spark.sparkContext.defaultParallelism), "asked", "block")
    both = pairs.join(query_blocks.select("asked", F.col("ids").alias("q_ids"), F.col("numbers").alias("q_numbers"), F.col("least").alias("q_least")), "asked")
    both = both.join(vector_blocks.select("block", "ids", "numbers"), "block").select("q_ids", "q_numbers", "q_least", "ids", "numbers")
    best = both.mapInArrow(compare, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.select("query_id", rank.alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches, among all ``embeddings``, of every one whose id is divisible by 20."""
    embeddings = table(spark, data_dir, "embeddings")
    whole = embeddings.select("vec_id", whole_vectors(F.col("embedding")).alias("vector"))
    return top_products(whole, F.col("vec_id") % 20 == 0)
