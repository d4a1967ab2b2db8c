"""Benchmark passages in training texts, found in suffix arrays of these texts."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterstream.llm.tables import table, written
from meterstream.llm.text_arrays import slices, word_hashes

#: Bytes that belong to words of ASCII letters and digits and of all longer characters.
LETTERS_AND_DIGITS = np.zeros(256, dtype=bool)
LETTERS_AND_DIGITS[48:58] = LETTERS_AND_DIGITS[65:91] = LETTERS_AND_DIGITS[97:123] = LETTERS_AND_DIGITS[128:] = True

#: Bytes of text in one suffix array; a longer text has one of its own.
SHARD_BYTES = 4 << 20
#: Words of benchmark items, about, that are searched for together.
BLOCK_WORDS = 1 << 22
#: Pairs of an occurrence and a benchmark position that are compared at once.
_PAIRS = 1 << 20

MATCH = T.StructType(
    [
        T.StructField("item_id", T.StringType()),
        T.StructField("start", T.LongType()),
        T.StructField("item_start", T.LongType()),
        T.StructField("length", T.LongType()),
    ]
)


def _keys(tokens: np.ndarray, at: np.ndarray, lengths: np.ndarray | int, window: int, bits: int, filler: int = 0) -> np.ndarray:
    """The ``window`` tokens from each position on, as columns of 64-bit numbers that sort alike; ``filler`` stands behind ``lengths``."""
    each = 63 // bits
    columns = np.zeros((-(-window // each), len(at)), dtype=np.int64)
    for k in range(window):
        word = np.where(k < lengths, tokens[np.minimum(at + k, len(tokens) - 1)], filler)
        columns[k // each] |= word << (bits * (each - 1 - k % each))
    return columns


def _rank(ordered: np.ndarray, wanted: np.ndarray, behind: bool) -> np.ndarray:
    """Binary search: how many of the ordered columns are less than each wanted one, or no greater if ``behind``."""
    low = np.zeros(wanted.shape[1], dtype=np.int64)
    high = np.full(wanted.shape[1], ordered.shape[1], dtype=np.int64)
    while (still := np.flatnonzero(low < high)).size:
        middle = (low[still] + high[still]) // 2
        before, same = np.zeros(len(still), dtype=bool), np.ones(len(still), dtype=bool)
        for column, value in zip(ordered, wanted):
            there, own = column[middle], value[still]
            before |= same & (there < own)
            same &= there == own
        if behind:
            before |= same
        low[still[before]] = middle[before] + 1
        high[still[~before]] = middle[~before]
    return low


def _spread(begins: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of numbers from ``begins`` on: which run each number is of, and the number."""
    run = np.repeat(np.arange(len(counts)), counts)
    return run, np.arange(len(run)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(begins, counts)


def item_block(hashes: list[np.ndarray], window: int) -> dict[str, np.ndarray]:
    """The suffixes of some items, ready to be searched for: arrays that NumPy can store.

    Every run of ``window`` words of an item is looked up once, however many
    items have it; an item with fewer words is looked up whole.
    """
    vocabulary = np.unique(np.concatenate(hashes))
    sizes = np.array([len(h) for h in hashes])
    tokens = np.zeros(sizes.sum() + len(sizes) + 1, dtype=np.int64)
    begins = np.cumsum(sizes + 1) - sizes
    item, at = _spread(begins, sizes)
    tokens[at] = np.searchsorted(vocabulary, np.concatenate(hashes)) + 1
    whole = at + np.minimum(window, sizes[item]) <= (begins + sizes)[item]
    item, at = item[whole], at[whole]
    lengths = np.minimum(window, sizes[item])
    bits = max(1, int(len(vocabulary) + 1).bit_length())
    low, high = _keys(tokens, at, lengths, window, bits), _keys(tokens, at, lengths, window, bits, (1 << bits) - 1)
    order = np.lexsort((*low, lengths))
    every = np.vstack((lengths, low))[:, order]
    new = np.concatenate(([True], (every[:, 1:] != every[:, :-1]).any(axis=0)))
    first = np.flatnonzero(new)
    return {
        "vocabulary": vocabulary,
        "tokens": tokens,
        "begins": begins,
        "bits": np.array(bits),
        "low": low[:, order[first]],
        "high": high[:, order[first]],
        "lengths": lengths[order[first]],
        "places_from": first,
        "places": np.diff(np.append(first, len(order))),
        "at": at[order],
        "item": item[order],
    }


def _matches(hashes: np.ndarray, counts: np.ndarray, block: dict[str, np.ndarray], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which words of a shard's texts lie in an occurrence, and the matches that cannot be made longer.

    A match is a column of text, item, start in the text, start in the item and length.
    """
    vocabulary, items = block["vocabulary"], block["tokens"]
    begins = np.cumsum(counts + 1) - counts  # a zero lies before each text
    tokens = np.zeros(len(hashes) + len(counts) + window + 1, dtype=np.int64)
    at = _spread(begins, counts)[1]
    ranks = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
    tokens[at] = np.where(vocabulary[ranks] == hashes, ranks + 1, 0)

    # The suffix array: all suffixes that begin with enough known words, in order of their first words.
    gaps = np.flatnonzero(tokens == 0)
    starts = at[tokens[at] > 0]
    starts = starts[gaps[np.searchsorted(gaps, starts)] - starts >= block["lengths"].min()]
    keys = _keys(tokens, starts, window, window, int(block["bits"]))
    order = np.lexsort(keys[::-1])
    suffixes, keys = starts[order], keys[:, order]
    low, high = _rank(keys, block["low"], False), _rank(keys, block["high"], True)

    # Occurrences in runs of a bounded number of pairs, also where one passage is everywhere.
    found = np.flatnonzero(high > low)
    most = np.maximum(_PAIRS // block["places"][found], 1)
    run, number = _spread(np.zeros(len(found), dtype=np.int64), -(-(high - low)[found] // most))
    found, low, most = found[run], low[found[run]] + number * most[run], most[run]
    many = np.minimum(most, high[found] - low)
    edges = np.zeros(len(tokens) + 1, dtype=np.int64)
    kept = [np.zeros((5, 0), dtype=np.int64)]
    runs = np.cumsum(many * block["places"][found]) // _PAIRS
    for own in np.split(np.arange(len(found)), np.flatnonzero(np.diff(runs)) + 1):
        part = found[own]
        which, where = _spread(low[own], many[own])
        seen, size = suffixes[where], block["lengths"][part][which]
        edges += np.bincount(seen, minlength=len(edges)) - np.bincount(seen + size, minlength=len(edges))
        pair, place = _spread(block["places_from"][part][which], block["places"][part][which])
        here, there, size = seen[pair], block["at"][place], size[pair]
        left = (tokens[here - 1] != items[there - 1]) | (items[there - 1] == 0)
        here, there, size, item = here[left], there[left], size[left].copy(), block["item"][place][left]
        longer = np.arange(len(here))
        while len(longer):
            after = tokens[here[longer] + size[longer]]
            longer = longer[(after > 0) & (after == items[there[longer] + size[longer]])]
            size[longer] += 1
        text = np.searchsorted(begins, here, side="right") - 1
        kept.append(np.vstack((text, item, here - begins[text], there - block["begins"][item], size)))
    return np.cumsum(edges)[at] > 0, np.hstack(kept)


class Search:
    """Looks for the items of a benchmark in texts; its blocks are files that Spark has sent to every executor."""

    def __init__(self, blocks: list[tuple[str, list[str | None]]], window: int):
        self.blocks, self.window = blocks, window

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, list[list[dict]]]:
        """The number of words of each text, how many of them lie in an occurrence, and each item's longest match."""
        hashes, counts = word_hashes(texts, LETTERS_AND_DIGITS)
        hit, matches = np.zeros(len(hashes), dtype=bool), [{} for _ in range(len(texts))]
        for name, item_ids in self.blocks:
            with np.load(SparkFiles.get(name)) as stored:
                own, found = _matches(hashes, counts, dict(stored), self.window)
            hit |= own
            found = found[:, np.lexsort((found[3], found[2], -found[4]))]  # longest first, then leftmost
            for text, item, start, item_start, length in found.T.tolist():
                match = {"item_id": item_ids[item], "start": start, "item_start": item_start, "length": length}
                best = matches[text].setdefault(item_ids[item], match)
                if length > best["length"]:
                    matches[text][item_ids[item]] = match
        sums = np.concatenate(([0], np.cumsum(hit)))
        ends = np.cumsum(counts)
        named = [sorted(own.values(), key=lambda m: (m["item_id"] is None, m["item_id"])) if own else [] for own in matches]
        return counts, sums[ends] - sums[ends - counts], named


def _search(items: DataFrame, window: int, item_col: str, text_col: str) -> Search:
    """Items as files of about ``BLOCK_WORDS`` words each; only one block at a time is in the memory of Spark's driver."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                hashes, counts = word_hashes(texts, LETTERS_AND_DIGITS)
                own = [h.tobytes() for h in np.split(hashes, np.cumsum(counts)[:-1])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(own, pa.binary())], names=["item_id", "words"])

    context = items.sparkSession.sparkContext
    rows = items.select(F.col(item_col).cast("string").alias("item_id"), F.col(text_col).cast("string").alias("text"))
    words = written(rows.mapInArrow(hashed, "item_id string, words binary").where("octet_length(words) > 0").distinct(), "benchmark-words")
    total = words.agg(F.sum(F.octet_length("words"))).first()[0] or 0
    parts, blocks = -(-total // (8 * BLOCK_WORDS)), []
    for part in range(parts):
        own = words.where(F.pmod(F.xxhash64("words"), F.lit(parts)) == part).collect()
        if own:
            name = f"benchmark-{uuid.uuid4().hex}.npz"
            path = os.path.join(SparkFiles.getRootDirectory(), name)
            np.savez(path, **item_block([np.frombuffer(r["words"], dtype=np.uint64) for r in own], window))
            context.addFile(path)
            blocks.append((name, [r["item_id"] for r in own]))
    return Search(blocks, window)


def benchmark_matches(
    docs: DataFrame, items: DataFrame, window: int = 10, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text"
) -> DataFrame:
    """Where the texts of ``docs`` repeat passages of benchmark ``items`` word for word.

    Words are runs of ASCII letters and digits and of all other characters
    beyond ASCII, with A-Z lower-cased. A passage is ``window`` consecutive
    words of an item, or all words of an item that has fewer. Returns one row
    per row of ``docs``: ``id_col``, ``n_words``, ``n_hit`` (words that lie in
    any occurrence of a passage) and ``matches``: for each item of which a
    passage occurs, in order of its id as text, the longest verbatim match
    (``item_id``, ``start`` and ``item_start`` counted in words, ``length``).

    Null and empty texts have no words; such items match nothing. Rows of
    ``items`` with the same id are one item, and those without an id count as
    one of their own. Other columns are not read.

    Texts are searched where they lie: each shard of whole texts gets a suffix
    array, and every suffix of every item is looked up in it by binary search.
    Nothing is shuffled, so a passage that a third of all texts share costs no
    task more than its own texts.
    """
    search = _search(items, window, item_col, item_text_col)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("item_id", pa.string()), *((k, pa.int64()) for k in ("start", "item_start", "length"))]))
        for batch in batches:
            for first, texts in slices(batch.column(1), SHARD_BYTES):
                words, hit, matches = search(texts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(texts)), pa.array(words), pa.array(hit), pa.array(matches, kind)], names=["id", "n_words", "n_hit", "matches"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("n_words", T.LongType()), T.StructField("n_hit", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))])
    return rows.mapInArrow(look, schema).withColumnRenamed("id", id_col)


def without_benchmark(docs: DataFrame, items: DataFrame, window: int = 10, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` that repeat no passage of ``items``, with all their columns; judged as in ``benchmark_matches``."""
    search = _search(items, window, item_col, item_text_col)
    text_at = docs.columns.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(text_at), SHARD_BYTES):
                yield batch.slice(first, len(texts)).filter(pa.array(search(texts)[1] == 0))

    return docs.mapInArrow(clean, docs.schema)


def document_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of ``benchmark`` in all ``documents``, with a digest of the items that they are from."""
    found = benchmark_matches(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("matches").cast("long").alias("n_items"),
        F.sha2(F.array_join("matches.item_id", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
