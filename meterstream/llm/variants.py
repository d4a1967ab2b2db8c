"""Spelling variants: rare words that differ from a frequent one by a single character."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterstream.llm.tables import ascii_lower, written

#: Characters in a gram: the fewest, and the most.
SHORTEST, LONGEST = 2, 6
#: A gram that more words have is made longer.
FREQUENT = 20
#: Frequent grams in the dictionary, at most; more words raise ``FREQUENT`` instead.
DICTIONARY = 1_000_000

# Stand before and behind every word; neither occurs in a word.
_BEGIN, _END = "\x02", "\x03"


def spelled_words(texts: DataFrame, text_col: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` and ``word`` for every word of the texts: a run of Latin letters (``A-Z``, ``a-z`` and ``À`` to ``ÿ``), with A-Z lower-cased."""
    words = F.split(ascii_lower(F.col(text_col).cast("string")), r"[^a-zÀ-ÿ]+")
    return texts.select(*keep, F.explode(words).alias("word")).where("word != ''")


def frequent_grams(words: DataFrame, longest: int = LONGEST, frequent: int = FREQUENT, most: int = DICTIONARY) -> DataFrame:
    """``gram`` and ``n`` for the grams that more than ``frequent`` places in the marked ``word`` column hold.

    All lengths are counted. With very many words the limit rises, so that there are never more than ``most`` grams.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: Counter[str] = Counter()
            for word in batch.column(0).to_pylist():
                for size in range(SHORTEST, longest + 1):
                    found.update(word[at : at + size] for at in range(len(word) - size + 1))
            yield pa.RecordBatch.from_arrays([pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64())], names=["gram", "n"])

    grams = words.select("word").mapInArrow(count, "gram string, n long")
    counted = written(grams.groupBy("gram").agg(F.sum("n").alias("n")), "gram-counts")
    total = counted.agg(F.sum("n")).first()[0] or 0
    return counted.where(F.col("n") > max(frequent, total // most))


class Decomposer:
    """Cuts words into grams of variable length, by a dictionary of the frequent ones."""

    def __init__(self, frequent: dict[str, int], longest: int = LONGEST):
        self.frequent, self.longest = frequent, longest

    def grams(self, word: str) -> list[str]:
        """The gram at each place of a marked word: the shortest that is not frequent, or else the longest there can be.

        What a gram is depends on its own characters alone, so a change
        elsewhere in the word leaves it as it is.
        """
        found = []
        for at in range(len(word) - SHORTEST + 1):
            end = at + SHORTEST
            while end < len(word) and end - at < self.longest and word[at:end] in self.frequent:
                end += 1
            found.append(word[at:end])
        return found

    def signature(self, word: str) -> list[tuple[str, int]]:
        """The grams, and their places, of which a word at one edit's distance surely shares one.

        An edit affects the grams that lie over its place and no others. So of
        the rarest grams, one more than an edit can affect at most are enough.
        Where a gram repeats, an edit leaves its first or its last place alone,
        if it leaves any.
        """
        grams = self.grams(word)
        cover = np.zeros(len(word) + 1, dtype=int)
        for at, gram in enumerate(grams):
            cover[at] += 1
            cover[at + len(gram)] -= 1
        affected = int(np.cumsum(cover).max())
        order = sorted(range(len(grams)), key=lambda at: (self.frequent.get(grams[at], 0), grams[at]))
        places: dict[str, list[int]] = {}
        for at, gram in enumerate(grams):
            places.setdefault(gram, []).append(at)
        taken = {grams[at] for at in order[: affected + 1]}
        return [(gram, at) for gram in taken for at in {places[gram][0], places[gram][-1]}]


def near_words(words: DataFrame, longest: int = LONGEST, frequent: int = FREQUENT) -> DataFrame:
    """All pairs ``word, near`` of different words that one inserted, deleted or replaced character turns into each other, in both orders.

    ``words`` has distinct words of at least ``longest`` characters in
    ``word``. Each word is listed under the grams of its signature, with their
    places and its length; only words of the same list are compared.
    """
    marked = words.select(F.concat(F.lit(_BEGIN), "word", F.lit(_END)).alias("word"))
    # At most DICTIONARY grams of LONGEST characters, however many words there are.
    shared = words.sparkSession.sparkContext.broadcast({r["gram"]: r["n"] for r in frequent_grams(marked, longest, frequent).toLocalIterator()})

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decomposer = Decomposer(shared.value, longest)
        for batch in batches:
            own = batch.column(0).to_pylist()
            signed = [(word[1:-1], gram, at, len(word) - 2) for word in own for gram, at in decomposer.signature(word)]
            columns = zip(*signed) if signed else ([],) * 4
            kinds = (pa.string(), pa.string(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, kinds)], names=["word", "gram", "place", "size"])

    lists = written(marked.mapInArrow(sign, "word string, gram string, place int, size int"), "gram-lists")
    # The edit lies behind a shared gram or before it, so the words agree up to its end or from its beginning on.
    parts = [F.expr(f"hash(substr(word, {part}))") for part in ("1, place + char_length(gram) - 1", "greatest(place, 1)")]
    listed = lists.select(F.xxhash64("gram", "place", "size").alias("key"), "word", *(part.alias(name) for part, name in zip(parts, ("up_to", "from_on"))))
    # A replaced character leaves a gram's place; one more character before a gram moves it by one.
    places = F.expr("explode(array(xxhash64(gram, place, size), xxhash64(gram, place, size - 1), xxhash64(gram, place - 1, size - 1)))")
    sought = lists.select(places.alias("key"), F.col("word").alias("near"), *(part.alias(name) for part, name in zip(parts, ("near_up_to", "near_from_on"))))
    alike = listed.join(sought, "key").where("(up_to = near_up_to or from_on = near_from_on) and word != near")
    pairs = alike.where("levenshtein(word, near, 1) = 1 and (char_length(near) > char_length(word) or word < near)").select("word", "near").distinct()
    return pairs.union(pairs.select("near", "word"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the chain of forms that begins at a word ends. Each step doubles the part of the chain behind it."""
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("further"))
        moved = written(roots.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root"), F.col("further").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if not moved.where("moved").head(1):
            return roots


def spelling_variants(words: DataFrame, word_col: str = "word", letters: int = 7, occurrences: int = 2, times: int = 10) -> DataFrame:
    """Which frequent word each word of a corpus is probably a variant of.

    ``words`` has a row for every occurrence. Words of at least ``letters``
    characters and ``occurrences`` occurrences take part; null is no word. Two
    words are near if one inserted, deleted or replaced character turns one
    into the other. A word's ``form`` is its most frequent near word (of equal
    ones the first in code-point order), if that is at least ``times`` as
    frequent, else null; ``root`` is where the chain of forms ends, or the word
    itself. Returns ``word, form, root, n, n_near, form_n``, one row per word.

    Candidates come from an index of grams of variable length: frequent grams
    are made longer until they are rare, so that no list holds a large share of
    the words. ``letters`` must be at least ``LONGEST``.
    """
    if letters < LONGEST:
        raise ValueError(f"words must have {LONGEST} letters or more, not {letters}")
    counted = words.select(F.col(word_col).cast("string").alias("word")).where(F.char_length("word") >= letters)
    counted = written(counted.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= occurrences), "words")
    near = near_words(counted.select("word")).join(counted.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    first = F.min(F.struct(-F.col("near_n"), "near"))
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), first["near"].alias("best"), (-first["col1"]).alias("best_n"))
    frequent_enough: Column = F.col("best_n") >= times * F.col("n")
    found = written(
        counted.join(best, "word", "left").select(
            "word", F.when(frequent_enough, F.col("best")).alias("form"), "n", F.coalesce("n_near", F.lit(0).cast("long")).alias("n_near"), F.when(frequent_enough, F.col("best_n")).alias("form_n")
        ),
        "forms",
    )
    roots = _last_forms(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
