"""Near-duplicate texts: MinHash signatures, banding, verification and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterstream.llm.components import connected_components
from meterstream.llm.tables import table, written
from meterstream.llm.text_arrays import mixed, slices, word_hashes

#: Minima in a band, and bands. Two texts of similarity 0.8 share no band once in 20 million pairs.
ROWS, BANDS = 4, 32
#: Minima in a sketch, of each of which one bit is kept.
SKETCH_BITS = 2048

_draw = np.random.default_rng(20)
_FACTORS = _draw.integers(0, 2**31, SKETCH_BITS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _draw.integers(0, 2**32, SKETCH_BITS, dtype=np.uint32)


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingles as sorted 64-bit hashes, one text after another, and the size of each set.

    A shingle is ``words`` consecutive words; a text with fewer is one shingle
    of all its words, and a text without words has none.
    """
    hashes, counts = word_hashes(texts)
    factor = np.uint64(0x9E3779B97F4A7C15)
    shingles = np.zeros(len(hashes), dtype=np.uint64)
    for k in range(words):
        whole = max(0, len(hashes) - k)
        shingles[:whole] *= factor
        shingles[:whole] += hashes[k:]
    shingles = mixed(shingles)
    ends = np.cumsum(counts)
    sets = []
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= words:
            own = np.sort(shingles[end - n : end - words + 1])
            own = own[np.concatenate(([True], own[1:] != own[:-1]))]
        elif n:
            own = np.array([n], dtype=np.uint64)
            for h in hashes[end - n : end]:
                own = mixed(own * factor + h)
        else:
            own = hashes[:0]
        sets.append(own)
    return np.concatenate(sets), np.array([len(s) for s in sets])


def _minima(sets: np.ndarray, sizes: np.ndarray, functions: int) -> Iterator[np.ndarray]:
    """For each hash function, its minimum over every set; each set holds at least one shingle."""
    values = (sets >> np.uint64(32)).astype(np.uint32)
    begins = np.cumsum(sizes) - sizes
    for factor, shift in zip(_FACTORS[:functions], _SHIFTS[:functions]):
        yield np.minimum.reduceat(values * factor + shift, begins)


def _lists(rows: np.ndarray) -> pa.ListArray:
    """A matrix of 64-bit values as a list for each row."""
    width = rows.shape[1]
    return pa.ListArray.from_arrays(np.arange(0, rows.size + 1, width, dtype=np.int32), np.ascontiguousarray(rows).view(np.int64).ravel())


def _sign(words: int):
    """Arrow batches of (id, text) to the size, digests and bands of each text's set."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                sets, sizes = shingle_sets(texts, words)
                full = np.flatnonzero(sizes)
                digests = np.zeros((2, len(sizes)), dtype=np.uint64)
                bands = np.zeros((len(sizes), BANDS), dtype=np.uint64)
                if len(full):
                    begins = (np.cumsum(sizes) - sizes)[full]
                    digests[0, full] = np.add.reduceat(sets, begins)
                    digests[1, full] = np.add.reduceat(mixed(sets ^ np.uint64(0x5851F42D4C957F2D)), begins)
                    own = np.zeros((len(full), BANDS), dtype=np.uint64)
                    for k, minimum in enumerate(_minima(sets, sizes[full], ROWS * BANDS)):
                        own[:, k // ROWS] = mixed(own[:, k // ROWS] * np.uint64(31) + minimum)
                    bands[full] = own
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(first, len(texts)),
                        pa.array(sizes.astype(np.int64)),
                        pa.array(digests[0].view(np.int64)),
                        pa.array(digests[1].view(np.int64)),
                        _lists(bands),
                    ],
                    names=["id", "n_shingles", "digest", "digest2", "bands"],
                )

    return sign


def _sketch(words: int):
    """Arrow batches of (id, text) to a sketch of each text's set and the set itself, as bytes; texts without words are left out."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                sets, sizes = shingle_sets(texts, words)
                full = np.flatnonzero(sizes)
                if not len(full):
                    continue
                bits = np.empty((len(full), SKETCH_BITS), dtype=bool)
                for k, minimum in enumerate(_minima(sets, sizes[full], SKETCH_BITS)):
                    bits[:, k] = minimum * np.uint32(0x9E3779B1) >> np.uint32(31)
                ends = np.cumsum(sizes)
                own = [sets[ends[k] - sizes[k] : ends[k]].tobytes() for k in full]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, len(texts)).take(pa.array(full)), _lists(np.packbits(bits, axis=1).view(np.uint64)), pa.array(own, pa.binary())],
                    names=["id", "sketch", "shingles"],
                )

    return sketch


def _close(one: str, other: str, percent: int) -> Column:
    """Whether two sketches differ in no more bits than sets of the asked similarity do, but for one in millions.

    Of two sets of similarity s, a bit differs with a chance of (1 - s) / 2.
    """
    chance = (1 - percent / 100) / 2
    most = SKETCH_BITS * chance + 5 * (SKETCH_BITS * chance * (1 - chance)) ** 0.5
    differing = " + ".join(f"bit_count({one}[{k}] ^ {other}[{k}])" for k in range(SKETCH_BITS // 64))
    return F.expr(f"{differing} <= {most:.0f}")


def _similar(percent: int):
    """Pairs whose sets, in full, are at least ``percent`` similar."""

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for one, other in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                both = np.concatenate((np.frombuffer(one.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)))
                both.sort(kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                kept.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return similar


def _confirmed(pairs: DataFrame, sketched: DataFrame, percent: int) -> DataFrame:
    """Of the pairs ``a, b``, those whose full sets are similar enough."""
    schema = pairs.select("a", "b").schema
    for side in ("a", "b"):
        pairs = pairs.join(sketched.select(F.col("id").alias(side), F.col("shingles").alias(f"shingles_{side}")), side)
    return written(pairs.mapInArrow(_similar(percent), schema), "similar-pairs")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80) -> DataFrame:
    """The class of similar texts that each row of ``docs`` belongs to.

    Texts are compared as sets of shingles of ``words`` words (divided by ASCII
    white space, A-Z lower-cased). Two texts are linked when their sets'
    intersection is at least ``percent`` % of their union; a class is all that
    links connect. Returns one row per input row: ``id_col``, ``n_shingles``,
    ``component_id`` (the smallest id of the class) and ``kept`` (true for the
    text with that id).

    Null, empty and blank texts are linked with nothing. Rows with the same id
    and different texts are each judged by their own text; their classes may
    have the same smallest id, and one text of each is kept. Rows without an id join no class:
    their ``component_id`` is null and they are kept. Other columns of ``docs``
    are not read.

    Equal sets are grouped by digest first, and one row stands for each. Where
    these fall into the same band, each is compared with the one there that
    shares most bands with others, as variants are most like the text they come
    from. Then those in a band that are still outside that text's class are
    compared with all others by sketch, and the few close pairs by their full
    sets, so no link between classes is missed and neither copies nor variants
    of one text meet in all pairs.
    """
    found = _classes(docs, id_col, text_col, words, percent)
    return found.select(F.col("id.id").alias(id_col), "n_shingles", F.col("component_id.id").alias("component_id"), "kept")


def _text_id(id_col: str, text_col: str) -> Column:
    """What tells a text from all others, also from those with the same id; null without an id."""
    return F.when(F.col(id_col).isNotNull(), F.struct(F.col(id_col).alias("id"), F.xxhash64(F.col(text_col).cast("string")).alias("text")))


def _classes(docs: DataFrame, id_col: str, text_col: str, words: int = 5, percent: int = 80) -> DataFrame:
    """``near_duplicates`` with texts in place of ids: ``id``, ``n_shingles``, ``component_id`` and ``kept``."""
    rows = docs.select(_text_id(id_col, text_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = rows.schema["id"].dataType
    schema = T.StructType(
        [
            T.StructField("id", id_type),
            *(T.StructField(k, T.LongType()) for k in ("n_shingles", "digest", "digest2")),
            T.StructField("bands", T.ArrayType(T.LongType())),
        ]
    )
    signed = written(rows.mapInArrow(_sign(words), schema), "signatures")
    digests = ["n_shingles", "digest", "digest2"]
    groups = written(signed.where("n_shingles > 0 and id is not null").groupBy(*digests).agg(F.min("id").alias("id")), "equal-sets")
    distinct = written(signed.join(groups, ["id", *digests]).select(signed["*"]).dropDuplicates(["id"]), "distinct-sets")

    members = distinct.select("id", "n_shingles", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("n")).where("n > 1")
    members = written(members.join(written(shared, "shared-bands"), ["band", "key"]), "band-members")
    company = members.join(members.groupBy("id").agg(F.sum("n").alias("company")), "id")
    centres = company.groupBy("band", "key").agg(F.max(F.struct("company", "id")).alias("most")).select("band", "key", F.col("most.id").alias("centre"))
    members = written(members.drop("n").join(written(centres, "centres"), ["band", "key"]), "members-with-centres")

    sketch_schema = T.StructType([T.StructField("id", id_type), T.StructField("sketch", T.ArrayType(T.LongType())), T.StructField("shingles", T.BinaryType())])
    texts = rows.join(members.select("id").distinct(), "id", "left_semi")
    sketched = written(texts.mapInArrow(_sketch(words), sketch_schema).dropDuplicates(["id"]), "sketches")
    sketches = sketched.select("id", "sketch")

    to_centre = (
        members.where("id != centre")
        .select(F.col("centre").alias("a"), F.col("id").alias("b"))
        .distinct()
        .join(sketches.toDF("a", "sketch_a"), "a")
        .join(sketches.toDF("b", "sketch_b"), "b")
        .where(_close("sketch_a", "sketch_b", percent))
    )
    links = _confirmed(to_centre.select("a", "b"), sketched, percent)
    classes = written(connected_components(links), "classes")

    apart = members.join(classes, members["id"] == classes["node"], "left").select("band", "key", "id", "n_shingles", "centre", F.coalesce("component", "id").alias("class"))
    central = F.max(F.when(F.col("id") == F.col("centre"), F.col("class"))).alias("central")
    several = apart.groupBy("band", "key").agg(F.min("class").alias("low"), F.max("class").alias("high"), central).where("low != high").select("band", "key", "central")
    apart = written(apart.drop("centre").join(several, ["band", "key"]).join(sketches, "id").join(distinct.select("id", "bands"), "id"), "bands-of-several-classes")
    across = (
        apart.where("class != central")
        .alias("one")
        .join(apart.alias("other"), ["band", "key"])
        .where("one.class < other.class or (one.class > other.class and other.class = other.central)")
        .where(f"100 * least(one.n_shingles, other.n_shingles) >= {percent} * greatest(one.n_shingles, other.n_shingles)")
        .where(_close("one.sketch", "other.sketch", percent))
        .where("array_position(zip_with(one.bands, other.bands, (x, y) -> x = y), true) = band + 1")
        .select(F.col("one.id").alias("a"), F.col("other.id").alias("b"))
    )
    more = _confirmed(across, sketched, percent)
    if more.head(1):
        classes = written(connected_components(links.union(more)), "classes")

    named = groups.join(classes, groups["id"] == classes["node"], "left").select(*digests, F.coalesce("component", "id").alias("component_id"))
    return _with_class(signed.select("id", *digests), written(named, "set-classes")).select(
        "id", "n_shingles", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(True)).alias("kept")
    )


def _with_class(signed: DataFrame, named: DataFrame) -> DataFrame:
    """Add the class of each row's set; a row without words is a class of its own."""
    digests = ["n_shingles", "digest", "digest2"]
    found = signed.join(named, digests, "left")
    own = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return found.withColumn("component_id", own)


def without_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one text of each class of ``near_duplicates``, and all columns."""
    gone = _classes(docs, id_col, text_col).where("not kept").select(F.struct("id.id", "id.text").alias("gone")).distinct()
    rows = docs.select(F.struct("*").alias("row"))  # no name in it can clash with those of the other side
    same = (F.col("row")[id_col] == F.col("gone.id")) & (F.xxhash64(F.col("row")[text_col].cast("string")) == F.col("gone.text"))
    return rows.join(written(gone, "near-duplicates"), same, "left_anti").select("row.*")


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of ``documents`` that share at least 80 % of their four-word shingles."""
    return near_duplicates(table(spark, data_dir, "documents"), words=4)
