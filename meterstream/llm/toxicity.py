"""Toxic texts, found by a small convolutional classifier over hashed words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterstream.llm.tables import sent_to_tasks, table, written
from meterstream.llm.text_arrays import LETTERS, slices, word_hashes

#: Labelled texts of either class that the classifier is fitted to, at most.
SAMPLE = 4000
#: A text is called toxic from this score on.
TOXIC_FROM = 0.7
#: The weight of the common threshold in a language's own, in labelled texts of the language's rarer class.
COMMON_WEIGHT = 30

#: The sample's parts, each of which is judged by a classifier fitted to the others.
_FOLDS = 4
#: Labelled texts are counted by the classifier's answer in steps of 1 / _STEPS.
_STEPS = 64
_BUCKETS, _DIMENSIONS, _FILTERS, _WIDTHS = 1 << 17, 8, 8, (1, 2, 3)
_PADDING = max(_WIDTHS) - 1


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two bucket numbers for each word, and where each text begins. Behind each text are a few words of no meaning."""
    hashes, counts = word_hashes(texts, LETTERS)
    ends = np.cumsum(counts + _PADDING)
    begins = ends - counts - _PADDING
    at = np.arange(len(hashes)) + np.repeat(np.arange(len(counts)) * _PADDING, counts)
    words = np.full((ends[-1], 2), _BUCKETS, dtype=np.int32)
    words[at, 0] = hashes >> np.uint64(47)
    words[at, 1] = (hashes >> np.uint64(20)) & np.uint64(_BUCKETS - 1)
    return words, begins


@dataclass
class Classifier:
    """Embeddings of words in two hash tables, filters of several widths, and an output for their maxima over a text."""

    tables: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    weights: np.ndarray
    offset: float
    scale: float = 1.0
    shift: float = 0.0

    def activations(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The words' embeddings, and every filter's answer at every word."""
        embedded = self.tables[0][words[:, 0]] + self.tables[1][words[:, 1]]
        answers = np.repeat(self.bias[None], len(words), axis=0)
        for k, parts in enumerate(self.filters):
            columns = slice(k * _FILTERS, (k + 1) * _FILTERS)
            for ahead, part in enumerate(parts):
                answers[: len(words) - ahead, columns] += embedded[ahead:] @ part
        return embedded, answers

    def logits(self, words: np.ndarray, begins: np.ndarray) -> np.ndarray:
        highest = np.maximum.reduceat(self.activations(words)[1], begins, axis=0)
        return np.maximum(highest, 0) @ self.weights + self.offset

    def scores(self, words: np.ndarray, begins: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``TOXIC_FROM`` divides the classes best."""
        return 1 / (1 + np.exp(-np.clip(self.scale * (self.logits(words, begins) - self.shift) + np.log(TOXIC_FROM / (1 - TOXIC_FROM)), -30, 30)))


def _starting_tables(texts: list[np.ndarray], labels: np.ndarray, draw: np.random.Generator) -> np.ndarray:
    """Small random embeddings whose first dimension tells in which class a bucket's words are more common."""
    tables = draw.normal(0, 0.05, (2, _BUCKETS + 1, _DIMENSIONS)).astype(np.float32)
    for k in range(2):
        seen = np.full((2, _BUCKETS + 1), 1.0)
        for words, label in zip(texts, labels):
            seen[label, np.unique(words[:, k])] += 1
        odds = np.log(seen[1] / (seen[1].sum() + 1)) - np.log(seen[0] / (seen[0].sum() + 1))
        tables[k, :, 0] = np.clip(odds / 4, -1, 1)
    tables[:, _BUCKETS] = 0
    return tables


def fit_classifier(texts: list[np.ndarray], labels: np.ndarray, epochs: int = 6, batch: int = 32, rate: float = 0.03) -> Classifier:
    """A classifier fitted to hashed texts and their labels 0 and 1 by stochastic gradient descent with Adagrad steps."""
    draw = np.random.default_rng(7)
    width = _FILTERS * len(_WIDTHS)
    model = Classifier(
        _starting_tables(texts, labels, draw),
        [draw.normal(0, 0.3, (w, _DIMENSIONS, _FILTERS)).astype(np.float32) for w in _WIDTHS],
        np.zeros(width, dtype=np.float32),
        draw.normal(0, 0.3, width).astype(np.float32),
        0.0,
    )
    for parts in model.filters:
        parts[0, 0] = np.abs(parts[0, 0]) + 0.5
    squares: dict[object, np.ndarray] = {"tables": np.full(model.tables.shape[:2], 1e-3, dtype=np.float32)}

    def moved(name: object, value: np.ndarray, slope: np.ndarray) -> np.ndarray:
        squares[name] = squares.get(name, 1e-3) + slope**2
        return value - (rate * slope / np.sqrt(squares[name])).astype(np.float32)

    for _ in range(epochs):
        order = draw.permutation(len(texts))
        for chosen in np.array_split(order, max(1, len(order) // batch)):
            words = np.concatenate([texts[k] for k in chosen])
            sizes = np.array([len(texts[k]) for k in chosen])
            begins = np.cumsum(sizes) - sizes
            embedded, answers = model.activations(words)
            peaks = np.stack([b + answers[b : b + n].argmax(axis=0) for b, n in zip(begins, sizes)])
            highest = np.maximum(np.take_along_axis(answers, peaks, axis=0), 0)
            wrong = 1 / (1 + np.exp(-np.clip(highest @ model.weights + model.offset, -30, 30))) - labels[chosen]
            slopes = (wrong[:, None] * model.weights * (highest > 0)).astype(np.float32) / len(chosen)
            touched, pulls = [], []
            for k, parts in enumerate(model.filters):
                columns = slice(k * _FILTERS, (k + 1) * _FILTERS)
                for ahead in range(len(parts)):
                    at = np.minimum(peaks[:, columns] + ahead, len(words) - 1)
                    touched.append(at.ravel())
                    pulls.append((slopes[:, columns, None] * parts[ahead].T[None]).reshape(-1, _DIMENSIONS))
                    parts[ahead] = moved((k, ahead), parts[ahead], np.einsum("df,dfe->ef", slopes[:, columns], embedded[at]))
            model.bias = moved("bias", model.bias, slopes.sum(axis=0))
            model.weights = moved("weights", model.weights, wrong @ highest / len(chosen))
            model.offset = float(moved("offset", np.float32(model.offset), np.float32(wrong.mean())))
            at, pull = np.concatenate(touched), np.concatenate(pulls)
            for k in range(2):
                rows, where = np.unique(words[at, k], return_inverse=True)
                slope = np.zeros((len(rows), _DIMENSIONS), dtype=np.float32)
                np.add.at(slope, where, pull)
                squares["tables"][k, rows] += (slope**2).mean(axis=1)
                model.tables[k, rows] -= rate * slope / np.sqrt(squares["tables"][k, rows])[:, None]
                model.tables[k, _BUCKETS] = 0
    return model


def _steps(logits: np.ndarray) -> np.ndarray:
    return np.floor(np.clip(logits, -1000, 1000) * _STEPS).astype(np.int64)


def _best_threshold(counts: pd.DataFrame) -> float:
    """The answer from which on to call texts toxic so that the F1 measure is highest; halfway to the next lower answer.

    ``counts`` has the number of ``texts`` and of ``toxic`` ones for each ``step``, in any number of rows.
    """
    by_step = counts.groupby("step")[["toxic", "texts"]].sum().sort_index(ascending=False)
    f1 = 2 * by_step.toxic.cumsum() / (by_step.texts.cumsum() + by_step.toxic.sum())
    best, steps = int(f1.to_numpy().argmax()), by_step.index.to_numpy()
    lower = steps[best + 1] + 1 if best + 1 < len(steps) else steps[best]
    return float(steps[best] + lower) / 2 / _STEPS


def _language_thresholds(counts: pd.DataFrame, common: float) -> dict[str, float]:
    """Each language's best threshold, drawn towards the common one the more, the fewer labelled texts show it."""
    thresholds = {}
    for lang, own in counts.groupby("lang"):
        shown = min(own.toxic.sum(), (own.texts - own.toxic).sum())
        thresholds[str(lang)] = float((shown * _best_threshold(own) + COMMON_WEIGHT * common) / (shown + COMMON_WEIGHT))
    return thresholds


def _counts(docs: DataFrame, labels: DataFrame, model: Classifier) -> pd.DataFrame:
    """How many labelled texts of each language get which answer, and how many of them are toxic.

    Texts are judged where they lie, and only the answers meet the labels.
    """
    shared = sent_to_tasks(docs.sparkSession, model)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = shared()
        for batch in batches:
            for first, texts in slices(batch.column(2)):
                steps = _steps(classifier.logits(*hashed_words(texts)))
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(texts)) for c in batch.columns[:2]), pa.array(steps)], names=["doc_id", "lang", "step"])

    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), F.col("text").cast("string").alias("text"))
    judged = rows.mapInArrow(judge, T.StructType([*rows.schema.fields[:2], T.StructField("step", T.LongType())]))
    return judged.join(labels, "doc_id").groupBy("lang", "step").agg(F.sum(F.col("toxic").cast("long")).alias("toxic"), F.count("*").alias("texts")).toPandas()


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> tuple[Classifier, dict[str, float]]:
    """A classifier of toxic texts, and each language's own threshold for its scores.

    ``docs`` has ``doc_id, text, lang``, ``labels`` has ``doc_id, toxic``. At
    most ``sample`` texts of either class, drawn by a hash of their id, fit the
    classifier. Thresholds come from all labelled texts: those outside the
    sample are judged by the classifier, and each part of the sample by one
    fitted to the other parts, so none is judged by what it was fitted to. The
    classifier is the one fitted without the last part.
    Language serves for thresholds only, never for a score. Where a language
    has few labelled texts, its threshold stays near the common one,
    ``TOXIC_FROM``. With too few texts of either class to fit every part's
    classifier, every score is the same and below it.
    """
    docs, labels = docs.select("doc_id", "text", "lang"), labels.select("doc_id", "toxic")
    marked = written(labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")).join(docs.select("doc_id").distinct(), "doc_id"), "labelled")
    drawn = [marked.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for k in (0, 1)]
    # At most 2 * sample ids.
    chosen = F.broadcast(written(drawn[0].union(drawn[1]), "sample"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in slices(batch.column(0)):
                words, begins = hashed_words(texts)
                own = [part.tobytes() for part in np.split(words, begins[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(own, pa.binary()), *(c.slice(first, len(texts)) for c in batch.columns[1:])], names=["words", "lang", "toxic", "id"])

    rows = docs.join(chosen, "doc_id").select(F.col("text").cast("string"), F.col("lang").cast("string"), F.col("toxic").cast("int"), F.xxhash64("doc_id").alias("id"))
    known = sorted(rows.mapInArrow(hashed, "words binary, lang string, toxic int, id long").collect(), key=lambda r: (r["id"], r["words"]))
    texts = [np.frombuffer(r["words"], dtype=np.int32).reshape(-1, 2) for r in known]
    classes = np.array([r["toxic"] for r in known], dtype=np.int64)
    folds = np.unique([r["id"] for r in known], return_inverse=True)[1] % _FOLDS
    if any(len(np.unique(classes[folds != k])) < 2 for k in range(_FOLDS)):
        zeros = np.zeros(_FILTERS * len(_WIDTHS), dtype=np.float32)
        tables = np.zeros((2, _BUCKETS + 1, _DIMENSIONS), dtype=np.float32)
        return Classifier(tables, [np.zeros((w, _DIMENSIONS, _FILTERS), dtype=np.float32) for w in _WIDTHS], zeros, zeros, -5.0), {}

    answers = np.zeros(len(known))
    for fold in range(_FOLDS):
        model = fit_classifier([t for t, own in zip(texts, folds) if own != fold], classes[folds != fold])
        for k in np.flatnonzero(folds == fold):
            answers[k] = model.logits(texts[k], np.zeros(1, dtype=np.int64))[0]
    in_sample = pd.DataFrame({"lang": [r["lang"] for r in known], "step": _steps(answers), "toxic": classes, "texts": 1})
    counts = pd.concat([in_sample, _counts(docs, marked.join(chosen, "doc_id", "left_anti"), model)])

    model.shift = _best_threshold(counts)
    model.scale = 2.0
    certain = np.log(TOXIC_FROM / (1 - TOXIC_FROM))
    return model, {lang: float(1 / (1 + np.exp(-(model.scale * (value - model.shift) + certain)))) for lang, value in _language_thresholds(counts, model.shift).items()}


def scored(docs: DataFrame, model: Classifier, thresholds: dict[str, float], id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Every row's toxicity: ``id_col``, ``score``, ``predicted`` (1 from ``TOXIC_FROM`` on) and ``rejected`` (by the language's own threshold).

    Null and empty texts get the score of a text without words. Rows of unknown
    or no language are judged by ``TOXIC_FROM``. Other columns are not read.
    """
    shared = sent_to_tasks(docs.sparkSession, model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = shared()
        for batch in batches:
            for first, texts in slices(batch.column(2)):
                scores = classifier.scores(*hashed_words(texts)).astype(np.float64)
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(texts)) for c in batch.columns[:2]), pa.array(scores)], names=["id", "lang", "score"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])
    least = F.lit(TOXIC_FROM)
    for lang, threshold in thresholds.items():
        least = F.when(F.col("lang") == lang, F.lit(threshold)).otherwise(least)
    return rows.mapInArrow(score, schema).select(F.col("id").alias(id_col), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), (F.col("score") >= least).alias("rejected"))


def without_toxic(docs: DataFrame, model: Classifier, thresholds: dict[str, float], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The rows of ``docs`` whose texts are not rejected, with all their columns; judged as in ``scored``."""
    shared = sent_to_tasks(docs.sparkSession, model)
    text_at, lang_at = docs.columns.index(text_col), docs.columns.index(lang_col)

    def accept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = shared()
        for batch in batches:
            for first, texts in slices(batch.column(text_at)):
                rows = batch.slice(first, len(texts))
                least = np.array([thresholds.get(lang, TOXIC_FROM) for lang in rows.column(lang_at).to_pylist()])
                yield rows.filter(pa.array(classifier.scores(*hashed_words(texts)) < least))

    return docs.mapInArrow(accept, docs.schema)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training, to measure the classifier by: a third of all, by checksum of the id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, by a classifier fitted to labels outside the held-out third."""
    docs, labels = table(spark, data_dir, "documents"), table(spark, data_dir, "labels")
    model, thresholds = train(docs, labels.where(~held_out(F.col("doc_id"))))
    return scored(docs, model, thresholds).withColumn("held_out", held_out(F.col("doc_id")))
