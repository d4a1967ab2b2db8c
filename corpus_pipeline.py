"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept:

1. ``toxicity`` drops toxic documents,
2. ``exact duplicates`` leaves one document of each text,
3. ``near duplicates`` leaves one document of each class of similar texts,
4. ``packing`` lays the rest out in sequences of 1024 token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterstream.llm.exact_duplicates import without_copies
from meterstream.llm.near_duplicates import without_near_duplicates
from meterstream.llm.packing import packed_documents
from meterstream.llm.tables import table, written
from meterstream.llm.toxicity import held_out, train, without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that a classifier, fitted to these documents' labels outside the held-out third, does not reject."""
    labels = table(spark, sf_dir, "labels")
    return without_toxic(docs, *train(docs, labels.where(~held_out(F.col("doc_id")))))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text; case does not count."""
    return without_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each class that shares at least 80 % of its five-word shingles."""
    return without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's token ids lie in the packed sequences."""
    return packed_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each one's result is written before the next reads it."""
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
