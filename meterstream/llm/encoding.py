"""Encoding texts into token ids and decoding them again."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meterstream.llm.bpe import BytePairs, Encoder
from meterstream.llm.lexicon import Lexicon, compile_lexicon
from meterstream.llm.tables import sent_to_tasks, table, written
from meterstream.llm.text_arrays import slices

#: Words in the lexicon, and letters that each may have; all others are merged when they occur.
LEXICON_WORDS, LEXICON_LETTERS = 60_000, 40


def frequent_words(docs: DataFrame, text_col: str = "text", most: int = LEXICON_WORDS) -> list[str]:
    """The most frequent words of letters in all of ``docs``, lower-cased: ``most`` of them or fewer.

    Words are ranked in levels, eight for each doubling of their count, and
    whole levels are taken from the top while they fit. So only sizes of levels
    and the words themselves reach Spark's driver.
    """
    words = docs.select(F.explode(F.split(F.lower(F.col(text_col).cast("string")), r"[^\p{L}]+")).alias("word"))
    counted = words.where(f"word != '' and char_length(word) <= {LEXICON_LETTERS}").groupBy("word").agg(F.count("*").alias("n"))
    levels = written(counted.select("word", F.floor(F.log2("n") * 8).alias("level")), "word-levels")
    least, taken = None, 0
    for level, n in sorted(levels.groupBy("level").count().collect(), reverse=True):
        taken += n
        if taken > most:
            break
        least = level
    return [] if least is None else [r["word"] for r in levels.where(F.col("level") >= least).select("word").collect()]


def encoded_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every text of ``docs`` as token ids, and as these ids read back.

    ``tokenizer`` is the path of a byte-pair tokenizer file with word ends and
    no decoder, read on Spark's driver. Returns one row per input row:
    ``id_col``, ``ids`` (little-endian 32-bit numbers in one binary) and
    ``decoded`` (the ids' tokens, with spaces between). Null counts as empty,
    and an empty text has no ids. Other columns are not read.

    The corpus's frequent words are counted first, encoded once and compiled
    into a transducer file, which Spark sends to every executor. Words that it
    lacks are merged where they occur, so the ids are exact for every text.
    """
    context = docs.sparkSession.sparkContext
    pairs = BytePairs(tokenizer)
    words = frequent_words(docs, text_col)
    name = f"lexicon-{uuid.uuid4().hex}"
    path = os.path.join(SparkFiles.getRootDirectory(), name)
    compile_lexicon(words, Encoder(pairs).encode(words), path)
    context.addFile(path)
    shared = sent_to_tasks(docs.sparkSession, pairs)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = shared()
        encoder = Encoder(pairs, Lexicon(SparkFiles.get(name)))
        for batch in batches:
            for first, texts in slices(batch.column(1)):
                ids = encoder.encode(texts.to_pylist())
                decoded = [b" ".join([pairs.tokens[k] for k in memoryview(own).cast("I")]) for own in ids]
                columns = [batch.column(0).slice(first, len(texts)), pa.array(ids, pa.binary()), pa.array(decoded, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "ids", "decoded"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = T.StructType([rows.schema["id"], T.StructField("ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return rows.mapInArrow(encode, schema).withColumnRenamed("id", id_col)


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of the token ids of all ``documents`` and of the texts that these decode to."""
    tokenizer = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return encoded_texts(table(spark, data_dir, "documents"), tokenizer).select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
