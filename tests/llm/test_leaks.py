"""Benchmark passages in texts, against a search through every window of words."""

from __future__ import annotations

import random
import re

import pytest

from meterstream.llm import leaks


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(text, items, window):
    """Number of words, number of those in an occurrence, and the longest match of each item."""
    words, hit, longest = _words(text), set(), {}
    for item_id, item in items:
        own = _words(item)
        for start in range(len(words)):
            for at in range(len(own)):
                length = 0
                while start + length < len(words) and at + length < len(own) and words[start + length] == own[at + length]:
                    length += 1
                if length >= min(window, len(own)):
                    hit.update(range(start, start + length))
                    longest[item_id] = max(longest.get(item_id, 0), length)
    return len(words), len(hit), longest


@pytest.mark.parametrize("block_words", [leaks.BLOCK_WORDS, 40])
def test_matches_equal_a_search_of_all_windows(spark, monkeypatch, block_words):
    """Made-up texts of few different words, so that passages overlap and repeat; items also in many small blocks."""
    monkeypatch.setattr(leaks, "BLOCK_WORDS", block_words)
    monkeypatch.setattr(leaks, "_PAIRS", 50)
    draw = random.Random(4)
    items = [(k, " ".join(draw.choice("aabcdé") for _ in range(draw.choice([0, 1, 3, 5, 30])))) for k in range(12)] + [(3, "b a b a b a"), (12, None), (13, "zz " * 20)]
    texts = [" ".join(draw.choice("aabcdéé") for _ in range(draw.choice([0, 3, 40]))) for _ in range(30)]
    texts += [f"x {items[4][1]}! X", f"{items[7][1].upper()}\n{items[7][1]}", "zz " * 50, None]
    rows = [(k, text, "x") for k, text in enumerate(texts)]
    found = leaks.benchmark_matches(spark.createDataFrame(rows, "doc_id long, text string, matches string"), spark.createDataFrame(items, "item_id long, text string"), window=5)
    got = {r.doc_id: (r.n_words, r.n_hit, {int(m.item_id): m.length for m in r.matches}) for r in found.collect()}
    assert got == {k: _expected(text, items, 5) for k, text, _ in rows}
    for r in found.collect():
        words = _words(texts[r.doc_id])
        for m in r.matches:
            passage = words[m.start : m.start + m.length]
            assert any(str(k) == m.item_id and _words(item)[m.item_start : m.item_start + m.length] == passage for k, item in items)


def test_texts_with_benchmark_passages_go(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(1, "one two three", 0)], "item_id long, text string, words int")
    left = leaks.without_benchmark(odd_docs, items)
    assert left.columns == odd_docs.columns and left.count() == odd_docs.count() - 4
    assert leaks.benchmark_matches(odd_docs, items).where("n_hit > 0").count() == 4
    assert leaks.benchmark_matches(odd_docs, items.limit(0)).where("n_hit = 0 and size(matches) = 0").count() == odd_docs.count()
    assert leaks.benchmark_matches(no_docs, items).count() == leaks.without_benchmark(no_docs, items).count() == 0


def test_all_documents_are_searched(spark, small_dir):
    items = [tuple(r) for r in spark.read.parquet(f"{small_dir}/benchmark.parquet").collect()]
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}
    passages = {" ".join(_words(text)[k : k + 10]) for _, text in items for k in range(max(1, len(_words(text)) - 9))}
    rows = leaks.document_leaks(spark, small_dir).collect()
    assert {r.doc_id for r in rows} == texts.keys()
    for r in rows:
        text = f" {' '.join(_words(texts[r.doc_id]))} "
        assert r.contaminated == (r.n_items > 0) == any(f" {p} " in text for p in passages)
