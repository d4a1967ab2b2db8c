"""Exact and near duplicates against plain definitions on small texts."""

from __future__ import annotations

import random
import re
from itertools import combinations

import duckdb

import meterstream.llm.near_duplicates as near_duplicates_module
from meterstream.llm.components import connected_components
from meterstream.llm.exact_duplicates import _merged, EXACT_COPIES_SQL, document_copies, exact_duplicates, without_copies
from meterstream.llm.near_duplicates import near_duplicates, without_near_duplicates


def _shingles(text, words):
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[k : k + words]) for k in range(max(1, len(found) - words + 1))} if found else set()


def _classes(texts, words):
    """Smallest id that each id reaches over links of at least 80 % similarity."""
    sets = {k: _shingles(t, words) for k, t in texts.items()}
    smallest = {k: k for k in texts}
    links = [(a, b) for a, b in combinations(texts, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    for _ in texts:
        for a, b in links:
            smallest[a] = smallest[b] = min(smallest[a], smallest[b])
    return smallest


def _changed(draw, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[draw.randrange(len(words))] = f"new{draw.random():.6f}"
    return " ".join(words)


def test_near_duplicates_equal_brute_force(spark):
    """Made-up families of texts with few and many changed words, so that links run in chains."""
    draw, texts = random.Random(3), {}
    for family in range(12):
        text = " ".join(f"w{draw.randrange(400)}" for _ in range(draw.choice([3, 30, 120])))
        for _ in range(10):
            texts[len(texts) * 3 % 997] = text
            text = _changed(draw, text, draw.choice([0, 1, 1, 2, 6]))
    texts |= {2000: None, 2001: "", 2002: " \n", 2003: "w", 2004: "W"}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for words in (4, 5):
        got = {r.doc_id: r for r in near_duplicates(frame, words=words).collect()}
        assert {k: r.component_id for k, r in got.items()} == _classes(texts, words)
        assert all(r.n_shingles == len(_shingles(texts[k], words)) and r.kept == (k == r.component_id) for k, r in got.items())


def test_variants_of_one_text_do_not_meet_in_all_pairs(spark, monkeypatch):
    """Made-up variants that are linked to the text they come from alone; it has neither the smallest nor the largest id."""
    text = [f"w{k}" for k in range(200)]
    variants = [" ".join("new" + str(k) if n in (k % 40, 60 + k % 37, 120 + k % 41, 165 + k % 31) else w for n, w in enumerate(text)) for k in range(120)]
    rows = [(k if k < 60 else k + 1, v) for k, v in enumerate(variants)] + [(60, " ".join(text))]
    compared, confirmed = [], near_duplicates_module._confirmed
    monkeypatch.setattr(near_duplicates_module, "_confirmed", lambda pairs, *rest: compared.append(pairs.count()) or confirmed(pairs, *rest))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.component_id for r in got} == {0} and len(got) == 121
    assert compared[1] == 0  # pairs outside the class of that text


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(k, k + 1) for k in range(40)] + [(500, 500 + k) for k in range(1, 200)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(edges, "a long, b long")).collect())
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(500, 700), 500)}


def test_exact_duplicates_equal_their_sql(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        with duckdb.connect() as db:
            db.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{folder}/documents.parquet')")
            assert sorted(db.execute(EXACT_COPIES_SQL).fetchall()) == sorted(tuple(r) for r in document_copies(spark, folder).collect())


def test_one_row_of_each_text_stays(odd_docs, no_docs):
    result = exact_duplicates(odd_docs)
    distinct = len({(r.text or "").lower() for r in odd_docs.collect()})
    assert result.count() == odd_docs.count() and result.where("kept").count() == distinct
    left = without_copies(odd_docs)
    assert left.count() == distinct and left.columns == odd_docs.columns
    assert exact_duplicates(no_docs).count() == without_copies(no_docs).count() == 0


def test_near_duplicates_take_odd_rows(odd_docs, no_docs):
    rows = near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert all(r.kept and r.component_id is None for r in rows if r.doc_id is None)
    assert without_near_duplicates(odd_docs).columns == odd_docs.columns
    assert near_duplicates(no_docs).count() == without_near_duplicates(no_docs).count() == 0


def test_each_text_of_a_repeated_id_is_judged_by_itself(spark):
    """Made-up texts: those under 100 to 119 are near copies of others, and a text like no other has the same id."""
    draw, rows = random.Random(5), []
    for k in range(20):
        text, other = (" ".join(f"w{draw.randrange(10**6)}" for _ in range(100)) for _ in range(2))
        rows += [(k, text), *draw.sample([(100 + k, text + " end"), (100 + k, other)], 2)]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.component_id, r.kept) for r in near_duplicates(frame).collect()}
    assert got == {x for k in range(20) for x in ((k, k, True), (100 + k, k, False), (100 + k, 100 + k, True))}
    assert {tuple(r) for r in without_near_duplicates(frame).collect()} == {r for r in rows if not r[1].endswith(" end")}


def test_columns_may_have_any_names(spark):
    """Made-up rows whose other columns are named like those that the operators add."""
    rows = [(1, "a b c d e f", 7, 8, 9, 10), (2, "A b c d e f", 7, 8, 9, 10), (3, "other", 7, 8, 9, 10)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, _id int, _text int, sha int, `row` int")
    assert sorted(map(tuple, without_copies(frame).collect())) == rows[1:]
    assert sorted(map(tuple, without_near_duplicates(frame).collect())) == [rows[0], rows[2]]


def test_runs_merge_over_several_rounds(spark):
    """Eleven runs, merged by twos and by threes; a third of all rows hold one text."""
    docs = spark.range(900).selectExpr("id as doc_id", "if(id % 3 = 0, 'Common', concat('text ', id % 70)) as text").repartition(11)
    want = {}
    for doc_id, text in docs.collect():
        want.setdefault(text.lower(), []).append(doc_id)
    for fan_in in (2, 3, 32):
        rows = exact_duplicates(docs, fan_in=fan_in).collect()
        assert len(rows) == 900
        got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in rows}
        assert got == {i: (max(ids), len(ids), i == max(ids)) for ids in want.values() for i in ids}


def test_merging_a_run_keeps_it_sorted(spark):
    runs = spark.range(50).selectExpr("0 as run", "unhex(sha2(string(id % 20), 256)) as digest", "id % 20 as check", "1 as size", "struct(id, id as row) as last", "1L as n")
    plan = _merged(runs)._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" in plan and "HashAggregate" not in plan
