"""Toxicity, search, chats, URL lists, licences, sharding and the pipeline."""

from __future__ import annotations

import datetime as dt
from functools import partial

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline
from meterstream.llm import chat, licences, sharding, top_k, toxicity
from meterstream.llm.url_lists import judged_captures


def test_toxicity_on_held_out_documents(spark, medium_dir):
    big = medium_dir.replace("sf0.01", "sf0.1")
    scores = toxicity.document_toxicity(spark, big).join(spark.read.parquet(f"{big}/labels.parquet"), "doc_id").where("held_out").toPandas()
    toxic, called = scores.toxic == 1, scores.predicted == 1
    assert (toxic & called).sum() >= 0.75 * toxic.sum() and (toxic & called).sum() >= 0.9 * called.sum()


def test_every_language_has_its_own_toxicity_threshold(spark, medium_dir):
    docs, labels = (spark.read.parquet(f"{medium_dir}/{name}.parquet") for name in ("documents", "labels"))
    langs = {r.lang for r in docs.join(labels, "doc_id").select("lang").distinct().collect()}
    for sample in (60, toxicity.SAMPLE):
        thresholds = toxicity.train(docs, labels, sample)[1]
        assert thresholds.keys() == langs and len({*thresholds.values(), toxicity.TOXIC_FROM}) > len(langs) / 2


def test_toxicity_of_odd_rows(spark, odd_docs, no_docs):
    """Without labels of both classes nothing is rejected."""
    model, thresholds = toxicity.train(odd_docs, spark.createDataFrame([(1, 1)], "doc_id long, toxic int"))
    rows = toxicity.scored(odd_docs, model, thresholds).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r.score < toxicity.TOXIC_FROM and not r.rejected for r in rows)
    assert toxicity.without_toxic(odd_docs, model, thresholds).count() == odd_docs.count()
    assert toxicity.scored(no_docs, model, thresholds).count() == 0


def test_top_products_equal_brute_force(spark):
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.normal(0, 20, (400, 6)) * draw.choice([0.2, 1, 3], (400, 1)))
    vectors[50:90] = vectors[50]
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(1000, None), (None, [1.0] * 6), (1020, [5.0])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<double>")
    whole = np.vstack([vectors, [5, 0, 0, 0, 0, 0]])
    ids = np.array([*range(400), 1020])
    got = {}
    for r in top_k.top_products(frame, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert got.keys() == {k for k in ids if k % 20 == 0}
    for query, found in got.items():
        scores = whole @ whole[list(ids).index(query)]
        best = [k for k in np.lexsort((ids, -scores)) if ids[k] != query][:20]
        assert found == [(ids[k], scores[k]) for k in best]
    assert top_k.top_products(frame.limit(0), F.lit(True)).count() == 0
    assert top_k.top_products(frame.where("vec_id < 3"), F.lit(True)).count() == 6
    odd = spark.createDataFrame([([1.0, None],), ([float("nan")],), (None,), ([0.5, -0.01],)], "v array<double>")
    assert [r[0] for r in odd.select(top_k.whole_vectors(F.col("v"))).collect()] == [None, None, None, [32.0, -1.0]]


def test_longest_snapshots_are_rendered(spark):
    """Made-up logs: 1 and 2 begin 3, 4 equals 3, 5 differs at its end, 6 has 250 turns, 8 and 9 are 6 with other turn numbers, 9 in part."""
    said = ["hi", "hello", "how are you", "fine"]
    logs = {1: said[:1], 2: said[:3], 3: said, 4: said, 5: [*said[:2], "bye"], 6: [f"turn {k}" for k in range(250)]}
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", text, "x") for c, turns in logs.items() for t, text in enumerate(turns)]
    rows += [(c, 7 * r[1] - 40, *r[2:]) for c, most in ((8, 250), (9, 150)) for r in rows if r[0] == 6 and r[1] < most]
    rows += [rows[0], (7, None, None, None, "y"), (7, 1, None, "", "y")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, part string")
    found = chat.rendered_conversations(chat.maximal_conversations(frame)).collect()
    texts = {r.conv_id: r.text for r in found}
    assert len(found) == len(texts)
    assert texts.keys() == {3, 5, 6, 7}
    assert texts[5] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\nhello<|im_end|>\n<|im_start|>user\nbye<|im_end|>\n"
    assert texts[6].count("<|im_start|>") == 250 and texts[6].index("turn 99") < texts[6].index("turn 100<")
    assert chat.rendered_conversations(chat.maximal_conversations(frame.limit(0))).count() == 0


def test_captures_meet_the_lists_of_their_time(spark):
    day = partial(dt.datetime, 2024, 1)
    changes = [("example.com", "block", day(5)), ("example.com", "remove", day(9)), ("good.example.com", "allow", day(7)), (None, "block", day(1)), ("com", "block", day(20))]
    captures = [("http://a.example.com/x", day(4)), ("http://A.example.com./x", day(5)), ("https://u@good.example.com:80", day(8)), ("http://good.example.com", day(9)), ("http://example.com", day(10)), ("http://example.com", day(21)), (None, day(5)), ("no url", None)]
    rows = spark.createDataFrame([(k, *c, "old") for k, c in enumerate(captures * 2)], "page_id long, url string, fetched_at timestamp, action string")
    lists = spark.createDataFrame(changes, "domain string, action string, listed_at timestamp")
    got = {r.page_id: r.action for r in judged_captures(rows, lists).collect()}
    assert [got[k] for k in range(16)] == [None, "block", "allow", "allow", None, "block", None, None] * 2
    assert judged_captures(rows, lists.limit(0)).where("action is null").count() == 16


def test_licences_by_sentences_in_order(spark, odd_docs):
    grant, condition = licences.SENTENCES["mit-grant"], licences.SENTENCES["mit-condition"]
    texts = {0: f"Code.\n{grant.replace(' to ', chr(10) + ' * to ')}\n\n{condition}", 1: f"{condition} {grant}", 2: "words without an end\nReleased under the MIT license", 3: "Licensed under CC BY-NC 4.0. Licensed under the Apache License, Version 2.0."}
    frame = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.licences for r in licences.licence_scan(frame).collect()}
    assert got == {0: ["MIT"], 1: [], 2: ["MIT"], 3: ["Apache-2.0", "CC-BY-NC-4.0"]}
    assert {tuple(r.licences) for r in licences.licence_scan(odd_docs).collect()} == {()}


#: The wording in which each licence asks to be quoted, or is published.
PUBLISHED = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "GPL-3.0": """    This program is free software: you can redistribute it and/or modify
    it under the terms of the GNU General Public License as published by
    the Free Software Foundation, either version 3 of the License, or
    (at your option) any later version.

    This program is distributed in the hope that it will be useful,
    but WITHOUT ANY WARRANTY; without even the implied warranty of
    MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE.  See the
    GNU General Public License for more details.
""",
    "BSD-2-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.
""",
}
PUBLISHED["LGPL-3.0"] = PUBLISHED["GPL-3.0"].replace("GNU General", "GNU Lesser General", 1)
PUBLISHED["MPL-2.0"] = """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
"""
PUBLISHED["ISC"] = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies.
"""
PUBLISHED["BSD-3-Clause"] = PUBLISHED["BSD-2-Clause"] + """
3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
"""


def test_every_licence_is_found_by_its_wording(spark):
    notices = [(licence, " ".join(licences.SENTENCES[s] for s in rule)) for licence, rule in licences.RULES]
    frame = spark.createDataFrame([*PUBLISHED.items(), *notices], "doc_id string, text string")
    wrong = [r for r in licences.licence_scan(frame).collect() if r.licences != [r.doc_id]]
    assert not wrong and PUBLISHED.keys() <= {licence for licence, _ in licences.RULES}


def test_licences_in_wrapped_texts_comments_and_single_lines(spark):
    """Made-up documents around the published wordings."""
    mit = "Copyright (c) 2020 Jane Doe\n\n" + PUBLISHED["MIT"]
    texts = {
        "both": PUBLISHED["BSD-2-Clause"] + "\nwords without an end\nReleased under the MIT License.\n",
        "comment": "/*\n" + "".join(f" * {line}".rstrip() + "\n" for line in mit.splitlines()) + " */",
        "below a line": mit.replace("Doe\n\n", "Doe\n"),
        "windows": mit.replace("\n", "\r\n"),
        "two licences": PUBLISHED["BSD-3-Clause"] + "\n\n" + PUBLISHED["BSD-2-Clause"],
        "tag": "# SPDX-License-Identifier: Apache-2.0\n# SPDX-License-Identifier:MIT\ncode",
        "library": "Words.\nThis library is licensed under the MIT License.",
        "in a sentence": "It is not released under the MIT License.",
    }
    got = {r.doc_id: r.licences for r in licences.licence_scan(spark.createDataFrame(list(texts.items()), "doc_id string, text string")).collect()}
    assert got == {"both": ["BSD-2-Clause", "MIT"], "comment": ["MIT"], "below a line": ["MIT"], "windows": ["MIT"], "two licences": ["BSD-2-Clause", "BSD-3-Clause"], "tag": ["Apache-2.0", "MIT"], "library": ["MIT"], "in a sentence": []}


def test_shards_are_even_gapless_and_reproducible(spark, odd_docs):
    for rows in (0, 1, 2, 7, 1000):
        frame = spark.range(rows)
        got = sorted((r.id, r.shard, r.slot) for r in sharding.shuffled_shards(frame, 3, seed=rows).collect())
        assert sorted(slot * 3 + shard for _, shard, slot in got) == list(range(rows))
        assert got == sorted((r.id, r.shard, r.slot) for r in sharding.shuffled_shards(frame.repartition(5), 3, seed=rows).collect())
    assert sharding.shuffled_shards(odd_docs, 4).select("shard", "slot").distinct().count() == odd_docs.count()
    clashing = spark.range(9).selectExpr("id as _key", "id as key", "id as row", "id as place", "id as block", "-id as slot")
    assert {r[:5] for r in sharding.shuffled_shards(clashing, 2).collect()} == {(k,) * 5 for k in range(9)}


def test_pipeline_keeps_columns_and_packs_the_rest(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, docs, small_dir)
        assert left.columns == docs.columns and 0 < left.count() <= docs.count()
        docs = left
    assert {r.doc_id for r in corpus_pipeline.run(spark, small_dir).select("doc_id").distinct().collect()} == {r.doc_id for r in docs.select("doc_id").collect()}
