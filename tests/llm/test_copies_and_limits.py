"""Repeated texts, short benchmark items, wrong labels, short licence names and the exact length at
which a repeated passage goes."""

import random

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline
from marketlake.llm import contamination, language, licences, repeats, tables
from tests.llm.test_texts import prose, table


def test_short_items_add_no_matches_but_their_own(spark):
    # invented texts; "mentioned once" is an item of two words
    long = prose(1, 30)
    items = [("long", long), ("word", "Paris"), ("again", "paris"), ("two", "mentioned once"), ("none", "!"), ("null", None)]
    bench = spark.createDataFrame(items, "item_id string, text string")
    inside = f"{prose(2, 20)} {' '.join(long.split()[5:16])} {prose(3, 20)}"
    docs = [(1, inside), (1, inside), (2, "In Paris, PARIS mentioned twice"), (3, "mentioned. once"), (None, prose(4, 9)), (None, None)]
    for size in (contamination.SLICE_WORDS, 20):  # one slice of the benchmark, or several
        got = sorted(((r.doc_id or 0, r.n_words, r.n_hit, r["items"]) for r in contamination.leaks(table(spark, docs), bench, size).collect()))
        assert got == [(0, 0, 0, []), (0, 9, 0, []), (1, 51, 11, ["long"]), (1, 51, 11, ["long"]), (2, 5, 2, ["again", "word"]), (3, 2, 2, ["two"])]
    only = contamination.leaks(table(spark, docs[2:3]), bench.where("item_id = 'word'")).head()
    assert (only.n_hit, only["items"]) == (2, ["word"])


def test_a_language_made_of_copies_is_learned(spark):
    rows = [(i, prose(i, 40), "aa") for i in range(40)] + [(100 + i, "zyx wvu qrq " * (5 + i % 2), "bb") for i in range(3000)]
    docs = table(spark, rows, "doc_id long, text string, lang string")
    model = language.train(docs, per_language=20)
    found = docs.select("lang", language.predict("text", model)["lang"].alias("found")).groupBy("lang", "found").count().collect()
    assert {(r.lang, r.found) for r in found} == {("aa", "aa"), ("bb", "bb")}


def test_one_wrong_label_lets_no_garbage_through(spark):
    # invented texts; garbage is deliberately random letters, and one such text has a label
    draw = random.Random(5)
    garbage = lambda: "".join(draw.choices("qwxzjyvpfgh ", k=400))
    rows = [(i, f"the {prose(i, 20 + i % 90)} with", "en") for i in range(900)] + [(2000, garbage(), "en")] + [(1000 + i, garbage(), None) for i in range(20)]
    kept = {r.doc_id for r in language.keep_recognised(table(spark, rows, "doc_id long, text string, lang string")).collect()}
    assert kept == set(range(900))


def test_short_names_of_licences(spark):
    notices = {
        "SPDX-License-Identifier: MIT": ["MIT"],
        "SPDX-License-Identifier: Apache-2.0": ["Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-only": ["GPL-2.0"],
        "MIT License": ["MIT"],
        "Licensed under the Apache License 2.0": ["Apache-2.0"],
        "licensed under the GPLv3": ["GPL-3.0"],
        "BSD 3-Clause License": ["BSD-3-Clause"],
        "BSD 2-Clause License": ["BSD-2-Clause"],
        "a driving license from MIT, version 2.0": [],
        "SPDX-License-Identifier: Unknown-1.0": [],
        "Apache License 1.1": [],
    }
    docs = table(spark, [(i, f"{prose(i, 60)}\n{t}\n{prose(i + 99, 60)}") for i, t in enumerate(notices)] + [(99, "MIT License")])
    found = {i: [] for i in [*range(len(notices)), 99]}
    for row in licences.notices(docs).collect():
        found[row.doc_id].append(row.licence)
    assert found.pop(99) == ["MIT"] and dict(zip(notices, map(sorted, found.values()))) == notices


def test_repeated_passages_go_from_400_bytes_on(spark):
    draw = random.Random(8)
    letters = lambda n: "".join(draw.choices("abcdefghijklmnopqrstuvwxyz ", k=n))
    docs = []
    for size in (399, 400, 401):
        passage = letters(size)
        docs += [(size * 10 + i, f"{i}{letters(300)}#{i}{passage}{i}#{letters(200)}") for i in range(2)]
    found = {r.doc_id: r.n_removed for r in repeats.without_repeats(table(spark, docs)).collect()}
    assert found == {3990: 0, 3991: 0, 4000: 400, 4001: 400, 4010: 401, 4011: 401}


def test_hot_keys_are_joined_like_others(spark):
    keys = [(1, i) for i in range(3000)] + [(2, 0), (2, 1), (3, 0), (None, 0), (None, 1)]
    rows = spark.createDataFrame(keys, "key int, at int")
    found = tables.repeated(rows, ["key"]).groupBy("key", "count").agg({"at": "count"}).collect()
    assert sorted(map(tuple, found)) == [(1, 3000, 3000), (2, 2, 2)]


def test_repeats_with_one_passage_nearly_everywhere(spark):
    rng = random.Random(5)
    word = lambda: "".join(rng.choices("abcdefghij", k=30))
    passage = "".join(word() for _ in range(14))  # 420 bytes
    docs = [(i, word() + passage + word()) for i in range(1500)] + [(i, word() * 2) for i in range(1500, 1510)]
    found = {r.doc_id: (r.n_removed, r.n_spans) for r in repeats.without_repeats(table(spark, docs)).collect()}
    # a neighbouring byte that happens to be the same in two texts belongs to the passage too
    assert all(n >= 420 and runs == 1 for doc, (n, runs) in found.items() if doc < 1500)
    assert all(found[doc] == (0, 0) for doc in range(1500, 1510))


def test_every_labelled_text_shapes_the_language_model(spark):
    # each text has a pair of letters of its own, so one that is left out leaves no trace in the profile
    letters = "abcdefghijklmnopqrstuvwxyz"
    pairs = [a + b for a in letters[:12] for b in letters[12:]]
    rows = [(f"{p} " * 9, "aa") for p in pairs] + [("12 " + p[::-1] * 9, "bb") for p in pairs[:7]]
    docs = spark.createDataFrame([*rows, *rows[:50]], "text string, lang string")
    model = language.train(docs, per_language=10)
    for lang in ("aa", "bb"):
        texts = [t for t, label in rows if label == lang]
        usual = language._frequencies(pa.array(texts)).mean(0)
        rarity = np.log(usual + 1e-6)
        np.testing.assert_allclose(model.profiles[lang], rarity - usual @ rarity, atol=0.01)


def test_the_pipeline_hands_long_texts_to_python_in_small_batches(spark, tmp_path, monkeypatch):
    texts = spark.range(100).select(F.col("id").alias("doc_id"), F.repeat(F.lit("ab "), F.lit(33_000)).alias("text"))
    texts.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(spark, docs, root):
        return docs.mapInArrow(lambda batches: (pa.record_batch([pa.array([b.num_rows])], names=["n"]) for b in batches), "n long")

    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", sizes)])
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    found = [row.n for row in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) == 100 and max(found) <= 30
    assert spark.conf.get(setting) == before
