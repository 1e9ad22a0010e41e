"""Clusters, token counts and phrases of small tables, against plain versions."""

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from marketlake.llm import clusters, collocations, token_counts


def rows(df):
    return [tuple(r) for r in df.collect()]


def plain_clusters(vectors, k, rounds, seed):
    order = lambda r: hashlib.sha256(f"{seed}:{r[0]}".encode()).hexdigest()
    kept = sorted(((i, [math.floor(256 * c) for c in v]) for i, v in vectors), key=order)
    x = np.array([v for _, v in kept])
    centroids = x[:k].copy()
    for step in range(rounds + 1):
        far = ((x[:, None] - centroids) ** 2).sum(2)
        own = far.argmin(1)
        for c in set(own.tolist()) if step < rounds else ():
            centroids[c] = [int(s) // int((own == c).sum()) for s in x[own == c].sum(0)]
    near = far.min(1)
    digest = lambda c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest()
    return sorted((i, int(c), int(d), int(near[own == c].sum()), int(near.sum()), digest(c)) for (i, _), c, d in zip(kept, own, near))


@pytest.mark.parametrize("k", [1, 3, 7, 400])
def test_clusters_equal_those_without_pivots(spark, k):
    draw = random.Random(k)
    centres = [[draw.gauss(0, 1) for _ in range(4)] for _ in range(5)]
    vectors = [(i, [c + draw.gauss(0, 0.2) for c in draw.choice(centres)]) for i in range(200)]
    vectors += [(i, vectors[0][1]) for i in range(200, 260)]  # many equal vectors
    odd = [(900, None), (901, [1.0]), (902, [1.0, 2.0, float("nan"), 0.0]), (903, [1.0, None, 2.0, 0.0]), (904, [float("inf")] * 4)]
    table = spark.createDataFrame([(*r, "x") for r in vectors + odd], "vec_id long, embedding array<double>, distance string").repartition(3)
    assert sorted(rows(clusters.cluster_report(table, k, 3, seed=2, size=4))) == plain_clusters(vectors, k, 3, 2)


def test_clusters_of_equal_vectors_and_of_none(spark):
    same = spark.createDataFrame([(i, [0.5, -0.5]) for i in range(9)], "vec_id long, embedding array<float>")
    assert {r[1:5] for r in rows(clusters.cluster_report(same, 3, 2, size=2))} == {(0, 0, 0, 0)}
    assert rows(clusters.cluster_report(same.limit(0), 3, 2, size=2)) == []


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.mark.parametrize("common", [1, token_counts.COMMON])
def test_token_counts_equal_those_of_the_tokenizer(spark, definition, common, monkeypatch):
    monkeypatch.setattr(token_counts, "COMMON", common)
    draw = random.Random(3)
    parts = ["a", "s", "'s", "'", "'ll", "'re", "n't", " ", "  ", "\n", "\t", "12", "-", ".", "é", "中", " ", "😀", "\x1c", "<|endoftext|>", "Ᲊ", " the"]
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(2000)] + [None, "", "z" * 50_000, "<|endoftext|>  x"]
    docs = [(i % 1500, t, 1) for i, t in enumerate(texts)] + [(None, "the end", 1)] * 2
    found = token_counts.count_tokens(spark.createDataFrame(docs, "doc_id long, text string, n_tokens int").repartition(3), definition)
    tokenizer = Tokenizer.from_str(definition)
    library = {t: len(tokenizer.encode(t, add_special_tokens=False)) for t in {t or "" for _, t, _ in docs}}
    assert Counter(rows(found)) == Counter((i, len((t or "").encode()), library[t or ""]) for i, t, _ in docs)
    assert rows(token_counts.count_tokens(found.selectExpr("doc_id", "'' AS text").limit(0), definition)) == []


def plain_phrases(docs, least, longest, share, best):
    counts, total, out = defaultdict(Counter), Counter(), []
    for text, lang in docs:
        lang = "und" if lang is None else lang
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if a >= least and len(p) > 1}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and 100 * a >= share * f[p[i:j]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, cut = min((1000 * a * total[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, total[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


@pytest.mark.parametrize("least, longest, share, best", [(3, 5, 100, 2000), (2, 3, 60, 7)])
def test_phrases_equal_plain_counts(spark, least, longest, share, best):
    draw = random.Random(least)
    # words that are also names of languages, repeated words, and separators of every kind
    words, marks = ["de", "en", "und", "The", "the", "cat", "sat", "é", "on it", "x"], [" ", " ", " ", "  ", "\t", ", ", ".", "\n", "\r\n", "\v"]
    text = lambda: "".join(draw.choice(words) + draw.choice(marks) for _ in range(draw.randint(0, 60)))
    docs = [(text(), draw.choice(["de", "en", "und", None])) for _ in range(150)] + [("und und und und und und und", "de")] * 5 + [(None, "en"), ("", None), ("Only.", "xx")]
    table = spark.createDataFrame([(*r, 1) for r in docs], "text string, lang string, rank int").repartition(3)
    assert sorted(rows(collocations.collocations(table, least, longest, share, best))) == plain_phrases(docs, least, longest, share, best)
    assert rows(collocations.collocations(table.limit(0))) == []
