"""Text operators against plain versions of what they promise, at the settings of their queries, and
models on texts that they haven't learned from."""

import random
import re

from pyspark.sql import functions as F

from marketlake.llm import contamination, language, near_duplicates, personal_data, toxicity
from tests.llm.test_texts import prose, table


def luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def test_personal_data_equals_plain_patterns(spark):
    # invented scraps that look like addresses and numbers, glued together at random
    draw = random.Random(11)
    scraps = ["a.b@c.de", "@x.org", "x@y", "é", " ", "-", "+1 (499) 555-6503", "+", "4111 1111 1111 1111", "4111111111111112", "10.0.0.25", ".7", "999.1.1.1", "(", "\n", "12", "word"]
    texts = ["".join(draw.choices(scraps, k=draw.randint(0, 25))) for _ in range(1500)]
    digits = lambda s: re.sub("[^0-9]", "", s)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", lambda s: True),
        "ip": (r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+", lambda s: all(int(p) <= 255 for p in s.split("."))),
        "card": (r"[0-9](?:[ -]?[0-9])+", lambda s: 14 <= len(digits(s)) <= 19 and luhn(digits(s))),
        "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda s: 10 <= len(digits(s)) <= 15),
    }
    got = table(spark, list(enumerate(texts))).select("doc_id", personal_data.find("text").alias("found")).collect()
    assert len(got) == len(texts)
    for row in got:
        text = texts[row.doc_id]
        plain = {(kind, m.start(), m.end()) for kind, (pattern, valid) in rules.items() for m in re.finditer(pattern, text) if valid(m.group())}
        assert {(s.kind, s.start, s.end) for s in row.found if s.kind in rules} == plain, text


def test_near_duplicates_equal_a_comparison_of_all_pairs(spark):
    draw = random.Random(12)
    texts = [None, "", " \t", "one two", "ONE\ntwo", "one two three"]
    for seed in range(12):
        words = prose(seed, draw.choice([8, 30, 120])).split()
        for _ in range(8):  # copies with none to several words replaced
            copy = list(words)
            for _ in range(draw.randint(0, 1 + len(words) // 25)):
                copy[draw.randrange(len(copy))] = draw.choice(["new", "other"])
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 3]) for i in range(max(1, len(words) - 2))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    found = near_duplicates.group(table(spark, list(enumerate(texts))), shingle_words=3, similarity=85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert 20 < len(set(group)) < len(texts)


def test_leaks_equal_a_plain_search(spark):
    draw = random.Random(13)
    items = [prose(i, draw.choice([1, 3, 9, 10, 11, 40])) for i in range(30)] + ["", None]
    docs = [None, "", "..."]
    for i in range(80):
        words = prose(100 + i, 40).split()
        for _ in range(draw.randint(0, 3)):
            part = (draw.choice(items) or "").upper().split()
            start = draw.randrange(len(part) + 1)
            at = draw.randrange(len(words))
            words[at:at] = part[start : start + draw.randint(5, 30)]
        docs.append(draw.choice([" ", ", ", "-"]).join(words))
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    windows = {}
    for n, item in enumerate(items):
        words = split(item)
        for i in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(str(n))
    expected = {}
    for n, text in enumerate(docs):
        words, hit, found = split(text), set(), set()
        for i in range(len(words)):
            for size in range(1, 11):
                if i + size <= len(words) and tuple(words[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    found |= windows[tuple(words[i : i + size])]
        expected[n] = (len(words), len(hit), sorted(found))
    bench = table(spark, list(enumerate(items)), "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, list(r["items"])) for r in contamination.leaks(table(spark, list(enumerate(docs))), bench).collect()}
    assert got == expected and any(hits for _, hits, _ in expected.values())


def test_languages_of_unseen_texts(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang IS NOT NULL")
    unseen = F.crc32("text") % 4 == 2
    model = language.train(docs.where(~unseen))
    right, n = docs.where(unseen).agg(F.count_if(language.predict("text", model)["lang"] == F.col("lang")), F.count("text")).head()
    assert n > 100 and right >= 0.97 * n, (right, n)


def test_toxicity_of_unseen_texts(spark):
    # invented texts: a third of them hold one of three words that stand for toxic ones
    bad = ["rotten", "vile", "filthy"]
    rows = [(i, f"{prose(i, 20)} {bad[i % 9 // 3]} {prose(i + 5000, 20)}" if i % 3 == 0 else prose(i, 40), int(i % 3 == 0)) for i in range(1200)]
    docs = table(spark, rows, "doc_id long, text string, toxic int")
    model = toxicity.train(docs, docs.where("doc_id < 900"))
    unseen = docs.where("doc_id >= 900").select("toxic", (toxicity.score("text", model) >= toxicity.THRESHOLD).cast("int").alias("found")).collect()
    assert sum(r.toxic == r.found for r in unseen) >= 0.97 * len(unseen)
