"""Ranked search, languages and the importance draw against plain versions on made-up rows."""

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

from curbwise.llm import language_profiles, lexical_search, resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
DOCS = "doc_id long, text string, score string, rank int"


def plain_words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def made_texts(n, seed=3):
    """Texts over a skewed vocabulary, with copies, repeated rows, nulls, empty and long ones."""
    rnd = random.Random(seed)
    vocabulary = ["the", "of", "Île", "naïve", "x1"] + [f"w{k}" for k in range(60)]
    text = lambda size: "".join(rnd.choice(vocabulary[: rnd.choice([5, 20, 65])]) + rnd.choice([" ", ", ", "-", "\n"]) for _ in range(size))
    rows = [(7 * k % n, text(rnd.choice([1, 5, 30, 60]))) for k in range(n)]
    copy = text(25)
    rows += [(n + k, copy) for k in range(60)]
    rows += [(2 * n, None), (2 * n + 1, ""), (2 * n + 2, "?!"), (2 * n + 3, text(4000)), (2 * n + 4, "THE x1"), (-5, copy)]
    return [(i, t, "a column of the same name", 1) for i, t in rows + rows[:3]], copy


def plain_search(docs, items, k):
    sizes = [Counter(plain_words(text)) for _, text, *_ in docs]
    n_docs, n_words = sum(bool(c) for c in sizes), sum(c.total() for c in sizes)
    df = Counter(w for c in sizes for w in c)
    out = []
    for item, words in items.items():
        scores = []
        for (doc_id, *_), c in zip(docs, sizes):
            m = 10 + 90 * c.total() * n_docs // n_words
            weight = lambda w: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[w] + 1)))
            scores.append((-sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 8 * m)) for w in words if c[w]), doc_id))
        out += [(item, r, doc_id, -s) for r, (s, doc_id) in enumerate(sorted(scores)[:k], 1) if s < 0]
    return sorted(out, key=str)


def test_search_equals_scoring_all_documents(spark, monkeypatch):
    rows, copy = made_texts(500)
    queries = [(1, "The w3, w9 w17"), (2, copy), (3, "île Île NAÏVE"), (4, "the"), (5, "nowhere"), (6, None), (7, ""), (8, "w40"), (8, "w41"), (None, "x1 of")]
    docs, asked = spark.createDataFrame(rows, DOCS), spark.createDataFrame(queries, "item_id long, text string")
    items = {}
    for item, text in queries:
        items.setdefault(item, set()).update(plain_words(text))
    want = plain_search(rows, items, 10)
    assert sorted(map(tuple, lexical_search.search(docs, asked).collect()), key=str) == want
    monkeypatch.setattr(lexical_search, "_BLOCK_WORDS", 5)
    assert sorted(map(tuple, lexical_search.search(docs, asked).collect()), key=str) == want
    assert lexical_search.search(docs.limit(0), asked).count() == lexical_search.search(docs, asked.limit(0)).count() == 0


def test_index_splits_find_the_same_as_one_index(spark):
    import numpy as np

    rnd = np.random.default_rng(1)
    for n_docs in (1, 2, 50, 3000):
        held = rnd.random((n_docs, 12)) < rnd.random(12)
        impacts = held * rnd.integers(1, 40, (n_docs, 12))
        documents, words = np.nonzero(impacts)
        ids = np.arange(n_docs) * 3
        index = lexical_search.Index(ids, documents, words, impacts[documents, words])
        query = np.array([0, 3, 4, 11, 12])
        totals = impacts[:, query[:-1]].sum(1)
        want = sorted((-s, i) for s, i in zip(totals.tolist(), ids.tolist()) if s)[:10]
        scores, found = index.search(query, 10, (np.empty(0, np.int64), np.empty(0, np.int64)))
        assert [(-s, i) for s, i in zip(scores.tolist(), found.tolist())] == want


def test_languages_of_unseen_texts(spark):
    rnd = random.Random(5)
    endings = {"aa": ["ung", "keit", "lich", "schen"], "bb": ["tion", "ment", "eaux", "ère"], "cc": ["ция", "ский", "ный", "ого"]}
    text = lambda lang: " ".join(rnd.choice("bdfgmnprst") + rnd.choice(endings[lang]) for _ in range(40))
    rows = [(k, text(lang), lang) for k, lang in enumerate(rnd.choices(list(endings), k=300))]
    odd = [(900, None, "aa"), (901, "", "aa"), (902, "12 345 ?! ²", "bb"), (903, rows[0][1], None), (904, "x", "aa"), (905, rows[0][1] * 400, rows[0][2])]
    docs = spark.createDataFrame(rows + odd + rows[:2], "doc_id long, text string, lang string")
    profiles = language_profiles.learn_languages(docs.where("doc_id % 3 > 0"))
    assert list(profiles) == ["aa", "bb", "cc"]
    got = {r["doc_id"]: r for r in language_profiles.predict_languages(docs, profiles).collect()}
    assert len(got) == 306 and all(0 <= r["score"] <= 1 for r in got.values())
    assert all(got[k]["lang_pred"] == lang for k, _, lang in rows)
    assert {got[k]["lang_pred"] for k in (900, 901, 902)} == {"und"} and got[903]["lang_pred"] == got[905]["lang_pred"] == rows[0][2]
    none = language_profiles.learn_languages(docs.limit(0))
    assert none == {} and {r["lang_pred"] for r in language_profiles.predict_languages(docs, none).collect()} == {"und"}
    assert language_profiles.predict_languages(docs.limit(0), profiles).count() == 0


def test_long_texts_are_summed_in_steps(monkeypatch):
    texts = ["some words of a text " * 50, "short", None, "ünï çödé " * 30]
    whole = next(language_profiles.text_vectors(texts))
    monkeypatch.setattr(language_profiles, "_STEP_CHARS", 100)
    parts = [row for rows in language_profiles.text_vectors(texts) for row in rows]
    assert len(parts) == 4 and abs(whole - parts).max() < 1e-5


def plain_draw(docs, target, buckets=10000):
    def features(text):
        w = plain_words(text)
        return [crc32(f.encode()) % buckets for f in w + [f"{a} {b}" for a, b in zip(w, w[1:])]]

    s, t = Counter(), Counter()
    for _, text, *_ in docs:
        s.update(features(text))
    for text in target:
        t.update(features(text))
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (s.total() + buckets) / ((s[b] + 1) * (t.total() + buckets))))
    rows = []
    for doc_id, text, *_ in docs:
        found = features(text)
        weight = sum(map(gain, found)) // len(found) if found else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(plain_words(text)), len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    usable = sorted((r for r in rows if r[1] >= 20), key=lambda r: (-r[4], r[0]))
    for rank, r in enumerate(usable[: 25 * len(usable) // 100], 1):
        r[5] = rank
    return sorted(map(tuple, rows), key=str)


def test_draw_equals_a_plain_sort(spark):
    rows, copy = made_texts(400)
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    target = ["w1 w2 w3", copy, None, ""]
    asked = spark.createDataFrame([(t,) for t in target], "text string")
    ranks = resampling.importance_ranks(docs, asked)
    assert sorted(map(tuple, ranks.collect()), key=str) == plain_draw(rows, target)
    assert {r["doc_id"] for r in resampling.resampled(docs, asked).collect()} == {r[0] for r in plain_draw(rows, target) if r[5]}
    assert resampling.importance_ranks(docs.limit(0), asked).count() == 0
    assert resampling.importance_ranks(docs, asked.limit(0)).where("rank is not null").count() == sum(r[1] >= 20 for r in plain_draw(rows, [])) // 4


def test_radix_sort_of_any_longs(spark, monkeypatch):
    monkeypatch.setattr(resampling, "_BLOCK_BITS", 4)
    rnd = random.Random(9)
    values = [-(2**63), 2**63 - 1, 0, -1, 1] + [rnd.randrange(-(2**62), 2**62) for _ in range(40)]
    rows = [(rnd.choice([5, 5, 5, -3, 900_000]), rnd.choice(values)) for _ in range(300)]
    got = resampling.radix_ranked(spark.createDataFrame(rows, "a long, b long").repartition(3), ["a", "b"]).collect()
    assert [tuple(r)[:2] for r in sorted(got, key=lambda r: r["place"])] == sorted(rows)
    assert sorted(r["place"] for r in got) == list(range(300))
