"""The corpus jobs and the whole pipeline on a small data folder, against plain Python."""

import hashlib
import re
import zlib
from collections import Counter

import corpus_pipeline
from curbwise.llm import jobs, tiling, url_rules

from .test_text_rules import measures, spans


def table(spark, folder, name):
    return spark.read.parquet(f"{folder}/{name}.parquet")


def test_shards_are_even(spark, tiny_dir):
    texts = {r["doc_id"]: r["text"] for r in table(spark, tiny_dir, "documents").collect()}
    got = jobs.hilbert_shards_job(spark, tiny_dir).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(texts)
    for r in got:
        text = texts[r["doc_id"]]
        want = (1, None) if text is None else (len(text.encode()) + 1, zlib.crc32(text.encode()))
        assert (r["size"], r["text_crc32"], r["law"], r["grown_shard"]) == (*want, "rows", None)
    rows = Counter(r["shard"] for r in got)
    assert set(rows) == set(range(8)) and max(rows.values()) - min(rows.values()) <= 1
    assert {(r["shard"], r["slot"]) for r in got} == {(s, k) for s, n in rows.items() for k in range(n)}


def test_measures_and_identifiers(spark, tiny_dir):
    texts = {r["doc_id"]: r["text"] or "" for r in table(spark, tiny_dir, "documents").collect()}
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    judged = jobs.quality_rules_job(spark, tiny_dir).collect()
    assert {r["doc_id"]: tuple(r[n] for n in names) for r in judged} == {k: measures(t) for k, t in texts.items()}
    assert not any(r["kept"] and r["base_failed"] for r in judged)
    for r in jobs.personal_data_job(spark, tiny_dir).collect():
        want = spans(texts[r["doc_id"]])
        assert r["base_sha256"] == hashlib.sha256(want.encode()).hexdigest()
        assert [s for s in r["spans"].split(",") if not s.startswith("term")] == want.split(",")
        assert [r[f"n_{kind}"] for kind in ("email", "ip", "card", "phone")] == [want.count(kind) for kind in ("email", "ip", "card", "phone")]


def test_urls_follow_the_longest_rule(spark, tiny_dir):
    urls = {r["page_id"]: r["url"] for r in table(spark, tiny_dir, "pages").collect()}
    for r in jobs.url_verdicts_job(spark, tiny_dir).collect():
        found = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", urls[r["page_id"]] or "")
        host, path = (found[1].lower(), found[2]) if found else ("", "")
        fits = []
        for verdict, rule in jobs.URL_RULES:
            domain, slash, start = rule.partition("/")
            if f".{host}".endswith(f".{domain}") and path.startswith(slash + start):
                fits.append((len(rule), rule, verdict))
        assert (r["host"], r["path"], r["rule"]) == (host, path, max(fits)[1] if fits else None)
        assert not fits or r["verdict"] == max(fits)[2]


def test_links_are_decoded(spark):
    rows = [(1, "http://a.org/p", '<link rel="canonical" href="http://b.org/x?a=1&amp;b=2">'), (2, "http://b.org/x?a=1&b=2", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = url_rules.judge_urls(pages, url_rules.page_redirects(pages), [("block", "b.org/x")]).collect()
    assert {r["page_id"]: r["verdict"] for r in got} == {1: "block", 2: "block"}


def test_pipeline(spark, tiny_dir):
    docs = table(spark, tiny_dir, "documents")
    out = corpus_pipeline.run(spark, tiny_dir)
    assert set(docs.columns) < set(out.columns)
    rows = out.collect()
    assert rows and {r["doc_id"] for r in rows} <= {r["doc_id"] for r in docs.collect()}
    texts = {r["doc_id"]: r["text"] for r in rows}
    assert len(set(texts.values())) == len(texts)
    assert tiling.find_passages(out, table(spark, tiny_dir, "benchmark")).count() == 0
    assert max(Counter(r["doc_id"] for r in rows).values()) <= 3
