"""Source mix, Hilbert shards, benchmark passages, url rules, main text and training order on made-up rows."""

import base64
import os
import random
from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pyarrow as pa

from curbwise.llm import main_text, mixing, sharding, tiling, training_order, url_rules

SCHEMA = "doc_id long, text string, source string, lang string, n_chars long, size long"


def made_docs(n=400):
    rnd = random.Random(2)
    rows = []
    for k in range(n):
        source = rnd.choice(["big"] * 6 + ["a", "b", "ç", None])
        text = rnd.choice([None, "", "w " * rnd.randrange(1, 90), "w " * rnd.randrange(1, 90)])
        rows.append((k, text, source, rnd.choice(["en", "de", None]), len(text or "") if k % 9 else None, 1))
    return rows + rows[:5]


def test_mix_comes_near_its_targets(spark):
    rows = made_docs()
    got = mixing.mix_sources(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len((text or "").split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    targets, bound = {}, set()
    while True:  # shares what is left among the sources below their limit
        weight = sum(k % 3 + 1 for k, s in enumerate(order) if s not in bound)
        left = sum(sizes.values()) - sum(3 * sizes[s] for s in bound)
        targets = {s: 3 * sizes[s] if s in bound else left * (k % 3 + 1) / weight for k, s in enumerate(order)}
        if not (over := {s for s in order if targets[s] > 3 * sizes[s] + 1e-6}):
            break
        bound |= over
    taken = defaultdict(int)
    for r in got:
        assert abs(r["target"] - targets[r["source"]]) < 1e-3 and r["source_size"] == sizes[r["source"]]
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 6 for s in order)
    assert mixing.mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0


def test_small_sources_keep_their_share_beside_a_large_one(spark):
    words = spark.range(2000).selectExpr("id AS doc_id", "repeat('w ', 2000) AS text", "'big' AS source")
    few = spark.range(120).selectExpr("id + 5000 AS doc_id", "'one two three' AS text", "concat('s', id % 12) AS source")
    got = mixing.mix_sources(words.union(few)).groupBy("source", "target", "source_size").agg({"taken": "sum", "slot": "min"}).collect()
    assert len(got) == 13
    for r in got:
        assert abs(r["sum(taken)"] - r["target"]) <= 0.5 and r["min(slot)"] is not None
        assert r["source"] == "big" or r["target"] == 3 * r["source_size"] == 90


def test_hilbert_curve_visits_neighbours(spark):
    cells = spark.createDataFrame(list(product(range(8), repeat=3)), "x long, y long, z long")
    index = sharding.hilbert_index([cells["x"], cells["y"], cells["z"]], 3)
    path = [r[:3] for r in sorted(cells.select("x", "y", "z", index.alias("i")).collect(), key=lambda r: r["i"])]
    assert all(sum(abs(p - q) for p, q in zip(a, b)) == 1 for a, b in zip(path, path[1:]))


def test_shards_are_even_and_gapless(spark):
    docs = spark.createDataFrame(made_docs(), SCHEMA)
    got = sharding.hilbert_shards(docs, ["lang", "source", "n_chars"], shards=7, ties=["doc_id"]).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r["shard"]].append(r["slot"])
    assert len(got) == 405 and sorted(slots) == list(range(7))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values()) and {len(s) for s in slots.values()} <= {57, 58}
    assert sharding.hilbert_shards(spark.createDataFrame([], SCHEMA), ["lang"]).count() == 0


def test_texts_with_a_common_start_get_levels_of_their_own(spark):
    docs = spark.createDataFrame([(k, f"https://site{k % 8}.org") for k in range(800)], "doc_id long, source string")
    got = sharding.hilbert_shards(docs, ["source"], shards=8, ties=["doc_id"]).select("source", "shard").distinct().collect()
    assert sorted(got) == [(f"https://site{k}.org", k) for k in range(8)]


def test_reordered_passages_are_found(spark):
    rnd = random.Random(4)
    words = [" ".join("".join(rnd.choice("abcdefgh") for _ in range(5)) for _ in range(12)) for _ in range(9)]
    benchmark = [(1, f"{words[0]} {words[1]}, {words[2]}"), (2, words[3]), (3, "too short"), (4, None)]
    docs = [(1, f"{words[5]} {words[2].upper()}. {words[6]} {words[0]} {words[7]} {words[1]}"), (2, f"{words[0]} {words[8]}"), (3, None), (4, ""), (5, f"{words[3]} " * 200)]
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    benchmark = spark.createDataFrame(benchmark, "item_id long, text string")
    found = tiling.find_passages(docs, benchmark).collect()
    assert sorted((r["doc_id"], r["item_id"], r["words"], r["tiles"]) for r in found) == [(1, 1, 36, 3), (5, 2, 12, 1)]
    assert sorted(r[0] for r in tiling.drop_contaminated(docs, benchmark).collect()) == [2, 3, 4]
    assert tiling.find_passages(docs, benchmark.limit(0)).count() == 0


def test_aliases_share_a_block(spark):
    urls = ["http://bad.example.com/x?utm_source=a", "https://www.other.net/y/", "http://m.other.net/y#top", "http://free.org/z", None, "no url", "http://third.net/q"]
    html = ["", '<head><link href="http://bad.example.com/x" rel="canonical">', None, '<meta http-equiv="refresh" content="0; url=http://bad.example.com/x">', "", "", "canonical"]
    pages = spark.createDataFrame(list(zip(range(7), urls, html)), "page_id long, url string, html string")
    edges = url_rules.page_redirects(pages)
    verdicts = lambda rules: [r["verdict"] for r in sorted(url_rules.judge_urls(pages, edges, rules).collect(), key=lambda r: r["page_id"])]
    assert verdicts([("block", "example.com/x")]) == ["block", "block", "block", "block", "allow", "allow", "allow"]
    assert verdicts([("block", "example.com/x"), ("allow", "org/")]) == ["block", "allow", "allow", "allow", "allow", "allow", "allow"]


def test_aliases_outside_the_table_count(spark):
    links = ["http://bad.example.com/x", "../x", "x?a=http://c.d/", "./../x/.", "/x", "?q", "x", "#x", "mailto:x@y.z"]
    urls = ["http://a.org/p", "http://b.org/s/t/u", "http://c.org/s/t", "http://d.org/s/t", "http://e.org/s", "http://f.org/s?r", "http://g.org", "http://h.org/s#t", "http://i.org/s"]
    pages = spark.createDataFrame([(k, u, f'<link rel="canonical" href="{x}">') for k, (u, x) in enumerate(zip(urls, links))], "page_id long, url string, html string")
    edges = url_rules.page_redirects(pages)
    want = ["http://bad.example.com/x", "http://b.org/s/x", "http://c.org/s/x?a=http://c.d/", "http://d.org/x/", "http://e.org/x", "http://f.org/s?q", "http://g.org/x", "http://h.org/s#t"]
    assert {(r["source"], r["target"]) for r in edges.collect()} == set(zip(urls, want))
    rules = [("block", "example.com/x"), ("block", "b.org/s/x"), ("block", "g.org/x")]
    assert {r["page_id"] for r in url_rules.judge_urls(pages, edges, rules).where("verdict = 'block'").collect()} == {0, 1, 6}


PAGE = """<html><head><title>T {k}</title><script>var t="</p>";</script></head><body><nav><ul><li><a href="/a">Menu {k}</a></li></ul></nav>
<div class="ad">Buy &amp; save</div><article><h1>Head&nbsp;{k}</h1><p><b>First   one.<br><p>Second &lt;b&gt;
line, a little longer than the first one was.</p></article><footer>&copy; site</footer>"""


def test_main_text_of_unseen_pages(spark):
    rows = [(k, f"u{k}", PAGE.format(k=k), 1) for k in range(40)] + [(90, None, None, 1), (91, "", "", 1), (92, "", "<p>" * 3000, 1)]
    got = {r["page_id"]: r["text"] for r in main_text.main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text long"), sample=10).collect()}
    want = "Head {}\nFirst one.\nSecond <b> line, a little longer than the first one was."
    assert got == {k: want.format(k) for k in range(40)} | {90: "", 91: "", 92: ""}


def test_main_text_of_pages_whose_markup_tells_nothing():
    rnd = random.Random(4)
    say = lambda n: " ".join("".join(rnd.choice("abcdefghij") for _ in range(5)) for _ in range(n))
    right = total = 0

    def page(outer, other):
        main = [f"{say(rnd.randrange(12, 40))}." for _ in range(rnd.randrange(2, 7))]
        menu = "".join(f"<li><a href='/'>{say(1)}</a></li>" for _ in range(4))
        text = "".join(f"<p>{x}</p>" for x in main)
        return f"<body><{other}><ul>{menu}</ul></{other}><{outer}>{text}</{outer}><{other}>{say(3)} | {say(1)}</{other}></body>", main

    field = main_text.train([page("article", "footer")[0] for _ in range(40)])
    for _ in range(40):
        html, main = page("div", "div")
        found = main_text.blocks(html)
        labels = field.decode(main_text.features(found))
        right += sum((text in main) == bool(label) for (_, text, _), label in zip(found, labels))
        total += len(found)
    assert right >= 0.95 * total


def test_deep_nesting_takes_no_more_memory():
    found = main_text.blocks("".join(f"<div class=a>{k}" for k in range(20000)))
    assert [text for _, text, _ in found] == [str(k) for k in range(20000)]
    assert len({id(element.marks) for element, _, _ in found}) == 1


def test_a_head_left_open_ends_where_the_body_starts():
    head = '<html><head><title>T</title><noscript><img src="x"></noscript><style>p {}</style><meta name="a">'
    texts = lambda html: [text for _, text, _ in main_text.blocks(html)]
    for start in ("<body>", "", "</head><body>", "<noscript><body>"):
        assert texts(f"{head}{start}<p>One.<p>Two.") == ["One.", "Two."]
    assert texts(f"{head}One <b>and</b> two.<title>U</title>") == ["One and two."]
    assert texts(f"{head}<a href='/'>One</a>") == ["One"]


def test_training_order_round_trip(spark, tmp_path):
    for size in (1, 2, 5, 64, 1000):
        assert sorted(training_order.permuted(np.arange(size), size, "k").tolist()) == list(range(size))
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    texts = ["Hello  world, it's 3 o'clock.\n\n  Ünï 😀", None, "", "plain words only", "x" * 3000] + [f"text number {k} of many" for k in range(60)]
    source = str(tmp_path / "docs")
    spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1).write.parquet(source)
    shards = training_order.write_training_order(spark.read.parquet(source), ranks, length=16, per_shard=10, folder=f"file://{tmp_path}/out").collect()
    data = b"".join((tmp_path / "out" / s["file"]).read_bytes() for s in sorted(shards, key=lambda s: s["shard"]))
    records = np.frombuffer(data, np.uint16).reshape(-1, 16)
    assert sum(s["sequences"] for s in shards) == len(records)
    ids = records[training_order.permuted(np.arange(len(records)), len(records), "order")].ravel()
    table = dict(line.split() for line in ranks.splitlines())
    token = {int(rank): base64.b64decode(t) for t, rank in table.items()} | {len(table): b""}
    assert b"".join(map(token.__getitem__, ids.tolist())).decode() == "".join(t for t in texts if t)
    few = training_order.write_training_order(spark.read.parquet(source), ranks, length=16, per_shard=10, max_tasks=2)
    assert sorted((s["shard"], s["sha256"]) for s in few.collect()) == sorted((s["shard"], s["sha256"]) for s in shards)


def test_words_encoded_once_give_the_tokens_of_whole_texts():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encoder = training_order.Encoder(file.read())
    rnd = random.Random(4)
    texts = ["".join(rnd.choices(["a", "It's", "x1", " ", " ", "\n", "\xa0", "\x1c", "😀", "é", ".", "'s"], k=rnd.randrange(12))) for _ in range(2000)]
    order, ids, sizes = encoder.pieces(pa.array([*texts, None]))
    starts = np.cumsum(sizes) - sizes
    got = [i for piece in order for i in ids[starts[piece] : starts[piece] + sizes[piece]].tolist()]
    assert got == [i for t in texts if t for i in (*encoder.encode(t), encoder.end)]
