"""Near-duplicate documents: an exact Jaccard join of word-shingle sets.

The universe of shingles is dealt into segments. Two similar sets differ in
few shingles, so that of enough segments of a set at least one is the same in
both (pigeonhole principle; Arasu et al. 2006, Deng et al. 2016). Segments by
which no other set can be met cost nothing, so a set is allotted the rarest
of its segments. A segment holds one shingle: then only the shingles that a
set lacks can spoil its segments, and half as many are needed as with larger
ones.

1. Each set shows a fixed part of its shingles, the lowest by hash. Sets that
   share too few of these with others have no partner. Most end here.
2. The shingles of the others are counted, and each set is allotted its
   rarest ones. Sets that meet there are candidates; every candidate pair is
   verified on the whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwise.llm.components import connected_components
from curbwise.llm.tables import stored
from curbwise.llm.words import shingle_set
from curbwise.session import ship_package

WIDTH = 5
PERCENT = 75
# Shown shingles that one task compares in memory.
_TASK_ENTRIES = 3_000_000
# Hashes by which a round looks for sets of other groups.
_MEETINGS = 12


def _shown(n: int) -> int:
    """How many of its n shingles a set shows: one more than it may lack in a partner, and an eighth."""
    return min(n, n * (100 - PERCENT) // 100 + 1 + n // 8)


def _least_shared(n: Column) -> Column:
    """How many of the shown shingles a set and its partners share at least; the smallest partner shows the fewest."""
    return F.floor(F.ceil(n * PERCENT / 100) / 8) + 1


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text, WIDTH) for text in batch.column("text").to_pylist()]
        sizes, keys = pa.array(map(len, sets), pa.int64()), pa.array((xxhash.xxh3_128_digest(s.tobytes()) for s in sets), pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, keys], ["doc_id", "n_shingles", "set_key"])


def _deal(parts: int):
    """Deals the shown shingles of whole batches out to ``parts`` tasks, packed; equal sets are shown once per task."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shown: set[bytes] = set()
        for batch in batches:
            found, owners = [], []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                shingles = shingle_set(text, WIDTH)
                if not len(shingles) or doc_id is None or (key := xxhash.xxh3_128_digest(shingles.tobytes())) in shown:
                    continue
                if len(shown) >= 1_000_000:
                    shown.clear()
                shown.add(key)
                found.append(shingles[: _shown(len(shingles))])
                owners.append(np.full(len(found[-1]), doc_id, np.int64))
            if not found:
                continue
            sig, doc = np.concatenate(found), np.concatenate(owners)
            order = np.argsort(sig)
            sig, doc = sig[order], doc[order]
            cuts = np.searchsorted(sig, np.array([(p << 64) // parts for p in range(1, parts)], np.uint64))
            packed = [_pack(s, d) for s, d in zip(np.split(sig, cuts), np.split(doc, cuts))]
            yield pa.RecordBatch.from_arrays([pa.array(range(parts), pa.int32()), pa.array(packed, pa.binary())], ["part", "packed"])

    return deal


def _pack(sig: np.ndarray, doc: np.ndarray) -> bytes:
    """Both columns byte plane by byte plane, which compresses well."""
    return np.concatenate((sig.view(np.uint8).reshape(-1, 8), doc.view(np.uint8).reshape(-1, 8)), axis=1).T.tobytes()


def _unpack(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    planes = np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(16, -1).T)
    return planes[:, :8].copy().view(np.uint64).ravel(), planes[:, 8:].copy().view(np.int64).ravel()


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The (shingle, document) entries whose shingle two or more documents show.

    Keeps one entry for each shingle in memory, so that shingles of very many
    documents pass through.
    """
    sig, doc, told = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, bool)
    waiting, n = [], 0

    def merge():
        s = np.concatenate([sig, *(w[0] for w in waiting)])
        d = np.concatenate([doc, *(w[1] for w in waiting)])
        t = np.concatenate([told, np.zeros(len(s) - len(sig), bool)])
        order = np.argsort(s, kind="stable")
        s, d, t = s[order], d[order], t[order]
        first = np.concatenate(([True], s[1:] != s[:-1])) if len(s) else np.empty(0, bool)
        last = np.concatenate((first[1:], [True])) if len(s) else first
        several = ~(first & last)
        out = several & ~t
        found = pa.RecordBatch.from_arrays([pa.array(s[out].view(np.int64)), pa.array(d[out])], ["shingle", "doc_id"])
        return s[first], d[first], (t | several)[first], found

    for batch in batches:
        for data in batch.column("packed"):
            waiting.append(_unpack(data.as_buffer()))
            n += len(waiting[-1][0])
            if n >= max(len(sig), _TASK_ENTRIES):
                sig, doc, told, found = merge()
                waiting, n = [], 0
                yield found
    yield merge()[3]


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(text, WIDTH).tobytes() for text in batch.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())], ["node", "shingles"])


def _unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per shingle of each set."""
    for batch in batches:
        for node, data in zip(batch.column("node").to_pylist(), batch.column("shingles")):
            shingles = np.frombuffer(data.as_buffer(), np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(shingles), node)), pa.array(shingles)], ["node", "shingle"])


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        good = []
        for a, b in zip(batch.column("of_u"), batch.column("of_v")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = len(a) + len(b) - len(np.union1d(a, b))
            good.append(100 * both >= PERCENT * (len(a) + len(b) - both))
        yield pa.RecordBatch.from_arrays([batch.column("u"), batch.column("v")], ["u", "v"]).filter(pa.array(good, pa.bool_()))


def _links(pairs: DataFrame, sets: DataFrame, name: str) -> DataFrame:
    """The pairs (u, v) whose sets are similar enough."""
    of = lambda end: sets.select(F.col("node").alias(end), F.col("shingles").alias(f"of_{end}"))
    return stored(pairs.join(of("u"), "u").join(of("v"), "v").mapInArrow(_verify, "u long, v long"), name)


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs`` (doc_id, text).

    Documents are linked when their sets of five-word shingles, A-Z in lower
    case, have a Jaccard similarity of at least 0.75. component_id is the
    smallest doc_id reachable by links. A text with one to four words is one
    shingle. Documents without words, null texts included, are linked with
    nothing, nor are rows without a doc_id. Rows that repeat a doc_id count
    as one document, linked by any of their texts. Other columns are ignored.

    Equal sets are first joined to one class, its smallest doc_id. Each class
    is then compared with the one that most others seem copied from, and, as
    long as that pays, with a few more of other groups. Last come all
    candidate pairs that aren't connected yet. So a large group of copies
    costs a few pairs per document, and no link between groups is missed.
    """
    ship_package(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    described = stored(texts.mapInArrow(_describe, "doc_id long, n_shingles long, set_key binary"), "shingle_sets")
    filled = described.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = filled.groupBy("set_key").agg(F.min("doc_id").alias("node"))
    member = stored(filled.join(classes, "set_key").select("doc_id", "node", "n_shingles"), "classes")

    sets = stored(_promising_sets(texts, member), "sets")
    allotted = stored(_allotted(sets), "allotted_shingles")
    one = member.groupBy("doc_id").agg(F.min("node").alias("v"))
    tried = stored(_first_pairs(allotted), "first_pairs")
    found = _links(tried, sets, "first_links").union(member.join(one, "doc_id").where("node <> v").select("node", "v"))
    groups = sets.select("node").distinct().join(connected_components(found), "node", "full")
    groups = stored(groups.select("node", F.coalesce("component", "node").alias("component")), "groups")
    for seed in count():
        pairs = _next_pairs(_unconnected(allotted, groups), tried, seed)
        links = _links(pairs, sets, "next_links")
        groups, tried = _joined(groups, links), tried.union(pairs)
        # Another round pays while some of its pairs are similar; the rest is found below in any case.
        if 100 * links.count() <= pairs.count():
            break
    groups = _joined(groups, _links(_other_pairs(_unconnected(allotted, groups)), sets, "other_links"))

    of = member.join(groups, "node", "left").groupBy("doc_id").agg(F.min(F.coalesce("component", "node")).alias("component_id"))
    return described.select("doc_id", "n_shingles").join(of, "doc_id", "left").withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _promising_sets(texts: DataFrame, member: DataFrame) -> DataFrame:
    """(node, shingles) of the classes that share enough of their shown shingles with other classes."""
    total = member.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    parts = max(int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")), _shown(total) // _TASK_ENTRIES + 1)
    dealt = texts.mapInArrow(_deal(parts), "part int, packed binary").repartition(parts, "part")
    entries = dealt.mapInArrow(_shared, "shingle long, doc_id long").join(member, "doc_id").select("shingle", "node", "n_shingles").distinct()
    entries = stored(entries, "shown_shingles")
    several = entries.groupBy("shingle").agg(F.count("*").alias("n")).where("n > 1").select("shingle")
    shared = entries.join(several, "shingle", "left_semi").groupBy("node").agg(F.count("*").alias("n"), F.max("n_shingles").alias("size"))
    nodes = shared.where(F.col("n") >= _least_shared(F.col("size"))).select("node")
    return texts.join(nodes, texts["doc_id"] == nodes["node"], "left_semi").mapInArrow(_sets, "node long, shingles binary").distinct()


def _allotted(sets: DataFrame) -> DataFrame:
    """(shingle, node, size, place, weight): the rarest shingles of each set, as many as it may lack in a partner and one.

    ``place`` counts the set's shingles from the rarest on. Shingles of one
    set only come first and are left out. ``weight`` is how often the set's
    shingles are shared on average: the text that others were copied from
    has the highest.
    """
    rows = sets.mapInArrow(_unfold, "node long, shingle long").distinct()
    cost = rows.groupBy("shingle").agg(F.count("*").alias("cost")).where("cost > 1")
    whole = Window.partitionBy("node")
    size = sets.groupBy("node").agg(F.max(F.octet_length("shingles") / 8).cast("long").alias("size"))
    ranked = rows.join(cost, "shingle").join(size, "node").select(
        "shingle",
        "node",
        "size",
        (F.col("size") - F.count("*").over(whole) + F.row_number().over(whole.orderBy("cost", "shingle"))).alias("place"),
        (F.sum("cost").over(whole) / F.col("size")).alias("weight"),
    )
    return ranked.where(F.col("place") <= F.floor(F.col("size") * (100 - PERCENT) / 100) + 1)


def _first_pairs(allotted: DataFrame) -> DataFrame:
    """Each set with the weightiest one that it meets."""
    heaviest = F.max(F.struct("weight", (-F.col("node")).alias("v")))
    leads = allotted.groupBy("shingle").agg(heaviest.alias("lead"))
    best = allotted.join(leads, "shingle").groupBy(F.col("node").alias("u")).agg(F.max("lead").alias("lead"))
    return best.select("u", (-F.col("lead.v")).alias("v")).where("u <> v")


def _unconnected(allotted: DataFrame, groups: DataFrame) -> DataFrame:
    """The allotted shingles by which sets of different groups meet, with each set's group."""
    labelled = allotted.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = labelled.groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b").select("shingle")
    return stored(labelled.join(split, "shingle", "left_semi"), "unconnected")


def _next_pairs(apart: DataFrame, tried: DataFrame, seed: int) -> DataFrame:
    """Sets with up to three of other groups that they haven't been compared with.

    Similar sets often have the same lowest shingle by a hash. Of the sets with
    the same one, those outside the largest group meet its weightiest set. So a
    large group is met by what may belong to it, and its own sets cost nothing.
    Those met by most hashes count.
    """
    lowest = [F.min(F.xxhash64("shingle", F.lit(seed * _MEETINGS + k))) for k in range(_MEETINGS)]
    rows = apart.groupBy("node", "component", "weight").agg(F.array(*lowest).alias("lowest"))
    rows = rows.select("node", "component", "weight", F.posexplode("lowest").alias("hash", "low"))
    heaviest = F.max(F.struct("weight", (-F.col("node")).alias("v"))).alias("heaviest")
    sides = rows.groupBy("hash", "low", "component").agg(F.count("*").alias("n"), heaviest)
    largest = F.max(F.struct("n", "heaviest", F.col("component").alias("group"))).alias("largest")
    leads = sides.groupBy("hash", "low").agg(largest, F.count("*").alias("groups")).where("groups > 1")
    leads = leads.select("hash", "low", "largest.group", (-F.col("largest.heaviest.v")).alias("v"))
    meet = [rows[c] == leads[c] for c in ("hash", "low")] + [rows["component"] != leads["group"]]
    met = rows.join(leads, meet).groupBy(F.col("node").alias("u"), "v").agg(F.count("*").alias("n"))
    best = F.row_number().over(Window.partitionBy("u").orderBy(F.desc("n"), "v"))
    return stored(met.join(tried, ["u", "v"], "left_anti").withColumn("best", best).where("best <= 3").select("u", "v"), "next_pairs")


def _joined(groups: DataFrame, links: DataFrame) -> DataFrame:
    """The groups after ``links`` between some of them."""
    of = lambda end, out: groups.select(F.col("node").alias(end), F.col("component").alias(out))
    moved = connected_components(links.join(of("u", "a"), "u").join(of("v", "b"), "v").select(F.col("a").alias("u"), F.col("b").alias("v")))
    moved = moved.select(F.col("node").alias("component"), F.col("component").alias("now"))
    return stored(groups.join(moved, "component", "left").select("node", F.coalesce("now", "component").alias("component")), "groups")


def _other_pairs(apart: DataFrame) -> DataFrame:
    """All pairs of sets that aren't connected yet and can be similar by where in both they first meet."""
    small, large = apart.alias("s"), apart.alias("l")
    size, other = F.col("s.size"), F.col("l.size")
    common = F.ceil((size + other) * PERCENT / (100 + PERCENT))
    meet = (
        (F.col("s.shingle") == F.col("l.shingle"))
        & (F.col("s.component") != F.col("l.component"))
        & (size <= other)
        & (F.col("s.place") <= size - common + 1)
        & (F.col("l.place") <= other - common + 1)
    )
    # The smaller set lacks at most a seventh of its shingles in the larger one.
    few = F.col("place") <= F.floor(F.col("size") * (100 - PERCENT) / (100 + PERCENT)) + 1
    pairs = small.where(few).join(large, meet)
    return pairs.select(F.greatest("s.node", "l.node").alias("u"), F.least("s.node", "l.node").alias("v")).distinct()


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest doc_id, and all documents outside groups.

    Rows without a doc_id stay. Of rows that repeat a doc_id all stay.
    """
    groups = near_duplicate_groups(docs).where("component_id <> doc_id").select("doc_id").distinct()
    return docs.join(groups, "doc_id", "left_anti")
