"""Ranked search of texts by their words: the best documents for each of a set of queries.

Every posting list has a sparse table that answers which of its documents
between two places has the highest impact. The answers of a query's lists,
summed, bound every score in an interval of documents. The search opens the
most promising interval first, scores the document of highest impact in it,
and splits the interval there; it ends when no interval can hold a better
document than those found.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from curbwise.llm.tables import stored
from curbwise.llm.words import terms
from curbwise.session import ship_package

# Query words that one pass over the documents looks for.
_BLOCK_WORDS = 1_000_000
# Postings that a task indexes at a time.
_INDEX_POSTINGS = 1_000_000
# Intervals that a step opens at least.
_STEP = 32

_POSTINGS = "doc_id long, n long, terms array<int>, counts array<long>"
_HITS = "item int, doc_id long, score long"


def _count_terms(vocabulary: dict[bytes, int]):
    """For each document its number of words, and how often it has each word of the queries."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, found, counts = [], [0], [], []
            for text in batch.column("text").to_pylist():
                words = terms(text)
                sizes.append(len(words))
                n = Counter(map(vocabulary.get, words))
                n.pop(None, None)
                found.extend(n.keys())
                counts.extend(n.values())
                ends.append(len(found))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, t)) for x, t in ((found, pa.int32()), (counts, pa.int64()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "n", "terms", "counts"])

    return count


class Index:
    """Posting lists of some documents, by ascending doc_id, with range maxima of their impacts."""

    def __init__(self, ids: np.ndarray, documents: np.ndarray, words: np.ndarray, impacts: np.ndarray):
        """``ids``: ascending doc_ids; the other arrays have an entry per posting: place in ``ids``, term and impact."""
        self.ids, self.span = ids, len(ids) + 1
        keys = words.astype(np.int64) * self.span + documents
        order = np.argsort(keys)
        self.keys, self.documents, self.impacts = keys[order], documents[order], np.append(impacts[order], 0)
        lists = np.searchsorted(self.keys, np.unique(words).astype(np.int64) * self.span)
        longest = int(np.diff(np.append(lists, len(keys))).max(initial=1))
        # maxima[j][i]: the first place of the highest impact among the 2**j postings from i on.
        self.maxima = [np.arange(len(keys), dtype=np.int32)]
        while 2 ** len(self.maxima) <= longest:
            last, half = self.maxima[-1], 2 ** (len(self.maxima) - 1)
            a, b = last[:-half], last[half:]
            self.maxima.append(np.where(self.impacts[a] >= self.impacts[b], a, b))

    def highest(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Place of the highest impact in each range of one list; the place of a 0 for an empty range."""
        out = np.full(low.shape, len(self.keys), np.int64)
        level = np.frexp(np.maximum(high - low, 0))[1] - 1
        for j in np.unique(level[high > low]):
            at = (level == j) & (high > low)
            a, b = self.maxima[j][low[at]], self.maxima[j][high[at] - 2**j]
            out[at] = np.where(self.impacts[a] >= self.impacts[b], a, b)
        return out

    def search(self, words: np.ndarray, k: int, best: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` best (scores, doc_ids) for a query among ``best`` and these documents; equal scores by ascending doc_id."""
        heads = words.astype(np.int64) * self.span
        low, high = np.searchsorted(self.keys, heads)[None], np.searchsorted(self.keys, heads + self.span)[None]
        first, top = np.zeros(1, np.int64), self.highest(low, high)
        bound = self.impacts[top].sum(1)
        while True:
            scores, found = best
            # An interval that can only equal the last score helps if it has smaller ids.
            alive = bound > 0
            if len(scores) == k:
                alive &= (bound > scores[-1]) | ((bound == scores[-1]) & (self.ids[np.minimum(first, len(self.ids) - 1)] < found[-1]))
            if not alive.any():
                return best
            first, low, high, top, bound = (x[alive] for x in (first, low, high, top, bound))
            order = np.lexsort((first, -bound))
            now, later = np.split(order, [max(_STEP, len(order) // 4)])
            # The document of highest impact in each interval: its whole score, and the intervals on both sides of it.
            impacts = self.impacts[top[now]]
            split = self.documents[top[now, impacts.argmax(1)]]
            place = np.searchsorted(self.keys, heads + split[:, None])
            has = (place < high[now]) & (self.keys[np.minimum(place, len(self.keys) - 1)] == heads + split[:, None])
            scores = np.append(scores, np.where(has, self.impacts[place], 0).sum(1))
            found = np.append(found, self.ids[split])
            order = np.lexsort((found, -scores))[:k]
            best = scores[order], found[order]
            lows, highs = np.concatenate([low[now], place + has]), np.concatenate([place, high[now]])
            tops = self.highest(lows, highs)
            first = np.concatenate([first[later], first[now], split + 1])
            low, high, top = np.concatenate([low[later], lows]), np.concatenate([high[later], highs]), np.concatenate([top[later], tops])
            bound = np.concatenate([bound[later], self.impacts[tops].sum(1)])


def _best_documents(queries: list[np.ndarray], weights: np.ndarray, n_docs: int, n_words: int, k: int):
    """The best ``k`` documents of a task for each query."""

    def index(parts: list[pa.RecordBatch]) -> Index:
        table = pa.Table.from_batches(parts)
        ids = table["doc_id"].to_numpy()
        lengths = np.concatenate([np.diff(c.offsets.to_numpy()) for c in table["terms"].chunks])
        flat = lambda name: np.concatenate([c.flatten().to_numpy() for c in table[name].chunks])
        words, counts = flat("terms"), flat("counts")
        order = np.argsort(ids, kind="stable")
        place = np.empty(len(ids), np.int64)
        place[order] = np.arange(len(ids))
        damping = 10 + 90 * table["n"].to_numpy() * n_docs // n_words
        impacts = weights[words] * (1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(damping, lengths)))
        return Index(ids[order], np.repeat(place, lengths), words, impacts)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64))] * len(queries)
        parts, size = [], 0

        def use() -> None:
            found = index(parts)
            for item, words in enumerate(queries):
                best[item] = found.search(words, k, best[item])

        for batch in batches:
            parts.append(batch)
            size += len(batch.column("terms").flatten())
            if size >= _INDEX_POSTINGS:
                use()
                parts, size = [], 0
        if size:
            use()
        items = np.repeat(np.arange(len(queries), dtype=np.int32), [len(s) for s, _ in best])
        if len(items):
            scores, found = (np.concatenate(x) for x in zip(*best))
            yield pa.RecordBatch.from_arrays([pa.array(items), pa.array(found), pa.array(scores)], ["item", "doc_id", "score"])

    return search


def _search_block(docs: DataFrame, items: list[tuple[int | None, set[bytes]]], k: int) -> DataFrame | None:
    vocabulary = {w: n for n, w in enumerate(sorted(set().union(*(words for _, words in items))))}
    postings = stored(docs.select("doc_id", "text").mapInArrow(_count_terms(vocabulary), _POSTINGS), "postings")
    n_docs, n_words = postings.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    if not n_words:
        return None
    weights = np.zeros(len(vocabulary), np.int64)
    for word, holders in postings.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        weights[word] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders + 1)))
    queries = [np.array(sorted(vocabulary[w] for w in words), np.int64) for _, words in items]
    candidates = postings.where("doc_id is not null and size(terms) > 0")
    hits = candidates.mapInArrow(_best_documents(queries, weights, n_docs, n_words, k), _HITS)
    ranked = hits.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))).where(F.col("rank") <= k)
    names = docs.sparkSession.createDataFrame([(n, item) for n, (item, _) in enumerate(items)], "item int, item_id long")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` highest-scoring documents for each query, ranked from 1.

    ``docs`` has doc_id and text, ``queries`` item_id and text; other columns
    don't matter. A word counts by its rarity and, with diminishing returns, by
    its occurrences in the document, more so in short ones. Only scores above 0
    are results; equal ones rank by ascending doc_id. Null and empty texts
    match nothing. Queries with the same item_id, null included, are one query
    with the words of all. Repeated documents are ranked one by one; one
    without a doc_id counts in the statistics but is no result. The queries go
    to the tasks in blocks of bounded size, and each block meets all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    found, block, size = [], {}, 0
    asked = queries.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.collect_list("text").alias("texts"))
    for item, texts in asked.toLocalIterator():
        words = {w for text in texts for w in terms(text)}
        if words:
            block[item] = words
            size += len(words)
        if size >= _BLOCK_WORDS:
            found.append(_search_block(docs, list(block.items()), k))
            block, size = {}, 0
    if block:
        found.append(_search_block(docs, list(block.items()), k))
    out = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for hits in found:
        out = out if hits is None else out.union(hits)
    return out
