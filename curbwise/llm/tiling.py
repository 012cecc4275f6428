"""Benchmark passages in documents, found by greedy string tiling.

After Wise (1993): the longest common runs of words are marked first, runs
never overlap, and what they cover of the passage counts. A passage whose
parts are in another order is covered all the same.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwise.llm.tables import stored
from curbwise.llm.words import window_hashes, word_hashes
from curbwise.session import ship_package

# Words of passages that one pass over the documents looks for.
_BLOCK_WORDS = 2_000_000
_NO_WORD = re.compile(r"[^\w\s]+")


def plain(text: str | None) -> bytes:
    """Lower case without punctuation."""
    return _NO_WORD.sub("", (text or "").lower()).encode()


def tiles(a: np.ndarray, b: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """Greedy tiling of two word sequences: (place in a, place in b, length), the longest runs first.

    Each round looks for matches of some length, by the hashes of all windows
    of that length, lets them grow to the right as far as unmarked words
    agree, and marks them. The length halves, down to ``least``, when a round
    finds none.
    """
    free_a, free_b = np.ones(len(a), bool), np.ones(len(b), bool)
    out = []
    length = max(least, min(len(a), len(b)))
    while True:
        starts = defaultdict(list)
        for j, h in enumerate(window_hashes(b, length).tolist()):
            starts[h].append(j)
        found = []
        for i, h in enumerate(window_hashes(a, length).tolist()):
            for j in starts.get(h, ()):
                n = 0
                while i + n < len(a) and j + n < len(b) and a[i + n] == b[j + n] and free_a[i + n] and free_b[j + n]:
                    n += 1
                if n >= length:
                    found.append((-n, i, j))
        for n, i, j in sorted(found):
            if free_a[i : i - n].all() and free_b[j : j - n].all():
                free_a[i : i - n] = free_b[j : j - n] = False
                out.append((i, j, -n))
        if not found and length == least:
            return out
        if not found:
            length = max(least, length // 2)


def _search(items: list[tuple[int, np.ndarray]], least: int, min_covered: float):
    """Tiles every document with the passages that it shares a window of ``least`` words with."""
    seeds = np.concatenate([window_hashes(h, least) for _, h in items])
    owner = np.repeat(np.arange(len(items)), [max(0, len(h) - least + 1) for _, h in items])
    order = np.argsort(seeds, kind="stable")
    seeds, owner = seeds[order], owner[order]
    # Most windows are in no passage; a table of the hashes' first 22 bits rules them out quickly.
    known = np.zeros(1 << 22, bool)
    known[seeds >> np.uint64(42)] = True

    def candidates(words: np.ndarray) -> Iterator[int]:
        windows = window_hashes(words, least)
        windows = np.unique(windows[known[windows >> np.uint64(42)]])
        low, high = np.searchsorted(seeds, windows), np.searchsorted(seeds, windows, "right")
        hits = np.concatenate([np.unique(owner[a:b]) for a, b in zip(low, high) if b > a] or [np.empty(0, np.int64)])
        # Each shared window covers at most its own words.
        shared = np.bincount(hits, minlength=len(items)) if len(hits) else hits
        return (k for k in np.flatnonzero(shared) if len(items[k][1]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                words = word_hashes(plain(text))
                for k in candidates(words):
                    item, passage = items[k]
                    near = _around(words, passage, least)
                    runs = tiles(passage, near, least)
                    covered = sum(n for _, _, n in runs)
                    if covered >= min_covered * len(passage):
                        rows.append((doc_id, item, covered, len(runs), covered / len(passage)))
            columns = list(zip(*rows)) or [[]] * 5
            types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "words", "tiles", "covered"])

    return search


def _around(words: np.ndarray, passage: np.ndarray, least: int) -> np.ndarray:
    """The document's words that lie in a window shared with the passage; a 0 stands for each gap."""
    hit = np.isin(window_hashes(words, least), window_hashes(passage, least))
    keep = np.zeros(len(words) + 1, np.int64)
    keep[np.flatnonzero(hit)] += 1
    keep[np.flatnonzero(hit) + least] -= 1
    inside = np.cumsum(keep)[:-1] > 0
    out = np.where(inside, words, np.uint64(0))
    return out[inside | np.concatenate(([False], inside[:-1]))]


def find_passages(docs: DataFrame, benchmark: DataFrame, least: int = 5, min_covered: float = 0.6) -> DataFrame:
    """(doc_id, item_id, words, tiles, covered) for each document that holds most of a benchmark passage.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. Runs of at
    least ``least`` common words count, without regard to case and
    punctuation; ``covered`` is their share of the passage and at least
    ``min_covered``. A passage with fewer than ``least`` words, or none, is
    never found, nor is anything in a null text. Repeated rows give repeated
    results. The passages are the query: they go to the tasks in blocks of
    bounded size, and each block meets all documents.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = docs.select("doc_id", "text")
    schema = "doc_id long, item_id long, words long, tiles long, covered double"
    found, block, size = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), "text").toLocalIterator():
        h = word_hashes(plain(row[1]))
        if len(h) >= least:
            block.append((row[0], h))
            size += len(h)
        if size >= _BLOCK_WORDS:
            found.append(stored(asked.mapInArrow(_search(block, least, min_covered), schema), "passages"))
            block, size = [], 0
    if block:
        found.append(asked.mapInArrow(_search(block, least, min_covered), schema))
    out = spark.createDataFrame([], schema) if not found else found[0]
    for more in found[1:]:
        out = out.union(more)
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **limits: float) -> DataFrame:
    """The documents that hold no benchmark passage. Takes the options of :func:`find_passages`."""
    bad = stored(find_passages(docs, benchmark, **limits).select("doc_id").distinct(), "contaminated")
    return docs.join(bad, "doc_id", "left_anti")
