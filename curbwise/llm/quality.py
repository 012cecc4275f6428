"""Quality rules: text measures, and lines that recur across the documents of a host.

A line is boilerplate when many different documents of one host hold it in
many different places, or with much text of their own around it. Documents
that little is left of without such lines are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwise.llm.passages import independent_lines
from curbwise.llm.tables import stored
from curbwise.llm.words import window_hashes, word_hashes
from curbwise.session import ship_package

_WINDOW = 5
_SPACES = " \t\n\r\x0b\x0c"
_SYMBOLS = "#*$%&|<>"
_DIGITS = re.compile(rb"[0-9]+")

_MEASURED = (
    "doc_id long, host string, text_hash long, n_words long, word_chars long, n_symbols long, n_dup_lines long,"
    " n_repeat_words long, at array<int>, line array<long>, before array<long>, after array<long>, words array<int>, sketch array<int>"
)
# Numbers in a text's sketch.
_SLOTS = 16
_POINTS = np.arange(_SLOTS, dtype=np.uint64) << np.uint64(60)


def _windows(text: bytes, own: int) -> tuple[int, np.ndarray]:
    """Words that lie in a window of five words found twice or more in the text, and the text's sketch.

    The sketch has the first window hash at or after each of ``_SLOTS`` even
    points, so two texts agree in a slot as likely as their sets of windows
    are similar. A text without windows is like no other: ``own``, its hash, stands for them.
    """
    h = word_hashes(text)
    grams = window_hashes(h, _WINDOW)
    different, where, count = np.unique(grams, return_inverse=True, return_counts=True)
    if not len(different):
        return 0, np.full(_SLOTS, own >> 32, np.int32)
    sketch = (different[np.searchsorted(different, _POINTS) % len(different)] & np.uint64(0xFFFFFFFF)).astype(np.uint32).view(np.int32)
    edges = np.zeros(len(h) + 1, np.int64)
    again = np.flatnonzero(count[where] > 1)
    edges[again] += 1
    edges[again + _WINDOW] -= 1
    return int(np.count_nonzero(np.cumsum(edges))), sketch


def _line_hashes(lines: list[str]) -> tuple[list[int], list[int], list[int], int]:
    """Positions, hashes and word counts of the lines with a word, and how many repeat an earlier line.

    A line's hash ignores case, spacing and the values of numbers.
    """
    at, keys, sizes, seen, repeats = [], [], [], set(), 0
    for k, line in enumerate(lines):
        words = line.encode().split()
        if words:
            repeats += line in seen
            seen.add(line)
            at.append(k)
            sizes.append(len(words))
            keys.append(xxhash.xxh64_intdigest(_DIGITS.sub(b"0", b" ".join(words).lower())) - 2**63)
    return at, keys, sizes, repeats


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = [pa.int64()] * 5 + [pa.list_(pa.int32()), *[pa.list_(pa.int64())] * 3, pa.list_(pa.int32()), pa.list_(pa.int32())]
    names = [field.split()[0] for field in _MEASURED.split(",")]
    for batch in batches:
        rows = []
        for text, own in zip(batch.column("text").to_pylist(), batch.column("text_hash").to_pylist()):
            text = text or ""
            raw = text.encode()
            n_words = len(raw.split())
            at, keys, sizes, repeats = _line_hashes(text.split("\n"))
            chars = len(text) - sum(map(text.count, _SPACES))
            repeated, sketch = _windows(raw, own)
            rows.append((n_words, chars, sum(map(text.count, _SYMBOLS)), repeats, repeated, at, keys, [own, *keys[:-1]][: len(at)], [*keys[1:], own][: len(at)], sizes, sketch))
        columns = list(zip(*rows)) or [[]] * 11
        made = [pa.array(c, t) for c, t in zip(columns, types)]
        yield pa.RecordBatch.from_arrays([batch.column(c) for c in ("doc_id", "host", "text_hash")] + made, names)


def _lines_of_varied_texts(places: DataFrame, frequent: DataFrame, min_own: float) -> DataFrame:
    """The (host, line) keys whose texts have at least ``min_own`` of their word windows to themselves.

    ``places`` has host, line and the sketch of a text that holds the line;
    ``frequent`` has the number of such texts.
    """
    slots = places.select("host", "line", F.posexplode("sketch").alias("slot", "value")).distinct()
    varied = slots.groupBy("host", "line").agg((F.count("*") / _SLOTS).alias("varied"))
    return varied.join(frequent, ["host", "line"]).where(F.col("varied") >= min_own * F.col("texts")).select("host", "line")


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    max_documents: int = 20,
    min_spread: float = 0.5,
    min_own: float = 0.25,
    min_words: int = 10,
    min_share: float = 0.3,
    max_repeated: float = 0.2,
) -> DataFrame:
    """Measures and verdict of every document.

    ``docs`` has doc_id, text and the ``host`` column. A line is boilerplate
    on its host when over ``max_documents`` documents with different texts
    hold it independently, alone or in a longer passage of such lines: at
    least ``min_spread`` of them differ in what surrounds it (see
    :func:`~curbwise.llm.passages.independent_lines`), or they have
    ``min_own`` of their five-word windows to themselves on average. So a
    text that was copied, exactly or with small edits, isn't taken for
    boilerplate; texts that share more than that count as such copies. A
    text's start and end differ from those of other texts. A document is
    depleted when without such lines fewer than ``min_words`` words or less
    than ``min_share`` of its words are left.

    Returns one row per row of ``docs``: doc_id, host, text_hash, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, removed_lines
    (positions among the lines), n_removed_words, base_failed (under
    ``min_words`` words, or over ``max_repeated`` of them in repeated
    windows) and kept. A null text counts as empty and fails; null hosts are
    one host; repeated rows are judged alike; other columns are ignored.
    """
    ship_package(docs.sparkSession)
    asked = docs.select("doc_id", F.col(host).cast("string").alias("host"), F.xxhash64("text").alias("text_hash"), "text")
    measured = stored(asked.mapInArrow(_measure, _MEASURED).withColumn("row", F.monotonically_increasing_id()), "measures")
    lines = measured.select(
        "row", F.coalesce("host", F.lit("")).alias("host"), "text_hash", F.col("n_words").alias("whole"),
        F.posexplode(F.arrays_zip("at", "line", "before", "after", F.col("words").alias("size"))).alias("k", "l"),
    ).select("row", "host", "text_hash", "whole", "k", "l.*")
    frequent = lines.select("host", "line", "text_hash").distinct().groupBy("host", "line").agg(F.count("*").alias("texts")).where(F.col("texts") > max_documents)
    # The lists of lines are stored, so that Spark knows how few there are before it joins them.
    frequent = stored(frequent, "frequent")
    shared = stored(lines.join(frequent.select("host", "line"), ["host", "line"]), "frequent_lines")
    spread = stored(independent_lines(shared, ["host", "line"], ["host", "text_hash"], min_spread), "spread_lines")
    doubtful = shared.select("row", "host", "line").join(spread, ["host", "line"], "left_anti")
    varied = _lines_of_varied_texts(doubtful.join(measured.select("row", "sketch"), "row"), frequent, min_own)
    common = stored(spread.union(varied), "boilerplate")
    found = shared.join(common, ["host", "line"]).groupBy("row")
    removed = found.agg(F.sort_array(F.collect_list("at")).alias("removed_lines"), F.sum("size").alias("n_removed_words"))
    left = F.col("n_words") - F.col("n_removed_words")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > F.lit(max_repeated).cast("decimal(9,6)") * F.col("n_words"))
    return (
        measured.drop("at", "line", "before", "after", "words", "sketch")
        .join(removed, "row", "left")
        .withColumn("removed_lines", F.coalesce("removed_lines", F.array().cast("array<int>")))
        .withColumn("n_removed_words", F.coalesce("n_removed_words", F.lit(0)).cast("long"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= min_words) & (left >= min_share * F.col("n_words")))
        .drop("row")
    )


def keep_good(docs: DataFrame, host: str = "source", **limits: float) -> DataFrame:
    """The documents that pass, without their boilerplate lines; n_chars, where there is one, follows the text.

    Takes the options of :func:`judge_documents`. Repeated rows stay repeated.
    """
    verdicts = judge_documents(docs, host, **limits).where("kept").select("doc_id", "host", "text_hash", "removed_lines").distinct()
    same = (
        docs["doc_id"].eqNullSafe(verdicts["doc_id"])
        & docs[host].cast("string").eqNullSafe(verdicts["host"])
        & (F.xxhash64(docs["text"]) == verdicts["text_hash"])
    )
    lines = F.filter(F.split(docs["text"], "\n", -1), lambda line, k: ~F.array_contains(verdicts["removed_lines"], k))
    text = F.when(F.size(verdicts["removed_lines"]) == 0, docs["text"]).otherwise(F.array_join(lines, "\n"))
    columns = {c: docs[c] for c in docs.columns} | {"text": text} | ({"n_chars": F.length(text).cast("long")} if "n_chars" in docs.columns else {})
    return docs.join(verdicts, same).select(*[c.alias(name) for name, c in columns.items()])
