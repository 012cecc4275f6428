"""Draws documents that resemble a target collection, by importance resampling on hashed word features.

After Xie et al. (2023). What features the documents and the target have is
counted in an array of buckets; a document's weight says how much more usual
its features are in the target. Random noise on the weights turns the highest
scores into a draw without replacement. The scores are ranked by a radix sort
over the cluster, digit by digit from the lowest.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbwise.llm.tables import stored
from curbwise.llm.words import terms
from curbwise.session import ship_package

BUCKETS = 10_000
# A pass of the sort puts rows in order by this many bits of a key.
_DIGIT_BITS = 12
# Rows of a block, as bits: within it, a pass numbers the rows of each digit.
_BLOCK_BITS = 16


def features(text: str | None, buckets: int) -> tuple[int, np.ndarray]:
    """Number of words, and the bucket of each word and each pair of neighbouring words."""
    words = terms(text)
    single = list(map(crc32, words))
    pairs = [crc32(b" " + word, before) for word, before in zip(words[1:], single)]
    return len(words), np.array(single + pairs, np.int64) % buckets


def _count_features(buckets: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column("text"):
                total += np.bincount(features(text.as_py(), buckets)[1], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["bucket", "total"])

    return count


def feature_counts(docs: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``docs`` fall into each bucket."""
    ship_package(docs.sparkSession)
    parts = docs.select("text").where("text is not null").mapInArrow(_count_features(buckets), "bucket long, total long")
    out = np.zeros(buckets, np.int64)
    for bucket, total in parts.groupBy("bucket").agg(F.sum("total")).toLocalIterator():
        out[bucket] = total
    return out


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths by which the logarithm of each bucket's share is higher in the target."""
    s, t, n = int(source.sum()), int(target.sum()), len(source)
    ratios = ((y + 1) * (s + n) / ((x + 1) * (t + n)) for x, y in zip(source.tolist(), target.tolist()))
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def _noise(doc_id: int | None, seed: int) -> int:
    """Gumbel noise in thousandths, from a hash of the id."""
    h = int(hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def _score_documents(gains: np.ndarray, seed: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                n_words, found = features(text.as_py(), len(gains))
                weight = int(gains[found].sum()) // max(1, len(found))
                rows.append((doc_id, n_words, len(found), weight, weight + _noise(doc_id, seed)))
            columns = zip(*rows) if rows else [[]] * 5
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["doc_id", "n_words", "n_features", "weight", "score"])

    return score


def _digits(df: DataFrame, key: str) -> list[Column]:
    """The digits of a long column, lowest first; as many as the range of its values needs."""
    low, high = df.agg(F.min(key), F.max(key)).first()
    if low is None:
        return []
    if high - low < 2**63:
        value, bits = F.col(key) - F.lit(low), (high - low).bit_length()
    else:
        value, bits = F.col(key).bitwiseXOR(F.lit(-(2**63))), 64
    passes = -(-bits // _DIGIT_BITS)
    width = -(-bits // max(1, passes))
    return [F.shiftrightunsigned(value, k * width).bitwiseAND(F.lit((1 << width) - 1)).cast("int") for k in range(passes)]


def radix_ranked(df: DataFrame, keys: list[str], place: str = "place") -> DataFrame:
    """Adds ``place``: each row's number, from 0, in ascending order of the long columns ``keys``.

    A radix sort that starts at the lowest digit of the last key. Each pass is
    a stable counting sort: the counts per digit and block of rows, summed up
    in order, give where a block's rows with that digit start. No task gets
    more than a block, however many rows have one key. Rows with equal keys
    are numbered in any order; keys must not be null. Every pass is stored.
    """
    ranked = stored(df.withColumn(place, F.monotonically_increasing_id()), "radix_pass")
    # At first, a row's place holds the task that wrote it in its higher bits.
    block_bits = 33
    for digit in [d for key in reversed(keys) for d in _digits(ranked, key)] or [F.lit(0)]:
        rows = ranked.withColumns({"_digit": digit, "_block": F.shiftright(place, block_bits)})
        counts = rows.groupBy("_digit", "_block").agg(F.count("*").alias("_count"))
        before = lambda window: F.coalesce(F.sum("_count").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        # At most 4,096 digits: the only rows that a single task sums up.
        digits = counts.groupBy("_digit").agg(F.sum("_count").alias("_count")).select("_digit", before(Window.orderBy("_digit")).alias("_lower"))
        starts = counts.withColumn("_earlier", before(Window.partitionBy("_digit").orderBy("_block"))).join(F.broadcast(digits), "_digit")
        within = F.row_number().over(Window.partitionBy("_digit", "_block").orderBy(place)) - 1
        moved = rows.withColumn("_within", within).join(starts.drop("_count"), ["_digit", "_block"])
        ranked = stored(moved.withColumn(place, F.col("_lower") + F.col("_earlier") + F.col("_within")).select(ranked.columns), "radix_pass")
        block_bits = _BLOCK_BITS
    return ranked


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, buckets: int = BUCKETS, seed: int = 7) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score, rank) for every row of ``docs`` (doc_id, text).

    Drawn are ``percent`` of the documents with at least ``min_words`` words,
    those most like the texts of ``target`` being the likeliest; ``rank``
    numbers them from 1, by score and then by ascending doc_id, and is null
    for all others. Null texts have no features and weight 0. Repeated rows
    are drawn one by one; a null doc_id comes last among equal scores. An empty
    target is even: rare features then weigh most. Other columns are neither
    read nor returned.
    """
    ship_package(docs.sparkSession)
    gains = bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets))
    schema = "doc_id long, n_words long, n_features long, weight long, score long"
    scored = stored(docs.select("doc_id", "text").mapInArrow(_score_documents(gains, seed), schema), "scored_documents")
    long_enough = scored.where(F.col("n_words") >= min_words)
    keyed = long_enough.withColumns({"_falling": -F.col("score"), "_id": F.coalesce("doc_id", F.lit(2**63 - 1))})
    ranked = radix_ranked(keyed, ["_falling", "_id"], "rank")
    drawn = percent * ranked.count() // 100
    ranks = F.when(F.col("rank") < drawn, F.col("rank") + 1)
    short = scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long"))
    return ranked.withColumn("rank", ranks).drop("_falling", "_id").unionByName(short)


def resampled(docs: DataFrame, target: DataFrame, **options: int) -> DataFrame:
    """The drawn documents, all columns kept, by doc_id. Takes the options of :func:`importance_ranks`."""
    drawn = importance_ranks(docs, target, **options).where("rank is not null").select("doc_id").distinct()
    return docs.join(drawn, "doc_id", "left_semi")
