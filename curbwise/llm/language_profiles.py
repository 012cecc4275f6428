"""The language of texts, from profiles of their letter sequences in a high-dimensional space.

Every letter has a random vector of +1 and -1. Three neighbouring letters are
bound into one vector: the product of their vectors, each rotated by its
place. A text is the sum of these, a language the sum of its texts, and a text
has the language whose vector lies at the smallest angle (Kanerva, 2009;
Joshi, Halseth and Kanerva, 2016).
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbwise.session import ship_package

DIMENSIONS = 1024
UNKNOWN = "und"
# Characters that are turned into vectors at a time; a longer text is a step of its own.
_STEP_CHARS = 200_000
# A text's vector is scaled to this length and rounded, so that sums don't depend on their order.
_LENGTH = 1_000_000


@cache
def _letters() -> np.ndarray:
    """For every code point: 2 for a letter, 1 for a mark that letters carry, 0 for all others."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.int8)


@cache
def letter_vector(code: int) -> np.ndarray:
    """The letter's vector, always the same; 0 stands for the gap between words."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * np.int8(2) - np.int8(1)


def _letter_runs(text: str) -> np.ndarray:
    """Code points of the lower-case letters; one 0 before, between and after words; empty without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    kind = _letters()[codes]
    if not (kind == 2).any():
        return np.empty(0, np.int64)
    codes = np.concatenate([[0], np.where(kind > 0, codes, 0), [0]])
    return codes[np.append(True, (codes[1:] != 0) | (codes[:-1] != 0))]


def _gram_sums(runs: list[np.ndarray]) -> np.ndarray:
    """A row per run: the sum of the vectors of its triples of neighbouring letters."""
    out = np.zeros((len(runs), DIMENSIONS), np.float32)
    owner = np.repeat(np.arange(len(runs)), [max(0, len(r) - 2) for r in runs])
    if not len(owner):
        return out
    place, grams = pd.factorize(np.concatenate([r[:-2] << 42 | r[1:-1] << 21 | r[2:] for r in runs if len(r) > 2]))
    letters, at = np.unique(np.concatenate([grams >> 42, grams >> 21 & 0x1FFFFF, grams & 0x1FFFFF]), return_inverse=True)
    known = np.stack([letter_vector(c) for c in letters.tolist()])
    a, b, c = at.reshape(3, -1)
    counts = np.bincount(owner * len(grams) + place, minlength=len(runs) * len(grams)).reshape(len(runs), -1)
    for k in range(0, len(grams), 8192):
        some = slice(k, k + 8192)
        bound = np.roll(known, 2, 1)[a[some]] * np.roll(known, 1, 1)[b[some]] * known[c[some]]
        out += counts[:, some].astype(np.float32) @ bound.astype(np.float32)
    return out


def text_vectors(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The texts' vectors, each of length 1 or, without letters, 0; some rows at a time."""
    step, size = [], 0
    for n, text in enumerate(texts, 1):
        step.append(_letter_runs(text or ""))
        size += len(step[-1])
        if size >= _STEP_CHARS or len(step) == 500 or n == len(texts):
            longest = max(map(len, step))
            rows = sum(_gram_sums([r[k : k + _STEP_CHARS + 2] for r in step]) for k in range(0, longest + 1, _STEP_CHARS))
            length = np.linalg.norm(rows, axis=1, keepdims=True)
            yield rows / np.where(length == 0, 1, length)
            step, size = [], 0


def _bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A task's sum of text vectors for each language, as one row per dimension."""
    sums: dict[str, np.ndarray] = {}
    for batch in batches:
        langs, at = np.array(batch.column("lang").to_pylist(), object), 0
        for rows in text_vectors(batch.column("text").to_pylist()):
            own = langs[at : at + len(rows)]
            whole = np.rint(rows * _LENGTH).astype(np.int64)
            for lang in set(own):
                sums[lang] = sums.get(lang, 0) + whole[own == lang].sum(0)
            at += len(rows)
    for lang, total in sums.items():
        yield pa.RecordBatch.from_arrays([pa.array([lang] * DIMENSIONS), pa.array(np.arange(DIMENSIONS, dtype=np.int32)), pa.array(total)], ["lang", "place", "total"])


def learn_languages(docs: DataFrame) -> dict[str, np.ndarray]:
    """The vector of every language in ``docs`` (text, lang), from all its rows; a few kilobytes a language.

    Rows with a null text or lang teach nothing. Each text counts the same,
    however long, and repeated rows count each time.
    """
    ship_package(docs.sparkSession)
    labelled = docs.select("text", F.col("lang").cast("string").alias("lang")).where("text is not null and lang is not null")
    sums = labelled.mapInArrow(_bundle, "lang string, place int, total long").groupBy("lang", "place").agg(F.sum("total").alias("total"))
    profiles: dict[str, np.ndarray] = {}
    for lang, place, total in sums.orderBy("lang", "place").toLocalIterator():
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[place] = total
    return {lang: v / np.linalg.norm(v) for lang, v in profiles.items() if v.any()}


def predict_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """(doc_id, lang_pred, score) for every row of ``docs`` (doc_id, text).

    ``score`` is the cosine of the text with its language, 0 at least; equal
    ones go to the first language by name. A null text, one without letters,
    and any text if no language is known are ``und`` with score 0. Other
    columns are neither read nor returned.
    """
    ship_package(docs.sparkSession)
    names = np.array([*sorted(profiles), UNKNOWN], object)
    known = np.stack([*(profiles[n] for n in names[:-1]), np.zeros(DIMENSIONS)]).astype(np.float32).T

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            best, scores = [], []
            for rows in text_vectors(batch.column("text").to_pylist()):
                cosine = (rows @ known)[:, :-1] if len(names) > 1 else np.zeros((len(rows), 1), np.float32)
                best.append(np.where(rows.any(1), cosine.argmax(1), len(names) - 1))
                scores.append(np.clip(cosine.max(1), 0, 1))
            columns = [batch.column("doc_id").cast(pa.int64()), pa.array(names[np.concatenate(best)], pa.string()), pa.array(np.concatenate(scores).astype(float))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "lang_pred", "score"])

    return docs.select("doc_id", "text").mapInArrow(predict, "doc_id long, lang_pred string, score double")
