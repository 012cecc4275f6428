"""Word and word-window hashes of single texts, for the operators that work on Arrow batches."""

from __future__ import annotations

import numpy as np
from pandas.util import hash_array

_MIX = np.uint64(0x9E3779B97F4A7C15)
_SHIFT = np.uint64(29)


def word_hashes(text: bytes) -> np.ndarray:
    """64-bit hash of each word; bytes.split() cuts at exactly the space and tab to carriage return."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    cells = np.empty(len(words), object)
    cells[:] = words
    return hash_array(cells, categorize=False)


def mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _SHIFT)) * _MIX
    return h ^ (h >> _SHIFT)


def window_hashes(h: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` neighbouring words; none if there are fewer words."""
    n = len(h) - width + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    out = h[:n].copy()
    for k in range(1, width):
        out = mixed(out) + h[k : k + n]
    return mixed(out)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct shingles of a text, A-Z in lower case.

    A text with fewer words than ``width`` is one shingle; one without words has none.
    """
    h = word_hashes((text or "").encode().lower())
    return np.unique(window_hashes(h, min(width, len(h)) or 1))


# Letters of any script and digits, A-Z in lower case; every other ASCII character becomes a space.
_TERMS = bytes(c | 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def terms(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters of a text, with only A-Z lower-cased."""
    return (text or "").encode().translate(_TERMS).split()
