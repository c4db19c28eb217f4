"""Vectorised reading of text batches: bytes, words and their hashes.

Tasks hand over a batch of texts; everything below works on one flat NumPy
array of its bytes, so the cost per document is small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

# Bytes of text handled at once. A longer text is handled alone, whole.
SLICE_BYTES = 2 ** 21

# Odd constants that spread the bits of a 64-bit product.
_MULTIPLIERS = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def slices(texts, limit: int = SLICE_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(position of the first, texts in UTF-8) in runs of about ``limit`` bytes."""
    start, size, part = 0, 0, []
    for i, text in enumerate(texts):
        data = text.encode("utf-8", "replace") if isinstance(text, str) else b""
        if part and size + len(data) > limit:
            yield start, part
            start, size, part = i, 0, []
        part.append(data)
        size += len(data)
    if part:
        yield start, part


def mixed(h: np.ndarray) -> np.ndarray:
    """64-bit finaliser: each input bit affects every output bit."""
    h = (h ^ (h >> np.uint64(30))) * _MULTIPLIERS[1]
    h = (h ^ (h >> np.uint64(27))) * _MULTIPLIERS[2]
    return h ^ (h >> np.uint64(31))


def word_hashes(part: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in order, and each text's word count.

    Words are runs of bytes other than ASCII white space; A-Z count as a-z.
    """
    data = np.frombuffer(b" ".join(part).lower() + b" ", dtype=np.uint8)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    word = ~space
    before = np.concatenate(([True], space[:-1]))
    starts = np.flatnonzero(word & before)
    ends = np.flatnonzero(space & ~before)
    bounds = np.cumsum([len(t) + 1 for t in part])
    counts = np.diff(np.concatenate(([0], np.searchsorted(starts, bounds))))
    if not len(starts):
        return np.empty(0, np.uint64), counts
    # The sum over a word of its bytes, each mixed with its place in the word.
    heads = np.concatenate(([0], starts))
    place = np.arange(len(data)) - np.repeat(heads, np.diff(np.concatenate((heads, [len(data)]))))
    value = mixed((data.astype(np.uint64) + np.uint64(1)) * _MULTIPLIERS[0]
                  + place.astype(np.uint64) * _MULTIPLIERS[2])
    value[space] = 0
    sums = np.add.reduceat(value, starts)
    return mixed(sums + (ends - starts).astype(np.uint64) * _MULTIPLIERS[0]), counts


def shingle_sets(part: list[bytes], size: int = 5) -> list[np.ndarray]:
    """For each text, the sorted distinct hashes of its ``size``-word shingles.

    A text of fewer words has its whole word sequence as its only shingle; one
    without words has none.
    """
    words, counts = word_hashes(part)
    full = _shingles(words, size)
    out, end = [], 0
    for n in counts.tolist():
        start, end = end, end + n
        if n >= size:
            out.append(np.unique(full[start:end - size + 1]))
        else:
            out.append(_shingles(words[start:end], n) if n else words[:0])
    return out


def _shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each position on."""
    n = max(len(words) - size + 1, 0)
    h = np.full(n, size, np.uint64)
    for k in range(size if n else 0):
        h = mixed(h * _MULTIPLIERS[0] + words[k:n + k])
    return h
