"""Word n-gram hashes and MinHash values of many texts at once, in numpy.

A word is a run of ASCII letters and digits and of non-ASCII characters, in
lower case, so punctuation, case and spacing never make texts differ.  A text
with fewer words than an n-gram has one n-gram that holds them all; a text
without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text hashed together, small enough for a processor's cache.
CHUNK_BYTES = 1 << 18

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

WORD_BYTES = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (a bijection)."""
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    values = (values ^ (values >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def powers(base: np.uint64, n: int) -> np.ndarray:
    result = np.full(n, base, dtype=np.uint64)
    result[0] = 1
    return np.multiply.accumulate(result)


def chunk_hashes(data: np.ndarray, starts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """N-gram hashes of the texts in ``data`` that begin at ``starts``, and the
    number of n-grams of each text."""
    inside = WORD_BYTES[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = starts[(starts > 0) & (starts < len(data))]
    begins[first] = inside[first]
    ends[first - 1] = inside[first - 1]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)
    word_starts = np.searchsorted(begins, starts)
    words = np.diff(np.append(word_starts, len(begins)))
    if not len(begins):
        return np.empty(0, np.uint64), words
    # The sum of byte * BASE**position over a word, moved back to position 0.
    sums = np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers(BASE, len(data)))
    word = sums[ends]
    word[begins > 0] -= sums[begins[begins > 0] - 1]
    word = mix(word * powers(BASE_INVERSE, len(data))[begins])
    text = np.repeat(np.arange(len(starts)), words)
    gram = word.copy()
    for k in range(1, n):
        following = np.zeros_like(word)
        following[:-k] = np.where(text[k:] == text[:-k], word[k:] * np.uint64(2 * k + 1), np.uint64(0))
        gram = mix(gram) + following
    grams = np.minimum(words, np.maximum(words - n + 1, 1))
    keep = np.arange(len(word)) - np.repeat(word_starts, words) < np.repeat(grams, words)
    return mix(gram[keep]), grams


def gram_hashes(texts: pa.Array, n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For chunk after chunk of the texts: their n-gram hashes in a row, and how
    many belong to each text.  Null counts as empty."""
    lowered = pc.utf8_lower(pc.fill_null(texts, "")).cast(pa.large_string())
    if isinstance(lowered, pa.ChunkedArray):
        lowered = lowered.combine_chunks()
    offsets = np.frombuffer(lowered.buffers()[1], np.int64)[lowered.offset:lowered.offset + len(lowered) + 1]
    data = np.frombuffer(lowered.buffers()[2] or b"", np.uint8)
    row = 0
    while row < len(lowered):
        last = max(row + 1, int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1)
        last = min(last, len(lowered))
        yield chunk_hashes(data[offsets[row]:offsets[last]], offsets[row:last] - offsets[row], n)
        row = last


def minhashes(hashes: np.ndarray, counts: np.ndarray, n_hashes: int) -> np.ndarray:
    """MinHash values (texts x n_hashes); texts without n-grams get all ones."""
    result = np.full((len(counts), n_hashes), np.iinfo(np.uint64).max, dtype=np.uint64)
    filled = np.flatnonzero(counts)
    if len(filled):
        starts = (np.cumsum(counts) - counts)[filled]
        seeds = mix(np.arange(1, 2 * n_hashes + 1, dtype=np.uint64)) | np.uint64(1)
        for k in range(n_hashes):
            result[filled, k] = np.minimum.reduceat(hashes * seeds[2 * k] + seeds[2 * k + 1], starts)
    return result
