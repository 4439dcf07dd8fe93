"""Hashes of words and of word n-grams for a whole Arrow batch of texts at once.

A word is a run of letters and digits after lower-casing; every character
outside ASCII counts as a letter. Hashing works on the batch's UTF-8 bytes with
a few numpy passes, so the cost is per byte and not per Python object.
"""

from __future__ import annotations

from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Odd, so that it has an inverse modulo 2**64.
BASE = 0x9E3779B97F4A7C15

WORD_BYTE = np.zeros(256, bool)
WORD_BYTE[128:] = True
WORD_BYTE[list(b"0123456789abcdefghijklmnopqrstuvwxyz")] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


@lru_cache(1)
def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i modulo 2**64 for i below size."""
    table = np.ones((2, size), np.uint64)
    table[0, 1:], table[1, 1:] = BASE, pow(BASE, -1, 1 << 64)
    return tuple(np.cumprod(table, axis=1, dtype=np.uint64))


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, and where each text starts and the last one ends."""
    texts = texts.cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


class Words(NamedTuple):
    """All words of a batch in order."""

    hashes: np.ndarray
    counts: np.ndarray  # words in each text
    starts: np.ndarray  # byte of ``data`` at which each word starts
    data: np.ndarray  # the lower-cased texts, one after the other
    offsets: np.ndarray  # where each text starts in ``data``, and where the last one ends


def first_bytes(inside: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Whether a word starts at each byte, given which bytes belong to words. No word spans two texts."""
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    opens[bounds] = inside[bounds]
    return opens


def split_words(texts: pa.Array) -> Words:
    """The words of every text; NULL counts as an empty text."""
    data, offsets = utf8(pc.utf8_lower(pc.fill_null(texts, "")))
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.astype(np.uint64), np.zeros(len(texts), np.int64), none, data, offsets)
    inside = WORD_BYTE[data]
    starts = np.flatnonzero(first_bytes(inside, offsets))
    ends = len(data) - np.flatnonzero(first_bytes(inside[::-1], len(data) - offsets[::-1]))[::-1]
    up, down = powers(1 << max(20, int(len(data)).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    return Words(hashes, np.diff(np.searchsorted(starts, offsets)), starts, data, offsets)


def per_text(values: np.ndarray, counts: np.ndarray, how: np.ufunc) -> np.ndarray:
    """Reduce the values of each text to one; a text without values gets 0."""
    out = np.zeros(len(counts), values.dtype)
    full = counts > 0
    if full.any():
        out[full] = how.reduceat(values, (np.cumsum(counts) - counts)[full])
    return out


def ngram_hashes(words: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every n consecutive words of one text, and how many each text has.

    A text of fewer than n words, but at least one, has a single n-gram of all its words.
    """
    ends = np.cumsum(counts)
    grams = np.zeros(len(words), np.uint64)
    for k in range(n):
        grams[: len(words) - k] += mix(words[k:] + np.uint64(k + 1))
    whole = np.ones(len(words), bool)
    for k in range(1, n):
        whole[(ends - k)[counts >= k]] = False
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        own = words[ends[i] - counts[i] : ends[i]]
        grams[ends[i] - counts[i]] = mix(own + np.arange(1, len(own) + 1, dtype=np.uint64)).sum()
        whole[ends[i] - counts[i]] = True
    return mix(grams[whole]), np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
