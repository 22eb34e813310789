"""Words of a batch of texts as flat numpy arrays, with 64-bit hashes of words and word runs.

A word is a run of characters other than space, tab and the line breaks \\n \\v \\f \\r. Work goes
in slices of about a megabyte of text, so memory follows the slice and not the batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 2**64))
_powers = {"up": np.ones(1, dtype=np.uint64), "down": np.ones(1, dtype=np.uint64)}


@dataclass
class Words:
    """Words of the texts ``first`` to ``first + len(counts)`` of a batch."""

    first: int
    data: np.ndarray  #: bytes of the slice
    bounds: np.ndarray  #: text i holds the bytes bounds[i] to bounds[i + 1]
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray  #: words of each text
    word_bounds: np.ndarray  #: text i holds the words word_bounds[i] to word_bounds[i + 1]


def _power(kind: str, base: np.uint64, n: int) -> np.ndarray:
    if len(_powers[kind]) < n:
        table = np.full(max(n, SLICE_BYTES + 1), base, dtype=np.uint64)
        table[0] = 1
        _powers[kind] = np.cumprod(table)
    return _powers[kind][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in a row and the offsets of each; nulls are empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return raw[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(texts: pa.Array, lower: bool = False) -> Iterator[Words]:
    """The words of all texts, slice by slice; a text is never cut."""
    data, offsets = text_bytes(texts)
    first, n = 0, len(offsets) - 1
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), n)
        part, bounds = data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        inside = ~_WHITE[part]
        edge = np.zeros(len(part) + 1, dtype=bool)
        edge[bounds] = True
        before, after = np.empty_like(inside), np.empty_like(inside)
        if len(part):
            before[0], before[1:] = False, inside[:-1]
            after[-1], after[:-1] = False, inside[1:]
        starts = np.flatnonzero(inside & (~before | edge[:-1]))
        ends = np.flatnonzero(inside & (~after | edge[1:])) + 1
        word_bounds = np.searchsorted(starts, bounds)
        yield Words(first, _LOWER[part] if lower else part, bounds, starts, ends, np.diff(word_bounds), word_bounds)
        first = last


def word_hashes(words: Words) -> np.ndarray:
    """A hash of each word's bytes."""
    n = len(words.data) + 1
    sums = np.zeros(n, dtype=np.uint64)
    np.cumsum(_BYTE_CODES[words.data] * _power("up", _BASE, n)[:-1], out=sums[1:])
    return mix((sums[words.ends] - sums[words.starts]) * _power("down", _BASE_INVERSE, n)[words.starts])


def run_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """The hash of each run of ``length`` words, by its first word."""
    n = max(len(hashes) - length + 1, 0)
    total = np.full(n, length, dtype=np.uint64)
    for k in range(length):
        total = total * _BASE + hashes[k : k + n]
    return mix(total)


def shingle_sets(texts: pa.Array, length: int) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``length`` lower-cased words.

    A text with fewer words has one run of all its words; a text without words has none.
    """
    for words in split_words(texts, lower=True):
        hashes = word_hashes(words)
        runs = run_hashes(hashes, length)
        for start, count in zip(words.word_bounds[:-1].tolist(), words.counts.tolist()):
            if count >= length:
                own = np.sort(runs[start : start + count - length + 1])
                yield own[np.concatenate(([True], own[1:] != own[:-1]))]
            elif count:
                yield run_hashes(hashes[start : start + count], count)
            else:
                yield np.zeros(0, dtype=np.uint64)
