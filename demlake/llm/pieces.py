"""Token ids of texts by way of their distinct pieces, each of which is encoded once."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21


class PieceTable:
    """Remembers the ids of text pieces.

    ``encode(pieces)`` gives the ids of all its pieces in a row and the number for each. Beyond
    ``most`` pieces the table forgets those that no second call has asked for, or all if that is
    too little, which bounds its memory and changes no result.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], most: int = 700_000):
        self._encode, self._most = encode, most
        self._clear()

    def _clear(self) -> None:
        self._at: dict[str, int] = {}
        self._ids = np.zeros(1 << 16, dtype=np.uint32)
        self._starts = np.zeros(1, dtype=np.int64)
        self._calls = np.zeros(0, dtype=np.int32)

    def _forget(self) -> None:
        kept = self._calls > 1
        if 2 * np.count_nonzero(kept) > self._most:
            return self._clear()
        counts = np.diff(self._starts)
        ids = self._ids[: self._starts[-1]][np.repeat(kept, counts)]
        names = [x for x, k in zip(self._at, kept.tolist()) if k]
        self._at, self._ids = dict(zip(names, range(len(names)))), ids
        self._starts = np.concatenate(([0], np.cumsum(counts[kept])))
        self._calls = np.zeros(len(names), dtype=np.int32)

    def ids(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all ``pieces`` in a row, and the bounds of each piece's ids in them."""
        distinct = pieces.dictionary_encode()
        names = distinct.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
        if len(self._at) > self._most:
            self._forget()
        if new := [x for x in names if x not in self._at]:
            ids, counts = self._encode(new)
            used = self._starts[-1]
            if used + len(ids) > len(self._ids):
                self._ids = np.concatenate((self._ids[:used], ids, np.zeros(used + len(ids), dtype=np.uint32)))
            self._ids[used : used + len(ids)] = ids
            self._at.update(zip(new, range(len(self._at), len(self._at) + len(new))))
            self._starts = np.concatenate((self._starts, used + np.cumsum(counts)))
            self._calls = np.append(self._calls, np.zeros(len(new), dtype=np.int32))
        known = np.fromiter(map(self._at.__getitem__, names), dtype=np.int64, count=len(names))
        self._calls[known] += 1
        at = known[distinct.indices.to_numpy()]
        counts = self._starts[at + 1] - self._starts[at]
        bounds = np.concatenate(([0], np.cumsum(counts)))
        return self._ids[np.repeat(self._starts[at] - bounds[:-1], counts) + np.arange(bounds[-1])], bounds


def text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """The texts in slices of about ``SLICE_BYTES``; nulls are empty and a text is never cut."""
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + SLICE_BYTES, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield texts.slice(first, last - first)
        first = last
