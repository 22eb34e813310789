"""Signature trees over sets of hashes: find the links among sets without comparing all pairs.

Each set has a bitmap of its hashes. Nodes of the tree hold the OR of their sets' bitmaps, the
range of their sizes and the most hashes that a set of theirs hides behind shared bits. For two
nodes this bounds the overlap of any two sets below them; node pairs that cannot reach the
overlap a link needs are cut, as are pairs whose sets are all connected already.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

FANOUT = 16
MOST_BITS = 1 << 16  #: of a set's bitmap
TREE_BYTES = 1 << 25  #: bitmaps of all sets of a tree, about; with many sets they are shorter and prune less


def linked_forest(sets: list[np.ndarray], sizes: np.ndarray, required: Callable) -> list[tuple[int, int]]:
    """Pairs ``(first, member)`` that connect what all links would connect, one fewer than sets at most.

    The first of a connected part depends on its sets alone. So parts found twice give equal pairs, and
    stars, other than chains, need few rounds to be joined.

    ``sets`` are sorted distinct hashes. Two sets are linked if they share ``required(sizes[i],
    sizes[j])`` hashes; ``required`` works on arrays and never falls as either size grows.
    """
    n = len(sets)
    order = np.lexsort(([int(s.sum()) for s in sets], [s[0] if len(s) else 0 for s in sets], sizes))
    sets, sizes = [sets[i] for i in order], np.asarray(sizes)[order]
    label = np.arange(n)

    def try_pair(i: int, j: int) -> None:
        if label[i] != label[j] and _overlap(sets[i], sets[j]) >= required(sizes[i], sizes[j]):
            label[label == label[j]] = label[i]

    def stars() -> list[tuple[int, int]]:
        _, first, part = np.unique(label, return_index=True, return_inverse=True)
        first = first[part]
        others = np.flatnonzero(first != np.arange(n))
        return list(zip(order[first[others]].tolist(), order[others].tolist()))

    for i in range(n - 1):  # similar sets are often neighbours in this order
        try_pair(i, i + 1)
    if n < 3 or (label == label[0]).all():
        return stars()
    levels = _tree(sets, sizes)
    pairs = [(len(levels) - 1, 0, 0)]
    while pairs:
        level, a, b = pairs.pop()
        bits, low, high, hidden, held = levels[level]
        below = levels[level - 1] if level else None
        if below is None:
            try_pair(a, b)
            continue
        mine = label[a * FANOUT**level : (a + 1) * FANOUT**level]
        other = label[b * FANOUT**level : (b + 1) * FANOUT**level]
        if (mine == mine[0]).all() and (other == mine[0]).all():
            continue
        bits, low, high, hidden, held = below
        x = np.arange(a * FANOUT, min((a + 1) * FANOUT, len(low)))
        y = np.arange(b * FANOUT, min((b + 1) * FANOUT, len(low)))
        shared = np.bitwise_count(bits[x][:, None] & bits[y][None]).sum(axis=2, dtype=np.int64)
        most = shared + np.minimum(hidden[x][:, None], hidden[y][None])
        most = np.minimum(most, np.minimum(held[x][:, None], held[y][None]))
        keep = most >= required(low[x][:, None], low[y][None])
        if a == b:
            keep &= x[:, None] < y[None] if level == 1 else x[:, None] <= y[None]
        if level == 1:
            keep &= label[x][:, None] != label[y][None]
        pairs += [(level - 1, int(x[i]), int(y[j])) for i, j in np.argwhere(keep)]
    return stars()


def _overlap(a: np.ndarray, b: np.ndarray) -> int:
    both = np.sort(np.concatenate((a, b)), kind="stable")
    return int(np.count_nonzero(both[1:] == both[:-1]))


def _tree(sets: list[np.ndarray], sizes: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """By level from the sets to the root: bitmaps, least size, largest size, hidden hashes, held hashes."""
    held = np.array([len(s) for s in sets])
    width = min(1 << max(8, int(4 * held.max()).bit_length()), MOST_BITS, 1 << max(8, (8 * TREE_BYTES // len(sets)).bit_length() - 1))
    bits = np.zeros((len(sets), width // 8), dtype=np.uint8)
    for i, s in enumerate(sets):
        own = np.zeros(width, dtype=bool)
        own[(s & s.dtype.type(width - 1)).astype(np.int64)] = True
        bits[i] = np.packbits(own)
    bits = bits.view(np.uint64)
    hidden = held - np.bitwise_count(bits).sum(axis=1, dtype=np.int64)
    levels = [(bits, sizes, sizes, hidden, held)]
    while len(levels[-1][1]) > 1:
        bits, low, high, hidden, held = levels[-1]
        cut = np.arange(0, len(low), FANOUT)
        levels.append((np.bitwise_or.reduceat(bits, cut), np.minimum.reduceat(low, cut), np.maximum.reduceat(high, cut),
                       np.maximum.reduceat(hidden, cut), np.maximum.reduceat(held, cut)))
    return levels
