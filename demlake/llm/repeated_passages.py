"""Remove passages that occur more than once in a table of texts, wherever they begin.

A passage recurs if a window of some words, 35 by default, starts at two places. Documents are dealt
to shards of a few megabytes, and what is compared between shards are numbers, never texts:

1. Confirm: every window names one short phrase of its own by a rule that looks at the window alone, so
   equal windows name equal phrases. Phrases named at two places or more are confirmed as recurring.
2. Locate: each shard compiles the confirmed phrases that its documents may hold into an
   Aho-Corasick automaton and streams its documents through it, which gives every occurrence.
3. Decide: windows around the occurrences are compared over all shards, and those that start at
   two places are removed.

For the automaton a word is one of 64 letters, so a phrase of ten words is a 60-bit number and a
pattern of ten letters. Words that share a letter only cost needless comparisons in the last step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demlake.llm.words import Words, mix, run_hashes, split_words, word_hashes

PHRASE = 10  #: words of a phrase; six bits each, they fill a long
SHARD_BYTES = 8 << 20  #: text of a shard, about


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                             window: int = 35) -> DataFrame:
    """One row ``id_col, n_words, n_removed, kept, removed`` per row of ``docs``.

    A word goes if it lies in a run of ``window`` words (20 at least) that also starts anywhere else,
    in this text or another. Words are runs of characters other than space, tab and line breaks, and
    are compared unchanged. All decisions rest on the texts as given, so every copy of a passage goes.
    ``kept`` joins the other words by one space; ``removed`` holds the places ``start, end`` of the
    removed runs, in words, end exclusive.

    Null and wordless texts have no words and an empty ``kept``. Ids are not used: rows that share one, or
    have none, are rows of their own. Other columns are ignored. Windows count as equal if their 64-bit
    hashes are.
    """
    if window < 2 * PHRASE:
        raise ValueError(f"window must be {2 * PHRASE} words or more")
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    shards = -(-(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // SHARD_BYTES)
    dealt = docs.withColumn("shard", F.pmod(F.xxhash64("id", "text"), F.lit(shards))).groupBy("shard")

    phrases = _recurring(dealt.applyInArrow(_per_shard(lambda w: named_phrases(w, window), shards), PACKED))
    windows = _recurring(dealt.cogroup(phrases).applyInArrow(
        lambda texts, found: _per_shard(lambda w, a=automaton(_values(found)): candidate_windows(w, a, window), shards)(texts),
        PACKED))
    id_type = docs.schema["id"].dataType.simpleString()
    return dealt.cogroup(windows).applyInArrow(
        lambda texts, found: _without(texts, np.unique(_values(found)), window),
        f"id {id_type}, n_words long, n_removed long, kept string, removed array<struct<start: int, end: int>>"
    ).withColumnRenamed("id", id_col)


PACKED = "bucket long, shard long, numbers array<long>"


def _per_shard(numbers_of: Callable[[Words], np.ndarray], buckets: int) -> Callable[[pa.Table], pa.Table]:
    """A function that packs the numbers of a shard's texts by bucket, each number twice at most."""

    def pack(table: pa.Table) -> pa.Table:
        found = [numbers_of(words) for words in split_words(table.column("text"))] if len(table) else []
        numbers = np.sort(np.concatenate([np.zeros(0, dtype=np.uint64), *found]))
        third = np.zeros(len(numbers), dtype=bool)
        third[2:] = numbers[2:] == numbers[:-2]
        numbers = numbers[~third]
        bucket = (mix(numbers) % np.uint64(buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        names, starts = np.unique(bucket[order], return_index=True)
        shard = table.column("shard")[0].as_py() if len(table) else 0
        return pa.table({"bucket": names, "shard": np.full(len(names), shard), "numbers": pa.ListArray.from_arrays(
            np.append(starts, len(numbers)).astype(np.int32), numbers[order].view(np.int64))})

    return pack


def _recurring(packed: DataFrame):
    """By shard, those of its numbers that were packed twice or more, over all shards.

    A number comes at most twice from a shard, however often it occurs there.
    """

    def solve(table: pa.Table) -> pa.Table:
        column = table.column("numbers").combine_chunks()
        numbers = column.flatten().to_numpy()
        counts = np.diff(column.offsets.to_numpy())
        _, place, often = np.unique(numbers, return_inverse=True, return_counts=True)
        kept = often[place] > 1
        ends = np.concatenate(([0], np.cumsum(kept)))[np.concatenate(([0], np.cumsum(counts)))]
        some = np.diff(ends) > 0
        return pa.table({"shard": table.column("shard").combine_chunks().filter(pa.array(some)),
                         "numbers": pa.ListArray.from_arrays(np.append(ends[:-1][some], ends[-1]).astype(np.int32), numbers[kept])})

    return packed.groupBy("bucket").applyInArrow(solve, "shard long, numbers array<long>").groupBy("shard")


def _values(found: pa.Table) -> np.ndarray:
    column = found.column("numbers").combine_chunks()
    return (column.flatten().to_numpy() if len(column) else np.zeros(0, dtype=np.int64)).view(np.uint64)


def _letters(hashes: np.ndarray) -> np.ndarray:
    return hashes >> np.uint64(58)


def _inside(words: Words, length: int) -> np.ndarray:
    """Whether a run of ``length`` words starts at each word, without crossing into the next text."""
    return np.arange(len(words.starts)) + length <= np.repeat(words.word_bounds[1:], words.counts)


def named_phrases(words: Words, window: int) -> np.ndarray:
    """The phrases that the windows of these texts name: of each window, the one that mixes to the least number.

    A phrase named by many windows at one place is given once, at two places twice.
    """
    letters = _letters(word_hashes(words))
    n, wide = len(letters) - PHRASE + 1, window - PHRASE + 1
    if n < wide:
        return np.zeros(0, dtype=np.uint64)
    codes = np.zeros(n, dtype=np.uint64)
    for k in range(PHRASE):
        codes = codes << np.uint64(6) | letters[k : k + n]
    least = np.lib.stride_tricks.sliding_window_view(mix(codes), wide).argmin(axis=1) + np.arange(n - wide + 1)
    return codes[np.unique(least[_inside(words, window)[: len(least)]])]


def automaton(phrases: np.ndarray) -> ahocorasick.Automaton | None:
    """An Aho-Corasick automaton of phrases given as numbers; none if there are no phrases."""
    if not len(phrases):
        return None
    shifts = np.arange(6 * PHRASE - 6, -1, -6, dtype=np.uint64)
    letters = ((np.unique(phrases)[:, None] >> shifts & np.uint64(63)) + np.uint64(48)).astype(np.uint8).tobytes().decode()
    built = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
    for k in range(0, len(letters), PHRASE):
        built.add_word(letters[k : k + PHRASE])
    built.make_automaton()
    return built


def candidate_windows(words: Words, phrases: ahocorasick.Automaton | None, window: int) -> np.ndarray:
    """Hashes of the windows that hold a phrase of the automaton."""
    if phrases is None or len(words.starts) < window:
        return np.zeros(0, dtype=np.uint64)
    hashes = word_hashes(words)
    ends = phrases.iter((_letters(hashes) + np.uint64(48)).astype(np.uint8).tobytes().decode())
    found = np.zeros(len(hashes) + 1, dtype=np.int64)
    found[np.fromiter((end for end, _ in ends), dtype=np.int64) - PHRASE + 2] = 1
    before = np.cumsum(found)  # phrases that start before each word
    wide = window - PHRASE + 1
    near = before[wide:] > before[:-wide]
    runs = run_hashes(hashes, window)
    return runs[near[: len(runs)] & _inside(words, window)[: len(runs)]]


def _without(texts: pa.Table, repeated: np.ndarray, window: int) -> pa.Table:
    """The texts without the words of windows whose hashes are in ``repeated``, which is sorted."""
    n_words, n_removed, kept, removed = [], [], [], []
    for words in split_words(texts.column("text")) if len(texts) else ():
        gone = _covered(words, repeated, window)
        edges = np.flatnonzero(np.diff(np.concatenate(([0], gone, [0])))) if gone.any() else np.zeros(0, dtype=np.int64)
        n_words.append(words.counts)
        total = np.concatenate(([0], np.cumsum(gone)))[words.word_bounds]
        n_removed.append(np.diff(total))
        for i, (start, end) in enumerate(zip(words.word_bounds[:-1].tolist(), words.word_bounds[1:].tolist())):
            own = words.data[words.bounds[i] : words.bounds[i + 1]].tobytes().split()
            if total[i + 1] == total[i]:
                kept.append(b" ".join(own))
                removed.append([])
                continue
            kept.append(b" ".join(compress(own, (~gone[start:end]).tolist())))
            cuts = edges[np.searchsorted(edges, start, "right") : np.searchsorted(edges, end)].tolist()
            cuts = [start] * bool(gone[start]) + cuts + [end] * bool(gone[end - 1])
            removed.append([{"start": a - start, "end": b - start} for a, b in zip(cuts[::2], cuts[1::2])])
    count = lambda parts: np.concatenate([np.zeros(0, dtype=np.int64), *parts])
    return pa.table({
        "id": texts.column("id"), "n_words": count(n_words), "n_removed": count(n_removed),
        "kept": pa.array(kept, pa.binary()).cast(pa.string()),
        "removed": pa.array(removed, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))})


def _covered(words: Words, repeated: np.ndarray, window: int) -> np.ndarray:
    """Whether each word lies in a repeated window."""
    n = len(words.starts)
    if n < window or not len(repeated):
        return np.zeros(n, dtype=bool)
    runs = run_hashes(word_hashes(words), window)
    at = np.minimum(np.searchsorted(repeated, runs), len(repeated) - 1)
    hit = (repeated[at] == runs) & _inside(words, window)[: len(runs)]
    change = np.zeros(n + 1, dtype=np.int64)
    change[: len(hit)] += hit
    change[window : window + len(hit)] -= hit
    return np.cumsum(change[:-1]) > 0
