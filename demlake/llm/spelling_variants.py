"""Group spelling variants: words one edit apart, and the common word that each rare one stands for.

An index of grams of variable length finds the near words:

1. Dictionary: grams of two letters and more are counted over all words. Those in very many words are
   frequent; the dictionary holds only them, so its size is bounded whatever the number of words.
2. Decomposition: from each letter of a word starts one gram, the shortest that is not frequent. It depends
   on its own letters alone, so an edit changes just the grams that cover it.
3. Merging: per word, the most grams that one edit can affect is known. If all but so many must agree, two near
   words share one of their rarest grams, that number and one more; only those lists are merged.
4. Verification: words that meet in a list are compared letter by letter.

All letters to one side of an edit stay as they are. A list is therefore cut by what precedes the gram, for
edits after it, and by what follows it, for edits before it.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demlake.session import cut_lineage

SHORTEST, LONGEST = 2, 5  #: letters of a gram
FREQUENT = 100  #: occurrences beyond which a gram is frequent, at least
MOST_FREQUENT = 200_000  #: entries of the dictionary at most
SHARD_WORDS = 20_000  #: words, about, whose lists are merged in one task
PAIRS = 1 << 20  #: pairs compared at a time


def spelling_variants(words: DataFrame, word_col: str = "word", min_letters: int = 5, min_count: int = 3,
                      ratio: float = 2.0) -> DataFrame:
    """One row ``word, form, root, n, n_near, form_n`` per distinct word of ``words``.

    ``words`` has a row for every occurrence. Words of fewer than ``min_letters`` code points (5 at
    least) or ``min_count`` occurrences take no part, nor do nulls. Two words are near if one inserted,
    deleted or replaced code point makes them equal. ``n`` counts a word's occurrences, ``n_near`` its near
    words. Its ``form`` is the near word with the most occurrences (of equal ones the first in code-point
    order) if it has ``ratio`` times as many as the word, else null; ``form_n`` is their number. ``root`` is where the
    forms lead from the word, or the word itself. Other columns are ignored.
    """
    if min_letters < LONGEST or ratio <= 1:
        raise ValueError(f"words need {LONGEST} letters or more and a ratio above 1")
    words = words.select(F.col(word_col).alias("word"))
    counts = cut_lineage(words.where(F.char_length("word") >= min_letters).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count))
    near = near_words(counts).repartition("word").groupBy("word", "near").agg(F.first("near_n").alias("near_n"))
    near = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct(-F.col("near_n"), "near")).alias("best"))
    known = cut_lineage(counts.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.col1") >= ratio * F.col("n"), F.col("best")).alias("best")))
    roots = _roots(known.where("best is not null").select("word", F.col("best.near").alias("root")))
    return known.join(roots, "word", "left").select(
        F.col("word"), F.col("best.near").alias("form"), F.coalesce("root", "word").alias("root"), "n", "n_near",
        (-F.col("best.col1")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """Follow ``forms(word, root)`` to their ends, twice as far each time. Counts grow along them, so they are short."""
    while True:
        onward = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        further = cut_lineage(forms.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), "next"))
        forms = further.select("word", "root")
        if further.where("next is not null").isEmpty():
            return forms


def near_words(counts: DataFrame) -> DataFrame:
    """All near words of ``counts(word, n)``: ``word, near, near_n``, some of them repeatedly."""
    n_words = counts.count()
    frequent = frequent_grams(counts)
    lists = counts.mapInArrow(lambda batches: _listed(batches, frequent), "list string, word string, n long")
    shards = max(1, -(-n_words // SHARD_WORDS))
    return lists.withColumn("shard", F.pmod(F.xxhash64("list"), F.lit(shards))).groupBy("shard").applyInArrow(
        _merge, "word string, near string, near_n long")


def frequent_grams(counts: DataFrame) -> dict[str, int]:
    """The dictionary: grams of at most ``LONGEST`` letters with their number over all words, if it is high.

    The bar rises with the number of grams so that no more than ``MOST_FREQUENT`` can pass it.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen = Counter()
            for word in batch.column(0).to_pylist():
                word = f"^{word}$"
                for size in range(SHORTEST, LONGEST + 1):
                    seen.update(word[i : i + size] for i in range(len(word) - size + 1))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                             ["gram", "n"])

    letters = counts.agg(F.sum(F.char_length("word") + 1)).first()[0] or 0
    bar = max(FREQUENT, letters * (LONGEST - SHORTEST + 1) // MOST_FREQUENT)
    grams = counts.select("word").mapInArrow(count, "gram string, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    table = grams.where(F.col("n") > bar).toArrow()
    return dict(zip(table.column("gram").to_pylist(), table.column("n").to_pylist()))


def decompose(word: str, frequent: dict[str, int]) -> list[tuple[int, int]]:
    """The places ``start, end`` of the grams of a word that is already between its marks ``^`` and ``$``."""
    grams = []
    for start in range(len(word) - 1):
        end = start + SHORTEST
        while end < len(word) and end - start < LONGEST and word[start:end] in frequent:
            end += 1
        grams.append((start, end))
    return grams


def affected(grams: list[tuple[int, int]], length: int) -> int:
    """The most grams that one edit of a word of ``length`` characters, marks included, can affect."""
    change = [0] * (length + 1)
    for start, end in grams:
        change[start] += 1
        change[end] -= 1
    most = now = 0
    for x in change:
        now += x
        most = max(most, now)
    return most


def _listed(batches: Iterator[pa.RecordBatch], frequent: dict[str, int]) -> Iterator[pa.RecordBatch]:
    """Each word with the lists that it is in: of its rarest grams, with all that precedes or all that follows."""
    for batch in batches:
        lists, rows = [], []
        for row, word in enumerate(batch.column(0).to_pylist()):
            word = f"^{word}$"
            grams = decompose(word, frequent)
            order = sorted((frequent.get(word[a:b], 0), word[a:b], a, b) for a, b in grams)
            last = order[min(affected(grams, len(word)), len(order) - 1)][:2]
            own = set()
            for rarity, gram, a, b in order:
                if (rarity, gram) > last:
                    break
                own |= {word[:b], word[a:]}
            lists += own
            rows += [row] * len(own)
        rows = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(lists, pa.string()), batch.column(0).take(rows), batch.column(1).take(rows)],
                                         ["list", "word", "n"])


def _merge(table: pa.Table) -> pa.Table:
    """Compare the words of each list whose lengths differ by one at most, and give the near ones, both ways."""
    words = table.column("word").combine_chunks().dictionary_encode()
    lists = table.column("list").combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
    names, word = words.dictionary, words.indices.to_numpy()
    n = np.zeros(len(names), dtype=np.int64)
    n[word] = table.column("n").to_numpy()
    texts = names.to_pylist()
    sizes = np.array([len(t) for t in texts], dtype=np.int64)
    starts = np.concatenate(([0], np.cumsum(sizes)))
    letters = np.frombuffer("".join(texts).encode("utf-32-le"), dtype=np.uint32)

    wide = int(sizes.max()) + 3
    place = lists * wide + sizes[word]
    order = np.argsort(place, kind="stable")
    word, place = word[order], place[order]
    ends = np.searchsorted(place, np.minimum(place + 1, (place // wide + 1) * wide - 1), side="right")
    partners = ends - np.arange(len(word)) - 1
    before = np.concatenate(([0], np.cumsum(partners)))
    found = [np.zeros(0, dtype=np.int64)]
    for low in range(0, int(before[-1]), PAIRS):
        pairs = np.arange(low, min(low + PAIRS, before[-1]))
        first = np.searchsorted(before, pairs, side="right") - 1
        a, b = word[first], word[first + 1 + pairs - before[first]]
        close = one_edit(letters, starts, a, b)
        found.append(a[close].astype(np.int64) * len(names) + b[close])
    both = np.unique(np.concatenate(found))
    a, b = both // max(len(names), 1), both % max(len(names), 1)
    a, b = np.concatenate((a, b)), np.concatenate((b, a))
    return pa.table({"word": names.take(pa.array(a)), "near": names.take(pa.array(b)), "near_n": n[b]})


def one_edit(letters: np.ndarray, starts: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether words ``a[i]`` and ``b[i]`` differ by exactly one edit; word k holds ``letters[starts[k]:starts[k + 1]]``.

    Lengths may differ by one at most. Compares from the left until the first difference, then from the right.
    """
    size_a, size_b = starts[a + 1] - starts[a], starts[b + 1] - starts[b]
    least, most = np.minimum(size_a, size_b), np.maximum(size_a, size_b)
    same = np.zeros(len(a), dtype=np.int64)
    for at, step in ((starts[:-1], 1), (starts[1:] - 1, -1)):
        alive, k = np.flatnonzero(same < least), 0
        while len(alive):
            alive = alive[letters[at[a[alive]] + k] == letters[at[b[alive]] + k]]
            same[alive] += 1
            k += step
            alive = alive[abs(k) < least[alive]]
    return (a != b) & (same >= most - 1)
