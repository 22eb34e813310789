"""Near words and forms against a comparison of all pairs. The words are made up for the test."""

import collections
import random

import pytest

from demlake.llm import spelling_variants as sv


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(counts, ratio=2):
    close = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(xs, key=lambda x: (-counts[x], x)) for w, xs in close.items() if xs}
    form = {w: x for w, x in best.items() if counts[x] >= ratio * counts[w]}
    for w in counts:
        root = w
        while root in form:
            root = form[root]
        yield w, form.get(w), root, counts[w], len(close[w]), counts.get(form.get(w))


def vocabulary():
    rng = random.Random(5)
    words = {"".join(rng.choices("abé", k=rng.randint(5, 8))): rng.randint(3, 40) for _ in range(400)}
    long = "x" * 300
    return words | {long: 9, long + "y": 3, "aaaaa": 3, "aaaaaa": 6, "aaaaaaa": 12, "日本語の言葉": 4, "日本語言葉": 8, "alone": 3}


@pytest.mark.parametrize("most_frequent, shard_words", [(sv.MOST_FREQUENT, sv.SHARD_WORDS), (40, 50)])
def test_forms_and_near_words(spark, monkeypatch, most_frequent, shard_words):
    monkeypatch.setattr(sv, "MOST_FREQUENT", most_frequent)
    monkeypatch.setattr(sv, "SHARD_WORDS", shard_words)
    counts = vocabulary()
    rows = [(w, 1, "z") for w, n in counts.items() for _ in range(n)]
    rows += [(None, 1, "z"), ("", 1, "z"), ("rarer", 1, "z"), ("rarer", 1, "z")] + [("four", 1, "z")] * 9
    random.Random(1).shuffle(rows)
    found = sv.spelling_variants(spark.createDataFrame(rows, "word string, n int, near string"))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, found.collect())) == sorted(expected(counts))


def test_an_edit_affects_no_more_grams_than_said():
    frequent = collections.Counter({"ab": 9, "ba": 8, "aba": 7, "bab": 6, "^a": 5})
    rng = random.Random(3)
    for _ in range(300):
        word = "".join(rng.choices("ab", k=rng.randint(5, 9)))
        at = rng.randrange(len(word))
        edited = word[:at] + rng.choice(["", "a", "b", "ab"]) + word[at + 1 :]
        grams, others = ([w[a:b] for a, b in sv.decompose(w, frequent)] for w in (f"^{word}$", f"^{edited}$"))
        lost = collections.Counter(grams) - collections.Counter(others)
        assert lost.total() <= sv.affected(sv.decompose(f"^{word}$", frequent), len(word) + 2)


def test_no_words(spark):
    assert sv.spelling_variants(spark.createDataFrame([(None,)], "word string")).count() == 0
