"""Removal of repeated passages against a count of all windows. The texts are made up for the test."""

import collections
import random
import re

import pytest

from demlake.llm import repeated_passages
from demlake.llm.repeated_passages import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed, n):
    return " ".join(random.Random(seed).choices([f"w{i}" for i in range(400)], k=n))


SHARED = prose(1, 60)
TEXTS = [
    None, "", " \n\t", "one", prose(2, 34), prose(2, 34), prose(3, 35), prose(3, 35).replace(" ", "\n"),
    f"{prose(4, 50)} {SHARED} {prose(5, 40)}", f"{SHARED} x {prose(6, 80)}", f"{prose(7, 9)} {SHARED}", SHARED.upper(),
    " ".join(SHARED.split()[10:45]), " ".join(SHARED.split()[10:44]), "again " * 36, "ever " * 35, f"{prose(8, 40)} " * 2,
    "é" * 20_000 + " " + SHARED, prose(9, 30_000), prose(9, 30_000).replace("w7 ", "new ", 3),
]


def expected(texts, window=35):
    words = [WORD.findall(t or "") for t in texts]
    seen = collections.Counter(tuple(w[i : i + window]) for w in words for i in range(len(w) - window + 1))
    for w in words:
        gone = {k for i in range(len(w) - window + 1) if seen[tuple(w[i : i + window])] > 1 for k in range(i, i + window)}
        yield len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone), gone


@pytest.mark.parametrize("shard_bytes", [repeated_passages.SHARD_BYTES, 20_000])
def test_every_word_of_a_repeated_window_goes(spark, monkeypatch, shard_bytes):
    monkeypatch.setattr(repeated_passages, "SHARD_BYTES", shard_bytes)
    docs = spark.createDataFrame([(i, t, 7, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, shard int, kept string")
    found = remove_repeated_passages(docs).orderBy("doc_id").collect()
    assert found[0].asDict().keys() == {"doc_id", "n_words", "n_removed", "kept", "removed"}
    for row, (n, removed, kept, gone) in zip(found, expected(TEXTS), strict=True):
        assert (row.n_words, row.n_removed, row.kept) == (n, removed, kept), row.doc_id
        assert {k for r in row.removed for k in range(r.start, r.end)} == gone


def test_rows_without_ids_and_tables_without_rows(spark):
    text = prose(11, 40)
    docs = spark.createDataFrame([(None, text), (None, text), (1, text), (1, "short")], "id string, body string")
    found = remove_repeated_passages(docs, "id", "body").collect()
    assert sorted((str(r.id), r.n_removed) for r in found) == [("1", 0), ("1", 40), ("None", 40), ("None", 40)]
    assert remove_repeated_passages(docs.limit(0), "id", "body").count() == 0
