"""Clean texts line by line, then reject documents that lose too much.

A line fails if it is navigation, boilerplate, strewn with symbols, or if no sentence mark ends it. Failing lines
are removed. A document is rejected if over half of its word characters were in them, if it has
hardly any words, or if it mostly repeats itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demlake.llm.pieces import text_slices
from demlake.llm.words import mix, run_hashes, split_words, word_hashes

LEAST_WORDS = 20
MOST_REPEATED = 30  #: per cent of a document's words in windows that it has twice or more
WINDOW = 8
MOST_REMOVED = 0.5  #: part of a document's word characters in removed lines
SHORT_LINE = 25  #: words up to which a line can be boilerplate
SYMBOLS = "#*$%&|<>"
#: Phrases of notices and page furniture.
BOILERPLATE = (
    r"all rights reserved|copyright|©|licen[cs]ed? under|released under|terms of (use|service)|privacy policy|"
    r"cookie|subscribe|newsletter|sign (in|up)|log ?in|click here|read more|share this|skip to|javascript"
)
SENTENCE_MARK = r"""[.!?…:;。！？]["'”’»)\]]*\s*$"""
NAVIGATION_MARK = r"[|»›•·>]"

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_removed_lines")


def clean_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: its id, the cleaned text, measures of the whole text and verdicts.

    ``n_words`` counts words between white space and ``word_chars`` their characters; ``n_symbols``
    counts characters of ``SYMBOLS``; ``n_dup_lines`` lines with a word that equal an earlier line;
    ``n_repeat_words`` words in windows of 8 words that occur twice or more. ``base_failed`` is the
    verdict on words and repetition alone, ``kept`` the final one. Null texts count as empty and
    have an empty cleaned text. Other columns are ignored.
    """
    kind = docs.schema[id_col].dataType.simpleString()

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in text_slices(batch.column("text")):
                cleaned, measures, removed = _clean(texts)
                n, repeated = measures["n_words"], measures["n_repeat_words"]
                failed = (n < LEAST_WORDS) | (100 * repeated > MOST_REPEATED * n)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(first, len(texts)), cleaned.cast(pa.string()),
                     *(pa.array(measures[k].astype(np.int64)) for k in MEASURES),
                     pa.array(failed), pa.array(~failed & (removed <= MOST_REMOVED))],
                    ["id", "cleaned", *MEASURES, "base_failed", "kept"])
                first += len(texts)

    columns = ", ".join(f"{k} long" for k in MEASURES)
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        clean, f"id {kind}, cleaned string, {columns}, base_failed boolean, kept boolean").withColumnRenamed("id", id_col)


def _clean(texts: pa.Array) -> tuple[pa.Array, dict[str, np.ndarray], np.ndarray]:
    """Cleaned texts, measures, and the part of each text's word characters in removed lines."""
    split = pc.split_pattern(texts, "\n")
    lines, cuts = split.flatten(), split.offsets.to_numpy()
    doc = np.repeat(np.arange(len(texts)), np.diff(cuts))
    words, chars = _word_measures(lines)
    per_doc = lambda x: np.bincount(doc, weights=x, minlength=len(texts)).astype(np.int64)

    matches = lambda pattern: pc.match_substring_regex(lines, pattern, ignore_case=True).to_numpy(zero_copy_only=False)
    marks = pc.count_substring_regex(lines, NAVIGATION_MARK).to_numpy()
    navigation = (marks >= 2) & (4 * marks >= words)
    boilerplate = (words <= SHORT_LINE) & matches(BOILERPLATE)
    strewn = 4 * pc.count_substring_regex(lines, f"[{SYMBOLS}]+").to_numpy() >= np.maximum(words, 8)
    failed = (words > 0) & (navigation | boilerplate | strewn | ~matches(SENTENCE_MARK))

    has_word = np.flatnonzero(words > 0)
    named = np.array(lines.dictionary_encode().indices)[has_word].astype(np.int64) * len(texts) + doc[has_word]
    earlier = np.ones(len(has_word), dtype=bool)
    earlier[np.unique(named, return_index=True)[1]] = False
    measures = {
        "n_words": per_doc(words), "word_chars": per_doc(chars),
        "n_symbols": pc.count_substring_regex(texts, f"[{SYMBOLS}]").to_numpy(),
        "n_dup_lines": np.bincount(doc[has_word], weights=earlier, minlength=len(texts)),
        "n_repeat_words": _repeated_words(texts), "n_removed_lines": per_doc(failed),
    }
    kept_cuts = np.concatenate(([0], np.cumsum(np.bincount(doc[~failed], minlength=len(texts)))))
    kept_lines = pa.ListArray.from_arrays(pa.array(kept_cuts, pa.int32()), lines.filter(pa.array(~failed)))
    removed = per_doc(chars * failed) / np.maximum(measures["word_chars"], 1)
    return pc.binary_join(kept_lines, pa.scalar("\n", pa.large_string())), measures, removed


def _word_measures(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Words of each line and characters in them."""
    counts, chars = [], []
    for words in split_words(lines):
        counts.append(words.counts)
        begins = np.concatenate(([0], np.cumsum((words.data & 0xC0) != 0x80)))
        own = np.concatenate(([0], np.cumsum(begins[words.ends] - begins[words.starts])))
        chars.append(np.diff(own[words.word_bounds]))
    return np.concatenate(counts), np.concatenate(chars)


def _repeated_words(texts: pa.Array) -> np.ndarray:
    out = []
    for words in split_words(texts):
        runs = run_hashes(word_hashes(words), WINDOW)
        doc = np.repeat(np.arange(len(words.counts)), words.counts)
        inside = np.flatnonzero(doc[: len(runs)] == doc[WINDOW - 1 :][: len(runs)])
        own = mix(runs[inside] + doc[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(own)
        same = own[order][1:] == own[order][:-1]
        twice = np.zeros(len(own) + 1, dtype=bool)
        twice[:-1][order[1:][same]] = twice[:-1][order[:-1][same]] = True
        edges = np.zeros(len(doc) + 1, dtype=np.int64)
        edges[inside[twice[:-1]]] += 1
        np.subtract.at(edges, inside[twice[:-1]] + WINDOW, 1)
        out.append(np.bincount(doc, weights=np.cumsum(edges)[:-1] > 0, minlength=len(words.counts)))
    return np.concatenate(out)
