"""Encode and decode text with a lower-casing word tokenizer, many words at a time.

The tokenizer is a ``tokenizers`` file with byte-pair merges and word ends: text is put in NFC
and lower case, white space is dropped, and every word becomes bytes that merge into tokens. The
merging is done here in numpy. The symbols of many words lie in one array. In each round the
pairs of neighbours are looked up by binary search among the sorted keys of all known pairs, and
every word merges its pair of lowest rank.
"""

from __future__ import annotations

import functools
import json
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from demlake.llm.pieces import PieceTable, text_slices

WORD_END = "</w>"
MERGED_WORDS = 8192  #: words that are merged at a time
NO_RANK = np.iinfo(np.int64).max


def encode_words(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row ``id_col, ids`` per row of ``docs``: the token ids of the whole text, no special ones added.

    Null and empty texts, and those of white space alone, have no ids. Strings of special tokens
    in a text become those tokens. Repeated rows stay; other columns are ignored.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(tokenizer_path)
        for batch in batches:
            first = 0
            for texts in text_slices(batch.column("text")):
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(first, len(texts)), tokenizer.encode(texts)],
                                                 ["id", "ids"])
                first += len(texts)

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(encode, f"id {kind}, ids array<int>").withColumnRenamed("id", id_col)


def decode_words(encoded: DataFrame, tokenizer_path: str, ids_col: str = "ids") -> DataFrame:
    """``encoded`` with its column of token ids replaced by ``text``, special tokens included.

    As the file names no decoder, tokens keep their word ends and stand apart by blanks. Null ids
    give a null text.
    """
    others = [c for c in encoded.columns if c != ids_col]
    out = encoded.select(*others, ids_col)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in out.schema.fields[:-1])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer.of(tokenizer_path)
        for batch in batches:
            step = max(1, len(batch) * (1 << 20) // max(len(batch.column(ids_col).flatten()), 1))
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], tokenizer.decode(part.column(ids_col))],
                                                 [*others, "text"])

    return out.mapInArrow(decode, ", ".join(x for x in (schema, "text string") if x))


class WordTokenizer:
    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, merges = spec["model"]["vocab"], spec["model"]["merges"]
        self._special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        split = next(p for p in spec["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self._word = regex.compile(split["pattern"]["Regex"])
        self._specials = regex.compile("(" + "|".join(map(regex.escape, self._special)) + ")")
        names = vocabulary | self._special
        tokens = np.full(max(names.values()) + 1, "", dtype=object)
        for token, i in names.items():
            tokens[i] = token
        self._tokens = pa.array(tokens.tolist(), pa.string())

        letters = _byte_letters()
        self._inner = np.array([vocabulary[c] for c in letters], dtype=np.int64)
        self._last = np.array([vocabulary[c + WORD_END] for c in letters], dtype=np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in merges]
        keys = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in pairs], dtype=np.int64)
        order = np.argsort(keys, kind="stable")
        self._keys, self._ranks = keys[order], order
        self._merged = np.array([vocabulary[a + b] for a, b in pairs], dtype=np.int64)[order]
        self._pieces = PieceTable(self._encode_pieces, most=150_000)

    @staticmethod
    @functools.lru_cache(2)
    def of(path: str) -> WordTokenizer:
        """One tokenizer for all tasks of a worker."""
        return WordTokenizer(path)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        pieces = pc.split_pattern(pc.replace_substring(texts, "\n", " "), " ")
        ids, bounds = self._pieces.ids(pieces.flatten())
        offsets = pieces.offsets.to_numpy()
        return pa.ListArray.from_arrays(pa.array(bounds[offsets - offsets[0]].astype(np.int32)), pa.array(ids.view(np.int32)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        offsets = ids.offsets.to_numpy()
        tokens = pa.ListArray.from_arrays(pa.array(offsets - offsets[0], pa.int32()), self._tokens.take(ids.flatten()))
        return pc.if_else(ids.is_valid(), pc.binary_join(tokens, " "), pa.scalar(None, pa.string()))

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces of text that end at white space."""
        words: dict[str, int] = {}
        places, owners = [], []  # words and, as negative numbers, special tokens
        for k, piece in enumerate(pieces):
            for part in self._specials.split(piece) if "<" in piece else (piece,):
                if part in self._special:
                    places.append(-1 - self._special[part])
                    owners.append(k)
                    continue
                for word in self._word.findall(_lowered(part)):
                    places.append(words.setdefault(word, len(words)))
                    owners.append(k)
        ids, bounds = self._merge_all(list(words))
        parts = [np.array([-1 - w]) if w < 0 else ids[bounds[w] : bounds[w + 1]] for w in places]
        counts = np.bincount(owners, weights=[len(p) for p in parts], minlength=len(pieces)).astype(np.int64)
        return (np.concatenate(parts) if parts else np.zeros(0)).astype(np.uint32), counts

    def _merge_all(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """``merge_words`` some thousand at a time, as its arrays take about a hundred bytes a letter."""
        parts = [self.merge_words(words[i : i + MERGED_WORDS]) for i in range(0, max(len(words), 1), MERGED_WORDS)]
        counts = np.concatenate([np.diff(bounds) for _, bounds in parts])
        return np.concatenate([ids for ids, _ in parts]), np.concatenate(([0], np.cumsum(counts)))

    def merge_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The tokens of all words in a row and the bounds of each word."""
        raw = [w.encode() for w in words]
        lengths = np.array([len(w) for w in raw], dtype=np.int64)
        data = np.frombuffer(b"".join(raw), dtype=np.uint8)
        symbols, word = self._inner[data], np.repeat(np.arange(len(words)), lengths)
        ends = np.cumsum(lengths) - 1
        symbols[ends] = self._last[data[ends]]
        done_symbols, done_words = [], []
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self._keys, key), len(self._keys) - 1)
            rank = np.where((self._keys[at] == key) & (word[:-1] == word[1:]), self._ranks[at], NO_RANK)
            rank, at = np.append(rank, NO_RANK), np.append(at, 0)
            starts = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.minimum.reduceat(rank, starts)
            lowest = np.repeat(lowest, np.diff(np.append(starts, len(word))))
            ready = lowest == NO_RANK  # words that nothing merges in any more
            done_symbols.append(symbols[ready])
            done_words.append(word[ready])
            hit = (rank == lowest) & ~ready
            # in a run of overlapping pairs (aaaa) the first, third, ... merge
            hit &= _since_run(hit) % 2 == 0
            symbols = np.where(hit, self._merged[at], symbols)
            keep = ~ready & ~np.concatenate(([False], hit[:-1]))
            symbols, word = symbols[keep], word[keep]
        word = np.concatenate(done_words) if done_words else np.zeros(0, dtype=np.int64)
        order = np.argsort(word, kind="stable")
        symbols = np.concatenate(done_symbols)[order] if done_symbols else np.zeros(0, dtype=np.int64)
        return symbols, np.concatenate(([0], np.cumsum(np.bincount(word, minlength=len(words)))))


def _since_run(hit: np.ndarray) -> np.ndarray:
    """How many places before each place its run of hits began."""
    place = np.arange(len(hit))
    begins = hit & ~np.concatenate(([False], hit[:-1]))
    return place - np.maximum.accumulate(np.where(begins, place, 0))


def _lowered(text: str) -> str:
    """NFC, then every character in lower case by itself, so a final sigma is like any other."""
    if text.isascii():
        return text.lower()
    return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = (b for b in range(256) if b not in shown)
    letters = {b: chr(b) for b in shown} | {b: chr(256 + k) for k, b in enumerate(hidden)}
    return [letters[b] for b in range(256)]
