"""Token ids of a corpus in a compact file format, and their way back.

The format is a Parquet dataset with a row per document, its rows and files in the order of the
ids. Token ids are stored by patched frame of reference: blocks of 128 ids, each less the
block's least id and packed with as many bits as nine tenths of the ids need. The others keep
their low bits there and have their full value in a list of exceptions. ``block_starts`` tells
where each block begins, so any block can be read alone.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from demlake.llm.pieces import PieceTable, text_slices

BLOCK = 128
WIDTH_SHARE = 0.9  #: part of a block's ids that its width must hold
IDS_AT_ONCE = 1 << 18  #: ids that are unpacked together, about, which takes some 80 bytes for each
PIECES_AT_ONCE = 250  #: the tokenizer is slower on long texts
END_ID = 0  #: follows the last id of each document
FORMAT = ("shard int, start_in_shard long, {id} long, n_tokens long, lows array<int>, widths binary, "
          "block_starts array<int>, packed binary, exceptions array<struct<at: int, value: int>>")

#: Space other than single blanks and line feeds: such texts are encoded whole.
_UNUSUAL_SPACE = (r"[ \n][ \n]|[\t\v\f\r\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
                  r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]")


def write_token_blocks(docs: DataFrame, tokenizer_path: str, path: str, id_col: str = "doc_id",
                       text_col: str = "text") -> None:
    """Encode every text with a byte-level tokenizer and write the ids to ``path``.

    Every document ends with ``END_ID``; null and empty texts have that id alone. Documents go in
    ascending order of their id, null ids first; rows that repeat an id are all written, next to
    each other. Other columns are ignored. ``tokenizer_path`` must exist on every executor.
    """
    ordered = (docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
               .repartitionByRange(id_col).sortWithinPartitions(id_col))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, start, shard = ByteLevelEncoder.of(tokenizer_path), 0, TaskContext.get().partitionId()
        for batch in batches:
            first, keys = 0, batch.column(id_col)
            for texts in text_slices(batch.column("text")):
                ids, bounds = encoder.encode(texts)
                counts = np.diff(bounds)
                starts = start + bounds[:-1]
                start += int(bounds[-1])
                packed = pack_ids(ids, bounds)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(counts), shard), pa.int32()), pa.array(starts, pa.int64()),
                     keys.slice(first, len(texts)), pa.array(counts, pa.int64()), *packed.values()],
                    ["shard", "start_in_shard", id_col, "n_tokens", *packed])
                first += len(texts)

    ordered.mapInArrow(pack, FORMAT.format(id=id_col)).write.parquet(path)


def read_token_blocks(spark: SparkSession, path: str, id_col: str = "doc_id") -> DataFrame:
    """The documents of ``path``: ``id_col, start, n_tokens, tokens``.

    ``start`` counts the ids of all documents before this one; ``tokens`` holds the ids, the end
    id included, as little-endian unsigned 32-bit integers.
    """
    files = spark.read.parquet(path)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n"))
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))

    rows = files.mapInArrow(lambda batches: unpacked(batches, id_col), f"shard int, start_in_shard long, {id_col} long, n_tokens long, tokens binary")
    return rows.join(F.broadcast(shards), "shard").select(  # a row for each file
        id_col, (F.col("before") + F.col("start_in_shard")).alias("start"), "n_tokens", "tokens")


def unpacked(batches: Iterator[pa.RecordBatch], id_col: str) -> Iterator[pa.RecordBatch]:
    """The documents of rows in the file format, with their ids as ``tokens``."""
    names = ["shard", "start_in_shard", id_col, "n_tokens"]
    for batch in batches:
        counts = batch.column("n_tokens").to_numpy()
        groups = np.searchsorted(np.cumsum(counts), np.arange(0, max(counts.sum(), 1), IDS_AT_ONCE), side="left")
        cuts = np.unique(np.concatenate((groups, [0, len(counts)])))
        for i, j in zip(cuts[:-1], cuts[1:]):
            part = batch.slice(i, j - i)
            ids, bounds = unpack_ids(part)
            tokens = pa.Array.from_buffers(pa.large_binary(), j - i, [None, pa.py_buffer(4 * bounds), pa.py_buffer(ids)])
            yield pa.RecordBatch.from_arrays([*map(part.column, names), tokens.cast(pa.binary())], [*names, "tokens"])


class ByteLevelEncoder:
    """Encodes whole texts as the tokenizers library does, asking it once for each distinct piece.

    A piece is a blank or line feed with the word after it. No token of a byte-level tokenizer
    with the usual split pattern reaches over the start of such a piece.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._line, self._cut, self._blank = map(self._encode, "\n\r ")
        if not len(self._line) == len(self._cut) == len(self._blank) == 1:
            raise ValueError("the tokenizer needs one id each for line feed, carriage return and blank")
        self._pieces = PieceTable(self._encode_pieces)

    @staticmethod
    @functools.lru_cache(2)
    def of(path: str) -> ByteLevelEncoder:
        """One encoder for all tasks of a worker."""
        return ByteLevelEncoder(path)

    def _encode(self, text: str) -> np.ndarray:
        # the batch form that leaves out the tokens' places in the text, which nothing here needs
        return np.array(self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, dtype=np.uint32)

    def _encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [], []
        for i in range(0, len(pieces), PIECES_AT_ONCE):  # joined by a character that is a token of its own
            some = pieces[i : i + PIECES_AT_ONCE]
            bare = [k for k, x in enumerate(some) if x in ("", "\n")]  # these would merge with the joint
            for k in bare:
                some[k] = "\nx"
            joined = self._encode("\r".join([x if x[:1] == "\n" else " " + x for x in some]))
            cuts = np.concatenate(([-1], np.flatnonzero(joined == self._cut[0]), [len(joined)]))
            keep = joined != self._cut[0]
            for k in bare:
                joined[cuts[k] + 1] = (self._line if pieces[i + k] else self._blank)[0]
                keep[cuts[k] + 2 : cuts[k + 1]] = False
            ids.append(joined[keep])
            counts.append(np.add.reduceat(keep, np.minimum(cuts[:-1] + 1, len(joined) - 1), dtype=np.int64))
        return np.concatenate(ids), np.concatenate(counts)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, each followed by ``END_ID``, and the bounds of each text."""
        whole = pc.match_substring_regex(texts, _UNUSUAL_SPACE)
        plain = pc.if_else(whole, pa.scalar("", pa.large_string()), texts)
        marked = pc.binary_join_element_wise(pa.scalar("\n", pa.large_string()), pc.replace_substring(plain, "\n", " \n"),
                                             pa.scalar("", pa.large_string()))
        pieces = pc.split_pattern(marked, " ")
        ids, bounds = self._pieces.ids(pieces.flatten())
        offsets = pieces.offsets.to_numpy()
        bounds = bounds[offsets - offsets[0]]
        ids[bounds[1:-1]] = END_ID  # the line feed put before each text becomes the end of the one before
        ids, bounds = np.append(ids[1:], np.uint32(END_ID)), bounds
        if not pc.any(whole).as_py():
            return ids, bounds
        parts = [ids[i:j] for i, j in zip(bounds[:-1], bounds[1:])]
        for k in np.flatnonzero(whole.to_numpy(zero_copy_only=False)):
            parts[k] = np.append(self._encode(texts[int(k)].as_py()), np.uint32(END_ID))
        return np.concatenate(parts), np.concatenate(([0], np.cumsum([len(x) for x in parts])))


def pack_ids(ids: np.ndarray, bounds: np.ndarray) -> dict[str, pa.Array]:
    """The blocks of each document ``ids[bounds[i]:bounds[i + 1]]`` as columns of the file format."""
    counts = np.diff(bounds)
    blocks = -(-counts // BLOCK)
    block_bounds = np.concatenate(([0], np.cumsum(blocks)))
    doc = np.repeat(np.arange(len(counts)), blocks)
    first = bounds[doc] + BLOCK * (np.arange(len(doc)) - block_bounds[doc])
    held = np.minimum(bounds[doc + 1] - first, BLOCK)
    values = ids[np.minimum(first[:, None] + np.arange(BLOCK), first[:, None] + held[:, None] - 1)].astype(np.uint64)
    lows = values.min(axis=1, initial=np.uint64(2**32 - 1)) if len(values) else np.zeros(0, dtype=np.uint64)
    values -= lows[:, None]
    bits = np.frexp(values.astype(np.float64))[1]
    widths = np.sort(bits, axis=1)[:, int(WIDTH_SHARE * (BLOCK - 1))]
    over = (bits > widths[:, None]) & (np.arange(BLOCK) < held[:, None])
    sizes = -(-held * widths // 8)
    ends = np.concatenate(([0], np.cumsum(sizes)))
    packed = np.zeros(ends[-1] + 4 * BLOCK, dtype=np.uint8)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        rows = _to_bits(values[own] & np.uint64((1 << int(width)) - 1), int(width))
        inside = np.arange(rows.shape[1]) < sizes[own][:, None]
        packed[(ends[own][:, None] + np.arange(rows.shape[1]))[inside]] = rows[inside]
    byte_bounds = ends[block_bounds]
    row, column = np.nonzero(over)
    per_doc = np.concatenate(([0], np.cumsum(np.bincount(doc[row], minlength=len(counts)))))
    at = (row - block_bounds[doc[row]]) * BLOCK + column
    lists = lambda cuts, items: pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), items)
    binary = lambda cuts, data: pa.Array.from_buffers(
        pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)])
    return {
        "lows": lists(block_bounds, pa.array(lows.astype(np.int32))),
        "widths": binary(block_bounds, widths.astype(np.uint8)),
        "block_starts": lists(block_bounds, pa.array((ends[:-1] - byte_bounds[doc]).astype(np.int32))),
        "packed": binary(byte_bounds, packed),
        "exceptions": lists(per_doc, pa.StructArray.from_arrays(
            [pa.array(at.astype(np.int32)), pa.array(values[row, column].astype(np.int32))], ["at", "value"])),
    }


def unpack_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all documents of ``batch`` in a row and the bounds of each."""
    counts = batch.column("n_tokens").to_numpy()
    bounds = np.concatenate(([0], np.cumsum(counts)))
    blocks = -(-counts // BLOCK)
    block_bounds = np.concatenate(([0], np.cumsum(blocks)))
    doc = np.repeat(np.arange(len(counts)), blocks)
    data, lengths = _bytes_of(batch.column("packed"))
    widths = _bytes_of(batch.column("widths"))[0].astype(np.int64)
    starts = batch.column("block_starts").flatten().to_numpy() + np.concatenate(([0], np.cumsum(lengths)))[doc]
    data = np.concatenate((data, np.zeros(4 * BLOCK, dtype=np.uint8)))
    values = np.zeros((len(doc), BLOCK), dtype=np.uint64)
    for width in np.unique(widths[widths > 0]):
        own = np.flatnonzero(widths == width)
        rows = data[np.minimum(starts[own][:, None] + np.arange(int(width) * BLOCK // 8), len(data) - 1)]
        values[own] = _from_bits(np.ascontiguousarray(rows), int(width))
    exceptions = batch.column("exceptions")
    of = np.repeat(np.arange(len(counts)), exceptions.value_lengths().to_numpy())
    flat = exceptions.flatten()
    at = flat.field("at").to_numpy()
    values[block_bounds[of] + at // BLOCK, at % BLOCK] = flat.field("value").to_numpy()
    values += batch.column("lows").flatten().to_numpy().astype(np.uint64)[:, None]
    place = BLOCK * (np.arange(len(doc)) - block_bounds[doc])
    return values[np.arange(BLOCK) < (counts[doc] - place)[:, None]].astype("<u4"), bounds


def _bytes_of(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    lengths = pc.binary_length(column).to_numpy()
    return np.frombuffer(b"".join(column.to_pylist()), dtype=np.uint8), lengths


def _to_bits(values: np.ndarray, width: int) -> np.ndarray:
    """Each row's values of ``width`` bits one after another, as bytes, least bit first."""
    out = np.zeros((BLOCK * width // 64, len(values)), dtype=np.uint64)
    for k, column in enumerate(np.ascontiguousarray(values.T)):
        word, shift = divmod(k * width, 64)
        out[word] |= column << np.uint64(shift)
        if shift + width > 64:
            out[word + 1] |= column >> np.uint64(64 - shift)
    return np.ascontiguousarray(out.T).astype("<u8").view(np.uint8)


def _from_bits(rows: np.ndarray, width: int) -> np.ndarray:
    words = np.ascontiguousarray(rows.view("<u8").T)
    out, mask = np.empty((BLOCK, len(rows)), dtype=np.uint64), np.uint64((1 << width) - 1)
    for k in range(BLOCK):
        word, shift = divmod(k * width, 64)
        out[k] = words[word] >> np.uint64(shift)
        if shift + width > 64:
            out[k] |= words[word + 1] << np.uint64(64 - shift)
    return (out & mask).T
