"""Find documents whose sets of word runs overlap strongly, and the groups they form.

Signature trees do the comparing, twice. First documents that share a telling key meet with a
short sketch of their set, and trees over the sketches link them into families. Then each
family's texts meet and trees over the whole sets decide every link exactly. Both times a large
group is cut into blocks and every pair of blocks is a row of its own, so no task holds a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demlake.llm.components import connected_components
from demlake.llm.signature_tree import linked_forest
from demlake.llm.words import shingle_sets
from demlake.session import cut_lineage

KEYS = 24  #: keys by which a document meets others
SKETCH = 48  #: least hashes of a set that stand for it in the first comparison, by half their bits
COUNTED_DOCUMENTS = 4096  #: documents in a row, at least, of which single word runs are not passed on
COMMON_SHARE = 0.001  #: a word run is common from this share of the documents
BLOCK_DOCUMENTS = 4096  #: documents of one key that are compared in one row
BLOCK_HASHES = 4_000_000  #: hashes of one family that are compared in one row
#: What tells texts apart where ids are missing or repeat. In order, those with the least ids come first.
KEY = "struct<nameless: boolean, doc: bigint, text_hash: bigint>"


def similarity_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          words: int = 5, percent: int = 75) -> DataFrame:
    """One row ``id_col, n_shingles, component_id`` per row of ``docs``.

    A document's set holds its distinct runs of ``words`` words, ASCII letters in lower case; a
    shorter text has one run of all its words. Documents link when their overlap is ``percent``
    per cent of their union or more (50 at least is supported). ``component_id`` is the smallest
    id that links reach. Null and wordless texts have an empty set and stay alone; rows that
    repeat an id are kept, as rows, and each is linked by its own text; a row without an id has a
    null component unless links reach a row with one. Other columns are ignored.

    A link is found if the two sets share one of the keys drawn for them by least hash, which for
    sets at the threshold fails with a chance under one in a billion.
    """
    linked = _linked_keys(docs.select(_key(id_col, text_col).alias("id"), F.col(text_col).alias("text")), words, percent)
    return linked.select(_doc("id").alias(id_col), F.col("n").alias("n_shingles"), _doc("component").alias("component_id"))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         words: int = 5, percent: int = 75) -> DataFrame:
    """One row of ``docs`` for each group that links form: that with the smallest id, if any has one.

    Links are those of ``similarity_components``. A row goes only if they lead from its text to
    one that stays, or if it repeats both id and text of one that stays.
    """
    docs = docs.withColumn("key_", _key(id_col, text_col))
    linked = _linked_keys(docs.select(F.col("key_").alias("id"), F.col(text_col).alias("text")), words, percent)
    first = linked.where("id = component").select(F.col("id").alias("key_")).distinct()
    return docs.join(first, "key_", "left_semi").dropDuplicates(["key_"]).drop("key_")


def _key(id_col: str, text_col: str) -> Column:
    doc = F.col(id_col).cast("long")
    return F.struct(doc.isNull(), F.coalesce(doc, F.lit(0)), F.xxhash64(text_col)).cast(KEY)


def _doc(key: str) -> Column:
    return F.when(~F.col(key)["nameless"], F.col(key)["doc"])


def _linked_keys(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """``id, n, component`` per row of ``docs(id, text)``: keys, and the least key that links reach."""
    if not 50 <= percent <= 100:
        raise ValueError("percent must be from 50 to 100")
    common = common_runs(docs, words)
    prints = cut_lineage(docs.mapInArrow(
        lambda batches: _fingerprints(batches, words, percent, common),
        f"id {KEY}, n long, fingerprint binary, sketch binary, keys array<long>"))
    sets = prints.where("n > 0").groupBy("n", "fingerprint").agg(
        F.min(F.struct("id", "sketch", "keys")).alias("x")).select("n", "fingerprint", "x.*")
    sets = cut_lineage(sets)
    families = connected_components(_sketch_links(sets, percent))
    links = _exact_links(docs, sets.join(families, F.col("id") == F.col("node")).select("id", "n", "component"),
                         words, percent)
    named = sets.join(connected_components(links), F.col("id") == F.col("node"), "left").select(
        "n", "fingerprint", F.coalesce("component", "id").alias("component"))
    return prints.join(named, ["n", "fingerprint"], "left").select(
        "id", "n", F.coalesce("component", "id").alias("component"))


def common_runs(docs: DataFrame, words: int) -> np.ndarray:
    """Hashes of the word runs that many documents share, such as those of licence lines.

    They are counted among the ``2 * SKETCH`` least hashes of every document. A run that is in only one of many
    documents in a row is not passed on; as the bound is lowered by what that can cost a run, none is missed, and there
    are at most ``4 * SKETCH / COMMON_SHARE`` of them. They only decide in which order a document's hashes become keys,
    never whether a link counts.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, n = [], 0

        def totals() -> pa.RecordBatch:
            runs, counts = np.unique(np.concatenate(waiting), return_counts=True)
            often = counts > (n >= COUNTED_DOCUMENTS)
            return pa.RecordBatch.from_pydict({"run": runs[often].view(np.int64), "n": counts[often]})

        for batch in batches:
            for own in shingle_sets(batch.column("text"), words):
                waiting.append(own[: 2 * SKETCH].copy())
                n += 1
                if n == 4 * COUNTED_DOCUMENTS:
                    yield totals()
                    waiting, n = [], 0
        if waiting:
            yield totals()

    size = docs.count()
    bound = max(COMMON_SHARE * size, 10) - size // COUNTED_DOCUMENTS
    # small partitions are read together, or each would pass on all its single runs
    together = docs.select("text").coalesce(max(1, size // (2 * COUNTED_DOCUMENTS)))
    runs = together.mapInArrow(counted, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    rows = runs.where(F.col("n") >= bound).select("run").toArrow()
    return np.sort(rows.column("run").to_numpy().astype(np.int64).view(np.uint64))


def _fingerprints(batches: Iterator[pa.RecordBatch], words: int, percent: int,
                  common: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, prints, sketches, keys = [], [], [], []
        for own in shingle_sets(batch.column("text"), words):
            sizes.append(len(own))
            prints.append(np.array([own.sum(), (own * (own >> np.uint64(7) | np.uint64(1))).sum()],
                                   dtype=np.uint64).tobytes())
            sketches.append(np.unique((own[:SKETCH] >> np.uint64(32)).astype(np.uint32)).tobytes())
            keys.append(_keys(own, percent, common).view(np.int64))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()),
             pa.array(sketches, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
            ["id", "n", "fingerprint", "sketch", "keys"])


def _keys(own: np.ndarray, percent: int, common: np.ndarray) -> np.ndarray:
    """Hashes of a set of which linked sets share one: the least, common ones last.

    The first ``n - ceil(n * percent / 100) + 1`` in any fixed order always do. Where common runs
    are a small part of a set, the first ``KEYS`` do but for a negligible chance.
    """
    enough = len(own) - -(-len(own) * percent // 100) + 1 if len(own) else 0
    if len(common):
        at = np.minimum(np.searchsorted(common, own), len(common) - 1)
        often = common[at] == own
        if often.any():
            rare = own[~often]
            if len(rare) >= 0.7 * len(own):
                return rare[: min(KEYS, enough)]
            return np.concatenate((rare, own[often]))[:enough]
    return own[: min(KEYS, enough)]


def _sketch_links(sets: DataFrame, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all sets whose sketches could belong to linked sets."""
    met = sets.select("id", F.explode("keys").alias("key"))
    shared = met.groupBy("key").agg(F.count("*").alias("n_met")).where("n_met > 1")
    met = met.join(shared, "key").join(sets.select("id", "n", "sketch"), "id")
    groups = in_blocks(met, ["key"], F.ceil(F.col("n_met") / BLOCK_DOCUMENTS)).groupBy("key", "x", "y").agg(
        F.collect_list(F.struct("id", "n", "sketch")).alias("sets"))
    part = percent / 200  # of a sketch; at the threshold a share of percent / 100 is expected

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        required = lambda a, b: np.maximum(1, np.ceil(part * np.minimum(np.minimum(a, b), SKETCH)))
        for batch in batches:
            a, b = [], []
            column = batch.column("sets")
            flat, cuts = column.flatten(), column.offsets.to_numpy()
            ids, n, sketches = (flat.field(k) for k in ("id", "n", "sketch"))
            n, sketches = n.to_numpy(), sketches.to_pylist()
            cuts = cuts - cuts[0]
            for i, j in zip(cuts[:-1], cuts[1:]):
                if j - i > 1:
                    own = [np.frombuffer(s, dtype=np.uint32) for s in sketches[i:j]]
                    for x, y in linked_forest(own, n[i:j], required):
                        a.append(i + x)
                        b.append(i + y)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(k, pa.int64())) for k in (a, b)], ["a", "b"])

    return groups.select("sets").mapInArrow(solve, f"a {KEY}, b {KEY}")


def _exact_links(docs: DataFrame, members: DataFrame, words: int, percent: int) -> DataFrame:
    """Links ``a, b`` that connect all linked sets; ``members(id, n, component)`` names the families."""
    sizes = members.groupBy("component").agg(F.ceil(F.sum("n") / BLOCK_HASHES).alias("blocks"))
    # texts are joined last and by their key alone, so that those of families move once more, to their blocks
    texts = docs.join(members.join(sizes, "component"), "id").dropDuplicates(["id", "n"])
    blocks = in_blocks(texts, ["component"], F.col("blocks"))

    def solve(table: pa.Table) -> pa.Table:
        ids = table.column("id")
        own = list(shingle_sets(table.column("text"), words))
        required = lambda a, b: -(-percent * (a + b) // (100 + percent))
        found = linked_forest(own, np.array([len(s) for s in own]), required)
        return pa.table({"a": ids.take(pa.array([x for x, _ in found], pa.int64())),
                         "b": ids.take(pa.array([y for _, y in found], pa.int64()))})

    return blocks.groupBy("component", "x", "y").applyInArrow(solve, f"a {KEY}, b {KEY}")


def in_blocks(rows: DataFrame, group: list[str], blocks: F.Column) -> DataFrame:
    """Deal each group's rows (``id``) to ``blocks`` blocks and repeat them for each pair ``x <= y`` of blocks."""
    own = F.pmod(F.xxhash64("id"), F.col("of_blocks"))
    return (rows.withColumn("of_blocks", blocks.cast("long")).withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("of_blocks") - 1)))
            .withColumn("x", F.least("own", "other")).withColumn("y", F.greatest("own", "other"))
            .drop("of_blocks", "own", "other"))
