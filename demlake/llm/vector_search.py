"""Approximate nearest neighbours by inner product, with a tree of k-means clusters.

A tree is fitted on a bounded sample and every vector goes to its leaf. Leaves that are next to each
other in the tree share a shelf, which is what a query is compared with at once. A query keeps a
priority queue of tree nodes and visits leaves in the order of their distance. How many leaves it
visits is calibrated: the number widens until the neighbours of sample queries, known exactly, are found.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demlake.session import cut_lineage

SAMPLE_VECTORS = 20_000  #: on which the tree is fitted, about
SAMPLE_QUERIES = 200  #: with which the visits are calibrated, about
TARGET_RECALL = 0.97
BRANCHES = 8
LEAF_VECTORS = 400  #: that a leaf is meant to hold
LEAST_SAMPLE = 16  #: sampled vectors for each leaf
BLOCK = 2048  #: vectors a shelf is meant to hold; vectors, or queries, of a shelf that one group compares


class ClusterTree:
    """Nodes of a hierarchical k-means tree; node 0 is the root. ``shelf`` is each leaf's shelf."""

    def __init__(self, sample: np.ndarray, leaf_size: int, shelf_size: int):
        self.centres, self.children = [sample.mean(axis=0)], [[]]
        random, todo, shelves, before = np.random.default_rng(7), [(0, sample)], {}, 0
        while todo:
            node, rows = todo.pop()
            centres, own = _k_means(rows, BRANCHES, random) if len(rows) > leaf_size else ([], None)
            if len(centres) < 2:
                shelves[node] = before // shelf_size
                before += len(rows)
                continue
            for k, centre in enumerate(centres):
                self.children[node].append(len(self.centres))
                todo.append((len(self.centres), rows[own == k]))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)
        self.shelf = np.array([shelves.get(node, -1) for node in range(len(self.centres))])

    def leaves_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf of each row: from the root always to the nearest child."""
        leaf, todo = np.zeros(len(rows), dtype=np.int64), [(0, np.arange(len(rows)))]
        while todo:
            node, own = todo.pop()
            if not self.children[node]:
                leaf[own] = node
            elif len(own):
                nearest = _distances(rows[own], self.centres[self.children[node]]).argmin(axis=1)
                todo += [(child, own[nearest == k]) for k, child in enumerate(self.children[node])]
        return leaf

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a query, best bin first."""
        distance = ((self.centres - query) ** 2).sum(axis=1)
        queue, leaves = [(0.0, 0)], []
        while queue and len(leaves) < most:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (distance[child], child))
            else:
                leaves.append(node)
        return leaves


def nearest_vectors(vectors: DataFrame, queries: Column, k: int = 20, id_col: str = "vec_id",
                    vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, id_col, score``: for each row where ``queries`` holds, its ``k`` nearest others.

    ``score`` is the inner product in double precision; ties go to the smaller id. Vectors that
    are null, zero or hold nulls or non-finite numbers take no part; all others need one length.
    Equal vectors are one entry of the index with their smallest ids, so a common vector costs no
    more than a rare one. Repeated ids count once. Other columns are ignored.
    """
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = finite & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(usable & F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), vector.cast("array<double>").alias("v"),
        F.coalesce(queries, F.lit(False)).alias("asks"))
    entries = cut_lineage(_distinct_vectors(rows, k + 1))
    asking = entries.where("size(askers) > 0")
    n, longest = entries.agg(F.count("*"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)))).first()
    if not n:
        return _ranked(entries.select(F.lit(0).cast("long").alias("query_id"), F.array(F.lit(0.0)).alias("scores"),
                                      F.array("ids").alias("ids")), k, id_col)
    sample = _drawn(entries, SAMPLE_VECTORS, n, 1)
    tree = ClusterTree(_lifted(sample, longest), max(LEAST_SAMPLE, len(sample) * LEAF_VECTORS // n),
                       max(LEAST_SAMPLE, len(sample) * BLOCK // n))
    most = _calibrated_visits(entries, tree, _drawn(asking, SAMPLE_QUERIES, asking.count(), 2), longest, k)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = tree.leaves_of(_lifted(_matrix(batch.column("v")), longest))
            yield batch.append_column("shelf", pa.array(tree.shelf[leaves]))

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shelves = [np.unique(tree.shelf[tree.visits(q, most)]) for q in _lifted(_matrix(batch.column("v")), 0.0)]
            yield batch.append_column("shelves", pa.array(shelves, pa.list_(pa.int64())))

    indexed = entries.select("ids", "v").mapInArrow(index, "ids array<long>, v array<double>, shelf long")
    asked = asking.select(F.explode("askers").alias("query_id"), "v").mapInArrow(
        visit, "query_id long, v array<double>, shelves array<long>").select("query_id", "v", F.explode("shelves").alias("shelf"))
    # blocks of a shelf's vectors meet blocks of its queries, so a crowded shelf is many groups
    blocks = indexed.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).alias("blocks")).join(
        asked.groupBy("shelf").agg(F.ceil(F.count("*") / BLOCK).alias("query_blocks")), "shelf")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    left = indexed.join(blocks, "shelf").select(
        "ids", "v", "shelf", F.pmod(F.xxhash64("ids"), F.col("blocks")).alias("x"), every("query_blocks").alias("y"))
    right = asked.join(blocks, "shelf").select(
        "query_id", "v", "shelf", every("blocks").alias("x"), F.pmod(F.xxhash64("query_id"), F.col("query_blocks")).alias("y"))

    def compare(entries: pa.Table, asked: pa.Table) -> pa.Table:
        query, entry, score = best_pairs(_matrix(asked.column("v")), _matrix(entries.column("v")), k + 1)
        bounds = pa.array(np.searchsorted(query, np.arange(asked.num_rows + 1)), pa.int32())
        return pa.table({"query_id": asked.column("query_id"), "scores": pa.ListArray.from_arrays(bounds, pa.array(score)),
                         "ids": pa.ListArray.from_arrays(bounds, entries.column("ids").combine_chunks().take(pa.array(entry)))})

    found = left.groupBy("shelf", "x", "y").cogroup(right.groupBy("shelf", "x", "y")).applyInArrow(
        compare, "query_id long, scores array<double>, ids array<array<long>>")
    return _ranked(found, k, id_col)


def best_pairs(queries: np.ndarray, entries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Places of queries and entries and their inner products: each query's ``k`` best, with all that tie."""
    if not len(queries) or not len(entries):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0)
    about = queries @ entries.T
    border = np.partition(about, -k, axis=1)[:, -k] if len(entries) > k else about.min(axis=1)
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(entries, axis=1).max()
    query, entry = np.nonzero(about >= (border - slack)[:, None])
    return query, entry, np.einsum("ij,ij->i", queries[query], entries[entry])  # the same for equal vectors


def _distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Each different vector: ``v``, its ``k`` smallest ``ids`` and the ids that ask (``askers``).

    Ids are reduced within each input partition first, so a common vector is no large group.
    """
    smallest = lambda lists: F.slice(F.array_sort(F.array_distinct(lists)), 1, k)
    parts = rows.withColumn("part", F.spark_partition_id()).groupBy("v", "part").agg(
        smallest(F.collect_list("id")).alias("ids"),
        F.collect_set(F.when(F.col("asks"), F.col("id"))).alias("askers"))
    return parts.groupBy("v").agg(smallest(F.flatten(F.collect_list("ids"))).alias("ids"),
                                  F.array_distinct(F.flatten(F.collect_list("askers"))).alias("askers"))


def _ranked(found: DataFrame, k: int, id_col: str) -> DataFrame:
    pairs = F.flatten(F.zip_with("scores", "ids", lambda score, ids: F.transform(
        ids, lambda i: F.struct((-score).alias("less"), i.alias("id")))))
    best = F.slice(F.array_sort(F.flatten(F.collect_list(pairs))), 1, 2 * k + 2)
    return found.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode(
        F.slice(F.filter("best", lambda x: x["id"] != F.col("query_id")), 1, k))).select(
        "query_id", (F.col("pos") + 1).alias("rank"), F.col("col.id").alias(id_col), (-F.col("col.less")).alias("score"))


def _calibrated_visits(entries: DataFrame, tree: ClusterTree, queries: np.ndarray, longest: float, k: int) -> int:
    """The least number of leaves in which ``queries`` find ``TARGET_RECALL`` of their true neighbours."""
    if not len(queries):
        return 1

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column("v"))
            query, entry, score = best_pairs(queries, rows, k)
            leaf = tree.leaves_of(_lifted(rows, longest))[entry]
            yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(leaf), pa.array(-score)], ["query", "leaf", "less"])

    true = entries.select("v").mapInArrow(nearest, "query long, leaf long, less double").groupBy("query").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("less", "leaf"))), 1, k).leaf.alias("leaves")).collect()
    needed = []
    for row in true:
        order: dict[int, int] = {}  # shelves and the visits that reach them
        for i, leaf in enumerate(tree.visits(_lifted(queries[[row.query]], 0.0)[0], len(tree.centres))):
            order.setdefault(tree.shelf[leaf], i + 1)
        needed += [order[tree.shelf[leaf]] for leaf in row.leaves]
    return int(np.quantile(needed, TARGET_RECALL, method="higher"))


def _drawn(entries: DataFrame, about: int, of: int, seed: int) -> np.ndarray:
    """A sample of vectors by hash; all if there are few."""
    share = min(1.0, about / max(of, 1))
    rows = entries.where(F.pmod(F.xxhash64("v", F.lit(seed)), F.lit(1 << 30)) <= int(share * (1 << 30)))
    return _matrix(rows.select("v").limit(2 * about).toArrow().column("v"))


def _matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return column.flatten().to_numpy().reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _lifted(rows: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more component that makes all equally long; queries (``longest`` 0) get 0 there.

    Among them the nearest to a query is the one of largest inner product.
    """
    return np.column_stack((rows, np.sqrt(np.maximum(longest**2 - (rows**2).sum(axis=1), 0))))


def _distances(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (centres**2).sum(axis=1) - 2 * rows @ centres.T


def _k_means(rows: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = np.unique(rows[random.choice(len(rows), k, replace=False)], axis=0)
    for _ in range(10):
        own = _distances(rows, centres).argmin(axis=1)
        kept = np.unique(own)
        centres = np.array([rows[own == j].mean(axis=0) for j in kept])
    return centres, _distances(rows, centres).argmin(axis=1)
