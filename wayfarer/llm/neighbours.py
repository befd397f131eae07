"""Nearest neighbours by inner product, with a forest of random-projection trees.

Each tree halves the vectors at the median of one random projection after another. A query walks
all trees through one priority queue that always opens the branch whose border it lies nearest to,
and the vectors of the leaves it reaches are ranked exactly. How many leaves a query opens is
measured on a sample, so that the recall aimed at holds for structured and for random vectors.
"""

from __future__ import annotations

from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wayfarer.llm.corpus import read_table
from wayfarer.session import materialize

NEAREST = 20
QUERY_STEP = 20
TREES = 4
SEED = 8
# Vectors that the trees are built on, at most; every vector is indexed.
SAMPLE = 20_000
TRIALS = 200
RECALL = 0.97
LEAF_ROWS = 3000
MAX_DEPTH = 10
# Vectors and queries that meet in one task at a time.
BLOCK = 8000


@dataclass
class Forest:
    """Trees of one depth: per inner node a direction and the projection that parts its vectors.

    Vectors get one more coordinate that makes their norms equal, so that the nearest by angle are
    those of the largest inner product.
    """

    directions: np.ndarray
    cuts: np.ndarray
    norm: float
    depth: int
    opened: int = 0
    # Sampled vectors in each leaf of each tree, so at most as many as there are.
    sizes: np.ndarray | None = None

    @classmethod
    def grow(cls, vectors: np.ndarray, norm: float, depth: int, trees: int = TREES, seed: int = SEED) -> Forest:
        draw, inner = np.random.default_rng(seed), 2**depth - 1
        forest = cls(draw.normal(size=(trees, inner, vectors.shape[1] + 1)), np.zeros((trees, inner)), norm, depth)
        lifted = forest.lifted(vectors)
        for tree in range(trees):
            members = {0: np.arange(len(lifted))}
            for node in range(inner):
                own = members.pop(node)
                along = lifted[own] @ forest.directions[tree, node]
                cut = forest.cuts[tree, node] = np.median(along) if len(own) else 0.0
                members[2 * node + 1], members[2 * node + 2] = own[along <= cut], own[along > cut]
        return forest

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        rest = self.norm**2 - np.einsum("ij,ij->i", vectors, vectors)
        return np.column_stack((vectors, np.sqrt(np.maximum(rest, 0.0))))

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """Each vector's leaf in each tree, numbered through all trees."""
        lifted, rows = self.lifted(vectors), np.arange(len(vectors))
        out = np.zeros((len(vectors), len(self.cuts)), np.int64)
        for tree, (directions, cuts) in enumerate(zip(self.directions, self.cuts)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                right = (lifted @ directions.T)[rows, node] > cuts[node] if len(cuts) < 64 else np.einsum("ij,ij->i", lifted, directions[node]) > cuts[node]
                node = 2 * node + 1 + right
            out[:, tree] = (tree << self.depth) + node - len(cuts)
        return out

    def search(self, queries: np.ndarray, usual: int, least: int = 0) -> list[list[int]]:
        """For each query the leaves it opens, nearest first: the usual number, and then more until
        those of one tree hold ``least`` vectors or all are open."""
        lengths = np.linalg.norm(queries, axis=1, keepdims=True)
        scaled = np.column_stack((queries * (self.norm / np.maximum(lengths, 1e-300)), np.zeros(len(queries))))
        inner, found = self.cuts.shape[1], []
        for query in scaled:
            sides = (self.directions @ query - self.cuts).tolist()
            waiting, opened, held = [(0.0, tree, 0) for tree in range(len(sides))], [], [0] * len(sides)
            while waiting and (len(opened) < usual or max(held) < least):
                border, tree, node = heappop(waiting)
                while node < inner:
                    side = sides[tree][node]
                    heappush(waiting, (max(border, abs(side)), tree, 2 * node + 1 + (side <= 0)))
                    node = 2 * node + 1 + (side > 0)
                opened.append((tree << self.depth) + node - inner)
                held[tree] += int(self.sizes[opened[-1]])
            found.append(opened)
        return found

    def tune(self, vectors: np.ndarray, recall: float, nearest: int) -> None:
        """Set how many leaves a query opens, so that sampled queries find ``recall`` of their nearest."""
        queries = vectors[:TRIALS]
        best = np.argsort(-(queries @ vectors.T), axis=1)[:, : nearest + 1]
        leaves, total = self.leaves(vectors), self.cuts.shape[0] << self.depth
        self.sizes = np.bincount(leaves.reshape(-1), minlength=total)
        reached = np.zeros(total + 1)
        for order, wanted in zip(self.search(queries, total), best):
            place = np.argsort(order)  # when each leaf is opened
            reached += np.bincount(place[leaves[wanted]].min(axis=1) + 1, minlength=total + 1) / len(wanted)
        self.opened = int(np.searchsorted(np.cumsum(reached), recall * len(queries)))


def matrix(vectors: pa.Array) -> np.ndarray:
    values = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return values.flatten().to_numpy().astype(np.float64).reshape(len(values), -1)


def searchable(vectors: DataFrame) -> DataFrame:
    """Distinct rows whose vector can be compared: of the usual length, finite and not zero."""
    value = F.col("embedding")
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = vectors.where(F.col("vec_id").isNotNull() & sound).select("vec_id", "embedding")
    usual = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.where(F.size("embedding") == (usual.n if usual else 0)).distinct()


def first_of(rows: DataFrame, by: list[str], order: list[Column | str], most: int, rank: str = "rank") -> DataFrame:
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*by).orderBy(*order))).where(F.col(rank) <= most)


def nearest_vectors(vectors: DataFrame, is_query: Column, nearest: int = NEAREST, recall: float = RECALL) -> DataFrame:
    """The nearest vectors of each query: (query_id, rank, vec_id, score), without the query itself.

    ``vectors`` has ``vec_id`` and ``embedding``. The score is the inner product in double
    precision; ties go to the smaller id, repeated rows count once, and null, zero or non-finite
    vectors take no part. Equal vectors are indexed and searched once, whatever their number.
    """
    # Of equal vectors no more than these can be among a query's nearest.
    copies = first_of(searchable(vectors), ["embedding"], ["vec_id"], nearest + 1, "copy")
    copies = materialize(copies.withColumn("own", F.min("vec_id").over(Window.partitionBy("embedding"))))
    distinct = copies.where("copy = 1").select("own", "embedding")
    squares = F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    count, norm = distinct.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    queries = searchable(vectors).where(is_query)
    if not count:
        return queries.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    sample = matrix(distinct.orderBy(F.xxhash64("own"), "own").limit(SAMPLE).select("embedding").toArrow()["embedding"])
    forest = Forest.grow(sample, norm, depth=min(MAX_DEPTH, max(3, int(np.log2(count / LEAF_ROWS + 1)))))
    forest.tune(sample, recall, nearest)

    asked = queries.join(copies.select("embedding", "own").distinct(), "embedding").select("own", F.col("vec_id").alias("query_id"))
    asked = materialize(asked)
    searched = distinct.join(asked.select("own").distinct(), "own")
    # Leaves with more rows or queries than a task should hold are dealt over a grid of blocks.
    cells = len(forest.cuts) << forest.depth
    row_blocks = int(count * len(forest.cuts) / cells / BLOCK) + 1
    query_blocks = int(searched.count() * forest.opened / cells / BLOCK) + 1

    def placed(leaves_of, own_blocks: int, other_blocks: int, own_first: bool):
        def place(batches):
            for batch in batches:
                if not batch.num_rows:
                    continue
                leaves = leaves_of(matrix(batch.column(1)))
                sizes = np.fromiter(map(len, leaves), np.int64)
                rows = np.repeat(np.arange(len(leaves)), sizes * other_blocks)
                leaf = np.repeat(np.concatenate(leaves), other_blocks)
                mine = batch.column(0).to_numpy()[rows] % own_blocks
                others = np.tile(np.arange(other_blocks), int(sizes.sum()))
                block = mine * other_blocks + others if own_first else others * own_blocks + mine
                yield pa.RecordBatch.from_arrays([pa.array(leaf), pa.array(block), *(c.take(pa.array(rows)) for c in batch.columns)], names=["leaf", "block", "own", "embedding"])

        return place

    schema = "leaf long, block long, own long, embedding array<float>"
    indexed = distinct.select("own", F.col("embedding").cast("array<float>")).mapInArrow(placed(forest.leaves, row_blocks, query_blocks, True), schema)
    opened = searched.select("own", F.col("embedding").cast("array<float>")).mapInArrow(placed(lambda v: forest.search(v, forest.opened, nearest + 1), query_blocks, row_blocks, False), schema)

    def rank(rows: pa.Table, wanted: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        if len(rows) and len(wanted):
            ids, own = rows["own"].to_numpy(), wanted["own"].to_numpy()
            order = np.argsort(ids)  # a stable sort by score then leaves ties in order of ids
            ids, vectors, most = ids[order], matrix(rows["embedding"])[order], nearest + 1
            parts = []
            for at in range(0, len(own), 256):
                asking = matrix(wanted["embedding"].slice(at, 256))
                best = np.argsort(-(asking @ vectors.T), axis=1, kind="stable")[:, :most]
                scores = np.einsum("ij,ikj->ik", asking, vectors[best])
                parts.append((np.repeat(own[at : at + 256], best.shape[1]), ids[best].reshape(-1), scores.reshape(-1)))
            found = [np.concatenate(column) for column in zip(*parts)]
        return pa.table(dict(zip(("asked", "own", "score"), found)))

    met = indexed.groupBy("leaf", "block").cogroup(opened.groupBy("leaf", "block")).applyInArrow(rank, "asked long, own long, score double")
    best = first_of(met.groupBy("asked", "own").agg(F.max("score").alias("score")), ["asked"], [F.desc("score"), "own"], nearest + 1)
    each = best.select("asked", "own", "score").join(copies.select("own", "vec_id"), "own")
    each = first_of(each, ["asked"], [F.desc("score"), "vec_id"], nearest + 1).select(F.col("asked").alias("own"), "vec_id", "score")
    answers = asked.join(each, "own").where("query_id != vec_id")
    return first_of(answers, ["query_id"], [F.desc("score"), "vec_id"], nearest).select("query_id", "rank", "vec_id", "score")


def nearest_vectors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest of every vector whose id is divisible by 20, among all vectors."""
    return nearest_vectors(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
