"""Approximate nearest neighbours by inner product with a forest of random-projection trees.

The trees are fitted on a bounded sample; every vector is then put into its leaf of each tree.  A query
walks all trees through one shared priority queue: the branch passed by with the smallest margin is
opened next, in whichever tree it lies.  Candidates of the visited leaves are ranked by their exact
inner products.

For inner products to behave as distances, a component is added that brings all vectors to the same
length (zero for queries).  Equal vectors enter once with their smallest ids, which is all that a
result can show of them."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from banklens.llm.tables import materialize

#: Vectors that the trees are fitted on; a larger table has its leaves split into blocks.
SAMPLE = 100_000
TREES, VISITS = 8, 90
#: Leaves hold this share of the sample at most, so that the visits reach the same share of all
#: vectors, and with it about the same recall, at every size.
LEAF_SHARE, LEAF_LEAST = 1 / 48, 64


@dataclass
class Tree:
    """Inner node i: direction, threshold and children (a negative child -l - 1 is leaf l)."""

    direction: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    leaves: int

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        at = np.zeros(len(vectors), np.int64) if len(self.direction) else np.full(len(vectors), -1)
        while len(inner := np.flatnonzero(at >= 0)):
            node = at[inner]
            side = np.einsum("ij,ij->i", vectors[inner], self.direction[node]) > self.threshold[node]
            at[inner] = self.children[node, side.astype(int)]
        return -at - 1


def grow_tree(vectors: np.ndarray, rng: np.random.Generator, leaf: int) -> Tree:
    """Split at the median of the projection on the difference of two random members."""
    directions, thresholds, children, leaves = [], [], [], 0
    stack = [(np.arange(len(vectors)), -1, 0)]
    while stack:
        rows, parent, side = stack.pop()
        if len(rows) > leaf:
            a, b = vectors[rng.choice(rows, 2, replace=False)]
            line = (a - b) / max(np.linalg.norm(a - b), 1e-12)
            along = vectors[rows] @ line
            cut = np.median(along)
            right = along > cut
        if len(rows) <= leaf or right.all() or not right.any():
            node, leaves = -leaves - 1, leaves + 1
        else:
            node = len(directions)
            directions.append(line)
            thresholds.append(cut)
            children.append([0, 0])
            stack += [(rows[~right], node, 0), (rows[right], node, 1)]
        if parent >= 0:
            children[parent][side] = node
    return Tree(np.array(directions).reshape(-1, vectors.shape[1]), np.array(thresholds), np.array(children, np.int64).reshape(-1, 2), leaves)


def search_leaves(forest: list[Tree], query: np.ndarray, visits: int) -> list[tuple[int, int]]:
    """The (tree, leaf) pairs to visit, best first, from one queue over all trees."""
    sides = [t.direction @ query - t.threshold for t in forest]
    queue = [(0.0, i, 0 if len(t.direction) else -1) for i, t in enumerate(forest)]
    found = []
    while queue and len(found) < visits:
        margin, tree, node = heapq.heappop(queue)
        while node >= 0:
            side = sides[tree][node]
            near = int(side > 0)
            heapq.heappush(queue, (max(margin, abs(float(side))), tree, int(forest[tree].children[node, 1 - near])))
            node = int(forest[tree].children[node, near])
        found.append((tree, -node - 1))
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().astype(np.float64).reshape(len(column), -1)


def _level(vectors: np.ndarray, longest: float) -> np.ndarray:
    rest = np.sqrt(np.maximum(longest ** 2 - (vectors ** 2).sum(axis=1), 0))
    return np.hstack([vectors, rest[:, None]])


def _members(forest: list[Tree], longest: float, parts: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _level(_matrix(batch.column("vector")), longest)
                part = pa.array(batch.column("node").to_numpy() % parts)
                for i, tree in enumerate(forest):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(tree.leaf_of(vectors) * len(forest) + i), part, *(batch.column(c) for c in ("node", "vector", "first_id"))],
                        ["leaf", "part", "node", "vector", "first_id"])
    return emit


def _visits(forest: list[Tree], parts: int, visits: int):
    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                one = batch.slice(row, 1)
                query = np.append(_matrix(one.column("vector"))[0], 0.0)
                leaves = np.array([leaf * len(forest) + tree for tree, leaf in search_leaves(forest, query, visits)])
                again = pa.array(np.zeros(len(leaves) * parts, np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(leaves, parts)), pa.array(np.tile(np.arange(parts), len(leaves))),
                     one.column("node").take(again), one.column("vector").take(again)], ["leaf", "part", "node", "vector"])
    return emit


def _rank(count: int):
    def best(queries: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(queries) or not len(members):
            return pd.DataFrame({"query": pd.Series(dtype="int64"), "node": pd.Series(dtype="int64"),
                                 "first_id": pd.Series(dtype="int64"), "score": pd.Series(dtype="float64")})
        members = members.sort_values("first_id")  # the stable sort below then leaves ties to the smaller id
        vectors, nodes, ids = np.stack(members["vector"]).astype(np.float64), members["node"].to_numpy(), members["first_id"].to_numpy()
        scores = np.stack(queries["vector"]).astype(np.float64) @ vectors.T
        top = np.argsort(-scores, axis=1, kind="stable")[:, :count]
        return pd.DataFrame({"query": np.repeat(queries["node"].to_numpy(), top.shape[1]), "node": nodes[top].ravel(), "first_id": ids[top].ravel(),
                             "score": np.take_along_axis(scores, top, axis=1).ravel()})
    return best


def nearest_neighbours(vectors: DataFrame, every: int = 20, count: int = 20, visits: int = VISITS, seed: int = 9) -> DataFrame:
    """Find the ``count`` nearest vectors of each vector whose id is divisible by ``every``.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.  Returns query_id, rank
    (from 1), vec_id and score (inner product in double precision), ties to the smaller vec_id.
    Vectors that are null, zero, or hold null or non-finite components take no part, nor do those of
    another length than most.  Rows that share an id are never each other's neighbours."""
    number = F.col("embedding").cast("array<double>")
    usable = vectors.select("vec_id", number.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0)
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    # -0.0 and 0.0 are the same vector
    usable = usable.withColumn("vector", F.transform("vector", lambda x: x + 0.0)).withColumn("node", F.abs(F.xxhash64("vector")))
    common = usable.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    usable = materialize(usable.where(F.size("vector") == (common["size"] if common else 0)).distinct(), "neighbours")
    same = Window.partitionBy("node").orderBy("vec_id")
    ids = materialize(usable.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= count + 1), "neighbours")
    nodes = ids.where("copy = 1").select("node", "vector", F.col("vec_id").alias("first_id"))
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda a, x: a + x * x))
    total, longest = nodes.agg(F.count("*"), F.coalesce(F.max(length), F.lit(1.0))).first()
    parts = max(1, -(-total // SAMPLE))
    sample = nodes.orderBy("node").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks() if total else None
    fitted = _level(_matrix(sample), longest) if total else np.zeros((0, 2))
    rng = np.random.default_rng(seed)
    forest = [grow_tree(fitted, rng, max(LEAF_LEAST, int(len(fitted) * LEAF_SHARE))) for _ in range(TREES)]

    kind = "leaf long, part long, node long, vector array<double>"
    asked = usable.where(F.pmod("vec_id", F.lit(every)) == 0).select("vec_id", "node")
    queries = nodes.join(asked.select("node").distinct(), "node", "left_semi").mapInArrow(_visits(forest, parts, visits), kind)
    members = nodes.mapInArrow(_members(forest, longest, parts), f"{kind}, first_id long")
    ranked = queries.groupBy("leaf", "part").cogroup(members.groupBy("leaf", "part")).applyInPandas(_rank(count + 1), "query long, node long, first_id long, score double")
    order = lambda key: Window.partitionBy(key).orderBy(F.desc("score"), "vec_id")
    # several trees find the same vector, with the same product but for rounding
    found = ranked.groupBy("query", "node", "first_id").agg(F.max("score").alias("score"))
    few = found.withColumn("place", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "first_id"))).where(F.col("place") <= count + 1)
    few = few.join(ids.select("node", "vec_id"), "node").withColumn("place", F.row_number().over(order("query"))).where(F.col("place") <= count + 1)
    own = asked.select(F.col("vec_id").alias("query_id"), F.col("node").alias("query"))
    return (own.join(few.select("query", "vec_id", "score"), "query").where("vec_id != query_id")
            .withColumn("rank", F.row_number().over(order("query_id"))).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def neighbour_report(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding."""
    return nearest_neighbours(spark.read.parquet(f"{folder}/embeddings.parquet"))
