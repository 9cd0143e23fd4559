"""Approximate nearest neighbours by cosine through a hierarchical k-means tree.

The tree is fitted to a bounded sample and every vector is filed under one of its leaves.
A query walks the tree best bin first: a priority queue holds the nodes seen so far, the
one nearest to the query is opened next, and leaves come out in the order worth visiting.
How many leaves to visit is calibrated: some queries are compared with all vectors, and
visits widen until the leaves hold the wanted share of their true neighbours.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from salelift.llm.common import read, written

NEIGHBOURS = 5
#: Vectors to fit the tree on, its branches per node, and the sample vectors at which a node stays a leaf.
SAMPLE, BRANCHES, LEAF_SAMPLE = 20_000, 8, 64
#: Queries compared with all vectors, and the share of their true neighbours that visits must reach.
CALIBRATION_QUERIES, RECALL = 200, 0.97
#: Vectors and queries of one leaf that meet in one block; larger leaves are split into blocks.
BLOCK_VECTORS, BLOCK_QUERIES = 4_096, 1_024
#: Scores are ordered up to this many decimals while blocks are searched, so that equal vectors tie.
DECIMALS = 12


def usable(vector: Column) -> Column:
    """Whether a vector has only finite components and at least one other than zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def unit(rows) -> np.ndarray:
    matrix = np.array(list(rows), dtype=np.float64)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class Tree:
    """Nodes of a hierarchical k-means tree: centres, and the children of each node (none: a leaf)."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.centres, self.children = [vectors.mean(axis=0)], [[]]
        rng, open_nodes = np.random.default_rng(seed), [(0, vectors)]
        while open_nodes:
            node, rows = open_nodes.pop()
            if len(rows) <= LEAF_SAMPLE:
                continue
            centres = np.unique(rows[rng.choice(len(rows), BRANCHES, replace=False)], axis=0)
            for _ in range(8):
                nearest = self._nearest(rows, centres)
                centres = np.array([rows[nearest == i].mean(axis=0) for i in np.unique(nearest)])
            nearest = self._nearest(rows, centres)
            groups = [(centre, rows[nearest == i]) for i, centre in enumerate(centres) if (nearest == i).any()]
            for centre, group in groups if len(groups) > 1 else []:
                self.children[node].append(len(self.centres))
                open_nodes.append((len(self.centres), group))
                self.centres.append(centre)
                self.children.append([])
        self.centres = np.array(self.centres)

    @staticmethod
    def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector is filed under."""
        found, open_nodes = np.zeros(len(vectors), dtype=np.int32), [(0, np.arange(len(vectors)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            if not self.children[node]:
                found[rows] = node
                continue
            nearest = self._nearest(vectors[rows], self.centres[self.children[node]])
            open_nodes += [(child, rows[nearest == i]) for i, child in enumerate(self.children[node]) if (nearest == i).any()]
        return found

    def best_bins(self, query: np.ndarray):
        """Leaves in best-bin-first order."""
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (float(((query - self.centres[child]) ** 2).sum()), child))


def _best(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int):
    """(query, vector row, score) of the k nearest of a block for each query, ties to the smaller id; ``ids`` ascend."""
    for query_id, query, scores in zip(query_ids, queries, np.round(queries @ vectors.T, DECIMALS)):
        scores[ids == query_id] = -np.inf
        top = np.argsort(-scores, kind="stable")[:k]
        for row in top[np.isfinite(scores[top])]:
            yield query_id, row, query


def _nearest_rows(ids, vectors, query_ids, queries, k) -> pd.DataFrame:
    """The k nearest vectors of each query with their exact cosine, computed pair by pair on the original vectors."""
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    lengths = dict(zip(query_ids, np.sqrt((queries * queries).sum(axis=1))))
    scaled = queries / np.array([lengths[q] for q in query_ids])[:, None]
    found = [(q, r) for q, r, _ in _best(ids, vectors / norms[:, None], query_ids, scaled, k)]
    at = {q: i for i, q in enumerate(query_ids)}
    rows = np.array([r for _, r in found], dtype=int)
    asked = np.array([at[q] for q, _ in found], dtype=int)
    scores = (queries[asked] * vectors[rows]).sum(axis=1) / (np.array([lengths[q] for q, _ in found]) * norms[rows])
    return pd.DataFrame({"query_id": query_ids[asked], "vec_id": ids[rows], "score": scores})


def _matrix(column) -> np.ndarray:
    return np.array(column.tolist(), dtype=np.float64)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _sample(rows: DataFrame, total: int, size: int) -> DataFrame:
    """About ``size`` rows, chosen by a hash of the id."""
    return rows.where(F.pmod(F.xxhash64(F.lit("sample"), "vec_id"), F.lit(1_000_000)) < int(1_000_000 * size / max(total, size))).limit(2 * size)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the k nearest found for each query row of (vec_id, embedding).

    A query's own row is no candidate.  Fewer than k rows come back only if there are fewer
    candidates.  Null, zero and non-finite vectors, rows without an id and vectors of
    another length than most take no part.  Repeated rows are searched once.
    """
    spark = vectors.sparkSession
    good = vectors.where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(
        "vec_id", F.col("embedding").cast("array<double>").alias("embedding"), is_query.alias("is_query"))
    sizes = good.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    good = good.where(F.size("embedding") == sizes["size"])
    tree = Tree(unit(_sample(good, sizes["count"], SAMPLE).toPandas()["embedding"]
                     if sizes["count"] > LEAF_SAMPLE else good.toPandas()["embedding"]))
    shared = spark.sparkContext.broadcast(tree)

    def file_vectors(batches):
        for batch in batches:
            rows = batch.column("embedding")
            matrix = rows.flatten().to_numpy().reshape(batch.num_rows, -1)
            leaves = shared.value.leaves(matrix / np.linalg.norm(matrix, axis=1, keepdims=True))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.int32())], names=[*batch.schema.names, "leaf"])

    filed = written(good.dropDuplicates(["vec_id"]).mapInArrow(
        file_vectors, "vec_id bigint, embedding array<double>, is_query boolean, leaf int"), "filed-vectors")
    held = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}
    queries = filed.where("is_query")
    visits = _calibrate(filed, queries, tree, held, k, recall)
    return _search(filed, queries, shared, held, visits, k)


def _enough_leaves(tree: Tree, query: np.ndarray, held: dict[int, int], visits: int, k: int) -> list[int]:
    """The first ``visits`` leaves that hold vectors, and more while they hold fewer than the k wanted."""
    leaves, candidates = [], 0
    for leaf in tree.best_bins(query):
        if leaf in held:
            leaves.append(leaf)
            candidates += held[leaf]
            if len(leaves) >= visits and candidates > k:
                break
    return leaves


def _calibrate(filed: DataFrame, queries: DataFrame, tree: Tree, held: dict[int, int], k: int, recall: float) -> int:
    """Leaf visits at which sampled queries find the wanted share of their true neighbours among all vectors."""
    sample = _sample(queries, queries.count(), CALIBRATION_QUERIES).toPandas()
    if sample.empty:
        return 1
    ids, matrix = sample["vec_id"].to_numpy(), _matrix(sample["embedding"])

    def compare(frames):
        for frame in frames:
            near = _nearest_rows(frame["vec_id"].to_numpy(), _matrix(frame["embedding"]), ids, matrix, k)
            yield near.merge(frame[["vec_id", "leaf"]], on="vec_id")

    true = _top(filed.select("vec_id", "embedding", "leaf").mapInPandas(
        compare, "query_id bigint, vec_id bigint, score double, leaf int"), k).select("query_id", "leaf").toPandas()
    order = {q: {leaf: i + 1 for i, leaf in enumerate(x for x in tree.best_bins(v) if x in held)} for q, v in zip(ids, unit(matrix))}
    needed = sorted(order[q][leaf] for q, leaf in zip(true["query_id"], true["leaf"]))
    return needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))] if needed else 1


def _search(filed: DataFrame, queries: DataFrame, shared, held: dict[int, int], visits: int, k: int) -> DataFrame:
    """Each query meets the vectors of its leaves, block by block."""

    def visit(frames):
        for frame in frames:
            leaves = [_enough_leaves(shared.value, q, held, visits, k) for q in unit(frame["embedding"])]
            yield frame[["vec_id", "embedding"]].assign(leaf=leaves).explode("leaf").astype({"leaf": "int32"})

    asked = written(queries.select("vec_id", "embedding").repartition(F.col("vec_id")).mapInPandas(
        visit, "vec_id bigint, embedding array<double>, leaf int"), "leaf-visits")
    blocks = {leaf: (-(-held[leaf] // BLOCK_VECTORS), -(-count // BLOCK_QUERIES)) for leaf, count in asked.groupBy("leaf").count().collect()}
    parts = filed.sparkSession.createDataFrame([(leaf, v, q) for leaf, (v, q) in blocks.items()] or [(-1, 1, 1)],
                                               "leaf int, vector_blocks int, query_blocks int")

    def dealt(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Put each row into one block of its own side and copy it to all blocks of the other."""
        rows = rows.join(F.broadcast(parts), "leaf")  # a row for each leaf: at most as many as sampled vectors
        return (rows.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.col(own)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.col(other) - 1))))

    def meet(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        if vectors.empty or queries.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return _nearest_rows(vectors["vec_id"].to_numpy(), _matrix(vectors["embedding"]),
                             queries["vec_id"].to_numpy(), _matrix(queries["embedding"]), k)

    block = ["leaf", "vector_blocks", "query_blocks"]
    near = (dealt(filed.select("vec_id", "embedding", "leaf"), "vector_blocks", "query_blocks").groupBy(*block)
            .cogroup(dealt(asked, "query_blocks", "vector_blocks").groupBy(*block))
            .applyInPandas(meet, "query_id bigint, vec_id bigint, score double"))
    return _top(near, k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth embedding."""
    return nearest_neighbours(read(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)
