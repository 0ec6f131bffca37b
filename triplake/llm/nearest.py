"""Find the nearest vectors by cosine with a forest of random-projection trees.

Trees split space at medians of random projections, learned from a bounded sample, so
their leaves hold equal shares of the vectors. Every vector lies in one leaf of each tree.
A query walks all trees through one priority queue, always entering the branch whose
borders it misses by least, until it has chosen its leaves; there it is compared exactly.
How many leaves that takes depends on the table, so it is measured on a few queries whose
true neighbours a full comparison finds.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RESULT_SCHEMA = "query_id long, vec_id long, score double"


class ProjectionForest:
    """Complete binary trees of random directions and thresholds; node i has children 2i+1 and 2i+2."""

    def __init__(self, sample: np.ndarray, trees: int, depth: int, seed: int = 7):
        rng = np.random.default_rng(seed)
        self.depth, self.inner = depth, 2**depth - 1
        self.directions = np.zeros((trees, self.inner, sample.shape[1]), np.float32)
        self.thresholds = np.zeros((trees, self.inner), np.float32)
        for tree in range(trees):
            members = {0: np.arange(len(sample))}
            for node in range(self.inner):
                own = members.pop(node)
                a, b = sample[rng.choice(own, 2)] if len(own) else (0, 0)
                direction = a - b + 1e-3 * rng.standard_normal(sample.shape[1])
                self.directions[tree, node] = direction / np.linalg.norm(direction)
                along = sample[own] @ self.directions[tree, node]
                self.thresholds[tree, node] = np.median(along) if len(own) else 0
                right = along > self.thresholds[tree, node]
                members[2 * node + 1], members[2 * node + 2] = own[~right], own[right]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in every tree, numbered over the whole forest."""
        out = np.empty((len(vectors), len(self.thresholds)), np.int64)
        for tree, (directions, thresholds) in enumerate(zip(self.directions, self.thresholds)):
            node = np.zeros(len(vectors), np.int64)
            for _ in range(self.depth):
                right = np.einsum("ij,ij->i", vectors, directions[node]) > thresholds[node]
                node = 2 * node + 1 + right
            out[:, tree] = node - self.inner + tree * (self.inner + 1)
        return out

    def search(self, vector: np.ndarray) -> Iterator[int]:
        """The leaves of all trees, first those whose borders the vector misses by least."""
        margins = (self.directions @ vector - self.thresholds).tolist()
        queue = [(0.0, tree, 0) for tree in range(len(margins))]
        while queue:
            missed, tree, node = heapq.heappop(queue)
            while node < self.inner:
                margin = margins[tree][node]
                near, far = (2 * node + 2, 2 * node + 1) if margin > 0 else (2 * node + 1, 2 * node + 2)
                heapq.heappush(queue, (max(missed, abs(margin)), tree, far))
                node = near
            yield node - self.inner + tree * (self.inner + 1)

    def leaves_until(self, vector: np.ndarray, wanted: list[list[int]]) -> list[int]:
        """For each row of leaves in wanted, how many leaves a search visits until it meets one of them."""
        places: dict[int, int] = {}
        search = enumerate(self.search(vector), 1)
        needed = []
        for leaves in wanted:
            while places.keys().isdisjoint(leaves):
                place, leaf = next(search)
                places[leaf] = place
            needed.append(min(places[leaf] for leaf in leaves if leaf in places))
        return needed


def _usable(vector: Column) -> Column:
    """Not null or zero, and all components are finite numbers."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _unit(vectors: pd.Series) -> np.ndarray:
    rows = np.stack(vectors.to_numpy()).astype(np.float64)
    return (rows / np.linalg.norm(rows, axis=1, keepdims=True)).astype(np.float32)


def _best(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> Iterator[pd.DataFrame]:
    """The k best vectors for each query, from exact cosines; ties go to smaller ids."""
    vectors = vectors.sort_values("vec_id")
    ids, rows = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_numpy()).astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", rows, rows))
    for start in range(0, len(queries), 256):
        part = queries.iloc[start : start + 256]
        asked = np.stack(part["vector"].to_numpy()).astype(np.float64)
        lengths = np.sqrt(np.einsum("ij,ij->i", asked, asked))
        rough = asked @ rows.T / norms / lengths[:, None]
        for query_id, query, length, near in zip(part["vec_id"], asked, lengths, rough):
            near[ids == query_id] = -2
            least = np.partition(near, -k)[-k] if len(near) > k else -1.5
            close = np.flatnonzero(near >= max(least - 1e-9, -1.5))
            # one order of summation for every pair, so equal vectors tie
            score = np.einsum("ij,j->i", rows[close], query) / (norms[close] * length)
            by = np.lexsort((ids[close], -score))[:k]
            yield pd.DataFrame({"query_id": query_id, "vec_id": ids[close][by], "score": score[by]})


def _leaves_for_recall(vectors: DataFrame, queries: DataFrame, forest: Broadcast, k: int, recall: float, sample_queries: int) -> int:
    """How many leaves to search so that this share of true neighbours is found.

    Measured on about sample_queries queries with different vectors, compared with all vectors.
    """
    different = queries.groupBy("vector").agg(F.min("vec_id").alias("vec_id"))
    asking = different.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_queries).toPandas()
    if asking.empty:
        return 0

    def compared(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            repeated = pd.DataFrame({"vec_id": batch["vec_id"], "vector": [v.tobytes() for v in batch["vector"]]}).duplicated()
            rows = batch[~repeated.to_numpy()]
            if len(rows):
                leaves = pd.DataFrame({"vec_id": rows["vec_id"], "leaves": list(forest.value.leaves(_unit(rows["vector"])))})
                yield pd.concat(_best(rows, asking, k)).merge(leaves, on="vec_id")

    near = vectors.mapInPandas(compared, f"{RESULT_SCHEMA}, leaves array<long>")
    near = near.groupBy("query_id", "vec_id").agg(F.max_by("leaves", "score").alias("leaves"), F.max("score").alias("score"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = near.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "leaves").toPandas()
    units = dict(zip(asking["vec_id"], _unit(asking["vector"])))
    needed = [n for query_id, rows in true.groupby("query_id") for n in forest.value.leaves_until(units[query_id], list(rows["leaves"]))]
    return int(np.ceil(np.quantile(needed, recall))) if needed else 0


def nearest_vectors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    trees: int = 8,
    leaf_rows: int = 300,
    search_leaves: int = 100,
    sample_rows: int = 20_000,
    recall: float = 0.95,
    sample_queries: int = 200,
) -> DataFrame:
    """query_id, rank, vec_id and score (cosine) of the k nearest vectors found for each query.

    Both tables need vec_id and vector. A query never finds rows of its own id. Vectors
    that are null, zero or hold null or non-finite components take no part, nor do null
    ids and vectors of another length than most; repeated rows count once.

    About sample_rows vectors, chosen by a hash of their id, shape the trees; all vectors
    are indexed. Leaves hold about leaf_rows vectors until the sample is too small to split
    further. Each query searches search_leaves leaves, or more where sample_queries of the
    queries need more to find the share `recall` of their true neighbours. Of equal vectors only the k + 1 smallest ids can be among the nearest, so a
    vector that very many rows share burdens no leaf.
    """
    usable = vectors.where(_usable(F.col("vector")) & F.col("vec_id").isNotNull()).select("vec_id", "vector")
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    total = usable.count()
    usable = usable.where(F.size("vector") == lengths["n"])
    share = min(1.0, sample_rows / total)
    sample = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1).limit(2 * sample_rows).toPandas()
    if sample.empty:
        sample = usable.limit(sample_rows).toPandas()
    depth = int(np.clip(np.log2(min(total / leaf_rows, len(sample) / 16)), 0, 12))
    forest = vectors.sparkSession.sparkContext.broadcast(ProjectionForest(_unit(sample["vector"]), trees, depth))

    asked = queries.where(_usable(F.col("vector")) & F.col("vec_id").isNotNull() & (F.size("vector") == lengths["n"])).select("vec_id", "vector")
    searched = max(search_leaves, _leaves_for_recall(usable, asked, forest, k, recall, sample_queries))

    def indexed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaves=list(forest.value.leaves(_unit(batch["vector"]))))

    def routed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(leaves=[list(islice(forest.value.search(v), searched)) for v in _unit(batch["vector"])])

    schema = "vec_id long, vector array<float>, leaves array<long>"
    equals = Window.partitionBy("vector").orderBy("vec_id")
    distinct = usable.distinct().withColumn("copy", F.row_number().over(equals)).where(F.col("copy") <= k + 1).drop("copy")
    postings = distinct.mapInPandas(indexed, schema).withColumn("leaf", F.explode("leaves")).drop("leaves")
    probes = asked.distinct().mapInPandas(routed, schema).withColumn("leaf", F.explode("leaves")).drop("leaves")

    def compare(rows: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        found = list(_best(rows, asking, k)) if len(rows) and len(asking) else []
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = postings.groupBy("leaf").cogroup(probes.groupBy("leaf")).applyInPandas(compare, RESULT_SCHEMA)
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).withColumn("rank", F.row_number().over(best))
    return ranked.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
