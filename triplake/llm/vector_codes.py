"""Compress vectors to short codes: a product quantiser in exact integer arithmetic.

A vector is cut into parts, and each part is replaced by the number of the nearest entry in
the codebook of its position. Entries are searched through a geometric near-neighbour access
tree (GNAT): every node keeps, for each of its split points, the range of distances to the
entries below every child, so one distance rules out whole subtrees.

Components are whole numbers, so sums do not depend on the order in which tasks deliver them,
and a table gives the same codes however it is partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Steps per unit to which components are rounded down.
SCALE = 1024
#: Components beyond this size could take squared distances out of 64 bits.
LARGEST = 16_384.0
#: Split points of a node of the tree, and the most entries of a leaf.
BRANCHES = 8
#: Share by which a distance may be off; rounding makes it far less.
SLACK = 1e-9


def squared_distances(vectors: np.ndarray, points: np.ndarray) -> np.ndarray:
    """Exact squared distances of all vectors (rows) to all points (columns)."""
    lengths = np.einsum("ij,ij->i", vectors, vectors)[:, None] + np.einsum("ij,ij->i", points, points)
    return lengths - 2 * (vectors @ points.T)


class GnatNode:
    """Some split points, and below each of them the entries nearest to it."""

    def __init__(self, entries: np.ndarray, members: np.ndarray):
        self.members, rest = members[:BRANCHES], members[BRANCHES:]
        self.points = entries[self.members]
        self.children: list[tuple[GnatNode, np.ndarray, np.ndarray]] = []
        if len(rest):
            squared = squared_distances(entries[rest], self.points)
            nearest, away = squared.argmin(axis=1), np.sqrt(squared.astype(np.float64))
            for child in np.unique(nearest):
                below = nearest == child
                self.children.append((GnatNode(entries, rest[below]), away[below].min(axis=0), away[below].max(axis=0)))

    def search(self, vectors: np.ndarray, asking: np.ndarray, best: np.ndarray, found: np.ndarray) -> None:
        """Improve best (squared distances) and found (entries) of the vectors numbered in asking."""
        squared = squared_distances(vectors[asking], self.points)
        for entry, near in zip(self.members, squared.T):
            better = (near < best[asking]) | ((near == best[asking]) & (entry < found[asking]))
            best[asking[better]], found[asking[better]] = near[better], entry
        if not self.children:
            return
        away = np.sqrt(squared.astype(np.float64))
        for child, least, most in self.children:
            reach = np.sqrt(best[asking].astype(np.float64))[:, None]
            slack = SLACK * (1 + away + reach + most)
            # strictly farther than the best so far: an entry as near may still come first in the codebook
            farther = (least - away > reach + slack) | (away - most > reach + slack)
            left = ~farther.any(axis=1)
            if left.any():
                child.search(vectors, asking[left], best, found)


class GnatTree:
    """Finds the nearest of a codebook's entries; of equally near ones, the first."""

    def __init__(self, entries: np.ndarray):
        # entries far from all those before them come first, as they part space best
        order, away = [0], squared_distances(entries, entries[:1])[:, 0]
        while len(order) < len(entries):
            away[order] = -1
            order.append(int(away.argmax()))
            away = np.minimum(away, squared_distances(entries, entries[order[-1:]])[:, 0])
        self.root = GnatNode(entries, np.array(order))

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each vector the number of its nearest entry and the squared distance to it."""
        best = np.full(len(vectors), np.iinfo(np.int64).max)
        found = np.zeros(len(vectors), np.int64)
        self.root.search(vectors, np.arange(len(vectors)), best, found)
        return found, best


def usable_vector(vector: Column) -> Column:
    """Not null, and every component is a number of at most LARGEST in size."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))


def whole_numbers(vectors: pa.Array) -> np.ndarray:
    """Components in steps of 1 / SCALE, rounded down; one row per vector."""
    steps = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    return steps.astype(np.int64).reshape(len(vectors), -1)


def train_codebooks(vectors: DataFrame, parts: int = 4, entries: int = 256, passes: int = 4) -> list[np.ndarray]:
    """One codebook per part position, each an array with a row of whole numbers per entry.

    vectors needs vec_id and vector. Codebooks start as the parts of the usable vectors with
    the smallest ids. Each pass assigns every part of every vector to its nearest entry, then
    moves each entry to the mean of its parts, rounded down; entries without any stay.
    Vectors that are null or hold null, non-finite or huge components take no part, nor do
    those of another length than the first. Without any usable vector there are no codebooks.
    A codebook has at most 256 entries, as a byte holds their numbers.
    """
    if entries > 256:
        raise ValueError("a codebook has at most 256 entries")
    usable = vectors.where(usable_vector(F.col("vector")) & (F.size("vector") > 0))
    first = usable.orderBy("vec_id", "vector").select(F.size("vector").alias("n")).first()
    if first is None:
        return []
    if first.n % parts:
        raise ValueError(f"vectors of {first.n} components cannot be cut into {parts} equal parts")
    usable = usable.where(F.size("vector") == first.n)
    start = usable.orderBy("vec_id", "vector").select("vector").limit(entries).toArrow()["vector"].combine_chunks()
    codebooks = np.split(whole_numbers(start), parts, axis=1)
    for _ in range(passes):
        codebooks = _moved(usable.select("vector"), codebooks)
    return codebooks


def _moved(vectors: DataFrame, codebooks: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks whose entries are the means of the parts nearest to them."""
    trees, shape = [GnatTree(book) for book in codebooks], codebooks[0].shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros((len(trees), *shape), np.int64), np.zeros((len(trees), shape[0]), np.int64)
        for batch in batches:
            for part, (tree, rows) in enumerate(zip(trees, np.split(whole_numbers(batch.column(0)), len(trees), axis=1))):
                found, _ = tree.nearest(rows)
                np.add.at(sums[part], found, rows)
                counts[part] += np.bincount(found, minlength=shape[0])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry]), pa.array(list(sums[part, entry]), pa.list_(pa.int64()))],
            ["part", "entry", "n", "sums"],
        )

    partial = vectors.mapInArrow(summed, "part long, entry long, n long, sums array<long>")
    totals = partial.groupBy("part", "entry").agg(F.sum("n").alias("n"), F.array(*(F.sum(F.col("sums")[i]) for i in range(shape[1]))).alias("sums"))
    moved = [book.copy() for book in codebooks]
    for row in totals.collect():
        moved[row.part][row.entry] = np.array(row.sums) // row.n
    return moved


def encode_vectors(vectors: DataFrame, codebooks: list[np.ndarray], into: str = "quantized") -> DataFrame:
    """The usable rows of vectors with a struct column `into`: code (a byte per part) and error.

    The error is the squared distance between a vector, in steps of 1 / SCALE, and the entries
    that stand for it. Unusable vectors, as in train_codebooks, are left out. A column named
    `into` must not exist.
    """
    if into in vectors.columns:
        raise ValueError(f"there is a column {into} already")
    width = sum(book.shape[1] for book in codebooks)
    trees = [GnatTree(book) for book in codebooks]

    @F.arrow_udf("code binary, error long")
    def encode(column: pa.Array) -> pa.Array:
        rows = whole_numbers(column)
        found = [tree.nearest(part) for tree, part in zip(trees, np.split(rows, len(trees), axis=1))]
        codes = np.stack([entry for entry, _ in found], axis=1).astype(np.uint8)
        error = np.sum([squared for _, squared in found], axis=0)
        return pa.StructArray.from_arrays([pa.array([code.tobytes() for code in codes], pa.binary()), pa.array(error)], ["code", "error"])

    usable = vectors.where(usable_vector(F.col("vector")) & (F.size("vector") == width) & F.lit(width > 0))
    return usable.withColumn(into, encode("vector"))


def codebook_text(codebooks: list[np.ndarray]) -> str:
    """All components in decimal, joined by commas: by part, then entry, then position."""
    return ",".join(str(x) for book in codebooks for x in book.ravel().tolist())
