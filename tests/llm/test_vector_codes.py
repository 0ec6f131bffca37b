"""The product quantiser against a full comparison of all parts and entries."""

from __future__ import annotations

import numpy as np
import pytest

from triplake.llm.vector_codes import GnatTree, encode_vectors, squared_distances, train_codebooks

SCHEMA = "vec_id long, vector array<float>"


def plain_codes(vectors: np.ndarray, parts: int, entries: int, passes: int) -> tuple[np.ndarray, np.ndarray, list]:
    whole = np.floor(vectors.astype(float) * 1024).astype(np.int64)
    codes, error, books = [], np.zeros(len(whole), np.int64), []
    for rows in np.split(whole, parts, axis=1):
        book = rows[:entries].copy()
        for _ in range(passes):
            nearest = ((rows[:, None] - book) ** 2).sum(-1).argmin(1)
            for entry in np.unique(nearest):
                own = rows[nearest == entry]
                book[entry] = own.sum(0) // len(own)
        squared = ((rows[:, None] - book) ** 2).sum(-1)
        codes.append(squared.argmin(1))
        error += squared.min(1)
        books.append(book)
    return np.stack(codes, axis=1), error, books


def test_codes_equal_those_of_a_full_comparison(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.standard_normal((900, 12)) * 4) / 4  # coarse steps make many ties
    vectors[5:9] = vectors[4]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors.astype(np.float32))]
    odd = [(-1, None), (-2, [None] * 12), (-3, [float("nan")] * 12), (-4, [float("inf")] * 12), (-5, [1e30] * 12), (2_000, [1.0] * 8)]
    table = spark.createDataFrame(rows + odd, SCHEMA).repartition(7)
    books = train_codebooks(table, parts=3, entries=40, passes=3)
    found = {r["vec_id"]: (list(r["quantized"]["code"]), r["quantized"]["error"]) for r in encode_vectors(table, books).collect()}
    codes, error, plain = plain_codes(vectors, 3, 40, 3)
    assert all((a == b).all() for a, b in zip(books, plain))
    assert found == {i: (codes[i].tolist(), error[i]) for i in range(900)}


def test_tree_finds_the_first_of_equally_near_entries():
    rng = np.random.default_rng(5)
    for spread in (2, 2**24):
        entries, asked = rng.integers(-spread, spread, (200, 5)), rng.integers(-spread, spread, (3_000, 5))
        squared = squared_distances(asked, entries)
        found, best = GnatTree(entries).nearest(asked)
        assert (found == squared.argmin(axis=1)).all() and (best == squared.min(axis=1)).all()


def test_tables_without_usable_vectors(spark):
    none = spark.createDataFrame([(1, None), (2, [float("nan")] * 4)], SCHEMA)
    assert train_codebooks(none) == [] and encode_vectors(none, []).count() == 0
    with pytest.raises(ValueError):
        train_codebooks(spark.createDataFrame([(1, [1.0, 2.0, 3.0])], SCHEMA))
    with pytest.raises(ValueError):
        encode_vectors(none, [], into="vec_id")
