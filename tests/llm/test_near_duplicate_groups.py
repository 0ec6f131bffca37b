"""Near-duplicate groups compared with all pairs of full sets, in one part and in many."""

from __future__ import annotations

import os
import re

import numpy as np
import pytest

from triplake.llm import near_duplicates, queries

WORDS = [f"word{i}" for i in range(500)]


def shingle_set(text: str | None) -> set:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(rows: list[tuple]) -> dict:
    """Set size and smallest reachable id of every id, from all pairs that share a shingle."""
    sets = {i: shingle_set(text) for i, text in rows}
    root, holders = {i: i for i in sets}, {}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in sorted(sets):
        shared = {}
        for shingle in sets[i]:
            for j in holders.get(shingle, ()):
                shared[j] = shared.get(j, 0) + 1
            holders.setdefault(shingle, []).append(i)
        for j, common in shared.items():
            if 100 * common >= 75 * (len(sets[i]) + len(sets[j]) - common):
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: (len(sets[i]), find(i)) for i in sets}


def chained_texts() -> list[tuple]:
    """Made-up texts: a large group around one text, chains that drift away from it, and others."""
    rng = np.random.default_rng(4)
    base = list(rng.choice(WORDS, 120))
    texts = []
    for _ in range(150):
        text = list(base)
        text[rng.integers(120)] = "changed"
        texts.append(text)
    for _ in range(12):
        text = list(base)
        for _ in range(10):
            start = rng.integers(110)
            text = text[:start] + list(rng.choice(WORDS, 6)) + text[start + 6 :]
            texts.append(text)
    texts += [list(rng.choice(WORDS, 60)) for _ in range(30)]
    ids = rng.permutation(len(texts))
    return [(int(i), " ".join(text)) for i, text in zip(ids, texts)] + [(1000, None), (1001, ""), (1002, "One two"), (1003, "one TWO")]


@pytest.mark.parametrize("parts", [False, True])
def test_groups_equal_those_of_all_pairs(spark, monkeypatch, parts):
    if parts:
        monkeypatch.setattr(near_duplicates, "BLOCK", 40)
        monkeypatch.setattr(near_duplicates, "SET_BLOCK", 3_000)
    rows = chained_texts()
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(rows)


def test_documents_table(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [tuple(r) for r in queries.table(spark, folder, "documents").select("doc_id", "text").collect()]
    found = queries.near_duplicates(spark, folder).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == expected(rows)
    assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found)
