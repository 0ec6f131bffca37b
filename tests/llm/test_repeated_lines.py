"""Dropping shared lines against a plain search, on documents made up for the tests."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from triplake.llm.repeated_lines import LineShard, drop_repeated_lines

LOWER = {upper: upper + 32 for upper in range(65, 91)}
BLANKS = " \t\n\v\f\r"


def expected(rows: list[tuple]) -> set[tuple]:
    """(doc_id, text, n_lines, n_dropped) with every line compared with all others."""
    def key(line: str) -> str:
        return line.strip(BLANKS).translate(LOWER)

    holders, largest = Counter(), {}
    for doc_id, text in rows:
        for k in {key(line) for line in (text or "").split("\n")}:
            holders[k] += 1
            largest[k] = max(largest.get(k, -1), -1 if doc_id is None else doc_id)
    out = set()
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < 20 or holders[key(x)] < 3 or largest[key(x)] == (-1 if doc_id is None else doc_id)]
        out.add((doc_id, "\n".join(stay), len(lines), len(lines) - len(stay)))
    return out


def found(docs) -> set[tuple]:
    return {(r["doc_id"], r["text"], r["lines"]["n_lines"], r["lines"]["n_dropped"]) for r in drop_repeated_lines(docs).collect()}


def documents() -> list[tuple]:
    rng = np.random.default_rng(3)
    lines = [f"Shared line {i} of many documents" for i in range(30)] + ["short", "", "ünï" * 7, "ü" * 19, "É à la carte, toujours servi"]
    rows = [(i, "\n".join(str(lines[j]) for j in rng.integers(0, len(lines), rng.integers(1, 12)))) for i in range(200)]
    rows += [(200, None), (201, ""), (None, lines[0]), (202, f"  {lines[1].upper()}\t\r\n\n{lines[1]} \n"), (203, (lines[2] + "\n") * 5_000)]
    return rows + [(204, "not one line of this text is shared"), (205, lines[3]), (205, lines[3])]


@pytest.mark.parametrize("shard_lines, copy_probes", [(1_000_000, 1_000_000), (5, 20)])
def test_lines_dropped_as_by_a_plain_search(spark, monkeypatch, shard_lines, copy_probes):
    monkeypatch.setattr("triplake.llm.repeated_lines.SHARD_LINES", shard_lines)
    monkeypatch.setattr("triplake.llm.repeated_lines.COPY_PROBES", copy_probes)
    rows = documents()
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(5)) == expected(rows)


def test_other_columns_and_text_ids_stay(spark):
    line = "a line that three documents hold"
    rows = [(str(i), line, i, "kept") for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, dropped_lines int, `a.b` string")
    out = drop_repeated_lines(docs)
    assert out.columns == ["doc_id", "text", "dropped_lines", "a.b", "lines"]
    assert sorted(tuple(r)[:4] for r in out.collect()) == [("0", "", 0, "kept"), ("1", "", 1, "kept"), ("2", line, 2, "kept")]
    with pytest.raises(ValueError):
        drop_repeated_lines(docs.withColumnRenamed("a.b", "lines"))


def test_no_documents(spark):
    assert found(spark.createDataFrame([], "doc_id long, text string")) == set()


def test_perfect_hash_knows_its_lines_and_no_others():
    rng = np.random.default_rng(1)
    place, fingerprint = rng.integers(-(2**63), 2**63, (2, 40_000))
    known = slice(0, 30_000)
    shard = LineShard(place[known], fingerprint[known], np.arange(1, 30_001), -np.arange(30_000))
    holders, keepers = shard.look_up(place, fingerprint)
    assert sorted(shard.hash.numbers(place[known].view(np.uint64), fingerprint[known].view(np.uint64))) == list(range(30_000))
    assert (holders[known] == np.arange(1, 30_001)).all() and (keepers[known] == -np.arange(30_000)).all()
    assert not holders[30_000:].any()
