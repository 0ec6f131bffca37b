"""The audit of sources against plain counting, on documents made up for the tests."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest

from triplake.llm.source_divergence import source_divergence

LOWER = {upper: upper + 32 for upper in range(65, 91)}
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
SCHEMA = "text string, lang string, source string, value int"


def plain_audit(rows: list[tuple], min_docs: int, top: int) -> set[tuple]:
    rows = [(TERM.findall((text or "").translate(LOWER)), lang or "", source or "") for text, lang, source, _ in rows]
    out = set()
    for lang in {lang for _, lang, _ in rows}:
        own = [(words, source) for words, of, source in rows if of == lang]
        documents = Counter(w for words, _ in own for w in set(words))
        terms = [w for w, n in documents.items() if n >= min_docs]

        def shares(counts: Counter) -> dict:
            total = sum(counts[w] for w in terms) + 5 * len(terms)
            return {w: 1 + 10**9 * (counts[w] + 5) // total for w in terms}

        counts = {s: Counter(w for words, of in own if of == s for w in words) for s in {s for _, s in own}}
        share, usual = {s: shares(c) for s, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for source in counts:
            pairs = [(sum(abs(share[source][w] - share[o][w]) for w in terms), o) for o in counts if o != source]
            typical = [(share[source][w] - usual[w], w) for w in terms if counts[source][w] and share[source][w] > usual[w]]
            for part, found, ranks in (("pair", pairs, len(pairs)), ("term", typical, top)):
                ranked = sorted(found, key=lambda f: (-f[0], f[1].encode()))[:ranks]
                out |= {(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)}
    return out


def documents() -> list[tuple]:
    rng = np.random.default_rng(8)
    words = np.array([f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(150)] + ["Été", "日本", "ÀB", "X"])
    often = 1 / np.arange(1, len(words) + 1)
    rows = []
    for i in range(400):
        text = " ".join(rng.choice(words, rng.integers(1, 60), p=often / often.sum()))
        rows.append((text + "7x!y", ["en", "fr"][i % 2], f"s{rng.integers(0, 9)}", i))
    return [*rows, (None, "en", "silent", 0), ("alone", "xx", "only", 0), ("two", "yy", None, 0), ("three", "yy", "b", 0), ("a", None, None, 0)]


@pytest.mark.parametrize("tile, block", [(64, 2_048), (4, 30)])
def test_audit_equals_plain_counting(spark, monkeypatch, tile, block):
    monkeypatch.setattr("triplake.llm.source_divergence.TILE_SOURCES", tile)
    monkeypatch.setattr("triplake.llm.source_divergence.BLOCK_TERMS", block)
    rows = documents()
    found = source_divergence(spark.createDataFrame(rows, SCHEMA).repartition(6), min_docs=5, top=12)
    assert {tuple(r) for r in found.collect()} == plain_audit(rows, 5, 12)


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
