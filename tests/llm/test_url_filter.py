"""Rules mined from labelled URLs against a plain search over token sets, on made-up URLs."""

from __future__ import annotations

from itertools import combinations

import numpy as np

from triplake.llm.url_filter import judge_urls, mine_block_rules

SCHEMA = "page_id long, url string, blocked boolean"


def labelled_urls() -> list[tuple]:
    """Pages of `casino` with `win` are blocked, others of either word are not."""
    rng, rows = np.random.default_rng(6), []
    for i in range(600):
        words = ["casino"] * bool(rng.random() < 0.4) + ["win"] * bool(rng.random() < 0.4) + [f"p{rng.integers(0, 5)}"]
        rows.append((i, f"http://site.test/{'/'.join(words)}/{i}", {"casino", "win"} <= set(words)))
    return rows


def test_rules_equal_a_plain_search(spark):
    rows = labelled_urls()
    found = {tuple(r["tokens"]): round(r["confidence"], 9) for r in mine_block_rules(spark.createDataFrame(rows, SCHEMA), min_support=0.03).collect()}
    tokens = [(frozenset(url.replace("http://site.test/", "").split("/")[:-1]), blocked) for _, url, blocked in rows]
    share, expected = sum(b for _, b in tokens) / len(tokens), {}
    words = sorted({w for t, _ in tokens for w in t})
    for size in (1, 2, 3):
        for chosen in combinations(words, size):
            fits = [b for t, b in tokens if set(chosen) <= t]
            if fits and sum(fits) >= 0.03 * len(rows) and sum(fits) / len(fits) >= max(0.6, 2 * share):
                # the words every url has may join any rule
                expected[frozenset(chosen)] = round(sum(fits) / len(fits), 9)
    always = {"http", "site", "test"}
    assert {frozenset(t) - always for t in found} == set(expected)
    assert all(expected[frozenset(t) - always] == confidence for t, confidence in found.items())


def test_mined_rules_block_pages(spark):
    labelled = spark.createDataFrame(labelled_urls(), SCHEMA)
    pages = [(1, "http://other.test/casino/win"), (2, "http://site.test/casino/x/win"), (3, "http://site.test/casino"), (4, "http://site.org/fr/casino/win"), (5, None)]
    rules = mine_block_rules(labelled)
    verdicts = {r["page_id"]: r["verdict"] for r in judge_urls(spark.createDataFrame(pages, "page_id long, url string"), rules).collect()}
    assert verdicts == {1: "block", 2: "block", 3: "allow", 4: "allow", 5: "allow"}


def test_repeated_urls_with_many_parameters(spark):
    query = "&".join(f"k{i}=v{i}" for i in range(20))
    rows = [(i, f"http://a.test/?{query}", True) for i in range(200)] + [(i, f"http://b.test/{i}?{query}", i % 2 == 0) for i in range(100)]
    rows += [(i, f"http://c.test/{i}", False) for i in range(300)]
    assert mine_block_rules(spark.createDataFrame(rows, SCHEMA)).count() <= 4


def test_no_labelled_urls(spark):
    rules = mine_block_rules(spark.createDataFrame([], SCHEMA))
    assert judge_urls(spark.createDataFrame([(1, "http://a.net/x")], "page_id long, url string"), rules).first()["verdict"] == "block"
