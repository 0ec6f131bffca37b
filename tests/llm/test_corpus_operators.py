"""Corpus operators against brute force and round trips, on small rows made up for the tests."""

from __future__ import annotations


import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import keep_known_languages
from triplake.llm.decontaminate import find_passages, remove_passages
from triplake.llm.language_id import identify_language, train_language_model
from triplake.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from triplake.llm.nearest import nearest_vectors
from triplake.llm.packing import pack_documents
from triplake.llm.queries import default_tokenizer
from triplake.llm.secrets import find_secrets, redact_secrets, trigram_query
from triplake.llm.url_filter import host_rule, url_host, url_path
from triplake.llm.warc import read_archives, write_archives
from triplake.workspace import new_run

DOCS = "doc_id long, text string, lang string"
WORDS = "river stone cloud amber field night tower glass maple ocean candle winter silver garden thunder".split()


def text_of(seed: int, words: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(WORDS[i] for i in rng.integers(0, len(WORDS), words))


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, a null id, a repeated row, exact and near copies."""
    base = text_of(1, 300)
    near = base.rsplit(" ", 3)[0] + " lantern bridge meadow"
    rows = [(1, base, "en"), (2, base, "en"), (3, near, "en"), (4, text_of(2, 300), "en"), (5, None, "en"), (6, "", None)]
    rows += [(7, "one two", "en"), (7, "one two", "en"), (None, text_of(3, 40), None), (8, "... 123", "en")]
    return spark.createDataFrame(rows, DOCS)


def test_near_duplicates_link_copies_and_leave_others(docs):
    rows = near_duplicate_groups(docs).collect()
    found = {r["doc_id"]: (r["component_id"], r["kept"]) for r in rows}
    assert len(rows) == docs.count()
    assert [found[i] for i in (1, 2, 3, 4, 5, 6, 7)] == [(1, True), (1, False), (1, False), (4, True), (5, True), (6, True), (7, True)]
    kept = sorted((r["doc_id"] or 0) for r in drop_near_duplicates(docs).collect())
    assert kept == [0, 1, 4, 5, 6, 7, 8]


def test_near_duplicates_in_groups_over_several_blocks(spark, monkeypatch):
    # each text overlaps enough with the next one alone, so a single missed pair would break the group
    monkeypatch.setattr("triplake.llm.near_duplicates.BLOCK", 4)
    words = [f"w{i}" for i in range(200)]
    chain = [(i, " ".join(words[6 * i : 6 * i + 60])) for i in range(14)]
    rows = near_duplicate_groups(spark.createDataFrame(chain, "doc_id long, text string")).collect()
    assert {(r["doc_id"], int(r["component_id"])) for r in rows} == {(i, 0) for i, _ in chain}


def test_near_copies_made_of_lines_that_many_texts_share(spark):
    lines = [" ".join(f"w{i}x{j}" for j in range(10)) for i in range(40)]
    rng, rows = np.random.default_rng(4), []
    for i in range(0, 8000, 2):
        words = " ".join(lines[j] for j in np.sort(rng.permutation(40)[:20])).split()
        rows += [(i, " ".join(words)), (i + 1, " ".join([*words[:-26], *(f"own{i}x{j}" for j in range(26))]))]
    found = near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert sum(component[i] != component[i + 1] for i in range(0, 8000, 2)) <= 4


def test_operators_accept_empty_tables(spark, docs):
    none = docs.limit(0)
    assert near_duplicate_groups(none).count() == 0
    assert find_secrets(none).count() == 0
    assert pack_documents(none, default_tokenizer()).count() == 0
    assert find_passages(docs, spark.createDataFrame([], "item_id long, text string")).count() == docs.count()


def test_packed_pieces_hold_every_token_once(docs):
    tokenizer = Tokenizer.from_str(default_tokenizer())
    pieces = pack_documents(docs, default_tokenizer(), size=64).collect()
    by_sequence: dict = {}
    for p in pieces:
        by_sequence.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for parts in by_sequence.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or end & (end - 1) == 0
    for doc_id in (1, 4, 5):
        ids = b"".join(bytes(p["ids"]) for p in sorted((p for p in pieces if p["doc_id"] == doc_id), key=lambda p: p["start"]))
        text = next(r["text"] for r in docs.collect() if r["doc_id"] == doc_id) or ""
        assert np.frombuffer(ids, "<u4").tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_secrets_match_a_plain_search(spark):
    # made-up credentials
    texts = ["é token = 'abcdef123' x", "PASSWORD:hunter22 secret=ab", "token=token:abcdef", "k AKIA" + "Q7" * 8, "f00d" * 7 + " end", None, "nothing"]
    rows = find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).orderBy("doc_id").collect()
    found = [[(s["kind"], (r["text"] or "")[s["start"] : s["end"]]) for s in r["secrets"]] for r in rows]
    assert found == [
        [("assign", "token = 'abcdef123")], [("assign", "PASSWORD:hunter22")], [], [("access", "AKIA" + "Q7" * 8)], [("hex", "f00d" * 7)], [], []
    ]
    masked = redact_secrets(spark.createDataFrame([(1, "é token = 'abcdef123' x")], "doc_id int, text string")).first()
    assert masked["text"] == "é [secret]' x"


def test_trigram_queries_are_derived_from_expressions():
    assert trigram_query("AKIA[A-Z0-9]+") == [["aki", "kia"]]
    assert trigram_query("[0-9a-f]+") == []
    assert trigram_query("(?:abcd|xyz)e?") == [["abc", "bcd"], ["xyz"]]


def test_passages_match_a_brute_force_search(spark):
    item = text_of(5, 14)
    rows = [(1, f"{text_of(6, 30)} {item.upper()} tail"), (2, text_of(7, 50)), (3, None), (4, item)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, item), (11, "lone phrase"), (12, None)], "item_id long, text string")
    found = {r["doc_id"]: r["passages"] for r in find_passages(docs, benchmark).collect()}
    assert [tuple(h) for h in found[1]["hits"]] == [(30, 44)] and found[1]["items"] == ["10"]
    assert not found[2]["hits"] and found[3]["n_words"] == 0
    left = {r["doc_id"]: r["text"] for r in remove_passages(docs, benchmark).collect()}
    assert set(left) == {1, 2, 3} and item.upper() not in left[1] and left[1].endswith("tail") and left[2] == rows[1][1]


def test_archives_round_trip(spark):
    pages = [(3, "http://a/é x", "<p>same</p>"), (1, None, "<p>same</p>"), (2, "http://b", None), (None, "http://c", "ü" * 50_000)]
    folder = new_run(spark, "warc-test").table("warc")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    rows = {r["page_id"]: (r["record_type"], r["refers_to"], r["payload_bytes"]) for r in read_archives(spark, folder).collect()}
    assert rows == {3: ("revisit", 1, 11), 1: ("response", None, 11), 2: ("response", None, 0), None: ("response", None, 100_000)}


def test_language_of_held_out_texts(spark, medium_dir):
    docs = spark.read.parquet(f"{medium_dir}/documents.parquet")
    model = train_language_model(docs.where("doc_id % 3 != 0"))
    rows = identify_language(docs.where("doc_id % 3 = 0"), model).collect()
    assert np.mean([r["lang"] == r["identified"]["language"] for r in rows]) > 0.98
    odd = identify_language(spark.createDataFrame([(None,), ("12 !",)], "text string"), model).collect()
    assert [r["identified"]["language"] for r in odd] == ["und", "und"]


def test_all_labelled_texts_set_the_limit_of_known_languages(spark):
    rng = np.random.default_rng(3)
    letters = {"aa": list("abcdefgh"), "bb": list("efghijklmnop")}
    rows = [("".join(rng.choice(letters[lang], rng.integers(1, 12))), lang) for lang in letters for _ in range(8000)]
    model = train_language_model(spark.createDataFrame(rows, "text string, lang string"), tolerance=1.0)
    best = np.sort(model.bits([text for text, _ in rows]).min(1))
    assert 0 <= model.max_bits - best[int(0.999 * len(best)) - 1] <= 0.001


def test_documents_stay_if_none_names_its_language(spark):
    rows = [(1, "a plain text", None), (2, "été", None), (3, "12 !", None), (4, None, None)]
    kept = keep_known_languages(spark, spark.createDataFrame(rows, DOCS), "").collect()
    assert sorted(r["doc_id"] for r in kept) == [1, 2]


def test_nearest_vectors_recall(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(2000, None), (2001, [0.0] * 16), (2002, [float("nan")] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    found = nearest_vectors(table, table.where("vec_id % 50 = 0"), leaf_rows=50).collect()
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    hits = 0
    for q in range(0, 1500, 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len({r["vec_id"] for r in found if r["query_id"] == q} & set(np.argsort(-near)[:5].tolist()))
    assert hits / (5 * 30) >= 0.9


def test_nearest_vectors_recall_with_thousands_of_leaves(spark):
    vectors = np.random.default_rng(1).standard_normal((8000, 48)).astype(np.float32)
    table = spark.createDataFrame(list(enumerate(vectors.tolist())), "vec_id long, vector array<float>")
    found = nearest_vectors(table, table.where("vec_id % 200 = 0"), leaf_rows=30).toPandas()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, len(vectors), 200):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(set(found.loc[found["query_id"] == q, "vec_id"]) & set(np.argsort(-near)[:5].tolist()))
    assert hits / (5 * 40) >= 0.9


def test_url_parts_and_rules(spark):
    urls = ["http://A.Example.NET/en/x?q#f", "https://example.com/de/", "ftp://x.org/fr/1", "nothing", None, "http://b.net"]
    url = F.col("url")
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(url_host(url), url_path(url), host_rule(url_host(url), url_path(url))).collect()
    assert [tuple(r) for r in rows] == [
        ("a.example.net", "/en/x", "example.net/en/"), ("example.com", "/de/", "example.com/de/"), ("x.org", "/fr/1", "org/fr/"), ("", "", None), ("", "", None), ("b.net", "", None)
    ]
