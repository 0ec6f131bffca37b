"""Secret rules of other shapes, clashing columns and archived URLs, on rows made up for the tests."""

from __future__ import annotations

from triplake.llm.secrets import SecretRule, find_secrets, redact_secrets
from triplake.llm.warc import read_archives, warc_record, write_archives
from triplake.workspace import new_run


def test_rules_without_trigrams(spark):
    # a made-up number
    docs = spark.createDataFrame([(1, "x 12345678901234567890.7 y"), (2, "1.2"), (3, None)], "doc_id int, text string")
    rule = SecretRule("number", r"[0-9]+\.[0-9]+", 0, 10)
    rows = find_secrets(docs, (rule,)).orderBy("doc_id").collect()
    assert [[(s["start"], s["end"]) for s in r["secrets"]] for r in rows] == [[(2, 24)], [], []]


def test_a_column_named_secrets_stays(spark):
    # a made-up credential
    docs = spark.createDataFrame([(1, "token = abcdef123", "mine")], "doc_id int, text string, secrets string")
    assert tuple(redact_secrets(docs).first()) == (1, "[secret]", "mine")


def test_urls_keep_their_escapes_and_records_have_ids_of_their_own(spark):
    pages = [(1, "http://a/%20x", "one"), (1, "http://a/b c", "two"), (None, "http://a/é", "x"), (None, "http://a/100%", "y")]
    folder = new_run(spark, "warc-urls").table("warc")
    write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), folder)
    urls = sorted(r["url"] for r in read_archives(spark, folder).collect())
    assert urls == ["http://a/%20x", "http://a/%C3%A9", "http://a/100%", "http://a/b%20c"]
    ids = {warc_record(page_id, url, html.encode(), None, "").split(b"\r\n")[2] for page_id, url, html in pages}
    assert len(ids) == 4
