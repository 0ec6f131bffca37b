"""Main text of pages whose markup states it, with parts that must be left out."""

from __future__ import annotations

from pyspark.sql import functions as F

from triplake.llm.main_text import extract_main_text, page_blocks, train_labeller


def test_blocks_follow_markup():
    page = "<body><p>One <b>two</b>&amp; <br>three<p>Four<script>x<p></script></body>"
    assert [text for _, text in page_blocks(page)] == ["One two& three", "Four"]
    assert page_blocks(None) == []


def test_text_after_icons_stays():
    for icon in ("<svg-icon></svg-icon>", '<svg width="9"/>', "<svg/>", "<svg><title>x</title></svg>", "<template-card></template-card>"):
        assert [text for _, text in page_blocks(f"<p>One</p>{icon}<p>Two</p>")] == ["One", "Two"]


def test_main_text_leaves_boilerplate_out(spark, medium_dir):
    labeller = train_labeller(spark.read.parquet(f"{medium_dir}/pages.parquet"))
    # a made-up page
    page = "<html><head><title>T</title></head><body><nav><ul><li>Home</li></ul></nav><article><h1>Head</h1><p>Body text.</p></article><footer>Foot</footer></body></html>"
    rows = extract_main_text(spark.createDataFrame([(page,), (None,), ("",)], "html string"), labeller).collect()
    assert [r["main_text"] for r in rows] == ["Head Body text.", "", ""]


def test_main_text_in_other_layouts(spark, medium_dir):
    pages = spark.read.parquet(f"{medium_dir}/pages.parquet")
    plain = pages.withColumn("html", F.regexp_replace("html", "<(/?)article>", "<$1div>"))
    # made-up pages
    rows = [
        (f"<html><head><title>T</title></head><body><nav><ul><li>Home</li></ul></nav><{name}><h1>Head</h1><p>Body text.</p></{name.split()[0]}><footer>Foot</footer></body></html>",)
        for name in ("div", 'div id="content"', 'section class="story"')
    ]
    for learned_from in (pages, plain):
        found = extract_main_text(spark.createDataFrame(rows, "html string"), train_labeller(learned_from)).collect()
        assert [r["main_text"] for r in found] == ["Head Body text."] * 3


def test_quoted_attributes_may_hold_angle_brackets():
    for tag in ('p class="[&>p]:mt-4"', "p title='a > b <i>'", 'p data-x = "<div>" id=it\'s', "p a='>' b=\">\""):
        assert [text for _, text in page_blocks(f"<div><{tag}>Hello</p></div>")] == ["Hello"], tag
    assert [text for _, text in page_blocks('<p>One</p><svg alt=">"/><p>Two</p>')] == ["One", "Two"]
    assert len(page_blocks("<a b=" * 20_000)) == 1


def test_a_table_of_one_page_repeated(spark):
    # made-up pages
    for name in ("article", "div"):
        page = f"<html><body><nav><p>Home</p></nav><{name}><h1>Head</h1><p>Body text of the page.</p></{name}><footer><p>Foot</p></footer></body></html>"
        pages = spark.createDataFrame([(page,)] * 1_000, "html string")
        found = extract_main_text(pages, train_labeller(pages)).distinct().collect()
        assert [r["main_text"] for r in found] == ["Head Body text of the page."]


def test_no_pages(spark):
    none = spark.createDataFrame([], "html string")
    assert extract_main_text(none, train_labeller(none)).count() == 0
