"""Runnable corpus jobs: each takes a session and the folder of source tables."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.decontaminate import find_passages
from triplake.llm.language_id import identify_language, train_language_model
from triplake.llm.licenses import find_licenses
from triplake.llm.main_text import extract_main_text, train_labeller
from triplake.llm.near_duplicates import near_duplicate_groups
from triplake.llm.nearest import nearest_vectors as search_nearest
from triplake.llm.packing import pack_documents
from triplake.llm.repeated_lines import drop_repeated_lines
from triplake.llm.secrets import find_secrets
from triplake.llm.source_divergence import source_divergence as audit_sources
from triplake.llm.url_filter import judge_urls, mine_block_rules
from triplake.llm.vector_codes import codebook_text, encode_vectors, train_codebooks
from triplake.llm.warc import read_archives, write_archives
from triplake.workspace import new_run, work_root


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def default_tokenizer() -> str:
    """Content of the tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        return file.read()


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts per kind, all spans, and a digest of the basic kinds."""
    base = ("assign", "access", "hex")

    def of(kinds):
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return find_secrets(table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id",
        *(F.size(of([kind])).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(joined(of(base)), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"),
    )


def sequence_packing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed 4096-token sequences."""
    pieces = pack_documents(table(spark, source_dir, "documents"), default_tokenizer())
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def held_out() -> Column:
    """Whether a document is kept from training, by a hash of its id; never for a null id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, by models learned from the documents not held out."""
    docs = table(spark, source_dir, "documents")
    model = train_language_model(docs.where(~held_out()))
    return identify_language(docs.select("doc_id", "text"), model).select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("identified.language").alias("lang_pred"),
        "identified.score",
        "identified.bits",
        "identified.accepted",
    )


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's verdict; pages whose document is labelled poor or toxic teach what to block."""
    pages = table(spark, source_dir, "pages")
    labels = table(spark, source_dir, "labels").groupBy(F.col("doc_id").alias("page_id")).agg(
        F.max((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("blocked")
    )
    return judge_urls(pages, mine_block_rules(pages.join(labels, "page_id")))


def web_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to WARC archives and list the records read back from them."""
    folder = new_run(spark, "web-archive").table("warc")
    write_archives(table(spark, source_dir, "pages"), folder)
    return read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies in benchmark passages, and of which items."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    n_hit = F.aggregate("passages.hits", F.lit(0), lambda n, h: n + h["end"] - h["start"]).cast("long")
    return find_passages(docs, table(spark, source_dir, "benchmark")).select(
        "doc_id",
        "passages.n_words",
        n_hit.alias("n_hit"),
        F.size("passages.items").cast("long").alias("n_items"),
        F.sha2(F.array_join("passages.items", ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"),
        "passages.hits",
    )


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, and which document of it is kept."""
    groups = near_duplicate_groups(table(spark, source_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", "n_shingles", "component_id", "kept")


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth vector, searched among all."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"))
    return search_nearest(vectors, vectors.where("vec_id % 50 = 0"))


def license_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document states, and the licence sentences found in it."""
    return find_licenses(table(spark, source_dir, "documents").select("doc_id", "text")).drop("text")


def main_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    pages = table(spark, source_dir, "pages")
    return extract_main_text(pages, train_labeller(pages)).select(
        "page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars")
    )


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four-byte code of every embedding, its error, and the error summed over its label."""
    vectors = table(spark, source_dir, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    codebooks = train_codebooks(vectors)
    work_root(spark)
    coded = encode_vectors(vectors, codebooks).select("vec_id", "label", "quantized.*").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(codebook_text(codebooks).encode()).hexdigest()
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of every document, how many of them other documents made superfluous, and a digest of the rest."""
    docs = table(spark, source_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "lines.*", F.sha2("text", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far the word use of each source is from others of its language, and its typical terms."""
    return audit_sources(table(spark, source_dir, "documents"))
