"""Turn a table of raw documents into packed training sequences, stage by stage.

Each stage takes a session, the documents its predecessor kept and the folder of source
tables. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from triplake.llm.decontaminate import remove_passages
from triplake.llm.language_id import identify_language, train_language_model
from triplake.llm.near_duplicates import drop_near_duplicates
from triplake.llm.packing import pack_documents
from triplake.llm.queries import default_tokenizer, table
from triplake.llm.secrets import redact_secrets
from triplake.workspace import new_run


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents without letters or whose characters fit no language of the corpus.

    If no document names its language there is nothing to judge by, and all with letters stay.
    """
    model = train_language_model(docs)
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    identified = identify_language(docs, model, into="identified_language")
    return identified.where("identified_language.accepted").select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut passages of benchmark items from the texts."""
    return _recounted(remove_passages(docs, table(spark, source_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Replace passwords, tokens and keys by a mask."""
    return _recounted(redact_secrets(docs))


def pack(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents, laid out in sequences."""
    return pack_documents(docs, default_tokenizer())


def _recounted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))


STAGES = [
    ("language", keep_known_languages),
    ("near_duplicates", drop_copies),
    ("benchmark", cut_benchmark_passages),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing each one's result before the next."""
    layout = new_run(spark, "corpus-pipeline", dataset="documents")
    docs = table(spark, source_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, source_dir).write.parquet(layout.table(name))
        docs = spark.read.parquet(layout.table(name))
    return docs
