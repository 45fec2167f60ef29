"""Turns raw documents into training text: quality, duplicates, benchmarks, secrets, pieces.

Each stage takes the documents that the one before it kept and returns them with
the same columns; the last adds the pieces.  ``run`` writes every stage's result
as Parquet in the session's checkpoint folder and reads it back for the next.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labspark.llm.phrase_index import contaminated_documents
from labspark.llm.piece_model import encode_texts
from labspark.llm.quality_rules import judge_documents
from labspark.llm.secret_scan import redact_secrets
from labspark.llm.similar_texts import similar_groups
from labspark.llm.storage import ensure_checkpoint_dir


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """``changed`` with the columns of ``docs``, and n_chars as the text now has them."""
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        changed = changed.withColumn("n_chars", F.length("text").cast(kind))
    return changed.select(docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without rejected documents, and without the boilerplate lines of their hosts."""
    kept = judge_documents(docs).where("kept")
    return _with_text(docs, kept.withColumn("text", F.col("clean_text")))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: that of the smallest doc_id.

    Rows that share a doc_id count as one document; rows without one all stay.
    """
    first = similar_groups(docs).where("doc_id = component_id").select("doc_id").distinct()
    named = docs.join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return named.unionByName(docs.where("doc_id is null")).select(docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Without documents that passages of ``<sf_dir>/benchmark.parquet`` contaminate."""
    found = contaminated_documents(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    bad = found.where("contaminated").select("doc_id").distinct()
    return docs.join(bad, "doc_id", "left_anti").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with their secrets replaced."""
    return _with_text(docs, redact_secrets(docs))


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with the ids of their pieces."""
    return encode_texts(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near copies", keep_one_of_similar),
    ("benchmark texts", drop_benchmark_texts),
    ("secrets", hide_secrets),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``<sf_dir>/documents.parquet``."""
    ensure_checkpoint_dir(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
