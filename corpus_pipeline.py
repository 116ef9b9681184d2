"""Turn raw documents into packed training sequences.

Each stage takes what the one before kept, as a written table, and returns it without the
documents that it rejects; the last returns the pieces of the packed sequences.  Documents
without an id are given one above all others.

    run(spark, "/data/raw")  reads /data/raw/documents.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm.jaccard_join import similar_documents
from starforge.llm.language_id import UNKNOWN, fit_languages, identify_languages
from starforge.llm.membership import without_members
from starforge.llm.packing import pack_documents
from starforge.llm.quality_rules import apply_rules
from starforge.llm.row_ids import number_missing_ids
from starforge.llm.secret_scan import redact_secrets
from starforge.llm.staging import Staging


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled documents are written in.

    If none is labelled, no language is known to judge by, and all documents stay.
    """
    docs, _ = number_missing_ids(docs, "doc_id", Staging(spark, "ids"))
    model = fit_languages(docs)
    if not model[0]:
        return docs
    found = identify_languages(docs, model, "doc_id", F.col("text"), F.col("source"), F.col("lang"))
    rejected = Staging(spark, "rejected").write(found.where(F.col("lang") == UNKNOWN).select("doc_id"), "ids")
    return without_members(docs, "doc_id", rejected)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that break none of the quality rules."""
    return apply_rules(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of every group of near copies."""
    docs, _ = number_missing_ids(docs, "doc_id", Staging(spark, "ids"))
    copies = similar_documents(docs).where("component_id <> doc_id").select("doc_id")
    return without_members(docs, "doc_id", Staging(spark, "copies").write(copies, "ids"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with credentials replaced by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of documents that make up each training sequence."""
    return pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_quality),
    ("near copies", keep_one_of_each_group),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and read again."""
    staging = Staging(spark, "pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = staging.write(stage(spark, docs, sf_dir), f"stage-{number}")
    return docs
