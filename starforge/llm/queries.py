"""The text operators applied to whole tables of a folder, with their production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starforge.llm import (byte_bpe, jaccard_join, language_id, license_scan, packing, page_text,
                           quality_rules, secret_scan, sharding, token_alignment, token_counts,
                           vector_neighbors)
from starforge.llm.staging import Staging


def table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def listed_spans(spans: Column) -> Column:
    """Spans as text: kind:start:end, separated by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def run_secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document: counts by kind, all spans, and a digest of those found by form."""
    found = secret_scan.find_secrets(table(spark, source_dir, "documents"))
    by_form = F.filter("spans", lambda s: s["kind"].isin(*secret_scan.FORM_KINDS))

    def count(kind: str) -> Column:
        found_kind = F.filter("spans", lambda s: s["kind"] == kind)
        return F.size(found_kind).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in (*secret_scan.FORM_KINDS, secret_scan.RANDOM_KIND)]
    return found.select("doc_id", *counts, F.sha2(listed_spans(by_form), 256).alias("base_sha256"),
                        listed_spans(F.col("spans")).alias("spans"))


def run_document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place in 24 shards whose row counts differ by one at most."""
    dealt = sharding.deal_into_shards(table(spark, source_dir, "documents"), shards=24)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"), "row_number")


def run_packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 2048 tokens, none with two near copies."""
    return packing.pack_documents(table(spark, source_dir, "documents"))


def run_page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every page's language from its text, markup, address and host; the model learns from documents."""
    model = language_id.fit_languages(table(spark, source_dir, "documents"))
    return language_id.identify_languages(
        table(spark, source_dir, "pages"), model, "page_id", language_id.page_text(F.col("html")),
        F.regexp_extract("url", r"^\w+://([^/:?#]+)", 1),
        F.regexp_extract("html", r"(?i)<html[^>]*\slang=[\"']?([\w-]+)", 1))


def run_license_notices(spark: SparkSession, source_dir: str) -> DataFrame:
    """The license notices in every document."""
    return license_scan.find_licenses(table(spark, source_dir, "documents"))


def run_unigram_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's words and tokens under a unigram vocabulary."""
    return token_counts.unigram_token_counts(table(spark, source_dir, "documents"))


def run_document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded again: token count and digests of the ids and the bytes."""
    encoded = byte_bpe.encode_texts(table(spark, source_dir, "documents"))
    return byte_bpe.decode_ids(encoded).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_embedding_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's number of near-equal ones (cosine 0.9 or more) and its group."""
    return vector_neighbors.near_groups(table(spark, source_dir, "embeddings"))


def run_similar_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's group of copies: sets of four-word shingles that share 85 % or more."""
    return jaccard_join.similar_documents(table(spark, source_dir, "documents"), words=4, percent=85)


def run_quality_ledger(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's measurements, its broken rules as bits, and the verdict of the policy."""
    judged = quality_rules.measure_texts(table(spark, source_dir, "documents").select("doc_id", "text"))
    return judged.select("doc_id", "ledger.*").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~quality_rules.passes("base", F.col("failures"))).alias("base_failed"),
        quality_rules.passes("v1", F.col("failures")).alias("kept"),
        "n_capitals", "n_lines", "n_echoes", "failures")


def run_token_alignment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's tokens under two tokenizers, in groups that cover the same bytes.

    The groups are given by their digest; links are rated by how often they occur in all documents.
    """
    aligned = Staging(spark, "alignment").write(
        token_alignment.summarize_alignment(table(spark, source_dir, "documents")), "aligned")
    rate = token_alignment.rate_links(token_alignment.link_counts(aligned))
    return aligned.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"),
                          rate("links").alias("rated"), F.col("digest").alias("groups_sha256")).select(
        "doc_id", "n_a", "n_b", "n_groups", "rated.*", "groups_sha256")


def run_page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    texts = page_text.extract_texts(table(spark, source_dir, "pages"))
    return texts.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
