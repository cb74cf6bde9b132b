"""Corpus queries over a folder of Parquet tables, each a function of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import (
    decontamination,
    jaccard_join,
    language,
    licenses,
    packing,
    page_text,
    quality_rules,
    rule_ensemble,
    simhash,
    suffix_dedup,
)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.group_near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def token_ranks() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), token_ranks())


def repeated_strings_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without strings of 50 bytes that an earlier one holds."""
    cut = suffix_dedup.remove_repeated_strings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.col("n_bytes") - F.length("kept")
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from every fit: one in four, by the checksum of its id."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def line_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rule measures of every document and whether it is kept."""
    return quality_rules.apply_quality_rules(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("clean_text")


def quality_model(spark: SparkSession, sf_dir: str, max_rows: int = 20_000) -> rule_ensemble.RuleEnsemble:
    """Fit the quality classifier on at most ``max_rows`` labelled documents that are not held out."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(F.col("quality").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).select("doc_id", F.col("quality").alias("label"))
    texts = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return rule_ensemble.fit(texts.join(F.broadcast(chosen), "doc_id"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    scored = rule_ensemble.score_quality(docs, quality_model(spark, sf_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_language(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document, learnt from those that are not held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang")
    found = language.identify_language(docs, docs.where(~held_out(F.col("doc_id"))))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licences that every document names or quotes."""
    return licenses.scan_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every web page."""
    found = page_text.extract_main_text(spark.read.parquet(f"{sf_dir}/pages.parquet"))
    return found.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents hold."""
    docs, items = (spark.read.parquet(f"{sf_dir}/{t}.parquet") for t in ("documents", "benchmark"))
    return decontamination.find_leaks(docs, items)


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least four in five of their runs of five words."""
    return jaccard_join.join_similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
