"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns what it keeps,
with the same columns; the last returns packed pieces. :func:`run` writes every stage
before the next one reads it, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import decontamination, packing, queries, rule_ensemble, simhash, suffix_dedup
from strata.llm.storage import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    scored = rule_ensemble.score_quality(docs.select(COLUMNS), queries.quality_model(spark, sf_dir))
    return scored.where("predicted = 1").select(COLUMNS)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates the document with the smallest id; a NULL id counts as the largest.

    Rows are told apart by id and text, as ids may repeat.
    """
    row = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)).alias("id"), F.xxhash64("text").alias("text_hash"))
    keyed = docs.select(*COLUMNS, row.alias("row"))
    groups = simhash.group_near_duplicates(keyed, id_col="row")
    first = groups.where("row = component_id").select("row").distinct()
    return keyed.join(first, "row", "left_semi").dropDuplicates(["row"]).select(COLUMNS)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without long strings that an earlier one holds; those with no word left go."""
    keyed = docs.withColumn("other", F.to_json(F.struct("lang", "source")))
    cut = suffix_dedup.remove_repeated_strings(keyed, whole_characters=True, carry_col="other")
    known = cut.withColumn("other", F.from_json("other", "lang string, source string"))
    text = F.col("kept").cast("string")
    whole = known.select("doc_id", text.alias("text"), "other.lang", "other.source", F.length(text).cast("long").alias("n_chars"))
    return whole.where(F.col("text").rlike(r"\S")).select(COLUMNS)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    keyed = docs.withColumn("row", F.xxhash64("doc_id", "text"))
    leaks = decontamination.find_leaks(keyed, spark.read.parquet(f"{sf_dir}/benchmark.parquet"), id_col="row")
    return keyed.join(leaks.select("row").distinct(), "row", "left_anti").select(COLUMNS)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of all documents with their place in training sequences."""
    return packing.pack_documents(docs, queries.token_ranks())


STAGES = [
    ("quality", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in a folder of tables."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
