"""Loads of whole folders of CSV files: as text into bronze, or with inferred types."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from strata.operators import validation
from strata.sources import landing
from strata.sources.csv import CSV_OPTIONS
from strata.sources.layers import BRONZE, SILVER, Warehouse
from strata.sources.numbering import csv_lines


def load_bronze_folder(spark: SparkSession, folder: str, wh: Warehouse) -> DataFrame:
    """Load ``<folder>/landing/<kind>/**.csv`` into the all-text bronze tables of both kinds.

    Each row keeps its file, below ``folder``, and its physical line. Both kinds are
    looked up before anything is written, and a rerun replaces the tables. Returns the
    rows of both with their kind; columns that a kind lacks are NULL.
    """
    lines = {kind: csv_lines(spark, folder, f"landing/{kind}") for kind in ("purchases", "clients")}
    tables = []
    for kind, found in lines.items():
        wh.write_parquet(landing.bronze_table(found, kind), BRONZE, kind)
        tables.append(wh.read_parquet(spark, BRONZE, kind).select(F.lit(kind).alias("kind"), "*"))
    purchases, clients = tables
    return purchases.unionByName(clients, allowMissingColumns=True)


def load_typed_folder(spark: SparkSession, folder: str, entity: str, wh: Warehouse) -> DataFrame:
    """Load a folder of CSV files with a header as one silver table with inferred types.

    A first pass finds the narrowest type that every value of a column fits, a second
    one casts and stores; what fits no type stays text. Empty fields are NULL. Returns
    (entity, position, column_name, loaded_type, rows, nulls), also stored as the table's load report.
    """
    reader = spark.read.options(**CSV_OPTIONS, multiLine="true", recursiveFileLookup="true", pathGlobFilter="*.csv")
    try:
        text = reader.csv(folder)
    except AnalysisException as problem:
        if problem.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        text = None
    if text is None or not text.inputFiles():
        raise FileNotFoundError(f"no CSV file under {folder}")
    text = text.select(*(F.nullif(c, F.lit("")).alias(c) for c in text.columns))
    found = {r.column_name: r.inferred_type for r in validation.infer_column_types(text, entity, text.columns).collect()}
    types = {c: found[c] for c in text.columns}
    sql_types = {"timestamp": "timestamp_ntz"}
    wh.write_parquet(text.select(*(F.col(c).cast(sql_types.get(t, t)).alias(c) for c, t in types.items())), SILVER, entity)
    loaded = wh.read_parquet(spark, SILVER, entity)
    nulls = loaded.agg(F.count("*").alias("rows"), *(F.count_if(F.col(c).isNull()).alias(f"nulls_{c}") for c in types))
    columns = [
        F.struct(F.lit(k).alias("position"), F.lit(c).alias("column_name"), F.lit(t).alias("loaded_type"), "rows", F.col(f"nulls_{c}").alias("nulls"))
        for k, (c, t) in enumerate(types.items(), 1)
    ]
    wh.write_parquet(nulls.select(F.lit(entity).alias("entity"), F.inline(F.array(*columns))), SILVER, f"{entity}_load")
    return wh.read_parquet(spark, SILVER, f"{entity}_load")
