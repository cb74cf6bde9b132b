"""Intermediate tables of multi-pass operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from strata.session import new_run_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` under the session's shared folder and return it as read back.

    This cuts the lineage: a lost executor costs a re-read, not a recomputation.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
