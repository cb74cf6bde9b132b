"""Deduplication in a defined order.

"Keep the first row per key" needs an order; here it is file order, ascending
``source_file`` then ``line_no``. ``row_number() == 1`` over a key window lets
Catalyst insert a partial ``WindowGroupLimit`` before the shuffle, so a hot key
sends at most one row per map partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.feeds import ORDER


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ORDER, last: bool = False) -> DataFrame:
    """One row per key: the first in ``order`` (or the last with ``last=True``).

    NULL keys form one group, as in pandas' ``drop_duplicates``.
    """
    sort = [F.col(c).desc() if last else F.col(c).asc() for c in order]
    w = Window.partitionBy(*keys).orderBy(*sort)
    return df.withColumn("_rank_in_key", F.row_number().over(w)).where("_rank_in_key = 1").drop("_rank_in_key")


def distinct_lines(df: DataFrame, order: Sequence[str] = ORDER) -> DataFrame:
    """One row per (source_file, line_no); rows equal in both are copies."""
    return df.dropDuplicates(list(order))


def one_row_per_key(df: DataFrame, key: str) -> DataFrame:
    """One row per key when no file order exists: the smallest values win.

    A hash aggregate with map-side combining, so a repeated key costs one row
    per partition in the shuffle.
    """
    others = [c for c in df.columns if c != key]
    picked = df.groupBy(key).agg(F.min(F.struct(*others)).alias("_row"))
    return picked.select(key, *[F.col(f"_row.{c}").alias(c) for c in others])
