"""Distribution statistics of purchase amounts.

The exact median is an order statistic, so it is computed the distributed way.
Amounts are first counted per distinct value (combined map-side, so money in
cents shrinks to at most one row per cent value however many purchases there
are), the distinct values are range-partitioned and sorted by Spark, each value
learns the ranks it occupies from a running count inside its partition plus a
tiny table of partition totals, and the one or two middle ranks are picked.
No step holds more than one range of distinct values, and the driver only sees
the result row. The sorted values are checkpointed so the two passes that read
them see the same partitioning.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.money import money, to_double

_POSITION_BITS = 33  # monotonically_increasing_id(): partition id << 33 | position


def value_rank_ranges(values: DataFrame, col: str) -> DataFrame:
    """(v, c, lo, hi) per distinct non-NULL value of ``col``: its count and the
    ranks lo..hi its copies occupy in ascending order (ranks run 1..n)."""
    counts = values.where(F.col(col).isNotNull()).groupBy(F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("c"))
    indexed = (
        counts.orderBy("v")
        .select("v", "c", F.monotonically_increasing_id().alias("_mid"))
        .select(
            "v",
            "c",
            F.shiftright(F.col("_mid"), _POSITION_BITS).alias("_part"),
            F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)).alias("_pos"),
        )
        .checkpoint(eager=True)
    )
    running = Window.partitionBy("_part").orderBy("_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = indexed.withColumn("_upto", F.sum("c").over(running))
    sizes = indexed.groupBy("_part").agg(F.sum("c").alias("_size"))
    # One row per partition: bounded by the partition count, not by the data.
    offsets = sizes.select(
        "_part",
        F.coalesce(
            F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("_offset"),
    )
    hi = F.col("_offset") + F.col("_upto")
    return within.join(F.broadcast(offsets), "_part").select("v", "c", (hi - F.col("c") + 1).alias("lo"), hi.alias("hi"))


def _holds(rank) -> F.Column:
    """True for the distinct value whose ranks include ``rank``."""
    return (F.col("lo") <= rank) & (rank <= F.col("hi"))


def exact_median(values: DataFrame, col: str) -> DataFrame:
    """One row ``median``: the middle value, or the mean of the middle pair; NULL when empty."""
    ranges = value_rank_ranges(values, col)
    n = ranges.agg(F.sum("c").alias("n"))
    lo = F.floor((F.col("n") + 1) / 2)
    hi = F.ceil((F.col("n") + 1) / 2)
    picked = ranges.crossJoin(F.broadcast(n)).where(_holds(lo) | _holds(hi))
    pair = picked.agg(
        F.sum(F.when(_holds(lo), money(F.col("v")))).alias("_lo"),
        F.sum(F.when(_holds(hi), money(F.col("v")))).alias("_hi"),
    )
    return pair.select(to_double((F.col("_lo") + F.col("_hi")) / 2).alias("median"))


def amount_summary_stats(fact: DataFrame) -> DataFrame:
    """Mean (exact sum / count), exact median and sample standard deviation of montant."""
    m = F.col("montant")
    moments = fact.agg(
        to_double(F.try_divide(F.sum(money(m)), F.count(m))).alias("avg_purchase_value"),
        F.stddev_samp(m).alias("std_purchase_value"),
    )
    med = exact_median(fact, "montant")
    return moments.crossJoin(med).select(
        "avg_purchase_value",
        F.col("median").alias("median_purchase_value"),
        "std_purchase_value",
    )


def amount_histogram(fact: DataFrame, bins: int = 20) -> DataFrame:
    """Counts of montant in ``bins`` equal-width bins between min and max.

    Bin of x: min(bins, 1 + floor((x - lo) / w)) with w = (hi - lo) / bins,
    decided exactly by decimal multiplication (no rounded division), so an
    amount on a bin edge lands in the upper bin and the maximum in the last
    bin. When lo equals hi every amount is in bin 1.
    """
    vals = fact.select(money(F.col("montant")).alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    span = F.col("hi") - F.col("lo")

    def place(x: Column, span: Column, factor: str) -> Column:
        scaled = x * F.lit(bins).cast(factor)  # compared against k * span
        k = F.floor(F.try_divide(scaled, span)).cast(factor)
        return F.when(span == 0, 0).when(k * span > scaled, k - 1).when((k + 1) * span <= scaled, k + 1).otherwise(k).cast("int")

    # Products keep all eight decimals below 10^22; larger spans are compared to six.
    x, lo, hi = (F.col(c).try_cast("decimal(30,8)") for c in ("x", "lo", "hi"))
    exact = place(x - lo, hi - lo, "decimal(3,0)")
    fixed = F.when(span < F.lit(Decimal(10**21)), exact).otherwise(place(F.col("x") - F.col("lo"), span, "int"))
    b = F.least(F.lit(bins), fixed + 1)
    counted = vals.crossJoin(F.broadcast(bounds)).groupBy(b.alias("bin"), "lo", "hi").agg(F.count(F.lit(1)).alias("n"))
    width = (F.col("hi") - F.col("lo")) / bins
    return counted.select(
        F.col("bin").cast("int").alias("bin"),
        to_double(F.col("lo") + (F.col("bin") - 1) * width).alias("bin_lo"),
        to_double(F.col("lo") + F.col("bin") * width).alias("bin_hi"),
        "n",
    )


def approx_amount_median(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """percentile_approx median: a mergeable sketch, rank error at most n / accuracy."""
    return fact.agg(F.percentile_approx("montant", 0.5, accuracy).alias("median_estimate"))


def approx_amount_quantiles(fact: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate deciles 0.1..0.9 from one sketch, one row per q."""
    qs = [round(0.1 * i, 1) for i in range(1, 10)]
    arr = fact.agg(F.percentile_approx("montant", qs, accuracy).alias("vals"))
    return arr.select(
        F.posexplode("vals").alias("i", "value")
    ).select(((F.col("i") + 1) / 10).cast("double").alias("q"), "value")
