"""Long-form reports that gather several KPI results into one table.

Each result is turned into ``(key, metric, value)`` rows with ``explode`` over
an array of structs, then the results are unioned. Values are doubles; NULL
and infinite values pass through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.money import money, to_double
from strata.operators import kpis, stats


def long_form(df: DataFrame, tag_cols: dict[str, str], key: Column, metrics: Sequence[str], metric_name: str = "metric") -> DataFrame:
    """One row per (row of ``df``, metric): tags, key text, metric name, value."""
    cells = F.explode(
        F.array(*[F.struct(F.lit(m).alias(metric_name), F.col(m).cast("double").alias("value")) for m in metrics])
    )
    tags = [F.lit(v).alias(k) for k, v in tag_cols.items()]
    return df.select(*tags, key.cast("string").alias("key"), cells.alias("_c")).select(
        *tag_cols.keys(), "key", f"_c.{metric_name}", "_c.value"
    )


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kpi_bundle(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """All strict gold KPIs and statistics as (kpi, key, metric, value)."""
    return bundle(
        kpis.daily_volume_revenue(fact), kpis.revenue_by_country(fact, dim), kpis.monthly_revenue_growth(fact), stats.amount_summary_stats(fact)
    )


def bundle(volume: DataFrame, countries: DataFrame, growth: DataFrame, amounts: DataFrame) -> DataFrame:
    """The three KPI tables and the amount statistics as (kpi, key, metric, value)."""
    return _union(
        [
            long_form(volume, {"kpi": "volume_revenue"}, F.date_format("day", "yyyy-MM-dd"), ["total_purchases", "total_revenue"]),
            long_form(countries, {"kpi": "revenue_country"}, F.col("pays"), ["total_revenue"]),
            long_form(growth, {"kpi": "monthly_growth"}, F.col("month"), ["total_revenue", "growth_rate"]),
            long_form(amounts, {"kpi": "stats"}, F.lit("all"), ["avg_purchase_value", "median_purchase_value", "std_purchase_value"]),
        ]
    )


def _page(df: DataFrame, page: str, key: Column, figures: dict[str, str]) -> DataFrame:
    renamed = df.select(key.cast("string").alias("_key"), *[F.col(src).alias(fig) for fig, src in figures.items()])
    return long_form(renamed, {"page": page}, F.col("_key"), list(figures), metric_name="figure")


def report_pages(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Every figure of the five report pages as (page, figure, key, value)."""
    totals = kpis.sales_totals(fact)
    hist = stats.amount_histogram(fact)
    volume = kpis.monthly_volume(kpis.daily_volume_revenue(fact))
    country = kpis.country_revenue_share(kpis.revenue_by_country(fact, dim))
    growth = kpis.monthly_revenue_growth(fact)
    products = kpis.product_purchase_share(kpis.product_performance(fact))
    return _union(
        [
            _page(totals, "purchases", F.lit("all"), {"total_purchases": "total_purchases", "total_revenue": "total_revenue"}),
            _page(hist, "purchases", F.col("bin"), {"histogram": "n"}),
            _page(volume, "volume", F.col("month"), {"purchases": "total_purchases", "revenue": "total_revenue"}),
            _page(country, "country", F.col("pays"), {"revenue": "total_revenue", "share_pct": "share_pct"}),
            _page(growth, "growth", F.col("month"), {"growth_rate": "growth_rate"}),
            _page(products, "products", F.col("produit"), {"revenue": "total_revenue", "purchases": "total_purchases", "share_pct": "share_pct"}),
        ]
    ).select("page", "figure", "key", "value")


def revenue_reconciliation(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Each revenue breakdown's exact total against the fact's total revenue."""
    total = kpis.sales_totals(fact).select(money(F.col("total_revenue")).alias("_total"))
    breakdowns = {
        "day": kpis.daily_volume_revenue(fact),
        "week": kpis.weekly_revenue(fact),
        "month": kpis.monthly_revenue(fact),
        "product": kpis.product_performance(fact),
        "country": kpis.revenue_by_country(fact, dim),
    }
    sums = _union(
        [
            b.agg(F.coalesce(F.sum(money(F.col("total_revenue"))), F.lit(0).cast("decimal(38,8)")).alias("_part")).select(
                F.lit(name).alias("breakdown"), "_part"
            )
            for name, b in breakdowns.items()
        ]
    )
    gap = F.col("_total") - F.col("_part")
    return sums.crossJoin(F.broadcast(total)).select(
        "breakdown",
        to_double(F.col("_part")).alias("breakdown_revenue"),
        to_double(F.col("_total")).alias("total_revenue"),
        to_double(gap).alias("gap"),
        (gap == 0).alias("balanced"),
    )


def stage_row_counts(stages: dict[tuple[str, str], DataFrame]) -> DataFrame:
    """Rows per (entity, stage) and rows dropped since bronze.

    ``stages`` maps (entity, stage) to a DataFrame; each entity needs a
    'bronze' stage.
    """
    counts = _union(
        [
            df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(e).alias("entity"), F.lit(s).alias("stage"), "rows")
            for (e, s), df in stages.items()
        ]
    )
    bronze = counts.where(F.col("stage") == "bronze").select("entity", F.col("rows").alias("_bronze"))
    return counts.join(F.broadcast(bronze), "entity").select(
        "entity", "stage", "rows", (F.col("_bronze") - F.col("rows")).alias("dropped")
    )
