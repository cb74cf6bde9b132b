"""Reports as CSV files whose lines stand in order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strata.operators import kpis
from strata.sources.csv import read_csv, write_csv
from strata.sources.layers import Warehouse
from strata.sources.numbering import with_row_numbers

REPORTS = "reports"


def export_sorted(report: DataFrame, key: str, path: str) -> None:
    """Write a report as CSV in ascending order of ``key``, text by code point, replacing the previous copy.

    Each task sorts and writes one range of keys, so the files follow each other by name.
    """
    write_csv(report.orderBy(key), path)


def read_in_order(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """An exported report with each line's ``position``, from 1."""
    return with_row_numbers(read_csv(spark, path, schema), "position", across_files=True)


def export_strict_reports(spark: SparkSession, fact: DataFrame, dim: DataFrame, wh: Warehouse) -> DataFrame:
    """Export the four strict KPI reports and return their lines as read back.

    Columns: report, position, key, total_purchases, total_revenue and growth_rate, NULL where a report lacks one.
    """
    reports = {
        "kpi_volume_revenue": (kpis.daily_volume_revenue(fact), "day"),
        "kpi_revenue_country": (kpis.revenue_by_country(fact, dim), "pays"),
        "kpi_monthly_growth": (kpis.monthly_revenue_growth(fact), "month"),
        "product_performance": (kpis.product_performance(fact), "produit"),
    }
    figures = {"total_purchases": "bigint", "total_revenue": "double", "growth_rate": "double"}
    parts = []
    for name, (report, key) in reports.items():
        path = wh.path(REPORTS, name)
        export_sorted(report, key, path)
        lines = read_in_order(spark, path, report.schema)
        values = [(F.col(c) if c in report.columns else F.lit(None)).cast(kind).alias(c) for c, kind in figures.items()]
        parts.append(lines.select(F.lit(name).alias("report"), "position", F.col(key).cast("string").alias("key"), *values))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
