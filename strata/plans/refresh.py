"""Refreshes of the strict warehouse after new files arrive.

* :func:`refresh_strict` rebuilds every strict table as one version. A version's tables
  are written beside the published ones, and a single ledger entry publishes them all
  together with the files that they hold. A stop before it leaves the old version.
* :func:`refresh_fact_months` keeps the fact stored by month and rewrites only months
  that new files change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.money import money_sum, to_double
from strata.operators import cleaning, modeling, validation
from strata.operators.dedup import keep_first
from strata.plans import jobs
from strata.plans.incremental import Ledger, batch_label, new_files, rows_of
from strata.session import stored
from strata.sources import landing
from strata.sources.feeds import ORDER
from strata.sources.layers import BRONZE, QUARANTINE, Warehouse, read_or_empty

FACT_KEY = ["id_achat", "id_client", "date_achat", "montant"]


def accepted_lines(lines: DataFrame) -> tuple[dict[str, DataFrame], DataFrame]:
    """Landed lines that the strict rules can type, by kind and shaped like the feeds, and the others with their reason.

    Checked lines are stored, so that both results come from one pass over ``lines``.
    """
    good, bad = {}, []
    for kind, check, columns in (
        ("clients", validation.validate_landed_clients, cleaning.CLIENT_SILVER_COLUMNS),
        ("purchases", validation.validate_landed_purchases, cleaning.PURCHASE_SILVER_COLUMNS),
    ):
        checked = check(landing.bronze_table(lines, kind, keep_shape=True), keep=["line"])
        checked = stored(checked.withColumn("line", F.expr("if(reason is null, null, line)")), f"checked-{kind}")
        values = [F.col(c) if c.startswith("id_") else F.col(c).cast("string").alias(c) for c in columns]
        good[kind] = checked.where("reason is null").select(*values, F.col("file_path").alias("source_file"), "line_no")
        bad.append(checked.where("reason is not null").select("file_path", "line_no", F.lit(kind).alias("kind"), "reason", "line"))
    return good, bad[0].unionByName(bad[1])


def published(spark: SparkSession, root: str) -> Warehouse | None:
    """The tables of the last published version, or None before the first."""
    version = Ledger(spark, f"{root}/_published").last_version()
    return None if version < 0 else Warehouse(f"{root}/version={version}")


def refresh_strict(spark: SparkSession, clients: DataFrame, purchases: DataFrame, lines: DataFrame, root: str) -> Warehouse:
    """Take the files that no version holds yet into a new version of the strict warehouse, and publish it.

    ``clients`` and ``purchases`` are lines of delivered files, ``lines`` those of newly
    landed ones. Lines that can't be typed go to the quarantine table. Bronze is kept in
    one chunk a version, so old files are not parsed again; silver, star schema and KPIs are
    rebuilt from all chunks. A restart begins the unpublished version anew. Without new
    files the published version stays as it is.
    """
    ledger = Ledger(spark, f"{root}/_published")
    sources = [df.select(F.col(c).alias("source_file")) for df, c in ((clients, "source_file"), (purchases, "source_file"), (lines, "file_path"))]
    pending = new_files(sources[0].union(sources[1]).union(sources[2]), ledger, batch_label, None)
    if pending.isEmpty():
        return published(spark, root)
    version = ledger.last_version() + 1
    wh = Warehouse(f"{root}/version={version}")
    versions = [*ledger.chunks(), version]
    landed, rejected = accepted_lines(stored(rows_of(lines, pending, "file_path"), "landed"))
    wh.write_parquet(rejected, QUARANTINE, "lines")
    bronze = {}
    for kind, feed in (("clients", clients), ("purchases", purchases)):
        wh.write_parquet(rows_of(feed, pending).unionByName(landed[kind]), BRONZE, kind)
        bronze[kind] = spark.read.parquet(*(Warehouse(f"{root}/version={v}").path(BRONZE, kind) for v in versions))
    jobs.silver_strict_job(spark, bronze["clients"], bronze["purchases"], wh)
    jobs.gold_strict_job(spark, wh)
    ledger.commit(pending, version)
    return wh


def refresh_fact_months(spark: SparkSession, purchases: DataFrame, root: str) -> DataFrame:
    """Add the purchase files that the stored fact lacks, rewriting only months whose rows they change.

    The fact lies in one folder a month under ``<root>/fact``. The key of a purchase holds
    its date, so a new line can only meet rows of its own month: those months are read,
    the first line in file order stays, and months without a change are left alone. After
    a stop the same files are taken again, which changes nothing that is done.

    Returns, per month, rows and revenue before and after this refresh and whether it was
    rewritten. Without new files the report of the last refresh is returned.
    """
    fact, report = f"{root}/fact", f"{root}/report"
    ledger = Ledger(spark, f"{root}/_ledger")
    pending = new_files(purchases, ledger, batch_label, None)
    if pending.isEmpty():
        return spark.read.parquet(report)
    version = ledger.last_version() + 1
    fresh = modeling.fact_purchases(cleaning.clean_purchases_strict(rows_of(purchases, pending)))
    fresh = stored(fresh.withColumn("fresh", F.lit(True)), "fresh")
    kinds = fresh.drop("fresh").schema
    old = read_or_empty(spark, fact, kinds)
    totals = _month_totals(old)
    before = read_or_empty(spark, f"{root}/before/{version}", totals.schema)
    if before.isEmpty():  # else a stopped refresh has written it, and may have changed months since
        totals.coalesce(1).write.mode("overwrite").parquet(f"{root}/before/{version}")
        before = read_or_empty(spark, f"{root}/before/{version}", totals.schema)
    months = [r.month for r in fresh.select("month").distinct().collect()]  # one label a month
    met = old.where(F.col("month").isin(months)).withColumn("fresh", F.lit(False)).unionByName(fresh)
    merged = stored(keep_first(met, FACT_KEY, order=(*ORDER, "fresh")), "merged")
    changed = [r.month for r in merged.where("fresh").select("month").distinct().collect()]
    rewritten = merged.where(F.col("month").isin(changed)).drop("fresh").hint("rebalance", "month")
    rewritten.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(fact)
    after = _month_totals(read_or_empty(spark, fact, kinds))
    both = after.alias("a").join(before.alias("b"), "month", "left")
    both.select(
        "month",
        F.coalesce("b.rows", F.lit(0)).alias("rows_before"),
        F.coalesce("b.revenue", F.lit(0.0)).alias("revenue_before"),
        F.col("a.rows").alias("rows_after"),
        F.col("a.revenue").alias("revenue_after"),
        (~F.col("a.lines").eqNullSafe(F.col("b.lines"))).alias("rewritten"),
    ).write.mode("overwrite").parquet(report)
    ledger.commit(pending, version)
    return spark.read.parquet(report)


def _month_totals(fact: DataFrame) -> DataFrame:
    """Rows, revenue and a checksum of the source lines of each month."""
    return fact.groupBy("month").agg(
        F.count("*").alias("rows"), to_double(money_sum(F.col("montant"))).alias("revenue"), F.bit_xor(F.xxhash64(*ORDER)).alias("lines")
    )
