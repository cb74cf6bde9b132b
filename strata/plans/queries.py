"""Ready-to-run queries over a folder of raw tables.

Every function takes a session and the folder holding ``client_feed``,
``purchase_feed`` and ``landing_lines`` (one Parquet table each), and returns
a DataFrame with the documented columns. Queries that write layer tables do
so in a fresh folder under the session's shared checkpoint folder and return
what they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.labels import delivery_date
from strata.functions.money import money_sum, to_double
from strata.operators import audits, cleaning, groups, history, kpis, modeling, stats, validation
from strata.plans import exports, jobs, reports
from strata.session import new_run_dir
from strata.sources import feeds, landing
from strata.sources.csv import read_csv, write_csv
from strata.sources.layers import GOLD, QUARANTINE, SILVER, Warehouse


def _fresh_warehouse(spark: SparkSession, label: str) -> Warehouse:
    return Warehouse(new_run_dir(spark, label))


def _stored_in_gold(df: DataFrame, table: str) -> DataFrame:
    """``df`` written to a fresh gold layer and read back."""
    wh = _fresh_warehouse(df.sparkSession, table.replace("_", "-"))
    wh.write_parquet(df, GOLD, table)
    return wh.read_parquet(df.sparkSession, GOLD, table)


# -- silver ------------------------------------------------------------------

def clean_clients_strict(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_clients_strict(feeds.client_feed(spark, base)).select(*cleaning.CLIENT_SILVER_COLUMNS)


def clean_purchases_strict(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_purchases_strict(feeds.purchase_feed(spark, base)).select(*cleaning.PURCHASE_SILVER_COLUMNS)


def clean_clients_lenient(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_clients_lenient(feeds.client_feed(spark, base)).select(*cleaning.CLIENT_SILVER_COLUMNS)


def clean_purchases_lenient(spark: SparkSession, base: str) -> DataFrame:
    return cleaning.clean_purchases_lenient(feeds.purchase_feed(spark, base)).select(*cleaning.PURCHASE_SILVER_COLUMNS)


# -- strict star schema ------------------------------------------------------

def strict_fact(spark: SparkSession, base: str) -> DataFrame:
    """The strict purchase fact with its lineage columns."""
    return modeling.fact_purchases(cleaning.clean_purchases_strict(feeds.purchase_feed(spark, base)))


def strict_dim(spark: SparkSession, base: str) -> DataFrame:
    """The strict client dimension with its lineage columns."""
    return modeling.dim_client(cleaning.clean_clients_strict(feeds.client_feed(spark, base)))


def stored_strict_fact(spark: SparkSession, base: str, label: str) -> DataFrame:
    """The strict fact written once to a fresh gold layer and read back.

    For queries that pass over the fact more than once (reports gathering
    several KPIs, statistics that need the amounts twice): every pass then
    scans stored columns instead of recleaning and rededuplicating the feed.
    """
    wh = _fresh_warehouse(spark, label)
    wh.write_parquet(strict_fact(spark, base), GOLD, "fact_purchases")
    return wh.read_parquet(spark, GOLD, "fact_purchases")


def dim_client(spark: SparkSession, base: str) -> DataFrame:
    return strict_dim(spark, base).select(*modeling.DIM_CLIENT_COLUMNS)


def fact_purchases(spark: SparkSession, base: str) -> DataFrame:
    return _stored_in_gold(strict_fact(spark, base).select(*modeling.FACT_COLUMNS), "fact_purchases")


def daily_volume_revenue(spark: SparkSession, base: str) -> DataFrame:
    return _stored_in_gold(kpis.daily_volume_revenue(strict_fact(spark, base)), "daily_volume_revenue")


def weekly_revenue(spark: SparkSession, base: str) -> DataFrame:
    return kpis.weekly_revenue(strict_fact(spark, base))


def monthly_revenue_growth(spark: SparkSession, base: str) -> DataFrame:
    return _stored_in_gold(kpis.monthly_revenue_growth(strict_fact(spark, base)), "monthly_revenue_growth")


def monthly_volume(spark: SparkSession, base: str) -> DataFrame:
    return kpis.monthly_volume(kpis.daily_volume_revenue(strict_fact(spark, base)))


def revenue_by_country(spark: SparkSession, base: str) -> DataFrame:
    return _stored_in_gold(kpis.revenue_by_country(strict_fact(spark, base), strict_dim(spark, base)), "revenue_by_country")


def country_revenue_share(spark: SparkSession, base: str) -> DataFrame:
    return kpis.country_revenue_share(revenue_by_country(spark, base))


def product_performance(spark: SparkSession, base: str) -> DataFrame:
    return kpis.product_performance(strict_fact(spark, base))


def product_purchase_share(spark: SparkSession, base: str) -> DataFrame:
    return kpis.product_purchase_share(product_performance(spark, base))


def sales_totals(spark: SparkSession, base: str) -> DataFrame:
    return kpis.sales_totals(strict_fact(spark, base))


def product_month_revenue(spark: SparkSession, base: str) -> DataFrame:
    return kpis.product_month_revenue(strict_fact(spark, base))


def country_product_revenue(spark: SparkSession, base: str) -> DataFrame:
    return kpis.country_product_revenue(strict_fact(spark, base), strict_dim(spark, base))


def product_weekday_revenue(spark: SparkSession, base: str) -> DataFrame:
    return kpis.product_weekday_revenue(strict_fact(spark, base))


def product_client_reach(spark: SparkSession, base: str) -> DataFrame:
    return kpis.product_client_reach(strict_fact(spark, base))


def country_month_growth(spark: SparkSession, base: str) -> DataFrame:
    return kpis.country_month_growth(strict_fact(spark, base), strict_dim(spark, base))


def lenient_strict_gap(spark: SparkSession, base: str) -> DataFrame:
    purchases = feeds.purchase_feed(spark, base)
    return kpis.lenient_strict_gap(
        cleaning.clean_purchases_lenient(purchases), cleaning.clean_purchases_strict(purchases)
    )


def refund_summary(spark: SparkSession, base: str) -> DataFrame:
    return kpis.refund_summary(strict_fact(spark, base))


def amount_histogram(spark: SparkSession, base: str) -> DataFrame:
    return stats.amount_histogram(_stored_in_gold(strict_fact(spark, base).select("montant"), "purchase_amounts"))


def amount_summary_stats(spark: SparkSession, base: str) -> DataFrame:
    amounts = _stored_in_gold(strict_fact(spark, base).select("montant"), "purchase_amounts")
    return _stored_in_gold(stats.amount_summary_stats(amounts), "amount_summary_stats")


def approx_amount_median(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_amount_median(strict_fact(spark, base))


def approx_amount_quantiles(spark: SparkSession, base: str) -> DataFrame:
    return stats.approx_amount_quantiles(strict_fact(spark, base))


def client_history_job(spark: SparkSession, base: str) -> DataFrame:
    """Every version of every client, written to the gold layer and read back."""
    return _stored_in_gold(history.client_versions(feeds.client_feed(spark, base)), "client_history")


def country_revenue_at_purchase(spark: SparkSession, base: str) -> DataFrame:
    return history.country_revenue_at_purchase(strict_fact(spark, base), history.client_versions(feeds.client_feed(spark, base)))


def late_month_restatement(spark: SparkSession, base: str) -> DataFrame:
    return audits.late_month_restatement(strict_fact(spark, base))


def revenue_reconciliation(spark: SparkSession, base: str) -> DataFrame:
    return reports.revenue_reconciliation(stored_strict_fact(spark, base, "reconciliation"), strict_dim(spark, base))


def kpi_bundle(spark: SparkSession, base: str) -> DataFrame:
    return reports.kpi_bundle(stored_strict_fact(spark, base, "kpi-bundle"), strict_dim(spark, base))


def report_pages_job(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_pages(stored_strict_fact(spark, base, "report-pages"), strict_dim(spark, base))


# -- lenient silver ----------------------------------------------------------

def lenient_silver(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return (
        cleaning.clean_purchases_lenient(feeds.purchase_feed(spark, base)),
        cleaning.clean_clients_lenient(feeds.client_feed(spark, base)),
    )


def country_month_kpi(spark: SparkSession, base: str) -> DataFrame:
    """The flagship KPI, written to the gold layer and read back."""
    purchases, clients = lenient_silver(spark, base)
    wh = _fresh_warehouse(spark, "country-month")
    wh.write_parquet(kpis.country_month_kpi(purchases, clients), GOLD, "kpi_ca_pays_mensuel")
    return wh.read_parquet(spark, GOLD, "kpi_ca_pays_mensuel")


def purchases_before_signup(spark: SparkSession, base: str) -> DataFrame:
    purchases, clients = lenient_silver(spark, base)
    return audits.purchases_before_signup(purchases, clients)


# -- feed audits -------------------------------------------------------------

def late_purchase_report(spark: SparkSession, base: str) -> DataFrame:
    return audits.late_purchase_report(feeds.purchase_feed(spark, base))


def delivery_lag_profile(spark: SparkSession, base: str) -> DataFrame:
    return audits.delivery_lag_profile(feeds.purchase_feed(spark, base))


def orphan_purchases(spark: SparkSession, base: str) -> DataFrame:
    """Orphan purchase lines, written to a quarantine table and read back."""
    wh = _fresh_warehouse(spark, "orphans")
    wh.write_parquet(audits.orphan_purchases(feeds.purchase_feed(spark, base), feeds.client_feed(spark, base)), QUARANTINE, "orphan_purchases")
    return wh.read_parquet(spark, QUARANTINE, "orphan_purchases")


def duplicate_purchase_audit(spark: SparkSession, base: str) -> DataFrame:
    return audits.duplicate_purchase_audit(feeds.purchase_feed(spark, base))


def file_quality_report(spark: SparkSession, base: str) -> DataFrame:
    return audits.file_quality_report(feeds.purchase_feed(spark, base), feeds.client_feed(spark, base))


def email_conflicts(spark: SparkSession, base: str) -> DataFrame:
    return audits.email_conflicts(feeds.client_feed(spark, base))


def client_identity_groups(spark: SparkSession, base: str) -> DataFrame:
    return groups.client_identity_groups(feeds.client_feed(spark, base))


def unified_client_job(spark: SparkSession, base: str) -> DataFrame:
    """One client record per person; also stores which id belongs to whom and the fact with that key."""
    return jobs.unify_clients(feeds.client_feed(spark, base), stored_strict_fact(spark, base, "unified-fact"), _fresh_warehouse(spark, "unified-clients"))


def client_version_changes(spark: SparkSession, base: str) -> DataFrame:
    return audits.client_version_changes(feeds.client_feed(spark, base))


def client_country_changes(spark: SparkSession, base: str) -> DataFrame:
    return audits.client_country_changes(feeds.client_feed(spark, base))


def missing_value_report(spark: SparkSession, base: str) -> DataFrame:
    return audits.missing_value_report(feeds.client_feed(spark, base), feeds.purchase_feed(spark, base))


def purchase_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Dropped purchase lines with their reason, written to quarantine and read back."""
    wh = _fresh_warehouse(spark, "purchase-quarantine")
    wh.write_parquet(audits.purchase_quarantine(feeds.purchase_feed(spark, base)), QUARANTINE, "purchases_dropped")
    return wh.read_parquet(spark, QUARANTINE, "purchases_dropped")


def table_preview(spark: SparkSession, base: str) -> DataFrame:
    return audits.table_preview(feeds.purchase_feed(spark, base), 5)


def stage_row_counts(spark: SparkSession, base: str) -> DataFrame:
    cf, pf = feeds.client_feed(spark, base), feeds.purchase_feed(spark, base)
    return reports.stage_row_counts(
        {
            ("clients", "bronze"): cf,
            ("clients", "silver_strict"): cleaning.clean_clients_strict(cf),
            ("clients", "silver_lenient"): cleaning.clean_clients_lenient(cf),
            ("clients", "gold_strict"): modeling.dim_client(cleaning.clean_clients_strict(cf)),
            ("purchases", "bronze"): pf,
            ("purchases", "silver_strict"): cleaning.clean_purchases_strict(pf),
            ("purchases", "silver_lenient"): cleaning.clean_purchases_lenient(pf),
            ("purchases", "gold_strict"): modeling.fact_purchases(cleaning.clean_purchases_strict(pf)),
        }
    )


# -- landing files -----------------------------------------------------------

def _bronze(spark: SparkSession, base: str, kind: str, label: str) -> DataFrame:
    lines = feeds.landing_lines(spark, base)
    landing.require_csv_files(lines, kind)
    wh = _fresh_warehouse(spark, label)
    wh.write_parquet(landing.bronze_table(lines, kind), "bronze", kind)
    schema = jobs.BRONZE_CLIENTS_SCHEMA if kind == "clients" else jobs.BRONZE_PURCHASES_SCHEMA
    return wh.read_parquet(spark, "bronze", kind, schema)


def bronze_ingest_clients(spark: SparkSession, base: str) -> DataFrame:
    return _bronze(spark, base, "clients", "bronze-clients")


def bronze_ingest_purchases(spark: SparkSession, base: str) -> DataFrame:
    return _bronze(spark, base, "purchases", "bronze-purchases")


def landing_header_check(spark: SparkSession, base: str) -> DataFrame:
    return landing.header_check(feeds.landing_lines(spark, base))


def source_manifest(spark: SparkSession, base: str) -> DataFrame:
    lines = feeds.landing_lines(spark, base)
    landing.require_csv_files(lines)
    return landing.manifest(lines)


def landing_validation_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Validate landed purchase lines; valid rows go to silver, the rest to quarantine."""
    lines = feeds.landing_lines(spark, base)
    checked = validation.validate_landed_purchases(landing.bronze_table(lines, "purchases", keep_shape=True))
    wh = _fresh_warehouse(spark, "landing-validation")
    wh.write_parquet(checked.where(F.col("status") == "valid"), SILVER, "purchases_landed")
    wh.write_parquet(checked.where(F.col("status") != "valid"), QUARANTINE, "purchases_landed")
    return wh.read_parquet(spark, SILVER, "purchases_landed").unionByName(
        wh.read_parquet(spark, QUARANTINE, "purchases_landed")
    )


def strict_parse_failures(spark: SparkSession, base: str) -> DataFrame:
    lines = feeds.landing_lines(spark, base)
    return validation.strict_parse_failures(landing.bronze_table(lines, "clients"), landing.bronze_table(lines, "purchases"))


def csv_schema_inference(spark: SparkSession, base: str) -> DataFrame:
    lines = feeds.landing_lines(spark, base)
    parts = [
        validation.infer_column_types(landing.bronze_table(lines, kind), kind, landing.KIND_COLUMNS[kind])
        for kind in ("clients", "purchases")
    ]
    return parts[0].unionByName(parts[1])


def bronze_job(spark: SparkSession, base: str) -> DataFrame:
    return jobs.bronze_job(spark, feeds.landing_lines(spark, base), _fresh_warehouse(spark, "bronze-job"))


# -- layer jobs and round trips ----------------------------------------------

def silver_strict_job(spark: SparkSession, base: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "silver-strict")
    return jobs.silver_strict_job(spark, feeds.client_feed(spark, base), feeds.purchase_feed(spark, base), wh)


def silver_lenient_job(spark: SparkSession, base: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "silver-lenient")
    return jobs.silver_lenient_job(spark, feeds.client_feed(spark, base), feeds.purchase_feed(spark, base), wh)


def gold_strict_job(spark: SparkSession, base: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "gold-strict")
    jobs.silver_strict_job(spark, feeds.client_feed(spark, base), feeds.purchase_feed(spark, base), wh)
    return jobs.gold_strict_job(spark, wh)


def gold_lenient_job(spark: SparkSession, base: str) -> DataFrame:
    wh = _fresh_warehouse(spark, "gold-lenient")
    jobs.silver_lenient_job(spark, feeds.client_feed(spark, base), feeds.purchase_feed(spark, base), wh)
    return jobs.gold_lenient_job(spark, wh)


def csv_sink_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Strict silver clients written as CSV (twice, replacing) and read back."""
    wh = _fresh_warehouse(spark, "csv-roundtrip")
    clients = cleaning.clean_clients_strict(feeds.client_feed(spark, base)).select(*cleaning.CLIENT_SILVER_COLUMNS)
    path = wh.path(SILVER, "clients_clean")
    write_csv(clients, path)
    write_csv(clients, path)
    return read_csv(spark, path, "id_client bigint, nom string, email string, date_inscription date, pays string")


def parquet_layer_roundtrip(spark: SparkSession, base: str) -> DataFrame:
    """Lenient silver purchases written as Parquet twice (replace) and read back."""
    wh = _fresh_warehouse(spark, "parquet-roundtrip")
    purchases = clean_purchases_lenient(spark, base)
    wh.write_parquet(purchases, SILVER, "purchases_clean")
    wh.write_parquet(purchases, SILVER, "purchases_clean")
    return wh.read_parquet(spark, SILVER, "purchases_clean")


# -- incremental loads ---------------------------------------------------------

def client_dimension_upsert(spark: SparkSession, base: str, granularity: str = "month") -> DataFrame:
    """Client files merged in delivery order into a dimension; the latest line wins."""
    from strata.plans import incremental

    wh = _fresh_warehouse(spark, "client-upsert")
    rows = feeds.client_feed(spark, base).where(F.col("id_client").isNotNull())
    dim = incremental.merge_latest(
        spark, wh.path(GOLD, "dim_client_current"), rows, ["id_client"], granularity, prepare=cleaning.normalize_client_rows
    )
    return dim.select(*cleaning.CLIENT_SILVER_COLUMNS, "source_file")


def purchase_upsert(spark: SparkSession, base: str, granularity: str = "month") -> DataFrame:
    """Purchase files merged in delivery order, keyed by id_achat; corrections replace."""
    from strata.plans import incremental

    wh = _fresh_warehouse(spark, "purchase-upsert")
    rows = feeds.purchase_feed(spark, base)
    merged = incremental.merge_latest(
        spark, wh.path(SILVER, "purchases_current"), rows, ["id_achat"], granularity, prepare=cleaning.upsertable_purchases
    )
    return merged.select(*cleaning.PURCHASE_SILVER_COLUMNS, "source_file")


def incremental_strict_silver(spark: SparkSession, base: str, granularity: str = "month") -> DataFrame:
    """Strict silver purchases built batch by batch, first copy kept across batches."""
    from strata.plans import incremental

    wh = _fresh_warehouse(spark, "incremental-strict")
    out = incremental.append_first_seen(
        spark,
        wh.path(SILVER, "purchases_clean"),
        feeds.purchase_feed(spark, base),
        ["id_achat", "id_client", "date_achat", "montant"],
        cleaning.clean_purchases_strict,
        granularity,
    )
    return out.select(*cleaning.PURCHASE_SILVER_COLUMNS)


def layered_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Feeds plus newly landed files through bronze, lenient silver and the KPI."""
    from strata.plans import incremental

    wh = _fresh_warehouse(spark, "layered-refresh")
    return incremental.layered_refresh(
        spark, feeds.client_feed(spark, base), feeds.purchase_feed(spark, base), feeds.landing_lines(spark, base), wh.root
    )


def strict_refresh_job(spark: SparkSession, base: str) -> DataFrame:
    """Every strict KPI after the landed files have joined the feeds in one published version."""
    from strata.plans import refresh

    root = _fresh_warehouse(spark, "strict-refresh").root
    wh = refresh.refresh_strict(spark, feeds.client_feed(spark, base), feeds.purchase_feed(spark, base), feeds.landing_lines(spark, base), root)
    tables = ("kpi_volume_revenue", "kpi_revenue_country", "kpi_monthly_growth", "kpi_stats")
    return reports.bundle(*(wh.read_parquet(spark, GOLD, t) for t in tables))


def fact_month_refresh_job(spark: SparkSession, base: str, first_load_until: str = "2026-06-30") -> DataFrame:
    """What the files delivered after the first load change in each month of the stored fact."""
    from strata.plans import refresh

    root = _fresh_warehouse(spark, "fact-months").root
    rows = feeds.purchase_feed(spark, base)
    early = F.coalesce(delivery_date(F.col("source_file")) <= F.lit(first_load_until).cast("date"), F.lit(False))
    refresh.refresh_fact_months(spark, rows.where(early), root)
    return refresh.refresh_fact_months(spark, rows, root)


def sorted_report_export_job(spark: SparkSession, base: str) -> DataFrame:
    """The strict KPI reports, exported in key order and read back with their positions."""
    wh = _fresh_warehouse(spark, "sorted-reports")
    return exports.export_strict_reports(spark, stored_strict_fact(spark, base, "sorted-reports"), strict_dim(spark, base), wh)
