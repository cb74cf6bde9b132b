"""Bronze, silver and gold layer jobs.

A job reads one layer, applies the operators and writes the next layer into a
``Warehouse``, replacing earlier copies so a rerun changes nothing. Each job
returns a small report DataFrame built from what was stored, so the report
describes the tables as written. Counts are taken with one aggregate over the
stored table, never by collecting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata import session
from strata.functions.money import to_double
from strata.operators import cleaning, groups, kpis, modeling, stats
from strata.sources import landing
from strata.sources.csv import read_csv, write_csv
from strata.sources.layers import BRONZE, GOLD, SILVER, Warehouse

BRONZE_CLIENTS_SCHEMA = "file_path string, line_no bigint, id_client string, nom string, email string, date_inscription string, pays string"
BRONZE_PURCHASES_SCHEMA = (
    "file_path string, line_no bigint, id_achat string, id_client string, date_achat string, "
    "montant string, produit string, canal string"
)
SILVER_STRICT_CLIENTS_SCHEMA = (
    "id_client bigint, nom string, email string, date_inscription date, pays string, source_file string, line_no bigint"
)
SILVER_STRICT_PURCHASES_SCHEMA = (
    "id_achat bigint, id_client bigint, date_achat date, montant double, produit string, source_file string, line_no bigint"
)


def _count(df: DataFrame) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias("rows"))


def bronze_job(spark: SparkSession, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """Land every client and purchase file as an all-text bronze table.

    Fails before writing when a kind has no CSV file. Returns one row per
    table: the number of source files of that kind and the rows written.
    """
    for kind in ("clients", "purchases"):
        landing.require_csv_files(lines, kind)
    reports = []
    for kind, schema in (("clients", BRONZE_CLIENTS_SCHEMA), ("purchases", BRONZE_PURCHASES_SCHEMA)):
        wh.write_parquet(landing.bronze_table(lines, kind), BRONZE, kind)
        stored = wh.read_parquet(spark, BRONZE, kind, schema)
        files = lines.where(F.col("file_path").startswith(f"landing/{kind}/") & F.col("file_path").endswith(".csv")).agg(
            F.count_distinct("file_path").alias("files")
        )
        reports.append(_count(stored).crossJoin(files).select(F.lit(kind).alias("table_name"), "files", "rows"))
    return reports[0].unionByName(reports[1])


def _silver_report(name: str, bronze: DataFrame, stored: DataFrame) -> DataFrame:
    return (
        bronze.agg(F.count(F.lit(1)).alias("rows_in"))
        .crossJoin(stored.agg(F.count(F.lit(1)).alias("rows_out")))
        .select(F.lit(name).alias("table_name"), "rows_in", "rows_out")
    )


def require_rows_source(df: DataFrame, what: str) -> None:
    """Raise when a bronze input holds no files at all."""
    if not df.inputFiles():
        raise FileNotFoundError(f"no input files for {what}")


def silver_strict_job(spark: SparkSession, clients: DataFrame, purchases: DataFrame, wh: Warehouse) -> DataFrame:
    """Strict silver: clean both bronze tables and write them as CSV tables.

    A value that cannot be typed raises during the write, so nothing partial
    is published as the job's report.
    """
    write_csv(cleaning.clean_clients_strict(clients), wh.path(SILVER, "clients_clean"))
    write_csv(cleaning.clean_purchases_strict(purchases), wh.path(SILVER, "purchases_clean"))
    sc = read_csv(spark, wh.path(SILVER, "clients_clean"), SILVER_STRICT_CLIENTS_SCHEMA)
    sp = read_csv(spark, wh.path(SILVER, "purchases_clean"), SILVER_STRICT_PURCHASES_SCHEMA)
    return _silver_report("clients_clean", clients, sc).unionByName(_silver_report("purchases_clean", purchases, sp))


def read_strict_silver(spark: SparkSession, wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    return (
        read_csv(spark, wh.path(SILVER, "clients_clean"), SILVER_STRICT_CLIENTS_SCHEMA),
        read_csv(spark, wh.path(SILVER, "purchases_clean"), SILVER_STRICT_PURCHASES_SCHEMA),
    )


def silver_lenient_job(spark: SparkSession, clients: DataFrame, purchases: DataFrame, wh: Warehouse) -> DataFrame:
    """Lenient silver: clean both bronze tables and write them as Parquet tables.

    Row counts and the schema of what was loaded are stored in ``load_report``.
    """
    require_rows_source(clients, "bronze clients")
    require_rows_source(purchases, "bronze purchases")
    wh.write_parquet(cleaning.clean_clients_lenient(clients), SILVER, "clients_clean")
    wh.write_parquet(cleaning.clean_purchases_lenient(purchases), SILVER, "purchases_clean")
    sc = wh.read_parquet(spark, SILVER, "clients_clean")
    sp = wh.read_parquet(spark, SILVER, "purchases_clean")
    loads = (("clients_clean", clients, sc), ("purchases_clean", purchases, sp))
    reports = [_silver_report(*load).withColumn("loaded_schema", F.lit(load[1].schema.simpleString())) for load in loads]
    wh.write_parquet(reports[0].unionByName(reports[1]), SILVER, "load_report")
    return wh.read_parquet(spark, SILVER, "load_report").drop("loaded_schema")


GOLD_STRICT_TABLES = (
    "dim_client",
    "fact_purchases",
    "kpi_volume_revenue",
    "kpi_revenue_country",
    "kpi_monthly_growth",
    "kpi_stats",
)


def gold_strict_job(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Strict gold: dimension and fact, then the KPI tables derived from them as stored."""
    clients, purchases = read_strict_silver(spark, wh)
    wh.write_parquet(modeling.dim_client(clients), GOLD, "dim_client")
    wh.write_parquet(modeling.fact_purchases(purchases), GOLD, "fact_purchases")
    dim = wh.read_parquet(spark, GOLD, "dim_client")
    fact = wh.read_parquet(spark, GOLD, "fact_purchases")
    days = session.stored(kpis.daily_volume_revenue(fact, exact=True), "days")
    wh.write_parquet(days.withColumn("total_revenue", to_double(F.col("total_revenue"))), GOLD, "kpi_volume_revenue")
    wh.write_parquet(kpis.revenue_by_country(fact, dim), GOLD, "kpi_revenue_country")
    # Exact revenue adds up, so months are summed from their days instead of the whole fact.
    growth = kpis.monthly_revenue_growth(days.select("month", F.col("total_revenue").alias("montant")))
    wh.write_parquet(growth.select("month", "total_revenue", "growth_rate"), GOLD, "kpi_monthly_growth")
    wh.write_parquet(stats.amount_summary_stats(fact), GOLD, "kpi_stats")
    reports = [
        _count(wh.read_parquet(spark, GOLD, t)).select(F.lit(t).alias("table_name"), "rows") for t in GOLD_STRICT_TABLES
    ]
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


def gold_lenient_job(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Lenient gold: the country-month KPI from the stored lenient silver tables."""
    clients = wh.read_parquet(spark, SILVER, "clients_clean")
    purchases = wh.read_parquet(spark, SILVER, "purchases_clean")
    wh.write_parquet(kpis.country_month_kpi(purchases, clients), GOLD, "kpi_ca_pays_mensuel")
    return wh.read_parquet(spark, GOLD, "kpi_ca_pays_mensuel")


def unify_clients(clients: DataFrame, fact: DataFrame, wh: Warehouse) -> DataFrame:
    """One client record per person in gold, with the key of every client id and the fact carrying that key."""
    spark = clients.sparkSession
    wh.write_parquet(groups.client_keys(groups.client_identity_groups(clients), fact), GOLD, "client_keys")
    keys = wh.read_parquet(spark, GOLD, "client_keys")
    wh.write_parquet(fact.join(keys, "id_client", "left"), GOLD, "fact_purchases")
    wh.write_parquet(groups.unified_clients(clients, fact, keys), GOLD, "unified_clients")
    return wh.read_parquet(spark, GOLD, "unified_clients")
