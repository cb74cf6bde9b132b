"""Incremental loads that survive a stop at any point.

A commit ledger names every source file that is done. A run takes the files the
ledger does not hold yet, however old their delivery date, processes them together
in one Spark job, writes the result to a chunk folder numbered after the last
committed chunk (replacing anything a stopped attempt left there), and only then
records those files, all in one ledger append. A restart finds the same new files
and the same chunk number, so no file is lost or applied twice. New files are
found with an anti-join; file names never reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.labels import delivery_date
from strata.operators.dedup import keep_first
from strata.sources.feeds import ORDER
from strata.sources.layers import read_or_empty

LEDGER_SCHEMA = "batch string, version bigint"


def batch_label(source_file: F.Column, granularity: str = "day") -> F.Column:
    """The batch a source file belongs to: its delivery day or delivery month."""
    d = delivery_date(source_file)
    fmt = "yyyy-MM-dd" if granularity == "day" else "yyyy-MM"
    return F.coalesce(F.date_format(d, fmt), F.lit("undated"))


class Ledger:
    """Append-only record of committed batches of one table."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def read(self) -> DataFrame:
        return read_or_empty(self.spark, self.path, LEDGER_SCHEMA)

    def last_version(self) -> int:
        v = self.read().agg(F.max("version").alias("v")).first().v
        return -1 if v is None else int(v)

    def chunks(self) -> list[int]:
        """Committed chunk numbers, ascending."""
        return [r.version for r in self.read().select("version").distinct().orderBy("version").collect()]

    def commit(self, batches: str | DataFrame, version: int) -> None:
        """Record a batch, or all in column ``batch``, as done in one append, so they commit together or not at all."""
        if isinstance(batches, str):
            batches = self.spark.createDataFrame([(batches,)], "batch string")
        rows = batches.select("batch", F.lit(version).cast("bigint").alias("version"))
        rows.coalesce(1).write.mode("append").parquet(self.path)


def new_files(rows: DataFrame, ledger: Ledger, label: Callable[[Column], Column], stop_after: int | None, file_col: str = "source_file") -> DataFrame:
    """Source files (column ``batch``) of ``rows`` that the ledger lacks, written down beside it.

    ``stop_after`` takes the files of that many labels only, in the order of the labels.
    """
    files = rows.select(F.col(file_col).alias("batch")).distinct().join(ledger.read(), "batch", "left_anti")
    if stop_after is not None:
        files = files.withColumn("label", label(F.col("batch")))
        files = files.join(files.select("label").distinct().orderBy("label").limit(stop_after), "label", "left_semi")
    files.select("batch").write.mode("overwrite").parquet(f"{ledger.path}_new")
    return ledger.spark.read.schema("batch string").parquet(f"{ledger.path}_new")


def rows_of(rows: DataFrame, files: DataFrame, file_col: str = "source_file") -> DataFrame:
    """The rows that came from ``files``."""
    return rows.join(files.withColumnRenamed("batch", file_col), file_col, "left_semi").select(rows.columns)


def merge_latest(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    key: Sequence[str],
    granularity: str = "day",
    prepare: Callable[[DataFrame], DataFrame] | None = None,
    stop_after: int | None = None,
) -> DataFrame:
    """Upsert ``rows`` into a keyed table; the last row in file order wins.

    The run's new files are prepared, reduced to the last row per key and
    written as one chunk; the current table is keep-last over all committed
    chunks, written once to ``current``. Because file order is global, that
    equals merging the batches one after another. ``prepare`` must act row by
    row (filter, type). Merging a file twice changes nothing, as copies of a
    line collapse under keep-last. ``stop_after`` takes at most that many
    batches, as a stop after them would. Returns the current table, or None
    when no batch is committed.
    """
    ledger = Ledger(spark, f"{table_dir}/_ledger")
    pending = new_files(rows, ledger, lambda f: batch_label(f, granularity), stop_after)
    if not pending.isEmpty():
        batch = rows_of(rows, pending)
        if prepare is not None:
            batch = prepare(batch)
        chunk = ledger.last_version() + 1
        keep_first(batch, key, order=ORDER, last=True).write.mode("overwrite").parquet(_chunk_dir(table_dir, chunk))
        ledger.commit(pending, chunk)
    chunks = ledger.chunks()
    if not chunks:
        return None
    current = keep_first(_read_chunks(spark, table_dir, chunks), key, order=ORDER, last=True)
    current.write.mode("overwrite").parquet(f"{table_dir}/current")
    return spark.read.parquet(f"{table_dir}/current")


def append_first_seen(
    spark: SparkSession,
    table_dir: str,
    rows: DataFrame,
    key: Sequence[str],
    clean: Callable[[DataFrame], DataFrame],
    granularity: str = "day",
    stop_after: int | None = None,
) -> DataFrame:
    """Clean the run's new files into a chunk, and keep the first row per key over all chunks.

    ``clean`` keeps the first row per key in file order within the new files. Chunks
    are not thinned against each other, so a file that comes late but stands earlier
    in file order still wins. Returns None when no chunk is committed.
    """
    ledger = Ledger(spark, f"{table_dir}/_ledger")
    pending = new_files(rows, ledger, lambda f: batch_label(f, granularity), stop_after)
    if not pending.isEmpty():
        chunk = ledger.last_version() + 1
        clean(rows_of(rows, pending)).write.mode("overwrite").parquet(_chunk_dir(table_dir, chunk))
        ledger.commit(pending, chunk)
    chunks = ledger.chunks()
    if not chunks:
        return None
    return keep_first(_read_chunks(spark, table_dir, chunks), key)


def _chunk_dir(table_dir: str, chunk: int) -> str:
    return f"{table_dir}/chunk={chunk}"


def _read_chunks(spark: SparkSession, table_dir: str, chunks: Sequence[int]) -> DataFrame:
    """The rows of the given chunk folders, read without partition discovery."""
    return spark.read.parquet(*[_chunk_dir(table_dir, c) for c in chunks])


def _text_ids(df: DataFrame, names: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.col(c).cast("string") for c in names})


def layered_refresh(
    spark: SparkSession,
    client_feed: DataFrame,
    purchase_feed: DataFrame,
    lines: DataFrame,
    root: str,
    stop_after: int | None = None,
) -> DataFrame | None:
    """Land new files in bronze, then rebuild lenient silver and the country-month KPI.

    Bronze is the feeds (loaded once, as text) plus each landed file. All new files
    are landed in one pass. Silver and gold are rewritten
    from all of bronze. ``stop_after`` stops after that many landing days, as
    an interrupted run would; running again finishes the work. Returns the
    stored gold table, or None when stopped.
    """
    from strata.operators import cleaning, kpis
    from strata.sources import landing
    from strata.sources.layers import Warehouse

    wh = Warehouse(root)
    ledger = Ledger(spark, wh.path("bronze", "_ledger"))
    bronze = {k: wh.path("bronze", k) for k in ("clients", "purchases")}
    if ledger.last_version() < 0:
        _text_ids(client_feed, ["id_client"]).write.mode("overwrite").parquet(_chunk_dir(bronze["clients"], 0))
        _text_ids(purchase_feed, ["id_achat", "id_client"]).write.mode("overwrite").parquet(_chunk_dir(bronze["purchases"], 0))
        ledger.commit("feeds", 0)
    day = lambda path: F.regexp_extract(path, r"^landing/[^/]+/([^/]+)/", 1)
    pending = new_files(lines, ledger, day, stop_after, "file_path")
    if not pending.isEmpty():
        chunk = ledger.last_version() + 1
        landed = rows_of(lines, pending, "file_path")
        for kind, cols in (("clients", cleaning.CLIENT_SILVER_COLUMNS), ("purchases", cleaning.PURCHASE_SILVER_COLUMNS)):
            rows = landing.bronze_table(landed, kind).select(*cols, F.col("file_path").alias("source_file"), "line_no")
            rows.write.mode("overwrite").parquet(_chunk_dir(bronze[kind], chunk))
        ledger.commit(pending, chunk)
    if stop_after is not None and not new_files(lines, ledger, day, None, "file_path").isEmpty():
        return None
    b_clients, b_purchases = (_read_chunks(spark, bronze[k], ledger.chunks()) for k in ("clients", "purchases"))
    wh.write_parquet(cleaning.clean_clients_lenient(b_clients), "silver", "clients_clean")
    wh.write_parquet(cleaning.clean_purchases_lenient(b_purchases), "silver", "purchases_clean")
    kpi = kpis.country_month_kpi(
        wh.read_parquet(spark, "silver", "purchases_clean"), wh.read_parquet(spark, "silver", "clients_clean")
    )
    wh.write_parquet(kpi, "gold", "kpi_ca_pays_mensuel")
    return wh.read_parquet(spark, "gold", "kpi_ca_pays_mensuel")
