"""Streaming jobs: purchase ingest, running daily revenue, watermarked daily
revenue, client dimension upkeep and the country-month KPI.

Sources are folders where delivery files land (Parquet files holding feed
rows with their ``source_file`` and ``line_no``). Each job keeps its progress
in a checkpoint folder, so a restarted job resumes where it stopped.

* Ingest applies the lenient cleaning, drops copies of a line whenever they arrive and
  adds the rest to a ``GrowingTable``, which makes the output exactly-once. Files may
  come in any order. There is no state per line: a file that comes again, or in parts,
  is compared with its own stored lines.
* The other jobs are told which chunks that table gained, and merge their totals into
  a ``VersionedTable``.
* Clients are kept in a ``MergedTable``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.labels import delivery_date
from strata.functions.money import MONEY_TYPE, money, to_double
from strata.operators import cleaning, kpis
from strata.operators.audits import LATE_AFTER_DAYS
from strata.session import stored
from strata.sources.feeds import CLIENT_FEED_SCHEMA, ORDER, PURCHASE_FEED_SCHEMA
from strata.streaming.state import GrowingTable, MergedTable, VersionedTable

SILVER_STREAM_SCHEMA = (
    "source_file string, line_no bigint, id_achat bigint, id_client bigint, "
    "date_achat timestamp_ntz, montant double, produit string"
)
CLIENT_STREAM_SCHEMA = (
    "id_client bigint, nom string, email string, date_inscription date, pays string, "
    "source_file string, line_no bigint"
)
CLIENT_COUNTRY_SCHEMA = "id_client bigint, pays string, source_file string, line_no bigint"

LINES_A_TASK = 200_000  # that are compared with each other


def file_stream(spark: SparkSession, source_dir: str, schema: str, files_per_trigger: int = 128) -> DataFrame:
    """Delivery files under ``source_dir`` as a stream, oldest files first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )


def _run(writer, checkpoint: str) -> None:
    q = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def _silver(spark: SparkSession, silver_dir: str) -> GrowingTable:
    return GrowingTable(spark, silver_dir, SILVER_STREAM_SCHEMA)


def _new_lines(rows: DataFrame, silver: GrowingTable, files: DataFrame) -> DataFrame:
    """One row per line of ``rows`` that silver lacks; only chunks that hold one of their ``files`` are read."""
    values = F.struct(*cleaning.PURCHASE_SILVER_COLUMNS)
    lines = rows.select(*ORDER, values.alias("new"), F.lit(False).alias("known"))
    n_lines = files.agg(F.sum("lines").alias("n")).first().n or 0
    same_file = F.col("f.batch").eqNullSafe(F.col("l.batch"))
    again = silver.ledger.read().alias("l").join(F.broadcast(files.alias("f")), same_file, "left_semi")
    if chunks := [r.version for r in again.select("version").distinct().collect()]:
        same_file = F.col("batch").eqNullSafe(F.col("source_file"))
        before = silver.read(chunks).join(F.broadcast(files), same_file, "left_semi")
        n_lines += before.count()
        nothing = F.lit(None).cast(lines.schema["new"].dataType)
        lines = lines.unionByName(before.select(*ORDER, nothing.alias("new"), F.lit(True).alias("known")))
    # Copies are rare, so combining them before the shuffle would only add a sort. A task sorts
    # its lines, so the number of tasks follows theirs.
    dealt = lines.repartition(1 + n_lines // LINES_A_TASK, *ORDER)
    once = dealt.groupBy(*ORDER).agg(F.min("new").alias("new"), F.bool_or("known").alias("known"))
    return once.where(~F.col("known")).select(*ORDER, "new.*")


def ingest_purchases(spark: SparkSession, source_dir: str, silver_dir: str, checkpoint: str) -> DataFrame:
    """Stream purchase files through the lenient cleaning into silver, once per line."""
    silver = _silver(spark, silver_dir)

    def take(batch: DataFrame, batch_id: int) -> None:
        if silver.holds(batch_id):
            return
        files = stored(batch.groupBy(F.col("source_file").alias("batch")).agg(F.count(F.lit(1)).alias("lines")), "files")
        silver.append(_new_lines(cleaning.clean_purchases_lenient(batch), silver, files), batch_id, files)

    _run(file_stream(spark, source_dir, PURCHASE_FEED_SCHEMA).writeStream.foreachBatch(take), checkpoint)
    return silver.read()


def _follow(spark: SparkSession, silver_dir: str, merge: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Call ``merge`` with the rows that silver gained since the checkpoint."""
    silver = _silver(spark, silver_dir)

    def take(batch: DataFrame, batch_id: int) -> None:
        merge(silver.read([r.version for r in batch.select("version").distinct().collect()]), batch_id)

    _run(silver.additions().writeStream.foreachBatch(take), checkpoint)


def daily_revenue(spark: SparkSession, silver_dir: str, gold_dir: str, checkpoint: str) -> DataFrame:
    """Running purchases and exact revenue per purchase day; late rows update their day."""
    totals = VersionedTable(spark, f"{gold_dir}_totals")

    def merge(batch: DataFrame, batch_id: int) -> None:
        days = (
            batch.where(F.col("date_achat").isNotNull())
            .groupBy(F.to_date("date_achat").alias("day"))
            .agg(F.count(F.lit(1)).alias("purchases"), F.sum(money(F.col("montant"))).alias("revenue_dec"))
        )
        prev = totals.before(batch_id)
        if prev is not None:
            days = prev.unionByName(days).groupBy("day").agg(
                F.sum("purchases").alias("purchases"), F.sum("revenue_dec").alias("revenue_dec")
            )
        totals.commit(days, batch_id)
        totals.latest().select("day", "purchases", to_double(F.col("revenue_dec")).alias("revenue")).write.mode(
            "overwrite"
        ).parquet(gold_dir)

    _follow(spark, silver_dir, merge, checkpoint)
    return spark.read.parquet(gold_dir)


def daily_revenue_watermarked(spark: SparkSession, silver_dir: str, root: str, checkpoint: str) -> DataFrame:
    """Daily revenue that closes each day a week after it; later rows go to a late table.

    A row is late when its file was delivered more than a week after the
    purchase day. Each micro-batch adds its on-time and late totals to the
    daily state, appends its late rows to the late table, and emits the days
    that became closed (a week older than the newest delivery seen) once.
    """
    state = VersionedTable(spark, f"{root}/daily_state")
    emitted_dir, late_dir = f"{root}/daily_closed", f"{root}/late_rows"

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col("date_achat").isNotNull()).withColumns(
            {"day": F.to_date("date_achat"), "delivery": delivery_date(F.col("source_file"))}
        ).withColumn("late", F.coalesce(F.date_diff("delivery", "day") > LATE_AFTER_DAYS, F.lit(False)))
        rows.where("late").write.mode("overwrite").parquet(f"{late_dir}/batch={batch_id}")
        m = money(F.col("montant"))
        part = rows.groupBy("day").agg(
            F.count_if(~F.col("late")).alias("purchases"),
            F.coalesce(F.sum(F.when(~F.col("late"), m)), F.lit(0).cast(MONEY_TYPE)).alias("revenue_dec"),
            F.count_if("late").alias("late_rows"),
            F.coalesce(F.sum(F.when(F.col("late"), m)), F.lit(0).cast(MONEY_TYPE)).alias("late_revenue_dec"),
            F.max("delivery").alias("seen_delivery"),
        )
        part = stored(part, "daily-part")  # used twice below
        prev = state.before(batch_id)
        merged = part if prev is None else prev.unionByName(part)
        merged = merged.groupBy("day").agg(
            F.sum("purchases").alias("purchases"),
            F.sum("revenue_dec").alias("revenue_dec"),
            F.sum("late_rows").alias("late_rows"),
            F.sum("late_revenue_dec").alias("late_revenue_dec"),
            F.max("seen_delivery").alias("seen_delivery"),
        )
        horizon = merged.agg(F.max("seen_delivery").alias("_newest"))
        merged = merged.crossJoin(F.broadcast(horizon)).withColumn(
            "closed", F.date_add("day", LATE_AFTER_DAYS) < F.col("_newest")
        ).drop("_newest")
        state.commit(merged, batch_id)
        committed = state.latest()
        newly = committed.where("closed")
        if prev is not None:
            newly = newly.join(prev.where("closed").select("day"), "day", "left_anti")
        newly.write.mode("overwrite").parquet(f"{emitted_dir}/batch={batch_id}")

    _follow(spark, silver_dir, merge, checkpoint)
    final = state.latest()
    return final.select(
        "day",
        F.col("purchases").cast("bigint").alias("purchases"),
        to_double(F.col("revenue_dec")).alias("revenue"),
        F.col("late_rows").cast("bigint").alias("late_rows"),
        to_double(F.col("late_revenue_dec")).alias("late_revenue"),
    )


def client_upsert(spark: SparkSession, source_dir: str, root: str, checkpoint: str) -> DataFrame:
    """Keep the client dimension current: per id, the last line in file order wins."""
    clients = MergedTable(spark, f"{root}/dim_client_current", CLIENT_STREAM_SCHEMA, "id_client", last=True)

    def merge(batch: DataFrame, batch_id: int) -> None:
        clients.add(cleaning.normalize_client_rows(batch.where(F.col("id_client").isNotNull())), batch_id)

    _run(file_stream(spark, source_dir, CLIENT_FEED_SCHEMA).writeStream.foreachBatch(merge), checkpoint)
    return clients.current().select(*cleaning.CLIENT_SILVER_COLUMNS, "source_file")


def country_month_kpi_stream(
    spark: SparkSession, client_dir: str, silver_dir: str, root: str, checkpoints: str
) -> DataFrame:
    """The country-month KPI maintained as client files and ingested purchases arrive.

    Purchases are kept as client-month totals (they add up across batches);
    clients as the country in the first row per id. After every batch of either stream the
    gold table is rebuilt from those two small states, so a purchase whose
    client arrives later counts as soon as the client does.
    """
    clients = MergedTable(spark, f"{root}/clients_first", CLIENT_COUNTRY_SCHEMA, "id_client", last=False)
    totals = VersionedTable(spark, f"{root}/client_month_totals")
    gold_dir = f"{root}/kpi_ca_pays_mensuel"

    def publish() -> None:
        t = totals.latest()
        c = None if t is None else clients.current()
        if c is not None:
            kpis.country_month_from_totals(t, c).write.mode("overwrite").parquet(gold_dir)

    def on_clients(batch: DataFrame, batch_id: int) -> None:
        clients.add(cleaning.normalize_client_rows(batch).select("id_client", "pays", *ORDER), batch_id)
        publish()

    def on_purchases(batch: DataFrame, batch_id: int) -> None:
        part = kpis.client_month_totals(batch)
        prev = totals.before(batch_id)
        totals.commit(part if prev is None else kpis.merge_client_month_totals(prev, part), batch_id)
        publish()

    _run(file_stream(spark, client_dir, CLIENT_FEED_SCHEMA).writeStream.foreachBatch(on_clients), f"{checkpoints}/clients")
    _follow(spark, silver_dir, on_purchases, f"{checkpoints}/purchases")
    return spark.read.parquet(gold_dir)
