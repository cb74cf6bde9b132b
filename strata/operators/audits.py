"""Data-quality audits of the raw feeds and the silver tables.

Each audit is a plain aggregation or filter over the feeds. Where an audit
counts source lines rather than loaded rows, copies of a line (equal
``source_file`` and ``line_no``) are removed first, after any filter that
shrinks the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.labels import delivery_date
from strata.functions.missing import is_missing_word
from strata.functions.money import MONEY_TYPE, money, to_double
from strata.functions.parse import lenient_amount, lenient_date
from strata.operators.cleaning import lenient_drop_reason, normalize_email
from strata.operators.dedup import distinct_lines
from strata.sources.feeds import CLIENT_COLUMNS, ORDER, PURCHASE_COLUMNS

LATE_AFTER_DAYS = 7


def purchase_date_text(date_achat: Column) -> Column:
    """The real calendar date in the first ten characters, else NULL."""
    return lenient_date(F.substring(date_achat, 1, 10))


def with_delivery_lag(feed: DataFrame) -> DataFrame:
    """Adds purchase_date, delivery_date and lag_days (delivery - purchase)."""
    return feed.withColumns(
        {
            "purchase_date": purchase_date_text(F.col("date_achat")),
            "delivery_date": delivery_date(F.col("source_file")),
        }
    ).withColumn("lag_days", F.date_diff("delivery_date", "purchase_date").cast("int"))


def late_purchase_report(feed: DataFrame, after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Purchase lines delivered more than ``after_days`` days after they happened."""
    late = with_delivery_lag(feed).where(F.col("lag_days") > after_days)
    return distinct_lines(late).select(
        "source_file", "line_no", "id_achat", "id_client", "purchase_date", "delivery_date", "lag_days"
    )


def delivery_lag_profile(feed: DataFrame) -> DataFrame:
    """Lines per delivery delay in days, with each delay's share of all dated lines."""
    lines = distinct_lines(with_delivery_lag(feed).where(F.col("lag_days").isNotNull()).select(*ORDER, "lag_days"))
    by_lag = lines.groupBy("lag_days").agg(F.count(F.lit(1)).alias("lines"))
    total = by_lag.agg(F.sum("lines").alias("_all"))
    return by_lag.crossJoin(F.broadcast(total)).select(
        "lag_days", "lines", (F.col("lines") / F.col("_all") * 100).alias("share_pct")
    )


def month_close(month_start: Column) -> Column:
    """The close of a month: the third day of the following month."""
    return F.date_add(F.add_months(month_start, 1), 2)


def late_month_restatement(fact: DataFrame) -> DataFrame:
    """Per month: revenue known at the monthly close, final revenue, and the difference.

    File order follows the delivery date (source paths carry it in a fixed
    place), so the rows delivered by a close are a prefix of file order, and
    strict keep-first over that prefix keeps exactly the fact rows it holds.
    The closed revenue is thus a filtered sum over the fact, one pass.
    """
    closed = delivery_date(F.col("source_file")) <= month_close(F.trunc("day", "month"))
    m = money(F.col("montant"))
    g = fact.groupBy("month").agg(
        F.sum(m).alias("_final"),
        F.coalesce(F.sum(F.when(closed, m)), F.lit(0).cast(MONEY_TYPE)).alias("_closed"),
    )
    return g.select(
        "month",
        to_double(F.col("_closed")).alias("closed_revenue"),
        to_double(F.col("_final")).alias("final_revenue"),
        to_double(F.col("_final") - F.col("_closed")).alias("restatement"),
    )


def orphan_client_ids(purchases: DataFrame, clients: DataFrame) -> DataFrame:
    """Client ids used by purchases and held by no client row (one row per id).

    Both sides are reduced to distinct ids before the anti-join, so the join
    sees one row per client whatever a single client's share of purchases.
    """
    used = purchases.select("id_client").where(F.col("id_client").isNotNull()).distinct()
    known = clients.select("id_client").where(F.col("id_client").isNotNull()).distinct()
    return used.join(known, "id_client", "left_anti")


def orphan_purchases(purchases: DataFrame, clients: DataFrame) -> DataFrame:
    """Purchase lines whose client id appears in no client row, raw values kept.

    The semi-join's small side is the set of orphan ids; adaptive execution
    broadcasts it when its measured size allows and shuffles otherwise.
    """
    orphans = purchases.join(orphan_client_ids(purchases, clients), "id_client", "left_semi")
    return distinct_lines(orphans).select("source_file", "line_no", "id_achat", "id_client", "date_achat", "montant")


def duplicate_purchase_audit(feed: DataFrame) -> DataFrame:
    """Purchase ids held by several feed rows: copies, lines, files, and conflicts."""
    values = F.struct("id_client", "date_achat", "montant", "produit")
    g = feed.where(F.col("id_achat").isNotNull()).groupBy("id_achat").agg(
        F.count(F.lit(1)).alias("loaded_rows"),
        F.count_distinct(F.struct(*ORDER)).alias("lines"),
        F.min("source_file").alias("first_file"),
        F.max("source_file").alias("last_file"),
        F.count_distinct(values).alias("_versions"),
    )
    return g.where(F.col("loaded_rows") > 1).select(
        "id_achat", "loaded_rows", "lines", "first_file", "last_file", (F.col("_versions") > 1).alias("conflicting")
    )


def file_quality_report(purchases: DataFrame, clients: DataFrame, rows_per_task: int = 500_000) -> DataFrame:
    """Per purchase source file: rows, lines, missing and negative amounts, late and orphan rows.

    Copies of a line are counted together first. Nearly every line is a group of its own, so
    rows are dealt out by line, ``rows_per_task`` to a task, instead of being combined where they are read.
    """
    flagged = with_delivery_lag(purchases).join(
        orphan_client_ids(purchases, clients).withColumn("_orphan", F.lit(True)), "id_client", "left"
    )
    amt = lenient_amount(F.col("montant"))
    counted = {
        "missing_amounts": F.col("montant").isNull() | is_missing_word(F.col("montant")),
        "negative_amounts": amt < 0,
        "late_rows": F.col("lag_days") > LATE_AFTER_DAYS,
        "orphan_rows": F.col("_orphan").isNotNull(),
    }
    rows = flagged.select(*ORDER, *(F.coalesce(flag, F.lit(False)).alias(c) for c, flag in counted.items()))
    tasks = 1 + purchases.count() // rows_per_task
    lines = rows.repartition(tasks, *ORDER).groupBy(*ORDER).agg(F.count(F.lit(1)).alias("rows"), *(F.count_if(c).alias(c) for c in counted))
    files = lines.groupBy("source_file").agg(F.sum("rows").alias("rows"), F.count("line_no").alias("lines"), *(F.sum(c).alias(c) for c in counted))
    return files.select("source_file", delivery_date(F.col("source_file")).alias("delivery_date"), "rows", "lines", *counted)


def email_conflicts(clients: DataFrame) -> DataFrame:
    """Addresses (lower-cased, space-trimmed) used by two or more client ids."""
    e = F.col("email")
    pairs = (
        clients.where(F.col("id_client").isNotNull() & e.isNotNull() & ~is_missing_word(e))
        .select(normalize_email(e).alias("email"), "id_client")
        .distinct()
    )
    g = pairs.groupBy("email").agg(F.count(F.lit(1)).alias("clients"), F.min("id_client").alias("first_id"))
    return g.where(F.col("clients") >= 2)


def client_version_changes(clients: DataFrame) -> DataFrame:
    """Clients delivered in several versions: how many, first/last file, changed columns.

    Rows are first reduced to distinct versions per client (NULLs group
    together), then each client compares its few versions.
    """
    attrs = [c for c in CLIENT_COLUMNS if c != "id_client"]
    versions = (
        clients.where(F.col("id_client").isNotNull())
        .groupBy("id_client", *attrs)
        .agg(F.min("source_file").alias("_first"), F.max("source_file").alias("_last"))
    )
    g = versions.groupBy("id_client").agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("_first").alias("first_file"),
        F.max("_last").alias("last_file"),
        *[F.count_distinct(F.struct(c)).alias(f"_n_{c}") for c in attrs],
    )
    changed = F.array_compact(F.array(*[F.when(F.col(f"_n_{c}") > 1, F.lit(c)) for c in attrs]))
    return g.where(F.col("versions") >= 2).select(
        "id_client", "versions", "first_file", "last_file", changed.alias("changed_columns")
    )


def missing_value_report(clients: DataFrame, purchases: DataFrame) -> DataFrame:
    """NULLs and missing-value words per entity column of both feeds."""

    def one(df: DataFrame, entity: str, cols) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for c in cols:
            aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
            is_text = dict(df.dtypes)[c] == "string"
            aggs.append((F.count_if(is_missing_word(F.col(c))) if is_text else F.lit(0).cast("bigint")).alias(f"w_{c}"))
        wide = df.agg(*aggs)
        stacked = F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n_{c}").alias("nulls"), F.col(f"w_{c}").alias("words")) for c in cols])
        )
        return wide.select(F.lit(entity).alias("entity"), "rows", stacked.alias("s")).select(
            "entity", "s.column_name", "rows", "s.nulls", "s.words"
        )

    return one(clients, "clients", CLIENT_COLUMNS).unionByName(one(purchases, "purchases", PURCHASE_COLUMNS))


def purchase_quarantine(feed: DataFrame) -> DataFrame:
    """Lines the lenient cleaning drops, with the reason (missing or negative amount)."""
    dropped = feed.withColumn("reason", lenient_drop_reason(F.col("montant"))).where(F.col("reason").isNotNull())
    return distinct_lines(dropped).select("source_file", "line_no", "id_achat", "montant", "reason")


def purchases_before_signup(purchases: DataFrame, clients: DataFrame) -> DataFrame:
    """Lenient purchases dated before their client's sign-up date, with the gap in days."""
    p = purchases.where(F.col("id_client").isNotNull() & F.col("date_achat").isNotNull()).select(
        "id_achat", "id_client", F.to_date("date_achat").alias("purchase_date")
    )
    c = clients.where(F.col("id_client").isNotNull() & F.col("date_inscription").isNotNull()).select(
        "id_client", "date_inscription"
    )
    j = p.join(c, "id_client").where(F.col("purchase_date") < F.col("date_inscription"))
    return j.select(
        "id_achat",
        "id_client",
        "purchase_date",
        "date_inscription",
        F.date_diff("date_inscription", "purchase_date").cast("int").alias("days_before"),
    )


def table_preview(df: DataFrame, n: int = 5, order=ORDER) -> DataFrame:
    """The first n rows in file order (a per-partition top-n, then one small merge)."""
    return df.orderBy(*order).limit(n)


def client_country_changes(clients: DataFrame) -> DataFrame:
    """Clients whose country differs between successive deliveries.

    Each delivery (source file) states one version of a client: its last line
    in that file. Versions whose country is missing (NULL, blank or a
    missing-value word) say nothing about where the client lives and are
    skipped. Countries are compared ignoring case and surrounding spaces, so
    'Portugal' and 'portugal ' are the same country; every remaining version
    whose country differs from the client's previous known one is a change,
    reported with the files and the countries as delivered.

    ``max_by`` is combined map-side, so a client repeated on many lines of a
    file shrinks to one row per file before the shuffle; the window then runs
    over one row per file the client appears in.
    """
    pays = F.col("pays")
    known = clients.where(F.col("id_client").isNotNull()).select(
        "id_client", "source_file", "line_no", F.when(~is_missing_word(pays) & (F.trim(pays) != ""), pays).alias("pays")
    )
    per_file = (
        known.groupBy("id_client", "source_file")
        .agg(F.max_by("pays", "line_no").alias("pays"))
        .where(F.col("pays").isNotNull())
    )
    w = Window.partitionBy("id_client").orderBy("source_file")
    prev = per_file.select(
        "id_client",
        F.lag("source_file").over(w).alias("previous_file"),
        F.lag("pays").over(w).alias("previous_pays"),
        F.col("source_file").alias("file"),
        "pays",
    )
    same = F.lower(F.trim(F.col("previous_pays"))) == F.lower(F.trim(F.col("pays")))
    return prev.where(F.col("previous_pays").isNotNull() & ~same)
