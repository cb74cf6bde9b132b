"""Revenue KPIs over the gold fact and the lenient silver tables.

Sums are exact decimals (``strata.functions.money``) kept in ``*_dec`` columns
until the final projection. Breakdowns that need the client's country first
aggregate the fact per client, then join the one-row-per-client result to the
dimension: the join never sees more rows than there are clients, and a client
holding a large share of all purchases is collapsed map-side before any
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.labels import format_money, month_label, percent_change, week_label
from strata.functions.money import money, to_double
from strata.sources.feeds import ORDER


def _dbl(name: str) -> F.Column:
    return to_double(F.col(name))


def daily_volume_revenue(fact: DataFrame, exact: bool = False) -> DataFrame:
    """Purchases (non-NULL id_achat) and revenue per day, labelled with month and week.

    Grouping by the date alone keeps the shuffle key fixed-width; the two text
    labels are derived after aggregation, once per day instead of per row.
    With ``exact`` revenue stays a decimal, so that days can be summed further.
    """
    daily = fact.groupBy("day").agg(
        F.count("id_achat").alias("total_purchases"),
        F.sum(money(F.col("montant"))).alias("total_revenue_dec"),
    )
    return daily.select(
        month_label(F.col("day")).alias("month"),
        week_label(F.col("day")).alias("week"),
        "day",
        "total_purchases",
        (F.col("total_revenue_dec") if exact else _dbl("total_revenue_dec")).alias("total_revenue"),
    )


def weekly_revenue(fact: DataFrame) -> DataFrame:
    """Purchases and revenue per Monday-to-Sunday week (grouped by its Monday)."""
    weekly = fact.groupBy(F.trunc("day", "week").alias("monday")).agg(
        F.count("id_achat").alias("total_purchases"),
        F.sum(money(F.col("montant"))).alias("total_revenue_dec"),
    )
    return weekly.select(
        week_label(F.col("monday")).alias("week"),
        "total_purchases",
        _dbl("total_revenue_dec").alias("total_revenue"),
    )


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Exact revenue per month label (decimal ``total_revenue_dec`` and double)."""
    return fact.groupBy("month").agg(F.sum(money(F.col("montant"))).alias("total_revenue_dec")).withColumn(
        "total_revenue", _dbl("total_revenue_dec")
    )


def growth_rate(cur: F.Column, prev: F.Column) -> F.Column:
    """(cur / prev - 1) * 100, unrounded; NULL without prev or for 0/0, ±inf for x/0."""
    inf = F.lit(float("inf"))
    return (
        F.when(prev.isNull(), F.lit(None).cast("double"))
        .when((prev == 0) & (cur > 0), inf)
        .when((prev == 0) & (cur < 0), -inf)
        .when(prev == 0, F.lit(None).cast("double"))
        .otherwise((cur / prev - 1) * 100)
    )


def monthly_revenue_growth(fact: DataFrame) -> DataFrame:
    """Monthly revenue and its percent change from the previous month with sales.

    The window has no partition key, but it runs over one row per month after
    the aggregation, so its single task sees a calendar's worth of rows.
    """
    monthly = monthly_revenue(fact)
    prev = F.lag("total_revenue").over(Window.orderBy("month"))
    return monthly.select("month", "total_revenue", growth_rate(F.col("total_revenue"), prev).alias("growth_rate"))


def monthly_volume(daily: DataFrame) -> DataFrame:
    """Roll the daily KPI up to months: purchases and exact revenue."""
    return daily.groupBy("month").agg(
        F.sum("total_purchases").cast("bigint").alias("total_purchases"),
        _dbl_sum("total_revenue").alias("total_revenue"),
    )


def _dbl_sum(name: str) -> F.Column:
    return to_double(F.sum(money(F.col(name))))


def revenue_per_client(fact: DataFrame) -> DataFrame:
    """Per id_client: exact revenue and non-NULL purchase ids (map-side combined)."""
    return fact.groupBy("id_client").agg(
        F.sum(money(F.col("montant"))).alias("revenue_dec"),
        F.count("id_achat").alias("purchases"),
    )


def revenue_by_country(fact: DataFrame, dim: DataFrame, keep_unknown: bool = False) -> DataFrame:
    """Exact revenue per client country. Purchases of clients missing from the
    dimension have no country and are dropped unless ``keep_unknown``."""
    per_client = revenue_per_client(fact)
    joined = per_client.join(dim.select("id_client", "pays"), "id_client", "left")
    if not keep_unknown:
        joined = joined.where(F.col("pays").isNotNull())
    return joined.groupBy("pays").agg(to_double(F.sum("revenue_dec")).alias("total_revenue"))


def share_of_total(df: DataFrame, value: str, out: str = "share_pct") -> DataFrame:
    """Each row's percent of the column total, unrounded; NULL when the total is 0.

    The total is a one-row aggregate cross-joined by broadcast: its size is one
    row whatever the data.
    """
    total = df.agg(F.sum(F.col(value).cast("double")).alias("_total"))
    pct = F.try_divide(F.col(value).cast("double"), F.when(F.col("_total") != 0, F.col("_total"))) * 100
    return df.crossJoin(F.broadcast(total)).withColumn(out, pct).drop("_total")


def country_revenue_share(by_country: DataFrame) -> DataFrame:
    return share_of_total(by_country, "total_revenue").select("pays", "total_revenue", "share_pct")


def product_performance(fact: DataFrame) -> DataFrame:
    """Exact revenue and purchase count per product text."""
    return fact.groupBy("produit").agg(
        _dbl_sum("montant").alias("total_revenue"),
        F.count("id_achat").alias("total_purchases"),
    )


def product_purchase_share(products: DataFrame) -> DataFrame:
    return share_of_total(products, "total_purchases").select("produit", "total_revenue", "total_purchases", "share_pct")


def sales_totals(fact: DataFrame) -> DataFrame:
    """One row: fact rows, exact total revenue (0 on an empty fact) and its text."""
    t = fact.agg(
        F.count(F.lit(1)).alias("total_purchases"),
        F.coalesce(_dbl_sum("montant"), F.lit(0.0)).alias("total_revenue"),
    )
    return t.withColumn("total_revenue_text", format_money(F.col("total_revenue")))


def product_month_revenue(fact: DataFrame) -> DataFrame:
    return fact.groupBy("month", "produit").agg(
        F.count("id_achat").alias("purchases"),
        _dbl_sum("montant").alias("revenue"),
    )


def country_product_revenue(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Revenue and purchases per (client country, product); unknown clients dropped.

    Pre-aggregated per (client, product) before the join to the dimension.
    """
    pre = fact.groupBy("id_client", "produit").agg(
        F.sum(money(F.col("montant"))).alias("revenue_dec"),
        F.count("id_achat").alias("purchases"),
    )
    joined = pre.join(dim.select("id_client", "pays"), "id_client").where(F.col("pays").isNotNull())
    return joined.groupBy("pays", "produit").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        to_double(F.sum("revenue_dec")).alias("revenue"),
    )


def refund_summary(fact: DataFrame) -> DataFrame:
    """Per month: refunds (negative amounts), their exact total, zero amounts, gross revenue."""
    m = F.col("montant")
    return fact.groupBy("month").agg(
        F.count_if(m < 0).alias("refunds"),
        F.coalesce(to_double(F.sum(F.when(m < 0, -money(m)))), F.lit(0.0)).alias("refund_total"),
        F.count_if(m == 0).alias("zero_amounts"),
        F.coalesce(to_double(F.sum(F.when(m > 0, money(m)))), F.lit(0.0)).alias("gross_revenue"),
    )


def client_month_totals(purchases: DataFrame) -> DataFrame:
    """Per (id_client, mois): exact revenue, non-NULL purchase ids and amounts.

    The mergeable partial state of the country-month KPI: totals of two
    batches add up, so a stream can keep them instead of raw purchases.
    """
    return (
        purchases.where(F.col("id_client").isNotNull())
        .groupBy("id_client", month_label(F.col("date_achat")).alias("mois"))
        .agg(
            F.sum(money(F.col("montant"))).alias("ca_dec"),
            F.count("id_achat").alias("n_ids"),
            F.count("montant").alias("n_amounts"),
        )
    )


def merge_client_month_totals(a: DataFrame, b: DataFrame) -> DataFrame:
    """Sum two sets of client-month totals."""
    return a.unionByName(b).groupBy("id_client", "mois").agg(
        F.sum("ca_dec").alias("ca_dec"), F.sum("n_ids").alias("n_ids"), F.sum("n_amounts").alias("n_amounts")
    )


def country_month_from_totals(totals: DataFrame, clients: DataFrame) -> DataFrame:
    """Finish the country-month KPI from client-month totals and clients (one per id)."""
    joined = totals.join(clients.where(F.col("id_client").isNotNull()).select("id_client", "pays"), "id_client")
    g = joined.groupBy("pays", "mois").agg(
        to_double(F.sum("ca_dec")).alias("total_ca"),
        F.sum("n_ids").cast("bigint").alias("nombre_achats"),
        F.sum("n_amounts").alias("_n_amounts"),
    )
    prev = F.lag("total_ca").over(Window.partitionBy("pays").orderBy(F.col("mois").asc_nulls_first()))
    return g.select(
        "pays",
        "mois",
        "total_ca",
        "nombre_achats",
        F.try_divide(F.col("total_ca"), F.col("_n_amounts").cast("double")).alias("panier_moyen"),
        percent_change(F.col("total_ca"), prev).alias("croissance_ca_pct"),
    )


def country_month_kpi(purchases: DataFrame, clients: DataFrame) -> DataFrame:
    """Flagship: revenue, purchases, average basket and growth per country and month.

    ``purchases`` and ``clients`` are lenient silver rows (clients one per id).
    Purchases are first combined per (client, month), so the inner join to the
    clients sees one row per active client-month; then rows are grouped by
    (pays, mois) and a per-country ``lag`` over the few months of each country
    gives the growth. NULL pays and NULL mois are groups of their own.
    """
    return country_month_from_totals(client_month_totals(purchases), clients)


def product_weekday_revenue(fact: DataFrame) -> DataFrame:
    """Purchases and exact revenue per product and ISO day of week (1 = Monday).

    Grouped by (product, weekday number): at most seven groups per product, so
    the partial aggregate before the shuffle is tiny even when one product
    carries most purchases. The day name is derived after aggregation.
    """
    g = fact.groupBy("produit", (F.weekday("day") + 1).alias("weekday")).agg(
        F.count("id_achat").alias("purchases"),
        _dbl_sum("montant").alias("revenue"),
    )
    # 2024-01-01 was a Monday: shifting it by weekday - 1 days names the day.
    name = F.date_format(F.date_add(F.lit("2024-01-01").cast("date"), F.col("weekday") - 1), "EEEE")
    return g.select("produit", "weekday", name.alias("weekday_name"), "purchases", "revenue")


def country_month_growth(fact: DataFrame, dim: DataFrame) -> DataFrame:
    """Strict revenue per client country and month with its percent change from
    the country's previous month with sales (unrounded, as ``growth_rate``).

    The fact is first combined per (client, month), so the join to the
    dimension sees one row per active client-month; the per-country window then
    runs over one row per month of that country.
    """
    per_client = fact.groupBy("id_client", "month").agg(F.sum(money(F.col("montant"))).alias("revenue_dec"))
    joined = per_client.join(dim.select("id_client", "pays"), "id_client").where(F.col("pays").isNotNull())
    g = joined.groupBy("pays", "month").agg(to_double(F.sum("revenue_dec")).alias("total_revenue"))
    prev = F.lag("total_revenue").over(Window.partitionBy("pays").orderBy("month"))
    return g.select("pays", "month", "total_revenue", growth_rate(F.col("total_revenue"), prev).alias("growth_rate"))


def lenient_strict_gap(lenient: DataFrame, strict: DataFrame) -> DataFrame:
    """Per purchase month: what each cleaning profile keeps, and what only one keeps.

    ``lenient`` and ``strict`` are the silver purchases of both profiles with
    their ``source_file``/``line_no`` lineage. A source line is the unit of
    comparison: the lenient profile keeps every copy of a line, the strict
    profile at most one, so a line kept by both leaves its extra lenient copies
    on the lenient-only side. Lines only the strict profile keeps are the
    refunds (negative amounts) the lenient rules drop.

    Both sides are reduced to one row per line (copies counted map-side), joined
    on the line, and the result is grouped by month; each profile's rows count
    in the month of its own parsed date.
    """
    key = list(ORDER)
    lines_l = lenient.groupBy(*key).agg(
        F.count(F.lit(1)).alias("n_l"),
        F.sum(money(F.col("montant"))).alias("rev_l"),
        F.first(month_label(F.col("date_achat"))).alias("month_l"),
    )
    lines_s = strict.select(
        *key,
        F.lit(1).alias("n_s"),
        money(F.col("montant")).alias("rev_s"),
        month_label(F.col("date_achat")).alias("month_s"),
    )
    both = lines_l.join(lines_s, key, "full")
    n_s = F.coalesce(F.col("n_s"), F.lit(0))
    rev_s = F.coalesce(F.col("rev_s"), F.lit(0).cast("decimal(38,8)"))
    no_money = F.lit(None).cast("decimal(38,8)")
    none = F.lit(0).cast("bigint")
    # One joined line gives a lenient contribution (in its lenient month) and a
    # strict one (in its strict month); exploding both keeps a single join.
    lenient_part = F.when(
        F.col("n_l").isNotNull(),
        F.struct(
            F.col("month_l").alias("month"),
            F.col("n_l").alias("lenient_purchases"),
            F.col("rev_l").alias("lenient_rev"),
            none.alias("strict_purchases"),
            no_money.alias("strict_rev"),
            (F.col("n_l") - n_s).alias("lenient_only_purchases"),
            (F.col("rev_l") - rev_s).alias("lenient_only_rev"),
            none.alias("strict_only_purchases"),
            no_money.alias("strict_only_rev"),
        ),
    )
    strict_part = F.when(
        F.col("n_s").isNotNull(),
        F.struct(
            F.col("month_s").alias("month"),
            none.alias("lenient_purchases"),
            no_money.alias("lenient_rev"),
            F.lit(1).cast("bigint").alias("strict_purchases"),
            F.col("rev_s").alias("strict_rev"),
            none.alias("lenient_only_purchases"),
            no_money.alias("lenient_only_rev"),
            F.when(F.col("n_l").isNull(), 1).otherwise(0).cast("bigint").alias("strict_only_purchases"),
            F.when(F.col("n_l").isNull(), F.col("rev_s")).alias("strict_only_rev"),
        ),
    )
    parts = both.select(F.explode(F.array_compact(F.array(lenient_part, strict_part))).alias("p")).select("p.*")
    zero = F.lit(0.0)
    return (
        parts.groupBy("month")
        .agg(
            F.sum("lenient_purchases").cast("bigint").alias("lenient_purchases"),
            F.coalesce(to_double(F.sum("lenient_rev")), zero).alias("lenient_revenue"),
            F.sum("strict_purchases").cast("bigint").alias("strict_purchases"),
            F.coalesce(to_double(F.sum("strict_rev")), zero).alias("strict_revenue"),
            F.sum("lenient_only_purchases").cast("bigint").alias("lenient_only_purchases"),
            F.coalesce(to_double(F.sum("lenient_only_rev")), zero).alias("lenient_only_revenue"),
            F.sum("strict_only_purchases").cast("bigint").alias("strict_only_purchases"),
            F.coalesce(to_double(F.sum("strict_only_rev")), zero).alias("strict_only_revenue"),
        )
    )


def product_client_reach(fact: DataFrame) -> DataFrame:
    """Per product and month: distinct buyers, purchases, revenue and purchases per buyer.

    Tells products bought by many clients from products bought repeatedly by
    few. Distinct buyers are counted exactly in two aggregations: first per
    (product, month, client), then per (product, month); both combine
    map-side, so a product-month holding most purchases never reaches the
    shuffle as raw rows.
    """
    per_client = fact.groupBy("produit", "month", "id_client").agg(
        F.count("id_achat").alias("n"), F.sum(money(F.col("montant"))).alias("rev")
    )
    g = per_client.groupBy("produit", "month").agg(
        F.count("id_client").alias("buyers"),
        F.sum("n").cast("bigint").alias("purchases"),
        to_double(F.sum("rev")).alias("revenue"),
    )
    return g.withColumn("purchases_per_buyer", F.try_divide(F.col("purchases").cast("double"), F.col("buyers")))
