"""Client history: each known state of a client with the dates between which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.labels import delivery_date
from strata.functions.missing import null_missing_word
from strata.functions.money import money, to_double
from strata.operators.cleaning import normalize_client_rows
from strata.operators.dedup import keep_first

STATE = ("nom", "email", "date_inscription", "pays")


def client_versions(clients: DataFrame) -> DataFrame:
    """One row per version of a client: its values, valid_from and valid_to (NULL while current).

    The last line of a delivery day counts. Successive days with equal values are
    one version, so lines sent again change nothing. A file without a date in its path comes first.
    """
    rows = normalize_client_rows(clients).where(F.col("id_client").isNotNull()).withColumn("valid_from", delivery_date(F.col("source_file")))
    daily = keep_first(rows, ["id_client", "valid_from"], last=True).withColumn("_state", F.struct(*STATE))
    days = Window.partitionBy("id_client").orderBy("valid_from")
    starts = daily.withColumn("_before", F.lag("_state").over(days)).where(
        F.col("_before").isNull() | ~F.col("_state").eqNullSafe(F.col("_before"))
    )
    return starts.select("id_client", *STATE, "valid_from", F.lead("valid_from").over(days).alias("valid_to"))


def country_revenue_at_purchase(fact: DataFrame, versions: DataFrame) -> DataFrame:
    """Purchases and revenue per month and country where the client lived on the day of purchase.

    A client's first version also covers the days before it. Purchases are summed
    per client and day before the join, so a busy client brings one row a day.
    """
    daily = fact.groupBy("id_client", "day", "month").agg(
        F.count(F.lit(1)).alias("purchases"), F.sum(money(F.col("montant"))).alias("revenue_dec")
    )
    order = Window.partitionBy("id_client").orderBy("valid_from")
    known = versions.select("id_client", "pays", "valid_from", "valid_to", (F.row_number().over(order) == 1).alias("is_first"))
    then = (F.col("is_first") | (F.col("valid_from") <= F.col("day"))) & (F.col("valid_to").isNull() | (F.col("day") < F.col("valid_to")))
    placed = daily.join(known, "id_client").where(then & null_missing_word(F.col("pays")).isNotNull())
    return placed.groupBy("pays", "month").agg(
        F.sum("purchases").alias("purchases"), to_double(F.sum("revenue_dec")).alias("revenue")
    )
