"""Gold star schema: the client dimension and the purchase fact."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.labels import month_label, week_label
from strata.operators.dedup import keep_first
from strata.sources.feeds import ORDER

DIM_CLIENT_COLUMNS = ("id_client", "nom", "email", "pays")
FACT_COLUMNS = ("id_achat", "id_client", "date_achat", "montant", "produit", "day", "week", "month")


def dim_client(clients_strict: DataFrame) -> DataFrame:
    """One row per id_client: the strict silver row that comes first in file order."""
    return keep_first(clients_strict, ["id_client"]).select(*DIM_CLIENT_COLUMNS, *ORDER)


def fact_purchases(purchases_strict: DataFrame) -> DataFrame:
    """Strict purchases with their day, Monday-to-Sunday week label and month label.

    A narrow projection: no shuffle, pipelined with the scan by codegen.
    """
    day = F.col("date_achat").cast("date")
    return purchases_strict.select(
        "id_achat",
        "id_client",
        "date_achat",
        "montant",
        "produit",
        day.alias("day"),
        week_label(day).alias("week"),
        month_label(day).alias("month"),
        *ORDER,
    )


def client_countries(dim: DataFrame) -> DataFrame:
    """(id_client, pays) of the dimension, one row per client."""
    return dim.select("id_client", "pays")
