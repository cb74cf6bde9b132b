"""Checks run on landed files before they are loaded.

* ``validate_landed_purchases`` types every purchase line or names the first
  check it fails, so bad lines go to quarantine instead of silently vanishing.
* ``strict_parse_failures`` lists the values that would make a strict run
  raise, so the run can be fixed before it starts.
* ``infer_column_types`` infers a type per column as a scan with inferred
  types would, exposing columns that dirt turns into text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.missing import null_missing_word
from strata.functions.parse import (
    DATE_RE,
    PLAIN_INTEGER_RE,
    lenient_amount,
    lenient_date,
    lenient_id,
    lenient_timestamp,
    strict_id,
    strict_timestamp_ok,
)
from strata.sources.feeds import CLIENT_COLUMNS, PURCHASE_COLUMNS

# A decimal number with nothing around it: how type inference reads numbers.
_BARE_DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _finite_amount(c: Column) -> Column:
    a = lenient_amount(c)
    return a.isNotNull() & (F.abs(a) < F.lit(float("inf")))


def validate_landed_purchases(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Status, first failing check and typed values of each landed purchase line.

    ``bronze`` is the purchase bronze table with ``n_fields`` and ``n_header``; its columns ``keep`` are passed on.
    """
    v = {c: null_missing_word(F.col(c)) for c in PURCHASE_COLUMNS}
    reason = (
        F.when(F.col("n_fields") != F.col("n_header"), F.lit("field_count"))
        .when(lenient_id(v["id_achat"]).isNull(), F.lit("id_achat"))
        .when(lenient_id(v["id_client"]).isNull(), F.lit("id_client"))
        .when(v["date_achat"].isNull() | ~strict_timestamp_ok(v["date_achat"]), F.lit("date_achat"))
        .when(v["montant"].isNull() | ~_finite_amount(v["montant"]), F.lit("montant"))
        .when(v["produit"].isNull(), F.lit("produit"))
    )
    df = bronze.withColumn("reason", reason)
    ok = F.col("reason").isNull()
    return df.select(
        "file_path",
        "line_no",
        F.when(ok, "valid").otherwise("quarantined").alias("status"),
        "reason",
        F.when(ok, lenient_id(F.col("id_achat"))).alias("id_achat"),
        F.when(ok, lenient_id(F.col("id_client"))).alias("id_client"),
        F.when(ok, lenient_timestamp(F.col("date_achat"))).alias("date_achat"),
        F.when(ok, lenient_amount(F.col("montant"))).alias("montant"),
        F.when(ok, F.col("produit")).alias("produit"),
        *keep,
    )


def validate_landed_clients(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Each landed client line with its typed id and the first check it fails (``reason``, NULL if valid).

    ``bronze`` is the client bronze table with ``n_fields`` and ``n_header``; its columns ``keep`` are passed on.
    """
    v = {c: null_missing_word(F.col(c)) for c in CLIENT_COLUMNS}
    reason = F.when(F.col("n_fields") != F.col("n_header"), F.lit("field_count")).when(lenient_id(v["id_client"]).isNull(), F.lit("id_client"))
    for c in ("nom", "email"):
        reason = reason.when(v[c].isNull(), F.lit(c))
    reason = reason.when(lenient_date(v["date_inscription"]).isNull(), F.lit("date_inscription")).when(v["pays"].isNull(), F.lit("pays"))
    return bronze.select("file_path", "line_no", reason.alias("reason"), lenient_id(F.col("id_client")).alias("id_client"), *CLIENT_COLUMNS[1:], *keep)


def _strict_failures(bronze: DataFrame, entity: str, columns, checks: dict) -> DataFrame:
    df = bronze.select("file_path", "line_no", *[null_missing_word(F.col(c)).alias(c) for c in columns])
    df = df.where(" AND ".join(f"{c} IS NOT NULL" for c in columns))
    failures = F.array_compact(
        F.array(
            *[
                F.when(~ok(F.col(c)), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")))
                for c, ok in checks.items()
            ]
        )
    )
    return df.select(F.lit(entity).alias("entity"), "file_path", "line_no", F.explode(failures).alias("f")).select(
        "entity", "file_path", "line_no", "f.column_name", "f.value"
    )


def _strict_id_ok(c: Column) -> Column:
    return strict_id(c).isNotNull()


def strict_parse_failures(bronze_clients: DataFrame, bronze_purchases: DataFrame) -> DataFrame:
    """One row per value the strict cleaning could not type, after its NULL drop."""
    clients = _strict_failures(
        bronze_clients,
        "clients",
        CLIENT_COLUMNS,
        {"id_client": _strict_id_ok, "date_inscription": strict_timestamp_ok},
    )
    purchases = _strict_failures(
        bronze_purchases,
        "purchases",
        PURCHASE_COLUMNS,
        {
            "id_achat": _strict_id_ok,
            "id_client": _strict_id_ok,
            "date_achat": strict_timestamp_ok,
            "montant": _finite_amount,
        },
    )
    return clients.unionByName(purchases)


def infer_column_types(bronze: DataFrame, kind: str, columns) -> DataFrame:
    """(kind, column_name, inferred_type, non_null) for each text column.

    The first type every non-NULL value fits: bigint, double, date,
    timestamp, else string (also for a column with only NULLs).
    """
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs += [
            F.count(x).alias(f"n_{c}"),
            F.count_if(x.isNotNull() & ~(x.rlike(PLAIN_INTEGER_RE) & x.try_cast("bigint").isNotNull())).alias(f"nb_{c}"),
            F.count_if(x.isNotNull() & ~x.rlike(_BARE_DECIMAL_RE)).alias(f"nd_{c}"),
            F.count_if(x.isNotNull() & ~(x.rlike(DATE_RE) & F.try_to_date(x, "yyyy-MM-dd").isNotNull())).alias(f"nda_{c}"),
            F.count_if(x.isNotNull() & ~strict_timestamp_ok(x)).alias(f"nts_{c}"),
        ]
    wide = bronze.agg(*aggs)

    def typ(c: str) -> Column:
        return (
            F.when(F.col(f"n_{c}") == 0, F.lit("string"))
            .when(F.col(f"nb_{c}") == 0, F.lit("bigint"))
            .when(F.col(f"nd_{c}") == 0, F.lit("double"))
            .when(F.col(f"nda_{c}") == 0, F.lit("date"))
            .when(F.col(f"nts_{c}") == 0, F.lit("timestamp"))
            .otherwise(F.lit("string"))
        )

    rows = F.explode(
        F.array(
            *[
                F.struct(F.lit(c).alias("column_name"), typ(c).alias("inferred_type"), F.col(f"n_{c}").alias("non_null"))
                for c in columns
            ]
        )
    )
    return wide.select(F.lit(kind).alias("kind"), rows.alias("r")).select("kind", "r.column_name", "r.inferred_type", "r.non_null")

