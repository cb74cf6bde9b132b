"""Silver cleaning under the two profiles.

*Strict* follows pandas semantics: missing-value words are NULL, a row missing
any entity column is dropped, text is typed and a value that cannot be typed
raises, and repeated rows keep their first copy in file order.

*Lenient* follows Spark semantics: values that cannot be typed become NULL,
only purchases without a usable non-negative amount are dropped, e-mails are
normalised, missing names get a default, and repeated purchases are kept.

All functions accept the feed tables (typed ids) or bronze tables (text ids)
and keep the ``source_file`` / ``line_no`` lineage columns, which later steps
use as the file order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from strata.functions.missing import null_missing_word
from strata.functions.parse import (
    lenient_amount,
    lenient_date,
    lenient_id,
    lenient_timestamp,
    is_decimal_text,
    strict_date,
    strict_id,
)
from strata.operators.dedup import keep_first
from strata.sources.feeds import CLIENT_COLUMNS, ORDER, PURCHASE_COLUMNS

DEFAULT_NAME = "Inconnu"

CLIENT_SILVER_COLUMNS = CLIENT_COLUMNS
PURCHASE_SILVER_COLUMNS = PURCHASE_COLUMNS


def _is_text(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, StringType)


def _raise_unless(parsed: Column, raw: Column, what: str) -> Column:
    """``parsed``, raising when a non-NULL ``raw`` did not parse."""
    msg = F.concat(F.lit(f"strict cleaning cannot type {what}: '"), raw.cast("string"), F.lit("'"))
    # coalesce evaluates the parse once per row; the error branch runs only when it gave NULL.
    return F.coalesce(parsed, F.when(raw.isNotNull(), F.raise_error(msg)))


def _strict_text_columns(df: DataFrame, names) -> DataFrame:
    return df.withColumns({c: null_missing_word(F.col(c)) for c in names if _is_text(df, c)})


def _typed_id(df: DataFrame, name: str, strict: bool) -> Column:
    c = F.col(name)
    if not _is_text(df, name):
        return c.cast("bigint")
    if strict:
        return _raise_unless(strict_id(c), c, name)
    return lenient_id(c)


def usable_amount(c: Column) -> Column:
    """True for a finite, non-negative amount (NaN compares above infinity in Spark)."""
    return c.isNotNull() & ~F.isnan(c) & (c >= 0) & (c < F.lit(float("inf")))


def clean_clients_strict(feed: DataFrame) -> DataFrame:
    """Strict silver clients: words -> NULL, drop incomplete rows, type the
    sign-up date, keep the first row per (id_client, email) in file order."""
    df = _strict_text_columns(feed, CLIENT_COLUMNS)
    df = df.where(" AND ".join(f"{c} IS NOT NULL" for c in CLIENT_COLUMNS))
    df = df.withColumns(
        {
            "id_client": _typed_id(df, "id_client", strict=True),
            "date_inscription": _raise_unless(strict_date(F.col("date_inscription")), F.col("date_inscription"), "date_inscription"),
        }
    )
    df = keep_first(df, ["id_client", "email"])
    return df.select(*CLIENT_COLUMNS, *ORDER)


def clean_purchases_strict(feed: DataFrame) -> DataFrame:
    """Strict silver purchases: words -> NULL, drop incomplete rows, date of the
    leading YYYY-MM-DD, amount as a double (infinite counts as missing), keep
    the first row per (id_achat, id_client, date_achat, montant) in file order."""
    df = _strict_text_columns(feed, PURCHASE_COLUMNS)
    df = df.where(" AND ".join(f"{c} IS NOT NULL" for c in PURCHASE_COLUMNS))
    amount = F.col("montant")
    if _is_text(df, "montant"):
        amount = _raise_unless(F.when(is_decimal_text(amount), lenient_amount(amount)), amount, "montant")
    df = df.withColumns(
        {
            "id_achat": _typed_id(df, "id_achat", strict=True),
            "id_client": _typed_id(df, "id_client", strict=True),
            "date_achat": _raise_unless(strict_date(F.col("date_achat")), F.col("date_achat"), "date_achat"),
            "montant": amount.cast("double"),
        }
    )
    # Infinite amounts count as missing. Their keys hold only infinite rows, so
    # dropping them after the deduplication keeps the same rows. The test is a
    # column of its own: a filter on montant itself would be pushed below the
    # window into the scan and repeat the whole parse there.
    df = df.withColumn("_finite", F.abs(F.col("montant")) < F.lit(float("inf")))
    df = keep_first(df, ["id_achat", "id_client", "date_achat", "montant"])
    df = df.where(F.col("_finite"))
    return df.select(*PURCHASE_COLUMNS, *ORDER)


def normalize_email(c: Column) -> Column:
    """Lower-case and strip leading/trailing spaces (tabs stay)."""
    return F.trim(F.lower(c))


def clean_clients_lenient(feed: DataFrame) -> DataFrame:
    """Lenient silver clients: one row per id_client (first in file order, NULL
    ids one group), e-mail normalised, NULL name as 'Inconnu', sign-up date
    typed or NULL. Words such as 'NA' stay ordinary text."""
    df = feed.withColumn("id_client", _typed_id(feed, "id_client", strict=False))
    df = keep_first(df, ["id_client"])
    df = df.withColumns(
        {
            "email": normalize_email(F.col("email")),
            "nom": F.coalesce(F.col("nom"), F.lit(DEFAULT_NAME)),
            "date_inscription": lenient_date(F.col("date_inscription")),
        }
    )
    return df.select(*CLIENT_COLUMNS, *ORDER)


def lenient_purchase_values(feed: DataFrame) -> DataFrame:
    """Purchase rows typed the lenient way, nothing dropped yet."""
    amount = F.col("montant")
    if _is_text(feed, "montant"):
        amount = lenient_amount(amount)
    date = F.col("date_achat")
    date = lenient_timestamp(date) if _is_text(feed, "date_achat") else date.cast("timestamp_ntz")
    return feed.withColumns(
        {
            "id_achat": _typed_id(feed, "id_achat", strict=False),
            "id_client": _typed_id(feed, "id_client", strict=False),
            "date_achat": date,
            "montant": amount.cast("double"),
        }
    )


def clean_purchases_lenient(feed: DataFrame) -> DataFrame:
    """Lenient silver purchases: timestamps and amounts typed, rows without a
    finite non-negative amount dropped, everything else kept (no merging)."""
    df = lenient_purchase_values(feed).where(usable_amount(F.col("montant")))
    cols = [*PURCHASE_COLUMNS, *[c for c in ORDER if c in feed.columns]]
    return df.select(*cols)


def lenient_drop_reason(raw_amount: Column) -> Column:
    """Why the lenient cleaning drops a purchase, or NULL when it keeps it."""
    a = lenient_amount(raw_amount)
    return (
        F.when(a.isNull() | F.isnan(a) | (F.abs(a) == F.lit(float("inf"))), F.lit("amount_missing"))
        .when(a < 0, F.lit("amount_negative"))
    )


def normalize_client_rows(clients: DataFrame) -> DataFrame:
    """Every client row normalised the lenient way (no deduplication)."""
    df = clients.withColumn("id_client", _typed_id(clients, "id_client", strict=False))
    return df.withColumns(
        {
            "email": normalize_email(F.col("email")),
            "nom": F.coalesce(F.col("nom"), F.lit(DEFAULT_NAME)),
            "date_inscription": lenient_date(F.col("date_inscription")),
        }
    ).select(*CLIENT_COLUMNS, *ORDER)


def upsertable_purchases(purchases: DataFrame) -> DataFrame:
    """Lenient-typed purchases that may take part in a merge by id_achat."""
    return clean_purchases_lenient(purchases).where(F.col("id_achat").isNotNull())
