"""The raw feeds as they arrive, one row per line of a source file.

``client_feed`` and ``purchase_feed`` hold the data lines of client and
purchase CSV files with the file (``source_file``) and line (``line_no``) each
came from; ``landing_lines`` holds the physical lines of newly landed files.
File order, the order the strict profile's "first row" refers to, is
ascending ``source_file`` then ``line_no``. Rows equal in both are copies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ORDER = ("source_file", "line_no")

CLIENT_COLUMNS = ("id_client", "nom", "email", "date_inscription", "pays")
PURCHASE_COLUMNS = ("id_achat", "id_client", "date_achat", "montant", "produit")

CLIENT_FEED_SCHEMA = (
    "id_client bigint, nom string, email string, date_inscription string, pays string, "
    "source_file string, line_no bigint"
)
PURCHASE_FEED_SCHEMA = (
    "id_achat bigint, id_client bigint, date_achat string, montant string, produit string, "
    "source_file string, line_no bigint"
)
LANDING_LINES_SCHEMA = "file_path string, line_no bigint, line string"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table ``<base>/<name>.parquet``."""
    return spark.read.parquet(table_path(base, name))


def client_feed(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(CLIENT_FEED_SCHEMA).parquet(table_path(base, "client_feed"))


def purchase_feed(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(PURCHASE_FEED_SCHEMA).parquet(table_path(base, "purchase_feed"))


def landing_lines(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.schema(LANDING_LINES_SCHEMA).parquet(table_path(base, "landing_lines"))
