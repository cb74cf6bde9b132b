"""Small hand-made feeds for golden and edge-case tests.

The rows are made up for the tests. Each feed row carries the file it came
from and its line number, as the raw tables do; an empty field is NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.feeds import CLIENT_FEED_SCHEMA, PURCHASE_FEED_SCHEMA

CLIENT_FILE = "sources/clients/2025-01-01/clients_000.csv"
PURCHASE_FILE = "sources/purchases/2025-03-20/purchases_000.csv"

# id_client, nom, email, date_inscription, pays
GOLDEN_CLIENTS = [
    (1, "Alice Martin", "alice@example.com", "2023-01-15", "France"),
    (2, "Bob Weber", " BOB@Example.COM ", "2023-02-20", "Germany"),
    (3, None, "carla@example.com", "2023-03-05", "Spain"),
    (1, "Alice Martin", "alice@example.com", "2023-01-15", "France"),
    (2, "Bob Weber", "bob.w@example.com", "2023-06-01", "Italy"),
    (4, "Dana Roy", "dana@example.com", "2023-04-10", None),
    (5, "Élie, Jr.", "elie@example.com", "2023-05-25", "Canada"),
    (6, "Femi Ade", "femi@example.com", "2023-07-07", "NA"),
]

# id_achat, id_client, date_achat, montant, produit
GOLDEN_PURCHASES = [
    (1, 1, "2024-12-30", "100.00", "Laptop"),
    (2, 1, "2025-01-02", "50.00", "Mouse"),
    (3, 2, "2025-01-02", "200.00", "Phone"),
    (3, 2, "2025-01-02", "200.00", "Tablet"),
    (4, 2, "2025-01-05", "-20.00", "Phone"),
    (5, 3, "2025-01-06", "80.00", "Mouse"),
    (6, 1, "2025-03-10", "300.00", "Laptop"),
    (7, 99, "2025-03-10", "40.00", "Charger"),
    (8, 4, "2025-03-11", "60.00", "Webcam"),
    (9, 1, "2025-03-12", None, "Mouse"),
    (10, 5, "2025-01-20", "0.00", "Charger"),
    (11, 5, "2025-03-15", "25.00", None),
]


def feed(spark: SparkSession, rows, schema: str, source_file: str, first_line: int = 2) -> DataFrame:
    """Rows of one file, numbered from ``first_line`` (line 1 is the header)."""
    return spark.createDataFrame(
        [(*r, source_file, first_line + i) for i, r in enumerate(rows)], schema
    )


def client_feed(spark: SparkSession, rows=GOLDEN_CLIENTS, source_file: str = CLIENT_FILE) -> DataFrame:
    return feed(spark, rows, CLIENT_FEED_SCHEMA, source_file)


def purchase_feed(spark: SparkSession, rows=GOLDEN_PURCHASES, source_file: str = PURCHASE_FILE) -> DataFrame:
    return feed(spark, rows, PURCHASE_FEED_SCHEMA, source_file)
