"""Landed CSV lines into bronze, header checks, the manifest and the CSV dialect."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators import validation
from strata.sources import landing
from strata.sources.csv import read_csv, write_csv
from strata.sources.feeds import LANDING_LINES_SCHEMA

BOM = "\ufeff"

# Made-up landed files: a reordered header with an extra column, a BOM, CRLF
# line ends, quoted commas and quotes, a blank line and a short line.
LINES = [
    ("landing/purchases/2025-04-01/p.csv", 1, BOM + "id_client,id_achat,date_achat,montant,produit,canal\r"),
    ("landing/purchases/2025-04-01/p.csv", 2, '7,70,2025-03-30,"1,5","Phone ""X""",web\r'),
    ("landing/purchases/2025-04-01/p.csv", 3, "\r"),
    ("landing/purchases/2025-04-01/p.csv", 4, "8,80,2025-03-31,abc,Mouse,shop\r"),
    ("landing/purchases/2025-04-01/p.csv", 5, "9,90,2025-03-31\r"),
    ("landing/clients/2025-04-01/c.csv", 1, "id_client,nom,email,date_inscription"),
    ("landing/clients/2025-04-01/c.csv", 2, '7,"Roy, Dana", dana@example.com ,2024-01-01'),
    ("landing/notes/readme.txt", 1, "not a table"),
]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, LANDING_LINES_SCHEMA)


def test_bronze_matches_fields_by_header_name(lines):
    rows = {r.line_no: r for r in landing.bronze_table(lines, "purchases").collect()}
    assert sorted(rows) == [2, 4, 5]
    r = rows[2]
    assert (r.id_achat, r.id_client, r.montant, r.produit, r.canal) == ("70", "7", "1,5", 'Phone "X"', "web")
    assert rows[5].montant is None and rows[5].produit is None


def test_bronze_clients_keep_padding_and_missing_columns_are_null(lines):
    r = landing.bronze_table(lines, "clients").first()
    assert (r.id_client, r.nom, r.email, r.date_inscription, r.pays) == ("7", "Roy, Dana", " dana@example.com ", "2024-01-01", None)


def test_header_check_flags_each_file(lines):
    got = {r.file_path: r for r in landing.header_check(lines).collect()}
    p = got["landing/purchases/2025-04-01/p.csv"]
    assert (p.missing_columns, p.extra_columns, p.reordered, p.has_bom, p.crlf, p.loadable) == ([], ["canal"], True, True, True, True)
    c = got["landing/clients/2025-04-01/c.csv"]
    assert (c.missing_columns, c.loadable, c.has_bom, c.crlf) == (["pays"], False, False, False)


def test_manifest_counts_lines_and_bytes(lines):
    got = {r.file_path: (r.kind, r.lines, r.bytes) for r in landing.manifest(lines).collect()}
    text = "\n".join(l for f, _, l in LINES if f == "landing/clients/2025-04-01/c.csv")
    assert got["landing/clients/2025-04-01/c.csv"] == ("clients", 2, len(text.encode("utf-8")))


def test_missing_csv_files_raise(spark, lines):
    with pytest.raises(FileNotFoundError):
        landing.require_csv_files(lines.where("file_path LIKE '%.txt'"))
    landing.require_csv_files(lines, "purchases")


def test_validation_quarantines_with_the_first_failing_check(lines):
    checked = validation.validate_landed_purchases(landing.bronze_table(lines, "purchases", keep_shape=True))
    got = {r.line_no: (r.status, r.reason) for r in checked.collect()}
    assert got == {2: ("quarantined", "montant"), 4: ("quarantined", "montant"), 5: ("quarantined", "field_count")}


def test_csv_round_trip_keeps_text_byte_for_byte(spark, tmp_path):
    # Made-up client rows with padding, tabs, quotes, commas, accents and a long value.
    rows = [
        (1, "  Ana  ", "\tana@example.com", dt.date(2024, 1, 2), "France"),
        (2, 'Le "Chef", Jr.', "chef@example.com ", dt.date(2024, 2, 29), "Côte d'Ivoire"),
        (3, "x" * 5000, "long@example.com", dt.date(1999, 12, 31), "Zürich, CH"),
        (4, "line\nbreak", "nl@example.com", dt.date(2024, 3, 1), ""),
    ]
    schema = "id_client bigint, nom string, email string, date_inscription date, pays string"
    df = spark.createDataFrame(rows, schema)
    path = str(tmp_path / "clients_clean")
    write_csv(df, path)
    write_csv(df, path)
    back = read_csv(spark, path, schema)
    got = sorted(tuple(r) for r in back.collect())
    # An empty string and NULL share one spelling in CSV; the rest is exact.
    assert got[:3] == sorted(rows)[:3] and got[3][:4] == rows[3][:4]
    assert back.count() == 4


def test_csv_read_rejects_a_header_with_other_columns(spark, tmp_path):
    path = str(tmp_path / "other")
    write_csv(spark.createDataFrame([(1, "a")], "x bigint, y string"), path)
    with pytest.raises(Exception):
        read_csv(spark, path, "id_client bigint, nom string").collect()
