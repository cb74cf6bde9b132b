"""The golden fixture: both cleaning profiles, the star schema and the KPIs."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import cleaning, kpis, modeling, stats
from tests import fixtures

D = dt.date


@pytest.fixture(scope="module")
def star(spark):
    fact = modeling.fact_purchases(cleaning.clean_purchases_strict(fixtures.purchase_feed(spark)))
    dim = modeling.dim_client(cleaning.clean_clients_strict(fixtures.client_feed(spark)))
    return fact.cache(), dim.cache()


def _null_first(r):
    return tuple((False, 0) if x is None else (True, x) for x in r)


def rows(df, *cols):
    """Rows as tuples, sorted with NULL before any value."""
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=_null_first)


def approx(v, digits=6):
    return None if v is None else round(v, digits)


def test_strict_clients_keep_first_per_id_and_email(spark):
    got = cleaning.clean_clients_strict(fixtures.client_feed(spark))
    assert sorted(r.id_client for r in got.collect()) == [1, 2, 2, 5]


def test_dimension_keeps_first_row_per_client(star):
    _, dim = star
    assert rows(dim, "id_client", "email", "pays") == [
        (1, "alice@example.com", "France"),
        (2, " BOB@Example.COM ", "Germany"),
        (5, "elie@example.com", "Canada"),
    ]


def test_strict_purchases_collapse_rows_differing_only_in_product(star):
    fact, _ = star
    assert sorted(r.id_achat for r in fact.collect()) == [1, 2, 3, 4, 5, 6, 7, 8, 10]
    assert fact.where("id_achat = 3").first().produit == "Phone"


def test_totals_and_statistics(star):
    fact, _ = star
    t = kpis.sales_totals(fact).first()
    assert (t[0], t[1]) == (9, 810.0)
    s = stats.amount_summary_stats(fact).first()
    assert (s.avg_purchase_value, s.median_purchase_value) == (90.0, 60.0)
    assert approx(s.std_purchase_value) == 100.995049


def test_histogram_bins(star):
    fact, _ = star
    got = {r.bin: r.n for r in stats.amount_histogram(fact).collect()}
    assert got == {b: 1 for b in (1, 2, 4, 5, 6, 7, 8, 14, 20)}


def test_daily_volume_revenue(star):
    fact, _ = star
    got = rows(kpis.daily_volume_revenue(fact), "month", "week", "day", "total_purchases", "total_revenue")
    assert got == [
        ("2024-12", "2024-12-30/2025-01-05", D(2024, 12, 30), 1, 100.0),
        ("2025-01", "2024-12-30/2025-01-05", D(2025, 1, 2), 2, 250.0),
        ("2025-01", "2024-12-30/2025-01-05", D(2025, 1, 5), 1, -20.0),
        ("2025-01", "2025-01-06/2025-01-12", D(2025, 1, 6), 1, 80.0),
        ("2025-01", "2025-01-20/2025-01-26", D(2025, 1, 20), 1, 0.0),
        ("2025-03", "2025-03-10/2025-03-16", D(2025, 3, 10), 2, 340.0),
        ("2025-03", "2025-03-10/2025-03-16", D(2025, 3, 11), 1, 60.0),
    ]


def test_revenue_by_country_and_share(star):
    fact, dim = star
    share = kpis.country_revenue_share(kpis.revenue_by_country(fact, dim))
    got = [(r.pays, r.total_revenue, approx(r.share_pct)) for r in share.orderBy("pays").collect()]
    assert got == [("Canada", 0.0, 0.0), ("France", 450.0, 71.428571), ("Germany", 180.0, 28.571429)]


def test_monthly_growth_compares_with_previous_month_with_sales(star):
    fact, _ = star
    got = [(r.month, r.total_revenue, approx(r.growth_rate)) for r in kpis.monthly_revenue_growth(fact).orderBy("month").collect()]
    assert got == [("2024-12", 100.0, None), ("2025-01", 310.0, 210.0), ("2025-03", 400.0, 29.032258)]


def test_products_and_purchase_share(star):
    fact, _ = star
    share = kpis.product_purchase_share(kpis.product_performance(fact))
    got = [(r.produit, r.total_revenue, r.total_purchases, approx(r.share_pct)) for r in share.orderBy("produit").collect()]
    assert got == [
        ("Charger", 40.0, 2, 22.222222),
        ("Laptop", 400.0, 2, 22.222222),
        ("Mouse", 130.0, 2, 22.222222),
        ("Phone", 180.0, 2, 22.222222),
        ("Webcam", 60.0, 1, 11.111111),
    ]


def test_lenient_clients(spark):
    got = {r.id_client: r for r in cleaning.clean_clients_lenient(fixtures.client_feed(spark)).collect()}
    assert sorted(got) == [1, 2, 3, 4, 5, 6]
    assert got[3].nom == "Inconnu" and got[4].pays is None and got[6].pays == "NA"
    assert (got[2].email, got[2].pays) == ("bob@example.com", "Germany")


def test_lenient_purchases(spark):
    got = cleaning.clean_purchases_lenient(fixtures.purchase_feed(spark))
    assert sorted(r.id_achat for r in got.collect()) == [1, 2, 3, 3, 5, 6, 7, 8, 10, 11]


def test_country_month_kpi(spark):
    p = cleaning.clean_purchases_lenient(fixtures.purchase_feed(spark))
    c = cleaning.clean_clients_lenient(fixtures.client_feed(spark))
    got = rows(kpis.country_month_kpi(p, c), "pays", "mois", "total_ca", "nombre_achats", "panier_moyen", "croissance_ca_pct")
    assert got == [
        (None, "2025-03", 60.0, 1, 60.0, None),
        ("Canada", "2025-01", 0.0, 1, 0.0, None),
        ("Canada", "2025-03", 25.0, 1, 25.0, None),
        ("France", "2024-12", 100.0, 1, 100.0, None),
        ("France", "2025-01", 50.0, 1, 50.0, -50.0),
        ("France", "2025-03", 300.0, 1, 300.0, 500.0),
        ("Germany", "2025-01", 400.0, 2, 200.0, None),
        ("Spain", "2025-01", 80.0, 1, 80.0, None),
    ]
