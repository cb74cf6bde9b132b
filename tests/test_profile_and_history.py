"""Hand-built cases for the product weekday pattern, the per-country growth,
the lenient/strict gap and client country changes.

All rows are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.functions.money import money, to_double
from strata.operators import audits, cleaning, kpis, modeling
from strata.sources.feeds import CLIENT_FEED_SCHEMA
from tests import fixtures


def _strict_fact(spark, rows=fixtures.GOLDEN_PURCHASES):
    return modeling.fact_purchases(cleaning.clean_purchases_strict(fixtures.purchase_feed(spark, rows)))


def _strict_dim(spark):
    return modeling.dim_client(cleaning.clean_clients_strict(fixtures.client_feed(spark)))


def test_weekday_numbers_run_monday_to_sunday(spark):
    # 2025-01-06 is a Monday, 2025-01-12 the Sunday of the same week.
    rows = [(i, 1, f"2025-01-{6 + i:02d}", "1.00", "Mouse") for i in range(7)]
    got = {(r.weekday, r.weekday_name) for r in kpis.product_weekday_revenue(_strict_fact(spark, rows)).collect()}
    names = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday", "Sunday"]
    assert got == {(i + 1, n) for i, n in enumerate(names)}


def test_weekday_revenue_adds_up_to_product_revenue(spark):
    fact = _strict_fact(spark)
    by_day = kpis.product_weekday_revenue(fact).groupBy("produit").agg(
        F.sum("purchases").alias("p"), to_double(F.sum(money(F.col("revenue")))).alias("r")
    )
    products = kpis.product_performance(fact)
    got = {(r.produit, r.p, r.r) for r in by_day.collect()}
    assert got == {(r.produit, r.total_purchases, r.total_revenue) for r in products.collect()}


def test_country_growth_compares_with_the_previous_month_of_that_country(spark):
    got = {(r.pays, r.month): (r.total_revenue, r.growth_rate) for r in kpis.country_month_growth(_strict_fact(spark), _strict_dim(spark)).collect()}
    # Client 1 (France): 100 in December, 50 in January, 300 in March.
    assert got[("France", "2024-12")] == (100.0, None)
    assert got[("France", "2025-01")] == (50.0, -50.0)
    assert got[("France", "2025-03")] == (300.0, 500.0)
    # Client 99 is missing from the dimension: its purchase is in no country.
    assert all(p is not None for p, _ in got)


def test_gap_splits_copies_refunds_and_dropped_amounts(spark):
    rows = [
        (1, 1, "2025-01-02", "10.00", "Mouse"),  # kept by both
        (2, 1, "2025-01-03", "-4.00", "Mouse"),  # refund: strict only
        (3, 1, "2025-02-01", "NaN", "Mouse"),  # missing amount: neither
        (4, 1, "2025-01-02", "10.00", "Mouse"),
        (4, 1, "2025-01-02", "10.00", "Mouse"),  # same key twice: strict keeps one line
        (5, None, "2025-02-03", "7.50", "Mouse"),  # no client: lenient only
    ]
    feed = fixtures.purchase_feed(spark, rows)
    # A copy of line 2 (the same file and line number), as repeated loads produce.
    feed = feed.unionByName(feed.where(F.col("line_no") == 2))
    got = {r.month: r for r in kpis.lenient_strict_gap(cleaning.clean_purchases_lenient(feed), cleaning.clean_purchases_strict(feed)).collect()}
    jan, feb = got["2025-01"], got["2025-02"]
    assert (jan.lenient_purchases, jan.lenient_revenue) == (4, 40.0)
    assert (jan.strict_purchases, jan.strict_revenue) == (3, 16.0)
    # The extra copy of line 2 and the second line of purchase 4.
    assert (jan.lenient_only_purchases, jan.lenient_only_revenue) == (2, 20.0)
    assert (jan.strict_only_purchases, jan.strict_only_revenue) == (1, -4.0)
    assert (feb.lenient_purchases, feb.strict_purchases, feb.lenient_only_revenue) == (1, 0, 7.5)


def test_country_changes_follow_the_last_line_of_each_file(spark):
    def one_file(rows, day):
        return fixtures.feed(spark, rows, CLIENT_FEED_SCHEMA, f"sources/clients/{day}/clients_000.csv")

    a = ("Ann", "ann@example.com", "2023-01-01")
    feed = (
        one_file([(1, *a, "France"), (2, *a, "Spain"), (None, *a, "Italy")], "2025-01-01")
        .unionByName(one_file([(1, *a, "Germany"), (1, *a, "Belgium"), (2, *a, "NA")], "2025-02-01"))
        .unionByName(one_file([(1, *a, "Belgium"), (2, *a, "Spain"), (3, *a, "Peru")], "2025-03-01"))
    )
    feed = feed.unionByName(one_file([(1, *a, "belgium "), (2, *a, "  "), (3, *a, "Chile")], "2025-04-01"))
    got = sorted((r.id_client, r.previous_pays, r.pays, r.file[16:26]) for r in audits.client_country_changes(feed).collect())
    # Client 1 ends February in Belgium; client 2's 'NA' and blank are missing
    # values, not moves; 'belgium ' is Belgium spelt differently.
    assert got == [(1, "France", "Belgium", "2025-02-01"), (3, "Peru", "Chile", "2025-04-01")]



def test_reach_counts_each_buyer_once_per_product_and_month(spark):
    rows = [
        (1, 1, "2025-01-02", "10.00", "Mouse"),
        (2, 1, "2025-01-09", "10.00", "Mouse"),
        (3, 2, "2025-01-10", "5.00", "Mouse"),
        (4, 1, "2025-02-01", "10.00", "Mouse"),
    ]
    got = {(r.produit, r.month): (r.buyers, r.purchases, r.revenue, r.purchases_per_buyer) for r in kpis.product_client_reach(_strict_fact(spark, rows)).collect()}
    assert got == {("Mouse", "2025-01"): (2, 3, 25.0, 1.5), ("Mouse", "2025-02"): (1, 1, 10.0, 1.0)}


def test_file_report_deals_lines_out_to_tasks(spark):
    """A line loaded twice counts twice among the rows and once among the lines."""
    purchases = fixtures.purchase_feed(spark, [(k, 1, "2025-01-06", "-1.00", "Mouse") for k in range(20)])
    twice = purchases.union(purchases)
    for rows_per_task in (3, 500_000):
        got = audits.file_quality_report(twice, fixtures.client_feed(spark), rows_per_task).collect()
        assert sum(r.rows for r in got) == sum(r.negative_amounts for r in got) == 40
        assert sum(r.lines for r in got) == 20
