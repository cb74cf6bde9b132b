"""Single edge cases of the cleaning profiles, statistics and growth."""

from __future__ import annotations

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from strata.functions.labels import format_money
from strata.operators import cleaning, kpis, modeling, stats
from tests import fixtures

ROW = (1, 1, "2025-01-02", "10.00", "Mouse")


def strict_fact(spark, rows):
    return modeling.fact_purchases(cleaning.clean_purchases_strict(fixtures.purchase_feed(spark, rows)))


def text_feed(spark, rows):
    """A purchase feed whose ids are still text, as in bronze."""
    schema = "id_achat string, id_client string, date_achat string, montant string, produit string, source_file string, line_no bigint"
    return fixtures.feed(spark, rows, schema, fixtures.PURCHASE_FILE)


@pytest.mark.parametrize("bad", [(1, 1, "2025-01-02", "abc", "Mouse"), (1, 1, "2025-02-30", "10.00", "Mouse")])
def test_strict_cleaning_raises_on_text_that_does_not_parse(spark, bad):
    with pytest.raises(Exception, match="strict cleaning cannot type"):
        cleaning.clean_purchases_strict(fixtures.purchase_feed(spark, [ROW, bad])).collect()


def test_nan_and_infinite_amounts_are_dropped_by_both_profiles(spark):
    rows = [ROW, (2, 1, "2025-01-02", "NaN", "Mouse"), (3, 1, "2025-01-02", "inf", "Mouse"), (4, 1, "2025-01-02", "1e400", "Mouse")]
    # 'NaN' is a missing-value word; 'inf' is not a decimal number and would
    # raise, so the strict profile sees only the words and the overflow.
    strict = cleaning.clean_purchases_strict(fixtures.purchase_feed(spark, [rows[0], rows[1], rows[3]]))
    assert [r.id_achat for r in strict.collect()] == [1]
    lenient = cleaning.clean_purchases_lenient(fixtures.purchase_feed(spark, rows))
    assert [r.id_achat for r in lenient.collect()] == [1]


def test_lenient_keeps_an_impossible_date_as_null(spark):
    got = cleaning.clean_purchases_lenient(fixtures.purchase_feed(spark, [(1, 1, "2025-02-30", "10.00", "Mouse")])).first()
    assert got.date_achat is None and got.montant == 10.0


def test_time_of_day_collapses_in_strict_and_not_in_lenient(spark):
    rows = [(1, 1, "2025-01-02 08:00:00", "10.00", "Mouse"), (1, 1, "2025-01-02 17:30:00", "10.00", "Phone")]
    strict = cleaning.clean_purchases_strict(fixtures.purchase_feed(spark, rows)).collect()
    assert [(r.date_achat, r.produit) for r in strict] == [(dt.date(2025, 1, 2), "Mouse")]
    lenient = cleaning.clean_purchases_lenient(fixtures.purchase_feed(spark, rows)).collect()
    assert sorted(r.date_achat.hour for r in lenient) == [8, 17]


def test_text_ids_written_as_decimals_truncate(spark):
    rows = [("1.0", "7.9", "2025-01-02", "10.00", "Mouse"), ("3000000000", "2", "2025-01-03", "5", "Mouse")]
    got = sorted((r.id_achat, r.id_client) for r in cleaning.clean_purchases_strict(text_feed(spark, rows)).collect())
    assert got == [(1, 7), (3000000000, 2)]
    lenient = sorted(r.id_achat for r in cleaning.clean_purchases_lenient(text_feed(spark, rows)).collect())
    assert lenient == [1, 3000000000]


def test_strict_growth_is_infinite_after_a_zero_month(spark):
    rows = [(1, 1, "2025-01-02", "0.00", "Mouse"), (2, 1, "2025-02-02", "25.00", "Mouse"), (3, 1, "2025-03-02", "0.00", "Mouse"),
            (4, 1, "2025-04-02", "0.00", "Mouse")]
    got = [r.growth_rate for r in kpis.monthly_revenue_growth(strict_fact(spark, rows)).orderBy("month").collect()]
    assert got[0] is None and math.isinf(got[1]) and got[1] > 0 and got[2] == -100.0 and got[3] is None


def test_lenient_growth_is_null_after_a_zero_month(spark):
    rows = [(1, 1, "2025-01-02", "0.00", "Mouse"), (2, 1, "2025-02-02", "25.00", "Mouse")]
    p = cleaning.clean_purchases_lenient(fixtures.purchase_feed(spark, rows))
    c = cleaning.clean_clients_lenient(fixtures.client_feed(spark, [(1, "A", "a@example.com", "2024-01-01", "France")]))
    assert [r.croissance_ca_pct for r in kpis.country_month_kpi(p, c).orderBy("mois").collect()] == [None, None]


def test_one_purchase_has_no_standard_deviation(spark):
    s = stats.amount_summary_stats(strict_fact(spark, [ROW])).first()
    assert (s.avg_purchase_value, s.median_purchase_value, s.std_purchase_value) == (10.0, 10.0, None)


def test_even_count_median_averages_the_middle_pair(spark):
    rows = [(i, 1, "2025-01-02", a, "Mouse") for i, a in enumerate(["1", "2", "3", "10"], start=1)]
    assert stats.amount_summary_stats(strict_fact(spark, rows)).first().median_purchase_value == 2.5


def test_empty_fact_totals_are_zero(spark):
    t = kpis.sales_totals(strict_fact(spark, [])).first()
    assert (t[0], t[1]) == (0, 0.0)


def test_histogram_with_one_distinct_amount_uses_the_first_bin(spark):
    rows = [(i, 1, "2025-01-02", "5.00", "Mouse") for i in range(1, 4)]
    got = [(r.bin, r.n) for r in stats.amount_histogram(strict_fact(spark, rows)).collect()]
    assert got == [(1, 3)]


def test_histogram_edges_go_to_the_upper_bin_and_the_maximum_to_the_last(spark):
    rows = [(i, 1, "2025-01-02", a, "Mouse") for i, a in enumerate(["0", "0.1", "0.3", "1.0", "2"], start=1)]
    got = {r.bin: r.n for r in stats.amount_histogram(strict_fact(spark, rows), bins=20).collect()}
    # Width 0.1: 0.1 is the lower edge of bin 2, 0.3 of bin 4, 1.0 of bin 11.
    assert got == {1: 1, 2: 1, 4: 1, 11: 1, 20: 1}


def test_money_format_has_no_thousands_separator(spark):
    got = spark.range(1).select(format_money(F.lit(12345.678)).alias("s")).first().s
    assert got == "12345.68 €"
