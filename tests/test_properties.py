"""Properties over the test tables: breakdowns add up, cleaning is stable,
approximations stay within their bounds and results do not depend on
partitioning."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from strata.operators import audits, cleaning, kpis, modeling, stats
from strata.plans import queries as q
from strata.sources import feeds
from tests.conftest import normalized

SCALES = ["sf0.001", "odd"]


@pytest.fixture(params=SCALES)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def total(df, col):
    return df.agg(F.sum(col).alias("s")).first().s or 0.0


def test_breakdowns_add_up_to_the_total(spark, base):
    fact, dim = q.strict_fact(spark, base), q.strict_dim(spark, base)
    t = kpis.sales_totals(fact).first()
    revenue = t[1]
    for part in (kpis.daily_volume_revenue(fact), kpis.monthly_revenue(fact), kpis.product_performance(fact)):
        assert total(part, "total_revenue") == pytest.approx(revenue, rel=1e-12)
    known = kpis.revenue_by_country(fact, dim, keep_unknown=True)
    assert total(known, "total_revenue") == pytest.approx(revenue, rel=1e-12)
    assert total(kpis.daily_volume_revenue(fact), "total_purchases") == t[0]


def test_histogram_counts_every_amount(spark, base):
    fact = q.strict_fact(spark, base)
    assert total(stats.amount_histogram(fact), "n") == fact.where(F.col("montant").isNotNull()).count()


def test_shares_sum_to_one_hundred(spark, base):
    fact, dim = q.strict_fact(spark, base), q.strict_dim(spark, base)
    assert total(kpis.country_revenue_share(kpis.revenue_by_country(fact, dim)), "share_pct") == pytest.approx(100)
    assert total(kpis.product_purchase_share(kpis.product_performance(fact)), "share_pct") == pytest.approx(100)


def test_dimension_keys_are_unique(spark, base):
    dim = q.dim_client(spark, base)
    assert dim.count() == dim.select("id_client").distinct().count()
    lenient = q.clean_clients_lenient(spark, base)
    assert lenient.count() == lenient.select("id_client").distinct().count()


def test_cleaning_is_idempotent(spark, base):
    once = cleaning.clean_purchases_lenient(feeds.purchase_feed(spark, base))
    twice = cleaning.clean_purchases_lenient(once)
    assert normalized(once.collect()) == normalized(twice.collect())
    strict = cleaning.clean_purchases_strict(feeds.purchase_feed(spark, base))
    assert normalized(cleaning.clean_purchases_strict(strict).collect()) == normalized(strict.collect())


def test_results_do_not_depend_on_partitioning(spark, base):
    feed = feeds.purchase_feed(spark, base)
    a = modeling_kpi(feed.repartition(1))
    b = modeling_kpi(feed.repartition(13, "produit"))
    assert a == b


def modeling_kpi(feed):
    fact = modeling.fact_purchases(cleaning.clean_purchases_strict(feed))
    return normalized(kpis.daily_volume_revenue(fact).collect()) + normalized(stats.amount_summary_stats(fact).collect())


def test_profile_gap_does_not_depend_on_partitioning(spark, base):
    feed = feeds.purchase_feed(spark, base)

    def gap(f):
        return normalized(
            kpis.lenient_strict_gap(cleaning.clean_purchases_lenient(f), cleaning.clean_purchases_strict(f)).collect()
        )

    assert gap(feed.repartition(1)) == gap(feed.repartition(13, "line_no"))


def test_country_changes_do_not_depend_on_partitioning(spark, base):
    clients = feeds.client_feed(spark, base)
    a = audits.client_country_changes(clients.repartition(1))
    b = audits.client_country_changes(clients.repartition(11, "pays"))
    assert normalized(a.collect()) == normalized(b.collect())


def test_approximate_median_and_deciles_are_within_the_rank_bound(spark, base):
    fact = q.strict_fact(spark, base)
    amounts = sorted(r.montant for r in fact.select("montant").where("montant IS NOT NULL").collect())
    n = len(amounts)
    slack = n // 1000 + 1  # rank error of percentile_approx at accuracy 10000, with room

    def rank_window(value):
        lo = sum(1 for a in amounts if a < value)
        hi = sum(1 for a in amounts if a <= value)
        return lo, hi

    est = stats.approx_amount_median(fact).first().median_estimate
    lo, hi = rank_window(est)
    assert lo - slack <= n * 0.5 <= hi + slack
    for r in stats.approx_amount_quantiles(fact).collect():
        lo, hi = rank_window(r.value)
        assert lo - slack <= n * r.q <= hi + slack


def test_profile_gap_balances_on_lines_both_profiles_keep(spark, base):
    gap = q.lenient_strict_gap(spark, base)
    t = gap.agg(*[F.sum(c).alias(c) for c in gap.columns if c != "month"]).first()
    # Both sides reduce to the lines both profiles keep, one copy each.
    assert t.lenient_purchases - t.lenient_only_purchases == t.strict_purchases - t.strict_only_purchases
    assert t.lenient_revenue - t.lenient_only_revenue == pytest.approx(t.strict_revenue - t.strict_only_revenue)
    lenient = cleaning.clean_purchases_lenient(feeds.purchase_feed(spark, base))
    strict = cleaning.clean_purchases_strict(feeds.purchase_feed(spark, base))
    assert (t.lenient_purchases, t.strict_purchases) == (lenient.count(), strict.count())


def test_product_weekdays_add_up_to_product_months(spark, base):
    by_day = q.product_weekday_revenue(spark, base).groupBy("produit").agg(F.sum("purchases").alias("n"))
    by_month = q.product_client_reach(spark, base).groupBy("produit").agg(F.sum("purchases").alias("n"))
    assert normalized(by_day.collect()) == normalized(by_month.collect())
