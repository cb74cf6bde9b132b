"""Reports exported in key order; the rows of the first test are made up."""

from __future__ import annotations

import glob

from strata.plans import exports, queries


def test_lines_stand_in_code_point_order_over_several_files(spark, tmp_path):
    keys = ["b", "B", "é", "z", "a,b", 'a"b', "a", "Z", " a", "\U0001f600", "ﬀ", "aa", "10", "9"]
    report = spark.createDataFrame([(k, float("inf") if k == "b" else None, n) for n, k in enumerate(keys)], "k string, growth double, n long")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        for _ in range(2):
            exports.export_sorted(report, "k", str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
    assert len(glob.glob(f"{tmp_path}/out/part-*.csv")) > 3
    got = exports.read_in_order(spark, str(tmp_path / "out"), report.schema).orderBy("position").collect()
    assert [(r.position, r.k, r.n) for r in got] == [(i, k, keys.index(k)) for i, k in enumerate(sorted(keys), 1)]
    assert {r.k: r.growth for r in got}["b"] == float("inf")


def test_exported_reports_hold_the_kpis(spark, sf0001):
    got = queries.sorted_report_export_job(spark, sf0001).orderBy("report", "position").collect()
    for name, query, key in (
        ("kpi_volume_revenue", queries.daily_volume_revenue, "day"),
        ("kpi_revenue_country", queries.revenue_by_country, "pays"),
        ("kpi_monthly_growth", queries.monthly_revenue_growth, "month"),
        ("product_performance", queries.product_performance, "produit"),
    ):
        want = sorted((str(r[key]), r["total_revenue"]) for r in query(spark, sf0001).collect())
        lines = [r for r in got if r.report == name]
        assert [(r.key, r.total_revenue) for r in lines] == want
        assert [r.position for r in lines] == [*range(1, len(want) + 1)]
