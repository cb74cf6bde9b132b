"""Strict refreshes: stops between writes, late files, untouched months. All rows are made up."""

from __future__ import annotations

import os

import pytest

from strata.operators import stats
from strata.plans import incremental, jobs, queries, refresh, reports
from strata.sources import feeds
from strata.sources.layers import Warehouse

CLIENTS = [(k, f"Client {k}", f"{k}@x.fr", "2024-05-01", ("France", "Italy")[k % 2], "sources/clients/2026-06-01/c.csv", k + 2) for k in range(6)]
PURCHASES = [
    (k, k % 6, f"2026-0{1 + k % 5}-10", f"{k}.50", "Phone", f"sources/purchases/2026-06-0{1 + k % 3}/p.csv", k) for k in range(30)
]
LANDED = {
    "landing/clients/2026-06-20/c.csv": [
        "id_client,nom,email,date_inscription,pays",
        "9.0,Nine,9@x.fr,2026-06-01,Spain",
        "10,Ten,10@x.fr,2026-02-30,Spain",
        "C-11,Eleven,11@x.fr,2026-06-01,Spain",
        "12,NA,12@x.fr,2026-06-01,Spain",
    ],
    "landing/purchases/2026-06-20/p.csv": [
        "id_client,id_achat,date_achat,montant,produit",
        " 9 ,900,2026-06-19 10:00:00,1e2,Lamp",
        "9,901,2026-06-19,abc,Lamp",
        "9,902,2026-06-19,5,Lamp,extra",
        "0,0,2026-01-10,0.50,Other name",
    ],
}


def tables(spark, landed=True):
    lines = [(f, k, text) for f, rows in LANDED.items() for k, text in enumerate(rows, 1)] if landed else []
    return (
        spark.createDataFrame(CLIENTS, feeds.CLIENT_FEED_SCHEMA),
        spark.createDataFrame(PURCHASES, feeds.PURCHASE_FEED_SCHEMA),
        spark.createDataFrame(lines, feeds.LANDING_LINES_SCHEMA),
    )


def kpis(spark, wh):
    return sorted(map(tuple, reports.kpi_bundle(wh.read_parquet(spark, "gold", "fact_purchases"), wh.read_parquet(spark, "gold", "dim_client")).collect()), key=repr)


def test_a_stop_leaves_the_old_version_whole(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    assert refresh.published(spark, root) is None
    old = kpis(spark, refresh.refresh_strict(spark, *tables(spark, landed=False), root))
    write, csv, commit = Warehouse.write_parquet, jobs.write_csv, incremental.Ledger.commit

    for stop in (0, 2, 4, 7, 11):
        done = []

        def counted(f):
            def step(*args, **more):
                if len(done) == stop:
                    raise KeyboardInterrupt
                done.append(f)
                return f(*args, **more)

            return step

        monkeypatch.setattr(Warehouse, "write_parquet", counted(write))
        monkeypatch.setattr(jobs, "write_csv", counted(csv))
        monkeypatch.setattr(incremental.Ledger, "commit", counted(commit))
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_strict(spark, *tables(spark), root)
        monkeypatch.undo()
        assert kpis(spark, refresh.published(spark, root)) == old

    wh = refresh.refresh_strict(spark, *tables(spark), root)
    new = kpis(spark, wh)
    assert {(k, key, m): v for k, key, m, v in new}["revenue_country", "Spain", "total_revenue"] == 100.0
    assert len(new) > len(old)
    bad = {(r.kind, r.line_no): r.reason for r in wh.read_parquet(spark, "quarantine", "lines").collect()}
    assert bad == {
        ("clients", 3): "date_inscription",
        ("clients", 4): "id_client",
        ("clients", 5): "nom",
        ("purchases", 3): "montant",
        ("purchases", 4): "field_count",
    }
    assert refresh.refresh_strict(spark, *tables(spark), root).root == wh.root
    at_once = refresh.refresh_strict(spark, *tables(spark), f"{root}/other")
    assert kpis(spark, at_once) == new
    kept = wh.read_parquet(spark, "gold", "fact_purchases").where("id_achat = 0").collect()
    assert [r.produit for r in kept] == ["Other name"]  # 'landing/' comes before 'sources/'


def files(root):
    return {os.path.join(d, f): os.stat(os.path.join(d, f)).st_mtime_ns for d, _, names in os.walk(f"{root}/fact") for f in names if f.startswith("part-")}


def test_only_months_with_new_rows_are_rewritten(spark, tmp_path, monkeypatch):
    root, rows = str(tmp_path), list(PURCHASES)
    feed = lambda: spark.createDataFrame(rows, feeds.PURCHASE_FEED_SCHEMA)
    first = {r.month: r for r in refresh.refresh_fact_months(spark, feed(), root).collect()}
    assert sorted(first) == [f"2026-0{m}" for m in range(1, 6)] and all(r.rewritten and r.rows_before == 0 for r in first.values())
    before = files(root)

    rows += [(100, 1, "2026-02-03", "7", "Late", "sources/purchases/2026-07-01/p.csv", 2), (100, 1, "2026-07-01", "8", "New", "sources/purchases/2026-07-01/p.csv", 3)]
    rows += [(*PURCHASES[7][:5], "sources/purchases/2026-07-01/p.csv", 4), (101, 1, "NA", "8", "x", "sources/purchases/2026-07-01/p.csv", 5)]
    with monkeypatch.context() as m:
        m.setattr(refresh.Ledger, "commit", lambda *_: (_ for _ in ()).throw(KeyboardInterrupt))
        with pytest.raises(KeyboardInterrupt):
            refresh.refresh_fact_months(spark, feed(), root)  # stops after the months are written
    got = {r.month: tuple(r)[1:] for r in refresh.refresh_fact_months(spark, feed(), root).collect()}
    assert got["2026-02"] == (6, 84.0, 7, 91.0, True)
    assert got["2026-07"] == (0, 0.0, 1, 8.0, True)
    assert {m for m, r in got.items() if r[4]} == {"2026-02", "2026-07"}
    after = files(root)
    same = {f for f in before if "month=2026-02" not in f}
    assert same and all(after[f] == before[f] for f in same)
    assert {r.month: tuple(r)[1:] for r in refresh.refresh_fact_months(spark, feed(), root).collect()} == got and files(root) == after
    assert spark.read.parquet(f"{root}/fact").count() == 32


def test_an_earlier_file_that_comes_late_wins_its_month(spark, tmp_path):
    rows = [(1, 1, "2026-01-05", "5", "B", "sources/purchases/2026-02-02/p.csv", 2), (2, 1, "2026-03-05", "5", "C", "sources/purchases/2026-02-02/p.csv", 3)]
    refresh.refresh_fact_months(spark, spark.createDataFrame(rows, feeds.PURCHASE_FEED_SCHEMA), str(tmp_path))
    rows.append((1, 1, "2026-01-05", "5", "A", "sources/purchases/2026-02-01/p.csv", 2))
    got = refresh.refresh_fact_months(spark, spark.createDataFrame(rows, feeds.PURCHASE_FEED_SCHEMA), str(tmp_path)).collect()
    assert {r.month: r.rewritten for r in got} == {"2026-01": True, "2026-03": False}
    assert [r.produit for r in spark.read.parquet(f"{tmp_path}/fact").orderBy("id_achat").collect()] == ["A", "C"]


def test_strict_refresh_reports_the_stored_kpis(spark, sf0001, monkeypatch):
    """Every KPI is computed once, when it is stored."""
    runs, own = [], stats.amount_summary_stats
    monkeypatch.setattr(stats, "amount_summary_stats", lambda fact: runs.append(1) or own(fact))
    report = queries.strict_refresh_job(spark, sf0001)
    assert {r.kpi for r in report.select("kpi").distinct().collect()} == {"volume_revenue", "revenue_country", "monthly_growth", "stats"}
    assert len(runs) == 1


def test_landed_lines_are_parsed_once(spark):
    good, bad = refresh.accepted_lines(tables(spark)[2])
    for result in (*good.values(), bad):  # matching fields with their header takes a join
        assert "Join" not in result._jdf.queryExecution().executedPlan().toString()
    assert bad.columns == ["file_path", "line_no", "kind", "reason", "line"]
    text = {(f, k): line for f, rows in LANDED.items() for k, line in enumerate(rows, 1)}
    rejected = {(r.file_path, r.line_no): r.line for r in bad.collect()}
    assert len(rejected) == 5 and rejected.items() <= text.items()
    assert [(r.id_achat, r.montant) for r in good["purchases"].orderBy("id_achat").collect()] == [(0, "0.5"), (900, "100.0")]


def test_months_are_summed_from_exact_days(spark, tmp_path, monkeypatch):
    read, own = [], jobs.kpis.monthly_revenue_growth
    monkeypatch.setattr(jobs.kpis, "monthly_revenue_growth", lambda rows: read.append(rows.count()) or own(rows))
    odd = [(50 + k, 1, f"2026-01-{1 + k % 2}1", amount, "x", "sources/purchases/2026-06-09/p.csv", k) for k, amount in enumerate(["0.1", "-0.3", "0.00000001", "123456789012345", "NA", "0.1"])]
    purchases = spark.createDataFrame([*PURCHASES, *odd, (90, 1, None, "1", "x", "sources/purchases/2026-06-09/p.csv", 9)], feeds.PURCHASE_FEED_SCHEMA)
    wh = refresh.refresh_strict(spark, tables(spark)[0], purchases, tables(spark, landed=False)[2], str(tmp_path))
    assert read == [7]  # days
    fact = wh.read_parquet(spark, "gold", "fact_purchases")
    stored = wh.read_parquet(spark, "gold", "kpi_monthly_growth")
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, own(fact).collect()))
    assert stored.schema == own(fact).schema
