"""Incremental and streaming jobs: stops, restarts and reruns give the same tables.

Each expected table is computed by brute force in Python from the same rows.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from strata.operators import cleaning, kpis, stats
from strata.plans import incremental
from strata.sources.feeds import CLIENT_FEED_SCHEMA, PURCHASE_FEED_SCHEMA
from strata.streaming import jobs as streams
from strata.streaming.state import GrowingTable, MergedTable

# Made-up deliveries over three months: corrections of earlier purchases, a copy
# of a line, NULL ids, unusable amounts and a purchase with no date.
PURCHASES = [
    (1, 10, "2025-01-03", "12.50", "Mouse", "sources/purchases/2025-01-05/purchases_000.csv", 2),
    (2, 11, "2025-01-04", "99.00", "Phone", "sources/purchases/2025-01-05/purchases_000.csv", 3),
    (2, 11, "2025-01-04", "99.00", "Phone", "sources/purchases/2025-01-05/purchases_000.csv", 3),
    (3, 12, "2025-01-20", "-5.00", "Laptop", "sources/purchases/2025-01-21/purchases_000.csv", 2),
    (None, 12, "2025-01-20", "7.00", "Laptop", "sources/purchases/2025-01-21/purchases_000.csv", 3),
    (1, 10, "2025-01-03", "15.00", "Mouse", "sources/purchases/2025-02-02/purchases_000.csv", 2),
    (4, 13, "2025-02-01", "NaN", "Webcam", "sources/purchases/2025-02-02/purchases_000.csv", 3),
    (5, 13, None, "30.00", "Webcam", "sources/purchases/2025-02-02/purchases_000.csv", 4),
    (2, 11, "2025-01-04", "89.00", "Tablet", "sources/purchases/2025-03-01/purchases_000.csv", 2),
    (6, 14, "2025-02-27", "1e3", "Charger", "sources/purchases/2025-03-01/purchases_000.csv", 3),
    (3, 12, "2025-01-20", "5.00", "Laptop", "sources/purchases/2025-03-01/purchases_001.csv", 2),
]

CLIENTS = [
    (10, "Ann", " ANN@Example.com", "2024-05-01", "France", "sources/clients/2025-01-01/clients_000.csv", 2),
    (11, None, "bo@example.com", "2024-06-01", "Spain", "sources/clients/2025-01-01/clients_000.csv", 3),
    (None, "Nobody", "x@example.com", "2024-06-01", "Spain", "sources/clients/2025-01-01/clients_000.csv", 4),
    (10, "Ann B", "ann@example.com ", "not a date", None, "sources/clients/2025-02-01/clients_000.csv", 2),
    (12, "Cy", "cy@example.com", "2024-07-01", "Italy", "sources/clients/2025-02-01/clients_000.csv", 3),
    (12, "Cy", "cy@example.com", "2024-07-01", "Italy", "sources/clients/2025-02-01/clients_000.csv", 3),
]


def _amount(text):
    try:
        v = float(text)
    except (TypeError, ValueError):
        return None
    return v if math.isfinite(v) and v >= 0 else None


def expected_purchase_upsert():
    """Last usable row per id_achat in file order, lenient typing."""
    best = {}
    for r in sorted(PURCHASES, key=lambda r: (r[5], r[6])):
        amount = _amount(r[3])
        if r[0] is None or amount is None:
            continue
        date = None if r[2] is None else dt.datetime.fromisoformat(r[2])
        best[r[0]] = (r[0], r[1], date, amount, r[4], r[5])
    return sorted(best.values())


def expected_client_upsert():
    best = {}
    for r in sorted(CLIENTS, key=lambda r: (r[5], r[6])):
        if r[0] is None:
            continue
        try:
            signup = dt.date.fromisoformat(r[3])
        except ValueError:
            signup = None
        best[r[0]] = (r[0], r[1] or "Inconnu", r[2].lower().strip(" "), signup, r[4], r[5])
    return sorted(best.values())


@pytest.fixture
def purchases(spark):
    return spark.createDataFrame(PURCHASES, PURCHASE_FEED_SCHEMA)


@pytest.fixture
def clients(spark):
    return spark.createDataFrame(CLIENTS, CLIENT_FEED_SCHEMA)


def _purchase_rows(df):
    return sorted(tuple(r) for r in df.select(*cleaning.PURCHASE_SILVER_COLUMNS, "source_file").collect())


def _upsert_purchases(spark, path, rows, granularity, stop_after=None):
    return incremental.merge_latest(
        spark, path, rows, ["id_achat"], granularity, prepare=cleaning.upsertable_purchases, stop_after=stop_after
    )


@pytest.mark.parametrize("granularity", ["day", "month"])
def test_purchase_upsert_resumes_after_a_stop(spark, purchases, tmp_path, granularity):
    path = str(tmp_path / "purchases_current")
    _upsert_purchases(spark, path, purchases, granularity, stop_after=2)
    resumed = _upsert_purchases(spark, path, purchases, granularity)
    assert _purchase_rows(resumed) == expected_purchase_upsert()


def test_purchase_upsert_rerun_changes_nothing(spark, purchases, tmp_path):
    path = str(tmp_path / "purchases_current")
    first = _purchase_rows(_upsert_purchases(spark, path, purchases, "day"))
    # Same files again, and the last file delivered a second time.
    again = _purchase_rows(_upsert_purchases(spark, path, purchases, "day"))
    replay = purchases.where("source_file LIKE '%2025-03-01%'")
    replayed = _purchase_rows(_upsert_purchases(spark, str(tmp_path / "other"), purchases.unionByName(replay), "day"))
    assert first == again == replayed == expected_purchase_upsert()


@pytest.mark.parametrize("late", ["2025-03-01/purchases_001", "2025-01-05/purchases_000"])
def test_purchase_upsert_takes_a_late_file_of_a_finished_month(spark, purchases, tmp_path, late):
    path = str(tmp_path / "purchases_current")
    _upsert_purchases(spark, path, purchases.where(f"source_file NOT LIKE '%{late}%'"), "month")
    assert _purchase_rows(_upsert_purchases(spark, path, purchases, "month")) == expected_purchase_upsert()


def test_layered_refresh_takes_a_second_file_of_a_landed_day(spark, tmp_path, sf0001):
    client_feed, purchase_feed, lines = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("client_feed", "purchase_feed", "landing_lines"))
    refresh = lambda some, root: incremental.layered_refresh(spark, client_feed, purchase_feed, some, str(tmp_path / root))
    some = lines.where("crc32(file_path) % 2 = 0")
    assert 0 < some.count() < lines.count()
    refresh(some, "two")
    assert sorted(refresh(lines, "two").collect(), key=repr) == sorted(refresh(lines, "one").collect(), key=repr)


def test_client_upsert_latest_line_wins(spark, clients, tmp_path):
    rows = clients.where("id_client IS NOT NULL")
    path = str(tmp_path / "dim")
    incremental.merge_latest(spark, path, rows, ["id_client"], "day", prepare=cleaning.normalize_client_rows, stop_after=1)
    dim = incremental.merge_latest(spark, path, rows, ["id_client"], "day", prepare=cleaning.normalize_client_rows)
    got = sorted(tuple(r) for r in dim.select(*cleaning.CLIENT_SILVER_COLUMNS, "source_file").collect())
    assert got == expected_client_upsert()


def test_incremental_strict_equals_one_shot_clean(spark, tmp_path):
    strict_rows = [r for r in PURCHASES if r[0] is not None and r[2] is not None and _amount(r[3]) is not None]
    feed = spark.createDataFrame(strict_rows, PURCHASE_FEED_SCHEMA)
    key = ["id_achat", "id_client", "date_achat", "montant"]
    path = str(tmp_path / "strict")
    incremental.append_first_seen(spark, path, feed, key, cleaning.clean_purchases_strict, "day", stop_after=1)
    incremental.append_first_seen(spark, path, feed, key, cleaning.clean_purchases_strict, "day", stop_after=1)
    out = incremental.append_first_seen(spark, path, feed, key, cleaning.clean_purchases_strict, "day")
    one_shot = cleaning.clean_purchases_strict(feed).select(*cleaning.PURCHASE_SILVER_COLUMNS)
    got = out.select(*cleaning.PURCHASE_SILVER_COLUMNS)
    assert sorted(got.collect()) == sorted(one_shot.collect())
    assert got.count() == got.distinct().count()


def _deliver(spark, rows, schema, folder, files):
    """Write the rows of the given source files as one Parquet delivery folder."""
    df = spark.createDataFrame([r for r in rows if r[5] in files], schema)
    df.coalesce(1).write.mode("overwrite").parquet(folder)


def test_stream_ingest_is_exactly_once_across_restarts(spark, tmp_path):
    source, silver, ckpt = (str(tmp_path / p) for p in ("arriving", "silver", "ckpt"))
    files = sorted({r[5] for r in PURCHASES})
    _deliver(spark, PURCHASES, PURCHASE_FEED_SCHEMA, f"{source}/d=1", files[:2])
    streams.ingest_purchases(spark, source, silver, ckpt)
    _deliver(spark, PURCHASES, PURCHASE_FEED_SCHEMA, f"{source}/d=2", files[2:])
    # The second day also delivers the first day's file again.
    _deliver(spark, PURCHASES, PURCHASE_FEED_SCHEMA, f"{source}/d=3", files[:1])
    out = streams.ingest_purchases(spark, source, silver, ckpt)
    expected = {
        (r[5], r[6]) for r in PURCHASES if _amount(r[3]) is not None
    }
    got = [(r.source_file, r.line_no) for r in out.collect()]
    assert sorted(got) == sorted(expected)


def test_stream_ingest_keeps_files_that_arrive_in_any_order(spark, tmp_path):
    source, silver, ckpt = (str(tmp_path / p) for p in ("arriving", "silver", "ckpt"))
    files = sorted({r[5] for r in PURCHASES}, reverse=True)
    for k, name in enumerate([*files, files[0]]):
        _deliver(spark, PURCHASES, PURCHASE_FEED_SCHEMA, f"{source}/d={k}", [name])
        out = streams.ingest_purchases(spark, source, silver, ckpt)
    assert sorted((r.source_file, r.line_no) for r in out.collect()) == sorted({(r[5], r[6]) for r in PURCHASES if _amount(r[3]) is not None})


def test_stream_client_upsert_matches_brute_force(spark, tmp_path):
    source, root, ckpt = (str(tmp_path / p) for p in ("arriving", "gold", "ckpt"))
    files = sorted({r[5] for r in CLIENTS})
    _deliver(spark, CLIENTS, CLIENT_FEED_SCHEMA, f"{source}/d=1", files[:1])
    streams.client_upsert(spark, source, root, ckpt)
    _deliver(spark, CLIENTS, CLIENT_FEED_SCHEMA, f"{source}/d=2", files[1:])
    dim = streams.client_upsert(spark, source, root, ckpt)
    assert sorted(tuple(r) for r in dim.collect()) == expected_client_upsert()


def test_an_earlier_file_that_comes_late_keeps_its_row(spark, tmp_path):
    late = [(1, 1, "2026-01-05", "5", "A", "sources/purchases/2026-02-01/p.csv", 2)]  # made up
    rows = [(1, 1, "2026-01-05", "5", "B", "sources/purchases/2026-02-02/p.csv", 2)]
    key = ["id_achat", "id_client", "date_achat", "montant"]
    for part in (rows, rows + late):
        feed = spark.createDataFrame(part, PURCHASE_FEED_SCHEMA)
        out = incremental.append_first_seen(spark, str(tmp_path / "t"), feed, key, cleaning.clean_purchases_strict)
    assert [r.produit for r in out.collect()] == ["A"]


def test_histogram_bins_are_exact_to_eight_decimals(spark):
    amounts = spark.createDataFrame([(0.0,), (0.00000019,), (0.000002,)], "montant double")
    assert {r.bin: r.n for r in stats.amount_histogram(amounts).collect()} == {1: 1, 2: 1, 20: 1}
    huge = spark.createDataFrame([(0.0,), (6e24,), (1e25,)], "montant double")
    assert {r.bin: r.n for r in stats.amount_histogram(huge).collect()} == {1: 1, 13: 1, 20: 1}


def test_stream_ingest_takes_a_file_in_parts_and_keeps_no_state_per_line(spark, tmp_path):
    source, silver, ckpt = (str(tmp_path / p) for p in ("arriving", "silver", "ckpt"))
    # Made up: three lines of one file, which arrive as lines 2 and 3, then 3 and 4; one line has no number.
    lines = [(k, 1, "2026-01-05", "5", "A", "sources/purchases/2026-02-01/p.csv", n) for k, n in enumerate((2, 3, 4, None))]
    for k, part in enumerate(([0, 1, 3], [1, 2, 3])):
        spark.createDataFrame([lines[n] for n in part], PURCHASE_FEED_SCHEMA).coalesce(1).write.parquet(f"{source}/d={k}")
        out = streams.ingest_purchases(spark, source, silver, ckpt)
    assert sorted(r.id_achat for r in out.collect()) == [0, 1, 2, 3]
    assert not (tmp_path / "ckpt" / "state").exists()


def test_a_batch_that_is_replayed_after_it_counted_adds_nothing(spark, tmp_path):
    table = GrowingTable(spark, str(tmp_path / "t"), "k long")
    table.append(spark.range(3).withColumnRenamed("id", "k"), 0, "0")
    assert table.holds(0) and not table.holds(1)
    spark.range(5).write.parquet(str(tmp_path / "t" / "chunk=1"))  # a batch that stopped before it counted
    assert table.read().count() == 3


def test_daily_revenue_stream_adds_late_files_to_their_day_once(spark, tmp_path):
    source, silver, gold = (str(tmp_path / p) for p in ("arriving", "silver", "gold"))
    files = sorted({r[5] for r in PURCHASES})
    for k, some in enumerate((files[2:], files[:2], files[:1])):
        _deliver(spark, PURCHASES, PURCHASE_FEED_SCHEMA, f"{source}/d={k}", some)
        streams.ingest_purchases(spark, source, silver, str(tmp_path / "ingest"))
        out = streams.daily_revenue(spark, silver, gold, str(tmp_path / "daily"))
    expected = {}
    for r in {(r[5], r[6]): r for r in PURCHASES if r[2] and _amount(r[3]) is not None}.values():
        n, total = expected.get(r[2], (0, 0.0))
        expected[r[2]] = n + 1, total + _amount(r[3])
    assert {str(r.day): (r.purchases, r.revenue) for r in out.collect()} == expected


def test_streamed_clients_are_merged_once_for_all_batches_that_arrived(spark, tmp_path):
    schema = "id_client long, source_file string, line_no long"
    table = MergedTable(spark, str(tmp_path / "t"), schema, "id_client", last=True)
    for k, file in enumerate("bac"):
        table.add(spark.createDataFrame([(1, file, 2), (k + 2, file, 3)], schema), k)
    rows = [(1, "c", 2), (2, "b", 3), (3, "a", 3), (4, "c", 3)]
    assert sorted(tuple(r) for r in table.current().collect()) == rows
    assert sorted(tuple(r) for r in table.current().collect()) == rows
    assert table.merged.ledger.chunks() == [2]


def test_purchase_ingest_compares_few_lines_in_a_task(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(streams, "LINES_A_TASK", 50)
    lines = [(k, k, "2025-01-03", "12.50", "Mouse", "sources/purchases/2025-01-05/purchases_000.csv", k) for k in range(1000)]
    spark.createDataFrame(lines, PURCHASE_FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "arriving"))
    silver = streams.ingest_purchases(spark, str(tmp_path / "arriving"), str(tmp_path / "silver"), str(tmp_path / "progress"))
    by_task = silver.selectExpr("input_file_name() AS file").groupBy("file").count().collect()
    assert max(r["count"] for r in by_task) <= 100
    assert sorted(r.id_achat for r in silver.collect()) == list(range(1000))


def test_lines_of_a_micro_batch_are_counted_while_its_files_are_listed(spark, tmp_path, monkeypatch):
    kept, own = [], streams.stored
    monkeypatch.setattr(streams, "stored", lambda df, label: kept.append(own(df, label)) or kept[-1])
    file = "sources/purchases/2026-02-01/p.csv"  # made up, with a copy, an unusable amount and a line without number
    lines = [(1, 1, "2026-01-05", "5", "A", file, 2), (1, 1, "2026-01-05", "5", "A", file, 2), (2, None, None, "NA", None, file, 3), (3, None, None, "7", None, file, None)]
    spark.createDataFrame(lines, PURCHASE_FEED_SCHEMA).coalesce(1).write.parquet(str(tmp_path / "arriving"))
    out = streams.ingest_purchases(spark, str(tmp_path / "arriving"), str(tmp_path / "silver"), str(tmp_path / "progress"))
    assert [tuple(r) for files in kept for r in files.select("batch", "lines").collect()] == [(file, 4)]
    assert sorted(r.id_achat for r in out.collect()) == [1, 3]


def test_streamed_country_month_kpi_keeps_only_the_country_of_a_client(spark, tmp_path):
    arriving, silver, gold = (str(tmp_path / p) for p in ("clients", "silver", "gold"))
    files = sorted({r[5] for r in CLIENTS})
    _deliver(spark, PURCHASES, PURCHASE_FEED_SCHEMA, str(tmp_path / "purchases"), {r[5] for r in PURCHASES})
    streams.ingest_purchases(spark, str(tmp_path / "purchases"), silver, str(tmp_path / "ingest"))
    for k, some in enumerate((files[1:], files[:1])):  # the first file comes last, and its rows still win
        _deliver(spark, CLIENTS, CLIENT_FEED_SCHEMA, f"{arriving}/d={k}", some)
        out = streams.country_month_kpi_stream(spark, arriving, silver, gold, str(tmp_path / "progress"))
        merged = f"{gold}/clients_first/merged/v={k}"
        assert spark.read.parquet(merged).columns == ["id_client", "pays", "source_file", "line_no"]
        if k == 0:  # as a table that was stored with all columns of a client
            rows = spark.read.parquet(merged).selectExpr("'x' AS nom", "*").collect()
            spark.createDataFrame(rows, f"nom string, {streams.CLIENT_COUNTRY_SCHEMA}").write.mode("overwrite").parquet(merged)
    clients = cleaning.clean_clients_lenient(spark.createDataFrame(CLIENTS, CLIENT_FEED_SCHEMA))
    lines = spark.createDataFrame(PURCHASES, PURCHASE_FEED_SCHEMA).dropDuplicates(["source_file", "line_no"])
    expected = kpis.country_month_kpi(cleaning.clean_purchases_lenient(lines), clients)
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(map(tuple, expected.collect()), key=repr)
