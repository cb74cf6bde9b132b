"""Folder loads: physical lines over split files, inferred types, missing files. All files are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from strata.plans import folders
from strata.sources import landing
from strata.sources.layers import Warehouse
from strata.sources.numbering import csv_lines


def write(root, name, text):
    os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
    with open(f"{root}/{name}", "w", encoding="utf-8", newline="") as f:
        f.write(text)


@pytest.fixture
def small_splits(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
    spark.conf.unset("spark.sql.files.openCostInBytes")


def test_lines_keep_their_numbers_however_files_are_split(spark, tmp_path, small_splits):
    want = {}
    for name, n in (("landing/purchases/2026-06-01/a b+c%20.csv", 400), ("landing/purchases/2026-06-02/é.csv", 90), ("landing/purchases/x.csv", 1)):
        lines = [f"{k}," + "x" * (k * 7 % 50) if k % 9 else "" for k in range(n)] + ["end"]
        write(tmp_path, name, "\n".join(lines))
        want |= {(name, k): line for k, line in enumerate(lines, 1)}
    write(tmp_path, "landing/purchases/notes.txt", "not a table")
    for root in (str(tmp_path), f"file://{tmp_path}/"):
        lines = csv_lines(spark, root, "landing/purchases")
        assert lines.select("line").rdd.getNumPartitions() > 8
        assert {(r.file_path, r.line_no): r.line for r in lines.collect()} == want


def test_bronze_of_a_folder_equals_bronze_of_its_lines(spark, tmp_path, small_splits):
    header = "﻿id_client,id_achat,date_achat,montant,produit,canal\r\n"
    body = "".join(f'{k},{k}0,2026-06-01,"1,{k}","Phone ""X""",web\r\n\r\n' for k in range(60))
    write(tmp_path, "landing/purchases/2026-06-01/p.csv", header + body)
    write(tmp_path, "landing/clients/2026-06-01/c.csv", 'id_client,nom\n7,"Roy, Dana"\n8')
    wh = Warehouse(f"{tmp_path}/warehouse")
    for _ in range(2):
        got = folders.load_bronze_folder(spark, str(tmp_path), wh)
        rows = {(r.kind, r.line_no): r for r in got.collect()}
    assert len(rows) == 62 and rows["clients", 2].nom == "Roy, Dana" and rows["clients", 3].nom is None
    last = rows["purchases", 120]
    assert (last.id_achat, last.montant, last.produit, last.canal, last.file_path) == ("590", "1,59", 'Phone "X"', "web", "landing/purchases/2026-06-01/p.csv")


def test_a_kind_without_files_fails_before_anything_is_written(spark, tmp_path):
    write(tmp_path, "landing/purchases/p.csv", "id_achat\n1")
    write(tmp_path, "landing/clients/readme.txt", "none yet")
    with pytest.raises(FileNotFoundError):
        folders.load_bronze_folder(spark, str(tmp_path), Warehouse(f"{tmp_path}/warehouse"))
    assert not os.path.exists(f"{tmp_path}/warehouse")


def test_typed_load_finds_types_over_all_files(spark, tmp_path):
    write(tmp_path, "shop/a/1.csv", 'n,price,day,at,note,none\n1,2,2026-01-31,2026-01-31,"a ""b"", c",\n')
    write(tmp_path, "shop/b/2.csv", 'n,price,day,at,note,none\n-9000000000,1e3,2026-02-28,2026-02-28 10:00:00,12,""\n,,,,,\n')
    wh = Warehouse(f"{tmp_path}/warehouse")
    got = [tuple(r)[1:] for r in folders.load_typed_folder(spark, f"{tmp_path}/shop", "shop", wh).orderBy("position").collect()]
    types = ("bigint", "double", "date", "timestamp", "string", "string")
    assert got == [(k, c, t, 3, 3 if c == "none" else 1) for k, (c, t) in enumerate(zip(("n", "price", "day", "at", "note", "none"), types), 1)]
    stored = wh.read_parquet(spark, "silver", "shop").orderBy("n").collect()
    assert tuple(stored[1]) == (-9000000000, 1000.0, dt.date(2026, 2, 28), dt.datetime(2026, 2, 28, 10), "12", None)
    assert stored[2].note == 'a "b", c'
    for folder in ("empty", "missing"):
        write(tmp_path, "empty/readme.txt", "no table")
        with pytest.raises(FileNotFoundError):
            folders.load_typed_folder(spark, f"{tmp_path}/{folder}", "shop", wh)


def test_fields_with_many_quotes_and_line_separators(spark):
    many = '"' + '""' * 50_000 + '"'
    lines = [many + ",b", '"An n, B",e\u0085', '"","",', 'a"b,c', '5" screen,"x,y",""""']
    rows = spark.createDataFrame([(x,) for x in lines], "line string").select(landing.split_fields("line").alias("f")).collect()
    assert [r.f for r in rows] == [['"' * 50_000, "b"], ["An n, B", "e\u0085"], ["", "", ""], ['a"b', "c"], ['5" screen', "x,y", '"']]
