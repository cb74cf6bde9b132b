"""Values at the edge of their types: ids beyond 64 bits, NULLs in inferred columns, huge amounts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from strata.functions.money import money_sum
from strata.operators import validation

COLUMNS = ["id_achat", "id_client", "date_achat", "montant", "produit"]


def landed(spark, *ids):
    rows = [("f", k, 5, 5, i, "7", "2026-06-01", "1.5", "Mouse") for k, i in enumerate(ids)]
    return spark.createDataFrame(rows, f"file_path string, line_no long, n_fields int, n_header int, {' string, '.join(COLUMNS)} string")


def test_landed_ids_must_fit(spark):
    got = validation.validate_landed_purchases(landed(spark, "12", " 12.0", "12.000", "9" * 20)).orderBy("line_no").collect()
    assert [(r.status, r.id_achat) for r in got] == [("valid", 12), ("valid", 12), ("quarantined", None), ("quarantined", None)]


def test_inferred_types_ignore_nulls(spark):
    rows = [("1", "1.5", "2026-01-01", "2026-01-01 10:00:00", None), (None,) * 5]
    table = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    got = validation.infer_column_types(table, "k", table.columns).collect()
    assert {r.column_name: r.inferred_type for r in got} == {"a": "bigint", "b": "double", "c": "date", "d": "timestamp", "e": "string"}


def test_amounts_too_large_to_sum_raise(spark):
    with pytest.raises(Exception, match="NUMERIC_VALUE_OUT_OF_RANGE"):
        spark.createDataFrame([(1e35,), (5.0,)], "m double").agg(money_sum(F.col("m"))).collect()
