"""The lenient silver job's report and what it stores of the load."""

from __future__ import annotations

from strata.plans import jobs
from strata.sources.layers import SILVER, Warehouse

from tests import fixtures


def test_lenient_job_stores_counts_and_schema(spark, tmp_path):
    for name, feed in (("clients", fixtures.client_feed(spark)), ("purchases", fixtures.purchase_feed(spark))):
        feed.write.parquet(f"{tmp_path}/{name}")
    clients, purchases = (spark.read.parquet(f"{tmp_path}/{name}") for name in ("clients", "purchases"))
    wh = Warehouse(f"{tmp_path}/warehouse")
    for _ in range(2):
        report = jobs.silver_lenient_job(spark, clients, purchases, wh)
    assert sorted(map(tuple, report.collect())) == [("clients_clean", 8, 6), ("purchases_clean", 12, 10)]
    stored = {r.table_name: r.loaded_schema for r in wh.read_parquet(spark, SILVER, "load_report").collect()}
    assert stored == {"clients_clean": clients.schema.simpleString(), "purchases_clean": purchases.schema.simpleString()}
