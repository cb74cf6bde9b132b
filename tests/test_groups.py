"""Client ids that share addresses; the clients are made up."""

from __future__ import annotations

import random

from strata.operators import groups
from strata.plans import jobs
from strata.sources.layers import GOLD, Warehouse


def test_chains_common_addresses_and_missing_ones(spark):
    rows = [(k, f"{a}@x.fr") for k in range(100, 160) for a in (k, k + 1)]  # one long chain
    rows += [(k, " Shop@X.fr ") for k in range(500, 900)] + [(900, "shop@x.fr")]
    rows += [(1, None), (2, None), (3, "NA"), (4, "NA"), (5, "  "), (6, " "), (None, "100@x.fr"), (7, "7@x.fr"), (7, "7@x.fr")]
    random.Random(1).shuffle(rows)
    got = {r.id_client: (r.group_id, r.clients) for r in groups.client_identity_groups(spark.createDataFrame(rows, "id_client long, email string")).collect()}
    want = {k: (100, 60) for k in range(100, 160)} | {k: (500, 401) for k in range(500, 901)} | {k: (k, 1) for k in range(1, 8)}
    assert got == want


def test_one_record_per_person(spark, tmp_path):
    clients = [
        (5, "Ana", "A@x.fr", "France", "f1", 2),
        (9, "Ana B", " a@X.fr", "NA", "f2", 2),  # same address as 5
        (9, None, "b@x.fr", "null", "f3", 2),
        (12, "n/a", "b@x.fr", "Spain", "f0", 9),  # linked through 9
        (20, "Zoe", None, None, "f1", 3),
        (20, "Zoe", None, None, "f1", 3),
        (None, "Nobody", "z@x.fr", "Italy", "f9", 2),
    ]
    feed = spark.createDataFrame(clients, "id_client long, nom string, email string, pays string, source_file string, line_no long")
    fact = spark.createDataFrame([(1, 5, 10.5), (2, 12, -0.5), (3, 77, 3.0), (4, 77, 3.0)], "id_achat long, id_client long, montant double")
    wh = Warehouse(str(tmp_path))
    got = {tuple(r) for r in jobs.unify_clients(feed, fact, wh).collect()}
    assert got == {
        (5, 3, "Ana B", "b@x.fr", "France", 2, 10.0),
        (20, 1, "Zoe", None, None, 0, 0.0),
        (77, 1, None, None, None, 2, 6.0),
    }
    keys = {tuple(r) for r in wh.read_parquet(spark, GOLD, "client_keys").collect()}
    assert keys == {(5, 5), (9, 5), (12, 5), (20, 20), (77, 77)}
    stored = wh.read_parquet(spark, GOLD, "fact_purchases").select("id_achat", "client_key").collect()
    assert sorted(map(tuple, stored)) == [(1, 5), (2, 5), (3, 77), (4, 77)]
