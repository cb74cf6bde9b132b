"""Groups of records that belong together through chains of shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.missing import is_missing_word, null_missing_word
from strata.functions.money import money_sum, to_double
from strata.operators.cleaning import normalize_email
from strata.session import stored


def connected(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (whole numbers a and b) with the smallest node they reach: (node, component).

    Every round hangs each node's larger neighbours, then its smaller ones, on its
    smallest neighbour, so chains shorten geometrically. A node sends one minimum per
    task, and joins on a node with very many edges can be split. Nodes without an edge to
    another node are not returned.
    """
    links = stored(edges.select("a", "b").where("a <> b").distinct(), "links")
    seen = None
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        hung = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        hung = stored(hung.distinct(), "links")
        lowest = hung.groupBy("a").agg(F.min("b").alias("m"))
        links = hung.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).union(lowest)
        links = stored(links.where("a <> b").distinct(), "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(links.select("b", "b").distinct())
        seen = state


def client_identity_groups(clients: DataFrame) -> DataFrame:
    """Client ids linked by e-mail addresses they share, directly or through other ids.

    Addresses count in lower case without padding; missing ones link nobody. Each id of
    an address is linked to the smallest one, so a very common address adds one link per id.
    Returns (id_client, group_id, clients): the smallest id and the number of ids of the group.
    """
    known = clients.where(F.col("id_client").isNotNull())
    email = F.when(~is_missing_word(F.col("email")), normalize_email(F.col("email")))
    uses = known.select("id_client", email.alias("email")).where("email <> ''").distinct()
    first = uses.groupBy("email").agg(F.min("id_client").alias("first"))
    groups = connected(uses.join(first, "email").select(F.col("first").alias("a"), F.col("id_client").alias("b")))
    ids = known.select("id_client").distinct()
    named = ids.join(groups, ids.id_client == groups.node, "left").select("id_client", F.coalesce("component", "id_client").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count("*").alias("clients"))
    return named.join(sizes, "group_id").select("id_client", "group_id", "clients")


def client_keys(groups: DataFrame, fact: DataFrame) -> DataFrame:
    """Which person every client id belongs to: (id_client, client_key), ids known only from purchases included."""
    grouped = groups.select("id_client", F.col("group_id").alias("client_key"))
    bought = fact.select("id_client").distinct().join(grouped, "id_client", "left_anti")
    return grouped.union(bought.select("id_client", "id_client"))


def unified_clients(clients: DataFrame, fact: DataFrame, keys: DataFrame) -> DataFrame:
    """One record per person: number of ids, newest known name, address and country, purchases and revenue.

    Each detail is taken from the last line in file order that has it. Lines and purchases
    are reduced to one row per id before they meet the keys, so heavy clients join as one row.
    That row is final for a person with one id; only the rows of the others are grouped again.
    """
    columns = {"nom": F.col("nom"), "email": normalize_email(F.col("email")), "pays": F.col("pays")}
    known = {c: F.when(null_missing_word(F.col(c)).isNotNull(), F.struct("source_file", "line_no", v.alias("v"))) for c, v in columns.items()}
    newest = clients.groupBy("id_client").agg(*(F.max(v).alias(c) for c, v in known.items()))
    bought = fact.groupBy("id_client").agg(F.count(F.lit(1)).alias("n"), money_sum(F.col("montant")).alias("rev"))
    merged = keys.where("id_client <> client_key").select("client_key").distinct()

    def details(some: DataFrame) -> DataFrame:
        return some.join(newest, "id_client", "left").join(bought, "id_client", "left")

    several = details(keys.join(merged, "client_key", "left_semi")).groupBy("client_key")
    several = several.agg(F.count(F.lit(1)).alias("ids"), *(F.max(c).alias(c) for c in columns), F.sum("n").alias("n"), F.sum("rev").alias("rev"))
    alone = details(keys.join(merged, "client_key", "left_anti")).select("client_key", F.lit(1).cast("bigint").alias("ids"), *columns, "n", "rev")
    return several.union(alone).select(
        "client_key",
        "ids",
        *(F.col(c)["v"].alias(c) for c in columns),
        F.coalesce("n", F.lit(0)).alias("purchases"),
        F.coalesce(to_double(F.col("rev")), F.lit(0.0)).alias("revenue"),
    )
