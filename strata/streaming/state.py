"""Tables kept by ``foreachBatch`` sinks: versioned, growing and merged ones.

A ``VersionedTable`` is small and rewritten by every batch. A micro-batch ``n`` reads the newest version committed before ``n``, writes
version ``n`` (replacing whatever a failed attempt of ``n`` left) and then
records it in a ledger. When Spark replays a batch after a failure, the batch
recomputes the same version from the same predecessor, so every batch takes
effect exactly once.

A ``GrowingTable`` is large: every batch only adds its own rows. A ``MergedTable``
is a growing one of which readers want one row per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.dedup import keep_first
from strata.plans.incremental import LEDGER_SCHEMA, Ledger


class VersionedTable:
    """A table whose versions are folders ``v=<batch id>`` under ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.ledger = Ledger(spark, f"{path}/_ledger")

    def _version_before(self, batch_id: int) -> int | None:
        v = self.ledger.read().where(F.col("version") < batch_id).agg(F.max("version").alias("v")).first().v
        return None if v is None else int(v)

    def before(self, batch_id: int) -> DataFrame | None:
        """The newest version committed before ``batch_id``, or None."""
        v = self._version_before(batch_id)
        return None if v is None else self.spark.read.parquet(f"{self.path}/v={v}")

    def commit(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/v={batch_id}")
        self.ledger.commit(str(batch_id), batch_id)

    def latest(self) -> DataFrame | None:
        v = self.ledger.last_version()
        return None if v < 0 else self.spark.read.parquet(f"{self.path}/v={v}")


class GrowingTable:
    """A table to which micro-batch ``n`` adds the folder ``chunk=n``.

    A folder counts once the ledger names it, so readers never see half a batch,
    and a replayed batch whose folder counts has nothing left to do.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self.ledger = Ledger(spark, f"{path}/_ledger")

    def holds(self, batch_id: int) -> bool:
        return not self.ledger.read().where(F.col("version") == batch_id).isEmpty()

    def append(self, rows: DataFrame, batch_id: int, batches: str | DataFrame) -> None:
        """Add the rows of a batch; ``batches`` is what the ledger records for them."""
        rows.write.mode("overwrite").parquet(f"{self.path}/chunk={batch_id}")
        self.ledger.commit(batches, batch_id)

    def read(self, chunks: list[int] | None = None) -> DataFrame:
        """The rows of the given chunks, or of all that count."""
        chunks = self.ledger.chunks() if chunks is None else chunks
        if not chunks:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/chunk={c}" for c in chunks])

    def additions(self) -> DataFrame:
        """The ledger as a stream; column ``version`` names the chunks that were added."""
        if self.ledger.last_version() < 0:  # a stream needs a folder to read
            self.ledger.commit(self.spark.createDataFrame([], "batch string"), 0)
        return self.spark.readStream.schema(LEDGER_SCHEMA).parquet(self.ledger.path)


class MergedTable:
    """One row per key, the first or last in file order, of rows that arrive in micro-batches.

    A batch adds one row for each of its keys. ``current`` merges what was added since
    it was last asked into the stored table, so the table is not rewritten for every batch.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: str, last: bool):
        self.key, self.last = key, last
        self.added = GrowingTable(spark, f"{path}/added", schema)
        self.merged = VersionedTable(spark, f"{path}/merged")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        if not self.added.holds(batch_id):
            self.added.append(keep_first(rows, [self.key], last=self.last), batch_id, str(batch_id))

    def current(self) -> DataFrame | None:
        """The stored table with every batch merged, or None before the first batch."""
        done = self.merged.ledger.last_version()
        new = [c for c in self.added.ledger.chunks() if c > done]
        if new:
            rows, before = self.added.read(new), self.merged.latest()
            if before is not None:
                rows = before.select(rows.columns).unionByName(rows)  # a table stored earlier may have more columns
            if before is not None or len(new) > 1:
                rows = keep_first(rows, [self.key], last=self.last)
            self.merged.commit(rows, new[-1])
        return self.merged.latest()
