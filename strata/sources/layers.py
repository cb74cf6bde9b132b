"""Layer storage: ``<root>/<layer>/<table>`` on any Hadoop-compatible URI.

Writes replace the target folder (Spark's overwrite removes the old part
files first), so a rerun never adds rows. Executors write and read the shared
URI directly; nothing is staged on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.utils import AnalysisException

BRONZE, SILVER, GOLD, QUARANTINE = "bronze", "silver", "gold", "quarantine"


@dataclass(frozen=True)
class Warehouse:
    """A root folder holding one subfolder per layer."""

    root: str

    def path(self, layer: str, table: str) -> str:
        return f"{self.root.rstrip('/')}/{layer}/{table}"

    def write_parquet(self, df: DataFrame, layer: str, table: str, mode: str = "overwrite") -> str:
        p = self.path(layer, table)
        df.write.mode(mode).parquet(p)
        return p

    def read_parquet(self, spark: SparkSession, layer: str, table: str, schema: str | None = None) -> DataFrame:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(layer, table))


def read_or_empty(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """A Parquet table, or no rows where none was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as problem:
        if problem.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)
