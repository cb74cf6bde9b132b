"""CSV tables: UTF-8, comma-separated, header line, double-quote quoting.

The dialect keeps text byte for byte: a quote inside a value is doubled
(``escape='"'``), leading and trailing blanks are neither trimmed on write nor
on read, and a value may span lines when quoted. A declared schema is checked
against the header (``enforceSchema=False``) so a file with other columns
fails instead of binding by position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
READ_OPTIONS = {**CSV_OPTIONS, "multiLine": "true", "enforceSchema": "false", "mode": "FAILFAST"}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as a CSV folder, replacing the previous copy by default."""
    df.write.mode(mode).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: str | StructType) -> DataFrame:
    """Read a CSV folder with a declared schema, checked against its header."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def infer_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV folder (recursively) with Spark's own type inference."""
    return (
        spark.read.options(**CSV_OPTIONS)
        .option("inferSchema", "true")
        .option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.csv")
        .csv(path)
    )
