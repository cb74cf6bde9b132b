"""Line numbers for files that many tasks read.

A large file is cut into splits, each read by one task, and no task knows how many
lines stand before its own. The rows of a split are counted, running totals over a
file's splits say where each begins, and a row's number is its place in the split plus
that. Only the small table of splits is sorted; rows stay where they were read.
"""

from __future__ import annotations

from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def with_row_numbers(scan: DataFrame, name: str, across_files: bool = False) -> DataFrame:
    """Add the place of each row in its file, from 1, or in all files by order of their names.

    ``scan`` must come straight from a file source, as its tasks must number the rows
    that they read.
    """
    marked = scan.select(
        "*",
        F.col("_metadata.file_path").alias("_file"),
        F.col("_metadata.file_block_start").alias("_start"),
        F.monotonically_increasing_id().alias("_id"),
    )
    splits = marked.groupBy("_file", "_start").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows"))
    earlier = Window.orderBy("_file", "_start") if across_files else Window.partitionBy("_file").orderBy("_start")
    before = F.coalesce(F.sum("_rows").over(earlier.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    begins = splits.select("_file", "_start", (before - F.col("_first") + 1).alias("_shift"))
    numbered = marked.join(begins, ["_file", "_start"]).withColumn(name, F.col("_id") + F.col("_shift"))
    return numbered.select(*scan.columns, name)


def csv_lines(spark: SparkSession, root: str, folder: str) -> DataFrame:
    """Physical lines of the CSV files in ``<root>/<folder>``, subfolders included: (file_path, line_no, line).

    ``file_path`` is the path below ``root``; lines end at a newline, and a carriage
    return before it belongs to the line. Raises FileNotFoundError without a CSV file.
    """
    path = f"{root.rstrip('/')}/{folder}"
    text = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(path)
    if not text.inputFiles():
        raise FileNotFoundError(f"no CSV file under {path}")
    named = text.select(F.col("value").alias("line"), F.col("_metadata.file_path").alias("file"))
    start = len(unquote(urlparse(root).path).rstrip("/")) + 2
    name = F.url_decode(F.replace(F.parse_url(F.col("file"), F.lit("PATH")), F.lit("+"), F.lit("%2B")))
    return with_row_numbers(named, "line_no").select(F.substr(name, F.lit(start)).alias("file_path"), "line_no", "line")
