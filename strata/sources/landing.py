"""Landed CSV files, held as one row per physical line.

A landed file arrives as ``(file_path, line_no, line)`` rows; its text is the
lines in order joined by newlines. This module turns those rows into all-text
bronze tables with Spark expressions only: each line is split on the commas
that sit outside double quotes, quoting is undone, and fields are matched to
columns by the names in the file's own header line, so a reordered header or
an extra column still lands every value in the right place. Each physical line
is one record; a quoted field does not continue on the next line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.sources.feeds import CLIENT_COLUMNS, PURCHASE_COLUMNS

BOM = "\ufeff"

KIND_COLUMNS = {
    "clients": CLIENT_COLUMNS,
    "purchases": (*PURCHASE_COLUMNS, "canal"),
}
EXPECTED_HEADER = {"clients": CLIENT_COLUMNS, "purchases": PURCHASE_COLUMNS}


def file_kind(path: Column) -> Column:
    """'clients' or 'purchases': the folder after 'landing/'."""
    return F.regexp_extract(path, r"^landing/([^/]+)/", 1)


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^" + BOM, ""), r"\r\z", "")


def split_fields(line: Column | str) -> Column:
    """The CSV fields of a line, quoting undone (a doubled quote is one quote).

    A comma with an even number of quotes after it stands outside quotes. Such commas
    become newlines, which no line holds, and the line is cut there.
    """
    from_end = F.reverse(F.split(line, '"', -1))
    parts = F.reverse(F.transform(from_end, lambda x, i: F.when(i % 2 == 0, F.translate(x, ",", "\n")).otherwise(x)))
    inner = lambda x: F.replace(F.substr(x, F.lit(2), F.length(x) - 2), F.lit('""'), F.lit('"'))
    quoted = lambda x: x.startswith('"') & x.endswith('"') & (F.length(x) >= 2)
    return F.transform(F.split(F.array_join(parts, '"'), "\n", -1), lambda x: F.when(quoted(x), inner(x)).otherwise(x))


def parsed_lines(lines: DataFrame, kind: str | None = None) -> DataFrame:
    """Lines with kind, cleaned text and fields; one header row per file is marked."""
    df = lines.withColumn("kind", file_kind(F.col("file_path")))
    if kind is not None:
        df = df.where(F.col("file_path").startswith(f"landing/{kind}/"))
    return df.withColumn("text", clean_line(F.col("line"))).withColumn("fields", split_fields(F.col("text")))


def headers(parsed: DataFrame) -> DataFrame:
    """One row per file: its header names (line 1)."""
    return parsed.where(F.col("line_no") == 1).select("file_path", F.col("fields").alias("header"))


def data_lines(parsed: DataFrame) -> DataFrame:
    """Non-blank data lines joined to their file's header.

    The header side holds one row per file; adaptive execution broadcasts it
    when small and otherwise splits a file with very many lines (skew join).
    """
    body = parsed.where((F.col("line_no") > 1) & (F.col("text") != ""))
    return body.join(headers(parsed), "file_path")


def field_by_name(name: str) -> Column:
    """The field under header ``name``; NULL when absent, missing or empty."""
    idx = F.array_position(F.col("header"), F.lit(name)).cast("int")
    v = F.when(idx > 0, F.try_element_at(F.col("fields"), idx))
    return F.when(v != "", v)


def bronze_table(lines: DataFrame, kind: str, columns: Sequence[str] | None = None, keep_shape: bool = False) -> DataFrame:
    """All-text bronze rows of one kind: file_path, line_no and the entity columns.

    With ``keep_shape`` the field and header counts and the line itself are kept for validation.
    """
    columns = tuple(columns or KIND_COLUMNS[kind])
    d = data_lines(parsed_lines(lines, kind))
    cols = [F.col("file_path"), F.col("line_no")] + [field_by_name(c).alias(c) for c in columns]
    if keep_shape:
        cols += [F.size("fields").alias("n_fields"), F.size("header").alias("n_header"), F.col("line")]
    return d.select(*cols)


def header_check(lines: DataFrame) -> DataFrame:
    """Per landed file: header columns missing, extra or reordered, BOM, CRLF, loadable."""
    first = lines.where(F.col("line_no") == 1).withColumn("kind", file_kind(F.col("file_path")))
    names = F.split(clean_line(F.col("line")), ",", -1)
    expected = (
        F.when(F.col("kind") == "clients", F.array(*[F.lit(c) for c in EXPECTED_HEADER["clients"]]))
        .when(F.col("kind") == "purchases", F.array(*[F.lit(c) for c in EXPECTED_HEADER["purchases"]]))
        .otherwise(F.array().cast("array<string>"))
    )
    df = first.select("file_path", "kind", "line", names.alias("names"), expected.alias("expected"))
    missing = F.filter("expected", lambda x: ~F.array_contains(F.col("names"), x))
    extra = F.filter("names", lambda x: ~F.array_contains(F.col("expected"), x))
    present_in_header = F.filter("names", lambda x: F.array_contains(F.col("expected"), x))
    present_expected = F.filter("expected", lambda x: F.array_contains(F.col("names"), x))
    return df.select(
        "file_path",
        "kind",
        missing.alias("missing_columns"),
        extra.alias("extra_columns"),
        (present_in_header != present_expected).alias("reordered"),
        F.col("line").startswith(BOM).alias("has_bom"),
        F.col("line").endswith("\r").alias("crlf"),
        (F.size(missing) == 0).alias("loadable"),
    )


def manifest(lines: DataFrame) -> DataFrame:
    """Per landed file: kind, physical lines and UTF-8 bytes (lines + newlines between)."""
    return lines.groupBy("file_path").agg(
        F.first(file_kind(F.col("file_path"))).alias("kind"),
        F.count(F.lit(1)).alias("lines"),
        (F.sum(F.octet_length("line")) + F.count(F.lit(1)) - 1).cast("bigint").alias("bytes"),
    )


def require_csv_files(lines: DataFrame, kind: str | None = None) -> None:
    """Raise when no landed file of ``kind`` (any kind by default) ends in '.csv'."""
    prefix = "landing/" if kind is None else f"landing/{kind}/"
    csv = lines.where(F.col("file_path").startswith(prefix) & F.col("file_path").endswith(".csv"))
    if csv.select("file_path").isEmpty():
        raise FileNotFoundError(f"no CSV file to load under {prefix}")
