"""Calendar labels, percent change and money formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_label(d: Column) -> Column:
    """'YYYY-MM' of a date or timestamp; sorts like the date."""
    return F.date_format(d, "yyyy-MM")


def week_label(d: Column) -> Column:
    """Monday-to-Sunday range holding a date, e.g. '2024-12-30/2025-01-05'.

    ``concat`` keeps a NULL date NULL (``concat_ws`` would give empty text).
    """
    monday = F.trunc(d, "week")
    return F.concat(monday.cast("string"), F.lit("/"), F.date_add(monday, 6).cast("string"))


def percent_change(cur: Column, prev: Column) -> Column:
    """round((cur - prev) / prev * 100, 2), half-up; NULL when prev is 0 or NULL."""
    return F.round(F.try_divide(cur - prev, F.when(prev != 0, prev)) * 100, 2)


def format_money(c: Column) -> Column:
    """Two decimals, a point, no thousands separator, a space and the euro sign."""
    return F.format_string("%.2f €", c)


def delivery_date(source_file: Column) -> Column:
    """The YYYY-MM-DD delivery folder of a source file path."""
    return F.try_to_date(F.regexp_extract(source_file, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1), "yyyy-MM-dd")
