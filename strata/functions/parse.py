"""Typing raw text without guessing.

Spark's casts accept more than a data contract should (``0x1p3``, ``1.5d``,
``+20250-01-01``), so every parser first checks the text against a regular
expression and only then casts. All checks run JVM-side inside whole-stage
codegen; no Python touches a row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number: optional sign, digits with an optional fraction (or a
# fraction alone), optional exponent; surrounding blanks allowed.
DECIMAL_RE = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"
# An integer id as a data line may write it: blanks, sign, digits, '.0'.
INTEGER_ID_RE = r"^\s*[+-]?[0-9]+(\.0)?\s*$"
# An integer with an optional fraction that truncates (strict profile).
TRUNCATING_ID_RE = r"^\s*[+-]?[0-9]+(\.[0-9]*)?\s*$"
# A plain integer: optional minus and digits, nothing else.
PLAIN_INTEGER_RE = r"^-?[0-9]+$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
DATETIME_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?$"


def lenient_date(c: Column) -> Column:
    """A real calendar date written YYYY-MM-DD, else NULL."""
    return F.when(c.rlike(DATE_RE), F.try_to_date(c, "yyyy-MM-dd"))


def strict_timestamp_ok(c: Column) -> Column:
    """True when the text is a real date, optionally followed by ' HH:MM:SS'."""
    return c.rlike(DATETIME_RE) & F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd").isNotNull()


def lenient_timestamp(c: Column) -> Column:
    """Timestamp without zone: a date is midnight, a time of day is kept; else NULL."""
    return F.when(strict_timestamp_ok(c), c.try_cast("timestamp_ntz"))


def strict_date(c: Column) -> Column:
    """The date of a leading YYYY-MM-DD, time of day dropped; NULL when not valid."""
    return F.when(strict_timestamp_ok(c), F.try_to_date(F.substring(c, 1, 10), "yyyy-MM-dd"))


def is_decimal_text(c: Column) -> Column:
    return c.rlike(DECIMAL_RE)


def is_integer_text(c: Column) -> Column:
    return c.rlike(INTEGER_ID_RE)


def lenient_amount(c: Column) -> Column:
    """A decimal number as a double (may be infinite after overflow), else NULL."""
    return F.when(is_decimal_text(c), F.trim(c, F.lit(" \t")).try_cast("double"))


def lenient_id(c: Column) -> Column:
    """A text id (blanks, sign, digits, optional '.0') as a bigint, else NULL."""
    return F.when(is_integer_text(c), F.trim(c, F.lit(" \t")).try_cast("decimal(38,0)").try_cast("bigint"))


def strict_id(c: Column) -> Column:
    """A text id whose fraction truncates, as the strict profile types it; else NULL."""
    # A decimal-to-bigint cast truncates toward zero, as the strict profile wants.
    return F.when(c.rlike(TRUNCATING_ID_RE), F.trim(c, F.lit(" \t")).try_cast("decimal(38,10)").try_cast("bigint"))
