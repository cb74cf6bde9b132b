"""Missing-value words of the strict profile.

The strict profile reads CSV the way pandas' ``read_csv`` does by default: a
field whose whole text equals one of these words is missing. The match is
exact and case-sensitive, with no trimming.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# pandas 2.x read_csv default NA strings, empty string included.
STRICT_MISSING_WORDS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)


def is_missing_word(c: Column) -> Column:
    """True when the text is exactly a strict missing-value word (NULL stays NULL)."""
    return c.isin(*STRICT_MISSING_WORDS)


def null_missing_word(c: Column) -> Column:
    """The text, or NULL when it is a strict missing-value word."""
    return F.when(~is_missing_word(c), c)
