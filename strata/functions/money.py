"""Reproducible money arithmetic.

Double sums depend on the order of addition, which Spark does not fix. Amounts
are therefore summed as decimals, which is exact and associative, and turned
back into doubles only at the interface. Partial sums computed map-side merge
to the same result whatever the partitioning.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# Thirty integer digits and eight decimals: exact for any amount written with
# up to eight decimals, and a sum overflows only beyond 10^30.
MONEY_TYPE = DecimalType(38, 8)


def money(c: Column) -> Column:
    """An amount as an exact decimal (NULL for NULL, NaN or infinity); amounts of 10^30 or more raise."""
    return F.when(~F.isnan(c) & (F.abs(c) != F.lit(float("inf"))), c.cast(MONEY_TYPE))


def money_sum(c: Column) -> Column:
    """Exact decimal sum of a double amount column; NULL over no amounts."""
    return F.sum(money(c))


def to_double(c: Column) -> Column:
    """A decimal money value as a double."""
    return c.cast("double")
