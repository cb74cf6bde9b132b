"""Column-level helpers: missing-value words, parsing, money and labels."""

from strata.functions.labels import (
    delivery_date,
    format_money,
    month_label,
    percent_change,
    week_label,
)
from strata.functions.missing import STRICT_MISSING_WORDS, is_missing_word, null_missing_word
from strata.functions.money import MONEY_TYPE, money, money_sum, to_double
from strata.functions.parse import (
    is_decimal_text,
    is_integer_text,
    lenient_amount,
    lenient_date,
    lenient_timestamp,
    strict_date,
    strict_id,
    strict_timestamp_ok,
)

__all__ = [
    "MONEY_TYPE",
    "STRICT_MISSING_WORDS",
    "delivery_date",
    "format_money",
    "is_decimal_text",
    "is_integer_text",
    "is_missing_word",
    "lenient_amount",
    "lenient_date",
    "lenient_timestamp",
    "money",
    "money_sum",
    "month_label",
    "null_missing_word",
    "percent_change",
    "strict_date",
    "strict_id",
    "strict_timestamp_ok",
    "to_double",
    "week_label",
]
