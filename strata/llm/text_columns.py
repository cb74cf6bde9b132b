"""Text measures as Spark column expressions. NULL texts count as empty."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` worked out once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Runs without ASCII white space."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE + "+"), "")


def lines(text: Column) -> Column:
    """Lines that hold a word, as they stand."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(WORD))


def matches(text: Column, pattern: str) -> Column:
    """How often a pattern occurs."""
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(pattern)).cast("long")


def repeats(items: Column) -> Column:
    """How many items equal an earlier one."""
    return let(items, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long")


def stutters(tokens: Column) -> Column:
    """How many words equal the one before."""
    return let(tokens, lambda w: F.size(F.filter(w, lambda x, i: x == F.get(w, i - 1))))


def repeated_window_words(tokens: Column, width: int) -> Column:
    """How many words stand in a run of ``width`` words that occurs twice or more, the first time included.

    Runs are compared by 64-bit hashes. One array per text is sorted; texts
    without a repeated run skip that.
    """

    def hashes(w: Column) -> Column:
        runs = F.transform(w, lambda x, i: F.xxhash64(x, *(F.get(w, i + k) for k in range(1, width))))
        return F.slice(runs, 1, F.size(w) - width + 1)

    def covered(h: Column) -> Column:
        ranked = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("x"), i.alias("i"))))
        same = lambda s, k, other: F.coalesce(F.get(s, other)["x"] == F.get(s, k)["x"], F.lit(False))
        twice = let(
            ranked,
            lambda s: F.transform(
                F.filter(F.sequence(F.lit(0), F.size(s) - 1), lambda k: same(s, k, k - 1) | same(s, k, k + 1)),
                lambda k: F.get(s, k)["i"],
            ),
        )
        step = lambda p: F.transform(p, lambda x, k: F.least(F.lit(width), F.coalesce(F.get(p, k + 1) - x, F.lit(width))))
        return let(F.array_sort(twice), lambda p: F.aggregate(step(p), F.lit(0), lambda a, b: a + b))

    hashed = F.transform(tokens, lambda t: F.xxhash64(t))
    count = let(hashed, lambda w: let(hashes(w), lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), covered(h))))
    return F.when(F.size(tokens) > width, F.coalesce(count, F.lit(0))).otherwise(0).cast("long")
