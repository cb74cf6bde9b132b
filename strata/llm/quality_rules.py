"""Line-first quality rules, as column expressions only.

Each line of a document is judged on its own: navigation bars and tables drawn
with separators, boilerplate of web pages, shouting, symbol noise, stammered words, and
lines that neither end like a sentence nor have the length of one. Failing lines go.
A document that loses too large a share of its words that way is rejected, and so
is one that is too short or repeats itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm import text_columns as T

SYMBOLS = r"[#*$%&|<>]"
#: Phrases of site furniture, lower case.
BOILERPLATE = (
    "javascript", "cookie policy", "accept cookies", "privacy policy", "terms of use", "terms of service",
    "all rights reserved", "lorem ipsum", "sign in", "log in", "subscribe to our newsletter", "click here",
    "skip to content", "share on", "read more",
)


def keeps_line(line: Column, loose_words: int = 4) -> Column:
    """Whether a line reads like text."""

    def judged(words: Column) -> Column:
        count = F.size(words)
        navigation = T.matches(line, r"[|»›→]") * 4 >= count
        noise = T.matches(line, SYMBOLS + r"{2}") * 4 >= count
        shouting = ~line.rlike(r"\p{Ll}") & (T.matches(line, r"\p{Lu}\p{Lu}") * 2 >= count)
        boilerplate = (count < 12) & F.lower(line).rlike(rf"(?<![\p{{L}}\p{{N}}])({'|'.join(BOILERPLATE)})(?![\p{{L}}\p{{N}}])")
        sentence = (count > loose_words) | line.rlike(r"[.!?…:;。！？][\"'”’»)\]]*\s*$")
        return sentence & ~(navigation | noise | shouting | boilerplate | (T.stutters(words) * 3 >= count))

    return T.let(T.words(line), judged)


def apply_quality_rules(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_kept_share: float = 0.5,
) -> DataFrame:
    """Measure every document, clean it line by line and decide whether to keep it.

    Returns one row per input row: the id, n_words, word_chars (code points in
    words), n_symbols, n_dup_lines (lines equal to an earlier one), n_repeat_words
    (words in 5-word runs that occur twice or more), base_failed (too few words or
    too many repeated ones), clean_text (the lines that pass) and kept, which is
    false if base_failed or if under ``min_kept_share`` of the words are left. NULL
    and empty texts have no words and are not kept. Nothing is shuffled.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    own = docs.select(F.col(id_col).alias("id"), text.alias("text"), T.words(text).alias("words"))
    passed = F.filter(T.lines(F.col("text")), keeps_line)
    measured = own.select(
        "id",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        T.matches(F.col("text"), SYMBOLS).alias("n_symbols"),
        T.repeats(T.lines(F.col("text"))).alias("n_dup_lines"),
        T.repeated_window_words(F.col("words"), 5).alias("n_repeat_words"),
        F.array_join(passed, "\n").alias("clean_text"),
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    left = F.size(T.words(F.col("clean_text"))) >= min_kept_share * F.col("n_words")
    judged = measured.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & left)
    return judged.withColumnRenamed("id", id_col)
