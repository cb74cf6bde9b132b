"""Conversations rebuilt from the quotations in messages, with DataFrame functions only.

A reply quotes what it answers, and quotes nest: ``> >`` is what the quoted message
quoted. Messages are cut into passages of one quote level. Every quoted passage is
joined by hash to the latest earlier message that has it as its own words, and the
least nested quotation found names the message replied to. Following replies upwards,
in steps that double, gives each message its conversation and its place in it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm import text_columns as T
from strata.llm.storage import stored

MARK = r"^[ \t]*>(?:[ \t]?>)*[ \t]?"
#: A line that only introduces a quotation, in several languages.
INTRODUCTION = r"(?i)\b(wrote|writes|schrieb.*|écrit|escribió)\s*:\s*$"


def _level(line: Column) -> Column:
    return F.length(F.regexp_replace(F.regexp_extract(line, MARK, 0), "[^>]", ""))


def _lines(text: Column) -> Column:
    """Lines with their quote level and their words; lines that introduce a quotation are blank."""
    parsed = F.transform(
        F.split(F.coalesce(text, F.lit("")), "\r?\n"),
        lambda x: F.struct(_level(x).alias("level"), F.regexp_replace(x, MARK, "").alias("body")),
    )

    def introduces(all_lines: Column, x: Column, i: Column) -> Column:
        deeper = lambda k: F.coalesce(F.get(all_lines, i + k)["level"] > x["level"], F.lit(False))
        return x["body"].rlike(INTRODUCTION) & (deeper(1) | deeper(2))

    blank = lambda lines: F.transform(
        lines,
        lambda x, i: F.struct(x["level"].alias("level"), F.when(introduces(lines, x, i), "").otherwise(x["body"]).alias("body")),
    )
    return T.let(parsed, blank)


def own_text(text: Column) -> Column:
    """A message without quotations and the lines that introduce them."""
    own = F.filter(_lines(text), lambda x: x["level"] == 0)
    return F.trim(F.regexp_replace(F.array_join(F.transform(own, lambda x: x["body"]), "\n"), r"\n{3,}|^\n+|\n+$", "\n\n"), F.lit(" \n"))


def passages(text: Column) -> Column:
    """Runs of lines of one level as (level, text), lower case, with single spaces."""

    def joined(lines: Column) -> Column:
        follows = lambda x, i: (F.get(lines, i - 1)["level"] == x["level"]) & F.get(lines, i - 1)["body"].rlike(T.WORD)
        start = lambda x: F.concat(F.lit("\n"), x["level"].cast("string"), F.lit(" "))
        parts = F.transform(lines, lambda x, i: F.concat(F.when(F.coalesce(follows(x, i), F.lit(False)), " ").otherwise(start(x)), x["body"]))
        return F.split(F.array_join(parts, ""), "\n")

    runs = F.transform(T.let(_lines(text), joined), lambda x: F.trim(F.regexp_replace(F.lower(x), T.SPACE + "+", " ")))
    pairs = F.transform(runs, lambda x: F.struct(F.split(x, " ", 2)[0].try_cast("int").alias("level"), F.get(F.split(x, " ", 2), F.lit(1)).alias("text")))
    return F.filter(pairs, lambda x: x["text"].isNotNull())


def _replied_to(found: DataFrame) -> DataFrame:
    """The message that each message replies to: (id, parent).

    ``found`` has the passages of all messages, in blocks of successive ids. The
    latest earlier source is looked for within the block, and else is the last one
    of the blocks before, so that no task sees all messages with a common passage.
    """
    key = ["hash", "chars"]
    sources = found.where("level = 0").select(*key, "block", "id", F.col("id").alias("source"), F.lit(None).cast("int").alias("level"))
    quotes = found.where("level > 0").select(*key, "block", "id", F.lit(None).cast("long").alias("source"), "level")
    events = stored(sources.union(quotes).distinct(), "passages")
    before = Window.partitionBy(*key, "block").orderBy("id").rangeBetween(Window.unboundedPreceding, -1)
    near = events.withColumn("near", F.max("source").over(before)).where("level is not null").drop("source")
    ends = events.groupBy(*key, "block").agg(F.max("source").alias("last"))
    earlier = Window.partitionBy(*key).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ends = ends.withColumn("far", F.max("last").over(earlier)).drop("last").where("far is not null")
    linked = near.join(ends, [*key, "block"], "left").withColumn("parent", F.coalesce("near", "far")).where("parent is not null")
    weighed = linked.groupBy("id", "level", "parent").agg(F.sum("chars").alias("chars"))
    best = weighed.groupBy("id").agg(F.max(F.struct(-F.col("level"), "chars", "parent")).alias("best"))
    return best.select("id", "best.parent")


def _rooted(replies: DataFrame) -> DataFrame:
    """First message of the conversation and number of steps to it, for every reply: (id, up, steps).

    Each round follows twice as many replies at once; a reply whose conversation is known is left alone.
    """
    going = stored(replies.select("id", F.col("parent").alias("up"), F.lit(1).cast("long").alias("steps")), "replies")
    done: list[DataFrame] = []
    while True:
        known = reduce(DataFrame.union, done, going).select(F.col("id").alias("up"), F.col("up").alias("next"), F.col("steps").alias("more"))
        moved = stored(going.join(known, "up", "left"), "replies")
        done.append(moved.where("next is null").select("id", "up", "steps"))
        going = moved.where("next is not null").select("id", F.col("next").alias("up"), (F.col("steps") + F.col("more")).alias("steps"))
        if going.isEmpty():
            return reduce(DataFrame.union, done)


def rebuild_conversations(messages: DataFrame, id_col: str = "message_id", text_col: str = "text", blocks: int | None = None) -> DataFrame:
    """Link messages by what they quote.

    Ids are whole numbers that grow with time. Returns one row per input row: the
    id, conversation_id (id of its first message), parent_id (the message replied to,
    NULL if none is found), turn (replies between it and the first message; ordered
    by turn and id, every reply follows what it answers) and text without quotations.
    A message with a NULL id stands alone, with a NULL conversation_id. Rows with the
    same id are one message when linked. NULL texts become empty. ``blocks`` is the
    number of id ranges in which common passages are looked up.
    """
    own = messages.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    parts = own.where("id is not null").select("id", F.explode(passages(F.col("text"))).alias("p"))
    hashed = parts.select("id", "p.level", F.xxhash64("p.text").alias("hash"), F.length("p.text").cast("long").alias("chars"))
    blocks = blocks or int(messages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = stored(hashed.repartitionByRange(blocks, "id").withColumn("block", F.spark_partition_id()), "passages")
    replies = stored(_replied_to(found), "replies")
    placed = replies.join(_rooted(replies), "id")
    linked = own.join(placed, "id", "left")
    return linked.select(
        F.col("id").alias(id_col),
        F.coalesce("up", "id").alias("conversation_id"),
        F.col("parent").alias("parent_id"),
        F.coalesce("steps", F.lit(0)).alias("turn"),
        own_text(F.col("text")).alias("text"),
    )
