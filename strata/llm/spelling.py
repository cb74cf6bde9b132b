"""Spelling variants: words one letter apart, and the common form behind each.

Letters fall into groups, and a word is the counts of its letters by group. One
inserted, deleted or replaced letter adds at most one to one count and takes at most
one from another. Words are arranged in a trie by successive counts; a depth-first
search walks it with a surplus and a deficit of one to spend, and the words at its
leaves are compared letter by letter.

The first levels of the trie are coarse: a few classes of letters. Each subtree below
them is one task's work, and a word visits the subtrees that its budget can reach.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

LETTERS = r"[A-Za-zÀ-ÿ]+"
GROUPS = 20
#: Pairs that a search hands over without going deeper, and letters compared at a time.
LEAF_PAIRS = 256
BLOCK_LETTERS = 1 << 23


def word_counts(docs: DataFrame, text_col: str = "text", letters: str = LETTERS) -> DataFrame:
    """Words of all texts, A-Z lower-cased, and how often each occurs: (word, n)."""
    found = docs.select(F.explode(F.regexp_extract_all(F.col(text_col), F.lit(letters), F.lit(0))).alias("word"))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return found.groupBy(F.translate("word", upper, upper.lower()).alias("word")).agg(F.count("*").alias("n"))


def codes(words: pa.Array) -> np.ndarray:
    """Code points of words of one length, a row each."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def group_counts(letters: np.ndarray, groups: int) -> np.ndarray:
    """How many letters of each word fall into each group."""
    places = letters % groups + np.arange(len(letters), dtype=np.int64)[:, None] * groups
    return np.bincount(places.ravel(), minlength=len(letters) * groups).reshape(-1, groups)


def one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Which rows of ``a`` and ``b`` differ by exactly one inserted, deleted or replaced letter."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    long, short = (a, b) if a.shape[1] > b.shape[1] else (b, a)
    same_start = np.logical_and.accumulate(long[:, :-1] == short, 1).sum(1)
    same_end = np.logical_and.accumulate((long[:, 1:] == short)[:, ::-1], 1).sum(1)
    return same_start + same_end >= short.shape[1]


def trie_search(known: np.ndarray, asked: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (row of ``known``, row of ``asked``) whose counts may be one edit apart.

    ``known`` is in lexicographic order, so a node of the trie is a range of rows.
    All asked words that still have budget go down together.
    """

    def visit(depth: int, low: int, high: int, alive: np.ndarray, surplus: np.ndarray, deficit: np.ndarray):
        if depth == known.shape[1] or (high - low) * len(alive) <= LEAF_PAIRS:
            yield np.repeat(np.arange(low, high), len(alive)), np.tile(alive, high - low)
            return
        column, own = known[low:high, depth], asked[alive, depth]
        cuts = [0, *(np.flatnonzero(np.diff(column)) + 1).tolist(), len(column)]
        for a, b in zip(cuts, cuts[1:]):
            over = own - column[a]
            more, less = surplus - np.maximum(over, 0), deficit - np.maximum(-over, 0)
            left = (more >= 0) & (less >= 0)
            if left.any():
                yield from visit(depth + 1, low + a, low + b, alive[left], more[left], less[left])

    budget = np.ones(len(asked), np.int64)
    yield from visit(0, 0, len(known), np.arange(len(asked)), budget, budget)


def near_words(known: np.ndarray, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of ``known`` and of ``asked`` (code points) that are one edit apart."""
    counts = group_counts(known, GROUPS)
    order = np.lexsort(counts.T[::-1])
    found, waiting, size = [(np.empty(0, np.int64),) * 2], [], 0

    def verify() -> None:
        i, j = (np.concatenate(x) for x in zip(*waiting))
        i = order[i]
        step = max(1, BLOCK_LETTERS // known.shape[1])
        for k in range(0, len(i), step):
            near = one_edit(known[i[k : k + step]], asked[j[k : k + step]])
            found.append((i[k : k + step][near], j[k : k + step][near]))

    for pair in trie_search(counts[order], group_counts(asked, GROUPS)):
        waiting.append(pair)
        size += len(pair[0])
        if size * known.shape[1] > BLOCK_LETTERS:
            verify()
            waiting, size = [], 0
    if waiting:
        verify()
    return tuple(np.concatenate(x) for x in zip(*found))


def _routes(classes: int) -> np.ndarray:
    """Changes of a coarse count vector that one edit can make, one of each pair of opposites; no change comes first."""
    steps = [s for s in product((0, 1, -1), repeat=classes) if s.count(1) <= 1 and s.count(-1) <= 1]
    return np.array([s for s in steps if s >= (0,) * classes])


def near_summary(words: DataFrame, classes: int = 4) -> DataFrame:
    """For each word with a near one: n_near, and the most frequent near word (form, form_n; ties: the smallest).

    ``words`` has distinct, non-empty words with their n. ``classes`` sets how finely
    the work is dealt out: a task holds the words of one coarse count vector.
    """
    routes = _routes(classes)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.array(pa.compute.utf8_length(batch["word"]))
            for size in np.unique(sizes):
                some = batch.filter(pa.array(sizes == size))
                coarse = group_counts(codes(some["word"]), GROUPS)
                coarse = np.add.reduceat(coarse, np.arange(classes) * GROUPS // classes, axis=1)
                for k, step in enumerate(routes):
                    to = coarse + step
                    real = (to >= 0).all(1)
                    to = to[real].astype(np.int32)
                    keys = pa.Array.from_buffers(pa.binary(4 * classes), len(to), [None, pa.py_buffer(to.tobytes())])
                    home = pa.array(np.full(len(to), k == 0))
                    yield pa.RecordBatch.from_arrays(
                        [keys.cast(pa.binary()), home, *some.filter(pa.array(real)).columns], ["subtree", "home", "word", "n"]
                    )

    def search(group: pa.Table) -> pa.Table:
        home = group["home"].combine_chunks()
        own, guests = group.filter(home), group.filter(pa.compute.invert(home))
        found = [(pa.array([], pa.string()), pa.array([], pa.string()), pa.array([], pa.int64()))]
        if len(own):
            known, words = codes(own["word"]), own["word"].combine_chunks()
            sizes = np.array(pa.compute.utf8_length(guests["word"]), np.int64)
            for size in (None, *np.unique(sizes).tolist()):
                asked = own if size is None else guests.filter(pa.array(sizes == size))
                i, j = near_words(known, known if size is None else codes(asked["word"]))
                if size is None:
                    i, j = i[i < j], j[i < j]
                others = asked["word"].combine_chunks()
                found.append((words.take(i), others.take(j), asked["n"].combine_chunks().take(j)))
                found.append((others.take(j), words.take(i), own["n"].combine_chunks().take(i)))
        pairs = pa.table([pa.chunked_array(x) for x in zip(*found)], ["word", "form", "form_n"])
        pairs = pairs.sort_by([("word", "ascending"), ("form_n", "descending"), ("form", "ascending")])
        best = pairs.group_by("word", use_threads=False).aggregate([("form", "count"), ("form", "first"), ("form_n", "first")])
        return best.select(["word", "form_count", "form_first", "form_n_first"]).rename_columns(["word", "n_near", "form", "form_n"])

    dealt = words.select("word", "n").mapInArrow(deal, "subtree binary, home boolean, word string, n long")
    parts = dealt.groupBy("subtree").applyInArrow(search, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form")).alias("best")
    return parts.groupBy("word").agg(F.sum("n_near").alias("n_near"), best).select(
        "word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n")
    )


def follow_forms(words: DataFrame) -> DataFrame:
    """Add ``root``: from a word along ``form`` to the last. Each round doubles the steps taken.

    Forms must not run in circles; here each is at least twice as frequent as its word.
    """
    known = stored(words.where("form is not null").select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = known.select(F.col("word").alias("root"), F.col("root").alias("further"))
        longer = stored(known.join(ahead, "root", "left").select("word", "root", "further"), "roots")
        known = longer.select("word", F.coalesce("further", "root").alias("root"))
        if longer.where("further is not null").isEmpty():
            return words.join(known, "word", "left").withColumn("root", F.coalesce("root", "word"))


def group_spelling_variants(
    docs: DataFrame,
    text_col: str = "text",
    min_letters: int = 5,
    min_count: int = 3,
    min_ratio: int = 2,
) -> DataFrame:
    """The words of all texts with the form that each is a variant of.

    A word has at least ``min_letters`` letters and occurs ``min_count`` times. Its form
    is the most frequent word one edit away (ties: the smallest in code-point order), if
    that occurs at least ``min_ratio`` times as often; else NULL. Returns word, form,
    root (the last form reached from the word, or the word itself), n, n_near (words one
    edit away) and form_n. NULL and empty texts have no words, repeated rows count
    each time, other columns are ignored, and an empty table gives an empty result.
    """
    words = word_counts(docs, text_col).where((F.length("word") >= min_letters) & (F.col("n") >= min_count))
    words = stored(words, "words")
    near = words.join(near_summary(words), "word", "left")
    common = F.col("form_n") >= min_ratio * F.col("n")
    formed = near.select(
        "word",
        F.when(common, F.col("form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("form_n")).alias("form_n"),
    )
    return follow_forms(stored(formed, "forms")).select("word", "form", "root", "n", "n_near", "form_n")
