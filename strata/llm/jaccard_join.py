"""Groups of documents whose sets of word n-grams overlap, found exactly with R-trees of count vectors.

Shingles are hashed into groups, and a document is a point: how many of its shingles
fall into each. Two documents share no more shingles than the smaller counts of each
group add up to. An R-tree keeps the largest counts below each node, so a whole
branch is ruled out where even they are too small. The sets also differ in at least as
many shingles as there are small classes that hold an odd number of one's shingles and an
even number of the other's, which rules out nearly all other pairs before their texts are
read. What is left is compared exactly.

One tree over everything would not fit a task. Two documents that are alike enough also
share one of their rarest shingles, so there is a tree for each such shingle:

1. equal sets count as one document, and shingles are counted to rank them by rarity;
2. each document is first compared with one other that shares most of its rare
   shingles, which joins large groups of near copies at a linear cost;
3. the trees find the pairs that are still apart; a large one is dealt out in tiles.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.components import components
from strata.llm.storage import stored

GROUPS = 128
FANOUT = 16
#: Points of a tree, and queries that it gets at once.
TREE_POINTS = 4096
#: Most classes whose parity is kept for a set; a power of two.
PARITIES = 1 << 12
#: Counters of shingles; a power of two.
BINS = 1 << 20
#: Ids that are broadcast at most.
FEW_IDS = 1 << 20
_SLICE = 1 << 10
_LAST = 2**63 - 1


def shingles(text: str | None, words: int) -> np.ndarray:
    """Hashes of the distinct runs of ``words`` words, in order; a shorter text is one run. A-Z count as a-z."""
    tokens = (text or "").encode().lower().split()
    hashed = np.fromiter(map(xxhash.xxh64_intdigest, tokens), np.uint64, len(tokens))
    width = min(words, len(tokens))
    if not width:
        return hashed
    out = np.full(len(tokens) - width + 1, width, np.uint64)
    for k in range(width):
        out = (out ^ out >> np.uint64(31)) * np.uint64(0x9E3779B97F4A7C15) + hashed[k : k + len(out)]
    out ^= out >> np.uint64(32)
    out *= np.uint64(0xD6E8FEB86659FD93)
    return np.unique(out ^ out >> np.uint64(32))


def needed(a, b, percent: int):
    """The least number of shared shingles with which sets of ``a`` and ``b`` are alike enough."""
    return -(-percent * (a + b) // (100 + percent))


def parities(own: np.ndarray) -> bytes:
    """One bit per class of a set's shingles: whether it holds an odd number. There are two to four classes a shingle, PARITIES at most."""
    bits = min(max(64, 2 << len(own).bit_length()), PARITIES)
    return np.packbits(np.bincount((own % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).tobytes()


def few_differences(left: tuple, right: tuple, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether the parities of sets ``i`` and ``j`` allow them to be alike enough. A side is (sizes, list of parities)."""

    def rows(parts: list[bytes], which: np.ndarray, width: int) -> np.ndarray:
        used, at = np.unique(which, return_inverse=True)  # halves of a wider row add up to a narrower one
        return np.stack([np.bitwise_xor.reduce(np.frombuffer(parts[k], np.uint64).reshape(-1, width)) for k in used])[at]

    a, b = left[0][i], right[0][j]
    shared = needed(a, b, percent)
    allowed, possible = a + b - 2 * shared, np.minimum(a, b) >= shared
    widths = np.minimum(*(np.array([len(x) // 8 for x in parts])[k] for (_, parts), k in ((left, i), (right, j))))
    out = np.zeros(len(i), bool)
    for width in np.unique(widths):
        same = np.flatnonzero(possible & (widths == width))
        step = max(1, (1 << 19) // width)
        for some in (same[k : k + step] for k in range(0, len(same), step)):
            unlike = rows(left[1], i[some], width) ^ rows(right[1], j[some], width)
            out[some] = np.bitwise_count(unlike).sum(axis=1, dtype=np.int64) <= allowed[some]
    return out


def commonness(texts: DataFrame, words: int) -> np.ndarray:
    """How common the shingles of each of BINS classes are, as the number of binary digits of their count."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BINS, np.int64)
        waiting, size = [], 0
        for batch in batches:
            for text in batch.column(0):
                waiting.append(shingles(text.as_py(), words) % np.uint64(BINS))
                size += len(waiting[-1])
                if size > BINS:
                    total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=BINS)
                    waiting, size = [], 0
        if waiting:
            total += np.bincount(np.concatenate(waiting).astype(np.int64), minlength=BINS)
        if total.any():
            parts = [part.tobytes() for part in total.reshape(-1, _SLICE)]
            yield pa.RecordBatch.from_pydict({"slice": [*range(len(parts))], "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, counts in zip(*(c.to_pylist() for c in batch.columns)):
                total[name] = total.get(name, 0) + np.frombuffer(counts, np.int64)
        for name, counts in total.items():
            digits = np.ceil(np.log2(counts + 1)).astype(np.uint8)
            yield pa.RecordBatch.from_pydict({"slice": [name], "counts": [digits.tobytes()]})

    kinds = "slice long, counts binary"
    out = np.zeros((BINS // _SLICE, _SLICE), np.uint8)
    for row in texts.mapInArrow(count, kinds).repartition("slice").mapInArrow(add, kinds).collect():  # one byte a class
        out[row["slice"]] = np.frombuffer(row["counts"], np.uint8)
    return out.ravel()


def described(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Per document (id, text): n, two checksums of its set, its counts by group, its parities and its rarest shingles.

    The rarest are so many that a set without any of them shares too few of the others.
    """
    common = docs.sparkSession.sparkContext.broadcast(commonness(docs.select("text"), words))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                some, rows = batch.slice(k, 256), []
                for text in some["text"]:
                    own = shingles(text.as_py(), words)
                    counts = np.bincount((own >> np.uint64(40)).astype(np.int64) % GROUPS, minlength=GROUPS)
                    order = np.argsort(common.value[own % np.uint64(BINS)], kind="stable")
                    others = -(-percent * len(own) // 100)  # so many any set alike enough shares
                    rare = own[order[: len(own) - others + 1]]
                    marks = (f.reduce(own, initial=0, dtype=np.uint64).view(np.int64) for f in (np.add, np.bitwise_xor))
                    rows.append((len(own), *map(int, marks), counts.astype(np.min_scalar_type(counts.max())).tobytes(), parities(own), rare.view(np.int64)))
                kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64()))
                names = ["id", "n", "total", "mix", "counts", "parities", "rare"]
                yield pa.RecordBatch.from_arrays([some["id"], *(pa.array(list(c), t) for c, t in zip(zip(*rows), kinds))], names)

    kinds = "id long, n long, total long, mix long, counts binary, parities binary, rare array<long>"
    return docs.select("id", "text").mapInArrow(describe, kinds)


class CountTree:
    """R-tree of points (counts by group). A node has the largest counts, the least size and the labels below it."""

    def __init__(self, points: np.ndarray, sizes: np.ndarray, labels: np.ndarray) -> None:
        self.order = np.lexsort((*points.T[:8], sizes, labels))
        self.levels = [(points[self.order], sizes[self.order], labels[self.order], labels[self.order])]
        while len(self.levels[-1][0]) > 1:
            most, least, low, high = self.levels[-1]
            cuts = np.arange(0, len(most), FANOUT)
            parts = (np.maximum, most), (np.minimum, least), (np.minimum, low), (np.maximum, high)
            self.levels.append(tuple(f.reduceat(x, cuts) for f, x in parts))

    def search(self, points: np.ndarray, sizes: np.ndarray, labels: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, point) of different labels that may be alike enough."""
        query, node = np.arange(len(points)), np.zeros(len(points), np.int64)
        for depth, (most, least, low, high) in reversed([*enumerate(self.levels)]):
            kept = []
            for k in range(0, len(query), 1 << 14):
                q, x = query[k : k + (1 << 14)], node[k : k + (1 << 14)]
                shared = np.minimum(points[q], most[x]).sum(1)
                apart = (low[x] != labels[q]) | (high[x] != labels[q])
                kept.append(apart & (shared >= needed(sizes[q], least[x], percent)))
            kept = np.concatenate(kept) if kept else np.empty(0, bool)
            query, node = query[kept], node[kept]
            if depth:
                below = len(self.levels[depth - 1][0])
                query = np.repeat(query, FANOUT)
                node = (node[:, None] * FANOUT + np.arange(FANOUT)).ravel()
                query, node = query[node < below], node[node < below]
        return query, self.order[node]


def side(of: DataFrame, name: str) -> DataFrame:
    """Columns of one side of a pair: its id is called ``name``, the others end in it."""
    return of.select(*(F.col(c).alias(name if c == "id" else f"{c}_{name}") for c in of.columns))


def promising(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose parities allow them to be alike enough."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [(batch[f"n_{x}"].to_numpy(), batch[f"parities_{x}"].to_pylist()) for x in "ab"]
            own = np.arange(batch.num_rows)
            yield batch.select(["a", "b"]).filter(pa.array(few_differences(*sides, own, own, percent)))

    known = sets.select("id", "n", "parities")
    both = pairs.join(side(known, "a"), "a").join(side(known, "b"), "b")
    return both.select("a", "b", "n_a", "n_b", "parities_a", "parities_b").mapInArrow(check, "a long, b long")


def alike(pairs: DataFrame, docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets are alike enough, compared in full.

    Up to FEW_IDS documents are picked by a broadcast of their ids, more by a shuffle.
    """
    left = stored(pairs.distinct(), "pairs")

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, batch.num_rows, 256):
                some = batch.slice(k, 256)
                found = pa.array([shingles(text.as_py(), words).tobytes() for text in some["text"]], pa.binary())
                yield pa.RecordBatch.from_arrays([some["id"], found], ["id", "set"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = []
            for a, b in zip(batch["set_a"], batch["set_b"]):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                hit.append(len(np.intersect1d(a, b, assume_unique=True)) >= needed(len(a), len(b), percent))
            yield batch.select(["a", "b"]).filter(pa.array(hit, pa.bool_()))

    wanted = left.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    if wanted.count() <= FEW_IDS:
        wanted = F.broadcast(wanted)
    texts = docs.join(wanted, "id").select("id", "text").mapInArrow(whole, "id long, set binary")
    both = left.join(side(texts, "a"), "a").join(side(texts, "b"), "b")
    return both.select("a", "b", "set_a", "set_b").mapInArrow(compare, "a long, b long").distinct()


def still_apart(shared: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs that the trees can't rule out, of documents with different labels that share a rare shingle.

    ``shared`` has (key, id, label). Documents with the label in the middle, which is that
    of any majority, only wait to be found. Large trees are dealt out in tiles.
    """
    asks = F.col("label") != F.col("main")
    middle = shared.groupBy("key").agg(F.percentile_approx("label", 0.5).alias("main"), F.min("label").alias("low"), F.max("label").alias("high"))
    mixed = shared.join(middle.where("low < high").select("key", "main"), "key")
    parts = lambda x: F.greatest(F.lit(1), F.ceil(x / TREE_POINTS)).cast("int")
    tiles = mixed.groupBy("key").agg(parts(F.count("*")).alias("trees"), parts(F.count(F.when(asks, 1))).alias("turns"))
    known = mixed.join(tiles, "key").join(sets.select("id", "n", "counts", "parities"), "id")

    def dealt(own: str, others: str) -> tuple[Column, Column]:
        return F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias("own"), F.explode(F.sequence(F.lit(0), F.col(others) - 1)).alias("other")

    point = F.struct("id", "label", "n", "counts", "parities")
    trees = known.select("key", *dealt("trees", "turns"), point.alias("point"), F.lit(None).alias("query"))
    turns = known.where(asks).select("key", *dealt("turns", "trees"), F.lit(None).alias("point"), point.alias("query"))
    tiles = trees.union(turns.select("key", "other", "own", "point", "query")).toDF("key", "tree", "turn", "point", "query")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(batch["points"], batch["queries"]):
                if not all(len(x or ()) for x in row):
                    continue
                ids, labels, sizes, counts, marks = zip(*([x.values.field(k) for k in range(5)] for x in row))
                labels, sizes = ([x.to_numpy() for x in column] for column in (labels, sizes))
                counts = [np.stack([np.frombuffer(c, f"u{len(c) // GROUPS}").astype(np.int32) for c in x.to_pylist()]) for x in counts]
                query, point = CountTree(counts[0], sizes[0], labels[0]).search(counts[1], sizes[1], labels[1], percent)
                points, queries = ((n, x.to_pylist()) for n, x in zip(sizes, marks))
                near = few_differences(queries, points, query, point, percent)
                query, point = query[near], point[near]
                a, b = ids[1].to_numpy()[query], ids[0].to_numpy()[point]
                yield pa.RecordBatch.from_arrays([pa.array(f(a, b)) for f in (np.minimum, np.maximum)], ["a", "b"])

    grouped = tiles.groupBy("key", "tree", "turn").agg(F.collect_list("point").alias("points"), F.collect_list("query").alias("queries"))
    return grouped.select("points", "queries").mapInArrow(search, "a long, b long")


def join_similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, min_percent: int = 80
) -> DataFrame:
    """Link documents whose shared shingles are at least ``min_percent`` of all that they have, and group them.

    Returns one row per input row: the id, n_shingles (distinct runs of ``shingle_words``
    words; a shorter text is one run) and component_id, the smallest id reachable by links.
    Ids are whole numbers; rows with one id count as one document when links are followed,
    those with a NULL id too. NULL texts and texts without words link with nothing. Other
    columns are ignored, and an empty table gives an empty result.
    """
    own = docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit(_LAST)).alias("id"), F.col(text_col).alias("text"))
    sets = stored(described(own, shingle_words, min_percent), "sets")
    same = sets.where("n > 0").groupBy("n", "total", "mix").agg(F.min("id").alias("least"))
    copies = sets.select("id", "n", "total", "mix").join(same, ["n", "total", "mix"]).where("id <> least")
    copies = copies.select(F.col("least").alias("a"), F.col("id").alias("b"))

    rare = sets.select("id", F.explode("rare").alias("key"))
    several = rare.withColumn("m", F.count("*").over(Window.partitionBy("key"))).where("m > 1").select("key", "id")
    shared = several.join(same.select(F.col("least").alias("id")).distinct(), "id", "left_semi")
    shared = stored(shared, "shared")
    members = F.xxhash64("id")
    keys = shared.groupBy("key").agg(
        F.count("*").alias("m"), F.min("id").alias("leader"), F.bit_xor(members).alias("mix"), F.sum(F.pmod(members, F.lit(2**31))).alias("total")
    )
    keys = keys.where("m > 1").groupBy("m", "leader", "mix", "total").agg(F.min("key").alias("key"), F.count("*").alias("times"))
    shared = stored(shared.join(keys.select("key", "leader", "times"), "key"), "shared")

    led = shared.where("id <> leader").groupBy("id", "leader").agg(F.sum("times").alias("times"))
    led = led.groupBy("id").agg(F.max_by("leader", "times").alias("leader"))
    led = promising(led.select(F.col("leader").alias("a"), F.col("id").alias("b")), sets, min_percent)
    links = stored(alike(led, own, shingle_words, min_percent), "links")

    labels = components(links)
    labelled = shared.join(labels, shared.id == labels.node, "left").select("key", "id", F.coalesce("component", "id").alias("label"))
    labelled = stored(labelled, "labelled")
    more = alike(still_apart(labelled, sets, min_percent), own, shingle_words, min_percent)
    groups = components(links.union(more).union(copies))
    return sets.join(groups, sets.id == groups.node, "left").select(
        F.nullif("id", F.lit(_LAST)).alias(id_col),
        F.col("n").alias("n_shingles"),
        F.nullif(F.coalesce("component", "id"), F.lit(_LAST)).alias("component_id"),
    )
