"""Benchmark items that documents hold, word for word or reworded.

Passages and items are compared in a latent space, a randomised singular value
decomposition of the TF-IDF rows of all texts, where a passage's vector is the sum of its words' vectors.
Passages with a high cosine are candidates for paraphrases. Some exact copies are far from
their item there, so passages that hold enough of an item's rarest words, or of its answer,
are candidates too, whatever their cosine. The longest common subsequence of words decides:
it has to cover most of the item, or less of it where the cosine is high.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.licenses import file_words
from strata.llm.storage import stored
from strata.llm.suffix_dedup import spans

TERMS = 1 << 14
SLICE = 1 << 10  # rows of a matrix that are summed together
SEGMENT = 1 << 15
BUCKETS = 1 << 12  # of terms, for counting the words that a passage and an item share
CELL = 4  # words whose latent vectors are summed once for all passages


def plain_words(text: str | None) -> list[bytes]:
    """Words of a text in lower case, accented letters included."""
    return file_words((text or "").lower())


class Terms(dict):
    """Term number of a word; None, which stands between documents, is TERMS."""

    def __missing__(self, word: bytes | None) -> int:
        if len(self) > 1 << 20:
            self.clear()
        self[word] = number = TERMS if word is None else zlib.crc32(word) % TERMS
        return number


def term_sets(docs: DataFrame) -> DataFrame:
    """The distinct terms of every document (column text) in full, with a hash of its text: (h, terms)."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in batches:
            for k in range(0, batch.num_rows, 1024):
                some = batch.slice(k, 1024)
                found = [[*{terms[w] for w in set(plain_words(text.as_py()))}] for text in some["text"]]
                yield pa.RecordBatch.from_arrays([some["h"], pa.array(found, pa.list_(pa.int16()))], ["h", "terms"])

    return stored(docs.select(F.xxhash64("text").alias("h"), "text").mapInArrow(find, "h long, terms array<short>"), "terms")


def summed(parts: DataFrame, rows: int, columns: int) -> np.ndarray:
    """Sum of the matrices that tasks return as slices of SLICE rows (slice, part). Only the sum reaches the driver."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for name, part in zip(*(c.to_pylist() for c in batch.columns)):
                total[name] = total.get(name, 0) + np.frombuffer(part, np.float32).astype(np.float64)
        for name, part in total.items():
            yield pa.RecordBatch.from_pydict({"slice": [name], "part": [part.tobytes()]})

    out = np.zeros((rows, columns))
    for row in parts.repartition("slice").mapInArrow(add, "slice long, part binary").collect():
        out[row["slice"] * SLICE : (row["slice"] + 1) * SLICE] = np.frombuffer(row["part"]).reshape(-1, columns)
    return out


def slices(matrix: np.ndarray) -> pa.RecordBatch:
    """A task's matrix for :func:`summed`."""
    parts = [matrix[k : k + SLICE].astype(np.float32).tobytes() for k in range(0, len(matrix), SLICE)]
    return pa.RecordBatch.from_pydict({"slice": [*range(len(parts))], "part": parts})


def term_weights(sets: DataFrame) -> np.ndarray:
    """Inverse document frequency of every term over all documents (column terms)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TERMS + 1, np.int64)
        for batch in batches:
            seen[:TERMS] += np.bincount(batch.column(0).flatten().to_numpy(), minlength=TERMS)
            seen[TERMS] += batch.num_rows
        used = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(seen[used])], ["term", "docs"])

    rows = sets.select("terms").mapInArrow(count, "term long, docs long").groupBy("term").agg(F.sum("docs").alias("docs"))
    seen = np.zeros(TERMS + 1)
    for row in rows.collect():  # TERMS + 1 rows at most
        seen[row.term] = row.docs
    return np.log((1 + seen[TERMS]) / (1 + seen[:TERMS])).astype(np.float32) + np.float32(0.01)


def latent_space(sets: DataFrame, weights: np.ndarray, rank: int, common: int = 0) -> np.ndarray:
    """Latent vector of every term, weighted: a randomised SVD of the TF-IDF rows of all distinct texts (h, terms).

    The first ``common`` directions are left out: they tell languages and everyday words apart,
    which makes all passages of one language look alike.
    Tasks multiply their texts with the current basis and return a matrix of
    terms by rank, so the texts themselves never leave Spark.
    """
    texts = stored(sets.where(F.size("terms") > 0).dropDuplicates(["h"]).select("terms"), "texts")
    width = rank + common + 8

    def product(basis: np.ndarray, small: bool) -> np.ndarray:
        """A'(A basis), or (A basis)'(A basis) if ``small``."""

        def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros((width if small else TERMS, width), np.float32)
            for batch in batches:
                for k in range(0, batch.num_rows, 256):
                    lists = batch.column(0).slice(k, 256)
                    used, at = np.unique(lists.flatten().to_numpy(), return_inverse=True)
                    rows = np.zeros((len(lists), len(used)), np.float32)
                    rows[np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy()), at] = weights[used][at]
                    rows /= np.linalg.norm(rows, axis=1, keepdims=True) + 1e-9
                    image = rows @ basis[used]
                    if small:
                        total += image.T @ image
                    else:
                        total[used] += rows.T @ image
            yield slices(total)

        return summed(texts.mapInArrow(multiply, "slice long, part binary"), width if small else TERMS, width)

    basis = np.random.default_rng(1).standard_normal((TERMS, width)).astype(np.float32)
    for _ in range(2):
        basis = np.linalg.qr(product(basis, False) + 1e-6 * basis)[0].astype(np.float32)
    _, turn = np.linalg.eigh(product(basis, True))
    return (weights[:, None] * (basis @ turn[:, ::-1][:, common : common + rank])).astype(np.float32)


@dataclass
class Item:
    """A benchmark item, ready for word-by-word comparison."""

    key: object
    words: list[bytes]
    asked: frozenset[bytes]
    needed: int = 1  # so many of the asked words have to be near
    answered: bool = False  # whether the asked words are those of its answer

    def __post_init__(self) -> None:
        self.places: dict[bytes, int] = defaultdict(int)
        for k, w in enumerate(self.words):
            self.places[w] |= 1 << k

    def overlap(self, passage: list[bytes]) -> float:
        """Share of the item in its longest common subsequence with a passage."""
        full = (1 << len(self.words)) - 1
        row, places = full, self.places
        for w in passage:
            if w in places:
                both = row & places[w]
                row = (row + both | row - both) & full
        return 1 - row.bit_count() / len(self.words)


def prepared_items(rows: list, weights: np.ndarray, min_overlap: float, min_answer: float, spare: int = 3) -> list[Item]:
    """Items with the words that a passage is asked for before it is compared.

    These are the words of the answer. An item without one asks for its rarest words,
    ``spare`` more than an accepted passage may lack, so that only passages whose
    overlap is too small in any case are passed over.
    """
    terms, out = Terms(), []
    for row in rows:
        words, answer = plain_words(row.text), frozenset(plain_words(row.answer))
        if answer:
            out.append(Item(row.id, words, answer, max(1, int(np.ceil(min_answer * len(answer)))), True))
        else:
            lacking = int((1 - min_overlap) * len(words) + 1e-6)
            rare = sorted(set(words), key=lambda w: (-weights[terms[w]], w))[: lacking + spare]
            out.append(Item(row.id, words, frozenset(rare), max(1, len(rare) - lacking)))
    return [i for i in out if i.words]


class Group:
    """Items of about one length, with their latent vectors and the items that ask for each word."""

    def __init__(self, length: int, items: list[Item], space: np.ndarray, asked: dict[bytes, int]) -> None:
        self.length, self.step, self.items = length, max(1, length // 4), items
        terms = Terms()
        vectors = np.array([space[[terms[w] for w in i.words]].sum(axis=0) for i in items])
        self.vectors = vectors / (np.linalg.norm(vectors, axis=1, keepdims=True) + 1e-9)
        self.needed = np.array([i.needed for i in items])
        self.sizes = np.array([len(i.words) for i in items])
        self.buckets = np.full((len(items), self.sizes.max()), BUCKETS)
        for row, i in zip(self.buckets, items):
            row[: len(i.words)] = [terms[w] % BUCKETS for w in i.words]
        pairs = sorted((asked[w], k) for k, i in enumerate(items) for w in i.asked)
        self.askers = np.array([k for _, k in pairs])
        self.begins = np.searchsorted([w for w, _ in pairs], np.arange(len(asked) + 1))

    def answered(self, at: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Passages (one begins every step) with enough of the words an item asks for in or next to them, and those items."""
        step, counts = self.step, np.diff(self.begins)[words]
        who = self.askers[spans(self.begins[words], counts)]
        at, words = np.repeat(at, counts), np.repeat(words, counts)
        passages = (at // step + 1)[:, None] - np.arange((self.length + 2 * step) // step + 1)
        there = (passages >= 0) & (passages * step + self.length + step > at[:, None])
        n, n_words = len(self.items), len(self.begins)
        found = np.unique(((passages * n + who[:, None]) * n_words + words[:, None])[there]) // n_words
        pairs, found = np.unique(found, return_counts=True)
        passages, who = np.divmod(pairs, n)
        enough = found >= self.needed[who]
        return passages[enough], who[enough]


@dataclass(frozen=True)
class Limits:
    """What a passage needs to count as holding an item."""

    min_cosine: float
    min_overlap: float
    close_cosine: float
    close_overlap: float


class Search:
    """Search of items among the passages of documents, by latent cosine and by the words that the items ask for."""

    def __init__(self, items: list[Item], space: np.ndarray, limits: Limits) -> None:
        self.limits = limits
        self.space = np.vstack([space, np.zeros((1, space.shape[1]), np.float32)])
        self.asked = {w: k for k, w in enumerate(sorted({w for i in items for w in i.asked}))}
        by_length: dict[int, list[Item]] = defaultdict(list)
        for item in items:
            by_length[round(np.log(len(item.words)) / np.log(1.25))].append(item)
        self.groups = [Group(max(1, round(1.25**k)), some, space, self.asked) for k, some in sorted(by_length.items())]
        self.margin = max((g.length + 2 * g.step for g in self.groups), default=1)  # no passage touches two documents

    def running_sums(self, numbers: np.ndarray) -> np.ndarray:
        """Sums of the words' latent vectors up to every CELL-th word, from the words' term numbers."""
        cells = self.space[numbers[0::CELL]]
        for k in range(1, CELL):
            cells += self.space[numbers[k::CELL]]
        return np.cumsum(np.vstack([np.zeros((1, cells.shape[1]), np.float32), cells]), axis=0)

    @staticmethod
    def vectors(sums: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Latent vectors of length one of the passages that begin at ``starts``, to whole cells."""
        ends = np.minimum(-(-(starts + length) // CELL), len(sums) - 1)
        out = sums[ends] - sums[starts // CELL]
        out /= np.sqrt(np.einsum("ij,ij->i", out, out))[:, None] + 1e-3
        return out

    @staticmethod
    def share_enough(group: Group, numbers: np.ndarray, starts: np.ndarray, rows: np.ndarray, items: np.ndarray, share: float) -> np.ndarray:
        """Whether enough of an item's words stand anywhere in a passage; if not, they can't stand there in order."""
        used, rows = np.unique(rows, return_inverse=True)
        starts = starts[used]
        window = starts[:, None] + np.arange(-group.step, group.length + group.step)
        present = np.zeros((len(starts), BUCKETS + 1), bool)
        present[np.arange(len(starts))[:, None], numbers[np.clip(window, 0, len(numbers) - 1)] % BUCKETS] = True
        return present[rows[:, None], group.buckets[items]].sum(axis=1) >= share * group.sizes[items] - 1e-6

    def candidates(self, group: Group, numbers: np.ndarray, sums: np.ndarray, at: np.ndarray, words: np.ndarray, end: int, block: int = 1024) -> Iterator[tuple]:
        """Passages to compare word by word: (start, item of the group, cosine), each once."""
        step = group.step
        passages, who = group.answered(at, words)
        inside = passages * step + group.length <= end
        passages, who = passages[inside], who[inside]
        n, known = len(group.items), np.sort(passages * len(group.items) + who)
        for k in range(0, len(who), block):
            vectors = self.vectors(sums, passages[k : k + block] * step, group.length)
            cosines = np.einsum("ij,ij->i", vectors, group.vectors[who[k : k + block]])
            near = cosines >= self.limits.min_cosine
            yield from zip(*(x[near].tolist() for x in (passages[k : k + block] * step, who[k : k + block], cosines)))
        n_passages = max(0, end - group.length) // step + 1
        for k in range(0, n_passages, block):
            some = np.arange(k, min(k + block, n_passages))
            cosines = self.vectors(sums, some * step, group.length) @ group.vectors.T
            rows, items = np.nonzero(cosines >= self.limits.close_cosine)
            enough = self.share_enough(group, numbers, some * step, rows, items, self.limits.close_overlap)
            rows, items = rows[enough], items[enough]
            pairs = some[rows] * n + items
            new = np.searchsorted(known, pairs, side="right") == np.searchsorted(known, pairs)
            yield from zip(*(x[new].tolist() for x in (some[rows] * step, items, cosines[rows, items])))

    def segment(self, docs: list[tuple[object, list[bytes]]], terms: Terms) -> Iterator[tuple]:
        """Hits in some documents, laid end to end with blanks between: (document, item, cosine, overlap)."""
        blank = [None] * self.margin
        tokens = [*blank, *chain.from_iterable((*words, *blank) for _, words in docs)]
        owners = np.cumsum([self.margin, *(len(w) + self.margin for _, w in docs)])
        known = np.array([*map(self.asked.get, tokens, repeat(-1))])
        at = np.flatnonzero(known >= 0)
        numbers = np.full(-(-len(tokens) // CELL) * CELL, TERMS)
        numbers[: len(tokens)] = [*map(terms.__getitem__, tokens)]
        sums = self.running_sums(numbers)
        for group in self.groups:
            best: dict[tuple[int, int], tuple[float, float]] = {}
            for start, k, cosine in self.candidates(group, numbers, sums, at, known[at], len(tokens)):
                end = start + group.length + group.step
                item, passage = group.items[k], tokens[max(0, start - group.step) : end]
                overlap = item.overlap(passage)
                close = cosine >= self.limits.close_cosine
                if overlap < (self.limits.close_overlap if close else self.limits.min_overlap):
                    continue
                if item.answered and len(item.asked.intersection(passage)) < item.needed:
                    continue
                owner = int(np.searchsorted(owners, end - 1, side="right")) - 1  # the last document that begins before the end
                pair = (min(max(owner, 0), len(docs) - 1), k)
                best[pair] = max(best.get(pair, (0.0, 0.0)), (overlap, cosine))
            for (owner, k), (overlap, cosine) in best.items():
                yield docs[owner][0], group.items[k].key, cosine, overlap


def find_leaks(
    docs: DataFrame,
    items: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
    answer_col: str | None = None,
    rank: int = 64,
    common: int = 16,
    min_cosine: float = -1.0,
    min_overlap: float = 0.75,
    close_cosine: float = 0.65,
    close_overlap: float = 0.6,
    min_answer: float = 0.5,
    block_items: int = 5_000,
) -> DataFrame:
    """Pairs of a document and a benchmark item that it holds.

    Returns one row per pair: both ids, cosine (in the latent space) and overlap (share
    of the item's words found in order). A pair needs ``min_overlap``, or ``close_overlap``
    where a passage reaches ``close_cosine``, as paraphrases do. ``min_cosine`` can narrow
    the search further, which can lose copies. Word counts and the latent
    space, of ``rank`` directions after the ``common`` ones, cover all documents in full. Items are searched in
    blocks of ``block_items``, each in one pass over the documents, so what a task
    holds does not grow with the benchmark. ``min_answer`` is the share of the
    answer's words, one at least, that must be near; items without an answer are judged by
    their text alone. Texts without words match nothing. Rows with the same id count as one
    document, and so do rows with a NULL id.
    """
    limits = Limits(min_cosine, min_overlap, close_cosine, close_overlap)
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    answer = F.col(answer_col) if answer_col else F.lit(None)
    asked = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).alias("text"), answer.cast("string").alias("answer"))
    asked = stored(asked.distinct(), "items")
    blocks = 1 + asked.count() // block_items
    sets = term_sets(own)
    weights = term_weights(sets)
    space = latent_space(sets, weights, rank, common)
    kinds = own.schema["id"].dataType.simpleString(), asked.schema["id"].dataType.simpleString()
    schema = f"id {kinds[0]}, item {kinds[1]}, cosine double, overlap double"

    def search(some: list[Item]) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast((some, space))

        def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder, terms = Search(*shared.value, limits), Terms()
            waiting: list[tuple[object, list[bytes]]] = []
            size = 0

            def found() -> pa.RecordBatch:
                columns = [*zip(*finder.segment(waiting, terms))] or [[]] * 4
                return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, types)], ["id", "item", "cosine", "overlap"])

            for batch in batches:
                types = [batch.schema.field(0).type, item_type, pa.float64(), pa.float64()]
                for key, text in zip(batch.column(0), batch.column(1)):
                    words = plain_words(text.as_py())
                    for start in range(0, len(words), SEGMENT):  # parts of long texts overlap
                        part = words[max(0, start - 2 * finder.margin) : start + SEGMENT]
                        waiting.append((key.as_py(), part))
                        size += len(part) + finder.margin
                        if size >= SEGMENT:
                            yield found()
                            waiting, size = [], 0
            if waiting:
                yield found()

        return own.mapInArrow(scan, schema)

    item_type = pa.string() if kinds[1] == "string" else pa.int64() if kinds[1] == "bigint" else pa.int32()
    hits = docs.sparkSession.createDataFrame([], schema)
    for block in range(blocks):
        rows = asked.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()  # about block_items
        if some := prepared_items(rows, weights, min_overlap, min_answer):
            hits = hits.union(search(some))
    best = hits.groupBy("id", "item").agg(F.max("cosine").alias("cosine"), F.max("overlap").alias("overlap"))
    return best.withColumnsRenamed({"id": id_col, "item": item_id_col})
