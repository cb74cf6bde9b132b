"""Packing of tokenized documents into sequences of a fixed length.

Lengths are integers up to the sequence length, so the whole packing problem is
a histogram. The layout is computed from that histogram alone and is then looked
up by every piece from its length and its rank among pieces of that length; the
number of documents never matters to the planning step.

The layout follows linear grouping: long pieces are sorted and cut into groups
of equal size, each rounded up to its longest member; good combinations of the
few rounded lengths are repeated as often as they last; the pieces' real lengths
are put back, and the short pieces go best-fit into the room that is left.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pandas as pd
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strata.llm.storage import stored

#: How byte-level BPE splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_SPACE = re.compile(r"\s{10000}")
GROUPS = 2048
_RANK_BITS = 50


@lru_cache(maxsize=2)
def encoder(ranks_file: str) -> Callable[[str], list[int]]:
    """Byte-level BPE from a rank file; the end-of-text mark is one token, numbered after the others.

    The fast encoder recurses once per character of white space, so texts with very long
    runs go to the slower one beside it, ``<name>.json``, which gives the same tokens.
    """
    with open(ranks_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    special = {"<|endoftext|>": len(ranks)}
    fast = tiktoken.Encoding(os.path.basename(ranks_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    slow = lru_cache(1)(lambda: Tokenizer.from_file(f"{os.path.splitext(ranks_file)[0]}.json"))

    def encode(text: str) -> list[int]:
        if LONG_SPACE.search(text):
            return slow().encode(text, add_special_tokens=False).ids
        return fast.encode(text, allowed_special="all")

    return encode


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of ``n`` tokens; only the first may be shorter than ``capacity``."""
    first = n % capacity
    starts = ([0] if first else []) + list(range(first, n, capacity))
    return [(s, first if first and s == 0 else capacity) for s in starts]


def _grouped(counts: dict[int, int], groups: int) -> list[tuple[int, list[list[int]]]]:
    """Equal-sized groups of pieces, longest first: (rounded length, [[length, pieces], ...])."""
    size = -(-sum(counts.values()) // groups) if counts else 1
    out: list[tuple[int, list[list[int]]]] = []
    room = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not room:
                out.append((length, []))
                room = size
            taken = min(left, room)
            out[-1][1].append([length, taken])
            left, room = left - taken, room - taken
    return out


def _take(members: list[list[int]], pieces: int) -> list[tuple[int, int]]:
    """Take that many pieces out of a group: [(pieces up to here, their length), ...]."""
    out, done = [], 0
    while done < pieces:
        length, n = members[0]
        used = min(n, pieces - done)
        done += used
        out.append((done, length))
        members[0][1] -= used
        if used == n:
            members.pop(0)
    return out


def _best_fill(sizes: list[int], left: list[int], capacity: int) -> Counter:
    """The longest remaining group with the other groups that fill the rest of a sequence best: {group: times}."""
    first = next(g for g, n in enumerate(left) if n)
    reached, steps = 1 << sizes[first], []
    limit = (1 << capacity + 1) - 1
    for g in range(first, len(sizes)):
        for _ in range(min(left[g] - (g == first), capacity // sizes[g])):
            more = reached | reached << sizes[g] & limit
            if more == reached:
                break
            steps.append((g, reached))
            reached = more
    total, used = reached.bit_length() - 1, Counter([first])
    for g, before in reversed(steps):
        if not before >> total & 1:
            used[g] += 1
            total -= sizes[g]
    return used


def layout(counts: dict[int, int], capacity: int, groups: int = GROUPS) -> list[tuple[int, int, int, int, int]]:
    """Where pieces go, from the number of pieces of each length.

    Returns runs (length, first rank, pieces, first sequence, offset): the n
    pieces of that length from that rank on stand at that offset of n successive
    sequences.
    """
    short = capacity // 8
    runs: list[tuple[int, int, int, int, int]] = []
    ranks: Counter = Counter()
    rooms: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room left: [(first sequence, sequences)]
    sequences = 0

    def put(length: int, pieces: int, first: int, offset: int) -> None:
        runs.append((length, ranks[length], pieces, first, offset))
        ranks[length] += pieces

    members = _grouped({k: n for k, n in counts.items() if k > short}, groups)
    sizes, left = [s for s, _ in members], [sum(n for _, n in m) for _, m in members]
    while any(left):
        used = _best_fill(sizes, left, capacity)
        times = min(left[g] // n for g, n in used.items())
        slots = [g for g, n in used.items() for _ in range(n)]
        for g, n in used.items():
            left[g] -= n * times
        taken = [_take(members[g][1], times) for g in slots]
        ends = sorted({0, *(e for slot in taken for e, _ in slot)})
        for a, b in pairwise(ends):  # sequences with the same real lengths
            offset = 0
            for slot in taken:
                length = next(k for e, k in slot if e >= b)
                put(length, b - a, sequences + a, offset)
                offset += length
            rooms[capacity - offset].append((sequences + a, b - a))
        sequences += times

    for length in sorted((k for k in counts if k <= short), reverse=True):
        pieces = counts[length]
        while pieces:
            room = next((r for r in range(length, capacity) if rooms[r]), capacity)
            if room == capacity and not rooms[capacity]:
                rooms[capacity].append((sequences, n := -(-pieces // (capacity // length))))
                sequences += n
            first, n = rooms[room].pop()
            each = min(room // length, pieces)
            n_used = min(n, pieces // each)
            if n_used < n:
                rooms[room].append((first + n_used, n - n_used))
            for k in range(each):
                put(length, n_used, first, capacity - room + k * length)
            rooms[room - each * length].append((first, n_used))
            pieces -= each * n_used
    return runs


PIECES = "id {id}, piece int, start long, length long, ids_crc32 long, task int, place long"


def tokenized_pieces(docs: DataFrame, id_col: str, text_col: str, ranks_file: str, end_id: int, capacity: int) -> DataFrame:
    """Cut every document's tokens into pieces, numbered within their task and length (column place)."""

    def tokenize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, seen, encode = TaskContext.get().partitionId(), Counter(), encoder(ranks_file)
        for batch in batches:
            rows = []
            for key, text in zip(batch["id"], batch["text"]):
                ids = np.array([*encode(text or ""), end_id], dtype="<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    rows.append((key, k, start, length, zlib.crc32(ids[start : start + length]), task, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=["id", "piece", "start", "length", "ids_crc32", "task", "place"], dtype=object)

    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return own.mapInPandas(tokenize, PIECES.format(id=own.schema["id"].dataType.simpleString()))


def pack_documents(
    docs: DataFrame,
    ranks_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    capacity: int = 1024,
    end_id: int = 2,
) -> DataFrame:
    """Pack all documents into as few sequences of at most ``capacity`` tokens as the layout finds.

    A document is its byte-level BPE tokens (``ranks_file`` holds the vocabulary)
    and ``end_id``; NULL counts as empty. Longer ones are cut, the first piece
    taking the remainder. Returns per piece: the id, piece, start (its document's
    tokens before it), length, ids_crc32 (checksum of the tokens as little-endian
    32-bit numbers), sequence_id and offset. NULL and repeated ids are packed
    like any other row; an empty input gives an empty result.
    """
    pieces = stored(tokenized_pieces(docs, id_col, text_col, ranks_file, end_id, capacity), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.partitionBy("length").orderBy("task")) - F.col("n")
    per_task = per_task.select("task", "length", before.alias("before"))
    counts = {r.length: r.n for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}  # capacity rows at most
    runs = np.array(sorted(layout(counts, capacity)) or np.empty((0, 5)), dtype=np.int64)
    starts = (runs[:, 0] << _RANK_BITS) + runs[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def placed(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(starts, (length.to_numpy() << _RANK_BITS) + rank.to_numpy(), side="right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + rank.to_numpy() - run[:, 1], "offset": run[:, 4]})

    ranked = pieces.join(per_task, ["task", "length"]).withColumn("at", placed("length", F.col("place") + F.col("before")))
    return ranked.select(F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "at.sequence_id", "at.offset")
