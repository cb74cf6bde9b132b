"""Language identification by cross-parsing.

A text is read with the suffix automaton of each language's training text: take
the longest match, start a new phrase, and so on. The language that needs the
fewest phrases describes the text best. Each automaton is stored as a table whose
missing transitions already lead back to the root and carry a flag, so thousands
of text blocks advance together, one letter a step.
"""

from __future__ import annotations

from collections import Counter
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
LANES = 8192
_NEW = np.int32(-(2**31))


def alphabet(samples: tuple[str, ...], size: int = 60) -> np.ndarray:
    """Symbol of every character below U+10000: 0 pads, 1 is anything but a letter, 2 a rare letter, then the common ones."""
    folded = [chr(c).lower()[:1] for c in range(0x10000)]
    letters = [x for x, _ in sorted(Counter("".join(samples).lower()).items(), key=lambda p: (-p[1], p[0])) if x.isalpha()]
    number = {x: k for k, x in enumerate(letters[:size], start=3)}
    return np.array([number.get(x, 2) if x.isalpha() else 1 for x in folded], np.int32)


def symbols(text: str, table: np.ndarray) -> np.ndarray:
    """Symbols of a text, with runs of non-letters as one."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    found = np.where(codes < 0x10000, table[np.minimum(codes, 0xFFFF)], 2)
    return found[np.append(True, (found[1:] != 1) | (found[:-1] != 1))[: len(found)]]


def automaton(text: np.ndarray, width: int) -> np.ndarray:
    """Suffix automaton as a flat table: entry [state + symbol] is the next state, times ``width``.

    Where the text has no such continuation the entry leads on from the root and
    is negative (a new phrase begins). Symbol 0 stays in place. Parsing starts at
    the last state.
    """
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in text.tolist():
        new = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and c not in moves[at]:
            moves[at][c] = new
            at = link[at]
        if at >= 0:
            to = moves[at][c]
            if length[to] != length[at] + 1:
                copy = len(moves)
                moves.append(dict(moves[to]))
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = copy
                while at >= 0 and moves[at].get(c) == to:
                    moves[at][c] = copy
                    at = link[at]
                to = copy
            link[new] = to
        last = new
    start = len(moves)  # from here every letter begins a phrase; letters the text lacks lead back here
    root = np.full(width, start * width, np.int32)
    for c, to in moves[0].items():
        root[c] = to * width
    table = np.tile(root | _NEW, (start + 1, 1))
    for state, own in enumerate(moves):
        table[state, list(own)] = [to * width for to in own.values()]
    table[:, 0] = np.arange(start + 1) * width
    return table.ravel()


@lru_cache(maxsize=2)
def prepared(samples: tuple[str, ...]) -> tuple[np.ndarray, list[np.ndarray]]:
    """Alphabet and one automaton per training text."""
    table = alphabet(samples)
    return table, [automaton(symbols(s, table), int(table.max()) + 1) for s in samples]


def phrases(texts: list[str], samples: tuple[str, ...]) -> np.ndarray:
    """Phrases a symbol that each text (row) needs with each training text (column).

    Texts are read whole, in blocks of BLOCK symbols that each begin a phrase.
    """
    table, machines = prepared(samples)
    width = int(table.max()) + 1
    parts = [symbols(t, table) for t in texts]
    sizes = np.array([len(p) for p in parts])
    blocks = -(-sizes // BLOCK)
    owner, counts = np.repeat(np.arange(len(texts)), blocks), np.zeros((blocks.sum(), len(samples)), np.int64)
    padded = np.zeros(blocks.sum() * BLOCK, np.int32)
    start = 0
    for part, n in zip(parts, blocks.tolist()):
        padded[start : start + len(part)] = part
        start += n * BLOCK
    for a in range(0, len(owner), LANES):
        steps = np.ascontiguousarray(padded[a * BLOCK : (a + LANES) * BLOCK].reshape(-1, BLOCK).T)
        for k, machine in enumerate(machines):
            state = np.full(steps.shape[1], machine[-width], np.int32)
            begun = np.zeros(steps.shape[1], np.int32)
            for step in steps:
                state = machine[state + step]
                begun -= state >> 31
                state &= 0x7FFFFFFF
            counts[a : a + LANES, k] = begun
    out = np.zeros((len(texts), len(samples)))
    np.add.at(out, owner, counts)
    return out / np.maximum(sizes, 1)[:, None]


def training_texts(docs: DataFrame, text_col: str, lang_col: str, max_docs: int, max_chars: int) -> dict[str, str]:
    """Text of each language: at most ``max_docs`` documents and ``max_chars`` characters of them, chosen by hash.

    Copies count once. Of each document the beginning is taken, four times its even share of ``max_chars``.
    """
    known = docs.where(F.col(lang_col).isNotNull() & (F.length(text_col) > 0)).select(
        F.col(lang_col).cast("string").alias("lang"), F.xxhash64(text_col).alias("hash"), F.col(text_col).alias("text")
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("hash"))
    share = F.substring("text", 1, max(1, max_chars // max_docs * 4))
    first = known.select("lang", "hash").distinct().withColumn("rank", rank).where(F.col("rank") <= max_docs)
    chosen = known.join(F.broadcast(first), ["lang", "hash"]).groupBy("lang", "rank").agg(F.min(share).alias("text"))
    found: dict[str, str] = {}
    for row in chosen.orderBy("lang", "rank").collect():
        found[row.lang] = (found.get(row.lang, "") + " " + row.text)[:max_chars]
    return found


def identify_language(
    docs: DataFrame,
    learn_from: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_docs: int = 100,
    max_chars: int = 30_000,
) -> DataFrame:
    """Predict the language of every whole text in ``docs``.

    ``learn_from`` has texts with their language; at most ``max_docs`` and
    ``max_chars`` of each are used. Returns one row per input row: the id,
    lang_pred and score, which is 0.5 for a tie between the two best languages and
    rises towards 1. NULL texts and texts without a letter are ``und`` with score
    0, and so is everything if there is nothing to learn from. Ties go to the
    first language by name.
    """
    known = training_texts(learn_from, text_col, lang_col, max_docs, max_chars)
    names, samples = [*sorted(known)], tuple(known[k] for k in sorted(known))

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        out: list[tuple[str, float]] = []
        for a in range(0, len(texts), 512):
            some = [t or "" for t in texts[a : a + 512]]
            needed = phrases(some, samples) if names else np.zeros((len(some), 1))
            best = needed.argmin(axis=1)
            for text, row, k in zip(some, needed, best):
                if not names or not any(map(str.isalpha, text)):
                    out.append(("und", 0.0))
                else:
                    second = min((x for j, x in enumerate(row) if j != k), default=np.inf)
                    out.append((names[k], 1.0 if second == np.inf else float(second / (second + row[k]))))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    def field(name: str) -> Column:
        return F.col(f"found.{name}")

    own = docs.select(F.col(id_col).alias("id"), predict(F.col(text_col)).alias("found"))
    return own.select(F.col("id").alias(id_col), field("lang_pred"), field("score"))
