"""Packing: every token is placed once, no sequence overflows, and few sequences are used."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from strata.llm import packing

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def checked(counts, capacity):
    """Number of sequences of a layout whose runs place every piece once and leave no gap."""
    filled, ranks = defaultdict(list), defaultdict(set)
    for length, rank, n, first, offset in packing.layout(counts, capacity):
        for k in range(n):
            filled[first + k].append((offset, length))
            assert rank + k not in ranks[length]
            ranks[length].add(rank + k)
    assert {k: len(v) for k, v in ranks.items()} == {k: n for k, n in counts.items() if n}
    assert all(max(v) < counts[k] for k, v in ranks.items())
    for slots in filled.values():
        end = 0
        for offset, length in sorted(slots):
            assert offset == end
            end += length
        assert end <= capacity
    return len(filled)


@pytest.mark.parametrize("seed", range(6))
def test_layout_is_valid_and_tight(seed):
    rng = random.Random(seed)
    capacity = rng.choice([64, 256, 1024])
    counts = Counter(min(capacity, int(rng.expovariate(2 / capacity)) + 1) for _ in range(5000))
    used = checked(counts, capacity)
    least = -(-sum(k * n for k, n in counts.items()) // capacity)
    assert used <= least * 1.01 + 1


def test_layout_corner_cases():
    assert packing.layout({}, 16) == []
    assert checked({1: 100}, 16) == 7
    assert checked({16: 5, 9: 4, 7: 4}, 16) == 9
    assert checked({1: 10**5, 16: 3}, 16) == 6253


def test_pieces_round_trip(spark):
    words = ["the", "Größe", "naïve", "x" * 300, "\n\n", "<|endoftext|>", "12345", "!!"]
    rng = random.Random(1)
    texts = [None, "", " ", *(" ".join(rng.choices(words, k=rng.randint(1, 900))) for _ in range(30))]
    texts += ["a <|endoftext|> b<|endoftext|>", " " * 1_000_000 + "end", "\n \t" * 5000, "a" * 300_000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(None, "no id", 0), (5, texts[5], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, length int").repartition(3)
    got = packing.pack_documents(docs, RANKS, capacity=128).collect()
    plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want = Counter()
    for i, text, _ in rows:
        ids = np.array([*plain.encode(text or "", add_special_tokens=False).ids, 2], dtype="<u4")
        first = len(ids) % 128 or 128
        for k, start in enumerate([0, *range(first, len(ids), 128)]):
            piece = ids[start : first + k * 128]
            want[i, k, start, len(piece), zlib.crc32(piece.tobytes())] += 1
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in got) == want
    sequences = defaultdict(list)
    for r in got:
        sequences[r.sequence_id].append((r.offset, r.length))
    for slots in sequences.values():
        assert all(a + n == b for (a, n), (b, _) in zip(sorted(slots), sorted(slots)[1:]))
        assert min(slots)[0] == 0 and sum(n for _, n in slots) <= 128


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), RANKS).count() == 0
