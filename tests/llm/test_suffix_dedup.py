"""Repeated strings against a brute-force removal over small made-up texts."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pytest
import zstandard

from strata.llm import suffix_dedup


def plain(rows, length):
    first = {}
    datas = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, data in datas:
        for s in range(len(data) - length + 1):
            first[data[s : s + length]] = min(i, first.get(data[s : s + length], i))
    out = []
    for (i, _), (order, data) in zip(rows, datas):
        gone = bytearray(len(data) + 1)
        for s in range(len(data) - length + 1):
            if first[data[s : s + length]] < order:
                gone[s : s + length] = b"\1" * length
        spans = sum(gone[k] and not (k and gone[k - 1]) for k in range(len(data)))
        out.append((i, len(data), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return sorted(out, key=repr)


@pytest.mark.parametrize("length", [20, 50])
def test_matches_brute_force(spark, length, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 4096)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BYTES", 512)
    rng = random.Random(length)
    line = lambda n: "".join(rng.choices("abcdé \n\0", k=n))
    shared = [line(n) for n in (length // 2, length - 1, length, length + 1, 3 * length, 400)]
    texts = [None, "", "a" * (length - 1), "a" * length, "a" * 900, "ab" * 300, "é" * length]
    for _ in range(60):
        parts = [line(rng.randint(0, 150))]
        for _ in range(rng.randint(0, 3)):
            whole = rng.choice(shared)
            parts += [whole[rng.randint(0, 9) :], line(rng.randint(0, 80))]
        texts.append("".join(parts))
    texts += texts[-4:]
    ids = rng.sample(range(-50, 1000), len(texts))
    rows = list(zip(ids, texts)) + [(None, texts[20]), (ids[30], texts[30]), (ids[31], texts[40])]
    docs = spark.createDataFrame([(i, t, b"x") for i, t in rows], "doc_id long, text string, kept binary").repartition(5)
    got = suffix_dedup.remove_repeated_strings(docs, length=length).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in got), key=repr) == plain(rows, length)


def test_strings_of_one_anchor_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "BUCKET_BYTES", 4096)
    monkeypatch.setattr(suffix_dedup, "PART_WINDOWS", 500, raising=False)
    monkeypatch.setattr(suffix_dedup, "CHUNK_BYTES", 4096)
    rng, search = random.Random(8), suffix_dedup.first_documents

    def bounded(batches, length):
        assert sum(int((sizes - length + 1).sum()) for _, sizes, _ in batches) <= 2 * 4096
        return search(batches, length)

    monkeypatch.setattr(suffix_dedup, "first_documents", bounded)
    line = lambda n: "".join(rng.choices("abcdefgh", k=n))
    passage = line(60)
    rows = [(k, line(30) + passage + line(30)) for k in rng.sample(range(5000), 1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = suffix_dedup.remove_repeated_strings(docs).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_spans, bytes(r.kept)) for r in got), key=repr) == plain(rows, 50)


def test_memory_per_byte_of_a_long_document():
    rng = np.random.default_rng(1)
    text = rng.integers(97, 122, 16 << 20, np.uint8).tobytes()
    row = {"ids": [1], "sizes": [len(text)], "bytes": len(text), "texts": zstandard.compress(text, 1)}
    tracemalloc.start()
    suffix_dedup.Chunk(row, 50, 3).counted()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12 * len(text)


def test_whole_characters_and_empty_table(spark):
    schema = "doc_id long, text string"
    assert suffix_dedup.remove_repeated_strings(spark.createDataFrame([], schema)).count() == 0
    rows = [(1, "x" + "é" * 30), (2, "é" * 26 + "end")]
    docs = spark.createDataFrame(rows, schema)
    got = suffix_dedup.remove_repeated_strings(docs, length=51, whole_characters=True)
    assert [bytes(r.kept).decode() for r in got.orderBy("doc_id").collect()] == ["x" + "é" * 30, "end"]
