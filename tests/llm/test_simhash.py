"""SimHash groups against a brute-force version over small made-up texts."""

from __future__ import annotations

import random
import re

import xxhash

from strata.llm import simhash


def plain_fingerprint(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", low)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(rows):
    prints = {i: plain_fingerprint(t) for i, t in rows}
    group = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for i in prints:
            for j in prints:
                if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                    group[i] = group[j] = min(group[i], group[j])
                    changed = True
    return {i: (prints[i], group[i]) for i in prints}


def test_matches_brute_force(spark):
    rng = random.Random(5)
    vocabulary = [f"w{k}é" if k % 7 == 0 else f"W{k}" for k in range(60)]
    base = [[rng.choice(vocabulary) for _ in range(rng.randint(60, 400))] for _ in range(12)]
    texts = [None, "", " \t\n", "one", "One two", "one two three four"]
    for words in base:
        for _ in range(5):
            changed = list(words)
            for _ in range(rng.randint(0, 2)):
                changed[rng.randrange(len(changed))] = "other"
            texts.append(rng.choice([" ", "\n", "  "]).join(changed))
    texts += texts[-3:]
    rows = list(enumerate(texts, start=100))
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, fp int, component_id int")
    got = {r[0]: (r[1] & (1 << 64) - 1, r[2]) for r in simhash.group_near_duplicates(docs).collect()}
    want = plain_groups(rows)
    assert got == want
    assert len({g for _, g in want.values()}) < len(want)


def test_tiles_find_links_across_subtiles():
    rng = random.Random(2)
    a = [rng.getrandbits(64) for _ in range(40)]
    b = [x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for x in a[:20]]
    import numpy as np

    left, right = simhash.tile_links(np.array(a, dtype=np.uint64), np.array(b, dtype=np.uint64), 4)
    assert {frozenset(map(int, p)) for p in zip(left, right)} == {frozenset(p) for p in zip(a, b)}


def test_odd_rows(spark):
    schema = "doc_id long, text string"
    assert simhash.group_near_duplicates(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "a b c d"), (None, None), (3, "a b c d"), (3, "a b c d")]
    got = simhash.group_near_duplicates(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r.component_id or 0, r.doc_id or 0) for r in got) == [(0, 0), (3, 0), (3, 3), (3, 3)]
