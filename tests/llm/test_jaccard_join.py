"""The n-gram join against a comparison of all pairs; the texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from strata.llm import jaccard_join


def plain(rows, words=5, percent=80):
    last = 2**63
    sets = []
    for key, text in rows:
        tokens = (text or "").encode().lower().split()
        width = min(words, len(tokens))
        runs = {tuple(tokens[k : k + width]) for k in range(len(tokens) - width + 1)} if width else set()
        sets.append((last if key is None else key, runs))
    root = {key: key for key, _ in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, (a, x) in enumerate(sets):
        for b, y in sets[:i]:
            if x and y and 100 * len(x & y) >= percent * len(x | y):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    blank = lambda x: None if x == last else x
    return sorted(((blank(k), len(x), blank(find(k))) for k, x in sets), key=repr)


def check(spark, rows):
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n int, id string").repartition(4)
    got = jaccard_join.join_similar_documents(docs).collect()
    want = plain(rows)
    assert sorted((tuple(r) for r in got), key=repr) == want
    return want


@pytest.mark.parametrize("points", [4096, 8])
def test_matches_all_pairs(spark, monkeypatch, points):
    monkeypatch.setattr(jaccard_join, "TREE_POINTS", points)
    rng = random.Random(points)
    word = lambda: "".join(rng.choices("abcdé", k=3))
    shared = [word() for _ in range(40)]
    texts = [None, "", " \n", "one", "One", "a b c d", "a b c d e", "A b c  d\te", "x " * 3000, "x " * 2999 + "y"]
    for _ in range(12):
        base = [word() for _ in range(rng.choice((6, 30, 80, 200)))] + rng.choice(([], shared))
        for _ in range(rng.choice((1, 3, 12))):
            copy = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 40))):
                copy[rng.randrange(len(copy))] = word()
            texts.append(" ".join(copy))
    rows = list(zip(rng.sample(range(-99, 9999), len(texts)), texts))
    rows += [(None, "nobody else has these few words"), (None, texts[20]), rows[15], rows[16], (rows[17][0], texts[40])]
    want = check(spark, rows)
    assert 20 < sum(r[0] != r[2] for r in want) < len(rows) - 10


def test_tree_finds_all_that_the_bound_allows():
    rng = np.random.default_rng(3)
    points = rng.poisson(2, (700, jaccard_join.GROUPS))
    points[1::3] = points[::3][: len(points[1::3])] + (rng.random((len(points[1::3]), jaccard_join.GROUPS)) < 0.1)
    sizes, labels = points.sum(1), rng.integers(0, 300, 700)
    found = jaccard_join.CountTree(points, sizes, labels).search(points, sizes, labels, 80)
    shared = np.minimum(points[:, None], points[None]).sum(2)
    near = (180 * shared >= 80 * (sizes[:, None] + sizes)) & (labels[:, None] != labels)
    assert near.sum() > 200
    assert set(zip(*(x.tolist() for x in found))) == set(zip(*(x.tolist() for x in np.nonzero(near))))


def test_parities_keep_all_that_are_alike_and_little_else():
    rng = np.random.default_rng(5)
    sets = []
    for size in (3, 40, 700, 6000):
        base = rng.integers(0, 2**64, 2 * size, np.uint64)
        sets += [np.unique(base[k : k + size]) for k in range(0, size, max(1, size // 25))]
    sides = np.array([len(s) for s in sets]), [jaccard_join.parities(s) for s in sets]
    i, j = (x.ravel() for x in np.indices((len(sets), len(sets))))
    shares = np.array([len(np.intersect1d(sets[a], sets[b])) / len(np.union1d(sets[a], sets[b])) for a, b in zip(i, j)])
    kept = jaccard_join.few_differences(sides, sides, i, j, 80)
    assert kept[shares >= 0.8].all()
    assert not kept[(shares < 0.65) & (sides[0][i] >= 40)].any()


def test_empty_table(spark):
    assert jaccard_join.join_similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
