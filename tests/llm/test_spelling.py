"""Spelling variants against a comparison of all word pairs; the words are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

from strata.llm import spelling


def near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    long, short = sorted((a, b), key=len, reverse=True)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def plain(texts):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts = Counter(w.translate(lower) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    out = {}
    for w, n in counts.items():
        others = [x for x in counts if near(w, x)]
        best = min(others, key=lambda x: (-counts[x], x), default=None)
        form = best if best and counts[best] >= 2 * n else None
        out[w] = [form, n, len(others), counts[form] if form else None]
    for w in counts:
        root = w
        while out[root][0]:
            root = out[root][0]
        out[w].append(root)
    return {w: tuple(x) for w, x in out.items()}


def check(spark, texts):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int").repartition(3)
    got = spelling.group_spelling_variants(docs).collect()
    want = plain(texts)
    assert len(got) == len(want)
    assert {r.word: (r.form, r.n, r.n_near, r.form_n, r.root) for r in got} == want
    return want


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(spelling, "LEAF_PAIRS", 4)
    rng = random.Random(5)
    texts = [None, "", " .;! ", "abcd " * 9, "Étude étude " * 3, "a" * 50_000 + " ", "a" * 50_000 + " ", "A" * 50_000 + " " + "a" * 49_999]
    for _ in range(500):
        word = "".join(rng.choices("abé", k=rng.randint(4, 7)))
        texts.append(" ".join([word] * rng.choice((1, 2, 3, 3, 6, 12, 25))))
    want = check(spark, texts)
    assert sum(x[0] is not None for x in want.values()) > 50
    assert any(want[x[0]][0] for x in want.values() if x[0])  # a chain of forms


def test_ties_and_repeated_rows(spark):
    want = check(spark, ["house mouse louse"] * 6 + ["rouse"] * 3)
    assert want["rouse"][0] == "house"


def test_empty_table(spark):
    assert spelling.group_spelling_variants(spark.createDataFrame([], "text string")).count() == 0
