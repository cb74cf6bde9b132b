"""Quality rules against plain Python, and the rule ensemble on made-up good and bad texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from strata.llm import quality_rules, rule_ensemble

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if seen[run] > 1:
            covered |= set(range(i, i + 5))
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
    symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered), failed


def test_measures_match_plain_python(spark):
    rng = random.Random(3)
    texts = [None, "", "\n \n", "a", "a b c d e", "a b c d e a b c d e", "x " * 400, "É é " * 30, "😀 #1\r\n" * 12]
    for size in (3, 8, 40):
        pool = [f"w{k}" for k in range(size)] + ["#tag", "a|b", "Ünï"]
        texts += ["".join(rng.choice(pool) + rng.choice([" ", "\n", "\t", "  "]) for _ in range(200)) for _ in range(12)]
    docs = spark.createDataFrame([(i, t, 9, True) for i, t in enumerate(texts)], "doc_id long, text string, words int, kept boolean")
    got = quality_rules.apply_quality_rules(docs).collect()
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert {r.doc_id: tuple(r[n] for n in names) for r in got} == {i: plain(t) for i, t in enumerate(texts)}
    assert not any(r.kept and r.base_failed for r in got)


def test_boilerplate_phrases_are_whole_words(spark):
    kept = ["They printed the catalog in three colours.", "She teaches design in a small town."]
    lines = spark.createDataFrame([(x,) for x in [*kept, "Please log in to see the prices.", "Sign in, or write to our office."]], "line string")
    assert [r.line for r in lines.where(quality_rules.keeps_line(F.col("line"))).collect()] == kept


def test_lines(spark):
    good = "This is a sentence that says something.\nAnd this is another one, with a few more words in it!"
    furniture = "Home | About | Contact | Log in\nAccept cookies\n### $$$ %%% &&&\nBUY NOW CHEAP PILLS"
    rows = [(1, good), (2, good + "\n" + furniture), (3, furniture * 2), (None, good)]
    got = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.kept for r in got} == {1: True, 2: True, 3: False, None: True}
    assert {r.doc_id: r.clean_text for r in got}[2] == good


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(4)
    sentence = lambda: " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(rng.randint(5, 14))) + "."
    good = ["\n".join(sentence() for _ in range(rng.randint(1, 20))) for _ in range(300)]
    bad = [" ".join(f"{w}*#$" for w in t.split()) if k % 2 else " ".join(w + " " + w for w in t.split()) for k, t in enumerate(good[:150])]
    rows = [(i, t, int(i < 300)) for i, t in enumerate(good + bad)] + [(900, None, None), (901, "", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, label int")


def test_held_out_accuracy(labelled):
    part = F.col("doc_id") % 4 == 0
    model = rule_ensemble.fit(labelled.where(~part))
    assert 0 < len(model.weights) < 60
    scored = rule_ensemble.score_quality(labelled.withColumn("score", F.lit("old")), model)
    assert scored.columns == ["doc_id", "text", "label", "score", "predicted"]
    rows = scored.collect()
    assert len(rows) == 452 and all(0 <= r.score <= 1 for r in rows)
    tested = [r for r in rows if r.label is not None and r.doc_id % 4 == 0]
    assert sum(r.predicted == r.label for r in tested) >= 0.97 * len(tested)


def test_one_label_or_none(labelled):
    assert rule_ensemble.fit(labelled.limit(0)).weights == ()
    model = rule_ensemble.fit(labelled.where("label = 1"))
    assert {r.predicted for r in rule_ensemble.score_quality(labelled, model).collect()} == {1}


def test_lasso_weights_are_optimal(spark):
    rng = np.random.default_rng(3)
    x = rng.integers(0, 2, (400, 6)).astype(float)
    y = (rng.random(400) < 1 / (1 + np.exp(1 - 3 * x[:, 0] + 2 * x[:, 1]))).astype(float)
    rows = spark.createDataFrame([(r.tolist(), v) for r, v in zip(x, y.tolist())], "x array<double>, label double")
    weights = rule_ensemble.fit_lasso(rows, 6, 0.01)
    error = 1 / (1 + np.exp(-weights[0] - x @ weights[1:])) - y
    slope = x.T @ error / len(y)
    assert abs(error.mean()) < 1e-3
    assert (np.abs(slope) <= 0.01 + 1e-3).all()
    used = weights[1:] != 0
    assert used[:2].all() and np.allclose(slope[used], -0.01 * np.sign(weights[1:][used]), atol=1e-3)
