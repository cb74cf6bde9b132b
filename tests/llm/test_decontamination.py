"""Benchmark leaks planted in made-up documents: copied, reworded and absent."""

from __future__ import annotations

import random

import numpy as np

from strata.llm import decontamination


def plain_overlap(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        new = [0]
        for k, y in enumerate(b):
            new.append(row[k] + 1 if x == y else max(row[k + 1], new[-1]))
        row = new
    return row[-1] / len(a)


def test_overlap_matches_plain_table():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(1, 30))] for _ in range(2))
        assert abs(decontamination.Item(0, a, frozenset()).overlap(b) - plain_overlap(a, b)) < 1e-12


def test_planted_leaks(spark):
    rng = random.Random(9)
    common = ["the", "of", "and", "to", "in", "is", "it"]
    rare = ["".join(rng.choices("abcdefghijklmnop", k=7)) for _ in range(3000)]
    text = lambda n: [rng.choice(common) if rng.random() < 0.5 else rng.choice(rare) for _ in range(n)]
    items = {k: text(rng.randint(12, 70)) for k in range(40)}
    rows, want = [], set()
    for k in range(600):
        words = text(rng.randint(0, 400))
        if k % 3 == 0:
            item = rng.randrange(40)
            part = [w for w in items[item] if rng.random() > 0.08] if k % 2 else items[item]  # some reworded
            at = rng.randint(0, len(words))
            words[at:at] = part
            want.add((k, item))
        rows.append((k, " ".join(words).title(), 0))
    long = text(90_000)
    long[70_000:70_000] = items[3]
    rows += [(900, " ".join(long), 0), (901, None, 0), (902, "", 0), (None, " ".join(items[5]), 0)]
    want |= {(900, 3), (None, 5)}
    docs = spark.createDataFrame(rows + rows[:2], "doc_id long, text string, item_id int")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()] + [(77, None), (78, " ")], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench, block_items=25).collect()
    got = {(r.doc_id, r.item_id) for r in found}
    assert len(got) == len(found)
    assert not got - want
    assert len(got) >= 0.97 * len(want) and {(900, 3), (None, 5)} <= got


def test_rewording_may_hit_the_rarest_words(spark):
    rng = random.Random(3)
    common = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(200)]
    items = {k: [*rng.choices(common, k=32), *(f"rare{k}x{j}" for j in range(8))] for k in range(10)}
    for words in items.values():
        rng.shuffle(words)
    rows = [(k, " ".join("other" if w.startswith("rare") else w for w in words)) for k, words in items.items()]
    rows += [(k, " ".join(rng.choices(common, k=90))) for k in range(10, 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench, min_cosine=-1.0).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in items}


def test_copies_far_from_the_fitted_passages_are_found(spark):
    rng = random.Random(6)
    words = lambda letters, n: ["".join(rng.choices(letters, k=6)) for _ in range(n)]
    items = {k: words("stuvwxyz", 30) for k in range(40)}
    rows = [(k, " ".join(words("abcdefgh", 60) + item)) for k, item in items.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    found = decontamination.find_leaks(docs, bench, rank=4).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(k, k) for k in items}


def test_paraphrases_that_only_the_latent_space_finds(spark):
    """Made-up topics of 60 words each; a paraphrase swaps the item's rarest third for other words of its topic."""
    rng = random.Random(8)
    topics = [["".join(rng.choices("abcdefghijklmnop", k=6)) for _ in range(60)] for _ in range(12)]
    rows, items, want = [(k, rng.choices(topics[k % 12], k=80)) for k in range(400)], {}, set()
    for k in range(12):
        items[k] = words = [*rng.sample(topics[k], 26), *(f"term{k}x{j}" for j in range(14))]
        rng.shuffle(words)
        other = iter(rng.choices(topics[k], k=14))
        rows.append((1000 + k, rng.choices(topics[(k + 1) % 12], k=50) + [next(other) if w.startswith("term") else w for w in words]))
        want.add((1000 + k, k))
    docs = spark.createDataFrame([(k, " ".join(w)) for k, w in rows], "doc_id long, text string")
    bench = spark.createDataFrame([(k, " ".join(w)) for k, w in items.items()], "item_id long, text string")
    pairs = lambda **limits: {(r.doc_id, r.item_id) for r in decontamination.find_leaks(docs, bench, rank=16, common=0, **limits).collect()}
    assert pairs() == want
    assert not pairs(close_cosine=2.0)


def test_latent_space_covers_the_whole_of_every_text(spark):
    """Two made-up words that only the ends of long texts hold get vectors that tell the texts apart."""
    rows = [(" ".join([*(f"start{k}x{j}" for j in range(200)), *[("left", "right")[k % 2]] * 2]),) for k in range(40)]
    docs = spark.createDataFrame(rows * 2, "text string").repartition(3)
    sets = decontamination.term_sets(docs)
    weights = decontamination.term_weights(sets)
    terms, space = decontamination.Terms(), decontamination.latent_space(sets, weights, 39)
    a, b = (space[terms[w]] / np.linalg.norm(space[terms[w]]) for w in (b"left", b"right"))
    assert sets.count() == 80
    assert np.isclose(weights[terms[b"left"]], np.log(81 / 41) + 0.01)
    assert abs(a @ b) < 0.5


def test_case_of_accented_letters_does_not_hide_a_copy(spark):
    item = "éléa était à la forêt où l été naît après la rosée"
    docs = spark.createDataFrame([(1, f"SOME WORDS {item.upper()} AND MORE"), (2, "à la forêt")], "doc_id long, text string")
    found = decontamination.find_leaks(docs, spark.createDataFrame([(7, item)], "item_id long, text string")).collect()
    assert [(r.doc_id, r.item_id, r.overlap) for r in found] == [(1, 7, 1.0)]


def test_answer_has_to_be_near(spark):
    docs = spark.createDataFrame([(1, "which sea is the saltiest of all the dead sea"), (2, "which sea is the saltiest of all")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "Which sea is the saltiest of all?", "dead")], "item_id long, text string, answer string")
    found = decontamination.find_leaks(docs, bench, answer_col="answer", min_cosine=-1.0).collect()
    assert [(r.doc_id, r.item_id) for r in found] == [(1, 1)]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "a b c")], "item_id long, text string")
    assert decontamination.find_leaks(docs.limit(0), bench).count() == 0
    assert decontamination.find_leaks(docs, bench.limit(0)).count() == 0
    assert [tuple(r)[:2] for r in decontamination.find_leaks(docs, bench).collect()] == [(1, 1)]
