"""Conversations taken apart and rebuilt from quotations. All messages are made up for the tests."""

from __future__ import annotations

import random

from strata.llm import quotations

SCHEMA = "message_id long, text string, turn int"


def quoted(text):
    return "\n".join(">" + line if line.startswith(">") else "> " + line for line in text.split("\n"))


def rebuilt(spark, rows, **options):
    found = quotations.rebuild_conversations(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA), **options).collect()
    assert len(found) == len(rows)
    return {r.message_id: (r.conversation_id, r.parent_id, r.turn, r.text) for r in found}


def test_round_trip(spark):
    rng, full, want = random.Random(2), {}, {}
    say = lambda: "\n\n".join(
        "\n".join(" ".join("".join(rng.choices("abcdefé", k=5)) for _ in range(rng.randint(2, 9))) + "." for _ in range(rng.randint(1, 3)))
        for _ in range(rng.randint(1, 3))
    )
    for k in range(10, 310):
        text = "Same greeting to all" if k % 5 == 0 else say()
        if k % 5 == 0 or k < 15:  # starts a conversation, often with the same words
            full[k], want[k] = text, (k, None, 0, text)
            continue
        above = k - 1 if k % 5 == 1 else rng.choice([k - 1, k - k % 5])
        intro = rng.choice(["", "Someone wrote:\n", "On Monday X wrote:\n\n"])
        full[k] = f"{text}\n\n{intro}{quoted(full[above])}" if k % 2 else f"{intro}{quoted(full[above])}\n\n{text}"
        want[k] = (want[above][0], above, want[above][2] + 1, text)
    assert rebuilt(spark, [*full.items()]) == want


def test_partial_quotes_and_missing_messages(spark):
    rows = [(1, "First words here.\n\nSecond thought."), (2, "> second   THOUGHT.\nI agree."), (3, ">> First words\n>> here.\n> lost reply\n\nLate answer")]
    rows += [(4, "> never said\nHello"), (5, "a > b\nwrote: x"), (6, "> I agree.\n> > second thought.\nYes")]
    got = rebuilt(spark, rows, blocks=3)
    assert {k: v[:3] for k, v in got.items()} == {1: (1, None, 0), 2: (1, 1, 1), 3: (1, 1, 1), 4: (4, None, 0), 5: (5, None, 0), 6: (1, 2, 2)}
    assert [got[k][3] for k in (2, 3, 4, 5, 6)] == ["I agree.", "Late answer", "Hello", "a > b\nwrote: x", "Yes"]


def test_odd_rows(spark):
    rows = [(None, "> hello"), (None, None), (1, "hello"), (1, "hello"), (2, None), (3, ""), (4, ">\n>>\n"), (5, "> hello")]
    got = rebuilt(spark, rows)
    assert got[5] == (1, 1, 1, "") and got[1] == (1, None, 0, "hello") and got[None][:3] == (None, None, 0)
    assert [got[k] for k in (2, 3, 4)] == [(k, None, 0, "") for k in (2, 3, 4)]
    assert quotations.rebuild_conversations(spark.createDataFrame([], SCHEMA)).count() == 0
