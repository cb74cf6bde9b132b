"""Conversation repair against Dijkstra's search over whole conversations; all turns are made up."""

from __future__ import annotations

import hashlib
import heapq
import random
import re
from itertools import groupby

import pytest

from strata.llm import conversation_repair


def plain(rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    seen, marks = set(), []
    counts = {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        role, text = role or "", text or ""
        words = re.sub(r"[\x20\x09-\x0D]+", "", text)
        fault = "blank" if not words else "duplicate" if (role, text) in seen else "truncated" if words[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            counts[fault] += 1
        marks.append((role, text, fault))
    turns = {r[0] for r in rows if r[0] is not None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    initials = [m[0][:1] for m in marks]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    heap, done = [(0, "", 0, ())], set()
    while True:
        cost, edits, at, out = heapq.heappop(heap)
        roles = "".join(line[:1] for line in out)
        if at == len(marks) and re.fullmatch("(s?(ua)+)?", roles):
            digest = hashlib.sha256("\n".join(out).encode()).hexdigest()
            return (gaps, *counts.values(), illegal, cost, edits, digest)
        if (at, len(out) > 0, roles[-1:]) in done:
            continue
        done.add((at, len(out) > 0, roles[-1:]))
        options = [("I", 3, at, (*out, r + ":")) for r in ("user", "assistant")]
        if at < len(marks):
            role, text, fault = marks[at]
            options.append(("D", 4, at + 1, out))
            if fault not in ("blank", "duplicate"):
                more = 3 * (fault == "truncated")
                options.append(("K", more, at + 1, (*out, f"{role}:{text}")))
                options += [("R", 3 + more, at + 1, (*out, f"{r}:{text}")) for r in ("user", "assistant")]
        for edit, price, to, lines in options:
            if re.fullmatch("s?(ua)*u?", "".join(line[:1] for line in lines)):
                heapq.heappush(heap, (cost + price, edits + edit, to, lines))


def repair(spark, rows):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn int, role string, text string, cost string")
    got = conversation_repair.repair_conversations(docs.repartition(4)).collect()
    assert len({r[0] for r in got}) == len(got)
    return {r[0]: tuple(r[1:]) for r in got}


@pytest.mark.parametrize("block", [2, 16])
def test_matches_search_over_whole_conversations(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_ROWS", block)
    rng = random.Random(block)
    rows = []
    for conv in (None, *range(150)):
        for turn in range(rng.choice((1, 2, 5, 8, 11))):
            role = rng.choice(("system", "user", "user", "assistant", "assistant", "tool", "", None))
            text = rng.choice(("Hello.", "Why? ", "No end", "", " \t", None, "one. two", f"Turn {turn}!", f"Turn {turn}!"))
            rows += [(conv, rng.choice((turn, turn, turn + 1, None)), role, text)] * rng.choice((1, 1, 1, 2))
    want = {conv: plain([r[1:] for r in group]) for conv, group in groupby(rows, key=lambda r: r[0])}
    assert repair(spark, rows) == want


def test_one_long_conversation_is_searched_in_parts(spark):
    rows = [(7, k, ("user", "assistant")[k % 2], f"Number {k}" + "." * (k % 9 > 0)) for k in range(5000) if k % 50]
    (found,) = repair(spark, rows).values()
    assert found[:5] == (99, 0, 0, sum(not r[3].endswith(".") for r in rows), 99)
    assert len(found[6].replace("I", "")) == len(rows)


def test_empty_table(spark):
    assert repair(spark, []) == {}
