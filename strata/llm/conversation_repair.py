"""Cheapest repair of damaged conversations.

A sound conversation is empty, or an optional system turn and then user and assistant
turns in pairs. Rows may be kept, deleted or given another role, and empty turns may
be inserted, each at a price; iterative-deepening A* finds the cheapest edits.

The search runs over blocks of rows. Between two rows a conversation is in one of four
states, so a block is summed up by its cheapest edits from each state to each other
one. Ranges of rows are searched side by side, even those of one very long
conversation. A second pass puts the blocks of each conversation together in order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.llm.text_columns import SPACE, WORD

BLOCK_ROWS = 16
#: Next state by state and role initial: 0 nothing yet, 1 after system, 2 after user, 3 after assistant.
STEPS = ({"s": 1, "u": 2}, {"u": 2}, {"a": 3}, {"u": 2})
#: The turn that may be inserted in each state, and what has to follow at the end.
TURNS = ("user", "user", "assistant", "user")
CLOSING = ("", "II", "I", "")
LEGAL = ("su", "ua", "au")
DELETE, INSERT, REROLE, TRUNCATED = 4, 3, 3, 3
_FIRST = -(2**63)


@lru_cache(1 << 16)
def cheapest_edits(rows: tuple[tuple[str, bool, bool], ...], start: int, end: int) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way through ``rows`` from one state to another, the last edit being of the last row.

    A row is its role's initial, whether it has to go, and whether its text is truncated.
    Edits are the initials of Delete, Insert, Keep and Rerole in order. Of equally cheap
    ways it is the least in ASCII order: a bound on the cost rises until one fits, and
    each depth-first search tries edits in that order, so its first hit is the answer.
    States that failed are remembered with the budget they had.
    """
    if end < start and end < 2:
        return None
    due = [0]  # what the rows still to come cost at least
    for _, gone, truncated in reversed(rows):
        due.append(due[-1] + (DELETE if gone else TRUNCATED * truncated))
    if end < 2:  # nothing but a system turn may stay
        due = [max(0, DELETE * (k - end + start)) for k in range(len(rows) + 1)]
    due.reverse()

    def moves(i: int, state: int) -> Iterator[tuple[str, int, int, int]]:
        if i == len(rows):
            return
        initial, gone, truncated = rows[i]
        inserted = STEPS[state][TURNS[state][0]]
        yield "D", DELETE, i + 1, state
        yield "I", INSERT, i, inserted
        if not gone:
            if initial in STEPS[state]:
                yield "K", TRUNCATED * truncated, i + 1, STEPS[state][initial]
            yield "R", REROLE + TRUNCATED * truncated, i + 1, inserted

    bound = due[0]
    while bound is not None:
        beyond, failed = None, {(0, start): bound}
        path = [("", 0, moves(0, start))]
        while path:
            _, spent, options = path[-1]
            edit, price, i, state = next(options, ("", 0, 0, 0))
            if not edit:
                path.pop()
                continue
            spent += price
            left = bound - spent - due[i]
            if state > end and end < 2:
                continue
            if left < 0:
                beyond = min(beyond or spent + due[i], spent + due[i])
            elif failed.get((i, state), -1) < left:
                if i == len(rows) and state == end:
                    return spent, "".join(e for e, *_ in path) + edit
                failed[i, state] = left
                path.append((edit, spent, moves(i, state)))
        bound = beyond
    return None


def repaired(rows: list[dict], edits: str, state: int) -> Iterator[str]:
    """The turns, as ``role:text``, that ``edits`` make of rows from ``state`` on."""
    rest = iter(rows)
    for edit in edits:
        row = {"role": "", "text": ""} if edit == "I" else next(rest)
        if edit == "D":
            continue
        role = row["role"] if edit == "K" else TURNS[state]
        state = STEPS[state][role[0]]
        yield f"{role}:{row['text']}"


def _map_rows(rows: DataFrame, work: Callable[[Iterator[dict]], Iterator[dict]], schema: str, batch: int = 32) -> DataFrame:
    """Apply ``work`` to the rows of each partition as they stream by."""
    kinds = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = work(row for some in batches for row in some.to_pylist())
        while some := [*islice(out, batch)]:
            yield pa.RecordBatch.from_pylist(some, schema=kinds)

    return rows.mapInArrow(apply, schema)


def _in_blocks(sorted_rows: Iterator[dict]) -> Iterator[dict]:
    """Cut sorted rows into blocks of one conversation, with their counts and the cheapest edits between all states."""
    number = TaskContext.get().partitionId() << 40
    for nth, (conv, group) in enumerate(groupby(sorted_rows, key=lambda row: row["conv"])):
        last = {"turn": None, "role": None, "text": None}
        starts = range(1 if nth else 4)  # only the first may have begun in the range before
        while rows := [*islice(group, BLOCK_ROWS)]:
            number += 1
            marks, turns, faults = [], 0, dict.fromkeys(("blank", "duplicate", "truncated"), 0)
            for row in rows:
                again = row["later"] or all(row[k] == last[k] for k in last)
                turns += row["turn"] is not None and row["turn"] != last["turn"]
                fault = "blank" if row["blank"] else "duplicate" if again else "truncated" if row["truncated"] else None
                if fault:
                    faults[fault] += 1
                marks.append((row["role"][:1], fault in ("blank", "duplicate"), fault == "truncated"))
                last = {k: row[k] for k in last}
            ways = [(a, b, cheapest_edits(tuple(marks), a, b)) for a in starts for b in range(4)]
            starts = range(4)
            known = [row["turn"] for row in rows if row["turn"] is not None]
            out = faults | {"conv": conv, "block": number, "turns": turns, "low": min(known, default=None), "high": max(known, default=None)}
            out["ways"] = [{"start": a, "end": b, "cost": way[0], "edits": way[1]} for a, b, way in ways if way]
            out["rows"] = [{"role": row["role"], "text": row["text"]} for row in rows]
            yield out


def _joined(blocks: Iterator[dict]) -> Iterator[dict]:
    """Put the blocks of each conversation together, keeping the best repair so far for each state it may be in.

    Edits of two ways differ before either ends, so of equally cheap ones the first block where they differ decides.
    """
    for conv, group in groupby(blocks, key=lambda row: row["conv"]):
        total = dict.fromkeys(("turns", "blank", "duplicate", "truncated", "illegal"), 0)
        low, high, before = None, None, None
        best = {0: (0, 0, None, hashlib.sha256())}  # cost, rank among equally cheap ones, edits so far, hash so far
        for block in group:
            for k in ("turns", "blank", "duplicate", "truncated"):
                total[k] += block[k]
            for row in block["rows"]:
                total["illegal"] += before is not None and before + row["role"][:1] not in LEGAL
                before = row["role"][:1]
            low = min((x for x in (low, block["low"]) if x is not None), default=None)
            high = max((x for x in (high, block["high"]) if x is not None), default=None)
            found: dict[int, tuple] = {}
            for way in block["ways"]:
                if way["start"] in best:
                    cost, rank, *_ = best[way["start"]]
                    option = (cost + way["cost"], rank, way["edits"], way["start"])
                    found[way["end"]] = min(found.get(way["end"], option), option)
            order, after = sorted((x[1:3], end) for end, x in found.items()), {}
            for rank, (_, end) in enumerate(order):
                cost, _, edits, start = found[end]
                digest = best[start][3].copy()
                for k, line in enumerate(repaired(block["rows"], edits, start)):
                    digest.update(("\n" * (start > 0 or k > 0) + line).encode())
                after[end] = (cost, rank, (best[start][2], edits), digest)
            best = after
        cost, _, state = min((cost + INSERT * len(CLOSING[s]), rank, s) for s, (cost, rank, *_) in best.items())
        _, _, chain, digest = best[state]
        for line in repaired([], CLOSING[state], state):
            digest.update(f"\n{line}".encode())
        audit = [CLOSING[state]]
        while chain:
            chain, edits = chain
            audit.append(edits)
        gaps = 0 if low is None else high - low + 1 - total["turns"]
        repair = {"cost": cost, "audit": "".join(reversed(audit)), "repaired_sha256": digest.hexdigest()}
        yield {"conv": conv, "gaps": gaps} | total | repair


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """Count the faults of each conversation and find its cheapest repair.

    Rows stand in order of turn, NULL first, then role and text. A row's first fault
    counts: blank (no word), duplicate (role and text of an earlier row) or truncated (does
    not end in ``.``, ``!`` or ``?``). Returns the id, gaps (missing turn numbers), blank,
    duplicate, truncated, illegal (neighbouring roles that may not follow each other), cost,
    audit (initials of the edits) and repaired_sha256 (of the repaired ``role:text``
    lines). NULL roles and texts count as empty, rows with a NULL id form one conversation,
    other columns are ignored, and an empty table gives an empty result. Lines are hashed
    as they stream by, so a conversation may be longer than memory.
    """
    text, role = (F.coalesce(F.col(c), F.lit("")) for c in (text_col, role_col))
    own = turns.select(
        F.col(id_col).alias("conv"),
        F.col(turn_col).cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
        F.coalesce(F.col(turn_col).cast("long"), F.lit(_FIRST)).alias("place"),
        F.struct(F.col(id_col), F.xxhash64(role, text)).alias("said"),
    )
    first = own.groupBy("said").agg(F.min("place").alias("first"))
    known = own.join(first, "said").select(
        "conv",
        "turn",
        "role",
        "text",
        (~F.col("text").rlike(WORD)).alias("blank"),
        (~F.col("text").rlike(rf"[.!?]{SPACE}*\z")).alias("truncated"),
        (F.col("place") > F.col("first")).alias("later"),
    )
    kind = dict(turns.select(F.col(id_col).alias("conv")).dtypes)["conv"]
    counts = "blank long, duplicate long, truncated long"
    way = "struct<start: long, end: long, cost: long, edits: string>"
    schema = f"{counts}, conv {kind}, block long, turns long, low long, high long, ways array<{way}>, rows array<struct<role: string, text: string>>"
    ranges = known.repartitionByRange("conv", "turn").sortWithinPartitions("conv", "turn", "role", "text")
    whole = _map_rows(ranges, _in_blocks, schema).repartition("conv").sortWithinPartitions("conv", "block")
    result = f"conv {kind}, gaps long, {counts}, illegal long, cost long, audit string, repaired_sha256 string"
    return _map_rows(whole, _joined, result).withColumnRenamed("conv", id_col)
