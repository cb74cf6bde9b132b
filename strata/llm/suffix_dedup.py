"""Removal of long byte strings that an earlier document already holds.

A string of ``length`` bytes is a window. Every window has an anchor, the short gram
in it with the smallest hash, so equal windows have equal anchors wherever they
stand. That splits the work without splitting a match:

1. documents are gathered into chunks of a few megabytes;
2. a window also holds the bytes on the longer side of its anchor. Anchors whose
   bytes on that side occur in one document only are found by counting, and their
   windows are done with;
3. the remaining windows meet in buckets by anchor. A bucket keeps a family of
   suffix arrays: each chunk's new suffixes are sorted, equal-sized arrays merge, and
   every suffix is looked up in all levels for the first document that has it. A large
   bucket, as of a passage that very many documents continue in their own way, is dealt
   out by the hash of each window, so no task holds all strings of one anchor;
4. the answers, one bit a window, go back to the chunks, which cut the text.

A chunk sends a repeated string once, so a passage that a third of all documents
share costs one entry per chunk, and a bucket sorts it once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

CHUNK_BYTES = 4 << 20
BUCKET_BYTES = 8 << 20
#: Bytes hashed at a time, which take some fifty times as much memory.
BLOCK_BYTES = 1 << 18
#: Windows that a task writes out in full at a time, and that a part of a large bucket has.
PART_WINDOWS = 1 << 20
_NONE = np.uint64(2**64 - 1)
_LAST = np.iinfo(np.int64).max
_BASE = 0x9E3779B97F4A7C15
_LOW = np.uint64(2**32 - 1)
_HALF = np.uint64(32)


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers of all ranges that begin at ``starts``, one range after the other."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


@lru_cache(2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling and rising powers of the base."""
    falling, rising = (np.cumprod(np.append(np.uint64(1), np.full(size, b, np.uint64))) for b in (pow(_BASE, -1, 2**64), _BASE))
    return falling, rising


class Hashes:
    """Hashes of any stretch of a few bytes, from running sums."""

    def __init__(self, data: np.ndarray) -> None:
        falling, self.powers = _powers(1 << max(BLOCK_BYTES, len(data)).bit_length())
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data + np.uint64(1)) * falling[: len(data)], out=self.sums[1:])

    def _mixed(self, found: np.ndarray) -> np.ndarray:
        found ^= found >> _HALF
        found *= np.uint64(0xD6E8FEB86659FD93)
        return found

    def all(self, size: int) -> np.ndarray:
        """Of every ``size`` successive bytes."""
        return self._mixed((self.sums[size:] - self.sums[:-size]) * self.powers[: len(self.sums) - size])

    def at(self, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
        """Of the stretches that begin at ``starts``."""
        return self._mixed((self.sums[starts + sizes] - self.sums[starts]) * self.powers[starts])


def hashes_at(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray | int) -> np.ndarray:
    """Hashes of the stretches that begin at ``starts``, with running sums of one block at a time."""
    out, sizes = np.empty(len(starts), np.uint64), np.broadcast_to(sizes, len(starts))
    block = starts // BLOCK_BYTES
    order = np.argsort(block.astype(np.uint16 if len(data) < BLOCK_BYTES << 16 else np.int64), kind="stable")
    block = block[order]
    cuts = [0, *(np.flatnonzero(np.diff(block)) + 1).tolist(), len(block)]
    for a, b in pairwise(cuts):
        if a < b:
            own, begin = order[a:b], int(block[a]) * BLOCK_BYTES
            ends = begin + BLOCK_BYTES + int(sizes[own].max())
            out[own] = Hashes(data[begin:ends]).at(starts[own] - begin, sizes[own])
    return out


def anchors(hashes: np.ndarray, ends: np.ndarray, length: int, spread: int) -> np.ndarray:
    """Place of each window's anchor, the first of equals; windows across the end of a text have _NONE."""
    least, size = hashes >> _HALF << _HALF | np.arange(len(hashes), dtype=np.uint64), 1
    while size < spread:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    least &= _LOW
    for back in range(1, length):
        at = ends - back
        least[at[(at >= 0) & (at < len(least))]] = _NONE
    return least


class Chunk:
    """Some whole documents, their text laid end to end, and its runs of windows with one anchor and longer side."""

    def __init__(self, row: dict, length: int, buckets: int) -> None:
        ids = np.array([_LAST if i is None else i for i in row["ids"]], np.int64)
        self.sizes, self.length = np.array(row["sizes"], np.int64), length
        self.raw = zstandard.decompress(row["texts"], max_output_size=row["bytes"] or 1)
        self.data = np.frombuffer(self.raw, np.uint8)
        self.windows = max(0, len(self.data) - length + 1)
        if not self.windows:
            self.starts = self.ends = self.places = self.docs = np.empty(0, np.int64)
            self.buckets = self.keys = np.empty(0, np.uint64)
            return
        spread = 1 << (length * 2 // 3).bit_length() - 1
        gram, half = length - spread + 1, spread // 2
        limits = np.cumsum(self.sizes)
        found = []
        for begin in range(0, self.windows, BLOCK_BYTES):
            hashes = Hashes(self.data[begin : begin + BLOCK_BYTES + length - 1])
            grams = hashes.all(gram)
            last = begin + len(grams) + gram
            inside = limits[np.searchsorted(limits, begin, "right") : np.searchsorted(limits, last)]
            places = anchors(grams, inside[inside < len(self.data)] - begin, length, spread)
            left = places >= np.arange(half, half + len(places), dtype=np.uint64)
            starts = np.flatnonzero(np.append(True, (places[1:] != places[:-1]) | (left[1:] != left[:-1])))
            ends = np.append(starts[1:], len(places))
            real = places[starts] != _NONE
            starts, ends = starts[real], ends[real]
            places = places[starts].astype(np.int64)
            sides = hashes.at(places - np.where(left[starts], half, 0), gram + half)
            found.append((starts + begin, ends + begin, places + begin, (grams[places] >> _HALF) % np.uint64(buckets), sides >> _HALF))
        self.starts, self.ends, self.places, self.buckets, sides = (np.concatenate(x) for x in zip(*found))
        self.docs = ids[np.searchsorted(limits, self.starts, side="right")]
        self.keys = self.buckets << _HALF | sides

    def counted(self) -> np.ndarray:
        """Distinct keys in order: bucket and 32 bits of the hash of the anchor with its side. Those of several documents come twice."""
        order = np.argsort(self.keys)
        keys, docs = self.keys[order], self.docs[order]
        if not len(keys):
            return keys
        cuts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
        several = np.minimum.reduceat(docs, cuts) != np.maximum.reduceat(docs, cuts)
        return np.repeat(keys[cuts], 1 + several)

    def fragments(self, shared: np.ndarray) -> tuple[np.ndarray, ...]:
        """Runs of windows with a shared key, ordered by bucket and string.

        Returns first window, end, document and string number of each run; then
        bucket, first window, end and first document of each distinct string.
        """
        at = np.flatnonzero(np.isin(self.keys, shared))
        first = np.append(True, self.places[at][1:] != self.places[at][:-1])[: len(at)]
        starts, docs, buckets = self.starts[at[first]], self.docs[at[first]], self.buckets[at[first]]
        ends = self.ends[at[np.roll(first, -1)]]
        if not len(at):
            return starts, ends, docs, starts, buckets, starts, ends, docs
        sizes = ends - starts + self.length - 1
        texts = hashes_at(self.data, starts, sizes) + sizes.astype(np.uint64)
        order = np.lexsort((texts, buckets))
        starts, ends, docs, buckets, texts = (x[order] for x in (starts, ends, docs, buckets, texts))
        new = np.append(True, (texts[1:] != texts[:-1]) | (buckets[1:] != buckets[:-1]))
        cuts = np.flatnonzero(new)
        return starts, ends, docs, np.cumsum(new) - 1, buckets[cuts], starts[cuts], ends[cuts], np.minimum.reduceat(docs, cuts)

    def distinct(self, starts: np.ndarray, ends: np.ndarray, docs: np.ndarray, parts: int) -> tuple[np.ndarray, ...]:
        """Distinct windows of some strings: place, first document and part of each; then the number of every window."""
        at = spans(starts, ends - starts)
        texts, first, number = np.unique(hashes_at(self.data, at, self.length), return_index=True, return_inverse=True)
        least = np.full(len(texts), _LAST)
        np.minimum.at(least, number, np.repeat(docs, ends - starts))
        return at[first], least, (texts % np.uint64(parts)).astype(np.int64), number


def chunked(docs: DataFrame, id_col: str, text_col: str, carry_col: str | None) -> DataFrame:
    """Documents gathered into rows of about CHUNK_BYTES (one longer document is a row of its own)."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, number, ids, texts, carried, total = TaskContext.get().partitionId(), 0, [], [], [], 0

        def chunk() -> pa.RecordBatch:
            packed = zstandard.ZstdCompressor(level=3).compress(b"".join(texts))
            row = {"chunk": (task << 32) + number, "ids": ids, "sizes": [*map(len, texts)], "bytes": total, "texts": packed, "carried": carried}
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in batches:
            for key, text, other in zip(*batch.columns):
                data = (text.as_py() or "").encode()
                if texts and total + len(data) > CHUNK_BYTES:
                    yield chunk()
                    number, ids, texts, carried, total = number + 1, [], [], [], 0
                ids.append(key.as_py())
                texts.append(data)
                carried.append(other.as_py())
                total += len(data)
        if texts:
            yield chunk()

    kinds = {"chunk": pa.int64(), "ids": pa.list_(pa.int64()), "sizes": pa.list_(pa.int64()), "bytes": pa.int64(), "texts": pa.binary()}
    kinds["carried"] = pa.list_(pa.string())
    schema = pa.schema(kinds)
    carried = F.col(carry_col) if carry_col else F.lit(None).cast("string")
    own = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"), carried.alias("carried"))
    return own.mapInArrow(gather, "chunk long, ids array<long>, sizes array<long>, bytes long, texts binary, carried array<string>")


class SuffixLevels:
    """Sorted suffixes, cut to one length, with the first document of each, in levels that grow geometrically."""

    def __init__(self) -> None:
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []

    def add(self, suffixes: np.ndarray, docs: np.ndarray) -> None:
        """Add a batch; levels no larger than what comes merge into it."""
        while self.levels and len(self.levels[-1][0]) <= len(suffixes):
            old = self.levels.pop()
            suffixes, docs = np.concatenate([old[0], suffixes]), np.concatenate([old[1], docs])
        order = np.argsort(suffixes, kind="stable")
        suffixes = suffixes[order]
        cuts = np.flatnonzero(np.append(True, suffixes[1:] != suffixes[:-1]))
        self.levels.append((suffixes[cuts], np.minimum.reduceat(docs[order], cuts)))

    def first(self, suffixes: np.ndarray) -> np.ndarray:
        """The first document that has each suffix."""
        order = np.argsort(suffixes, kind="stable")
        wanted, out = suffixes[order], np.full(len(suffixes), _LAST)
        for known, docs in self.levels:
            at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
            out = np.where(known[at] == wanted, np.minimum(out, docs[at]), out)
        back = np.empty_like(out)
        back[order] = out
        return back


def first_documents(batches: list[tuple[bytes, np.ndarray, np.ndarray]], length: int) -> list[np.ndarray]:
    """For each batch of strings (laid end to end, sizes, documents): per window the first document of all batches that has it."""
    number: dict[bytes, int] = {}
    known, docs, new = [], [], [0]
    for text, sizes, owners in batches:
        ends = np.cumsum(sizes).tolist()
        known.append(np.array([number.setdefault(text[a:b], len(number)) for a, b in zip([0, *ends], ends)], np.int64))
        docs.append(owners)
        new.append(len(number))
    strings = [*number]
    least = np.full(len(strings), _LAST)
    np.minimum.at(least, np.concatenate(known), np.concatenate(docs))
    sizes = np.fromiter(map(len, strings), np.int64, len(strings)) - length + 1
    begins = np.cumsum(sizes) - sizes
    found = np.empty(int(sizes.sum()), np.int64)
    turns = 1 + len(found) // PART_WINDOWS  # windows are taken in turns by their hash, as each is written out in full
    turn_of = np.zeros(len(found), np.uint16)
    for turn in range(turns):
        family, parts = SuffixLevels(), []
        for a, b in pairwise(new):
            if a == b:
                continue
            data = np.frombuffer(b"".join(strings[a:b]), np.uint8)
            starts = spans(begins[a:b] - begins[a] + np.arange(b - a) * (length - 1), sizes[a:b])
            own = turn_of[begins[a] : begins[a] + len(starts)]
            if turns > 1 and not turn:
                own[:] = hashes_at(data, starts, length) % np.uint64(turns)
            at = np.flatnonzero(own == turn)
            if len(at):
                suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[starts[at]].view(f"S{length}").ravel()
                parts.append((begins[a] + at, suffixes))
                family.add(suffixes, np.repeat(least[a:b], sizes[a:b])[at])
        if parts:
            found[np.concatenate([at for at, _ in parts])] = family.first(np.concatenate([x for _, x in parts]))
    return [found[spans(begins[k], sizes[k])] for k in known]


def remove_repeated_strings(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    length: int = 50,
    whole_characters: bool = False,
    carry_col: str | None = None,
) -> DataFrame:
    """Remove each byte covered by a string of ``length`` bytes that also starts in a document with a smaller id.

    Texts are UTF-8 bytes, NULL being empty; strings are judged on the input and
    may overlap. Returns one row per input row: the id, n_bytes, n_spans (maximal
    removed runs) and kept (binary, the remaining bytes). With
    ``whole_characters`` the rest of a character that lost a byte goes too, so
    that kept is valid text. Ids are whole numbers; a NULL id counts as the
    largest, and rows with the same id do not shorten each other. ``carry_col`` names a
    string column that is returned unchanged, for what else is known of a document.
    """
    chunks = stored(chunked(docs, id_col, text_col, carry_col), "chunks")
    total = chunks.agg(F.sum("bytes")).first()[0] or 0
    buckets = 1 + total // BUCKET_BYTES

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for k in range(batch.num_rows):
                yield batch.slice(k, 1).to_pylist()[0]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            chunk = Chunk(row, length, buckets)
            keys, windows = chunk.counted(), np.bincount(chunk.buckets.astype(np.int64), chunk.ends - chunk.starts, buckets)
            names, cuts = np.unique(keys >> _HALF, return_index=True)
            parts = np.split(keys.astype(np.uint32), cuts[1:]) if len(names) else []
            yield pa.RecordBatch.from_pydict(
                {
                    "bucket": names.astype(np.int64),
                    "chunk": np.full(len(names), row["chunk"]),
                    "windows": windows[names.astype(np.int64)].astype(np.int64),
                    "found": [p.tobytes() for p in parts],
                },
                schema=pa.schema({"bucket": pa.int64(), "chunk": pa.int64(), "windows": pa.int64(), "found": pa.binary()}),
            )

    def share(group: pa.Table) -> pa.Table:
        parts = [np.frombuffer(x.as_py(), np.uint32) for x in group["found"]]
        values = np.concatenate(parts)
        order = np.argsort(values)
        again = values[order][1:] == values[order][:-1]
        shared = np.empty(len(values), bool)
        shared[order] = np.append(again, False) | np.append(False, again)
        own = [np.unique(p[m]) for p, m in zip(parts, np.split(shared, np.cumsum([len(p) for p in parts])[:-1]))]
        windows = sum(group["windows"].to_pylist())
        dealt = pa.array([1 + windows // PART_WINDOWS if windows > 2 * BUCKET_BYTES else 1] * len(own), pa.int64())
        table = pa.table({"bucket": group["bucket"], "chunk": group["chunk"], "parts": dealt, "shared": pa.array([p.tobytes() for p in own], pa.binary())})
        return table.filter(pa.array([len(p) > 0 for p in own]))

    found = chunks.mapInArrow(count, "bucket long, chunk long, windows long, found binary")
    shared = found.groupBy("bucket").applyInArrow(share, "bucket long, chunk long, parts long, shared binary")
    shared = shared.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "parts", "shared")).alias("shared"))
    marked = stored(chunks.join(shared, "chunk", "left"), "chunks")

    def fragments(row: dict) -> tuple[Chunk, tuple[np.ndarray, ...]]:
        known = [np.frombuffer(x["shared"], np.uint32) | np.uint64(x["bucket"] << 32) for x in row["shared"]]
        chunk = Chunk(row, length, buckets)
        return chunk, chunk.fragments(np.concatenate(known))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            chunk, (*_, where, starts, ends, docs) = fragments(row)
            sizes = ends - starts + length - 1
            names, cuts = np.unique(where, return_index=True)
            parts = {x["bucket"]: x["parts"] for x in row["shared"]}
            for bucket, a, b in zip(names.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(where)]):
                sent = [(bucket, starts[a:b], sizes[a:b], docs[a:b])]
                if parts[bucket] > 1:
                    places, least, part, _ = chunk.distinct(starts[a:b], ends[a:b], docs[a:b], parts[bucket])
                    picks = [(p, np.flatnonzero(part == p)) for p in np.unique(part).tolist()]
                    sent = [(bucket + p * buckets, places[at], np.full(len(at), length), least[at]) for p, at in picks]
                for key, places, lengths, owners in sent:
                    out = {"bucket": key, "chunk": row["chunk"], "docs": owners.tobytes(), "sizes": lengths.astype(np.int32).tobytes()}
                    out["strings"] = zstandard.compress(chunk.data[spans(places, lengths)].tobytes(), 1)
                    yield pa.RecordBatch.from_pylist([out])

    def search(group: pa.Table) -> pa.Table:
        batches = []
        for row in group.to_pylist():
            sizes = np.frombuffer(row["sizes"], np.int32).astype(np.int64)
            batches.append((zstandard.decompress(row["strings"]), sizes, np.frombuffer(row["docs"], np.int64)))
        first = first_documents(batches, length)
        earlier = [np.packbits(f < np.repeat(docs, sizes - length + 1)).tobytes() for f, (_, sizes, docs) in zip(first, batches)]
        return pa.table({"bucket": group["bucket"], "chunk": group["chunk"], "earlier": pa.array(earlier, pa.binary())})

    strings = marked.where("shared is not null").mapInArrow(send, "bucket long, chunk long, docs binary, sizes binary, strings binary")
    answers = strings.groupBy("bucket").applyInArrow(search, "bucket long, chunk long, earlier binary")
    answers = answers.groupBy("chunk").agg(F.map_from_entries(F.collect_list(F.struct("bucket", "earlier"))).alias("earlier"))

    def removed(row: dict) -> np.ndarray:
        """Which bytes of a chunk go."""
        chunk, (starts, ends, docs, number, where, first, last, least) = fragments(row)
        answer, sizes = dict(row["earlier"]), last - first
        names, cuts = np.unique(where, return_index=True)
        parts, bits = {x["bucket"]: x["parts"] for x in row["shared"]}, []
        for k, a, b in zip(names.tolist(), cuts.tolist(), [*cuts[1:].tolist(), len(where)]):
            if parts[k] == 1:
                bits.append(np.unpackbits(np.frombuffer(answer[k], np.uint8), count=int(sizes[a:b].sum())))
                continue
            _, known, part, window = chunk.distinct(first[a:b], last[a:b], least[a:b], parts[k])
            earlier = np.empty(len(known), np.uint8)
            for p in np.unique(part).tolist():
                at = np.flatnonzero(part == p)
                earlier[at] = np.unpackbits(np.frombuffer(answer[k + p * buckets], np.uint8), count=len(at))
            bits.append(earlier[window] | (known[window] < np.repeat(least[a:b], sizes[a:b])))
        at = spans((np.cumsum(sizes) - sizes)[number], ends - starts)
        hit = np.zeros(chunk.windows + 2 * length - 1, np.int32)  # window w is at w + length
        hit[spans(starts, ends - starts) + length] = np.concatenate(bits)[at] | np.repeat(docs > least[number], ends - starts)
        np.cumsum(hit, out=hit)
        return hit[length:] > hit[:-length]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in rows(batches):
            data = np.frombuffer(zstandard.decompress(row["texts"], max_output_size=row["bytes"] or 1), np.uint8)
            gone = removed(row) if row["earlier"] else np.zeros(len(data), bool)
            out, start = [], 0
            for key, size, other in zip(row["ids"], row["sizes"], row["carried"]):
                lost = gone[start : start + size]
                kept = data[start : start + size][~lost].tobytes()
                if whole_characters:
                    kept = kept.decode(errors="ignore").encode()
                out.append((key, size, int(np.count_nonzero(lost[1:] > lost[:-1]) + lost[:1].sum()), kept, other))
                start += size
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()))],
                ["id", "n_bytes", "n_spans", "kept", "carried"],
            )

    result = marked.join(answers, "chunk", "left").mapInArrow(cut, "id long, n_bytes long, n_spans long, kept binary, carried string")
    result = result.withColumnRenamed("carried", carry_col) if carry_col else result.drop("carried")
    return result.withColumnRenamed("id", id_col)
