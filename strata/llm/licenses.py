"""Licence scan with a positional index of rare words.

Licence phrases and the sentences that licence notices open with are templates. Each
has a key phrase that a file must hold unchanged. The index posts every template under
the rarest words of its key phrase, with their places in it. A file's licence words are
looked up there: each of their places says where the template would start, and starts that
all posted words agree on are checked in full. As no template counts without its key
phrase, this finds every place that the check would accept. How rare a word is comes from
all files, in one count over the licence vocabulary.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Phrases that name a licence, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Openings of licence notices: label, words, and the phrase that must stand in them unchanged.
NOTICES = (
    ("apache", "you may not use this file except in compliance with the license", "in compliance with the license"),
    ("boost", "boost software license", "boost software license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("cc-by", "this work is licensed under a creative commons attribution", "creative commons attribution"),
    ("cc-by-nc", "cc by nc", "cc by nc"),
    ("cc-by-sa", "cc by sa", "cc by sa"),
    ("gpl", "this program is free software you can redistribute it and or modify it under the terms of the gnu general public license", "you can redistribute it and or modify it"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee", "with or without fee"),
    ("lgpl", "gnu lesser general public license", "gnu lesser general public license"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "any person obtaining a copy"),
    ("mpl", "mozilla public license", "mozilla public license"),
    ("mit", "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software", "this permission notice shall be included"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable", "will the authors be held liable"),
)
#: Lower-cases A-Z and turns every other ASCII character except a-z and 0-9 into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256)
)


def file_words(text: str | None) -> list[bytes]:
    """Words of a text as UTF-8: runs of ASCII letters and digits and of anything beyond ASCII."""
    return (text or "").encode().translate(_FOLD).split()


def in_order(wanted: tuple[bytes, ...], there: list[bytes]) -> int:
    """Length of the longest common subsequence of two lists of words."""
    row = [0] * (len(there) + 1)
    for a in wanted:
        new = [0]
        for k, b in enumerate(there):
            new.append(row[k] + 1 if a == b else max(row[k + 1], new[-1]))
        row = new
    return row[-1]


@dataclass(frozen=True)
class Template:
    """Words to find in order; ``share`` of them are enough if those from ``key`` to ``key_end`` stand unchanged."""

    label: str
    named: bool
    words: tuple[bytes, ...]
    share: float
    key: int
    key_end: int

    def found(self, tokens: list[bytes], start: int) -> float:
        """Share of the words that stand in a file where the template would start, 0 if too few or not its key phrase."""
        begin, end = start + self.key, start + self.key_end
        if begin < 0 or tokens[begin:end] != [*self.words[self.key : self.key_end]]:
            return 0.0
        spare = int((1 - self.share) * len(self.words) + 1e-9)  # words that may have been added on either side
        before = tokens[max(0, start - spare if self.key else begin) : begin]
        after = tokens[end : end + len(self.words) - self.key_end + spare]
        same = self.key_end - self.key + in_order(self.words[: self.key], before) + in_order(self.words[self.key_end :], after)
        return same / len(self.words) if same >= self.share * len(self.words) - 1e-9 else 0.0


def templates(phrases: dict[str, str], notices: tuple[tuple[str, str, str], ...], share: float) -> list[Template]:
    """Templates of phrases, which must stand unchanged, and of notices."""
    out = [Template(label, True, w := tuple(p.encode().split()), 1.0, 0, len(w)) for p, label in phrases.items()]
    for label, notice, phrase in notices:
        words, key = tuple(notice.encode().split()), phrase.encode().split()
        start = next(k for k in range(len(words)) if [*words[k : k + len(key)]] == key)
        out.append(Template(label, False, words, share, start, start + len(key)))
    return out


class Index:
    """Postings of the rarest words of each template's key phrase: word to templates and places."""

    def __init__(self, known: list[Template], rarity: dict[bytes, float], lookups: int = 3) -> None:
        self.known, self.needed = known, []
        self.postings: dict[bytes, list[tuple[int, int]]] = {}
        for n, template in enumerate(known):
            first = {template.words[k]: k for k in reversed(range(template.key, template.key_end))}
            rare = sorted(first, key=lambda w: (-rarity[w], w))[:lookups]
            self.needed.append(len(rare))
            for word in rare:
                self.postings.setdefault(word, []).append((n, first[word]))

    def places(self, tokens: list[bytes]) -> Iterator[tuple[Template, int, float]]:
        """Templates that a file holds, where each starts, and the share of its words found."""
        if self.postings.keys().isdisjoint(tokens):
            return
        votes = Counter((n, at - k) for at, word in enumerate(tokens) if word in self.postings for n, k in self.postings[word])
        for (n, start), agreeing in votes.items():
            if agreeing == self.needed[n] and (share := self.known[n].found(tokens, start)):
                yield self.known[n], start, share


def scan_licenses(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    notices: tuple[tuple[str, str, str], ...] = NOTICES,
    min_share: float = 0.8,
) -> DataFrame:
    """Find licence phrases and notices in every whole text.

    Returns one row per input row: the id, n_words, n_base (places where a phrase
    stands), first_word and last_word (smallest and largest such place, counted in
    words from 0, NULL if there is none), base_labels (of phrases), labels (of
    notices too; both sorted and joined by commas, empty if none) and score, the
    largest share of a template's words that was found. A notice counts if ``min_share`` of
    its words stand in order around its unchanged key phrase. NULL texts are empty, an empty
    table gives no rows, repeated rows are judged one by one, and other columns are left out.
    """
    known = templates(phrases, notices, min_share)
    vocabulary = frozenset(chain.from_iterable(t.words for t in known))
    own = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, total = Counter(), 0
        for batch in batches:
            total += batch.num_rows
            for text in batch.column(0):
                files.update(vocabulary.intersection(file_words(text.as_py())))
        names = ["", *(w.decode() for w in files)]
        yield pa.RecordBatch.from_pydict({"word": names, "files": [total, *files.values()]})

    counted = own.select("text").mapInArrow(count, "word string, files long").groupBy("word").agg(F.sum("files").alias("files"))
    files = {r.word.encode(): r.files for r in counted.collect()}  # one row per licence word
    rarity = {w: math.log((1 + files.get(b"", 0)) / (1 + files.get(w, 0))) for w in vocabulary}
    index = Index(known, rarity)

    def judge(text: str | None) -> tuple:
        tokens = file_words(text)
        found = [*index.places(tokens)]
        base = [start for t, start, _ in found if t.named]
        labels = lambda hits: ",".join(sorted({t.label for t, _, _ in hits}))
        ends = (min(base), max(base)) if base else (None, None)
        named = labels(x for x in found if x[0].named)
        return len(tokens), len(base), *ends, named, labels(found), max((s for _, _, s in found), default=0.0)

    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string(), pa.float64()]
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [judge(t.as_py()) for t in batch.column(1)]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows), kinds)] if rows else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["id", *names])

    schema = f"id {own.schema['id'].dataType.simpleString()}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return own.mapInArrow(scan, schema).withColumnRenamed("id", id_col)
