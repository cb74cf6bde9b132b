"""Licence scan against a plain search for the phrases, over small made-up files."""

from __future__ import annotations

import random
import re

from strata.llm import licenses


def plain(text):
    low = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", low)
    found = []
    for phrase, label in licenses.PHRASES.items():
        parts = phrase.split()
        found += [(k, label) for k in range(len(words)) if words[k : k + len(parts)] == parts]
    places = [k for k, _ in found]
    ends = (min(places), max(places)) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted({x for _, x in found}))


def test_matches_plain_search(spark):
    rng = random.Random(3)
    parts = ["GNU General", "public", "license", "Apache", "CC-BY", "cc by", "MIT", "é", "gnu", "general", "public\nLicense", "x1", " ", "mit-license"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 60))) for _ in range(200)]
    texts += [None, "", "gnu general public license", "Apache License", "license apache", "by cc by"]
    docs = spark.createDataFrame([(k, t, 5) for k, t in enumerate([*texts, *texts[-2:]])], "doc_id long, text string, score int")
    got = {r[0]: tuple(r[1:6]) for r in licenses.scan_licenses(docs).collect()}
    assert got == {k: plain(t) for k, t in enumerate([*texts, *texts[-2:]])}


def test_notices_allow_changed_words_but_not_in_the_key_phrase(spark):
    notice = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    rows = [(1, "x " * 50 + notice), (2, notice.replace("hereby", "now")), (3, notice.replace("person", "one")), (None, "nothing")]
    rows += [(5, "Licensed under CC BY-NC 4.0."), (6, "of charge to any person obtaining a copy of this software")]
    got = {r.doc_id: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert [got[k].labels for k in (1, 2, 3, None, 5, 6)] == ["mit", "mit", "", "", "cc-by,cc-by-nc", ""]
    assert got[1].n_base == 0 and got[1].score == 1.0 and 0.8 < got[2].score < 1 and got[5].base_labels == "cc-by"


def test_every_notice_within_the_share_is_found():
    """Any two words of a 17-word notice may be replaced, left out or have a word added before them."""
    known = licenses.templates(licenses.PHRASES, licenses.NOTICES, 0.8)
    rng = random.Random(5)
    for template in (t for t in known if not t.named and len(t.words) >= 10):
        index = licenses.Index(known, {w: rng.random() for t in known for w in t.words})
        free = [k for k in range(len(template.words)) if not template.key <= k < template.key_end]
        for _ in range(40):
            words = [[w] for w in template.words]
            for k in rng.sample(free, min(len(free), 2)):
                words[k] = rng.choice([[b"other"], [], [b"added", *words[k]]])
            file = [b"before"] * rng.randint(0, 3) + [w for part in words for w in part] + [b"after"] * rng.randint(0, 3)
            assert template.label in {t.label for t, _, _ in index.places(file)}


def test_very_long_text(spark):
    text = "word " * 1_000_000 + "mit license " + "word " * 1_000_000
    (row,) = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert (row.n_words, row.n_base, row.first_word, row.labels) == (2_000_002, 1, 1_000_000, "mit")


def test_empty_table(spark):
    assert licenses.scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
