"""Cross-parsing against a plain longest-match parse, and accuracy on made-up languages."""

from __future__ import annotations

import random

from strata.llm import language


def plain_phrases(text, sample):
    count, start = 0, 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


def test_phrases_match_plain_parse():
    rng = random.Random(1)
    samples = tuple("".join(rng.choices(letters, k=400)) for letters in ("abc", "abcd é"))
    texts = ["a", "abcabcx", *("".join(rng.choices("abcdé ", k=rng.randint(1, language.BLOCK))) for _ in range(60))]
    table, _ = language.prepared(samples)
    plain = lambda t: "".join(chr(97 + c) for c in language.symbols(t, table))
    got = language.phrases(texts, samples)
    for text, row in zip(texts, got):
        assert [round(x * len(plain(text))) for x in row] == [plain_phrases(plain(text), plain(s)) for s in samples]


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(7)
    parts = {"aa": ["ka", "mo", "ti"], "bb": ["sch", "ung", "ber"], "cc": ["ção", "nha", "ti"]}
    text = lambda lang: " ".join("".join(rng.choices(parts[lang], k=rng.randint(1, 4))) for _ in range(rng.randint(4, 300)))
    rows = [(i, text(lang), lang) for i, lang in enumerate(["aa", "bb", "cc"] * 40)]
    odd = [(500, None, "aa"), (501, "", None), (502, "12 !?", "bb"), (None, text("cc"), None)]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string")
    found = language.identify_language(docs, docs.where("doc_id % 4 <> 2")).collect()
    got = {r.doc_id: (r.lang_pred, r.score) for r in found}
    assert len(found) == 124 and all(0 <= s <= 1 for _, s in got.values())
    assert sum(got[i][0] == lang for i, _, lang in rows) >= 118
    assert got[500] == got[501] == got[502] == ("und", 0.0) and got[None][0] == "cc"
    assert {r.lang_pred for r in language.identify_language(docs, docs.limit(0)).collect()} == {"und"}
    assert language.identify_language(docs.limit(0), docs).count() == 0


def test_copies_are_learnt_from_once(spark):
    docs = spark.createDataFrame([(f"text {k % 10}", "aa") for k in range(200)], "text string, lang string")
    found = language.training_texts(docs, "text", "lang", 5, 1000)["aa"].split()
    assert len(found) == 10 and len(set(found)) == 6
