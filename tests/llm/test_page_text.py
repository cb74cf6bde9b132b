"""Main text of made-up pages, with and without markup that names the content."""

from __future__ import annotations

import random

from strata.llm import page_text

SCHEMA = "page_id long, url string, html string, text int"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(n))


def texts(spark, rows):
    found = page_text.extract_main_text(spark.createDataFrame([(*r, 7) for r in rows], SCHEMA)).collect()
    assert len(found) == len(rows)
    return {r.page_id: r.text for r in found}


def test_template_text_is_found_without_naming_markup(spark):
    rng, rows, want = random.Random(4), [], {}
    for k in range(30):
        title, parts = words(rng, 4), [words(rng, 40) for _ in range(rng.randint(1, 9))]
        body = "".join(f"<p>{p}\n &amp; <b>bold</b>" for p in parts)
        html = (
            f"<html><head><title>{title}</title></head><body><div><span>The daily page</span> since 1999</div>"
            f"<div class='Side-Bar sidebar'>{words(rng, 30)}</div><div><h1>{title}</h1><div>{body}</div>"
            f"<div>Printed on recycled screens</div></div><div class=comments><p>{words(rng, 90)}</div></body>"
        )
        rows.append((k, "http://a.example/x" if k % 2 else "https://A.example/", html))
        want[k] = " ".join([title, *(f"{p} & bold" for p in parts)])
    assert texts(spark, rows) == want


def test_copies_and_single_pages_keep_their_text(spark):
    page = "<nav><a href=/>Home</a></nav><article><header><h1>One</h1></header><p>Same text here.<br>Again</p><aside>x</aside></article><footer>f</footer>"
    rows = [(k, "http://copies.example/", page) for k in range(12)] + [(20, "http://other.example", page), (21, None, page)]
    assert set(texts(spark, rows).values()) == {"One Same text here. Again"}


def test_names_of_the_layout_do_not_hide_the_text(spark):
    post = "<p>The text.</p></{0}><div class='main-menu'>Home</div><div id=comments><article class=comment>Nice</article></div>"
    tops = ["<body class='single-post right-sidebar'><article>", "<body class=sidebar><article class='post category-social'>"]
    tops += ["<body><main class=search><article>", "<div class=widget><article class=sponsored>"]
    pages = [top + post.format("article") for top in tops[:3]] + [tops[3] + "<p>The text.</p></article></div><nav>Home</nav>"]
    pages.append("<body><div class='post category-social'>" + "<p>The text.</p></div><div class=social-links>Share</div>")
    rows = [(k, f"http://h{k}.example/", page) for k, page in enumerate(pages)]
    assert texts(spark, rows) == dict.fromkeys(range(len(pages)), "The text.")


def test_furniture_goes_at_any_depth_and_under_compound_names(spark):
    inner = "<p>Text</p><script>var x</script><nav>Menu <div>more</div></nav><div class='menu'><div>Home</div></div><p>and more</p>"
    pages = ["<div>" * n + inner + "</div>" * n for n in (3, 46, 47, 48, 50, 400)]
    extras = ["class='ad-slot'", "class='related-articles'", "id='user-comments'", "class='comment-form'"]
    pages += [f"<article><p>Text and more</p></article><div {e}><p>Else</p></div>" for e in extras]
    rows = [(k, f"http://h{k}.example/", page) for k, page in enumerate(pages)]
    assert texts(spark, rows) == dict.fromkeys(range(len(pages)), "Text and more")


def test_odd_pages(spark):
    deep = "<div>" * 3000 + "low" + "</div>" * 3000
    rows = [(1, "http://h.example/", None), (2, None, ""), (None, "http://[bad", "plain text"), (4, "x", "<nav>only</nav>"), (5, "http://h.example/", deep)]
    rows += [(6, "y", "<article><p>a < b <script>if (a</b>) '</p>'</script> &eacute;&#33;"), (7, "z", "<p>open <!-- never closed")]
    got = texts(spark, rows)
    assert [got[k] for k in (1, 2, None, 4, 5, 6)] == ["", "", "plain text", "", "low", "a < b é!"]
    assert got[7].startswith("open")
    assert page_text.extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0


def test_alignment_matches_nodes_in_order():
    shape = lambda *names: page_text.written(("", tuple((n, ()) for n in names)))
    assert page_text.aligned(shape("a", "x", "b", "c"), shape("b", "a", "b", "y", "c")) == {0: 0, 1: 2, 3: 3, 4: 5}
