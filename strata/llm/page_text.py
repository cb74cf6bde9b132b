"""Main text of web pages by wrapper induction.

Pages of one host are written by the same template. Each page becomes a small tree
in which like siblings are one node, so a list of a thousand paragraphs is one slot.
The tree that most pages of a host have is its reference, and the other pages'
trees are aligned with it by simple tree matching. Counts over all pages then say
what each slot is: slots that hold the same text on nearly every page belong to the
template, and the deepest node with nearly all of the changing text is the content.
Menus, adverts and other furniture that change from page to page are known by their
element or class and never count as content.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import cached_property, lru_cache
from html.parser import HTMLParser
from urllib.parse import urlsplit

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.storage import stored

#: Elements inside a line of text; they start no block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements without main text.
FURNITURE = frozenset(
    "head title nav footer aside form button select textarea option dialog menu script style noscript template iframe object svg canvas audio video".split()
)
#: Names in a class, id or role that mark furniture.
FURNITURE_WORDS = frozenset(
    "ad ads adbox advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent contentinfo cookie cookies disqus footer gdpr "
    "masthead menu modal nav navbar navigation newsletter notice popup promo related search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
#: Words that such a name may have besides: main-menu, social-links. Others make it a name of something else: category-social, right-sidebar.
BESIDE = frozenset(
    "area articles block bottom box buttons container form icons inner item items links list main posts primary reader readers "
    "secondary section site slot stories thread top unit user users wrap wrapper".split()
)
MAIN = frozenset(["article", "main"])
#: Elements that no class makes furniture.
WHOLE = frozenset(["html", "body", "main"])
#: Elements that hold a stretch of text rather than a region of the page.
TEXT_LEVEL = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre blockquote figcaption caption".split())
#: Elements that close an open element of the same kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
#: Deeper elements count as part of the one above, but for furniture.
MAX_DEPTH = 48


@lru_cache(maxsize=4096)
def names_in(value: str) -> tuple[str, ...]:
    """Names in a class, id or role: lower case, with one hyphen for all that is not a letter."""
    names = (re.sub(r"[\W\d_]+", "-", n).strip("-") for n in value.lower().split())
    return tuple(n for n in names if n)


@lru_cache(maxsize=4096)
def names_furniture(name: str) -> bool:
    words = set(name.split("-"))
    return not FURNITURE_WORDS.isdisjoint(words) and words <= FURNITURE_WORDS | BESIDE


@lru_cache(maxsize=4096)
def read_label(label: str) -> tuple[str, bool, bool]:
    """Element of a label, whether it is main text by element or name, and whether a name marks furniture."""
    tag, *names = label.split(".")
    return tag, tag in MAIN or any("main" in n.split("-") for n in names), any(map(names_furniture, names))


class Node:
    """One slot of a page: like siblings share it."""

    def __init__(self, label: str, parent: Node | None) -> None:
        self.label, self.parent, self.children = label, parent, {}
        self.tag, main, self.named = read_label(label)
        self.main = main or bool(parent and parent.main)
        self.root = parent.root if parent else self
        self.plain = self.tag in FURNITURE or (self.tag == "header" and not self.main)
        self.mains = 0  # article and main elements from here down
        node = self if self.tag in MAIN else None
        while node:
            node.mains += 1
            node = node.parent

    @cached_property
    def furniture(self) -> bool:
        """Known once the page is read, as names do not count on an element that holds all its articles."""
        if self.parent and self.parent.furniture or self.plain:
            return True
        return self.named and self.tag not in WHOLE and not 0 < self.mains == self.root.mains

    def child(self, label: str) -> Node:
        if label not in self.children:
            self.children[label] = Node(label, self)
        return self.children[label]

    def shape(self) -> tuple:
        """(label, shapes of the children)."""
        return self.label, tuple(c.shape() for c in self.children.values())


class Page(HTMLParser):
    """Blocks of text of a page, each with its node and how many characters are in links."""

    def __init__(self, html: str | None) -> None:
        super().__init__(convert_charrefs=True)
        self.root = Node("", None)
        self.open: list[tuple[str, Node]] = [("", self.root)]
        self.counts: Counter = Counter()  # of open elements
        self.blocks: list[tuple[Node, str, int]] = []
        self.parts: list[str] = []
        self.links = self.in_link = 0
        self.feed(html or "")
        self.close()
        self.end_block()

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append((self.open[-1][1], text, min(self.links, len(text))))
        self.parts, self.links = [], 0

    def leave(self, depth: int) -> None:
        self.end_block()
        self.counts.subtract(t for t, _ in self.open[depth:])
        del self.open[depth:]
        self.in_link = 0

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "br":
            self.parts.append(" ")
        names = {n for k, v in attrs if k in ("class", "id", "role") and v for n in names_in(v)}
        if tag in VOID or (tag in INLINE and not any(map(names_furniture, names))):
            self.in_link += tag == "a"
            if tag == "hr":
                self.end_block()
            return
        depth = len(self.open)
        if tag == "body":
            depth = 1
        elif tag not in INLINE:
            for k in range(depth - 1, 0, -1):
                above = self.open[k][0]
                if above == "p" or above in CLOSES.get(tag, ()):
                    depth = k
                elif above not in INLINE and above not in ("td", "th"):
                    break
        self.leave(depth)
        parent = self.open[-1][1]
        label = ".".join([tag, *sorted(names)])
        self.counts[tag] += 1
        if len(self.open) >= MAX_DEPTH:
            known = parent.plain or parent.named
            if known or not (tag in FURNITURE or (tag == "header" and not parent.main) or any(map(names_furniture, names))):
                self.open.append((tag, parent))
                return
        self.open.append((tag, parent.child(label)))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" and self.in_link:
            self.in_link -= 1
        if self.counts[tag]:
            self.leave(next(k for k in range(len(self.open) - 1, 0, -1) if self.open[k][0] == tag))

    def handle_data(self, data: str) -> None:
        self.parts.append(data)
        self.links += len(data) if self.in_link else 0


def numbered(shape: tuple) -> list[tuple[int, str]]:
    """Nodes of a shape from the root on: (depth, label)."""
    out, todo = [], [(0, shape)]
    while todo:
        depth, (label, children) = todo.pop()
        out.append((depth, label))
        todo.extend((depth + 1, c) for c in reversed(children))
    return out


def written(shape: tuple) -> str:
    return "\n".join(f"{depth} {label}" for depth, label in numbered(shape))


@lru_cache(maxsize=4096)
def tree(text: str) -> tuple[tuple[str, ...], tuple[tuple[int, ...], ...]]:
    """Labels and children of the nodes of a written shape."""
    labels, children, above = [], [], []
    for n, line in enumerate(text.split("\n")):
        depth, label = line.split(" ", 1)
        del above[int(depth) :]
        if above:
            children[above[-1]].append(n)
        labels.append(label)
        children.append([])
        above.append(n)
    return tuple(labels), tuple(map(tuple, children))


@lru_cache(maxsize=4096)
def aligned(page: str, reference: str) -> dict[int, int]:
    """Simple tree matching: the largest order-preserving match of two trees, by node number."""
    (labels, below), (labels2, below2) = tree(page), tree(reference)

    @lru_cache(maxsize=None)
    def size(a: int, b: int) -> int:
        return 1 + table(a, b)[-1][-1] if labels[a] == labels2[b] else 0

    def table(a: int, b: int) -> list[list[int]]:
        rows = [[0] * (len(below2[b]) + 1)]
        for x in below[a]:
            row = [0]
            for k, y in enumerate(below2[b]):
                row.append(max(rows[-1][k + 1], row[-1], rows[-1][k] + size(x, y)))
            rows.append(row)
        return rows

    match, todo = {}, [(0, 0)]
    while todo:
        a, b = todo.pop()
        match[a] = b
        rows, i, j = table(a, b), len(below[a]), len(below2[b])
        while i and j:
            if rows[i][j] == rows[i - 1][j]:
                i -= 1
            elif rows[i][j] == rows[i][j - 1]:
                j -= 1
            else:
                i, j = i - 1, j - 1
                todo.append((below[a][i], below2[b][j]))
    return match


def numbers(page: Page) -> dict[Node, int]:
    """Number of every node, as in the written shape."""
    out, todo = {}, [page.root]
    while todo:
        node = todo.pop()
        out[node] = len(out)
        todo.extend(reversed(node.children.values()))
    return out


def content_nodes(reference: str, slots: list[dict], pages: int, share: float = 0.9, same: float = 0.9, min_pages: int = 5) -> set[int]:
    """Numbers of the nodes that hold content.

    ``slots`` has, per node with text: slot, pages, top (pages with its most
    frequent text), chars and links. With few pages, or if most pages of the host
    are copies, nothing is taken for template.
    """
    labels, below = tree(reference)
    nodes: list[Node] = [None] * len(labels)
    for n, label in enumerate(labels):
        nodes[n] = nodes[n] or Node(label, None)
        for c in below[n]:
            nodes[c] = Node(labels[c], nodes[n])
    text = {s["slot"]: s for s in slots if not nodes[s["slot"]].furniture}
    weight = {n: (s["chars"] - s["links"]) * (10 if nodes[n].main else 1) for n, s in text.items()}
    varied = pages >= min_pages and any(s["top"] < same / 2 * s["pages"] and s["pages"] > pages / 2 for s in text.values())
    fixed = {n for n, s in text.items() if varied and s["top"] >= same * s["pages"] and s["pages"] >= min_pages}
    fixed -= {n for n in fixed if re.match(r"h[1-3]\b", labels[n]) and nodes[n].main}
    total = [0] * len(labels)
    for n in range(len(labels) - 1, -1, -1):
        total[n] = (0 if n in fixed else weight.get(n, 0)) + sum(total[c] for c in below[n])
    top, titles = 0, []
    while not nodes[top].main:
        heavy = [c for c in below[top] if total[top] and total[c] >= share * total[top]]
        if not heavy or labels[heavy[0]].split(".")[0] in TEXT_LEVEL:
            break
        titles += [c for c in below[top] if re.match(r"h[1-3]\b", labels[c])]
        top = heavy[0]
    inside, todo = set(), [top, *titles]
    while todo:
        inside.add(n := todo.pop())
        todo.extend(below[n])
    return {n for n in inside if not nodes[n].furniture and n not in fixed}


def page_slots(page: Page) -> list[dict]:
    """Text of every slot of a page, summed up."""
    number, out = numbers(page), {}
    for node, text, links in page.blocks:
        slot = out.setdefault(number[node], {"slot": number[node], "hash": 0, "chars": 0, "links": 0})
        slot["hash"] = xxhash.xxh64_intdigest(text, slot["hash"]) >> 1
        slot["chars"] += len(text)
        slot["links"] += links
    return [*out.values()]


def main_text(html: str | None, reference: str | None, content: list[int] | None) -> str:
    """Blocks of a page that stand in its host's content slots.

    A page that lacks those slots is judged by its own text.
    """
    page = Page(html)
    shape, number = written(page.root.shape()), numbers(page)
    kept = set(content or ())
    match = aligned(shape, reference) if reference else {}
    inside = {n for n, m in match.items() if m in kept}
    if not any(number[node] in inside for node, _, _ in page.blocks):
        inside = content_nodes(shape, [s | {"pages": 1, "top": 1} for s in page_slots(page)], 1)
    else:  # nodes that only this page has, below a content node
        for node, n in number.items():
            if n not in match and node.parent and number[node.parent] in inside and not node.furniture:
                inside.add(n)
    return " ".join(text for node, text, _ in page.blocks if number[node] in inside)


def host(url: str | None) -> str:
    """Host of an address, lower case; empty if there is none."""
    try:
        return (urlsplit(url or "").hostname or "").lower()
    except ValueError:
        return ""


SLOTS = "array<struct<slot:int,hash:long,chars:long,links:long>>"


def extract_main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page.

    Returns one row per input row: the id, url and text. White space within a block
    is one space and blocks are joined by one. NULL and empty pages, and pages of
    nothing but furniture, have an empty text. Pages without a host share a wrapper.
    Elements deeper than MAX_DEPTH count as part of the one above, but for furniture.
    """
    own = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parsed = [Page(h.as_py()) for h in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([host(u.as_py()) for u in batch.column(0)], pa.string()),
                    pa.array([written(p.root.shape()) for p in parsed], pa.string()),
                    pa.array([page_slots(p) for p in parsed], slots),
                ],
                ["host", "shape", "slots"],
            )

    number = pa.int64()
    slots = pa.list_(pa.struct([("slot", pa.int32()), ("hash", number), ("chars", number), ("links", number)]))
    seen = stored(own.select("url", "html").mapInArrow(read, f"host string, shape string, slots {SLOTS}"), "slots")
    shapes = seen.groupBy("host", "shape").agg(F.count("*").alias("n"))
    references = shapes.groupBy("host").agg(F.max(F.struct("n", "shape"))["shape"].alias("reference"), F.sum("n").alias("pages"))
    references = stored(references, "references")

    @F.pandas_udf("array<int>")
    def places(shape, reference):
        found = [aligned(a, b) for a, b in zip(shape, reference)]
        return shape.__class__([[m.get(k, -1) for k in range(a.count("\n") + 1)] for m, a in zip(found, shape)])

    # The same few shapes recur, so alignment is done once per host and shape.
    matched = shapes.drop("n").join(references.drop("pages"), "host").withColumn("places", places("shape", "reference"))
    matched = stored(matched.select("host", "shape", "places"), "places")
    texts = seen.join(matched, ["host", "shape"]).select("host", "places", F.explode("slots").alias("s"))
    texts = texts.select("host", F.get("places", F.col("s.slot")).alias("slot"), "s.hash", "s.chars", "s.links").where("slot >= 0")
    sums = texts.groupBy("host", "slot", "hash").agg(F.count("*").alias("n"), F.sum("chars").alias("chars"), F.sum("links").alias("links"))
    sums = sums.groupBy("host", "slot").agg(
        F.sum("n").alias("pages"), F.max("n").alias("top"), F.sum("chars").alias("chars"), F.sum("links").alias("links")
    )
    sums = sums.groupBy("host").agg(F.collect_list(F.struct("slot", "pages", "top", "chars", "links")).alias("slots"))

    def induce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            found = [sorted(content_nodes(r["reference"], r["slots"] or [], r["pages"])) for r in rows]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["host", "reference", "content"])

    wrappers = references.join(sums, "host", "left").select("host", "reference", "pages", "slots")
    wrappers = stored(wrappers.mapInArrow(induce, "host string, reference string, content array<int>"), "wrappers")

    @F.pandas_udf("string")
    def hosts(urls):
        return urls.map(host, na_action=None)

    @F.pandas_udf("string")
    def texts_of(html, reference, content):
        return html.__class__([main_text(*row) for row in zip(html, reference, content.map(lambda c: None if c is None else c.tolist()))])

    joined = own.withColumn("host", hosts("url")).join(wrappers, "host", "left")
    return joined.select(F.col("id").alias(id_col), F.col("url").alias(url_col), texts_of("html", "reference", "content").alias("text"))
