"""Main text of web pages by wrapper induction over pages of the same host."""

from __future__ import annotations

import re
import sys
from functools import lru_cache
from html.parser import HTMLParser

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spokewise.sources.tables import read_table

# Pages of a host that are aligned with each other.
ALIGNED = 8
# Longer pages are aligned only where a host has no others.
LONG = 1 << 16
# Parts that each host's pages are dealt into, so that a large host's meet in no single task.
PARTS = 32
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
SKIPPED = {
    "aside", "button", "dialog", "footer", "form", "head", "iframe", "menu", "nav", "noscript", "object", "script",
    "select", "style", "svg", "template", "textarea", "title",
}
# Class names, ids and roles that mark a part of the page as no part of its article, alone or with words for a place or shape.
# Names like has-sidebar or comments-open say something about a wrapper, and mark nothing.
PLACE = r"(?:area|bar|block|bottom|box|buttons?|left|links?|list|main|right|section|site|top)"
MARK = (
    r"(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|menu|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo|related|share|sharing|sidebar|social|sponsored|subscribe|widget)"
)
MARKS = re.compile(rf"(?:{PLACE}[-_]+)*{MARK}(?:[-_]+(?:{MARK}|{PLACE}|\d+))*")
# Elements that are never left out for their marks, and those that hold nothing to show.
KEPT, UNSEEN = {"html", "body", "main"}, {"head", "noscript", "script", "style", "svg", "template"}


class Node:
    """An element of a page; ``parts`` holds its texts and elements in order."""

    __slots__ = ("mark", "parts", "tag")

    def __init__(self, tag: str, mark: str = ""):
        self.tag, self.mark, self.parts = tag, mark, []


class _Builder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open = [Node("#page")]

    def handle_starttag(self, tag, attrs):
        if tag == "p" and self.open[-1].tag == "p":
            self.open.pop()
        node = Node(tag, " ".join(v for k, v in attrs if k in ("class", "id", "role") and v).lower() if attrs else "")
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)
        if tag not in VOID:
            self.open.pop()

    def handle_endtag(self, tag):
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            if self.open[i].tag in ("article", "main", "body") and tag in INLINE | {"p"}:
                return

    def handle_data(self, data):
        self.open[-1].parts.append(data)

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...]>`` as browsers do, whatever it holds."""
        return self.parse_bogus_comment(i, report)


def parse(html: str) -> Node:
    builder = _Builder()
    builder.feed(html)
    if builder.rawdata.startswith("<!--"):
        builder.reset()  # a comment without an end runs to the end of the page
    builder.close()
    return builder.open[0]


@lru_cache(1 << 16)
def _marked(names: str) -> bool:
    return any(map(MARKS.fullmatch, names.split()))


def _skipped(node: Node, inside: bool) -> bool:
    return node.tag not in KEPT and (node.tag in SKIPPED or node.tag == "header" and not inside or _marked(node.mark))


def article(page: Node) -> tuple[Node, bool]:
    """The page's article or main element with the most text, or the whole page.

    One within a part that is left out, such as a form around the whole page,
    counts only if no other has any text.
    """
    found, queue = [], [(page, True)]
    while queue:
        node, shown = queue.pop()
        for part in node.parts:
            if isinstance(part, Node) and part.tag not in UNSEEN:
                own = (part, shown and not _skipped(part, False))
                (found if part.tag in ("article", "main") or "main" in part.mark.split() else queue).append(own)
    if not found:
        return page, False
    sizes = [len(text_of(node)) for node, _ in found]
    best = max(range(len(found)), key=lambda i: (found[i][1] and sizes[i] > 0, sizes[i]))
    return found[best][0], True


def text_of(root: Node, inside: bool = True, template: frozenset = frozenset()) -> str:
    """Text of the blocks below ``root`` in page order, without skipped parts and template nodes."""
    out: list[str] = []
    stack: list = [root]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
            continue
        if part is not root and (_skipped(part, inside) or template and _key(part) in template):
            out.append(" ")
            continue
        edge = [] if part.tag in INLINE else [" "]
        stack.extend([*edge, *reversed(part.parts), *edge])
    return " ".join("".join(out).split())


def _key(node: Node) -> str:
    return f"{node.tag} {node.mark}\n{text_of(node)}"


def match(a: Node, b: Node, same: list) -> int:
    """Simple tree matching: size of the largest order-preserving mapping of equal tags.

    Adds the element pairs of that mapping to ``same``.
    """
    if a.tag != b.tag:
        return 0
    xs, ys = ([p for p in n.parts if isinstance(p, Node)] for n in (a, b))
    best = [[(0, ())] * (len(ys) + 1) for _ in range(len(xs) + 1)]
    for i, x in enumerate(xs, 1):
        for j, y in enumerate(ys, 1):
            pairs: list = []
            size = match(x, y, pairs)
            best[i][j] = max(
                best[i - 1][j], best[i][j - 1], (best[i - 1][j - 1][0] + size, (best[i - 1][j - 1][1], pairs)),
                key=lambda found: found[0],
            )
    size, chain = best[-1][-1]
    while chain:
        chain, pairs = chain
        same.extend(pairs)
    same.append((a, b))
    return size + 1


def induce(pages: list[str]) -> list[str]:
    """Template nodes inside a host's articles: blocks that stay the same wherever they align.

    The first page is aligned with each other one. An element whose text never
    varies is template; at least three pages with different texts are needed.
    If more than half of the article would be template, the pages are copies of
    each other, and nothing is.
    """
    roots = {text_of(root): root for root in (article(parse(p))[0] for p in sorted(pages))}
    if len(roots) < 3:
        return []
    first, *others = roots.values()
    seen: dict[int, list] = {}
    for other in others:
        pairs: list = []
        match(first, other, pairs)
        for a, b in pairs:
            seen.setdefault(id(a), [a, 0, 0])
            seen[id(a)][1] += 1
            seen[id(a)][2] += text_of(a) == text_of(b)
    constant = {
        _key(a) for a, n, equal in seen.values() if n == equal == len(others) and a.tag not in INLINE and text_of(a)
    }
    left = len(text_of(first, True, frozenset(constant)))
    return sorted(constant) if 2 * left > len(text_of(first)) else []


def main_text(html: str | None, template: frozenset = frozenset()) -> str:
    """Main text of one whole page; empty for a null page."""
    root, inside = article(parse(html or ""))
    return text_of(root, inside, template)


def extract_pages(pages: DataFrame, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """``page_id``, ``url``, main ``text`` and its length ``n_chars`` for every page.

    Up to ``ALIGNED`` pages of each host, picked by a hash, teach its template;
    every page is then read whole. Pages without a host share one template. A
    null or empty page gives an empty text. Other columns are ignored.
    """
    rows = pages.select(
        F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.col(html).alias("html"),
        F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z]+://([^/?#]*)", 1)), F.lit("")).alias("host"),
    )
    order = F.xxhash64("url", "page_id")
    picked = (
        rows.filter("html is not null")
        .groupBy("host", F.pmod(order, F.lit(ALIGNED)).alias("place"))
        .agg(F.min(F.struct((F.length("html") > LONG).alias("long"), order.alias("order"), "html")).alias("page"))
        .select("host", "page.html")
    )

    def learn(found: pd.DataFrame) -> pd.DataFrame:
        # Trees are matched level by level, and some pages nest thousands of elements.
        sys.setrecursionlimit(1 << 20)
        return pd.DataFrame({"host": [found["host"].iat[0]], "template": [induce(found["html"].tolist())]})

    templates = picked.groupBy("host").applyInPandas(learn, "host string, template array<string>").filter("size(template) > 0")

    def read(batches):
        for batch in batches:
            texts = [
                main_text(h, frozenset(t or ()))
                for h, t in zip(batch.column("html").to_pylist(), batch.column("template").to_pylist())
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=["page_id", "url", "text", "n_chars"],
            )

    kind = pages.schema[page_id].dataType.simpleString()
    part = F.pmod(F.xxhash64("page_id", "url", F.length("html")), F.lit(PARTS))
    spread = templates.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(PARTS - 1).cast("long"))))
    joined = rows.withColumn("part", part).join(spread, ["host", "part"], "left").select("page_id", "url", "html", "template")
    return joined.mapInArrow(read, f"page_id {kind}, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return extract_pages(read_table(spark, tables_dir, "pages"))
