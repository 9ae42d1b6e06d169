"""Main text of web pages by a tree-structured graphical model.

Each block element of a page is a node that either holds article text, itself
or further down, or does not. A node's own words (tag, class and id names, how
much of its text is links) speak for one or the other, and potentials between
parent and child tie the nodes together. One pass of messages up the tree and
one down give every node's exact marginal. The same marginals train the
potentials by maximum likelihood, on pages whose article nodes are labelled.
"""

from __future__ import annotations

import random
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache
from html import unescape
from math import exp

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geopulse.llm.common import read

# Each alternative ends at the end of the page at the latest and never steps back,
# so that tags that nothing closes are read once. A quote opens a value only behind "=".
TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(?P<raw>script|style|noscript|template|textarea|title|svg|iframe)\b[^>]*+"
                   r"(?:>.*?(?:</(?P=raw)\s*+>|\Z)|\Z)|<[!?][^>]*+(?:>|\Z)|<(?P<close>/?)(?P<tag>[a-zA-Z][^\s/>]*+)"
                   r"(?P<attrs>(?:[^>=]++|=\s*+(?:\"[^\"]*\"|'[^']*')?+)*+)(?:>|\Z)", re.S | re.I)
NAMES = re.compile(r"\b(?:class|id|role|itemprop)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+))", re.I)
HIDDEN = re.compile(r"\shidden(?=[\s=/]|$)|aria-hidden\s*=\s*.?true|display\s*:\s*none", re.I)
PART = re.compile(r"[a-z]+")
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rb rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a start tag of the key closes, unless one of the walls is between.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}, "body": {"head"}}
WALLS = frozenset("ul ol dl table div article section main aside nav select body".split())


class Page:
    """Nodes of a page in document order, and its runs of text."""

    def __init__(self, html: str) -> None:
        self.parent = [-1]
        self.names: list[set[str]] = [{"tag:root"}]
        self.letters = [0]
        self.linked = [0]
        self.labels = [False]
        self.runs: list[tuple[int, list[str]]] = [(0, [])]
        # Depths of the open elements by tag, and of those that shield what lies outside.
        self.open: dict[str, list[int]] = {}
        self.walls: list[int] = []
        self._parse(html)

    def _text(self, node: int, text: str, in_link: bool) -> None:
        self.runs[-1][1].append(text)
        self.letters[node] += len(text)
        if in_link:
            self.linked[node] += len(text)

    def _parse(self, html: str) -> None:
        stack: list[tuple[str, int]] = [("", 0)]
        links = at = 0
        for match in TOKEN.finditer(html):
            if match.start() > at:
                self._text(stack[-1][1], html[at:match.start()], links > 0)
            at = match.end()
            tag = match["tag"]
            if tag is None:
                continue
            tag = tag.lower()
            if tag in INLINE:
                if tag == "a":
                    links = 0 if match["close"] else 1
                continue
            if tag in VOID:
                self.runs[-1][1].append(" ")
                continue
            if match["close"]:
                if self.open.get(tag):
                    self._close(self.open[tag][-1], stack)
            else:
                if stack[-1][0] == "p":  # any block ends an open paragraph
                    self._close(len(stack) - 1, stack)
                wall = self.walls[-1] if self.walls else 0
                within = [depths[bisect_right(depths, wall)] for depths in
                          (self.open.get(other) for other in CLOSES.get(tag, ())) if depths and depths[-1] > wall]
                if within:
                    self._close(min(within), stack)
                self._open(tag, match["attrs"], stack)
            links = 0
            self.runs.append((stack[-1][1], []))
        if at < len(html):
            self._text(stack[-1][1], html[at:], links > 0)

    def _close(self, depth: int, stack: list) -> None:
        for tag, _ in stack[depth:]:
            self.open[tag].pop()
            if tag in WALLS:
                self.walls.pop()
        del stack[depth:]

    def _open(self, tag: str, attrs: str, stack: list) -> None:
        names = {"tag:" + tag}
        for values in NAMES.findall(attrs) if attrs else ():
            names.update(PART.findall("".join(values).lower()))
        if attrs and HIDDEN.search(attrs):
            names.add("is:hidden")
        node = len(self.parent)
        self.parent.append(stack[-1][1])
        self.names.append(names)
        self.letters.append(0)
        self.linked.append(0)
        self.labels.append("data-content" in attrs)
        self.open.setdefault(tag, []).append(len(stack))
        if tag in WALLS:
            self.walls.append(len(stack))
        stack.append((tag, node))

    def features(self) -> list[set[str]]:
        for names, letters, linked in zip(self.names, self.letters, self.linked):
            if letters:
                names.add("links:" + ("none" if not linked else "some" if 2 * linked < letters else "most"))
        return self.names


class TreeModel:
    """Weights of node features and of the four parent-child pairs."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.pair = [[0.0, -1.0], [0.0, 0.0]]  # [parent][child]

    def marginals(self, page: Page) -> tuple[list[float], list[list[float]]]:
        """P(node holds article text) for every node, and the expected parent-child pairs."""
        parent, weights = page.parent, self.weights
        n = len(parent)
        (e00, e01), (e10, e11) = ([exp(x) for x in row] for row in self.pair)
        # Odds of 1 against 0: own features times the children's messages.
        up = [exp(max(-30.0, min(30.0, sum([weights.get(f, 0.0) for f in names])))) for names in page.features()]
        sent = [1.0] * n
        for i in range(n - 1, 0, -1):
            odds = up[i]
            sent[i] = (e10 + e11 * odds) / (e00 + e01 * odds)
            up[parent[i]] = min(max(up[parent[i]] * sent[i], 1e-100), 1e100)
        full = up[:]
        pairs = [[0.0, 0.0], [0.0, 0.0]]
        for i in range(1, n):
            above = full[parent[i]] / sent[i]
            odds = up[i]
            p00, p01, p10, p11 = e00, e01 * odds, e10 * above, e11 * above * odds
            total = p00 + p01 + p10 + p11
            full[i] = (p01 + p11) / (p00 + p10)
            pairs[0][0] += p00 / total
            pairs[0][1] += p01 / total
            pairs[1][0] += p10 / total
            pairs[1][1] += p11 / total
        return [x / (1 + x) for x in full], pairs

    def fit(self, pages: list[str], epochs: int = 25, rate: float = 0.3) -> TreeModel:
        """Maximum likelihood on pages whose article nodes carry ``data-content``."""
        parsed = [Page(html) for html in pages]
        for page in parsed:  # a node that leads to article text counts as well
            for i in range(len(page.parent) - 1, 0, -1):
                if page.labels[i]:
                    page.labels[page.parent[i]] = True
        for epoch in range(epochs):
            step = rate / (1 + epoch / 5)
            for page in parsed:
                found, pairs = self.marginals(page)
                for names, label, p in zip(page.features(), page.labels, found):
                    change = step * (label - p)
                    if abs(change) > 1e-4:
                        for f in names:
                            self.weights[f] = self.weights.get(f, 0.0) * (1 - 1e-4) + change
                for i in range(1, len(page.parent)):
                    pairs[page.labels[page.parent[i]]][page.labels[i]] -= 1
                for a in (0, 1):
                    for b in (0, 1):
                        self.pair[a][b] -= step * pairs[a][b] / len(page.parent)
        return self

    def extract(self, html: str | None) -> str:
        """Text of the nodes that more likely than not hold the article, a blank line between blocks."""
        if not html:
            return ""
        page = Page(html)
        found, _ = self.marginals(page)
        blocks = (" ".join(unescape("".join(parts)).split()) for node, parts in page.runs
                  if parts and found[node] >= 0.5)
        return "\n\n".join(block for block in blocks if block)


# Names that templates give to the parts around an article, by element.
AROUND = {
    "nav": "nav menu navbar breadcrumb toc pagination", "header": "header masthead top site-header branding",
    "footer": "footer site-footer bottom copyright legal", "aside": "sidebar widget related rail trending",
    "div": "ad ads advert banner promo sponsored cookie consent notice popup modal newsletter subscribe share social "
           "comments comment replies disqus nav menu sidebar footer header related login search toolbar",
    "section": "comments comment respond related newsletter promo ads", "form": "search login subscribe contact comment",
    "ul": "menu nav links tags share comments", "ol": "comments commentlist breadcrumb",
}
ARTICLE = {"article": " post entry story", "main": " content main", "section": "content article-body story",
           "div": "content article post entry story text body main-content post-body article-text"}


def labelled_pages(count: int = 400, seed: int = 3) -> list[str]:
    """Made-up pages for training, in the layouts that site templates use.

    Blocks of the article carry ``data-content``; all words are random letters.
    """
    rng = random.Random(seed)

    def words(least: int, most: int) -> str:
        return " ".join("".join(rng.choices("aeionrstlmd", k=rng.randint(2, 9)))
                        for _ in range(rng.randint(least, most)))

    def named(tag: str, choices: str) -> str:
        name = rng.choice(choices.split(" "))
        return f'{tag} {rng.choice(("class", "id"))}="{name}"' if name and rng.random() < 0.8 else tag

    def around() -> str:
        tag = rng.choice(list(AROUND))
        opening = named(tag, AROUND[tag])
        if opening in ("div", "section", "ul", "ol"):  # nothing would tell it from the article
            opening = f'{tag} class="{AROUND[tag].split()[0]}"'
        kind = rng.random()
        if tag in ("ul", "ol") or kind < 0.4:
            inner = "".join(f"<li><a href='/'>{words(1, 4)}</a></li>" for _ in range(rng.randint(2, 6)))
            inner = inner if tag in ("ul", "ol") else f"<ul>{inner}</ul>"
        elif kind < 0.7:
            inner = "".join(f"<p>{words(3, 40)}</p>" for _ in range(rng.randint(1, 4)))
        else:
            inner = rng.choice((words(2, 25), f"<h3>{words(1, 4)}</h3><div>{words(3, 30)}</div>"))
        return f"<{opening}>{inner}</{tag}>"

    def article() -> str:
        parts = [f"<h1 data-content>{words(2, 9)}</h1>"] if rng.random() < 0.8 else []
        for _ in range(rng.randint(1, 9)):
            kind = rng.random()
            if kind < 0.75:
                parts.append(f"<p data-content>{words(2, 80)}</p>")
            elif kind < 0.83:
                parts.append(f"<h2 data-content>{words(1, 6)}</h2>")
            elif kind < 0.9:
                items = "".join(f"<li data-content>{words(2, 15)}</li>" for _ in range(3))
                parts.append(f"<ul data-content>{items}</ul>")
            elif kind < 0.95:
                parts.append(rng.choice((f"<blockquote data-content>{words(5, 30)}</blockquote>",
                                         f"<pre data-content>{words(5, 30)}</pre>",
                                         f"<table><tr><td data-content>{words(1, 5)}</td>"
                                         f"<td data-content>{words(1, 5)}</td></tr></table>")))
            else:
                parts.append(around())
        tag = rng.choice(list(ARTICLE))
        return f"<{named(tag, ARTICLE[tag])} data-content>{''.join(parts)}</{tag}>"

    pages = []
    for _ in range(count):
        body = "".join(around() for _ in range(rng.randint(0, 4))) + article()
        body += "".join(around() for _ in range(rng.randint(0, 4)))
        for _ in range(rng.choice((0, 0, 1, 2))):
            body = f"<{named('div', 'page wrapper container site row')}>{body}</div>"
        pages.append(f"<html><head><meta charset='utf-8'></head><body>{body}</body></html>")
    return pages


@cache
def trained_model() -> TreeModel:
    """The model of the made-up pages, fitted once per process."""
    return TreeModel().fit(labelled_pages())


def extract_text(pages: DataFrame, html_col: str = "html", out: str = "text", model: TreeModel | None = None) -> DataFrame:
    """Add ``out``, the main text of each page; empty if it has none.

    White space within a block becomes one space, character references are
    decoded, and blocks follow each other in page order, two line feeds apart.
    A null or empty page has no text. Nothing is cut off, however long.
    """
    shared = pages.sparkSession.sparkContext.broadcast(model or trained_model())  # some hundred weights

    @F.pandas_udf("string")
    def text_of(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(shared.value.extract)

    return pages.withColumn(out, text_of(F.coalesce(F.col(html_col), F.lit(""))))


def extract_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = extract_text(read(spark, base_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
