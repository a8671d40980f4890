"""The main text of web pages: boosted trees over the nodes of a page's tree.

Every block element gets features of its subtree (text, links, form fields), its
attributes, depth and siblings.  Gradient-boosted trees turn them into a score to
keep or drop the node.  Decoding then takes the best choice in which no
dropped element has a kept descendant.  The trees are trained here on example
pages whose parts are known because :func:`example_page` puts them together.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from pitwall.llm.shared import read_table

#: Example pages that the trees are trained on.
EXAMPLES = 500

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd mark q s samp small span strike strong sub sup time tt u var".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold text of the page.
SILENT = frozenset("script style title template noscript iframe svg object head select option textarea button audio video canvas".split())
FIELDS = frozenset("input select textarea button label".split())
#: An opening tag ends an open element of these names, up to the nearest of the borders.
ENDS = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr", "table"), "td": ("td th", "tr table"), "th": ("td th", "tr table")}
ENDS = {tag: (frozenset(a.split()), frozenset(b.split())) for tag, (a, b) in ENDS.items()}
PARAGRAPH = (frozenset({"p"}), frozenset("td th table caption html body".split()))

TAGS = {t: i for i, names in enumerate("p|h1 h2 h3 h4 h5 h6|ul ol dl menu|li dt dd|article|main|section|div|nav|header|footer|aside|form fieldset dialog|table tbody tr td th|figure figcaption|blockquote pre|html body".split("|")) for t in names.split()}
BESIDE = re.compile(r"(?:^|[^a-z])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|foot|form|gdpr|header|legal|login|menu|modal|nav\w*|newsletter|notices?|pager|pagination|popup|promo\w*|related|replies|reply|respond|search|share|sharing|sidebar|social|sponsor\w*|subscri\w*|tags|toolbar|topbar|widgets?|alert|copyright|aside|masthead|recommended|signup)(?:[^a-z]|$)")
WITHIN = re.compile(r"(?:^|[^a-z])(?:article\w*|body|content|entry|main|post|story|text)(?:[^a-z]|$)")


@dataclass
class Node:
    """A block element; text, links and fields are its own until :func:`features` adds its subtree's."""

    tag: str
    parent: int
    beside: bool
    within: bool
    marked: bool
    text: int = 0
    linked: int = 0
    stops: int = 0
    fields: int = 0
    nodes: int = 1
    start: int = 0
    children: list[int] = field(default_factory=list)


def _closed(html: str) -> str:
    """``html`` with every tag or comment that never ends as text; the parser would look for its end again and again."""
    for start, end in (("<!--", "-->"), ("<", ">")):
        last = html.rfind(end) + 1
        html = html[:last] + html[last:].replace(start, start.replace("<", "&lt;"))
    return html


class Page(HTMLParser):
    """Block elements of a page in order, and its text by block (node, pieces)."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("html", -1, False, False, False)]
        self.blocks: list[tuple[int, list[str]]] = []
        self.open: list[tuple[str, int]] = [("html", 0)]
        self.silent = self.links = self.seen = 0
        self.fresh = True
        self.depths: dict[str, list[int]] = defaultdict(list)
        self.feed(_closed(html))
        self.close()

    def _pop_to(self, depth: int) -> None:
        for tag, _ in self.open[depth:]:
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            self.fresh |= tag not in INLINE
            self.depths[tag].pop()
        del self.open[depth:]

    def _innermost(self, names: Iterable[str]) -> int:
        """Depth of the innermost open element of these names; 0 if none is open."""
        return max((self.depths[name][-1] for name in names if self.depths.get(name)), default=0)

    def _end_open(self, names: frozenset[str], borders: frozenset[str]) -> None:
        depth = self._innermost(names)
        if depth > self._innermost(borders):
            self._pop_to(depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        node = self.open[-1][1]
        self.nodes[node].fields += tag in FIELDS
        if tag in VOID:
            if tag == "hr":
                self.fresh = True
            elif tag == "br" and not self.fresh:
                self.blocks[-1][1].append(" ")
            return
        if tag == "body":  # a head that was never closed ends here
            self._end_open(frozenset({"head"}), frozenset())
        if tag not in INLINE and tag not in SILENT:
            self._end_open(*PARAGRAPH)
            if tag in ENDS:
                self._end_open(*ENDS[tag])
            self.fresh = True
            known = dict(attrs)
            words = " ".join(known.get(k) or "" for k in ("class", "id", "role", "aria-label")).lower()
            self.nodes[node].children.append(len(self.nodes))
            self.nodes.append(Node(tag, node, bool(BESIDE.search(words)), bool(WITHIN.search(words)), "data-keep" in known, start=self.seen))
            node = len(self.nodes) - 1
        self.silent += tag in SILENT
        self.links += tag == "a"
        self.depths[tag].append(len(self.open))
        self.open.append((tag, node))

    def handle_endtag(self, tag: str) -> None:
        if depth := self._innermost((tag,)):
            self._pop_to(depth)

    def handle_data(self, data: str) -> None:
        if self.silent:
            return
        if self.fresh:
            self.blocks.append((self.open[-1][1], []))
            self.fresh = False
        self.blocks[-1][1].append(data)
        node, size = self.nodes[self.blocks[-1][0]], len(data)
        node.text += size
        node.linked += size * (self.links > 0)
        node.stops += data.count(". ") + data.count(", ") + data.endswith(".")
        self.seen += size


def features(nodes: list[Node]) -> list[tuple[float, ...]]:
    """One row per node; subtree sums are left in the nodes."""
    own = [n.text for n in nodes]
    for n in reversed(nodes[1:]):
        up = nodes[n.parent]
        up.text += n.text
        up.linked += n.linked
        up.stops += n.stops
        up.fields += n.fields
        up.nodes += n.nodes
    total = nodes[0].text + 1
    rows: list[tuple[float, ...]] = []
    above = [(0, False, False)] * len(nodes)
    siblings = Counter((n.parent, n.tag) for n in nodes[1:])
    for i, n in enumerate(nodes):
        depth, beside, within = above[i]
        alike = siblings[n.parent, n.tag] if i else 1
        family = nodes[n.parent].text if i else n.text
        for c in n.children:
            above[c] = (depth + 1, beside or n.beside or n.tag in ("nav", "aside", "footer", "form"), within or n.within or n.tag in ("article", "main"))
        rows.append((TAGS.get(n.tag, 20), min(depth, 12), own[i], n.text, n.text / total, n.linked / (n.text + 1), n.nodes / (n.text + 20), n.fields, n.stops / (n.text + 20), n.beside, n.within, beside, within, alike, n.text / (family + 1), n.start / total))
    return rows


@dataclass
class BoostedTrees:
    """Trees of equal depth in arrays: feature and border of each split, value of each leaf."""

    depth: int
    split: np.ndarray
    border: np.ndarray
    value: np.ndarray

    @classmethod
    def train(cls, x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.25) -> BoostedTrees:
        """Newton boosting of the logistic loss over at most 32 borders per feature."""
        borders = [np.unique(np.quantile(np.unique(c), np.linspace(0, 1, 33)[1:-1])) for c in x.T]
        bins = np.stack([np.searchsorted(b, c, side="left") for b, c in zip(borders, x.T)], axis=1)
        model = cls(depth, np.zeros((trees, 2**depth - 1), int), np.full((trees, 2**depth - 1), np.inf), np.zeros((trees, 2**depth)))
        score = np.zeros(len(x))
        for t in range(trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = y - chance, chance * (1 - chance)
            leaf = np.zeros(len(x), int)
            for node in range(2**depth - 1):
                level = (node + 1).bit_length() - 1
                rows = np.flatnonzero(leaf == node + 1 - 2**level)
                best = 1e-6
                for f in range(x.shape[1]) if len(rows) else ():
                    g = np.cumsum(np.bincount(bins[rows, f], slope[rows], len(borders[f]) + 1))
                    h = np.cumsum(np.bincount(bins[rows, f], bend[rows], len(borders[f]) + 1))
                    gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
                    if len(gain) and gain.max() > best:
                        best = gain.max()
                        model.split[t, node], model.border[t, node] = f, borders[f][gain.argmax()]
                if node == 2 ** (level + 1) - 2:
                    first = 2**level - 1
                    leaf = 2 * leaf + (x[np.arange(len(x)), model.split[t, first + leaf]] > model.border[t, first + leaf])
            g, h = np.bincount(leaf, slope, 2**depth), np.bincount(leaf, bend, 2**depth)
            model.value[t] = rate * g / (h + 1)
            score += model.value[t, leaf]
        return model

    def score(self, x: np.ndarray) -> np.ndarray:
        """Log-odds of each row."""
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for split, border, value in zip(self.split, self.border, self.value):
            leaf = np.zeros(len(x), int)
            for level in range(self.depth):
                at = 2**level - 1 + leaf
                leaf = 2 * leaf + (x[rows, split[at]] > border[at])
            total += value[leaf]
        return total


def kept_nodes(nodes: list[Node], score: Sequence[float]) -> list[bool]:
    """The choice with the highest total score in which every kept node's ancestors are kept."""
    gain = list(score)
    for i in range(len(nodes) - 1, 0, -1):
        if gain[i] > 0:
            gain[nodes[i].parent] += gain[i]
    keep = [gain[0] > 0] * len(nodes)
    for i in range(1, len(nodes)):
        keep[i] = keep[nodes[i].parent] and gain[i] > 0
    return keep


def example_page(random: np.random.Generator) -> str:
    """A made-up page; the elements of its main text carry the attribute ``data-keep``."""
    pick = lambda *x: x[random.integers(len(x))]
    chance = lambda p: random.random() < p
    word = lambda: "".join(pick("ka", "lo", "mi", "ter", "sun", "re", "vo", "ni", "gar", "el") for _ in range(random.integers(1, 4)))

    def say(low: int, high: int) -> str:
        words = [word() + ("," if chance(0.08) else "." if chance(0.1) else "") for _ in range(random.integers(low, high))]
        return " ".join(words).capitalize() + pick(".", ".", "")

    def tag(name: str, inner: str, keep: bool = False, names: tuple[str, ...] = ("",)) -> str:
        name_of = pick(*names)
        attribute = f' {pick("class", "id", "class")}="{name_of}{pick("", "-1", " box")}"' if name_of else ""
        return f"<{name}{attribute}{' data-keep' * keep}>{inner}</{name}>"

    plain = ("", "", "row", "wrap", "c7", "inner")
    links = lambda n: "".join(tag("li", f'<a href="/x">{say(1, 4)}</a>') for _ in range(n))
    menu = lambda: pick(tag("nav", tag("ul", links(random.integers(2, 9)))), tag("div", tag("ul", links(5)), names=("menu", "navbar", "nav")), tag("ul", links(6), names=("menu", "nav")))
    side = lambda: tag(pick("aside", "div"), tag("h3", say(1, 4)) + pick(tag("ul", links(4)), tag("p", say(5, 40))), names=("sidebar", "widget", "related", "sidebar"))
    advert = lambda: tag(pick("div", "aside", "section"), pick(say(3, 40), tag("p", say(3, 40))), names=("ad", "ads", "advert", "promo", "sponsored", "banner"))
    notice = lambda: tag("div", tag("p", say(5, 40)) + pick("", "<button>OK</button>"), names=("cookie-notice", "notice", "consent", "alert", "popup"))
    form = lambda: tag("form", tag("p", say(2, 20)) + "<label>" + word() + "</label><input><button>Go</button>", names=("", "newsletter", "search", "signup"))
    comment = lambda: tag(pick("div", "li", "article"), tag("p", say(4, 80)) * random.integers(1, 3), names=("comment", "reply", "comment"))
    comments = lambda: tag(pick("section", "div"), tag("h3", "Comments") + "".join(comment() for _ in range(random.integers(1, 8))), names=("comments", "disqus", "comments"))
    share = lambda: tag("div", f"<a>{word()}</a> <a>{word()}</a>", names=("share", "social", "tags"))
    header = lambda: tag("header", pick(tag("h1", say(1, 4)), f"<a>{word()}</a>", tag("p", say(1, 8))) + pick("", menu()), names=("", "top", "header")) if chance(0.7) else tag("div", say(1, 8), names=("header", "masthead"))
    footer = lambda: pick(tag("footer", say(2, 30)), tag("footer", tag("p", say(2, 30)) + tag("ul", links(3))), tag("div", tag("p", say(2, 30)), names=("footer", "copyright")))

    def content() -> str:
        kind = random.random()
        if kind < 0.7:
            return tag("p", say(1, pick(6, 60, 200)), True)
        if kind < 0.78:
            return tag(pick("h2", "h3"), say(1, 8), True)
        if kind < 0.85:
            return tag(pick("ul", "ol"), "".join(tag("li", say(1, 20), True) for _ in range(random.integers(1, 6))), True)
        if kind < 0.9:
            return tag("blockquote", pick(say(4, 40), tag("p", say(4, 40), True)), True)
        if kind < 0.93:
            return tag("table", tag("tr", tag("td", say(1, 5), True) * 3, True) * 2, True)
        if kind < 0.95:
            return tag("figure", "<img>" + tag("figcaption", say(2, 12), True), True)
        return tag(pick("div", "section"), say(5, 60) if chance(0.4) else tag("p", say(5, 60), True), True, plain)

    parts = [content() for _ in range(random.integers(1, pick(3, 12, 30)))]
    if chance(0.8):
        title = tag("h1", say(2, 12), True)
        parts.insert(0, tag("header", title, True) if chance(0.15) else title)
    for extra in (advert, share, side, form, comments):
        if chance(0.12):
            parts.insert(random.integers(1, len(parts) + 1), extra())
    name = pick("article", "article", "main", "div", "section")
    main = tag(name, "".join(parts), True, plain if name in ("article", "main") and chance(0.7) else ("content", "post", "entry-content", "story", "main", "article-body", "c1", ""))
    if chance(0.3):
        main = tag(pick("div", "main"), main + "".join(e() for e in (side, comments) if chance(0.4)), True, plain + ("content", "page"))
    before = [e() for e in (notice, header, menu, advert, form, side) if chance(0.45)]
    after = [e() for e in (share, comments, side, advert, form, footer, notice, footer) if chance(0.4)]
    return f"<html><head><title>{word()}</title></head><body>{''.join(before)}{main}{''.join(after)}</body></html>"


@lru_cache(maxsize=1)
def trained_trees() -> BoostedTrees:
    random = np.random.default_rng(4)
    rows, labels = [], []
    for _ in range(EXAMPLES):
        nodes = Page(example_page(random)).nodes
        for n in reversed(nodes[1:]):
            nodes[n.parent].marked |= n.marked
        labels += [n.marked for n in nodes]
        rows += features(nodes)
    return BoostedTrees.train(np.array(rows, float), np.array(labels, float))


def extract(pages: Sequence[str | None], model: BoostedTrees) -> list[str]:
    """Main text of each page: kept blocks in order, two line breaks between them."""
    parsed = [Page(html or "") for html in pages]
    if not parsed:
        return []
    rows = [features(p.nodes) for p in parsed]
    score = model.score(np.array([r for page in rows for r in page], float)).tolist()
    texts, at = [], 0
    for page in parsed:
        keep = kept_nodes(page.nodes, score[at : at + len(page.nodes)])
        at += len(page.nodes)
        blocks = (" ".join("".join(pieces).split()) for node, pieces in page.blocks if keep[node])
        texts.append("\n\n".join(b for b in blocks if b))
    return texts


def with_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """One row (page_id, url, text, n_chars) per row of ``pages(page_id, url, html)``.

    A null or empty page, or one without main text, has an empty text and 0
    characters.  Repeated rows stay; an empty table gives an empty result; other
    columns are ignored.
    """
    model = model or trained_trees()

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a in range(0, len(batch), 500):
                part = batch.iloc[a : a + 500]
                texts = extract(part["html"].tolist(), model)
                yield pd.DataFrame({"page_id": part["page_id"].astype("Int64"), "url": part["url"], "text": texts, "n_chars": [len(t) for t in texts]})

    return pages.select("page_id", "url", "html").mapInPandas(read, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    return with_main_text(read_table(spark, tables_dir, "pages"))
