"""Main text of web pages, by a graphical model on the page's element tree.

Every block element is main text, other text, or a container of both. What an element looks
like (tag, class and id words, length and links of its own text) speaks for one of the
three; potentials between parent and child carry that through the tree. Messages pass once
up and once down, which gives the exact probability of each element. Both kinds of
potentials are learned from labelled pages.
"""

from __future__ import annotations


import re
from collections import Counter
from collections.abc import Iterable, Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopcast.llm.labelled_pages import labelled_pages

BOTH, MAIN, OTHER = range(3)
# Elements without an end tag, elements within a line of text, and elements never shown.
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small "
                   "span strike strong sub sup time tt u var wbr".split())
HIDDEN = frozenset("head script style template title".split())
# What can stand in a head; anything else ends a head that is still open.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
# An element that opens ends open elements of these kinds, up to a boundary.
CLOSES = {"li": ("li", ("ul", "ol", "menu")), "dt": ("dt dd", ("dl",)), "dd": ("dt dd", ("dl",)),
          "tr": ("tr td th", ("table",)), "td": ("td th", ("tr", "table")), "th": ("td th", ("tr", "table")),
          "option": ("option", ("select",))}
_NAME = re.compile(r"[a-z]+")


class Tree(HTMLParser):
    """Block elements of a page in order, each with its features and own text."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parent, self.tags, self.names, self.labels = [-1], ["body"], [()], [None]
        self.words, self.linked = [0], [0]
        self.blocks: list[tuple[int, list[str]]] = []
        self.open, self.hidden, self.links = [0], 0, 0
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self._end_head()
        if tag in INLINE:
            self.links += tag == "a"
            if tag == "br":
                self.handle_data(" ")
            return
        if tag in ("html", "body"):
            # The root stands for both.
            self.labels[0] = dict(attrs).get("data-main", self.labels[0])
            return
        self._end_open("p", ())
        if tag in CLOSES:
            self._end_open(*CLOSES[tag])
        values = dict(attrs)
        names = " ".join(str(values.get(k) or "") for k in ("class", "id", "role")).lower()
        self.parent.append(self.open[-1])
        self.tags.append(tag)
        self.names.append(tuple(_NAME.findall(names)))
        self.labels.append(values.get("data-main"))
        self.words.append(0)
        self.linked.append(0)
        self.links = 0
        if tag not in VOID:
            self.open.append(len(self.parent) - 1)
            self.hidden += tag in HIDDEN
        self.blocks.append((self.open[-1], []))

    def _end_head(self) -> None:
        """End the head if it is the innermost open element; its end tag may be left out."""
        if self.hidden and self.tags[self.open[-1]] == "head":
            self._cut(len(self.open) - 1)

    def _end_open(self, kinds: str, boundary: tuple) -> None:
        """End the innermost open element of some kinds, unless a boundary lies between."""
        for at in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[at]]
            if tag in kinds.split():
                self._cut(at)
                return
            if tag in boundary or not boundary and tag in ("table", "td", "button", "object"):
                return

    def _cut(self, at: int) -> None:
        self.hidden -= sum(self.tags[i] in HIDDEN for i in self.open[at:])
        del self.open[at:]
        self.links = 0
        self.blocks.append((self.open[-1], []))

    def handle_endtag(self, tag: str) -> None:
        if tag == "a":
            self.links = max(0, self.links - 1)
        elif tag not in INLINE:
            for at in range(len(self.open) - 1, 0, -1):
                if self.tags[self.open[at]] == tag:
                    self._cut(at)
                    return

    def handle_data(self, data: str) -> None:
        if not data.isspace():
            self._end_head()
        if self.hidden:
            return
        node = self.open[-1]
        if not self.blocks:
            self.blocks.append((node, []))
        self.blocks[-1][1].append(data)
        words = data.count(" ") + (not data.isspace())
        self.words[node] += words
        self.linked[node] += words if self.links else 0

    def features(self, i: int) -> list[str]:
        """What is seen of an element: its tag, its names, and the kind of its own text."""
        words = self.words[i]
        size = "none" if words < 2 else "short" if words < 12 else "long"
        linked = "linked" if 2 * self.linked[i] > words else "plain"
        return [f"<{self.tags[i]}>", f"{size} {linked}", *self.names[i]]


class PageModel:
    """Potentials of the three labels, learned from pages marked with ``data-main``."""

    def __init__(self, pages: Iterable[str], smoothing: float = 0.1):
        seen = [Counter(), Counter(), Counter()]
        totals, pairs = [0, 0, 0], [[smoothing] * 3 for _ in range(3)]
        for page in pages:
            tree = Tree(page)
            labels = self._labels(tree)
            for i, label in enumerate(labels):
                totals[label] += 1
                seen[label].update(set(tree.features(i)))
                if i:
                    pairs[labels[tree.parent[i]]][label] += 1
        known = set().union(*seen)
        self.own = {f: tuple((seen[k][f] + smoothing) / (totals[k] + 2 * smoothing) for k in range(3)) for f in known}
        self.step = tuple(tuple(x / sum(row) for x in row) for row in pairs)

    @staticmethod
    def _labels(tree: Tree) -> list[int]:
        marks = []
        for i, mark in enumerate(tree.labels):
            marks.append(int(mark) if mark is not None else marks[tree.parent[i]] if i else None)
        return [BOTH if mark is None else MAIN if mark else OTHER for mark in marks]

    def probabilities(self, tree: Tree) -> list[float]:
        """The probability of each element to be main text, by sum-product messages."""
        (aa, ab, ac), (ba, bb, bc), (ca, cb, cc) = self.step
        n, parent = len(tree.parent), tree.parent
        up, message = [], [(1.0, 1.0, 1.0)] * n
        for i in range(n):
            a = b = c = 1.0
            for feature in tree.features(i):
                x, y, z = self.own.get(feature, (1.0, 1.0, 1.0))
                a, b, c = a * x, b * y, c * z
            total = a + b + c
            up.append([a / total, b / total, c / total])
        for i in range(n - 1, 0, -1):
            a, b, c = up[i]
            x, y, z = aa * a + ab * b + ac * c, ba * a + bb * b + bc * c, ca * a + cb * b + cc * c
            total = x + y + z
            message[i] = x, y, z = x / total, y / total, z / total
            own = up[parent[i]]
            a, b, c = own[0] * x, own[1] * y, own[2] * z
            total = a + b + c
            own[0], own[1], own[2] = a / total, b / total, c / total
        full = up
        for i in range(1, n):
            (a, b, c), (x, y, z) = full[parent[i]], message[i]
            a, b, c = a / max(x, 1e-300), b / max(y, 1e-300), c / max(z, 1e-300)
            own = full[i]
            x, y, z = own[0] * (a * aa + b * ba + c * ca), own[1] * (a * ab + b * bb + c * cb), \
                own[2] * (a * ac + b * bc + c * cc)
            total = x + y + z
            own[0], own[1], own[2] = x / total, y / total, z / total
        return [p[MAIN] for p in full]

    def text(self, html: str | None, least: float = 0.5) -> str:
        """Main text of a page: its blocks in page order, joined by one space."""
        if not html:
            return ""
        tree = Tree(html)
        main = self.probabilities(tree)
        return " ".join(filter(None, (" ".join("".join(parts).split()) for i, parts in tree.blocks
                                      if parts and main[i] >= least)))


def extract_text(pages: DataFrame, html: str = "html", labelled: Iterable[str] | None = None) -> DataFrame:
    """Replace the column ``html`` by ``text``, the main text of each page.

    The model learns from ``labelled`` pages, marked with ``data-main``, or from the built-in
    ones. Null and empty pages, and pages without main text, give an empty text. A column
    named ``text`` is replaced.
    """
    pages = pages.drop("text") if html != "text" else pages
    names = [c for c in pages.columns if c != html]
    model = PageModel(labelled if labelled is not None else labelled_pages())

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [model.text(page.as_py()) for page in batch.column(html)]
            yield pa.RecordBatch.from_arrays(batch.select(names).columns + [pa.array(texts, pa.string())],
                                             names=names + ["text"])

    return pages.mapInArrow(extract, pages.select(names).schema.add("text", "string"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page with its length."""
    pages = spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url", "html")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
