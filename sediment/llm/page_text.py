"""Main text of web pages by inference on their trees.

Every element and text of a page is outside the article, in it, or in
boilerplate. Names such as ``footer`` or ``comments`` say how a child's state
follows its parent's, and the length and links of a text how likely each state
is. Messages passed up and down the tree combine both. The likelihoods are
learned from pages that mark their article, half of the time with all names hidden,
so that pages which mark nothing are read as well.
"""

from __future__ import annotations

import html
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Labelled pages a model is trained on, at most about this many, chosen by a hash.
TRAINING_PAGES = 5000

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form"
    " h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Their text is never shown as part of a page, or belongs to a control.
UNREAD = "script style noscript template title textarea iframe svg math object select button head"
UNREAD_END = {tag: re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE) for tag in UNREAD.split()} | {
    "head": re.compile(r"</head(?=[\s/>])|(?=<body[\s/>])", re.IGNORECASE)
}
# A start tag of the key ends an open element of the set, unless one of the last set lies between.
ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}), "tr": ({"tr"}, {"table"}),
}
TAG = re.compile(r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>""")
NAMES = re.compile(r"""\b(?:class|id|role|itemprop)\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|([^\s"'>]++))""", re.IGNORECASE)
NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# What a name with one of these words holds. Such names as "has-sidebar" describe what is inside.
ARTICLE_WORDS = frozenset("article main content post entry story body text".split())
OTHER_WORDS = frozenset(
    "ad ads advert advertisement adverts advertising alert aside banner breadcrumb breadcrumbs comment comments consent cookie"
    " cookies copyright disclaimer disqus footer form gdpr login masthead menu modal nav navbar navigation newsletter notice"
    " notification overlay pager pagination popup promo promotion recommended related replies reply search share sharing"
    " sidebar signup social sponsor sponsored subscribe subscription teaser toolbar widget".split()
)
DESCRIBING = ("has-", "has_", "with-", "with_", "no-", "no_", "is-", "not-")

UNNAMED, ARTICLE, OTHER = range(3)
OUTSIDE, INSIDE, BOILERPLATE = range(3)
# How a child's state (column) follows its parent's (row), by the child's name.
FOLLOWS = np.array([
    [[0.5, 0.2, 0.3], [0, 0.97, 0.03], [0, 0.0001, 0.9999]],
    [[0.1, 0.85, 0.05], [0, 0.99, 0.01], [0, 0.0001, 0.9999]],
    [[0, 1e-9, 1], [0, 1e-9, 1], [0, 1e-9, 1]],
])
# Texts fall into cells by their element, length and share of linked characters.
LENGTHS = (20, 60, 150, 400)
ELEMENTS = {"p": 1, "li": 2, "td": 3, "th": 3} | {f"h{i}": 4 for i in range(1, 7)}
CELLS = 5 * (len(LENGTHS) + 1) * 3
# Observations that the assumptions above and below count for, and the share of texts that follow no rule.
ASSUMED = 20
ANY_TEXT = 0.1
IMPOSSIBLE = 1e-12


class Tree:
    """Elements and texts of a page, each after its parent; node 0 is the page."""

    def __init__(self, page: str | None):
        self.parent, self.name, self.depth = [0], [UNNAMED], [0]
        self.marks: list[tuple[int, str]] = []  # elements that say they hold an article
        self.texts: list[tuple[int, int, int, str]] = []  # node, path, cell, text
        self.open: list[tuple[str, int, int]] = [("", 0, 0)]  # tag, node, path
        self.opened: Counter = Counter()
        self.paths: dict[tuple, int] = {}
        self.held: list[str] = []
        self.linked, self.in_link = 0, False
        self.read(page or "")
        self.end_text()

    def add(self, parent: int, name: int) -> int:
        self.parent.append(parent)
        self.name.append(name)
        self.depth.append(self.depth[parent] + 1)
        return len(self.parent) - 1

    def read(self, page: str) -> None:
        at = 0
        while (start := page.find("<", at)) >= 0:
            self.say(page[at:start])
            following = page[start + 1 : start + 2]
            if following == "!" and page.startswith("<!--", start):
                at = page.find("-->", start + 2) + 3
                if at == 2:
                    return
            elif tag := TAG.match(page, start):
                at = tag.end()
                closing, kind, rest = tag[1], tag[2].lower(), tag[3]
                if closing:
                    self.end(kind)
                elif kind in UNREAD_END:
                    if not (stop := UNREAD_END[kind].search(page, at)):
                        return
                    at = stop.start() if stop.end() == stop.start() else page.find(">", stop.end()) + 1 or len(page)
                else:
                    self.begin(kind, rest)
            elif following in ("!", "?", "/") or following.isalpha() and following.isascii():
                at = page.find(">", start) + 1
                if not at:
                    return
            else:
                self.say("<")
                at = start + 1
        self.say(page[at:])

    def say(self, text: str) -> None:
        if text:
            self.held.append(text)
            if self.in_link:
                self.linked += len(text)

    def end_text(self) -> None:
        """What was said since the last block began or ended is a text of the open element."""
        if self.held:
            raw = "".join(self.held)
            text = " ".join(html.unescape(raw).split())
            if text:
                tag, node, path = self.open[-1]
                links = 0 if not self.linked else 1 if 2 * self.linked < len(raw) else 2
                cell = (ELEMENTS.get(tag, 0) * (len(LENGTHS) + 1) + sum(len(text) >= n for n in LENGTHS)) * 3 + links
                self.texts.append((self.add(node, UNNAMED), path, cell, text))
            self.held = []
        self.linked = 0

    def begin(self, tag: str, rest: str) -> None:
        if tag == "a":
            self.in_link = True
        elif tag == "br":
            self.held.append(" ")
        if tag not in BLOCKS:
            return
        self.end_text()
        if self.opened["p"]:
            self.close({"p"}, {"table", "td", "th"})
        if tag in ENDS:
            self.close(*ENDS[tag])
        if tag in ("hr", "html", "body"):
            return
        names = [a or b or c for a, b, c in NAMES.findall(rest)] if "=" in rest else []
        name = self.named(tag, names)
        node = self.add(self.open[-1][1], name)
        if tag in ("article", "main") or "articleBody" in names:
            self.marks.append((node, tag))
        path = self.paths.setdefault((self.open[-1][2], tag, *names[:1]), len(self.paths) + 1)
        self.open.append((tag, node, path))
        self.opened[tag] += 1

    def named(self, tag: str, names: list[str]) -> int:
        """What the element's tag and names say that it holds."""
        found = {w.lower() for n in names for part in n.split() if not part.startswith(DESCRIBING) for w in NAME_WORD.findall(part)}
        if tag in ("nav", "aside", "footer", "form", "menu", "dialog") or found & OTHER_WORDS:
            return OTHER
        if tag == "header" or "header" in found:  # that of an article holds its title
            in_article = found & ARTICLE_WORDS or any(self.name[node] == ARTICLE for _, node, _ in self.open)
            return UNNAMED if in_article else OTHER
        return ARTICLE if tag in ("article", "main") or found & ARTICLE_WORDS else UNNAMED

    def end(self, tag: str) -> None:
        if tag == "a":
            self.in_link = False
        elif tag in BLOCKS:
            self.end_text()
            if self.opened[tag]:
                self.close({tag}, ())

    def close(self, tags: set[str], unless: set[str] | tuple) -> None:
        """End the innermost open element of ``tags`` and all within it."""
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i][0] in tags:
                for tag, _, _ in self.open[i:]:
                    self.opened[tag] -= 1
                del self.open[i:]
                return
            if self.open[i][0] in unless:
                return

    def states(self) -> list[int] | None:
        """The state of each node if the page marks one article, by an ``article`` element or else another."""
        marked = [n for n, tag in self.marks if tag == "article"] or [n for n, _ in self.marks]
        if len(marked) != 1:
            return None
        around, node = {0}, marked[0]
        while node:
            node = self.parent[node]
            around.add(node)
        states = [OUTSIDE]
        for node in range(1, len(self.parent)):
            above = states[self.parent[node]]
            if node == marked[0] or above == INSIDE and self.name[node] != OTHER:
                states.append(INSIDE)
            else:
                states.append(OUTSIDE if node in around else BOILERPLATE)
        return states


class PageModel:
    """Log-likelihoods of states: after the parent's, by name, and given a text's cell."""

    def __init__(self, follows: np.ndarray, texts: np.ndarray):
        """``follows`` counts (name, parent's state, state) and ``texts`` (cell, state) on labelled pages."""
        seen = follows + ASSUMED * FOLLOWS
        self.follows = np.log(seen / seen.sum(axis=2, keepdims=True) + IMPOSSIBLE)
        length = np.arange(CELLS) // 3 % (len(LENGTHS) + 1)
        linked = np.arange(CELLS) % 3
        # Articles have long texts with few links, boilerplate the opposite.
        usual = np.stack([np.zeros(CELLS), (length + 1.0) ** 2 / (1 + 9 * linked), (5.0 - length) * (1 + linked)], axis=1)
        seen = texts + ASSUMED * usual / np.maximum(usual.sum(axis=0), 1)
        share = seen / np.maximum(seen.sum(axis=0), IMPOSSIBLE)
        self.texts = np.log((1 - ANY_TEXT) * share + ANY_TEXT / CELLS)
        self.texts[:, OUTSIDE] = np.log(IMPOSSIBLE)

    def main_texts(self, trees: list[Tree]) -> list[str]:
        """The texts of each page that are more likely part of the article than not."""
        begin = np.cumsum([0] + [len(t.parent) for t in trees])
        parent = np.concatenate([np.array(t.parent) + b for t, b in zip(trees, begin)])
        follows = self.follows[np.concatenate([t.name for t in trees])]
        depth = np.concatenate([t.depth for t in trees])
        belief = np.zeros((len(parent), 3))
        belief[begin[:-1], 1:] = np.log(IMPOSSIBLE)
        for tree, first in zip(trees, begin):
            # Texts at one path come from one template, so together they count as one.
            alike = Counter(path for _, path, _, _ in tree.texts)
            for node, path, cell, _ in tree.texts:
                belief[first + node] = self.texts[cell] / (1, alike[path], alike[path])
        levels = np.split(order := np.argsort(depth, kind="stable"), np.flatnonzero(np.diff(depth[order])) + 1)
        sent = np.zeros_like(belief)
        for level in reversed(levels[1:]):  # from the texts up
            sent[level] = np.logaddexp.reduce(follows[level] + belief[level, None, :], axis=2)
            np.add.at(belief, parent[level], sent[level])
        for level in levels[1:]:  # and down again
            above = belief[parent[level]] - sent[level]
            belief[level] += np.logaddexp.reduce(follows[level] + above[:, :, None], axis=1)
        inside = belief[:, INSIDE] > np.logaddexp(belief[:, OUTSIDE], belief[:, BOILERPLATE])
        return ["\n".join(text for node, _, _, text in t.texts if inside[b + node]) for t, b in zip(trees, begin)]


def label_counts(pages: DataFrame) -> DataFrame:
    """(table, cell, n) over the labelled pages of (html): the cells of both tables of a model."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, int], int] = defaultdict(int)
        for batch in batches:
            for page in batch.column(0):
                tree = Tree(page.as_py())
                if not (states := tree.states()):
                    continue
                for node in range(1, len(states)):
                    after = states[tree.parent[node]] * 3 + states[node]
                    counts["follows", tree.name[node] * 9 + after] += 1
                    counts["follows", UNNAMED * 9 + after] += 1  # its name hidden
                for node, _, cell, _ in tree.texts:
                    counts["texts", cell * 3 + states[node]] += 1
        rows = [(table, cell, n) for (table, cell), n in counts.items()]
        yield pa.RecordBatch.from_pylist([dict(zip(("table", "cell", "n"), r)) for r in rows], pa.schema([("table", pa.string()), ("cell", pa.int64()), ("n", pa.int64())]))

    return pages.mapInArrow(run, "table string, cell bigint, n bigint")


def train(pages: DataFrame, html_col: str = "html", most_pages: int = TRAINING_PAGES) -> PageModel:
    """Fit a model to the pages that mark their article; without any, usual pages are assumed."""
    share = min(1.0, most_pages / max(1, pages.count()))
    chosen = pages.select(html_col).where(F.pmod(F.xxhash64(html_col), F.lit(1_000_000)) < F.lit(round(share * 1_000_000)))
    tables = {"follows": np.zeros(27), "texts": np.zeros(CELLS * 3)}
    # At most one row per cell, whatever the number of pages.
    for r in label_counts(chosen).groupBy("table", "cell").agg(F.sum("n").alias("n")).toLocalIterator():
        tables[r.table][r.cell] = r.n
    return PageModel(tables["follows"].reshape(3, 3, 3), tables["texts"].reshape(CELLS, 3))


def main_texts(pages: DataFrame, model: PageModel, html_col: str = "html") -> DataFrame:
    """``pages`` with their main text in ``text`` in place of ``html_col`` and any earlier ``text``.

    Each block is a line, with character references decoded and white space
    turned into single blanks. A page that is NULL, empty or without an article has an
    empty text. Repeated rows give repeated results, an empty table an empty one.
    """
    others = [c for c in pages.columns if c not in (html_col, "text")]
    shared = pages.sparkSession.sparkContext.broadcast(model)  # two small tables of fixed size

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), 500):
                batch = whole.slice(start, 500)
                found = shared.value.main_texts([Tree(page.as_py()) for page in batch.column(len(others))])
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found, pa.string())], [*others, "text"])

    schema = T.StructType([pages.schema[c] for c in others] + [T.StructField("text", T.StringType())])
    return pages.select(*others, html_col).mapInArrow(run, schema)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    pages = spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet").select("page_id", "url", "html")
    return main_texts(pages, train(pages)).withColumn("n_chars", F.length("text").cast("bigint"))
