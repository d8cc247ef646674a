"""Main text of web pages, found with a probability model on the element tree.

Every block element of a page is a node that either belongs to the main text or
does not.  Two kinds of potentials connect these states: how likely an element
of some tag belongs to the main text given whether its parent does, and how well
its class names, text length and share of link text fit either state.
Sum-product messages, first from the leaves up and then from the root down, give
each node's exact marginal; text of nodes above one half is kept.

All potentials are counted on labelled pages.  In these, the attribute
``data-main`` marks an element whose subtree is main text ("yes") or is not
("no"); the nearest mark above a node holds.

Character references are decoded, white space within a block becomes one space,
and blocks are joined by line breaks in page order.  Scripts, styles, titles and
comments in the markup are no text.  A null, empty or wholly unmarked page that
holds nothing likely gives an empty text.  Repeated pages are handled row by row.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that start a block of their own; all others are part of the text around them.
BLOCKS = frozenset(
    "html head body main article section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table caption thead tbody tfoot tr td th "
    "blockquote pre figure figcaption nav header footer aside form fieldset details summary dialog address noscript".split()
)
#: Elements that end by themselves when one of the same set begins beside them.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
#: Elements whose content is never shown as text.
UNSEEN = frozenset("script style title template textarea select button svg".split())
#: The one of them that may hold whole blocks.
TEMPLATE = "template"
#: Elements without content; of these a rule ends the running block.
RULE = "hr"
#: Added to every count.
SMOOTH = 0.5
#: Rows extracted at a time.
ROWS = 512


@dataclass
class Node:
    """A block element: its place in the tree, features and, on labelled pages, its state."""

    tag: str
    parent: int
    names: list[str]
    mark: bool
    chars: int = 0
    link_chars: int = 0

    def features(self) -> list[str]:
        """Class names and, for nodes with text of their own, the classes of its length and share of links."""
        found = [f"name {n}" for n in self.names]
        if self.chars:
            found.append(f"length {min(self.chars, 1023).bit_length() // 2}")
            found.append(f"links {2 * self.link_chars // self.chars}")
        return found


@dataclass
class Page(HTMLParser):
    """Builds the nodes of one page and its text runs, (node, text), in page order."""

    nodes: list[Node] = field(default_factory=lambda: [Node("page", -1, [], False)])
    runs: list[tuple[int, list[str]]] = field(default_factory=list)

    def __post_init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open, self.opened = [0], Counter()
        self.running = self.in_link = False
        self.unseen = ""

    def _break(self) -> None:
        self.running = self.in_link = False

    def _pop(self) -> None:
        self.opened[self.nodes[self.open.pop()].tag] -= 1
        self._break()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        """Open a block; an open paragraph ends before it.  Nothing within a template is part of the page."""
        if self.unseen == TEMPLATE:
            return
        if tag in UNSEEN:
            self.unseen = self.unseen or tag
        elif tag == "a":
            self.in_link = True
        elif tag == RULE:
            self._break()
        elif tag == "br" and self.running:
            self.runs[-1][1].append(" ")
        if tag not in BLOCKS:
            return
        self.unseen = ""
        ends = SIBLINGS.get(tag, set()) | {"p"} | ({"head"} if tag != "noscript" else set())
        while self.nodes[self.open[-1]].tag in ends:
            self._pop()
        values = dict(attrs)
        names = " ".join(values.get(a) or "" for a in ("class", "id", "role"))
        above = self.nodes[self.open[-1]].mark
        mark = {"yes": True, "no": False}.get(values.get("data-main") or "", above)
        words = sorted(set("".join(c if c.isalpha() else " " for c in names.lower()).split()))
        self.nodes.append(Node(tag, self.open[-1], words, mark))
        self.open.append(len(self.nodes) - 1)
        self.opened[tag] += 1
        self._break()

    def handle_endtag(self, tag: str) -> None:
        """Close the nearest open element of this tag and all within it; other end tags count for nothing."""
        if tag == self.unseen:
            self.unseen = ""
        elif self.unseen == TEMPLATE:
            return
        elif tag == "a":
            self.in_link = False
        elif self.opened[tag]:
            while self.nodes[self.open[-1]].tag != tag:
                self._pop()
            self._pop()

    def handle_data(self, data: str) -> None:
        """Add text to the running block, or start one."""
        if self.unseen:
            return
        size = len(data.strip())
        node = self.nodes[self.open[-1]]
        node.chars += size
        node.link_chars += size * self.in_link
        if not self.running:
            self.runs.append((self.open[-1], []))
            self.running = True
        self.runs[-1][1].append(data)


def read_page(html: str | None) -> Page:
    """The nodes and text runs of a page, however broken its markup is."""
    page = Page()
    page.feed(html or "")
    page.close()
    return page


@dataclass(frozen=True)
class MainTextModel:
    """Potentials of the tree model; index 1 stands for main text.

    ``edges`` maps a tag to log P(state | parent's state) as [parent][child];
    ``names`` maps a feature to its log-probability in each state.
    """

    edges: dict[str, list[list[float]]]
    features: dict[str, list[float]]

    def marginals(self, nodes: list[Node]) -> list[float]:
        """Each node's probability of belonging to the main text, by sum-product messages."""
        own = [[0.0, 0.0] for _ in nodes]
        for node, scores in zip(nodes, own, strict=True):
            for feature in node.features():
                if feature in self.features:
                    scores[0] += self.features[feature][0]
                    scores[1] += self.features[feature][1]
        up = [[0.0, 0.0] for _ in nodes]
        for k in range(len(nodes) - 1, 0, -1):
            edge = self.edges.get(nodes[k].tag, self.edges[""])
            up[k] = [_log_sum(edge[s][0] + own[k][0], edge[s][1] + own[k][1]) for s in (0, 1)]
            above = own[nodes[k].parent]
            above[0] += up[k][0]
            above[1] += up[k][1]
        found, belief = [0.0], [[0.0, float("-inf")]]
        for k in range(1, len(nodes)):
            edge = self.edges.get(nodes[k].tag, self.edges[""])
            rest = [belief[nodes[k].parent][s] - up[k][s] for s in (0, 1)]
            both = [own[k][t] + _log_sum(rest[0] + edge[0][t], rest[1] + edge[1][t]) for t in (0, 1)]
            total = _log_sum(*both)
            belief.append([both[0] - total, both[1] - total])
            found.append(exp(belief[k][1]))
        return found

    def extract(self, html: str | None) -> str:
        """The main text of a page, one line per block."""
        page = read_page(html)
        chances = self.marginals(page.nodes)
        blocks = (" ".join("".join(parts).split()) for node, parts in page.runs if chances[node] > 0.5)
        return "\n".join(b for b in blocks if b)


def _log_sum(a: float, b: float) -> float:
    """log(exp(a) + exp(b)) without overflow."""
    high, low = (a, b) if a > b else (b, a)
    return high + log(1 + exp(low - high)) if low > float("-inf") else high


def fit_main_text(pages: Iterable[str]) -> MainTextModel:
    """Count the potentials on labelled pages; a bounded set, as each page is read here."""
    edges: dict[str, list[list[float]]] = defaultdict(lambda: [[SMOOTH, SMOOTH], [SMOOTH, SMOOTH]])
    features: dict[str, list[float]] = defaultdict(lambda: [SMOOTH, SMOOTH])
    totals: dict[str, list[float]] = defaultdict(lambda: [2 * SMOOTH, 2 * SMOOTH])
    for html in pages:
        nodes = read_page(html).nodes
        for node in nodes[1:]:
            for tag in (node.tag, ""):
                edges[tag][nodes[node.parent].mark][node.mark] += 1
            for feature in node.features():
                features[feature][node.mark] += 1
            totals["name"][node.mark] += 1
            if node.chars:
                totals["length"][node.mark] += 1
                totals["links"][node.mark] += 1
    edges[""]
    return MainTextModel(
        {tag: [[log(n / sum(row)) for n in row] for row in table] for tag, table in edges.items()},
        {f: [log(n / totals[f.split()[0]][s]) for s, n in enumerate(counts)] for f, counts in features.items()},
    )


def extract_main_text(pages: DataFrame, model: MainTextModel, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """One row per page: the columns in ``keep`` and ``text``."""
    rows = pages.select(*[F.col(f"`{c}`") for c in keep], F.col(f"`{html_col}`").alias("_html"))
    schema = rows.drop("_html").schema.add("text", "string", False)
    sent = pages.sparkSession.sparkContext.broadcast(model)

    def extracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = sent.value
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS):
                batch = whole.slice(at, ROWS)
                texts = pa.array([own.extract(html.as_py()) for html in batch.column(len(keep))], pa.string())
                yield pa.RecordBatch.from_arrays([*batch.columns[: len(keep)], texts], schema.names)

    return rows.mapInArrow(extracted, schema)
