"""Main text of web pages from a graphical model on the element tree.

Every block element and every stretch of text is a node that is content or not.
A node's own evidence is its tag, whether it stands in the body itself, the words
in its class, id and role, and, for text, its length, punctuation and share of
links.  A potential between parent and child says how likely content stays
content on the way down.  Sum-product messages, first up and then down the tree, give each node's exact marginal, and
the text nodes that are more likely content than not make the page's text.
Evidence and potentials are learned from labelled pages.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html.parser import HTMLParser
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = frozenset("script style template noscript head title iframe object svg canvas textarea select".split())
#: Elements that can stand in a head; any other ends it, as does text.
IN_HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title".split())
INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub "
    "sup time tt u var".split())
#: An open element of the value ends where one of the keys starts.
ENDS = {"li": "li", "dt": "dd dt", "dd": "dd dt", "tr": "tr td th", "td": "td th", "th": "td th", "option": "option"}
#: What stands in these directly has no block around it to tell what it is.
OUTERMOST = ("", "html", "body")
_NAME = re.compile(r"[a-z]{2,}")
LABEL = "data-main"
#: How far what a text looks like counts beside where it stands.
LOOKS = 0.5
SMOOTHING = 0.1


class Node:
    __slots__ = ("parent", "evidence", "text", "linked", "main")

    def __init__(self, parent: int, evidence: list[str], main: int = 0):
        self.parent, self.evidence, self.main = parent, evidence, main
        self.text: list[str] | None = None
        self.linked = 0


class PageTree(HTMLParser):
    """Blocks and texts of a page in page order, parents before children."""

    def __init__(self, html: str, labelled: bool = False):
        super().__init__(convert_charrefs=True)
        self.labelled = labelled
        self.opened: Counter = Counter()  # open elements by tag
        self.nodes = [Node(-1, ["tag=root"])]
        self.open: list[tuple[str, int]] = [("", 0)]  # tag and node of the open elements
        self.silent = self.links = 0
        self.current: Node | None = None  # the text being gathered
        self.feed(html)
        self.close()

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if self.open[-1][0] == "head" and tag not in IN_HEAD:
            if tag in ("html", "head"):
                return  # repeated in a head, these mean nothing
            self._close_from(len(self.open) - 1)
        if tag in VOID:
            if tag != "br":
                return
            self.handle_data(" ")
            return
        inline = tag in INLINE
        if not inline:
            self.current = None
            self._end_open(tag)
        node = self.open[-1][1]
        if not inline:
            found = dict(attrs)
            names = " ".join(found.get(a) or "" for a in ("class", "id", "role")).lower()
            evidence = [f"tag={tag}", *{f"name={w}" for w in _NAME.findall(names)}]
            if self.open[-1][0] in OUTERMOST:
                evidence.append(f"outer={tag}")
            main = int(self.labelled and found.get(LABEL) or self.nodes[node].main)
            self.nodes.append(Node(node, evidence, main))
            node = len(self.nodes) - 1
        self.open.append((tag, node))
        self.opened[tag] += 1
        self.silent += tag in SILENT
        self.links += tag == "a"

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)  # a slash does not close an HTML element

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Sections that HTML doesn't know, such as ``<![x y]>``, are comments up to the next ``>``."""
        return self.rawdata.find(">", i) + 1 or len(self.rawdata)

    def handle_endtag(self, tag: str) -> None:
        if not self.opened[tag]:
            return
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                self._close_from(at)
                return
            if tag in INLINE and self.open[at][0] not in INLINE:
                return  # a stray inline end does not close the block around it

    def handle_data(self, data: str) -> None:
        if self.open[-1][0] == "head" and data.strip():
            self._close_from(len(self.open) - 1)
        if self.silent:
            return
        if self.current is None:
            if not data.strip():
                return
            parent = self.open[-1][1]
            self.current = Node(parent, [], self.nodes[parent].main)
            self.current.text = []
            self.nodes.append(self.current)
        self.current.text.append(data)
        if self.links:
            self.current.linked += len(data)

    def _end_open(self, tag: str) -> None:
        """End the elements that a new block ends by itself, as a paragraph ends the one before."""
        ends = ENDS.get(tag, "").split()
        for at in range(len(self.open) - 1, 0, -1):
            name = self.open[at][0]
            if name == "p" or name in ends:
                self._close_from(at)
                return
            if name not in INLINE:
                return

    def _close_from(self, at: int) -> None:
        for tag, _ in self.open[at:]:
            self.opened[tag] -= 1
            self.silent -= tag in SILENT
            self.links -= tag == "a"
            if tag not in INLINE:
                self.current = None
        del self.open[at:]


def _text_evidence(node: Node) -> tuple[str, list[str]]:
    text = " ".join("".join(node.text).split())
    size = max(1, sum(map(len, node.text)))
    return text, [f"length={min(4, len(text) // 40)}", f"linked={round(2 * node.linked / size)}",
                  f"stop={text[-1:] in '.!?:;'}"]


class TreeModel:
    """Log potentials of nodes and of parent-child pairs."""

    def __init__(self, pages: list[str]):
        seen, labels, pairs = Counter(), Counter(), Counter()
        for page in pages:
            tree = PageTree(page, labelled=True).nodes
            for node in tree[1:]:
                labels[node.main] += 1
                pairs[tree[node.parent].main, node.main] += 1
                for item in node.evidence if node.text is None else _text_evidence(node)[1]:
                    seen[item, node.main] += 1
        # How much more often content shows a piece of evidence than other nodes do.
        self.weight = {
            item: (math.log((seen[item, 1] + SMOOTHING) / (labels[1] + 2 * SMOOTHING))
                   - math.log((seen[item, 0] + SMOOTHING) / (labels[0] + 2 * SMOOTHING)))
            for item, _ in seen}
        for item in self.weight:
            self.weight[item] *= 1.0 if item.startswith(("tag=", "name=", "outer=")) else LOOKS
        self.stay = [[(pairs[a, b] + 0.5) / (pairs[a, 0] + pairs[a, 1] + 1) for b in (0, 1)] for a in (0, 1)]

    def content(self, html: str) -> list[str]:
        """Texts of the blocks that are more likely content than not, in page order."""
        nodes = PageTree(html).nodes
        texts: dict[int, str] = {}
        odds = [0.0] * len(nodes)
        weight, (from_other, from_content) = self.weight.get, self.stay
        for i, node in enumerate(nodes):
            evidence = node.evidence
            if node.text is not None:
                texts[i], evidence = _text_evidence(node)
            odds[i] = sum(weight(item, 0.0) for item in evidence)
        # Up: what a subtree says about its parent, as log odds.
        up = [0.0] * len(nodes)
        below = odds[:]
        for i in range(len(nodes) - 1, 0, -1):
            up[i] = _through(below[i], from_other, from_content)
            below[nodes[i].parent] += up[i]
        # Down: what the rest of the tree says about a node.
        whole = below
        whole[0] -= 4.0  # a page as a whole is not content
        for i in range(1, len(nodes)):
            rest = whole[nodes[i].parent] - up[i]
            p = 1 / (1 + math.exp(-max(-500.0, min(500.0, rest))))
            above = (1 - p) * from_other[1] + p * from_content[1]
            whole[i] += math.log(above) - math.log(1 - above)
        return [text for i, text in texts.items() if text and whole[i] > 0]


def _through(odds: float, from_other: list[float], from_content: list[float]) -> float:
    """Log odds of the parent from those of the child."""
    e = math.exp(max(-500.0, min(500.0, odds)))
    return math.log(from_content[0] + from_content[1] * e) - math.log(from_other[0] + from_other[1] * e)


@lru_cache(maxsize=1)
def trained_model() -> TreeModel:
    """The model learned from the labelled pages that come with the package."""
    pages = resources.files("paddock.llm").joinpath("labelled_pages.html").read_text(encoding="utf-8")
    return TreeModel(pages.split("\n=====\n"))


def extract_text(pages: DataFrame, model: TreeModel | None = None, id_col: str = "page_id",
                 url_col: str = "url", html_col: str = "html") -> DataFrame:
    """Main text of every page, its blocks joined by line feeds.

    Character references are decoded and white space inside a block becomes one
    space.  Null or empty pages, and pages without content, give an empty text.
    Damaged markup is read as browsers do in the common cases: unclosed
    paragraphs and list items end where the next starts, and an unclosed head
    ends where the body's content starts.  Repeated rows give
    repeated results.  Other columns are ignored.  Returns (id, url, text, n_chars).
    """
    model = model or trained_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = ["\n".join(model.content(html.as_py() or "")) for html in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()),
                 pa.array([len(t) for t in texts], pa.int64())], names=["id", "url", "text", "n_chars"])

    slim = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"))
    kind = slim.schema["id"].dataType.simpleString()
    return (slim.mapInArrow(run, f"id {kind}, url string, text string, n_chars long")
            .withColumnRenamed("id", id_col).withColumnRenamed("url", url_col))
