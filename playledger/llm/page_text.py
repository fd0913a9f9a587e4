"""Main text of web pages by wrapper induction.

Pages of one host share a template.  A few pages of each host, with different
articles, are parsed and their DOM trees aligned by simple tree matching: text
that stays the same at its place in nearly all of them belongs to the template,
and the container with most varying text holds the content.  Every page of the
host then gives the blocks of its content, without the template's texts and
without parts marked as menus, headers, footers, sidebars, notices, adverts,
forms or comments.  Hosts with a single article, pages without a host and pages
that lack the container go by the marks alone.

Character references are decoded, white space inside a block becomes one space,
and blocks are joined by an empty line.  Null or empty pages give an empty text.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playledger.llm.tables import keep, read_table
from playledger.llm.words import slices

SAMPLE_PAGES = 16
CANDIDATE_PAGES = 64  # of a host, to choose the sample from
COPY_SHARE = 0.9  # of the text; pages that share more have the same article
FEW_PAGES = 6  # fewer must differ more: a passage that two of them tell would pass for template
FEW_COPY_SHARE = 0.75
TEMPLATE_SHARE = 0.9
CONTENT_SHARE = 0.9
LEAST_BODY = 0.1  # of the text that may be the main body

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(script|style|title|textarea|noscript|template|iframe|xmp)(?=[\s/>]).*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][^\s/>]*+)((?:[^>\"']++|\"[^\"]*+\"|'[^']*+')*+)>"
    r"|</?[a-z!?/][^>]*+(?:>|\Z)", re.S | re.I)
_BETWEEN_TEXTS = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>"
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]++)(?:\s*+=\s*+(?:\"([^\"]*+)\"|'([^']*+)'|([^\s\"'>]++)))?")

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li "
    "main menu nav ol p pre section summary table tbody td tfoot th thead tr ul caption option".split())
#: Elements that end an open element of the same kind when they begin.
SIBLINGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SIBLING_SCOPE = frozenset("ul ol dl table select".split())
TEXT_ELEMENTS = frozenset("p h1 h2 h3 h4 h5 h6 li ul ol dl dt dd blockquote pre".split())
SIDE_ELEMENTS = frozenset("nav footer aside button select dialog menu svg object canvas audio video head".split())
SIDE_ROLES = frozenset("navigation banner contentinfo complementary search form dialog alert menu menubar toolbar".split())
#: Words in class names and ids that mark what is not the article.
SIDE_NAMES = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu breadcrumb breadcrumbs "
    "sidebar footer masthead cookie cookies consent gdpr notice notification alert popup modal overlay newsletter subscribe subscription signup login share sharing "
    "social related recommended recommendations comment comments replies disqus pagination pager widget toolbar skip".split())
MAIN_NAMES = frozenset(["articlebody"])
#: A form without any of these is one to fill in; with them, it may be put around the whole page.
WRITTEN_ELEMENTS = frozenset("article main p h1 h2 h3".split())


class Node:
    """An element: its kind (tag and class), children, own text blocks, and marks."""

    __slots__ = ("tag", "kind", "children", "side", "main", "blocks", "parent", "shape", "named")

    def __init__(self, tag: str, kind: str, parent: Node | None, side: bool = False, main: bool = False, named: bool = False):
        self.tag, self.kind, self.parent, self.side, self.main = tag, kind, parent, side, main
        self.children: list[Node] = []
        self.blocks: list[tuple[int, str]] = []
        self.shape, self.named = -1, named


def _marks(tag: str, attributes: str, in_main: bool) -> tuple[str, bool, bool, bool]:
    """An element's kind, whether it is beside the article, whether it holds the article, and whether only its names say it is beside."""
    side, main, kind, named = tag in SIDE_ELEMENTS or (tag == "header" and not in_main), tag in ("article", "main"), tag, tag == "form"
    if attributes and not attributes.isspace():
        for name, *values in _ATTRIBUTE.findall(attributes):
            name, value = name.lower(), "".join(values).lower()
            if name == "class":
                kind = f"{tag}.{value}"
            if name == "hidden" or (name == "aria-hidden" and value == "true") or (name == "role" and value in SIDE_ROLES):
                side = True
            elif name in ("class", "id"):
                named = named or (tag not in ("body", "html", "main", "article") and not SIDE_NAMES.isdisjoint(re.split(r"[^a-z0-9]+", value)))
            main = main or (name == "role" and value == "main") or (name == "itemprop" and value in MAIN_NAMES)
    return kind, side, main and not side, named and not side


def parse(page: str, container: str | None = None) -> Node:
    """The page's tree; text blocks are numbered in page order."""
    root = node = Node("", "", None)
    text: list[str] = []
    number = 0
    depth_main = 0
    any_named = False
    forms: list[Node] = []

    def flush() -> None:
        nonlocal number
        words = "".join(text).split()
        text.clear()
        if words:
            holder = node
            while holder.tag not in BLOCKS and holder.parent and not (holder.side or holder.named):
                holder = holder.parent
            holder.blocks.append((number, " ".join(words)))
            number += 1

    def close(upto: Node) -> None:
        nonlocal node, depth_main
        flush()
        while node is not upto:
            depth_main -= node.main
            node = node.parent

    at = 0
    for found in _MARKUP.finditer(page):
        if found.start() > at:
            piece = page[at : found.start()]
            text.append(html.unescape(piece) if "&" in piece else piece)
        at = found.end()
        tag = found[3]
        if not tag:
            continue
        tag = tag.lower()
        if found[2]:
            opened = node
            while opened.parent and opened.tag != tag:
                opened = opened.parent
            if opened.parent:
                if tag in BLOCKS or opened.side or opened.named:
                    close(opened.parent)
                elif opened is node:
                    node = node.parent
            continue
        if tag == "br":
            text.append(" ")
            continue
        if tag in BLOCKS:
            flush()
            opened = node
            while opened.parent and opened.tag != "p" and (opened.tag not in BLOCKS):
                opened = opened.parent
            if opened.tag == "p":
                close(opened.parent)
            if tag in SIBLINGS:
                opened, last = node, None
                while opened.parent and opened.tag not in SIBLING_SCOPE:
                    last = opened if opened.tag in SIBLINGS[tag] else last
                    opened = opened.parent
                if last:
                    close(last.parent)
        if tag in VOID:
            continue
        kind, side, main, named = _marks(tag, found[4], depth_main > 0)
        if side or named:
            flush()
            any_named = any_named or named
        child = Node(tag, kind, node, side, main, named)
        node.children.append(child)
        if tag == "form":
            forms.append(child)
        node = child
        depth_main += main
    if at < len(page):
        text.append(html.unescape(page[at:]))
    flush()
    for form in forms:
        form.side = form.side or not _is_written(form)
    if any_named:
        _judge_names(root, container)
    return root


def _is_written(form: Node) -> bool:
    nodes = [form]
    for node in nodes:
        if node.tag in WRITTEN_ELEMENTS:
            return True
        nodes += node.children
    return False


def _judge_names(root: Node, container: str | None) -> None:
    """Put forms and elements named so beside the article, unless they hold the page's main body.

    The main body is text of the container; without one, of article elements; without
    these, any.  Of this text, it is what lies in the fewest elements with such names,
    so comments are not part of it, though a wrapper called "has-sidebar" may be."""
    nodes, texts = [], []
    stack = [(root, "", 0, False, False)]
    while stack:
        node, path, names, in_main, in_place = stack.pop()
        if node.side:
            continue
        names, in_main, in_place = names + node.named, in_main or node.main, in_place or (container is not None and path == container)
        nodes.append(node)
        texts.append((2 if in_place else int(in_main), names, sum(len(text) for _, text in node.blocks)))
        stack += [(x, (f"{path}>{x.kind}" if path else x.kind) if container else "", names, in_main, in_place) for x in node.children]
    place = max((place for place, _, size in texts if size), default=0)
    total, level, met = sum(size for own, _, size in texts if own == place), -1, 0
    while met < LEAST_BODY * total:
        level += 1
        met += sum(size for own, names, size in texts if (own, names) == (place, level))
    held = {id(node): size if own == place and names <= level else 0 for node, (own, names, size) in zip(nodes, texts)}
    for node in reversed(nodes):
        if node.parent:
            held[id(node.parent)] += held[id(node)]
    named = [node for node in nodes if node.named]
    # A body in many parts with such names, none of them the largest, is kept whole.
    least = met / 2 if level <= 0 or any(2 * held[id(node)] > met for node in named) else 0
    for node in named:
        node.side = held[id(node)] <= least


class Shapes:
    """Simple tree matching: most nodes that two trees can share with parents, and the order of children, kept.

    Equal subtrees (by kinds) are one shape, and two shapes are compared once, so
    large pages made of like parts cost little more than small ones."""

    def __init__(self):
        self.known: dict[tuple, int] = {}
        self.parts: list[tuple] = []
        self.sizes: list[int] = []
        self.shared: dict[tuple[int, int], int] = {}

    def add(self, root: Node) -> None:
        """Give every node of a tree its shape."""
        nodes = [root]
        for node in nodes:
            nodes += node.children
        for node in reversed(nodes):
            parts = (node.kind, *(x.shape for x in node.children))
            node.shape = self.known.setdefault(parts, len(self.parts))
            if node.shape == len(self.parts):
                self.parts.append(parts)
                self.sizes.append(1 + sum(self.sizes[x] for x in parts[1:]))

    def _size(self, a: int, b: int) -> int | None:
        """Nodes that two shapes share, or nothing if their children must be compared first."""
        if a == b:
            return self.sizes[a]
        one, other = self.parts[a], self.parts[b]
        if one[0] != other[0]:
            return 0
        return 1 if len(one) == 1 or len(other) == 1 else self.shared.get((a, b))

    def compare(self, a: int, b: int) -> None:
        waiting = [(a, b)]
        while waiting:
            a, b = waiting[-1]
            if self._size(a, b) is None:
                one, other = _differing(self.parts[a][1:], self.parts[b][1:])
                open_pairs = [(x, y) for x in set(one) for y in set(other) if self._size(x, y) is None]
                if open_pairs:
                    waiting += open_pairs
                    continue
                equal = self.sizes[a] - sum(self.sizes[x] for x in one)  # with the node itself
                self.shared[a, b] = equal + int(self._scores(one, other)[-1])
            waiting.pop()

    def _rows(self, one: tuple, other: tuple) -> Iterator[np.ndarray]:
        """For each child of one list, the nodes it shares with each of the other."""
        kinds, place = np.unique(np.array(other, np.int64), return_inverse=True)
        rows = {x: np.array([self._size(x, y) for y in kinds.tolist()], np.int64)[place] for x in set(one)} if len(other) else {}
        for x in one:
            yield rows.get(x, np.zeros(0, np.int64))

    def _scores(self, one: tuple, other: tuple) -> np.ndarray:
        """Most nodes shared by all of ``one`` and each beginning of ``other``."""
        best = np.zeros(len(other) + 1, np.int64)
        for row in self._rows(one, other):
            best[1:] = np.maximum(best[1:], best[:-1] + row)
            best = np.maximum.accumulate(best)
        return best

    def align(self, one: tuple, other: tuple) -> list[tuple[int, int]]:
        """Places of the children matched with each other; halving the lists keeps the memory small."""
        found, lists = [], [(0, len(one), 0, len(other))]
        while lists:
            a, b, c, d = lists.pop()
            while a < b and c < d and one[a] == other[c]:
                found.append((a, c))
                a, c = a + 1, c + 1
            while a < b and c < d and one[b - 1] == other[d - 1]:
                b, d = b - 1, d - 1
                found.append((b, d))
            if a == b or c == d:
                continue
            if b - a == 1:
                row = next(self._rows(one[a:b], other[c:d]))
                if row.max():
                    found.append((a, c + int(row.argmax())))
                continue
            half = (a + b) // 2
            ahead, behind = self._scores(one[a:half], other[c:d]), self._scores(one[half:b][::-1], other[c:d][::-1])[::-1]
            cut = c + int((ahead + behind).argmax())
            lists += [(a, half, c, cut), (half, b, cut, d)]
        return found

    def match(self, a: Node, b: Node) -> Iterator[tuple[Node, Node]]:
        """The matched nodes of two trees that were added."""
        self.compare(a.shape, b.shape)
        pairs = [(a, b)] if a.kind == b.kind else []
        while pairs:
            a, b = pairs.pop()
            yield a, b
            one, other = tuple(x.shape for x in a.children), tuple(x.shape for x in b.children)
            for i, j in self.align(one, other):
                pairs.append((a.children[i], b.children[j]))


def _differing(one: tuple, other: tuple) -> tuple[tuple, tuple]:
    """Two lists without the equal items that both begin and end with."""
    first, last = 0, 0
    shorter = min(len(one), len(other))
    while first < shorter and one[first] == other[first]:
        first += 1
    while last < shorter - first and one[-1 - last] == other[-1 - last]:
        last += 1
    return one[first : len(one) - last], other[first : len(other) - last]


def _path(node: Node) -> str:
    kinds = []
    while node.parent:
        kinds.append(node.kind)
        node = node.parent
    return ">".join(reversed(kinds))


def _different(pages: list[str], copy_share: float) -> list[Node]:
    """Trees of pages with different articles: near copies would pass their article off as template."""
    trees, known = [], []
    for page in dict.fromkeys(pages):
        tree, texts = parse(page), Counter()
        nodes = [tree]
        for node in nodes:
            nodes += node.children
            if not node.side:
                texts.update({text: len(text) for _, text in node.blocks})
        if all(sum((texts & other).values()) < copy_share * max(texts.total(), other.total(), 1) for other in known):
            trees.append(tree)
            known.append(texts)
            if len(trees) == SAMPLE_PAGES:
                break
    return trees


def induce(pages: list[str]) -> tuple[list[str], str | None]:
    """The texts of the template, each with its path, and the path of the container of the content."""
    trees = _different(pages, COPY_SHARE)
    if len(trees) < FEW_PAGES:
        trees = _different(pages, FEW_COPY_SHARE)
    if len(trees) < 2:
        return [], None
    constant, nodes = Counter(), {}
    reference = trees[0]
    shapes = Shapes()
    shapes.add(reference)
    for tree in trees[1:]:
        shapes.add(tree)
        for own, other in shapes.match(reference, tree):
            nodes[id(own)] = own
            there = {text for _, text in other.blocks}
            constant.update((id(own), text) for _, text in own.blocks if text in there)
    least = TEMPLATE_SHARE * (len(trees) - 1)
    template = sorted({f"{_path(nodes[node])}|{text}" for (node, text), times in constant.items() if times >= least})
    return template, _container(trees, frozenset(template))


def _container(trees: list[Node], template: frozenset[str]) -> str | None:
    """The path of the element with most of the text that is not the template's.

    It takes in the article element around it, or parents that add little, such as a title."""
    above, weight = {"": None}, Counter()
    stack = [(root, "") for root in trees]
    while stack:
        node, path = stack.pop()
        weight[path] += sum(len(text) for _, text in node.blocks if f"{path}|{text}" not in template)
        for child in node.children:
            if not child.side:
                below = f"{path}>{child.kind}" if path else child.kind
                above.setdefault(below, (path, child.tag))
                stack.append((child, below))
    inside: dict[str, list[str]] = {}
    for path in reversed(above):  # parents were met before their children
        if path:
            weight[above[path][0]] += weight[path]
            if above[path][1] not in TEXT_ELEMENTS:  # these are text of what holds them
                inside.setdefault(above[path][0], []).append(path)
    if not weight[""]:
        return None
    line = [""]
    while (best := max(inside.get(line[-1], ()), key=lambda path: (weight[path], path), default=None)) and 2 * weight[best] > weight[line[-1]]:
        line.append(best)
    chosen = line[-1]
    articles = [path for path in line[1:] if above[path][1] == "article"]
    if articles:
        return articles[-1]
    for path in reversed(line[1:]):
        if above[path][1] in ("html", "body") or weight[chosen] < CONTENT_SHARE * weight[path]:
            break
        chosen = path
    return chosen or None


def main_text(page: str, template: frozenset[str] = frozenset(), container: str | None = None) -> str:
    """The article of a page, by the marks of its elements and what is known of its host."""
    root = parse(page, container)
    marked, placed, everything = [], [], []

    def walk() -> None:
        stack = [(root, "", False, False)]
        while stack:
            node, path, in_main, in_place = stack.pop()
            if node.side:
                continue
            in_main, in_place = in_main or node.main, in_place or path == container
            for block in node.blocks:
                if template and f"{path}|{block[1]}" in template:
                    continue
                everything.append(block)
                if in_main:
                    marked.append(block)
                if in_place:
                    placed.append(block)
            stack += [(x, f"{path}>{x.kind}" if path else x.kind, in_main, in_place) for x in node.children]

    walk()
    return "\n\n".join(text for _, text in sorted(placed or marked or everything))


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str, frozenset[str]] = {}
    for batch in slices(batches, "html"):
        texts = []
        for page, host, template, container in zip(*(batch.column(name).to_pylist() for name in ("html", "host", "template", "container"))):
            if template and host not in known:
                known = {host: frozenset(template)} if len(known) > 1000 else known | {host: frozenset(template)}
            texts.append(main_text(page or "", known.get(host, frozenset()) if template else frozenset(), container))
        yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())], names=["page_id", "url", "text"])


def extract_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and the main ``text`` of every page (``page_id``, ``url``, ``html``)."""
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    pages = pages.select("page_id", "url", "html", F.nullif(host, F.lit("")).alias("host"))
    # Near copies share most of their longer texts, so mostly also the one with the least hash.
    longer = F.filter(F.split("html", _BETWEEN_TEXTS), lambda text: F.length(text) >= 40)
    article = F.array_min(F.transform(longer, lambda text: F.xxhash64(F.regexp_replace(text, r"\S*\d\S*|\s+", ""))))
    usable = pages.filter("host IS NOT NULL AND html IS NOT NULL").withColumn("_page", F.xxhash64("page_id", "url", "html"))
    alike, chosen = Window.partitionBy("host", "_article").orderBy("_page"), Window.partitionBy("host").orderBy("_copy", "_page")
    # Pages are chosen by name and then read again, so that only the chosen ones are moved.
    places = keep(usable.select("host", "_page", article.alias("_article"))
                  .withColumn("_copy", F.row_number().over(alike)).filter(F.col("_copy") <= SAMPLE_PAGES)
                  .withColumn("_place", F.row_number().over(chosen)).filter(F.col("_place") <= CANDIDATE_PAGES)
                  .groupBy("_page").agg(F.min("_place").alias("_place")), "sample-pages")
    sample = usable.join(places, "_page").select("host", "html", "_page", "_place").dropDuplicates(["_page"])

    def learn(rows: pd.DataFrame) -> pd.DataFrame:
        template, container = induce(rows.sort_values("_place")["html"].tolist())
        return pd.DataFrame({"host": [rows["host"].iloc[0]], "template": [template], "container": [container]})

    wrappers = keep(sample.groupBy("host").applyInPandas(learn, "host string, template array<string>, container string"), "page-templates")
    kinds = {f.name: f.dataType.simpleString() for f in pages.schema}
    return pages.join(wrappers, "host", "left").mapInArrow(_texts, f"page_id {kinds['page_id']}, url {kinds['url']}, text string")


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article of every page and its length in characters."""
    return extract_text(read_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))
