"""Main text of web pages by composite text density.

A page becomes a tree without its menus, adverts, forms and the like. Every node's
density is its characters per tag, lowered where they are links. The node whose
children's densities have the largest sum holds the article. Ancestors below the body
are taken in whole where they add a heading, or text as dense as the thinnest node on the
path to the body, and up to an enclosing article or main element. Of other ancestors and of
the body all is taken in but menus, which are links for the most part. Beside an article or
main element, only headings and further such elements count.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedstar.llm.storage import Workspace

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset("""address article aside blockquote body center dd details dialog dir div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot th
    thead tr ul""".split())
#: An element that starts one of these ends an open element of the same group inside its container.
ENDED = {"li": ("li", "ul ol menu"), "dt": ("dt dd", "dl"), "dd": ("dt dd", "dl"), "tr": ("tr td th", "table"),
         "td": ("td th", "tr table"), "th": ("td th", "tr table"), "option": ("option", "select")}
ASIDE_TAGS = frozenset("""script style noscript template head title nav footer aside form button select textarea input iframe
    object svg canvas audio video menu dialog""".split())
ASIDE_ROLES = frozenset("navigation banner complementary contentinfo search dialog alert menu form".split())
ASIDE_NAMES = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar
    menu nav navbar navigation breadcrumb breadcrumbs footer comment comments commentlist disqus respond cookie cookies consent
    notice notices alert newsletter subscribe subscription signup login share sharing social related recommended popup modal
    overlay pagination pager skip toolbar masthead""".split())
HEADINGS = frozenset("h1 h2 h3 hgroup header".split())
KEPT_TAGS = frozenset("html body article main".split())
MARKS = {"article": 2, "main": 2, "h1": 1}
#: Elements that stay whatever their class or id, since ids are often made from their text.
UNNAMED_TAGS = KEPT_TAGS | frozenset("h1 h2 h3 h4 h5 h6 hgroup p".split())
#: Names that no wrapper of an article has, however much text it holds.
NEVER_TEXT = frozenset("""ad ads adv advert adverts advertisement advertising sponsor sponsored comment comments commentlist
    disqus respond cookie cookies consent""".split())


#: Names that also tell what a longer name such as ``cookie-banner`` stands for; ids say so less surely than classes.
ID_PARTS = NEVER_TEXT | frozenset("sidebar newsletter notice notices signup".split())
CLASS_PARTS = ASIDE_NAMES - frozenset("related social respond skip".split())
#: After these, a name says what an element goes with, not what it is.
ATTACHED = frozenset("has no with".split())


class Node:
    __slots__ = ("tag", "parent", "children", "aside", "own", "chars", "tags", "link_chars", "link_tags", "density", "sum", "marked")

    def __init__(self, tag: str, parent: Node | None, aside: bool = False):
        self.tag, self.parent, self.children, self.aside = tag, parent, [], aside
        self.own = self.chars = self.link_chars = 0
        self.marked = 0  # 2 if it is or holds an article or main element, 1 if only a title


class PageTree(HTMLParser):
    """Builds the tree of a page, closing what authors left open."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = self.at = Node("html", None)
        self.open: Counter[str] = Counter()
        self.named: list[tuple[Node, set[str], set[str], bool]] = []

    def handle_starttag(self, tag, attrs):
        if tag == "html":
            return
        if tag == "body" or tag in BLOCKS and self.open["head"]:
            self.leave(("head",))
        if tag in BLOCKS:
            self.leave(("p",), ("table",))
        if tag in ENDED:
            ended, inside = (x.split() for x in ENDED[tag])
            self.leave(ended, inside)
        node = Node(tag, self.at, self.is_aside(tag, attrs))
        self.at.children.append(node)
        names, parts = self.aside_names(tag, attrs)
        if names or parts:
            self.named.append((node, names, parts, bool(self.open["article"] or self.open["main"])))
        if tag not in VOID:
            self.at = node
            self.open[tag] += 1

    def handle_endtag(self, tag):
        if tag not in VOID:
            self.leave((tag,), every=False)

    def handle_data(self, data):
        self.at.children.append(data)
        self.at.own += len("".join(data.split()))

    # A page is fed whole, so markup that does not end before its end never does: it takes up the rest, as in browsers.

    def to_end(self, place):
        return place if place >= 0 else len(self.rawdata)

    def parse_starttag(self, i):
        return self.to_end(super().parse_starttag(i))

    def parse_endtag(self, i):
        return self.to_end(super().parse_endtag(i))

    def parse_comment(self, i, report=True):
        return self.to_end(super().parse_comment(i, report))

    def parse_html_declaration(self, i):
        return self.to_end(super().parse_html_declaration(i))

    def parse_pi(self, i):
        return self.to_end(super().parse_pi(i))

    def parse_marked_section(self, i, report=True):
        """Sections such as ``<![if IE]>`` are comments up to the next ``>``."""
        return self.to_end(self.rawdata.find(">", i) + 1 or -1)

    def leave(self, tags, inside=(), every=True):
        """Leave the outermost (or only the innermost) open element of these tags, not looking past the containers."""
        if not any(self.open[t] for t in tags):
            return
        node, found = self.at, None
        while node.parent and node.tag not in inside:
            if node.tag in tags:
                found = node
                if not every:
                    break
            node = node.parent
        while found and self.at is not found.parent:
            self.open[self.at.tag] -= 1
            self.at = self.at.parent

    def is_aside(self, tag, attrs):
        if tag in ASIDE_TAGS:
            return True
        if tag in KEPT_TAGS:
            return False
        outside = not (self.open["article"] or self.open["main"])
        if tag == "header":
            return outside
        for name, value in attrs:
            value = (value or "").lower()
            if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in ASIDE_ROLES:
                return True
            if name == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                return True
        return False

    def aside_names(self, tag, attrs):
        """The class names and id, and the parts of longer ones, that say that an element is no part of the article."""
        names, parts = set(), set()
        if tag in UNNAMED_TAGS:
            return names, parts
        for name, value in attrs:
            if name in ("class", "id"):
                for whole in (value or "").lower().split():
                    names.add(whole)
                    each = re.split("[-_]+", whole)
                    if len(each) > 1:
                        parts |= {x for before, x in zip(["", *each], each) if before not in ATTACHED} & (CLASS_PARTS if name == "class" else ID_PARTS)
        outside = not (self.open["article"] or self.open["main"])
        return names & (ASIDE_NAMES | {"header"} if outside else ASIDE_NAMES), parts

    def leave_out_named(self):
        """Leave out elements by their names, but not one that holds most of the page's text outside links.

        If the page has article or main elements, such a one must lie in one or hold one.
        """
        if self.named:
            _measure(self.root)
        for node, names, parts, inside in self.named:
            most = 2 * (node.chars - node.link_chars) > self.root.chars - self.root.link_chars
            placed = inside or node.marked == 2 or self.root.marked < 2
            never = not names.isdisjoint(NEVER_TEXT) or not node.marked and not parts.isdisjoint(NEVER_TEXT)
            node.aside = node.aside or not (most and placed) or never


def _measure(root: Node) -> list[Node]:
    """Set each node's counts, density and its children's sum; all nodes outside of asides, parents first."""
    nodes = [root]
    for node in nodes:
        nodes += [x for x in node.children if isinstance(x, Node) and not x.aside]
    for node in reversed(nodes):
        inner = [x for x in node.children if isinstance(x, Node) and not x.aside]
        node.chars = node.own + sum(x.chars for x in inner)
        node.tags = len(inner) + sum(x.tags for x in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(x.link_chars for x in inner)
        node.link_tags = link + sum(x.link_tags for x in inner)
        node.marked = max([MARKS.get(node.tag, 0), *(x.marked for x in inner)])
    share = root.link_chars / max(root.chars, 1)
    for node in nodes:
        tags, links = max(node.tags, 1), max(node.link_chars, 1)
        base = math.log(node.chars * node.link_chars / max(node.chars - node.link_chars, 1) + share * node.chars + math.e)
        adjusted = math.log(max(node.chars * tags / (links * max(node.link_tags, 1)), 1)) / math.log(base + 1)
        node.density = node.chars / tags * adjusted
    for node in nodes:
        node.sum = sum(x.density for x in node.children if isinstance(x, Node) and not x.aside)
    return nodes


def _leave_out_menus(outer: Node, inner: Node, enclosed: bool) -> None:
    """Keep ``inner`` and what belongs to it: headings, and parts with at least half of their text outside links.

    A part is a block, or all that stands between two blocks. If ``inner`` is ``enclosed``
    by an article or main element, other parts must hold such an element or a title.
    """
    kept = []
    for _, part in groupby(outer.children, lambda x: x if isinstance(x, Node) and x.tag in BLOCKS else None):
        part = list(part)
        nodes = [x for x in part if isinstance(x, Node) and not x.aside]
        chars = sum(x.chars for x in nodes) + sum(len("".join(x.split())) for x in part if isinstance(x, str))
        text = 2 * sum(x.link_chars for x in nodes) <= chars and (not enclosed or any(x.marked for x in nodes))
        if text or any(x is inner or x.tag in HEADINGS for x in nodes):
            kept += part
    outer.children = kept


def _article(root: Node) -> Node:
    """The root, with only the article left below it."""
    best = max(_measure(root), key=lambda x: x.sum)
    path = [best]
    while path[-1].parent:
        path.append(path[-1].parent)
    least = min(x.density for x in path)
    marks = [i for i, x in enumerate(path) if x.tag in ("article", "main")]
    whole = marks[-1] if marks else 0
    for inner, outer in zip(path[whole:], path[whole + 1:]):
        added = (outer.chars - inner.chars) / max(outer.tags - inner.tags, 1)
        headed = any(isinstance(x, Node) and x.tag in HEADINGS for x in outer.children)
        if outer.tag in ("body", "html") or added < least and not headed:
            _leave_out_menus(outer, inner, bool(marks))
    return root


def _blocks(root: Node) -> Iterator[str]:
    """Text between block borders, in page order."""
    text: list[str] = []
    todo: list = [root]
    while todo:
        x = todo.pop()
        if isinstance(x, str):
            text.append(x)
        elif x is None or x.tag in BLOCKS:
            yield " ".join("".join(text).split())
            text = []
        elif x.tag == "br":
            text.append(" ")
        if isinstance(x, Node) and not x.aside:
            if x.tag in BLOCKS:
                todo.append(None)
            todo += reversed(x.children)
    yield " ".join("".join(text).split())


def main_text(html: str | None) -> str:
    """The article's blocks, joined by empty lines; empty if the page has none."""
    if not html:
        return ""
    page = PageTree()
    page.feed(html)
    page.close()
    page.leave_out_named()
    return "\n\n".join(x for x in _blocks(_article(page.root)) if x)


def _text_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = pa.array([main_text(x.as_py()) for x in batch["html"]], pa.string())
        yield pa.RecordBatch.from_arrays([batch["others"], texts], ["others", "text"])


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """The columns of ``pages`` but the HTML, with the article's ``text``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, hidden parts and
    reader comments are left out, as told by their tags, roles, class names, ids and links. Null and empty pages, and pages without text, give an
    empty text. Broken markup never fails: what does not end takes up the rest of the page. An input column named ``text`` is replaced.
    """
    Workspace(pages.sparkSession, "pages")
    others = [c for c in pages.columns if c not in (html, "text")]
    packed = pages.select(F.struct(*others or [F.lit(0).alias("none")]).alias("others"), F.col(html).alias("html"))
    found = packed.mapInArrow(_text_rows, f"others {packed.schema['others'].dataType.simpleString()}, text string")
    return found.select(*[F.col("others")[c].alias(c) for c in others], "text")
