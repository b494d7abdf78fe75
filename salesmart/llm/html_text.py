"""The main text of web pages, by composite text density.

Every element gets the density of its text: characters for each tag below it,
adjusted for how much of the text is links. Main text is long and has few tags
and links, menus are the opposite. The element whose children's densities add up
highest, among those at least as dense as the thinnest one on the path from it
to the body, holds the article. Boilerplate inside it (navigation, adverts,
forms, notices, comments) is known by its tags and class names and left out,
unless it turns out to wrap the article or most of the text.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
# Elements that never hold article text, and those that do only if they wrap the article.
HIDDEN = frozenset("script style noscript template head button select textarea iframe object svg canvas "
                   "title".split())
SKIPPED = frozenset("nav footer aside form dialog menu".split())
# Elements that start and end a block of text.
BLOCKS = frozenset("address article blockquote body caption center dd details div dl dt fieldset figcaption "
                   "figure h1 h2 h3 h4 h5 h6 header hr html legend li main ol p pre section summary table "
                   "tbody td tfoot th thead tr ul".split())
# Elements that an opening tag ends without a closing tag, and where the search for them stops.
ENDED_BY = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"),
            "td": ("td", "th"), "th": ("td", "th"), "option": ("option",)}
SCOPES = frozenset("ul ol dl table body html article section div".split())
ENDS_PARAGRAPH = BLOCKS - frozenset("caption tbody td tfoot th thead tr html body".split())
# Names in class, id and role that tell boilerplate: other people's texts and other articles, texts
# that may be longer than the article, and the rest.
OTHERS = frozenset("related recommended comment comments commentlist disqus replies reactions".split())
LONG = OTHERS | frozenset("ad ads advert adverts advertisement sponsor sponsored promo cookie cookies consent gdpr "
                          "popup modal footer contentinfo".split())
BOILERPLATE = LONG | frozenset(
    "banner notice alert newsletter subscribe signup login nav navbar navigation menu breadcrumb breadcrumbs "
    "pagination pager sidebar site-header masthead share sharing social complementary search skip-link".split())
# Parts that a boilerplate name may have besides: "post-comments" tells boilerplate, "with-sidebar" does not.
QUALIFIERS = frozenset(
    "site page main global post posts article articles entry story user top bottom left right header primary secondary "
    "mobile desktop sticky area list item items box bar block section container wrapper wrap inner outer widget form "
    "link links button buttons icon icons slot unit text message media overlay toggle thread".split())
SPACE = re.compile(r"\s+")
NAME_PARTS = re.compile(r"[_-]+")


@lru_cache(maxsize=4096)
def boilerplate_names(names: str) -> frozenset[str]:
    """The boilerplate words of the names that tell boilerplate as a whole."""
    found: set[str] = set()
    for name in names.lower().split():
        parts = {name} if name in BOILERPLATE else {p for p in NAME_PARTS.split(name) if p and not p.isdigit()}
        if parts <= BOILERPLATE | QUALIFIERS:
            found |= parts & BOILERPLATE
    return frozenset(found)


class Node:
    """An element with its children: other elements and pieces of text."""

    __slots__ = ("tag", "parent", "children", "hidden", "boilerplate", "others", "long", "skipped", "prose", "chars",
                 "tags", "link_chars", "link_tags", "density", "density_sum")

    def __init__(self, tag: str, parent: Node | None, hidden: bool = False, boilerplate: bool = False,
                 names: frozenset[str] = frozenset()) -> None:
        self.tag, self.parent, self.hidden, self.boilerplate = tag, parent, hidden, boilerplate
        self.others = tag in ("aside", "footer") or not names.isdisjoint(OTHERS)
        self.long = self.others or tag == "dialog" or not names.isdisjoint(LONG)
        self.children: list[Node | str] = []
        self.skipped = False
        self.prose = self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.density_sum = 0.0


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, with the usual missing end tags filled in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Node("html", None)
        self.order = [root]  # parents before their children
        self.open = [root]
        # Where the open elements of each tag are in ``open``: no end tag has to search for its start.
        self.places: defaultdict[str, list[int]] = defaultdict(list)

    @property
    def at(self) -> Node:
        """The innermost open element."""
        return self.open[-1]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag in ENDS_PARAGRAPH:
            self._end(("p",), SCOPES)
        if tag in ENDED_BY:
            self._end(ENDED_BY[tag], SCOPES - {"div", "section", "article"})
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        hidden = self.at.hidden or tag in HIDDEN or any(name == "hidden" for name, _ in attrs)
        header = tag == "header" and not self.places["article"]
        told = boilerplate_names(names) if names and tag not in ("article", "main") else frozenset()
        node = Node(tag, self.at, hidden, tag in SKIPPED or header or bool(told), told)
        self.at.children.append(node)
        self.order.append(node)
        if tag not in VOID:
            self.places[tag].append(len(self.open))
            self.open.append(node)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if tag not in ("html", "body"):
            self._end((tag,), frozenset())

    def handle_data(self, data: str) -> None:
        self.at.children.append(data)

    def _end(self, tags: tuple[str, ...], scopes: frozenset[str]) -> None:
        """Close the nearest open element of ``tags``, if no scope lies between."""
        def nearest(names: Iterable[str]) -> int:
            return max((self.places[name][-1] for name in names if self.places[name]), default=0)

        start = nearest(tags)
        if start and start >= nearest(scopes):
            for node in self.open[start:]:
                self.places[node.tag].pop()
            del self.open[start:]


def skip_boilerplate(order: list[Node]) -> None:
    """Mark what is left out: hidden elements, and boilerplate that does not wrap the page's content.

    Boilerplate is kept if it holds the longest article or most of the text
    outside links. Articles among comments or in asides do not count, nor does the
    length of texts such as consent notices, unless the page has no other text.
    """
    for node in reversed(order):
        if not node.hidden:
            node.prose += sum(len(child.strip()) for child in node.children if isinstance(child, str))
            if node.parent is not None and node.tag != "a":
                node.parent.prose += node.prose
    for all_count in (False, True):
        aside, articles = set(), []
        for node in order:
            if not all_count and (node.others or node.parent in aside):
                aside.add(node)
            if node.prose and (node.tag == "main" or node.tag == "article" and node not in aside):
                articles.append(node)
        wrappers, at = set(), max(articles, key=lambda node: node.prose, default=None)
        while at is not None:
            wrappers.add(at)
            at = at.parent
        left = False
        for node in order:
            most = 2 * node.prose > order[0].prose and (all_count or not node.long)
            node.skipped = node.hidden or node.parent is not None and node.parent.skipped or (
                node.boilerplate and not most and node not in wrappers)
            left = left or not node.skipped and any(isinstance(c, str) and c.strip() for c in node.children)
        if left:
            return


def measure(order: list[Node]) -> None:
    """Composite text density of every element that may hold article text."""
    for node in reversed(order):
        if node.skipped:
            continue
        for child in node.children:
            if isinstance(child, str):
                node.chars += len(child.strip())
            elif not child.skipped:
                node.chars += child.chars
                node.tags += child.tags + 1
                node.link_chars += child.chars if child.tag == "a" else child.link_chars
                node.link_tags += child.link_tags + (child.tag == "a")
    whole = order[0]
    link_share = whole.link_chars / max(1, whole.chars)
    for node in reversed(order):
        if node.skipped or not node.chars:
            continue
        tags, links = max(1, node.tags), max(1, node.link_chars)
        others = max(1, node.chars - node.link_chars)
        base = math.log(node.chars / others * node.link_chars + link_share * node.chars + math.e)
        ratio = max(1.0, node.chars / links * tags / max(1, node.link_tags))
        node.density = node.chars / tags * math.log(ratio) / math.log(base) if base > 1 else node.chars / tags
        node.density_sum = sum(c.density for c in node.children if isinstance(c, Node))


def main_node(order: list[Node]) -> Node:
    """The element with the highest sum of child densities above the page's threshold.

    The threshold is the lowest density on the path from the element with the
    highest sum of all up to the body.
    """
    best = max(order, key=lambda node: node.density_sum)
    threshold, node = best.density, best
    while node is not None:
        threshold = min(threshold, node.density) if node.density else threshold
        node = node.parent
    chosen = max((n for n in order if n.density >= threshold and not n.skipped),
                 key=lambda n: n.density_sum, default=order[0])
    # An article is taken whole: its parts may lie in sections or inline elements.
    node = chosen
    while node is not None and node.tag not in ("article", "main"):
        node = node.parent
    if node is not None:
        return node
    while chosen.parent is not None and chosen.tag not in BLOCKS - {"p", "li", "ul", "ol"}:
        chosen = chosen.parent
    return chosen


def blocks(top: Node) -> list[str]:
    """The text blocks below an element, in page order, without boilerplate."""
    found, current = [], []

    def flush() -> None:
        text = SPACE.sub(" ", "".join(current)).strip()
        current.clear()
        if text:
            found.append(text)

    # An explicit stack: pages may nest elements deeper than Python calls.
    stack: list[Node | str | None] = [top]
    while stack:
        item = stack.pop()
        if item is None:
            flush()
        elif isinstance(item, str):
            current.append(item)
        elif not item.skipped:
            if item.tag == "br":
                current.append(" ")
            edge = item.tag in BLOCKS
            if edge:
                flush()
                stack.append(None)
            stack.extend(reversed(item.children))
    flush()
    return found


def main_text(html: str | None) -> str:
    """The article text of a page: one line for each block, empty if there is none."""
    if not html:
        return ""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    skip_boilerplate(builder.order)
    measure(builder.order)
    return "\n".join(blocks(main_node(builder.order)))


def extract_text(pages: DataFrame) -> DataFrame:
    """Return ``pages`` with ``text``: the main text of each page's ``html``.

    The whole page is read. A null, empty or text-free page gives an empty text.
    All rows and columns but ``html`` stay; a column called ``text`` is replaced.
    """
    columns = [c for c in pages.columns if c not in ("html", "text")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array([main_text(html.as_py()) for html in batch.column(0)], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], texts], names=[*columns, "text"])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in pages.schema if f.name in columns)
    return pages.select("html", *(F.col(f"`{c}`") for c in columns)).mapInArrow(run, f"{schema}text string")
