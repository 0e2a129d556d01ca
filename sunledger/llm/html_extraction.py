"""Main text of web pages by scoring the element tree.

Paragraphs give points for their length and commas to the elements around
them, fewer with every level.  An element's points are discounted by the
share of its text that stands in links.  The best container is the article.
Forms and elements named like page furniture are left out, unless they wrap
the article.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# Elements that never hold article text.
DROPPED = frozenset(
    "script style noscript template head title nav footer aside button select textarea input iframe object "
    "svg canvas audio video dialog menu".split()
)
DROPPED_ROLES = frozenset("navigation banner contentinfo complementary search dialog alertdialog alert menu menubar".split())
# Words in class or id that mark page furniture.
FURNITURE = frozenset(
    "ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments commentlist "
    "consent cookie cookies disqus footer gdpr masthead menu modal nav navbar navigation newsletter notice notices "
    "outbrain pager pagination paywall popup promo promoted promotion recommended related replies respond share "
    "sharing sidebar social sponsor sponsored subscribe taboola toolbar widget".split()
)
DISCUSSION = frozenset("comment comments commentlist disqus replies respond".split())
# Start of one of these ends an open one of the listed elements, up to the stated container.
ENDS = {
    "li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr", "td", "th"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
    "option": ({"option"}, {"select"}),
}
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
ARTICLES = frozenset(("article", "main"))
NAME_PARTS = re.compile(r"[^a-zA-Z0-9]+|(?<=[a-z])(?=[A-Z])").split


class Element:
    __slots__ = ("tag", "parent", "children", "dropped", "points", "length", "linked", "names", "holds")

    def __init__(self, tag: str, parent: Element | None, dropped: bool, names: frozenset[str] = frozenset()):
        self.tag, self.parent, self.dropped = tag, parent, dropped
        self.names = names  # what makes it look like furniture
        self.holds: set[str] = set()  # which of article, main and h1 are in it
        self.children: list[Element | str] = []
        self.points, self.length, self.linked = 0.0, 0, 0


class TreeBuilder(HTMLParser):
    """Builds the element tree, closing elements that the page leaves open."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None, False)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "body"):
            return
        if tag not in INLINE:
            self._close({"p"} | HEADINGS if tag in HEADINGS else {"p"}, {"table", "button"})
        if tag in ENDS:
            self._close(*ENDS[tag])
        element = Element(tag, self.open, self._is_furniture(tag, dict(attrs)), self._furniture_names(tag, dict(attrs)))
        self.open.children.append(element)
        if tag not in VOID:
            self.open = element

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        self.open.children.append(data)

    def _close(self, tags: set[str], within: set[str]) -> None:
        at: Element | None = self.open
        while at is not None and at.parent is not None and at.tag not in within:
            if at.tag in tags:
                self.open = at.parent
                return
            at = at.parent

    def _is_furniture(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in DROPPED or "hidden" in attrs or attrs.get("aria-hidden") == "true":
            return True
        if (attrs.get("role") or "").lower() in DROPPED_ROLES or "display:none" in (attrs.get("style") or "").replace(" ", ""):
            return True
        if tag == "header":  # an article's own header holds its heading
            at: Element | None = self.open
            while at is not None and at.tag not in ARTICLES:
                at = at.parent
            return at is None
        if tag in ARTICLES:
            return bool({"comment", "comments", "reply", "replies"} & set(NAME_PARTS((attrs.get("class") or "").lower())))
        return False

    def _furniture_names(self, tag: str, attrs: dict[str, str | None]) -> frozenset[str]:
        if tag == "form" or (attrs.get("role") or "").lower() == "form":
            return frozenset(("form",))
        if tag in ARTICLES or tag == "header":
            return frozenset()
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        return FURNITURE.intersection(part.lower() for part in NAME_PARTS(names))


def _in_order(root: Element) -> list[Element]:
    """Elements that may hold article text, parents before children."""
    order, ahead = [], [root]
    while ahead:
        element = ahead.pop()
        order.append(element)
        ahead.extend(child for child in reversed(element.children) if isinstance(child, Element) and not child.dropped)
    return order


def _score(order: list[Element]) -> None:
    for element in reversed(order):
        own = "".join(child for child in element.children if isinstance(child, str))
        inline = [child for child in element.children if isinstance(child, Element) and child.tag in INLINE]
        size = len(own.strip())
        element.length += size
        element.linked = element.length if element.tag == "a" else element.linked
        if element.tag not in INLINE and (size or inline):
            length = size + sum(child.length for child in inline if not child.dropped)
            linked = sum(child.linked for child in inline if not child.dropped)
            points = (1 + own.count(",") + min(length / 100, 3)) * (length > linked)
            # Text that stands in a container itself counts for that container.
            share, to = 1.0, element.parent if element.tag in ("p", "pre", "td", "li", "blockquote", *HEADINGS) else element
            for level in range(1, 4):
                if to is None:
                    break
                to.points += points * share
                share, to = 1 / (2 * level), to.parent
        if element.parent is not None:
            element.parent.length += element.length
            element.parent.linked += element.linked


def _drop_furniture(root: Element) -> None:
    """Drop what looks like furniture, except around an article or main element or most of the page's text outside links.

    A discussion may be longer than its article, so its length does not save
    it, but a main heading in it does.
    """
    order = _in_order(root)
    for element in reversed(order):
        if element.tag in ARTICLES or element.tag == "h1":
            element.holds.add(element.tag)
        if element.parent is not None:
            element.parent.holds |= element.holds
    for element in order:
        element.dropped = bool(element.names & DISCUSSION) and not element.holds
    order = _in_order(root)
    _score(order)
    most = (root.length - root.linked) / 2
    for element in order:
        wraps = element.holds & ARTICLES or element.names & DISCUSSION or element.length - element.linked > most
        element.dropped = bool(element.names) and not wraps
    for element in order:
        element.points, element.length, element.linked = 0.0, 0, 0


def _value(element: Element) -> float:
    return element.points * (1 - element.linked / element.length) if element.length else 0.0


def _article(order: list[Element]) -> list[Element]:
    """The best container, widened to the article element around it, and the siblings that belong to it."""
    best = max(order, key=_value)
    around, at = set(), best
    while at is not None:
        around.add(at)
        at = at.parent
    for element in order:  # furniture that does not wrap the best container after all
        element.dropped = bool(element.names) and element not in around
    at = best
    while at is not None:
        if at.tag in ARTICLES:
            best = at
            break
        at = at.parent
    if best.parent is None:
        return [best]
    least = max(10.0, _value(best) * 0.2)
    kept = []
    for sibling in best.parent.children:
        if isinstance(sibling, str) or sibling.dropped:
            continue
        dense = sibling.length and sibling.linked / sibling.length > 0.25
        paragraph = sibling.tag in ("p", *HEADINGS) and sibling.length and not dense
        if sibling is best or paragraph or _value(sibling) >= least:
            kept.append(sibling)
    return kept


def _blocks(elements: list[Element]) -> Iterator[str]:
    """Text of each block in page order, white space turned into single spaces."""
    parts: list[str] = []
    ahead: list[Element | str | None] = list(reversed(elements))
    while ahead:
        item = ahead.pop()
        if isinstance(item, str):
            parts.append(item)
        elif item is None or item.tag not in INLINE:
            if text := " ".join("".join(parts).split()):
                yield text
            parts = []
            if item is not None and not item.dropped:
                ahead.append(None)
                ahead.extend(reversed(item.children))
        elif item.tag == "br":
            parts.append(" ")
        elif not item.dropped:
            ahead.extend(reversed(item.children))
    if text := " ".join("".join(parts).split()):
        yield text


def main_text(html: str) -> str:
    """Article text of a page, one line per block; empty if there is none."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    _drop_furniture(builder.root)
    order = _in_order(builder.root)
    _score(order)
    return "\n".join(_blocks(_article(order)))


def extract_pages(pages: DataFrame, html_col: str = "html") -> DataFrame:
    """page_id, url, text and n_chars (code points) of every row of ``pages``.

    NULL, empty or furniture-only pages give an empty text.  Repeated rows
    stay repeated; columns besides page_id, url and the HTML are ignored.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(html.as_py() or "") for html in batch.column(2)]
            yield pa.record_batch(
                [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                ["page_id", "url", "text", "n_chars"],
            )

    columns = pages.select("page_id", "url", F.col(html_col).alias("html"))
    kind = columns.schema["page_id"].dataType.simpleString()
    return columns.mapInArrow(convert, f"page_id {kind}, url string, text string, n_chars long")
