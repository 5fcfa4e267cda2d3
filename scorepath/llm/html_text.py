"""Main content extraction from web pages using composite text density (Sun, Song and Liao, 2011).

Content has many characters per tag and little link text. Each element is scored with a link-adjusted text density and
the sum of its children's densities. The container with the highest sum is the core of the article. The minimum density
on the path from the body to that container is the threshold for including other parts, regardless of their size.

Elements marked up as boilerplate, such as menus, ads and comments, are scored as links and excluded from the output.
Outside the article, unlabeled legal notices and site taglines above the headline are also excluded.
"""

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import pairwise, zip_longest

import pyarrow as pa
from pyspark.sql import Column

from scorepath.llm.arrays import to_python_strings
from scorepath.llm.workers import map_values, sanitize_text

BLOCK_SEPARATOR = "\n\n"
MIN_MENU_LINKS = 3
MIN_MENU_LINK_SHARE = 0.8
MIN_PAGE_FORM_SHARE = 0.9

# HTML tags grouped by structural role.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist iframe noscript object script select style svg template textarea title video".split()
)
_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BLOCK_TAGS = (
    _CONTAINER_TAGS
    | _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address blockquote caption dd details dl dt fieldset figcaption figure hgroup hr legend li ol p pre summary table "
        "tbody tfoot th thead tr ul".split()
    )
)
# Omitted end tags: maps a start tag to (open tags it implicitly closes, tags that act as scope boundaries).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
    "tr": (("tr",), ("table",)),
    "a": (("a",), tuple(_BLOCK_TAGS)),
    "main": (("nav", "header"), ()),
}
# ARIA roles and class/id keywords that commonly indicate boilerplate.
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright discussion footer header masthead menu modal nav navbar navigation newsletter notice "
    "pager pagination popup promo related replies reply responses share sharing sidebar signup social sponsor "
    "sponsored subscribe toolbar topbar".split()
)
_NAME_WORDS_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Classes excluded from keyword matching: layout modifiers, topic tags and article headers.
_CONTENT_NAMES_PATTERN = re.compile(
    r"(?<!\S)(?:(?:has|with|without|no|tag|category)[-_]\S+|(?:article|entry|post|story)[-_]+header(?!\S))"
)
# Comment section headings in English, German, French and Spanish, with an optional count.
_COMMENTS_HEADING_PATTERN = re.compile(
    r"[\W\d]*(?:(?:reader |user |leave a )?(?:comments?|repl(?:y|ies)|responses)"
    r"|kommentare?|commentaires?|comentarios?)[\W\d]*",
    re.IGNORECASE,
)
_LEGAL_NOTICE_PATTERN = re.compile(
    r"©|copyright\W+(?:c\W+)?\d{4}"
    r"|all rights reserved|alle rechte vorbehalten|tous droits réservés|todos los derechos reservados",
    re.IGNORECASE,
)
_UNPUNCTUATED_PATTERN = re.compile(r"[\w\s]+")
_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


def extract_main_text(html: Column | str) -> Column:
    """Extract a full page's article as text blocks in document order, separated by blank lines, with entities decoded.

    Whitespace within a block is collapsed to single spaces. Null or empty pages, and pages with only menus and links,
    return an empty string. Malformed HTML is parsed on a best-effort basis with no nesting limit. Ties are resolved in
    favor of the earlier container.
    """
    return map_values(
        lambda pages: pa.array(map(extract, to_python_strings(pages)), pa.string()),
        sanitize_text(html),
        "string",
    )


def extract(html: str) -> str:
    """Extract the main text of a single page. See :func:`extract_main_text`."""
    builder = _TreeBuilder()
    # HTMLParser raises on some marked sections and on oversized character references, which browsers tolerate.
    builder.feed(
        _OVERSIZED_CHARREF_PATTERN.sub(
            "\ufffd", html.removeprefix("\ufeff").replace("<![", "<!")
        )
    )
    builder.close()
    _compute_text_density(builder.elements)
    return BLOCK_SEPARATOR.join(
        _iter_text_blocks(
            builder.elements[0], _select_content_elements(builder.elements)
        )
    )


@dataclass(eq=False, slots=True)
class _Element:
    tag: str
    parent: "_Element | None" = None
    children: list["_Element | str"] = field(default_factory=list)
    hidden: bool = False
    furniture: bool = False
    menu: bool = False
    suspect: bool = False
    linked: bool = False
    has_landmark: bool = False
    has_article: bool = False
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    furniture_chars: int = 0
    furniture_tags: int = 0
    density: float = 0.0
    unfurnished_density: float = 0.0
    density_sum: float = 0.0

    def elements(self) -> list["_Element"]:
        return [child for child in self.children if type(child) is _Element]

    def own_text(self) -> str:
        return "".join(child for child in self.children if type(child) is str)

    def heads_comments(self) -> bool:
        """Return whether this is a comment section subheading, such as "3 comments"."""
        if self.tag not in _HEADING_TAGS or self.tag == "h1":
            return False
        return bool(_COMMENTS_HEADING_PATTERN.fullmatch(self.own_text()))


@dataclass(slots=True)
class _ContentCounts:
    """Character and link counts for an element, excluding boilerplate and menus."""

    chars: int
    link_chars: int = 0
    subheading_chars: int = 0
    links: int = 0
    has_menu: bool = False


class _TreeBuilder(HTMLParser):
    """Parser that collects visible ``elements`` in document order, body first, and implicitly closes unclosed tags."""

    def __init__(self):
        super().__init__()
        self.elements = [_Element("body")]
        self._open = self.elements[:1]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS and self._depths["p"] and not self._open[-1].hidden:
            self._close_from(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)
        parent = self._open[-1]
        element = _Element(tag, parent, hidden=parent.hidden or tag in _INVISIBLE_TAGS)
        self._classify(element, {name: value or "" for name, value in attrs})
        if not element.hidden:
            parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._innermost(_HEADING_TAGS if tag in _HEADING_TAGS else (tag,)):
            self._close_from(depth)

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        if not element.hidden:
            element.children.append(data)
            element.chars += len(data.strip())

    def _classify(self, element: _Element, attributes: dict[str, str]) -> None:
        tag = element.tag
        # Article and table headers are not boilerplate: they contain the title and the column names.
        exempt = (
            {"header"}
            if self._depths["article"] or self._depths["main"] or tag in ("thead", "th")
            else set()
        )
        element.has_landmark = tag in ("main", "h1")
        element.has_article = tag in ("main", "article")
        element.furniture = tag in _BOILERPLATE_TAGS and tag not in exempt
        element.suspect = tag == "form"
        if attributes:
            element.suspect |= bool(
                (_BOILERPLATE_WORDS & self._names(tag, attributes)) - exempt
            )
            element.furniture |= attributes.get("role") in _BOILERPLATE_ROLES
            element.linked = tag == "a" and "href" in attributes
            element.hidden |= "hidden" in attributes or bool(
                _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
            )

    def _names(self, tag: str, attributes: dict[str, str]) -> set[str]:
        """Return keywords from the class, id and ARIA label, ignoring heading ids and syntax highlighting spans."""
        if tag == "span" and (self._depths["code"] or self._depths["pre"]):
            return set()
        id_attr = "" if tag in _HEADING_TAGS else attributes.get("id", "")
        words = _NAME_WORDS_PATTERN.findall(
            _CONTENT_NAMES_PATTERN.sub("", f"{attributes.get('class', '')} {id_attr}")
        )
        return set(map(str.lower, [*words, attributes.get("aria-label", "")]))

    def _innermost(self, tags) -> int:
        return max(
            [self._depths[tag][-1] for tag in tags if self._depths[tag]], default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()


def _compute_text_density(elements: list[_Element]) -> None:
    """Compute each element's character and tag counts, text density and density sum in place."""
    body, *descendants = elements
    own_chars = [element.chars for element in elements]
    for element in reversed(descendants):
        element.parent.chars += element.chars
        element.parent.tags += element.tags + 1
        element.parent.has_landmark |= element.has_landmark
        element.parent.has_article |= element.has_article
    for parent in {
        element.parent for element in descendants if element.heads_comments()
    }:
        _mark_comments(parent.elements())
    content_chars = _count_content_chars(elements, own_chars)
    for element in descendants:
        is_boilerplate = element.suspect and not _wraps_article(
            element, body, content_chars
        )
        element.furniture |= element.parent.furniture or is_boilerplate
        element.linked |= element.parent.linked or element.furniture
    _mark_menus(elements, own_chars)
    for element in reversed(descendants):
        if element.linked:
            element.link_chars, element.link_tags = element.chars, element.tags
        element.parent.link_chars += element.link_chars
        element.parent.link_tags += element.link_tags + element.linked
        element.parent.furniture_chars += (
            element.chars if element.furniture else element.furniture_chars
        )
        element.parent.furniture_tags += (
            element.tags + 1 if element.furniture else element.furniture_tags
        )

    link_share = max(body.link_chars, 1) / max(body.chars, 1)
    for element, chars in zip(elements, own_chars):
        if not element.linked:
            element.density = _density(
                element.chars,
                element.tags,
                element.link_chars,
                element.link_tags,
                link_share,
            )
            if element.furniture_tags:
                element.unfurnished_density = _density_without_boilerplate(
                    element, link_share
                )
            # An element's direct text counts as one additional child.
            element.density_sum = _density(chars, 0, 0, 0, link_share)
            if element.parent:
                element.parent.density_sum += element.density


def _mark_comments(siblings: list[_Element]) -> None:
    """Mark comment sections as boilerplate, from their heading to the next heading of the same or higher level.

    A heading followed directly by ``<p>`` or ``<pre>`` is treated as article content.
    """
    heading = None
    for element, next_sibling in zip_longest(siblings, siblings[1:]):
        if element.tag in _HEADING_TAGS and (
            heading is None or element.tag <= heading.tag
        ):
            precedes_thread = next_sibling is None or next_sibling.tag not in (
                "p",
                "pre",
            )
            heading = element if precedes_thread and element.heads_comments() else None
        element.furniture |= heading is not None


def _mark_menus(elements: list[_Element], own_chars: list[int]) -> None:
    """Mark blocks as menus if they are mostly links or contain only menus and subheadings, regardless of class or id.

    Boilerplate and nested menus are excluded from the enclosing block's counts, so its text is not dropped with them.
    """
    counts_by_element = {
        element: _ContentCounts(chars) for element, chars in zip(elements, own_chars)
    }
    for element in reversed(elements[1:]):
        if element.furniture:
            continue
        counts = counts_by_element[element]
        parent_counts = counts_by_element[element.parent]
        if element.linked:
            counts.link_chars, counts.links = counts.chars, int(
                not element.parent.linked
            )
        if element.tag in _HEADING_TAGS and element.tag != "h1":
            counts.subheading_chars = counts.chars
        link_heavy = (
            counts.links >= MIN_MENU_LINKS
            and counts.link_chars >= MIN_MENU_LINK_SHARE * counts.chars
        )
        element.menu = element.tag in _BLOCK_TAGS and (
            link_heavy or counts.has_menu and counts.chars == counts.subheading_chars
        )
        parent_counts.has_menu |= element.menu or counts.has_menu
        if not element.menu:
            parent_counts.chars += counts.chars
            parent_counts.link_chars += counts.link_chars
            parent_counts.subheading_chars += counts.subheading_chars
            parent_counts.links += counts.links


def _count_content_chars(elements: list[_Element], own_chars: list[int]) -> int:
    """Count the characters outside links, boilerplate and boilerplate candidates."""
    excluded = set()
    for element in elements:
        if (
            element.linked
            or element.furniture
            or element.suspect
            or element.parent in excluded
        ):
            excluded.add(element)
    return sum(
        chars for element, chars in zip(elements, own_chars) if element not in excluded
    )


def _wraps_article(candidate: _Element, body: _Element, content_chars: int) -> bool:
    """Return whether a boilerplate candidate, such as a form or a "sidebar-layout" element, wraps the main content."""
    if candidate.has_landmark:
        return (
            2 * candidate.chars > body.chars
            or candidate.has_article
            and candidate.chars > content_chars
        )
    is_page_form = (
        candidate.tag == "form" and candidate.chars >= MIN_PAGE_FORM_SHARE * body.chars
    )
    return (
        is_page_form
        and sum(
            child.tag in _CONTAINER_TAGS and child.chars > 0
            for child in candidate.elements()
        )
        > 1
    )


def _density(
    chars: int, tags: int, link_chars: int, link_tags: int, page_link_share: float
) -> float:
    if chars == link_chars:
        return 0.0
    tags = max(tags, 1)
    base = math.log(
        chars / (chars - link_chars) * link_chars + page_link_share * chars + math.e
    )
    return (
        chars
        / tags
        * math.log(1 + chars / max(link_chars, 1) * tags / max(link_tags, 1), base)
    )


def _density_without_boilerplate(element: _Element, page_link_share: float) -> float:
    """Compute text density excluding nested boilerplate, which would otherwise penalize content in the same wrapper."""
    chars = element.chars - element.furniture_chars
    tags = element.tags - element.furniture_tags
    link_chars = element.link_chars - element.furniture_chars
    link_tags = element.link_tags - element.furniture_tags
    return _density(chars, tags, link_chars, link_tags, page_link_share)


def _select_content_elements(elements: list[_Element]) -> set[_Element]:
    """Return the elements whose subtrees make up the article."""
    densest: dict[_Element, _Element] = {}
    for element in reversed(elements):
        best = densest.get(element)
        if element.tag in _CONTAINER_TAGS and (
            best is None or element.density_sum > best.density_sum
        ):
            best = densest[element] = element
        if best and best.density_sum >= densest.get(element.parent, best).density_sum:
            densest[element.parent] = best
    core = densest[elements[0]]
    if not core.density_sum:
        return set()
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(element.density for element in path)
    # The core and its ancestors are never menus, no matter how many links surround the article.
    for element in path:
        element.menu = False

    # Keep an enclosing <article> in full, though the content may extend beyond it.
    article = next((element for element in path if element.tag == "article"), core)
    has_title = article.tag == "article" and article.has_landmark
    content = {article}
    for child, parent in pairwise(path[path.index(article) :]):
        siblings = parent.elements()
        for offset, sibling in enumerate(siblings, -siblings.index(child)):
            is_dense = max(sibling.density, sibling.unfurnished_density) >= threshold
            precedes_wrapper = (
                offset < 0 and child.has_landmark and child is not article
            )
            has_heading = (
                sibling.has_landmark
                or sibling.tag in _HEADING_TAGS
                and child is article
            )
            is_title = offset < 0 and has_heading and not has_title
            is_continuation = (
                is_dense
                and not sibling.menu
                and not _is_boilerplate_line(sibling, precedes_wrapper)
            )
            is_section = (
                sibling.tag == child.tag == "section"
                and parent.has_landmark
                and parent.parent is not None
            )
            if offset and (
                is_title
                or is_continuation
                or is_section
                and 2 * sibling.link_chars < sibling.chars
            ):
                content.add(sibling)
    return content


def _is_boilerplate_line(element: _Element, precedes_wrapper: bool) -> bool:
    """Return whether the element is a container with a single line of unlabeled boilerplate.

    Legal notices are detected by their prefix. Taglines have no punctuation and precede the wrapper that contains both
    the headline and the article.
    """
    has_structure = any(
        child.tag in _BLOCK_TAGS or child.tag == "br" or child.tags
        for child in element.elements()
    )
    if has_structure or element.tag not in _CONTAINER_TAGS:
        return False
    line = "".join(
        child if type(child) is str else child.own_text() for child in element.children
    ).strip()
    return bool(
        _LEGAL_NOTICE_PATTERN.match(line)
        or precedes_wrapper
        and _UNPUNCTUATED_PATTERN.fullmatch(line)
    )


def _iter_text_blocks(body: _Element, content: set[_Element]) -> Iterator[str]:
    parts: list[str] = []
    stack: list[tuple[_Element | str | None, bool]] = [(body, False)]
    while stack:
        node, in_content = stack.pop()
        if node is None:
            if block := " ".join("".join(parts).split()):
                yield block
            parts.clear()
        elif type(node) is str:
            parts.append(node if in_content else "")
        else:
            boundary = [(None, False)] if node.tag in _BLOCK_TAGS else []
            is_excluded = node.furniture or in_content and node.menu
            children = (
                [] if is_excluded else [" "] if node.tag == "br" else node.children
            )
            in_content = in_content or node in content
            stack += (
                boundary
                + [(child, in_content) for child in reversed(children)]
                + boundary
            )
