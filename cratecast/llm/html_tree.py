"""Lenient HTML parser that extracts a page's text blocks and hashes each element's subtree."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass, field
from html import unescape

from xxhash import xxh3_64_intdigest

MARKUP_PATTERN = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|iframe|template)(?=[\s/>]) (?:[^>]*/>|.*?(?:</\1\s*>|\Z))
           | (/?[a-z][^\s/>]*+ (?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+) >?
           | [!?][^>]*+>? )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
TAG_PARTS_PATTERN = re.compile(r"(/?)([^\s/>]+)(.*)", re.DOTALL)
NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""(?:^|\s)(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
HIDDEN_ATTRIBUTE_PATTERN = re.compile(
    r"""^(?:[^"']|"[^"]*"|'[^']*')*?\shidden(?![\w-])|aria-hidden=["']?true|display:\s*none"""
)
NAME_WORD_PATTERN = re.compile("[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
CHAR_REFERENCE_PATTERN = re.compile(
    r"&(#[0-9]+;?|#[xX][0-9a-fA-F]+;?|[^\t\n\f <&#;]{1,32};?)"
)
# Python rejects very long integer strings. Eight significant digits already exceed the Unicode range.
LONG_CHAR_REFERENCE_PATTERN = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML inline elements and void elements (those with no content).
INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i img ins kbd mark nobr q ruby s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Maps a start tag to the elements with optional end tags that it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}

# Tags and class, id or role keywords that indicate boilerplate around the main content.
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form menu nav object select svg video".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising alert aside banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog discussion foot footer gdpr masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup promo recommended related replies reply "
    "search share sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
PLAIN, FURNITURE, HEADER, MAIN, ARTICLE = range(5)
# Parser actions: how a tag affects the stack of open elements.
CLOSES, OPENS_ELEMENT, OPENS_INLINE, BREAKS, PASSES = range(5)

# Limits for the per-process tag and character reference caches: maximum entries and maximum key length.
REMEMBERED_PIECES, REMEMBERED_CHARS = 20_000, 200


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the page's `blocks[first:end]`. Identical subtrees have the same `digest`."""

    tag: str
    attributes: str
    kind: int
    parent: Element | None
    first: int
    content: list[str]
    end: int = 0
    links: int = 0
    digest: int = 0


@dataclass(slots=True)
class Page:
    """A parsed page: text `blocks` with their `owners` and `link_chars`, and non-empty `elements` in post-order."""

    blocks: list[str] = field(default_factory=list)
    owners: list[Element] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


class _ParseCache(dict):
    """Bounded cache of parsed markup fragments. Sites repeat the same fragments, so this avoids reparsing them."""

    def __init__(self, parser: Callable[[str], object]) -> None:
        self.read = parser

    def __missing__(self, source: str) -> object:
        parsed = self.read(source)
        if len(self) >= REMEMBERED_PIECES:
            self.clear()
        if len(source) <= REMEMBERED_CHARS:
            self[source] = parsed
        return parsed


def parse_page(html: str) -> Page:
    """Parse any string as HTML in linear time, dropping scripts, styles and comments and inferring missing end tags."""
    page, current = Page(), Element("", "", PLAIN, None, 0, [""])
    blocks, owners, link_chars, elements = (
        page.blocks,
        page.owners,
        page.link_chars,
        page.elements,
    )
    # Inline tags are pushed without an element, only so that their end tags can be matched.
    stack: list[tuple[str, Element | None]] = [("", current)]
    open_counts, text_buffer, link_lengths = defaultdict(int, {"": 1}), [], []

    def flush_block() -> None:
        text = "".join(text_buffer).strip()
        text_buffer.clear()
        # The ASCII space is the only printable whitespace character.
        if "  " in text or not text.isprintable():
            text = " ".join(text.split())
        if text:
            blocks.append(text)
            owners.append(current)
            link_chars.append(min(sum(link_lengths), len(text)) if link_lengths else 0)
            current.content.append(text)
            current.links += len(link_lengths)
        link_lengths.clear()

    def close_tag(tag: str) -> None:
        nonlocal current
        popped_tag = None
        while popped_tag != tag:
            popped_tag, element = stack.pop()
            open_counts[popped_tag] -= 1
            if element is None:
                continue
            if text_buffer:
                flush_block()
            element.end, current = len(blocks), element.parent
            if element.end > element.first:
                # Exclude attributes from the hash because site templates vary them from page to page.
                element.digest = (
                    xxh3_64_intdigest("\n".join(element.content).encode()) >> 1
                )
                elements.append(element)
                if current is not None:
                    current.content.append(f"\t{element.digest}")
                    current.links += element.links

    parts = MARKUP_PATTERN.split(html)
    text_buffer.append(_unescape_text(parts[0].removeprefix("\ufeff")))
    for source, text in zip(parts[2::3], parts[3::3], strict=True):
        if source:
            action, tag, attributes, kind, implicitly_closed_tags = _tags[source]
            if action == CLOSES:
                if open_counts[tag]:
                    close_tag(tag)
                elif tag not in INLINE_TAGS:
                    flush_block()
            elif action == OPENS_ELEMENT:
                if text_buffer:
                    flush_block()
                if current.tag in implicitly_closed_tags:
                    close_tag(current.tag)
                current = Element(tag, attributes, kind, current, len(blocks), [tag])
                stack.append((tag, current))
                open_counts[tag] += 1
            elif action == OPENS_INLINE:
                stack.append((tag, None))
                open_counts[tag] += 1
            elif action == BREAKS:
                flush_block()
        if text:
            text_buffer.append(_unescape_text(text) if "&" in text else text)
            if open_counts["a"]:
                link_lengths.append(len(text_buffer[-1]))
    close_tag("")
    return page


def _unescape_text(text: str) -> str:
    parts = CHAR_REFERENCE_PATTERN.split(text)
    parts[1::2] = [_references[source] for source in parts[1::2]]
    return "".join(parts)


def _decode_char_reference(source: str) -> str:
    return unescape(LONG_CHAR_REFERENCE_PATTERN.sub(r"&#\1", f"&{source}"))


def _parse_tag(source: str) -> tuple[int, str, str, int, tuple[str, ...]]:
    """Return a tag's parser action, name, attributes and kind, and the tags it implicitly closes."""
    closing_slash, tag, attributes = TAG_PARTS_PATTERN.match(source).groups()
    tag = tag.lower()
    kind = _kind(tag, attributes)
    has_content = tag not in VOID_TAGS and not attributes.endswith((" /", '"/'))
    if closing_slash:
        action = CLOSES
    elif has_content:
        action = OPENS_INLINE if tag in INLINE_TAGS and kind == PLAIN else OPENS_ELEMENT
    else:
        action = PASSES if tag in INLINE_TAGS else BREAKS
    return (
        action,
        tag,
        attributes,
        kind,
        () if tag in INLINE_TAGS else ("p", *IMPLICITLY_CLOSED_BY.get(tag, ())),
    )


def _kind(tag: str, attributes: str) -> int:
    """Classify an element by its own tag and attributes. Boilerplate and hidden elements are `FURNITURE`."""
    attribute_values = (
        " ".join(NAMING_ATTRIBUTE_PATTERN.findall(attributes))
        if attributes and tag not in ("html", "body", "main")
        else ""
    )
    words = (
        set(map(str.lower, NAME_WORD_PATTERN.findall(attribute_values)))
        if attribute_values
        else set()
    )
    is_hidden = (
        "hidden" in attributes or "display:" in attributes
    ) and HIDDEN_ATTRIBUTE_PATTERN.search(attributes)
    if tag in BOILERPLATE_TAGS or words & BOILERPLATE_KEYWORDS or is_hidden:
        return FURNITURE
    if tag == "header" or "header" in words:
        return HEADER
    if tag == "article":
        return ARTICLE
    return MAIN if tag == "main" or "articleBody" in attribute_values else PLAIN


_tags, _references = _ParseCache(_parse_tag), _ParseCache(_decode_char_reference)
