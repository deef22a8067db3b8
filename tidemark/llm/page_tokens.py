"""Tokenize a web page into a flat sequence of tags and text runs, each annotated with its context.

The scanner runs in linear time and tolerates malformed HTML: unclosed elements close with their parent, unmatched end
tags are ignored, and a truncated comment, script or tag extends to the end of the page.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

# HTML element categories: block elements, void elements and elements with no readable text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body br button caption center dd details dialog div dl dt fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hr legend li main menu nav ol option p pre section select summary "
    "table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "iframe noscript script style template textarea title".split()
)

# Boilerplate indicators: tag names, and keywords in a class, id or role attribute.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup promo "
    "related share sidebar sponsor sponsored subscribe".split()
)

# Values of Token.place: in boilerplate, inside or outside the marked content, or on a page with no marked content.
IN_FURNITURE = "furniture"
INSIDE = "inside"
OUTSIDE = "outside"
UNMARKED = "unmarked"
TAG = "tag"
WORDS = "words"
LINKED_WORDS = "linked words"

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>?|<(/?)([A-Za-z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)>?""",
    re.S,
)
_NAMING_ATTRIBUTE_PATTERN = re.compile(
    r"""\s(?:class|id|role)\s*+=\s*+("[^"]*+"|'[^']*+'|\S++)""", re.I
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")
_STATE_PREFIXES = ("has", "with", "no", "is", "tag", "category")


class Token(NamedTuple):
    """A tag or a text run.

    ``element`` is the tag name, or the text's enclosing block. A tag that separates words has a space as its ``text``.
    """

    kind: str
    element: str
    place: str
    text: str
    size: int


class _ElementContext(NamedTuple):
    name: str = ""
    block: str = "body"
    linked: bool = False
    furniture: bool = False
    in_main: bool = False
    in_article: bool = False


def tokenize_page(html: str | None) -> list[Token]:
    """Tokenize a full page. Content is marked by ``article`` elements that contain words, falling back to ``main``."""
    raw_tokens = list(_scan(html or ""))
    text_contexts = [
        context
        for kind, _, context, _, size in raw_tokens
        if kind != TAG and size and not context.furniture
    ]
    has_article = any(c.in_article for c in text_contexts)
    has_main = any(c.in_main for c in text_contexts)

    def classify_place(context: _ElementContext) -> str:
        if context.furniture:
            return IN_FURNITURE
        if not (has_article or has_main):
            return UNMARKED
        return (
            INSIDE
            if (context.in_article if has_article else context.in_main)
            else OUTSIDE
        )

    return [
        Token(kind, element, classify_place(context), text, size)
        for kind, element, context, text, size in raw_tokens
    ]


def _scan(html: str) -> Iterator[tuple[str, str, _ElementContext, str, int]]:
    """Yield raw tokens. Tags nested in boilerplate are skipped, so a long menu inside an article cannot split it."""
    stack = [_ElementContext()]
    open_elements = Counter()
    pos = 0
    while pos < len(html):
        markup = _MARKUP_PATTERN.search(html, pos)
        context = stack[-1]
        if text := _decode_char_refs(
            html[pos : markup.start() if markup else len(html)]
        ):
            yield (
                LINKED_WORDS if context.linked else WORDS
            ), context.block, context, text, len(text.split())
        pos = markup.end() if markup else len(html)
        if not markup or not markup[2]:
            continue
        closing = markup[1]
        name = markup[2].lower()
        attributes = markup[3]
        if closing and open_elements[name]:
            while (context := stack.pop()).name != name:
                open_elements[context.name] -= 1
            open_elements[name] -= 1
        parent = stack[-1]
        if not closing and name in NON_TEXT_TAGS and not attributes.endswith("/"):
            end_tag = re.compile(rf"</{name}\b", re.I).search(html, pos)
            pos = end_tag.start() if end_tag else len(html)
        elif (
            not closing
            and name not in VOID_TAGS
            and not attributes.endswith(('"/', "'/", " /"))
        ):
            stack.append(context := _build_child_context(context, name, attributes))
            open_elements[name] += 1
        if not parent.furniture:
            element = name if name in BLOCK_TAGS or name == "a" else "inline"
            yield TAG, element, parent if context.furniture else context, " " * (
                name in BLOCK_TAGS
            ), 1


def _decode_char_refs(text: str) -> str:
    """Decode character references. Long numeric ones are truncated first to stay within Python's int digit limit."""
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], text)
        if "&#" in text
        else text
    )


def _build_child_context(
    parent: _ElementContext, name: str, attributes: str
) -> _ElementContext:
    """Build a child's context. ``main`` is content even if a form or boilerplate-named container wraps the page."""
    has_boilerplate_attr = name not in ("html", "body") and _has_boilerplate_name(
        attributes
    )
    return _ElementContext(
        name,
        name if name in BLOCK_TAGS else parent.block,
        parent.linked or name == "a",
        name != "main"
        and (parent.furniture or name in BOILERPLATE_TAGS or has_boilerplate_attr),
        parent.in_main or name == "main",
        parent.in_article or name == "article",
    )


def _has_boilerplate_name(attributes: str) -> bool:
    """Check class, id and role values for boilerplate keywords, ignoring state modifiers such as ``has-sidebar``."""
    names = (
        name
        for value in _NAMING_ATTRIBUTE_PATTERN.findall(attributes)
        for name in value.strip("\"'").lower().split()
    )
    split_names = (re.split(r"[^a-z]+", name) for name in names)
    return any(
        words[0] not in _STATE_PREFIXES and not BOILERPLATE_NAMES.isdisjoint(words)
        for words in split_names
    )
