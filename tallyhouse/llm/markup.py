"""Parse HTML into a flat list of tag and text tokens, with boilerplate removed."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape

# Tag categories: inline (no word break), void (no end tag), container and boilerplate.
_INLINE_TAGS = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd mark nobr q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_CONTAINER_TAGS = frozenset("article div dl main ol section table td ul".split())
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav object select svg template".split()
)
# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies share sidebar "
    "social sponsor sponsored subscribe widget".split()
)
# Elements with an optional end tag, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "p": _CONTAINER_TAGS
    | set("aside blockquote footer form h1 h2 h3 h4 h5 h6 header nav p".split()),
    "li": {"li"},
    "td": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(script|style|title|textarea|noscript|iframe)(?=[\s>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/<>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_NAME_PATTERN = re.compile(r"[a-z]+")
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|no|with|tag|category)-\S+")


@dataclass(eq=False)
class Element:
    """An HTML element. ``signature`` identifies similar containers across pages."""

    name: str
    parent: Element | None
    signature: str = ""
    is_landmark: bool = False
    is_furniture: bool = False
    in_link: bool = False

    @property
    def is_block(self) -> bool:
        return self.name not in _INLINE_TAGS


@dataclass(frozen=True)
class Token:
    """A start or end tag of ``element`` or, if ``text`` is set, a text node directly inside it."""

    element: Element
    text: str | None = None

    @property
    def rendered(self) -> str:
        if self.text is not None:
            return self.text
        return " " if self.element.is_block else ""


@dataclass(frozen=True)
class Page:
    """A parsed page: tokens in document order, and elements with parents before children."""

    tokens: list[Token]
    elements: list[Element]


def read_page(html: str) -> Page:
    """Parse any text as HTML in one pass, skipping unmatched end tags and allowing unclosed tags."""
    current = Element("", None)
    tokens = []
    elements = [current]
    open_tag_counts = Counter()
    position = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > position:
            tokens.append(
                Token(current, _decode_entities(html[position : match.start()]))
            )
        position = match.end()
        tag = (match[3] or "").lower()
        if match[2] and open_tag_counts[tag]:
            closed_tag = None
            while closed_tag != tag and not (
                tag in _INLINE_TAGS and current.name not in _INLINE_TAGS
            ):
                tokens.append(Token(current))
                closed_tag, current = current.name, current.parent
                open_tag_counts[closed_tag] -= 1
        elif tag and (not match[2] or tag in ("p", "br")):
            if tag in _IMPLICITLY_CLOSED_BY.get(current.name, ()):
                open_tag_counts[current.name] -= 1
                current = current.parent
            elements.append(_build_element(tag, match[4].lower(), current))
            tokens.append(Token(elements[-1]))
            if not (
                match[2] or tag in _VOID_TAGS or tag == "svg" and match[4].endswith("/")
            ):
                current = elements[-1]
                open_tag_counts[tag] += 1
    tokens.append(Token(current, _decode_entities(html[position:])))
    return _remove_boilerplate(Page(tokens, elements))


def _decode_entities(text: str) -> str:
    # Truncate long numeric character references: int() rejects strings with thousands of digits.
    return unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text)) if "&" in text else text


def _build_element(tag: str, attribute_text: str, parent: Element) -> Element:
    element = Element(tag, parent, in_link=parent.in_link or tag == "a")
    element.is_landmark = tag in ("article", "main")
    element.is_furniture = tag in _BOILERPLATE_TAGS
    if attribute_text and tag not in ("html", "body"):
        attrs = {
            key: "".join(value_groups)
            for key, *value_groups in _ATTRIBUTE_PATTERN.findall(attribute_text)
        }
        labels = " ".join(attrs.get(key, "") for key in ("class", "id", "role"))
        names = _NAME_PATTERN.findall(_LAYOUT_CLASS_PATTERN.sub("", labels))
        is_hidden = "hidden" in attrs or "display:none" in attrs.get(
            "style", ""
        ).replace(" ", "")
        element.is_landmark |= (
            attrs.get("role") == "main" or attrs.get("itemprop") == "articlebody"
        )
        element.is_furniture |= is_hidden or not _BOILERPLATE_NAMES.isdisjoint(names)
        if names and tag in _CONTAINER_TAGS:
            element.signature = ".".join([tag, *names])
    return element


def _remove_boilerplate(page: Page) -> Page:
    wrappers = _find_page_wrappers(page)
    boilerplate = set()
    for element in page.elements:
        if (
            element.parent in boilerplate
            or element.is_furniture
            and element not in wrappers
        ):
            boilerplate.add(element)
    tokens = []
    for token in page.tokens:
        if token.element not in boilerplate:
            tokens.append(token)
        elif token.text is None and token.element.parent not in boilerplate:
            tokens.append(Token(token.element.parent, token.rendered))
    return Page(
        tokens, [element for element in page.elements if element not in boilerplate]
    )


def _find_page_wrappers(page: Page) -> set[Element]:
    """Return non-header elements that contain an ``h1`` or ``main`` and over 75% of the text.

    These can look like boilerplate: a form may wrap the whole page, and a layout container may be
    named after its sidebar.
    """
    text_lengths, main_ancestors = Counter(), set()
    for token in page.tokens:
        if token.text:
            text_lengths[token.element] += len(token.text)
    for element in reversed(page.elements[1:]):
        text_lengths[element.parent] += text_lengths[element]
        if element.name in ("h1", "main") or element in main_ancestors:
            main_ancestors |= {element, element.parent}
    total_length = text_lengths[page.elements[0]]
    return {
        e
        for e in main_ancestors
        if e.name != "header" and 4 * text_lengths[e] > 3 * total_length
    }
