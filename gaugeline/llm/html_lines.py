"""Extract the visible text lines of an HTML page, each with its enclosing element."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Elements that contain prose, and all block elements, which start and end a line.
PROSE_TAGS = frozenset(
    "blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 li ol p pre section table "
    "tbody td tfoot th thead tr ul".split()
)
BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside body br center details dialog div fieldset footer form header hr html "
    "main menu nav summary".split()
)
# Elements without an end tag.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to <p>.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, and keywords in a class, id or role, that identify boilerplate around the main content.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header menu nav select svg".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav "
    "navbar navigation newsletter notice pagination popup promo related replies reply share "
    "sidebar social sponsor sponsored subscribe widget".split()
)

_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style|title|textarea|noscript|template|iframe)[\s>].*?(?:</\1\s*>|\Z)
           | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*"|'[^']*'|\S*))?""")
# Names such as "has-sidebar" describe the page's layout, not the element.
_LAYOUT_NAME = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
# Decimal character references with more digits than any code point needs.
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's lines from ``first`` to ``stop`` (exclusive).

    ``furniture`` holds the boilerplate markers of this element and its ancestors. ``block`` is the
    nearest block-level ancestor of an inline element.
    """

    tag: str
    names: str = ""
    parent: "Element | None" = None
    block: "Element | None" = None
    article: "Element | None" = None
    furniture: frozenset[str] = frozenset()
    linked: bool = False
    first: int = 0
    stop: int = 2**62


class Line(NamedTuple):
    """A text line. ``mostly_links`` distinguishes menu entries from prose containing a link."""

    text: str
    element: Element
    mostly_links: bool


def _open_element(
    tag: str, attributes: str, parent: Element, first_line: int
) -> Element:
    class_names, markers = "", parent.furniture
    if attributes:
        attrs = {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(attributes.lower())
        }
        class_names = attrs.get("class", "")
        hints = _LAYOUT_NAME.sub(
            "", f"{class_names} {attrs.get('id', '')} {attrs.get('role', '')}"
        )
        markers |= BOILERPLATE_WORDS.intersection(re.findall("[a-z]+", hints))
        if "hidden" in attrs or "display:none" in attrs.get("style", "").replace(
            " ", ""
        ):
            markers |= {"hidden"}
    # Treat a nested <article> as a comment on the outer article.
    if tag in BOILERPLATE_TAGS or tag == "article" and parent.article:
        markers |= {tag}
    if tag in ("html", "body", "main") or tag == "article" and markers == {"form"}:
        markers = frozenset()
    elif parent.article and markers:
        markers -= {"header"} - parent.article.furniture

    block = None if tag in BLOCK_TAGS else parent.block or parent
    in_link = tag == "a" or parent.linked
    element = Element(
        tag, class_names, parent, block, parent.article, markers, in_link, first_line
    )
    if tag == "article":
        element.article = element
    return element


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    return unescape(
        _LONG_REFERENCE.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


def extract_lines(html: str) -> list[Line]:
    """Return the non-empty lines in page order, with entities decoded and whitespace collapsed.

    Scripts, styles, comments and the title are skipped. Any input is parsed in linear time: missing
    end tags are implied, unmatched end tags are ignored, and truncated tags are dropped.
    """
    lines: list[Line] = []
    fragments: list[tuple[str, bool]] = []
    current, open_tags = Element(""), Counter()

    def add_text(text: str) -> None:
        if text and (not current.furniture or (current.block or current).furniture):
            fragments.append((_decode_entities(text), current.linked))

    def flush_line() -> None:
        if fragments and (
            text := " ".join("".join(fragment for fragment, _ in fragments).split())
        ):
            link_chars = sum(
                len(fragment.strip()) for fragment, in_link in fragments if in_link
            )
            lines.append(
                Line(text, current.block or current, link_chars > 0.6 * len(text))
            )
        fragments.clear()

    def close_element(tag: str) -> None:
        nonlocal current
        closed_tag = None
        while open_tags[tag] and closed_tag != tag:
            if not current.block:
                flush_line()
            closed_tag, current.stop = current.tag, len(lines)
            open_tags[closed_tag] -= 1
            current = current.parent

    position = 0
    for markup in _MARKUP.finditer(html):
        add_text(html[position : markup.start()])
        position = markup.end()
        _, closing_slash, tag, attributes = markup.groups()
        if not tag:
            continue
        if (tag := tag.lower()) in BLOCK_TAGS:
            flush_line()
        if closing_slash:
            close_element(tag)
        elif tag not in VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            if tag in BLOCK_TAGS:
                close_element("p")
            while (enclosing := current.block or current).tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                close_element(enclosing.tag)
            current = _open_element(tag, attributes, current, len(lines))
            open_tags[tag] += 1
    add_text(html[position:])
    flush_line()
    return lines
