"""Parse HTML into a tree of visible elements, inferring omitted tags."""

from __future__ import annotations

import html
import re
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

# Element categories, as defined by the HTML standard.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
HIDDEN_TAGS = frozenset(
    "audio canvas datalist iframe noembed noframes noscript rp script style template title video".split()
)
HIDDEN_FOREIGN_TAGS = frozenset(
    "annotation annotation-xml defs desc metadata symbol".split()
)
PREFORMATTED_TAGS = frozenset("pre textarea xmp".split())
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
LIST_TAGS = frozenset("dir menu ol ul".split())
CELL_TAGS = frozenset("td th".split())
ROW_GROUP_TAGS = frozenset("tbody tfoot thead".split())
TABLE_PART_TAGS = CELL_TAGS | ROW_GROUP_TAGS | {"caption", "colgroup", "tr"}
FOREIGN_TAGS = frozenset("math svg".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | LIST_TAGS
    | frozenset(
        "address article aside blockquote center dd details dialog div dl dt fieldset figcaption figure"
        " footer form header hgroup hr legend li main nav p pre search section summary table xmp".split()
    )
)

# Scope boundaries: a tag inside one of these cannot close an element opened outside it.
SCOPE_TAGS = CELL_TAGS | {"button", "caption", "object", "table", "template"}

# Maps a start tag to the elements it implicitly closes and the boundaries that stop the search.
IMPLIED_END_TAGS = {
    "li": ({"li"}, SCOPE_TAGS | LIST_TAGS),
    "option": ({"option"}, SCOPE_TAGS | {"select"}),
    "optgroup": ({"option", "optgroup"}, SCOPE_TAGS | {"select"}),
    "a": ({"a"}, SCOPE_TAGS | BLOCK_TAGS),
    "tr": (TABLE_PART_TAGS - ROW_GROUP_TAGS, {"table", "template"}),
    **dict.fromkeys(("dd", "dt"), ({"dd", "dt"}, SCOPE_TAGS | {"dl"})),
    **dict.fromkeys(("rp", "rt"), ({"rp", "rt"}, SCOPE_TAGS | {"ruby"})),
    **dict.fromkeys(
        CELL_TAGS, (TABLE_PART_TAGS - ROW_GROUP_TAGS - {"tr"}, {"table", "template"})
    ),
    **dict.fromkeys(
        ROW_GROUP_TAGS | {"caption"}, (TABLE_PART_TAGS, {"table", "template"})
    ),
}

# Matches a tag, comment or declaration. Each may run to the end of input, which avoids rescanning.
MARKUP_PATTERN = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"?|'[^']*'?)?)*)>?"""
    r"|<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?/][^>]*>?",
    re.DOTALL | re.ASCII,
)
ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|(\S*)))?""", re.ASCII
)
ZERO_OPACITY_PATTERN = re.compile(r"(?:0+(?:\.0*)?|\.0+)%?")
OVERLONG_CHARREF_PATTERN = re.compile(r"&#\d{100,};?")

# How the CSS ``visibility`` and ``white-space`` values affect text rendering.
VISIBILITY_VALUES = {"visible": True, "hidden": False, "collapse": False}
COLLAPSED = "normal"
LINES_KEPT = "pre-line"
PRESERVED = "pre"
WHITESPACE_MODES = {
    **dict.fromkeys(("normal", "nowrap"), COLLAPSED),
    "pre-line": LINES_KEPT,
    **dict.fromkeys(("pre", "pre-wrap", "break-spaces"), PRESERVED),
}


class Element(NamedTuple):
    tag: str
    attributes: dict[str, str]
    children: list[Element | str]
    shows_text: bool = True
    spacing: str = COLLAPSED


class Page(NamedTuple):
    """A page's visible content and its declared language, if any."""

    root: Element
    language: str | None


def parse_html(source: str) -> Page:
    """Parse any string as HTML in linear time."""
    builder, position = _TreeBuilder(), 0
    while match := MARKUP_PATTERN.search(source, position):
        builder.add_text(source[position : match.start()])
        position, (closing_slash, name, raw_attributes) = match.end(), match.groups()
        tag = (name or "").lower()
        if closing_slash:
            builder.end(tag)
        elif tag:
            builder.start(tag, _parse_attributes(raw_attributes))
            if raw_attributes.endswith("/") and builder.innermost(FOREIGN_TAGS):
                builder.end(tag)
            elif tag in RAW_TEXT_TAGS:
                end_match = re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE).search(
                    source, position
                )
                builder.add_text(source[position : end_match.start()])
                position = end_match.start()
    builder.add_text(source[position:])
    return Page(builder.root, builder.language)


class _TreeBuilder:
    """Builds the tree from a stack of open elements, excluding those that are not displayed."""

    def __init__(self) -> None:
        self.root = Element("body", {}, [])
        self.language = None
        self._open = [self.root]
        self._depths: dict[str, list[int]] = defaultdict(list)

    def add_text(self, text: str) -> None:
        if text and self._open[-1].shows_text:
            self._open[-1].children.append(_unescape_entities(text))

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("html", "head", "body", "meta"):
            # These are implied by the root. Valid children of <head> are already invisible.
            self.language = self.language or _get_declared_language(tag, attributes)
            return
        if tag in IMPLIED_END_TAGS:
            while self._close(*IMPLIED_END_TAGS[tag]):
                pass
        if tag in BLOCK_TAGS:
            self._close({"p"}, SCOPE_TAGS)
        if tag in HEADING_TAGS and self._open[-1].tag in HEADING_TAGS:
            self._close(HEADING_TAGS, ())
        if tag in CELL_TAGS and self.innermost({"tr"}) < self.innermost({"table"}):
            self.start("tr", {})

        parent = self._open[-1]
        style = _parse_inline_style(attributes)
        displayed = self._is_displayed(tag, attributes, style)
        # Unlike display, visibility is inherited and can be overridden by descendants.
        shows_text = displayed and VISIBILITY_VALUES.get(
            style.get("visibility"), parent.shows_text
        )
        default_mode = (
            PRESERVED
            if tag in PREFORMATTED_TAGS
            else COLLAPSED if tag in CELL_TAGS else parent.spacing
        )
        whitespace_mode = WHITESPACE_MODES.get(style.get("white-space"), default_mode)
        element = Element(tag, attributes, [], shows_text, whitespace_mode)
        if displayed:
            parent.children.append(element)
        if tag not in VOID_TAGS:
            self._depths[tag].append(len(self._open))
            self._open.append(element)

    def end(self, tag: str) -> None:
        if tag == self._open[-1].tag:
            self._close({tag}, ())
        elif tag == "table":
            self._close({tag}, {"template"})
        elif tag in TABLE_PART_TAGS:
            self._close({tag}, {"table", "template"})
        elif tag in HEADING_TAGS:
            self._close(HEADING_TAGS, SCOPE_TAGS)
        elif not self._close({tag}, self._end_limits(tag)) and tag in ("br", "p"):
            self._open[-1].children.append(Element(tag, {}, []))

    def innermost(self, tags: Iterable[str]) -> int:
        """Return the depth of the innermost open element in ``tags``, or 0 if there is none."""
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _is_displayed(
        self, tag: str, attributes: dict[str, str], style: dict[str, str]
    ) -> bool:
        if (
            tag in HIDDEN_TAGS
            or tag in HIDDEN_FOREIGN_TAGS
            and self.innermost(FOREIGN_TAGS)
        ):
            return False
        if "opacity" in style and ZERO_OPACITY_PATTERN.fullmatch(style["opacity"]):
            return False
        if style.get("display"):
            return style["display"] != "none"
        return "hidden" not in attributes and (tag != "dialog" or "open" in attributes)

    def _end_limits(self, tag: str) -> frozenset[str]:
        """Return the scope boundaries that an end tag cannot cross.

        A block stays open after an enclosing inline element ends, as in ``<b><p>one</b> two``.
        If that element hides its content, the block is closed too, so later text is not lost.
        """
        if tag in BLOCK_TAGS or tag in SCOPE_TAGS:
            return SCOPE_TAGS | LIST_TAGS if tag == "li" else SCOPE_TAGS - {tag}
        depth = self.innermost({tag})
        hides_content = (
            not self._open[depth].shows_text and self._open[depth - 1].shows_text
        )
        return SCOPE_TAGS if hides_content else SCOPE_TAGS | BLOCK_TAGS

    def _close(self, tags: Iterable[str], boundary_tags: Iterable[str]) -> bool:
        """Close the innermost open element in ``tags`` along with its open descendants.

        Returns False and closes nothing if there is no match or a boundary tag is open inside it.
        """
        depth = self.innermost(tags)
        if not depth or depth < self.innermost(boundary_tags):
            return False
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()
        return True


def _parse_attributes(source: str) -> dict[str, str]:
    """Parse a tag's attributes, keeping the first value for duplicate names."""
    matches = reversed(ATTRIBUTE_PATTERN.findall(source))
    return {
        name.lower(): _unescape_entities("".join(values)) for name, *values in matches
    }


def _parse_inline_style(attributes: dict[str, str]) -> dict[str, str]:
    """Parse inline CSS into a dict. ``!important`` values take precedence, then later values."""
    if "style" not in attributes:
        return {}
    declarations = sorted(
        attributes["style"].lower().split(";"), key=lambda text: "!" in text
    )
    parts = (text.partition("!")[0].partition(":") for text in declarations)
    return {name.strip(): value.strip() for name, _, value in parts}


def _get_declared_language(tag: str, attributes: dict[str, str]) -> str | None:
    if tag != "meta":
        return attributes.get("lang") or attributes.get("xml:lang")
    is_content_language = attributes.get("http-equiv", "").lower() == "content-language"
    return attributes.get("content") if is_content_language else None


def _unescape_entities(text: str) -> str:
    return (
        html.unescape(OVERLONG_CHARREF_PATTERN.sub("�", text)) if "&" in text else text
    )
