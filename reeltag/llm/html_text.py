"""Extract the visible text of web pages, laid out as in a text browser."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate, chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from reeltag.llm.batches import map_column_in_arrow
from reeltag.llm.documents import text_bytes, select_texts
from reeltag.llm.html_tree import (
    BLOCK_TAGS,
    CELL_TAGS,
    COLLAPSED,
    HEADING_TAGS,
    LIST_TAGS,
    PREFORMATTED_TAGS,
    PRESERVED,
    ROW_GROUP_TAGS,
    TABLE_PART_TAGS,
    Element,
    parse_html,
)

# Blocks surrounded by blank lines, and elements rendered on their own lines.
MARGIN_TAGS = HEADING_TAGS | {
    "blockquote",
    "dl",
    "figure",
    "hr",
    "p",
    "pre",
    "table",
    "xmp",
}
LINE_BREAKING_TAGS = BLOCK_TAGS | TABLE_PART_TAGS | {"option", "textarea"}
INDENTED_TAGS = frozenset({"blockquote", "dd"})

# Cap padding so that pathological markup cannot inflate the output. Text is never truncated.
MAX_INDENT = 40
MAX_COLUMN_WIDTH = 60
MAX_TABLE_WIDTH = 600
MAX_COLSPAN = 100

# Tables nested beyond this depth are rendered as plain blocks.
MAX_TABLE_DEPTH = 8

# The table header is rendered first and the footer last, regardless of source order.
ROW_GROUP_ORDER = ("thead", "tbody", "tfoot")

ROMAN_NUMERALS = {
    1000: "m",
    900: "cm",
    500: "d",
    400: "cd",
    100: "c",
    90: "xc",
    50: "l",
    40: "xl",
    10: "x",
    9: "ix",
    5: "v",
    4: "iv",
    1: "i",
}

COLUMN_GAP = 2
WHITESPACE_PATTERN = re.compile(r"[ \t\n\r\f]{2,}|[\t\n\r\f]")
NEWLINE_PATTERN = re.compile(r"\r\n?|\n")


def extract_text(
    pages: DataFrame, passthrough_cols: tuple[str, ...] = ("page_id",)
) -> DataFrame:
    """Render each page's ``html`` as plain text, without a shuffle.

    Returns ``passthrough_cols``, the visible ``text`` and a nullable ``declared_language``.
    Paragraphs and headings are separated by blank lines, list items get markers and indentation,
    and table cells are aligned in columns. Content that browsers do not display is omitted: the
    head, scripts, comments, and elements hidden by an attribute or inline style. Stylesheets are
    not applied. Collapsed ``details`` elements are kept, since a reader can expand them.

    Null or empty pages produce empty text. Pages of any length and depth are rendered in full, and
    malformed markup never raises. Null ids and duplicate rows pass through, other columns are
    ignored, and empty input produces an empty result.
    """

    def extract_batch(sources: pa.BinaryArray) -> list[tuple]:
        parsed = (
            parse_html(source.decode("utf-8-sig", "replace"))
            for source in sources.to_pylist()
        )
        return list(zip(*((render(page.root), page.language) for page in parsed)))

    df = select_texts(
        pages.select(*passthrough_cols, pages["html"].alias("text")), *passthrough_cols
    )
    schema = "text string, declared_language string"
    return map_column_in_arrow(
        df.withColumn("text", text_bytes()), "text", extract_batch, schema
    )


def render(root: Element) -> str:
    """Render an element tree as text, using a stack of generators to avoid recursion."""
    flow = _TextFlow()
    stack = [_render_element(root, _RenderContext(flow))]
    while stack:
        if child := next(stack[-1], None):
            stack.append(_render_element(*child))
        else:
            stack.pop()
    return "\n".join(flow.finish())


class _TextFlow:
    """Line buffer that collapses adjacent margins and whitespace."""

    def __init__(self) -> None:
        self.indent, self.marker = 0, ""
        self._lines: list[str] = []
        self._pieces: list[str] = []
        self._empty_lines = 0

    def write(self, text: str, whitespace_mode: str) -> None:
        append = (
            self._append if whitespace_mode == PRESERVED else self._append_collapsed
        )
        first, *rest = (
            [text] if whitespace_mode == COLLAPSED else NEWLINE_PATTERN.split(text)
        )
        append(first)
        for line in rest:
            self.break_line()
            append(line)

    def break_line(self) -> None:
        self._empty_lines += not self._pieces
        self.end_block(0)

    def end_block(self, margin: int) -> None:
        if self._pieces:
            self._lines.append("".join(self._pieces).rstrip(" "))
            self._pieces = []
        self._empty_lines = max(self._empty_lines, margin)

    def finish(self) -> list[str]:
        self.end_block(0)
        return self._lines

    def _append_collapsed(self, text: str) -> None:
        text = WHITESPACE_PATTERN.sub(" ", text)
        after_space = not self._pieces or self._pieces[-1].endswith(" ")
        self._append(text.removeprefix(" ") if after_space else text)

    def _append(self, text: str) -> None:
        if not text:
            return
        if not self._pieces:
            self._lines += [""] * (self._empty_lines if self._lines else 0)
            self._pieces = [self.marker.rjust(min(self.indent, MAX_INDENT))]
            self._empty_lines, self.marker = 0, ""
        self._pieces.append(text)


class _Cell(NamedTuple):
    lines: list[str]
    colspan: int
    rowspan: int


class _RowGroup(NamedTuple):
    tag: str
    rows: list[list[_Cell]]


@dataclass
class _ListState:
    """List numbering state: the next item number (None if unordered), step and numeral style."""

    number: int | None = None
    step: int = 1
    numerals: str = "1"


class _RenderContext(NamedTuple):
    flow: _TextFlow
    listing: _ListState | None = None
    table: list[_RowGroup] | None = None
    table_depth: int = 0


RenderSteps = Iterator[tuple[Element, _RenderContext]]


def _render_element(element: Element, context: _RenderContext) -> RenderSteps:
    """Write an element to the flow, yielding its child elements for rendering in document order."""
    tag, flow = element.tag, context.flow
    if tag == "br":
        flow.break_line()
    elif tag not in LINE_BREAKING_TAGS:
        yield from _render_children(element, context)
    else:
        margin = int(tag in MARGIN_TAGS or tag in LIST_TAGS and not context.listing)
        flow.end_block(margin)
        yield from _render_block(element, context)
        flow.end_block(margin)


def _render_children(element: Element, context: _RenderContext) -> RenderSteps:
    for child in element.children:
        if isinstance(child, str):
            context.flow.write(child, element.spacing)
        else:
            yield child, context


def _render_block(element: Element, context: _RenderContext) -> RenderSteps:
    tag = element.tag
    flow = context.flow
    table = context.table
    if tag in LIST_TAGS:
        yield from _render_children(
            element, context._replace(listing=_init_list_state(element))
        )
    elif tag == "li" or tag in INDENTED_TAGS:
        marker = _next_list_marker(element, context.listing) if tag == "li" else "  "
        flow.indent, flow.marker = (
            flow.indent + len(marker),
            (flow.marker + marker)[-MAX_INDENT:],
        )
        yield from _render_children(element, context)
        flow.indent, flow.marker = flow.indent - len(marker), flow.marker.removesuffix(
            marker
        )
    elif tag == "table" and context.table_depth < MAX_TABLE_DEPTH:
        table = [_RowGroup("tbody", [])]
        yield from _render_children(element, context._replace(table=table))
        flow.end_block(0)
        flow.write("\n".join(_format_table(table)), PRESERVED)
    elif tag in ROW_GROUP_TAGS and table:
        table.append(_RowGroup(tag, []))
        yield from _render_children(element, context)
        table.append(_RowGroup("tbody", []))
    elif tag == "tr" and table:
        table[-1].rows.append([])
        yield from _render_children(element, context)
    elif tag in CELL_TAGS and table:
        cell_flow = _TextFlow()
        yield from _render_children(
            element, _RenderContext(cell_flow, table_depth=context.table_depth + 1)
        )
        colspan = min(max(_get_int_attribute(element, "colspan", 1), 1), MAX_COLSPAN)
        table[-1].rows[-1].append(
            _Cell(
                cell_flow.finish(), colspan, _get_int_attribute(element, "rowspan", 1)
            )
        )
    elif tag in PREFORMATTED_TAGS:
        yield from _render_children(_strip_leading_newline(element), context)
    else:
        yield from _render_children(element, context)


def _init_list_state(element: Element) -> _ListState:
    if element.tag != "ol":
        return _ListState()
    start, step = 1, 1
    if "reversed" in element.attributes:
        tags = [child.tag for child in element.children if isinstance(child, Element)]
        start, step = tags.count("li"), -1
    return _ListState(
        _get_int_attribute(element, "start", start),
        step,
        element.attributes.get("type", "1"),
    )


def _next_list_marker(item: Element, list_state: _ListState | None) -> str:
    if not list_state or list_state.number is None:
        return "* "
    number = _get_int_attribute(item, "value", list_state.number)
    list_state.number = number + list_state.step
    return f"{_format_numeral(number, list_state.numerals)}. "


def _format_numeral(number: int, style: str) -> str:
    """Format a number as letters (``a``, ``A``), Roman numerals (``i``, ``I``) or else digits."""
    text, remaining = "", number
    if style in ("a", "A"):
        while remaining > 0:
            remaining, letter_index = divmod(remaining - 1, 26)
            text = chr(ord("a") + letter_index) + text
    elif style in ("i", "I") and 0 < number < 4000:
        for value, letters in ROMAN_NUMERALS.items():
            count, remaining = divmod(remaining, value)
            text += letters * count
    return (text.upper() if style.isupper() else text) or str(number)


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = re.match(
        r"\s*-?[0-9]{1,9}", element.attributes.get(attribute, ""), re.ASCII
    )
    return int(match[0]) if match else default


def _strip_leading_newline(element: Element) -> Element:
    first, *rest = element.children or [""]
    if isinstance(first, str) and (match := NEWLINE_PATTERN.match(first)):
        return element._replace(children=[first[match.end() :], *rest])
    return element


def _format_table(groups: list[_RowGroup]) -> Iterator[str]:
    """Yield the lines of a table with its columns left-aligned."""
    sorted_groups = sorted(groups, key=lambda group: ROW_GROUP_ORDER.index(group.tag))
    rows = [row for group in sorted_groups for row in _assign_cell_columns(group.rows)]
    widths = Counter()
    for column, cell in sorted(
        chain.from_iterable(rows), key=lambda pair: pair[1].colspan
    ):
        cell_width = min(max(map(len, cell.lines)), MAX_COLUMN_WIDTH) + COLUMN_GAP
        *leading_cols, last_col = range(column, column + cell.colspan)
        widths[last_col] = max(
            widths[last_col], cell_width - sum(widths[col] for col in leading_cols)
        )
    offsets = [
        0,
        *accumulate(widths[column] for column in range(max(widths, default=0))),
    ]
    for row in filter(None, rows):
        lines = [""] * max(len(cell.lines) for _, cell in row)
        for column, cell in row:
            for line_index, text in enumerate(cell.lines):
                prefix = lines[line_index] and lines[line_index] + " " * COLUMN_GAP
                lines[line_index] = (
                    prefix.ljust(min(offsets[column], MAX_TABLE_WIDTH)) + text
                )
        yield from lines


def _assign_cell_columns(rows: list[list[_Cell]]) -> Iterator[list[tuple[int, _Cell]]]:
    """For each row in a group, yield the non-empty cells with their starting column indices.

    A rowspan never extends beyond its row group, and a rowspan of 0 extends to the group's end.
    """
    next_free_row = Counter()
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while column < MAX_TABLE_WIDTH and next_free_row[column] > row_index:
                column += 1
            if cell.lines:
                cells.append((column, cell))
            for _ in range(cell.colspan):
                next_free_row[column], column = (
                    row_index + (cell.rowspan or len(rows)),
                    column + 1,
                )
        yield cells
