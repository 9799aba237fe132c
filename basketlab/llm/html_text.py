"""Render the visible content of HTML pages as plain text."""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlab.llm.corpus import with_text_columns
from basketlab.llm.html_styles import apply_styles
from basketlab.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    TABLE_PARTS,
    Element,
    parse_html,
)

# Display defaults from a browser's user-agent stylesheet.
_HIDDEN_TAGS = frozenset(
    "audio canvas datalist defs desc iframe metadata noembed noframes noscript rp script style"
    " template title video".split()
)
_PREFORMATTED_TAGS = frozenset("listing plaintext pre textarea xmp".split())
_MARGIN_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_LINE_BREAKING_TAGS = BLOCKS | TABLE_PARTS | {"option", "textarea"}
_INDENTED_TAGS = frozenset({"blockquote", "dd"})

_WHITE_SPACE = re.compile(r"[ \t\n\f]{2,}|[\t\n\f]")
_INTEGER = re.compile(r"\s*(-?[0-9]{1,9})")

_CELL_GAP = 2
# Cap table padding. Cells and columns beyond these limits are written in full but not aligned.
_MAX_COLUMN_WIDTH = 100
_MAX_COLUMNS = 40


def extract_text(pages: DataFrame) -> DataFrame:
    """Add or replace ``title`` and ``text`` by rendering each page's ``html`` as plain text.

    Block elements start a new line, and paragraphs, headings, lists and tables are separated by a
    blank line. List items are indented and bulleted or numbered; table cells are aligned in columns.
    Scripts, styles, closed dialogs and content hidden by the ``hidden`` attribute, an inline style
    or a rule in the page's ``<style>`` elements are omitted. Menus and footers are kept.

    Malformed, empty and very long pages are all rendered in full. Null ``html`` gives a null title
    and text, and a page without a title gets a null title. No shuffle is needed: duplicate rows are
    preserved and empty input gives empty output.
    """

    def render_batch(html_array: pa.Array) -> Iterator[tuple]:
        html_strings = html_array.to_pylist()
        return zip(
            *[
                (None, None) if html is None else render_page(html)
                for html in html_strings
            ]
        )

    return with_text_columns(
        pages, F.make_valid_utf8("html"), "title string, text string", render_batch
    )


def render_page(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    body, flow = parse_html(html), _TextFlow()
    apply_styles(body)
    flow.add_children(body, _InheritedStyle())
    titles = (
        node
        for node in body.children
        if isinstance(node, Element) and node.tag == "title"
    )
    if title := next(titles, None):
        title = " ".join(_TextFlow.lines_of(title, _InheritedStyle()))
    return title, "\n".join(flow.finish())


@dataclass
class _ListNumbering:
    next_number: int | None

    def marker(self, item: Element) -> str:
        if self.next_number is None:
            return "* "
        number = _get_int_attribute(item, "value", self.next_number)
        self.next_number = number + 1
        return f"{number}. "


@dataclass(frozen=True)
class _InheritedStyle:
    """Style state inherited by an element's children."""

    visible: bool = True
    preformatted: bool = False
    numbering: _ListNumbering | None = None


@dataclass(frozen=True)
class _TableCell:
    lines: list[str]
    first_column: int
    end_column: int
    align: str


class _TextFlow:
    """Accumulates the rendered lines of one layout box, from top to bottom."""

    def __init__(self) -> None:
        self._lines: list[str] = []
        self._line: list[str] = []
        self._space_due = self._gap_due = False

    @classmethod
    def lines_of(cls, element: Element, style: _InheritedStyle) -> list[str]:
        flow = cls()
        flow.add_children(element, style)
        return flow.finish()

    def finish(self) -> list[str]:
        self._end_line()
        while self._lines and not self._lines[-1]:
            self._lines.pop()
        return self._lines

    def add_children(self, element: Element, style: _InheritedStyle) -> None:
        is_collapsed = element.tag == "details" and "open" not in element.attributes
        for child in element.children:
            if (
                not is_collapsed
                or isinstance(child, Element)
                and child.tag == "summary"
            ):
                self._add(child, style)

    def _add(self, node: Element | str, style: _InheritedStyle) -> None:
        if isinstance(node, str):
            self._add_text(node, style)
            return
        display, style = _compute_style(node, style)
        if display == "none":
            return
        if node.tag == "br":
            self._end_line(even_if_empty=True)
        elif display.startswith(("inline", "contents")):
            self.add_children(node, style)
        else:
            has_margin = node.tag in _MARGIN_TAGS and not (
                node.tag in LISTS and style.numbering
            )
            self._end_block(has_margin)
            self._add_block(node, style)
            self._end_block(has_margin)

    def _add_block(self, element: Element, style: _InheritedStyle) -> None:
        if element.tag in LISTS:
            start_number = (
                _get_int_attribute(element, "start", 1) if element.tag == "ol" else None
            )
            self.add_children(
                element, replace(style, numbering=_ListNumbering(start_number))
            )
        elif element.tag == "li":
            marker = style.numbering.marker(element) if style.numbering else "* "
            self._add_lines(self.lines_of(element, style), marker)
        elif element.tag in _INDENTED_TAGS:
            self._add_lines(self.lines_of(element, style), "  ")
        elif element.tag == "table":
            row_groups = self._table_parts(element, style, ROW_GROUPS)
            self._add_lines(
                _format_table_rows(
                    [row for group in row_groups for row in self._rows(*group)]
                )
            )
        else:
            self.add_children(element, style)

    def _table_parts(
        self, parent: Element, style: _InheritedStyle, tags: Collection[str]
    ) -> Iterator[tuple[Element, _InheritedStyle]]:
        """Yield each displayed child whose tag is in ``tags``, along with its style.

        Captions and misplaced content are rendered above the table.
        """
        for child in parent.children:
            if isinstance(child, str) or child.tag not in tags:
                self._add(child, style)
            elif (computed := _compute_style(child, style))[0] != "none":
                yield child, computed[1]

    def _rows(
        self, row_group: Element, style: _InheritedStyle
    ) -> Iterator[list[_TableCell]]:
        next_free_row = [0] * _MAX_COLUMNS
        for row_idx, row in enumerate(self._table_parts(row_group, style, ("tr",))):
            cells, column = [], 0
            for cell, cell_style in self._table_parts(*row, CELLS):
                while column < _MAX_COLUMNS and next_free_row[column] > row_idx:
                    column += 1
                end = min(
                    column + max(_get_int_attribute(cell, "colspan", 1), 1),
                    _MAX_COLUMNS,
                )
                next_free_row[column:end] = [
                    row_idx + _get_int_attribute(cell, "rowspan", 1)
                ] * (end - column)
                align = cell.style.get("text-align", cell.attributes.get("align", ""))
                cells.append(
                    _TableCell(
                        self.lines_of(cell, cell_style), column, end, align.lower()
                    )
                )
                column = end
            yield cells

    def _add_text(self, text: str, style: _InheritedStyle) -> None:
        if not style.visible:
            self._space_due = True
        elif style.preformatted:
            for line_idx, line in enumerate(text.split("\n")):
                if line_idx:
                    self._end_line(even_if_empty=not self._gap_due)
                self._write(line)
        else:
            text = _WHITE_SPACE.sub(" ", text)
            self._space_due |= text.startswith(" ")
            self._write(text.strip(" "))
            self._space_due |= text.endswith(" ")

    def _write(self, text: str) -> None:
        if text:
            self._line.append(" " + text if self._space_due and self._line else text)
            self._space_due = False

    def _add_lines(self, lines: list[str], marker: str = "") -> None:
        self._end_line()
        for line in lines:
            self._write(marker + line)
            self._end_line(even_if_empty=True)
            marker = " " * len(marker)

    def _end_line(self, even_if_empty: bool = False) -> None:
        if self._line or even_if_empty and self._lines:
            if self._gap_due and self._lines and self._lines[-1]:
                self._lines.append("")
            self._lines.append("".join(self._line).rstrip(" "))
            self._line, self._gap_due = [], False

    def _end_block(self, has_margin: bool) -> None:
        self._end_line()
        self._gap_due |= has_margin


def _compute_style(
    element: Element, style: _InheritedStyle
) -> tuple[str, _InheritedStyle]:
    """Return the element's ``display`` value and the style inherited by its children."""
    tag = element.tag
    attributes = element.attributes
    declarations = element.style
    is_closed_dialog = tag == "dialog" and "open" not in attributes
    if is_closed_dialog or tag in _HIDDEN_TAGS or "hidden" in attributes:
        return "none", style
    if declarations.get("visibility") in ("visible", "hidden", "collapse"):
        style = replace(style, visible=declarations["visibility"] == "visible")
    if "white-space" in declarations or tag in _PREFORMATTED_TAGS:
        style = replace(
            style, preformatted=declarations.get("white-space", "pre").startswith("pre")
        )
    return (
        declarations.get(
            "display", "block" if tag in _LINE_BREAKING_TAGS else "inline"
        ),
        style,
    )


def _get_int_attribute(element: Element, attribute: str, default: int) -> int:
    match = _INTEGER.match(element.attributes.get(attribute, ""))
    return int(match[1]) if match else default


def _format_table_rows(rows: list[list[_TableCell]]) -> list[str]:
    """Format table rows as lines, starting each column after the widest cell to its left."""
    col_offsets = [0] * (_MAX_COLUMNS + 1)
    non_empty_cells = [cell for row in rows for cell in row if cell.lines]
    for cell in sorted(non_empty_cells, key=lambda cell: cell.end_column):
        if cell.first_column < cell.end_column:
            width = min(max(map(_width, cell.lines)), _MAX_COLUMN_WIDTH)
            offset = max(
                col_offsets[cell.end_column],
                col_offsets[cell.first_column] + width + _CELL_GAP,
            )
            col_offsets[cell.end_column :] = [offset] * (
                len(col_offsets) - cell.end_column
            )

    lines = []
    for row in rows:
        height = max((len(cell.lines) for cell in row), default=0)
        line_parts = [[] for _ in range(height)]
        line_widths = [0] * height
        for cell in row:
            left = col_offsets[cell.first_column]
            right = col_offsets[cell.end_column] - _CELL_GAP
            for line_idx, text in enumerate(cell.lines):
                free_space = max(right - left - _width(text), 0)
                start = left + {"right": free_space, "center": free_space // 2}.get(
                    cell.align, 0
                )
                padding = max(
                    start - line_widths[line_idx],
                    _CELL_GAP if line_widths[line_idx] else 0,
                )
                line_parts[line_idx].append(" " * padding + text)
                line_widths[line_idx] += padding + _width(text)
        lines += map("".join, line_parts)
    return lines


def _width(text: str) -> int:
    """Return the monospace display width: 2 per East Asian wide character, 0 per combining mark."""
    if text.isascii():
        return len(text)
    base_chars = [char for char in text if not unicodedata.combining(char)]
    return len(base_chars) + sum(
        unicodedata.east_asian_width(c) in ("W", "F") for c in base_chars
    )
