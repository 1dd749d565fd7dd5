"""Render the visible text of an HTML page like a text browser, with block spacing, list markers and aligned tables."""

import re
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count

import pyarrow as pa
from pyspark.sql import DataFrame

from clickloom.llm.html_tree import (
    BLOCKS,
    CELLS,
    HEADINGS,
    LISTS,
    ROW_GROUPS,
    Element,
    parse_html,
)
from clickloom.llm.tasks import add_columns, utf8

COLUMN_GAP = 2
# Wider cells are rendered in full but do not widen their column. This also caps the padding per cell.
MAX_ALIGNED_WIDTH = 200

# Tags that browsers render with a vertical margin, and tags whose whitespace they preserve.
_BLANK_LINE_TAGS = (
    HEADINGS
    | LISTS
    | frozenset("blockquote dl figure hr listing p pre table xmp".split())
)
_PREFORMATTED = frozenset("listing pre textarea xmp".split())
_LINE_BREAK_TAGS = BLOCKS | CELLS | {"caption", "option", "tr"}
_WHITE_SPACE = re.compile(r"[ \t\n\f\r]{2,}|[\t\n\f\r]")


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Replace `html` with each page's `title` and visible `text`, overwriting any columns with those names.

    Scripts, styles, comments, the head, and elements hidden by attribute or inline style are excluded.
    Menus and footers are visible, so they are kept; stylesheets are not applied. Long or malformed pages
    are parsed in full. Null or empty HTML produces empty text, and a missing title is null. Other columns
    and all rows, including duplicates, are preserved. Empty input returns an empty DataFrame.
    """

    def extract_batch(column: pa.Array) -> list[tuple]:
        return list(
            zip(
                *(
                    render_html(html.decode(errors="replace"))
                    for html in column.to_pylist()
                )
            )
        )

    return add_columns(
        pages_df,
        utf8("html"),
        "title string, text string",
        extract_batch,
        drop=["html"],
    )


def render_html(html: str) -> tuple[str | None, str]:
    """Return the title and visible text of an HTML page."""
    body, title = parse_html(html)
    return title and _WHITE_SPACE.sub(" ", title).strip(), "\n".join(
        _TextBuilder.of(body.children)
    )


def display_width(text: str) -> int:
    """Return the number of columns the text occupies in a monospace font."""
    if text.isascii():
        return len(text)
    return sum(
        (
            0
            if unicodedata.combining(char)
            else 1 + (unicodedata.east_asian_width(char) in "WF")
        )
        for char in text
    )


class _TextBuilder:
    """Render HTML nodes as lines, deferring line breaks, spaces and list markers until text follows them."""

    def __init__(self) -> None:
        self._lines: list[list[str]] = []
        self._breaks = 1
        self._space = False
        self._preformatted = 0
        self._indents: list[str] = []
        self._counters: list[Iterator[int] | None] = []

    @classmethod
    def of(cls, nodes: list[Element | str]) -> list[str]:
        builder = cls()
        builder._add(nodes)
        text = "\n".join(
            "".join(parts).replace("\xa0", " ").rstrip() for parts in builder._lines
        ).strip("\n")
        return text.split("\n") if text else []

    def _add(self, nodes: list[Element | str]) -> None:
        for node in nodes:
            if isinstance(node, Element):
                self._add_element(node)
            elif self._preformatted:
                self._add_lines(node.split("\n"))
            else:
                self._add_words(_WHITE_SPACE.sub(" ", node))

    def _add_element(self, element: Element) -> None:
        tag, margin = element.tag, self._margin(element)
        self._breaks = max(self._breaks, margin)
        if tag == "br":
            self._breaks += 1
        elif tag == "table":
            self._add_table(element)
        elif tag in _PREFORMATTED:
            self._add_preformatted(element.children)
        elif tag in LISTS:
            self._counters.append(_item_numbers(element) if tag == "ol" else None)
            self._add(element.children)
            self._counters.pop()
        elif tag in ("li", "dd", "blockquote") and margin:
            self._indents.append(self._marker(element) if tag == "li" else "  ")
            self._add(element.children)
            self._indents.pop()
        else:
            self._add(element.children)
        self._breaks = max(self._breaks, margin)

    def _margin(self, element: Element) -> int:
        """Return the number of line breaks before and after an element; 2 produces a blank line."""
        if element.display.startswith("inline"):
            return 0
        if element.tag in _BLANK_LINE_TAGS:
            return 1 if element.tag in LISTS and self._counters else 2
        return int(
            element.tag in _LINE_BREAK_TAGS
            or element.display in ("block", "flex", "grid", "list-item")
        )

    def _marker(self, item: Element) -> str:
        if not self._counters or self._counters[-1] is None:
            return "* "
        if (value := _parse_int_attribute(item, "value")) is not None:
            self._counters[-1] = count(value)
        return f"{next(self._counters[-1])}. "

    def _add_preformatted(self, nodes: list[Element | str]) -> None:
        self._preformatted += 1
        self._add(
            [
                node.removeprefix("\n") if isinstance(node, str) else node
                for node in nodes[:1]
            ]
            + nodes[1:]
        )
        self._preformatted -= 1

    def _add_table(self, table: Element) -> None:
        """Render a table, placing its caption and other non-cell content above it as browsers do."""
        non_cell_nodes: list[Element | str] = []

        def select_children(
            parent: Element, tags: frozenset[str] | set[str]
        ) -> Iterator[Element]:
            for node in parent.children:
                if isinstance(node, Element) and node.tag in tags:
                    yield node
                else:
                    non_cell_nodes.append(node)

        groups = sorted(
            select_children(table, ROW_GROUPS),
            key=lambda group: ("thead", "tbody", "tfoot").index(group.tag),
        )
        rows = [
            list(select_children(row, CELLS))
            for group in groups
            for row in select_children(group, {"tr"})
        ]
        self._add(non_cell_nodes)
        self._breaks = max(self._breaks, 1)
        self._add_lines(list(_render_table_lines(_place_cells(rows))))

    def _add_words(self, text: str) -> None:
        self._space |= text.startswith(" ")
        if words := text.strip(" "):
            self._write(words)
            self._space = text.endswith(" ")

    def _add_lines(self, lines: list[str]) -> None:
        for line_index, line in enumerate(lines):
            self._breaks += line_index > 0
            if line:
                self._write(line)

    def _write(self, text: str) -> None:
        if self._breaks:
            self._lines += [[]] * (self._breaks - 1) + [self._indents]
            self._indents = [" " * len(indent) for indent in self._indents]
        elif self._space:
            self._lines[-1].append(" ")
        self._lines[-1].append(text)
        self._breaks, self._space = 0, False


def _parse_int_attribute(element: Element, attribute: str) -> int | None:
    match = re.match(r"\s*(-?[0-9]{1,9})", element.attributes.get(attribute, ""))
    return int(match[1]) if match else None


def _item_numbers(ordered_list: Element) -> Iterator[int]:
    start = _parse_int_attribute(ordered_list, "start")
    if "reversed" not in ordered_list.attributes:
        return count(1 if start is None else start)
    num_items = sum(
        isinstance(node, Element) and node.tag == "li" for node in ordered_list.children
    )
    return count(num_items if start is None else start, -1)


@dataclass(frozen=True)
class _Cell:
    column: int
    end: int
    lines: list[str]


def _place_cells(rows: list[list[Element]]) -> list[list[_Cell]]:
    """Assign each cell its column range, skipping columns occupied by rowspans from earlier rows."""
    placed_rows, rowspans = [], {}
    for row_index, row in enumerate(rows):
        column, cells = 0, []
        for cell in row:
            while rowspans.get(column, (0, 0))[0] > row_index:
                column = rowspans[column][1]
            end = column + max(_parse_int_attribute(cell, "colspan") or 1, 1)
            rowspans[column] = (
                row_index + (_parse_int_attribute(cell, "rowspan") or 1),
                end,
            )
            cells.append(_Cell(column, end, _TextBuilder.of(cell.children)))
            column = end
        placed_rows.append(cells)
    return placed_rows


def _render_table_lines(rows: list[list[_Cell]]) -> Iterator[str]:
    """Yield the table's lines, starting each column at the smallest offset that clears all cells ending before it."""
    cells_by_end = defaultdict(list)
    for cell in (cell for row in rows for cell in row if cell.lines):
        cells_by_end[cell.end].append(cell)
        cells_by_end.setdefault(cell.column, [])
    column_offsets, position = {}, 0
    for column in sorted(cells_by_end):
        for cell in cells_by_end[column]:
            width = max(
                (
                    display_width(line)
                    for line in cell.lines
                    if len(line) <= MAX_ALIGNED_WIDTH
                ),
                default=0,
            )
            position = max(position, column_offsets[cell.column] + width + COLUMN_GAP)
        column_offsets[column] = position

    for cells in rows:
        for line_index in count():
            if not (cells := [cell for cell in cells if line_index < len(cell.lines)]):
                break
            parts, width = [], 0
            for cell in cells:
                padding = min(
                    max(column_offsets[cell.column] - width, COLUMN_GAP * bool(parts)),
                    MAX_ALIGNED_WIDTH,
                )
                parts += [" " * padding, cell.lines[line_index]]
                width += padding + display_width(cell.lines[line_index])
            yield "".join(parts)
