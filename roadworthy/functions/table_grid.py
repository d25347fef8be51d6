"""Map HTML table cells to grid positions, accounting for rowspan and colspan."""

from collections.abc import Iterator, Sequence
from itertools import count
from typing import NamedTuple


class Cell(NamedTuple):
    text: str
    rows: int = 1
    columns: int = 1


class _CellRect(NamedTuple):
    """The grid rectangle covered by a cell. The ``right`` and ``bottom`` bounds are exclusive."""

    left: int
    right: int
    top: int
    bottom: int
    text: str


def extract_columns(
    table: Sequence[Sequence[Cell]], headers: Sequence[str]
) -> tuple[list[int | None], list[list[tuple[str, bool]]]]:
    """Return each header's first column index in the header row, and every data row's values in those columns.

    Each value is a (text, inherited) pair. The text is empty if no cell covers the position, and ``inherited`` is
    true if the cell starts in an earlier row or column.
    """
    grid = _iter_row_rects(table)
    index_by_header = {rect.text: rect.left for rect in reversed(next(grid))}
    column_indexes = [index_by_header.get(header) for header in headers]
    return column_indexes, [
        [_get_cell_at(rects, row, column) for column in column_indexes]
        for row, rects in enumerate(grid, 1)
    ]


def _iter_row_rects(table: Sequence[Sequence[Cell]]) -> Iterator[list[_CellRect]]:
    """Yield the cell rectangles covering each row, left to right. Rowspans past the last row produce extra rows.

    Cells are stored as rectangles rather than copied to every grid position, so a large colspan adds no overhead.
    """
    active_spans: list[_CellRect] = []
    for row in count():
        if row >= len(table) and not active_spans:
            return
        rects, column, span_index = [], 0, 0
        for text, rowspan, colspan in table[row] if row < len(table) else ():
            while (
                span_index < len(active_spans)
                and active_spans[span_index].left <= column
            ):
                rects.append(active_spans[span_index])
                column = max(column, active_spans[span_index].right)
                span_index = span_index + 1
            rects.append(_CellRect(column, column + colspan, row, row + rowspan, text))
            column += colspan
        rects += active_spans[span_index:]
        yield rects
        active_spans = [rect for rect in rects if rect.bottom > row + 1]


def _get_cell_at(
    rects: list[_CellRect], row: int, column: int | None
) -> tuple[str, bool]:
    for rect in rects if column is not None else ():
        if rect.left <= column < rect.right:
            return rect.text, rect.top < row or rect.left < column
    return "", False
