"""Parse the lookup result from a saved portal HTML page.

Implemented in Python because Spark has no HTML parser: ``xpath`` rejects unclosed tags, and regular expressions
alone can neither match nested elements nor decode character references.
"""

import html
import re
from typing import NamedTuple

from roadworthy.functions.csv_text import NULL_MARKERS
from roadworthy.functions.table_grid import Cell, extract_columns

# Expected page content: the results container's id, the two status messages and the table's column headers.
CONTAINER_ID = "license-results"
LOADING_TEXT = "Loading..."
NO_RECORD_TEXT = "No record Found"
COLUMN_HEADERS = {
    "licence_type": "VL Type",
    "licence_status": "Status",
    "expiry": "Expiry Date",
}

_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_TABLE_TAGS = frozenset("table thead tbody tfoot tr td th".split())

# Limits defined by the HTML standard.
_MAX_SPANS = {"rowspan": 65534, "colspan": 1000}
_LEADING_NUMBER = re.compile(r"\s*+\+?0*+([1-9][0-9]{0,5})", re.ASCII)

# Comments, scripts, styles and declarations each match as one unnamed token, so tags inside them are ignored.
_TAG = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (script|style)(?=[\s>]).*?(?:</\1\s*>|\Z)
           | (?P<closing>/?)(?P<name>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)
           | [!?][^>]*+(?:>|\Z) )""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)


class ParsedPage(NamedTuple):
    outcome: str
    licences: list[tuple[str | None, ...]] | None = None
    absent_fields: list[str] | None = None
    spanned_fields: list[int] | None = None


def read_page(page: str | None, spans: bool = False) -> ParsedPage:
    """Classify a page and, if it has a table, extract its licences and list the fields whose columns are missing.

    With ``spans``, cells are expanded across their rowspan and colspan, and the result includes the number of fields
    that each licence inherited from a cell above or to the left.
    """
    content = _extract_container_content(page or "")
    if content is None:
        return ParsedPage("no_container")
    decoded = _unescape_html(content)
    if LOADING_TEXT in decoded and LOADING_TEXT in _extract_top_level_texts(content):
        return ParsedPage("loading")
    if NO_RECORD_TEXT in decoded:
        return ParsedPage("no_record")
    table = _parse_first_table(content)
    if not table:
        return ParsedPage("no_table")
    cells = [
        [
            Cell(text, *_parse_spans(attributes)) if spans else Cell(text)
            for text, attributes in row
        ]
        for row in table
    ]
    column_indexes, rows = extract_columns(cells, list(COLUMN_HEADERS.values()))
    licences = [
        tuple(None if text in NULL_MARKERS else text for text, _ in row) for row in rows
    ]
    spanned_counts = (
        [sum(inherited for _, inherited in row) for row in rows] if spans else None
    )
    return ParsedPage(
        "ok",
        licences,
        [
            field
            for field, index in zip(COLUMN_HEADERS, column_indexes)
            if index is None
        ],
        spanned_counts,
    )


def _extract_container_content(page: str) -> str | None:
    """Return the results container's inner HTML. An unclosed container extends to the end of the page."""
    start, depth = None, 0
    for tag in _TAG.finditer(page):
        if (tag["name"] or "").lower() != "div":
            continue
        if start is not None:
            depth += -1 if tag["closing"] else 1
            if depth < 0:
                return page[start : tag.start()]
        elif (
            not tag["closing"]
            and _get_attribute(tag["attributes"], "id") == CONTAINER_ID
        ):
            start = tag.end()
    return None if start is None else page[start:]


def _get_attribute(attributes: str, attribute_name: str) -> str | None:
    for name, *value_groups in _ATTRIBUTE.findall(attributes):
        if name.lower() == attribute_name:
            return _unescape_html("".join(value_groups))
    return None


def _parse_spans(attributes: str) -> list[int]:
    """Parse rowspan and colspan as browsers do: use the leading digits, default to 1 and clamp to the limit."""
    matches = (
        _LEADING_NUMBER.match(_get_attribute(attributes, name) or "")
        for name in _MAX_SPANS
    )
    return [
        min(int(match[1]), max_span) if match else 1
        for match, max_span in zip(matches, _MAX_SPANS.values())
    ]


def _extract_top_level_texts(content: str) -> list[str]:
    """Return the text nodes that are not nested in any child element."""
    texts, open_elements, cursor = [], [], 0
    for tag in _TAG.finditer(content):
        if not open_elements:
            texts.append(content[cursor : tag.start()])
        cursor = tag.end()
        name = (tag["name"] or "").lower()
        if tag["closing"]:
            if name in open_elements:
                del open_elements[: open_elements.index(name) + 1]
        elif (
            name and name not in _VOID_ELEMENTS and not tag["attributes"].endswith("/")
        ):
            open_elements.insert(0, name)
    if not open_elements:
        texts.append(content[cursor:])
    return [_unescape_html(text) for text in texts]


def _parse_first_table(content: str) -> list[list[tuple[str, str]]]:
    """Parse the first non-empty table into rows of (text, attributes) cells. Cell and row end tags are optional."""
    rows: list[list[tuple[str, str]]] = []
    depth, row, cell_tag = 0, None, None
    for tag in _TAG.finditer(content):
        name = (tag["name"] or "").lower()
        closing = tag["closing"]
        if name == "table" and not closing:
            depth = depth + 1 if rows else 1
            continue
        if depth == 1 and name in _TABLE_TAGS:
            if cell_tag is not None:
                row.append(
                    (
                        _extract_cell_text(content[cell_tag.end() : tag.start()]),
                        cell_tag["attributes"],
                    )
                )
            is_cell = name in ("td", "th")
            if not is_cell:
                row = None
            if row is None and not closing and (is_cell or name == "tr"):
                rows.append(row := [])
            cell_tag = tag if is_cell and not closing else None
        if name == "table" and depth:
            depth -= 1
            if rows and not depth:
                return rows
    if cell_tag is not None:
        row.append(
            (_extract_cell_text(content[cell_tag.end() :]), cell_tag["attributes"])
        )
    return rows


def _extract_cell_text(markup: str) -> str:
    return " ".join(
        _unescape_html(_TAG.sub("", markup) if "<" in markup else markup).split()
    )


def _unescape_html(text: str) -> str:
    """Decode character references, or return the text unchanged if one exceeds Python's integer digit limit."""
    try:
        return html.unescape(text)
    except ValueError:
        return text
