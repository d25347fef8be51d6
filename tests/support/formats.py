"""Reference parsers for dates, CSV, JSON responses and portal pages, written for clarity rather than speed."""

import json
import re
from dataclasses import dataclass, field
from datetime import date
from functools import cache
from html.parser import HTMLParser
from itertools import count, product
from typing import NamedTuple

NULL_MARKERS = {
    "",
    "#N/A N/A",
    *"NA N/A n/a <NA> #NA #N/A NULL null None NaN nan -NaN -nan".split(),
}
NULL_MARKERS |= {"1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"}


class Licence(NamedTuple):
    licence_type: str | None
    licence_status: str | None
    expiry: str | None


class Answer(NamedTuple):
    outcome: str
    licences: tuple[Licence, ...] = ()
    absent_headings: tuple[str, ...] = ()


def _try_make_date(year, month, day):
    if not all(part.isascii() and part.isdigit() for part in (year, month, day)):
        return None
    if len(year) != 4 or len(month) > 2 or len(day) > 2:
        return None
    try:
        return date(int(year), int(month), int(day))
    except ValueError:
        return None


def nric_ok(text):
    return (
        text is not None
        and re.fullmatch(r"[STFG]\d{7}[A-Z]", text.removesuffix("\n")) is not None
    )


def is_valid_birth_date(text):
    parts = (text or "").split("-")
    if len(parts[0]) == 2:
        parts[0] = parts[0].removeprefix(" ")
    return len(parts) == 3 and _try_make_date(*reversed(parts)) is not None


def try_parse_date(text):
    dashed, slashed = ((text or "").strip(" ").split(separator) for separator in "-/")
    candidates = [
        _try_make_date(*parts)
        for parts in (dashed, dashed[::-1], slashed[::-1])
        if len(parts) == 3
    ]
    return next(filter(None, candidates), None)


def read_csv(content, spans=None):
    """Parse CSV content into (header, records), or return None if it is unreadable.

    If ``spans`` is given, append each row's slice bounds to it, header included, relative to the end of the text.
    """
    try:
        text = content.decode() if isinstance(content, bytes) else content
    except UnicodeDecodeError:
        return None
    if text is None:
        return None
    text = text.removeprefix("\N{BYTE ORDER MARK}")
    rows, pos = [], 0
    while pos < len(text):
        row, start = [""], pos
        field_start = pos
        while pos < len(text) and not text.startswith(("\n", "\r\n"), pos):
            if text[pos] == '"' and pos == field_start:
                pos += 1
                while not text.startswith('"', pos) or text.startswith('""', pos):
                    if pos >= len(text):
                        return None
                    row[-1] += text[pos]
                    pos += 2 if text[pos] == '"' else 1
            elif text[pos] == ",":
                row.append("")
                field_start = pos + 1
            else:
                row[-1] += text[pos]
            pos += 1
        end = pos
        pos = pos + (2 if text.startswith("\r\n", pos) else 1)
        if end > start:
            rows.append(row)
            if spans is not None:
                spans.append((start - len(text), min(pos - len(text), 0) or None))
    if not rows or any(len(row) > len(rows[0]) for row in rows):
        return None
    padded = [row + [""] * (len(rows[0]) - len(row)) for row in rows[1:]]
    return rows[0], [
        [None if value in NULL_MARKERS else value for value in row] for row in padded
    ]


def parse_named_records(content, columns, typed=False):
    """Parse CSV records into dicts. Return None if unreadable, or if ``typed`` and a ``car_type`` is not an integer."""
    if (table := read_csv(content)) is None:
        return None
    header, rows = table
    records = [
        {name: row[header.index(name)] if name in header else None for name in columns}
        for row in rows
    ]
    for record_no, record in enumerate(records, 1):
        record["record_no"] = record_no
        if typed and record["car_type"] is not None:
            integer_part, _, fraction = record["car_type"].strip(" ").partition(".")
            if (
                not is_integer(integer_part)
                or integer_part.endswith(" ")
                or fraction.strip("0")
            ):
                return None
            record["car_type"] = int(integer_part)
    return records


def parse_typed_records(content):
    """Parse CSV into numbered records, inferring each column's type as the first that matches all its values."""
    converters = {
        is_integer: int,
        re.compile(
            r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", re.ASCII
        ).fullmatch: float,
        re.compile(
            "true|false", re.ASCII | re.IGNORECASE
        ).fullmatch: lambda text: text.lower()
        == "true",
        bool: str,
    }
    header, rows = read_csv(content)
    records = [{} for _ in rows]
    for name, column in zip(header, zip(*rows)):
        cast = next(
            converter
            for matches, converter in converters.items()
            if all(map(matches, filter(None, column)))
        )
        for record, text in zip(records, column):
            record.setdefault(name, text and cast(text))
    return [
        {"record_no": record_no, "record": record}
        for record_no, record in enumerate(records, 1)
    ]


def csv_line(fields):
    texts = ["" if field is None else str(field) for field in fields]
    escaped = (
        '"' + text.replace('"', '""') + '"' if re.search('[",\r\n]', text) else text
        for text in texts
    )
    return ",".join(escaped) or '""'


def is_integer(text):
    return (
        bool(re.fullmatch(r" *[+-]?[0-9]+ *", text)) and -(2**63) <= int(text) < 2**63
    )


def get_body_error_reason(body):
    """Return the reason code for a response body whose outcome is ``error``."""
    try:
        return (
            "bad_status"
            if isinstance(json.loads(body or "", parse_constant=int), dict)
            else "not_object"
        )
    except ValueError:
        return "not_json" if body else "no_body"


def parse_json_object(body):
    try:
        value = json.loads(body or "", parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


@cache
def read_body(body):
    root = parse_json_object(body)
    if root is None or not isinstance(status := root.get("status", {}), dict):
        return Answer("error")
    if status.get("statusCode") == 0:
        return Answer("no_record")
    if not (items := root.get("vlInfos")):
        return Answer("no_licences")
    if not isinstance(items, list) or not all(isinstance(item, dict) for item in items):
        return Answer("bad_list")
    string_fields = [
        {name: value for name, value in item.items() if isinstance(value, str)}
        for item in items
    ]
    return Answer(
        "ok",
        tuple(
            Licence(*map(item.get, ("type", "status", "expiryDate")))
            for item in string_fields
        ),
    )


@dataclass(eq=False)
class Element:
    name: str
    id: str | None = None
    children: list = field(default_factory=list)

    def find(self, tags, stop_at=()):
        for child in self.children:
            if isinstance(child, Element):
                if child.name in tags:
                    yield child
                if child.name not in stop_at:
                    yield from child.find(tags, stop_at)

    def texts(self):
        for child in self.children:
            yield from child.texts() if isinstance(child, Element) else [child]


class TreeBuilder(HTMLParser):
    def __init__(self, page):
        super().__init__()
        self.path = [Element("")]
        self.feed(page)
        self.close()

    def handle_starttag(self, tag, attrs):
        element = Element(tag, dict(reversed(attrs)).get("id"))
        self.path[-1].children.append(element)
        if tag not in ("br", "input", "meta"):
            self.path.append(element)

    def handle_endtag(self, tag):
        if any(element.name == tag for element in self.path):
            while self.path.pop().name != tag:
                pass

    def handle_data(self, data):
        self.path[-1].children.append(data)


@cache
def read_html(page):
    divs = TreeBuilder(page or "").path[0].find({"div"})
    container = next((div for div in divs if div.id == "license-results"), None)
    if container is None:
        return Answer("no_container")
    if "Loading..." in container.children:
        return Answer("loading")
    if any("No record Found" in text for text in container.texts()):
        return Answer("no_record")
    rows = next(
        filter(
            None,
            (
                list(table.find({"tr"}, {"table"}))
                for table in container.find({"table"})
            ),
        ),
        None,
    )
    if rows is None:
        return Answer("no_table")
    header, *data_rows = [
        [
            " ".join("".join(cell.texts()).split())
            for cell in row.find({"td", "th"}, {"table"})
        ]
        for row in rows
    ]
    expected_headings = ("VL Type", "Status", "Expiry Date")
    records = [
        dict(reversed(list(zip(header, row + [""] * len(header))))) for row in data_rows
    ]
    licences = [
        Licence(
            *(
                None if row.get(name) in NULL_MARKERS else row.get(name)
                for name in expected_headings
            )
        )
        for row in records
    ]
    return Answer(
        "ok",
        tuple(licences),
        tuple(name for name in expected_headings if name not in header),
    )


def expand_table_spans(table):
    """Expand rows of (text, rowspan, colspan) cells into a grid, or return None if any cells overlap.

    Each (row, column) position maps to its text and whether it continues a cell that starts at another position.
    """
    grid = {}
    for row, cells in enumerate(table):
        for text, rowspan, colspan in cells:
            start_column = next(
                column for column in count() if (row, column) not in grid
            )
            for position in product(
                range(row, row + rowspan), range(start_column, start_column + colspan)
            ):
                if position in grid:
                    return None
                grid[position] = (text, position != (row, start_column))
    return grid
