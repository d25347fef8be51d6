"""Extract field paths and types from JSON documents of unknown schema and nesting depth."""

import json
import re
from collections import defaultdict
from collections.abc import Iterator
from hashlib import sha256

from roadworthy.functions.sql import literal

_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_CONTAINERS = {"{": dict, "[": list}
_CLOSING_BRACKETS = {dict: "}", list: "]"}
_WHITESPACE = re.compile(r"[ \t\n\r]*")

_STRING_CONTENT = (
    r'[^"\\\x00-\x1f]*+(?:\\(?:["\\/bfnrt]|u\p{XDigit}{4})[^"\\\x00-\x1f]*+)*+'
)
_KEY_OR_VALUE = (
    rf'("{_STRING_CONTENT}"(?=\s*+:))|("){_STRING_CONTENT}(")|([1-9])[0-9]++'
)


def skeleton(document: str) -> str:
    """Return a Spark SQL expression that empties the document's string values and truncates its digit sequences.

    This preserves paths, types and well-formedness while reducing a large log to a few distinct documents.
    """
    return f"regexp_replace({document}, {literal(_KEY_OR_VALUE)}, '$1$2$3$4')"


def typed_paths(document: str | None) -> Iterator[tuple[str, str]]:
    """Yield the distinct (path, type) pairs in a well-formed JSON object, with paths like ``vlInfos[].type``.

    Paths are generated lazily because their total size can far exceed that of a deeply nested document.
    """
    try:
        root = _read(document or "")
    except ValueError:
        return
    seen = set()
    stack = (
        [(key, [value]) for key, value in root.items()]
        if isinstance(root, dict)
        else []
    )
    while stack:
        path, values = stack.pop()
        encoded_path, children = path.encode(errors="replace"), defaultdict(list)
        # Keys may contain dots, so different fields can share a path and must be deduplicated.
        digest = sha256(encoded_path).digest()
        for value in values:
            if (digest, type(value)) not in seen:
                seen.add((digest, type(value)))
                yield encoded_path.decode(), _JSON_TYPES[type(value)]
            if isinstance(value, dict):
                for key, child in value.items():
                    children[f".{key}"].append(child)
            elif isinstance(value, list):
                children["[]"].extend(value)
        stack.extend(
            (path + suffix, child_values) for suffix, child_values in children.items()
        )


def _read(document: str) -> object:
    """Parse JSON iteratively to support any nesting depth. Scalars are delegated to the standard decoder."""
    decoder = json.JSONDecoder(parse_int=float, parse_constant=_reject_constant)

    def consume(token: str, pos: int) -> int:
        if not document.startswith(token, pos):
            raise ValueError(f"Expected {token} at {pos}")
        return _WHITESPACE.match(document, pos + len(token)).end()

    root_wrapper, pos = [], consume("", 0)
    stack = [root_wrapper]
    while True:
        parent = stack[-1]
        if isinstance(parent, dict):
            consume('"', pos)
            key, pos = decoder.raw_decode(document, pos)
            pos = consume(":", consume("", pos))
        container_type = _CONTAINERS.get(document[pos : pos + 1])
        value, pos = (
            (container_type(), pos + 1)
            if container_type
            else decoder.raw_decode(document, pos)
        )
        pos = consume("", pos)
        if isinstance(parent, dict):
            parent[key] = value
        else:
            parent.append(value)
        if container_type:
            stack.append(value)
            if not document.startswith(_CLOSING_BRACKETS[container_type], pos):
                continue
        while len(stack) > 1 and not document.startswith(",", pos):
            pos = consume(_CLOSING_BRACKETS[type(stack.pop())], pos)
        if len(stack) > 1:
            pos = consume(",", pos)
        elif pos < len(document):
            raise ValueError(f"Unexpected text at {pos}")
        else:
            return root_wrapper[0]


def _reject_constant(constant: str) -> None:
    raise ValueError(f"{constant} is not JSON")
