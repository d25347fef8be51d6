"""Licence restriction levels, and evaluation of SPDX expressions that combine licences with AND, OR and WITH."""

import re
from collections.abc import Sequence

# Restriction levels, from least to most restrictive of reuse.
PUBLIC_DOMAIN = 0.0
PERMISSIVE = 0.2
WEAK_COPYLEFT = 0.4
COPYLEFT = 0.6
LIMITED_USE = 0.8
UNKNOWN = 0.9
RESERVED = 1.0

# Restriction level per licence family, keyed by SPDX identifier prefix.
RESTRICTION_LEVELS = {
    **dict.fromkeys(("cc0", "unlicense", "0bsd"), PUBLIC_DOMAIN),
    **dict.fromkeys(("mit", "apache", "bsd", "isc", "zlib", "cc-by"), PERMISSIVE),
    **dict.fromkeys(("lgpl", "mpl", "epl"), WEAK_COPYLEFT),
    **dict.fromkeys(("gpl", "agpl", "gfdl", "cc-by-sa"), COPYLEFT),
    **dict.fromkeys(
        ("cc-by-nc", "cc-by-nd", "cc-by-nc-sa", "cc-by-nc-nd"), LIMITED_USE
    ),
    "unknown": UNKNOWN,
    "reserved": RESERVED,
}

# SPDX identifier prefixes of the exceptions that allow other software to use a copyleft work.
LINKING_EXCEPTIONS = (
    "autoconf-exception",
    "bison-exception",
    "classpath-exception",
    "ecos-exception",
    "font-exception",
    "freertos-exception",
    "gcc-exception",
    "gpl-3.0-linking-exception",
    "libtool-exception",
    "linux-syscall-note",
    "openjdk-assembly-exception",
    "u-boot-exception",
    "wxwindows-exception",
)

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[()]|[a-z0-9][a-z0-9.+:-]*")
_FAMILY_PATTERN = re.compile(
    f"({'|'.join(sorted(RESTRICTION_LEVELS, key=len, reverse=True))})(?![a-z0-9])"
)


def get_licence_family(identifier: str) -> str:
    """Return the family of a lowercase identifier (e.g. ``gpl`` for ``gpl-2.0-only``), or ``unknown``."""
    match = _FAMILY_PATTERN.match(identifier)
    return match[1] if match else "unknown"


def to_postfix(expression: str) -> list[str]:
    """Convert an expression to postfix with the shunting-yard algorithm. WITH binds tightest, then AND, then OR.

    Parsing is case-insensitive and ignores tokens after a complete expression. Malformed input raises ``ValueError``.
    """
    output, operator_stack = [], []
    expects_operand = True
    for token in _TOKEN.findall(expression.lower()):
        if expects_operand:
            if token == ")" or token in _PRECEDENCE:
                raise ValueError(f"A licence is missing before {token!r}")
            (operator_stack if token == "(" else output).append(token)
            expects_operand = token == "("
        elif token in _PRECEDENCE:
            while (
                operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
            expects_operand = True
        elif token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                break
            operator_stack.pop()
        else:
            break
    if expects_operand or "(" in operator_stack:
        raise ValueError("The expression is incomplete")
    return output + operator_stack[::-1]


def evaluate(postfix: Sequence[str]) -> tuple[float, set[str]]:
    """Return the effective restriction level of a postfix expression and the licence families it references.

    OR offers a choice, so it takes the minimum level; AND imposes both licences, so it takes the maximum. WITH adds
    an exception, which downgrades copyleft to weak copyleft only if it is in ``LINKING_EXCEPTIONS``. Both operands of
    WITH must be identifiers, otherwise ``ValueError`` is raised.
    """
    families = set()

    def resolve_level(operand: str | float) -> float:
        if isinstance(operand, float):
            return operand
        families.add(get_licence_family(operand))
        return RESTRICTION_LEVELS[get_licence_family(operand)]

    stack = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append(token)
            continue
        right, left = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min if token == "or" else max)(
                    resolve_level(left), resolve_level(right)
                )
            )
        elif isinstance(left, str) and isinstance(right, str):
            is_downgraded = resolve_level(left) == COPYLEFT and right.startswith(
                LINKING_EXCEPTIONS
            )
            stack.append(WEAK_COPYLEFT if is_downgraded else resolve_level(left))
        else:
            raise ValueError("WITH needs one licence and one exception")
    return resolve_level(stack.pop()), families
