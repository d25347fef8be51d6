"""Detects credentials in text using only built-in Spark functions.

A credential has up to three parts: an identifier, a secret and an endpoint. Strong patterns are specific enough to
be reported wherever they occur. Weak patterns, such as a user name or a host, are harmless alone and are reported
only if an interval join pairs them with a complementary part in the same scope. A scope is a paragraph or a
``[section]``.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.functions.sql import CUMULATIVE_FRAME, literal, literal_list, names
from roadworthy.operators.frames import aggregate, with_exprs
from roadworthy.sources.workspace import checkpoint_to_workspace

IDENTIFIER, SECRET, ENDPOINT = ROLES = "identifier", "secret", "endpoint"


@dataclass(frozen=True)
class CredentialPattern:
    """A regex for one kind of credential part. A match is valid if group 1 has at least ``shortest`` characters."""

    name: str
    role: str
    pattern: str
    shortest: int = 0
    weak: bool = False


def _build_assignment_regex(key_regex: str, value_regex: str) -> str:
    return rf"""(?i:{key_regex})["']?\x20*+[:=]\x20*+["']?({value_regex})"""


_WORD_START = "(?<![A-Za-z0-9])"
_URL_SCHEMES = "https?|s?ftp|ssh|s3|postgres(?:ql)?|mysql|mongodb|rediss?|amqps?"
_BASE64_40_CHARS = (
    "(?<![A-Za-z0-9+/_.%-])(?=[a-z0-9+/]{0,39}[A-Z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/])"
)
_OCTET = "(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
_PEM_BOUNDARY = "-----{} [A-Z ]{{0,20}}PRIVATE KEY-----"
# The body stops at the next five hyphens, so a truncated key matches only its BEGIN line and never consumes another key.
_PEM_BLOCK = f"{_PEM_BOUNDARY.format('BEGIN')}(?:(?:[^-]++|-(?!----))*+{_PEM_BOUNDARY.format('END')})?"
_PRIVATE_KEY = CredentialPattern("private_key", SECRET, _PEM_BLOCK)

# The order of the patterns breaks ties between spans with the same start offset.
CREDENTIAL_PATTERNS = (
    CredentialPattern(
        "assign",
        SECRET,
        _build_assignment_regex(
            "password|passwd|secret|token|api_?key", "[A-Za-z0-9+/_.=-]+"
        ),
        shortest=6,
    ),
    CredentialPattern("access", IDENTIFIER, "AKIA[A-Z0-9]{16,}"),
    CredentialPattern("hex", SECRET, "(?<![0-9a-f])[0-9a-f]{24,}"),
    _PRIVATE_KEY,
    CredentialPattern("url_login", SECRET, r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)"),
    CredentialPattern(
        "short_secret",
        SECRET,
        _WORD_START
        + _build_assignment_regex("pwd|pass|pin|key|auth", r"""[^\s"',;]{4,}"""),
        weak=True,
    ),
    CredentialPattern("blob", SECRET, _BASE64_40_CHARS, weak=True),
    CredentialPattern(
        "user",
        IDENTIFIER,
        _WORD_START
        + _build_assignment_regex(
            "user(?:_?name)?|login|(?:client|account|key)_?id", "[A-Za-z0-9_.@-]+"
        ),
        weak=True,
    ),
    CredentialPattern(
        "host",
        ENDPOINT,
        _WORD_START
        + _build_assignment_regex("host(?:name)?|server|endpoint", "[A-Za-z0-9_.:/-]+"),
        weak=True,
    ),
    CredentialPattern(
        "url",
        ENDPOINT,
        rf"{_WORD_START}(?:{_URL_SCHEMES})://(?:[^\s/@]++@)?[A-Za-z0-9.-]+(?::[0-9]+)?",
        weak=True,
    ),
    CredentialPattern(
        "address",
        ENDPOINT,
        rf"(?<![0-9.]){_OCTET}(?:\.{_OCTET}){{3}}(?::[0-9]+)?(?!\.?[0-9])",
        weak=True,
    ),
)

_SCOPE_DELIMITER = CredentialPattern(
    "scope", "", r"\n(?=[ \t\r]*+\n|\[[^\]\n]++\][ \t\r]*+\n)"
)
_SCOPE_KEYS = ["doc_id", "text_hash", "scope"]
_JOIN_BIN_CHARS = 256
_SPAN_TYPE = """array<struct<kind: string, role: string, start: bigint, end: bigint, linked: boolean,
    identifier: bigint, secret: bigint, endpoint: bigint>>"""


def find_credentials(docs: DataFrame, *, max_distance: int | None = None) -> DataFrame:
    """Scan each row's full ``text`` and return its ``doc_id`` and credential ``spans``.

    A span is a full, leftmost match that does not overlap others of its kind. It has ``kind``, ``role``, and ``start``
    and ``end`` (exclusive) offsets in code points. A secret also has the start offsets of the nearest ``identifier``
    and ``endpoint`` in its scope, and each of those has the start offset of the nearest ``secret``. Ties go to the
    earlier match. The distance is unlimited unless ``max_distance`` is given, in characters. A span with such a related
    match is ``linked``, and weak kinds are reported only when linked. A private key extends to its END line, and scope
    delimiters inside it are ignored. Spans are sorted by start offset, then in ``CREDENTIAL_PATTERNS`` order.

    Null or empty text has no spans. Rows with a null or duplicate ``doc_id`` each get the spans of their own text.
    There is no limit on text length or match count, other columns are ignored, and empty input returns no rows.
    """
    if max_distance is not None and max_distance < 1:
        raise ValueError("The reach must be at least 1")
    texts = docs.selectExpr(
        "CAST(doc_id AS bigint) AS doc_id", "CAST(text AS string) AS text"
    )
    texts = with_exprs(texts, text_hash="xxhash64(text)")
    matches = checkpoint_to_workspace(_find_all_matches(texts))
    with_links = with_exprs(
        _link_related_matches(matches, max_distance),
        linked=f"coalesce({names(ROLES)}) IS NOT NULL",
    )
    span_expr = f"struct(kind, role, start, end, linked, {names(ROLES)})"
    matches = with_links.filter("linked OR NOT weak")
    sorted_spans_expr = (
        f"sort_array(collect_list(struct(start, number, {span_expr} AS span)))"
    )
    doc_spans = aggregate(
        matches, ["doc_id", "text_hash"], spans=f"{sorted_spans_expr}.span"
    ).toDF("found_id", "found_hash", "spans")
    joined = texts.join(
        doc_spans, F.expr("doc_id <=> found_id AND text_hash = found_hash"), "left"
    )
    return joined.selectExpr(
        "doc_id", f"coalesce(spans, CAST(array() AS {_SPAN_TYPE})) AS spans"
    )


def _find_all_matches(texts: DataFrame) -> DataFrame:
    """Return every match of every pattern, with its offsets and scope."""
    # Prefilter: nothing is reported without a secret or a strong match, and few texts contain one.
    prefilter_regex = "|".join(
        kind.pattern
        for kind in CREDENTIAL_PATTERNS
        if kind.role == SECRET or not kind.weak
    )
    match_exprs = ", ".join(
        _extract_matches(pattern_id, kind)
        for pattern_id, kind in enumerate((*CREDENTIAL_PATTERNS, _SCOPE_DELIMITER))
    )
    matches = texts.filter(f"text RLIKE {literal(prefilter_regex)}").selectExpr(
        "doc_id", "text_hash", f"inline(concat({match_exprs}))"
    )
    doc_partition = "PARTITION BY doc_id, text_hash"
    with_end = with_exprs(
        matches.distinct(),
        end=f"sum(gap + width) OVER ({doc_partition}, number ORDER BY place {CUMULATIVE_FRAME})",
    )
    running_window = f"OVER ({doc_partition} ORDER BY start, number {CUMULATIVE_FRAME})"
    in_private_key = f"start < max(IF(number = {CREDENTIAL_PATTERNS.index(_PRIVATE_KEY)}, end, 0)) {running_window}"
    with_offsets = with_exprs(
        with_exprs(with_end, start="end - width"), in_key=in_private_key
    )
    scope_expr = (
        f"count_if(number = {len(CREDENTIAL_PATTERNS)} AND NOT in_key) {running_window}"
    )
    return (
        with_exprs(with_offsets, scope=scope_expr)
        .filter(f"counts AND number < {len(CREDENTIAL_PATTERNS)}")
        .selectExpr(
            *_SCOPE_KEYS,
            "number",
            f"array({literal_list(kind.name for kind in CREDENTIAL_PATTERNS)})[number] AS kind",
            f"array({literal_list(kind.role for kind in CREDENTIAL_PATTERNS)})[number] AS role",
            f"number IN ({literal_list(pattern_id for pattern_id, kind in enumerate(CREDENTIAL_PATTERNS) if kind.weak)}) AS weak",
            "start",
            "end",
        )
    )


def _extract_matches(pattern_id: int, kind: CredentialPattern) -> str:
    """Build a SQL expression for the pattern's matches in ``text``.

    Spark does not expose match offsets, so each match records its width and the gap before it.
    """
    pattern = literal(kind.pattern)
    is_valid = (
        f"length(regexp_extract(piece.hit, {pattern}, 1)) >= {kind.shortest}"
        if kind.shortest
        else "true"
    )
    segments_expr = f"zip_with(regexp_extract_all(text, {pattern}, 0), split(text, {pattern}), (hit, gap) -> struct(hit, gap))"
    return f"""transform(filter({segments_expr}, piece -> piece.hit IS NOT NULL), (piece, place) -> named_struct(
        'number', {pattern_id}, 'place', place, 'gap', length(piece.gap), 'width', length(piece.hit),
        'counts', {is_valid}))"""


def _link_related_matches(matches: DataFrame, max_distance: int | None) -> DataFrame:
    """Add a column per role with the start offset of the nearest related match, using an interval join per scope.

    The matches of one role divide their scope into intervals. Each interval has only two candidates for the nearest
    match: the one that ends last among those already started, and the next to start. A match falls into one interval
    of each complementary role and joins to it on the bin of its start offset, which avoids a cross join in the scope.
    """
    scope_window = f"PARTITION BY {names(_SCOPE_KEYS)}"
    role_window = f"{scope_window}, role ORDER BY start, number"
    intervals = matches.selectExpr(
        *_SCOPE_KEYS,
        "role AS offered",
        f"max_by(struct(start, end), struct(end, -start)) OVER ({role_window} {CUMULATIVE_FRAME}) AS started",
        f"lead(struct(start, end)) OVER ({role_window}) AS coming",
        f"IF(row_number() OVER ({role_window}) = 1, min(start) OVER ({scope_window}), start) AS low",
        f"coalesce(lead(start) OVER ({role_window}) - 1, max(start) OVER ({scope_window})) AS high",
    ).filter("low <= high")

    def with_join_key(df: DataFrame, side_expr: str, bin_expr: str) -> DataFrame:
        # Wrapping the key in a struct makes the join null-safe on doc_id.
        return with_exprs(
            with_exprs(df, cell=bin_expr),
            cell=f"struct({names(_SCOPE_KEYS)}, {side_expr} AS side, cell)",
        )

    bins_expr = (
        f"explode(sequence(low DIV {_JOIN_BIN_CHARS}, high DIV {_JOIN_BIN_CHARS}))"
    )
    binned_intervals = with_join_key(
        intervals, f"offered = '{SECRET}'", bins_expr
    ).withColumnRenamed("cell", "offered_cell")
    binned_matches = with_join_key(
        matches, f"role <> '{SECRET}'", f"start DIV {_JOIN_BIN_CHARS}"
    )
    joined = binned_matches.join(
        binned_intervals.drop(*_SCOPE_KEYS),
        F.expr("cell = offered_cell AND start BETWEEN low AND high"),
        "left",
    )

    distance_to = "greatest({0}.start - end, start - {0}.end, 0)".format
    nearest_expr = f"IF(coming IS NOT NULL AND {distance_to('coming')} < {distance_to('started')}, coming, started)"
    in_range = (
        "true"
        if max_distance is None
        else f"{distance_to('nearest')} <= {max_distance}"
    )
    role_aggs = {
        role: f"min(IF(offered = '{role}' AND {in_range}, nearest.start, NULL))"
        for role in ROLES
    }
    return aggregate(
        with_exprs(joined, nearest=nearest_expr), matches.columns, **role_aggs
    )
