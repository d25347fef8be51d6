"""Detects licence notices and SPDX tags, matching all phrases in a single pass with an Aho-Corasick automaton.

Text is tokenized into runs of digits, letters and non-ASCII characters, with A to Z lowercased. A phrase therefore
matches regardless of any punctuation, comment markers or line breaks between its words.
"""

import re
from collections.abc import Iterator, Mapping
from functools import partial
from itertools import takewhile

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from roadworthy.llm.licence_terms import (
    RESTRICTION_LEVELS,
    UNKNOWN,
    evaluate,
    to_postfix,
)
from roadworthy.llm.tasks import document_id, apply_text_udf
from roadworthy.llm.words import ALPHANUMERIC_CLASSES

# Phrases from licence names and standard notices, mapped to their licence family.
CORE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
PHRASES = CORE_PHRASES | {
    "cc0": "cc0",
    "free and unencumbered software released into the public domain": "unlicense",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "creative commons attribution": "cc-by",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "free documentation license": "gfdl",
}

# Spelling variants of the modifiers that may follow a Creative Commons licence name, in any order.
CC_MODIFIERS = {
    **dict.fromkeys(("nc", "noncommercial", "non commercial"), "nc"),
    **dict.fromkeys(
        (
            "nd",
            "noderivs",
            "no derivs",
            "noderivatives",
            "no derivatives",
            "no derivative works",
        ),
        "nd",
    ),
    **dict.fromkeys(("sa", "sharealike", "share alike"), "sa"),
}

_SPDX_TAG = "spdx license identifier"
_SPDX_EXPRESSION = re.compile(
    rb"identifier[ \t]*:([-A-Za-z0-9.+:() \t]*)", re.IGNORECASE
)
_WORD_TRANSLATION_TABLE = bytes(
    byte if ALPHANUMERIC_CLASSES[byte] else ord(" ") for byte in range(256)
).lower()

_FINDINGS_TYPE = pa.struct(
    {
        "n_words": pa.int64(),
        "notices": pa.list_(
            pa.struct({"word": pa.int64(), "phrase": pa.string(), "label": pa.string()})
        ),
        "tags": pa.list_(
            pa.struct(
                {
                    "word": pa.int64(),
                    "expression": pa.string(),
                    "restriction": pa.float64(),
                }
            )
        ),
        "labels": pa.list_(pa.string()),
        "restriction": pa.float64(),
    }
)


def find_licences(docs: DataFrame, phrases: Mapping[str, str] = PHRASES) -> DataFrame:
    """Return ``doc_id`` and the licence findings in ``text`` for every input row, including duplicates.

    - ``n_words``: the word count. Positions are zero-based word offsets.
    - ``notices``: every phrase match, including overlapping ones, as ``word``, ``phrase`` and ``label``.
    - ``tags``: every ``SPDX-License-Identifier:``, as ``word``, ``expression`` and ``restriction``. The restriction
      is null for a malformed expression, which is treated as an unknown licence.
    - ``labels``: the sorted, distinct licence families from notices and tags. A Creative Commons name is listed
      both with and without its modifiers.
    - ``restriction``: the highest restriction level, from 0 (none stated, or public domain) to 1 (all rights
      reserved). A phrase nested in a longer phrase or in a tag's expression is not scored separately.

    Null text is treated as empty, with no words and no findings. Null IDs are passed through. Texts are never
    truncated, other columns are ignored, and empty input returns no rows.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**CC_MODIFIERS, **phrases, _SPDX_TAG: None}.items():
        words = _tokenize(phrase.encode())
        automaton.add_word(_join_padded(words), (len(words), phrase, label))
    automaton.make_automaton()
    findings = apply_text_udf(partial(_scan, automaton), _FINDINGS_TYPE)
    return docs.select(document_id(), findings.alias("found")).select(
        "doc_id", "found.*"
    )


def _tokenize(text: bytes) -> list[bytes]:
    return text.translate(_WORD_TRANSLATION_TABLE).split()


def _join_padded(words: list[bytes]) -> str:
    """Join words with a space on both sides of each, so that only whole words match."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def _iter_phrase_matches(
    automaton: ahocorasick.Automaton, padded: str
) -> Iterator[tuple[int, int, str, str | None]]:
    """Yield the start word offset, exclusive stop word offset, phrase and label of each match."""
    prev_end = stop = 0
    for end, (length, phrase, label) in automaton.iter(padded):
        stop += padded.count(" ", prev_end, end)
        prev_end = end
        yield stop - length, stop, phrase, label


def _scan(automaton: ahocorasick.Automaton, text: bytes) -> tuple:
    words = _tokenize(text)
    matches = sorted(
        _iter_phrase_matches(automaton, _join_padded(words)),
        key=lambda match: (match[0], -match[1]),
    )
    expressions = _extract_spdx_expressions(
        text, [start for start, _, _, label in matches if label is None]
    )
    notices = []
    tags = []
    labels = set()
    max_restriction = 0.0
    max_stop = 0
    modifiers = {
        start: (stop, label)
        for start, stop, phrase, label in matches
        if phrase in CC_MODIFIERS
    }
    for start, stop, phrase, label in (
        match for match in matches if match[2] not in CC_MODIFIERS
    ):
        if label is not None:
            notices.append((start, phrase, label))
            stop, full_label = (
                _parse_cc_modifiers(stop, modifiers, words)
                if label == "cc-by"
                else (stop, label)
            )
            restriction = RESTRICTION_LEVELS.get(full_label)
            families = {label, full_label}
        elif start in expressions:
            stop += len(_tokenize(expressions[start].encode()))
            restriction, families = _evaluate_expression(expressions[start])
            tags.append((start, expressions[start], restriction))
        else:
            continue
        labels |= families
        if stop > max_stop:
            max_restriction = max(
                max_restriction, UNKNOWN if restriction is None else restriction
            )
            max_stop = stop
    return len(words), notices, tags, sorted(labels), max_restriction


def _parse_cc_modifiers(
    stop: int, modifiers: dict[int, tuple[int, str]], words: list[bytes]
) -> tuple[int, str]:
    """Parse the modifiers after a Creative Commons name and return their stop offset and the resulting family.

    Each modifier may be preceded by a version of up to two numeric tokens.
    """
    seen = set()
    while (
        next_start := stop + len(list(takewhile(bytes.isdigit, words[stop : stop + 2])))
    ) in modifiers:
        stop, modifier = modifiers[next_start]
        seen.add(modifier)
    return stop, "cc-by" + "-nc" * ("nc" in seen) + (
        "-nd" if "nd" in seen else "-sa" * ("sa" in seen)
    )


def _extract_spdx_expressions(text: bytes, tag_starts: list[int]) -> dict[int, str]:
    """Map each tag's word offset to the expression after its colon, up to the next line or tag.

    Tags without a colon are skipped.
    """
    if not tag_starts:
        return {}
    word_mask = np.frombuffer(text.translate(ALPHANUMERIC_CLASSES), np.int8)
    offsets = np.flatnonzero(np.diff(word_mask, prepend=0) == 1)
    ends = [*offsets[tag_starts[1:]], len(text)]
    matches = {
        start: _SPDX_EXPRESSION.match(text, offsets[start + 2], end)
        for start, end in zip(tag_starts, ends)
    }
    return {
        start: match[1].decode().strip(" \t-")
        for start, match in matches.items()
        if match
    }


def _evaluate_expression(expression: str) -> tuple[float | None, set[str]]:
    try:
        return evaluate(to_postfix(expression))
    except ValueError:
        return None, {"unknown"}
