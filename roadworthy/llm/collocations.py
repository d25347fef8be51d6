"""Ranks each language's frequent phrases by collocation strength.

A phrase's score is the minimum over all of its two-way splits. Each split is scored by the Dice coefficient of its
two parts, in parts per million: 1,000,000 if neither part ever occurs without the other.
"""

from math import ceil

from pyspark.sql import DataFrame

from roadworthy.llm.frequent_phrases import SHARD_BYTES, find_frequent_phrases
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    with_exprs,
    get_shuffle_partitions,
)
from roadworthy.sources.workspace import checkpoint_to_workspace

_RANK_MERGE_FAN_IN = 32


def find_collocations(
    docs: DataFrame,
    *,
    support: int = 30,
    max_words: int = 4,
    nested_percent: int = 80,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Score the phrases of 2 to ``max_words`` words that occur at least ``support`` times in a language.

    See ``find_frequent_phrases`` for tokenization and edge cases, and ``score_phrases`` for the output columns.
    """
    counts = checkpoint_to_workspace(
        find_frequent_phrases(docs, support, max_words, shard_bytes=shard_bytes)
    )
    return score_phrases(counts, nested_percent)


def score_phrases(counts: DataFrame, nested_percent: int) -> DataFrame:
    """Score each multi-word phrase, returning ``lang``, ``phrase``, ``occurrences``, the ``score`` of its weakest
    split with that split's ``left_occurrences`` and ``right_occurrences``, and ``language_words``.

    Ties go to the first split. A phrase is dropped if a longer phrase containing it accounts for at least
    ``nested_percent`` percent of its occurrences. The arithmetic is exact for any counts.
    """
    phrases = with_exprs(counts, words="split(phrase, ' ')").filter("size(words) > 1")
    as_decimal = "CAST({} AS decimal(20, 0))".format

    splits = with_exprs(phrases, cut="explode(sequence(1, size(words) - 1))")
    for side, slice_expr in {
        "left": "slice(words, 1, cut)",
        "right": "slice(words, cut + 1, size(words))",
    }.items():
        part_counts = counts.selectExpr(
            "lang", "phrase AS part", f"occurrences AS {side}_occurrences"
        )
        splits = skew_join(
            with_exprs(splits, part=f"array_join({slice_expr}, ' ')"),
            part_counts,
            ["lang", "part"],
        )
    dice_expr = f"{as_decimal('occurrences')} * 2000000 DIV ({as_decimal('left_occurrences')} + right_occurrences)"
    min_split_expr = (
        f"min(struct({dice_expr} AS score, cut, left_occurrences, right_occurrences))"
    )
    scored = aggregate(
        splits, ["lang", "phrase", "occurrences"], weakest=min_split_expr
    )

    ngrams_expr = """flatten(transform(sequence(2, size(words) - 1), width ->
        transform(sequence(1, size(words) - width + 1), start -> array_join(slice(words, start, width), ' '))))"""
    subphrases = phrases.filter("size(words) > 2").selectExpr(
        "lang", f"explode({ngrams_expr}) AS phrase", "occurrences"
    )
    nested_counts = aggregate(
        subphrases, ["lang", "phrase"], in_longer="max(occurrences)"
    )
    non_nested = scored.join(nested_counts, ["lang", "phrase"], "left").filter(
        f"in_longer IS NULL OR {as_decimal('in_longer')} * 100 < {as_decimal('occurrences')} * {nested_percent}"
    )
    word_totals = counts.filter("phrase = ''").selectExpr(
        "lang", "occurrences AS language_words"
    )
    columns = ("lang", "phrase", "occurrences", "weakest.*", "language_words")
    return skew_join(non_nested, word_totals, ["lang"]).select(*columns).drop("cut")


def get_top_collocations(scored: DataFrame, top_k: int) -> DataFrame:
    """Return each language's ``top_k`` rows with their ``rank``, ordered by score, occurrences, then phrase bytes.

    Each language is first ranked within hash buckets, one per shuffle partition. The top rows are then merged 32
    buckets at a time, so no merge task ranks more than 32 times ``top_k`` of them, however large the language is.
    """
    rank_expr = "row_number() OVER (PARTITION BY {} ORDER BY score DESC, occurrences DESC, phrase)".format
    num_buckets = get_shuffle_partitions(scored)
    top_df = with_exprs(scored, heat=f"pmod(xxhash64(phrase), {num_buckets})")
    while num_buckets > 1:
        top_df = with_exprs(top_df, rank=rank_expr("lang, heat")).filter(
            f"rank <= {top_k}"
        )
        top_df = with_exprs(top_df, heat=f"heat DIV {_RANK_MERGE_FAN_IN}")
        num_buckets = ceil(num_buckets / _RANK_MERGE_FAN_IN)
    return (
        with_exprs(top_df, rank=f"CAST({rank_expr('lang')} AS bigint)")
        .filter(f"rank <= {top_k}")
        .drop("heat")
    )
