"""Tests for licence phrase match positions and operator precedence in SPDX expressions."""

from random import Random

import pytest

from roadworthy.llm.licence_notices import find_licences
from roadworthy.llm.licence_terms import evaluate, to_postfix
from roadworthy.llm.queries import document_licences
from tests.llm import plain
from tests.llm.corpora import make_edge_case_documents, make_documents
from tests.support.tables import assert_same_rows, collect_rows

EXPECTED_FINDINGS = {
    "Nothing is said.": ([], 0.0),
    "# Released under the\n# MIT License.": (["mit"], 0.2),
    "GNU Lesser General Public License": (["gpl", "lgpl"], 0.4),
    "CC-BY-NC 4.0": (["cc-by", "cc-by-nc"], 0.8),
    "Creative Commons Attribution-NoDerivs 3.0": (["cc-by", "cc-by-nd"], 0.8),
    "Creative Commons Attribution Non-Commercial 4.0": (["cc-by", "cc-by-nc"], 0.8),
    "Creative Commons Attribution-Share Alike 3.0": (["cc-by", "cc-by-sa"], 0.6),
    "CC BY 2.5 ShareAlike, non commercial": (["cc-by", "cc-by-nc-sa"], 0.8),
    "CC BY 4.0, unlike the non-commercial one": (["cc-by"], 0.2),
    "SPDX-License-Identifier: GPL-3.0-only WITH made-up-thing": (["gpl"], 0.6),
    "Apache License. All rights reserved.": (["apache", "reserved"], 1.0),
    "é /* SPDX-License-Identifier: (GPL-2.0+ OR BSD-3-Clause) */": (
        ["bsd", "gpl"],
        0.2,
    ),
    "<!-- spdx-license-identifier: CC-BY-NC-4.0 or MIT -->": (
        ["cc-by", "cc-by-nc", "mit"],
        0.2,
    ),
    "SPDX-License-Identifier: MIT SPDX-License-Identifier: MPL-2.0\nOR 0BSD": (
        ["mit", "mpl"],
        0.4,
    ),
    "SPDX-License-Identifier: MIT AND": (["unknown"], 0.9),
    "Add an SPDX license identifier": ([], 0.0),
}


@pytest.mark.parametrize(
    ("expression", "postfix", "restriction"),
    [
        ("MIT OR GPL-3.0 AND CC-BY-NC-4.0", "mit gpl-3.0 cc-by-nc-4.0 and or", 0.2),
        ("(MIT OR GPL-3.0) AND CC-BY-NC-4.0", "mit gpl-3.0 or cc-by-nc-4.0 and", 0.8),
        (
            "MIT and GPL-2.0 with Classpath-exception-2.0",
            "mit gpl-2.0 classpath-exception-2.0 with and",
            0.4,
        ),
        (
            "Mitre-1.0 OR LicenseRef-ours, and more prose",
            "mitre-1.0 licenseref-ours more and or",
            0.9,
        ),
        pytest.param("(" * 5000 + "CC0-1.0" + ")" * 5000, "cc0-1.0", 0.0, id="deep"),
    ],
)
def test_spdx_operator_precedence(expression, postfix, restriction):
    assert to_postfix(expression) == postfix.split()
    assert evaluate(postfix.split())[0] == restriction


def test_random_expressions_match_expression_tree_values():
    rng = Random(0)
    leaves = {
        "0BSD": 0.0,
        "MIT": 0.2,
        "GPL-2.0 WITH GCC-exception-2.0": 0.4,
        "GPL-2.0 WITH other": 0.6,
        "ours": 0.9,
    }

    def generate_expression(depth, inside_and=False):
        if not depth or rng.random() < 0.2:
            return rng.choice(list(leaves.items()))
        is_and = rng.random() < 0.5
        operands, values = zip(
            *(generate_expression(depth - 1, is_and) for _ in range(rng.randint(2, 3)))
        )
        text = (" AND " if is_and else " OR ").join(operands)
        return f"({text})" if inside_and and not is_and else text, (
            max if is_and else min
        )(values)

    for expression, expected in (generate_expression(4) for _ in range(300)):
        assert evaluate(to_postfix(expression))[0] == expected


@pytest.mark.parametrize(
    "expression",
    ["", "()", "OR MIT", "MIT OR", "(MIT", "(A OR B) WITH C", "A WITH B WITH C"],
)
def test_rejects_malformed_expressions(expression):
    with pytest.raises(ValueError):
        evaluate(to_postfix(expression))


def test_notices_and_spdx_tags_yield_labels_and_max_restriction(spark):
    texts = list(EXPECTED_FINDINGS)
    rows = find_licences(make_documents(spark, texts)).collect()
    assert {
        texts[row.doc_id]: (row.labels, row.restriction) for row in rows
    } == EXPECTED_FINDINGS


def assert_core_phrases_found(spark, data_dir, docs):
    licences_df = document_licences(spark, data_dir)
    assert_same_rows(
        licences_df.drop("labels", "score"),
        [doc | plain.detect_core_licences(doc["text"]) for doc in docs],
    )
    assert all(
        set(row["base_labels"].split(",")) - {""} <= set(row["labels"].split(","))
        for row in collect_rows(licences_df)
    )


def test_phrase_positions_match_reference_on_sample_corpus(
    spark, sample_dir, sample_docs
):
    assert_core_phrases_found(spark, sample_dir, sample_docs)


def test_phrase_positions_match_reference_on_random_and_edge_case_rows(spark, tmp_path):
    fragments = [
        "cc",
        "CC",
        "by",
        "general public",
        "License",
        "all rights",
        "reserved",
        "é",
        " ",
        "0",
        *" \n-_[ ",
    ]
    rng = Random(0)
    docs = make_edge_case_documents(
        spark,
        ["".join(rng.choices(fragments, k=60)) for _ in range(1500)]
        + ["cc by " * 50_000],
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    assert_core_phrases_found(spark, str(tmp_path), collect_rows(docs))
    assert find_licences(docs.limit(0)).collect() == []
