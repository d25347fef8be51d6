"""Small test corpora. All texts are synthetic."""

from random import Random

import pyarrow as pa

DOCUMENT_TYPES = {
    "doc_id": pa.int64(),
    "text": pa.string(),
    "lang": pa.string(),
    "source": pa.string(),
}

# Names that collide with the operators' output and intermediate columns, plus one that triggers Spark variable substitution.
CONFLICTING_COLUMNS = "kept score version label draw rate copy copies document spans verdict owner size row_key key_0 ${a}".split()


def prose(seed, length):
    """Generate ``length`` random words, varied enough that two texts share no long n-gram by chance."""
    rng = Random(seed)
    syllables = "ba ke li mo nu ra se ti vo zu an el im or us".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(length)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "\n\n",
    "one",
    "Two WORDS",
    "1234 5678 !!!",
    "a\x00b \x1c c d e \x85 f",
    "Émile ÉMILE İstanbul Straße 🚕🚕 漢字 テスト",
    "same line\nsame line\r\n same line\nsame line",
    "a b c d e " * 5,
    "x" * 300_000,
    prose("very long", 150_000),
]


def make_documents(spark, texts, **columns):
    """Create a documents DataFrame from ``texts``, with sequential IDs from 0 unless ``doc_id`` is given."""
    values = {
        "doc_id": list(range(len(texts))),
        "text": list(texts),
        "lang": None,
        "source": None,
    } | columns
    column_data = {
        name: value if isinstance(value, list) else [value] * len(texts)
        for name, value in values.items()
    }
    return spark.createDataFrame(
        pa.table(
            column_data,
            pa.schema(dict.fromkeys(column_data, pa.string()) | DOCUMENT_TYPES),
        )
    )


def make_edge_case_documents(spark, texts=()):
    """Create documents from the edge cases and ``texts``, with nulls, a duplicate row, a reused ID and conflicting columns."""
    texts = [*EDGE_CASE_TEXTS, *texts]
    ids = [*range(len(texts)), 4, 5, None, None, -(2**63), 2**63 - 1]
    texts += [
        texts[4],
        prose("reused id", 30),
        prose("no id", 30),
        None,
        prose("least", 30),
        prose("greatest", 30),
    ]
    sources = [[None, "", "web"][i % 3] for i in range(len(texts))]
    return make_documents(
        spark,
        texts,
        doc_id=ids,
        lang=sources,
        source=sources,
        **dict.fromkeys(CONFLICTING_COLUMNS, "theirs"),
    )
