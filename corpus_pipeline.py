"""Build a training corpus from raw documents: filter, deduplicate, decontaminate, mix and tokenise.

    spark-submit corpus_pipeline.py DATA_DIR FOLDER

Each stage takes the session, the previous stage's output and the data folder. Every stage except the last
preserves the input schema, regardless of column names. Empty input produces empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from roadworthy.llm.decontamination import drop_contaminated, find_leaks
from roadworthy.llm.mixing import mix_sources, with_shuffle_keys
from roadworthy.llm.near_duplicates import drop_near_duplicates
from roadworthy.llm.quality import (
    fit_quality_model,
    filter_by_quality,
    select_trusted_documents,
)
from roadworthy.llm.queries import read_corpus_table
from roadworthy.llm.token_files import read_tokens, write_tokens
from roadworthy.session import build_session
from roadworthy.sources.workspace import (
    resolve_job_folder,
    next_run_path,
    write_run_table,
)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, too short, repetitive, or unlike those labelled good in the data folder.

    Each text is scored independently and without truncation, so duplicate rows get the same result.
    Documents that score exactly at the threshold are kept.
    """
    labelled_docs, labels = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "labels")
    )
    return filter_by_quality(
        docs, fit_quality_model(select_trusted_documents(labelled_docs, labels), docs)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share at least 80% of their five-word shingles, keeping the smallest id.

    Texts are compared without truncation, and duplicate rows are reduced to one. Rows with a null id or with
    null or empty text are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop every row whose text contains at least one benchmark item, regardless of text length.

    Duplicate rows get the same result, rows with a null id are checked as usual, and null and empty texts are kept.
    """
    return drop_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample one shuffled epoch, weighting each source (including null) by the square root of its size.

    Null, empty and very long texts are sampled as usual, without truncation. Duplicate rows are sampled the same
    number of times.
    """
    return mix_sources(docs)


def tokenise(
    spark: SparkSession, docs: DataFrame, sf_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids and return its ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    The token stream follows the mixture's shuffle order, which depends on the rows and not on their physical layout.
    Each duplicate row gets its own position. Texts are encoded without truncation, and null is treated as empty.
    """
    folder = resolve_job_folder(spark, folder, "tokens")
    write_tokens(with_shuffle_keys(docs), folder, order=["shuffle_key"])
    return read_tokens(spark, folder, with_ids=False)


STAGES = [
    ("quality", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("tokens", tokenise),
]


def run(spark: SparkSession, sf_dir: str, *, folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materialising each output as Parquet, and return the final output.

    Stage outputs are written to ``<folder>/<stage>/run=N`` and token ids to ``<folder>/token_store/run=N``. If no
    folder is given, a new one is created under the session's shared folder.
    """
    folder = resolve_job_folder(spark, folder, "corpus")
    stage_kwargs = {tokenise: {"folder": next_run_path(spark, folder, "token_store")}}
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_run_table(
            stage(spark, docs, sf_dir, **stage_kwargs.get(stage, {})), folder, name
        )
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "folder", help="the folder for each stage's result and the token store"
    )
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir, folder=arguments.folder)
