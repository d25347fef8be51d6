"""End-to-end queries that run each corpus operator on a full table, given a session and the data directory.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic), ``benchmark``
(item_id, text), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding, label), each stored as
``<table>.parquet``.
"""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.sql import literal, literal_list
from roadworthy.llm.collocations import find_collocations, get_top_collocations
from roadworthy.llm.common_lines import build_line_index, drop_common_lines
from roadworthy.llm.credentials import SECRET, find_credentials
from roadworthy.llm.decontamination import find_leaks, flag_contaminated
from roadworthy.llm.language_id import fit_language_model, identify_languages
from roadworthy.llm.licence_notices import CORE_PHRASES, find_licences
from roadworthy.llm.main_text import extract_main_text
from roadworthy.llm.mixing import replicate, compute_source_rates
from roadworthy.llm.near_duplicates import SimilarityConfig, find_near_duplicate_groups
from roadworthy.llm.quality import (
    fit_quality_model,
    evaluate_quality,
    select_trusted_documents,
)
from roadworthy.llm.tasks import configure_arrow_batch_size
from roadworthy.llm.token_files import read_tokens, write_tokens
from roadworthy.llm.vector_codes import compress_vectors
from roadworthy.llm.web_archives import (
    find_revisits,
    normalise_archives,
    read_index,
    read_records,
    write_archives,
)
from roadworthy.operators.frames import aggregate, skew_join, with_exprs
from roadworthy.sources.workspace import glob_escaped, resolve_job_folder

_IS_HELD_OUT = "coalesce(crc32(CAST(CAST(doc_id AS string) AS binary)) % 3 = 1, false)"
_CORE_CREDENTIAL_KINDS = ("assign", "access", "hex")


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table without enforcing a schema, and configure the session's Arrow batch size for large rows."""
    configure_arrow_batch_size(spark)
    return spark.read.parquet(f"{glob_escaped(data_dir)}/{name}.parquet")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third of the documents are flagged ``held_out`` and excluded from training."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = identify_languages(
        docs, fit_language_model(docs.filter(f"NOT {_IS_HELD_OUT}"))
    )
    return predictions.selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write all documents as token ids in ``doc_id`` order, then read back a summary row for each document."""
    folder = resolve_job_folder(spark, folder, "tokens")
    write_tokens(read_corpus_table(spark, data_dir, "documents"), folder)
    return read_tokens(spark, folder, with_ids=False)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document, keeping those that pass the heuristic rules and resemble the ones labelled high quality."""
    docs = read_corpus_table(spark, data_dir, "documents")
    trusted_docs = select_trusted_documents(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    return evaluate_quality(docs, fit_quality_model(trusted_docs, docs))


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, along with its length in code points."""
    articles = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return with_exprs(articles, n_chars="CAST(length(text) AS bigint)")


def duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates transitively, linking documents whose 3-word shingles have Jaccard similarity >= 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), SimilarityConfig(3, 0.85)
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's credentials as ``kind:start:end``, with counts and a digest for the three core kinds.

    ``credentials`` groups related spans: it has the start offsets ``identifier:secret:endpoint`` of each linked secret.
    """
    detections = find_credentials(read_corpus_table(spark, data_dir, "documents"))
    span_list_template = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"
    core_spans = (
        f"filter(spans, span -> span.kind IN ({literal_list(_CORE_CREDENTIAL_KINDS)}))"
    )
    count_exprs = (
        f"size(filter(spans, span -> span.kind = {literal(kind)})) + 0L AS n_{kind}"
        for kind in _CORE_CREDENTIAL_KINDS
    )
    linked_secrets = (
        f"filter(spans, span -> span.linked AND span.role = {literal(SECRET)})"
    )
    start_offsets = "array_join(CAST(array(span.identifier, span.start, span.endpoint) AS array<string>), ':', '')"
    return detections.selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({span_list_template.format(core_spans)}, 256) AS base_sha256",
        f"{span_list_template.format('spans')} AS spans",
        f"array_join(transform({linked_secrets}, span -> {start_offsets}), ',') AS credentials",
    )


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item, and identify the matching item."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return flag_contaminated(
        docs, find_leaks(docs, read_corpus_table(spark, data_dir, "benchmark"))
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines that appear in ten or more documents, and return a digest of each document's remaining text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    cleaned = drop_common_lines(
        docs, build_line_index(docs, fewest_documents=10), documents=10
    )
    return cleaned.selectExpr(
        "doc_id", "n_lines", "n_dropped", "sha2(text, 256) AS kept_sha256"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one shuffled epoch, weighting each source by the square root of its size. Returns one row per copy."""
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "text"
    )
    return replicate(docs, compute_source_rates(docs)).select(
        "document.*", "copy", "copies", "rate", "shuffle_key"
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licences it mentions; ``score`` measures how much they restrict reuse.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` summarise the matches of the three core phrases.
    """
    licences = find_licences(read_corpus_table(spark, data_dir, "documents"))
    return with_exprs(
        licences,
        core=f"filter(notices, notice -> notice.phrase IN ({literal_list(CORE_PHRASES)}))",
    ).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(core) AS bigint) AS n_base",
        "array_min(core.word) AS first_word",
        "array_max(core.word) AS last_word",
        "array_join(array_sort(array_distinct(core.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "restriction AS score",
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language. ``a`` is the phrase count, ``n`` is the language's word count,
    and ``l`` and ``r`` are the counts of the left and right parts at the phrase's weakest split.
    """
    ranked = get_top_collocations(
        find_collocations(read_corpus_table(spark, data_dir, "documents")), 2000
    )
    count_exprs = (
        "occurrences AS a",
        "left_occurrences AS l",
        "right_occurrences AS r",
        "language_words AS n",
    )
    return ranked.selectExpr("lang", "rank", "phrase", *count_exprs, "score")


def compressed_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantise each embedding to 16 bytes, and report its error, its label's total error and a codebook digest."""
    compressed = compress_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), carried=("vec_id", "label")
    )
    # Wrap the label in a struct to make the join null-safe.
    codes = compressed.codes.selectExpr(
        "row.vec_id", "struct(row.label) AS label", "lower(hex(code)) AS code", "error"
    )
    label_errors = aggregate(
        codes,
        ["label"],
        label_error="IF(count(error) = count(*), try_sum(error), NULL)",
    )
    digest = sha256(
        ",".join(map(str, compressed.codebooks.ravel())).encode()
    ).hexdigest()
    return skew_join(codes, label_errors, ["label"]).selectExpr(
        "vec_id",
        "code",
        "error",
        "label_error",
        f"{literal(digest)} AS codebooks_sha256",
    )


def archived_pages(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Archive all pages, make the archives seekable with deduplicated payloads, and return each record's metadata."""
    folder = resolve_job_folder(spark, folder, "web_archives")
    archives = write_archives(
        read_corpus_table(spark, data_dir, "pages"), f"{folder}/streams"
    )
    normalised = normalise_archives(
        archives, f"{folder}/seekable", revisits=find_revisits(archives)
    )
    if corrupt_archive := normalised.filter("problem IS NOT NULL").first():
        raise OSError(f"{corrupt_archive.source}: {corrupt_archive.problem}")
    records = read_records(read_index(spark, f"{folder}/seekable"), with_payloads=False)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
