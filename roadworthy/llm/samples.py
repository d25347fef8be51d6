"""Size-limited document sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadworthy.llm.tasks import document_id


def sample_documents(
    docs: DataFrame, eligible: DataFrame, max_ids: int, seed: int = 0
) -> DataFrame:
    """Sample up to ``max_ids`` ids from ``eligible`` by smallest hash, and return the matching documents.

    The ids are pre-filtered to about twice that number, so no task has to sort them all. The limit keeps them small
    enough to broadcast, which avoids shuffling the text. Null ids are never sampled.
    """
    ids = eligible.select(document_id()).filter("doc_id IS NOT NULL")
    fraction = (2 * max_ids + 100) / max(
        ids.agg(F.approx_count_distinct("doc_id")).first()[0], 1
    )
    id_hash = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 62))
    sampled_ids = (
        ids.filter(id_hash < fraction * (1 << 62))
        .distinct()
        .orderBy(id_hash, "doc_id")
        .limit(max_ids)
    )
    return docs.join(F.broadcast(sampled_ids), "doc_id", "left_semi")
