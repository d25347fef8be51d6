"""Incremental compliance check for repeated runs on one folder. Each response log file is read only once."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadworthy.operators.shards import SHARD_COUNT, plan_shards
from roadworthy.operators.verdict import compute_verdicts
from roadworthy.plans.checks import apply_check
from roadworthy.policy import STANDARD_POLICY, Policy
from roadworthy.settings import RUN_DATE, get_encryption_key
from roadworthy.sources.answer_index import AnswerIndex
from roadworthy.sources.shard_store import ShardStore
from roadworthy.sources.tables import read_roster, stream_table
from roadworthy.sources.workspace import resolve_job_folder
from roadworthy.streaming.runner import TriggerConfig, run_stream

# Every batch writes a full version of the index, so process all new files in a single batch.
_SINGLE_BATCH_SCHEDULE = TriggerConfig(files_per_batch=2**31 - 1)


def compliance_check_indexed(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    shard_count: int = SHARD_COUNT,
    policy: Policy = STANDARD_POLICY,
) -> DataFrame:
    """Run ``compliance_check`` against an index of the latest responses, persisted in ``folder`` between runs.

    The index is first updated with any new log files. Older response bodies are never reread or reparsed, and the join
    shuffles only the roster, so the cost of a run scales with the roster and the new responses, not the whole log.
    """
    folder = resolve_job_folder(spark, folder, "compliance_check_indexed")
    index = AnswerIndex(spark, folder)
    roster = read_roster(spark, data_dir)
    response_stream = stream_table(
        spark, data_dir, "registry_responses", _SINGLE_BATCH_SCHEDULE.files_per_batch
    )
    run_stream(response_stream, folder, index.add, _SINGLE_BATCH_SCHEDULE)

    results = apply_check(
        roster, lambda df: compute_verdicts(index.attach_to(df, policy), policy)
    )
    store = ShardStore(spark, folder, run_date, get_encryption_key(spark))
    store.write(results, plan_shards(roster, shard_count))
    return store.read(results.schema)
