"""Monitors lookup traffic: windowed health metrics and bursts of repeated requests."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import time_bucket, utc_epoch_day
from roadworthy.functions.identity import HAS_IDENTITY, IDENTITY_COLUMNS
from roadworthy.functions.sql import PRECEDING_ROWS_FRAME, CUMULATIVE_FRAME, names
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    cached,
    with_exprs,
    bloom_prefilter,
)
from roadworthy.operators.responses import classify_responses
from roadworthy.sources.keyed_table import KeyedTable
from roadworthy.sources.tables import stream_table
from roadworthy.sources.workspace import resolve_job_folder
from roadworthy.streaming.runner import TriggerConfig, run_stateful_stream, run_stream
from roadworthy.streaming.state import get_adjacent_first_arrivals

BURST_GAP_SECONDS = 600

_BURST_KEY = [*IDENTITY_COLUMNS, "started_at", "ended_at"]
_LOOKUP_COLUMNS = (
    "response_id",
    *IDENTITY_COLUMNS,
    "fetched_at",
    "latency_ms",
    "outcome",
)
_WINDOW_AGGREGATES = {
    "lookups": "count(*)",
    "errors": "count_if(outcome = 'error')",
    "no_records": "count_if(outcome = 'no_record')",
    "timed_lookups": "count(latency_ms)",
    "total_latency_ms": "sum(latency_ms)",
}


def stream_lookup_health(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Track the registry's volume, error rate and latency in one-hour windows that slide every 15 minutes.

    The ``health_windows`` table stores running totals, so a late response is simply added to its four windows.
    """
    folder = resolve_job_folder(spark, folder, "stream_lookup_health")
    windows_table = KeyedTable(spark, folder, "health_windows", ["window_start"])
    seen_table = KeyedTable(
        spark, folder, "seen_lookups", ["response_id"], dated_by="fetched_at"
    )

    def update_window_totals(new_lookups: DataFrame, batch_id: int) -> None:
        windowed = with_exprs(
            new_lookups, window_start="window(fetched_at, '1 hour', '15 minutes').start"
        )
        batch_totals = aggregate(
            windowed,
            ["window_start"],
            max_latency_ms="max(latency_ms)",
            **_WINDOW_AGGREGATES,
        )
        totals = aggregate(
            windows_table.with_stored(batch_totals),
            ["window_start"],
            max_latency_ms="max(max_latency_ms)",
            **{name: f"sum({name})" for name in _WINDOW_AGGREGATES},
        )
        windows_table.merge(totals, version=batch_id)

    def process_batch(responses: DataFrame, batch_id: int) -> None:
        lookups = classify_responses(responses).select(*_LOOKUP_COLUMNS).distinct()
        # Duplicates of a response share a fetch date, so deduplicate against only this batch's date partitions.
        if seen_table.exists:
            lookups = lookups.join(
                seen_table.read(seen_table.parts_of(responses)),
                "response_id",
                "left_anti",
            )
        # Mark the lookups as seen last, so that a batch replayed after a restart treats the same rows as new.
        with cached(lookups) as new_lookups:
            update_window_totals(new_lookups, batch_id)
            seen_table.merge(new_lookups, version=batch_id)

    response_stream = stream_table(
        spark, data_dir, "registry_responses", schedule.files_per_batch
    )
    run_stream(response_stream, folder, process_batch, schedule)
    return windows_table.read().selectExpr(
        "window_start",
        "lookups",
        "errors",
        "no_records",
        "errors / lookups AS error_share",
        "try_divide(total_latency_ms, timed_lookups) AS mean_latency_ms",
        "max_latency_ms",
    )


def stream_retry_bursts(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the ``bursts`` table: sessions of two or more lookups of one identity, with gaps of at most ten minutes.

    Bursts reveal retry storms and wasted requests. A late response may start a burst, extend one or merge two. The
    state store identifies new lookups and supplies earlier isolated lookups near them. Bursts are partitioned by end
    date, so a batch reads only the partitions from its earliest new lookup onwards.
    """
    folder = resolve_job_folder(spark, folder, "stream_retry_bursts")
    bursts_table = KeyedTable(spark, folder, "bursts", _BURST_KEY, dated_by="ended_at")

    def process_batch(lookups: DataFrame, batch_id: int) -> None:
        new_lookups = lookups.filter("is_new")
        new_partials = _aggregate_partial_bursts(new_lookups)
        if not bursts_table.exists:
            bursts_table.replace(_merge_partial_bursts(new_partials), version=batch_id)
            return
        [first_day] = new_lookups.selectExpr(
            utc_epoch_day(f"min(fetched_at) - INTERVAL {BURST_GAP_SECONDS} SECONDS")
        ).first()
        recent_bursts = bursts_table.read(
            [
                day
                for day in bursts_table.parts
                if first_day is not None and day >= first_day
            ]
        )
        affected_bursts = _filter_within_gap(
            bloom_prefilter(recent_bursts, new_lookups, IDENTITY_COLUMNS), new_partials
        )
        # Two lookups in one time bucket form a burst, so any lookup that is still isolated arrived first in its bucket.
        earlier_lookups = lookups.filter("NOT is_new").join(
            new_lookups, "response_id", "left_anti"
        )
        existing_partials = _add_unmerged_partial_bursts(
            affected_bursts,
            _filter_within_gap(
                _aggregate_partial_bursts(earlier_lookups), new_partials
            ),
        )
        with cached(
            _merge_partial_bursts(new_partials.unionByName(existing_partials))
        ) as merged_bursts:
            superseded_bursts = with_exprs(
                affected_bursts, ended_at="last.fetched_at"
            ).join(merged_bursts, _BURST_KEY, "left_anti")
            bursts_table.merge(
                merged_bursts, deletes=superseded_bursts, version=batch_id
            )

    response_stream = stream_table(
        spark, data_dir, "registry_responses", schedule.files_per_batch
    )
    lookup_stream = (
        classify_responses(response_stream.filter(HAS_IDENTITY))
        .select(*_LOOKUP_COLUMNS)
        .drop("latency_ms")
    )
    adjacent_lookups = get_adjacent_first_arrivals(
        lookup_stream, time_bucket("fetched_at", BURST_GAP_SECONDS)
    )
    combined = with_exprs(
        lookup_stream.dropDuplicates(["response_id"]), is_new="true"
    ).unionByName(with_exprs(adjacent_lookups, is_new="false"))
    run_stateful_stream(combined, folder, process_batch, schedule)
    return bursts_table.read().selectExpr(
        *_BURST_KEY, "lookups", "errors", "last.outcome AS last_outcome"
    )


def _aggregate_partial_bursts(lookups: DataFrame) -> DataFrame:
    """Pre-aggregate each identity's lookups into time buckets one gap wide. All lookups in a bucket share a burst.

    Even a hot key has at most one partial burst per bucket, which bounds the size of the window partitions below.
    """
    bucketed = with_exprs(
        lookups.filter(HAS_IDENTITY), slot=time_bucket("fetched_at", BURST_GAP_SECONDS)
    )
    return aggregate(
        bucketed,
        [*IDENTITY_COLUMNS, "slot"],
        started_at="min(fetched_at)",
        last="max(struct(fetched_at, response_id, outcome))",
        lookups="count(*)",
        errors="count_if(outcome = 'error')",
    ).drop("slot")


def _filter_within_gap(existing: DataFrame, new_partials: DataFrame) -> DataFrame:
    """Return the existing full or partial bursts within one gap of the time range of each identity's new partial bursts."""
    new_ranges = aggregate(
        new_partials,
        IDENTITY_COLUMNS,
        new_from="min(started_at)",
        new_until="max(last.fetched_at)",
    )
    is_within_gap = f"NOT {_exceeds_gap_sql('last.fetched_at', 'new_from')} AND NOT {_exceeds_gap_sql('new_until', 'started_at')}"
    return (
        skew_join(existing, new_ranges, IDENTITY_COLUMNS)
        .filter(is_within_gap)
        .select(*new_partials.columns)
    )


def _add_unmerged_partial_bursts(
    bursts: DataFrame, earlier_partials: DataFrame
) -> DataFrame:
    """Return the stored bursts plus the earlier partial bursts not already counted in any of them."""
    combined = with_exprs(bursts, stored="true").unionByName(
        with_exprs(earlier_partials, stored="false")
    )
    window_spec = (
        f"PARTITION BY {names(IDENTITY_COLUMNS)} ORDER BY started_at, stored DESC"
    )
    with_coverage = with_exprs(
        combined,
        counted_until=f"max(IF(stored, last.fetched_at, NULL)) OVER ({window_spec})",
    )
    return with_coverage.filter(
        "stored OR counted_until IS NULL OR counted_until < started_at"
    ).select(*bursts.columns)


def _merge_partial_bursts(partials: DataFrame) -> DataFrame:
    """Sessionise each identity's partial bursts, which may overlap, by merging those at most one gap apart."""
    window_spec = f"PARTITION BY {names(IDENTITY_COLUMNS)} ORDER BY started_at, last"
    covered_until = f"max(last.fetched_at) OVER ({window_spec} {PRECEDING_ROWS_FRAME})"
    flagged = with_exprs(
        partials, follows_gap=_exceeds_gap_sql(covered_until, "started_at")
    )
    sessions = aggregate(
        with_exprs(
            flagged,
            run=f"count_if(follows_gap) OVER ({window_spec} {CUMULATIVE_FRAME})",
        ),
        [*IDENTITY_COLUMNS, "run"],
        started_at="min(started_at)",
        ended_at="max(last.fetched_at)",
        last="max(last)",
        lookups="sum(lookups)",
        errors="sum(errors)",
    )
    return sessions.filter("lookups > 1").drop("run")


def _exceeds_gap_sql(earlier: str, later: str) -> str:
    return f"(unix_micros({later}) - unix_micros({earlier}) > {BURST_GAP_SECONDS * 1_000_000})"
