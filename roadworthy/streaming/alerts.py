"""Raises an alert when a licence that was valid at the previous lookup is no longer valid."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import utc_epoch_day
from roadworthy.functions.identity import IDENTITY_COLUMNS
from roadworthy.functions.sql import names
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    cached,
    with_exprs,
    bloom_prefilter,
)
from roadworthy.operators.responses import RESPONSE_ORDER
from roadworthy.operators.standings import detect_standing_changes, extract_standings
from roadworthy.operators.timeline import Lag, with_window_measures
from roadworthy.policy import VALID
from roadworthy.sources.keyed_table import KeyedTable
from roadworthy.sources.tables import stream_table
from roadworthy.sources.workspace import resolve_job_folder
from roadworthy.streaming.runner import TriggerConfig, run_stateful_stream
from roadworthy.streaming.state import get_previous_latest

_ALERT_KEY = ["response_id", "licence_type"]
_OBSERVATION_COLUMNS = (*IDENTITY_COLUMNS, *RESPONSE_ORDER, "standings")


def stream_licence_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    schedule: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the ``alerts`` table: one row each time a licence type is no longer valid in a person's next response.

    A late response is inserted into the person's timeline in event-time order. This may add an alert, or update or
    retract one raised by the following response.
    """
    folder = resolve_job_folder(spark, folder, "stream_licence_alerts")
    pairs_table = KeyedTable(
        spark, folder, "observation_pairs", ["response_id"], dated_by="fetched_at"
    )
    alerts_table = KeyedTable(
        spark, folder, "alerts", _ALERT_KEY, dated_by="detected_at"
    )

    def process_batch(observations: DataFrame, batch_id: int) -> None:
        new_df, latest_df = (
            observations.filter(f"is_new = {is_new}").select(*_OBSERVATION_COLUMNS)
            for is_new in (True, False)
        )
        with cached(_pair_with_previous(new_df, latest_df, pairs_table)) as pairs:
            new_alerts, retracted_alerts = _detect_lost_licences(pairs), None
            if alerts_table.exists:
                existing_alerts = alerts_table.read(
                    alerts_table.parts_of(with_exprs(pairs, detected_at="fetched_at"))
                )
                retracted_alerts = existing_alerts.join(
                    pairs, "response_id", "left_semi"
                ).join(new_alerts, _ALERT_KEY, "left_anti")
            # Write the alerts before the pairs they were computed from, so that a replayed batch reads the pairs
            # unchanged.
            alerts_table.merge(new_alerts, deletes=retracted_alerts, version=batch_id)
            pairs_table.merge(pairs, version=batch_id)

    observation_stream = extract_standings(
        stream_table(spark, data_dir, "registry_responses", schedule.files_per_batch)
    )
    # Both sides of the union reuse this exchange, so a batch's files are scanned and parsed once. The new rows go
    # second because Spark keeps the aliases on a union's first side, which would prevent exchange reuse.
    repartitioned = _repartition_by_response(observation_stream)
    previous_latest = _repartition_by_response(
        get_previous_latest(repartitioned, ["standings"])
    )
    combined = with_exprs(previous_latest, is_new="false").unionByName(
        with_exprs(repartitioned, is_new="true")
    )
    run_stateful_stream(combined, folder, process_batch, schedule)
    return alerts_table.read()


def _repartition_by_response(observations: DataFrame) -> DataFrame:
    """Co-locate duplicate responses. A union preserves this partitioning, so it can be deduplicated without a shuffle."""
    return observations.repartition("response_id")


def _pair_with_previous(
    new_df: DataFrame, latest_df: DataFrame, pairs_table: KeyedTable
) -> DataFrame:
    """Return the new observations and the stored ones that follow them, each with its ``previous`` observation.

    ``latest_df`` holds the state store's rows for the same identities. ``pairs_table`` holds every pair of consecutive
    observations, partitioned by the later one's day. The observation in effect at any time is therefore either the
    latest, or the earlier half of a pair dated between that time and the latest. Only late observations need the table.
    """
    if pairs_table.exists:
        with_latest_at = skew_join(
            new_df,
            latest_df.selectExpr(*IDENTITY_COLUMNS, "fetched_at AS latest_at"),
            IDENTITY_COLUMNS,
        )
        days_expr = f"explode(sequence({utc_epoch_day('fetched_at')}, {utc_epoch_day('latest_at')}))"
        late_days = [
            day
            for [day] in with_latest_at.filter("fetched_at <= latest_at")
            .selectExpr(days_expr)
            .distinct()
            .collect()
        ]
        superseded = bloom_prefilter(
            pairs_table.read(late_days).select(*IDENTITY_COLUMNS, "previous.*"),
            new_df,
            IDENTITY_COLUMNS,
        )
        new_df = new_df.unionByName(
            _repartition_by_response(
                _find_adjacent_observations(new_df, latest_df.unionByName(superseded))
            )
        )
    previous = Lag(f"struct({names(RESPONSE_ORDER)}, standings)")
    timeline = with_window_measures(
        new_df.dropDuplicates(["response_id"]),
        IDENTITY_COLUMNS,
        RESPONSE_ORDER,
        previous=previous,
    )
    return timeline.filter("previous IS NOT NULL")


def _find_adjacent_observations(new_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Return the stored observations within the time range of each identity's new ones, plus the nearest on each side."""
    sort_key = f"struct({names(RESPONSE_ORDER)})"
    new_ranges = aggregate(
        new_df,
        IDENTITY_COLUMNS,
        first_new=f"min({sort_key})",
        last_new=f"max({sort_key})",
    )
    classified = with_exprs(
        skew_join(stored_df, new_ranges, IDENTITY_COLUMNS),
        earlier=f"{sort_key} < first_new",
        inside=f"IF({sort_key} BETWEEN first_new AND last_new, response_id, NULL)",
    )
    row_struct = f"struct({names(_OBSERVATION_COLUMNS)})"
    nearest_expr = f"IF(earlier, max_by({row_struct}, {sort_key}), min_by({row_struct}, {sort_key}))"
    return aggregate(
        classified, [*IDENTITY_COLUMNS, "earlier", "inside"], nearest=nearest_expr
    ).select("nearest.*")


def _detect_lost_licences(pairs: DataFrame) -> DataFrame:
    changes = detect_standing_changes(
        with_exprs(pairs, previous_standings="previous.standings")
    )
    return changes.filter(f"previous_standing = '{VALID}'").selectExpr(
        *_ALERT_KEY,
        *IDENTITY_COLUMNS,
        "standing",
        "previous.fetched_at AS last_valid_at",
        "fetched_at AS detected_at",
    )
