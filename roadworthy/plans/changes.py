"""Jobs that apply the account change feed (CDC) to the roster and its verdicts.

Each stored account records the last change applied to it, and deleted accounts are kept as tombstones marked
``deleted``. Late or duplicate changes therefore cannot overwrite newer ones.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import utc_midnight
from roadworthy.functions.identity import IDENTITY_COLUMNS
from roadworthy.functions.sql import literal, names
from roadworthy.operators.frames import skew_join, latest, union_by_name
from roadworthy.operators.responses import RESPONSE_ORDER, get_latest_answers
from roadworthy.operators.timeline import Lead, Lag, RunningCount, with_window_measures
from roadworthy.operators.verdict import check
from roadworthy.settings import RUN_DATE
from roadworthy.sources.keyed_table import KeyedTable
from roadworthy.sources.tables import CHECKED_COLUMNS, ROSTER_COLUMNS, read_table
from roadworthy.sources.whole_table import SnapshotTable
from roadworthy.sources.workspace import (
    resolve_job_folder,
    write_quarantine,
    write_run_table,
)

CHANGE_ORDER = ("changed_at", "change_id")


def get_initial_account_states(roster_df: DataFrame) -> DataFrame:
    """Return each account's last roster row as its initial state, before any changes are applied."""
    accounts_df = latest(
        roster_df.filter("driver_id IS NOT NULL"), ["driver_id"], ["row_id"]
    )
    return accounts_df.selectExpr(
        *ROSTER_COLUMNS,
        "CAST(NULL AS timestamp) AS changed_at",
        "CAST(NULL AS bigint) AS change_id",
        "false AS deleted",
    )


def get_changed_account_states(changes_df: DataFrame) -> DataFrame:
    """Return the account state after each change."""
    return changes_df.selectExpr(
        *ROSTER_COLUMNS, *CHANGE_ORDER, "change_kind = 'delete' AS deleted"
    )


def roster_upsert(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Merge the feed of inserts, updates and deletes into the ``accounts`` table and return the non-deleted accounts.

    The first run in a folder initialises the table from the roster and quarantines rows with a null ``driver_id``.
    """
    folder = resolve_job_folder(spark, folder, "roster_upsert")
    accounts_table = SnapshotTable(spark, folder, "accounts", ["driver_id"])
    if not accounts_table.exists:
        roster_df = read_table(spark, data_dir, "drivers")
        write_quarantine(roster_df.filter("driver_id IS NULL"), folder)
        accounts_table.replace(get_initial_account_states(roster_df))
    changes_df = get_changed_account_states(
        read_table(spark, data_dir, "roster_changes")
    )
    affected_df = accounts_table.read().join(
        changes_df.select("driver_id").distinct(), "driver_id", "left_semi"
    )
    accounts_table.merge(
        latest(changes_df.unionByName(affected_df), ["driver_id"], CHANGE_ORDER)
    )
    return (
        accounts_table.read()
        .filter("NOT deleted")
        .selectExpr(*ROSTER_COLUMNS, "change_id AS last_change_id")
    )


def roster_history(
    spark: SparkSession, data_dir: str, *, folder: str | None = None
) -> DataFrame:
    """Write every account version and its validity period (SCD Type 2), so that past checks can be explained.

    No-op changes do not create a version. The output table is ``account_history``.
    """
    folder = resolve_job_folder(spark, folder, "roster_history")
    return write_run_table(
        build_account_versions(spark, data_dir), folder, "account_history"
    )


def build_account_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each account, with ``valid_from`` and ``valid_to`` set by consecutive changes."""
    changes_df = get_changed_account_states(
        read_table(spark, data_dir, "roster_changes")
    ).dropDuplicates(["change_id"])
    states_df = (
        get_initial_account_states(read_table(spark, data_dir, "drivers"))
        .unionByName(changes_df)
        .selectExpr(
            "driver_id",
            *CHANGE_ORDER,
            f"IF(deleted, NULL, struct({names(ROSTER_COLUMNS[1:])})) AS state",
        )
    )
    with_previous_df = with_window_measures(
        states_df, ["driver_id"], CHANGE_ORDER, previous_state=Lag("state")
    )
    versions_df = with_window_measures(
        with_previous_df.filter("NOT state <=> previous_state"),
        ["driver_id"],
        CHANGE_ORDER,
        version_no=RunningCount("state IS NOT NULL"),
        valid_to=Lead("changed_at"),
    )
    return versions_df.filter("state IS NOT NULL").selectExpr(
        "driver_id",
        "CAST(version_no AS int) AS version_no",
        "state.*",
        "change_id",
        "changed_at AS valid_from",
        "valid_to",
    )


class VerdictTable:
    """Per-account verdict table that is updated incrementally, without rereading the historical response log.

    The latest answer for each identity is also stored, because an account may change to an identity whose
    answer arrived in an earlier load.
    """

    _STATE = ("driver_id", *CHECKED_COLUMNS, *CHANGE_ORDER, "deleted")

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._answers = KeyedTable(spark, folder, "latest_answers", IDENTITY_COLUMNS)
        self._verdicts = KeyedTable(spark, folder, "account_verdicts", ["driver_id"])

    @property
    def last_load(self) -> int:
        return self._verdicts.version

    def load(
        self, load_number: int, states_df: DataFrame, responses_df: DataFrame
    ) -> None:
        """Upsert new account states and responses, rechecking only the affected accounts.

        Loads are idempotent: a completed load is skipped, and an interrupted one is completed on retry.
        """
        if self.last_load >= load_number:
            return
        answers_df = self._answers.with_stored(get_latest_answers(responses_df))
        self._answers.merge(latest(answers_df, IDENTITY_COLUMNS, RESPONSE_ORDER))

        states_df = states_df.select(*self._STATE)
        if self._verdicts.exists:
            refreshed_identities_df = responses_df.select(*IDENTITY_COLUMNS).distinct()
            stale_verdicts_df = skew_join(
                self._verdicts.read(),
                refreshed_identities_df,
                IDENTITY_COLUMNS,
                "left_semi",
            )
            states_df = self._verdicts.with_stored(states_df).unionByName(
                stale_verdicts_df.select(*self._STATE)
            )
        affected_df = latest(states_df, ["driver_id"], CHANGE_ORDER)
        rechecked_df = check(affected_df, self._answers.read())
        self._verdicts.merge(
            rechecked_df.select(*self._STATE, "expiry", "remarks"), version=load_number
        )

    def read(self, after_load: int | None = None) -> DataFrame:
        """Return the verdicts of non-deleted accounts as of load ``after_load``, or the latest load by default."""
        return (
            self._verdicts.read(as_of=after_load)
            .filter("NOT deleted")
            .select("driver_id", "expiry", "remarks")
        )


def incremental_recheck(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    cutoff: date = RUN_DATE.replace(day=15),
) -> DataFrame:
    """Load a verdict table from data stored before the cutoff, apply the rest incrementally and report the effect.

    The result matches a full check of the current accounts, although only the affected ones are rechecked.
    Rerunning on the same folder adds one more load with all data stored since the cutoff, which may advance
    between runs. ``effect`` is always relative to the first load.
    """
    table = VerdictTable(
        spark, resolve_job_folder(spark, folder, "incremental_recheck")
    )
    changes_df, responses_df = (
        read_table(spark, data_dir, name)
        for name in ("roster_changes", "registry_responses")
    )
    before_cutoff = f"stored_at < {literal(utc_midnight(cutoff))}"
    initial_states_df = get_initial_account_states(
        read_table(spark, data_dir, "drivers")
    )
    table.load(
        1,
        union_by_name(
            [
                initial_states_df,
                get_changed_account_states(changes_df.filter(before_cutoff)),
            ]
        ),
        responses_df.filter(before_cutoff),
    )
    table.load(
        table.last_load + 1,
        get_changed_account_states(changes_df.filter(f"NOT {before_cutoff}")),
        responses_df.filter(f"NOT {before_cutoff}"),
    )

    baseline_df = table.read(after_load=1).selectExpr(
        "driver_id", "struct(expiry, remarks) AS previous"
    )
    effect_expr = """CASE
        WHEN previous IS NULL THEN 'inserted'
        WHEN previous = struct(expiry, remarks) THEN 'kept'
        ELSE 'updated' END"""
    return (
        table.read()
        .join(baseline_df, "driver_id", "left")
        .selectExpr(
            "driver_id",
            "expiry",
            "remarks",
            "previous.expiry AS previous_expiry",
            "previous.remarks AS previous_remarks",
            f"{effect_expr} AS effect",
        )
    )
