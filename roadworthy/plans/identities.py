"""Identity resolution jobs: duplicate, mistyped and linked identities."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.dates import readable_date, format_registry_date
from roadworthy.functions.identity import (
    HAS_IDENTITY,
    IDENTITY_COLUMNS,
    birth_is_valid,
    clean_nric,
    is_valid_identity,
    nric_is_valid,
)
from roadworthy.functions.sql import literal_list
from roadworthy.operators.frames import aggregate, skew_join, with_exprs
from roadworthy.operators.graph import connected_components, find_nearest_sources
from roadworthy.operators.responses import classify_responses
from roadworthy.operators.typos import join_on_single_typo
from roadworthy.operators.verdict import is_licensed
from roadworthy.plans.inputs import load_checked_roster, read_full_log
from roadworthy.policy import DISQUALIFYING_STATUSES, PLACEHOLDER_NRIC
from roadworthy.sources.tables import read_table
from roadworthy.sources.workspace import checkpoint_to_workspace

_ACCOUNT_NODE_EXPR = "'account:' || driver_id"


def duplicate_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find NRICs used by more than one account, ignoring whitespace, hyphens and case."""
    normalized_roster = with_exprs(
        load_checked_roster(spark, data_dir).filter("driver_id IS NOT NULL"),
        clean_nric=clean_nric("nric"),
    )
    return aggregate(
        normalized_roster.filter(nric_is_valid("clean_nric")),
        ["clean_nric"],
        accounts="count(DISTINCT driver_id)",
        first_driver_id="min(driver_id)",
        roster_rows="count(*)",
        births="count(DISTINCT birth)",
        licensed_accounts=f"count(DISTINCT driver_id) FILTER (WHERE {is_licensed()})",
    ).filter("accounts > 1")


def identity_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose formatting fixes for invalid identities, marked ``confirmed`` if the result is in the registry."""
    invalid_rows = read_table(spark, data_dir, "drivers").filter(
        f"NOT {is_valid_identity()}"
    )
    proposals = with_exprs(invalid_rows, cleaned=clean_nric("nric")).selectExpr(
        "row_id",
        f"CASE WHEN {nric_is_valid('nric')} THEN nric WHEN {nric_is_valid('cleaned')} THEN cleaned END AS nric",
        f"IF({birth_is_valid('birth')}, birth, {format_registry_date(readable_date('birth'))}) AS birth",
    )
    known_identities = with_exprs(_read_known_identities(spark, data_dir), known="true")
    return skew_join(proposals, known_identities, IDENTITY_COLUMNS, "left").selectExpr(
        "row_id",
        "nric AS proposed_nric",
        "birth AS proposed_birth",
        f"CASE WHEN known THEN 'confirmed' WHEN {HAS_IDENTITY} THEN 'unconfirmed' ELSE 'unrepairable' END AS repair",
    )


def near_identity_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fuzzy match candidates for roster rows that have no exact match in the registry.

    A candidate is a known identity with the same NRIC and a different birth date, or with the same birth date and
    an NRIC that differs by a single typo. All candidates are returned.
    """
    known_identities = checkpoint_to_workspace(_read_known_identities(spark, data_dir))
    roster = (
        read_table(spark, data_dir, "drivers")
        .filter(HAS_IDENTITY)
        .select("row_id", *IDENTITY_COLUMNS)
    )
    unmatched_rows = checkpoint_to_workspace(
        skew_join(roster, known_identities, IDENTITY_COLUMNS, "left_anti")
    )
    unmatched_identities = unmatched_rows.select(*IDENTITY_COLUMNS).distinct()

    birth_candidates = skew_join(
        unmatched_identities,
        known_identities.selectExpr("nric", "birth AS candidate_birth"),
        ["nric"],
    )
    nric_candidates = join_on_single_typo(
        unmatched_identities,
        known_identities.selectExpr("nric AS candidate_nric", "birth"),
        "nric",
        "candidate_nric",
        within=["birth"],
    )
    candidates = with_exprs(
        birth_candidates, candidate_nric="nric", differs_in="'birth'"
    ).unionByName(
        with_exprs(nric_candidates, candidate_birth="birth", differs_in="'nric'")
    )
    suggestions = skew_join(unmatched_rows, candidates, IDENTITY_COLUMNS)
    return suggestions.select(
        "row_id", "candidate_nric", "candidate_birth", "differs_in"
    )


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts that are linked, directly or transitively, by a shared NRIC or phone number.

    Each group is a connected component, identified by its smallest ``driver_id``.
    """
    roster = read_table(spark, data_dir, "drivers").filter("driver_id IS NOT NULL")
    links = _find_shared_attributes(roster).filter("driver_id <> first_holder")
    components = connected_components(
        links.selectExpr("driver_id AS node", "first_holder AS neighbour")
    )
    members = checkpoint_to_workspace(components.withColumnRenamed("node", "driver_id"))
    groups = aggregate(
        members, ["component"], group_id="min(driver_id)", group_size="count(*)"
    )
    grouped_members = skew_join(members, groups, ["component"])
    accounts = (
        roster.select("driver_id").distinct().join(grouped_members, "driver_id", "left")
    )
    return accounts.selectExpr(
        "driver_id",
        "coalesce(group_id, driver_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def barred_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop count to the nearest revoked or suspended account, to detect repeat sign-ups.

    Links are defined as in ``linked_accounts``. Accounts with no path to a barred account are excluded.
    """
    accounts = load_checked_roster(spark, data_dir).filter("driver_id IS NOT NULL")
    barred_accounts = accounts.filter(
        f"remarks IN ({literal_list(DISQUALIFYING_STATUSES)})"
    )
    source_nodes = barred_accounts.selectExpr(
        f"{_ACCOUNT_NODE_EXPR} AS node", "driver_id AS source"
    ).distinct()
    # Use a bipartite account-attribute graph to avoid pairwise edges when many accounts share a phone. One hop is two edges.
    shared_attributes = _find_shared_attributes(read_table(spark, data_dir, "drivers"))
    edges = shared_attributes.selectExpr(
        f"{_ACCOUNT_NODE_EXPR} AS node", "detail AS neighbour"
    )
    return (
        find_nearest_sources(edges, source_nodes)
        .filter("startswith(node, 'account:')")
        .selectExpr(
            "CAST(substring_index(node, ':', -1) AS bigint) AS driver_id",
            "CAST(distance DIV 2 AS int) AS hops",
            "source AS nearest_barred_id",
        )
    )


def _read_known_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct identities for which the registry has ever listed licences."""
    classified_responses = classify_responses(
        read_full_log(spark, data_dir).filter(HAS_IDENTITY)
    )
    return (
        classified_responses.filter("outcome = 'ok'")
        .select(*IDENTITY_COLUMNS)
        .distinct()
    )


def _find_shared_attributes(roster: DataFrame) -> DataFrame:
    """Return one row per account and shared attribute (``detail``), with the smallest ``driver_id`` that has it."""
    nric_expr = f"IF({nric_is_valid('nric')} AND nric <> '{PLACEHOLDER_NRIC}', 'nric:' || nric, NULL)"
    attributes = roster.selectExpr(
        "driver_id",
        f"explode(array({nric_expr}, 'phone:' || nullif(phone, ''))) AS detail",
    )
    distinct_attributes = attributes.dropna().distinct()
    attribute_stats = aggregate(
        distinct_attributes,
        ["detail"],
        first_holder="min(driver_id)",
        holders="count(*)",
    )
    return skew_join(
        distinct_attributes, attribute_stats.filter("holders > 1"), ["detail"]
    )
