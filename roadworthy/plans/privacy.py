"""Privacy jobs: erasure of personal data and pseudonymised exports."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.csv_text import remove_records
from roadworthy.functions.dates import parse_registry_date
from roadworthy.functions.identity import nric_is_valid
from roadworthy.operators.csv_files import IS_REJECTED, csv_records, parse_csv_files
from roadworthy.operators.frames import (
    aggregate,
    skew_join,
    with_exprs,
    with_exprs_once,
    latest,
    union_by_name,
)
from roadworthy.operators.sealing import (
    FernetKey,
    encrypt_column,
    try_decrypt_with_keys,
    with_pseudonyms,
)
from roadworthy.operators.verdict import VERDICT_EXPR
from roadworthy.plans.changes import CHANGE_ORDER
from roadworthy.plans.inputs import load_checked_roster
from roadworthy.settings import get_encryption_key, get_setting
from roadworthy.sources.archive import read_archive
from roadworthy.sources.keyed_table import KeyedTable
from roadworthy.sources.tables import read_table
from roadworthy.sources.workspace import (
    checkpoint_to_workspace,
    resolve_job_folder,
    write_run_table,
)

# Attributes that could re-identify a person, in priority order: the last one is suppressed first.
_QUASI_IDENTIFIERS = {
    "type": "type",
    "car_type": "car_type",
    "birth_year": f"year({parse_registry_date('birth')})",
    "joined_year": "year(joined_on)",
}


def erase_closed_accounts(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    archive_folder: str | None = None,
) -> DataFrame:
    """Erase the records of deleted accounts from a copy of the archive, rewriting only the affected files.

    The copy is the ``erased_archive`` table. Reruns on the same folder are incremental: they reuse the copy for
    unchanged source files, reprocess changed files, and delete files that are no longer in the archive. A rewritten
    file keeps its encryption key and all other bytes, and no plaintext is stored or shuffled. Unreadable files may
    still contain such records, so they are listed in ``unchecked_files``. Returns each file's ``outcome``.

    Records are erased before anything is written. Only earlier versions of the copy can contain an account that was
    closed after they were written, and erasure is complete once those versions and the source archive are retired.
    """
    folder = resolve_job_folder(spark, folder, "erase_closed_accounts")
    keys = {
        generation: get_encryption_key(spark, generation)
        for generation in ("current", "old", "next")
    }
    target_table = KeyedTable(spark, folder, "erased_archive", ["file_path"])
    source_files = with_exprs(
        read_archive(spark, data_dir, archive_folder), source_sha256="sha2(token, 256)"
    )
    target_files = (
        union_by_name([source_files.limit(0), target_table.read()])
        if target_table.exists
        else source_files.limit(0)
    )
    previous_tokens = target_files.selectExpr(
        "file_path", "source_sha256", "token AS erased_token"
    )
    files = with_exprs(
        source_files.join(previous_tokens, ["file_path", "source_sha256"], "left"),
        token="coalesce(erased_token, token)",
    )

    changes = read_table(spark, data_dir, "roster_changes").select(
        "driver_id", "change_kind", *CHANGE_ORDER
    )
    closed_accounts = latest(changes, ["driver_id"], CHANGE_ORDER).filter(
        "change_kind = 'delete'"
    )
    scan_results = checkpoint_to_workspace(
        _find_records_to_erase(files, closed_accounts, keys)
    )
    write_run_table(
        scan_results.filter(IS_REJECTED).select("file_path", "problem"),
        folder,
        "unchecked_files",
    )

    to_upsert = try_decrypt_with_keys(
        files.join(scan_results, "file_path").filter(
            "size(erased) > 0 OR erased_token IS NULL"
        ),
        keys,
    )
    rewritten = with_exprs_once(
        to_upsert,
        content=f"IF(size(erased) > 0, {remove_records('CAST(content AS string)', 'erased')}, NULL)",
    )
    for name, key in keys.items():
        rewritten = encrypt_column(
            rewritten,
            f"IF(opened_with = '{name}', content, NULL)",
            key,
            into=f"under_{name}",
        )
    new_token_expr = (
        f"coalesce({', '.join(f'under_{name}' for name in keys)}, token) AS token"
    )
    to_delete = target_files.join(source_files, "file_path", "left_anti")
    target_table.merge(
        rewritten.selectExpr(
            "file_path", "modified_at", new_token_expr, "source_sha256"
        ),
        to_delete,
    )

    return try_decrypt_with_keys(
        target_table.read().join(scan_results, "file_path"), keys
    ).selectExpr(
        "file_path",
        f"CASE WHEN {IS_REJECTED} THEN 'unchecked' WHEN size(erased) = 0 THEN 'clean' ELSE 'rewritten' END AS outcome",
        "token AS new_token",
        f"IF({IS_REJECTED}, NULL, size(erased) + 0L) AS erased_records",
        "record_count - erased_records AS kept_records",
        f"IF({IS_REJECTED}, NULL, sha2(content, 256)) AS plain_sha256",
    )


def _find_records_to_erase(
    files: DataFrame, closed_accounts: DataFrame, keys: dict[str, FernetKey]
) -> DataFrame:
    """Return each file's ``problem``, its ``record_count``, and the record numbers to erase as ``erased``."""
    parsed = parse_csv_files(
        try_decrypt_with_keys(files, keys).select(
            "file_path", "seal_outcome", "content"
        ),
        "content",
    )
    # Treat unreadable files as empty so that they appear in the result without a second decryption pass.
    normalised = with_exprs(
        parsed,
        reason="IF(seal_outcome = 'ok', problem, 'token ' || seal_outcome)",
        records=f"IF({IS_REJECTED}, array(), records)",
        problem="CAST(NULL AS string)",
    )
    closed_ids = closed_accounts.selectExpr(
        "CAST(driver_id AS string) AS driver_id", "true AS is_closed"
    )
    records = skew_join(
        csv_records(normalised, ["driver_id"], header_rows=True),
        closed_ids,
        ["driver_id"],
        "left",
    )
    erased_expr = "sort_array(collect_list(record_no) FILTER (WHERE is_closed))"
    return aggregate(
        records,
        ["file_path"],
        problem="max(reason)",
        record_count="count(record_no)",
        erased=erased_expr,
    )


def pseudonymised_report(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    fewest_people: int = 5,
) -> DataFrame:
    """Write pseudonymised verdicts to the ``export`` table for wider sharing.

    Row and person identifiers are replaced with keyed pseudonyms. Quasi-identifiers (driver type, car type, birth year,
    join year) are suppressed for k-anonymity: a row discloses only the leading ones that it shares with at least
    ``fewest_people`` distinct people, counted among the rows that could not disclose more.
    """
    traits_expr = f"struct({', '.join(f'{expression} AS {name}' for name, expression in _QUASI_IDENTIFIERS.items())})"
    person_expr = f"IF({nric_is_valid('nric')}, nric, NULL)"
    people = read_table(spark, data_dir, "drivers").selectExpr(
        f"{traits_expr} AS traits", f"{person_expr} AS person"
    )
    roster = with_exprs(load_checked_roster(spark, data_dir), traits=traits_expr)
    with_levels = skew_join(
        roster, _compute_disclosure_levels(people, fewest_people), ["traits"], "left"
    )
    secret = get_setting(spark, "secret.pseudonym").encode()
    export = with_pseudonyms(
        with_levels, secret, row_key="CAST(row_id AS string)", person_key=person_expr
    ).selectExpr(
        "row_key",
        "person_key",
        f"{VERDICT_EXPR} AS verdict",
        *(
            f"IF(shown > {index}, traits.{name}, NULL) AS {name}"
            for index, name in enumerate(_QUASI_IDENTIFIERS)
        ),
        "coalesce(shown, 0) AS traits_shown",
    )
    # Reorder by pseudonym, because the join's output order would leak the suppressed values.
    shuffled = export.repartition("row_key").sortWithinPartitions("row_key")
    return write_run_table(
        shuffled, resolve_job_folder(spark, folder, "pseudonymised_report"), "export"
    )


def _compute_disclosure_levels(people: DataFrame, fewest_people: int) -> DataFrame:
    """Return the number of quasi-identifiers ``shown`` per ``traits`` combination, omitting fully suppressed ones."""
    remaining, level_dfs = people.distinct(), []
    for level in range(len(_QUASI_IDENTIFIERS), 0, -1):
        prefix_columns = ", ".join(
            f"traits.{name}" for name in list(_QUASI_IDENTIFIERS)[:level]
        )
        grouped = checkpoint_to_workspace(
            remaining.selectExpr(
                "traits", "person", f"struct({prefix_columns}) AS shared"
            )
        )
        group_flags = aggregate(
            grouped, ["shared"], enough=f"count(DISTINCT person) >= {fewest_people}"
        )
        flagged = skew_join(grouped, group_flags, ["shared"])
        level_dfs.append(
            flagged.filter("enough")
            .selectExpr("traits", f"{level} AS shown")
            .distinct()
        )
        remaining = flagged.filter("NOT enough")
    return union_by_name(level_dfs)
