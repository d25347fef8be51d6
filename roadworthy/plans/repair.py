"""Repairs archived runs by recomputing only their missing or invalid shards."""

from pyspark.sql import DataFrame, SparkSession

from roadworthy.functions.csv_text import nullify_markers
from roadworthy.operators.csv_files import (
    IS_ACCEPTED,
    IS_REJECTED,
    csv_records,
    format_csv_files,
    parse_csv_files,
    parse_encrypted_csv_files,
    place_of,
    require_integers,
)
from roadworthy.operators.frames import (
    cached,
    with_exprs,
    with_exprs_once,
    latest,
    union_by_name,
)
from roadworthy.operators.sealing import (
    FernetKey,
    encrypt_column,
    try_decrypt_with_keys,
)
from roadworthy.operators.shards import SHARD_COUNT
from roadworthy.operators.verdict import check
from roadworthy.plans.inputs import registry_answers
from roadworthy.settings import get_encryption_key
from roadworthy.sources.archive import RECORD_KEY, read_runs, list_run_names
from roadworthy.sources.tables import ROSTER_COLUMNS
from roadworthy.sources.workspace import (
    resolve_job_folder,
    qualify_path,
    overwrite_table,
    write_run_table,
)

_SHARD_KEY = ["run_name", "shard"]
_RESULT_COLUMNS = [*ROSTER_COLUMNS, "expiry", "remarks"]


def repair_archived_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    shard_count: int = SHARD_COUNT,
) -> DataFrame:
    """Restore all shards of every archived run, keeping the latest valid copy of each and rechecking only the rest.

    A copy is valid if it decrypts with the current or old key, has both result columns, and contains exactly its slice
    of the run's roster, in order. The source archive is not modified. The repaired archive, encrypted with the current
    key, overwrites ``sealed_files.parquet`` in ``folder``, which other jobs can then use as their data directory. The
    ``rechecked_shards``, ``unsound_copies`` and ``unusable_runs`` tables record which results are based on current
    registry responses, and why.

    Returns every record of the repaired runs, with the ``source_path`` of its copy, or null if it was rechecked.
    """
    folder = resolve_job_folder(spark, folder, "repair_archived_runs")
    if qualify_path(spark, folder) == qualify_path(spark, data_dir):
        raise ValueError("The repaired archive needs a folder of its own")
    keys = {
        generation: get_encryption_key(spark, generation)
        for generation in ("current", "old")
    }
    files = read_runs(spark, data_dir, None)
    encrypted_rosters = files.filter("file_path = run_name || '/drivers.csv'").drop(
        "is_shard", "shard"
    )
    copies = files.filter(f"is_shard AND shard < {shard_count}").drop("is_shard")

    parsed = parse_encrypted_csv_files(
        encrypted_rosters.select("run_name", "token"), keys["current"]
    )
    with cached(require_integers(parsed, ["car_type"])) as rosters:
        roster_status = rosters.selectExpr("run_name", "problem", "true AS has_roster")
        runs = list_run_names(spark, data_dir, None).join(
            roster_status, "run_name", "left"
        )
        run_problems = runs.selectExpr(
            "run_name", "IF(has_roster, problem, 'no roster') AS problem"
        )
        write_run_table(run_problems.filter(IS_REJECTED), folder, "unusable_runs")

        roster_shards = _split_rosters_into_shards(
            rosters.filter(IS_ACCEPTED), shard_count
        )
        expected_digests = _with_identity_digest(roster_shards).select(
            *_SHARD_KEY, "records_before", "listing"
        )
        with cached(
            _validate_shard_copies(copies, expected_digests, keys)
        ) as validated:
            write_run_table(
                validated.filter(IS_REJECTED).select(
                    "file_path", *_SHARD_KEY, "problem"
                ),
                folder,
                "unsound_copies",
            )
            latest_valid = latest(
                validated.filter(IS_ACCEPTED), _SHARD_KEY, ["modified_at", "file_path"]
            )
            reused_shards = try_decrypt_with_keys(
                copies.join(
                    latest_valid.select("file_path", "records_before"), "file_path"
                ),
                keys,
            )
            missing_shards = roster_shards.join(latest_valid, _SHARD_KEY, "left_anti")
            shard_dfs = [
                with_exprs(reused_shards, source_path="file_path"),
                _rebuild_shards(missing_shards, registry_answers(spark, data_dir)),
            ]
            repaired_archive = union_by_name(
                [
                    encrypted_rosters.join(
                        rosters.filter(IS_ACCEPTED), "run_name", "left_semi"
                    ),
                    encrypt_column(
                        union_by_name(shard_dfs), "content", keys["current"]
                    ),
                ]
            ).select(
                "file_path",
                "modified_at",
                "token",
                *_SHARD_KEY,
                "records_before",
                "source_path",
            )
            repaired_shards = overwrite_table(
                repaired_archive, f"{folder}/sealed_files.parquet"
            ).filter("shard IS NOT NULL")

    write_run_table(
        repaired_shards.filter("source_path IS NULL").select(*_SHARD_KEY, "file_path"),
        folder,
        "rechecked_shards",
    )
    columns = ["driver_id", "nric", "expiry", "remarks"]
    return csv_records(
        parse_encrypted_csv_files(repaired_shards, keys["current"]),
        columns,
        keep_null_marks=True,
    ).selectExpr(
        "run_name",
        "records_before + record_no AS record_no",
        "shard",
        *(
            f"IF(source_path IS NULL, {column}, {nullify_markers(column)}) AS {column}"
            for column in columns
        ),
        "source_path",
    )


def _split_rosters_into_shards(rosters: DataFrame, shard_count: int) -> DataFrame:
    """Split each roster into one parsed file per ``shard``, with its record offset in ``records_before``."""
    shard_size = f"CAST(size(records) DIV {shard_count} + 1 AS int)"
    return rosters.selectExpr(
        "run_name",
        "header",
        "problem",
        f"""inline(transform(sequence(0, {shard_count - 1}), shard -> struct(
            shard, shard * {shard_size} + 0L AS records_before, slice(records, shard * {shard_size} + 1, {shard_size}) AS share)))""",
    ).withColumnRenamed("share", "records")


def _with_identity_digest(parsed: DataFrame) -> DataFrame:
    """Add ``listing``, a digest of the record keys in order, so files can be compared without shuffling records."""
    with_positions = with_exprs_once(
        parsed, _places=f"array({', '.join(map(place_of, RECORD_KEY))})"
    )
    record_keys = f"transform(records, record -> transform(_places, place -> {nullify_markers('get(record, place)')}))"
    return with_exprs(with_positions, listing=f"sha2(to_json({record_keys}), 256)")


def _validate_shard_copies(
    copies: DataFrame, expected_digests: DataFrame, keys: dict[str, FernetKey]
) -> DataFrame:
    """Validate the shard copies of runs that have a roster, setting ``problem`` on the invalid ones."""
    parsed = _with_identity_digest(
        parse_csv_files(try_decrypt_with_keys(copies, keys).drop("token"), "content")
    )
    problem_expr = """CASE
        WHEN seal_outcome <> 'ok' THEN 'token ' || seal_outcome
        WHEN problem IS NOT NULL THEN problem
        ELSE 'no column ' || get(array_except(array('expiry', 'remarks'), header), 0) END"""
    actual_digests = parsed.selectExpr(
        *_SHARD_KEY,
        "file_path",
        "modified_at",
        "listing AS listed",
        f"{problem_expr} AS problem",
    )
    digest_check_expr = "coalesce(problem, IF(listed = listing, NULL, 'other records than the roster has'))"
    return with_exprs(
        actual_digests.join(expected_digests, _SHARD_KEY), problem=digest_check_expr
    ).drop("listed", "listing")


def _rebuild_shards(roster_shards: DataFrame, answers: DataFrame) -> DataFrame:
    """Recheck each roster shard and return the new CSV file as ``content``, preserving all roster columns."""
    records = csv_records(
        roster_shards,
        _RESULT_COLUMNS,
        integers=["car_type"],
        header_rows=True,
        others=True,
    )
    checked = check(records.drop("expiry", "remarks"), answers)
    return with_exprs(
        format_csv_files(
            checked,
            [*_SHARD_KEY, "records_before"],
            "record_no",
            _RESULT_COLUMNS,
            others=True,
        ),
        file_path="run_name || '/licence_check_rechecked_' || shard || '.csv'",
        modified_at="current_timestamp()",
        content="CAST(csv_text AS binary)",
    )
