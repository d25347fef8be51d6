"""Runs the monthly pipeline on uploaded rosters whose schemas are not known in advance."""

from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roadworthy.functions.csv_text import nullify_markers
from roadworthy.functions.identity import is_valid_identity
from roadworthy.functions.sql import string_array
from roadworthy.operators.csv_files import (
    IS_ACCEPTED,
    OTHER_COLUMNS,
    IS_REJECTED,
    csv_records,
    with_header_positions,
)
from roadworthy.operators.frames import skew_join, cached, with_exprs, with_exprs_once
from roadworthy.operators.headings import (
    align_records_to_header,
    prepend_columns,
    merge_headers,
)
from roadworthy.operators.shards import SHARD_COUNT, assign_row_positions, plan_shards
from roadworthy.plans.checks import build_check_results, monthly_stages
from roadworthy.plans.inputs import registry_answers
from roadworthy.policy import Remark
from roadworthy.settings import RUN_DATE
from roadworthy.sources.report import get_report_csv
from roadworthy.sources.tables import ROSTER_COLUMNS
from roadworthy.sources.uploads import parse_rosters, read_uploads
from roadworthy.sources.workspace import resolve_job_folder, write_quarantine

_REQUIRED_COLUMNS = ("nric", "birth", "vl_expiry_date")


def passthrough_run(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    run_date: date = RUN_DATE,
    shard_count: int = SHARD_COUNT,
) -> DataFrame:
    """Run the snapshot, check and report stages on all uploads as one batch, passing extra columns through.

    Every output file stores extra columns as regular columns, under their original names, after the common columns.
    The report has the union of all uploads' extra columns, so each record also lists its source file's
    ``extra_columns`` and the roster columns that file lacked, as ``missing_columns``. A file missing an identity or
    recorded expiry column is quarantined, and one missing the driver type column yields ``Error``.

    Returns the report, with each record's ``extra_values``.
    """
    folder = resolve_job_folder(spark, folder, "passthrough_run")
    first_missing_column = (
        f"get(array_except({string_array(_REQUIRED_COLUMNS)}, header), 0)"
    )
    parsed = with_exprs(
        parse_rosters(read_uploads(spark, data_dir).select("file_id", "csv_text")),
        problem=f"coalesce(problem, 'no column ' || {first_missing_column})",
        missing_columns=f"array_except({string_array(sorted(ROSTER_COLUMNS))}, header)",
    )
    with cached(parsed) as files:
        observation = Observation()
        observed = files.observe(
            observation,
            F.expr(f"coalesce(sum(IF({IS_ACCEPTED}, size(records), 0)), 0) AS records"),
        )
        write_quarantine(
            observed.filter(IS_REJECTED).select("file_id", "problem"), folder
        )
        extra_columns = _collect_extra_columns(files)
        with monthly_stages(
            _combine_into_roster(files), folder, run_date, observation.get["records"]
        ) as (snapshot, store):
            is_missing_type = f"array_contains({_parse_json_array('missing_columns')}, 'type') AND {is_valid_identity()}"
            checked = build_check_results(snapshot, registry_answers(spark, data_dir))
            results = with_exprs(
                checked, remarks=f"IF({is_missing_type}, '{Remark.ERROR}', remarks)"
            )
            store.write(results, plan_shards(snapshot, shard_count))

    report = get_report_csv(spark, folder, run_date)
    common_columns = [*results.drop(OTHER_COLUMNS).columns, "shard"]
    report.write_lines(
        prepend_columns(common_columns, extra_columns),
        align_records_to_header(
            store.parsed_files(), extra_columns, after=len(common_columns)
        ),
    )
    return _with_extra_values(report.parsed_files(), common_columns)


def _collect_extra_columns(files: DataFrame) -> list[str]:
    """Return the sorted extra column names of all non-empty uploads, so the shards can be merged in a single pass."""
    all_columns = merge_headers(files.filter("size(records) > 0"), [])
    return sorted(set(all_columns) - {*ROSTER_COLUMNS, "expiry", "remarks"})


def _combine_into_roster(files: DataFrame) -> DataFrame:
    """Combine the accepted files' records into one roster, with ``row_id`` ordered by file and then by record."""
    file_positions, _ = assign_row_positions(
        files.filter(IS_ACCEPTED).selectExpr("file_id AS row_id")
    )
    records = csv_records(
        files,
        [*ROSTER_COLUMNS, "expiry", "remarks"],
        integers=["car_type"],
        others=True,
    )
    return skew_join(
        records, file_positions.withColumnRenamed("row_id", "file_id"), ["file_id"]
    ).selectExpr(
        "shiftleft(row_position, 31) + record_no AS row_id",
        *ROSTER_COLUMNS,
        "file_id",
        "record_no",
        "to_json(missing_columns) AS missing_columns",
        f"to_json(map_keys({OTHER_COLUMNS})) AS extra_columns",
        OTHER_COLUMNS,
    )


def _with_extra_values(report: DataFrame, common_columns: list[str]) -> DataFrame:
    """Return the report's records, each with the ``extra_values`` of its source upload's extra columns."""
    columns = (
        "file_id",
        "record_no",
        "driver_id",
        "expiry",
        "remarks",
        "missing_columns",
        "extra_columns",
    )
    common_positions = {name: str(common_columns.index(name)) for name in columns}
    with_positions = with_exprs(
        with_header_positions(report, f"place >= {len(common_columns)}"),
        **common_positions,
    )
    records = with_positions.filter(IS_ACCEPTED).selectExpr(
        "_firsts", *columns, "explode(records) AS fields"
    )
    extracted = with_exprs(
        records, **{name: nullify_markers(f"get(fields, {name})") for name in columns}
    )
    parsed = with_exprs_once(
        extracted,
        **{
            name: _parse_json_array(name)
            for name in ("missing_columns", "extra_columns")
        },
    )
    # Both lists are sorted by name. Zipping them as maps takes a single pass, regardless of the number of columns.
    extra_columns_map = "map_from_arrays(extra_columns, extra_columns)"
    zipped_map = f"map_zip_with({extra_columns_map}, map_from_entries(_firsts), (name, own, place) -> struct(own, place))"
    extra_positions = f"sort_array(filter(map_values({zipped_map}), pair -> pair.own IS NOT NULL)).place"
    return parsed.selectExpr(
        "CAST(file_id AS bigint)",
        "CAST(record_no AS bigint)",
        *columns[2:],
        f"transform({extra_positions}, place -> {nullify_markers('get(fields, place)')}) AS extra_values",
    )


def _parse_json_array(column: str) -> str:
    return f"from_json({column}, 'array<string>')"
