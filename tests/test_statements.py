"""Tests that jobs with a reference SQL statement match the result of running it in DuckDB."""

import duckdb
import pytest

from roadworthy.catalogue import JOBS
from roadworthy.statements import STATEMENT_PATHS, load_statement
from tests.support.tables import SCHEMAS, assert_same_records, get_shared_data_dir


@pytest.mark.parametrize("dataset", ["sf0.01"])
@pytest.mark.parametrize("job", sorted(JOBS.keys() & STATEMENT_PATHS.keys()))
def test_job_matches_reference_sql(results, job, dataset):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{get_shared_data_dir(dataset)}/{table}.parquet'"
            )
        expected_rows = connection.execute(load_statement(job)).fetchall()
        expected_columns = [column[0] for column in connection.description]
    columns, rows = results(job, dataset)
    assert rows and columns == expected_columns
    assert_same_records(
        rows, [dict(zip(columns, row)) for row in expected_rows], columns
    )
