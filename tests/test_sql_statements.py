"""Compare Spark queries with their reference SQL, run in DuckDB on the sample tables."""

import duckdb
import pytest

from moodmill.queries import loads_sql, reports_sql, text_sql
from moodmill.queries.catalog import QUERIES
from moodmill.sources.tables import SCHEMAS
from tests.compare import assert_rows_equal, collect_rows

STATEMENTS = {
    name: getattr(module, name.upper())
    for module in (text_sql, loads_sql, reports_sql)
    for name in QUERIES
    if hasattr(module, name.upper())
}


@pytest.fixture(scope="module")
def database(sample_folder):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            connection.read_parquet(f"{sample_folder}/{table}.parquet").create_view(
                table
            )
        yield connection


@pytest.fixture(scope="module")
def results(spark, sample_folder, in_background):
    def run_query(name):
        result_df = QUERIES[name](spark, sample_folder)
        return result_df.columns, collect_rows(result_df)

    return in_background(run_query)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, results, database):
    expected = database.sql(STATEMENTS[name])
    columns, rows = results[name].result()
    assert columns == expected.columns
    assert_rows_equal(rows, expected.fetchall())
