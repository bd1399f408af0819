"""Tests that Spark queries match their equivalent SQL statements run in DuckDB."""

from importlib.resources import files as package_files

import duckdb
import pytest

from tests.helpers import assert_same_rows
from tests.odd_rows import EDGE_CASE_ROWS
from tonewheel.plans import files, profiling, score_logs, scoring, sql, streams, text

QUERIES = {
    name: query
    for module in (files, profiling, score_logs, scoring, streams, text)
    for name, query in vars(module).items()
    if package_files(sql).joinpath(f"{name}.sql").is_file()
}


@pytest.fixture(scope="module")
def database(data_dir):
    with duckdb.connect() as connection:
        for name in EDGE_CASE_ROWS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        yield connection


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_duckdb_result(spark, data_dir, database, name):
    result_df = QUERIES[name](spark, data_dir)
    expected = database.sql(sql.get_statement(name))
    assert result_df.columns == expected.columns
    expected_rows = expected.fetchall()
    assert expected_rows
    assert_same_rows(result_df, expected_rows)
