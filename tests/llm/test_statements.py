"""Test that each report with an equivalent SQL statement matches DuckDB's result for it."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS
from tonewheel.llm import queries, statements

EDGE_CASE_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [1.0, math.inf], [1.0, 2.0]]
EDGE_CASE_ROWS = {
    "documents": [
        {"doc_id": -n, "text": text} for n, text in enumerate(EDGE_CASE_TEXTS)
    ],
    "embeddings": [
        {"vec_id": -n, "embedding": vector}
        for n, vector in enumerate(EDGE_CASE_VECTORS)
    ],
}
STATEMENTS = {
    queries.embedding_duplicates: statements.EMBEDDING_DUPLICATES,
    queries.jaccard_groups: statements.JACCARD_GROUPS,
    queries.quality_verdicts: statements.QUALITY_VERDICTS,
}


@pytest.fixture(scope="module")
def corpus_dir(medium_dir, tmp_path_factory) -> str:
    """Return a directory containing the standard tables with the edge-case rows appended twice."""
    output_dir = tmp_path_factory.mktemp("corpus")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        edge_cases = pa.Table.from_pylist(2 * rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.mark.parametrize("report", STATEMENTS)
def test_report_matches_duckdb_result(spark, corpus_dir, report):
    with duckdb.connect() as conn:
        for name in EDGE_CASE_ROWS:
            conn.read_parquet(f"{corpus_dir}/{name}.parquet").create_view(name)
        result = report(spark, corpus_dir)
        expected = conn.sql(STATEMENTS[report])
        assert result.columns == expected.columns
        assert_same_rows(result, expected.fetchall())
