import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from tests import brute_force
from tests.helpers import setting
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1", 4
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def medium_dir(data_root) -> str:
    """Path to a dataset large enough to measure held-out accuracy meaningfully."""
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(data_root, tmp_path_factory) -> str:
    """Path to a copy of the smallest dataset with edge-case rows appended."""
    output_dir = tmp_path_factory.mktemp("tables")
    for name, rows in EDGE_CASE_ROWS.items():
        table = pq.read_table(data_root / "sf0.001" / f"{name}.parquet")
        edge_cases = pa.Table.from_pylist(rows, table.schema)
        pq.write_table(
            pa.concat_tables([table, edge_cases]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


@pytest.fixture(scope="session")
def tables(data_dir) -> dict[str, list[dict]]:
    return {
        name: pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
        for name in EDGE_CASE_ROWS
    }


@pytest.fixture(scope="session")
def word_lists(tables) -> brute_force.DictionaryPreprocessor:
    return brute_force.DictionaryPreprocessor(tables)


@pytest.fixture(scope="session")
def release(tables) -> brute_force.Release:
    return brute_force.Release(tables)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing so small shuffles keep multiple partitions, like large ones."""
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        yield
