import pytest

from tests.helpers import setting
from tonewheel.llm import columns, recipe


@pytest.fixture(scope="session")
def detector(spark):
    return recipe.fit_personal_data_detector(spark)


@pytest.fixture
def small_batches(spark):
    """Use small Arrow batches so that groups and blocks span batch boundaries."""
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        yield


@pytest.fixture
def no_broadcast(spark, monkeypatch):
    """Disable broadcast joins to exercise the join strategies used for large tables."""
    monkeypatch.setattr(columns, "MAX_BROADCAST_ROWS", -1)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        yield
