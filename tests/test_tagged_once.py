"""Tests that each text is tagged once, however often downstream steps reference the result."""

import numpy as np
import pytest

from tests.helpers import collect_sorted_by_id, lines, get_physical_plan, make_text_df
from tests.test_factored_rows import make_vectorizer
from tonewheel.learning.models import Network
from tonewheel.operators import tagging
from tonewheel.operators.classify import Classifier
from tonewheel.operators.preprocessing import Cleaner, Preprocessor, StopwordRemover


@pytest.mark.parametrize(
    "max_weights, step", [(1, "tag"), (0, "decode")], ids=["held", "joined"]
)
def test_bundle_tags_and_classifies_each_text_once(
    spark, monkeypatch, max_weights, step
):
    monkeypatch.setattr(tagging, "MAX_BROADCAST_WEIGHTS", max_weights)
    weights_df = spark.sql("SELECT 'động cơ' context, -1 start_offset, 5L weight")
    cleaner = Cleaner(lines(spark, "dc: được"))
    remover = StopwordRemover(lines(spark, "thì"))
    preprocessor = Preprocessor(cleaner, tagging.TableTagger(weights_df, {}), remover)
    vectorizer = make_vectorizer()
    model = Network([np.ones((vectorizer.width, 3))], [np.zeros(3)])
    # The input text is synthetic test data.
    raw_df = make_text_df(spark, ["Động cơ thì dc!!", "", None])
    result_df = Classifier(vectorizer, model, preprocessor=preprocessor).predict_raw(
        raw_df, "text"
    )
    udf_nodes = [
        line
        for line in get_physical_plan(result_df).splitlines()
        if "ArrowEvalPython" in line
    ]
    assert [
        line.count(f"{name}(") for line, name in zip(udf_nodes, ["classify", step])
    ] == [1, 1]
    assert collect_sorted_by_id(result_df, "processed_text") == [
        "động_cơ được",
        "",
        None,
    ]
