"""Test that a vocabulary too large to broadcast is joined as a table, with the same results."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows
from tonewheel.jobs import train
from tonewheel.learning.parameters import Logistic
from tonewheel.operators import tfidf
from tonewheel.plans import inputs
from tonewheel.sources.model_store import load_classifier


def test_joined_and_broadcast_vocabularies_give_same_model(
    spark, data_dir, monkeypatch, tmp_path
):
    def train_model(name: str) -> train.TrainingResult:
        experiment = inputs.prepare_experiment(
            spark, data_dir, tfidf.TfidfSettings(max_terms=2_000)
        )
        return train.train(experiment, Logistic(max_iterations=8), str(tmp_path / name))

    baseline = train_model("shipped")
    monkeypatch.setattr(tfidf, "MAX_TERMS", 10)
    assert_same_rows(
        train_model("joined").tables["predictions"], baseline.tables["predictions"]
    )
    reloaded = load_classifier(spark, str(tmp_path / "joined"))
    assert isinstance(reloaded.vectorizer, tfidf.JoinedVectorizer)
    for left, right in zip(
        reloaded.model.arrays(), baseline.classifier.model.arrays(), strict=True
    ):
        np.testing.assert_allclose(left, right, atol=1e-9)
