"""Test model bundles: classifiers saved together with their word lists and segmenter."""

import shutil
from dataclasses import replace
from functools import partial
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import AnalysisException

from tests import brute_force
from tests.brute_force import CLASSES, macro_f1
from tests.helpers import (
    assert_same_rows,
    collect_sorted_by_id,
    lines,
    get_physical_plan,
    collect_rows,
    make_text_df,
)
from tonewheel.jobs.evaluate import evaluate
from tonewheel.operators.classify import REQUEST_RESULT_COLUMNS, score_requests
from tonewheel.operators.labels import labelled
from tonewheel.operators.preprocessing import (
    Cleaner,
    DictionarySegmenter,
    Preprocessor,
    StopwordRemover,
)
from tonewheel.operators.tagging import TaggerSegmenter
from tonewheel.plans import inputs, training
from tonewheel.runtime import run_concurrently
from tonewheel.sources import model_store
from tonewheel.sources.tables import copy_folder, read_table

REFERENCE_PREPROCESSORS = {
    "dictionary": brute_force.DictionaryPreprocessor,
    "tagger": brute_force.TaggerPreprocessor,
}


@pytest.fixture(scope="module")
def bundles(spark, data_dir, tmp_path_factory) -> Path:
    """Bundle the published logistic model with each segmenter, then delete its source tables."""
    bundles_dir = tmp_path_factory.mktemp("bundles")
    source_dir = str(shutil.copytree(data_dir, bundles_dir / "source"))
    dict_preprocessor, models = inputs.load_scoring_artifacts(
        spark, source_dir, ["logistic"]
    )
    tagger_preprocessor = replace(
        dict_preprocessor, segmenter=inputs.tagger(spark, source_dir)
    )
    for name, preprocessor in zip(
        REFERENCE_PREPROCESSORS, (dict_preprocessor, tagger_preprocessor)
    ):
        bundle = replace(models["logistic"], preprocessor=preprocessor)
        model_store.save_classifier(spark, bundle, f"{source_dir}/{name}")
        copy_folder(spark, f"{source_dir}/{name}", str(bundles_dir / name))
    shutil.rmtree(source_dir)
    return bundles_dir


@pytest.mark.parametrize("name", REFERENCE_PREPROCESSORS)
def test_copied_bundle_uses_its_own_preprocessor(
    spark, data_dir, tables, release, bundles, tmp_path, name
):
    bundle = model_store.load_classifier(spark, str(bundles / name))
    comments = read_table(spark, data_dir, "car_comments")
    reference = REFERENCE_PREPROCESSORS[name](tables)
    predictions = bundle.predict_raw(comments, "comment")
    expected = [
        (r["comment_id"], reference.process(r["comment"]))
        for r in tables["car_comments"]
    ]
    assert_same_rows(predictions.select("comment_id", "processed_text"), expected)
    assert "Exchange" not in get_physical_plan(
        predictions
    ) and "ExistingRDD" not in get_physical_plan(predictions)

    other_preprocessor = Preprocessor.from_lines(
        lines(spark, "xe: tệ"), lines(spark), lines(spark, "không")
    )
    request_rows = [
        row for row in tables["score_requests"] if row["model_name"] == "Logistic"
    ]
    requests = read_table(spark, data_dir, "score_requests").filter(
        "model_name = 'Logistic'"
    )
    responses = score_requests(
        requests, other_preprocessor, {"logistic": bundle}
    ).select(*REQUEST_RESULT_COLUMNS)
    assert_same_rows(
        responses, [release.answer(request, reference) for request in request_rows]
    )

    label_pairs = collect_rows(
        labelled(predictions, CLASSES).select("label", "predicted_label")
    )
    summary = evaluate(comments, bundle, str(tmp_path), other_preprocessor)[
        "summary"
    ].first()
    assert summary.macro_f1 == pytest.approx(macro_f1(label_pairs))


@pytest.mark.parametrize(
    "name, part",
    [
        ("dictionary", "steps/slang_lines"),
        ("dictionary", "steps/compound_lines"),
        ("dictionary", "steps/stopword_lines"),
        ("dictionary", "terms"),
        ("tagger", "steps/tagger_weights"),
    ],
)
def test_load_rejects_bundle_with_missing_component_files(
    spark, bundles, tmp_path, name, part
):
    def ignore_component_files(directory, files):
        return files if directory.endswith(part) else []

    shutil.copytree(bundles / name, tmp_path / name, ignore=ignore_component_files)
    with pytest.raises(
        (AnalysisException, ValueError), match="0 of its|UNABLE_TO_INFER_SCHEMA"
    ):
        model_store.load_classifier(spark, str(tmp_path / name))


def test_large_and_empty_word_lists_can_be_overwritten_in_place(spark, tmp_path):
    cleaner = Cleaner(lines(spark, "a b:c: d", "ko không", "không: hông"), page_size=2)
    segmenter = DictionarySegmenter(lines(spark, "C  D"), inline_limit=0)
    preprocessor = Preprocessor(cleaner, segmenter, StopwordRemover(lines(spark)))
    for _ in range(2):
        model_store.save_preprocessor(spark, preprocessor, str(tmp_path))
        preprocessor = model_store.load_preprocessor(spark, str(tmp_path))
    assert collect_sorted_by_id(
        preprocessor.transform(make_text_df(spark, ["A b ko", None]), "text")
    ) == ["c_d hông", None]

    without_rules = replace(preprocessor, cleaner=Cleaner(lines(spark, "# none yet")))
    model_store.save_preprocessor(spark, without_rules, str(tmp_path))
    reloaded = model_store.load_preprocessor(spark, str(tmp_path))
    assert collect_sorted_by_id(
        reloaded.transform(make_text_df(spark, ["A b ko"]), "text")
    ) == ["a b ko"]


def test_save_rejects_callable_segmenter_and_predict_raw_requires_preprocessor(
    spark, data_dir, tmp_path
):
    preprocessor, models = inputs.load_scoring_artifacts(spark, data_dir, ["svm"])
    with pytest.raises(ValueError, match="can be saved"):
        with_callable = replace(preprocessor, segmenter=TaggerSegmenter(lambda: str))
        model_store.save_preprocessor(spark, with_callable, str(tmp_path))
    with pytest.raises(ValueError, match="needs word lists"):
        models["svm"].predict_raw(make_text_df(spark, ["xe"]), "text")


def test_bundles_and_pipelines_trained_on_raw_text_generalise_and_agree(
    spark, medium_dir
):
    queries = (training.score_with_saved_bundle, training.score_with_saved_pipeline)
    bundle_scores, pipeline_scores = run_concurrently(
        spark, (partial(query, spark, medium_dir) for query in queries)
    )
    held_out = read_table(spark, medium_dir, "car_comments").filter("split != 'train'")
    rows = bundle_scores.collect()
    for name in REFERENCE_PREPROCESSORS:
        segmenter_rows = [row for row in rows if row.segmenter == name]
        assert_same_rows(
            (row[1:3] for row in segmenter_rows), held_out.select("comment_id", "label")
        )
        assert all(
            row.predicted_label == CLASSES[np.argmax(row[-3:])]
            for row in segmenter_rows
        )
        assert len({row.processed_text for row in segmenter_rows}) == len(
            {row[3:] for row in segmenter_rows}
        )
        assert (
            macro_f1(
                [
                    (r.label, r.predicted_label)
                    for r in segmenter_rows
                    if r.label in CLASSES
                ]
            )
            > 0.65
        )
    assert_same_rows(
        pipeline_scores, (row[1:] for row in rows if row.segmenter == "dictionary")
    )
