"""Tests for the operators as MLlib pipeline stages."""

import shutil

import pytest
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.linalg import Vectors
from pyspark.ml.tuning import CrossValidator

from tests.brute_force import CLASSES, macro_f1
from tests.helpers import assert_same_rows, collect_rows
from tonewheel import stages
from tonewheel.cli import main
from tonewheel.operators.folds import assign_stratified_folds
from tonewheel.operators.labels import labelled
from tonewheel.plans import inputs
from tonewheel.sources.model_store import save_tagger
from tonewheel.sources.tables import read_table
from tonewheel.stages import (
    MacroF1Evaluator,
    SentimentClassifier,
    TextPreprocessor,
    Tfidf,
)


def test_pipeline_can_be_tuned_saved_and_reloaded(spark, data_dir, tmp_path):
    preprocessor = TextPreprocessor(
        inputCol="comment",
        outputCol="processed",
        slang=f"{data_dir}/slang_lines.parquet",
        compounds=f"{data_dir}/compound_lines.parquet",
        stopwords=f"{data_dir}/stopword_lines.parquet",
    )
    tfidf = Tfidf(inputCol="processed", outputCol="features")
    naive_bayes = NaiveBayes(labelCol="label_index", smoothing=0.05)
    evaluator = MacroF1Evaluator(labelCol="label_index")
    cv = CrossValidator(
        estimator=Pipeline(stages=[preprocessor, tfidf, naive_bayes]),
        estimatorParamMaps=[
            {tfidf.settings: {"max_terms": count}} for count in (1, 2_000)
        ],
        evaluator=evaluator,
        numFolds=2,
        foldCol="fold",
    )
    comments_df = labelled(read_table(spark, data_dir, "car_comments"), CLASSES)
    best_model = cv.fit(assign_stratified_folds(comments_df, "comment_id", 2)).bestModel

    best_model.save(str(tmp_path / "model"))
    result_df = PipelineModel.load(str(tmp_path / "model")).transform(comments_df)
    expected_df = best_model.transform(comments_df).select("label_index", "prediction")
    assert result_df.first().features.size == 2_000
    assert_same_rows(result_df.select(expected_df.columns), expected_df)
    assert evaluator.evaluate(result_df) == pytest.approx(
        macro_f1(collect_rows(expected_df))
    )


def test_saved_pipeline_scores_identically_without_source_word_lists(
    spark, data_dir, tmp_path
):
    resources_dir = tmp_path / "lists"
    pipeline_path = str(tmp_path / "pipeline")
    shutil.copytree(data_dir, resources_dir)
    save_tagger(inputs.tagger(spark, data_dir), str(resources_dir))
    paths = {
        "slang": f"{resources_dir}/slang_lines.parquet",
        "tagger": str(resources_dir),
        "stopwords": f"{resources_dir}/stopword_lines.parquet",
    }
    pipeline_stages = [
        TextPreprocessor(inputCol="comment", outputCol="processed_text", **paths),
        Tfidf(
            inputCol="processed_text",
            outputCol="features",
            settings={"max_terms": 2_000},
        ),
        SentimentClassifier(idCol="comment_id", c=5.0, settings={"max_iterations": 8}),
    ]
    comments_df = read_table(spark, data_dir, "car_comments")
    model = Pipeline(stages=pipeline_stages).fit(comments_df.filter("split = 'train'"))
    columns = ["comment_id", "processed_text", "predicted_label", "confidence"]
    expected = collect_rows(model.transform(comments_df).select(columns))
    shutil.rmtree(resources_dir)
    model.save(pipeline_path)

    reloaded_model = PipelineModel.load(pipeline_path)
    assert_same_rows(reloaded_model.transform(comments_df).select(columns), expected)
    bundle = stages.to_bundle(reloaded_model)
    assert bundle.parameters.c == 5
    assert_same_rows(
        bundle.predict_raw(comments_df, "comment").select(columns), expected
    )
    assert_same_rows(
        stages.from_bundle(bundle).transform(comments_df).select(columns), expected
    )

    request_exprs = (
        "comment_id AS request_id",
        "'mine' AS model_name",
        "comment AS request_text",
    )
    comments_df.selectExpr(*request_exprs).write.parquet(f"{tmp_path}/inbox")
    path_args = ["--input", f"{tmp_path}/inbox", "--output", f"{tmp_path}/live"]
    main(
        [
            "score-stream",
            *path_args,
            "--models",
            f"mine={pipeline_path}",
            "--every-delivery",
        ]
    )
    scored_df = spark.read.parquet(f"{tmp_path}/live/results").filter("status = 'ok'")
    predictions = set(collect_rows(scored_df.select("request_id", "predicted_label")))
    assert len(predictions) > 500 and predictions <= {
        (row[0], row[2]) for row in expected
    }


@pytest.fixture(scope="module")
def lopsided(spark):
    """Return separable two-class data so imbalanced that an underfit model ignores the minority."""
    labels = ["rare" if i % 5 == 0 else "usual" for i in range(60)]
    vectors = [Vectors.dense(label == "rare", label == "usual") for label in labels]
    rows = [(i, i % 2, i >= 50, *row) for i, row in enumerate(zip(vectors, labels))]
    return spark.createDataFrame(
        rows, ["row_id", "fold", "validates", "features", "kind"]
    ).cache()


def test_cross_validation_tunes_regularization(lopsided):
    classifier = SentimentClassifier(labelCol="kind", classes=["rare", "usual"])
    cv_model = CrossValidator(
        estimator=classifier,
        estimatorParamMaps=[{classifier.c: c} for c in (0.001, 10.0)],
        evaluator=MacroF1Evaluator(labelCol="kind", predictionCol="predicted_label"),
        numFolds=2,
        foldCol="fold",
    ).fit(lopsided)
    assert cv_model.avgMetrics == pytest.approx([4 / 9, 1])
    assert cv_model.bestModel.content.parameters.c == 10


@pytest.mark.parametrize(
    "family, settings",
    [
        ("svm", {}),
        ("boosted", {"rounds": 3}),
        ("fnn", {"learning_rate": 0.02, "max_epochs": 3}),
    ],
)
def test_each_model_family_can_be_saved_and_reloaded(
    lopsided, tmp_path, family, settings
):
    params = dict(
        labelCol="kind", classes=["rare", "usual"], validationIndicatorCol="validates"
    )
    stage = SentimentClassifier(family=family, settings=settings, **params)
    stage.fit(lopsided).save(str(tmp_path / "model"))
    predictions_df = stages.SentimentModel.load(str(tmp_path / "model")).transform(
        lopsided
    )
    assert predictions_df.filter("predicted_label = kind").count() == 60
