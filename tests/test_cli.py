"""End-to-end CLI tests, from CSV files and word lists to scored requests."""

import pytest
import yaml
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tonewheel.cli import main
from tonewheel.functions.scores import SENTIMENTS
from tonewheel.learning.parameters import Svm
from tonewheel.operators.labels import labelled
from tonewheel.sources.csv_files import read_csv, store_csv
from tonewheel.sources.model_store import load_classifier
from tonewheel.sources.tables import read_table

SPLITS = ("train", "val", "test")
CONFIG = {
    "features": {"max_terms": 3_000, "grams": {"shortest": 2, "longest": 3}},
    "parameters": {"c": 1.5, "max_iterations": 10},
    "search": {
        "space": {"c": {"low": 0.1, "high": 10, "log": True}},
        "trial_count": 3,
        "folds": 2,
    },
    "folds": 2,
}


def run_cli(*args) -> None:
    main([str(arg) for arg in args])


@pytest.fixture(scope="module")
def home(tmp_path_factory):
    work_dir = tmp_path_factory.mktemp("cli")
    (work_dir / "config.yaml").write_text(yaml.safe_dump(CONFIG))
    return work_dir


@pytest.fixture(scope="module")
def raw(spark, data_dir, home):
    comments_df = read_table(spark, data_dir, "car_comments").drop("comment_id")
    store_csv(
        comments_df.withColumnRenamed("comment", " Comment"), str(home), "raw", "split"
    )
    return ["--input", *(f"{split}={home}/raw/split={split}" for split in SPLITS)]


@pytest.fixture(scope="module")
def lists(tables, home):
    args = []
    for name in ("slang", "compounds", "stopwords"):
        rows = tables[f"{name.removesuffix('s')}_lines"]
        (home / f"{name}.txt").write_text(
            "\n".join(row["line_text"] for row in rows), "utf-8"
        )
        args += [f"--{name}", home / f"{name}.txt"]
    return args


@pytest.fixture(scope="module")
def prepared(raw, lists, home):
    run_cli("preprocess", *raw, *lists, "--output", home / "corpus")
    common_args = [
        "--input",
        home / "corpus/processed",
        "--config",
        home / "config.yaml",
    ]
    run_cli("vectorize", *common_args, "--output", home / "features")
    return [*common_args, "--features", home / "features"]


def test_train_evaluate_and_score(
    spark, data_dir, raw, lists, prepared, home, tmp_path
):
    run_cli("train", *prepared, "--family", "svm", "--output", tmp_path / "svm")
    classifier = load_classifier(spark, str(tmp_path / "svm"))
    assert (classifier.parameters, classifier.config) == (
        Svm(c=1.5, max_iterations=10),
        CONFIG,
    )

    standalone_args = [
        "--models",
        f"svm={tmp_path}/svm",
        "--name",
        "svm",
        "--split",
        "val",
    ]
    run_cli(
        "evaluate",
        *raw,
        *standalone_args,
        "--segmenter",
        home / "absent",
        "--output",
        tmp_path / "alone",
    )
    summary = spark.read.parquet(f"{tmp_path}/alone/summary").first()
    assert summary.macro_f1 == pytest.approx(classifier.score)

    model_args = ["--models", f"Boosted={tmp_path}/svm", "--release", data_dir]
    evaluate_args = [
        *model_args,
        "--name",
        "BOOSTED",
        "--split",
        "val",
        "--output",
        tmp_path / "report",
    ]
    for input_args in (
        [*raw, *lists],
        ["--input", home / "corpus/processed", "--processed"],
    ):
        run_cli("evaluate", *input_args, *evaluate_args)
        summary = spark.read.parquet(f"{tmp_path}/report/summary").first()
        assert summary.macro_f1 == pytest.approx(classifier.score)

    read_table(spark, data_dir, "score_requests").write.parquet(str(tmp_path / "inbox"))
    for job in ("score", "score-stream"):
        run_cli(
            job,
            "--input",
            tmp_path / "inbox",
            *lists,
            *model_args,
            "--output",
            tmp_path / job,
        )
        scored_df = spark.read.parquet(f"{tmp_path}/{job}/results").dropna()
        model_keys = {row.model_key for row in scored_df.collect()}
        assert model_keys == {"boosted", "fnn", "logistic", "svm"}


def test_tune_cross_validate_and_oversample(spark, prepared, tmp_path):
    run_cli("tune", *prepared, "--output", tmp_path / "tuned")
    assert (
        spark.read.parquet(f"{tmp_path}/tuned/trials")
        .filter("c BETWEEN 0.1 AND 10")
        .count()
        == 3
    )
    run_cli("cross-validate", *prepared, "--output", tmp_path / "folds")
    assert spark.read.parquet(f"{tmp_path}/folds/fold_scores").count() == 2
    run_cli("train", *prepared, "--oversample", "--output", tmp_path / "balanced")
    class_counts_df = spark.read.parquet(f"{tmp_path}/balanced/class_counts")
    assert class_counts_df.select("rows_after").distinct().count() == 1


def test_jobs_on_raw_files(spark, raw, lists, home, tmp_path, capsys):
    run_cli("explore", *raw, "--output", tmp_path / "profile")
    assert "distinct_count" in capsys.readouterr().out
    run_cli("mine-compounds", *raw, *lists[:2], "--output", tmp_path / "mined")
    word_list_args = [*lists, "--compounds", tmp_path / "mined/compound_lines"]
    run_cli(
        "preprocess-deliveries", *raw, *word_list_args, "--output", tmp_path / "csv"
    )
    assert (
        read_csv(spark, f"{tmp_path}/csv/processed")
        .filter("comment RLIKE 'nội_thất'")
        .count()
    )
    run_cli(
        "all",
        *raw,
        *word_list_args,
        "--config",
        home / "config.yaml",
        "--output",
        tmp_path / "all",
    )
    assert "macro avg" in capsys.readouterr().out


def test_irregular_csv_records_are_processed_or_quarantined(spark, lists, tmp_path):
    # Synthetic files; the second record has an extra field.
    (input_dir := tmp_path / "inbox").mkdir()
    (input_dir / "a.csv").write_bytes(
        b'note,comment,label\r\n"x\r\ny",zebra,good\r\nn,a, b,bad\r\n'
    )
    (input_dir / "b.csv").write_bytes(b"label,comment\nbad,yak\n")
    run_cli(
        "preprocess",
        "--input",
        f"train={input_dir}",
        *lists,
        "--output",
        tmp_path / "out",
    )
    processed_df = spark.read.parquet(f"{tmp_path}/out/processed").select(
        "note", "comment", "label"
    )
    assert_same_rows(processed_df, [("x\r\ny", "zebra", "good"), (None, "yak", "bad")])
    rejected_df = spark.read.parquet(f"{tmp_path}/out/unread/train/rejected")
    assert rejected_df.first().content == "n,a, b,bad"


def test_model_reuses_training_tagger_at_inference(spark, data_dir, raw, lists, home):
    output_dir = home / "tagged"
    segmented_path = f"{data_dir}/segmented_comments.parquet"
    run_cli(
        "train-segmenter", "--input", segmented_path, "--output", output_dir / "tagger"
    )
    train_args = [
        "--segmenter",
        output_dir / "tagger",
        "--config",
        home / "config.yaml",
    ]
    run_cli("all", *raw, *lists, *train_args, "--output", output_dir / "all")
    expected_df = spark.read.parquet(f"{output_dir}/all/model/predictions")

    model_args = [
        *lists,
        "--models",
        f"mine={output_dir}/all/model",
        "--release",
        data_dir,
    ]
    run_cli(
        "evaluate",
        *raw,
        *model_args,
        "--name",
        "mine",
        "--split",
        "val",
        "--output",
        output_dir / "report",
    )
    curve_df = spark.read.parquet(f"{output_dir}/report/curves").filter(
        "label = 'positive'"
    )
    probabilities_df = (
        labelled(expected_df, SENTIMENTS).select(F.round("p_positive", 9)).distinct()
    )
    assert_same_rows(curve_df.select("threshold"), probabilities_df)

    val_df = read_table(spark, data_dir, "car_comments").filter("split = 'val'")
    request_exprs = (
        "comment_id AS request_id",
        "'mine' AS model_name",
        "comment AS request_text",
    )
    val_df.selectExpr(*request_exprs).write.parquet(f"{output_dir}/requests")
    run_cli(
        "score",
        "--input",
        output_dir / "requests",
        *model_args,
        "--output",
        output_dir / "scored",
    )
    scored_df = spark.read.parquet(f"{output_dir}/scored/results").dropna(
        subset="predicted_label"
    )
    assert (
        scored_df.select("predicted_label")
        .exceptAll(expected_df.select("predicted_label"))
        .isEmpty()
    )
    assert scored_df.count() > 100


def test_invalid_arguments_fail_before_writing_output(data_dir, raw, home, tmp_path):
    with pytest.raises(SystemExit, match="word lists"):
        run_cli("preprocess", *raw, "--output", tmp_path)
    with pytest.raises(SystemExit, match="unknown model"):
        run_cli(
            "evaluate",
            *raw,
            "--release",
            data_dir,
            "--name",
            "forest",
            "--output",
            tmp_path,
        )
    with pytest.raises(SystemExit):
        run_cli("explore", *raw, "--output", home)
    assert not list(tmp_path.iterdir()) and not (home / "columns").exists()
