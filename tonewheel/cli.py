"""Command-line interface. Run ``python -m tonewheel <job> --help`` for each job's usage."""

import argparse
import logging
import posixpath
from collections.abc import Iterable, Mapping, Sequence
from pathlib import Path

import yaml
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonewheel import stages
from tonewheel.functions.scores import SENTIMENTS
from tonewheel.jobs import (
    evaluate,
    explore,
    features,
    ingest,
    preprocess,
    segment,
    train,
)
from tonewheel.learning import spaces
from tonewheel.learning.parameters import FAMILIES, Parameters, parse_parameters
from tonewheel.operators import classify, columns, compounds
from tonewheel.operators.classify import Classifier
from tonewheel.operators.preprocessing import Cleaner, Preprocessor, StopwordRemover
from tonewheel.operators.tfidf import TfidfSettings
from tonewheel.runtime import materialize, scratch_folder, spread
from tonewheel.sources import model_store, word_lists
from tonewheel.sources.deliveries import scan_deliveries
from tonewheel.sources.release import import_release
from tonewheel.sources.tables import exists, read_table, store
from tonewheel.streaming.arrivals import REQUEST_SCHEMA, read_parquet_stream
from tonewheel.streaming.requests import RequestScorer

Arguments = argparse.Namespace
Tables = Mapping[str, DataFrame]


def run_ingest(spark: SparkSession, args: Arguments) -> Tables:
    """Load CSV files of any size into a Parquet table, with each record's position."""
    paths = _parse_key_values(args.input)
    types = _parse_key_values(args.types)
    return {"comments": ingest.ingest_splits(spark, paths, args.output, types)}


def run_explore(spark: SparkSession, args: Arguments) -> Tables:
    """Profile raw comments: columns, category and label counts, and the first rows."""
    comments_df = _read_comments(spark, args)
    category_cols = [
        name for name in explore.CAR_COLUMNS if name in comments_df.columns
    ] or ["split"]
    return explore.explore(comments_df, args.output, args.id_column, category_cols)


def run_mine_compounds(spark: SparkSession, args: Arguments) -> Tables:
    """Build a compound dictionary from the training split of raw comments."""
    raw_df = _read_comments(spark, args).filter("split = 'train'")
    cleaned_df = Cleaner(_lines(spark, args.slang)).transform(raw_df, args.text_column)
    compounds_df = compounds.long_compounds(cleaned_df, args.text_column)
    return {"compound_lines": word_lists.write_compounds(compounds_df, args.output)}


def run_train_segmenter(spark: SparkSession, args: Arguments) -> Tables:
    """Train a word tagger on the training split of segmented text, and save it."""
    return _select_reports(
        segment.train_segmenter(
            _read_comments(spark, args), args.output, args.text_column
        )
    )


def run_preprocess(spark: SparkSession, args: Arguments) -> Tables:
    """Clean, segment and strip stopwords from raw comments, and write Parquet splits."""
    preprocessor = _load_preprocessor(spark, args)
    comments_df = _read_comments(spark, args)
    processed_df = preprocess.preprocess_table(
        comments_df, preprocessor, args.output, args.text_column
    )
    model_store.save_preprocessor(spark, preprocessor, args.output)
    return {"processed": processed_df}


def run_preprocess_deliveries(spark: SparkSession, args: Arguments) -> Tables:
    """Validate and preprocess CSV files whose headers differ, and write CSV splits and classes."""
    preprocessor = _load_preprocessor(spark, args)
    column = args.text_column
    files = scan_deliveries(
        spark, _parse_key_values(args.input), f"{args.scratch}/delivered"
    )
    processed_df = preprocess.preprocess_deliveries(
        files, preprocessor, args.output, column, args.scratch
    )
    model_store.save_preprocessor(spark, preprocessor, args.output)
    return {"processed": processed_df}


def run_vectorize(spark: SparkSession, args: Arguments) -> Tables:
    """Fit TF-IDF features on the training split of processed comments."""
    config = _load_config(args)
    terms_df = features.vectorize(
        _read_comments(spark, args),
        args.output,
        TfidfSettings.from_config(config.get("features", {})),
        args.text_column,
        config.get("classes", SENTIMENTS),
        args.approximate,
    )
    return {"terms": terms_df}


def run_train(spark: SparkSession, args: Arguments) -> Tables:
    """Train a model on processed comments, validate it and save it."""
    experiment = _load_experiment(spark, args)
    parameters = _load_parameters(args)
    train_fn = train.train_on_balanced if args.oversample else train.train
    return _select_reports(
        train_fn(experiment, parameters, args.output, _load_config(args)).tables
    )


def run_cross_validate(spark: SparkSession, args: Arguments) -> Tables:
    """Estimate a model's macro F1 over stratified folds of the training split."""
    fold_count = _load_config(args).get("folds", 5)
    experiment = _load_experiment(spark, args)
    parameters = _load_parameters(args)
    return train.cross_validate(experiment, parameters, args.output, fold_count)


def run_tune(spark: SparkSession, args: Arguments) -> Tables:
    """Tune a model family's hyperparameters, then refit, evaluate and save the best model."""
    search = spaces.search_from(args.family, _load_config(args))
    return _select_reports(
        train.tune(_load_experiment(spark, args), search, args.output).tables
    )


def run_all(spark: SparkSession, args: Arguments) -> Tables:
    """Preprocess raw comments, train and save a model, and evaluate it on val and test."""
    tables = train.train_and_evaluate_raw(
        _read_comments(spark, args),
        _load_preprocessor(spark, args),
        _load_parameters(args),
        args.output,
        args.id_column,
        args.text_column,
        TfidfSettings.from_config(_load_config(args).get("features", {})),
    )
    return _select_reports(tables)


def run_evaluate(spark: SparkSession, args: Arguments) -> Tables:
    """Evaluate a saved model on labelled comments, including curves for probabilistic models."""
    models = _load_models(spark, args)
    if args.name.lower() not in models:
        raise SystemExit(f"unknown model {args.name!r}: choose from {sorted(models)}")
    classifier = models[args.name.lower()]
    preprocessor = (
        None
        if args.processed
        else _load_fallback_preprocessor(spark, args, [classifier])
    )
    comments_df = _read_comments(spark, args)
    if args.split:
        comments_df = comments_df.filter(F.col("split") == args.split)
    include_curves = classifier.fitted_model().has_probabilities
    tables = evaluate.evaluate(
        comments_df,
        classifier,
        args.output,
        preprocessor,
        include_curves,
        args.processed,
    )
    return _select_reports(tables)


def run_score(spark: SparkSession, args: Arguments) -> Tables:
    """Score a table of requests, using the model specified in each request."""
    requests_df = spread(spark.read.parquet(*args.input))
    models = _load_models(spark, args)
    preprocessor = _load_fallback_preprocessor(spark, args, models.values())
    scored_df = classify.score_requests(requests_df, preprocessor, models)
    results_df = scored_df.select(*classify.REQUEST_RESULT_COLUMNS)
    return {"results": store(results_df, args.output, "results")}


def run_score_stream(spark: SparkSession, args: Arguments) -> Tables:
    """Score a file stream of requests, maintaining deduplicated results and daily counts."""
    models = _load_models(spark, args)
    scorer = RequestScorer(
        _load_fallback_preprocessor(spark, args, models.values()), models, args.output
    )
    stream_df = read_parquet_stream(spark, args.input[0], REQUEST_SCHEMA)
    if args.every_delivery:
        scorer.append(stream_df, args.interval).awaitTermination()
        return {"results": scorer.results(spark)}
    scorer.count_daily(stream_df, args.interval).awaitTermination()
    return {"daily_counts": scorer.daily_counts(spark)}


OPTIONS = {
    "input": {
        "required": True,
        "nargs": "+",
        "help": "Parquet tables, or CSV files or folders given as SPLIT=PATH",
    },
    "output": {"required": True, "help": "the folder for this job's tables"},
    "text-column": {"default": "comment", "help": "default: %(default)s"},
    "id-column": {
        "default": "row_id",
        "help": "a unique id, made up if absent (%(default)s)",
    },
    "slang": {"help": "slang rules: a .txt file, or a Parquet table of lines"},
    "compounds": {"help": "the compound dictionary, likewise"},
    "stopwords": {"help": "the stopword list, likewise"},
    "segmenter": {
        "help": "the output folder of 'train-segmenter', in place of --compounds"
    },
    "steps": {
        "help": "the output folder of 'preprocess'; by default the one around the input"
    },
    "types": {
        "nargs": "+",
        "default": [],
        "metavar": "COLUMN=TYPE",
        "help": "such as year=int",
    },
    "features": {"required": True, "help": "the output folder of 'vectorize'"},
    "family": {"choices": list(FAMILIES), "default": "logistic"},
    "config": {"help": "a YAML or JSON file of settings"},
    "approximate": {"action": "store_true", "help": "skip the long tail of rare grams"},
    "oversample": {"action": "store_true", "help": "balance the classes first"},
    "models": {
        "nargs": "+",
        "default": [],
        "metavar": "NAME=FOLDER",
        "help": "saved models",
    },
    "release": {"help": "a folder with saved_terms.parquet and saved_units.parquet"},
    "name": {"required": True, "help": "which of the models to use"},
    "processed": {"action": "store_true", "help": "the text is already processed"},
    "split": {"help": "use only the rows of this split"},
    "every-delivery": {
        "action": "store_true",
        "help": "only append results, repeats included",
    },
    "interval": {
        "help": "keep running and look for files this often, such as '1 minute'"
    },
}
TEXT_OPTIONS = ["text-column", "id-column"]
WORD_LIST_OPTIONS = ["slang", "compounds", "stopwords"]
PREPROCESSING_OPTIONS = [*WORD_LIST_OPTIONS, "segmenter"]
MODEL_OPTIONS = [*TEXT_OPTIONS, "features", "steps", "family", "config"]
SAVED_MODEL_OPTIONS = [*PREPROCESSING_OPTIONS, "models", "release"]
JOBS = {
    "ingest": (run_ingest, ["types"]),
    "explore": (run_explore, ["id-column"]),
    "mine-compounds": (run_mine_compounds, ["text-column", "slang"]),
    "train-segmenter": (run_train_segmenter, ["text-column"]),
    "preprocess": (run_preprocess, [*TEXT_OPTIONS, *PREPROCESSING_OPTIONS]),
    "preprocess-deliveries": (
        run_preprocess_deliveries,
        ["text-column", *PREPROCESSING_OPTIONS],
    ),
    "vectorize": (run_vectorize, ["text-column", "config", "approximate"]),
    "train": (run_train, [*MODEL_OPTIONS, "oversample"]),
    "cross-validate": (run_cross_validate, MODEL_OPTIONS),
    "tune": (run_tune, MODEL_OPTIONS),
    "all": (run_all, [*TEXT_OPTIONS, *PREPROCESSING_OPTIONS, "family", "config"]),
    "evaluate": (run_evaluate, [*SAVED_MODEL_OPTIONS, "name", "processed", "split"]),
    "score": (run_score, SAVED_MODEL_OPTIONS),
    "score-stream": (
        run_score_stream,
        [*SAVED_MODEL_OPTIONS, "interval", "every-delivery"],
    ),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the first rows of each table it returns."""
    parser = argparse.ArgumentParser(prog="tonewheel", description=__doc__)
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (handler, options) in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in ("input", "output", *options):
            subparser.add_argument(f"--{option}", **OPTIONS[option])
    args = parser.parse_args(argv)
    if any(
        _is_under_folder(_parse_split_path(entry)[1], args.output)
        for entry in args.input
    ):
        parser.error(
            "an input lies inside the output folder, whose tables a job replaces"
        )

    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tonewheel").setLevel(logging.INFO)
    builder = SparkSession.builder.appName(f"tonewheel {args.job}")
    spark = builder.config(
        "spark.cleaner.referenceTracking.cleanCheckpoints", True
    ).getOrCreate()
    with scratch_folder(spark, args.job) as args.scratch:
        for name, df in JOBS[args.job][0](spark, args).items():
            print(name)
            df.show(truncate=40)


def _parse_key_values(entries: Sequence[str]) -> dict[str, str]:
    if not all("=" in entry for entry in entries):
        raise SystemExit(f"expected NAME=PATH, got {' '.join(entries)}")
    return dict(entry.split("=", 1) for entry in entries)


def _parse_split_path(entry: str) -> tuple[str | None, str]:
    """Parse ``SPLIT=PATH`` or a plain path, which may contain ``=`` in a partition directory."""
    name, separator, path = entry.partition("=")
    return (name, path) if separator and name.isidentifier() else (None, entry)


def _is_under_folder(path: str, folder: str) -> bool:
    return Path(path).absolute().is_relative_to(Path(folder).absolute())


def _read_comments(spark: SparkSession, args: Arguments) -> DataFrame:
    """Read the input, normalise column names and add row IDs if the job needs them.

    CSV records that do not match a header are written to ``unread`` in the output folder.
    """
    if _parse_split_path(args.input[0])[0]:
        splits = ingest.read_splits(
            spark, _parse_key_values(args.input), args.output, args.scratch
        )
        df = columns.union_splits(splits)
    else:
        df = columns.normalize_column_names(spark.read.parquet(*args.input))
    if "id_column" in args and args.id_column not in df.columns:
        df = materialize(df.withColumn(args.id_column, F.monotonically_increasing_id()))
    return spread(df)


def _lines(spark: SparkSession, path: str | None) -> DataFrame:
    if not path:
        raise SystemExit(
            "raw text needs the word lists --slang, --compounds and --stopwords"
        )
    return word_lists.read_lines(spark, path)


def _load_preprocessor(spark: SparkSession, args: Arguments) -> Preprocessor:
    if not args.segmenter:
        return Preprocessor.from_lines(
            *(_lines(spark, getattr(args, name)) for name in WORD_LIST_OPTIONS)
        )
    slang_df = _lines(spark, args.slang)
    stopwords_df = _lines(spark, args.stopwords)
    tagger = model_store.load_tagger(spark, args.segmenter)
    return Preprocessor(Cleaner(slang_df), tagger, StopwordRemover(stopwords_df))


def _load_fallback_preprocessor(
    spark: SparkSession, args: Arguments, models: Iterable[Classifier]
) -> Preprocessor | None:
    """Load a preprocessor from the CLI options, or return None if every model has its own."""
    return (
        None
        if all(model.preprocessor for model in models)
        else _load_preprocessor(spark, args)
    )


def _load_config(args: Arguments) -> dict:
    return (
        args.config and yaml.safe_load(Path(args.config).read_text(encoding="utf-8"))
    ) or {}


def _load_parameters(args: Arguments) -> Parameters:
    return parse_parameters(args.family, _load_config(args).get("parameters"))


def _load_experiment(spark: SparkSession, args: Arguments) -> train.Experiment:
    folder = args.steps or posixpath.dirname(args.input[0].rstrip("/")) or "."
    is_parquet = _parse_split_path(args.input[0])[0] is None
    has_preprocessor = args.steps or (
        is_parquet and model_store.has_preprocessor(spark, folder)
    )
    return train.Experiment.with_saved_features(
        _read_comments(spark, args),
        args.features,
        column=args.text_column,
        id_column=args.id_column,
        preprocessor=(
            model_store.load_preprocessor(spark, folder) if has_preprocessor else None
        ),
    )


def _load_models(spark: SparkSession, args: Arguments) -> dict[str, Classifier]:
    models = {}
    if args.release:
        tables = (
            read_table(spark, args.release, name)
            for name in ("saved_terms", "saved_units")
        )
        models = import_release(*tables)
    for name, folder in _parse_key_values(args.models).items():
        if exists(spark, f"{folder}/stages"):
            models[name.lower()] = stages.to_bundle(PipelineModel.load(folder))
        else:
            models[name.lower()] = model_store.load_classifier(spark, folder)
    if not models:
        raise SystemExit("name some models with --models or --release")
    return models


def _select_reports(tables: Tables) -> Tables:
    report_names = (
        "trials",
        "history",
        "set_aside",
        "summary",
        "report",
        "confusion_matrix",
        "curves",
    )
    return {name: tables[name] for name in report_names if name in tables}
