"""End-to-end text classification as ``pyspark.ml`` stages, compatible with MLlib's built-in stages.

Fitted stages persist their content as tables, so a saved pipeline is self-contained.
"""

from collections.abc import Sequence
from dataclasses import asdict, replace

from pyspark.ml import Estimator, Model, Pipeline, PipelineModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import (
    HasFeaturesCol,
    HasInputCol,
    HasLabelCol,
    HasOutputCol,
    HasPredictionCol,
    HasValidationIndicatorCol,
)
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLWritable,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonewheel.functions.scores import SENTIMENTS
from tonewheel.learning import selection
from tonewheel.learning.examples import VALIDATION, Examples
from tonewheel.learning.parameters import Logistic, Parameters, parse_parameters
from tonewheel.operators import labels, metrics
from tonewheel.operators.classify import Classifier
from tonewheel.operators.preprocessing import (
    Cleaner,
    DictionarySegmenter,
    Preprocessor,
    StopwordRemover,
)
from tonewheel.operators.tfidf import TfidfSettings, fit_vectorizer
from tonewheel.operators.vectors import StoredVectors
from tonewheel.sources import model_store
from tonewheel.sources.word_lists import read_lines

PROCESSED, FEATURES = "processed_text", "features"


def _make_param(name: str, description: str) -> Param:
    return Param(Params._dummy(), name, description)


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    """Base class for stages that accept params as keyword arguments and persist them."""

    def __init__(self, **params):
        super().__init__()
        self._set(**params)


class _ContentWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        self.instance.save_content(self.sparkSession, self.instance.content, path)
        super().saveImpl(path)


class _ContentReader(DefaultParamsReader):
    def load(self, path: str) -> "_FittedStage":
        stage = super().load(path)
        stage.content = stage.load_content(self.sparkSession, path)
        return stage


class _FittedStage(Model, MLReadable, MLWritable):
    """Base model whose ``save_content`` persists its ``content`` as tables alongside the params."""

    def __init__(self, content=None, **params):
        super().__init__()
        self.content = content
        self._set(**params)

    def write(self) -> _ContentWriter:
        return _ContentWriter(self)

    @classmethod
    def read(cls) -> _ContentReader:
        return _ContentReader(cls)


class TextPreprocessorModel(_FittedStage, HasInputCol, HasOutputCol):
    """Wraps a ``Preprocessor`` to clean and segment raw text and remove stopwords."""

    save_content = staticmethod(model_store.save_preprocessor)
    load_content = staticmethod(model_store.load_preprocessor)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        df = dataset.withColumn(self.getOutputCol(), F.col(self.getInputCol()))
        return self.content.transform(df, self.getOutputCol())


class TextPreprocessor(_Stage, Estimator, HasInputCol, HasOutputCol):
    """Loads word lists into a :class:`TextPreprocessorModel` that is independent of their paths."""

    slang = _make_param("slang", "path of the slang rules")
    compounds = _make_param("compounds", "path of the compound dictionary")
    tagger = _make_param(
        "tagger", "folder of a saved tagger, which takes the dictionary's place"
    )
    stopwords = _make_param("stopwords", "path of the stopword list")

    def _fit(self, dataset: DataFrame) -> TextPreprocessorModel:
        spark = dataset.sparkSession

        def read_list(path_param: Param) -> DataFrame:
            return read_lines(spark, self.getOrDefault(path_param))

        if self.isSet(self.tagger):
            segmenter = model_store.load_tagger(spark, self.getOrDefault(self.tagger))
        else:
            segmenter = DictionarySegmenter(read_list(self.compounds))
        cleaner = Cleaner(read_list(self.slang))
        remover = StopwordRemover(read_list(self.stopwords))
        column_params = {
            "inputCol": self.getInputCol(),
            "outputCol": self.getOutputCol(),
        }
        return TextPreprocessorModel(
            Preprocessor(cleaner, segmenter, remover), **column_params
        )


class TfidfModel(_FittedStage, HasInputCol, HasOutputCol):
    """Wraps a fitted vectorizer to convert text into unit-length sparse vectors."""

    save_content = staticmethod(model_store.save_vectorizer)
    load_content = staticmethod(model_store.load_vectorizer)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        vectors_df = self.content.with_vectors(
            dataset, self.getInputCol(), self.getOutputCol()
        )
        metadata = {"ml_attr": {"num_attrs": self.content.width}}
        return vectors_df.withMetadata(self.getOutputCol(), metadata)


class Tfidf(_Stage, Estimator, HasInputCol, HasOutputCol):
    """Fits a :class:`TfidfModel`."""

    settings = _make_param(
        "settings", "the fields of TfidfSettings to change, as plain values"
    )

    def _fit(self, dataset: DataFrame) -> TfidfModel:
        settings = TfidfSettings.from_config(
            self.extractParamMap().get(self.settings, {})
        )
        vectorizer = fit_vectorizer(dataset, self.getInputCol(), settings)
        return TfidfModel(
            vectorizer, inputCol=self.getInputCol(), outputCol=self.getOutputCol()
        )


class SentimentModel(_FittedStage, HasFeaturesCol):
    """Wraps a feature-vector classifier and adds the output columns of ``Classifier.predict``."""

    save_content = staticmethod(model_store.save_classifier)
    load_content = staticmethod(model_store.load_classifier)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.content.predict(dataset, self.getFeaturesCol())


class SentimentClassifier(
    _Stage, Estimator, HasFeaturesCol, HasLabelCol, HasValidationIndicatorCol
):
    """Fits a :class:`SentimentModel` of any model family on rows whose label is in ``classes``.

    Unlike MLlib's ``regParam``, the cost ``c`` scales the summed loss, so a tuned value carries
    over between folds, class pairs and the final refit. Rows flagged by ``validationIndicatorCol``
    are held out from training and used for neural network early stopping.
    """

    family = _make_param("family", "logistic, svm, boosted or fnn")
    c = _make_param("c", "the cost of a logistic or support vector model")
    settings = _make_param("settings", "the family's other parameters, as plain values")
    classes = _make_param("classes", "the names of the classes, in order")
    idCol = _make_param(
        "idCol", "a column of unique ids, from which all random choices are derived"
    )

    def __init__(self, **params):
        super().__init__(**params)
        self._setDefault(
            family="logistic", settings={}, classes=list(SENTIMENTS), idCol="row_id"
        )

    def _fit(self, dataset: DataFrame) -> SentimentModel:
        param_map = {
            param.name: value for param, value in self.extractParamMap().items()
        }
        cost_override = {"c": param_map["c"]} if "c" in param_map else {}
        hyperparams = parse_parameters(
            param_map["family"], param_map["settings"] | cost_override
        )
        classes = tuple(param_map["classes"])
        features_col = self.getFeaturesCol()
        vectorizer = StoredVectors(_get_vector_size(dataset, features_col))
        labelled_df = labels.labelled(
            dataset.withColumn("label", F.col(self.getLabelCol())), classes
        )

        def build_examples(df: DataFrame, fold: int = 0) -> Examples:
            return Examples.of(
                df, features_col, param_map["idCol"], vectorizer, len(classes), fold
            )

        if "validationIndicatorCol" in param_map:
            is_validation = F.col(self.getValidationIndicatorCol()).eqNullSafe(True)
            validation = build_examples(labelled_df.filter(is_validation), VALIDATION)
            examples = replace(
                build_examples(labelled_df.filter(~is_validation)),
                validation=validation,
            )
        else:
            examples = build_examples(labelled_df)
        with examples as persisted_examples:
            model = selection.fit(persisted_examples, hyperparams).model
        return SentimentModel(
            Classifier(vectorizer, model, classes, hyperparams),
            featuresCol=features_col,
        )


class MacroF1Evaluator(_Stage, Evaluator, HasLabelCol, HasPredictionCol):
    """Computes macro F1, the unweighted mean of per-class F1; MLlib only has the weighted mean."""

    def _evaluate(self, dataset: DataFrame) -> float:
        predictions_df = dataset.select(self.getLabelCol(), self.getPredictionCol())
        counts_df = metrics.confusion_counts(
            predictions_df.toDF("label", "predicted_label")
        )
        summary = metrics.macro_metrics(counts_df).first()
        return summary.macro_f1 if summary else 0.0


def build_text_pipeline(
    preprocessor: Preprocessor,
    hyperparams: Parameters = Logistic(),
    tfidf_settings: TfidfSettings = TfidfSettings(),
    column: str = "comment",
    id_column: str = "row_id",
    classes: Sequence[str] = SENTIMENTS,
) -> Pipeline:
    """Build a preprocessing, TF-IDF and classification pipeline to fit on raw labelled text."""
    model_params = {
        "family": hyperparams.family,
        "settings": asdict(hyperparams),
        "classes": list(classes),
    }
    stages = [
        TextPreprocessorModel(preprocessor, inputCol=column, outputCol=PROCESSED),
        Tfidf(settings=asdict(tfidf_settings), inputCol=PROCESSED, outputCol=FEATURES),
        SentimentClassifier(idCol=id_column, **model_params),
    ]
    return Pipeline(stages=stages)


def to_bundle(model: PipelineModel) -> Classifier:
    """Convert a fitted :func:`build_text_pipeline` to a classifier for batch and streaming jobs."""
    if list(map(type, model.stages)) != [
        TextPreprocessorModel,
        TfidfModel,
        SentimentModel,
    ]:
        raise ValueError(
            "a bundle is a preprocessor, a vectorizer and a model, in that order"
        )
    preprocessor, vectorizer, classifier = (stage.content for stage in model.stages)
    return replace(classifier, vectorizer=vectorizer, preprocessor=preprocessor)


def from_bundle(bundle: Classifier, column: str = "comment") -> PipelineModel:
    """Convert a classifier with a bundled preprocessor to a fitted pipeline."""
    stored_vectors = StoredVectors(bundle.vectorizer.width)
    stages = [
        TextPreprocessorModel(bundle.own_steps(), inputCol=column, outputCol=PROCESSED),
        TfidfModel(bundle.vectorizer, inputCol=PROCESSED, outputCol=FEATURES),
        SentimentModel(replace(bundle, vectorizer=stored_vectors, preprocessor=None)),
    ]
    return PipelineModel(stages)


def _get_vector_size(dataset: DataFrame, column: str) -> int:
    declared_size = dataset.schema[column].metadata.get("ml_attr", {}).get("num_attrs")
    return declared_size or sum(
        len(vector) for (vector,) in dataset.select(column).take(1)
    )
