"""Train a word segmenter on pre-segmented text."""

from pyspark.sql import DataFrame

from tonewheel.operators import tagging
from tonewheel.sources import model_store
from tonewheel.sources.tables import store


def train_segmenter(
    corpus: DataFrame, output: str, column: str = "comment"
) -> dict[str, DataFrame]:
    """Fit and save a tagger on the ``train`` split, then reload and evaluate it on val and test.

    Writes the ``resegmented`` rows and a ``summary`` of precision, recall and F1 on syllable joins.
    """
    model_store.save_tagger(
        tagging.fit_tagger(corpus.filter("split = 'train'"), column), output
    )
    tagger = model_store.load_tagger(corpus.sparkSession, output)
    held_out_df = corpus.filter("split IN ('val', 'test')")
    resegmented_df = store(
        tagging.resegment(held_out_df, column, tagger), output, "resegmented"
    )
    summary = store(tagging.compute_boundary_metrics(resegmented_df), output, "summary")
    return {"resegmented": resegmented_df, "summary": summary}
