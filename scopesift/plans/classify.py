"""Batch inference with a saved classifier on a corpus of text files (filename, content)."""

from pyspark.sql import DataFrame

from scopesift.operators.classifiers import Classifier, VectorClassifier
from scopesift.operators.embedding import Encoder
from scopesift.operators.labeling import nullify_on_error, extract_file_excerpts
from scopesift.settings import LabelingSettings
from scopesift.sources.outputs import VersionedOutput


def classify_corpus(
    files: DataFrame,
    model: Classifier,
    output_dir: str,
    settings: LabelingSettings = LabelingSettings(),
    encoder: Encoder | None = None,
) -> DataFrame:
    """Score each report's excerpt and write to ``<output_dir>/predictions``. Unreadable files go to rejects.

    A neural network requires the ``encoder`` that produced its training embeddings; any other raises an error.
    """
    metadata_cols = ["filename", "company_name", "exchange", "year"]
    excerpts = extract_file_excerpts(files, settings).select(
        *metadata_cols, "text_excerpt", "error"
    )
    if isinstance(model, VectorClassifier):
        model.require_encoder(encoder)
        excerpts = encoder.embed(excerpts)
    score_cols = ["margin", "probability", "prediction"]
    scored = nullify_on_error(model.score(excerpts), *score_cols).select(
        *metadata_cols, *score_cols, "error"
    )
    predictions, _ = VersionedOutput(
        files.sparkSession, f"{output_dir}/predictions"
    ).write_with_rejects(scored)
    return predictions
