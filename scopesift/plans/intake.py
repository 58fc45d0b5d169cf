"""Ingestion of manually labelled CSV files."""

from pyspark.sql import DataFrame

from scopesift.operators.uploads import labeled_rows, parse_uploads
from scopesift.sources.outputs import VersionedOutput


def load_uploads(uploads: DataFrame, key: str, output_dir: str) -> DataFrame:
    """Load files (``key``, csv_text) into the typed table ``<output_dir>/labeled`` and return it.

    An invalid file contributes no records and is written to rejects with its validation result as the error.
    """
    records = labeled_rows(parse_uploads(uploads), key)
    loaded, _ = VersionedOutput(
        uploads.sparkSession, f"{output_dir}/labeled"
    ).write_with_rejects(records)
    return loaded
