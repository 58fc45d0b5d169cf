"""Tests for saving and loading classifiers."""

import pytest

from scopesift.errors import InputError
from scopesift.llm.models import load_classifier, save_classifier
from scopesift.llm.quality_classifier import fit_quality
from scopesift.llm.toxicity import fit_toxicity
from scopesift.sources.outputs import VersionedOutput
from tests.llm.support import collect_sorted_by_id, documents, labels, generate_text


@pytest.mark.parametrize("n_labels", [60, 0])
@pytest.mark.parametrize("fit", [fit_quality, fit_toxicity])
def test_save_load_round_trip_preserves_scores(spark, tmp_path, fit, n_labels):
    # The insult is synthetic test data.
    docs_df = documents(
        spark,
        [
            *(generate_text(n, 60) + " nitwit" * 3 * (n % 4 == 0) for n in range(80)),
            "",
            None,
        ],
    )
    model = fit(docs_df, labels(spark, [(n, int(n % 4 == 0)) for n in range(n_labels)]))
    save_classifier(spark, model, str(tmp_path))
    expected = collect_sorted_by_id(model.score(docs_df))
    assert (
        collect_sorted_by_id(load_classifier(spark, str(tmp_path)).score(docs_df))
        == expected
    )
    assert not n_labels or {row.predicted for row in expected} == {0, 1}


def test_load_rejects_unsupported_model_kind(spark, tmp_path):
    VersionedOutput(spark, str(tmp_path)).write_json(
        "model", {"kind": "Projection", "fields": {}}
    )
    with pytest.raises(InputError, match="neither a quality nor a toxicity"):
        load_classifier(spark, str(tmp_path))
