import csv
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from scopesift.errors import InputError
from scopesift.operators import sampling
from scopesift.operators.relational import create_local_table
from scopesift.plans.label import build_dataset
from scopesift.queries import corpus, corpus_sql, datasets
from scopesift.settings import DatasetSettings
from scopesift.sources.folders import FILES_SCHEMA
from scopesift.sources.outputs import VersionedOutput
from tests import plain
from tests.support import load, session_settings, query_records, to_tuples


def classes(spark, n_negatives, n_positives, n_partitions=3):
    return spark.range(0, n_negatives + n_positives, 1, n_partitions).selectExpr(
        "id", f"int(id >= {n_negatives}) as label"
    )


def assert_valid_samples(rows, train, n_draws):
    label_by_id = {row.excerpt_id: row.label for row in train}
    class_sizes = Counter(label_by_id.values())
    for label in (0, 1):
        class_rows = [row for row in rows if row.label == label]
        assert sorted(row.draw_no for row in class_rows) == list(range(1, n_draws + 1))
        assert {label_by_id[row.excerpt_id] for row in class_rows} == {label}
        assert (len({row.excerpt_id for row in class_rows}) == n_draws) == (
            class_sizes[label] >= n_draws
        )


def test_balanced_sample_preserves_input_size(spark, tables):
    train = plain.load_labeled_split(tables, "train")
    assert_valid_samples(
        datasets.balanced_sample(spark, tables).collect(), train, len(train) // 2
    )


def test_undersampling_keeps_all_minority_class_rows(spark, tables):
    train = plain.load_labeled_split(tables, "train")
    minority_size = min(Counter(row.label for row in train).values())
    assert_valid_samples(
        datasets.random_undersample(spark, tables).collect(), train, minority_size
    )


def test_shuffle_assigns_contiguous_positions_to_all_training_rows(spark, tables):
    rows = datasets.shuffle_rows(spark, tables).collect()
    train = [
        (row.excerpt_id, row.label)
        for row in load(tables, "labeled_excerpts")
        if row.split == "train"
    ]
    assert sorted(row[:2] for row in rows) == sorted(train)
    assert sorted(row.position for row in rows) == list(range(len(train)))


def test_stratified_folds_split_each_class_evenly(spark, tables):
    ids, labels, ordered, shuffled = np.array(
        sorted(datasets.stratified_folds(spark, tables).collect())
    ).T
    assert list(zip(ids, labels)) == [
        (row.excerpt_id, row.label) for row in plain.load_labeled_split(tables, "train")
    ]
    assert (ordered == plain.assign_ordered_folds(labels)).all()
    assert Counter(zip(labels, shuffled)) == Counter(zip(labels, ordered))
    assert np.mean(shuffled == ordered) < 0.4


def test_ordered_folds_handle_keys_beyond_double_precision(spark):
    keys = [-(2**63), *range(2**62, 2**62 + 8), 2**63 - 1]
    df = create_local_table(spark, [(key, 1) for key in keys], "id bigint, label int")
    folds = sorted(sampling.with_ordered_folds(df, "id").collect())
    assert [row.ordered_fold for row in folds] == [0, 0, 1, 1, 2, 2, 3, 3, 4, 4]


def test_draws_are_uniform_and_independent(spark):
    sampled = sampling.balanced_sample(classes(spark, 30_000, 10_000), "id").toPandas()
    negatives, positives = (
        sampled.id[sampled.label == label].to_numpy() for label in (0, 1)
    )
    assert np.abs(np.bincount(negatives // 3000) - 2000).max() < 120
    assert np.abs(np.bincount((positives - 30_000) // 1000) - 2000).max() < 180
    assert len(set(positives)) / 10_000 == pytest.approx(1 - np.exp(-2), abs=0.015)
    shuffled = sampling.shuffle(spark.range(20_000), ["id"]).toPandas()
    assert abs(np.corrcoef(shuffled.id, shuffled.position)[0, 1]) < 0.03


def test_sample_depends_on_seed_not_partitioning_or_row_order(spark):
    def collect_sample(df, seed):
        return sorted(to_tuples(sampling.balanced_sample(df, "id", cap=50, seed=seed)))

    baseline = collect_sample(classes(spark, 900, 11), 1)
    assert len(baseline) == 100
    assert (
        collect_sample(classes(spark, 900, 11, 7).orderBy("id", ascending=False), 1)
        == baseline
    )
    assert collect_sample(classes(spark, 900, 11), 2) != baseline


@pytest.mark.parametrize("sampler", [sampling.balanced_sample, sampling.undersample])
def test_sampling_raises_on_empty_class(spark, sampler):
    with pytest.raises(InputError, match="no rows with label 1"):
        sampler(classes(spark, 60, 0), "id")


def test_build_dataset_samples_from_labelled_records(spark, sample):
    records = query_records(sample, corpus_sql.LABEL_REPORTS)
    population = {
        (
            r.label,
            r.company_name,
            r.exchange,
            r.year,
            r.text_excerpt,
            r.original_filename,
        )
        for r in records
    }
    rows = corpus.build_dataset(spark, sample).collect()
    rows_per_label = min(len(records) // 2, 168)
    assert sorted(row[:2] for row in rows) == [
        (label, n + 1) for label in (0, 1) for n in range(rows_per_label)
    ]
    assert sorted(row.position for row in rows) == list(range(2 * rows_per_label))
    assert {(row.label, *row[3:]) for row in rows} <= population


def files(spark, n_negatives, n_positives, n_unreadable):
    contents = (
        [b"Scope 1"] * n_negatives
        + [b"Scope 3 report"] * n_positives
        + [None] * n_unreadable
    )
    return create_local_table(
        spark,
        [(f"{n}.txt", content) for n, content in enumerate(contents)],
        FILES_SCHEMA,
    )


def test_dataset_is_written_in_shuffled_order_and_replaces_previous_version(
    spark, tmp_path
):
    build_dataset(files(spark, 45, 3, 2), str(tmp_path), DatasetSettings(cap=2))
    dataset = build_dataset(
        files(spark, 45, 3, 2), str(tmp_path), DatasetSettings(cap=None)
    )
    parts = sorted(
        Path(VersionedOutput(spark, f"{tmp_path}/dataset").current()).glob("part-*")
    )
    written = [
        row["original_filename"]
        for part in parts
        for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert written == [
        row.original_filename for row in dataset.rows.orderBy("position").collect()
    ]
    assert (len(written), dataset.rows_per_label, dataset.class_sizes) == (
        48,
        24,
        {0: 45, 1: 3},
    )
    assert VersionedOutput(spark, f"{tmp_path}/skipped").read_table().count() == 2


@pytest.mark.parametrize("counts", [(40, 9, 0), (0, 0, 50), (0, 0, 0)])
def test_corpus_below_minimum_size_returns_no_rows_and_writes_nothing(
    spark, tmp_path, caplog, counts
):
    assert build_dataset(files(spark, *counts), str(tmp_path)).rows.count() == 0
    assert list(tmp_path.iterdir()) == []
    assert "dataset" in caplog.text


def test_build_dataset_raises_on_single_class_corpus(spark, tmp_path):
    with pytest.raises(InputError, match="label 1"):
        build_dataset(files(spark, 50, 0, 0), str(tmp_path))


def test_oversampling_single_positive_row_avoids_partition_skew(spark):
    df = spark.range(4000).selectExpr("id", "int(id = 0) as label")
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        sampled = (
            sampling.balanced_sample(df, "id")
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    positives_per_partition = Counter(row.task for row in sampled if row.label == 1)
    assert (
        positives_per_partition.total() == 2000
        and max(positives_per_partition.values()) < 700
    )
