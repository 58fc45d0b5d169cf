"""Class balancing, shuffling and fold assignment.

Input rows have a ``label`` of 0 or 1 and a unique ``key`` column. Sample sizes are exact, which ``sampleBy``
doesn't guarantee, and results are deterministic for a given seed regardless of input order or partitioning.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scopesift.errors import InputError
from scopesift.functions.draws import random_below
from scopesift.operators.ranking import with_ordered_rank, with_random_rank
from scopesift.operators.relational import join_skewed
from scopesift.settings import LABELS, SEED, TuningSettings


def has_valid_label() -> Column:
    return F.col("label").isin(*LABELS)


def class_sizes(rows: DataFrame) -> dict[int, int]:
    """Return the row counts for labels 0 and 1."""
    counts = rows.agg(
        *(F.count_if(F.col("label") == label) for label in LABELS)
    ).first()
    return dict(zip(LABELS, counts))


def require_both_labels(
    class_counts: Mapping[int, int], description: str = "rows"
) -> None:
    for label in LABELS:
        if not class_counts[label]:
            raise InputError(f"There are no {description} with label {label}")


def compute_class_weights(rows: DataFrame, group_col: str) -> DataFrame:
    """Compute each class's row count, share and balancing weight per group. Other labels count as 'invalid'."""
    label_class = F.when(has_valid_label(), F.col("label").cast("string")).otherwise(
        "invalid"
    )
    counts = rows.groupBy(group_col, label_class.alias("label_class")).agg(
        F.count("*").alias("n_rows")
    )
    group_window = Window.partitionBy(group_col)
    n_valid = F.when(F.col("label_class") != "invalid", F.col("n_rows"))
    return counts.withColumns(
        {
            "share": F.col("n_rows") / F.sum("n_rows").over(group_window),
            "weight": F.sum(n_valid).over(group_window)
            / (F.count(n_valid).over(group_window) * n_valid),
        }
    )


def sample_per_class(
    rows: DataFrame,
    key: str,
    class_counts: Mapping[int, int],
    n_samples: int,
    seed: int = SEED,
) -> DataFrame:
    """Sample exactly ``n_samples`` rows per label, numbered from 1 in ``draw_no``.

    A class with enough rows is sampled without replacement. A smaller class is sampled entirely with
    replacement, by generating a random rank for each draw and joining it to the row with that rank.
    """
    if not n_samples:
        return rows.limit(0).withColumn("draw_no", F.lit(0).cast("bigint"))
    require_both_labels(class_counts)

    def rank_within_classes(*labels: int) -> DataFrame:
        class_rows = rows.filter(F.col("label").isin(*labels))
        return with_random_rank(
            class_rows, [key], ["label"], seed, "sample", limit=n_samples
        )

    large_classes = [label for label in LABELS if class_counts[label] >= n_samples]
    sample = rank_within_classes(*large_classes).select(
        *rows.columns, (F.col("rank") + 1).alias("draw_no")
    )
    for label in sorted(set(LABELS) - set(large_classes)):
        draws = rows.sparkSession.range(1, n_samples + 1).toDF("draw_no")
        draws = draws.withColumn(
            "rank", random_below(class_counts[label], seed, f"pick {label}", "draw_no")
        )
        # A very small class has few distinct ranks, which skews the join.
        rank_counts = draws.groupBy("rank").agg(F.count("*").alias("n"))
        oversampled = join_skewed(
            draws, rank_within_classes(label), ["rank"], ["draw_no"], rank_counts
        )
        sample = sample.union(oversampled.select(*sample.columns))
    return sample


def balanced_size(class_counts: Mapping[int, int], cap: int | None) -> int:
    """Return the number of rows per label in a balanced sample: half the total, limited to ``cap``."""
    half = sum(class_counts.values()) // 2
    return half if cap is None else min(half, cap)


def balanced_sample(
    rows: DataFrame, key: str, cap: int | None = None, seed: int = SEED
) -> DataFrame:
    """Return a class-balanced sample the size of the input, limited to ``cap`` rows per label."""
    class_counts = class_sizes(rows)
    return sample_per_class(
        rows, key, class_counts, balanced_size(class_counts, cap), seed
    )


def undersample(rows: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Undersample the majority class to the size of the minority class, keeping all minority rows."""
    class_counts = class_sizes(rows)
    require_both_labels(class_counts)
    return sample_per_class(rows, key, class_counts, min(class_counts.values()), seed)


def shuffle(rows: DataFrame, key: Sequence[str], seed: int = SEED) -> DataFrame:
    """Add ``position``, a contiguous zero-based row index in random order."""
    ranked = with_random_rank(rows, key, [], seed, "shuffle")
    return ranked.withColumnRenamed("rank", "position").drop("group_size")


def _rank_to_fold(ranked: DataFrame, output_col: str, n_folds: int) -> DataFrame:
    fold = F.expr(f"int({n_folds} * rank div group_size)")
    return ranked.withColumn(output_col, fold).drop("rank", "group_size")


def with_ordered_folds(
    rows: DataFrame, key: str, n_folds: int = TuningSettings.folds
) -> DataFrame:
    """Add ``ordered_fold``, splitting each class into evenly sized contiguous folds by ascending ``key``."""
    return _rank_to_fold(
        with_ordered_rank(rows, key, ["label"]), "ordered_fold", n_folds
    )


def with_shuffled_folds(
    rows: DataFrame, key: str, n_folds: int = TuningSettings.folds, seed: int = SEED
) -> DataFrame:
    """Add ``shuffled_fold``, randomly assigning rows to evenly sized folds stratified by label."""
    return _rank_to_fold(
        with_random_rank(rows, [key], ["label"], seed, "folds"),
        "shuffled_fold",
        n_folds,
    )
