"""Partition each class of vectors into size-bounded cells of nearby rows.

Each class starts as one cell. Oversized cells are split recursively around centers that a task fits to a sample
of the cell. The resulting tree is stored in a few tables, so the number of cells is unlimited. Where a tree would
prune nothing, rows are randomly assigned to cells of equal size instead.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from scopesift.functions.distances import cell_distances, nearest_center
from scopesift.functions.draws import random_below, random_fraction
from scopesift.functions.vectors import from_matrix, to_list_array, to_matrix
from scopesift.operators.relational import (
    broadcast_if_small,
    get_parallelism,
    union_all,
)
from scopesift.scratch import checkpoint
from scopesift.settings import SEED

_MAX_MATRIX_VALUES = 1 << 22
_MAX_CHILDREN = 256
_SAMPLE_PER_CELL = 32
_LLOYD_STEPS = 5
# A cell with more than this fraction of its parent's rows is split randomly, which guarantees termination.
_STALLED_SPLIT_RATIO = 0.75


def max_matrix_rows(width: int) -> int:
    """Return how many vectors fit in a 32 MB dense matrix. This limits cell, batch and sample sizes."""
    return max(256, _MAX_MATRIX_VALUES // max(1, width))


def extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType(df.schema.fields + StructType.fromDDL(columns_ddl).fields)


def choose_num_partitions(df: DataFrame, n_groups: int) -> int:
    """Choose a partition count from the group count, since byte size understates the cost of vector groups."""
    return max(
        1, min(4 * n_groups, 2 * get_parallelism(df.sparkSession) + n_groups // 16)
    )


def cogroup_in_batches(
    queries: DataFrame,
    references: DataFrame,
    batch_size: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each cell's queries in batches of about ``batch_size``, with a copy of its reference rows."""
    n_batches = F.ceil(F.count("*") / batch_size).alias("_batches")
    cells = broadcast_if_small(queries.groupBy("cell").agg(n_batches))
    n_partitions = choose_num_partitions(
        queries, cells.agg(F.sum("_batches")).first()[0] or 0
    )
    batch_ids = random_below(F.col("_batches"), SEED, "batch", "id"), F.expr(
        "explode(sequence(0, _batches - 1))"
    )
    left, right = (
        df.join(cells, "cell")
        .select(*df.columns, batch_id.alias("_batch"))
        .repartition(n_partitions, "cell", "_batch")
        for df, batch_id in zip((queries, references), batch_ids)
    )

    def process_batch(query_batch: pa.Table, cell_references: pa.Table) -> pa.Table:
        return func(query_batch.drop_columns("_batch"), cell_references)

    return (
        left.groupBy("cell", "_batch")
        .cogroup(right.groupBy("cell", "_batch"))
        .applyInArrow(process_batch, schema)
    )


def _compute_cell_layout(
    class_size: int, n_queries: int, cell_rows: int
) -> tuple[int, int, int]:
    """Return the number of query cells, total cells and cell pairs for one class."""
    n_query_cells = math.ceil(n_queries / cell_rows)
    n_cells = n_query_cells + math.ceil((class_size - n_queries) / cell_rows)
    return n_query_cells, n_cells, n_query_cells * n_cells - math.comb(n_query_cells, 2)


def count_cell_pair_groups(
    sizes: Mapping[int, int], query_counts: Mapping[int, int], cell_rows: int
) -> int:
    return sum(
        _compute_cell_layout(sizes[label], query_counts[label], cell_rows)[2]
        for label in sizes
    )


def assign_cell_pair_groups(
    points: DataFrame,
    sizes: Mapping[int, int],
    query_counts: Mapping[int, int],
    cell_rows: int,
) -> DataFrame:
    """Split each class into random cells of about ``cell_rows``, and replicate each point per pair its ``cell`` is in.

    Query rows (``wanted``) fill the first cells. Each query cell is paired once with itself and every other cell of
    its class. ``partner`` is the other cell, and ``meeting`` is the zero-based pair id shared by both.
    """
    query_cell_counts, cell_counts, pair_counts = zip(
        *(
            _compute_cell_layout(sizes[label], query_counts[label], cell_rows)
            for label in sizes
        )
    )
    pair_offsets = np.cumsum([0, *pair_counts[:-1]]).tolist()
    n_query_cells, n_cells, pair_offset = (
        F.lit(list(by_label))[F.col("label")]
        for by_label in (query_cell_counts, cell_counts, pair_offsets)
    )
    query_cell, other_cell = (
        random_below(n, SEED, "cell", "id")
        for n in (n_query_cells, n_cells - n_query_cells)
    )
    n_partners = F.when(F.col("wanted"), n_cells).otherwise(n_query_cells)
    low = F.least("cell", "partner")
    high = F.greatest("cell", "partner")
    return (
        points.where(n_query_cells > 0)
        .withColumn(
            "cell",
            F.when(F.col("wanted"), query_cell).otherwise(n_query_cells + other_cell),
        )
        .withColumn("partner", F.explode(F.sequence(F.lit(0), n_partners - 1)))
        .withColumn(
            "meeting",
            (pair_offset + low * n_cells - low * (low + 1) / 2 + high).cast("int"),
        )
    )


def map_cell_pairs(
    pair_rows: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to each query cell of a pair and its partner, so one shuffle covers both directions.

    ``pair_rows`` comes from ``assign_cell_pair_groups``. Each pair gets its own partition, as hashing would cause skew.
    """
    n_pairs = pair_rows.selectExpr("nvl(max(meeting), 0) + 1").first()[0]
    left, right = (
        pair_rows.where(condition)
        .toDF(*pair_rows.columns)
        .repartitionById(n_pairs, "meeting")
        .groupBy("meeting")
        for condition in ("cell <= partner", "cell > partner")
    )
    empty_table = to_arrow_schema(schema).empty_table()

    def process_pair(low: pa.Table, high: pa.Table) -> pa.Table:
        results = [
            func(
                queries,
                (
                    queries
                    if queries["cell"][0].as_py() == queries["partner"][0].as_py()
                    else references
                ),
            )
            for queries, references in ((low, high), (high, low))
            if len(queries) and queries["wanted"][0].as_py()
        ]
        return pa.concat_tables(results or [empty_table])

    return left.cogroup(right).applyInArrow(process_pair, schema)


def _k_means(sample: np.ndarray, n_centers: int) -> np.ndarray:
    centers = sample[:n_centers].copy()
    for _ in range(_LLOYD_STEPS):
        assignments = nearest_center(sample, centers)
        for cell in np.unique(assignments):
            centers[cell] = sample[assignments == cell].mean(axis=0)
    return centers


def _fit_centers(points: DataFrame, width: int) -> DataFrame:
    """Fit (cell, child, center) rows to a bounded sample of each cell. Poor centers affect only search speed."""

    def fit_cell(sample: pa.Table) -> pa.Table:
        sample, n_children = sample.sort_by("draw"), sample["n_children"][0].as_py()
        if sample["is_stuck"][0].as_py():
            # Identical centers ensure that none of the randomly split children is pruned.
            centers = np.zeros((n_children, width))
        else:
            centers = _k_means(to_matrix(sample["vector"], width), n_children)
        cell = np.full(len(centers), sample["cell"][0].as_py())
        return pa.table(
            {
                "cell": cell,
                "child": np.arange(len(centers)),
                "center": from_matrix(centers),
            }
        )

    sample_size = F.least(
        _SAMPLE_PER_CELL * (F.col("n_children") + 1), F.lit(max_matrix_rows(width))
    )
    sample = points.withColumn("draw", random_fraction(SEED, "centers", "cell", "id"))
    sample = sample.where(F.col("draw") < sample_size / F.col("n_rows"))
    return sample.groupBy("cell").applyInArrow(
        fit_cell, "cell bigint, child bigint, center array<double>"
    )


def _map_with_centers(
    df: DataFrame,
    centers: DataFrame,
    depth: int,
    batch_size: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: StructType,
) -> DataFrame:
    """Apply ``func`` to batches of rows and their cell's centers at one tree level, like ``cogroup_in_batches``.

    The root level has at most ``_MAX_CHILDREN`` centers per class regardless of row count, so they are sent to every
    task to avoid shuffling the rows. Deeper levels grow with the data and are cogrouped.
    """
    if depth:
        return cogroup_in_batches(df, centers, batch_size, func, schema)
    root_centers = centers.toArrow()

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), batch_size):
                chunk = pa.table(batch.slice(start, batch_size))
                for cell in chunk["cell"].unique():
                    cell_tables = (
                        table.filter(pc.equal(table["cell"], cell))
                        for table in (chunk, root_centers)
                    )
                    yield from func(*cell_tables).to_batches()

    return df.mapInArrow(process_partition, schema)


def _split_cells(
    points: DataFrame, centers: DataFrame, depth: int, width: int
) -> DataFrame:
    """Assign each row to the child cell with the nearest center, or to a random child if splitting has stalled."""

    def assign_nearest(rows: pa.Table, children: pa.Table) -> pa.Table:
        vectors = to_matrix(rows["vector"], width)
        cell_centers = to_matrix(children.sort_by("child")["center"], width)
        return rows.append_column("nearest", [nearest_center(vectors, cell_centers)])

    assigned = _map_with_centers(
        points,
        centers,
        depth,
        max_matrix_rows(width),
        assign_nearest,
        extend_schema(points, "nearest bigint"),
    )
    random_child = random_below(F.col("n_children"), SEED, "child", "cell", "id")
    child = F.when(F.col("is_stuck"), random_child).otherwise(F.col("nearest"))
    return assigned.withColumns(
        {"cell": F.xxhash64("cell", child), "parent_rows": F.col("n_rows")}
    )


@dataclass(frozen=True)
class CellTree:
    """A k-means tree holding the ``points`` with their leaf ``cell``, and the split centers at each level."""

    points: DataFrame
    levels: list[DataFrame]
    width: int

    @classmethod
    def grow(cls, points: DataFrame, width: int, cell_rows: int) -> "CellTree":
        """Build the tree from (id, label, vector) rows, splitting until no cell exceeds twice ``cell_rows``."""
        assigned = points.selectExpr(
            "*", "bigint(label) as cell", "bigint(null) as parent_rows"
        )
        levels, leaf_points = [], []
        while True:
            cell_sizes = assigned.groupBy("cell").agg(
                F.count("*").alias("n_rows"),
                F.least(F.ceil(F.count("*") / cell_rows), F.lit(_MAX_CHILDREN)).alias(
                    "n_children"
                ),
                (F.count("*") > _STALLED_SPLIT_RATIO * F.max("parent_rows")).alias(
                    "is_stuck"
                ),
            )
            oversized_cells = broadcast_if_small(
                cell_sizes.where(F.col("n_rows") > 2 * cell_rows)
            )
            if oversized_cells.isEmpty():
                return cls(
                    union_all([*leaf_points, assigned]).drop("parent_rows"),
                    levels,
                    width,
                )
            leaf_points.append(assigned.join(oversized_cells, "cell", "left_anti"))
            to_split = assigned.join(oversized_cells, "cell")
            levels.append(checkpoint(_fit_centers(to_split, width)))
            assigned = checkpoint(
                _split_cells(to_split, levels[-1], len(levels) - 1, width).select(
                    assigned.columns
                )
            )

    def visits(self, queries: DataFrame, radius_factor: float) -> DataFrame:
        """Return a row per query and ``cell``, other than its own, within ``radius_factor`` times its radius.

        The ``reach`` column is the smallest factor that includes the cell. Each level's candidate cells are
        checkpointed as one array per row, so they are computed once and vectors aren't duplicated.
        """
        width = self.width

        def probe_children(rows: pa.Table, children: pa.Table) -> pa.Table:
            vectors = to_matrix(rows["vector"], width)
            centers = to_matrix(children.sort_by("child")["center"], width)
            nearest = nearest_center(vectors, centers)
            lower_bounds = np.empty((len(vectors), len(centers)))
            for child in np.unique(nearest):
                lower_bounds[nearest == child] = cell_distances(
                    vectors[nearest == child], centers, child
                )
            lower_bounds = np.maximum(lower_bounds, rows["gap"].to_numpy()[:, None])
            in_range = (
                lower_bounds <= radius_factor * rows["radius"].to_numpy()[:, None]
            )
            candidates = pa.StructArray.from_arrays(
                [np.nonzero(in_range)[1], lower_bounds[in_range]], ["child", "gap"]
            )
            return rows.append_column(
                "visits", to_list_array(candidates, in_range.sum(axis=1))
            )

        root_exprs = "cell as home", "bigint(label) as cell", "0d as gap"
        frontier = queries.selectExpr("id", "label", "vector", "radius", *root_exprs)
        leaf_probes = []
        visits_ddl = "visits array<struct<child: bigint, gap: double>>"
        for depth, centers in enumerate(self.levels):
            internal_cells = broadcast_if_small(centers.select("cell").distinct())
            leaf_probes.append(frontier.join(internal_cells, "cell", "left_anti"))
            to_expand = frontier.join(internal_cells, "cell", "left_semi")
            expanded = _map_with_centers(
                to_expand,
                centers,
                depth,
                max_matrix_rows(width),
                probe_children,
                extend_schema(to_expand, visits_ddl),
            )
            frontier = checkpoint(expanded).drop("gap").select("*", F.inline("visits"))
            frontier = frontier.withColumn("cell", F.xxhash64("cell", "child")).drop(
                "visits", "child"
            )
        probes = union_all([*leaf_probes, frontier]).where("cell != home")
        return probes.withColumn(
            "reach", F.expr("greatest(try_divide(gap, radius), 0)")
        ).drop("home", "gap")
