"""Relational helpers that handle skewed keys and unexpectedly large tables."""

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from scopesift.errors import InputError
from scopesift.scratch import checkpoint

MAX_BROADCAST_BYTES = 32 << 20
MAX_COLLECTED_ROWS = 500_000
MAX_SALTED_KEYS = 100_000
_ROWS_PER_SALT = 64


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of shuffle tasks, even if few executors have started yet."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def get_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest ``order_cols`` values for each key.

    Uses an aggregation instead of a window, so each task shuffles only one row per key, even for hot keys.
    """
    value_cols = [name for name in rows.columns if name not in key]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("_latest")
    return rows.groupBy(*key).agg(latest).select(*key, "_latest.*")


def _byte_size_sql(value: str, kind: DataType) -> str:
    """Build a SQL expression that estimates a value's size in bytes, assuming 8 bytes per array element."""
    match kind:
        case StructType():
            return " + ".join(
                [
                    "8L",
                    *(_byte_size_sql(f"{value}.`{f.name}`", f.dataType) for f in kind),
                ]
            )
        case ArrayType():
            return f"8L * (2 + nvl(array_size({value}), 0))"
        case StringType() | BinaryType():
            return f"8L + nvl(octet_length({value}), 0)"
    return "8L"


def measure_bytes(rows: DataFrame) -> int:
    """Estimate the in-memory size of ``rows`` in bytes. Triggers a Spark job."""
    return (
        rows.alias("row")
        .selectExpr(f"nvl(sum({_byte_size_sql('row', rows.schema)}), 0)")
        .first()[0]
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the measured size of ``rows`` is within the broadcast limit."""
    return measure_bytes(rows) <= MAX_BROADCAST_BYTES


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` and add a broadcast hint if they fit within the broadcast limit.

    Adaptive query execution only knows a side's size after shuffling both sides. Measuring first avoids
    shuffling the other side, typically documents. Above the limit, falls back to a sort-merge join.
    """
    rows = checkpoint(rows)
    return F.broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that has few rows per join key.

    A small lookup is broadcast. Otherwise ``rows`` is salted by a hash of the ``spread`` columns,
    and each lookup row is replicated once per salt value that occurs with its key. The lookup is
    read twice, so checkpoint it if it is expensive to compute.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(key), how)
    n_salts = 8 * get_parallelism(rows.sparkSession)
    salted = checkpoint(rows.withColumn("_salt", F.pmod(F.xxhash64(*spread), n_salts)))
    replicated = (
        salted.select(*key, "_salt").distinct().join(lookup.hint("merge"), list(key))
    )
    return salted.join(replicated.hint("merge"), [*key, "_salt"], how).drop("_salt")


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread: Sequence[str],
    sizes: DataFrame,
) -> DataFrame:
    """Inner-join skewed rows to a large lookup, using the approximate row count ``n`` per key in ``sizes``.

    Hot keys are salted by the ``spread`` columns, in proportion to their row count. Only the bounded list
    of hot keys is broadcast, and any key past the limit has less than 1 / ``MAX_SALTED_KEYS`` of the rows.
    Unlike ``join_lookup``, this reads each side once.
    """
    n_salts = F.least(
        F.ceil(F.col("n") / _ROWS_PER_SALT),
        F.lit(8 * get_parallelism(rows.sparkSession)),
    )
    hot_keys = (
        sizes.where(F.col("n") > _ROWS_PER_SALT)
        .orderBy(F.desc("n"), *key)
        .limit(MAX_SALTED_KEYS)
    )
    hot_keys = F.broadcast(hot_keys.select(*key, n_salts.alias("_salts")))
    salt_count = F.coalesce("_salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(key), "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), salt_count - 1))).hint(
        "merge"
    )
    return (
        add_salt(rows, F.pmod(F.xxhash64(*spread), salt_count))
        .join(replicated, [*key, "_salt"])
        .drop("_salt")
    )


def collect_bounded(
    rows: DataFrame, description: str, max_rows: int = MAX_COLLECTED_ROWS
) -> list[Row]:
    """Collect a small table, such as a model's stop words. Raise ``InputError`` if it exceeds ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise InputError(f"The {description} has more than {max_rows} rows")
    return collected


def create_local_table(
    spark: SparkSession, rows: Iterable[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small local DataFrame, e.g. of coefficients, that can be read without a Spark job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
