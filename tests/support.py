"""Helpers for building test tables and comparing results."""

import math
import re
import zlib
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from scopesift.queries.catalog import QUERIES
from scopesift.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<float>": pa.list_(pa.float32()),
}


def at(days: float) -> datetime:
    return datetime(2026, 1, 1, tzinfo=UTC) + timedelta(days=days)


def make_arrow_table(name: str, rows: Iterable[tuple]) -> pa.Table:
    fields = [field.split() for field in SCHEMAS[name].split(", ")]
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def write_tables(folder: Path, **tables: Iterable[tuple]) -> str:
    """Write every standard table as Parquet. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def _to_records(table: pa.Table) -> list[SimpleNamespace]:
    return [SimpleNamespace(**row) for row in table.to_pylist()]


def load(folder: str, name: str) -> list[SimpleNamespace]:
    return _to_records(pq.read_table(f"{folder}/{name}.parquet"))


def run_sql(folder: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_records(folder: str, statement: str) -> list[SimpleNamespace]:
    return _to_records(run_sql(folder, statement))


def to_tuples(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return [
        tuple(v.astimezone(UTC) if isinstance(v, datetime) else v for v in row)
        for row in result
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _is_close(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results are the same multiset of rows, comparing floats within ``tolerance``."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [value for value in row if not isinstance(value, (float, list))]
        return repr(exact_values), [value for value in row if isinstance(value, float)]

    actual = sorted(to_tuples(actual), key=sort_key)
    expected = sorted(to_tuples(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        if not _is_close(actual_row, expected_row, tolerance):
            assert actual_row == expected_row
    assert len(actual) == len(expected)


@contextmanager
def running_ahead(
    spark: SparkSession, folder: str, names: Iterable[str]
) -> Iterator[Callable[[str], pa.Table]]:
    """Yield a function that returns a query's result. The batch queries are small, so they are prefetched concurrently."""

    def run_query(name: str) -> pa.Table:
        return QUERIES[name](spark, folder).toArrow()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(run_query, name)
            for name in names
            if not name.startswith("stream_")
        }
        yield lambda name: (
            futures[name].result() if name in futures else run_query(name)
        )
        pool.shutdown(cancel_futures=True)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def find_shuffles(df: DataFrame) -> list:
    """Return the shuffle (Exchange) nodes of the physical plan."""

    def iter_exchanges(node) -> Iterator:
        if node.nodeName() == "Exchange":
            yield node
        for index in range(node.children().size()):
            yield from iter_exchanges(node.children().apply(index))

    plan = df._jdf.queryExecution().executedPlan()
    return list(
        iter_exchanges(
            plan.initialPlan() if plan.nodeName() == "AdaptiveSparkPlan" else plan
        )
    )


def find_binary_shuffles(df: DataFrame) -> list[str]:
    """Return the plan subtree of each shuffle that includes a binary column."""
    return [
        node.toString()
        for node in find_shuffles(df)
        if ":binary" in node.schema().catalogString()
    ]


def get_shuffle_row_counts(df: DataFrame, schema_pattern: str) -> list[int]:
    """Return the row count of each shuffle whose schema matches ``schema_pattern``. ``df`` must be collected first."""

    def iter_row_counts(node) -> Iterator[int]:
        if node.nodeName() == "Exchange" and re.search(
            schema_pattern, node.schema().catalogString()
        ):
            yield node.metrics().apply("shuffleRecordsWritten").value()
        if node.nodeName().endswith("QueryStage"):
            yield from iter_row_counts(node.plan())
        for index in range(node.children().size()):
            yield from iter_row_counts(node.children().apply(index))

    return list(iter_row_counts(df._jdf.queryExecution().executedPlan().executedPlan()))


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def make_pdf(
    pages: Sequence[Sequence[str]], deflate: bool = False, reverse_objects: bool = False
) -> bytes:
    """Build a PDF with the given lines on each page. ``reverse_objects`` writes its objects in reverse order."""
    page_refs = b" ".join(b"%d 0 R" % (3 + 2 * index) for index in range(len(pages)))
    objects = [
        b"<< /Type /Catalog /Pages 2 0 R >>",
        b"<< /Type /Pages /Kids [%s] >>" % page_refs,
    ]
    for lines in pages:
        escaped = [line.translate({92: "\\\\", 40: "\\(", 41: "\\)"}) for line in lines]
        content = (
            "BT\n" + " T*\n".join(f"({line}) Tj" for line in escaped) + "\nET"
        ).encode("cp1252")
        content, stream_filter = (
            (zlib.compress(content), b" /Filter /FlateDecode")
            if deflate
            else (content, b"")
        )
        objects.append(
            b"<< /Type /Page /Parent 2 0 R /Contents %d 0 R >>" % (len(objects) + 2)
        )
        objects.append(
            b"<< /Length %d%s >>\nstream\n%s\nendstream"
            % (len(content), stream_filter, content)
        )
    data, offsets = b"%PDF-1.4\n", {}
    for number, body in sorted(enumerate(objects, start=1), reverse=reverse_objects):
        offsets[number] = len(data)
        data += b"%d 0 obj\n%s\nendobj\n" % (number, body)
    xref_entries = b"".join(
        b"%010d 00000 n \n" % offsets[number] for number in sorted(offsets)
    )
    xref_table = b"xref\n0 %d\n0000000000 65535 f \n%s" % (
        len(objects) + 1,
        xref_entries,
    )
    return (
        data
        + xref_table
        + b"trailer\n<< /Root 1 0 R >>\nstartxref\n%d\n%%%%EOF\n" % len(data)
    )
