"""Read folders of raw files, such as report texts and PDFs, into DataFrames."""

import os
import re
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession

from scopesift.errors import InputError
from scopesift.operators.relational import create_local_table
from scopesift.scratch import new_scratch_path
from scopesift.sources import storage

FILES_SCHEMA = "filename string, content binary"

_BYTES_PER_TASK = 128 << 20
_BYTES_PER_BATCH = 16 << 20
_OPEN_COST_BYTES = 64 << 10
_NAMES_PER_PAGE = 100_000


def _iter_local_files(folder: str) -> Iterator[tuple[str, int]]:
    """Yield (filename, size) for each file in a local folder.

    Bypasses Hadoop, which lists local folders eagerly and can't handle colons in filenames.
    """
    with os.scandir(folder) as entries:
        yield from (
            (entry.name, entry.stat().st_size) for entry in entries if entry.is_file()
        )


def _write_manifest(
    spark: SparkSession, files: Iterator[tuple[str, int]]
) -> tuple[DataFrame, int]:
    """Write filenames to the shared folder in batches; return the manifest and the files' read cost in bytes."""
    folder = new_scratch_path(spark, "manifest")
    schema = "filename string"
    cost_bytes = 0
    for batch in batched(files, _NAMES_PER_PAGE):
        create_local_table(spark, [(name,) for name, _ in batch], schema).coalesce(
            1
        ).write.mode("append").parquet(folder)
        cost_bytes += sum(size + _OPEN_COST_BYTES for _, size in batch)
    return (
        spark.read.schema(schema).parquet(folder)
        if cost_bytes
        else create_local_table(spark, [], schema)
    ), cost_bytes


def read_folder(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    """Return one row per ``*<suffix>`` file directly in ``folder``, with null content for unreadable files.

    Spark's ``binaryFile`` source silently skips empty files and names starting with '_' or '.', and
    fails on files it can't open. Every file must be included here, so filenames are written to a
    manifest in batches and the executors read the contents through Arrow's filesystem API.
    """
    uri = re.sub(r"^s3a:", "s3:", storage.get_qualified_uri(spark, folder))
    filesystem, root = fs.FileSystem.from_uri(uri)
    if filesystem.get_file_info(root).type != fs.FileType.Directory:
        raise InputError(f"No folder of '{suffix}' files at {folder}")
    files = (
        _iter_local_files(root)
        if isinstance(filesystem, fs.LocalFileSystem)
        else storage.iterate_files(spark, folder)
    )
    manifest_df, cost_bytes = _write_manifest(
        spark, (file for file in files if file[0].endswith(suffix))
    )

    def read_bytes(name: str) -> bytes | None:
        try:
            with filesystem.open_input_file(f"{root}/{name}") as file:
                return file.read()
        except OSError:
            return None

    def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start, contents, n_bytes = 0, [], 0
            for end, name in enumerate(batch["filename"].to_pylist(), start=1):
                contents.append(read_bytes(name))
                n_bytes += len(contents[-1] or b"")
                if n_bytes >= _BYTES_PER_BATCH or end == batch.num_rows:
                    yield batch[start:end].append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    start, contents, n_bytes = end, [], 0

    n_partitions = max(
        spark.sparkContext.defaultParallelism, cost_bytes // _BYTES_PER_TASK
    )
    return manifest_df.repartition(n_partitions).mapInArrow(read_files, FILES_SCHEMA)
