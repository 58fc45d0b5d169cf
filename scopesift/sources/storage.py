"""Path and small-file utilities for any Hadoop file system that Spark is configured to use."""

from collections.abc import Iterator

from pyspark.sql import SparkSession

from scopesift.errors import InputError


def _get_jvm_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def require_path_exists(spark: SparkSession, path: str, what: str) -> None:
    """Raise ``InputError`` if ``path`` does not exist. ``what`` describes the expected content."""
    if not exists(spark, path):
        raise InputError(f"No {what} at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isFile()


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI that Spark resolves ``path`` to."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def holds_less_than(
    spark: SparkSession, path: str, n_bytes: int, max_files: int
) -> bool:
    """Return whether ``path`` has under ``n_bytes`` in fewer than ``max_files`` files.

    Stops listing and returns False as soon as a limit is reached or a subdirectory is found.
    """
    fs, hadoop_path = _get_fs_and_path(spark, path)
    entries = fs.listStatusIterator(hadoop_path)
    for _ in range(max_files):
        if not entries.hasNext():
            return True
        entry = entries.next()
        n_bytes -= entry.getLen()
        if n_bytes <= 0 or entry.isDirectory():
            break
    return False


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the names in a directory that match a glob, or an empty list if there is no such directory."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.isDirectory(hadoop_path):
        return []
    glob_filter = _get_jvm_class(spark, "org.apache.hadoop.fs.GlobFilter")(pattern)
    entries = fs.listStatus(hadoop_path, glob_filter)
    return [entries[index].getPath().getName() for index in range(len(entries))]


def iterate_files(spark: SparkSession, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file in a directory, using a paginated listing."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    entries = fs.listStatusIterator(hadoop_path)
    while entries.hasNext():
        if (entry := entries.next()).isFile():
            yield entry.getPath().getName(), entry.getLen()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file. An existing file is never overwritten."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
