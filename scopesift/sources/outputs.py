"""Versioned outputs that support concurrent reads and tolerate interrupted writes.

An output is a directory of numbered versions. A version is committed by an empty marker file next
to it, which is written last::

    dataset/v000001/  v000001.full      superseded
    dataset/v000002/  v000002.full      visible to readers
    dataset/v000003/                    uncommitted, ignored

Nothing is ever deleted or rewritten in place. ``obsolete`` lists the versions that the owner of
the directory may delete. An output supports only one writer at a time.
"""

import json
import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scopesift.errors import InputError
from scopesift.sources import storage

_VERSION_ENTRY_PATTERN = re.compile(r"v(\d{6,})(?:\.(full|part))?")


class VersionedOutput:
    """A versioned job output: a table, a CSV export, a model or a JSON document."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _versions(self) -> dict[int, str | None]:
        """Map each version number, in ascending order, to its marker type or None if uncommitted."""
        names = sorted(storage.list_names(self.spark, self.path, "v[0-9]*"))
        markers = {
            int(match[1]): match[2]
            for match in map(_VERSION_ENTRY_PATTERN.fullmatch, names)
            if match
        }
        return dict(sorted(markers.items()))

    def next_folder(self) -> str:
        """Return the directory for the next version, which readers ignore until it is committed."""
        return self.folder(max(self._versions(), default=0) + 1)

    def mark(self, version_dir: str, replace: bool = True) -> None:
        """Commit a written version, either replacing the existing content or appending to it."""
        storage.write_text(
            self.spark, f"{version_dir}.{'full' if replace else 'part'}", ""
        )

    @contextmanager
    def publish(self) -> Iterator[str]:
        """Yield a new version directory and commit it as a full replacement if the block succeeds."""
        yield (version_dir := self.next_folder())
        self.mark(version_dir)

    def live(self) -> list[str]:
        """Return the active version directories, oldest first, or an empty list if none is committed."""
        versions = self._versions()
        base_version = max(
            (version for version, marker in versions.items() if marker == "full"),
            default=0,
        )
        return [
            self.folder(version)
            for version, marker in versions.items()
            if marker and version >= base_version
        ]

    def obsolete(self) -> list[str]:
        """Return superseded and abandoned directories, excluding any whose write may be in progress."""
        versions = self._versions()
        latest_committed = max(
            (version for version, marker in versions.items() if marker), default=0
        )
        return sorted(
            {self.folder(version) for version in versions if version < latest_committed}
            - set(self.live())
        )

    def current(self) -> str:
        """Return the directory of the latest committed version."""
        if not (version_dirs := self.live()):
            raise InputError(f"No finished output at {self.path}")
        return version_dirs[-1]

    def write_table(self, df: DataFrame) -> DataFrame:
        """Replace the content with ``df`` as Parquet, and return the written table."""
        with self.publish() as version_dir:
            df.write.parquet(version_dir)
        return self.spark.read.schema(df.schema).parquet(version_dir)

    def write_with_rejects(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Write a DataFrame with an ``error`` column, and return (accepted, rejected).

        Rows are partitioned into ``status=accepted`` and ``status=rejected``, so failed rows are
        quarantined in the same pass that computes the valid ones.
        """
        status = F.when(F.col("error").isNull(), "accepted").otherwise("rejected")
        status_df = df.withColumn("status", status)
        with self.publish() as version_dir:
            status_df.write.partitionBy("status").parquet(version_dir)
        written_df = self.spark.read.schema(status_df.schema).parquet(version_dir)
        return (
            written_df.filter("status = 'accepted'").drop("status", "error"),
            written_df.filter("status = 'rejected'").drop("status"),
        )

    def read_table(self) -> DataFrame:
        return self.spark.read.parquet(self.current())

    def write_lines(self, lines_df: DataFrame) -> None:
        """Replace the content with text files containing one line per row of a single string column."""
        with self.publish() as version_dir:
            lines_df.write.text(version_dir)

    def write_json(self, name: str, document: dict) -> None:
        with self.publish() as version_dir:
            storage.write_text(
                self.spark, f"{version_dir}/{name}.json", json.dumps(document) + "\n"
            )

    def read_json(self, name: str) -> dict:
        return json.loads(
            storage.read_text(self.spark, f"{self.current()}/{name}.json")
        )
