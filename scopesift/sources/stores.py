"""Parquet tables with one row per key, and the PDF, text and label stores built on them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from scopesift.errors import InputError
from scopesift.operators.relational import create_local_table
from scopesift.operators.screening import semi_join, bloom_semi_join, anti_join
from scopesift.scratch import checkpoint
from scopesift.sources.outputs import VersionedOutput


class UpsertStore:
    """A merge-on-read table: upserts are appended, and reads deduplicate by key.

    The cost of an upsert therefore depends on its own rows, not on the size of the store. Upserts are
    idempotent, and an interrupted one leaves the store unchanged. Reads return the first row per key
    in ``prefer`` order, with ties broken by the latest version. Ranking uses only the narrow columns,
    so document content is not shuffled.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | StructType,
        key: Sequence[str],
        prefer: Sequence[Column] = (),
    ):
        self.output = VersionedOutput(spark, path)
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.key = list(key)
        self.prefer = list(prefer)

    def is_new(self) -> bool:
        return not self.output.live()

    def require_schema(self) -> None:
        """Raise ``InputError`` if the latest version lacks expected columns, which would read as nulls."""
        for version_dir in self.output.live()[-1:]:
            if missing_cols := set(self.schema.names) - set(
                self.output.spark.read.parquet(version_dir).columns
            ):
                raise InputError(
                    f"The store at {self.output.path} has no column {', '.join(sorted(missing_cols))}"
                )

    def upsert(self, df: DataFrame) -> DataFrame:
        """Upsert ``df``, which must have unique keys, and return the written rows.

        An empty DataFrame commits no version unless it initializes the store.
        """
        version_dir = self.output.next_folder()
        df.to(self.schema).write.parquet(version_dir)
        written_df = self._scan([version_dir])
        if self.is_new() or not written_df.isEmpty():
            self.output.mark(version_dir, replace=False)
        return written_df

    def compact(self) -> None:
        """Merge all upserts into one version, so that reads need no deduplication."""
        if len(self.output.live()) > 1:
            self.output.write_table(self.read())

    def _scan(self, version_dirs: list[str]) -> DataFrame:
        spark = self.output.spark
        if not version_dirs:
            return create_local_table(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*version_dirs)

    def _versioned(self, version_dirs: list[str]) -> DataFrame:
        """Scan the directories and add a ``_version`` column parsed from the file path."""
        version = (
            F.regexp_extract("_metadata.file_path", r"/v(\d+)/[^/]+$", 1)
            if version_dirs
            else F.lit(None)
        )
        return self._scan(version_dirs).withColumn("_version", version.cast("bigint"))

    def _rows(self, version_dirs: list[str], keys_df: DataFrame | None) -> DataFrame:
        if keys_df is None:
            return self._versioned(version_dirs)
        keys_df = checkpoint(keys_df)
        if len(version_dirs) > 1:
            # Scan only the join keys first, to prune versions with no matches before reading documents.
            versions = (
                semi_join(self._versioned(version_dirs), keys_df)
                .agg(F.collect_set("_version"))
                .first()[0]
            )
            version_dirs = [self.output.folder(version) for version in sorted(versions)]
        return semi_join(self._versioned(version_dirs), keys_df)

    def history(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return all stored rows, including superseded ones, optionally semi-joined with ``keys_df``."""
        return self._rows(self.output.live(), keys_df).select(*self.schema.names)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return the current row for each key, optionally semi-joined with ``keys_df``.

        Only keys in later upserts can have superseded rows, and each key has at most one row per
        upsert, so the window input is small and has no hot keys.
        """
        version_dirs = self.output.live()
        df = self._rows(version_dirs, keys_df)
        if len(version_dirs) > 1:
            window = Window.partitionBy(*self.key).orderBy(
                *self.prefer, F.desc("_version")
            )
            candidates_df = (
                bloom_semi_join(df, self._scan(version_dirs[1:]), *self.key)
                if keys_df is None
                else df
            )
            superseded_df = candidates_df.withColumn(
                "_place", F.row_number().over(window)
            ).filter("_place > 1")
            df = anti_join(df, checkpoint(superseded_df.select(*self.key, "_version")))
        return df.select(*self.schema.names)


def pdf_store(spark: SparkSession, path: str) -> UpsertStore:
    """Open the PDF store, which keeps the latest download per file name regardless of write order."""
    schema = (
        "filename string, download_id bigint, url string, fetched_at timestamp, n_bytes bigint, "
        "content_md5 string, content binary"
    )
    return UpsertStore(
        spark, path, schema, ["filename"], [F.desc("fetched_at"), F.desc("download_id")]
    )


def text_store(spark: SparkSession, path: str) -> UpsertStore:
    """Open the store of report texts, held as UTF-8 bytes and keyed by file name.

    ``changed_in`` is the run that last added the file or changed its bytes. ``download_id``, ``url``
    and ``n_pages`` record the text's lineage, where known.
    """
    schema = (
        "filename string, n_bytes bigint, content_md5 string, changed_in int, download_id bigint, "
        "url string, n_pages int, content binary"
    )
    return UpsertStore(spark, path, schema, ["filename"])


def open_label_store(spark: SparkSession, path: str) -> UpsertStore:
    """Open the store of labelled report records, keyed by file name."""
    schema = (
        "filename string, company_name string, exchange string, year string, text_excerpt string, "
        "label int, reason string, original_filename string"
    )
    return UpsertStore(spark, path, schema, ["filename"])


def with_fingerprint(files_df: DataFrame) -> DataFrame:
    """Add the size and MD5 of ``content``, so that files can be compared without reading their bytes."""
    return files_df.withColumns(
        {
            "n_bytes": F.octet_length("content").cast("bigint"),
            "content_md5": F.md5("content"),
        }
    )
