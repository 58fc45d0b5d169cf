"""Jobs that upsert into the text store by filename, leaving all other stored files unchanged."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopesift.functions.pdf import PageExtractor, simple_pages
from scopesift.operators import downloads, pages
from scopesift.operators.relational import broadcast_if_small
from scopesift.scratch import checkpoint
from scopesift.sources.outputs import VersionedOutput
from scopesift.sources.stores import UpsertStore, text_store, with_fingerprint


def upsert_texts(files: DataFrame, output_dir: str, run: int) -> UpsertStore:
    """Upsert files (filename, content) into ``<output_dir>/texts``, writing only new or changed files.

    ``run`` is recorded in ``changed_in`` for files with new or changed content. The incoming filenames are read
    first so that only matching stored files are compared.
    """
    store = text_store(files.sparkSession, f"{output_dir}/texts")
    files = with_fingerprint(files).withColumn("changed_in", F.lit(run))
    missing_fields = [
        field for field in store.schema if field.name not in files.columns
    ]
    files = files.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in missing_fields}
    )
    if not store.is_new():
        old_metadata = F.struct("content_md5", "download_id", "changed_in").alias("old")
        existing = broadcast_if_small(
            store.read(files.select("filename")).select("filename", old_metadata)
        )
        files = (
            files.join(existing, "filename", "left")
            .withColumn(
                "same_bytes",
                F.expr("old is not null and content_md5 <=> old.content_md5"),
            )
            .filter("not (same_bytes and download_id <=> old.download_id)")
            .withColumn(
                "changed_in", F.expr("if(same_bytes, old.changed_in, changed_in)")
            )
        )
    store.upsert(files)
    return store


def store_extracted(texts: DataFrame, output_dir: str, run: int = 1) -> DataFrame:
    """Upsert successfully extracted texts and record failures in ``<output_dir>/unreadable``."""
    texts = checkpoint(texts)
    upsert_texts(texts.filter("error is null"), output_dir, run)
    unreadable = texts.filter("error is not null").select("pdf_name", "error")
    VersionedOutput(texts.sparkSession, f"{output_dir}/unreadable").write_table(
        unreadable
    )
    return texts


def extract_texts(
    pdfs: DataFrame,
    output_dir: str,
    extractor: PageExtractor = simple_pages,
    run: int = 1,
) -> DataFrame:
    """Extract and store the text of PDFs (filename, content), e.g. from a folder or the PDF store."""
    return store_extracted(downloads.text_files(pdfs, extractor), output_dir, run)


def merge_pages(page_records: DataFrame, output_dir: str, run: int = 1) -> DataFrame:
    """Assemble extracted pages and upsert the complete reports into ``<output_dir>/texts``.

    Reports with missing pages are listed in ``<output_dir>/incomplete`` instead. Returns filename, action
    ('inserted', 'replaced' or 'kept'), n_bytes and content_md5 for every file in the merged store.
    """
    spark = page_records.sparkSession
    reports = checkpoint(pages.assemble_reports(page_records).drop("pages"))
    incomplete = reports.filter("not complete").select("filename", "n_pages")
    VersionedOutput(spark, f"{output_dir}/incomplete").write_table(incomplete)

    existing = (
        text_store(spark, f"{output_dir}/texts")
        .read()
        .selectExpr("filename", "true as was_stored")
    )
    incoming = pages.as_text_files(reports)
    action = F.expr(
        "case when arrived and was_stored then 'replaced' when arrived then 'inserted' end"
    )
    return (
        upsert_texts(incoming, output_dir, run)
        .read()
        .join(existing, "filename", "left")
        .join(incoming.selectExpr("filename", "true as arrived"), "filename", "left")
        .select(
            "filename",
            F.coalesce(action, F.lit("kept")).alias("action"),
            "n_bytes",
            "content_md5",
        )
    )
