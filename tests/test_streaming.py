"""Tests that streaming results are independent of arrival order and unchanged by crash recovery."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from scopesift.errors import InputError
from scopesift.operators.labeling import build_labeled_records
from scopesift.plans.texts import merge_pages
from scopesift.queries import inputs, streams, streams_sql
from scopesift.sources.locations import load_corpus
from scopesift.sources.tables import read_table, stream_table
from scopesift.streaming.collection import LinkDiscovery, PdfIngestion, ReportAssembly
from scopesift.streaming.labeling import DownloadClassification, ReportLabeling
from scopesift.streaming.monitoring import (
    FetchHealth,
    ModelMetrics,
    union_fetch_attempts,
)
from tests.support import make_arrow_table, assert_same_rows, at, run_sql

# Job name -> (source tables, job factory, SQL for the expected final result).
JOBS = {
    "links": (
        ["page_fetches"],
        lambda spark, output, data_dir: LinkDiscovery(
            read_table(spark, data_dir, "crawl_sites"), output
        ),
        streams_sql.STREAM_REPORT_LINKS,
    ),
    "pdfs": (
        ["pdf_downloads"],
        lambda spark, output, _: PdfIngestion(spark, output),
        streams_sql.STREAM_PDF_STORE,
    ),
    "reports": (
        ["report_pages"],
        lambda spark, output, _: ReportAssembly(spark, output),
        streams_sql.STREAM_ASSEMBLE_REPORTS,
    ),
    "labels": (
        ["text_files"],
        lambda spark, output, _: ReportLabeling(spark, output),
        streams_sql.STREAM_LABEL_REPORTS,
    ),
    "verdicts": (
        ["pdf_downloads"],
        lambda spark, output, data_dir: DownloadClassification(
            spark, output, inputs.load_saved_classifier(spark, data_dir)
        ),
        None,
    ),
    "health": (
        ["page_fetches", "pdf_downloads"],
        lambda spark, output, _: FetchHealth(spark, output),
        streams_sql.STREAM_FETCH_HEALTH,
    ),
    "metrics": (
        ["prediction_log"],
        lambda spark, output, _: ModelMetrics(spark, output),
        streams_sql.STREAM_MODEL_METRICS,
    ),
}

# Job name -> (quarantine table attribute, expected row count for the `awkward` fixture).
QUARANTINE_TABLES = {
    "pdfs": ("failures", 3),
    "labels": ("skipped", 3),
    "verdicts": ("unreadable", 6),
}


def write_input_batch(input_dir, table_name, batch):
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(batch, table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet")


def get_input_batch(data_dir, table_name, batch_index):
    """Return every third row, newest first. For log tables, also append rows duplicated across batches."""
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")[::-1]
    return (
        table[batch_index::3]
        if table_name == "text_files"
        else pa.concat_tables([table[batch_index::3], table[::7]])
    )


@pytest.mark.parametrize("name", JOBS)
def test_results_are_unchanged_by_late_data_duplicates_and_batch_replay(
    spark, awkward, tmp_path, name
):
    sources, make_job, expected_sql = JOBS[name]

    def create_job_and_stream():
        source_streams = [
            stream_table(spark, str(tmp_path), source, files_per_batch=1)
            for source in sources
        ]
        stream = (
            union_fetch_attempts(*source_streams)
            if name == "health"
            else source_streams[0]
        )
        return make_job(spark, f"{tmp_path}/out", awkward), stream

    for batch_index in (0, 1):
        for source in sources:
            write_input_batch(
                tmp_path, source, get_input_batch(awkward, source, batch_index)
            )
    job, stream = create_job_and_stream()
    original_apply = job.apply

    def crash_after_writing(batch_df, batch_id):
        original_apply(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError

    job.apply = crash_after_writing
    with pytest.raises(StreamingQueryException, match="InterruptedError"):
        job.catch_up(stream)

    for source in sources:
        write_input_batch(tmp_path, source, get_input_batch(awkward, source, 2))
    job, stream = create_job_and_stream()
    expected = (
        run_sql(awkward, expected_sql)
        if expected_sql
        else streams.stream_classify_downloads(spark, awkward)
    )
    assert_same_rows(job.catch_up(stream).drop("content"), expected)
    job.compact()
    assert_same_rows(job.current().drop("content"), expected)
    if name in QUARANTINE_TABLES:
        table_attr, expected_count = QUARANTINE_TABLES[name]
        assert getattr(job, table_attr).read().count() == expected_count


def test_report_is_published_updated_and_retracted_as_pages_arrive(spark, tmp_path):
    steps = [
        ((2, 2, at(1), "b"), []),
        ((1, 2, at(2), "a"), ["a\nb\n"]),
        ((1, 2, at(3), "A"), ["A\nb\n"]),
        ((1, 3, at(0), "stale"), []),
    ]
    for record_id, (page, expected_texts) in enumerate(steps):
        write_input_batch(
            tmp_path,
            "report_pages",
            make_arrow_table("report_pages", [(record_id, "x.pdf", *page)]),
        )
        stream = stream_table(spark, str(tmp_path), "report_pages")
        job = ReportAssembly(spark, f"{tmp_path}/out")
        job.start(stream, compact_every=3).awaitTermination()
        assert [row.text for row in job.current().collect()] == expected_texts
    assert len(job.pages.output.live()) == len(job.reports.output.live()) == 2


def test_streaming_and_batch_reports_produce_same_labelled_records(
    spark, awkward, tmp_path
):
    for batch_index in range(3):
        write_input_batch(
            tmp_path,
            "report_pages",
            get_input_batch(awkward, "report_pages", batch_index),
        )
    stream = stream_table(spark, str(tmp_path), "report_pages", files_per_batch=2)
    ReportAssembly(spark, f"{tmp_path}/stream").catch_up(stream)
    merge_pages(read_table(spark, awkward, "report_pages"), f"{tmp_path}/batch")
    streamed_df, batch_df = (
        build_labeled_records(load_corpus(spark, f"{tmp_path}/{job}/texts"))
        for job in ("stream", "batch")
    )
    assert not batch_df.isEmpty()
    assert_same_rows(streamed_df, batch_df)
    with pytest.raises(InputError, match="has no column .*content"):
        load_corpus(spark, f"{tmp_path}/stream/reports")


def test_streaming_query_preserves_session_config(spark, awkward):
    original_conf = spark.conf.getAll
    streams.stream_model_metrics(spark, awkward)
    assert spark.conf.getAll == original_conf
