"""Command-line interface. Run ``python -m scopesift <command> --help`` for details on each job."""

import argparse
import json
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from scopesift.errors import InputError
from scopesift.functions.pdf import PageExtractor, layout_extractor, simple_pages
from scopesift.operators.classifiers import Classifier, TextClassifier
from scopesift.operators.embedding import Encoder, TokenEncoder, TransformerEncoder
from scopesift.operators.terms import rules_from_table
from scopesift.plans import release, workflow
from scopesift.plans.classify import classify_corpus
from scopesift.plans.collect import collect
from scopesift.plans.intake import load_uploads
from scopesift.plans.label import build_dataset, label_corpus
from scopesift.plans.texts import extract_texts, merge_pages
from scopesift.plans.train import train_and_evaluate
from scopesift.queries import inputs
from scopesift.queries.catalog import QUERIES
from scopesift.session import build_session
from scopesift.settings import (
    SEED,
    DatasetSettings,
    TokenizerSettings,
    TrainingSettings,
)
from scopesift.sources import locations
from scopesift.sources.labeled_csv import read_uploads
from scopesift.sources.models import load_model
from scopesift.sources.outputs import VersionedOutput
from scopesift.sources.tables import read_table, stream_table
from scopesift.streaming.collection import LinkDiscovery, PdfIngestion, ReportAssembly
from scopesift.streaming.job import StreamJob
from scopesift.streaming.labeling import DownloadClassification, ReportLabeling
from scopesift.streaming.monitoring import (
    FetchHealth,
    ModelMetrics,
    union_fetch_attempts,
)

STREAMS = ("links", "pdfs", "reports", "labels", "verdicts", "health", "metrics")


def _parse_optional_int(value: str) -> int | None:
    return None if value == "none" else int(value)


_OPTIONS = {
    "--tables": {"required": True, "help": "folder of the standard Parquet tables"},
    "--output": {"required": True, "help": "folder to keep the results under"},
    "--corpus": {
        "required": True,
        "help": "folder of .txt files, text store or .parquet table",
    },
    "--pdfs": {
        "required": True,
        "help": "folder of .pdf files, PDF store or .parquet table",
    },
    "--csv": {"required": True, "help": "hand-labelled CSV file, or folder of them"},
    "--train": {
        "required": True,
        "help": "training excerpts: CSV, dataset or .parquet table",
    },
    "--validation": {
        "required": True,
        "help": "validation excerpts: CSV or .parquet table",
    },
    "--model": {
        "required": True,
        "help": "saved model folder, or .parquet table of coefficients",
    },
    "--stop-words": {
        "help": "Parquet table with a word column (default: Spark's English list)"
    },
    "--encoder": {
        "help": ".parquet table of token vectors, or folder of an ONNX transformer"
    },
    "--embedding-width": {
        "type": int,
        "default": TrainingSettings.embedding_width,
        "help": "of an embedding column",
    },
    "--layout": {
        "action": "store_true",
        "help": "read arbitrary PDFs, with pdfplumber",
    },
    "--approximate": {
        "action": "store_true",
        "help": "oversample from approximate neighbours",
    },
    "--compact": {
        "action": "store_true",
        "help": "then fold each store into a single version",
    },
    "--cap": {
        "type": _parse_optional_int,
        "default": DatasetSettings.cap,
        "help": "rows per label, or 'none'",
    },
    "--seed": {"type": int, "default": SEED, "help": "seed of all random draws"},
    "--run": {
        "type": int,
        "default": 1,
        "help": "number to record on the texts that change",
    },
    "--interval": {"help": "keep running and poll this often, such as '1 minute'"},
    "--compact-every": {
        "type": int,
        "help": "fold each store into one version after this many batches",
    },
    "job": {"choices": STREAMS},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of the queries below",
    },
}


def _get_extractor(args: Namespace) -> PageExtractor:
    return layout_extractor() if args.layout else simple_pages


def _load_term_rules(spark: SparkSession, args: Namespace) -> TokenizerSettings:
    if args.stop_words is None:
        return TokenizerSettings()
    return rules_from_table(
        locations.load_parquet_table(spark, args.stop_words, "stop words")
    )


def _build_encoder(spark: SparkSession, args: Namespace) -> Encoder | None:
    if args.encoder is None:
        return None
    if locations.is_parquet(args.encoder):
        return TokenEncoder.from_table(
            locations.load_parquet_table(spark, args.encoder, "encoder")
        )
    return TransformerEncoder(args.encoder)


def _build_training_settings(spark: SparkSession, args: Namespace) -> TrainingSettings:
    return TrainingSettings(
        terms=_load_term_rules(spark, args),
        exact_neighbors=not args.approximate,
        embedding_width=args.embedding_width,
        seed=args.seed,
    )


def _load_model_from_args(spark: SparkSession, args: Namespace) -> Classifier:
    if locations.is_parquet(args.model):
        model_df = locations.load_parquet_table(spark, args.model, "model table")
        return TextClassifier.from_table(model_df, _load_term_rules(spark, args))
    return load_model(spark, args.model)


def _collect(spark: SparkSession, args: Namespace) -> dict:
    """Build a link list, a PDF store and a text store from crawled pages and downloads."""
    crawl_inputs = inputs.load_crawl_inputs(spark, args.tables)
    result = collect(
        crawl_inputs, args.output, extractor=_get_extractor(args), run=args.run
    )
    if args.compact:
        result.pdfs.compact()
        result.texts.compact()
    counts = {"texts": result.texts.read().count(), "rejects": result.rejects.count()}
    return {"links": result.n_links} | counts


def _extract(spark: SparkSession, args: Namespace) -> dict:
    """Extract the text of each report from stored PDFs."""
    pdfs_df = locations.load_pdfs(spark, args.pdfs)
    texts_df = extract_texts(pdfs_df, args.output, _get_extractor(args), args.run)
    return (
        texts_df.selectExpr("count(*) as files", "count(error) as unreadable")
        .first()
        .asDict()
    )


def _merge(spark: SparkSession, args: Namespace) -> dict:
    """Assemble extracted pages into reports and merge the complete ones into the text store."""
    files_df = merge_pages(
        read_table(spark, args.tables, "report_pages"), args.output, args.run
    )
    return dict(files_df.groupBy("action").count().collect())


def _label(spark: SparkSession, args: Namespace) -> dict:
    """Extract each report's metadata and excerpt, and assign a rule-based label."""
    records_df = label_corpus(locations.load_corpus(spark, args.corpus), args.output)
    return dict(records_df.groupBy("reason").count().collect())


def _build_dataset(spark: SparkSession, args: Namespace) -> dict:
    """Sample rule-labelled excerpts into a class-balanced, shuffled CSV."""
    settings = DatasetSettings(cap=args.cap, seed=args.seed)
    dataset = build_dataset(
        locations.load_corpus(spark, args.corpus), args.output, settings
    )
    if not dataset.rows_per_label:
        raise InputError(
            f"The corpus at {args.corpus} is too small, so no dataset was written"
        )
    return {
        "rows_per_label": dataset.rows_per_label,
        "records_per_label": dataset.class_sizes,
    }


def _import_labels(spark: SparkSession, args: Namespace) -> dict:
    """Load hand-labelled CSV files with differing headers into one table."""
    return {
        "rows": load_uploads(
            read_uploads(spark, args.csv), "filename", args.output
        ).count()
    }


def _train(spark: SparkSession, args: Namespace) -> dict:
    """Train and tune the classifiers, save the best one and print its summary."""
    splits = [
        locations.load_labeled_excerpts(spark, path)
        for path in (args.train, args.validation)
    ]
    settings = _build_training_settings(spark, args)
    return train_and_evaluate(
        *splits, args.output, settings, _build_encoder(spark, args)
    ).summary


def _retrain(spark: SparkSession, args: Namespace) -> dict:
    """Retrain with the uploaded labels, and release the new classifier if it beats the current one."""
    if not isinstance(
        current_model := _load_model_from_args(spark, args), TextClassifier
    ):
        raise InputError(f"The model at {args.model} is not a text classifier")
    uploads_df = read_table(spark, args.tables, "label_uploads")
    report = release.retrain(
        inputs.excerpts(spark, args.tables), uploads_df, current_model, args.output
    ).report
    return {name: report[name] for name in ("released", "n_train", "macro_f1")}


def _classify(spark: SparkSession, args: Namespace) -> dict:
    """Apply a saved classifier to every report."""
    df = locations.load_corpus(spark, args.corpus)
    scored_df = classify_corpus(
        df,
        _load_model_from_args(spark, args),
        args.output,
        encoder=_build_encoder(spark, args),
    )
    counts_df = scored_df.selectExpr(
        "count(*) as reports", "count_if(prediction = 1) as disclosing"
    )
    return counts_df.first().asDict()


def _run_pipeline(spark: SparkSession, args: Namespace) -> dict:
    """Collect, label and train in order, resuming after the last finished stage."""
    settings = workflow.WorkflowSettings(
        dataset=DatasetSettings(cap=args.cap, seed=args.seed),
        training=_build_training_settings(spark, args),
        run=args.run,
    )
    crawl_inputs = inputs.load_crawl_inputs(spark, args.tables)
    validation_df = locations.load_labeled_excerpts(spark, args.validation)
    return workflow.crawl_to_classifier(
        crawl_inputs,
        validation_df,
        args.output,
        settings,
        _build_encoder(spark, args),
        _get_extractor(args),
    )


def _build_stream_job(
    spark: SparkSession, name: str, tables: str, output: str
) -> tuple[StreamJob, DataFrame]:
    def read_stream(table_name: str) -> DataFrame:
        return stream_table(spark, tables, table_name)

    match name:
        case "links":
            sites_df = read_table(spark, tables, "crawl_sites")
            return LinkDiscovery(sites_df, output), read_stream("page_fetches")
        case "pdfs":
            return PdfIngestion(spark, output), read_stream("pdf_downloads")
        case "reports":
            return ReportAssembly(spark, output), read_stream("report_pages")
        case "labels":
            return ReportLabeling(spark, output), read_stream("text_files")
        case "verdicts":
            model = inputs.load_saved_classifier(spark, tables)
            return DownloadClassification(spark, output, model), read_stream(
                "pdf_downloads"
            )
        case "health":
            attempts_df = union_fetch_attempts(
                read_stream("page_fetches"), read_stream("pdf_downloads")
            )
            return FetchHealth(spark, output), attempts_df
        case "metrics":
            return ModelMetrics(spark, output), read_stream("prediction_log")


def _run_stream(spark: SparkSession, args: Namespace) -> dict:
    """Run a streaming job that processes new files in a table, resuming where the last run stopped."""
    job, stream_df = _build_stream_job(spark, args.job, args.tables, args.output)
    job.start(stream_df, args.interval, args.compact_every).awaitTermination()
    return {"rows": job.current().count()}


def _run_query(spark: SparkSession, args: Namespace) -> dict:
    """Run a predefined query and write its result as a table."""
    output = VersionedOutput(spark, f"{args.output}/{args.name}")
    n_rows = output.write_table(QUERIES[args.name](spark, args.tables)).count()
    return {"rows": n_rows, "table": output.current()}


_LEARNING = "--stop-words --encoder --embedding-width --approximate --seed"
_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], dict], str]] = {
    "collect": (_collect, "--tables --output --layout --run --compact"),
    "extract": (_extract, "--pdfs --output --layout --run"),
    "merge": (_merge, "--tables --output --run"),
    "label": (_label, "--corpus --output"),
    "dataset": (_build_dataset, "--corpus --output --cap --seed"),
    "intake": (_import_labels, "--csv --output"),
    "train": (_train, f"--train --validation --output {_LEARNING}"),
    "retrain": (_retrain, "--tables --model --output --stop-words"),
    "classify": (_classify, "--corpus --model --output --stop-words --encoder"),
    "run": (
        _run_pipeline,
        f"--tables --validation --output --layout --run --cap {_LEARNING}",
    ),
    "stream": (_run_stream, "job --tables --output --interval --compact-every"),
    "query": (_run_query, "name --tables --output"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scopesift")
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    query_parser = subparsers.choices["query"]
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name:28}{func.__doc__.splitlines()[0]}" for name, func in QUERIES.items()
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its result as a JSON object, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("scopesift").setLevel(logging.INFO)
    try:
        result = args.handler(build_session(args.master), args)
    except InputError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    print(json.dumps(result))
    return 0
