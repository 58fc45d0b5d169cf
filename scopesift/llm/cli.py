"""The corpus operators as jobs: ``python -m scopesift.llm <command> --help`` describes each.

An input is a Parquet file or folder, or the output of another command.
"""

import argparse
import json
import sys
from argparse import Namespace
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from scopesift.errors import InputError
from scopesift.llm import tables
from scopesift.llm.encoding import encode_documents
from scopesift.llm.licenses import scan_licenses
from scopesift.llm.models import Classifier, load_classifier, save_classifier
from scopesift.llm.packing import PackingRules, assemble_sequences, pack_documents
from scopesift.llm.passages import drop_repeated_passages
from scopesift.llm.personal_data import redact
from scopesift.llm.quality_classifier import fit_quality
from scopesift.llm.quality_rules import apply_quality_rules
from scopesift.llm.simhash import SimHashRules, drop_near_duplicates
from scopesift.llm.toxicity import fit_toxicity
from scopesift.llm.vector_search import build_index, search_index
from scopesift.llm.vocabulary import Vocabulary
from scopesift.session import build_session
from scopesift.sources import storage
from scopesift.sources.outputs import VersionedOutput


def _parse_positive_int(value: str) -> int:
    if int(value) < 1:
        raise argparse.ArgumentTypeError("must be 1 or more")
    return int(value)


_OPTIONS = {
    "--documents": {"required": True, "help": "table with doc_id and text"},
    "--labels": {"required": True, "help": "table with doc_id and a column of 0 and 1"},
    "--label-column": {
        "default": "label",
        "help": "that column's name (default: label)",
    },
    "--model": {"required": True, "help": "output of fit-quality or fit-toxicity"},
    "--max-distance": {
        "type": int,
        "default": SimHashRules.max_distance,
        "help": "differing bits that still link",
    },
    "--tokenizer": {
        "help": f"local tokenizer.json (default: {tables.TOKENIZER_FILE} in TOKENIZER_DIR)"
    },
    "--length": {
        "type": _parse_positive_int,
        "default": PackingRules.length,
        "help": "tokens in a sequence",
    },
    "--separator": {
        "type": int,
        "default": PackingRules.separator,
        "help": "the id that ends each document",
    },
    "--pad-id": {
        "type": int,
        "required": True,
        "help": "the id that fills a sequence up",
    },
    "--vectors": {"required": True, "help": "table with vec_id and embedding"},
    "--index": {"required": True, "help": "output of the index command"},
    "--k": {
        "type": _parse_positive_int,
        "default": 20,
        "help": "neighbours for each vector",
    },
    "--output": {"required": True, "help": "folder to publish the result in"},
}


def _read_table(spark: SparkSession, path: str, *required_columns: str) -> DataFrame:
    storage.require_path_exists(spark, path, "table")
    upstream_output = VersionedOutput(spark, path)
    is_versioned = not storage.is_file(spark, path) and upstream_output.live()
    df = upstream_output.read_table() if is_versioned else spark.read.parquet(path)
    if missing := [name for name in required_columns if name not in df.columns]:
        raise InputError(f"The table at {path} has no column {', '.join(missing)}")
    return df


def _read_documents(
    spark: SparkSession, args: Namespace, *extra_columns: str
) -> DataFrame:
    return _read_table(spark, args.documents, "doc_id", "text", *extra_columns)


def _read_labels(spark: SparkSession, args: Namespace) -> DataFrame:
    labels = _read_table(spark, args.labels, "doc_id", args.label_column)
    return labels.select("doc_id", labels[args.label_column].alias("label"))


def _load_vocabulary(spark: SparkSession, args: Namespace) -> Vocabulary:
    return (
        Vocabulary.load(spark, args.tokenizer)
        if args.tokenizer
        else tables.load_default_vocabulary(spark)
    )


def _fit_quality(spark: SparkSession, args: Namespace) -> Classifier:
    """Fit and save a quality classifier; label 1 is good."""
    return fit_quality(_read_documents(spark, args), _read_labels(spark, args))


def _fit_toxicity(spark: SparkSession, args: Namespace) -> Classifier:
    """Fit and save a toxicity classifier; label 1 is toxic."""
    return fit_toxicity(_read_documents(spark, args), _read_labels(spark, args))


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score each document with a saved classifier."""
    return load_classifier(spark, args.model).score(_read_documents(spark, args))


def _apply_rules(spark: SparkSession, args: Namespace) -> DataFrame:
    """Judge each document by the quality rules; this needs a lang column too."""
    return apply_quality_rules(_read_documents(spark, args, "lang"))


def _scan_licenses(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report the licence wording in each document."""
    return scan_licenses(_read_documents(spark, args))


def _drop_duplicates(spark: SparkSession, args: Namespace) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(
        _read_documents(spark, args), SimHashRules(max_distance=args.max_distance)
    )


def _drop_repeated_passages(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cut the passages that an earlier document has too."""
    return drop_repeated_passages(_read_documents(spark, args))


def _redact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Replace personal data by the name of its kind."""
    return redact(_read_documents(spark, args))


def _encode(spark: SparkSession, args: Namespace) -> DataFrame:
    """Turn each document into token ids."""
    return encode_documents(_read_documents(spark, args), _load_vocabulary(spark, args))


def _pack(spark: SparkSession, args: Namespace) -> DataFrame:
    """Pack the documents into padded training sequences."""
    rules = PackingRules(length=args.length, separator=args.separator)
    segments = pack_documents(
        _read_documents(spark, args), _load_vocabulary(spark, args), rules
    )
    return assemble_sequences(segments, args.pad_id, rules)


def _build_index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build and save a graph index of the vectors."""
    return build_index(_read_table(spark, args.vectors, "vec_id", "embedding"))


def _search_index(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find each vector's largest inner products in a saved index, leaving out its own vec_id."""
    index = _read_table(spark, args.index, "shard", "neighbors")
    return search_index(
        index, _read_table(spark, args.vectors, "vec_id", "embedding"), args.k
    )


_COMMANDS = {
    "fit-quality": (_fit_quality, "--documents --labels --label-column"),
    "fit-toxicity": (_fit_toxicity, "--documents --labels --label-column"),
    "score": (_score, "--documents --model"),
    "rules": (_apply_rules, "--documents"),
    "licenses": (_scan_licenses, "--documents"),
    "drop-duplicates": (_drop_duplicates, "--documents --max-distance"),
    "cut-passages": (_drop_repeated_passages, "--documents"),
    "redact": (_redact, "--documents"),
    "encode": (_encode, "--documents --tokenizer"),
    "pack": (_pack, "--documents --tokenizer --length --separator --pad-id"),
    "index": (_build_index, "--vectors"),
    "search": (_search_index, "--vectors --index --k"),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="scopesift.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: that of spark-submit, or local)"
    )
    commands = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(handler=handler)
        for option in (*options.split(), "--output"):
            command.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command, print its output directory as a JSON object, and return the exit code."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    output = VersionedOutput(spark, args.output)
    try:
        result = args.handler(spark, args)
        if isinstance(result, DataFrame):
            output.write_table(result)
        else:
            save_classifier(spark, result, args.output)
    except InputError as exc:
        print(f"error: {exc}", file=sys.stderr)
        return 1
    print(json.dumps({"result": output.current()}))
    return 0
