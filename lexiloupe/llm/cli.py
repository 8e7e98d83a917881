"""The command line for phrases, chats and manifests: `python -m lexiloupe.llm <job> ...`."""

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import asdict, fields

from pyspark.sql import SparkSession

from lexiloupe.errors import LexiloupeError
from lexiloupe.llm.chat import ChatBudget, format_conversations
from lexiloupe.llm.chat_tokens import ChatTokens, tokenize_windows
from lexiloupe.llm.collocations import Phrases, mine_collocations
from lexiloupe.llm.manifest import Manifest, TreeLayout
from lexiloupe.session import build_session
from lexiloupe.sources.scratch import scratch_scope
from lexiloupe.sources.store import Record, Store

logger = logging.getLogger(__name__)

Arguments = argparse.Namespace

COLLOCATIONS = "collocations"
CHAT_EXAMPLES = "chat_examples"
VERIFICATION = "verification"


class ManifestMismatch(LexiloupeError):
    """A table differs from its manifest, or a manifest from the root that was expected."""


def _config_from_args(kind: type, args: Arguments):
    """The dataclass `kind`, with those of its fields that the command line gives."""
    given = {field.name: vars(args).get(field.name) for field in fields(kind)}
    return kind(**{name: value for name, value in given.items() if value is not None})


def _print_record(record: Record) -> None:
    locations = {table: record.locations(table) for table in record.tables}
    print(json.dumps({**locations, **record.facts}, indent=1))


def _collocations(spark: SparkSession, args: Arguments) -> None:
    """Rank each language's phrases by how strongly their words belong together."""
    phrases = _config_from_args(Phrases, args)
    ranked = mine_collocations(spark.read.parquet(args.documents), phrases)
    store = Store(spark, args.output)
    _print_record(store.export(COLLOCATIONS, "phrases", ranked, **asdict(phrases)))


def _chat(spark: SparkSession, args: Arguments) -> None:
    """Cut conversations into windows within a token budget, as text and as labelled token ids."""
    budget = _config_from_args(ChatBudget, args)
    tokens = _config_from_args(ChatTokens, args)
    formatted = format_conversations(spark.read.parquet(args.conversations), budget)
    store = Store(spark, args.output)
    written = store.write(CHAT_EXAMPLES, "windows", formatted)
    windows = store.read(written)
    record = store.commit(
        CHAT_EXAMPLES,
        {"windows": written, "examples": tokenize_windows(windows, tokens)},
        budget=asdict(budget),
        tokens=asdict(tokens),
        n_over_budget=windows.filter("over_budget").count(),
    )
    _print_record(record)


def _seal(spark: SparkSession, args: Arguments) -> None:
    """Save the Merkle manifest of a table and print its root."""
    manifest = Manifest.build(
        spark.read.parquet(args.table), _config_from_args(TreeLayout, args)
    )
    _print_record(manifest.save(args.manifest))


def _verify(spark: SparkSession, args: Arguments) -> None:
    """List the rows of a table that differ from its manifest, and fail if there are any."""
    manifest = Manifest.load(spark, args.manifest)
    if args.root is not None and args.root.lower() != manifest.root:
        raise ManifestMismatch(
            f"the manifest's root is {manifest.root}, not {args.root}"
        )
    store = Store(spark, args.output)
    differences = manifest.differences(spark.read.parquet(args.table))
    written = store.write(VERIFICATION, "differences", differences)
    counts = dict(store.read(written).groupBy("change").count().collect())
    _print_record(store.commit(VERIFICATION, {"differences": written}, **counts))
    if counts:
        raise ManifestMismatch(f"{args.table} differs from its manifest: {counts}")


def build_parser() -> argparse.ArgumentParser:
    """The parser for all jobs. An option that is left out has its operator's default."""
    parser = argparse.ArgumentParser(prog="lexiloupe.llm")
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    jobs = parser.add_subparsers(required=True, metavar="job")

    def add(run: Callable, *positionals: str) -> argparse.ArgumentParser:
        job = jobs.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        for positional in positionals:
            job.add_argument(positional)
        job.set_defaults(run=run)
        return job

    collocations = add(_collocations, "documents", "output")
    for name in ("--max-words", "--min-count", "--nested-percent"):
        collocations.add_argument(name, type=int)
    chat = add(_chat, "conversations", "output")
    for name in ("--max-tokens", "--history-turns", "--history-tokens"):
        chat.add_argument(name, type=int)
    chat.add_argument("--vocabulary", help="a tiktoken rank file")
    chat.add_argument(
        "--marker-ids", type=int, nargs=2, help="the ids that open and close a turn"
    )
    seal = add(_seal, "table", "manifest")
    seal.add_argument("--fields", nargs="+", help="the columns that a leaf digests")
    seal.add_argument("--id", help="the column that orders the leaves")
    seal.add_argument("--group", help="the column whose values each have a subroot")
    verify = add(_verify, "table", "manifest", "output")
    verify.add_argument("--root", help="the root that was kept elsewhere when sealing")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. The exit status is 1 if it fails, or if a table is not as it was sealed."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    spark = build_session(args.master)
    try:
        with scratch_scope(spark):
            args.run(spark, args)
    except LexiloupeError as error:
        logger.error("%s", error)
        return 1
    return 0
