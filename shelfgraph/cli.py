"""Load product and review documents into a property graph, look after it, and query it."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from shelfgraph import labels as L
from shelfgraph.catalog import PRODUCT_CATALOG, Catalog, CatalogViolation
from shelfgraph.loading import Loader, LoadOptions
from shelfgraph.operators import census
from shelfgraph.plans.directory import all_jobs
from shelfgraph.session import build_session
from shelfgraph.sinks.graph import Graph
from shelfgraph.sinks.metrics import RunMetrics
from shelfgraph.sinks.publish import publish_dump
from shelfgraph.sources.tables import SCHEMAS
from shelfgraph.sources.topics import (
    DEFAULT_MAX_RATE,
    METADATA,
    REVIEWS,
    FileTopic,
    KafkaTopic,
    Topic,
)
from shelfgraph.streaming.job import DEFAULT_IDLE_WINDOWS
from shelfgraph.streaming.loader import DEFAULT_CONSUMER, load_until_idle

# The rows of a result that are printed.
MAX_DISPLAY_ROWS = 50

_PARAMETER_TYPES = {"int": int, "float": float, "str": str, "str | None": str}


def create(spark: SparkSession, args: Namespace) -> None:
    """Create an empty graph, in place of any graph that is there."""
    catalog = PRODUCT_CATALOG
    if args.catalog:
        table = spark.read.schema(SCHEMAS["graph_catalog"]).parquet(args.catalog)
        catalog = Catalog.from_table(table)
    Graph.create(spark, args.graph, catalog)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Stream both topics into a graph until they fall idle, and print the load metrics."""
    load_until_idle(
        Graph.open_or_create(spark, args.graph),
        {
            METADATA: _build_topic(args.metadata_topic, args),
            REVIEWS: _build_topic(args.review_topic, args),
        },
        args.max_rate,
        args.idle_windows,
        options=_build_load_options(args),
        consumer=args.consumer,
        wait_for_data=args.wait_for_data,
        report=sys.stdout,
    )


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Load dump files and question deliveries as one batch, and print the load metrics."""
    graph = Graph.open_or_create(spark, args.graph)
    given = {METADATA: args.metadata, REVIEWS: args.reviews}
    with RunMetrics(graph, report=sys.stdout) as metrics:
        loader = Loader(graph, _build_load_options(args), metrics)
        if folders := {topic: folder for topic, folder in given.items() if folder}:
            loader.load_dumps(folders)
        if args.questions:
            deliveries = spark.read.schema(SCHEMAS["question_docs"]).parquet(
                args.questions
            )
            loader.load_questions(deliveries)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Append the lines of dump files, in order, to a topic folder."""
    publish_dump(spark, args.dump, FileTopic(args.topic), args.file_rows)


def describe(spark: SparkSession, args: Namespace) -> None:
    """Show each label of a graph with its fields and its number of elements."""
    labels = census.describe_graph(Graph.open(spark, args.graph))
    labels.orderBy("kind", "label").show(MAX_DISPLAY_ROWS, truncate=False)


def compact(spark: SparkSession, args: Namespace) -> None:
    """Fold a graph's change logs, and print the folders that are no longer read."""
    graph = Graph.open(spark, args.graph)
    graph.compact()
    print(*graph.superseded_folders(), sep="\n")


def snapshot(spark: SparkSession, args: Namespace) -> None:
    """Write a graph as the plain tables on which the jobs run."""
    Graph.open(spark, args.graph).write_snapshot(args.data_dir)


def run(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made job on a folder of tables."""
    parameters = {name: getattr(args, name) for name in _get_job_parameters(args.job)}
    result = args.job(spark, args.data_dir, **parameters)
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(MAX_DISPLAY_ROWS)


def _build_topic(name: str, args: Namespace) -> Topic:
    if not args.bootstrap_servers:
        return FileTopic(name)
    return KafkaTopic(args.bootstrap_servers, name, dict(args.kafka_setting))


def _build_load_options(args: Namespace) -> LoadOptions:
    labels = L.ALL_PRODUCT_LABELS if args.all_labels else L.CORE_PRODUCT_LABELS
    return LoadOptions(
        labels, args.stub_reviewed_items, args.step_per_label, args.repair_literals
    )


def _positive(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise ArgumentTypeError(f"{text} is not a whole number above 0")
    return int(text)


def _setting(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"{text} is not NAME=VALUE")
    return name, value


def _get_doc_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_job_parameters(job: Callable) -> dict[str, inspect.Parameter]:
    """The optional parameters of a job that can be given on the command line."""
    return {
        name: parameter
        for name, parameter in inspect.signature(job).parameters.items()
        if parameter.default is not parameter.empty
        and parameter.annotation in _PARAMETER_TYPES
    }


def _add_load_flags(parser: ArgumentParser) -> None:
    flags = {
        "--all-labels": "load sales ranks and bought-after-viewing edges too",
        "--stub-reviewed-items": "add a key-only Item for every reviewed product",
        "--step-per-label": "write and time each label by itself",
        "--repair-literals": "load documents that were written as Python literals too",
    }
    for flag, meaning in flags.items():
        parser.add_argument(flag, action="store_true", help=meaning)


def _add_stream_arguments(parser: ArgumentParser) -> None:
    for topic in ("metadata_topic", "review_topic"):
        parser.add_argument(
            topic, help="a topic folder or, with --bootstrap-servers, a topic name"
        )
    limits = {
        "max_rate": (DEFAULT_MAX_RATE, "records per partition and one-second batch"),
        "idle_windows": (
            DEFAULT_IDLE_WINDOWS,
            "seconds without records after which to stop",
        ),
    }
    for name, (default, meaning) in limits.items():
        meaning += f" (default {default})"
        parser.add_argument(
            name, nargs="?", type=_positive, default=default, help=meaning
        )
    parser.add_argument(
        "--bootstrap-servers", metavar="HOST:PORT,..", help="read from Kafka"
    )
    parser.add_argument(
        "--kafka-setting",
        type=_setting,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    parser.add_argument(
        "--consumer",
        default=DEFAULT_CONSUMER,
        help="a new name replays the topics from the start",
    )
    parser.add_argument(
        "--wait-for-data",
        action="store_true",
        help="do not stop before the first record",
    )
    _add_load_flags(parser)


def _add_job_subparsers(parser: ArgumentParser) -> None:
    jobs = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in all_jobs().items():
        one = jobs.add_parser(
            name, help=_get_doc_summary(job), description=inspect.getdoc(job)
        )
        one.set_defaults(job=job)
        one.add_argument("data_dir", help="the folder of input tables")
        one.add_argument("--result", help="write the result to this new Parquet table")
        for option, parameter in _get_job_parameters(job).items():
            one.add_argument(
                f"--{option.replace('_', '-')}",
                type=_PARAMETER_TYPES[parameter.annotation],
                default=parameter.default,
                help="default: %(default)s",
            )


def build_parser() -> ArgumentParser:
    """The parser of the command line. It sets ``command`` to the function to call."""
    parser = ArgumentParser(prog="shelfgraph", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable, on_graph: bool = True) -> ArgumentParser:
        summary = _get_doc_summary(command)
        one = commands.add_parser(command.__name__, help=summary, description=summary)
        one.set_defaults(command=command)
        if on_graph:
            one.add_argument("graph", help="the graph's folder")
        return one

    add(create).add_argument(
        "--catalog", help="a catalog table, in place of the product catalog"
    )
    _add_stream_arguments(add(stream))

    backfilling = add(backfill)
    backfilling.add_argument(
        "--metadata", help="a folder of product dumps, plain or gzip"
    )
    backfilling.add_argument(
        "--reviews", help="a folder of review dumps, plain or gzip"
    )
    backfilling.add_argument(
        "--questions", help="a Parquet table of question deliveries"
    )
    _add_load_flags(backfilling)

    publishing = add(publish, on_graph=False)
    publishing.add_argument("dump", help="a line-delimited file, or a folder of them")
    publishing.add_argument("topic", help="the topic's folder")
    publishing.add_argument("--file-rows", type=_positive, default=DEFAULT_MAX_RATE)

    add(describe)
    add(compact)
    add(snapshot).add_argument("data_dir", help="the folder of the tables")
    _add_job_subparsers(add(run, on_graph=False))
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, in the session that is active or else in a new one."""
    args = build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(
        f"shelfgraph {args.command.__name__}"
    )
    try:
        args.command(spark, args)
    except (FileNotFoundError, CatalogViolation) as error:
        sys.exit(f"shelfgraph: {error}")
