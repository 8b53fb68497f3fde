"""Shared CLI options and factory functions that build objects from them."""

import os
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import SparkSession

from moderato import defaults
from moderato.classifiers.base import Classifier
from moderato.classifiers.model import ModelStore
from moderato.classifiers.recorded import RecordedReplies
from moderato.classifiers.service import ServiceClassifier
from moderato.plans import inputs
from moderato.sources.folder_log import FolderLog
from moderato.sources.message_log import KafkaLog, MessageLog
from moderato.sources.tables import read_table
from moderato.streaming.schedule import Schedule

TOKEN_ENV_VAR = "MODERATO_SERVICE_TOKEN"


def add_command(
    subparsers, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
) -> ArgumentParser:
    """Register a subcommand that calls `handler(spark, args)`, using the handler's name and its docstring as help."""
    parser = subparsers.add_parser(
        handler.__name__.replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
        formatter_class=ArgumentDefaultsHelpFormatter,
    )
    parser.set_defaults(run=handler, refuse=parser.error)
    for add_options in option_groups:
        add_options(parser)
    return parser


def names(text: str) -> list[str]:
    return [name.strip() for name in text.split(",") if name.strip()]


def data(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--data", required=True, help="folder of the input tables, each <name>.parquet"
    )


def output(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="folder in which the job keeps its tables"
    )


def log_to_write(parser: ArgumentParser, required: bool = True) -> None:
    group = parser.add_mutually_exclusive_group(required=required)
    group.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of the message log"
    )
    group.add_argument("--log-folder", help="folder that stands in for a broker")


def log_to_read(parser: ArgumentParser) -> None:
    """Add the log source options. Without --kafka or --log-folder, the source is the `log_records` table."""
    log_to_write(parser, required=False)
    topics(parser)


def topics(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--topics", default=",".join(defaults.SUBSCRIBED_TOPICS), help="topics to read"
    )


def build_message_log(spark: SparkSession, args: Namespace) -> MessageLog:
    if args.kafka:
        return KafkaLog(spark, args.kafka, getattr(args, "max_records", None))
    max_files = getattr(args, "max_files", None)
    if args.log_folder:
        return FolderLog(spark, args.log_folder, max_files=max_files)
    return inputs.open_log_archive(spark, args.data, max_files)


def classifier(parser: ArgumentParser) -> None:
    group = parser.add_argument_group(
        "classifier", f"The service's bearer token is read from {TOKEN_ENV_VAR}."
    )
    group.add_argument(
        "--classifier",
        required=True,
        choices=["service", "recorded", "wordlist", "model"],
    )
    group.add_argument("--service-url", help="base address of the service")
    group.add_argument(
        "--attempts",
        type=int,
        default=defaults.MAX_ATTEMPTS,
        help="attempts per message",
    )
    group.add_argument(
        "--timeout",
        type=float,
        default=defaults.CLASSIFIER_TIMEOUT_S,
        help="seconds per attempt",
    )
    group.add_argument(
        "--tasks",
        type=int,
        help="tasks that call the service at once; all cores if unset",
    )
    group.add_argument(
        "--calls-per-task", type=int, default=8, help="calls in flight in each task"
    )
    group.add_argument("--models", help="folder of saved models")
    group.add_argument("--model-version", type=int, help="the newest if unset")


def build_classifier(
    spark: SparkSession, args: Namespace, turn: int = 1, keep_calls: bool = False
) -> Classifier:
    if args.classifier == "wordlist":
        return inputs.load_wordlist(spark, args.data)
    if args.classifier == "recorded":
        return RecordedReplies(
            read_table(spark, args.data, "classifier_replies"),
            args.attempts,
            turn,
            keep_calls,
        )
    if args.classifier == "model":
        return ModelStore(spark, get_required_option(args, "models")).load(
            args.model_version
        )
    return ServiceClassifier(
        get_required_option(args, "service_url"),
        token=os.environ.get(TOKEN_ENV_VAR),
        max_attempts=args.attempts,
        timeout_s=args.timeout,
        tasks=args.tasks,
        calls_per_task=args.calls_per_task,
    )


def schedule(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("schedule")
    group.add_argument(
        "--checkpoint",
        required=True,
        help="shared folder for this job's progress and state",
    )
    group.add_argument(
        "--interval",
        type=float,
        default=defaults.TRIGGER_INTERVAL_S,
        help="seconds per micro-batch",
    )
    group.add_argument(
        "--once", action="store_true", help="work through what has arrived, then stop"
    )


def pace(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--max-files",
        type=int,
        help="most input files per micro-batch; the others wait",
    )


def horizon(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--horizon",
        type=float,
        help="bound the state by dropping rows this many seconds late",
    )


def build_schedule(args: Namespace) -> Schedule:
    return Schedule(
        args.checkpoint,
        None if args.once else args.interval,
        getattr(args, "horizon", None),
    )


def get_required_option(args: Namespace, name: str):
    """Return the value of a conditionally required option, or exit with a usage error if it is unset."""
    if getattr(args, name) is None:
        args.refuse(f"--{name.replace('_', '-')} is required here")
    return getattr(args, name)
