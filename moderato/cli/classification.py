"""Commands that classify the message log."""

from argparse import Namespace
from datetime import datetime

from pyspark.sql import SparkSession

from moderato import defaults
from moderato.classifiers.model import ModelStore
from moderato.cli import options
from moderato.jobs import classification, training
from moderato.jobs.maintenance import compact_and_expire
from moderato.operators.training import build_training_examples
from moderato.plans import inputs
from moderato.sinks.versioned import VersionedTable
from moderato.sources.folder_log import FolderLog
from moderato.sources.tables import read_table
from moderato.streaming.consumer import Consumer


def add_commands(subparsers) -> None:
    reader_options = (options.data, options.output, options.log_to_read)
    stream_options = (options.schedule, options.pace, options.horizon)
    parser = options.add_command(
        subparsers, consume, *reader_options, options.classifier, *stream_options
    )
    parser.add_argument(
        "--max-records", type=int, help="most records per micro-batch from Kafka"
    )
    parser.add_argument(
        "--recent-rows",
        type=int,
        default=defaults.RECENT_ROWS,
        help="size of the recent snapshot",
    )
    parser.add_argument(
        "--export-folder", help="folder in which to publish the snapshot as recent.json"
    )
    for handler in (backfill, redrive, classify_with_cache):
        options.add_command(subparsers, handler, *reader_options, options.classifier)
    options.add_command(subparsers, quarantine, *reader_options)
    parser = options.add_command(subparsers, maintain_log, options.data)
    parser.add_argument(
        "--log-folder", required=True, help="the folder log to maintain"
    )
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        help="ISO time to count back from; now if unset",
    )
    parser = options.add_command(subparsers, train, options.data)
    parser.add_argument("--models", required=True, help="folder of saved models")
    parser.add_argument(
        "--all-examples",
        action="store_true",
        help="hold no texts out, and report no quality",
    )


def consume(spark: SparkSession, args: Namespace) -> None:
    """Continuously classify new messages, storing all results and calls, the latest predictions and the call panels."""
    consumer = Consumer(
        spark,
        options.build_message_log(spark, args),
        options.build_classifier(spark, args, keep_calls=True),
        inputs.routes(spark, args.data),
        args.output,
        args.topics,
        args.recent_rows,
        args.export_folder,
    )
    consumer.start(options.build_schedule(args)).awaitTermination()


def backfill(spark: SparkSession, args: Namespace) -> None:
    """Classify all retained messages, replacing the results of an earlier run."""
    log = options.build_message_log(spark, args)
    classifier = options.build_classifier(spark, args)
    classification.backfill(
        log, classifier, classification.results_table(spark, args.output), args.topics
    )


def redrive(spark: SparkSession, args: Namespace) -> None:
    """Retry the messages that failed during a backfill."""
    log = options.build_message_log(spark, args)
    classifier = options.build_classifier(spark, args, turn=2)
    classification.redrive(
        log, classifier, classification.results_table(spark, args.output), args.topics
    )


def classify_with_cache(spark: SparkSession, args: Namespace) -> None:
    """Classify all retained messages, skipping classifier calls for texts that have a cached response."""
    log = options.build_message_log(spark, args)
    classifier = options.build_classifier(spark, args)
    cache = classification.response_cache_table(spark, f"{args.output}/answers")
    surplus_table = VersionedTable(spark, f"{args.output}/surplus")
    results = classification.classify_with_cache(
        log, classifier, cache, args.topics, surplus_table
    )
    classification.results_table(spark, f"{args.output}/results").replace(results)


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Quarantine records that contain no classifiable message, along with the rejection reason."""
    classification.quarantine(
        options.build_message_log(spark, args),
        VersionedTable(spark, args.output),
        args.topics,
    )


def maintain_log(spark: SparkSession, args: Namespace) -> None:
    """Compact a folder log, drop expired records and print the directories that are safe to delete."""
    log = FolderLog(spark, args.log_folder)
    topics = read_table(spark, args.data, "broker_topics")
    for path in compact_and_expire(log, topics, args.as_of):
        print(path)


def train(spark: SparkSession, args: Namespace) -> None:
    """Train a model on the moderators' labels, and save it as the next version."""
    examples = build_training_examples(read_table(spark, args.data, "labelled_texts"))
    store = ModelStore(spark, args.models)
    version = training.train(examples, store, hold_out=not args.all_examples)
    if not args.all_examples:
        training.report_held_out_quality(store.load(version), examples)
    print(f"saved model version {version}")
