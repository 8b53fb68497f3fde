"""Helpers for loading sources and classifiers from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from moderato.classifiers.recorded import RecordedReplies
from moderato.classifiers.wordlist import WordList
from moderato.operators.messages import decode_records
from moderato.operators.routing import Routing
from moderato.operators.scaling import repartition_to_cores
from moderato.sources.message_log import LogArchive
from moderato.sources.tables import read_table, table_path


def open_log_archive(
    spark: SparkSession, data_dir: str, max_files: int | None = None
) -> LogArchive:
    return LogArchive(spark, table_path(data_dir, "log_records"), max_files)


def read_subscribed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return open_log_archive(spark, data_dir).read_message_log()


def read_messages_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_records(
        repartition_to_cores(read_subscribed_records(spark, data_dir))
    )


def routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "source_routes")


def load_routing(spark: SparkSession, data_dir: str) -> Routing:
    return Routing(
        routes(spark, data_dir), read_table(spark, data_dir, "broker_topics")
    )


def load_recorded_replies(
    spark: SparkSession, data_dir: str, turn: int = 1
) -> RecordedReplies:
    return RecordedReplies(read_table(spark, data_dir, "classifier_replies"), turn=turn)


def load_wordlist(spark: SparkSession, data_dir: str) -> WordList:
    return WordList(read_table(spark, data_dir, "toxic_terms"))
