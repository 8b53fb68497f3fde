"""Queries that classify with the word list and evaluate it as a substitute for the classifier service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from moderato.classifiers.wordlist import ENGLISH_INSULTS, WordList
from moderato.functions.text import digest
from moderato.operators import predictions
from moderato.operators.messages import dedup_by_position
from moderato.operators.routing import attribute_source
from moderato.operators.scaling import repartition_to_cores
from moderato.operators.training import compute_accuracy_by_language
from moderato.plans import inputs
from moderato.schemas import POSITION_COLUMNS
from moderato.sources.message_log import LogArchive
from moderato.sources.tables import read_table
from moderato.streaming.monitors import ToxicityMonitor
from moderato.streaming.replay import Replay


def score_messages_wordlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's token count, hit count and verdict. Scoring is map-side, so texts are never shuffled."""
    scored = inputs.load_wordlist(spark, data_dir).score(
        inputs.read_messages_with_duplicates(spark, data_dir)
    )
    return scored.select(*POSITION_COLUMNS, "tokens", "hits", "verdict").distinct()


def top_toxic_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 terms per source, ranked by the number of messages they flag."""
    with_hits = inputs.load_wordlist(spark, data_dir).with_hits(
        inputs.read_messages_with_duplicates(spark, data_dir)
    )
    return predictions.get_top_terms(
        attribute_source(with_hits, inputs.routes(spark, data_dir))
    )


def wordlist_vs_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate word list verdicts against the service's results, including failed calls."""
    scored = inputs.load_wordlist(spark, data_dir).score(
        inputs.read_messages_with_duplicates(spark, data_dir).where(~col("blank"))
    )
    messages = dedup_by_position(
        scored.select(
            *POSITION_COLUMNS, "blank", "verdict", digest("text").alias("digest")
        )
    )
    results = inputs.load_recorded_replies(spark, data_dir).classify(messages)
    return predictions.compare_with_wordlist(
        attribute_source(results, inputs.routes(spark, data_dir))
    )


def evaluate_wordlist_on_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of a short English word list on long labelled documents, by language."""
    documents = repartition_to_cores(read_table(spark, data_dir, "documents")).fillna(
        {"text": ""}
    )
    scored = WordList.of(spark, ENGLISH_INSULTS).with_hits(documents)
    flagged = scored.withColumn("flagged", size("hit_terms") > 0)
    return compute_accuracy_by_language(flagged, read_table(spark, data_dir, "labels"))


def stream_toxicity_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the log through the streaming monitor that tracks the share of toxic messages per source."""
    replay = Replay(inputs.read_subscribed_records(spark, data_dir))
    monitor = ToxicityMonitor(
        LogArchive(spark, replay.inbox),
        replay.output,
        inputs.load_wordlist(spark, data_dir),
        inputs.routes(spark, data_dir),
    )
    replay.run_to_end(monitor.start)
    return monitor.read()
