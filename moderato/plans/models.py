"""Train a model on moderator labels and use it in place of the classifier service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from moderato.classifiers.model import ModelStore, ToxicityModel
from moderato.functions import labels
from moderato.functions.text import preview
from moderato.jobs.classification import backfill, results_table
from moderato.jobs.training import report_held_out_quality, score_examples, train
from moderato.operators.training import sweep_thresholds, build_training_examples
from moderato.plans import inputs
from moderato.schemas import POSITION_COLUMNS
from moderato.scratch import materialize, scratch_folder
from moderato.sources.message_log import LogArchive
from moderato.sources.tables import read_table
from moderato.streaming.consumer import Consumer
from moderato.streaming.replay import Replay


def train_toxicity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on 80% of the labelled texts, save and reload the model, and score all examples."""
    examples_df = _materialize_examples(spark, data_dir)
    store = _create_model_store(spark)
    model = store.load(train(examples_df, store))
    report_held_out_quality(model, examples_df)
    return score_examples(model, examples_df).select(
        "text_id", "is_toxic", "held_out", "score", "prediction"
    )


def model_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute held-out precision and recall at each decision threshold so moderators can choose one."""
    examples_df = _materialize_examples(spark, data_dir)
    model = ToxicityModel.fit(examples_df.where(~col("held_out")))
    return sweep_thresholds(model.score(examples_df.where("held_out")))


def score_messages_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on all labelled texts and classify the entire log with the saved model."""
    store = _create_model_store(spark)
    table = results_table(spark, scratch_folder(spark, "results"))
    version = train(_materialize_examples(spark, data_dir), store, hold_out=False)
    results_df = backfill(
        inputs.open_log_archive(spark, data_dir), store.load(version), table
    )
    return results_df.select(*POSITION_COLUMNS, "outcome", "score", "prediction_label")


def stream_score_with_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the consumer with one model, then restart it with a retrained one. Each message is scored exactly once."""
    examples_df = _materialize_examples(spark, data_dir)
    store = _create_model_store(spark)
    replay = Replay(inputs.read_subscribed_records(spark, data_dir))
    routes_df = inputs.routes(spark, data_dir)

    def create_consumer(version: int) -> Consumer:
        log = LogArchive(spark, replay.inbox)
        return Consumer(
            spark, log, store.load(version), routes_df, replay.output, recent_rows=0
        )

    replay.run_next(create_consumer(train(examples_df, store)).start)
    consumer = create_consumer(train(examples_df, store, hold_out=False))
    replay.run_to_end(consumer.start)
    scored_df = consumer.results.read().where(labels.succeeded())
    return scored_df.select(
        *POSITION_COLUMNS,
        preview("text").alias("text"),
        "model_version",
        "score",
        "prediction_label"
    )


def _materialize_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        build_training_examples(read_table(spark, data_dir, "labelled_texts")),
        "examples",
    )


def _create_model_store(spark: SparkSession) -> ModelStore:
    return ModelStore(spark, scratch_folder(spark, "models"))
