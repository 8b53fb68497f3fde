"""Training, saving and using the toxicity model. The judged texts here are made up for the tests."""

import random
from statistics import mean

import pytest
from pyspark.sql.functions import col

from moderato.classifiers.model import ModelStore, ToxicityModel
from moderato.jobs.training import report_held_out_quality, score_examples, train
from moderato.operators.messages import decode_records
from moderato.operators.training import (
    compute_evaluation_metrics,
    sweep_thresholds,
    build_training_examples,
)
from moderato.plans import log, models, wordlist
from moderato.schemas import POSITION_COLUMNS
from moderato.sources.message_log import LogArchive
from moderato.streaming.consumer import Consumer
from moderato.streaming.schedule import Schedule
from tests.support import record, table, values


def make_training_examples_df(spark, annotations: list[tuple]):
    rows = [
        {"text_id": n, "text_raw": text, "is_toxic": label}
        for n, text, label in annotations
    ]
    return build_training_examples(table(spark, "labelled_texts", rows))


def area_under_roc(scored: list[tuple[int, float]]) -> float:
    toxic_scores, non_toxic_scores = (
        [score for label, score in scored if label == target_label]
        for target_label in (1, 0)
    )
    return mean((a > b) + (a == b) / 2 for a in toxic_scores for b in non_toxic_scores)


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(9)

    def generate_text(is_toxic: int) -> str:
        words = rng.choices(["лама", "река", "окно", "поле", "trees", "river"], k=8)
        words += [rng.choice(["брюзга", "брюзгой", "GRUMP", "grumpy"])] * is_toxic
        return " ".join(rng.sample(words, len(words)))

    return make_training_examples_df(
        spark,
        [(n, generate_text(n % 2), n % 2) for n in range(400)]
        + [(401, "?!", 0), (402, " ", 1)],
    )


def test_examples_are_deduplicated_by_text_with_majority_label(spark):
    annotations = [
        (7, "a", 1),
        (5, "a", 0),
        (9, "a", 1),
        (1, "A", -1),
        (2, "A", 0),
        (-10, " ", 1),
    ]
    dropped = [
        (3, "tie", 0),
        (4, "tie", 1),
        (6, "", 1),
        (8, None, 1),
        (11, "unjudged", None),
    ]
    actual = make_training_examples_df(spark, annotations + dropped)
    assert values(actual) == [
        (-10, " ", 1, True),
        (2, "A", 0, False),
        (5, "a", 1, True),
    ]


def test_saved_model_matches_original_scores_and_generalises(spark, examples, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    fitted = ToxicityModel.fit(examples.where("not held_out"))
    assert [store.save(fitted), store.save(fitted)] == store.versions() == [1, 2]
    loaded = store.load()
    assert loaded.version == 2
    assert values(score_examples(loaded, examples)) == values(
        score_examples(fitted, examples)
    )
    assert report_held_out_quality(loaded, examples)["roc_auc"] > 0.99
    with pytest.raises(FileNotFoundError):
        store.load(3)


def test_held_out_labels_do_not_leak_into_training(spark, examples, tmp_path):
    store = ModelStore(spark, str(tmp_path))
    flipped = examples.withColumn(
        "is_toxic", col("is_toxic").bitwiseXOR(col("held_out").cast("int"))
    )
    trained_models = (
        store.load(train(dataset, store)) for dataset in (examples, flipped)
    )
    original_scores, flipped_scores = (
        dict(values(model.score(examples), "text_id", "score"))
        for model in trained_models
    )
    assert original_scores == pytest.approx(flipped_scores, abs=1e-6)


@pytest.mark.parametrize("label", [0, 1])
def test_fit_handles_single_class_dataset(spark, label):
    single_class_examples = make_training_examples_df(
        spark, [(1, "one", label), (2, "two", label)]
    )
    assert values(
        ToxicityModel.fit(single_class_examples).score(single_class_examples), "score"
    ) == [(label,), (label,)]


def test_evaluation_metrics_and_threshold_sweep_on_known_scores(spark):
    rows = [(1, 1.0), (1, 0.5), (1, 0.3), (0, 0.5), (0, 0.15), (0, 0.0)]
    scored = spark.createDataFrame(rows, "is_toxic int, score double")
    metrics = compute_evaluation_metrics(
        scored.withColumn("prediction", (col("score") >= 0.5).cast("int"))
    ).first()
    assert tuple(metrics) == pytest.approx(
        (2, 1, 1, 2, area_under_roc(rows), 2 / 3, 2 / 3)
    )
    assert values(sweep_thresholds(scored), "threshold_pct", "tp", "fp") == [
        (
            threshold_pct,
            *(
                sum(
                    label == target_label and score >= threshold_pct / 100
                    for label, score in rows
                )
                for target_label in (1, 0)
            ),
        )
        for threshold_pct in range(0, 101, 5)
    ]


def test_held_out_performance_on_stored_labels(spark, data_dir):
    held_out = models.train_toxicity_model(spark, data_dir).where("held_out")
    assert area_under_roc(values(held_out, "is_toxic", "score")) >= 0.9
    sweep = models.model_threshold_sweep(spark, data_dir).collect()
    assert max(row.tp / row.positives - row.fp / row.negatives for row in sweep) >= 0.7


def test_model_scores_are_consistent_with_wordlist_on_stored_log(spark, data_dir):
    scored = (
        models.score_messages_with_model(spark, data_dir)
        .join(
            wordlist.score_messages_wordlist(spark, data_dir),
            list(POSITION_COLUMNS),
            "full",
        )
        .join(log.decode_messages(spark, data_dir), list(POSITION_COLUMNS), "full")
    )
    distinct_rows = set(values(scored, "text", "verdict", "outcome", "score"))
    assert len(distinct_rows) == len({text for text, *_ in distinct_rows})
    assert all(
        (verdict == "blank") == (outcome == "blank") == (score is None)
        for _, verdict, outcome, score in distinct_rows
    )
    toxic_mean, non_toxic_mean = (
        mean(row[3] for row in distinct_rows if row[1] == verdict)
        for verdict in ("toxic", "non_toxic")
    )
    assert toxic_mean - non_toxic_mean >= 0.4


def test_messages_are_scored_exactly_once_across_model_switch(spark, data_dir):
    actual = models.stream_score_with_model(spark, data_dir)
    expected = wordlist.score_messages_wordlist(spark, data_dir).where(
        "verdict <> 'blank'"
    )
    assert values(actual, *POSITION_COLUMNS) == values(expected, *POSITION_COLUMNS)
    assert values(actual.select("model_version").distinct()) == [(1,), (2,)]


def test_streaming_scores_match_batch_scores(spark, examples, routing, tmp_path):
    model = ToxicityModel.fit(examples)
    log = LogArchive(spark, str(tmp_path / "log"))
    log.write_messages(
        table(
            spark,
            "log_records",
            [record(1, "река grumpy"), record(2, "окно " * 100 + "брюзга")],
        )
    )
    consumer = Consumer(
        spark, log, model, routing.routes, str(tmp_path / "out"), recent_rows=0
    )
    consumer.start(
        Schedule(str(tmp_path / "checkpoint"), interval_s=None)
    ).awaitTermination()
    batch_scores = model.score(decode_records(log.read_message_log()))
    assert values(consumer.results.read(), "record_offset", "score") == values(
        batch_scores, "record_offset", "score"
    )
