"""Tests for the physical plan properties that queries need in order to scale to large inputs."""

import re

import pytest

from moderato.jobs.classification import classify_messages
from moderato.operators import comments, predictions, series
from moderato.operators.messages import decode_records
from moderato.plans import (
    classification,
    history,
    inputs,
    log,
    request_log,
    samples,
    senders,
    wordlist,
)
from moderato.sources.tables import read_table
from tests.support import record, table


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query) -> str:
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def newest_results(spark, data_dir):
    """Return the latest results without their texts, as in `classification.recent_predictions` before the text lookup."""
    results = classify_messages(
        inputs.open_log_archive(spark, data_dir),
        inputs.load_recorded_replies(spark, data_dir),
    )
    return predictions.get_recent_predictions(results.drop("text"))


def shuffled_columns(plan: str) -> set[str]:
    """Return the input column names of all hash-partitioned exchanges in the plan."""
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning", plan
    )
    return set(re.findall(r"(\w+)#\d+", " ".join(exchange_inputs)))


@pytest.mark.parametrize(
    "query",
    [
        senders.cross_source_duplicates,
        senders.route_messages,
        log.log_offset_gaps,
        classification.classifier_outages,
        classification.recent_predictions_panel,
        wordlist.wordlist_vs_service,
        history.model_agreement,
        request_log.latency_band_episodes,
        samples.sampled_latency_quantiles,
        samples.scrape_health,
    ],
)
def test_plan_has_no_python_udfs_and_only_equi_joins(plan_of, query):
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan_of(query))


def test_scan_prunes_topics_and_columns_and_payloads_are_parsed_once(plan_of):
    plan = plan_of(log.decode_messages)
    assert "In(topic, [internet-sources,s3-source])" in plan
    assert "headers" not in plan and "record_key" not in plan
    assert plan.count("regexp_extract(") == 1


def test_time_range_filters_are_pushed_down(plan_of):
    assert "GreaterThanOrEqual(ts," in plan_of(request_log.status_breakdown)
    assert "GreaterThan(ts," in plan_of(samples.select_series)


@pytest.mark.parametrize(
    "query",
    [
        classification.batch_summary,
        newest_results,
        wordlist.score_messages_wordlist,
        wordlist.top_toxic_terms,
        wordlist.wordlist_vs_service,
        history.model_accuracy_on_labels,
    ],
)
def test_text_columns_are_not_shuffled(plan_of, query):
    plan = plan_of(query)
    columns = shuffled_columns(plan)
    assert columns and not columns & {"text", "text_raw", "reply_body"}
    assert "first(text#" not in plan


def test_top_n_limit_is_applied_map_side(plan_of):
    assert "TakeOrderedAndProject" in plan_of(newest_results)
    assert re.search(r"row_number\(\), 50, Partial", plan_of(history.recent_by_source))


@pytest.mark.parametrize(
    "query", [classification.recent_predictions, log.approx_frequent_texts]
)
def test_selected_texts_are_looked_up_by_offset(plan_of, query):
    plan = plan_of(query)
    assert plan.count("log_records.parquet") == 1 and "In(record_offset, [" in plan


def test_micro_batch_scans_only_replies_in_its_offset_range(spark, plan_of):
    messages = decode_records(
        table(spark, "log_records", [record(70, "a"), record(90, "b")])
    )
    plan = plan_of(
        lambda *args: inputs.load_recorded_replies(*args).classify_part(messages)
    )
    assert (
        "GreaterThanOrEqual(record_offset,70)" in plan
        and "LessThanOrEqual(record_offset,90)" in plan
    )


def test_pages_and_samples_are_scanned_once(plan_of):
    pages_plan = plan_of(
        lambda *args: comments.dedup_texts(
            comments.parse_polls_and_comments(read_table(*args, "feed_pages"))
        )
    )
    assert (
        pages_plan.count("ReadSchema")
        == pages_plan.count("get_json_object(")
        == pages_plan.count("hashpartitioning(digest")
        == 1
    )
    assert (
        plan_of(
            lambda *args: series.summarize_scrapes(read_table(*args, "metric_samples"))
        ).count("ReadSchema")
        == 1
    )
    assert "metric_samples" not in plan_of(samples.scrape_health)
