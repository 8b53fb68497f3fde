"""Tests that compare approximate query results with exact counts."""

import random
from collections import Counter, defaultdict

from moderato.operators import log_health, request_panels
from moderato.operators.messages import decode_records
from moderato.plans import log, senders
from tests.support import timestamp_at, record, request, table, values


def make_messages_with_duplicates(spark, rows):
    noise_rows = [record(-1), record(-2, record_value=None), *rows[:1] * 3000]
    return decode_records(table(spark, "log_records", rows + noise_rows))


def test_hourly_and_overall_distinct_estimates_are_within_five_percent(spark, routing):
    rng = random.Random(6)
    texts = ["", " ", *(str(rng.randint(0, 20_000)) for _ in range(40_000))]
    hours = [0, 0, *(rng.randint(1, 2) for _ in texts[2:])]
    rows = [
        record(n, text, record_ts=timestamp_at(3600 * hour))
        for n, (text, hour) in enumerate(zip(texts, hours))
    ]
    texts_by_hour = defaultdict(list, {None: texts})
    for text, hour in zip(texts, hours):
        texts_by_hour[timestamp_at(3600 * hour)].append(text)

    sketches = log_health.build_hourly_text_sketches(
        make_messages_with_duplicates(spark, rows), routing.routes
    )
    actual = values(
        log_health.estimate_distinct_texts(sketches),
        "hour_start",
        "messages",
        "distinct_texts",
    )
    assert len(actual) == len(texts_by_hour)
    for hour_start, message_count, estimate in actual:
        distinct_count = len(set(texts_by_hour[hour_start]))
        assert (
            message_count == len(texts_by_hour[hour_start])
            and abs(estimate - distinct_count) <= 0.05 * distinct_count
        )


def assert_finds_frequent_texts(actual: list[tuple], texts: list[str]) -> None:
    exact_counts, total = Counter(texts), len(texts)
    estimates = {text: estimate for text, estimate, _ in actual}
    assert len(estimates) == len(actual) and {row[2] for row in actual} == {total}
    assert {
        text for text, count in exact_counts.items() if count >= total / 1000
    } <= set(estimates)
    for text, estimate in estimates.items():
        assert (
            exact_counts[text] >= total / 2000
            and abs(estimate - exact_counts[text]) <= total / 2000
        )


def test_finds_frequent_texts_when_cardinality_exceeds_sketch_capacity(spark):
    texts = (
        ["flood"] * 30_000
        + [""] * 100
        + [f"held by {n}" for n in range(40, 120) for _ in range(n)]
    )
    texts += [f"once {n}" for n in range(100_000 - len(texts))]
    random.Random(7).shuffle(texts)
    messages = make_messages_with_duplicates(
        spark, [record(n, text) for n, text in enumerate(texts)]
    )
    assert_finds_frequent_texts(values(log_health.find_frequent_texts(messages)), texts)


def test_all_texts_in_small_log_are_frequent(spark):
    texts = [str(n) for n in range(1000)]
    messages = make_messages_with_duplicates(
        spark, [record(n, text) for n, text in enumerate(texts)]
    )
    assert_finds_frequent_texts(values(log_health.find_frequent_texts(messages)), texts)


def test_latency_percentiles_are_observed_values_within_rank_tolerance(spark):
    rng = random.Random(8)
    durations = {
        str(n): [int(rng.lognormvariate(8, 2)) for _ in range(n)]
        for n in (1, 2, 3, 20, 101, 60_000)
    }
    observations = [
        (name, duration)
        for name, group in durations.items()
        for duration in [*group, None, -5]
    ]
    rows = [
        request(n, 0, instance_name=name, duration_us=duration)
        for n, (name, duration) in enumerate(observations)
    ]
    actual = values(
        request_panels.estimate_latency_percentiles(
            table(spark, "request_log", rows + rows[:500])
        )
    )
    assert len(actual) == len(durations)
    for name, _, count, *estimates, max_duration in actual:
        group = durations[name]
        assert (count, max_duration) == (len(group), max(group))
        for quantile, estimate in zip((0.5, 0.95, 0.99), estimates):
            assert estimate in group
            assert (
                sum(duration < estimate for duration in group)
                <= (quantile + 0.005) * count
            )
            assert (
                sum(duration <= estimate for duration in group)
                >= (quantile - 0.005) * count
            )


def test_estimates_on_stored_log_are_within_tolerance(spark, data_dir):
    messages = values(log.decode_messages(spark, data_dir), "source_name", "text")
    assert_finds_frequent_texts(
        values(log.approx_frequent_texts(spark, data_dir)),
        [text for _, text in messages],
    )
    overall = log.approx_distinct_texts(spark, data_dir).where("hour_start is null")
    exact_counts = Counter(source_name for source_name, _ in set(messages))
    estimates = dict(values(overall, "source_name", "distinct_texts"))
    assert all(
        abs(estimates[source_name] - count) <= 0.05 * count
        for source_name, count in exact_counts.items()
    )


def test_bloom_filter_dedup_drops_at_most_one_percent_of_distinct_texts(
    spark, data_dir
):
    cleaned = set(
        values(senders.clean_comments(spark, data_dir), "text", "feed", "poll_id")
    )
    deduplicated = values(senders.approx_comment_dedup(spark, data_dir))
    assert set(deduplicated) <= cleaned
    assert (
        len(deduplicated)
        == len({row[0] for row in deduplicated})
        >= 0.99 * len({row[0] for row in cleaned})
    )
