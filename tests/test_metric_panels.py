"""Example-based tests for metric panels computed from the request log and from scraped counters."""

import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import col, lit

from moderato import defaults
from moderato.jobs.metrics import Dashboard, MinuteRollup
from moderato.operators import request_panels, series
from moderato.operators.dashboard import build_dashboard_panels
from moderato.operators.request_panels import (
    Histogram,
    LatencyPanel,
    RatePanel,
    StatusPanel,
)
from tests.support import timestamp_at, assert_same_rows, request, sample, table, values


def make_request_log_df(spark, rows):
    return table(spark, "request_log", rows)


def make_counter_deltas_df(spark, rows):
    return series.compute_counter_deltas(table(spark, "metric_samples", rows))


def buckets(instance_name: str, counts: dict[float, float]) -> list[dict]:
    """Build histogram bucket samples that increase from zero to the given cumulative counts in one step."""
    labels = {"metric": defaults.DURATION_BUCKET_METRIC, "instance_name": instance_name}
    return [
        sample(offset_s, value, le=le, **labels)
        for le, count in counts.items()
        for offset_s, value in [(0, 0), (15, count)]
    ]


def test_request_on_tick_boundary_is_counted_from_next_tick(spark):
    rates = RatePanel().compute(
        make_request_log_df(
            spark, [request(1, 15), request(1, 15), request(2, 15, handler="/health")]
        )
    )
    assert values(rates, "tick", "requests") == [
        (timestamp_at(seconds), 1) for seconds in (30, 45, 60, 75)
    ]


def test_quantiles_are_interpolated_within_their_bucket(spark):
    durations = (
        [100_000] * 40 + [500_000] * 40 + [700_000] * 18 + [9_000_000] * 2 + [None, -1]
    )
    log = make_request_log_df(
        spark,
        [request(n, 0, duration_us=duration) for n, duration in enumerate(durations)],
    )
    panel = LatencyPanel(range_s=15, histogram=Histogram([0.1, 0.5, 1])).compute(log)
    actual = values(panel, "requests", "p50_s", "p95_s", "p99_s", "bucket_counts")
    assert_same_rows(actual, [(100, 0.2, 0.5 + 0.5 * 15 / 18, 1.0, "40,40,18,2")])


def test_green_or_empty_tick_ends_latency_episode(spark):
    durations = {0: 500_000, 15: 1_000_000, 30: 499_999, 45: 999_999, 75: 2_000_000}
    panel = LatencyPanel(range_s=15)
    log = make_request_log_df(
        spark,
        [
            request(offset_s, offset_s, duration_us=duration, status=None)
            for offset_s, duration in durations.items()
        ],
    )
    assert values(
        panel.episodes(panel.compute(log)),
        "first_tick",
        "last_tick",
        "ticks",
        "red_ticks",
    ) == [
        (timestamp_at(15), timestamp_at(30), 2, 1),
        (timestamp_at(60), timestamp_at(60), 1, 0),
        (timestamp_at(90), timestamp_at(90), 1, 1),
    ]


def test_status_shares_at_single_tick_match_full_panel(spark):
    rows = [
        request(1, 14.9),
        request(2, 15),
        request(3, 99, status=None),
        request(4, 3614),
        request(5, 3615),
    ]
    log = make_request_log_df(spark, rows)
    columns = ("status", "requests", "share")
    expected = [(None, 1, 1 / 3), ("200", 2, 2 / 3)]
    assert values(StatusPanel().at_tick(log, timestamp_at(3615)), *columns) == expected
    assert (
        values(
            StatusPanel().compute(log).where(col("tick") == timestamp_at(3615)),
            *columns,
        )
        == expected
    )


def test_invalid_parameters_raise(spark):
    with pytest.raises(ValueError, match="multiple of the step"):
        RatePanel(range_s=50).compute(make_request_log_df(spark, []))
    with pytest.raises(ValueError, match="ascending"):
        Histogram([1, 0.5])


def test_panels_from_aggregated_samples_match_request_log_panels(spark):
    rng = random.Random(5)
    rows = [
        request(
            n,
            rng.randint(0, 2000),
            status=rng.choice(["200", None]),
            duration_us=rng.randint(0, 6**9),
        )
        for n in range(300)
    ]
    log = make_request_log_df(spark, rows)
    samples = request_panels.metric_samples(log).withColumns(
        {"ts": col("tick"), "instance_name": lit("all")}
    )
    deltas = series.compute_counter_deltas(samples)

    rates = series.compute_counter_increase(
        deltas.where(series.is_request_counter()), defaults.RATE_RANGE_S
    )
    columns = ("status", "tick", "per_second")
    assert_same_rows(
        values(rates, *columns), values(RatePanel().compute(log), *columns)
    )
    quantiles = series.compute_latency_quantiles(
        series.bucket_counts(deltas.where(series.is_duration_bucket()))
    )
    columns = ("status", "tick", "requests", "p50_s", "p95_s", "p99_s")
    assert_same_rows(
        values(quantiles, *columns), values(LatencyPanel().compute(log), *columns)
    )


def test_counter_deltas_handle_resets_gaps_and_invalid_samples(spark):
    points = [
        (0, 90),
        (15, 100),
        (20, None),
        (25, math.nan),
        (26, math.inf),
        (30, 110),
        (45, 5),
        (90_000, 15),
    ]
    deltas = make_counter_deltas_df(
        spark, [sample(*point) for point in points * 2] + [sample(0, 1, status="alone")]
    )
    assert values(deltas, "ts", "delta", "is_reset") == [
        (timestamp_at(15), 10, False),
        (timestamp_at(30), 10, False),
        (timestamp_at(45), 5, True),
        (timestamp_at(90_000), 10, False),
    ]


def test_sampled_quantiles_require_requests_and_both_finite_and_inf_buckets(spark):
    rows = [
        *buckets("falling", {1.0: 8, 2.0: 3, 4.0: 10, math.inf: 10}),
        *buckets("idle", {1.0: 0, math.inf: 0}),
        *buckets("no finite", {math.inf: 4}),
        *buckets("no infinite", {1.0: 4}),
        *buckets("slow", {1.0: 0, 2.0: 1, math.inf: 4}),
    ]
    quantiles = series.compute_latency_quantiles(
        series.bucket_counts(make_counter_deltas_df(spark, rows), range_s=15)
    )
    assert values(quantiles, "instance_name", "requests", "p50_s", "p95_s") == [
        ("falling", 10, 0.625, 3.5),
        ("idle", 0, None, None),
        ("no finite", 4, None, None),
        ("no infinite", None, None, None),
        ("slow", 4, 2.0, 2.0),
    ]


def test_select_series_excludes_range_start(spark):
    rows = [
        sample(0, 1),
        sample(30, math.inf),
        sample(60, 3),
        sample(61, 4),
        sample(30, 5, status="500"),
    ]
    selected = series.select_series(
        table(spark, "metric_samples", rows),
        defaults.REQUESTS_METRIC,
        {"status": None},
        timestamp_at(60),
        range_s=60,
    )
    assert values(selected, "ts", "sample_value") == [
        (timestamp_at(30), None),
        (timestamp_at(60), 3),
    ]


def test_dashboard_supports_arbitrary_as_of_timestamp(spark):
    rows = [
        *(
            sample(*point, status="live")
            for point in [(-90_000, 1), (7190, 5), (7300, 99)]
        ),
        *(
            sample(*point, status="vanished")
            for point in [(3500, 0), (3570, 1), (3600, 3)]
        ),
        *(sample(*point, status="long gone") for point in [(0, 0), (15, 1)]),
    ]
    panels = build_dashboard_panels(
        table(spark, "metric_samples", rows), as_of=timestamp_at(7200), range_s=60
    )
    assert values(panels, "panel", "status", "shown_at", "panel_value") == [
        ("rate", "live", timestamp_at(7200), 4 / 60),
        ("status", "live", timestamp_at(7200), 4),
        ("status", "vanished", timestamp_at(7185), 2),
        ("total", "live", timestamp_at(7190), 5),
    ]


def test_incremental_refresh_skips_old_samples_and_retains_inactive_series(
    spark, tmp_path, capsys
):
    def materialize_samples(name: str, rows: list[dict]):
        table(spark, "metric_samples", rows).write.parquet(str(tmp_path / name))
        return spark.read.parquet(str(tmp_path / name))

    old = [sample(0, 7, status="silent"), sample(86_400, 1)]
    new = [sample(86_500, 10, status="silent")]
    Dashboard(spark, str(tmp_path / "out")).refresh(materialize_samples("first", old))
    dashboard = Dashboard(spark, str(tmp_path / "out"))
    recent_samples = materialize_samples("second", old[1:] + new)
    dashboard.since_baseline(recent_samples).explain("formatted")
    assert "GreaterThan(ts," in capsys.readouterr().out
    assert values(dashboard.refresh(recent_samples)) == values(
        build_dashboard_panels(table(spark, "metric_samples", old + new))
    )
    assert values(
        dashboard.snapshot.read().where("panel = 'status'"), "status", "panel_value"
    ) == [("silent", 3)]
    assert values(
        dashboard.refresh(materialize_samples("third", old), as_of=timestamp_at(15)),
        "panel",
        "panel_value",
    ) == [("total", 7)]


def test_rollup_commits_each_backlog_load_and_defers_current_hour(
    spark, tmp_path, monkeypatch
):
    commits = []
    monkeypatch.setattr(
        "moderato.jobs.metrics.add_to_totals",
        lambda *_, note, **__: commits.append(note),
    )
    current_request = request(
        99, 0, logged_at=datetime.now(timezone.utc) + timedelta(minutes=1)
    )
    MinuteRollup(spark, str(tmp_path)).merge(
        make_request_log_df(
            spark, [current_request, *(request(n, 3600 * n) for n in range(25))]
        )
    )
    assert commits == [
        {
            "merged_loads": [
                [timestamp_at(0).timestamp(), timestamp_at(3600 * n).timestamp()]
            ]
        }
        for n in range(1, 26)
    ]


def test_rollup_merges_out_of_order_loads_exactly_once(spark, tmp_path):
    first_load = [request(1, 0), request(1, 0), request(2, 70, duration_us=None)]
    second_load = [request(3, 5, logged_at=timestamp_at(3600))]
    third_load = [request(4, 9, logged_at=timestamp_at(7300), duration_us=-1)]
    for batch in (
        first_load + third_load,
        second_load + third_load,
        first_load + second_load,
    ):
        rollup = MinuteRollup(spark, str(tmp_path))
        rollup.merge(make_request_log_df(spark, batch))
    assert values(
        rollup.table.read(),
        "minute_start",
        "requests",
        "timed",
        "total_us",
        "loads",
        "last_load",
    ) == [
        (timestamp_at(0), 3, 2, 2000, 3, timestamp_at(7200)),
        (timestamp_at(60), 1, 0, 0, 1, timestamp_at(0)),
    ]
    assert rollup.merged_loads() == [
        [timestamp_at(0).timestamp(), timestamp_at(10_800).timestamp()]
    ]


def test_rollup_defers_incomplete_load(spark, tmp_path):
    rollup = MinuteRollup(spark, str(tmp_path))
    initial_rows = [request(1, 0), request(2, 3600)]
    rollup.merge(
        make_request_log_df(spark, initial_rows), complete_until=timestamp_at(3630)
    )
    rollup.merge(
        make_request_log_df(spark, [*initial_rows, request(3, 3650)]),
        complete_until=timestamp_at(7200),
    )
    assert values(rollup.table.read(), "minute_start", "requests") == [
        (timestamp_at(0), 1),
        (timestamp_at(3600), 2),
    ]
