"""Unit tests for the alert computation, with one small case per rule."""

import math
import random
from collections import defaultdict
from dataclasses import replace
from decimal import Decimal

import pytest

from fleetpulse.config import CPU_MEM, NET_DISK, AlertJob, SlidingWindow
from fleetpulse.operators.alert_reports import simulate_paging
from fleetpulse.operators.alerts import alert_windows
from fleetpulse.operators.totals import (
    aggregate_by_pane,
    aggregate_by_window,
    merge_panes_into_windows,
)
from tests.building import timestamp_at, make_readings
from tests.comparison import assert_same_rows

TUMBLING_JOB = replace(CPU_MEM, window=SlidingWindow(30, 30))


def run(
    spark, job: AlertJob, first_rows: list, second_rows: list | None = None, **options
):
    """Run the alert job on rows of (server, seconds after 21:00:00, value)."""
    signal_rows = zip(
        job.signals.values(),
        (first_rows, first_rows if second_rows is None else second_rows),
    )
    readings = (
        make_readings(spark, signal.metric, rows) for signal, rows in signal_rows
    )
    return alert_windows(*readings, job, **options).drop("window_end")


def test_duplicates_fan_out_in_join_unless_deduplicated(spark):
    cpu = [("a", 0, 10.0), ("a", 0, 10.0), ("a", 5, 80.0)]
    mem = [("a", 0, 20.0), ("a", 0, 50.0), ("a", 5, 60.0)]
    assert_same_rows(
        run(spark, TUMBLING_JOB, cpu, mem),
        [("a", timestamp_at("21:00:00"), 24.0, 40.0, "")],
    )
    deduplicated_df = run(spark, TUMBLING_JOB, cpu, mem, deduplicate=True)
    assert_same_rows(
        deduplicated_df, [("a", timestamp_at("21:00:00"), 33.33, 43.33, "")]
    )


def test_readings_join_on_exact_server_and_timestamp(spark):
    cpu = [("a", 0, 10.0), ("a", 1.000001, 99.0), ("a ", 2, 99.0), ("A", 2, 99.0)]
    mem = [("a", 0, 20.0), ("a", 1, 99.0), ("a", 2, 99.0)]
    assert_same_rows(
        run(spark, TUMBLING_JOB, cpu, mem),
        [("a", timestamp_at("21:00:00"), 10.0, 20.0, "")],
    )


def test_missing_values_are_joined_but_not_averaged(spark):
    cpu = [("a", 0, None), ("a", 1, math.nan), ("a", 2, math.inf)]
    mem = [("a", 0, 90.0), ("a", 1, 91.0), ("a", 2, 95.0)]
    assert_same_rows(
        run(spark, TUMBLING_JOB, cpu, mem),
        [("a", timestamp_at("21:00:00"), None, 92.0, "")],
    )


@pytest.mark.parametrize("rounded, label", [(True, ""), (False, "Possible DDoS")])
def test_thresholds_apply_to_rounded_or_raw_value(spark, rounded, label):
    job = replace(NET_DISK, window=SlidingWindow(30, 30), compare_rounded=rounded)
    alerts_df = run(spark, job, [("a", 0, 4672.744)], [("a", 0, 1.005)])
    assert_same_rows(
        alerts_df,
        [("a", timestamp_at("21:00:00"), Decimal("4672.74"), Decimal("1.01"), label)],
    )


def test_drops_windows_before_earliest_joined_sample_and_keeps_trailing_windows(spark):
    matched_rows = [("a", 3, 1.0), ("a", 12, 3.0), ("b", 45, 5.0)]
    alerts_df = run(spark, CPU_MEM, [("c", -60, 1.0), *matched_rows], matched_rows)
    window_starts = [("a", 10), ("b", 20), ("b", 30), ("b", 40)]
    expected = [
        (server, timestamp_at("21:00:00", seconds)) for server, seconds in window_starts
    ]
    assert_same_rows(alerts_df.select("server_id", "window_start"), expected)


def test_clock_time_first_window_also_drops_windows_after_midnight(spark):
    midnight = 3 * 3600
    alerts_df = run(
        spark, NET_DISK, [("a", midnight - 5, 1.0), ("a", midnight + 5, 1.0)]
    )
    window_starts = [
        (timestamp_at(clock_time),)
        for clock_time in ("23:59:30", "23:59:40", "23:59:50")
    ]
    assert_same_rows(alerts_df.select("window_start"), window_starts)


@pytest.mark.parametrize("size, slide", [(30, 10), (45, 20), (60, 60), (7, 3)])
def test_pane_and_direct_window_aggregation_match_brute_force(spark, size, slide):
    rng = random.Random(size)
    window = SlidingWindow(size, slide)
    rows = [
        (rng.choice("ab"), rng.randrange(800) / 4, rng.random()) for _ in range(120)
    ]
    sums = defaultdict(float)
    for server, second, value in rows:
        for start in range(-120, 200, slide):
            if start <= second < start + size:
                sums[server, timestamp_at("21:00:00", start)] += value
    expected = [(*key, total) for key, total in sums.items()]

    readings_df = make_readings(spark, "value_sum", rows)
    merged_panes_df = merge_panes_into_windows(
        aggregate_by_pane(readings_df, window), window
    )
    assert_same_rows(merged_panes_df, expected)
    assert_same_rows(
        aggregate_by_window(readings_df, window).select(*merged_panes_df.columns),
        expected,
    )


def test_paging_ignores_transient_alert_and_pages_once_for_flapping_alert(spark):
    flapping_rows = [
        ("flaps", 30 * step, 20.0 if step % 2 else 99.0) for step in range(8)
    ]
    readings_df = make_readings(spark, "cpu_pct", [("blip", 0, 99.0), *flapping_rows])
    alerts_df = alert_windows(
        readings_df, readings_df.withColumnRenamed("cpu_pct", "mem_pct"), TUMBLING_JOB
    )
    expected = [
        (
            "flaps",
            timestamp_at("21:00:00"),
            timestamp_at("21:01:30"),
            timestamp_at("21:04:30"),
            4,
        )
    ]
    assert_same_rows(
        simulate_paging(alerts_df, min_windows=2, quiet_seconds=60), expected
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: SlidingWindow(10, 30),
        lambda: SlidingWindow(30, 0),
        lambda: replace(CPU_MEM, statistic="median"),
        lambda: replace(CPU_MEM, first_window="9:00"),
    ],
)
def test_invalid_config_is_rejected(make):
    with pytest.raises(ValueError):
        make()
