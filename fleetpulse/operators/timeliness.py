"""Track when alerts could first be raised by arrival time, and how later messages changed them."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, max_by, min_by

from fleetpulse.config import AlertJob, SlidingWindow
from fleetpulse.functions.clock import floor_time, seconds_between, shift_time
from fleetpulse.operators.alerts import with_labels
from fleetpulse.operators.pairing import (
    compute_incremental_pair_aggregates,
    aggregate_by_sample_key,
    assign_sides_by_topic,
)
from fleetpulse.operators.readings import BLOCK_SECONDS
from fleetpulse.operators.skew import SkewProfile, measure_crowding
from fleetpulse.operators.totals import (
    compute_running_aggregates,
    split_hot_keys,
    time_window,
)


def alert_history(readings: DataFrame, job: AlertJob) -> DataFrame:
    """Return one row per server and window that had an alert at any point as messages arrived.

    The log is not replayed. Running aggregates per sample key give the pairs each arrival adds, and
    running aggregates of those pairs give each window's label before and after that arrival.

    Readings of a non-skewed server are shuffled once, and all steps then run in the same task.
    Only hot servers are repartitioned for each step.
    """
    num_partitions, is_hot_key = measure_crowding(readings, "server_id")
    # Each pair is replicated once per overlapping window, so scale the partition count to match.
    skew_profile = SkewProfile(
        num_partitions * math.ceil(job.window.size / job.window.slide), is_hot_key
    )
    sides = assign_sides_by_topic(readings, job, "broker_ts")
    normal_df, hot_df = split_hot_keys(sides, ["server_id"], "broker_ts", skew_profile)
    block = floor_time("broker_ts", BLOCK_SECONDS)
    return _history(normal_df, job, None, "salt").unionByName(
        _history(hot_df, job, block)
    )


def _history(
    sides: DataFrame, job: AlertJob, block: Column | None, *extra_keys: str
) -> DataFrame:
    """Build the history of one ``split_hot_keys`` output, adding ``extra_keys`` to each grouping."""
    sample_keys, window_keys = (
        ["server_id", *extra_keys, time_col]
        for time_col in ("sample_time", "window_start")
    )
    arrivals = aggregate_by_sample_key(sides, job, "broker_ts", "salt")
    running_totals = compute_running_aggregates(
        arrivals, sample_keys, "broker_ts", block
    )
    increments = compute_incremental_pair_aggregates(
        running_totals, job, "broker_ts", *extra_keys
    ).drop("pair_count")
    signal_cols = [
        name for name in increments.columns if name.startswith(tuple(job.signals))
    ]
    states = compute_running_aggregates(
        _explode_windows(increments, job.window), window_keys, "broker_ts", block
    )
    for prefix in ("old", "new"):
        snapshot = states.withColumns(
            {name: col(f"{prefix}_{name}") for name in signal_cols}
        )
        states = with_labels(snapshot, job).withColumnRenamed(
            "alert", f"{prefix}_alert"
        )

    # A window starts with no alert, so its first transition raises one and its last is final.
    return (
        states.filter("old_alert != new_alert")
        .groupBy(*window_keys)
        .agg(
            F.min("broker_ts").alias("raised_at"),
            F.max("broker_ts").alias("settled_at"),
            min_by("new_alert", "broker_ts").alias("first_alert"),
            max_by("new_alert", "broker_ts").alias("final_alert"),
        )
        .withColumn(
            "delay_seconds",
            seconds_between("window_start", "raised_at") - job.window.size,
        )
        .drop(*extra_keys)
    )


def _explode_windows(df: DataFrame, window: SlidingWindow) -> DataFrame:
    """Emit each row once per ``window_start``. Spark's sliding windows would lose partitioning."""
    tumbling_window = time_window(
        "sample_time", SlidingWindow(window.slide, window.slide)
    )
    window_starts = (
        shift_time("window.start", -offset)
        for offset in range(0, window.size, window.slide)
    )
    exploded = df.select("*", tumbling_window).withColumn(
        "window_start", explode(array(*window_starts))
    )
    return exploded.filter(shift_time("window_start", window.size) > col("sample_time"))
