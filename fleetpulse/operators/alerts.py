"""Alert computation: pair two metrics, aggregate them per sliding window and label each window.

Readings are aggregated by sample key, then by pane, then by window. Each step pre-aggregates before
the shuffle, so neither a high-volume server nor a retry storm causes task skew.
"""

from datetime import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from fleetpulse.config import EARLIEST_PAIR, AlertJob, SlidingWindow
from fleetpulse.functions.clock import (
    is_at_or_after_clock_time,
    format_clock_time,
    shift_time,
)
from fleetpulse.functions.labels import alert_label
from fleetpulse.functions.numbers import round_maximum, round_mean, format_two_decimals
from fleetpulse.operators.pairing import aggregate_signal_pairs
from fleetpulse.operators.sharing import add_optimizer_barrier
from fleetpulse.operators.totals import aggregate_by_pane, merge_panes_into_windows

OUTPUT_TYPES = {"avg": "double", "max": "decimal(10,2)"}


def alert_windows(
    first: DataFrame, second: DataFrame, job: AlertJob, *, deduplicate: bool = False
) -> DataFrame:
    """Return one labelled row per server and window containing at least one pair of readings.

    Columns: ``server_id``, ``window_start``, ``window_end``, the job's two values and ``alert``.
    With ``deduplicate``, rows with the same server, timestamp and value are counted once.
    """
    pairs = aggregate_signal_pairs(first, second, job, deduplicate=deduplicate)
    return alerts_from_panes(aggregate_pairs_by_pane(pairs, job.window), job)


def alert_report(first: DataFrame, second: DataFrame, job: AlertJob) -> DataFrame:
    """Return the alert file's rows as strings, sorted by server and formatted window start."""
    panes = aggregate_pairs_by_pane(
        aggregate_signal_pairs(first, second, job), job.window
    )
    alerts = alerts_from_panes(panes, job, in_server_order=True)
    ordered = format_window_bounds(alerts).orderBy("server_id", "window_start")
    return ordered.withColumns(
        {name: format_two_decimals(name) for name in job.value_columns}
    )


def aggregate_pairs_by_pane(pairs: DataFrame, *windows: SlidingWindow) -> DataFrame:
    """Aggregate pairs by server and pane. ``time_min`` is the pane's earliest pair timestamp."""
    timestamped = pairs.drop("pair_count").withColumn("time_min", col("sample_time"))
    return aggregate_by_pane(timestamped, *windows)


def aggregate_pairs_by_window(pairs: DataFrame, job: AlertJob) -> DataFrame:
    """Aggregate pairs by server and window. ``time_min`` is the window's earliest pair timestamp."""
    return merge_panes_into_windows(
        aggregate_pairs_by_pane(pairs, job.window), job.window
    )


def alerts_from_panes(
    panes: DataFrame, job: AlertJob, *, in_server_order: bool = False
) -> DataFrame:
    """Build the job's labelled windows from the output of ``aggregate_pairs_by_pane``."""
    if job.first_window == EARLIEST_PAIR:
        panes = add_optimizer_barrier(panes)
    windows = merge_panes_into_windows(
        panes, job.window, in_server_order=in_server_order
    )
    return label_windows(drop_leading(windows, job, panes), job)


def drop_leading(windows: DataFrame, job: AlertJob, totals: DataFrame) -> DataFrame:
    """Drop windows that start before the job's ``first_window``, keeping trailing partial windows.

    The earliest pair is the fleet-wide minimum ``time_min`` in ``totals``. If it falls between two
    window starts, none of the retained windows contains it.
    """
    if job.first_window is None:
        return windows
    if job.first_window == EARLIEST_PAIR:
        return windows.filter(
            col("window_start") >= totals.agg(F.min("time_min")).scalar()
        )
    return windows.filter(
        is_at_or_after_clock_time("window_start", time.fromisoformat(job.first_window))
    )


def raw_value_sql(job: AlertJob, side: str) -> str:
    """Return SQL that computes one side's unrounded statistic from window aggregates."""
    return (
        f"try_divide({side}_sum, {side}_count)"
        if job.statistic == "avg"
        else f"{side}_max"
    )


def rounded_value(job: AlertJob, side: str) -> Column:
    """Compute one side's statistic from window aggregates, rounded to two decimal places."""
    round_fn = round_mean if job.statistic == "avg" else round_maximum
    return round_fn(raw_value_sql(job, side))


def with_labels(windows: DataFrame, job: AlertJob) -> DataFrame:
    """Add ``window_end``, the two output values and ``alert`` to window aggregates."""
    values = {
        signal.column: rounded_value(job, side) for side, signal in job.signals.items()
    }
    comparison_values = (
        values
        if job.compare_rounded
        else [raw_value_sql(job, side) for side in job.signals]
    )
    with_values = windows.withColumns(
        {"window_end": shift_time("window_start", job.window.size), **values}
    )
    return with_values.withColumn("alert", alert_label(job, *comparison_values))


def alert_columns(job: AlertJob) -> list[str]:
    """Return the job's output column names."""
    return ["server_id", "window_start", "window_end", *job.value_columns, "alert"]


def alert_schema(job: AlertJob) -> str:
    """Return the job's output schema as a DDL string."""
    value_fields = ", ".join(
        f"{name} {OUTPUT_TYPES[job.statistic]}" for name in job.value_columns
    )
    return f"server_id string, window_start timestamp, window_end timestamp, {value_fields}, alert string"


def label_windows(windows: DataFrame, job: AlertJob) -> DataFrame:
    """Label window aggregates and select the job's output columns."""
    return with_labels(windows, job).select(*alert_columns(job))


def format_window_bounds(alerts: DataFrame) -> DataFrame:
    """Format the window bounds as ``HH:mm:ss``."""
    return alerts.withColumns(
        {name: format_clock_time(name) for name in ("window_start", "window_end")}
    )
