"""Reporting gap detection, stuck sensor detection and sessionization."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lag, lead

from fleetpulse.functions.clock import floor_time, seconds_between
from fleetpulse.operators.readings import BLOCK_SECONDS, max_per_sample_key


def find_resumptions(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Return ``previous_time`` and ``sample_time`` for each server's gaps over ``gap_seconds``.

    A server's first timestamp is included with a null ``previous_time``. Such a gap cannot fit in a
    bucket of ``gap_seconds``, so only the first and last timestamp of each bucket are sorted.
    """
    buckets = readings.groupBy("server_id", floor_time("sample_time", gap_seconds)).agg(
        expr("min(sample_time) AS sample_time"), expr("max(sample_time) AS last_time")
    )
    previous_time = lag("last_time").over(
        Window.partitionBy("server_id").orderBy("sample_time")
    )
    gap = seconds_between("previous_time", "sample_time")
    return buckets.select(
        "server_id", previous_time.alias("previous_time"), "sample_time"
    ).filter(gap.isNull() | (gap > gap_seconds))


def find_gaps(readings: DataFrame, longer_than: int = 30) -> DataFrame:
    """Return gaps of more than ``longer_than`` seconds between a server's consecutive readings."""
    return (
        find_resumptions(readings, longer_than)
        .filter("previous_time IS NOT NULL")
        .selectExpr("server_id", "previous_time AS gap_start", "sample_time AS gap_end")
        .withColumn("gap_seconds", seconds_between("gap_start", "gap_end"))
    )


def find_stuck_runs(
    readings: DataFrame, metric: str, min_readings: int = 3, min_seconds: int = 30
) -> DataFrame:
    """Return each server's maximal runs of identical readings that meet both minimums.

    Runs are first found within time blocks. Only those that touch a block boundary or already
    qualify are merged across blocks, so the per-server sort is bounded by the time range.
    """
    is_long_enough = (col("readings") >= min_readings) & (
        seconds_between("run_start", "run_end") >= min_seconds
    )
    block_window = Window.partitionBy("server_id", "block").orderBy("run_start")
    single_sample_runs = (
        max_per_sample_key(readings, metric)
        .withColumn("block", floor_time("sample_time", BLOCK_SECONDS))
        .selectExpr(
            "*", "sample_time AS run_start", "sample_time AS run_end", "1L AS readings"
        )
        .withColumns(
            {
                "opens_block": lag("value").over(block_window).isNull(),
                "closes_block": lead("value").over(block_window).isNull(),
            }
        )
    )
    partial_runs = _merge_adjacent_runs(
        single_sample_runs, ["server_id", "block"], adjoins_previous="true"
    )
    candidate_runs = partial_runs.filter(
        expr("opens_block OR closes_block") | is_long_enough
    )
    return (
        _merge_adjacent_runs(
            candidate_runs, ["server_id"], adjoins_previous="opens_block"
        )
        .filter(is_long_enough)
        .selectExpr(
            "server_id", "run_start", "run_end", "readings", f"value AS {metric}"
        )
    )


def _merge_adjacent_runs(
    runs: DataFrame, keys: list[str], adjoins_previous: str
) -> DataFrame:
    """Merge each run into the previous one if they are adjacent and have the same value."""
    key_window = Window.partitionBy(*keys).orderBy("run_start")
    continues_run = expr(adjoins_previous) & lag("value").over(key_window).eqNullSafe(
        col("value")
    )
    return (
        runs.withColumn("is_new", ~continues_run)
        .withColumn("run", count_if("is_new").over(key_window))
        .groupBy(*keys, "run", "value")
        .agg(
            expr("min(run_start) AS run_start"),
            expr("max(run_end) AS run_end"),
            expr("sum(readings) AS readings"),
            expr("any(opens_block) AS opens_block"),
            expr("any(closes_block) AS closes_block"),
        )
    )


def build_partial_sessions(readings: DataFrame, gap_seconds: int) -> DataFrame:
    """Aggregate readings into partial sessions, using buckets too short to hold a session gap."""
    return (
        readings.groupBy(
            "server_id", floor_time("sample_time", gap_seconds).alias("bucket")
        )
        .agg(
            expr("min(sample_time) AS session_start"),
            expr("max(sample_time) AS last_seen"),
            expr("count(*) AS messages"),
        )
        .drop("bucket")
    )


def merge_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge a server's full or partial sessions that overlap or are under ``gap_seconds`` apart."""
    server_window = Window.partitionBy("server_id").orderBy("session_start")
    previous_end = F.max("last_seen").over(
        server_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = seconds_between("seen_until", "session_start") >= gap_seconds
    return (
        sessions.withColumn("seen_until", previous_end)
        .withColumn("session", count_if(is_new_session).over(server_window))
        .groupBy("server_id", "session")
        .agg(
            expr("min(session_start) AS session_start"),
            expr("max(last_seen) AS last_seen"),
            expr("sum(messages) AS messages"),
        )
        .drop("session")
    )
