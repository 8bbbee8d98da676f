"""Completeness and duplicate checks that compare the raw tables with each other and the topics.

Each comparison unions the tables and counts rows per sample key. Unlike a join, this collapses
duplicate rows before the shuffle.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, nvl, unix_micros, when

from fleetpulse.config import DEFAULT_DAY, AlertJob
from fleetpulse.functions.clock import from_micros
from fleetpulse.functions.numbers import finite_or_null
from fleetpulse.layouts import Layout
from fleetpulse.operators.pairing import (
    union_sides,
    aggregate_by_sample_key,
    aggregate_signal_pairs,
)
from fleetpulse.operators.readings import SAMPLE_KEY, readings_between
from fleetpulse.operators.sharing import add_optimizer_barrier, union_all
from fleetpulse.operators.totals import (
    merge_aggregates,
    aggregate_by_pane,
    merge_panes_into_windows,
)
from fleetpulse.sources.scratch import stash


def run_summary(first: DataFrame, second: DataFrame, job: AlertJob) -> DataFrame:
    """Return one row with the job's pair count, server count, time span and unfiltered window count."""
    pairs = aggregate_signal_pairs(first, second, job).selectExpr(
        *SAMPLE_KEY, "pair_count", "sample_time AS time_min", "sample_time AS time_max"
    )
    panes = add_optimizer_barrier(aggregate_by_pane(pairs, job.window))
    window_count = merge_panes_into_windows(panes, job.window).groupBy().count()
    summary = panes.agg(
        expr("nvl(sum(pair_count), 0) AS pairs"),
        expr("count(DISTINCT server_id) AS servers"),
        expr("min(time_min) AS first_ts"),
        expr("max(time_max) AS last_ts"),
    )
    return summary.select(
        lit(job.name).alias("job"), "*", window_count.scalar().alias("server_windows")
    )


def count_unmatched_rows(
    first: DataFrame, second: DataFrame, job: AlertJob
) -> DataFrame:
    """Count the rows with no matching sample key in the other table, per layout and server."""
    unpivot_sql = f"""stack(2,
        '{job.first.layout.name}', first_row_count, second_row_count = 0,
        '{job.second.layout.name}', second_row_count, first_row_count = 0
    ) AS (layout, row_count, alone)"""
    return (
        aggregate_by_sample_key(union_sides(first, second, job), job)
        .selectExpr(*SAMPLE_KEY, unpivot_sql)
        .groupBy("layout", "server_id")
        .agg(
            expr("sum(row_count) AS total_rows"),
            expr("sum(row_count) FILTER (WHERE alone) AS unmatched_rows"),
            expr("min(sample_time) FILTER (WHERE alone) AS first_unmatched"),
            expr("max(sample_time) FILTER (WHERE alone) AS last_unmatched"),
        )
        .filter("unmatched_rows > 0")
    )


def find_duplicate_keys(
    first: DataFrame, second: DataFrame, job: AlertJob
) -> DataFrame:
    """Return the sample keys duplicated in either table, flagging those with conflicting values.

    Non-finite readings are normalised to NaN, which Spark treats as equal to itself and greater than
    any number. Rows then conflict if and only if a metric's minimum and maximum differ.
    """
    sides = [
        readings.select(
            *SAMPLE_KEY,
            expr(f"{is_left} AS is_left"),
            *(
                nvl(finite_or_null(name), lit(float("nan"))).alias(name)
                for name in layout.metrics
            ),
        )
        for readings, layout, is_left in zip(
            (first, second), job.layouts, (True, False)
        )
    ]
    metrics = [name for layout in job.layouts for name in layout.metrics]
    is_consistent = " AND ".join(f"min({name}) <=> max({name})" for name in metrics)
    return (
        union_all(sides)
        .groupBy(*SAMPLE_KEY)
        .agg(
            expr("count_if(is_left) AS left_rows"),
            expr("count_if(NOT is_left) AS right_rows"),
            expr("count_if(is_left) * count_if(NOT is_left) AS pairs"),
            expr(f"NOT ({is_consistent}) AS conflicting"),
        )
        .filter("left_rows > 1 OR right_rows > 1")
        .select(lit(job.name).alias("job"), "*")
    )


def merge_to_wide_records(tables: Mapping[Layout, DataFrame]) -> DataFrame:
    """Return one wide record per sample key, with each metric's maximum finite value.

    ``sources`` is the number of tables that contain the key, regardless of their values.
    """
    unioned = union_all(
        readings.select(
            *SAMPLE_KEY,
            *(finite_or_null(name).alias(name) for name in layout.metrics),
            expr(f"{1 << index} AS source_bit"),
        )
        for index, (layout, readings) in enumerate(tables.items())
    )
    max_exprs = [
        expr(f"max({name}) AS {name}") for layout in tables for name in layout.metrics
    ]
    source_count = expr("bit_count(bit_or(source_bit)) AS sources")
    return unioned.groupBy(*SAMPLE_KEY).agg(*max_exprs, source_count)


def reconcile(
    topic_readings: DataFrame,
    raw_tables: Mapping[Layout, DataFrame],
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Count the ``matched``, ``lost`` and ``surplus`` readings per layout and server.

    Compares ``topic_readings`` with the raw tables over their overlap only: from a topic's earliest
    reading to its raw table's latest. Earlier raw data is not read.
    """
    topic_to_layout_sql = " ".join(
        f"WHEN '{layout.topic}' THEN '{layout.name}'" for layout in raw_tables
    )
    micros = unix_micros("sample_time")
    messages, start_micros = stash(
        topic_readings.selectExpr(
            f"CASE topic {topic_to_layout_sql} END AS layout", *SAMPLE_KEY
        ),
        **{
            layout.name: F.min(when(col("layout") == layout.name, micros))
            for layout in raw_tables
        },
    )
    partials = [messages.selectExpr("*", "1L AS sent_count", "0L AS landed_count")]
    for layout, raw in raw_tables.items():
        if start_micros[layout.name] is not None:
            landed = readings_between(raw, day, from_micros(start_micros[layout.name]))
            count_exprs = ("0L AS sent_count", "1L AS landed_count")
            partials.append(
                landed.selectExpr(
                    f"'{layout.name}' AS layout", *SAMPLE_KEY, *count_exprs
                )
            )

    key_counts = add_optimizer_barrier(
        merge_aggregates(union_all(partials), "layout", *SAMPLE_KEY)
    )
    end_per_layout = key_counts.groupBy("layout").agg(
        expr("max(sample_time) FILTER (WHERE landed_count > 0) AS overlap_end")
    )
    return (
        key_counts.join(broadcast(end_per_layout), "layout")
        .filter("sample_time <= overlap_end")
        .groupBy("layout", "server_id")
        .agg(
            expr("sum(least(sent_count, landed_count)) AS matched"),
            expr("sum(greatest(sent_count - landed_count, 0)) AS lost"),
            expr("sum(greatest(landed_count - sent_count, 0)) AS surplus"),
        )
    )


def find_id_aliases(readings: DataFrame) -> DataFrame:
    """Find server IDs that differ from the canonical ``usual_id`` only in case or surrounding spaces.

    IDs are compared exactly, so each alias splits a server's windows in two. The canonical ID is the
    most frequent variant, with ties broken by sort order.
    """
    id_variants = add_optimizer_barrier(
        readings.groupBy("server_id")
        .agg(
            expr("count(*) AS alias_rows"),
            expr("min(sample_time) AS first_seen"),
            expr("max(sample_time) AS last_seen"),
        )
        .withColumn("plain_id", expr("lower(trim(server_id))"))
    )
    canonical_ids = id_variants.groupBy("plain_id").agg(
        expr("min_by(server_id, struct(-alias_rows, server_id)) AS usual_id")
    )
    return (
        id_variants.join(canonical_ids.hint("merge"), "plain_id")
        .filter("server_id != usual_id")
        .select("server_id", "usual_id", "alias_rows", "first_seen", "last_seen")
    )
