"""Mergeable partial aggregates, and sliding windows over them.

A column's suffix selects its merge function: ``_count`` and ``_sum`` are summed, while ``_min`` and
``_max`` take the minimum and maximum. The same rule rolls up readings to sample keys, sample keys
to panes and panes to windows, and merges a late batch into a stored window.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    first,
    isnotnull,
    lag,
    pmod,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
)

from fleetpulse.config import SlidingWindow
from fleetpulse.functions.clock import floor_time
from fleetpulse.operators.sharing import add_optimizer_barrier, union_all
from fleetpulse.operators.skew import SkewProfile

_MERGE_BY_SUFFIX = {"count": "sum", "sum": "sum", "min": "min", "max": "max"}

_NUM_SALTS = 1 << 12


def merge_aggregates(df: DataFrame, *keys: str | Column) -> DataFrame:
    """Merge partial aggregates into one row per key, dropping columns without a merge suffix."""
    agg_exprs = (
        expr(f"{function}({name}) AS {name}")
        for name, function in _get_merge_functions(df).items()
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def compute_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    block: Column | None,
    skew_profile: SkewProfile | None = None,
) -> DataFrame:
    """Merge aggregates per key and ``order_col`` value, and add three windowed columns for each.

    ``old_NAME`` covers the key's preceding rows, ``new_NAME`` also includes the current row, and
    ``all_NAME`` covers all its rows. Hot keys are split across tasks by ``block``, which must be
    non-decreasing in ``order_col``. Other keys would have nearly as many blocks as rows, so they
    stay unsplit and are shuffled once. The ``skew_profile`` predicate may reference only the keys;
    without a profile, all keys are split. Without a ``block`` no key is split, which suits the
    non-skewed output of ``split_hot_keys``.
    """
    if block is None:
        return _accumulate_within_partitions(df, keys, order_col)
    if skew_profile is None:
        return _accumulate_in_blocks(df, keys, order_col, block)
    projected = df.select(*keys, order_col, *_get_merge_functions(df))
    normal_df, hot_df = split_hot_keys(projected, keys, order_col, skew_profile)
    normal_totals = _accumulate_by_key(normal_df, [*keys, "salt"], order_col).drop(
        "salt"
    )
    return normal_totals.unionByName(
        _accumulate_in_blocks(hot_df, keys, order_col, block)
    )


def split_hot_keys(
    df: DataFrame, keys: Sequence[str], order_col: str, skew_profile: SkewProfile
) -> tuple[DataFrame, DataFrame]:
    """Split rows into non-skewed keys, each in one partition, and hot keys, salted across many.

    Neither output needs another shuffle as long as it is grouped by the keys and the new ``salt``.
    """
    # Both outputs share one shuffle, so the input is computed once. The salt includes the input
    # partition ID, so it also splits duplicate rows. A literal salt for unsplit keys would make
    # Spark lose the partitioning when there are no hot keys.
    num_splits = when(skew_profile.is_crowded, _NUM_SALTS).otherwise(1)
    salt = pmod(F.hash(order_col, spark_partition_id()), num_splits)
    partition_keys = [*keys, "salt"]
    shuffled = df.withColumn("salt", salt).repartition(
        skew_profile.partitions, *partition_keys
    )
    flagged = add_optimizer_barrier(
        shuffled.withColumn("is_whole", num_splits == 1), *partition_keys
    )
    return flagged.filter("is_whole"), flagged.filter("NOT is_whole")


def time_window(time_col: str, window: SlidingWindow) -> Column:
    """Return the ``window`` grouping key, a struct of ``start`` and ``end``."""
    return F.window(time_col, f"{window.size} seconds", f"{window.slide} seconds")


def aggregate_by_window(df: DataFrame, window: SlidingWindow) -> DataFrame:
    """Aggregate rows read directly from a scan or stream by ``server_id`` and ``window_start``.

    Such rows are roughly time-ordered, so map-side aggregation reduces them before the only shuffle.
    Rows reordered by an earlier shuffle would each be shuffled once per window; use
    ``aggregate_by_pane`` and ``merge_panes_into_windows`` for those instead.
    """
    merged = merge_aggregates(df, "server_id", time_window("sample_time", window))
    return merged.withColumn("window_start", expr("window.start")).drop("window")


def aggregate_by_pane(df: DataFrame, *windows: SlidingWindow) -> DataFrame:
    """Aggregate by server and ``pane``, the longest interval that never spans a window boundary.

    Regardless of volume, a server has at most one pane per interval, and its rows are reduced to
    panes before the shuffle (Li et al., "No Pane, No Gain", 2005).
    """
    pane_seconds = math.gcd(
        *(seconds for window in windows for seconds in (window.size, window.slide))
    )
    pane = unix_seconds(floor_time("sample_time", pane_seconds))
    return merge_aggregates(df, "server_id", pane.alias("pane"))


def merge_panes_into_windows(
    panes: DataFrame, window: SlidingWindow, *, in_server_order: bool = False
) -> DataFrame:
    """Merge pane aggregates into one row per ``server_id`` and ``window_start``.

    The time range bounds the number of panes per server, so they are shuffled to one partition and
    only then exploded into windows. Later per-server operations need no shuffle, and with
    ``in_server_order`` neither does sorting by server.
    """
    repartition_fn = panes.repartitionByRange if in_server_order else panes.repartition
    latest_start = f"pane - pmod(pane, {window.slide})"
    window_starts = (
        f"sequence({latest_start}, pane - {window.size - 1}, -{window.slide})"
    )
    exploded = repartition_fn("server_id").withColumn(
        "start", expr(f"explode({window_starts})")
    )
    return merge_aggregates(
        exploded, "server_id", timestamp_seconds("start").alias("window_start")
    )


def _accumulate_by_key(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Compute running aggregates by sorting all rows of a key in one partition."""
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    running_cols = {
        f"{prefix}_{name}": expr(f"{function}({name})").over(
            key_window.rowsBetween(Window.unboundedPreceding, frame_end)
        )
        for name, function in _get_merge_functions(df).items()
        for prefix, frame_end in (
            ("old", -1),
            ("new", 0),
            ("all", Window.unboundedFollowing),
        )
    }
    return (
        merge_aggregates(df, *keys, order_col)
        .withColumns(running_cols)
        .filter(isnotnull(order_col))
    )


def _accumulate_within_partitions(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Compute running aggregates with only a sort, merging ``order_col`` ties into the first row."""
    key_window = Window.partitionBy(*keys).orderBy(order_col)
    frames = {
        "": key_window.rangeBetween(0, 0),
        "old_": key_window.rowsBetween(Window.unboundedPreceding, -1),
        "new_": key_window.rangeBetween(Window.unboundedPreceding, 0),
        "all_": key_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        ),
    }
    running_cols = (
        expr(f"{function}({name})").over(frame).alias(prefix + name)
        for name, function in _get_merge_functions(df).items()
        for prefix, frame in frames.items()
    )
    is_tied = (
        lag(order_col).over(key_window).eqNullSafe(col(order_col)).alias("is_tied")
    )
    return (
        df.select(*keys, order_col, *running_cols, is_tied)
        .filter("NOT is_tied")
        .drop("is_tied")
    )


def _accumulate_in_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str, block: Column
) -> DataFrame:
    """Compute running aggregates by sorting within blocks, each seeded with prior blocks' totals."""
    merge_functions = _get_merge_functions(df)
    increments = add_optimizer_barrier(
        merge_aggregates(df, *keys, order_col), *keys
    ).withColumn("block", block)
    key_window = Window.partitionBy(*keys)
    block_window = Window.partitionBy(*keys, "block")
    preceding_blocks = key_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_frame, running_frame = (
        block_window.orderBy(order_col).rowsBetween(
            Window.unboundedPreceding, frame_end
        )
        for frame_end in (-1, 0)
    )
    seed_cols, running_cols = {}, {}
    for name, function in merge_functions.items():
        agg_expr = expr(f"{function}({name})")
        seed_cols |= {
            f"all_{name}": agg_expr.over(key_window),
            name: agg_expr.over(preceding_blocks),
        }
        running_cols[f"old_{name}"], running_cols[f"new_{name}"] = agg_expr.over(
            preceding_frame
        ), agg_expr.over(running_frame)
        running_cols[f"all_{name}"] = first(f"all_{name}").over(running_frame)

    # A seed row has a null ``order_col``, so it sorts first in its block.
    seed_rows = merge_aggregates(increments, *keys, "block").withColumns(seed_cols)
    return (
        union_all([increments, seed_rows])
        .withColumns(running_cols)
        .filter(isnotnull(order_col))
        .drop("block")
    )


def _get_merge_functions(df: DataFrame) -> dict[str, str]:
    """Map each column that has a merge suffix to its aggregate function."""
    return {
        name: function
        for name in df.columns
        if (function := _MERGE_BY_SUFFIX.get(name.rpartition("_")[2]))
    }
