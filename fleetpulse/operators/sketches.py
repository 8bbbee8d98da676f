"""Approximate fleet-wide aggregates using bounded-size sketches."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    lit,
    percentile_approx,
    spark_partition_id,
)

from fleetpulse.functions.clock import DAY, HOUR, MINUTE, floor_time

_GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}

# Sketches are merged in two stages, so that no single task has to merge all of them.
_MERGE_GROUPS = 256


def percentiles_by_minute(
    df: DataFrame, percents: Sequence[int] = (50, 95, 99), rank_error: float = 0.002
) -> DataFrame:
    """Return the exact count and percentiles within ``rank_error`` per ``metric`` and minute."""
    fractions = [percent / 100 for percent in percents]
    estimates = percentile_approx("value", fractions, math.ceil(1 / rank_error))
    return (
        df.groupBy("metric", floor_time("sample_time", MINUTE).alias("minute_start"))
        .agg(expr("count(*) AS readings"), estimates.alias("estimates"))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(
                f"estimates[{index}] AS p{percent}"
                for index, percent in enumerate(percents)
            ),
        )
    )


def build_minute_sketches(readings: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Return the ``samples`` count and a HyperLogLog ``sketch`` of server IDs for each minute.

    By default a sketch takes about 16 kB at most and has a standard error below 1%.
    """
    return readings.groupBy(
        floor_time("sample_time", MINUTE).alias("minute_start")
    ).agg(
        expr("count(*) AS samples"),
        hll_sketch_agg("server_id", log2_buckets).alias("sketch"),
    )


def estimate_active_servers(sketches: DataFrame) -> DataFrame:
    """Roll up minute sketches to sample and distinct server counts per minute, hour and day."""
    period_starts = [
        floor_time("minute_start", seconds).alias(grain)
        for grain, seconds in _GRAINS.items()
    ]
    return (
        sketches.unpivot(["samples", "sketch"], period_starts, "grain", "period_start")
        .groupBy("grain", "period_start")
        .agg(
            expr("sum(samples) AS samples"),
            expr(
                "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(samples)) AS servers"
            ),
        )
    )


def find_heavy_hitters(df: DataFrame, share: float = 0.01) -> DataFrame:
    """Find the servers that send at least ``share`` of all rows, using a frequent-items sketch.

    The estimation error is below 10% of ``share`` and the reporting threshold is 75% of it, so every
    server that reaches ``share`` is returned, and none with less than half of it.
    """
    max_items_tracked = math.ceil(40 / share)
    top_k = math.ceil(2 / share)
    partial_sketches = (
        df.filter("server_id != ''")
        .withColumn("part", spark_partition_id() % _MERGE_GROUPS)
        .groupBy("part")
        .agg(
            expr(f"approx_top_k_accumulate(server_id, {max_items_tracked}) AS sketch"),
            expr("count(*) AS part_rows"),
        )
    )
    # Group by a constant so that empty input yields no rows; combining zero sketches would fail.
    merged = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        expr("sum(part_rows) AS total_rows"),
    )
    return (
        merged.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {top_k}))", "total_rows"
        )
        .filter(f"count >= total_rows * {0.75 * share}D")
        .selectExpr("item AS server_id", "count AS estimated_rows", "total_rows")
    )
