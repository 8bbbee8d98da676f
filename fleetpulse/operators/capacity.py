"""Long-term statistics for dashboards and capacity planning."""

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, unix_micros

from fleetpulse.config import DEFAULT_DAY
from fleetpulse.functions.clock import (
    HOUR,
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    timestamp_literal,
    utc_datetime,
)
from fleetpulse.layouts import METRICS
from fleetpulse.operators.quantiles import exact_percentiles
from fleetpulse.operators.readings import filter_plausible_readings
from fleetpulse.operators.sharing import add_optimizer_barrier
from fleetpulse.operators.totals import merge_aggregates

WHOLE_FLEET = ""

# Slopes below this threshold, in percentage points per hour, are treated as noise.
_MIN_GROWTH = 0.01


def compute_rollups(values: DataFrame) -> DataFrame:
    """Compute each ``metric``'s count, min, max and mean by minute and hour, per server and fleet.

    Only the per-server minute grain is computed from the readings. Coarser grains merge those
    partial aggregates, so all readings are weighted equally.
    """
    partials = values.withColumn(
        "minute", floor_time("sample_time", MINUTE)
    ).selectExpr(
        "minute",
        "server_id",
        "metric",
        "1L AS value_count",
        *(f"value AS value_{aggregate}" for aggregate in ("sum", "min", "max")),
    )
    minute_aggregates = add_optimizer_barrier(
        merge_aggregates(partials, "minute", "server_id", "metric")
    )
    keys = ("grain", "period_start", "server_id", "metric")
    agg_columns = [
        name for name in minute_aggregates.columns if name.startswith("value_")
    ]
    levels_sql = f"""stack(3, 'minute', minute, '{WHOLE_FLEET}',
                          'hour', hour, server_id,
                          'hour', hour, '{WHOLE_FLEET}') AS (grain, period_start, server_id)"""
    finest_grain = minute_aggregates.selectExpr(
        "'minute' AS grain", "minute AS period_start", *keys[2:], *agg_columns
    )
    coarser_grains = minute_aggregates.withColumn(
        "hour", floor_time("minute", HOUR)
    ).selectExpr(levels_sql, "metric", *agg_columns)
    return finest_grain.union(merge_aggregates(coarser_grains, *keys)).selectExpr(
        *keys,
        "value_count AS readings",
        "value_min AS min_value",
        "value_max AS max_value",
        "value_sum / value_count AS mean_value",
    )


def percentiles_by_server(
    values: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Compute exact, non-interpolated percentiles (``p50``, ``p95``, ...) per server and ``metric``.

    The values are scanned once and counted, so a high-volume server stays distributed across tasks.
    """
    keys = ["server_id", "metric"]
    return (
        exact_percentiles(values, keys, percentiles)
        .groupBy(*keys, col("total").alias("readings"))
        .agg(
            *(
                expr(f"max(value) FILTER (WHERE percent = {p}) AS p{p}")
                for p in percentiles
            )
        )
    )


def compute_correlations(records: DataFrame, min_records: int = 3) -> DataFrame:
    """Compute the Pearson correlation per server and metric pair; null if either is constant."""
    stddevs = [
        f"if(min({m}) < max({m}), stddev_pop({m}), 0) AS {m}_spread" for m in METRICS
    ]
    pairs = list(combinations(METRICS, 2))
    covariances = [f"covar_pop({a}, {b}) AS {a}_{b}" for a, b in pairs]
    rows = [
        f"'{a}', '{b}', try_divide({a}_{b}, {a}_spread * {b}_spread)" for a, b in pairs
    ]
    unpivot_sql = f"stack({len(rows)}, {', '.join(rows)}) AS (metric_a, metric_b, r)"
    return (
        records.groupBy("server_id")
        .agg(*map(expr, ["count(*) AS samples", *stddevs, *covariances]))
        .filter(f"samples >= {min_records}")
        .selectExpr("server_id", "samples", unpivot_sql)
        .selectExpr(
            "server_id",
            "metric_a",
            "metric_b",
            "samples",
            "if(abs(r) > 1, sign(r), r) correlation",
        )
    )


def growth_trend(
    readings: DataFrame, metric: str, limit: float, day: date = DEFAULT_DAY
) -> DataFrame:
    """Fit a linear trend per server and estimate the time until it reaches ``limit``.

    Servers with fewer than three distinct timestamps are excluded. ``hours_to_limit`` is 0 if the
    fitted line is above the limit at the latest reading, and otherwise null if growth is negligible
    or negative. Times are measured from ``day``, which should be close to the readings.
    """
    # A third distinct timestamp exists if and only if the sum of (t - min_time) * (max_time - t) is
    # positive. Expanding that sum avoids the shuffle needed for a distinct count.
    min_time, max_time = (
        f"cast({bound}(t) AS decimal(18,0))" for bound in ("min", "max")
    )
    interior_sum_sql = f"({min_time} + {max_time}) * sum(exact) - sum(exact * exact) - {min_time} * {max_time} * count(*)"
    slope_sql = (
        f"try_divide(covar_pop(t, value), var_pop(t)) * {HOUR * MICROS_PER_SECOND}"
    )
    hours_to_limit_sql = f"""CASE WHEN fitted_last > {limit}D THEN 0D
                         WHEN slope_per_hour > {_MIN_GROWTH}D
                         THEN ({limit}D - fitted_last) / slope_per_hour END"""
    elapsed_micros = unix_micros("sample_time") - unix_micros(
        timestamp_literal(utc_datetime(day))
    )
    return (
        filter_plausible_readings(readings, metric)
        .withColumn("t", elapsed_micros)
        .selectExpr(
            "server_id",
            f"double({metric}) value",
            "t",
            "cast(t AS decimal(18,0)) exact",
        )
        .groupBy("server_id")
        .agg(
            expr("count(*) AS readings"),
            expr(f"{interior_sum_sql} > 0 AS has_third_time"),
            expr(f"if(min(value) = max(value), 0, {slope_sql}) AS slope_per_hour"),
            expr("avg(value) AS mean"),
            expr(f"(max(t) - avg(t)) / {HOUR * MICROS_PER_SECOND} AS hours_to_last"),
        )
        .filter("has_third_time")
        .selectExpr(
            "server_id",
            "readings",
            "slope_per_hour",
            "mean + slope_per_hour * hours_to_last AS fitted_last",
            f"{hours_to_limit_sql} AS hours_to_limit",
        )
    )
