"""As-of joins and resampling for irregularly sampled time series."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, expr, lag, struct, unix_micros, when

from fleetpulse.functions.clock import MICROS_PER_SECOND, floor_time, seconds_between
from fleetpulse.functions.numbers import is_finite
from fleetpulse.operators.crowded_join import SkewedJoin
from fleetpulse.operators.readings import BLOCK_SECONDS, SAMPLE_KEY, mean_per_sample_key
from fleetpulse.operators.sharing import add_optimizer_barrier, union_all
from fleetpulse.operators.skew import measure_crowding
from fleetpulse.operators.totals import compute_running_aggregates


def asof_join(
    readings: DataFrame,
    other: DataFrame,
    metric: str,
    time_column: str,
    tolerance: int = 30,
) -> DataFrame:
    """As-of join each reading to the server's latest finite ``metric`` in ``other``.

    The match may be up to ``tolerance`` seconds old, and its timestamp is stored in ``time_column``.
    Ties resolve to the largest value. Implemented as a running maximum over distinct sample keys.
    """
    candidate_sql = f"struct(sample_time AS time, {metric} AS value) AS offer_max"
    samples = union_all(
        [
            readings.selectExpr(*SAMPLE_KEY, "1L AS wanted_count"),
            other.filter(is_finite(metric)).selectExpr(*SAMPLE_KEY, candidate_sql),
        ]
    )
    block = floor_time("sample_time", BLOCK_SECONDS)
    skew = measure_crowding(samples, "server_id")
    running_aggregates = compute_running_aggregates(
        samples, ["server_id"], "sample_time", block, skew
    )
    candidates = running_aggregates.filter("wanted_count > 0")
    is_within_tolerance = (
        seconds_between("new_offer_max.time", "sample_time") <= tolerance
    )
    matched = when(is_within_tolerance, col("new_offer_max"))
    latest = candidates.select(
        *SAMPLE_KEY, matched["time"].alias(time_column), matched["value"].alias(metric)
    )
    return SkewedJoin(SAMPLE_KEY, readings).join(
        readings, add_optimizer_barrier(latest)
    )


def resample(
    readings: DataFrame, metric: str, step: int = 10, max_gap: int = 60
) -> DataFrame:
    """Resample each server's values to multiples of ``step`` seconds.

    A ``grid_time`` is ``measured`` if it has readings at that exact time. Otherwise its value is
    linearly interpolated between its neighbours, provided they are at most ``max_gap`` seconds apart.
    Only the first and last value of each time bucket can be neighbours, so only those are sorted.
    """
    buckets = (
        mean_per_sample_key(readings, metric)
        .withColumn("micros", unix_micros("sample_time"))
        .groupBy(
            "server_id", unix_micros(floor_time("sample_time", step)).alias("cell")
        )
        .agg(
            expr("min(micros) AS first_at"),
            expr("min_by(value, micros) AS first_value"),
            expr("max(micros) AS last_at"),
            expr("max_by(value, micros) AS last_value"),
        )
    )
    server_window = Window.partitionBy("server_id").orderBy("cell")
    grid_sql = f"""CASE WHEN first_at - previous.last_at <= {max_gap * MICROS_PER_SECOND}
                    THEN sequence(previous.cell + {step * MICROS_PER_SECOND}, cell, {step * MICROS_PER_SECOND}L)
                    WHEN first_at = cell THEN array(cell) END"""
    interpolation_sql = """previous.last_value + (first_value - previous.last_value)
                 * (grid - previous.last_at) / (first_at - previous.last_at)"""
    return (
        buckets.withColumn(
            "previous", lag(struct("cell", "last_at", "last_value")).over(server_window)
        )
        .withColumn("grid", expr(f"explode({grid_sql})"))
        .selectExpr(
            "server_id",
            "timestamp_micros(grid) AS grid_time",
            f"if(grid = first_at, first_value, {interpolation_sql}) AS {metric}",
            "grid = first_at AS measured",
        )
    )
