"""Measure drift in a metric's distribution between two sets of readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from fleetpulse.operators.capacity import WHOLE_FLEET
from fleetpulse.operators.quantiles import histogram_bin
from fleetpulse.operators.skew import measure_crowding
from fleetpulse.operators.totals import compute_running_aggregates

_BLOCKS_PER_DOUBLING = 256


def compute_distribution_drift(baseline: DataFrame, current: DataFrame) -> DataFrame:
    """Compute sample sizes, medians and distance per ``metric``, for each server and the fleet.

    The distance is the two-sample Kolmogorov-Smirnov statistic: the largest difference between the
    empirical CDFs of ``value``. It is computed exactly from counts per distinct value.
    """
    samples = [
        df.selectExpr(
            "server_id",
            "metric",
            "value",
            f"bigint({is_baseline}) AS was_count",
            f"bigint({not is_baseline}) AS now_count",
        )
        for df, is_baseline in ((baseline, True), (current, False))
    ]
    keys = ["server_id", "metric"]
    counts = samples[0].union(samples[1])
    block = histogram_bin(_BLOCKS_PER_DOUBLING)
    server_totals = compute_running_aggregates(
        counts, keys, "value", block, measure_crowding(counts, "server_id")
    )
    fleet_counts = server_totals.select(*counts.columns).withColumn(
        "server_id", lit(WHOLE_FLEET)
    )
    running_totals = server_totals.unionByName(
        compute_running_aggregates(fleet_counts, keys, "value", block)
    )
    cdf_diff = "try_divide(new_was_count, all_was_count) - try_divide(new_now_count, all_now_count)"
    return running_totals.groupBy(*keys).agg(
        expr("max(all_was_count) AS old_readings"),
        expr("max(all_now_count) AS new_readings"),
        expr(f"{_median_expr('was_count')} AS old_median"),
        expr(f"{_median_expr('now_count')} AS new_median"),
        expr(f"max(abs({cdf_diff})) AS distance"),
    )


def _median_expr(count_col: str) -> str:
    return f"min(value) FILTER (WHERE {count_col} > 0 AND 2 * new_{count_col} >= all_{count_col})"
