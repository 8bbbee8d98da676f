"""Per-server baselines computed by iterative outlier removal (sigma clipping)."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from fleetpulse.functions.numbers import is_finite
from fleetpulse.operators.sharing import union_all
from fleetpulse.operators.skew import Lookup
from fleetpulse.sources.scratch import materialize, work_folder


def clipped_baselines(
    readings: DataFrame, metric: str, num_stddevs: float = 3.0, max_rounds: int = 10
) -> DataFrame:
    """Compute each server's ``baseline`` and ``threshold`` from its sigma-clipped finite readings.

    Each iteration drops readings more than ``num_stddevs`` sample standard deviations from the mean
    of the remaining readings, until none are dropped or ``max_rounds`` rounds have been applied.

    The readings are scanned once to build counts per server and value. A server's retained values
    always form an interval, so each iteration only aggregates those counts and updates the bounds.
    """
    values = readings.filter(is_finite(metric)).selectExpr(
        "server_id", f"double({metric}) AS value"
    )
    max_distance = f"{num_stddevs}D * deviation"
    with work_folder(readings.sparkSession, "clipping") as folder:
        counts = materialize(
            values.groupBy("server_id", "value").agg(expr("count(*) copies")), folder
        )
        remaining = counts.withColumn("readings", expr("bigint(NULL)"))
        results = []
        for iteration in range(max_rounds + 1):
            should_continue = f"{iteration < max_rounds} AND greatest(mean - low, high - mean) > {max_distance}"
            state = Lookup(
                _weighted_statistics(remaining).selectExpr(
                    "*", "readings group_rows", f"{should_continue} goes_on"
                ),
                "server_id",
                folder=folder,
                unfinished=expr("count_if(goes_on)"),
            )
            results.append(
                state.table.filter("NOT goes_on").withColumn("rounds", lit(iteration))
            )
            if not state.measured["unfinished"]:
                break
            remaining = state.attach(counts, "goes_on").filter(
                f"value BETWEEN low AND high AND abs(value - mean) <= {max_distance}"
            )
        columns = (
            "readings",
            "kept",
            "mean AS baseline",
            f"mean + {max_distance} AS threshold",
            "rounds",
        )
        return materialize(union_all(results).selectExpr("server_id", *columns))


def _weighted_statistics(counts: DataFrame) -> DataFrame:
    """Compute each server's count, min, max, mean and standard deviation from value counts.

    Spark's numerically stable variance does not support weights, so it is computed per group of
    values with the same count and then pooled. For n readings there are fewer than sqrt(2n) groups.
    """
    group_stats = counts.groupBy("server_id", "readings", "copies").agg(
        expr("sum(copies) AS weight"),
        expr("min(value) AS least"),
        expr("max(value) AS most"),
        expr("avg(value) AS centre"),
        expr("var_pop(value) AS variance"),
    )
    server_window = Window.partitionBy("server_id")
    pooled_mean = expr("sum(weight * centre)").over(server_window) / F.sum(
        "weight"
    ).over(server_window)
    sum_squares_sql = "sum(weight * (variance + pow(centre - pooled, 2)))"
    return (
        group_stats.withColumn("pooled", pooled_mean)
        .groupBy("server_id")
        .agg(
            expr("nvl(max(readings), sum(weight)) AS readings"),
            expr("sum(weight) AS kept"),
            expr("min(least) AS low"),
            expr("max(most) AS high"),
            expr("if(min(least) = max(most), min(least), max(pooled)) AS mean"),
            expr(
                f"if(min(least) = max(most), 0, sqrt({sum_squares_sql} / (sum(weight) - 1))) deviation"
            ),
        )
    )
