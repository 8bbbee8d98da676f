"""What-if analyses for choosing an alert job's thresholds, windows and rounding."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, lit, struct

from fleetpulse.config import AlertJob, SlidingWindow
from fleetpulse.functions.labels import NO_ALERT, alert_label, threshold_conditions
from fleetpulse.operators.alerts import (
    alerts_from_panes,
    aggregate_pairs_by_pane,
    raw_value_sql,
    with_labels,
)
from fleetpulse.operators.quantiles import exact_percentiles
from fleetpulse.operators.sharing import add_optimizer_barrier, union_all

# Each set adds three aggregate expressions; above roughly 100, Spark disables whole-stage codegen.
_SETS_PER_PASS = 25


def evaluate_threshold_sets(
    alerts: DataFrame,
    job: AlertJob,
    threshold_sets: Mapping[int, tuple[float | None, float | None]],
) -> DataFrame:
    """Count the job's windows by alert outcome for each threshold set, keyed by ``set_id``.

    The sets are evaluated as conditional counts in a shared aggregation, which avoids duplicating
    or shuffling the windows for each set.
    """
    spark = alerts.sparkSession
    set_ids = list(threshold_sets)
    batch_dfs = [
        spark.sql(
            "SELECT 0L AS windows, 0L AS set_id, 0L AS both_over, 0L AS first_only, "
            "0L AS second_only WHERE false"
        )
    ]
    for start in range(0, len(set_ids), _SETS_PER_PASS):
        count_structs = []
        for set_id in set_ids[start : start + _SETS_PER_PASS]:
            conditions = threshold_conditions(
                job.with_thresholds(*threshold_sets[set_id]), *job.value_columns
            )
            aliases = ("both_over", "first_only", "second_only")
            counts = (
                count_if(condition).alias(name)
                for condition, name in zip(conditions, aliases)
            )
            count_structs.append(struct(F.expr(f"bigint({set_id}) AS set_id"), *counts))
        counts_df = alerts.agg(
            F.expr("count(*) AS windows"), array(*count_structs).alias("sets")
        )
        batch_dfs.append(counts_df.selectExpr("windows", "inline(sets)"))
    return union_all(batch_dfs).selectExpr(
        "set_id",
        f"'{job.name}' AS job",
        "both_over",
        "first_only",
        "second_only",
        "windows - both_over - first_only - second_only AS no_alert",
    )


def compute_percentile_thresholds(
    alerts_by_job: Mapping[AlertJob, DataFrame],
    percent_levels: Sequence[int] = (90, 95, 99),
) -> DataFrame:
    """Return the lowest threshold exceeded by at most (100 - p)% of windows, per statistic and level p."""
    statistics = union_all(
        windows.unpivot([], list(job.value_columns), "statistic", "value")
        .withColumn("value", col("value").cast("double"))
        .dropna()
        for job, windows in alerts_by_job.items()
    )
    return exact_percentiles(statistics, ["statistic"], percent_levels).selectExpr(
        "statistic",
        "percent AS percent_level",
        "total AS windows",
        "value AS threshold",
        "above AS windows_over",
    )


def filter_rounding_sensitive(windows: DataFrame, job: AlertJob) -> DataFrame:
    """Return the aggregated windows whose label differs between rounded and unrounded values."""
    raw_exprs = {
        f"raw_{signal.metric}": raw_value_sql(job, side)
        for side, signal in job.signals.items()
    }
    labelled_df = with_labels(windows, replace(job, compare_rounded=True))
    return (
        add_optimizer_barrier(labelled_df)
        .dropna(subset=job.value_columns)
        .select(
            "server_id",
            "window_start",
            *(F.expr(f"{expr} AS {name}") for name, expr in raw_exprs.items()),
            F.expr("alert AS alert_rounded"),
            alert_label(job, *raw_exprs.values()).alias("alert_raw"),
        )
        .filter("alert_rounded != alert_raw")
    )


def alerts_per_window_setting(
    pairs: DataFrame, job: AlertJob, settings: Sequence[SlidingWindow]
) -> DataFrame:
    """Return the alerting windows for each window setting, identified by ``size_seconds``.

    The pairs are scanned once and pre-aggregated into panes shared by all settings.
    """
    panes = add_optimizer_barrier(aggregate_pairs_by_pane(pairs, *settings))

    def compute_alerts(setting: SlidingWindow) -> DataFrame:
        alerts = alerts_from_panes(panes, replace(job, window=setting)).drop(
            "window_end"
        )
        return alerts.select(lit(setting.size).alias("size_seconds"), "*")

    return add_optimizer_barrier(union_all(map(compute_alerts, settings))).filter(
        col("alert") != NO_ALERT
    )
