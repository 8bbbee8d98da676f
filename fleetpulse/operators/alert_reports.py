"""Reports over labelled alert windows.

Windows are already aggregated to one row per server and slide, regardless of the reading count. The
cost of sorting within a server therefore depends on the time range, not on the input volume.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    expr,
    lag,
    lit,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from fleetpulse.config import AlertJob
from fleetpulse.functions.clock import seconds_between, shift_time
from fleetpulse.functions.labels import NO_ALERT, count_labels
from fleetpulse.operators.alerts import format_window_bounds
from fleetpulse.operators.sharing import add_optimizer_barrier
from fleetpulse.sources.scratch import checkpoint


def preview(alerts: DataFrame, num_rows: int = 50) -> DataFrame:
    """Return the first rows by server and window, with ``row_no`` and ``total_rows`` columns."""
    sort_columns = ("server_id", "window_start")
    head = alerts.orderBy(*sort_columns).limit(num_rows)
    collected = head.agg(
        sort_array(collect_list(struct(*alerts.columns))).alias("head")
    )
    numbered = collected.selectExpr("posexplode(head)").selectExpr(
        "pos + 1 AS row_no", "col.*"
    )
    return format_window_bounds(numbered).withColumn(
        "total_rows", alerts.groupBy().count().scalar()
    )


def merge_episodes(alerts: DataFrame, job: AlertJob) -> DataFrame:
    """Merge a server's consecutive windows with the same alert into episodes with peak values.

    Uses gaps and islands: ``window_start - row_number * slide`` is constant within an episode.
    """
    row_number = F.row_number().over(
        Window.partitionBy("server_id", "alert").orderBy("window_start")
    )
    peaks = {
        f"peak_{signal.layout.name}": signal.column for signal in job.signals.values()
    }
    return (
        _filter_alerting_windows(alerts)
        .withColumn(
            "run",
            unix_seconds("window_start") - row_number.cast("bigint") * job.window.slide,
        )
        .groupBy("server_id", "alert", "run")
        .agg(
            expr("min(window_start) AS episode_start"),
            expr("max(window_end) AS episode_end"),
            expr("count(*) AS windows"),
            *(F.max(column).alias(name) for name, column in peaks.items()),
        )
        .select("server_id", "episode_start", "episode_end", "alert", "windows", *peaks)
    )


def simulate_paging(
    alerts: DataFrame, min_windows: int = 6, quiet_seconds: int = 120
) -> DataFrame:
    """Simulate paging, suppressing transient alerts and merging flapping ones into one incident.

    A server's incident resolves once ``quiet_seconds`` have passed after an alerting window without
    another one starting. ``paged_at`` is the end of its ``min_windows``-th alerting window;
    incidents with fewer windows are dropped.
    """
    server_window = Window.partitionBy("server_id").orderBy("window_start")
    incident_window = Window.partitionBy("server_id", "trouble").orderBy("window_start")
    is_new_incident = seconds_between("previous_end", "window_start") >= quiet_seconds
    return (
        _filter_alerting_windows(alerts)
        .withColumn("previous_end", lag("window_end").over(server_window))
        .withColumn("trouble", count_if(is_new_incident).over(server_window))
        .withColumn("place", F.row_number().over(incident_window))
        .groupBy("server_id", "trouble")
        .agg(
            expr("min(window_start) AS trouble_start"),
            expr(f"min(window_end) FILTER (WHERE place >= {min_windows}) AS paged_at"),
            shift_time("max(window_end)", quiet_seconds).alias("resolved_at"),
            expr("count(*) AS windows"),
        )
        .filter("paged_at IS NOT NULL")
        .drop("trouble")
    )


def summary_by_server(
    alerts: DataFrame, job: AlertJob, label_columns: tuple[str, str, str]
) -> DataFrame:
    """Return each server's window counts by label, share of alerting windows and fleet-wide rank.

    ``label_columns`` names the counts for "both", "first only" and "second only". Ranks come from a
    histogram of the alert counts to avoid sorting all servers in a single partition. N windows
    yield at most sqrt(2N) + 1 distinct counts, which bounds the histogram's size.
    """
    servers = alerts.groupBy("server_id").agg(
        expr("count(*) AS windows"),
        *count_labels(job, *label_columns),
        F.min(when(col("alert") != NO_ALERT, col("window_start"))).alias("first_alert"),
    )
    servers, _ = checkpoint(
        servers.withColumn("alerting", expr(" + ".join(label_columns)))
    )
    higher_counts_frame = Window.orderBy(desc("alerting")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    rank = coalesce(F.sum("count").over(higher_counts_frame), lit(0)) + 1
    ranks = (
        servers.groupBy("alerting").count().select("alerting", rank.alias("alert_rank"))
    )
    return servers.join(broadcast(ranks), "alerting").selectExpr(
        "server_id",
        "windows",
        *label_columns,
        "alerting / windows AS alert_share",
        "first_alert",
        "alert_rank",
    )


def fleet_timeline(
    alerts: DataFrame, job: AlertJob, label_columns: tuple[str, str, str]
) -> DataFrame:
    """Return each window's reporting server count, counts by label and share of alerting servers."""
    return (
        alerts.groupBy("window_start")
        .agg(expr("count(*) AS servers"), *count_labels(job, *label_columns))
        .withColumn("alert_share", expr(f"({' + '.join(label_columns)}) / servers"))
    )


def combine_job_alerts(alerts_by_job: Mapping[AlertJob, DataFrame]) -> DataFrame:
    """Full outer join the jobs' values and labels on server and window start."""
    join_keys = ["server_id", "window_start"]
    tables = (
        windows.selectExpr(*join_keys, *job.value_columns, f"alert AS {job.name}_alert")
        for job, windows in alerts_by_job.items()
    )
    return reduce(lambda left, right: left.join(right, join_keys, "full"), tables)


def label_changes(alerts: DataFrame) -> DataFrame:
    """Return the windows whose label differs from that of the server's previous window.

    ``change_kind`` is ``raised``, ``changed`` or ``cleared``. Missing data does not clear an alert.
    """
    server_window = Window.partitionBy("server_id").orderBy("window_start")
    change_kind = (
        when(col("previous_alert") == NO_ALERT, "raised")
        .when(col("alert") == NO_ALERT, "cleared")
        .otherwise("changed")
    )
    return (
        alerts.withColumn(
            "previous_alert", lag("alert", 1, NO_ALERT).over(server_window)
        )
        .filter("alert != previous_alert")
        .select(
            "server_id",
            "window_start",
            "previous_alert",
            "alert",
            change_kind.alias("change_kind"),
        )
    )


def _filter_alerting_windows(alerts: DataFrame) -> DataFrame:
    return add_optimizer_barrier(alerts, "server_id").filter(col("alert") != NO_ALERT)
