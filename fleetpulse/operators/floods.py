"""Network flood analysis: onset detection, CPU impact and groups of servers targeted together."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    lead,
    row_number,
    unix_seconds,
)

from fleetpulse.config import NET_DISK, SlidingWindow
from fleetpulse.functions.clock import floor_time, seconds_between
from fleetpulse.functions.labels import exceeds
from fleetpulse.functions.numbers import is_finite
from fleetpulse.operators.components import component_roots, with_min_member
from fleetpulse.operators.readings import SAMPLE_KEY, filter_plausible_readings
from fleetpulse.operators.sharing import add_optimizer_barrier, union_all
from fleetpulse.operators.silences import find_resumptions
from fleetpulse.operators.skew import Lookup
from fleetpulse.operators.totals import aggregate_by_window
from fleetpulse.sources.scratch import checkpoint


def detect_flood_onsets(
    net: DataFrame, threshold: float = NET_DISK.first.threshold, quiet_seconds: int = 30
) -> DataFrame:
    """Return each ``onset_time`` when a server's ``net_in`` exceeds the threshold after a gap."""
    breaches = net.filter(is_finite("net_in") & exceeds("net_in", threshold))
    return find_resumptions(breaches, quiet_seconds).selectExpr(
        "server_id", "sample_time AS onset_time"
    )


def compute_cpu_impact(
    onsets: DataFrame, cpu: DataFrame, seconds: int = 60
) -> DataFrame:
    """Compute the count and mean of the server's CPU readings before and after each onset.

    A reading at the onset counts as after. The range join is rewritten as an equi-join on time
    buckets, three of which cover an onset's range. Onsets are separated by a quiet period, so each
    reading matches only a few of them.
    """

    def time_bucket(timestamp_col: str) -> Column:
        return unix_seconds(floor_time(timestamp_col, seconds))

    onset_buckets = [
        time_bucket("onset_time") + offset for offset in (-seconds, 0, seconds)
    ]
    onset_lookup = Lookup(
        onsets.withColumn("bucket", explode(array(*onset_buckets))),
        "server_id",
        "bucket",
    )
    readings = filter_plausible_readings(cpu, "cpu_pct").withColumn(
        "bucket", time_bucket("sample_time")
    )
    joined = onset_lookup.attach(readings).withColumn(
        "lag", seconds_between("onset_time", "sample_time")
    )
    periods = {
        "before": f"lag >= -{seconds} AND lag < 0",
        "after": f"lag >= 0 AND lag < {seconds}",
    }
    agg_exprs = [
        expr(f"{agg_func}(cpu_pct) FILTER (WHERE {condition}) AS {name}_{period}")
        for period, condition in periods.items()
        for name, agg_func in (("readings", "count"), ("cpu", "avg"))
    ]
    # Union in the onsets so that an onset without readings still produces a row.
    return (
        union_all([joined, onset_lookup.table])
        .groupBy("server_id", "onset_time")
        .agg(*agg_exprs)
    )


def find_target_groups(
    onsets: DataFrame, run_length: int = 3, resolution: int = 10
) -> DataFrame:
    """Group servers that share a run of consecutive onsets, directly or transitively.

    Onset times are rounded down to ``resolution`` seconds. Servers that share a run are linked to
    its lowest server ID rather than pairwise, which yields the same connected components.
    ``group_id`` is the lowest server ID in the group.
    """
    rounded_onset = floor_time("onset_time", resolution)
    onset_window = Window.partitionBy("server_id").orderBy("onset_time")
    run = array(
        *(
            lead(rounded_onset, offset).over(onset_window)
            for offset in range(run_length)
        )
    )
    runs, _ = checkpoint(onsets.select("server_id", run.alias("run")))
    complete_runs = runs.filter(f"run[{run_length - 1}] IS NOT NULL")
    edges = with_min_member(complete_runs, "run", "server_id").select(
        "server_id", "least"
    )
    roots = component_roots(edges).withColumnRenamed("node", "server_id")
    servers = add_optimizer_barrier(
        runs.groupBy("server_id")
        .agg(expr("count(*) AS onsets"))
        .join(roots.hint("merge"), "server_id", "left")
        .selectExpr("server_id", "onsets", "nvl(root, server_id) AS group_id")
    )
    group_sizes = (
        servers.groupBy("group_id")
        .count()
        .selectExpr("group_id", "count AS group_rows", "count AS group_size")
    )
    with_sizes = Lookup(group_sizes, "group_id").attach(servers)
    return with_sizes.select("server_id", "onsets", "group_id", "group_size")


def compute_traffic_balance(
    net: DataFrame, window: SlidingWindow = SlidingWindow()
) -> DataFrame:
    """Compare inbound and outbound traffic per server and window. Flood traffic is asymmetric."""
    is_valid = (
        is_finite("net_in")
        & is_finite("net_out")
        & expr("net_in >= 0 AND net_out >= 0")
    )
    partials = net.filter(is_valid).selectExpr(
        *SAMPLE_KEY, "1L AS row_count", "net_in AS in_sum", "net_out AS out_sum"
    )
    return aggregate_by_window(partials, window).selectExpr(
        "server_id",
        "window_start",
        "row_count AS readings",
        "in_sum AS total_in",
        "out_sum AS total_out",
        "try_divide(in_sum, out_sum) AS in_out_ratio",
    )


def rank_top_servers(
    readings: DataFrame,
    metric: str,
    top_n: int = 5,
    window: SlidingWindow = SlidingWindow(),
) -> DataFrame:
    """Return the top servers per window by maximum finite reading, breaking ties by lowest ID.

    Spark also applies the rank limit before the shuffle, so each task emits at most ``top_n``
    servers per window.
    """
    partials = readings.filter(is_finite(metric)).selectExpr(
        *SAMPLE_KEY, f"{metric} AS value_max"
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        desc("value_max"), "server_id"
    )
    return (
        aggregate_by_window(partials, window)
        .withColumn("place", row_number().over(rank_window))
        .filter(f"place <= {top_n}")
        .selectExpr("window_start", "place", "server_id", f"value_max AS max_{metric}")
    )
