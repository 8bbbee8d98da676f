"""Time series jobs over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.functions.numbers import is_finite
from fleetpulse.layouts import CPU, MEM, NET
from fleetpulse.operators import floods
from fleetpulse.operators.alignment import asof_join, resample
from fleetpulse.operators.anomalies import baseline_anomalies
from fleetpulse.operators.smoothing import smooth_exponentially
from fleetpulse.plans.inputs import load_readings


def align_mem_to_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each CPU reading to the server's latest memory reading in the last 30 seconds.

    Unlike the alert job's equi-join, this neither drops nor duplicates finite CPU readings.
    """
    cpu = load_readings(spark, data_dir, CPU).filter(is_finite("cpu_pct"))
    return asof_join(cpu, load_readings(spark, data_dir, MEM), "mem_pct", "mem_time")


def resample_memory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each server's memory usage to a 10-second grid, interpolating gaps up to a minute.

    Returns one row per server and grid timestamp, either ``measured`` or interpolated, so that
    servers with different sampling intervals can be compared.
    """
    return resample(load_readings(spark, data_dir, MEM), "mem_pct")


def smoothed_cpu(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exponentially smooth each server's CPU series with a 30-second half-life to dampen spikes.

    Returns one row per server and timestamp. Decay is based on elapsed time, which accounts for
    irregular sampling.
    """
    return smooth_exponentially(
        load_readings(spark, data_dir, CPU), "cpu_pct"
    ).withColumnRenamed("value", "cpu_value")


def cpu_baseline_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag CPU readings that deviate sharply from the server's rolling five-minute baseline.

    Returns one row per reading more than three standard deviations from a baseline of at least ten
    readings. This detects anomalies well below the fixed threshold.
    """
    return baseline_anomalies(load_readings(spark, data_dir, CPU), "cpu_pct")


def top_servers_per_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five servers by inbound traffic in each window.

    Returns one row per window and rank. Servers are ranked by their unrounded maximum.
    """
    return floods.rank_top_servers(load_readings(spark, data_dir, NET), "net_in")


def traffic_balance_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare inbound and outbound traffic per window to distinguish floods from legitimate load.

    Returns one row per server and window, with both sums and their ratio. Legitimate load produces
    outbound responses, whereas a flood does not.
    """
    return floods.compute_traffic_balance(load_readings(spark, data_dir, NET))


def flood_cpu_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a server's CPU usage in the minutes before and after each flood onset.

    Returns one row per onset: traffic that breaches the alert threshold after more than 30 seconds
    without a breach.
    """
    onsets = floods.detect_flood_onsets(load_readings(spark, data_dir, NET))
    return floods.compute_cpu_impact(onsets, load_readings(spark, data_dir, CPU))


def flood_target_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group servers with synchronized flood onsets to identify the targets of a single attack.

    Servers that share three consecutive onsets are linked, and each connected component is a group.
    Returns one row per flooded server, with its group and the group size.
    """
    return floods.find_target_groups(
        floods.detect_flood_onsets(load_readings(spark, data_dir, NET))
    )
