"""Capacity planning jobs that run on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import CPU_MEM
from fleetpulse.layouts import MEM
from fleetpulse.operators import capacity, sketches
from fleetpulse.operators.drift import compute_distribution_drift
from fleetpulse.operators.readings import to_readings
from fleetpulse.plans import inputs
from fleetpulse.sources import tables
from fleetpulse.sources.scratch import output_folder


def metric_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write minute and hour rollups, per server and fleet-wide, to a table partitioned by grain.

    Intended for dashboards and long-term retention. Fleet-wide rows have an empty ``server_id``.
    """
    rollups = capacity.compute_rollups(inputs.load_metric_values(spark, data_dir))
    return tables.write_table(rollups, output_folder(spark, "rollups"), ["grain"])


def server_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact p50, p95 and p99 of every metric for each server.

    One row per server and metric. Each percentile is an observed finite reading, not interpolated.
    """
    return capacity.percentiles_by_server(inputs.load_metric_values(spark, data_dir))


def metric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between a new dataset and the landed readings to find possibly stale thresholds.

    One row per server and metric, with both sample sizes and medians and a distance from 0 (same
    distribution) to 1 (no overlap). Fleet-wide rows have an empty ``server_id``.
    """
    baseline_df = inputs.load_metric_values(spark, data_dir)
    new_df = inputs.load_dataset_values(spark, data_dir)
    return compute_distribution_drift(baseline_df, new_df)


def metric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise metric correlations for each server.

    One row per server and metric pair, using only records whose five values are all plausible.
    """
    return capacity.compute_correlations(inputs.complete_records(spark, data_dir))


def memory_growth_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each server's memory trend and estimate the hours until it reaches the alert threshold.

    One row per server, from a least-squares linear fit. Steady growth suggests a memory leak.
    """
    mem_df = inputs.load_readings(spark, data_dir, MEM)
    return capacity.growth_trend(mem_df, "mem_pct", CPU_MEM.second.threshold)


def approx_fleet_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the fleet-wide median and tail percentiles of every metric per minute.

    One row per metric and minute. Merging sketches avoids sorting or shuffling the readings.
    """
    return sketches.percentiles_by_minute(inputs.load_metric_values(spark, data_dir))


def approx_active_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the active server count per minute, hour and day from stored minute sketches.

    Distinct counts are not additive, but their sketches can be merged without rescanning records.
    """
    minute_sketches = sketches.build_minute_sketches(
        to_readings(tables.dataset(spark, data_dir))
    )
    return sketches.estimate_active_servers(
        tables.write_table(minute_sketches, output_folder(spark, "sketches"))
    )


def approx_chatty_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the servers that send at least 1% of all records, using bounded memory.

    One row per heavy hitter, with its estimated record count. These are the fleet's hot keys.
    """
    return sketches.find_heavy_hitters(tables.dataset(spark, data_dir))
