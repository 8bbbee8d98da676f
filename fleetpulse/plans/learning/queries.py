"""Model-fitting jobs that run on the tables in a data directory."""

from datetime import time

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import DEFAULT_DAY, JOBS
from fleetpulse.functions.clock import utc_datetime
from fleetpulse.layouts import CPU, DISK
from fleetpulse.operators.anomalies import multivariate_anomalies
from fleetpulse.operators.clipping import clipped_baselines
from fleetpulse.operators.clustering import cluster_workloads
from fleetpulse.operators.incidents import rank_origin_candidates
from fleetpulse.operators.level_shifts import detect_level_segments
from fleetpulse.operators.prediction import breach_risk, forecast
from fleetpulse.plans import inputs

TRAINING_END = time(22, 30)


def clipped_disk_baselines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a sigma-clipped disk I/O baseline and threshold for each server.

    One row per server. Readings beyond three standard deviations are dropped until no outliers
    remain, for at most ten iterations.
    """
    return clipped_baselines(inputs.load_readings(spark, data_dir, DISK), "disk_io")


def cpu_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each server's CPU time series into stable segments to locate level shifts.

    One row per segment, with its first and last minute and its mean level.
    """
    segments = detect_level_segments(
        inputs.load_readings(spark, data_dir, CPU), "cpu_pct"
    )
    return segments.withColumnRenamed("level", "cpu_level")


def cluster_server_workloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group servers into five workload clusters so that similar servers can share thresholds.

    One row per server, with its five metric means and its cluster.
    """
    return cluster_workloads(inputs.complete_records(spark, data_dir))


def multivariate_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag records that are multivariate outliers for their server across the five metrics.

    One row per flagged record, with its squared Mahalanobis distance. High CPU without traffic can
    be flagged even though each value is normal on its own.
    """
    return multivariate_anomalies(inputs.complete_records(spark, data_dir))


def predict_cpu_breach(
    spark: SparkSession, data_dir: str, split: time = TRAINING_END
) -> DataFrame:
    """Train on data before ``split``, then predict the next slot's CPU alert risk on the rest.

    One row per 30-second slot in which a server is within the threshold, with the predicted
    ``risk`` and whether the next slot actually ``breached`` it.
    """
    return breach_risk(
        inputs.load_readings(spark, data_dir, CPU), utc_datetime(DEFAULT_DAY, split)
    )


def forecast_cpu(
    spark: SparkSession, data_dir: str, split: time = TRAINING_END
) -> DataFrame:
    """Train on data before ``split``, then forecast the next slot's mean CPU usage on the rest.

    One row per server and 30-second slot, with the ``forecast`` and the next slot's actual mean.
    """
    return forecast(
        inputs.load_readings(spark, data_dir, CPU), utc_datetime(DEFAULT_DAY, split)
    )


def rank_incident_origins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank servers and resources as root cause candidates for each fleet-wide alert burst.

    One row per burst and candidate, with its rank, score and score components.
    """
    return rank_origin_candidates(
        {job: inputs.load_pair_aggregates(spark, data_dir, job) for job in JOBS}
    )
