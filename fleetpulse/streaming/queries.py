"""Entry points that run the streaming jobs to the end of a data directory's message log.

By default, a job writes its output and checkpoint to a new folder. Given the ``folder`` of an
earlier call, it resumes from that checkpoint and processes only the log files added since.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import CPU_MEM, NET_DISK, AlertJob
from fleetpulse.layouts import LAYOUTS, Layout
from fleetpulse.operators.alerts import format_window_bounds
from fleetpulse.operators.messages import filter_by_topics
from fleetpulse.sources import tables
from fleetpulse.sources.replay import export_raw_tables, replay
from fleetpulse.sources.scratch import output_folder
from fleetpulse.streaming.alerts import AlertChangeLog, FinalAlerts, LiveAlerts
from fleetpulse.streaming.job import StreamJob
from fleetpulse.streaming.landing import Landing
from fleetpulse.streaming.matching import DistinctMessages, LivePairs
from fleetpulse.streaming.refresh import AlertRefresh
from fleetpulse.streaming.summaries import (
    LatestReadings,
    PunctualWindows,
    ReportingSessions,
    TopicThroughput,
)


def _run(
    spark: SparkSession,
    data_dir: str,
    folder: str | None,
    kind: type[StreamJob],
    **settings
) -> DataFrame:
    job = kind(spark, folder or output_folder(spark, kind.__name__), **settings)
    return job.run(tables.open_message_log(spark, data_dir)).result()


def _replay_in_periods(
    job: StreamJob, data_dir: str, layouts: Sequence[Layout], runs: int
) -> None:
    for broker in replay(
        filter_by_topics(tables.read_messages(job.spark, data_dir), *layouts), runs
    ):
        job.run(broker)


def land_cpu_mem(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land the CPU and memory topics as two raw CSV tables, and read them back.

    Returns one row per valid message, including retries. Malformed messages are quarantined.
    """
    return _run(spark, data_dir, folder, Landing, layouts=CPU_MEM.layouts)


def land_net_disk(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Land the network and disk topics as two raw CSV tables, and read them back.

    Works like ``land_cpu_mem``, with an independent checkpoint.
    """
    return _run(spark, data_dir, folder, Landing, layouts=NET_DISK.layouts)


def landing_restart_recovery(
    spark: SparkSession, data_dir: str, runs: int = 2
) -> DataFrame:
    """Land all four topics across restarts, and reconcile each partition's offsets.

    The log is replayed in ``runs`` steps, and the job stops and resumes between them. Returns one
    row per topic and partition, computed from the stored output. The landed and rejected counts
    sum to the partition's message count.
    """
    landing = Landing(spark, output_folder(spark, "recovery"), LAYOUTS, "parquet")
    _replay_in_periods(landing, data_dir, LAYOUTS, runs)
    return landing.accounts()


def _prepare_refresh(
    spark: SparkSession, data_dir: str, job: AlertJob, folder: str | None
) -> AlertRefresh:
    """Create the refresh job, seeding its raw tables with historical rows if it has not run yet."""
    refresh = AlertRefresh(spark, folder or output_folder(spark, "refresh"), job)
    if refresh.alerts.latest_batch() is None:
        refresh.multiline = export_raw_tables(
            spark, data_dir, job.layouts, refresh.folder
        )
    return refresh


def scheduled_cpu_mem_refresh(
    spark: SparkSession, data_dir: str, runs: int = 2, folder: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored CPU and memory alerts over successive scheduled runs.

    The raw tables are seeded with historical rows. With a ``folder``, each call is one run;
    otherwise the log is replayed over ``runs`` runs. Returns the stored table, which equals the
    batch job's result over the historical and new rows combined.
    """
    refresh = _prepare_refresh(spark, data_dir, CPU_MEM, folder)
    if folder:
        refresh.run(tables.open_message_log(spark, data_dir))
    else:
        _replay_in_periods(refresh, data_dir, CPU_MEM.layouts, runs)
    return format_window_bounds(refresh.result())


def scheduled_net_disk_refresh(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Upsert the network and disk backlog into the stored alerts, and report the changes.

    The alert table is first built from the historical rows. Returns one row per server and window,
    marked as ``inserted``, ``updated`` or ``unchanged`` by the backlog.
    """
    refresh = _prepare_refresh(spark, data_dir, NET_DISK, folder)
    return refresh.run(tables.open_message_log(spark, data_dir)).changes()


def stream_join_cpu_mem(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Join the CPU and memory streams, regardless of arrival order or lateness.

    Returns one row per pair matching on server and event time. Duplicates fan out in the join.
    """
    return _run(spark, data_dir, folder, LivePairs, job=CPU_MEM)


def stream_cpu_mem_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute CPU and memory alerts directly from the topics.

    Returns one row per server and window, including the initial windows and those still open.
    """
    return _run(spark, data_dir, folder, LiveAlerts, job=CPU_MEM)


def stream_net_disk_alerts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compute network and disk alerts directly from the topics, including across midnight.

    Returns one row per server and window, including the initial windows and those still open.
    """
    return _run(spark, data_dir, folder, LiveAlerts, job=NET_DISK)


def stream_alert_changes(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Log when each server's network and disk alert is raised, changed or cleared.

    Returns one row per window whose label differs from that of the server's previous window.
    """
    return _run(spark, data_dir, folder, AlertChangeLog, job=NET_DISK)


def stream_late_rows(
    spark: SparkSession,
    data_dir: str,
    allowance_seconds: float = 30,
    folder: str | None = None,
) -> DataFrame:
    """Average CPU usage over on-time messages, routing late messages to a side table.

    A message is late if it arrived more than ``allowance_seconds`` after its event time. Returns
    one row per server and window, with the message count and unrounded mean.
    """
    return _run(
        spark, data_dir, folder, PunctualWindows, allowance_seconds=allowance_seconds
    )


def stream_dedup_messages(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate the four topics so that retries cannot fan out in a join.

    Returns one row per distinct topic, server, event time and values, regardless of how far apart
    the duplicates arrive.
    """
    return _run(spark, data_dir, folder, DistinctMessages)


def stream_topic_throughput(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain message and byte counts per topic and minute.

    Every message is counted in its arrival minute, regardless of topic or payload.
    """
    return _run(spark, data_dir, folder, TopicThroughput)


def stream_latest_readings(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Maintain a table of the latest value of each metric for each server.

    Returns one row per server and metric. Nulls and late, older readings never overwrite a value.
    """
    return _run(spark, data_dir, folder, LatestReadings)


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Sessionize each server's messages and track which servers have stopped reporting.

    Returns one row per session: a sequence of a server's messages less than 30 seconds apart.
    """
    return _run(spark, data_dir, folder, ReportingSessions)


def stream_final_cpu_mem_alerts(
    spark: SparkSession,
    data_dir: str,
    delay_seconds: int = 120,
    folder: str | None = None,
) -> DataFrame:
    """Emit each CPU and memory window once for paging, after the watermark has passed it.

    Returns one row per server and window. Windows still open at the end of the log are included
    with ``is_final`` false. Messages that arrive after their window closes go to a side table.
    """
    return _run(
        spark, data_dir, folder, FinalAlerts, job=CPU_MEM, delay_seconds=delay_seconds
    )


def stream_distinct_net_disk_pairs(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Deduplicate and join the network and disk topics, however late either side arrives.

    Returns one row per distinct pair.
    """
    return _run(spark, data_dir, folder, LivePairs, job=NET_DISK, distinct=True)
