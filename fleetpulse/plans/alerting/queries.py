"""Alert jobs and reports that run on the tables in a data directory."""

from collections.abc import Sequence
from datetime import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fleetpulse.config import CPU_MEM, JOBS, NET_DISK, AlertJob, SlidingWindow
from fleetpulse.functions.labels import NO_ALERT
from fleetpulse.operators import alert_reports, tuning
from fleetpulse.operators.alerts import (
    alert_report,
    alert_windows,
    aggregate_pairs_by_window,
)
from fleetpulse.operators.completeness import run_summary
from fleetpulse.operators.messages import messages_to_readings
from fleetpulse.operators.pairing import join_breaching_samples, join_samples
from fleetpulse.operators.sharing import union_all
from fleetpulse.operators.timeliness import alert_history
from fleetpulse.plans import inputs
from fleetpulse.plans.alerting.alert_files import (
    read_alert_report,
    report_path,
    report_schema,
    write_alert_report,
)
from fleetpulse.plans.alerting.history import AlertHistory
from fleetpulse.plans.alerting.monitoring import land_and_report, run_monitoring
from fleetpulse.sources import tables
from fleetpulse.sources.csv_files import (
    add_line_numbers,
    read_written_csv,
    write_csv,
    write_csv_file,
)
from fleetpulse.sources.replay import export_raw_tables
from fleetpulse.sources.scratch import output_folder, work_folder

WINDOW_SETTINGS = (SlidingWindow(45, 20), SlidingWindow(60, 60), SlidingWindow(300, 60))


def _run_report_via_files(
    spark: SparkSession,
    data_dir: str,
    job: AlertJob,
    output: str | None,
    single_file: bool,
) -> DataFrame:
    output = output or report_path(output_folder(spark, "report"), job, single_file)
    with work_folder(spark, "raw") as raw_dir:
        multiline = export_raw_tables(spark, data_dir, job.layouts, raw_dir)
        first_path, second_path = (
            f"{raw_dir}/{layout.table}" for layout in job.layouts
        )
        write_result = write_alert_report(
            spark,
            job,
            first_path,
            second_path,
            output,
            single_file=single_file,
            multiline=multiline,
        )
    return read_alert_report(spark, job, output, multiline=write_result.multiline)


def cpu_mem_alerts(
    spark: SparkSession,
    data_dir: str,
    job: AlertJob = CPU_MEM,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Label each server's windows by mean CPU and memory usage and write a CSV report.

    Both tables are first exported in the raw CSV landing format. Returns the report read back from
    storage: one row per server and window, with or without an alert. ``job`` defines the thresholds
    and the window. Any existing report at ``output`` is overwritten. With ``single_file``, the
    report is one file instead of a directory.
    """
    return _run_report_via_files(spark, data_dir, job, output, single_file)


def net_disk_alerts(
    spark: SparkSession,
    data_dir: str,
    job: AlertJob = NET_DISK,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Label each server's windows by peak network and disk usage and write a CSV report.

    Works like ``cpu_mem_alerts`` but aggregates with max, since a mean would hide a traffic spike
    of a few seconds. ``job`` also sets the time of day from which windows are reported.
    """
    return _run_report_via_files(spark, data_dir, job, output, single_file)


def monitoring_end_to_end(
    spark: SparkSession, data_dir: str, jobs: Sequence[AlertJob] = JOBS
) -> DataFrame:
    """Publish the wide dataset, land it in raw tables and return the union of both alert reports.

    One row per job, server and window. The other job's two value columns are null.
    """
    with work_folder(spark, "dataset") as work_dir:
        multiline = write_csv(
            tables.dataset(spark, data_dir), f"{work_dir}/csv"
        ).multiline
        folder = output_folder(spark, "monitoring")
        reports = run_monitoring(
            spark, f"{work_dir}/csv", folder, jobs, multiline=multiline
        )
    return _union_reports(reports, jobs)


def land_parquet_and_alert(
    spark: SparkSession,
    data_dir: str,
    set_id: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Land the four topics as Parquet and run both alert jobs with a configured threshold set.

    One row per job, server and window, read back from the reports. ``set_id`` defaults to the
    oldest set. Reusing a previous run's ``folder`` lands only new messages and rebuilds the reports.
    """
    thresholds = tables.threshold_set(spark, data_dir, set_id)
    jobs = [job.with_threshold_set(thresholds) for job in JOBS]
    topics = tables.open_message_log(spark, data_dir)
    folder = folder or output_folder(spark, "landing")
    return _union_reports(
        land_and_report(spark, topics, folder, jobs, file_format="parquet"), jobs
    )


def _union_reports(
    reports: dict[str, DataFrame], jobs: Sequence[AlertJob]
) -> DataFrame:
    combined_df = union_all(
        report.withColumn("job", lit(name)) for name, report in reports.items()
    )
    value_columns = [name for job in jobs for name in job.value_columns]
    return combined_df.select(
        "job", "server_id", "window_start", "window_end", *value_columns, "alert"
    )


def export_alert_file(
    spark: SparkSession, data_dir: str, file: str | None = None
) -> DataFrame:
    """Export the CPU and memory alerts to one sorted CSV file and return its rows with line numbers.

    For consumers that cannot read a directory of part files. Fields are returned as unparsed strings.
    """
    file = file or f"{output_folder(spark, 'export')}/cpu_mem_alerts.csv"
    write_result = write_csv_file(
        alert_report(*inputs.load_signal_readings(spark, data_dir, CPU_MEM), CPU_MEM),
        file,
    )
    report = read_written_csv(
        spark, file, report_schema(CPU_MEM, "string"), multiline=write_result.multiline
    )
    return add_line_numbers(report).drop("file_path").fillna({"alert": NO_ALERT})


def preview_alerts(spark: SparkSession, data_dir: str, rows: int = 50) -> DataFrame:
    """Return the first CPU and memory windows in sort order, with the total row count.

    Useful for spot-checking a run. Each task keeps only its top ``rows`` rows, avoiding a full sort.
    """
    return alert_reports.preview(inputs.alerts(spark, data_dir, CPU_MEM), rows)


def joined_time_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's pair, server and window counts and time range to validate a run.

    Always one row per job. Too few pairs suggest missing readings; too many suggest duplicates.
    """
    return union_all(
        run_summary(*inputs.load_signal_readings(spark, data_dir, job), job)
        for job in JOBS
    )


def join_cpu_mem_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the CPU and memory readings on server and sample time.

    One row per pair, so duplicate join keys fan out and unmatched rows are dropped. These are the
    pairs that the alert job averages.
    """
    return join_samples(*inputs.load_signal_readings(spark, data_dir, CPU_MEM), CPU_MEM)


def sample_threshold_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the individual network and disk samples that breach a threshold.

    One row per pair of finite readings where at least one exceeds its threshold. Values are
    compared unrounded and get the same labels as windows.
    """
    return join_breaching_samples(
        *inputs.load_signal_readings(spark, data_dir, NET_DISK), NET_DISK
    )


def deduplicated_cpu_mem_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU and memory alerts after deduplicating the landed rows.

    Retries would otherwise bias the means. Distinct readings with the same timestamp are all kept.
    """
    cpu_df, mem_df = inputs.load_signal_readings(spark, data_dir, CPU_MEM)
    return alert_windows(cpu_df, mem_df, CPU_MEM, deduplicate=True).drop("window_end")


def _all_windows_by_job(
    spark: SparkSession, data_dir: str
) -> dict[AlertJob, DataFrame]:
    return {job: inputs.alerts(spark, data_dir, job.with_all_windows()) for job in JOBS}


def server_health_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine both jobs' values and labels into one row per server and window.

    Leading windows are kept. If only one job has a window, the other job's columns are null.
    """
    return alert_reports.combine_job_alerts(_all_windows_by_job(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge consecutive windows with the same CPU or memory alert into episodes.

    One row per episode, with its time range, window count and peak values. A missing window or a
    label change ends the episode.
    """
    return alert_reports.merge_episodes(
        inputs.alerts(spark, data_dir, CPU_MEM), CPU_MEM
    )


def debounced_alert_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debounce CPU and memory alerts into one page per sustained incident, even if its label flaps.

    One row per incident that reaches six alerting windows. It resolves after two alert-free minutes.
    """
    return alert_reports.simulate_paging(inputs.alerts(spark, data_dir, CPU_MEM))


def alert_summary_by_server(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank servers by CPU and memory alert count.

    One row per server, including those with no alerts, with window counts by label and the first
    alert. Tied servers share a rank.
    """
    count_columns = ("stress_windows", "cpu_windows", "mem_windows")
    return alert_reports.summary_by_server(
        inputs.alerts(spark, data_dir, CPU_MEM), CPU_MEM, count_columns
    )


def fleet_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the servers with network or disk alerts in each window.

    Distinguishes alert storms from isolated failures. One row per window in which any server
    reports, including leading windows.
    """
    alerts = inputs.alerts(spark, data_dir, NET_DISK.with_all_windows())
    count_columns = ("both_servers", "ddos_servers", "thrash_servers")
    return alert_reports.fleet_timeline(alerts, NET_DISK, count_columns)


def alert_timeliness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure when each alert could first be raised from the topics and whether its label changed.

    One row per job, server and window that ever had an alert, with its first and final labels. The
    delay is measured from the window end, so it is negative for an alert in a still-open window.
    """
    messages = tables.read_messages(spark, data_dir)
    histories = {
        job: alert_history(messages_to_readings(messages, job.layouts), job)
        for job in JOBS
    }
    return union_all(
        df.select(lit(job.name).alias("job"), "*") for job, df in histories.items()
    )


def alerts_by_threshold_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts that both jobs would raise for each configured threshold set.

    One row per set and job, over all windows. A set that is missing one of a job's thresholds
    produces no alerts for that job.
    """
    # Safe to collect: threshold sets are hand-written config and do not grow with the data.
    threshold_rows = tables.threshold_sets(spark, data_dir).collect()
    threshold_sets_by_job = {
        job: {
            row.set_id: job.with_threshold_set(row.asDict()).thresholds
            for row in threshold_rows
        }
        for job in JOBS
    }
    return union_all(
        tuning.evaluate_threshold_sets(alerts, job, threshold_sets_by_job[job])
        for job, alerts in _all_windows_by_job(spark, data_dir).items()
    )


def calibrate_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive thresholds exceeded by at most 10%, 5% or 1% of the dataset's windows.

    One row per window statistic and level, with the exact percentile and the window count above it.
    """
    return tuning.compute_percentile_thresholds(_all_windows_by_job(spark, data_dir))


def rounding_sensitive_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the network and disk windows whose label changes if values are rounded before comparison.

    One row per affected window, with its unrounded maxima and both labels.
    """
    windows = aggregate_pairs_by_window(
        inputs.load_pair_aggregates(spark, data_dir, NET_DISK), NET_DISK
    )
    return tuning.filter_rounding_sensitive(windows, NET_DISK)


def alerts_by_window_size(
    spark: SparkSession,
    data_dir: str,
    settings: Sequence[SlidingWindow] = WINDOW_SETTINGS,
) -> DataFrame:
    """Compute CPU and memory alerts for several window sizes to separate spikes from sustained load.

    One row per setting, server and alerting window. Spikes appear only in the short windows.
    """
    pairs = inputs.load_pair_aggregates(spark, data_dir, CPU_MEM)
    return tuning.alerts_per_window_setting(pairs, CPU_MEM, settings)


def backfill_alert_range(
    spark: SparkSession,
    data_dir: str,
    start: time = time(21),
    end: time = time(22),
    set_id: int | None = None,
    folder: str | None = None,
) -> DataFrame:
    """Store the CPU and memory alerts, then backfill a time range with a given threshold set.

    Windows starting in ``[start, end)`` are recomputed from the raw tables using ``set_id``, which
    defaults to the newest set. Returns the full stored table. Reusing a previous run's ``folder``
    updates only that range of the existing table.
    """
    job = CPU_MEM.with_threshold_set(
        tables.threshold_set(spark, data_dir, set_id, newest=True)
    )
    cpu_df, mem_df = (
        tables.read_landed_table(spark, data_dir, layout) for layout in CPU_MEM.layouts
    )
    history = AlertHistory(
        spark, folder or output_folder(spark, "alert-history"), CPU_MEM
    )
    if history.is_empty():
        history.rebuild(cpu_df, mem_df)
    history.backfill(cpu_df, mem_df, start, end, job.thresholds)
    return history.read().drop("window_end")
