"""Data quality jobs over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import JOBS
from fleetpulse.layouts import DISK, LAYOUTS
from fleetpulse.operators import completeness, silences
from fleetpulse.operators.messages import messages_to_readings
from fleetpulse.operators.records import build_quality_profile
from fleetpulse.operators.sharing import union_all
from fleetpulse.operators.traffic import estimate_clock_skew, lag_by_minute
from fleetpulse.plans import inputs
from fleetpulse.plans.quality.repair import CompactedReadings
from fleetpulse.sources import tables
from fleetpulse.sources.scratch import output_folder


def merge_topic_backlog(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Compact the landed disk readings, then upsert the retained topic messages into them.

    Returns one row per server and timestamp. The latest message takes precedence, and
    ``change_kind`` records its effect. Pass the ``folder`` of a previous call to merge into the
    existing table.
    """
    table = CompactedReadings(
        spark, folder or output_folder(spark, "compacted"), "disk_io"
    )
    if table.is_empty():
        table.rebuild(inputs.load_readings(spark, data_dir, DISK))
    return table.merge(
        messages_to_readings(tables.read_messages(spark, data_dir), [DISK])
    )


def reconcile_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile topics with raw tables where they overlap, to find missing and duplicate rows.

    Returns one row per layout and server. Compares row counts per timestamp, not values.
    """
    message_readings = messages_to_readings(tables.read_messages(spark, data_dir))
    raw_tables = {
        layout: tables.read_landed_table(spark, data_dir, layout) for layout in LAYOUTS
    }
    return completeness.reconcile(message_readings, raw_tables)


def reassemble_wide_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild one wide record per server and timestamp from the raw tables, even if incomplete.

    Duplicate readings resolve to the maximum finite value. ``sources`` counts the tables that
    contain the key.
    """
    return completeness.merge_to_wide_records(inputs.load_all_readings(spark, data_dir))


def unmatched_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings per server that the alert jobs drop because they have no join match.

    Returns one row per layout and server with unmatched readings, with their first and last
    timestamps.
    """
    return union_all(
        completeness.count_unmatched_rows(
            *inputs.load_signal_readings(spark, data_dir, job), job
        )
        for job in JOBS
    )


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate keys that cause join fan-out, separating retries from conflicting readings.

    Returns one row per job, server and timestamp that has more than one row on either side.
    """
    return union_all(
        completeness.find_duplicate_keys(
            *inputs.load_signal_readings(spark, data_dir, job), job
        )
        for job in JOBS
    )


def metric_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, unparseable and out-of-range values per server and metric to find bad agents.

    Includes every record regardless of its timestamp. Each value falls into exactly one category.
    """
    return build_quality_profile(tables.dataset(spark, data_dir))


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure ingestion lag and out-of-order arrival, to help choose the allowed lateness.

    Returns one row per topic and arrival minute. A message is out of order if a lower offset in
    the same partition has a later event time.
    """
    return lag_by_minute(messages_to_readings(tables.read_messages(spark, data_dir)))


def server_clock_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a lower bound on how far each server's clock is ahead of the broker's.

    Returns one row per server, reporting the messages that arrived before their event time.
    """
    return estimate_clock_skew(
        messages_to_readings(tables.read_messages(spark, data_dir))
    )


def server_id_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternate spellings of known server IDs, which split a server's window aggregates.

    Returns one row per alias, with the canonical ID and the period in which the alias was used.
    """
    return completeness.find_id_aliases(inputs.load_report_times(spark, data_dir))


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-server reporting gaps longer than a window, during which no alert could fire.

    Returns one row per gap between consecutive reports. A row in any raw table counts as a report,
    even if it has no value.
    """
    return silences.find_gaps(inputs.load_report_times(spark, data_dir))


def stuck_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find disk sensors that report a constant value for at least one window duration.

    Returns one row per run of at least three equal readings. A stuck sensor masks real incidents.
    """
    return silences.find_stuck_runs(
        inputs.load_readings(spark, data_dir, DISK), "disk_io"
    )
