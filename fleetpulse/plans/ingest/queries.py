"""Ingestion jobs that run on the tables in a data directory."""

import logging
from datetime import date, datetime, time
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetpulse.concurrency import run_concurrently
from fleetpulse.config import DEFAULT_DAY
from fleetpulse.functions.clock import utc_datetime, utc_date
from fleetpulse.layouts import DATASET_COLUMNS, LAYOUTS, POSITION_COLUMNS, Layout
from fleetpulse.operators.csv_lines import (
    ScanResult,
    audit_files,
    scan_datasets,
    scan_raw_tables,
)
from fleetpulse.operators.messages import (
    decode,
    messages_to_readings,
    get_rejected_messages,
)
from fleetpulse.operators.sharing import union_all
from fleetpulse.operators.traffic import count_messages_by_topic
from fleetpulse.plans.ingest.loading import archive_day, write_validated_records
from fleetpulse.plans.ingest.retention import TARGET_FILE_BYTES, expire_and_compact
from fleetpulse.sources import tables
from fleetpulse.sources.csv_files import write_csv
from fleetpulse.sources.scratch import output_folder, work_folder
from fleetpulse.sources.topics import TopicFolder
from fleetpulse.streaming.publishing import Publisher

logger = logging.getLogger(__name__)

RETENTION_CUTOFF = utc_datetime(DEFAULT_DAY, time(21, 30))


def publish_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each wide record as four JSON messages, then read back and decode the topics.

    The table is first exported as the CSV dataset that the publisher reads. One row per message,
    with its JSON payload and parsed fields. Records without five numeric metrics are quarantined.
    """
    folder = output_folder(spark, "published")
    topics = TopicFolder(spark, f"{folder}/topics")
    with work_folder(spark, "dataset") as work_dir:
        multiline = write_csv(
            tables.dataset(spark, data_dir), f"{work_dir}/csv"
        ).multiline
        Publisher(spark, f"{folder}/publisher", topics).run(
            f"{work_dir}/csv", multiline=multiline
        )
    return decode(topics.read()).select("topic", "payload", *DATASET_COLUMNS)


def _get_accepted_rows(scan: ScanResult) -> DataFrame:
    if scan.refused_count:
        path = output_folder(scan.rows.sparkSession, "refused-files")
        scan.refused.write.parquet(path)
        logger.warning(
            "refused %d files for their header, see %s", scan.refused_count, path
        )
    return scan.rows


def scan_dataset_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered wide CSV files by column name, with a parse status for every line.

    One row per non-empty data line of each ``dataset.csv``. Files with missing or duplicate header
    columns are rejected and listed in a table whose path is logged as a warning.
    """
    return _get_accepted_rows(scan_datasets(tables.csv_lines(spark, data_dir)))


def scan_landed_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse delivered raw CSV files by their fixed layouts, with a parse status for every line.

    One row per non-empty data line; unparseable numbers become null. Files whose header does not
    match their layout are rejected and listed in a table whose path is logged as a warning.
    """
    return _get_accepted_rows(scan_raw_tables(tables.csv_lines(spark, data_dir)))


def audit_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit CSV files before loading to find those that a positional read would misparse.

    One row per file, comparing its header with the expected one and counting blank lines, repeated
    headers, and lines with malformed quotes or the wrong number of fields.
    """
    return audit_files(tables.csv_lines(spark, data_dir))


def quarantine_metric_rows(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Write valid and invalid wide records separately and return the invalid ones with their errors.

    A record must have a valid time of day, a server ID and five numeric metrics. With ``strict``,
    the first invalid record fails the job.
    """
    records = tables.dataset(spark, data_dir)
    _, invalid_df = write_validated_records(
        records, output_folder(spark, "checked"), strict=strict
    )
    return invalid_df


def quarantine_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the messages that cannot be routed or decoded to a dead-letter table.

    One row per rejected message, with its position, original payload and rejection reason. These
    are exactly the messages that are never landed.
    """
    dead_letters = get_rejected_messages(decode(tables.read_messages(spark, data_dir)))
    return tables.write_table(dead_letters, output_folder(spark, "dead-letters"))


def topic_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all messages and those valid for landing, per topic and overall.

    Unknown topics are included to expose misconfigured producers.
    """
    return count_messages_by_topic(tables.read_messages(spark, data_dir))


def archive_typed_metrics(
    spark: SparkSession,
    data_dir: str,
    day: date = DEFAULT_DAY,
    folder: str | None = None,
) -> DataFrame:
    """Convert the string-typed dataset to a typed table partitioned by hour, and read it back.

    One row per record with a server ID and a valid timestamp, dated ``day``. Non-numeric values
    become null and the record is kept. Reloading a day into the same ``folder`` overwrites that day.
    """
    folder = folder or output_folder(spark, "archive")
    return archive_day(tables.dataset(spark, data_dir), folder, day)


def date_messages_across_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each message's event date from its time of day and its arrival time.

    One row per valid message. This handles midnight rollover, where a reading from 00:00:05 would
    otherwise sort before one from 23:59:55.
    """
    return messages_to_readings(tables.read_messages(spark, data_dir)).select(
        *POSITION_COLUMNS,
        "server_id",
        col("sample_time").alias("event_time"),
        utc_date("sample_time").alias("event_date"),
    )


def expire_and_compact_landing(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = RETENTION_CUTOFF,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Expire readings before ``cutoff`` and compact the raw tables to the target file size.

    Returns the retained rows, read back and tagged with their ``layout``. Rows without a valid
    timestamp are quarantined. Row and file counts are logged for each table.
    """
    folder = output_folder(spark, "retained")

    def run_maintenance(layout: Layout) -> DataFrame:
        source_path = f"{data_dir}/{layout.table}.parquet"
        path = expire_and_compact(
            spark, source_path, layout, cutoff, folder, target_bytes
        ).path
        return spark.read.parquet(path).selectExpr(
            f"'{layout.name}' AS layout",
            "ts",
            "nullif(server_id, '') server_id",
            *layout.metrics,
        )

    return union_all(
        run_concurrently(
            spark, [partial(run_maintenance, layout) for layout in LAYOUTS]
        )
    )
