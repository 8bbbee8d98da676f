"""Batch alert job that reads two raw tables and writes a sorted CSV report."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import DEFAULT_DAY, AlertJob
from fleetpulse.functions.labels import NO_ALERT
from fleetpulse.operators.alerts import OUTPUT_TYPES, alert_columns, alert_report
from fleetpulse.operators.readings import to_readings
from fleetpulse.sources.csv_files import (
    WriteResult,
    read_written_csv,
    write_csv,
    write_csv_file,
)
from fleetpulse.sources.raw_tables import read_raw_table

logger = logging.getLogger(__name__)


def write_alert_report(
    spark: SparkSession,
    job: AlertJob,
    first_path: str,
    second_path: str,
    output_path: str,
    *,
    day: date = DEFAULT_DAY,
    single_file: bool = False,
    multiline: bool = False,
    quarantine: str | None = None,
) -> WriteResult:
    """Run an alert job on the raw tables of its two signals, overwriting any existing report.

    Each input is a CSV or Parquet file or directory. ``output_path`` is a directory of part files,
    globally sorted when read in filename order, or one file if ``single_file`` is set. Set
    ``multiline`` if input fields contain line breaks. A CSV row with an extra field fails the job
    unless a ``quarantine`` directory is given.
    """
    raw_tables = (
        read_raw_table(spark, path, layout, multiline=multiline, quarantine=quarantine)
        for path, layout in zip((first_path, second_path), job.layouts)
    )
    report = alert_report(*(to_readings(raw_df, day) for raw_df in raw_tables), job)
    write_result = (
        write_csv_file(report, output_path)
        if single_file
        else write_csv(report, output_path)
    )
    logger.info("%s: wrote %d windows to %s", job.name, write_result.rows, output_path)
    return write_result


def report_path(folder: str, job: AlertJob, single_file: bool) -> str:
    """Return the job's default report path under ``folder``."""
    return f"{folder}/{job.name}.csv" if single_file else f"{folder}/{job.name}"


def report_schema(job: AlertJob, number_type: str | None = None) -> str:
    """Return the report's DDL schema, optionally overriding the type of the two value columns."""
    value_type = number_type or OUTPUT_TYPES[job.statistic]
    dtypes = {
        name: value_type if name in job.value_columns else "string"
        for name in alert_columns(job)
    }
    return ", ".join(f"{name} {dtype}" for name, dtype in dtypes.items())


def read_alert_report(
    spark: SparkSession, job: AlertJob, path: str, *, multiline: bool = False
) -> DataFrame:
    """Read a CSV alert report, parsing its value columns as numbers."""
    report = read_written_csv(spark, path, report_schema(job), multiline=multiline)
    return report.fillna({"alert": NO_ALERT})
