"""End-to-end pipeline: wide dataset -> four topics -> four raw tables -> two alert reports."""

from collections.abc import Sequence
from datetime import date
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.concurrency import run_concurrently
from fleetpulse.config import DEFAULT_DAY, JOBS, AlertJob
from fleetpulse.plans.alerting.alert_files import (
    read_alert_report,
    report_path,
    write_alert_report,
)
from fleetpulse.sources.topics import Broker, TopicFolder
from fleetpulse.streaming.landing import Landing
from fleetpulse.streaming.publishing import Publisher


def run_monitoring(
    spark: SparkSession,
    dataset_path: str,
    folder: str,
    jobs: Sequence[AlertJob] = JOBS,
    *,
    day: date = DEFAULT_DAY,
    single_file: bool = False,
    multiline: bool = False,
) -> dict[str, DataFrame]:
    """Run the full pipeline on a wide CSV dataset and return the reports keyed by job name.

    Writes ``publisher``, ``topics``, ``raw`` and ``reports`` under ``folder``. The ``jobs`` define
    the thresholds. Each job is an independent branch that lands its two topics and writes its
    report. Rerunning after a failure resumes the pipeline without publishing or landing
    duplicates.
    """
    topics = TopicFolder(spark, f"{folder}/topics")
    Publisher(spark, f"{folder}/publisher", topics).run(
        dataset_path, multiline=multiline
    )
    return land_and_report(
        spark, topics, folder, jobs, day=day, single_file=single_file
    )


def land_and_report(
    spark: SparkSession,
    topics: Broker,
    folder: str,
    jobs: Sequence[AlertJob] = JOBS,
    *,
    day: date = DEFAULT_DAY,
    single_file: bool = False,
    file_format: Literal["csv", "parquet"] = "csv",
) -> dict[str, DataFrame]:
    """Land new messages in ``folder/raw`` and rebuild the reports from all landed data."""

    def run_job(job: AlertJob) -> DataFrame:
        landing = Landing(spark, f"{folder}/raw", job.layouts, file_format).run(topics)
        first_path, second_path = map(landing.table_path, job.layouts)
        output_path = report_path(f"{folder}/reports", job, single_file)
        write_result = write_alert_report(
            spark,
            job,
            first_path,
            second_path,
            output_path,
            day=day,
            single_file=single_file,
            multiline=True,
        )
        return read_alert_report(
            spark, job, output_path, multiline=write_result.multiline
        )

    reports = run_concurrently(spark, [partial(run_job, job) for job in jobs])
    return {job.name: report for job, report in zip(jobs, reports)}
