"""Replay stored tables as the jobs' input files and topics, without modifying any rows."""

from collections.abc import Iterator, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import floor, lit, unix_seconds

from fleetpulse.concurrency import run_concurrently
from fleetpulse.layouts import Layout
from fleetpulse.sources import tables
from fleetpulse.sources.csv_files import write_csv
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.scratch import work_folder
from fleetpulse.sources.topics import TopicFolder


def export_raw_tables(
    spark: SparkSession, data_dir: str, layouts: Sequence[Layout], folder: str
) -> bool:
    """Export raw tables to ``folder`` as landed CSV, and return whether any field is multiline."""

    def export_table(layout: Layout) -> bool:
        rows = tables.read_landed_table(spark, data_dir, layout)
        return write_csv(rows, f"{folder}/{layout.table}/history").multiline

    return any(
        run_concurrently(spark, [partial(export_table, layout) for layout in layouts])
    )


def replay(messages: DataFrame, num_periods: int) -> Iterator[TopicFolder]:
    """Publish all messages in equal periods of arrival time, yielding the topics after each period.

    The topics are temporary and are deleted when the iteration ends.
    """
    spark = messages.sparkSession
    arrival_time = unix_seconds("broker_ts")
    min_time, max_time = messages.agg(F.min(arrival_time), F.max(arrival_time)).first()
    span_seconds = 1 if min_time is None else max_time - min_time + 1
    period = floor((arrival_time - lit(min_time)) * num_periods / span_seconds)
    with work_folder(spark, "replay") as temp_dir:
        filesystem = FileSystem(spark, temp_dir)
        messages.withColumn("period", period).write.partitionBy("period").parquet(
            f"{temp_dir}/held"
        )
        filesystem.make_folder(f"{temp_dir}/topics")
        for index in range(num_periods):
            if filesystem.exists(f"{temp_dir}/held/period={index}"):
                filesystem.move(
                    f"{temp_dir}/held/period={index}",
                    f"{temp_dir}/topics/period-{index}",
                )
            yield TopicFolder(spark, f"{temp_dir}/topics")
