"""Retention and compaction for raw tables.

Tables are never modified in place, so failures cannot lose rows and concurrent readers cannot miss
any. The new version goes to a new directory; the old one can be deleted once readers have migrated.
"""

import logging
import math
from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, monotonically_increasing_id

from fleetpulse.config import DEFAULT_DAY
from fleetpulse.functions.clock import (
    timestamp_literal,
    is_clock_time,
    to_timestamp_on_day,
)
from fleetpulse.layouts import Layout
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.raw_tables import read_raw_table

logger = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20

# Rows are much larger in memory than on disk, so each file is sorted in runs of about this many rows.
_RUN_ROWS = 500_000


class MaintenanceResult(NamedTuple):
    """The resulting table path and the row and file counts of a maintenance run."""

    path: str
    kept: int
    expired: int
    quarantined: int
    files_before: int
    files_after: int


def expire_and_compact(
    spark: SparkSession,
    table: str,
    layout: Layout,
    cutoff: datetime,
    output: str,
    target_bytes: int = TARGET_FILE_BYTES,
    day: date = DEFAULT_DAY,
) -> MaintenanceResult:
    """Expire rows before ``cutoff`` and compact the rest into Parquet files of about ``target_bytes``.

    Retained rows are written to ``output/NAME`` and rows without a valid timestamp to
    ``output/quarantine/NAME``. If there are no rows to remove and the files average at least half
    the target size, nothing is written and the result points to the original table. Rerunning the
    job on its own output is therefore a no-op.
    """
    df = read_raw_table(spark, table, layout, multiline=True)
    has_valid_ts = is_clock_time("ts").eqNullSafe(True)
    is_retained = has_valid_ts & (
        to_timestamp_on_day("ts", day) >= timestamp_literal(cutoff)
    )
    num_rows, num_valid, num_retained = df.agg(
        F.count("*"), count_if(has_valid_ts), count_if(is_retained)
    ).first()
    num_files = len(df.inputFiles())
    table_bytes = FileSystem(spark, table).size(table)
    target_num_files = max(
        math.ceil(table_bytes * num_retained / max(num_rows, 1) / target_bytes), 1
    )

    result = MaintenanceResult(
        table,
        num_retained,
        num_valid - num_retained,
        num_rows - num_valid,
        num_files,
        num_files,
    )
    if num_retained < num_rows or num_files >= 2 * target_num_files:
        path = f"{output}/{layout.table}"
        df.filter(~has_valid_ts).write.parquet(f"{output}/quarantine/{layout.table}")
        _partition_into_files(
            df.filter(is_retained), num_retained, target_num_files
        ).write.parquet(path)
        result = result._replace(
            path=path, files_after=len(spark.read.parquet(path).inputFiles())
        )
    logger.info("%s: %s", layout.table, result)
    return result


def _partition_into_files(df: DataFrame, count: int, num_files: int) -> DataFrame:
    """Repartition into one contiguous time range per file, made of non-overlapping sorted runs.

    Each write task streams its runs in shuffle arrival order, without sorting across runs.
    """
    runs_per_file = max(math.ceil(count / num_files / _RUN_ROWS), 1)
    # The position tie-breaker splits skewed timestamps, even exact duplicates, across partitions.
    sorted_runs = (
        df.withColumn("position", monotonically_increasing_id())
        .repartitionByRange(num_files * runs_per_file, "ts", "position")
        .drop("position")
        .sortWithinPartitions("ts")
    )
    return sorted_runs.repartitionById(
        num_files, expr(f"int(spark_partition_id() div {runs_per_file})")
    )
