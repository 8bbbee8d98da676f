"""Assign row numbers within large groups without shuffling a whole group into one task."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from fleetpulse.operators.skew import Lookup
from fleetpulse.sources.scratch import materialize


def add_row_number(
    df: DataFrame, output_col: str, group_col: str, *order_by: Column | str
) -> DataFrame:
    """Add ``output_col``, the 1-based row number within each group, ordered by ``order_by``."""
    sorted_df = df.orderBy(group_col, *order_by).withColumn(
        "piece", spark_partition_id()
    )
    return add_row_number_presorted(sorted_df, output_col, group_col, "piece")


def add_row_number_presorted(
    df: DataFrame, output_col: str, group_col: str, partition_col: str
) -> DataFrame:
    """Add per-group row numbers to rows that are already sorted.

    Rows with the same ``group_col`` and ``partition_col`` must be in the same Spark partition.
    Each task assigns sequential IDs, which are shifted by an offset looked up per group and
    partition. The IDs are materialized because recomputation could change partition boundaries.
    """
    with_ids = materialize(df.withColumn(output_col, monotonically_increasing_id()))
    partition_stats = with_ids.groupBy(group_col, partition_col).agg(
        count("*").alias("group_rows"), F.max(output_col).alias("last_count")
    )
    last_row_number = F.sum("group_rows").over(
        Window.partitionBy(group_col).orderBy(partition_col)
    )
    offsets = partition_stats.select(
        group_col,
        partition_col,
        "group_rows",
        (last_row_number - col("last_count")).alias("shift"),
    )
    with_offsets = Lookup(offsets, group_col, partition_col).attach(with_ids)
    return with_offsets.withColumn(output_col, col(output_col) + col("shift")).drop(
        partition_col, "shift"
    )
