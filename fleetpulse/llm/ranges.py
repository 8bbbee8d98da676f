"""Range partitioning for global ordering without an unpartitioned window.

There is one range per shuffle partition, and only each range's min and max keys are collected.
These bounds are computed from the key column alone and embedded as literals, so partition
assignment is deterministic across task retries.
"""

import json
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    col,
    explode,
    from_json,
    get,
    lit,
    pmod,
    spark_partition_id,
    when,
)
from pyspark.sql.types import ArrayType, DataType, LongType

from fleetpulse.operators.skew import shuffle_partitions


def partition_by_range(df: DataFrame, key: str) -> DataFrame:
    """Add a ``range`` index that increases with the key, and put each range in its own partition.

    The key must be a numeric or string column. Null keys go to the first range.
    """
    num_ranges, lower_bounds, _ = _compute_range_bounds(df, key)
    ranged_df = df.withColumn(
        "range", _find_range_index(col(key), lower_bounds, num_ranges)
    )
    return ranged_df.repartitionById(num_ranges, col("range"))


def partition_by_overlapping_range(
    df: DataFrame, key: str, cyclic: bool = False
) -> DataFrame:
    """Partition like ``partition_by_range``, also replicating boundary rows to adjacent ranges.

    This colocates every row with its predecessor and successor. ``side`` is 0 for a range's own
    rows, and -1 or 1 for rows copied from the previous or next range. If ``cyclic``, the order
    wraps around so that the first row follows the last.
    """
    ranged_df, num_ranges = with_overlapping_ranges(df, key, cyclic)
    return ranged_df.repartitionById(num_ranges, col("range"))


def with_overlapping_ranges(
    df: DataFrame, key: str, cyclic: bool = False
) -> tuple[DataFrame, int]:
    """Return the pre-shuffle rows of ``partition_by_overlapping_range`` and the range count."""
    num_ranges, lower_bounds, upper_bounds = _compute_range_bounds(df, key)
    ranged_df = df.withColumn(
        "range", _find_range_index(col(key), lower_bounds, num_ranges)
    )
    sides = array(
        lit(0),
        when(col(key) == get(lower_bounds, "range"), 1),
        when(col(key) == get(upper_bounds, "range"), -1),
    )
    target_range = col("range") - col("side")
    overlapping_df = (
        ranged_df.withColumn("side", explode(array_compact(sides)))
        .filter(lit(cyclic) | target_range.between(0, num_ranges - 1))
        .withColumn("range", pmod(target_range, num_ranges))
    )
    return overlapping_df, num_ranges


def range_prefix_sum(ranged_df: DataFrame, amount: Column) -> Column:
    """Return the sum of ``amount`` over all ranges preceding each row's ``range``."""
    sums_by_range = dict(ranged_df.groupBy("range").agg(F.sum(amount)).collect())
    ordered_sums = (
        sums_by_range.get(index) or 0 for index in range(max(sums_by_range, default=0))
    )
    return get(
        _array_literal(list(accumulate(ordered_sums, initial=0)), LongType()), "range"
    )


def _array_literal(values: list, element_type: DataType) -> Column:
    """Build an array that is a single literal in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(values)), ArrayType(element_type))


def _compute_range_bounds(df: DataFrame, key: str) -> tuple[int, Column, Column]:
    """Return the range count and the inclusive lower and upper bounds as array literals."""
    keys_df = (
        df.select(key)
        .dropna()
        .repartitionByRange(shuffle_partitions(df.sparkSession), key)
    )
    partition_stats = (
        keys_df.groupBy(spark_partition_id()).agg(F.min(key), F.max(key)).collect()
    )
    bounds = [row[1:] for row in sorted(partition_stats)]
    key_type = df.schema[key].dataType
    lower_bounds, upper_bounds = (
        _array_literal([pair[i] for pair in bounds], key_type) for i in (0, 1)
    )
    return max(len(bounds), 1), lower_bounds, upper_bounds


def _find_range_index(key: Column, lower_bounds: Column, num_ranges: int) -> Column:
    """Binary search for the last range whose lower bound is at most the key."""
    steps = lit([1 << bit for bit in reversed(range(num_ranges.bit_length()))])
    return aggregate(
        steps,
        lit(0),
        lambda index, step: when(
            get(lower_bounds, index + step) <= key, index + step
        ).otherwise(index),
    )
