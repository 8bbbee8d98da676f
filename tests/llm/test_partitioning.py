"""Tests for range partitioning, which distributes a global ordering across tasks."""

from pyspark.sql import Window
from pyspark.sql.functions import explode, lag, lead, lit, spark_partition_id

from fleetpulse.llm.ranges import partition_by_overlapping_range, partition_by_range
from tests.comparison import assert_same_rows, collect_rows


def test_range_partitions_are_balanced_for_skewed_keys(spark):
    df = spark.range(4000).selectExpr("id * id * id * id AS key")
    sizes = collect_rows(
        partition_by_range(df, "key").groupBy(spark_partition_id()).count()
    )
    assert len(sizes) == 8 and max(size for _, size in sizes) < 800


def test_overlapping_ranges_include_both_neighbours_of_every_row(spark):
    keys = sorted(
        f"{prefix}{n}" for prefix in ("a", "é", "～", "😀", '"') for n in range(20)
    )
    df = spark.range(1).select(explode(lit(keys)).alias("key"))
    window = Window.partitionBy("range").orderBy("side", "key")
    partitioned = partition_by_overlapping_range(df, "key", cyclic=True)
    actual = partitioned.select(
        "side", lag("key").over(window), "key", lead("key").over(window)
    )
    expected = zip([keys[-1], *keys], keys, [*keys[1:], keys[0]])
    assert_same_rows(actual.filter("side = 0").drop("side"), expected)
