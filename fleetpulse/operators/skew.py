"""Joins and repartitioning for data with skewed keys."""

import math
from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from fleetpulse.sources.scratch import checkpoint, observe_metrics, stash

BROADCAST_BYTES = 32 << 20

# Keys with fewer rows than this are never worth splitting.
HOT_KEY_ROWS = 10_000

# Keys are counted in a fixed number of hash buckets, so the result stays small at any scale. Hot
# buckets are split by a fraction of the total row count that is far larger than a normal bucket.
_NUM_BUCKETS = 1 << 15
_SPLIT_FRACTION = 1 / 5_000
_MIN_SPLIT_ROWS = 1_000

# Maximum average rows per partition, and the fraction of a partition that an unsplit key may fill.
_PARTITION_ROWS = 1_000_000
_UNSPLIT_KEY_FRACTION = 1 / 8


class Lookup:
    """The smaller side of a join, materialized once with its size measured.

    ``table`` must have a flat schema. If it has one row per key with that key's row count in
    ``group_rows``, the other side need not be counted. ``metrics`` are extra aggregates observed in
    the same pass and stored in ``measured``. If ``folder`` is given, the table is stored there.
    """

    def __init__(
        self,
        table: DataFrame,
        *keys: str,
        folder: str | None = None,
        broadcast_bytes: int = BROADCAST_BYTES,
        **metrics: Column,
    ):
        materialize_fn = partial(stash, folder=folder) if folder else checkpoint
        self.table, self.measured = materialize_fn(
            table, bytes=total_bytes(table), **metrics
        )
        self._keys = list(keys)
        self._is_small = self.measured["bytes"] <= broadcast_bytes

    def attach(self, df: DataFrame, condition: str = "true") -> DataFrame:
        """Inner join ``df`` with the lookup rows that satisfy ``condition``.

        A table within the size threshold is broadcast. Otherwise both sides are salted and shuffled.
        """
        lookup_df = self.table.filter(condition).drop("group_rows")
        if self._is_small:
            return df.join(broadcast(lookup_df), self._keys)
        key_counts = self.table if "group_rows" in self.table.columns else None
        df, lookup_df = _salt_hot_keys(df, lookup_df, self._keys, key_counts)
        return df.join(lookup_df.hint("merge"), [*self._keys, "salt"]).drop("salt")


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's shuffle partition count, which is assumed to be tuned to the data."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit count to prevent AQE coalescing."""
    return df.repartition(shuffle_partitions(df.sparkSession), *keys)


class SkewProfile(NamedTuple):
    """The partition count a DataFrame needs, and a predicate that identifies its hot keys."""

    partitions: int
    is_crowded: Column


def measure_crowding(df: DataFrame, *keys: str) -> SkewProfile:
    """Profile key skew in one pass. Hash bucket collisions may flag a small key as hot."""
    bucket = pmod(xxhash64(*keys), _NUM_BUCKETS)
    counts = dict(df.groupBy(bucket).count().collect())
    total_rows = sum(counts.values())
    num_partitions = max(
        shuffle_partitions(df.sparkSession), math.ceil(total_rows / _PARTITION_ROWS)
    )
    threshold = total_rows * max(
        _UNSPLIT_KEY_FRACTION / num_partitions, _SPLIT_FRACTION
    )
    hot_buckets = [
        bucket_id for bucket_id, count in counts.items() if count > threshold
    ]
    return SkewProfile(num_partitions, bucket.isin(hot_buckets))


def repartition_round_robin(
    df: DataFrame, split_index: Column, *keys: str
) -> DataFrame:
    """Distribute each key's splits round-robin, storing the partition ID in ``task``."""
    num_partitions = shuffle_partitions(df.sparkSession)
    partition_id = pmod(F.hash(*keys).cast("long") + split_index, num_partitions).cast(
        "int"
    )
    return df.withColumn("task", partition_id).repartitionById(
        num_partitions, col("task")
    )


def repeat_rows(df: DataFrame, copies: str, portion: int = HOT_KEY_ROWS) -> DataFrame:
    """Replicate each row by the count in column ``copies``, splitting large counts across tasks."""
    split_size = f"greatest({portion}, bigint(ceil(sqrt({copies}))))"
    splits = df.withColumn(
        "done", expr(f"explode(sequence(0, {copies} - 1, {split_size}))")
    )
    explode_copies = expr(
        f"explode(array_repeat(0, int(least({copies} - done, {split_size}))))"
    )
    repartitioned = repartition_round_robin(
        splits, expr(f"done div {split_size}"), *df.columns
    )
    return repartitioned.withColumn("copy", explode_copies).drop(
        copies, "done", "task", "copy"
    )


def total_bytes(df: DataFrame) -> Column:
    """Return an aggregate that estimates the size in bytes of a DataFrame with a flat schema."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    size_exprs = [
        str(8 * len(df.columns)),
        *(f"nvl(octet_length({name}), 0)" for name in string_cols),
    ]
    return expr(f"nvl(sum({' + '.join(size_exprs)}), 0)")


def _salt_hot_keys(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    key_counts: DataFrame | None,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``salt`` column to both sides of a join on ``keys`` to split the hot keys.

    AQE skew handling is not enough: it uses compressed sizes, and duplicate rows compress to almost
    nothing. Instead ``df`` is counted, unless ``key_counts`` provides per-key row counts in
    ``group_rows``. For a hot key, ``lookup_df`` rows are replicated once per split and ``df`` rows
    are salted by input partition ID. Unlike a row hash this also splits identical rows, and unlike
    a random salt it is stable across task retries. Each row matches one lookup row, so a split is
    no more work than the tasks it came from.

    The join keys must have the same types on both sides.
    """
    bucket = pmod(xxhash64(*keys), _NUM_BUCKETS)
    if key_counts is None:
        key_counts = df.withColumn("group_rows", lit(1))
    hot_bucket_splits = _count_hot_bucket_splits(key_counts, bucket)
    if not hot_bucket_splits:
        return df.withColumn("salt", lit(0)), lookup_df.withColumn("salt", lit(0))

    splits_map = expr(
        f"map({', '.join(f'{bucket_id}L, {count}' for bucket_id, count in hot_bucket_splits.items())})"
    )
    num_splits = when(
        bucket.isin(list(hot_bucket_splits)), splits_map[bucket]
    ).otherwise(1)
    return (
        df.withColumn("salt", spark_partition_id() % num_splits),
        lookup_df.withColumn("salt", explode(sequence(lit(0), num_splits - 1))),
    )


def _count_hot_bucket_splits(key_counts: DataFrame, bucket: Column) -> dict[int, int]:
    bucket_counts, observation = observe_metrics(
        key_counts.groupBy(bucket).agg(F.sum("group_rows").alias("bucket_rows")),
        total=F.sum("bucket_rows"),
    )
    large_buckets = bucket_counts.filter(col("bucket_rows") >= HOT_KEY_ROWS).collect()
    if not large_buckets:
        return {}
    split_size = max(observation.get["total"] * _SPLIT_FRACTION, _MIN_SPLIT_ROWS)
    return {
        bucket_id: math.ceil(count / split_size)
        for bucket_id, count in large_buckets
        if count > split_size
    }
