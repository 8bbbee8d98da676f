"""Skew-aware inner join that outputs every matching pair, even if a key has billions of them.

Adaptive query execution cannot be relied on to split such keys: it detects skew by compressed input
size, duplicate rows compress to almost nothing, and m + n input rows can produce m * n output rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from fleetpulse.operators.groups import (
    join_group_aggregates,
    salt_column,
    aggregate_salted,
)
from fleetpulse.operators.sharing import add_optimizer_barrier, union_all
from fleetpulse.operators.skew import HOT_KEY_ROWS, repeat_rows, spread

# Hot keys are tracked by hash bucket to bound the size of the collected list.
_NUM_BUCKETS = 1 << 18

# Approximate number of distinct rows per side in one tile of a hot key's cross product.
_TILE_SIZE = 256


class SkewedJoin:
    """Inner join on ``keys`` that detects hot keys with one count over ``left`` and ``right``.

    If ``right`` is omitted, it is assumed to have one row per key. Regular keys use a plain
    sort-merge join. For keys with at least HOT_KEY_ROWS pairs, rows are deduplicated before the
    shuffle, joined in hash-assigned tiles, and then replicated to restore the duplicates. The join
    does not depend on input partitioning, and filters are still pushed down to the scans.
    """

    def __init__(
        self, keys: Sequence[str], left: DataFrame, right: DataFrame | None = None
    ):
        self._keys = list(keys)
        self._hash = f"xxhash64({', '.join(keys)})"
        key_hashes = union_all(
            df.selectExpr(f"{self._hash} AS key", f"{is_left} AS is_left")
            for is_left, df in ((True, left), (False, right))
            if df is not None
        )
        pair_count = "greatest(count_if(is_left), 1D) * greatest(count_if(NOT is_left), 1D) AS pairs"
        hot_keys = (
            key_hashes.groupBy("key")
            .agg(expr(pair_count))
            .filter(f"pairs >= {HOT_KEY_ROWS}")
        )
        self._buckets = hot_keys.selectExpr(
            f"collect_set(pmod(key, {_NUM_BUCKETS}))"
        ).first()[0]

    def join(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join the constructor's inputs, or any subset of them. They must share only key columns.

        Neither side is broadcast: readings compress so well that file size is a poor size estimate.
        """
        if not self._buckets:
            return left.join(right.hint("merge"), self._keys)
        bucket_list = ", ".join(f"{bucket}L" for bucket in self._buckets)
        is_hot_key = expr(f"pmod({self._hash}, {_NUM_BUCKETS}) IN ({bucket_list})")
        regular = left.filter(~is_hot_key).join(
            right.filter(~is_hot_key).hint("merge"), self._keys
        )
        return regular.unionByName(
            self._in_tiles(left.filter(is_hot_key), right.filter(is_hot_key))
        )

    def _in_tiles(self, left: DataFrame, right: DataFrame) -> DataFrame:
        sides = union_all(
            [
                left.withColumn("is_left", lit(True)),
                right.withColumn("is_left", lit(False)),
            ]
        )
        deduped = add_optimizer_barrier(
            sides.groupBy(*sides.columns)
            .count()
            .select("*", salt_column(*sides.columns))
        )
        part_counts = aggregate_salted(
            deduped,
            self._keys,
            left_parts=expr(f"ceil(count_if(is_left) / {_TILE_SIZE})"),
            right_parts=expr(f"ceil(count_if(NOT is_left) / {_TILE_SIZE})"),
        )
        with_part_counts = add_optimizer_barrier(
            join_group_aggregates(
                deduped,
                part_counts.filter("least(left_parts, right_parts) > 0"),
                self._keys,
            )
        )
        tile_keys = [*self._keys, "left_part", "right_part"]

        def assign_tiles(df: DataFrame, side: str, other_side: str) -> DataFrame:
            tiled = with_part_counts.filter(
                col("is_left") == (side == "left")
            ).selectExpr(
                *df.columns,
                f"count AS {side}_copies",
                f"pmod(xxhash64({', '.join(df.columns)}), {side}_parts) AS {side}_part",
                f"explode(sequence(0, {other_side}_parts - 1)) AS {other_side}_part",
            )
            return spread(tiled, *tile_keys).hint("merge")

        pairs = assign_tiles(left, "left", "right").join(
            assign_tiles(right, "right", "left"), tile_keys
        )
        columns = dict.fromkeys([*left.columns, *right.columns])
        return repeat_rows(
            pairs.selectExpr(*columns, "left_copies * right_copies AS copies"), "copies"
        )
