"""Join group aggregates back to their rows, using salting to handle skewed groups.

A window function would send a whole group to one task. Instead, groups are partially aggregated map
side, with a bitmask recording which salts occur in each. The aggregates are then replicated for
only those salts, so a hot group is joined across many partitions and a one-row group adds one row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, pmod, xxhash64

_NUM_SALTS = 64


def salt_column(*hash_cols: Column | str) -> Column:
    """Build the ``salt`` column by hashing columns that vary within a group."""
    return pmod(xxhash64(*hash_cols), _NUM_SALTS).cast("int").alias("salt")


def aggregate_salted(
    df: DataFrame, keys: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Compute the named aggregates per group of salted rows, for ``join_group_aggregates``."""
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return df.groupBy(*keys).agg(
        expr("bit_or(shiftleft(1L, salt)) AS salts"), *agg_exprs
    )


def join_group_aggregates(
    df: DataFrame, aggregates: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join salted rows to their group's aggregates. The join keys must not be null."""
    salt_expr = expr(
        f"explode(filter(sequence(0, {_NUM_SALTS - 1}), s -> getbit(salts, s) = 1))"
    )
    replicated = aggregates.withColumn("salt", salt_expr).drop("salts")
    return df.join(replicated.hint("merge"), [*keys, "salt"], how)
