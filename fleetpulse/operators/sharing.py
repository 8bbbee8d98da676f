"""Helpers for reusing intermediate results without recomputing them."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame


def add_optimizer_barrier(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the same rows behind a barrier that blocks predicate pushdown and column pruning.

    Without it, pushing down a filter on a parsed column duplicates the parse expression, and two
    consumers of one aggregate are pruned into different plans that each scan and shuffle the input.
    With the barrier both share a plan, so Spark reuses the shuffle. Nothing is persisted.

    ``keys`` bypass the barrier to preserve any partitioning on them, and come first in the output.
    """
    non_key_cols = ", ".join(f"`{name}`" for name in rows.columns if name not in keys)
    return rows.selectExpr(*keys, f"inline(array(struct({non_key_cols})))")


@contextmanager
def cached(rows: DataFrame, *, eager: bool = True) -> Iterator[DataFrame]:
    """Cache a DataFrame that feeds several writes, so that it is read and parsed once.

    ``eager`` materializes the cache up front, because concurrent writes would each compute it.
    Callers can skip that pass by completing one write of all partitions before starting the rest.
    """
    try:
        rows.persist()
        if eager:
            rows.count()
        yield rows
    finally:
        rows.unpersist()


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
