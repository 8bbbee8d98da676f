"""Exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, expr, lit

from fleetpulse.sources.scratch import stash, materialize, work_folder

SORT_LIMIT = 1_000_000

# Histogram bins per doubling of the value, from coarse to fine. Doubles span about 4,200
# doublings, so the first pass has a bounded number of bins per group. Each bin splits into at most
# a million finer bins, and a bin at the finest level holds at most a few thousand distinct doubles.
_BINS_PER_DOUBLING = (2**4, 2**24, 2**44)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Return the finite ``value`` at ascending rank ceil(p * n / 100) per group and percent p.

    Output columns are the keys, ``percent``, ``value``, ``total`` (n) and ``above``, the number of
    strictly greater values. The input is scanned once to count each distinct value. No task sorts
    more than ``sort_limit`` values per group: while a group may exceed that limit, a histogram
    narrows the candidates to the bins that contain the target ranks.
    """
    value_counts = df.groupBy(*keys, "value").agg(expr("count(*) AS weight"))
    with work_folder(df.sparkSession, "percentiles") as folder:
        value_counts, stats = stash(value_counts, folder, values=count("*"))
        # "before" is the number of values in the group that precede each candidate range.
        candidates = value_counts.selectExpr(
            "*", "0L AS before", "bigint(NULL) AS total"
        )

        max_sort_size = stats["values"]
        for bins_per_doubling in _BINS_PER_DOUBLING:
            if max_sort_size <= sort_limit:
                break
            candidates, max_sort_size = _narrow_candidates(
                candidates, keys, percents, bins_per_doubling, folder
            )

        percent = explode(lit(list(percents))).alias("percent")
        return materialize(
            _add_cumulative_counts(candidates, keys, "value")
            .select("*", percent)
            .filter(_contains_percentile_expr("percent"))
            .selectExpr(
                *keys, "percent", "value", "total", "total - before - weight AS above"
            )
        )


def histogram_bin(bins_per_doubling: int) -> Column:
    """Return a log-scale histogram bin index that is monotonic in the finite ``value``."""
    magnitude = f"floor((log2(abs(value)) + 1100) * {bins_per_doubling})"
    return expr(f"if(value = 0, 0, bigint(sign(value)) * {magnitude})")


def _contains_percentile_expr(percent: str | int) -> str:
    return f"({percent} * total + 99) div 100 BETWEEN before + 1 AND before + weight"


def _add_cumulative_counts(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame:
    """Compute ``before`` and ``total`` for each row of each candidate range."""
    range_window = Window.partitionBy(*keys, "before").orderBy(order_col)
    preceding_count = F.sum("weight").over(
        range_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_frame = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "before": col("before") + coalesce(preceding_count, lit(0)),
            "total": coalesce("total", F.sum("weight").over(full_frame)),
        }
    )


def _narrow_candidates(
    candidates: DataFrame,
    keys: Sequence[str],
    percents: Sequence[int],
    bins_per_doubling: int,
    folder: str,
) -> tuple[DataFrame, int]:
    """Return the candidates in bins containing a target rank, and those bins' max distinct count."""
    binned = candidates.withColumn("cell", histogram_bin(bins_per_doubling))
    histogram = binned.groupBy(*keys, "before", "total", "cell").agg(
        expr("sum(weight) AS weight"), expr("count(*) AS distinct_values")
    )
    target_bins, stats = stash(
        _add_cumulative_counts(histogram, keys, "cell").filter(
            " OR ".join(map(_contains_percentile_expr, percents))
        ),
        folder,
        largest=expr("nvl(max(distinct_values), 0)"),
    )
    bin_offsets = target_bins.select(*keys, "cell", "before", "total")
    narrowed = (
        binned.drop("before", "total").join(bin_offsets, [*keys, "cell"]).drop("cell")
    )
    return narrowed, stats["largest"]
