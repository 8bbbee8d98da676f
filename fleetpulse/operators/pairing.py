"""Join two metrics on the sample key (server and time).

A key with m rows on one side and n on the other has m * n pairs. Aggregations never materialize
them: each side is aggregated per key and weighted by the other side's row count. Duplicates from a
retry storm are therefore reduced before the shuffle instead of fanning out after it.

Aggregate columns are named by side and function: ``first_sum``, ``second_count`` and so on.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from fleetpulse.config import AlertJob, Signal
from fleetpulse.functions.labels import alert_label, exceeds
from fleetpulse.functions.numbers import finite_or_null, is_finite
from fleetpulse.operators.crowded_join import SkewedJoin
from fleetpulse.operators.readings import SAMPLE_KEY

_OPPOSITE_SIDE = {"first": "second", "second": "first"}

# The partial aggregates each statistic needs, and the functions that compute them from readings.
_PARTIAL_AGGREGATES = {"avg": {"count": count, "sum": F.sum}, "max": {"max": F.max}}


def aggregate_signal_pairs(
    first: DataFrame, second: DataFrame, job: AlertJob, *, deduplicate: bool = False
) -> DataFrame:
    """Compute pair aggregates for two signals. With ``deduplicate``, identical rows count once."""
    sides = union_sides(first, second, job)
    return compute_pair_aggregates(
        aggregate_by_sample_key(sides.distinct() if deduplicate else sides, job), job
    )


def union_sides(first: DataFrame, second: DataFrame, job: AlertJob) -> DataFrame:
    """Union both signals' readings, with an ``is_first`` flag and a finite or null ``value``."""

    def select_side(readings: DataFrame, signal: Signal, is_first: bool) -> DataFrame:
        value = _signal_value(signal).alias("value")
        return readings.select(*SAMPLE_KEY, lit(is_first).alias("is_first"), value)

    return select_side(first, job.first, True).union(
        select_side(second, job.second, False)
    )


def assign_sides_by_topic(
    readings: DataFrame, job: AlertJob, *extra_cols: str
) -> DataFrame:
    """Like ``union_sides``, but for one DataFrame with readings from both of the job's topics."""
    is_first = col("topic") == job.first.layout.topic
    value = when(is_first, _signal_value(job.first)).otherwise(
        _signal_value(job.second)
    )
    return readings.select(
        *SAMPLE_KEY, *extra_cols, is_first.alias("is_first"), value.alias("value")
    )


def aggregate_by_sample_key(
    sides: DataFrame, job: AlertJob, *extra_keys: str
) -> DataFrame:
    """Compute each side's ``_row_count`` and partial aggregates per sample key."""
    agg_exprs = []
    for side, is_side in (("first", col("is_first")), ("second", ~col("is_first"))):
        agg_exprs.append(count_if(is_side).alias(f"{side}_row_count"))
        for agg_name, agg_func in _PARTIAL_AGGREGATES[job.statistic].items():
            agg_exprs.append(
                agg_func(when(is_side, col("value"))).alias(f"{side}_{agg_name}")
            )
    return sides.groupBy(*SAMPLE_KEY, *extra_keys).agg(*agg_exprs)


def compute_pair_aggregates(sample_aggs: DataFrame, job: AlertJob) -> DataFrame:
    """Compute ``pair_count`` and the pair aggregates for each sample key present on both sides."""
    columns = ["first_row_count * second_row_count AS pair_count"]
    for side, other_side in _OPPOSITE_SIDE.items():
        for agg_name in _PARTIAL_AGGREGATES[job.statistic]:
            name = f"{side}_{agg_name}"
            columns.append(
                name
                if agg_name == "max"
                else f"{name} * {other_side}_row_count AS {name}"
            )
    return sample_aggs.selectExpr(*SAMPLE_KEY, *columns).filter("pair_count > 0")


def compute_incremental_pair_aggregates(
    sample_aggs: DataFrame, job: AlertJob, *extra_cols: str
) -> DataFrame:
    """Aggregate only the newly added pairs, given new per-key aggregates and their ``old_`` values.

    New rows pair with all rows on the other side, and existing rows with its new rows. Merging the
    result into stored windows matches a full recomputation, no matter how late the rows arrive.
    """

    def increment_sql(name: str, other_side: str) -> str:
        new_value = f"nvl({name}, 0)"
        old_value = f"nvl(old_{name}, 0)"
        new_other_count = f"nvl({other_side}_row_count, 0)"
        old_other_count = f"nvl(old_{other_side}_row_count, 0)"
        return f"{new_value} * ({new_other_count} + {old_other_count}) + {old_value} * {new_other_count}"

    columns = [f"{increment_sql('first_row_count', 'second')} AS pair_count"]
    for side, other_side in _OPPOSITE_SIDE.items():
        for agg_name in _PARTIAL_AGGREGATES[job.statistic]:
            name = f"{side}_{agg_name}"
            agg_sql = (
                f"greatest({name}, old_{name})"
                if agg_name == "max"
                else increment_sql(name, other_side)
            )
            columns.append(f"{agg_sql} AS {name}")
    return sample_aggs.selectExpr(*SAMPLE_KEY, *extra_cols, *columns).filter(
        "pair_count > 0"
    )


def aggregates_schema(job: AlertJob) -> str:
    """Return the DDL schema of the partial aggregate columns for the job's two signals."""
    return ", ".join(
        f"{side}_{agg_name} {'bigint' if agg_name == 'count' else 'double'}"
        for side in _OPPOSITE_SIDE
        for agg_name in _PARTIAL_AGGREGATES[job.statistic]
    )


def join_samples(first: DataFrame, second: DataFrame, job: AlertJob) -> DataFrame:
    """Return one row per pair, with both readings as stored and non-finite values set to null.

    Every pair is output, so duplicate keys fan out.
    """
    left, right = (
        readings.select(*SAMPLE_KEY, finite_or_null(signal.metric).alias(signal.metric))
        for readings, signal in ((first, job.first), (second, job.second))
    )
    return SkewedJoin(SAMPLE_KEY, left, right).join(left, right)


def join_breaching_samples(
    first: DataFrame, second: DataFrame, job: AlertJob
) -> DataFrame:
    """Return labeled pairs of finite readings where at least one value exceeds its threshold.

    The threshold filters are pushed down to the scans, so non-breaching pairs are never built.
    """
    left_metric = job.first.metric
    right_metric = job.second.metric
    left = first.filter(is_finite(left_metric)).select(*SAMPLE_KEY, left_metric)
    right = second.filter(is_finite(right_metric)).select(*SAMPLE_KEY, right_metric)
    left_exceeds = exceeds(left_metric, job.first.threshold)
    right_exceeds = exceeds(right_metric, job.second.threshold)
    skewed_join = SkewedJoin(SAMPLE_KEY, first, second)
    left_breaches = skewed_join.join(left.filter(left_exceeds), right)
    right_only_breaches = skewed_join.join(
        left.filter(~left_exceeds), right.filter(right_exceeds)
    )
    label = alert_label(job, left_metric, right_metric).alias("alert")
    return left_breaches.union(right_only_breaches).select(
        *SAMPLE_KEY, left_metric, right_metric, label
    )


def _signal_value(signal: Signal) -> Column:
    """Cast the reading to its raw table's type, then to double. Non-finite values become null."""
    return finite_or_null(f"double({signal.layout.number_type}({signal.metric}))")
