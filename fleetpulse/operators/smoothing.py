"""Time-decayed exponential moving average, with each server's series split across tasks."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lit, struct, unix_seconds

from fleetpulse.functions.clock import floor_time, seconds_between
from fleetpulse.operators.readings import BLOCK_SECONDS, SAMPLE_KEY, mean_per_sample_key

# Running sums are rescaled to the start of a fixed period (an "era"), so that weights stay below
# 2^900 and fit in a double. Terms more than a full era old have decayed by 2^-900, beyond double
# precision.
_HALF_LIVES_PER_ERA = 900


def smooth_exponentially(
    readings: DataFrame, metric: str, half_life: int = 30
) -> DataFrame:
    """Return the mean ``value`` and its exponential moving average ``smoothed`` per sample key.

    With w = 0.5 ^ (seconds since the previous sample / half_life), the series starts at the first
    value and follows s[i] = w * s[i-1] + (1 - w) * x[i]. Unrolled, s[i] is x[i] plus every earlier
    delta x[j-1] - x[j], decayed since the time of x[j-1]. This is a prefix sum, so it can be
    computed within time blocks and then across them.
    """

    def growth_factor(start_col: str, end_col: str) -> Column:
        return F.pow(2.0, seconds_between(start_col, end_col) / half_life)

    # "steps" and "carried" are sums of deltas, scaled to the start of their block.
    block_window = Window.partitionBy("server_id", "block").orderBy("sample_time")
    delta = expr("previous.value - value") * growth_factor(
        "block", "previous.sample_time"
    )
    samples = (
        mean_per_sample_key(readings, metric)
        .withColumn("block", floor_time("sample_time", BLOCK_SECONDS))
        .withColumn("previous", lag(struct("sample_time", "value")).over(block_window))
        .withColumn("steps", _coalesce_zero(F.sum(delta).over(block_window)))
    )

    era_seconds = _HALF_LIVES_PER_ERA * half_life
    server_window = Window.partitionBy("server_id").orderBy("block")
    era_window = Window.partitionBy("server_id", "era").orderBy("block")
    cross_era_window = Window.partitionBy("server_id").orderBy(unix_seconds("era"))
    scaled_sum = F.sum(expr("entry + steps") * growth_factor("era", "block"))
    current_era_sum = _coalesce_zero(
        scaled_sum.over(era_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    previous_era_sum = _coalesce_zero(
        scaled_sum.over(cross_era_window.rangeBetween(-era_seconds, -era_seconds))
    )
    preceding_sum = (
        current_era_sum + previous_era_sum * 0.5**_HALF_LIVES_PER_ERA
    ) * growth_factor("block", "era")
    blocks = (
        samples.groupBy("server_id", "block")
        .agg(
            expr("min_by(value, sample_time) AS value"),
            expr(
                "struct(max(sample_time) sample_time, max_by(value, sample_time) value) AS end"
            ),
            expr("max_by(steps, sample_time) AS steps"),
        )
        .withColumn("previous", lag("end").over(server_window))
        .withColumns(
            {"entry": _coalesce_zero(delta), "era": floor_time("block", era_seconds)}
        )
        .select("server_id", "block", (col("entry") + preceding_sum).alias("carried"))
    )

    smoothed = col("value") + expr("carried + steps") * growth_factor(
        "sample_time", "block"
    )
    # The samples are already sorted by block. As the outer side of the join they get no inferred
    # null filter, so both sides reuse the same shuffle of the samples.
    joined = samples.join(blocks.hint("merge"), ["server_id", "block"], "left")
    return joined.select(*SAMPLE_KEY, "value", smoothed.alias("smoothed"))


def _coalesce_zero(column: Column) -> Column:
    return coalesce(column, lit(0.0))
