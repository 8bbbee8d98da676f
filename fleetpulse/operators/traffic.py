"""Message volume and ingestion lag metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetpulse.functions.clock import MINUTE, floor_time, seconds_between
from fleetpulse.layouts import POSITION_COLUMNS
from fleetpulse.operators.messages import decode
from fleetpulse.operators.quantiles import exact_percentiles
from fleetpulse.operators.sharing import add_optimizer_barrier
from fleetpulse.sources.scratch import stash

OFFSETS_PER_BLOCK = 1 << 16


def count_messages_by_topic(messages: DataFrame) -> DataFrame:
    """Count all and well-formed messages per topic, unknown ones included, plus a grand total."""
    counts = add_optimizer_barrier(
        decode(messages)
        .groupBy("topic")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(reason IS NULL) AS well_formed"),
        )
    )
    return counts.withColumn("total_messages", counts.agg(F.sum("messages")).scalar())


def mark_out_of_order(
    readings: DataFrame, block_offsets: int = OFFSETS_PER_BLOCK
) -> DataFrame:
    """Add ``out_of_order``, true if a lower offset in the partition has a later ``sample_time``.

    The running maximum is computed within offset blocks and then across the block maxima, so a
    topic partition is never sorted in a single task.
    """
    partition_keys = ["topic", "partition_id"]
    block_keys = [*partition_keys, "block"]
    with_blocks = readings.withColumn("block", expr(f"msg_offset div {block_offsets}"))

    def max_preceding_time(keys: list[str], order_col: str) -> Column:
        frame = (
            Window.partitionBy(*keys)
            .orderBy(order_col)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("sample_time").over(frame)

    preceding_block_max = (
        with_blocks.groupBy(*block_keys)
        .agg(expr("max(sample_time) AS sample_time"))
        .select(
            *block_keys,
            max_preceding_time(partition_keys, "block").alias("before_block"),
        )
    )
    return (
        with_blocks.withColumn(
            "within_block", max_preceding_time(block_keys, "msg_offset")
        )
        .join(preceding_block_max.hint("merge"), block_keys)
        .selectExpr(
            *readings.columns,
            "nvl(sample_time < greatest(before_block, within_block), false) AS out_of_order",
        )
    )


def lag_by_minute(readings: DataFrame) -> DataFrame:
    """Return the mean, p95 and maximum lag in seconds per topic and arrival minute."""
    keys = ["topic", "minute_start"]
    arrivals, _ = stash(
        readings.select(
            *POSITION_COLUMNS,
            "sample_time",
            floor_time("broker_ts", MINUTE).alias("minute_start"),
            seconds_between("sample_time", "broker_ts").alias("value"),
        )
    )
    summary = (
        mark_out_of_order(arrivals)
        .groupBy(*keys)
        .agg(
            expr("count(*) AS messages"),
            expr("avg(value) AS mean_lag"),
            expr("max(value) AS max_lag"),
            expr("count_if(out_of_order) AS out_of_order"),
        )
    )
    return summary.join(exact_percentiles(arrivals, keys, [95]), keys).selectExpr(
        *keys, "messages", "mean_lag", "value AS p95_lag", "max_lag", "out_of_order"
    )


def estimate_clock_skew(readings: DataFrame) -> DataFrame:
    """Estimate clock skew per server from messages whose ``broker_ts`` precedes ``sample_time``.

    ``seconds_ahead`` is the largest such difference, or 0. Because of transit latency, it is a lower
    bound on the skew. A clock that runs ahead assigns readings to the wrong windows and advances
    the watermark past other servers' data.
    """
    return (
        readings.withColumn("ahead", seconds_between("broker_ts", "sample_time"))
        .groupBy("server_id")
        .agg(
            expr("count(*) AS messages"),
            expr("count_if(ahead > 0) AS early_messages"),
            expr("greatest(max(ahead), 0) AS seconds_ahead"),
        )
    )
