"""Convert raw rows to readings, which have a ``server_id`` and a ``sample_time`` timestamp."""

from collections.abc import Iterable
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr

from fleetpulse.config import DEFAULT_DAY
from fleetpulse.functions.clock import is_clock_time, to_timestamp_on_day, utc_datetime
from fleetpulse.functions.numbers import is_finite, is_plausible
from fleetpulse.layouts import KEY_COLUMNS, METRICS
from fleetpulse.operators.sharing import union_all

# Identifies one server at one timestamp. Retries and corrections produce duplicate keys.
SAMPLE_KEY = ("server_id", "sample_time")
SAMPLE_KEY_SCHEMA = "server_id string, sample_time timestamp"

# Time-ordered operations run within blocks of this length, then across the per-block aggregates.
# At any reporting rate, a block has at most a million timestamps and a day has 86,400 blocks.
BLOCK_SECONDS = 1


def has_valid_key() -> Column:
    """Check that a raw row has a server ID and a valid time of day. False or null otherwise."""
    return expr("server_id != ''") & is_clock_time("ts")


def to_readings(raw_df: DataFrame, day: date = DEFAULT_DAY) -> DataFrame:
    """Keep raw rows with a valid key and convert ``ts`` to a timestamp on the given UTC day."""
    non_key_cols = [name for name in raw_df.columns if name not in KEY_COLUMNS]
    return raw_df.filter(has_valid_key()).select(
        "server_id", to_timestamp_on_day("ts", day).alias("sample_time"), *non_key_cols
    )


def readings_between(
    raw_df: DataFrame, day: date, start: datetime, end: datetime | None = None
) -> DataFrame:
    """``to_readings`` for the time from ``start`` to before ``end``, or to the end of the day.

    Valid clock times sort as text, and a test of the text lets the scan skip whole row groups.
    """
    midnight = utc_datetime(day)
    next_midnight = utc_datetime(day + timedelta(days=1))

    def format_bound(bound: datetime) -> str:
        if bound >= next_midnight:
            return "24:00:00"
        time_of_day = max(bound, midnight).astimezone(midnight.tzinfo).time()
        return (
            time_of_day.isoformat().rstrip("0")
            if time_of_day.microsecond
            else time_of_day.isoformat()
        )

    ts = col("ts")
    in_range = (ts >= format_bound(start)) & (ts < format_bound(end or next_midnight))
    return to_readings(raw_df.filter(in_range), day)


def filter_plausible_readings(readings: DataFrame, metric: str) -> DataFrame:
    """Return the readings for one metric, excluding nulls and sensor glitches."""
    return readings.filter(is_plausible(metric)).select(*SAMPLE_KEY, metric)


def mean_per_sample_key(readings: DataFrame, metric: str) -> DataFrame:
    """Return the mean of the plausible readings per sample key as ``value``."""
    return (
        filter_plausible_readings(readings, metric)
        .groupBy(*SAMPLE_KEY)
        .agg(avg(metric).alias("value"))
    )


def max_per_sample_key(readings: DataFrame, metric: str) -> DataFrame:
    """Return the maximum finite reading per sample key as ``value``."""
    return (
        readings.filter(is_finite(metric))
        .groupBy(*SAMPLE_KEY)
        .agg(F.max(metric).alias("value"))
    )


def unpivot_metrics(tables: Iterable[DataFrame]) -> DataFrame:
    """Unpivot and union the tables into one ``metric`` and ``value`` row per finite reading."""
    unpivoted = []
    for table in tables:
        pairs = [
            f"'{name}', double({name})" for name in table.columns if name in METRICS
        ]
        stack_expr = f"stack({len(pairs)}, {', '.join(pairs)}) AS (metric, value)"
        unpivoted.append(table.selectExpr(*SAMPLE_KEY, stack_expr))
    return union_all(unpivoted).filter(is_finite("value"))
