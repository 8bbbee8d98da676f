"""Detect sustained level shifts by binary segmentation of each server's per-minute means."""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, expr, inline, pandas_udf

from fleetpulse.functions.clock import MINUTE, floor_time
from fleetpulse.operators.readings import filter_plausible_readings

# Gains within this relative tolerance are tied, so summation order does not affect the result.
_TIE_TOLERANCE = 1e-12


def detect_level_segments(
    readings: DataFrame, metric: str, min_gain: float = 500.0, min_minutes: int = 2
) -> DataFrame:
    """Split each server's time series into segments of ``minutes`` points with mean ``level``.

    A segment is split at the point that most reduces the sum of squared errors, provided the gain
    exceeds ``min_gain`` and each side keeps at least ``min_minutes`` points. Readings are first
    aggregated by minute in Spark, so a series has at most 1,440 points per day.
    """
    series = (
        filter_plausible_readings(readings, metric)
        .groupBy("server_id", floor_time("sample_time", MINUTE).alias("minute"))
        .agg(avg(metric).alias("mean"))
        .groupBy("server_id")
        .agg(expr("sort_array(collect_list(struct(minute, mean))) AS entries"))
    )
    segments = _binary_segmentation(col("entries.mean"), min_gain, min_minutes)
    return series.select("*", inline(segments)).selectExpr(
        "server_id",
        "entries[start].minute AS first_minute",
        "entries[stop - 1].minute AS last_minute",
        "bigint(stop - start) AS minutes",
        "level",
    )


def _binary_segmentation(means: Column, min_gain: float, min_size: int) -> Column:
    """Segment each array of means with a pandas UDF.

    The helpers are nested so that they are pickled by value and need only NumPy on the executors.
    """

    def find_best_split(values: np.ndarray) -> int | None:
        splits = np.arange(min_size, len(values) - min_size + 1)
        if not len(splits):
            return None
        cusum = np.cumsum(values - values.mean())[splits - 1]
        gains = cusum**2 * len(values) / (splits * (len(values) - splits))
        max_gain = gains.max()
        return (
            int(splits[np.argmax(gains >= max_gain * (1 - _TIE_TOLERANCE))])
            if max_gain > min_gain
            else None
        )

    def segment_series(values: np.ndarray) -> list[dict]:
        pending, segments = [(0, len(values))], []
        while pending:
            start, stop = pending.pop()
            split = find_best_split(values[start:stop])
            if split is None:
                segments.append(
                    {"start": start, "stop": stop, "level": values[start:stop].mean()}
                )
            else:
                pending += [(start, start + split), (start + split, stop)]
        return segments

    @pandas_udf("array<struct<start: int, stop: int, level: double>>")
    def segment(series: pd.Series) -> pd.Series:
        return series.map(segment_series)

    return segment(means)
