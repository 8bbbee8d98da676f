"""Persisted alert history with support for backfilling a time range."""

from datetime import date, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from fleetpulse.config import DEFAULT_DAY, EARLIEST_PAIR, AlertJob
from fleetpulse.functions.clock import timestamp_literal, utc_datetime
from fleetpulse.operators.alerts import alert_schema, alert_windows
from fleetpulse.operators.readings import readings_between, to_readings
from fleetpulse.sources.sliced import SlicedTable, time_slice, time_slices


class AlertHistory:
    """A job's labelled windows for one day of raw data, partitioned by time slice."""

    def __init__(
        self, spark: SparkSession, path: str, job: AlertJob, day: date = DEFAULT_DAY
    ):
        self._job = job
        self._day = day
        self._table = SlicedTable(
            spark, path, alert_schema(job), time_slice("window_start")
        )

    def read(self) -> DataFrame:
        """Read the stored windows."""
        return self._table.read()

    def is_empty(self) -> bool:
        """Return True if no windows are stored."""
        return not self._table.slices()

    def rebuild(self, first_df: DataFrame, second_df: DataFrame) -> None:
        """Recompute and overwrite the full history from the job's two raw tables."""
        readings = (to_readings(df, self._day) for df in (first_df, second_df))
        self._table.replace(self._table.slices(), alert_windows(*readings, self._job))

    def backfill(
        self,
        first_df: DataFrame,
        second_df: DataFrame,
        start: time,
        end: time,
        thresholds: tuple[float | None, float | None],
    ) -> None:
        """Recompute the windows starting in ``[start, end)`` with the given thresholds.

        If ``end <= start``, the range extends to the end of the day. The range filter is pushed
        down to the raw table scans, and only the affected slices are rewritten.
        """
        start_ts = utc_datetime(self._day, start)
        end_ts = (
            utc_datetime(self._day, end)
            if end > start
            else utc_datetime(self._day + timedelta(days=1))
        )
        window_start = col("window_start")
        in_range = (window_start >= timestamp_literal(start_ts)) & (
            window_start < timestamp_literal(end_ts)
        )

        job, scan_start = self._job.with_thresholds(*thresholds), start_ts
        if job.first_window == EARLIEST_PAIR:
            if (
                self.read()
                .filter(window_start <= timestamp_literal(start_ts))
                .isEmpty()
            ):
                # The history begins after the range start, so rescan to find the earliest pair.
                scan_start = utc_datetime(self._day)
            else:
                job = job.with_all_windows()

        scan_end = end_ts + timedelta(seconds=job.window.size)
        readings = (
            readings_between(df, self._day, scan_start, scan_end)
            for df in (first_df, second_df)
        )
        recomputed_df = alert_windows(*readings, job).filter(in_range)
        slices = time_slices(int(start_ts.timestamp()), int(end_ts.timestamp()))
        unchanged_df = self._table.read(slices).filter(~in_range)
        self._table.replace(slices, unchanged_df.unionByName(recomputed_df))
