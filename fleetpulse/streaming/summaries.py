"""Streaming summary tables. Each batch is aggregated first and then merged into the stored rows."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    lit,
    octet_length,
    struct,
    try_divide,
    zeroifnull,
)

from fleetpulse.concurrency import run_concurrently
from fleetpulse.config import CPU_MEM, Signal, SlidingWindow
from fleetpulse.functions.clock import MINUTE, floor_time, seconds_between, shift_time
from fleetpulse.layouts import METRICS, POSITION_SCHEMA
from fleetpulse.operators.messages import ARRIVAL_ORDER, messages_to_readings
from fleetpulse.operators.readings import SAMPLE_KEY, SAMPLE_KEY_SCHEMA
from fleetpulse.operators.sharing import cached
from fleetpulse.operators.silences import merge_sessions, build_partial_sessions
from fleetpulse.operators.totals import merge_aggregates, aggregate_by_window
from fleetpulse.sources.logs import BatchLog, KeyedLog, staged
from fleetpulse.sources.scratch import observe_metrics
from fleetpulse.sources.sliced import SlicedTable, time_slice
from fleetpulse.streaming.job import StreamJob

logger = logging.getLogger(__name__)


class TopicThroughput(StreamJob):
    """Count messages and payload bytes per topic and arrival minute, including unknown topics."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder, layouts=None)
        self._counters = SlicedTable(
            spark,
            f"{folder}/counters",
            "topic string, minute_start timestamp, messages bigint, payload_bytes bigint",
            time_slice("minute_start"),
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        def sum_counters(counters: DataFrame) -> DataFrame:
            return counters.groupBy("topic", "minute_start").agg(
                F.sum("messages").alias("messages"),
                F.sum("payload_bytes").alias("payload_bytes"),
            )

        increments = messages.select(
            "topic",
            floor_time("broker_ts", MINUTE).alias("minute_start"),
            lit(1).alias("messages"),
            zeroifnull(octet_length("payload")).alias("payload_bytes"),
        )
        self._counters.merge(
            sum_counters(increments),
            lambda old, new: sum_counters(old.union(new)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self._counters.read()


class LatestReadings(StreamJob):
    """Maintain the latest value per server and metric by event time, breaking ties by arrival.

    The table has five rows per server and every batch updates most servers, so it uses a single
    partition.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._latest = SlicedTable(
            spark,
            f"{folder}/latest",
            """server_id string, metric string, event_time timestamp,
               broker_ts timestamp, partition_id bigint, msg_offset bigint, reading double""",
            lit(0),
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        readings = (
            messages_to_readings(messages)
            .withColumnRenamed("sample_time", "event_time")
            .unpivot(
                ["server_id", "event_time", *ARRIVAL_ORDER],
                METRICS,
                "metric",
                "reading",
            )
            .filter("reading IS NOT NULL")
        )
        latest_readings = (
            readings.unionByName(self._latest.read())
            .groupBy("server_id", "metric")
            .agg(F.max(struct("event_time", *ARRIVAL_ORDER, "reading")).alias("newest"))
            .select("server_id", "metric", "newest.*")
        )
        self._latest.replace(self._latest.slices(), latest_readings, batch_id)

    def result(self) -> DataFrame:
        return self._latest.read().drop(*ARRIVAL_ORDER)


class ReportingSessions(StreamJob):
    """Sessionize each server's messages, grouping those less than ``gap_seconds`` apart.

    Sessions are partitioned by ``last_seen``. A batch can only extend or merge sessions whose
    ``last_seen`` is later than the server's earliest message in the batch minus the gap. Only
    changed sessions are written.
    """

    def __init__(self, spark: SparkSession, folder: str, gap_seconds: int = 30):
        super().__init__(spark, folder)
        self._gap = gap_seconds
        self._sessions = KeyedLog(
            spark,
            f"{folder}/sessions",
            "server_id string, session_start timestamp, last_seen timestamp, messages bigint",
            "last_seen",
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        partial_sessions = build_partial_sessions(
            messages_to_readings(messages), self._gap
        )
        versions = self._sessions.versions
        with staged(
            partial_sessions, time_slice("session_start", seconds_earlier=self._gap)
        ) as incoming:
            if not incoming.slices:
                return
            candidate_slices = [
                slice_id
                for slice_id in versions.slices()
                if slice_id >= min(incoming.slices)
            ]
            stored = incoming.with_first(
                versions.read(candidate_slices, batch_id), "session_start"
            )
            candidates = stored.filter(
                seconds_between("last_seen", "since") < self._gap
            ).drop("since")
            existing = self._sessions.newest(candidates)
            merged = merge_sessions(existing.unionByName(incoming.rows), self._gap)
            self._sessions.revise(batch_id, existing, merged)

    def result(self) -> DataFrame:
        """Return all sessions, marked ``ended`` once a full gap behind the fleet's latest event."""
        sessions = self._sessions.read()
        max_event_time = sessions.agg(F.max("last_seen")).scalar()
        return sessions.withColumn(
            "ended", shift_time("last_seen", self._gap) <= max_event_time
        )


class PunctualWindows(StreamJob):
    """Average one metric over sliding windows, storing late messages separately for reprocessing.

    A message is late if it reached the broker more than ``allowance_seconds`` after its event
    time. Unlike a watermark, this does not depend on batch boundaries or on other servers' clocks.
    ``late_count`` is the number of late messages this instance has processed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        signal: Signal = CPU_MEM.first,
        allowance_seconds: float = 30,
        window: SlidingWindow = SlidingWindow(),
    ):
        super().__init__(spark, folder, [signal.layout])
        self.late_count = 0
        self._metric = signal.metric
        self._mean = f"avg_{signal.layout.name}"
        self._allowance = allowance_seconds
        self._window = window
        metrics_schema = ", ".join(f"{name} double" for name in signal.layout.metrics)
        self._late = BatchLog(
            spark,
            f"{folder}/late",
            f"{POSITION_SCHEMA}, broker_ts timestamp, {SAMPLE_KEY_SCHEMA}, {metrics_schema}",
        )
        self._windows = KeyedLog(
            spark,
            f"{folder}/windows",
            f"""server_id string, window_start timestamp, {self._mean} double,
                message_count bigint, value_count bigint, value_sum double""",
            "window_start",
        )

    def process(self, messages: DataFrame, batch_id: int) -> None:
        is_late = seconds_between("sample_time", "broker_ts") > self._allowance
        with cached(messages_to_readings(messages, self.layouts)) as readings:
            writes = [
                lambda: self._set_aside(readings.filter(is_late), batch_id),
                lambda: self._add(readings.filter(~is_late), batch_id),
            ]
            run_concurrently(self.spark, writes)

    def late(self) -> DataFrame:
        """Return the decoded late messages with their log positions."""
        return self._late.read().drop("batch")

    def result(self) -> DataFrame:
        columns = ("server_id", "window_start", "message_count AS messages", self._mean)
        return self._windows.read().selectExpr(*columns)

    def _set_aside(self, late_readings: DataFrame, batch_id: int) -> None:
        late_readings, observation = observe_metrics(late_readings, count=count("*"))
        self._late.append(batch_id, late_readings)
        self.late_count += observation.get["count"]
        logger.info("set %d late messages aside", self.late_count)

    def _add(self, on_time_readings: DataFrame, batch_id: int) -> None:
        def merge_windows(existing: DataFrame, incoming: DataFrame) -> DataFrame:
            combined = existing.drop(self._mean).unionByName(incoming)
            totals = merge_aggregates(combined, "server_id", "window_start")
            return totals.withColumn(self._mean, try_divide("value_sum", "value_count"))

        increments = on_time_readings.selectExpr(
            *SAMPLE_KEY,
            "1L AS message_count",
            f"bigint({self._metric} IS NOT NULL) AS value_count",
            f"{self._metric} AS value_sum",
        )
        self._windows.merge(
            batch_id, aggregate_by_window(increments, self._window), merge_windows
        )
