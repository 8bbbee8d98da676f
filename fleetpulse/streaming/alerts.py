"""Streaming alert jobs that maintain a live table, a change log or append-only final results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, max_by, unix_seconds

from fleetpulse.config import AlertJob
from fleetpulse.layouts import POSITION_SCHEMA
from fleetpulse.operators.alert_reports import label_changes
from fleetpulse.operators.alerts import alert_columns, alert_schema
from fleetpulse.operators.messages import messages_to_readings
from fleetpulse.operators.pairing import assign_sides_by_topic
from fleetpulse.operators.readings import SAMPLE_KEY_SCHEMA
from fleetpulse.operators.sharing import cached
from fleetpulse.sources.logs import Batch, BatchLog, KeyedLog
from fleetpulse.sources.sliced import SLICE_SECONDS
from fleetpulse.streaming.alert_table import WINDOW_KEY, AlertTable
from fleetpulse.streaming.job import StreamJob


class LiveAlerts(StreamJob):
    """Maintain an alert table. Open windows appear immediately; late data can update any window."""

    def __init__(self, spark: SparkSession, folder: str, job: AlertJob):
        super().__init__(spark, folder, job.layouts)
        self.job = job.with_all_windows()
        self.alerts = AlertTable(spark, f"{folder}/alerts", self.job)

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        self._add(messages_to_readings(messages_df, self.layouts), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _add(self, readings_df: DataFrame, batch_id: int) -> Batch | None:
        return self.alerts.add(batch_id, assign_sides_by_topic(readings_df, self.job))


class AlertChangeLog(LiveAlerts):
    """Maintain a change log of alerts raised, changed and cleared.

    A late message can add, move or retract entries, so each server's entries are recomputed from
    its first changed window in the batch, and only the differences are stored. The initial label
    comes from the server's preceding log entry, so older windows are never read.
    """

    def __init__(self, spark: SparkSession, folder: str, job: AlertJob):
        super().__init__(spark, folder, job)
        self._log = KeyedLog(
            spark,
            f"{folder}/changes",
            """server_id string, window_start timestamp,
               previous_alert string, alert string, change_kind string""",
            "window_start",
        )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        upserts = self._add(messages_to_readings(messages_df, self.layouts), batch_id)
        if not (upserts and upserts.slices):
            return
        windows = self.alerts.windows
        is_affected = expr("window_start >= since")
        history_df = upserts.with_first(
            self._log.versions.read(before=batch_id), "window_start"
        )
        entries_df = self._log.newest(history_df)
        prior_labels_df = (
            entries_df.filter(~is_affected)
            .groupBy("server_id")
            .agg(
                F.max("window_start").alias("window_start"),
                max_by("alert", "window_start").alias("alert"),
            )
        )
        affected_slices = [
            s for s in windows.versions.slices() if s >= min(upserts.slices)
        ]
        versions_df = upserts.with_first(
            windows.versions.read(affected_slices), "window_start"
        )
        labels_df = windows.newest(
            versions_df.filter(is_affected).select(
                *WINDOW_KEY, "alert", "batch", "is_deleted"
            )
        )
        changes_df = upserts.with_first(
            label_changes(prior_labels_df.unionByName(labels_df)), "window_start"
        )
        self._log.revise(
            batch_id, entries_df.filter(is_affected), changes_df.filter(is_affected)
        )

    def result(self) -> DataFrame:
        return self._log.read()


class FinalAlerts(LiveAlerts):
    """Emit each window once, for consumers such as a pager that must never see a row updated.

    A window is emitted once the stream reaches a window that starts ``delay_seconds`` after its
    end. A message that arrives after one of its windows was due is recorded in ``late``. It still
    counts towards every window that has not been emitted, and towards the live ``alerts`` table.
    """

    def __init__(
        self, spark: SparkSession, folder: str, job: AlertJob, delay_seconds: int = 120
    ):
        super().__init__(spark, folder, job)
        self._wait = job.window.size + delay_seconds
        self._emitted = BatchLog(
            spark, f"{folder}/emitted", alert_schema(job), "window_start"
        )
        metrics_ddl = ", ".join(
            f"{name} double" for layout in job.layouts for name in layout.metrics
        )
        self._late = BatchLog(
            spark,
            f"{folder}/late",
            f"{POSITION_SCHEMA}, {SAMPLE_KEY_SCHEMA}, {metrics_ddl}",
        )

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        prev_cutoff = self._last_start_due(batch_id)
        with cached(messages_to_readings(messages_df, self.layouts)) as readings_df:
            if prev_cutoff is not None:
                is_late = (
                    unix_seconds("sample_time") < prev_cutoff + self.job.window.size
                )
                self._late.append(batch_id, readings_df.filter(is_late))
            upserts = self._add(readings_df, batch_id)
        if not (upserts and upserts.slices):
            return
        stored_slices = self.alerts.windows.versions.slices()
        candidate_slices = upserts.slices.union(
            s
            for s in stored_slices
            if prev_cutoff is None or s + SLICE_SECONDS > prev_cutoff
        )
        is_due = unix_seconds("window_start") <= self._last_start_due(batch_id + 1)
        due_df = self.alerts.windows.versions.read(candidate_slices).filter(is_due)
        if prev_cutoff is not None:
            # Of the windows that were already due, emit only those created by this batch.
            is_newly_due = unix_seconds("window_start") > prev_cutoff
            emitted_df = upserts.thin_out(
                self._emitted.read(upserts.slices, batch_id), *WINDOW_KEY
            )
            due_df = due_df.filter(is_newly_due | (col("batch") == batch_id))
            due_df = due_df.join(
                emitted_df.hint("merge"), list(WINDOW_KEY), "left_anti"
            )
        self._emitted.append(batch_id, self.alerts.windows.newest(due_df))

    def emitted(self) -> DataFrame:
        """Return the append-only log of emitted windows, with the ``batch`` that emitted each."""
        return self._emitted.read()

    def late(self) -> DataFrame:
        """Return the decoded late messages with their topic, partition and offset."""
        return self._late.read().drop("batch")

    def result(self) -> DataFrame:
        """Return the emitted windows (``is_final``) and the current state of the open ones."""
        emitted_df = self.emitted().select(*alert_columns(self.job))
        open_df = self.alerts.read().join(
            emitted_df.hint("merge"), list(WINDOW_KEY), "left_anti"
        )
        return emitted_df.withColumn("is_final", lit(True)).unionByName(
            open_df.withColumn("is_final", lit(False))
        )

    def _last_start_due(self, before_batch: int) -> int | None:
        """Return the latest window start (Unix seconds) due for emission before a batch, if any."""
        versions = self.alerts.windows.versions
        for slice_id in reversed(versions.slices()):
            if versions.has_earlier(before_batch, [slice_id]):
                max_start = unix_seconds(F.max("window_start"))
                cutoff = (
                    versions.read([slice_id], before_batch).agg(max_start).first()[0]
                    - self._wait
                )
                return cutoff - cutoff % self.job.window.slide
        return None
