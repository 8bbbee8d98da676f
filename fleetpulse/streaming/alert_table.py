"""A persisted alert table that is updated incrementally from new readings."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from fleetpulse.config import AlertJob
from fleetpulse.operators.alerts import (
    alert_columns,
    alert_schema,
    drop_leading,
    aggregate_pairs_by_window,
    with_labels,
)
from fleetpulse.operators.pairing import (
    compute_incremental_pair_aggregates,
    aggregate_by_sample_key,
    compute_pair_aggregates,
    aggregates_schema,
)
from fleetpulse.operators.readings import SAMPLE_KEY, SAMPLE_KEY_SCHEMA
from fleetpulse.operators.sharing import union_all
from fleetpulse.operators.totals import merge_aggregates
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.logs import Batch, BatchLog, KeyedLog

WINDOW_KEY = ("server_id", "window_start")


class AlertTable:
    """One row per server and window, with its alert label and the underlying aggregates.

    Aggregates are logged per sample key, so a reading can be joined with those of any earlier
    batch. Each batch's new pairs are aggregated by window, and only the affected ``windows`` get a
    new version, tagged with the caller-supplied ``run`` ID.

    Only affected windows are relabelled, so the alert rules cannot change after the first write.
    """

    def __init__(self, spark: SparkSession, folder: str, job: AlertJob):
        self._job = job
        self._files = FileSystem(spark, folder)
        self._rules_file = f"{folder}/rules.json"
        self._progress_file = f"{folder}/latest_batch"
        stored_rules = self._files.read_text(self._rules_file)
        if stored_rules and json.loads(stored_rules) != _alert_settings(job):
            raise ValueError(
                f"the alerts in {folder} follow other rules: {stored_rules}"
            )
        agg_schema = aggregates_schema(job)
        self._moments = BatchLog(
            spark,
            f"{folder}/moments",
            f"{SAMPLE_KEY_SCHEMA}, first_row_count bigint, second_row_count bigint, {agg_schema}",
        )
        self.windows = KeyedLog(
            spark,
            f"{folder}/windows",
            f"{alert_schema(job)}, {agg_schema}, time_min timestamp, run bigint",
            "window_start",
        )

    def add(self, batch_id: int, readings_df: DataFrame, run: int = 0) -> Batch | None:
        """Merge a batch of ``union_sides`` readings and return the upserted windows, if any."""
        if not self._files.exists(self._rules_file):
            self._files.write_text(
                self._rules_file, json.dumps(_alert_settings(self._job))
            )
        new_batch = self._moments.append(
            batch_id, aggregate_by_sample_key(readings_df, self._job)
        )
        if not new_batch.slices:
            return None

        def merge_windows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            merged_df = merge_aggregates(
                union_all([existing_df, updates_df]), *WINDOW_KEY
            )
            return with_labels(merged_df, self._job).withColumn(
                "run", lit(run).cast("bigint")
            )

        updates_df = aggregate_pairs_by_window(
            self._added_pairs(batch_id, new_batch), self._job
        )
        written_batch = self.windows.merge(batch_id, updates_df, merge_windows)
        self._files.write_text(self._progress_file, str(batch_id))
        return written_batch

    def read(self) -> DataFrame:
        """Return the current alerts for all readings added so far."""
        return self._kept(self.windows.read()).select(*alert_columns(self._job))

    def changes(self, run: int) -> DataFrame:
        """Return the alerts, marked ``inserted``, ``updated`` or ``unchanged`` by the last run."""
        row_expr = f"struct({', '.join(alert_columns(self._job))})"
        kind_expr = """CASE WHEN before IS NULL THEN 'inserted'
                       WHEN before = after THEN 'unchanged'
                       ELSE 'updated' END AS change_kind"""
        return (
            self._kept(self.windows.versions.read())
            .groupBy(*WINDOW_KEY)
            .agg(
                expr(
                    f"max_by({row_expr}, batch) FILTER (WHERE run != {run}) AS before"
                ),
                expr(f"max_by({row_expr}, batch) AS after"),
            )
            .selectExpr("after.*", kind_expr)
        )

    def latest_batch(self) -> int | None:
        """Return the ID of the last batch that added readings, if any."""
        return json.loads(self._files.read_text(self._progress_file) or "null")

    def _kept(self, windows_df: DataFrame) -> DataFrame:
        """Filter out leading windows. They stay stored, as a late pair can make them visible again.

        The earliest pair is in the earliest window, so only that window's slice is scanned.
        """
        return drop_leading(
            windows_df, self._job, self.windows.versions.read_earliest()
        )

    def _added_pairs(self, batch_id: int, new_batch: Batch) -> DataFrame:
        if not self._moments.has_earlier(batch_id, new_batch.slices):
            return compute_pair_aggregates(new_batch.rows, self._job)
        old_df = new_batch.thin_out(
            self._moments.read(new_batch.slices, batch_id), *SAMPLE_KEY
        )
        rename_map = {
            name: f"old_{name}" for name in old_df.columns if name not in SAMPLE_KEY
        }
        union_df = union_all([new_batch.rows, old_df.withColumnsRenamed(rename_map)])
        return compute_incremental_pair_aggregates(
            merge_aggregates(union_df, *SAMPLE_KEY), self._job
        )


def _alert_settings(job: AlertJob) -> dict:
    """Return the settings that the stored windows and their labels depend on."""
    return {
        "thresholds": {
            signal.column: signal.threshold for signal in job.signals.values()
        },
        "window": [job.window.size, job.window.slide],
        "compare_rounded": job.compare_rounded,
    }
