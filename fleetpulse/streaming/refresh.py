"""Scheduled runs that land new messages and incrementally update the stored alerts."""

import time
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.config import DEFAULT_DAY, AlertJob
from fleetpulse.layouts import Layout
from fleetpulse.operators.pairing import union_sides, assign_sides_by_topic
from fleetpulse.operators.readings import to_readings
from fleetpulse.sources.csv_files import read_csv
from fleetpulse.sources.topics import Broker
from fleetpulse.streaming.alert_table import AlertTable
from fleetpulse.streaming.landing import BATCH_PREFIX, Landing

_HISTORY_BATCH_ID = -1


class AlertRefresh(Landing):
    """A landing job that keeps an alert table equal to the alert job's result over its raw tables.

    The first run backfills from the existing files in the raw tables. Each later run reads only
    new messages, plus any batches a plain ``Landing`` has written since, and upserts only the
    affected windows. As in the batch job, all times of day are anchored to ``day``. ``multiline``
    is required if fields in the historical files contain line breaks; it makes those files
    unsplittable, so each is read by a single task.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        job: AlertJob,
        day: date = DEFAULT_DAY,
        *,
        multiline: bool = False,
    ):
        super().__init__(spark, folder, job.layouts)
        self.job = job
        self.day = day
        self.multiline = multiline
        self.alerts = AlertTable(spark, f"{folder}/alerts/{job.name}", job)
        self._run = time.time_ns()

    def start(self, broker: Broker, every: str | None = None) -> StreamingQuery:
        self._run = time.time_ns()
        self._catch_up()
        return super().start(broker, every)

    def writes(
        self, decoded: DataFrame, batch_id: int
    ) -> list[Callable[[], dict[str, int]]]:
        def update_alerts() -> dict[str, int]:
            readings = to_readings(decoded.filter("reason IS NULL"), self.day)
            self.alerts.add(
                batch_id, assign_sides_by_topic(readings, self.job), self._run
            )
            return {}

        landing_writes = super().writes(decoded, batch_id)
        # The backfill may already have applied a redelivered batch, together with earlier ones.
        return (
            landing_writes
            if batch_id == self.alerts.latest_batch()
            else [*landing_writes, update_alerts]
        )

    def result(self) -> DataFrame:
        """Return the stored alerts."""
        return self.alerts.read()

    def changes(self) -> DataFrame:
        """Return the stored alerts, each with its ``change_kind`` in this instance's latest run."""
        return self.alerts.changes(self._run)

    def _catch_up(self) -> None:
        """Backfill the alert table from raw data that has not been applied to it yet."""
        latest_batch_id = self.alerts.latest_batch()
        if latest_batch_id is None:
            latest_batch_id = _HISTORY_BATCH_ID
            self._add_landed(
                latest_batch_id,
                {layout: self._history(layout) for layout in self.layouts},
            )
        if pending_batch_ids := self.batches_after(latest_batch_id):
            names = [f"{BATCH_PREFIX}{batch_id}" for batch_id in pending_batch_ids]
            self._add_landed(
                max(pending_batch_ids), dict.fromkeys(self.layouts, names), self._run
            )

    def _history(self, layout: Layout) -> list[str]:
        """List the files and folders in a raw table that were not written by a landing job."""
        names = self.files.names(self.table_path(layout))
        return [name for name in names if not name.startswith((BATCH_PREFIX, "_", "."))]

    def _add_landed(
        self,
        batch_id: int,
        names_by_layout: Mapping[Layout, Sequence[str]],
        run_id: int = 0,
    ) -> None:
        # Always read landed batches as multiline: the files are small, and their fields come
        # straight from the messages, so they may contain line breaks.
        multiline = self.multiline or batch_id != _HISTORY_BATCH_ID

        def load_readings(layout: Layout) -> DataFrame:
            paths = [
                f"{self.table_path(layout)}/{name}" for name in names_by_layout[layout]
            ]
            raw = read_csv(self.spark, paths, layout.schema(), multiline=multiline)
            return to_readings(raw, self.day)

        if any(names_by_layout.values()):
            self.alerts.add(
                batch_id,
                union_sides(*map(load_readings, self.layouts), self.job),
                run_id,
            )
