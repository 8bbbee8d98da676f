"""A compacted single-metric table, backfilled and corrected from retained messages."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from fleetpulse.operators.corrections import (
    compact_readings,
    get_latest_readings,
    upsert,
)
from fleetpulse.operators.readings import SAMPLE_KEY, SAMPLE_KEY_SCHEMA
from fleetpulse.sources.sliced import SlicedTable, time_slice


class CompactedReadings:
    """A table with one value per server and timestamp, partitioned by time slice."""

    def __init__(self, spark: SparkSession, path: str, metric: str):
        self._metric = metric
        schema = f"{SAMPLE_KEY_SCHEMA}, {metric} double, change_kind string"
        self._table = SlicedTable(spark, path, schema, time_slice("sample_time"))

    def is_empty(self) -> bool:
        """Return whether the table has no readings."""
        return not self._table.slices()

    def rebuild(self, readings: DataFrame) -> None:
        """Overwrite the table with the maximum finite reading per server and timestamp."""
        compacted = compact_readings(readings, self._metric).select(
            *SAMPLE_KEY,
            col(self._metric).cast("double"),
            lit("inserted").alias("change_kind"),
        )
        self._table.replace(self._table.slices(), compacted)

    def merge(self, message_readings: DataFrame) -> DataFrame:
        """Upsert the latest message for each key, rewriting only the affected partitions.

        Returns the full table, with this merge's effect on each row in ``change_kind``.
        """
        corrections = get_latest_readings(message_readings, self._metric)
        rewritten_slices = self._table.merge(
            corrections, partial(upsert, metric=self._metric)
        )
        change_kind = when(
            time_slice("sample_time").isin(rewritten_slices), col("change_kind")
        )
        return self._table.read().withColumn(
            "change_kind", change_kind.otherwise("unchanged")
        )
