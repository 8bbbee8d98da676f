"""Ingest topics into raw landing tables."""

import logging
from collections import Counter
from collections.abc import Callable, Sequence
from functools import partial
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from fleetpulse.concurrency import run_concurrently
from fleetpulse.layouts import LAYOUTS, POSITION_COLUMNS, POSITION_SCHEMA, Layout
from fleetpulse.operators.messages import decode, to_raw_rows, get_rejected_messages
from fleetpulse.operators.sharing import cached, union_all
from fleetpulse.sources.csv_files import read_written_csv, write_csv
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.scratch import observe_metrics
from fleetpulse.streaming.job import StreamJob

logger = logging.getLogger(__name__)

BATCH_PREFIX = "batch-"


class Landing(StreamJob):
    """Append each valid message to its raw table exactly once, and quarantine malformed ones.

    The tables are ``folder/cpu_data`` and so on. CSV tables have exactly the layout's columns;
    Parquet tables also store the topic, partition and offset. Jobs for different topics can share
    a directory and run independently. ``received`` counts this instance's messages per topic.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layouts: Sequence[Layout] = LAYOUTS,
        file_format: Literal["csv", "parquet"] = "csv",
    ):
        super().__init__(spark, folder, layouts)
        job_name = "_".join(layout.name for layout in layouts)
        self.checkpoint = f"{folder}/checkpoints/{job_name}"
        self.received: Counter[str] = Counter()
        self._quarantine = f"{folder}/quarantine/{job_name}"
        self._as_csv = file_format == "csv"
        self.files = FileSystem(spark, folder)
        for path in (self._quarantine, *map(self.table_path, layouts)):
            self.files.make_folder(path)

    def table_path(self, layout: Layout) -> str:
        """Return the directory of a raw table, which has one subdirectory per batch."""
        return f"{self.folder}/{layout.table}"

    def batches_after(self, batch_id: int) -> list[int]:
        """Return the batch IDs after ``batch_id`` that are committed in every raw table."""
        table_paths = [self.table_path(layout) for layout in self.layouts]
        batch_dirs = self.files.names(table_paths[0], BATCH_PREFIX)
        return [
            candidate_id
            for batch_dir in batch_dirs
            if (candidate_id := int(batch_dir.removeprefix(BATCH_PREFIX))) > batch_id
            and all(
                self.files.exists(f"{path}/{batch_dir}/_SUCCESS")
                for path in table_paths
            )
        ]

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        rejected_payload = expr("if(reason IS NULL, NULL, payload)")
        decoded_df = decode(messages_df, self.layouts).withColumn(
            "payload", rejected_payload
        )
        with cached(decoded_df, eager=False):
            # Write the quarantine first: its single scan populates the cache for the other writes.
            self.received.update(self._set_aside(decoded_df, batch_id))
            for counts in run_concurrently(
                self.spark, self.writes(decoded_df, batch_id)
            ):
                self.received.update(counts)
        logger.info(
            "received %d messages: %s", self.received.total(), dict(self.received)
        )

    def writes(
        self, decoded_df: DataFrame, batch_id: int
    ) -> list[Callable[[], dict[str, int]]]:
        """Build independent write tasks for the valid messages. Each returns counts per topic."""
        return [
            partial(self._land, decoded_df, batch_id, layout) for layout in self.layouts
        ]

    def _land(
        self, decoded_df: DataFrame, batch_id: int, layout: Layout
    ) -> dict[str, int]:
        df = to_raw_rows(decoded_df, layout)
        path = f"{self.table_path(layout)}/{BATCH_PREFIX}{batch_id}"
        if self._as_csv:
            return {layout.topic: write_csv(df.select(*layout.columns), path).rows}
        df, observation = observe_metrics(
            df.select(*layout.columns, *POSITION_COLUMNS), count=count("*")
        )
        df.write.parquet(path, mode="overwrite")
        return {layout.topic: observation.get["count"]}

    def _set_aside(self, decoded_df: DataFrame, batch_id: int) -> dict[str, int]:
        counts = {
            layout.topic: expr(f"count_if(topic = '{layout.topic}')")
            for layout in self.layouts
        }
        rejected_df, observation = observe_metrics(
            get_rejected_messages(decoded_df), **counts
        )
        rejected_df.write.parquet(
            f"{self._quarantine}/{BATCH_PREFIX}{batch_id}", mode="overwrite"
        )
        return observation.get

    def table(self, layout: Layout, number_type: str | None = None) -> DataFrame:
        """Read a raw table with its metrics as ``number_type`` (default: the layout's type)."""
        path, number_type = self.table_path(layout), number_type or layout.number_type
        if self._as_csv:
            return read_written_csv(
                self.spark, path, layout.schema(number_type), multiline=True
            )
        df = self._read_parquet(path, f"{layout.schema('double')}, {POSITION_SCHEMA}")
        return df.withColumns(
            {name: col(name).cast(number_type) for name in layout.metrics}
        )

    def quarantine(self) -> DataFrame:
        """Return the malformed messages with their topic, partition, offset and ``reason``."""
        schema = f"{POSITION_SCHEMA}, payload string, reason string"
        return self._read_parquet(self._quarantine, schema)

    def result(self) -> DataFrame:
        """Return all landed rows with their ``layout`` name and double-precision metrics."""
        return union_all(
            self.table(layout, "double").selectExpr(
                f"'{layout.name}' AS layout", *layout.columns
            )
            for layout in self.layouts
        )

    def accounts(self) -> DataFrame:
        """Return row counts and offset ranges per topic and partition. Parquet only."""
        if self._as_csv:
            raise ValueError("only tables landed as Parquet keep their offsets")
        landed_df = union_all(
            self.table(layout).select(*POSITION_COLUMNS) for layout in self.layouts
        )
        return (
            union_all([landed_df, self.quarantine()])
            .groupBy("topic", "partition_id")
            .agg(
                expr("count_if(reason IS NULL) AS landed"),
                expr("count(reason) AS rejected"),
                expr("min(msg_offset) AS first_offset"),
                expr("max(msg_offset) + 1 AS next_offset"),
            )
        )

    def _read_parquet(self, path: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path, recursiveFileLookup=True)
