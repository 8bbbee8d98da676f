"""Base class and helpers for streaming jobs.

These jobs accept arbitrarily late messages, so they cannot evict state with a watermark. To avoid
an unbounded state store, they keep their state in time-partitioned tables. A batch reads only the
affected slices and writes only the changed rows. Every write is keyed by batch ID and therefore
idempotent, so Spark can safely replay a batch after a failure.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetpulse.layouts import LAYOUTS, Layout
from fleetpulse.sources.topics import Broker


class StreamJob(ABC):
    """A topic subscriber that stores its checkpoint and output under ``folder``."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        layouts: Sequence[Layout] | None = LAYOUTS,
    ):
        self.spark = spark
        self.folder = folder
        self.layouts = layouts
        self.checkpoint = f"{folder}/checkpoint"

    @abstractmethod
    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        """Apply a micro-batch to the output. Replaying the latest batch is idempotent."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the currently stored output."""

    def start(self, broker: Broker, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint; see ``with_trigger`` for ``every``."""
        writer = broker.subscribe(self.layouts).writeStream.foreachBatch(self.process)
        return with_trigger(writer, every).start(checkpointLocation=self.checkpoint)

    def run(self, broker: Broker, every: str | None = None) -> Self:
        """Start the query and block until it terminates."""
        await_termination(self.start(broker, every))
        return self


def with_trigger(writer: DataStreamWriter, every: str | None) -> DataStreamWriter:
    """Set a processing-time trigger such as ``"10 seconds"``, or ``availableNow`` if not given."""
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )


def await_termination(query: StreamingQuery) -> None:
    """Block until the query terminates, and stop it if the wait is interrupted."""
    # Ctrl-C during a JVM call would break the Py4J connection, so wait in a worker thread.
    with ThreadPoolExecutor(max_workers=1) as pool:
        try:
            pool.submit(query.awaitTermination).result()
        finally:
            query.stop()
