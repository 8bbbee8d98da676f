"""Publish and subscribe to topics on Kafka or on a file-based substitute."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    current_timestamp,
    encode,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamReader

from fleetpulse.layouts import MESSAGE_SCHEMA, Layout
from fleetpulse.sources.filesystem import FileSystem

# The low bits of monotonically_increasing_id() hold the row index within a task.
_ROWS_PER_TASK = 1 << 33
_BATCH_BYTES_PER_CORE = 128 << 20
_BATCH_MESSAGES_PER_CORE = 1_000_000


class Broker(Protocol):
    """Interface for a message broker with a publisher and independent subscribers."""

    def publish(self, messages_df: DataFrame, delivery_id: str) -> bool:
        """Publish ``topic`` and ``payload`` rows. Return False if the delivery was already sent."""

    def subscribe(self, layouts: Sequence[Layout] | None = None) -> DataFrame:
        """Stream the layouts' topics, or all topics, from the earliest offset."""


@dataclass(frozen=True)
class TopicFolder:
    """A broker that stores topics as Parquet files conforming to ``MESSAGE_SCHEMA``.

    ``batch_bytes`` limits the input size of a subscriber's micro-batch. The default scales with
    the number of cores.
    """

    spark: SparkSession
    path: str
    batch_bytes: int | None = None

    def publish(self, messages_df: DataFrame, delivery_id: str) -> bool:
        """Append the messages atomically, unless ``delivery_id`` was already published.

        Each write task acts as one partition, and each delivery gets the next range of offsets.
        Offsets are unique as long as there are no concurrent publishers.
        """
        fs = FileSystem(self.spark, self.path)
        existing_deliveries = fs.names(self.path, "delivery-")
        if f"delivery-{delivery_id}" in existing_deliveries:
            return False
        row_index = monotonically_increasing_id().bitwiseAND(_ROWS_PER_TASK - 1)
        records_df = messages_df.select(
            "topic",
            spark_partition_id().cast("bigint").alias("partition_id"),
            (row_index + len(existing_deliveries) * _ROWS_PER_TASK).alias("msg_offset"),
            current_timestamp().alias("broker_ts"),
            "payload",
        )
        # Subscribers skip directories whose name starts with an underscore.
        with fs.work_folder(self.path, "_publishing") as staging_dir:
            records_df.write.parquet(f"{staging_dir}/messages")
            fs.move(f"{staging_dir}/messages", f"{self.path}/delivery-{delivery_id}")
        return True

    def read(self) -> DataFrame:
        """Read all messages published so far."""
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(
            self.path, recursiveFileLookup=True
        )

    def subscribe(self, layouts: Sequence[Layout] | None = None) -> DataFrame:
        reader = file_stream_reader(self.spark, self.batch_bytes).schema(MESSAGE_SCHEMA)
        stream_df = reader.parquet(self.path, recursiveFileLookup=True)
        if layouts is None:
            return stream_df
        return stream_df.filter(col("topic").isin([layout.topic for layout in layouts]))


@dataclass(frozen=True)
class KafkaBroker:
    """A broker backed by a Kafka cluster. Requires Spark's Kafka connector on the classpath.

    ``options`` are passed through to the connector, for example ``maxOffsetsPerTrigger``,
    ``minPartitions`` or ``kafka.session.timeout.ms``.
    """

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def publish(self, messages_df: DataFrame, delivery_id: str) -> bool:
        """Publish messages without keys. Kafka has no delivery IDs, so a retry sends duplicates."""
        options = {"kafka.bootstrap.servers": self.servers, **self.options}
        to_kafka_records(messages_df).write.format("kafka").options(**options).save()
        return True

    def subscription(self, layouts: Sequence[Layout] | None = None) -> dict[str, str]:
        """Build source options that cap the batch size and split hot partitions across cores."""
        num_cores = self.spark.sparkContext.defaultParallelism
        if layouts is None:
            topic_options = {"subscribePattern": ".*"}
        else:
            topic_options = {"subscribe": ",".join(layout.topic for layout in layouts)}
        return {
            "kafka.bootstrap.servers": self.servers,
            "startingOffsets": "earliest",
            "minPartitions": str(num_cores),
            "maxOffsetsPerTrigger": str(num_cores * _BATCH_MESSAGES_PER_CORE),
            **topic_options,
            **self.options,
        }

    def subscribe(self, layouts: Sequence[Layout] | None = None) -> DataFrame:
        reader = self.spark.readStream.format("kafka").options(
            **self.subscription(layouts)
        )
        return from_kafka_records(reader.load())


def file_stream_reader(
    spark: SparkSession, batch_bytes: int | None = None
) -> DataStreamReader:
    """Create a stream reader that processes all new files, however old, in size-limited batches.

    By default, Spark skips files more than a week older than the newest one, such as a restored
    backlog.
    """
    batch_bytes = (
        batch_bytes or spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    )
    return spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge="1000000d"
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by the Kafka sink."""
    return messages_df.select("topic", encode("payload", "UTF-8").alias("value"))


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka source records to ``MESSAGE_SCHEMA``."""
    return records_df.selectExpr(
        "topic",
        "bigint(`partition`) AS partition_id",
        "`offset` AS msg_offset",
        "`timestamp` AS broker_ts",
        "string(value) AS payload",
    )
