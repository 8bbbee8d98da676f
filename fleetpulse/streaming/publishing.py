"""Publish the wide-format dataset to the four topics."""

import logging
from typing import Self
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from fleetpulse.layouts import DATASET_SCHEMA, METRICS
from fleetpulse.operators.records import (
    get_invalid_records,
    validate_records,
    get_valid_records,
    to_messages,
)
from fleetpulse.operators.sharing import cached
from fleetpulse.sources.csv_files import stream_csv_lines
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.scratch import observe_metrics
from fleetpulse.sources.topics import Broker
from fleetpulse.streaming.job import with_trigger, await_termination

logger = logging.getLogger(__name__)


class Publisher:
    """Publish records from wide-format CSV files to the four topics, processing each file once.

    A valid record has seven fields, five of them finite numbers; ``ts`` and ``server_id`` are not
    validated. Invalid records are quarantined, or fail the run in ``strict`` mode. ``folder`` holds
    the quarantine and the checkpoint, so a later run resumes an interrupted one and then reads
    only files with new names. ``published`` and ``quarantined`` count the records processed by
    this instance.
    """

    def __init__(
        self, spark: SparkSession, folder: str, broker: Broker, *, strict: bool = False
    ):
        self.published = 0
        self.quarantined = 0
        self._spark = spark
        self._broker = broker
        self._strict = strict
        self._checkpoint = f"{folder}/checkpoint"
        self._quarantine = f"{folder}/quarantine"
        fs = FileSystem(spark, folder)
        fs.make_folder(self._quarantine)
        # Batch IDs restart with each new checkpoint, so delivery IDs also include this unique name.
        if not fs.exists(f"{folder}/name"):
            fs.write_text(f"{folder}/name", uuid4().hex)
        self._name = fs.read_text(f"{folder}/name")

    def start(
        self, input_path: str, every: str | None = None, *, multiline: bool = False
    ) -> StreamingQuery:
        """Start or resume publishing a CSV file or directory; see ``with_trigger`` for ``every``."""
        records_df = stream_csv_lines(
            self._spark, input_path, DATASET_SCHEMA, multiline=multiline
        )
        writer = records_df.writeStream.foreachBatch(self.process)
        return with_trigger(writer, every).start(checkpointLocation=self._checkpoint)

    def run(
        self, input_path: str, every: str | None = None, *, multiline: bool = False
    ) -> Self:
        """Start the query and block until it terminates."""
        await_termination(self.start(input_path, every, multiline=multiline))
        return self

    def process(self, records_df: DataFrame, batch_id: int) -> None:
        """Publish one micro-batch with a delivery ID that lets the broker detect a replay."""
        with cached(validate_records(records_df, METRICS), eager=False) as validated_df:
            valid_df, valid_obs = observe_metrics(
                get_valid_records(validated_df, strict=self._strict), count=count("*")
            )
            invalid_df, invalid_obs = observe_metrics(
                get_invalid_records(validated_df), count=count("*")
            )
            # Write the quarantine first: its single scan populates the cache for the four topics.
            invalid_df.write.parquet(
                f"{self._quarantine}/batch-{batch_id}", "overwrite"
            )
            is_new = self._broker.publish(
                to_messages(valid_df), f"{self._name}-{batch_id}"
            )
        self.published += valid_obs.get["count"] if is_new else 0
        self.quarantined += invalid_obs.get["count"]
        logger.info(
            "published %d records and quarantined %d", self.published, self.quarantined
        )

    def quarantine(self) -> DataFrame:
        """Return the quarantined records, unchanged, with their validation errors in ``faults``.

        For a line with extra fields, the data columns are null and ``surplus_line`` has the raw text.
        """
        reader = self._spark.read.schema(
            f"{DATASET_SCHEMA}, surplus_line string, faults string"
        )
        return reader.parquet(self._quarantine, recursiveFileLookup=True)
