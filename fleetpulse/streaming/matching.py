"""Stream-stream joins and message deduplication across micro-batches."""

from pyspark.sql import DataFrame, SparkSession

from fleetpulse.config import AlertJob
from fleetpulse.layouts import METRICS
from fleetpulse.operators.crowded_join import SkewedJoin
from fleetpulse.operators.messages import messages_to_readings, filter_by_topics
from fleetpulse.operators.readings import SAMPLE_KEY, SAMPLE_KEY_SCHEMA
from fleetpulse.sources.logs import BatchLog
from fleetpulse.streaming.job import StreamJob


class LivePairs(StreamJob):
    """Join a job's two topics on server and time, appending each pair once both sides arrive.

    Both sides are persisted, so arbitrarily late messages still match. Duplicates from retries fan
    out in the join unless ``distinct`` is set, which deduplicates the messages first.
    """

    def __init__(
        self, spark: SparkSession, folder: str, job: AlertJob, distinct: bool = False
    ):
        super().__init__(spark, folder, job.layouts)
        self._distinct = distinct
        self._metrics = [name for layout in job.layouts for name in layout.metrics]
        schema = ", ".join(
            [SAMPLE_KEY_SCHEMA, *(f"{name} double" for name in self._metrics)]
        )
        self._halves = BatchLog(spark, f"{folder}/halves", f"{schema}, topic string")
        self._pairs = BatchLog(spark, f"{folder}/pairs", schema)

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        readings_df = messages_to_readings(messages_df, self.layouts).select(
            *SAMPLE_KEY, *self._metrics, "topic"
        )
        if self._distinct:
            batch = self._halves.append_unseen(batch_id, readings_df.distinct())
        else:
            batch = self._halves.append(batch_id, readings_df)
        old_df = batch.thin_out(
            self._halves.read(batch.slices, batch_id).drop("batch"), *SAMPLE_KEY
        )
        (new_left_df, new_right_df), (old_left_df, _) = self._sides(
            batch.rows
        ), self._sides(old_df)
        left_df, right_df = self._sides(batch.rows.unionByName(old_df))

        skewed_join = SkewedJoin(SAMPLE_KEY, left_df, right_df)
        pairs_df = skewed_join.join(new_left_df, right_df)
        if self._halves.has_earlier(batch_id, batch.slices):
            pairs_df = pairs_df.unionByName(skewed_join.join(old_left_df, new_right_df))
        self._pairs.append(batch_id, pairs_df)

    def result(self) -> DataFrame:
        return (
            self._pairs.read()
            .drop("batch")
            .withColumnRenamed("sample_time", "event_time")
        )

    def _sides(self, df: DataFrame) -> list[DataFrame]:
        return [
            filter_by_topics(df, layout).select(*SAMPLE_KEY, *layout.metrics)
            for layout in self.layouts
        ]


class DistinctMessages(StreamJob):
    """Deduplicate messages by topic, server, time and parsed values, ignoring payload formatting.

    Duplicates share an event time, so they map to the same output slice whenever they arrive.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        metrics_ddl = ", ".join(f"{name} double" for name in METRICS)
        schema = f"topic string, {SAMPLE_KEY_SCHEMA}, {metrics_ddl}"
        self._output = BatchLog(spark, f"{folder}/messages", schema)

    def process(self, messages_df: DataFrame, batch_id: int) -> None:
        deduped_df = (
            messages_to_readings(messages_df)
            .select("topic", *SAMPLE_KEY, *METRICS)
            .distinct()
        )
        self._output.append_unseen(batch_id, deduped_df)

    def result(self) -> DataFrame:
        return (
            self._output.read()
            .drop("batch")
            .withColumnRenamed("sample_time", "event_time")
        )
