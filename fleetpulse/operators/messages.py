"""Decode, route and timestamp topic messages. All functions support batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lit, when

from fleetpulse.functions import payloads
from fleetpulse.functions.clock import nearest_timestamp
from fleetpulse.layouts import KEY_COLUMNS, LAYOUTS, POSITION_COLUMNS, Layout
from fleetpulse.operators.readings import has_valid_key
from fleetpulse.operators.sharing import add_optimizer_barrier

# Orders messages from oldest to newest.
ARRIVAL_ORDER = ("broker_ts", "partition_id", "msg_offset")


def filter_by_topics(messages: DataFrame, *layouts: Layout) -> DataFrame:
    """Return the messages from the layouts' topics. Topic names must match exactly."""
    return messages.filter(_in_topics(*layouts))


def decode(messages: DataFrame, layouts: Sequence[Layout] = LAYOUTS) -> DataFrame:
    """Add ``ts``, ``server_id``, the layouts' metrics and ``reason`` to every message.

    ``reason`` is null for a well-formed message, whose fields are then safe to use. Otherwise it is
    the first of these that applies:

    - ``unknown_topic``: the topic does not match any layout.
    - ``not_json_object``: the payload is not exactly one standard JSON object.
    - ``missing_field``: ``ts``, ``server_id`` or one of the topic's metrics is missing.
    - ``bad_value``: a key field is not a string, or a metric is neither a finite number nor null.
    """
    is_plain = col("plain")
    plain_checks = (
        when(
            _in_topics(topic_layout), payloads.is_plain_payload("payload", topic_layout)
        )
        for topic_layout in layouts
    )
    parsed = messages.withColumn(
        "plain", coalesce(*plain_checks, lit(False))
    ).withColumn(
        "parsed", when(~is_plain, payloads.parse_payload("payload", "topic", layouts))
    )

    def get_field(name: str, plain_value: Column) -> Column:
        return when(is_plain, plain_value).otherwise(col(f"parsed.content.{name}"))

    fields = {
        name: get_field(name, payloads.extract_plain_key("payload", name))
        for name in KEY_COLUMNS
    }
    for layout in layouts:
        for metric in layout.metrics:
            value = get_field(
                metric, payloads.extract_plain_metric("payload", layout, metric)
            )
            fields[metric] = when(_in_topics(layout), value)
    reason = when(_in_topics(*layouts), col("parsed.fault")).otherwise("unknown_topic")
    return parsed.withColumns({**fields, "reason": reason}).drop("plain", "parsed")


def to_raw_rows(decoded: DataFrame, layout: Layout) -> DataFrame:
    """Return the well-formed messages from the layout's topic."""
    return filter_by_topics(decoded, layout).filter("reason IS NULL")


def get_rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the invalid messages with their position, payload and rejection ``reason``."""
    validated = add_optimizer_barrier(
        decoded.select(*POSITION_COLUMNS, "payload", "reason")
    )
    return validated.filter("reason IS NOT NULL")


def messages_to_readings(
    messages: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Convert well-formed messages with a valid key to readings, keeping their position columns.

    ``sample_time`` is the timestamp with time of day ``ts`` that is closest to the arrival time.
    This infers the missing date, even for late messages and clocks running ahead around midnight.
    """
    decoded = decode(filter_by_topics(messages, *layouts), layouts).drop("payload")
    return (
        add_optimizer_barrier(decoded, *POSITION_COLUMNS, "broker_ts")
        .filter(isnull("reason") & has_valid_key())
        .withColumn("sample_time", nearest_timestamp("ts", "broker_ts"))
        .drop("reason", "ts")
    )


def _in_topics(*layouts: Layout) -> Column:
    return col("topic").isin([layout.topic for layout in layouts])
