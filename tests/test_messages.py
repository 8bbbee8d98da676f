"""Test message publishing and decoding."""

import json
import math
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from fleetpulse.layouts import CPU, DATASET_COLUMNS, LAYOUTS, MEM, METRICS, NET
from fleetpulse.operators.messages import decode
from fleetpulse.plans.ingest.queries import publish_metrics
from fleetpulse.sources.topics import (
    KafkaBroker,
    TopicFolder,
    from_kafka_records,
    to_kafka_records,
)
from tests.awkward import EDGE_CASE_PAYLOADS
from tests.building import timestamp_at, make_df, make_messages, make_payload
from tests.comparison import collect_rows


def parse_finite_number(text: str | None) -> float | None:
    is_decimal = text and re.fullmatch(
        r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text, re.ASCII
    )
    return float(text) if is_decimal and math.isfinite(float(text)) else None


def test_edge_case_payloads_decode_to_fields_or_rejection_reason(spark):
    messages = make_messages(
        spark,
        [
            (CPU.topic, timestamp_at("23:59:01"), payload)
            for payload in EDGE_CASE_PAYLOADS
        ],
    )
    for payload, reason, *fields in collect_rows(
        decode(messages).select("payload", "reason", *CPU.columns)
    ):
        assert reason == EDGE_CASE_PAYLOADS[payload], payload
        if reason is None:
            assert fields == [json.loads(payload)[name] for name in CPU.columns]


def test_fast_path_decoding_matches_json_parser(spark):
    rows = [
        ("21:00:00", "web", 1.5, 2),
        ("", "", 0, -0.25),
        ("a,b:c}", "{d:e}, café", 4294967295, 0.1234567890123456),
    ]
    fast_path_payloads = [make_payload(NET, *row) for row in rows]
    # A leading space bypasses the fast path and forces full JSON parsing.
    payloads = [*fast_path_payloads, *(f" {payload}" for payload in fast_path_payloads)]
    decoded = decode(
        make_messages(
            spark,
            [(NET.topic, timestamp_at("21:00:00"), payload) for payload in payloads],
        )
    )
    assert (
        collect_rows(decoded.select(*NET.columns, "reason"))
        == [(*row, None) for row in rows] * 2
    )


def test_topic_without_layout_is_unknown_regardless_of_payload(spark):
    payload = make_payload(CPU, "21:00:00", "web", 1)
    messages = make_messages(
        spark,
        [
            (topic, timestamp_at("21:00:00"), payload)
            for topic in ("Topic-CPU", MEM.topic)
        ],
    )
    assert (
        collect_rows(decode(messages, [CPU]).select("reason"))
        == [("unknown_topic",)] * 2
    )


@pytest.mark.parametrize("tables", ["awkward_tables", "small_tables", "empty_tables"])
def test_records_with_five_numeric_metrics_are_published_to_all_topics(
    request, spark, tables
):
    data_dir = request.getfixturevalue(tables)
    expected = Counter()
    for raw_row in pq.read_table(f"{data_dir}/server_metrics.parquet").to_pylist():
        record = {name: value or "" for name, value in raw_row.items()}
        record |= {name: parse_finite_number(raw_row[name]) for name in METRICS}
        if None not in record.values():
            expected.update(
                (layout.topic, *((name, record[name]) for name in layout.columns))
                for layout in LAYOUTS
            )

    actual = Counter()
    for topic, payload, *fields in collect_rows(publish_metrics(spark, data_dir)):
        message = json.loads(payload)
        assert fields == [message.get(name) for name in DATASET_COLUMNS]
        actual[(topic, *message.items())] += 1
    assert actual == expected


def test_topic_folder_publish_is_idempotent_and_assigns_unique_offsets(spark, tmp_path):
    topics = TopicFolder(spark, str(tmp_path))
    messages = make_df(spark, "topic string, payload string", [(CPU.topic, "{}")] * 3)
    assert [
        topics.publish(messages, delivery_id) for delivery_id in ("one", "two", "one")
    ] == [True, True, False]
    offsets = collect_rows(topics.read().select("partition_id", "msg_offset"))
    assert len(offsets) == len(set(offsets)) == 6


def test_messages_round_trip_through_kafka_records(spark):
    payload = make_payload(CPU, "21:00:00", "café", 1)
    sent = make_messages(spark, [(CPU.topic, timestamp_at("21:00:01"), payload)])
    ((topic, value),) = collect_rows(to_kafka_records(sent))
    assert value == payload.encode()

    schema = (
        "topic string, value binary, partition int, offset bigint, timestamp timestamp"
    )
    received = from_kafka_records(
        make_df(spark, schema, [(topic, value, 0, 0, timestamp_at("21:00:01"))])
    )
    assert received.dtypes == sent.dtypes
    assert collect_rows(received) == collect_rows(sent)


def test_kafka_subscription_starts_at_earliest_limits_batch_size_and_forwards_options(
    spark,
):
    options = KafkaBroker(
        spark, "broker.invalid:9092", {"minPartitions": "64"}
    ).subscription([CPU, MEM])
    assert options == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "startingOffsets": "earliest",
        "subscribe": "topic-cpu,topic-mem",
        "minPartitions": "64",
        "maxOffsetsPerTrigger": str(spark.sparkContext.defaultParallelism * 1_000_000),
    }
