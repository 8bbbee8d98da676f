"""Streaming jobs match the batch results regardless of arrival order, batching and restarts."""

import os
import random
import time
from collections.abc import Callable, Iterator
from concurrent.futures import wait
from dataclasses import replace
from functools import partial
from pathlib import Path
from unittest import mock
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from fleetpulse.config import CPU_MEM, NET_DISK
from fleetpulse.layouts import CPU, DATASET_SCHEMA, DISK, MEM, NET
from fleetpulse.operators.alerts import format_window_bounds
from fleetpulse.plans.catalog import QUERIES
from fleetpulse.sources.replay import export_raw_tables
from fleetpulse.sources.topics import TopicFolder
from fleetpulse.streaming.alerts import AlertChangeLog, FinalAlerts, LiveAlerts
from fleetpulse.streaming.job import StreamJob
from fleetpulse.streaming.landing import Landing
from fleetpulse.streaming.matching import DistinctMessages, LivePairs
from fleetpulse.streaming.publishing import Publisher
from fleetpulse.streaming.refresh import AlertRefresh
from fleetpulse.streaming.summaries import (
    LatestReadings,
    PunctualWindows,
    ReportingSessions,
    TopicThroughput,
)
from tests import awkward
from tests.ahead import prefetch_results
from tests.building import (
    timestamp_at,
    make_df,
    make_messages,
    make_payload,
    write_rows,
)
from tests.comparison import assert_same_rows, collect_rows
from tests.worked_example import DATASET_CSV

# Query name -> (job factory, function that returns the query result from the job).
JOBS = {
    "land_cpu_mem": (partial(Landing, layouts=CPU_MEM.layouts), Landing.result),
    "land_net_disk": (partial(Landing, layouts=NET_DISK.layouts), Landing.result),
    "landing_restart_recovery": (
        partial(Landing, file_format="parquet"),
        Landing.accounts,
    ),
    "scheduled_cpu_mem_refresh": (
        partial(AlertRefresh, job=CPU_MEM, multiline=True),
        lambda refresh: format_window_bounds(refresh.result()),
    ),
    "scheduled_net_disk_refresh": (
        partial(AlertRefresh, job=NET_DISK, multiline=True),
        AlertRefresh.changes,
    ),
    "stream_distinct_net_disk_pairs": (
        partial(LivePairs, job=NET_DISK, distinct=True),
        LivePairs.result,
    ),
    "stream_join_cpu_mem": (partial(LivePairs, job=CPU_MEM), LivePairs.result),
    "stream_cpu_mem_alerts": (partial(LiveAlerts, job=CPU_MEM), LiveAlerts.result),
    "stream_net_disk_alerts": (partial(LiveAlerts, job=NET_DISK), LiveAlerts.result),
    "stream_alert_changes": (
        partial(AlertChangeLog, job=NET_DISK),
        AlertChangeLog.result,
    ),
    "stream_late_rows": (PunctualWindows, PunctualWindows.result),
    "stream_dedup_messages": (DistinctMessages, DistinctMessages.result),
    "stream_topic_throughput": (TopicThroughput, TopicThroughput.result),
    "stream_latest_readings": (LatestReadings, LatestReadings.result),
    "stream_reporting_sessions": (ReportingSessions, ReportingSessions.result),
}


class TopicFeed:
    """Test helper that incrementally appends messages to a topic folder."""

    def __init__(self, spark, folder: Path):
        self.topics = TopicFolder(spark, str(folder))
        self._folder = folder
        self._sent = 0

    def deliver(self, rows: list[tuple]) -> TopicFolder:
        write_rows(self._folder / f"from-{self._sent}.parquet", "topic_messages", rows)
        self._sent += len(rows)
        return self.topics

    def send(self, *readings: tuple, lag: float = 0) -> TopicFolder:
        """Publish one message for server "web" per (layout, time of day, *values) reading."""
        return self.deliver(
            [
                (
                    layout.topic,
                    0,
                    offset,
                    timestamp_at(ts, lag),
                    make_payload(layout, ts, "web", *values),
                )
                for offset, (layout, ts, *values) in enumerate(readings, self._sent)
            ]
        )


@pytest.fixture
def feed(spark, tmp_path) -> TopicFeed:
    return TopicFeed(spark, tmp_path / "topics")


@pytest.fixture
def folder(tmp_path) -> str:
    return str(tmp_path / "output")


def crash_before_commit(job: StreamJob | Publisher, source: TopicFolder | str) -> None:
    """Fail the job after it writes a batch but before the commit, so Spark replays the batch."""
    original_process = job.process

    def process_and_crash(batch_df, batch_id):
        original_process(batch_df, batch_id)
        raise InterruptedError("planned crash")

    job.process = process_and_crash
    with pytest.raises(StreamingQueryException, match="planned crash"):
        job.run(source)


def out_of_order_deliveries() -> Iterator[list[tuple]]:
    """Yield a random half of the messages, then the rest in two batches split at 23:00."""
    messages = awkward.tables()["topic_messages"]
    random.Random(3).shuffle(messages)
    yield messages[::2]
    yield [row for row in messages[1::2] if row[3] < timestamp_at("23:00:00")]
    yield [row for row in messages[1::2] if row[3] >= timestamp_at("23:00:00")]


@pytest.fixture(scope="module")
def results(request, spark, awkward_tables, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def run_job(name: str):
        make_job, get_result = JOBS[name]
        feed = TopicFeed(spark, root / name / "topics")
        folder = str(root / name / "output")
        if name.startswith("scheduled"):
            export_raw_tables(
                spark, awkward_tables, make_job.keywords["job"].layouts, folder
            )
        first, second, third = out_of_order_deliveries()
        make_job(spark, folder).run(feed.deliver(first))
        crash_before_commit(make_job(spark, folder), feed.deliver(second))
        return get_result(make_job(spark, folder).run(feed.deliver(third))).toArrow()

    # Freeze the clock so that a refresh attributes the changes from all restarts to a single run.
    # The third batch compacts the first two.
    with (
        mock.patch("fleetpulse.streaming.refresh.time", time_ns=lambda: 1),
        mock.patch("fleetpulse.sources.logs.PACK_BATCHES", 2),
    ):
        prefetcher = prefetch_results(request, run_job)
        futures = next(prefetcher)
        wait(futures.values())
    yield futures
    next(prefetcher, None)


def test_publisher_sends_each_file_exactly_once_after_crash(
    spark, feed, folder, tmp_path
):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    (input_dir / "first.csv").write_text(DATASET_CSV)
    crash_before_commit(Publisher(spark, folder, feed.topics), str(input_dir))

    header, record, *_ = DATASET_CSV.splitlines()
    (input_dir / "second.csv").write_text(f"{header}\n{record}\n21:00:00,s9,1,1,1,1,\n")
    publisher = Publisher(spark, f"file://{folder}", feed.topics).run(str(input_dir))
    assert (publisher.published, publisher.quarantined) == (1, 1)
    assert collect_rows(publisher.quarantine().select("server_id", "faults")) == [
        ("s9", "disk_io")
    ]
    assert (
        collect_rows(feed.topics.read().groupBy("topic").count().select("count"))
        == [(10,)] * 4
    )


def test_strict_publisher_rejects_entire_batch_with_invalid_record(
    spark, feed, folder, tmp_path
):
    (tmp_path / "dataset.csv").write_text(DATASET_CSV + "21:00:00,s9,1,high,1,1,1\n")
    with pytest.raises(StreamingQueryException, match="faulty mem_pct"):
        Publisher(spark, folder, feed.topics, strict=True).run(
            str(tmp_path / "dataset.csv")
        )
    assert feed.topics.read().isEmpty()


def test_line_with_extra_field_is_quarantined_or_fails_in_strict_mode(
    spark, feed, tmp_path
):
    csv_path = tmp_path / "dataset.csv"
    line = "21:00:05,s1,12,5,40,100,9000,300"
    csv_path.write_text(f"{DATASET_CSV}{line}\n")
    with pytest.raises(StreamingQueryException, match=f"faulty line .*{line}"):
        Publisher(spark, str(tmp_path / "strict"), feed.topics, strict=True).run(
            str(csv_path)
        )
    publisher = Publisher(spark, str(tmp_path / "lenient"), feed.topics).run(
        str(csv_path)
    )
    assert (publisher.published, publisher.quarantined) == (9, 1)
    assert collect_rows(publisher.quarantine().select("surplus_line", "faults")) == [
        (line, "line")
    ]


def test_publisher_header_validation_is_case_sensitive(spark, feed, folder, tmp_path):
    (tmp_path / "dataset.csv").write_text(DATASET_CSV.replace("cpu_pct", "CPU_PCT"))
    with pytest.raises(StreamingQueryException, match="FAILED_READ_FILE"):
        Publisher(spark, folder, feed.topics).run(str(tmp_path / "dataset.csv"))


def test_files_with_month_old_mtime_are_published_and_landed(spark, feed, tmp_path):
    input_dir = tmp_path / "inbox"
    month_ago = (time.time() - 30 * 86_400,) * 2
    input_dir.mkdir()
    publisher = Publisher(spark, str(tmp_path / "publisher"), feed.topics)
    landing = Landing(spark, str(tmp_path / "raw"), [CPU])
    (input_dir / "today.csv").write_text(DATASET_CSV)
    publisher.run(str(input_dir))
    landing.run(feed.topics)

    (input_dir / "restored.csv").write_text(DATASET_CSV)
    os.utime(input_dir / "restored.csv", month_ago)
    publisher.run(str(input_dir))
    for file in Path(feed.topics.path).glob("delivery-*-1/*"):
        os.utime(file, month_ago)
    landing.run(feed.topics)
    assert publisher.published == landing.table(CPU).count() == 18


@pytest.mark.parametrize(
    "name",
    [
        "scheduled_cpu_mem_refresh",
        "stream_alert_changes",
        "stream_late_rows",
        "stream_reporting_sessions",
    ],
)
def test_small_batch_after_backlog_is_written_incrementally(
    spark, feed, folder, small_tables, name
):
    backlog = collect_rows(pq.read_table(f"{small_tables}/topic_messages.parquet"))
    job = JOBS[name][0](spark, folder).run(feed.deliver(backlog))
    mtimes = {file: file.stat().st_mtime_ns for file in Path(folder).rglob("*.parquet")}
    job.run(
        feed.send(
            *(
                (layout, "23:40:00", *[9000] * len(layout.metrics))
                for layout in job.layouts[:2]
            )
        )
    )

    assert all(file.stat().st_mtime_ns == mtime for file, mtime in mtimes.items())
    new_tables = (
        pq.read_table(file)
        for file in set(Path(folder).rglob("*.parquet")) - set(mtimes)
    )
    server_ids = [row["server_id"] for table in new_tables for row in table.to_pylist()]
    assert set(server_ids) == {"web"} and len(server_ids) <= 5


def measure_batch_cost(
    process_batch: Callable[[DataFrame, int], None], batch_df: DataFrame
) -> tuple[int, int]:
    """Process a batch and return the number of Spark jobs triggered and source rows read."""
    sc = batch_df.sparkSession.sparkContext
    job_group_id = uuid4().hex
    rows_read = sc.accumulator(0)

    def count_rows(record_batches):
        for record_batch in record_batches:
            rows_read.add(len(record_batch))
            yield record_batch

    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        process_batch(batch_df.mapInArrow(count_rows, batch_df.schema), 0)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id)), rows_read.value


def test_publisher_reads_batch_once_and_runs_only_write_jobs(spark, feed, folder):
    # Synthetic data: a duplicated record, one with a null key, and two invalid records.
    rows = [*[("21:00:00", "web", *"12345")] * 2, (None, None, *"12345")]
    rows += [("21:00:00", "web", *"1234x"), (None,) * 7]
    publisher = Publisher(spark, folder, feed.topics)
    cost = measure_batch_cost(publisher.process, make_df(spark, DATASET_SCHEMA, rows))
    publisher.process(make_df(spark, DATASET_SCHEMA, []), 1)
    assert (publisher.published, publisher.quarantined) == (3, 2)
    assert (feed.topics.read().count(), publisher.quarantine().count()) == (12, 2)
    assert cost == (2, len(rows))


def test_landing_reads_batch_once_and_runs_only_write_jobs(spark, folder):
    # Synthetic data: a duplicated message, one with empty values, and three malformed messages.
    payloads = [
        *[make_payload(CPU, "21:00:00", "web", 1)] * 2,
        make_payload(CPU, "21:00:00", "", None),
    ]
    payloads += [make_payload(CPU, "21:00:00", None, 1), "", None]
    landing = Landing(spark, folder, CPU_MEM.layouts)
    messages_df = make_messages(
        spark, [(CPU.topic, timestamp_at("21:00:01"), payload) for payload in payloads]
    )
    cost = measure_batch_cost(landing.process, messages_df)
    landing.process(make_messages(spark, []), 1)
    assert landing.received == {CPU.topic: 6, MEM.topic: 0}
    assert_same_rows(
        landing.table(CPU).drop("ts"), [("web", 1.0), ("web", 1.0), (None, None)]
    )
    assert_same_rows(landing.quarantine().select("msg_offset"), [(3,), (4,), (5,)])
    assert cost == (3, len(payloads))


def test_landing_jobs_sharing_a_folder_count_messages_independently(
    spark, feed, folder
):
    topics = feed.send(
        (CPU, "21:00:00", 1), (CPU, "21:00:05", "high"), (DISK, "21:00:00", 2)
    )
    cpu_mem_landing = Landing(spark, folder, CPU_MEM.layouts).run(topics)
    net_disk_landing = Landing(spark, folder, NET_DISK.layouts).run(topics)
    assert cpu_mem_landing.received == {CPU.topic: 2, MEM.topic: 0}
    assert net_disk_landing.received == {NET.topic: 0, DISK.topic: 1}
    assert collect_rows(cpu_mem_landing.table(CPU)) == [("21:00:00", "web", 1)]
    assert collect_rows(
        cpu_mem_landing.quarantine().select("msg_offset", "reason")
    ) == [(1, "bad_value")]


def test_parquet_landing_preserves_data_type_and_offsets(spark, feed, folder):
    landing = Landing(spark, folder, [CPU], "parquet").run(
        feed.send((CPU, "21:00:00", 1.5))
    )
    assert dict(landing.table(CPU).dtypes)["cpu_pct"] == CPU.number_type
    assert collect_rows(landing.table(CPU)) == [
        ("21:00:00", "web", 1.5, CPU.topic, 0, 0)
    ]


def test_named_query_resumes_from_existing_checkpoint(spark, folder, tmp_path):
    topic_feed = TopicFeed(spark, tmp_path / "topic_messages.parquet")
    for value in (1, 2):
        topic_feed.send((CPU, "21:00:00", value))
        landed_df = QUERIES["land_cpu_mem"](spark, str(tmp_path), folder)
    assert_same_rows(landed_df.select("cpu_pct"), [(1.0,), (2.0,)])


def test_backlog_is_processed_in_size_limited_batches(spark, feed, folder):
    for value in (1, 2, 3):
        feed.send((CPU, "21:00:00", value))
    landing = Landing(spark, folder, [CPU]).run(replace(feed.topics, batch_bytes=1))
    assert landing.batches_after(-1) == [0, 1, 2]
    assert landing.received == {CPU.topic: 3}


def test_running_query_processes_messages_as_they_arrive(spark, feed, folder):
    throughput = TopicThroughput(spark, folder)
    query = throughput.start(feed.send((CPU, "21:00:00", 1)), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_rows(throughput.result().select("messages")) == [(1,)]
        feed.send((CPU, "21:00:30", 1))
        query.processAllAvailable()
        assert collect_rows(throughput.result().select("messages")) == [(2,)]
    finally:
        query.stop()


def test_refresh_reports_changes_per_run(spark, feed, folder):
    def run_refresh(topics: TopicFolder) -> list[tuple]:
        changes_df = AlertRefresh(spark, folder, NET_DISK).run(topics).changes()
        return [row[-2:] for row in sorted(collect_rows(changes_df))]

    initial_topics = feed.send(
        (NET, "21:00:00", 1, 1), (DISK, "21:00:00", 1), (NET, "21:00:20", 9000, 1)
    )
    assert run_refresh(initial_topics) == [("", "inserted")] * 3
    ddos_changes = [
        ("Possible DDoS", kind) for kind in ("updated", "inserted", "inserted")
    ]
    assert (
        run_refresh(feed.send((DISK, "21:00:20", 1)))
        == [("", "unchanged")] * 2 + ddos_changes
    )
    assert {kind for _, kind in run_refresh(feed.topics)} == {"unchanged"}


def test_refresh_ingests_historical_files_and_standalone_landing_output(
    spark, feed, folder
):
    history_path = Path(folder, CPU.table, CPU.file_name)
    history_path.parent.mkdir(parents=True)
    history_path.write_text("ts,server_id,cpu_pct\n21:00:00,web,60\n")
    AlertRefresh(spark, folder, CPU_MEM).run(feed.send((CPU, "21:00:00", 10)))
    for reading in ((MEM, "21:00:00", 80), (CPU, "21:00:00", 20)):
        Landing(spark, folder, CPU_MEM.layouts).run(feed.send(reading))
    for _ in range(2):
        alerts_df = AlertRefresh(spark, folder, CPU_MEM).run(feed.topics).result()
        assert collect_rows(alerts_df.select("avg_cpu", "avg_mem")) == [(30.0, 80.0)]


def test_refresh_does_not_double_count_batch_replayed_after_catch_up(
    spark, feed, folder
):
    Landing(spark, folder, CPU_MEM.layouts).run(feed.send((CPU, "21:00:00", 10)))
    crash_before_commit(
        Landing(spark, folder, CPU_MEM.layouts), feed.send((CPU, "21:00:00", 20))
    )
    refresh = AlertRefresh(spark, folder, CPU_MEM).run(feed.send((MEM, "21:00:00", 80)))
    assert collect_rows(refresh.result().select("avg_cpu", "avg_mem")) == [(15.0, 80.0)]


def test_live_alerts_reject_restart_with_changed_rules(spark, feed, folder):
    LiveAlerts(spark, folder, CPU_MEM).run(feed.send((CPU, "21:00:00", 10)))
    with pytest.raises(ValueError, match="other rules"):
        LiveAlerts(spark, folder, CPU_MEM.with_thresholds(50, 50))


def test_late_message_retracts_change_log_entries(spark, feed, folder):
    def make_readings(ts: str, net_in: float) -> list[tuple]:
        return [(NET, ts, net_in, 1), (DISK, ts, 1)]

    def run_change_log(*readings: tuple) -> list[tuple]:
        change_log_df = (
            AlertChangeLog(spark, folder, NET_DISK).run(feed.send(*readings)).result()
        )
        return sorted(collect_rows(change_log_df.select("window_start", "change_kind")))

    raised_entry = (timestamp_at("21:09:40"), "raised")
    assert run_change_log(
        *make_readings("21:10:00", 9000), *make_readings("22:10:00", 1)
    ) == [
        raised_entry,
        (timestamp_at("22:09:40"), "cleared"),
    ]
    assert run_change_log(*make_readings("22:10:05", 9000)) == [raised_entry]


def test_late_message_merges_sessions_across_time_partitions(spark, feed, folder):
    sessions = ReportingSessions(spark, folder)
    sessions.run(feed.send((CPU, "21:29:40", 1), (MEM, "21:30:30", None)))
    assert_same_rows(sessions.result().select("ended"), [(True,), (False,)])
    sessions.run(feed.send((DISK, "21:30:05", 1), lag=2400))
    assert collect_rows(sessions.result()) == [
        ("web", timestamp_at("21:29:40"), timestamp_at("21:30:30"), 3, False)
    ]


def test_messages_past_allowed_lateness_are_counted_and_stored_separately(
    spark, feed, folder
):
    feed.send((CPU, "21:00:00", 10), lag=5)
    topics = feed.send((CPU, "21:00:01", 90), lag=5.000001)
    windows = PunctualWindows(spark, folder, allowance_seconds=5).run(topics)
    assert (
        collect_rows(windows.result().select("messages", "avg_cpu")) == [(1, 10.0)] * 3
    )
    assert collect_rows(windows.late().select("msg_offset", "cpu_pct")) == [(1, 90.0)]
    assert windows.late_count == 1


def test_final_alerts_emit_once_and_retain_open_windows_and_late_messages(
    spark, feed, folder
):
    alerts = FinalAlerts(spark, folder, CPU_MEM, delay_seconds=60)
    event_times = [
        "21:00:00",
        "21:02:00",
        "21:00:01",
        "21:04:00",
        "21:01:00",
        "21:29:50",
        "21:31:00",
        "22:40:00",
    ]
    for value, ts in enumerate(event_times):
        topics = feed.send((CPU, ts, value), (MEM, ts, value))
        if value == 4:
            crash_before_commit(
                FinalAlerts(spark, folder, CPU_MEM, delay_seconds=60), topics
            )
        alerts.run(topics)

    # The third pair arrives after its windows close; the fifth opens windows behind the watermark.
    batch_id_by_avg_cpu = {0.0: 1, 1.0: 3, 4.0: 4, 3.0: 5, 6.0: 7}
    expected = [*batch_id_by_avg_cpu.items()] * 3 + [(5.0, 6), (5.0, 7), (5.0, 7)]
    assert_same_rows(alerts.emitted().select("avg_cpu", "batch"), expected)
    assert (
        collect_rows(alerts.result().filter("NOT is_final").select("avg_cpu"))
        == [(7.0,)] * 3
    )
    assert_same_rows(alerts.late().select("msg_offset"), [(4,), (5,), (8,), (9,)])
