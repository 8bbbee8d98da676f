"""Test in-place table updates: which data is rewritten and how failed writes are handled."""

from datetime import time
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from fleetpulse.config import CPU_MEM, DEFAULT_DAY, NET_DISK
from fleetpulse.functions.clock import utc_datetime
from fleetpulse.layouts import DISK
from fleetpulse.operators.alerts import alert_windows, drop_leading
from fleetpulse.operators.components import component_roots
from fleetpulse.operators.messages import messages_to_readings
from fleetpulse.operators.pairing import union_sides
from fleetpulse.plans import inputs
from fleetpulse.plans.alerting.history import AlertHistory
from fleetpulse.plans.ingest import retention
from fleetpulse.plans.ingest.retention import expire_and_compact
from fleetpulse.plans.quality.repair import CompactedReadings
from fleetpulse.sources import logs, scratch, tables
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.logs import BatchLog, KeyedLog
from fleetpulse.sources.scratch import output_folder, work_folder
from fleetpulse.sources.sliced import SlicedTable
from fleetpulse.streaming import alert_table
from fleetpulse.streaming.alert_table import AlertTable
from tests.building import timestamp_at, make_df, make_readings, write_rows
from tests.comparison import assert_same_rows, collect_rows

SCHEMA = "key bigint, total bigint"
STORED_ROWS = [(1, 10), (2, 20), (11, 30)]


@pytest.fixture
def table(spark, tmp_path) -> SlicedTable:
    """Return a table partitioned into ranges of ten keys."""
    sliced_table = SlicedTable(spark, str(tmp_path), SCHEMA, expr("key div 10"))
    sliced_table.replace([], make_df(spark, SCHEMA, STORED_ROWS))
    return sliced_table


def add_up(stored, added):
    return stored.union(added).groupBy("key").agg(F.sum("total").alias("total"))


def test_merge_rewrites_only_affected_partitions(spark, table, tmp_path):
    original_paths = set((tmp_path / "slice=1").rglob("*"))
    assert table.merge(make_df(spark, SCHEMA, [(1, 5), (25, 1)]), add_up) == {0, 2}
    assert set((tmp_path / "slice=1").rglob("*")) == original_paths
    assert_same_rows(table.read(), [(1, 15), (2, 20), (11, 30), (25, 1)])


def test_merge_skips_replayed_batches(spark, table):
    for batch_id in (0, 0, 1, 2, 2):
        table.merge(make_df(spark, SCHEMA, [(11, 1)]), add_up, batch_id)
    assert_same_rows(table.read([1]), [(11, 33)])


def test_reader_keeps_its_snapshot_after_table_update(spark, table):
    snapshot = table.read()
    table.replace([0, 1], make_df(spark, SCHEMA, [(3, 0)]))
    assert_same_rows(snapshot, STORED_ROWS)
    assert_same_rows(table.read(), [(3, 0)])
    assert table.slices() == [0]


def test_failed_replace_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "total", expr("if(key = 11, raise_error('lost'), 0L)")
    )
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.replace([0, 1], failing_df, batch_id=0)
    with pytest.raises(ValueError, match="not being replaced"):
        table.replace([0], make_df(spark, SCHEMA, [(1, 0), (12, 0)]), batch_id=0)
    assert_same_rows(table.read(), STORED_ROWS)


def test_batch_log_appends_are_idempotent_and_can_skip_existing_rows(spark, tmp_path):
    log = BatchLog(
        spark, str(tmp_path), "server_id string, sample_time timestamp, value double"
    )
    for _ in range(2):
        log.append(0, make_readings(spark, "value", [("a", 0, None), ("a", 3600, 1.0)]))
    for _ in range(2):
        log.append_unseen(
            1, make_readings(spark, "value", [("a", 0, None), ("a", 0, 2.0)])
        )
    assert_same_rows(
        log.read().select("value", "batch"), [(None, 0), (1.0, 0), (2.0, 1)]
    )


def test_batch_log_reads_compacted_batches_after_interrupted_write(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(logs, "PACK_BATCHES", 3)
    log = BatchLog(
        spark, str(tmp_path), "server_id string, sample_time timestamp, value double"
    )
    for batch_id in range(-1, 7):
        readings = make_readings(
            spark, "value", [("a", 0, float(batch_id)), ("a", 3600, float(batch_id))]
        )
        if batch_id == 6:
            with mock.patch.object(
                FileSystem, "write_text", side_effect=InterruptedError
            ):
                pytest.raises(InterruptedError, log.append, batch_id, readings)
            assert log.read().count() == 14
        log.append(batch_id, readings)
    assert_same_rows(
        log.read().select("value", "batch"), [(float(n), n) for n in range(-1, 7)] * 2
    )
    assert_same_rows(
        log.read(log.slices()[1:], before=4).select("batch"), zip(range(-1, 4))
    )
    assert len(log.read(log.slices()[:1]).inputFiles()) == 4


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_keyed_log_stores_only_changed_rows(
    spark, tmp_path, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(logs, "BROADCAST_BYTES", broadcast_bytes)
    schema = "server_id string, sample_time timestamp, value double"
    log = KeyedLog(spark, str(tmp_path), schema, "sample_time")

    def sum_by_key(stored, added):
        return (
            stored.union(added)
            .groupBy("server_id", "sample_time")
            .agg(expr("sum(value) value"))
        )

    log.merge(
        0,
        make_readings(spark, "value", [("a", 0, 1.0), ("b", 0, 2.0), ("c", 3600, 3.0)]),
        sum_by_key,
    )
    for _ in range(2):
        log.merge(1, make_readings(spark, "value", [("a", 0, 10.0)]), sum_by_key)
    log.revise(
        2, log.read(), make_readings(spark, "value", [("a", 0, 11.0), ("b", 0, None)])
    )
    assert_same_rows(
        log.read().select("server_id", "value"), [("a", 11.0), ("b", None)]
    )
    changes = log.versions.read().filter("batch > 0").select("batch", "server_id")
    assert_same_rows(changes, [(1, "a"), (2, "b"), (2, "c")])


@pytest.mark.parametrize("pack_batches", [1, 32])
def test_keyed_log_deduplicates_only_updated_partitions(
    spark, tmp_path, monkeypatch, pack_batches
):
    monkeypatch.setattr(logs, "PACK_BATCHES", pack_batches)
    schema = "server_id string, sample_time timestamp, value double"
    log = KeyedLog(spark, str(tmp_path), schema, "sample_time")
    assert collect_rows(log.read()) == []
    unchanged_rows = [(None, 3600, 1.0), ("", 3600, None), ("a", 3600, 2.0)]
    upserts = [(None, 0, None), ("a", 7200, 4.0)]
    for batch_id, rows in enumerate([[(None, 0, 3.0), *unchanged_rows], upserts]):
        log.merge(batch_id, make_readings(spark, "value", rows), lambda _, added: added)

    with mock.patch.object(log, "newest", wraps=log.newest) as newest_spy:
        assert_same_rows(
            log.read(),
            collect_rows(make_readings(spark, "value", unchanged_rows + upserts)),
        )
    assert newest_spy.call_args.args[0].count() == 2


def test_alert_table_searches_one_partition_for_earliest_pair(spark, tmp_path):
    def make_cpu_mem_readings(rows: list[tuple]):
        return make_readings(spark, "cpu_pct", rows), make_readings(
            spark, "mem_pct", rows
        )

    alerts = AlertTable(spark, str(tmp_path), CPU_MEM)
    # An interrupted write can leave an empty partition directory.
    (tmp_path / "windows/slice=0").mkdir(parents=True)
    assert collect_rows(alerts.read()) == []

    initial_rows = [("a", 3603, 1.0), ("a", 3615, None), *[("b", 7200, 99.0)] * 2]
    late_rows = [("b", 3, 5.0), ("b", 12, 7.0)]
    for batch_id, rows in enumerate([initial_rows, [], late_rows]):
        alerts.add(batch_id, union_sides(*make_cpu_mem_readings(rows), CPU_MEM))
    with mock.patch.object(
        alert_table, "drop_leading", wraps=drop_leading
    ) as drop_leading_spy:
        assert_same_rows(
            alerts.read(),
            collect_rows(
                alert_windows(*make_cpu_mem_readings(initial_rows + late_rows), CPU_MEM)
            ),
        )
    searched_windows = drop_leading_spy.call_args.args[2].select("window_start")
    assert_same_rows(
        searched_windows, [(timestamp_at("20:59:40"),), (timestamp_at("20:59:50"),)]
    )


@pytest.mark.parametrize(
    "job, start, end",
    [
        (CPU_MEM, time(20, 59, 35), time(21, 29, 45)),
        (CPU_MEM, time(0), time(0, 1)),
        (NET_DISK, time(21, 59, 50), time(0)),
    ],
    ids=["within slices", "from before the first pair", "to the end of the day"],
)
def test_backfill_relabels_only_its_range_and_is_idempotent(
    spark, awkward_tables, tmp_path, job, start, end
):
    raw_tables = [
        tables.read_landed_table(spark, awkward_tables, layout)
        for layout in job.layouts
    ]
    history = AlertHistory(spark, str(tmp_path), job)
    history.rebuild(*raw_tables)
    original_rows = collect_rows(history.read())
    for _ in range(2):
        history.backfill(*raw_tables, start, end, (0.0, 0.0))

    start_ts = timestamp_at(start.isoformat())
    end_ts = timestamp_at(end.isoformat(), 0 if end > start else 86_400)
    relabelled = collect_rows(
        inputs.alerts(spark, awkward_tables, job.with_thresholds(0.0, 0.0))
    )
    in_range = [row for row in relabelled if start_ts <= row[1] < end_ts]
    out_of_range = [row for row in original_rows if not start_ts <= row[1] < end_ts]
    assert set(in_range) - set(original_rows)
    assert_same_rows(history.read(), in_range + out_of_range)


def test_message_upsert_is_idempotent(spark, awkward_tables, tmp_path):
    compacted = CompactedReadings(spark, str(tmp_path), "disk_io")
    compacted.rebuild(inputs.load_readings(spark, awkward_tables, DISK))
    incoming_readings = messages_to_readings(
        tables.read_messages(spark, awkward_tables), [DISK]
    )
    merged = collect_rows(compacted.merge(incoming_readings))
    assert {row[-1] for row in merged} == {"inserted", "updated", "unchanged"}
    assert_same_rows(
        compacted.merge(incoming_readings), [(*row[:-1], "unchanged") for row in merged]
    )


def test_retention_accounts_for_every_row_and_rerun_writes_nothing(spark, tmp_path):
    for batch_id, ts in enumerate(
        ["21:29:59.999999", "21:30:00", "21:30:00", "23:00:00", "9:00", None]
    ):
        write_rows(
            tmp_path / f"landed/batch-{batch_id}/rows.parquet",
            DISK.table,
            [(ts, None, 1.0)],
        )
    cutoff = utc_datetime(DEFAULT_DAY, time(21, 30))
    first_run = expire_and_compact(
        spark, str(tmp_path / "landed"), DISK, cutoff, str(tmp_path / "first")
    )
    assert first_run[1:] == (3, 1, 2, 6, 1)
    quarantine = spark.read.parquet(str(tmp_path / "first/quarantine" / DISK.table))
    assert_same_rows(quarantine.select("ts"), [("9:00",), (None,)])

    second_run = expire_and_compact(
        spark, first_run.path, DISK, cutoff, str(tmp_path / "second")
    )
    assert (
        second_run == (first_run.path, 3, 0, 0, 1, 1)
        and not (tmp_path / "second").exists()
    )


def peak_task_memory(spark, job_group: str) -> int:
    """Return the highest peak execution memory, in bytes, of any task in the job group."""
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    peaks = []
    for job_id in tracker.getJobIdsForGroup(job_group):
        for stage_id in tracker.getJobInfo(job_id).stageIds:
            tasks = sc.statusStore().taskList(stage_id, 0, 1000)
            task_metrics = (
                tasks.apply(index).taskMetrics().get() for index in range(tasks.size())
            )
            peaks += [metrics.peakExecutionMemory() for metrics in task_metrics]
    return max(peaks)


def test_compaction_task_memory_does_not_grow_with_file_size(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(retention, "_RUN_ROWS", 20_000, raising=False)
    cutoff = utc_datetime(DEFAULT_DAY, time(21, 30))
    peaks = []
    for row_count in (20_000, 400_000):
        landed_path = str(tmp_path / f"landed-{row_count}")
        duplicates = spark.range(row_count).selectExpr(
            "'22:00:00' ts", "'a' server_id", "1D disk_io"
        )
        duplicates.repartition(20).write.parquet(landed_path)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", landed_path)
        try:
            result = expire_and_compact(
                spark, landed_path, DISK, cutoff, f"{landed_path}-kept"
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        assert (spark.read.parquet(result.path).count(), result.files_after) == (
            row_count,
            1,
        )
        peaks.append(peak_task_memory(spark, landed_path))
    assert peaks[1] < peaks[0] + (2 << 20)


def test_compacted_files_cover_balanced_disjoint_time_ranges(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(retention, "_RUN_ROWS", 250, raising=False)
    rows = [
        (timestamp_at("22:00:00", n * 7 % 3000).time().isoformat(), "a", float(n))
        for n in range(3000)
    ]
    for file_index in range(10):
        write_rows(
            tmp_path / f"landed/{file_index}.parquet", DISK.table, rows[file_index::10]
        )
    landed_path = str(tmp_path / "landed")
    cutoff = utc_datetime(DEFAULT_DAY, time(21, 30))
    target_file_bytes = FileSystem(spark, landed_path).size(landed_path) // 3 + 1
    result = expire_and_compact(
        spark, landed_path, DISK, cutoff, str(tmp_path / "kept"), target_file_bytes
    )

    assert_same_rows(spark.read.parquet(result.path), rows)
    times_per_file = [
        pq.read_table(file)["ts"].to_pylist()
        for file in Path(result.path).glob("*.parquet")
    ]
    assert len(times_per_file) == 3 and all(
        800 < len(times) < 1200 for times in times_per_file
    )
    first, second, third = sorted(times_per_file)
    assert max(first) < min(second) and max(second) < min(third)
    assert all(
        sum(a > b for a, b in zip(times, times[1:])) < 4 for times in times_per_file
    )


def test_iterative_job_cleans_up_intermediate_scratch_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    component_roots(spark.range(40).selectExpr("id", "id + 1 AS next"))
    assert len(list((tmp_path / "fleetpulse").iterdir())) == 1


def test_scratch_falls_back_to_warehouse_but_rejects_local_path_on_cluster(
    spark, tmp_path, monkeypatch
):
    sc = spark.sparkContext
    monkeypatch.setattr(
        spark.conf, "get", {"spark.sql.warehouse.dir": str(tmp_path)}.get
    )
    monkeypatch.setattr(sc, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(sc, "setCheckpointDir", lambda _: None)
    assert scratch.shared_folder(spark) == f"file:{tmp_path}/_scratch"
    monkeypatch.setattr(sc, "master", "yarn")
    with pytest.raises(ValueError, match="every executor"):
        scratch.shared_folder(spark)


def test_scratch_space_uses_session_checkpoint_dir(spark, tmp_path):
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert output_folder(spark, "report").startswith(checkpoint_dir)
    with work_folder(spark, "staging") as staging_uri:
        staging_dir = Path(staging_uri.removeprefix("file:"))
        assert staging_uri.startswith(checkpoint_dir) and staging_dir.is_dir()
    assert not staging_dir.exists()


def test_scratch_scope_cleans_up_only_its_intermediate_data(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    before_scope_df = scratch.materialize(spark.range(3))
    output_path = output_folder(spark, "report")
    with scratch.scratch_scope(spark, "job"):
        output_df = scratch.materialize(
            scratch.materialize(before_scope_df), output_path
        )
    after_scope_df = scratch.materialize(output_df)
    assert len(list((tmp_path / "fleetpulse").iterdir())) == 3
    assert before_scope_df.count() == output_df.count() == after_scope_df.count() == 3
