"""Test the physical plan properties that determine whether jobs scale to large tables."""

import re

import pytest
from pyspark.sql import DataFrame

from fleetpulse.config import CPU_MEM, NET_DISK
from fleetpulse.layouts import CPU
from fleetpulse.operators.alerts import alert_report
from fleetpulse.operators.messages import messages_to_readings
from fleetpulse.operators.records import validate_records
from fleetpulse.plans import inputs
from fleetpulse.plans.catalog import QUERIES
from fleetpulse.sources import tables
from tests.building import write_tables

# HotSpot does not JIT-compile methods above this size, so they run interpreted.
MAX_COMPILED_METHOD_BYTES = 8000


@pytest.fixture
def explain(capsys):
    def capture_plan(df: DataFrame, mode: str = "simple") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with AQE and automatic broadcast joins disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


def shuffle_partitionings(plan: str) -> list[str]:
    """Return the partitioning type of each shuffle, excluding reused exchanges."""
    return re.findall(r"- Exchange (\w+)", plan)


@pytest.mark.parametrize("job", [CPU_MEM, NET_DISK], ids=lambda job: job.name)
def test_sorted_report_scans_each_table_once_without_joins(
    large, small_tables, explain, job
):
    plan = explain(
        alert_report(*inputs.load_signal_readings(large, small_tables, job), job)
    )
    multi_partition_shuffles = [
        kind for kind in shuffle_partitionings(plan) if kind != "SinglePartition"
    ]
    assert sorted(multi_partition_shuffles) == [
        "hashpartitioning",
        "hashpartitioning",
        "rangepartitioning",
    ]
    assert plan.count("FileScan") == 2
    assert "Join" not in plan and "net_out" not in plan


@pytest.mark.parametrize("name", ["alert_episodes", "debounced_alert_pages"])
def test_per_server_reports_reuse_window_partitioning(
    large, small_tables, explain, name
):
    windows_plan = explain(inputs.alerts(large, small_tables, CPU_MEM))
    assert shuffle_partitionings(
        explain(QUERIES[name](large, small_tables))
    ) == shuffle_partitionings(windows_plan)


@pytest.mark.parametrize(
    "name, tables_read",
    [
        ("alert_timeliness", 2),
        ("alerts_by_window_size", 2),
        ("cpu_baseline_anomalies", 1),
        ("joined_time_bounds", 4),
        ("metric_drift", 5),
        ("preview_alerts", 2),
        ("server_id_aliases", 4),
        ("smoothed_cpu", 1),
        ("topic_counts", 1),
    ],
)
def test_reused_inputs_are_scanned_once(
    large, small_tables, explain, name, tables_read
):
    plan = explain(QUERIES[name](large, small_tables))
    assert plan.count("FileScan") == tables_read
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize(
    "name",
    [
        "align_mem_to_cpu",
        "join_cpu_mem_samples",
        "sample_threshold_breaches",
        "smoothed_cpu",
    ],
)
def test_readings_are_not_broadcast_regardless_of_compressed_size(
    spark, small_tables, explain, name
):
    assert "Broadcast" not in explain(QUERIES[name](spark, small_tables))


def test_server_ranking_does_not_recompute_windows(large, small_tables, explain):
    plan = explain(QUERIES["alert_summary_by_server"](large, small_tables))
    assert "FileScan" not in plan and "window_start" not in plan


def test_export_line_numbering_does_not_shuffle(large, small_tables, explain):
    assert (
        shuffle_partitionings(
            explain(QUERIES["export_alert_file"](large, small_tables))
        )
        == []
    )


def test_threshold_filters_are_pushed_down_despite_skewed_join_key(
    large, tmp_path, explain
):
    net_row = ("21:00:00", "web", 9000.0, 1.0)
    disk_row = ("21:00:00", "web", 1.0)
    skewed_tables = write_tables(
        tmp_path, net_data=[net_row] * 200, disk_data=[disk_row] * 200
    )
    plan = explain(
        QUERIES["sample_threshold_breaches"](large, skewed_tables), "formatted"
    )
    assert "left_part" in plan
    assert (
        plan.count("GreaterThan(net_in,4672.74)")
        == plan.count("GreaterThan(disk_io,4519.4)")
        == 2
    )


def test_reconciliation_pushes_down_overlap_filter_to_each_raw_table(
    large, small_tables, explain
):
    plan = explain(QUERIES["reconcile_landing"](large, small_tables), "formatted")
    assert plan.count("GreaterThanOrEqual(ts,") == 4


def test_decoding_pushes_down_topic_filter_and_parses_json_once(
    large, small_tables, explain
):
    plan = explain(
        messages_to_readings(tables.read_messages(large, small_tables), [CPU]),
        "formatted",
    )
    assert "EqualTo(topic,topic-cpu)" in plan
    assert plan.count("from_json") == 1


def test_hot_path_codegen_stays_within_jit_method_size_limit(
    large, small_tables, explain
):
    for df in (
        messages_to_readings(tables.read_messages(large, small_tables)),
        validate_records(tables.dataset(large, small_tables)),
        QUERIES["scan_dataset_csv"](large, small_tables),
        QUERIES["scan_landed_csv"](large, small_tables),
        alert_report(
            *inputs.load_signal_readings(large, small_tables, CPU_MEM), CPU_MEM
        ),
    ):
        method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen"))
        assert max(map(int, method_sizes)) <= MAX_COMPILED_METHOD_BYTES
