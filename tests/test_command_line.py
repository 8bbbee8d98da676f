"""End-to-end CLI tests for the monitoring pipeline, from input CSV to report contents."""

from pathlib import Path

import pytest

from fleetpulse.cli import main
from fleetpulse.plans.catalog import QUERIES
from tests.building import write_tables
from tests.worked_example import DATASET_CSV, EXPECTED_REPORTS


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""
    (tmp_path / "dataset.csv").write_text(DATASET_CSV + "20:54:00,s4,n/a,1,1,1,1\n")

    def run_command(command: str) -> str:
        main([arg.replace("~", str(tmp_path)) for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def concat_csv_parts(folder: Path) -> str:
    """Concatenate a folder's CSV part files into one string with a single header."""
    parts = [
        file.read_text().splitlines(keepends=True)
        for file in sorted(folder.glob("*.csv"))
    ]
    return "".join([parts[0][0], *(line for part in parts for line in part[1:])])


def test_pipeline_resumes_after_partial_run_without_reprocessing(run, spark, tmp_path):
    run("monitor ~/dataset.csv ~/out --jobs net_disk --single-file")
    assert not (tmp_path / "out/raw/cpu_data").exists()

    run("monitor ~/dataset.csv ~/out --single-file")
    for name, report in EXPECTED_REPORTS.items():
        assert (tmp_path / f"out/reports/{name}.csv").read_text() == report
    landed_df = spark.read.csv(str(tmp_path / "out/raw/net_data/*"), header=True)
    assert landed_df.count() == 9
    quarantine_df = spark.read.parquet(str(tmp_path / "out/publisher/quarantine/*"))
    assert [record.server_id for record in quarantine_df.collect()] == ["s4"]


def test_stages_can_run_individually(run, tmp_path):
    stdout = run("publish ~/dataset.csv ~/publisher --topics ~/topics")
    assert stdout == "published 9 records, quarantined 1\n"
    stdout = run("land cpu_mem ~/raw --topics ~/topics")
    assert stdout == "topic-cpu: 9\ntopic-mem: 9\nreceived 18 messages\n"

    alerts_command = "alerts cpu_mem ~/raw/cpu_data ~/raw/mem_data ~/report"
    stdout = run(alerts_command)
    assert "Memory saturation suspected" in stdout and "wrote 10 windows" in stdout
    assert concat_csv_parts(tmp_path / "report") == EXPECTED_REPORTS["cpu_mem"]

    run(
        f"{alerts_command} --window 60 --slide 60 --cpu-threshold 67.5 --mem-threshold 99 --show 0"
    )
    assert concat_csv_parts(tmp_path / "report").splitlines()[1:] == [
        "s1,20:54:00,20:55:00,67.60,78.10,CPU spike suspected",
        's2,20:54:00,20:55:00,67.16,58.41,""',
        "s3,20:54:00,20:55:00,99.00,99.00,CPU spike suspected",
    ]


def test_alerts_support_parquet_input_and_custom_threshold_set(run, tmp_path):
    run("publish ~/dataset.csv ~/publisher --topics ~/topics")
    run("land cpu_mem ~/raw --topics ~/topics --format parquet")
    alerts_command = "alerts cpu_mem ~/raw/cpu_data ~/raw/mem_data ~/report --show 0"
    run(alerts_command)
    assert concat_csv_parts(tmp_path / "report") == EXPECTED_REPORTS["cpu_mem"]

    write_tables(
        tmp_path / "tables", threshold_sets=[(1, 99, 99, 0, 0), (2, 1, 1, None, None)]
    )
    run(f"{alerts_command} --threshold-set ~/tables 2")
    assert concat_csv_parts(tmp_path / "report").count("High CPU + Memory stress") == 10


def test_alerts_quarantine_line_with_extra_field_and_continue(run, spark, tmp_path):
    (tmp_path / "cpu.csv").write_text(
        "ts,server_id,cpu_pct\n21:00:00,s1,12,5\n21:00:00,s1,50\n"
    )
    (tmp_path / "mem.csv").write_text("ts,server_id,mem_pct\n21:00:00,s1,1\n")
    run("alerts cpu_mem ~/cpu.csv ~/mem.csv ~/report --show 0 --quarantine ~/aside")
    assert concat_csv_parts(tmp_path / "report").endswith(
        's1,21:00:00,21:00:30,50.00,1.00,""\n'
    )
    quarantined_rows = spark.read.parquet(str(tmp_path / "aside/cpu_data")).collect()
    assert [row.surplus_line for row in quarantined_rows] == ["21:00:00,s1,12,5"]


def test_stored_alerts_can_be_refreshed_and_watched(run):
    run("publish ~/dataset.csv ~/publisher --topics ~/topics")
    assert "|inserted|10|" in run("refresh net_disk ~/raw --topics ~/topics").replace(
        " ", ""
    )
    assert run("watch net_disk ~/live --topics ~/topics").count("raised") == 3


def test_queries_can_be_listed_and_run_by_name(run, spark, small_tables, tmp_path):
    assert [line.split(":")[0] for line in run("list").splitlines()] == list(QUERIES)
    assert "topic-cpu" in run(f"query topic_counts {small_tables} --output ~/counts")
    assert "well_formed" in spark.read.parquet(str(tmp_path / "counts")).columns
