"""Tests for CSV reads and writes, and for the jobs that store the wide dataset."""

from datetime import date

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from fleetpulse.layouts import CPU, DATASET_SCHEMA
from fleetpulse.operators.csv_lines import scan_raw_tables
from fleetpulse.plans.alerting.queries import export_alert_file
from fleetpulse.plans.ingest.loading import archive_day, write_validated_records
from fleetpulse.sources import csv_files, tables
from fleetpulse.sources.csv_files import (
    read_csv,
    read_csv_lines,
    read_lines,
    write_csv,
    write_csv_file,
)
from tests.awkward import SERVERS
from tests.building import make_df
from tests.comparison import assert_same_rows, collect_rows

SPARK_EXCEPTIONS = (Py4JJavaError, PySparkException)

VALID_RECORD = ("21:00:00", "web", " 1", "2", "3e0", "4", ".5")
INVALID_RECORD = ("21:00", "web", "1", "n/a", "3", "4", None)


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    rows = [
        ("21:00:00", server, 1.5)
        for server in [*SERVERS, "cr\rlf\r\n", '"', "\t", None]
    ]
    write_result = write_csv(make_df(spark, CPU.schema(), rows), str(tmp_path / "cpu"))
    assert write_result == (len(rows), True)
    assert_same_rows(
        read_csv(spark, str(tmp_path / "cpu"), CPU.schema(), multiline=True), rows
    )


@pytest.mark.parametrize(
    "header",
    [
        "server_id,ts,cpu_pct",
        "ts,server_id,mem_pct",
        "ts,server_id,cpu_pct,rack",
        "TS,server_id,cpu_pct",
    ],
)
def test_header_mismatch_is_rejected_even_if_column_is_not_selected(
    spark, tmp_path, header
):
    (tmp_path / "cpu.csv").write_text(f"{header}\n21:00:00,web,1\n")
    with pytest.raises(SPARK_EXCEPTIONS, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), CPU.schema()).select("ts").collect()
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


@pytest.mark.parametrize("multiline", [False, True])
def test_line_with_extra_field_is_never_read_as_data(spark, tmp_path, multiline):
    lines = ['21:00:00,"a,""b"",c",high', "21:00:05,web,12,5", "21:00:10,web"]
    (tmp_path / "cpu.csv").write_text("\n".join(["ts,server_id,cpu_pct", *lines]))
    with pytest.raises(SPARK_EXCEPTIONS, match="surplus cell .* 21:00:05,web,12,5"):
        read_csv(spark, str(tmp_path), CPU.schema(), multiline=multiline).count()
    assert collect_rows(
        read_csv_lines(spark, str(tmp_path), CPU.schema(), multiline=multiline)
    ) == [
        ("21:00:00", 'a,"b",c', None, None),
        (None, None, None, "21:00:05,web,12,5"),
        ("21:00:10", "web", None, None),
    ]


def test_malformed_field_is_null_unless_mode_is_failfast(spark, tmp_path):
    (tmp_path / "cpu.csv").write_bytes(b"ts,server_id,cpu_pct\r\n21:00:00,web,high\r\n")
    assert collect_rows(read_csv(spark, str(tmp_path), CPU.schema())) == [
        ("21:00:00", "web", None)
    ]
    with pytest.raises(SPARK_EXCEPTIONS, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), CPU.schema(), mode="FAILFAST").collect()


def test_write_overwrites_previous_output_only(spark, tmp_path):
    report_path = str(tmp_path / "report")
    write_csv(spark.range(5), report_path)
    write_csv(spark.range(2), report_path)
    assert_same_rows(read_csv(spark, report_path, "id bigint"), [(0,), (1,)])
    for write in (write_csv, tables.write_table):
        with pytest.raises(FileExistsError):
            write(spark.range(1), str(tmp_path))
    assert (tmp_path / "report").exists()


def test_single_file_write_preserves_order_across_part_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "ROWS_PER_FILE", 40)
    output_path = tmp_path / "numbers.csv"
    output_path.write_text("an earlier export")
    assert write_csv_file(spark.range(0, 1000, 1, 12), str(output_path)).rows == 1000
    assert output_path.read_text().split() == ["id", *map(str, range(1000))]
    assert list(tmp_path.iterdir()) == [output_path]


def test_empty_export_writes_header_only(spark, empty_tables, tmp_path):
    output_path = tmp_path / "alerts.csv"
    assert export_alert_file(spark, empty_tables, str(output_path)).isEmpty()
    assert (
        output_path.read_text()
        == "server_id,window_start,window_end,avg_cpu,avg_mem,alert\n"
    )
    assert list(tmp_path.iterdir()) == [output_path]


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text("".join(f"line {n}\n" for n in range(1, 2001)))
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    lines_df = read_lines(session, str(tmp_path)).select("line_no", "line_text")
    assert_same_rows(lines_df, [(n, f"line {n}") for n in range(1, 2001)])


def test_raw_table_scan_reports_rejected_files(spark, tmp_path):
    (tmp_path / "cpu_data.csv").write_text("ts,server_id,cpu_pct\n21:00:00,web,1\n")
    (tmp_path / "mem_data.csv").write_text("server_id,ts,mem_pct\nweb,21:00:00,2\n")
    scan = scan_raw_tables(read_lines(spark, str(tmp_path)))
    assert collect_rows(scan.rows.select("line_no", "layout", "status")) == [
        (2, "cpu", "ok")
    ]
    assert collect_rows(scan.refused.select("header")) == [("server_id,ts,mem_pct",)]
    assert scan.refused_count == 1


def test_valid_and_invalid_records_are_written_separately(spark, tmp_path):
    records_df = make_df(
        spark, DATASET_SCHEMA, [VALID_RECORD, INVALID_RECORD, INVALID_RECORD]
    )
    valid_df, invalid_df = write_validated_records(records_df, str(tmp_path))
    assert collect_rows(valid_df) == [("21:00:00", "web", 1, 2, 3, 4, 0.5)]
    assert collect_rows(invalid_df) == [(*INVALID_RECORD, "ts,mem_pct,disk_io")] * 2


def test_strict_validation_fails_only_on_invalid_records(spark, tmp_path):
    write_validated_records(
        make_df(spark, DATASET_SCHEMA, [VALID_RECORD]), str(tmp_path), strict=True
    )
    with pytest.raises(SPARK_EXCEPTIONS, match="faulty ts,mem_pct,disk_io"):
        write_validated_records(
            make_df(spark, DATASET_SCHEMA, [VALID_RECORD, INVALID_RECORD]),
            str(tmp_path),
            strict=True,
        )


def test_rearchiving_overwrites_only_that_date_partition(spark, tmp_path):
    first_day = date(2025, 3, 14)
    second_day = date(2025, 3, 15)
    records_df = make_df(
        spark,
        DATASET_SCHEMA,
        [VALID_RECORD, INVALID_RECORD, ("22:00:00", *VALID_RECORD[1:])],
    )
    archive_day(records_df, str(tmp_path), first_day)
    archive_day(records_df, str(tmp_path), second_day)
    archive_day(records_df.filter("ts < '22'"), str(tmp_path), first_day)

    archived_df = spark.read.parquet(str(tmp_path / "metrics")).select(
        "sample_date", "sample_hour"
    )
    assert_same_rows(archived_df, [(first_day, 21), (second_day, 21), (second_day, 22)])
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    assert_same_rows(
        quarantine_df, [(*INVALID_RECORD, first_day), (*INVALID_RECORD, second_day)]
    )
