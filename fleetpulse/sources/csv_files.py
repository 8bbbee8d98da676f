"""Read and write CSV with headers, escaping quotes by doubling them and preserving whitespace."""

import posixpath
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    isnull,
    lit,
    regexp_count,
    regexp_replace,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from fleetpulse.operators.numbering import add_row_number_presorted
from fleetpulse.sources.filesystem import FileSystem
from fleetpulse.sources.scratch import observe_metrics
from fleetpulse.sources.topics import file_stream_reader

# Cap the file size, because multiline CSV files cannot be split across tasks.
ROWS_PER_FILE = 1_000_000

_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "recursiveFileLookup": True,
    "enforceSchema": False,
    # With parser column pruning, only the headers of the selected columns would be validated.
    "columnPruning": False,
}

_QUOTED_CELL = r'(?<![^,])"(?:[^"]++|"")*+"'


class WriteResult(NamedTuple):
    """Statistics for a write. ``multiline`` is true if any field contains a line break."""

    rows: int
    multiline: bool


def read_csv(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    *,
    multiline: bool = False,
    mode: Literal["PERMISSIVE", "FAILFAST"] = "PERMISSIVE",
) -> DataFrame:
    """Read a CSV file, or all files under a directory, with an explicit schema.

    A header that differs from the schema, even only in case, fails the read instead of being mapped
    by position. A line with extra fields also fails the read. A value that cannot be parsed as its
    type becomes null, or fails the read in ``FAILFAST`` mode. ``multiline`` allows line breaks in
    quoted fields, but limits parallelism to one task per file. The returned DataFrame belongs to a
    case-sensitive copy of the session.
    """
    rows = read_csv_lines(spark, path, schema, multiline=multiline, mode=mode)
    # Reference a data column, as Spark rejects scans pruned to only the corrupt record column.
    error_message = (
        f"concat_ws(' ', 'surplus cell at', {rows.columns[0]}, 'in', surplus_line)"
    )
    validated = rows.filter(
        f"if(surplus_line IS NULL, true, raise_error({error_message}))"
    )
    return validated.drop("surplus_line")


def read_csv_lines(
    spark: SparkSession,
    path: str | list[str],
    schema: str,
    *,
    multiline: bool = False,
    mode: Literal["PERMISSIVE", "FAILFAST"] = "PERMISSIVE",
) -> DataFrame:
    """Read like ``read_csv``, but keep lines with extra fields as raw text in ``surplus_line``.

    The data columns of those rows are null, since it is unknown which fields have shifted.
    """
    return _parse_csv(
        _case_sensitive_session(spark).read, path, schema, multiline, mode
    )


def stream_csv_lines(
    spark: SparkSession, path: str, schema: str, *, multiline: bool = False
) -> DataFrame:
    """Stream new files in size-limited micro-batches, parsing them like ``read_csv_lines``."""
    return _parse_csv(
        file_stream_reader(_case_sensitive_session(spark)),
        path,
        schema,
        multiline,
        "PERMISSIVE",
    )


def read_written_csv(
    spark: SparkSession, path: str, schema: str, *, multiline: bool = False
) -> DataFrame:
    """Read the output of ``write_csv`` or ``write_csv_file``, which needs no line validation."""
    return spark.read.options(**_READ_OPTIONS).csv(path, schema, multiLine=multiline)


def _parse_csv(
    reader: DataFrameReader | DataStreamReader,
    path: str | list[str],
    schema: str,
    multiline: bool,
    mode: str,
) -> DataFrame:
    parsed = reader.options(
        **_READ_OPTIONS, columnNameOfCorruptRecord="faulty_line"
    ).csv(path, f"{schema}, faulty_line string", mode=mode, multiLine=multiline)
    column_names = parsed.columns[:-1]
    delimiter_count = regexp_count(
        regexp_replace("faulty_line", _QUOTED_CELL, ""), lit(",")
    )
    no_extra_fields = isnull("faulty_line") | (delimiter_count < len(column_names))
    columns = (when(no_extra_fields, col(name)).alias(name) for name in column_names)
    return parsed.select(
        *columns, when(~no_extra_fields, col("faulty_line")).alias("surplus_line")
    )


def _case_sensitive_session(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that checks headers case-sensitively as each file is opened."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    session.conf.set("spark.sql.caseSensitive", "true")
    # Artifact isolation would force the session to recompile all generated code.
    session.conf.set("spark.sql.artifact.isolation.enabled", "false")
    return session


def write_csv(rows: DataFrame, path: str, *, header: bool = True) -> WriteResult:
    """Write a directory of CSV files, overwriting previous output and preserving row order."""
    FileSystem(rows.sparkSession, path).check_replaceable(path)
    string_columns = [name for name, dtype in rows.dtypes if dtype == "string"]
    newline_checks = [
        rf"contains({name}, '\n') OR contains({name}, '\r')" for name in string_columns
    ]
    rows, observation = observe_metrics(
        rows,
        count=expr("count(*)"),
        breaks=expr(f"any({' OR '.join(newline_checks) or 'false'})"),
    )
    rows.write.mode("overwrite").options(
        header=header,
        escape='"',
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path)
    metrics = observation.get
    return WriteResult(metrics["count"], bool(metrics["breaks"]))


def write_csv_file(rows: DataFrame, file: str) -> WriteResult:
    """Write a single CSV file with one header, overwriting any existing file.

    Tasks format and write the rows in parallel, and the finished part files are then concatenated.
    """
    filesystem = FileSystem(rows.sparkSession, file)
    with filesystem.work_folder(
        posixpath.dirname(file) or ".", "_exporting"
    ) as temp_dir:
        result = write_csv(rows, f"{temp_dir}/parts", header=False)
        filesystem.write_text(f"{temp_dir}/parts/header", ",".join(rows.columns) + "\n")
        names = [
            "header",
            *sorted(
                filesystem.names(f"{temp_dir}/parts", "part-"), key=_part_file_sort_key
            ),
        ]
        filesystem.replace_file(
            filesystem.concatenate(f"{temp_dir}/parts", names), file
        )
    return result


def _part_file_sort_key(part_name: str) -> tuple[int, int]:
    """Parse the task and file numbers from a name like ``part-00003-<job id>-c001.csv``.

    Both can exceed their zero padding, so they must be sorted numerically.
    """
    tokens = part_name.split(".")[0].split("-")
    return int(tokens[1]), int(tokens[-1].removeprefix("c"))


def add_line_numbers(scan: DataFrame) -> DataFrame:
    """Add ``file_path`` and ``line_no``, the row's 1-based position in its file, to a file scan.

    Large files remain split across tasks, and their rows are not shuffled.
    """
    with_metadata = scan.selectExpr(
        "*", "_metadata.file_path", "_metadata.file_block_start AS piece"
    )
    numbered = add_row_number_presorted(with_metadata, "line_no", "file_path", "piece")
    return numbered.select("file_path", "line_no", *scan.columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read every file under ``path`` as rows of ``file_path``, ``line_no`` and ``line_text``."""
    lines = add_line_numbers(spark.read.text(path, recursiveFileLookup=True))
    return lines.withColumnRenamed("value", "line_text")
