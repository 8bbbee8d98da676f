"""Validate and parse incoming CSV files, given as ``file_path``, ``line_no`` and ``line_text``.

A file's lowest-numbered line is its header. Headers are extracted by aggregation and joined back to
the lines, so a very large file is never shuffled into a single task.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_size, coalesce, col, expr, lit, when

from fleetpulse.functions.csv_cells import get_cell, split_cells
from fleetpulse.functions.numbers import finite_or_null, parse_number
from fleetpulse.layouts import (
    DATASET_COLUMNS,
    DATASET_FILE,
    KEY_COLUMNS,
    LAYOUTS,
    METRICS,
)
from fleetpulse.operators.records import cast_metrics
from fleetpulse.operators.skew import Lookup

_FILE_NAME_EXPR = "substring_index(file_path, '/', -1)"
_IS_DATA_LINE = "line_no > header_no AND line_text != ''"


class ScanResult(NamedTuple):
    """Parsed rows from accepted files, plus the path and header of each rejected file."""

    rows: DataFrame
    refused: DataFrame
    refused_count: int


def _extract_headers(lines: DataFrame) -> DataFrame:
    return lines.groupBy("file_path").agg(
        expr("min(line_no) AS header_no"),
        expr("min_by(line_text, line_no) AS header"),
        expr("count(*) AS group_rows"),
    )


def _with_header_names(headers: DataFrame) -> DataFrame:
    """Add the header's column names as ``names`` and the column count as ``width``."""
    parsed = headers.withColumn("names", split_cells("header"))
    return parsed.withColumn("width", array_size("names"))


def _lookup_by_file_name(mapping: dict[str, str | int | Sequence[str]]) -> Column:
    """Return the value mapped to the file name, or null for an unknown name."""
    file_name = expr(_FILE_NAME_EXPR)
    return coalesce(
        *(when(file_name == key, lit(value)) for key, value in mapping.items())
    )


def _build_header_lookup(headers: DataFrame) -> Lookup:
    return Lookup(headers, "file_path", refused=expr("count_if(NOT accepted)"))


def _build_scan_result(rows: DataFrame, header_lookup: Lookup) -> ScanResult:
    rejected_files = header_lookup.table.filter("NOT accepted").select(
        "file_path", "header"
    )
    return ScanResult(rows, rejected_files, header_lookup.measured["refused"])


def _with_cells(lines: DataFrame) -> DataFrame:
    """Add ``cells``, which is null if quoting is invalid or the cell count is not ``width``."""
    parsed = lines.withColumn("cells", split_cells("line_text"))
    return parsed.withColumn(
        "cells", expr("if(array_size(cells) = width, cells, NULL)")
    )


def _parse_status(has_bad_number: Column) -> Column:
    malformed = when(expr("cells IS NULL"), "malformed")
    return malformed.when(has_bad_number, "bad_number").otherwise("ok").alias("status")


def scan_datasets(lines: DataFrame) -> ScanResult:
    """Parse the wide dataset files by header name, so column order does not matter.

    A file is rejected unless its header has each of the seven columns exactly once. ``status`` is
    ``malformed`` (all fields null), ``bad_number`` (an empty or unparseable metric) or ``ok``.
    """
    lines = lines.filter(expr(_FILE_NAME_EXPR) == DATASET_FILE)
    is_valid_header = " AND ".join(
        f"array_size(array_remove(names, '{name}')) = width - 1"
        for name in DATASET_COLUMNS
    )
    headers = _with_header_names(_extract_headers(lines)).selectExpr(
        "* EXCEPT (names)",
        f"coalesce({is_valid_header}, false) AS accepted",
        *(
            f"int(array_position(names, '{name}')) AS {name}_at"
            for name in DATASET_COLUMNS
        ),
    )
    header_lookup = _build_header_lookup(headers)
    raw_rows = _with_cells(
        header_lookup.attach(lines, "accepted").filter(_IS_DATA_LINE)
    ).select(
        "file_path",
        "line_no",
        "cells",
        *(get_cell("cells", f"{name}_at").alias(name) for name in DATASET_COLUMNS),
    )
    status = _parse_status(expr(" OR ".join(f"{name} IS NULL" for name in METRICS)))
    return _build_scan_result(
        cast_metrics(raw_rows).select("file_path", "line_no", *DATASET_COLUMNS, status),
        header_lookup,
    )


def scan_raw_tables(lines: DataFrame) -> ScanResult:
    """Parse the files of all four raw layouts by column position in a single pass.

    A file is rejected unless its header matches its layout exactly. ``status`` is ``malformed``
    (all fields null), ``bad_number`` (a non-empty cell is not a finite number of the expected
    type) or ``ok``.
    """
    lines = lines.filter(
        expr(_FILE_NAME_EXPR).isin([layout.file_name for layout in LAYOUTS])
    )
    expected_header = _lookup_by_file_name(
        {layout.file_name: ",".join(layout.columns) for layout in LAYOUTS}
    )
    headers = _extract_headers(lines).withColumns(
        {
            "accepted": col("header") == expected_header,
            "layout": _lookup_by_file_name(
                {layout.file_name: layout.name for layout in LAYOUTS}
            ),
            "width": _lookup_by_file_name(
                {layout.file_name: len(layout.columns) for layout in LAYOUTS}
            ),
        }
    )
    header_lookup = _build_header_lookup(headers)

    string_cols = {
        name: get_cell("cells", position)
        for position, name in enumerate(KEY_COLUMNS, 1)
    }
    numeric_cols = {}
    for layout in LAYOUTS:
        for position, metric in enumerate(layout.metrics, len(KEY_COLUMNS) + 1):
            in_layout = expr(f"layout = '{layout.name}'")
            string_cols[f"{metric}_text"] = when(in_layout, get_cell("cells", position))
            numeric_cols[metric] = parse_number(f"{metric}_text", layout.number_type)
    parse_failures = (
        expr(f"{name}_text IS NOT NULL AND {name} IS NULL") for name in METRICS
    )
    status = _parse_status(reduce(or_, parse_failures))
    rows = (
        _with_cells(header_lookup.attach(lines, "accepted").filter(_IS_DATA_LINE))
        .withColumns(string_cols)
        .withColumns(numeric_cols)
        .withColumns({name: finite_or_null(name) for name in METRICS})
        .select("file_path", "line_no", "layout", *DATASET_COLUMNS, status)
    )
    return _build_scan_result(rows, header_lookup)


def audit_files(lines: DataFrame) -> DataFrame:
    """Compare each file's header with the expected columns and count its invalid lines.

    ``header_status`` is ``unknown_file``, ``exact``, ``reordered`` or ``different``. A line is
    counted in the first matching category: blank, repeated header, malformed.
    """
    columns_by_file = {layout.file_name: list(layout.columns) for layout in LAYOUTS}
    expected_columns = _lookup_by_file_name(
        {DATASET_FILE: list(DATASET_COLUMNS), **columns_by_file}
    )
    headers = (
        _with_header_names(_extract_headers(lines))
        .withColumn("expected", expected_columns)
        .selectExpr(
            "* EXCEPT (names, expected)",
            """CASE WHEN expected IS NULL THEN 'unknown_file'
                    WHEN names = expected THEN 'exact'
                    WHEN sort_array(names) = sort_array(expected) THEN 'reordered'
                    ELSE 'different' END AS header_status""",
        )
    )
    kind = """CASE WHEN line_no = header_no THEN 'header'
                   WHEN line_text = '' THEN 'blank'
                   WHEN line_text = header THEN 'repeated'
                   WHEN cells IS NULL THEN 'malformed'
                   ELSE 'data' END"""
    return (
        _with_cells(Lookup(headers, "file_path").attach(lines))
        .withColumn("kind", expr(kind))
        .groupBy("file_path", "header_status")
        .agg(
            expr("count_if(kind != 'header') AS data_lines"),
            expr("count_if(kind = 'blank') AS blank_lines"),
            expr("count_if(kind = 'repeated') AS repeated_headers"),
            expr("count_if(kind = 'malformed') AS malformed_lines"),
        )
    )
