"""Tests for column expressions, using Python's parsing and arithmetic as the reference."""

import csv
import math
import random
from datetime import UTC, date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from fleetpulse.config import CPU_MEM, DEFAULT_DAY
from fleetpulse.functions import clock, numbers
from fleetpulse.functions.csv_cells import split_cells
from fleetpulse.functions.labels import alert_label
from fleetpulse.operators.readings import readings_between
from tests.awkward import BAD_TIMES, INVALID_NUMBERS, UNUSUAL_NUMBERS
from tests.building import timestamp_at, make_df
from tests.comparison import collect_rows


def evaluate(spark, column, data_type: str, values: list) -> list:
    """Evaluate a column expression on each value, supplied as input column ``x``."""
    input_df = make_df(spark, f"x {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(input_df.select(column))]


def half_up(value: float) -> Decimal:
    return Decimal(repr(value)).quantize(Decimal("0.01"), ROUND_HALF_UP)


def rounding_boundary_values() -> list[float]:
    rng = random.Random(1)
    midpoints = [
        float(f"{rng.randrange(-10**6, 10**6) / 100:.2f}5") for _ in range(500)
    ]
    neighbours = [
        math.nextafter(midpoint, direction)
        for midpoint in midpoints
        for direction in (-math.inf, math.inf)
    ]
    random_values = [
        rng.uniform(-1, 1) * 10 ** rng.randrange(-3, 8) for _ in range(2000)
    ]
    return midpoints + neighbours + random_values


def test_only_well_formed_clock_times_are_valid(spark):
    valid_times = ["00:00:00", "23:59:59", "21:00:05.5", "21:00:05.000001"]
    assert all(evaluate(spark, clock.is_clock_time("x"), "string", valid_times))
    assert not any(evaluate(spark, clock.is_clock_time("x"), "string", BAD_TIMES))


def test_clock_time_is_parsed_as_utc_even_in_local_dst_gap(spark):
    timestamp_col = clock.to_timestamp_on_day("x", date(2025, 3, 9))
    assert evaluate(
        spark, timestamp_col, "string", ["02:30:00.25", "23:59:59.999999"]
    ) == [
        datetime(2025, 3, 9, 2, 30, 0, 250_000),
        datetime(2025, 3, 9, 23, 59, 59, 999_999),
    ]


@pytest.mark.parametrize(
    "seconds, expected",
    [([5, 5.5], 3), ([5.5, 10], 2), ([5.500001], 2), ([-86_400, 5], 1), ([86_400], 0)],
)
def test_time_range_filter_handles_any_fractional_second_format(
    spark, seconds, expected
):
    second_strings = [
        "04.999999",
        "05",
        "05.000",
        "05.49",
        "05.5",
        "05.500000",
        "10",
        "10.0",
    ]
    raw_df = make_df(
        spark,
        "ts string, server_id string",
        [(f"21:00:{text}", "a") for text in second_strings],
    )
    bounds = [
        timestamp_at("21:00:00", offset).replace(tzinfo=UTC) for offset in seconds
    ]
    assert readings_between(raw_df, DEFAULT_DAY, *bounds).count() == expected


def test_nearest_timestamp_crosses_midnight_both_ways_and_prefers_earlier_on_tie(spark):
    cases = {
        ("23:59:55", datetime(2025, 3, 15, 0, 3)): datetime(2025, 3, 14, 23, 59, 55),
        ("00:00:05", datetime(2025, 3, 14, 23, 59, 50)): datetime(2025, 3, 15, 0, 0, 5),
        ("06:00:00", datetime(2025, 3, 14, 18)): datetime(2025, 3, 14, 6),
        ("06:00:00", datetime(2025, 3, 14, 18, 0, 0, 1)): datetime(2025, 3, 15, 6),
    }
    input_df = make_df(spark, "ts string, arrival timestamp", cases)
    actual = collect_rows(input_df.select(clock.nearest_timestamp("ts", "arrival")))
    assert actual == [(expected,) for expected in cases.values()]


def test_format_clock_time_uses_utc_and_drops_fractional_seconds(spark):
    timestamps = [
        timestamp_at("00:00:00"),
        timestamp_at("09:05:07.9"),
        datetime(1969, 12, 31, 23, 59, 50),
    ]
    formatted = evaluate(spark, clock.format_clock_time("x"), "timestamp", timestamps)
    assert formatted == ["00:00:00", "09:05:07", "23:59:50"]


def test_parse_number_accepts_only_decimal_numbers(spark):
    parsed_valid = evaluate(spark, numbers.parse_number("x"), "string", UNUSUAL_NUMBERS)
    assert parsed_valid == [float(text) for text in UNUSUAL_NUMBERS]
    parsed_invalid = evaluate(
        spark, numbers.parse_number("x"), "string", INVALID_NUMBERS
    )
    assert parsed_invalid == [
        math.inf if text == "1e999" else None for text in INVALID_NUMBERS
    ]


def test_means_round_half_up_on_decimal_representation(spark):
    values = [*rounding_boundary_values(), 1e15 + 0.125]
    rounded = evaluate(spark, numbers.round_mean("x"), "double", [*values, 3e38, None])
    assert rounded == [*(float(half_up(value)) for value in values), 3e38, None]


def test_maxima_round_half_up_and_are_null_on_overflow(spark):
    values = rounding_boundary_values()
    rounded = evaluate(
        spark, numbers.round_maximum("x"), "double", [*values, 99999999.995]
    )
    assert rounded == [*map(half_up, values), None]


def test_formatted_numbers_have_two_decimals_and_no_thousands_separators(spark):
    values = [90.7, 1234567.0, -0.5, 1e20, None]
    formatted = evaluate(spark, numbers.format_two_decimals("x"), "double", values)
    assert formatted == [
        "90.70",
        "1234567.00",
        "-0.50",
        "100000000000000000000.00",
        None,
    ]


def test_alert_label_requires_both_values_and_uses_exclusive_thresholds(spark):
    cases = {
        (90.74, 77.74): "High CPU + Memory stress",
        (90.74, 77.73): "CPU spike suspected",
        (90.73, 77.74): "Memory saturation suspected",
        (90.73, 77.73): "",
        (99.0, None): "",
        (None, 99.0): "",
    }
    input_df = make_df(spark, "cpu double, mem double", cases)
    labels = collect_rows(input_df.select(alert_label(CPU_MEM, "cpu", "mem")))
    assert labels == [(label,) for label in cases.values()]
    nan_threshold_label = alert_label(
        CPU_MEM.with_thresholds(0, math.nan), "cpu", "mem"
    )
    assert set(collect_rows(input_df.select(nan_threshold_label))) == {("",)}


def test_split_cells_matches_csv_module_and_returns_null_for_malformed_lines(spark):
    valid_lines = ["a,b", ",", ' a ,"b,c","d""e",""', f'"{"x," * 50_000}",1']
    malformed_lines = ['"open', '"a"b,c', 'a"b,c', ' "a",b']
    lines_df = make_df(
        spark, "line string", [(line,) for line in valid_lines + malformed_lines]
    )
    cells_df = lines_df.select(split_cells("line"))
    assert [cells for (cells,) in collect_rows(cells_df)] == [
        *csv.reader(valid_lines),
        *[None] * len(malformed_lines),
    ]
