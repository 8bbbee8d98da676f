"""Parse, validate and format metric values."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike, when

from fleetpulse.layouts import PERCENT_METRICS

# Network and disk readings at or above this value are counter glitches, not measurements.
MAX_RATE = 100_000_000

# Spark's cast also accepts "NaN", "1d", hexadecimal and tabs. Restricted to these characters, it
# accepts exactly the decimal numbers, with optional sign, exponent and surrounding spaces.
_NUMERIC_CHARS_PATTERN = r"\A[-+.0-9eE ]++\z"


def is_finite(value: str) -> Column:
    """Check whether the value is finite, preserving nulls. Spark orders NaN above infinity."""
    return expr(f"abs({value}) < double('inf')")


def finite_or_null(value: str) -> Column:
    """Replace NaN and infinite values with null, preserving the data type."""
    return expr(f"if(abs({value}) < double('inf'), {value}, NULL)")


def parse_number(text: str, number_type: str = "double") -> Column:
    """Parse a decimal string, returning null if invalid. Values that overflow become infinite."""
    return when(
        rlike(text, lit(_NUMERIC_CHARS_PATTERN)),
        expr(f"try_cast({text} AS {number_type})"),
    )


def is_plausible(metric: str) -> Column:
    """Check whether a metric's value is within its physically possible range."""
    if metric in PERCENT_METRICS:
        return expr(f"{metric} >= 0 AND {metric} <= 100")
    return expr(f"{metric} >= 0 AND {metric} < {MAX_RATE}")


def round_mean(value: str) -> Column:
    """Round a mean half up to two decimal places for reporting, returning a double.

    ``round`` converts through a decimal string, which is slow and only matters near rounding ties.
    """
    scaled = f"{value} * 100"
    use_fast_path = f"abs({value}) < 1e7 AND abs({scaled} - rint({scaled})) < 0.499"
    return expr(f"if({use_fast_path}, bigint(rint({scaled})) / 100, round({value}, 2))")


def round_maximum(value: str) -> Column:
    """Round a maximum half up to ``decimal(10,2)`` for reporting, returning null on overflow."""
    return expr(f"try_cast({value} AS decimal(10,2))")


def format_two_decimals(value: str) -> Column:
    """Format a number of any magnitude with two decimal places and no thousands separators."""
    return expr(
        f"""CASE WHEN abs({value}) < 1e15 THEN string(cast({value} AS decimal(18,2)))
                 WHEN {value} IS NOT NULL THEN format_string('%.2f', double({value})) END"""
    )
