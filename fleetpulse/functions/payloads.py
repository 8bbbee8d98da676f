"""Serialize, parse and validate JSON message payloads.

Nearly every payload is *plain*: the expected fields in the expected order, with no escapes, nulls
or exponents. These take a fast path that validates with one regex and extracts fields by position,
at a fraction of the cost of parsing. All other payloads fall back to the JSON parser.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, lit, rlike, struct, to_json

from fleetpulse.layouts import KEY_COLUMNS, Layout

_PLAIN_STRING_PATTERN = r'"[^"\\\x00-\x1f]*"'
_PLAIN_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]{0,30})(?:\.[0-9]+)?"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def to_payload(layout: Layout) -> Column:
    """Serialize the layout's columns as a JSON object."""
    return to_json(struct(*layout.columns), {"ignoreNullFields": "false"})


def is_plain_payload(payload: str, layout: Layout) -> Column:
    """Check whether the payload matches the layout's plain (fast path) format."""
    field_patterns = [f'"{name}": ?{_PLAIN_STRING_PATTERN}' for name in KEY_COLUMNS]
    field_patterns += [f'"{name}": ?{_PLAIN_NUMBER_PATTERN}' for name in layout.metrics]
    return rlike(payload, lit(r"\A\{" + ", ?".join(field_patterns) + r"\}\z"))


def extract_plain_key(payload: str, name: str) -> Column:
    """Extract ``ts`` or ``server_id`` from a plain payload. Each field ends at its fourth quote."""
    closing_quote = 4 * (KEY_COLUMNS.index(name) + 1)
    return expr(
        f"""substring_index(substring_index({payload}, '"', {closing_quote}), '"', -1)"""
    )


def extract_plain_metric(payload: str, layout: Layout, metric: str) -> Column:
    """Extract a metric from a plain payload by counting colons from the end."""
    pos_from_end = len(layout.metrics) - layout.metrics.index(metric)
    suffix = f"substring_index({payload}, ':', -{pos_from_end})"
    terminator = "}" if pos_from_end == 1 else ","
    return expr(f"try_cast(substring_index({suffix}, '{terminator}', 1) AS double)")


def parse_payload(payload: str, topic: str, layouts: Sequence[Layout]) -> Column:
    """Parse any payload from the layouts' topics into a struct of typed ``content`` and ``fault``.

    The parser is a single expression. This keeps it out of the code that Spark generates for plain
    payloads, which would otherwise become too large for the JVM to compile.
    """
    metrics = [metric for layout in layouts for metric in layout.metrics]
    field_exprs = [
        f"{_json_string_or_null(f'fields.{name}')} AS {name}" for name in KEY_COLUMNS
    ]
    field_exprs += [
        f"{_json_number_or_null(f'fields.{name}')} AS {name}" for name in metrics
    ]
    result_sql = (
        f"struct(content AS content, {_validation_error_sql(topic, layouts)} AS fault)"
    )
    body_sql = _let("content", f"struct({', '.join(field_exprs)})", result_sql)
    return expr(
        _let("fields", _parse_json_fields(payload, [*KEY_COLUMNS, *metrics]), body_sql)
    )


def _validation_error_sql(topic: str, layouts: Sequence[Layout]) -> str:
    """Build SQL that derives an error code from the raw ``fields`` and typed ``content``."""
    missing_checks = [f"fields.{name} IS NULL" for name in KEY_COLUMNS]
    invalid_checks = [f"content.{name} IS NULL" for name in KEY_COLUMNS]
    for layout in layouts:
        for name in layout.metrics:
            is_required = f"{topic} = '{layout.topic}'"
            is_valid = (
                f"abs(content.{name}) < double('inf') OR is_variant_null(fields.{name})"
            )
            missing_checks.append(f"{is_required} AND fields.{name} IS NULL")
            invalid_checks.append(f"{is_required} AND ({is_valid}) IS NOT TRUE")
    return f"""CASE WHEN fields IS NULL THEN 'not_json_object'
                    WHEN {" OR ".join(missing_checks)} THEN 'missing_field'
                    WHEN {" OR ".join(invalid_checks)} THEN 'bad_value' END"""


def _parse_json_fields(payload: str, field_names: Sequence[str]) -> str:
    """Build SQL for the named fields; null unless the payload is exactly one valid JSON object.

    Fields are read as variants to distinguish a missing field from null, and ``1`` from ``"1"``.
    ``from_json`` ignores trailing content, so the payload is wrapped in an array and followed by a
    sentinel (a hash of the payload) that is only reached if there is no trailing content.
    """
    schema = ", ".join(
        [*(f"{name} variant" for name in field_names), "end_marker string"]
    )
    sentinel = f"string(xxhash64({payload}))"
    wrapped = f"""concat('[', {payload}, ',{{"end_marker":', {sentinel}, '}}]')"""
    items = f"from_json({wrapped}, 'array<struct<{schema}>>', {_STRICT_JSON_OPTIONS})"
    is_single_object = f"size(items) = 2 AND get(items, 1).end_marker = {sentinel}"
    return _let("items", items, f"if({is_single_object}, get(items, 0), NULL)")


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that binds ``name`` to ``value`` in ``body``, evaluating the value only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _json_string_or_null(field: str) -> str:
    """Build SQL that returns the field's value if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({field}) = 'STRING', string({field}), NULL)"


def _json_number_or_null(field: str) -> str:
    """Build SQL that returns the field's value if it is a JSON number, otherwise null."""
    is_non_numeric = f"schema_of_variant({field}) IN ('STRING', 'BOOLEAN')"
    return f"if({is_non_numeric}, NULL, try_cast({field} AS double))"
