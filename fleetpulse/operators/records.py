"""Cast and validate wide records with string columns, and split them into messages."""

from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    concat_ws,
    count_if,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from fleetpulse.config import DEFAULT_DAY
from fleetpulse.functions.clock import is_clock_time
from fleetpulse.functions.numbers import finite_or_null, is_plausible, parse_number
from fleetpulse.functions.payloads import to_payload
from fleetpulse.layouts import DATASET_COLUMNS, KEY_COLUMNS, LAYOUTS, METRICS
from fleetpulse.operators.readings import to_readings
from fleetpulse.operators.sharing import add_optimizer_barrier, union_all


def cast_metrics(records: DataFrame) -> DataFrame:
    """Cast the five metric columns to double. Unparseable and non-finite values become null."""
    parsed = add_optimizer_barrier(
        records.withColumns({name: parse_number(name) for name in METRICS})
    )
    return parsed.withColumns({name: finite_or_null(name) for name in METRICS})


def to_complete_readings(records: DataFrame, day: date = DEFAULT_DAY) -> DataFrame:
    """Convert records to readings, keeping those with a valid key and five plausible metrics."""
    return cast_metrics(to_readings(records, day)).filter(
        reduce(and_, map(is_plausible, METRICS))
    )


def _is_valid(name: str) -> Column:
    if name == "ts":
        return is_clock_time(name)
    return expr("server_id != ''" if name == "server_id" else f"{name} IS NOT NULL")


def validate_records(
    records: DataFrame, required_cols: tuple[str, ...] = DATASET_COLUMNS
) -> DataFrame:
    """Cast the metrics and list the ``required_cols`` that fail validation in ``faults``.

    Invalid records also keep their raw values in ``cells``. For CSV input, a record with a
    ``surplus_line`` has ``faults`` set to "line".
    """
    errors = concat_ws(
        ",", *(when(_is_valid(name), None).otherwise(name) for name in required_cols)
    )
    if "surplus_line" in records.columns:
        errors = when(isnull("surplus_line"), errors).otherwise("line")
    return (
        cast_metrics(records.withColumn("cells", struct(*records.columns)))
        .withColumn("faults", errors)
        .withColumn("cells", expr("if(faults = '', NULL, cells)"))
    )


def get_valid_records(validated_df: DataFrame, *, strict: bool = False) -> DataFrame:
    """Return the valid, typed records. With ``strict``, an invalid record raises on evaluation."""
    error_expr = "raise_error(concat('faulty ', faults, ' in record ', to_json(cells)))"
    is_valid = f"if(faults = '', true, {error_expr})" if strict else "faults = ''"
    return validated_df.filter(is_valid).select(*DATASET_COLUMNS)


def get_invalid_records(validated_df: DataFrame) -> DataFrame:
    """Return the invalid records with their raw values and ``faults``."""
    return validated_df.filter("faults != ''").select("cells.*", "faults")


def to_messages(records: DataFrame) -> DataFrame:
    """Split each typed record into one ``topic`` and ``payload`` per layout.

    The input is scanned once per topic, so it should be cached. In return, each task and each of
    its output files holds a single topic, which consumers of other topics can skip.
    """
    filled_df = records.fillna("", KEY_COLUMNS)
    return union_all(
        filled_df.select(
            lit(layout.topic).alias("topic"), to_payload(layout).alias("payload")
        )
        for layout in LAYOUTS
    )


def build_quality_profile(records: DataFrame) -> DataFrame:
    """Count missing, unparseable, in-range and out-of-range values per server and metric.

    Records without a server ID are grouped under ``''``.
    """
    flagged = records.selectExpr(
        "coalesce(server_id, '') AS server_id",
        *METRICS,
        *(f"{name} != '' AS {name}_filled" for name in METRICS),
    )
    profiles = [
        struct(
            expr(f"'{name}' AS metric"),
            expr(f"count_if({name}_filled) AS filled"),
            expr(f"count({name}) AS numbers"),
            count_if(is_plausible(name)).alias("in_range"),
            expr(f"min({name}) AS min_value"),
            expr(f"max({name}) AS max_value"),
        )
        for name in METRICS
    ]
    return (
        cast_metrics(flagged)
        .groupBy("server_id")
        .agg(expr("count(*) AS cells"), array(*profiles).alias("profiles"))
        .selectExpr("server_id", "cells", "inline(profiles)")
        .selectExpr(
            "server_id",
            "metric",
            "cells",
            "cells - filled AS missing",
            "filled - numbers AS unreadable",
            "in_range",
            "numbers - in_range AS out_of_range",
            "min_value",
            "max_value",
        )
    )
