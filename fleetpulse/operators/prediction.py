"""Predict each server's CPU usage one time slot ahead.

Both models are linear in a few features of the current slot and the server's history. They are
trained with MLlib on readings before ``split``, and score slots from ``split`` onward using plain
column expressions.
"""

from datetime import datetime

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    exp,
    expr,
    greatest,
    least,
    lit,
    unix_seconds,
)

from fleetpulse.config import CPU_MEM
from fleetpulse.functions.clock import floor_time, timestamp_literal, shift_time
from fleetpulse.functions.labels import exceeds
from fleetpulse.operators.readings import filter_plausible_readings
from fleetpulse.sources.scratch import checkpoint

SLOT_SECONDS = 30

# Lookback of each rolling average, in slots.
_LOOKBACKS = {"recent": 3, "lately": 10, "usual": 60}
# The slot's mean, and the deviations of its readings and the rolling averages from that mean.
_FEATURES = [
    "avg_cpu / 10",
    *(
        f"({name} - avg_cpu) / 10"
        for name in ("latest", "lowest", "highest", *_LOOKBACKS)
    ),
]
# Ridge penalty as an equivalent number of examples, so its effect shrinks as the data grows.
_PRIOR_EXAMPLES = {"gaussian": 30.0, "binomial": 1.0}


def build_slot_examples(cpu: DataFrame) -> DataFrame:
    """Build features and the ``next_avg_cpu`` target for each server slot whose next slot has data.

    Only ``next_avg_cpu`` uses readings at or after the end of the slot.
    """
    slots = (
        filter_plausible_readings(cpu, "cpu_pct")
        .groupBy(
            "server_id", floor_time("sample_time", SLOT_SECONDS).alias("slot_start")
        )
        .agg(
            expr("avg(cpu_pct) AS avg_cpu"),
            expr("min(cpu_pct) AS lowest"),
            expr("max(cpu_pct) AS highest"),
            expr("max(struct(sample_time, cpu_pct)).cpu_pct AS latest"),
        )
    )
    server_window = Window.partitionBy("server_id").orderBy("second")

    def rolling_avg(start_offset: int, end_offset: int) -> Column:
        frame = server_window.rangeBetween(
            start_offset * SLOT_SECONDS, end_offset * SLOT_SECONDS
        )
        return avg("avg_cpu").over(frame)

    rolling_cols = {
        name: rolling_avg(-lookback, 0) for name, lookback in _LOOKBACKS.items()
    }
    return (
        slots.withColumn("second", unix_seconds("slot_start"))
        .withColumns({**rolling_cols, "next_avg_cpu": rolling_avg(1, 1)})
        .filter("next_avg_cpu IS NOT NULL")
        .drop("second")
    )


def forecast(cpu: DataFrame, split: datetime) -> DataFrame:
    """Forecast the next slot's mean, falling back to the current mean without training data."""
    examples, counts = checkpoint(
        build_slot_examples(cpu), training=count_if(_is_training(split))
    )
    predicted_change = lit(0.0)
    if counts["training"]:
        train_df = examples.filter(_is_training(split))
        predicted_change = _fit_glm(
            train_df, counts["training"], "next_avg_cpu - avg_cpu", "gaussian"
        )
    clipped = least(greatest(col("avg_cpu") + predicted_change, lit(0.0)), lit(100.0))
    return examples.filter(col("slot_start") >= timestamp_literal(split)).select(
        "server_id", "slot_start", "avg_cpu", "next_avg_cpu", clipped.alias("forecast")
    )


def breach_risk(
    cpu: DataFrame, split: datetime, threshold: float = CPU_MEM.first.threshold
) -> DataFrame:
    """For each non-breaching slot, estimate the ``risk`` that the next slot exceeds the threshold.

    Falls back to a constant Laplace-smoothed rate unless the training data contains both classes.
    """
    non_breaching = build_slot_examples(cpu).filter(~exceeds("avg_cpu", threshold))
    examples, counts = checkpoint(
        non_breaching.withColumn("breached", exceeds("next_avg_cpu", threshold)),
        training=count_if(_is_training(split)),
        breaches=count_if(_is_training(split) & col("breached")),
    )
    risk = lit((counts["breaches"] + 1) / (counts["training"] + 2))
    if 0 < counts["breaches"] < counts["training"]:
        train_df = examples.filter(_is_training(split))
        risk = 1 / (
            1
            + exp(
                -_fit_glm(train_df, counts["training"], "double(breached)", "binomial")
            )
        )
    return examples.filter(col("slot_start") >= timestamp_literal(split)).select(
        "server_id", "slot_start", "avg_cpu", "breached", risk.alias("risk")
    )


def _is_training(split: datetime) -> Column:
    """Check whether the next slot, which provides the label, ends at or before ``split``."""
    return shift_time("slot_start", 2 * SLOT_SECONDS) <= timestamp_literal(split)


def _fit_glm(
    train_df: DataFrame, num_examples: int, label_sql: str, family: str
) -> Column:
    """Fit a generalized linear model and return its linear predictor."""
    features_df = train_df.select(
        array_to_vector(expr(f"array({', '.join(_FEATURES)})")).alias("features"),
        expr(f"{label_sql} AS label"),
    )
    model = GeneralizedLinearRegression(
        family=family, regParam=_PRIOR_EXAMPLES[family] / num_examples, tol=1e-3
    ).fit(features_df)
    terms = (
        f"{weight!r}D * {feature}"
        for weight, feature in zip(model.coefficients.tolist(), _FEATURES)
    )
    return expr(" + ".join([f"{model.intercept!r}D", *terms]))
