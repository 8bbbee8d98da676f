"""Per-server anomaly detection, independent of the fixed alert thresholds."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, unix_seconds

from fleetpulse.functions.clock import MICROS_PER_SECOND, floor_time
from fleetpulse.layouts import METRICS
from fleetpulse.operators.readings import (
    BLOCK_SECONDS,
    SAMPLE_KEY,
    filter_plausible_readings,
)
from fleetpulse.operators.sharing import add_optimizer_barrier, union_all
from fleetpulse.operators.skew import Lookup, repeat_rows
from fleetpulse.operators.totals import merge_aggregates

_SUM_COLUMNS = ("value_count", "value_sum", "square_sum")


def baseline_anomalies(
    readings: DataFrame,
    metric: str,
    lookback: int = 300,
    min_readings: int = 10,
    max_score: float = 3.0,
) -> DataFrame:
    """Return plausible readings that deviate sharply from the server's rolling baseline.

    The baseline covers the preceding ``lookback`` seconds, excluding readings at the same timestamp.
    ``score`` is the z-score, with the sample standard deviation floored at 1. To limit skew, readings
    are partitioned by server and second, and duplicates are collapsed into one row with a count.
    """
    distinct = (
        filter_plausible_readings(readings, metric)
        .groupBy(*SAMPLE_KEY, metric)
        .agg(expr("count(*) copies"))
    )
    variance_sql = "try_divide(square_sum - value_sum * baseline_mean, value_count - 1)"
    scored = _with_trailing_sums(distinct, metric, lookback).selectExpr(
        *distinct.columns,
        "value_count AS baseline_readings",
        "try_divide(value_sum, value_count) AS baseline_mean",
        f"(double({metric}) - baseline_mean) / sqrt(greatest({variance_sql}, 1)) AS score",
    )
    is_anomaly = f"baseline_readings >= {min_readings} AND abs(score) > {max_score}"
    return repeat_rows(scored.filter(is_anomaly), "copies")


def _with_trailing_sums(distinct: DataFrame, metric: str, lookback: int) -> DataFrame:
    """Add ``_SUM_COLUMNS`` over the server's readings in the ``lookback`` seconds before each row.

    A sliding frame over the readings would put each server in one task, regardless of its volume.
    Instead, running sums are computed per time bucket, starting from the totals of the preceding
    lookback period. Each reading is added at its timestamp and subtracted one lookback later.
    """
    value = col(metric).cast("double")

    def build_sum_terms(count: Column) -> dict[str, Column]:
        return dict(zip(_SUM_COLUMNS, (count, count * value, count * value * value)))

    bucketed = (
        add_optimizer_barrier(distinct)
        .withColumn("cell", unix_seconds(floor_time("sample_time", BLOCK_SECONDS)))
        .withColumn(
            "offset", expr(f"unix_micros(sample_time) - cell * {MICROS_PER_SECOND}")
        )
    )
    deltas = bucketed.withColumn("age", explode(lit([0, lookback]))).withColumns(
        build_sum_terms(expr("if(age = 0, copies, -copies)"))
    )
    bucket_totals = merge_aggregates(
        bucketed.withColumns(build_sum_terms(col("copies"))), "server_id", "cell"
    )
    lookback_frame = (
        Window.partitionBy("server_id").orderBy("cell").rangeBetween(-lookback, -1)
    )
    initial_sums = bucket_totals.withColumns(
        {
            "offset": lit(-1),
            **{name: F.sum(name).over(lookback_frame) for name in _SUM_COLUMNS},
        }
    )

    events = union_all([deltas.withColumn("cell", expr("cell + age")), initial_sums])
    bucket_window = Window.partitionBy("server_id", "cell").orderBy("offset")
    preceding_frame = bucket_window.rangeBetween(Window.unboundedPreceding, -1)
    return events.withColumns(
        {name: F.sum(name).over(preceding_frame) for name in _SUM_COLUMNS}
    ).filter("age = 0")


def multivariate_anomalies(
    records: DataFrame,
    min_records: int = 30,
    max_score: float = 15.0,
    ridge: float = 1.0,
) -> DataFrame:
    """Return the complete records that are multivariate outliers for their server.

    ``score`` is the squared Mahalanobis distance from the server's means, using its sample
    covariance with ``ridge`` added to the diagonal. The matrix is factored as L * L' (Cholesky) in
    column expressions, once per server; a record's score is then the squared norm of the z that
    solves L * z = record - means.
    """
    num_metrics = len(METRICS)
    lower_indices = [
        (row, column) for row in range(num_metrics) for column in range(row + 1)
    ]
    moments = records.groupBy("server_id").agg(
        expr("count(*) AS group_rows"),
        *(expr(f"avg({name}) AS mean{index}") for index, name in enumerate(METRICS)),
        *(
            expr(f"covar_samp({METRICS[i]}, {METRICS[j]}) AS cov{i}{j}")
            for i, j in lower_indices
        ),
    )

    cholesky_exprs = []
    for i, j in lower_indices:
        residual = " - ".join([f"cov{i}{j}", *(f"l{i}{k} * l{j}{k}" for k in range(j))])
        entry = (
            f"sqrt(greatest({residual}, 0) + {ridge})"
            if i == j
            else f"({residual}) / l{j}{j}"
        )
        cholesky_exprs.append(f"{entry} AS l{i}{j}")
    mean_columns = [f"mean{index}" for index in range(num_metrics)]
    factored = moments.selectExpr(
        "server_id", "group_rows", *mean_columns, *cholesky_exprs
    )
    models = Lookup(factored, "server_id")

    solution_exprs = []
    for i, name in enumerate(METRICS):
        residual = " - ".join(
            [name, f"mean{i}", *(f"l{i}{k} * z{k}" for k in range(i))]
        )
        solution_exprs.append(f"({residual}) / l{i}{i} AS z{i}")
    score_sql = " + ".join(f"z{i} * z{i}" for i in range(num_metrics))
    scored = (
        models.attach(records, f"group_rows >= {min_records}")
        .selectExpr(*SAMPLE_KEY, *METRICS, *solution_exprs)
        .selectExpr(*SAMPLE_KEY, *METRICS, f"{score_sql} AS score")
    )
    return add_optimizer_barrier(scored).filter(f"score > {max_score}")
