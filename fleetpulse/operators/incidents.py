"""Detect fleet-wide alert bursts and rank the servers and resources that likely started them.

An *episode* (``spells`` in column names) is a run of consecutive alerting windows for one server
and resource. A *burst* is a period in which more servers start episodes than chance can explain for
a fleet of that size. Episodes that start during a burst are its origin candidates. The ranking
guides triage; it does not establish causation.

An episode already in progress at a server's first report has an unknown start time. It can be a
candidate but is excluded from burst detection, or the start of the data would always be a burst.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    expr,
    lit,
    log,
    log1p,
    pi,
    session_window,
    unix_seconds,
    when,
)

from fleetpulse.config import AlertJob, SlidingWindow
from fleetpulse.functions.clock import floor_time, seconds_between, shift_time
from fleetpulse.functions.labels import exceeds
from fleetpulse.operators.alerts import (
    aggregate_pairs_by_window,
    raw_value_sql,
    with_labels,
)
from fleetpulse.operators.numbering import add_row_number
from fleetpulse.operators.sharing import add_optimizer_barrier, union_all
from fleetpulse.operators.totals import time_window
from fleetpulse.sources.scratch import materialize, work_folder

# Weight of each factor in a candidate's score. Every factor ranges from 0 to 1.
EVIDENCE_WEIGHTS = {
    # How early the episode started: halves for every window length after the burst's first onset.
    "earliness": 0.45,
    # How dominant the resource is: its fraction of the burst's episodes.
    "spread": 0.25,
    # How large the breach was: the fraction of the peak that lies above the threshold.
    "severity": 0.15,
    # How unusual the alert is: the reciprocal of the episode count for this server and resource.
    "rarity": 0.15,
}


def rank_origin_candidates(
    pairs_by_job: Mapping[AlertJob, DataFrame],
    min_servers: int = 3,
    alpha: float = 0.05,
) -> DataFrame:
    """Rank each burst's candidates in the ``place`` column, most likely origin first.

    ``pairs_by_job`` holds each job's pair aggregates; all jobs must use the same window. A window
    is part of a burst if at least ``min_servers`` servers start an episode in it and that count is
    statistically significant. ``alpha`` is the family-wise error rate: the probability of detecting
    any burst when servers alert independently.
    """
    (window,) = {job.window for job in pairs_by_job}
    windows = union_all(
        _find_window_breaches(pairs, job) for job, pairs in pairs_by_job.items()
    )
    with work_folder(windows.sparkSession, "incidents") as scratch_dir:
        windows = materialize(windows, scratch_dir)
        episodes = materialize(_build_breach_episodes(windows, window), scratch_dir)
        scored = _score_candidates(
            episodes,
            _detect_bursts(windows, episodes, window, min_servers, alpha),
            window,
        )
        order_by = (desc("score"), "onset_time", "server_id", "resource")
        ranked = add_row_number(scored, "place", "burst_start", *order_by)
    return ranked.select(*scored.columns[:3], "place", *scored.columns[3:])


def _score_candidates(
    episodes: DataFrame, bursts: DataFrame, window: SlidingWindow
) -> DataFrame:
    """Return the episodes that start during a burst, with their evidence factors and score."""
    # Bursts do not overlap, so both broadcast tables hold at most a few rows per slide interval.
    steps = f"sequence(unix_seconds(burst_start), unix_seconds(burst_end) - 1, {window.slide})"
    burst_steps = bursts.withColumn("step", expr(f"explode({steps})"))
    candidates = add_optimizer_barrier(
        episodes.withColumn(
            "step", unix_seconds(floor_time("onset_time", window.slide))
        ).join(broadcast(burst_steps), "step")
    )
    burst_window = Window.partitionBy("burst_start")
    resource_stats = (
        candidates.groupBy("burst_start", "resource")
        .agg(expr("count(*) AS spells"), expr("min(onset_time) AS first_onset"))
        .withColumns(
            {
                "burst_spells": F.sum("spells").over(burst_window),
                "first_onset": F.min("first_onset").over(burst_window),
            }
        )
    )

    delay = seconds_between("first_onset", "onset_time")
    score_sql = " + ".join(
        f"{weight}D * {name}" for name, weight in EVIDENCE_WEIGHTS.items()
    )
    return (
        candidates.join(broadcast(resource_stats), ["burst_start", "resource"])
        .withColumn("earliness", F.pow(0.5, delay / window.size))
        .withColumn("spread", expr("spells / burst_spells"))
        .withColumn("score", expr(score_sql))
        .select(
            "burst_start",
            "burst_end",
            "burst_spells",
            "server_id",
            "resource",
            "onset_time",
            "peak",
            *EVIDENCE_WEIGHTS,
            "score",
        )
    )


def _find_window_breaches(pairs: DataFrame, job: AlertJob) -> DataFrame:
    """Return the alert's ``breaches`` per server and window, each with its first breach time."""
    breach_time_cols = {
        f"{side}_high_min": when(
            exceeds(raw_value_sql(job, side), signal.threshold), col("sample_time")
        )
        for side, signal in job.signals.items()
    }
    breaches = [
        when(
            col("alert").isin(job.both_label, signal.label),
            expr(f"""struct('{signal.layout.name}' AS resource,
                           double({signal.column}) AS value,
                           {signal.threshold}D AS threshold,
                           nvl({side}_high_min, time_min) AS high_at)"""),
        )
        for side, signal in job.signals.items()
    ]
    return with_labels(
        aggregate_pairs_by_window(pairs.withColumns(breach_time_cols), job), job
    ).select(
        lit(job.name).alias("job"),
        "server_id",
        "window_start",
        F.min("time_min").over(Window.partitionBy("server_id")).alias("first_report"),
        array(*breaches).alias("breaches"),
    )


def _build_breach_episodes(windows: DataFrame, window: SlidingWindow) -> DataFrame:
    series_window = Window.partitionBy("server_id", "resource")
    row_number = (
        F.row_number().over(series_window.orderBy("window_start")).cast("bigint")
    )
    return (
        windows.selectExpr(
            "server_id", "window_start", "first_report", "inline(breaches)"
        )
        .filter("resource IS NOT NULL")
        .withColumn("run", unix_seconds("window_start") - row_number * window.slide)
        .groupBy("server_id", "resource", "first_report", "run")
        .agg(
            expr("min(high_at) AS onset_time"),
            expr("max(value) AS peak"),
            expr("max(threshold) AS threshold"),
        )
        # Deduplicate by onset: windows overlap, so a flapping alert can yield two runs from one
        # breaching reading.
        .groupBy("server_id", "resource", "first_report", "onset_time")
        .agg(
            expr("max(peak) AS peak"),
            expr("1 - try_divide(max(threshold), max(peak)) AS severity"),
        )
        .withColumn("rarity", 1 / F.count("*").over(series_window))
    )


def _detect_bursts(
    windows: DataFrame,
    episodes: DataFrame,
    window: SlidingWindow,
    min_servers: int,
    alpha: float,
) -> DataFrame:
    """Return ``burst_start`` and ``burst_end`` for each burst.

    Each burst is extended back by one window to include an origin that alerted ahead of the rest.
    """
    reporting_counts = windows.groupBy("window_start", "job").agg(
        expr("count(*) AS reporting")
    )
    onset_counts = (
        episodes.filter("onset_time > first_report")
        .groupBy(time_window("onset_time", window))
        .agg(expr("count(DISTINCT server_id) AS beginning"))
        .selectExpr("window.start AS window_start", "beginning")
    )
    timeline = add_optimizer_barrier(
        union_all([reporting_counts, onset_counts])
        .groupBy("window_start")
        .agg(
            expr("max(reporting) AS reporting"),
            expr("nvl(max(beginning), 0) AS beginning"),
        )
    )
    expected = (
        col("reporting")
        * timeline.selectExpr("sum(beginning) / sum(reporting)").scalar()
    )
    # Bonferroni correction: each window is a separate test, so divide alpha by the window count.
    log_threshold = log(alpha / timeline.selectExpr("greatest(count(*), 1)").scalar())
    return (
        timeline.withColumn("expected", expected)
        .filter(f"beginning >= {min_servers} AND beginning > expected")
        .filter(_log_poisson_tail(col("beginning"), col("expected")) <= log_threshold)
        .withColumn("reach", shift_time("window_start", -window.size))
        .groupBy(session_window("reach", f"{2 * window.size} seconds"))
        .count()
        .select(
            floor_time("session_window.start", window.slide).alias("burst_start"),
            expr("session_window.end AS burst_end"),
        )
    )


def _log_poisson_tail(count: Column, mean: Column) -> Column:
    """Return a tight upper bound on the Poisson log P(X >= ``count``), for ``count`` > ``mean``.

    Uses Stirling's approximation for the first term and bounds the rest with a geometric series.
    """
    first_term = (
        count - mean + count * (log(mean) - log(count)) - log(2 * pi() * count) / 2
    )
    return first_term - log1p(-mean / (count + 1))
