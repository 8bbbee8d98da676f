"""Test fitted models against brute-force implementations and on held-out data."""

import math
import random
from collections.abc import Callable, Iterator

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from fleetpulse.config import DEFAULT_DAY
from fleetpulse.functions.clock import timestamp_literal, shift_time, utc_datetime
from fleetpulse.layouts import CPU, LAYOUTS, METRICS
from fleetpulse.operators.clipping import clipped_baselines
from fleetpulse.operators.clustering import cluster_workloads
from fleetpulse.operators.level_shifts import detect_level_segments
from fleetpulse.operators.prediction import breach_risk, forecast
from fleetpulse.plans import inputs
from fleetpulse.plans.learning import queries
from tests.building import timestamp_at, make_df, make_readings, write_tables
from tests.comparison import assert_same_rows, collect_rows, query_view

SPLIT_TIME = utc_datetime(DEFAULT_DAY, queries.TRAINING_END)
PROFILE_SCHEMA = "server_id string, " + ", ".join(f"{name} double" for name in METRICS)


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


def sample_stddev(values: np.ndarray) -> float:
    return float(values.std(ddof=1)) if values.min() < values.max() else 0.0


def sigma_clip(server_id: str, readings: list[float], max_rounds: int = 10) -> tuple:
    retained, rounds = np.array(readings), 0
    while rounds < max_rounds and sample_stddev(retained):
        inliers = retained[
            abs(retained - retained.mean()) <= 3 * sample_stddev(retained)
        ]
        if len(inliers) == len(retained):
            break
        retained, rounds = inliers, rounds + 1
    mean = float(retained.mean())
    return (
        server_id,
        len(readings),
        len(retained),
        mean,
        mean + 3 * sample_stddev(retained),
        rounds,
    )


def brute_force_baselines(data_dir: str) -> list[tuple]:
    sql = "SELECT server_id, list(disk_io) FROM disk_readings WHERE disk_io NOT NULL GROUP BY ALL"
    return [sigma_clip(*row) for row in query_view(data_dir, "disk_readings", sql)]


def test_constant_readings_have_exactly_zero_stddev(spark):
    readings = make_readings(
        spark, "disk_io", [("a", second, 4519.4) for second in range(1000)]
    )
    assert collect_rows(clipped_baselines(readings, "disk_io")) == [
        ("a", 1000, 1000, 4519.4, 4519.4, 0)
    ]


def test_clipping_stops_at_max_rounds(spark):
    values = [*map(float, range(40)), 1e3, 1e5, 1e7, 1e9]
    readings = make_readings(spark, "disk_io", [("a", 0, value) for value in values])
    baselines = clipped_baselines(readings, "disk_io", max_rounds=2)
    assert sigma_clip("a", values)[-1] > 2
    assert_same_rows(baselines, [sigma_clip("a", values, max_rounds=2)])


def brute_force_segments(minutes: list, means: np.ndarray) -> Iterator[tuple]:
    def cost(segment: np.ndarray) -> float:
        return ((segment - segment.mean()) ** 2).sum()

    splits = [
        (round(cost(means[:n]) + cost(means[n:]), 6), n)
        for n in range(2, len(means) - 1)
    ]
    min_cost, split_index = min(splits, default=(math.inf, 0))
    if cost(means) - min_cost > 500:
        yield from brute_force_segments(minutes[:split_index], means[:split_index])
        yield from brute_force_segments(minutes[split_index:], means[split_index:])
    else:
        yield minutes[0], minutes[-1], len(minutes), float(means.mean())


def test_level_shifts_match_brute_force(spark, data_dir):
    histories = query_view(
        data_dir,
        "cpu_readings",
        """SELECT server_id, list(start ORDER BY start), list(mean ORDER BY start) FROM (
               SELECT server_id, date_trunc('minute', sample_time) AS start, avg(cpu_pct) AS mean
               FROM cpu_readings WHERE cpu_pct BETWEEN 0 AND 100 GROUP BY ALL)
           GROUP BY ALL""",
    )
    expected = [
        (server_id, *segment)
        for server_id, minutes, means in histories
        for segment in brute_force_segments(minutes, np.array(means))
    ]
    assert_same_rows(queries.cpu_level_shifts(spark, data_dir), expected)


def test_segmentation_breaks_ties_by_earliest_split(spark):
    rows = [
        ("a", 60 * minute, level) for minute, level in enumerate([10.0, 10, 50, 90, 90])
    ]
    segments = detect_level_segments(make_readings(spark, "cpu_pct", rows), "cpu_pct")
    expected = [(timestamp_at("21:00:00"), 2), (timestamp_at("21:02:00"), 3)]
    assert_same_rows(segments.select("first_minute", "minutes"), expected)


def test_anomaly_scores_match_squared_mahalanobis_distance(spark, data_dir):
    records = query_view(data_dir, "complete_records", "SELECT * FROM complete_records")
    expected = []
    for server_id in {record[0] for record in records}:
        server_records = [record for record in records if record[0] == server_id]
        if len(server_records) >= 30:
            values = np.array([record[2:] for record in server_records])
            centered = values - values.mean(axis=0)
            scores = (
                centered @ np.linalg.inv(np.cov(values.T) + np.eye(5)) * centered
            ).sum(axis=1)
            expected += [
                (*record, score)
                for record, score in zip(server_records, scores.tolist())
                if score > 15
            ]
    assert_same_rows(queries.multivariate_anomaly_scores(spark, data_dir), expected)


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def assert_good_clusters(rows: list[tuple]) -> None:
    """Assert there are five clusters with inertia at most 10% above the best of 200 k-means runs.

    At least 99% of servers must also be assigned to their nearest centroid.
    """
    profiles = np.array([row[1:-1] for row in rows])
    points = (profiles - profiles.mean(axis=0)) / profiles.std(axis=0)
    labels = np.array([row[-1] for row in rows])
    assert set(labels) == set(range(5))

    rng = np.random.default_rng(0)
    best_inertia = math.inf
    for _ in range(200):
        initial_centroids = rng.choice(points, 5, replace=False)
        distances = ((points[:, None] - initial_centroids) ** 2).sum(axis=2)
        for _ in range(20):
            distances = distances_to_centroids(points, distances.argmin(axis=1))
        best_inertia = min(best_inertia, distances.min(axis=1).sum())

    distances = distances_to_centroids(points, labels)
    assert distances[np.arange(len(points)), labels].sum() <= 1.1 * best_inertia
    assert (distances.argmin(axis=1) == labels).mean() >= 0.99


def test_workload_clusters_have_low_inertia_and_exact_server_means(spark, data_dir):
    clustered = queries.cluster_server_workloads(spark, data_dir).toArrow()
    sql = "SELECT server_id, avg(COLUMNS('_pct|net_|disk_')) FROM complete_records GROUP BY ALL"
    expected = query_view(data_dir, "complete_records", sql)
    assert_same_rows(clustered.drop_columns("cluster_id"), expected)
    if expected:
        assert_good_clusters(collect_rows(clustered))


def test_rare_workload_types_get_separate_clusters(spark):
    rng = np.random.default_rng(1)
    centroids = rng.uniform(0, 100, (5, 5))[
        rng.choice(5, 900, p=[0.6, 0.2, 0.15, 0.04, 0.01])
    ]
    profiles = (centroids + rng.normal(0, 6, centroids.shape)).tolist()
    records = make_df(
        spark,
        PROFILE_SCHEMA,
        [(f"s{n}", *profile) for n, profile in enumerate(profiles)],
    )
    assert_good_clusters(collect_rows(cluster_workloads(records)))


def test_cluster_count_is_capped_by_distinct_profiles(spark):
    rows = [
        (f"s{n}", float(n % 3), 0.1, 0.1, 0.1, 0.1)
        for n in range(9)
        for _ in range(n + 1)
    ]
    clustered = cluster_workloads(make_df(spark, PROFILE_SCHEMA, rows))
    assignments = set(collect_rows(clustered.select("mean_cpu", "cluster_id")))
    assert sorted(cluster_id for _, cluster_id in assignments) == [0, 1, 2]


def held_out_slots(data_dir: str) -> list[tuple]:
    return query_view(
        data_dir,
        "cpu_readings",
        """WITH slots AS (
               SELECT server_id, time_bucket(INTERVAL 30 SECONDS, sample_time) AS start,
                      avg(cpu_pct) AS mean
               FROM cpu_readings WHERE cpu_pct BETWEEN 0 AND 100 GROUP BY ALL)
           SELECT own.*, later.mean FROM slots AS own JOIN slots AS later
             ON later.server_id = own.server_id AND later.start = own.start + INTERVAL 30 SECONDS
           WHERE own.start >= '2025-03-14 22:30:00'""",
    )


def test_every_held_out_slot_gets_a_forecast(spark, data_dir):
    forecasts = queries.forecast_cpu(spark, data_dir).toArrow()
    assert_same_rows(forecasts.drop_columns("forecast"), held_out_slots(data_dir))
    assert all(0 <= value <= 100 for value in forecasts["forecast"].to_pylist())


def test_every_non_breaching_held_out_slot_gets_a_risk_score(spark, data_dir):
    risks = queries.predict_cpu_breach(spark, data_dir).toArrow()
    expected = [
        (*slot, next_cpu > 90.73)
        for *slot, next_cpu in held_out_slots(data_dir)
        if slot[2] <= 90.73
    ]
    assert_same_rows(risks.drop_columns("risk"), expected)
    assert all(0 <= value <= 1 for value in risks["risk"].to_pylist())


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_rmse_beats_naive_baseline(spark, data_root, scale):
    slots = queries.forecast_cpu(spark, str(data_root / scale)).toArrow().to_pandas()
    rmse = (
        slots[["forecast", "avg_cpu"]]
        .sub(slots.next_avg_cpu, axis=0)
        .pow(2)
        .mean()
        .pow(0.5)
    )
    assert rmse.forecast <= 0.9 * rmse.avg_cpu


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_breach_risk_meets_minimum_roc_auc(spark, data_root, scale):
    slots = (
        queries.predict_cpu_breach(spark, str(data_root / scale)).toArrow().to_pandas()
    )
    positives = slots.breached.sum()
    negatives = (~slots.breached).sum()
    u_statistic = (
        slots.risk.rank()[slots.breached].sum() - positives * (positives + 1) / 2
    )
    assert u_statistic / (positives * negatives) >= 0.85


@pytest.mark.parametrize("predict", [forecast, breach_risk])
def test_predictions_do_not_leak_future_data(spark, generated_tables, predict):
    cpu = inputs.load_readings(spark, generated_tables, CPU)
    cutoff = timestamp_literal(SPLIT_TIME.replace(minute=45))
    inverted_cpu = when(col("sample_time") >= cutoff, 100 - col("cpu_pct"))
    perturbed = cpu.withColumn("cpu_pct", inverted_cpu.otherwise(col("cpu_pct")))

    def predict_before_cutoff(readings):
        predictions = predict(readings, SPLIT_TIME).where(
            shift_time("slot_start", 30) <= cutoff
        )
        return predictions.select("server_id", "slot_start", predictions.columns[-1])

    expected = collect_rows(predict_before_cutoff(cpu))
    assert expected
    assert_same_rows(predict_before_cutoff(perturbed), expected)


def test_empty_training_set_gives_naive_forecast_and_constant_risk(spark):
    cpu = make_readings(
        spark, "cpu_pct", [("a", 7200 + 30 * n, 40.0 + 19 * n) for n in range(4)]
    )
    assert_same_rows(
        forecast(cpu, SPLIT_TIME).select("forecast"), [(40.0,), (59.0,), (78.0,)]
    )
    assert len(set(collect_rows(breach_risk(cpu, SPLIT_TIME).select("risk")))) == 1


def write_fleet_tables(
    folder, num_servers: int, seconds: int, get_overrides: Callable[[str, int], dict]
) -> str:
    """Write baseline readings at five-second intervals, applying values from ``get_overrides``."""
    rng = random.Random(5)
    rows = {layout.table: [] for layout in LAYOUTS}
    for server_id in (f"s{n:02}" for n in range(num_servers)):
        for second in range(0, seconds, 5):
            values = {name: rng.uniform(20, 60) for name in METRICS} | get_overrides(
                server_id, second
            )
            ts = timestamp_at("21:00:00", second).time().isoformat()
            for layout in LAYOUTS:
                rows[layout.table].append(
                    (ts, server_id, *map(values.get, layout.metrics))
                )
    return write_tables(folder, **rows)


def test_origin_of_cascading_network_flood_ranks_first(spark, tmp_path):
    """A network flood spreads to eight more servers; others have unrelated anomalies throughout."""
    flood_onsets = {"s07": 600, **{f"s{n}": 620 + 5 * (n % 4) for n in range(10, 18)}}

    def inject_anomalies(server_id: str, second: int) -> dict:
        overrides = {"mem_pct": 95.0} if server_id >= "s24" else {}
        if flood_onsets.get(server_id, math.inf) <= second < 720:
            overrides["net_in"] = 8000.0
        if server_id == "s01" and second % 120 == 0:
            overrides["disk_io"] = 5000.0
        return overrides

    ranked = queries.rank_incident_origins(
        spark, write_fleet_tables(tmp_path, 30, 1200, inject_anomalies)
    )
    top_ranked = ranked.where("place = 1").select("server_id", "resource", "onset_time")
    assert collect_rows(top_ranked) == [("s07", "net", timestamp_at("21:10:00"))]
    assert_same_rows(
        ranked.where("resource = 'net'").select("server_id"), zip(flood_onsets)
    )


def test_independent_spikes_are_not_detected_as_a_burst(spark, tmp_path, empty_tables):
    rng = random.Random(9)
    noisy_tables = write_fleet_tables(
        tmp_path, 60, 7200, lambda *_: {"net_in": 8000.0 * (rng.random() < 0.01)}
    )
    assert queries.rank_incident_origins(spark, noisy_tables).isEmpty()
    assert queries.rank_incident_origins(spark, empty_tables).isEmpty()


def test_all_candidates_of_each_burst_are_ranked_by_score(spark, data_root):
    ranked = (
        queries.rank_incident_origins(spark, str(data_root / "sf0.1"))
        .toArrow()
        .to_pandas()
    )
    assert ranked.place.max() > 5
    assert ranked.onset_time.between(ranked.burst_start, ranked.burst_end, "left").all()
    assert ranked.score.between(0, 1).all()
    for _, burst in ranked.sort_values("place").groupby("burst_start"):
        assert list(burst.place) == list(range(1, burst.burst_spells.max() + 1))
        assert burst.score.is_monotonic_decreasing
