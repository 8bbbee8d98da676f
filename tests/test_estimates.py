"""Tests that sketch-based estimates match the exact results within their error bounds."""

import pytest

from fleetpulse.operators import sketches
from fleetpulse.plans.capacity import queries
from tests.comparison import collect_rows, run_sql, query_view


@pytest.fixture(params=["generated", "awkward", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_tables")


def test_active_servers_are_counted_once_per_period(spark, data_dir):
    exact_rows = query_view(
        data_dir,
        "typed_records",
        """SELECT grain, date_trunc(grain, sample_time), count(*), count(DISTINCT server_id)
           FROM (SELECT *, unnest(['minute', 'hour', 'day']) AS grain FROM typed_records)
           WHERE server_id <> '' AND sample_time IS NOT NULL GROUP BY ALL""",
    )
    estimated_rows = collect_rows(queries.approx_active_servers(spark, data_dir))
    for (*exact_fields, server_count), row in zip(
        sorted(exact_rows), sorted(estimated_rows), strict=True
    ):
        assert row == (*exact_fields, pytest.approx(server_count, rel=0.05, abs=1))


def test_reports_all_heavy_hitters_and_excludes_low_volume_servers(spark, data_dir):
    sql = "SELECT server_id, count(*) FROM server_metrics WHERE server_id <> '' GROUP BY ALL"
    exact_counts = dict(collect_rows(run_sql(data_dir, sql)))
    total = sum(exact_counts.values())
    estimated_rows = collect_rows(queries.approx_chatty_servers(spark, data_dir))
    heavy_hitters = {
        server
        for server, row_count in exact_counts.items()
        if row_count >= 0.01 * total
    }
    assert heavy_hitters <= {server for server, *_ in estimated_rows}
    for server, estimate, total_rows in estimated_rows:
        assert total_rows == total and exact_counts[server] >= 0.005 * total
        assert estimate == pytest.approx(exact_counts[server], abs=0.005 * total)


def test_error_bounds_hold_beyond_sketch_capacity(spark):
    num_rows = 300_000
    readings_df = spark.range(num_rows).selectExpr(
        "if(id % 3 = 0, 'gateway', if(id % 300 IN (1, 2, 4), 'busy', string(id))) AS server_id",
        "timestamp_seconds(id % 60) AS sample_time",
        "'cpu_pct' AS metric",
        f"double(id * 7919 % {num_rows}) AS value",
    )
    heavy_hitters = {
        server: count
        for server, count, _ in collect_rows(sketches.find_heavy_hitters(readings_df))
    }
    assert heavy_hitters == pytest.approx(
        {"gateway": num_rows / 3, "busy": num_rows / 100}, abs=0.001 * num_rows
    )

    distinct_count = num_rows - num_rows // 3 - num_rows // 100 + 2
    estimates_df = sketches.estimate_active_servers(
        sketches.build_minute_sketches(readings_df)
    )
    assert [row[-1] for row in collect_rows(estimates_df)] == pytest.approx(
        [distinct_count] * 3, rel=0.03
    )

    (minute_row,) = collect_rows(sketches.percentiles_by_minute(readings_df))
    assert minute_row[3:] == pytest.approx(
        [0.5 * num_rows, 0.95 * num_rows, 0.99 * num_rows], abs=0.005 * num_rows
    )
