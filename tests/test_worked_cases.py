"""Test report queries on small inputs against hand-calculated results."""

import pytest

from fleetpulse.layouts import CPU, DISK, MEM
from fleetpulse.plans.catalog import QUERIES
from tests.ahead import prefetch_results
from tests.building import timestamp_at, make_payload, write_tables
from tests.comparison import assert_same_rows


def timestamp_after(seconds: float):
    return timestamp_at("21:00:00", seconds)


def make_raw_rows(server_id: str, *readings: tuple) -> list[tuple]:
    """Build raw table rows from (seconds after 21:00:00, *values) readings."""
    return [
        (timestamp_after(seconds).time().isoformat(), server_id, *values)
        for seconds, *values in readings
    ]


def make_message_rows(*messages: tuple) -> list[tuple]:
    """Build message rows for server "a" from (layout, event seconds, arrival seconds, value)."""
    return [
        (
            layout.topic,
            0,
            offset,
            timestamp_after(arrival_seconds),
            make_payload(layout, *make_raw_rows("a", (event_seconds, value))[0]),
        )
        for offset, (layout, event_seconds, arrival_seconds, value) in enumerate(
            messages
        )
    ]


# From second 0, the windowed CPU averages for "a" are 96, 96.5, 98, then 10, 10, 10 after a gap.
SPIKE_TABLES = {
    "cpu_data": make_raw_rows("a", (0, 95), (10, 95), (20, 98), (100, 10))
    + make_raw_rows("b", (0, 1)),
    "mem_data": make_raw_rows("a", (0, 10), (10, 20), (20, 90), (100, 10))
    + make_raw_rows("b", (0, 1)),
}

# Query name -> (input tables, expected rows).
CASES = {
    "alert_episodes": (
        SPIKE_TABLES,
        [
            (
                "a",
                timestamp_after(0),
                timestamp_after(40),
                "CPU spike suspected",
                2,
                96.5,
                55.0,
            ),
            (
                "a",
                timestamp_after(20),
                timestamp_after(50),
                "High CPU + Memory stress",
                1,
                98.0,
                90.0,
            ),
        ],
    ),
    "alert_summary_by_server": (
        SPIKE_TABLES,
        [
            ("a", 6, 1, 2, 0, 0.5, timestamp_after(0), 1),
            ("b", 1, 0, 0, 0, 0.0, None, 2),
        ],
    ),
    "alert_timeliness": (
        {
            "topic_messages": make_message_rows(
                (CPU, 0, 1, 99), (MEM, 0, 2.5, 10), (CPU, 0, 50, 1)
            )
        },
        [
            (
                "cpu_mem",
                "a",
                timestamp_after(start),
                timestamp_after(2.5),
                timestamp_after(50),
                "CPU spike suspected",
                "",
                delay,
            )
            for start, delay in ((-20, -7.5), (-10, -17.5), (0, -27.5))
        ],
    ),
    "flood_cpu_impact": (
        {
            "net_data": make_raw_rows(
                "a", (100, 5000, 0), (130, 5000, 0), (161, 5000, 0), (300, 4672.74, 0)
            ),
            "cpu_data": make_raw_rows(
                "a", (39, 99), (40, 10), (99, 20), (100, 70), (160, 90), (170, 255)
            ),
        },
        [
            ("a", timestamp_after(100), 2, 15.0, 1, 70.0),
            ("a", timestamp_after(161), 1, 90.0, 0, None),
        ],
    ),
    "memory_growth_trend": (
        {
            "mem_data": make_raw_rows("a", (0, 40), (1800, 45), (3600, 50))
            + make_raw_rows("b", (0, 1), (9, 2), (9, 3))
        },
        [("a", 3, 10.0, 50.0, 2.773)],
    ),
    "metric_drift": (
        {
            "disk_data": make_raw_rows("a", (0, 1), (1, 2), (2, 3), (3, 4))
            + make_raw_rows("b", (0, 9)),
            "server_metrics": make_raw_rows(
                "a", (0, "", "", "", "", "3"), (1, "", "", "", "", "5")
            ),
        },
        [
            ("a", "disk_io", 4, 2, 2.0, 3.0, 0.5),
            ("b", "disk_io", 1, 0, 9.0, None, None),
            ("", "disk_io", 5, 2, 3.0, 3.0, 0.4),
        ],
    ),
    "reconcile_landing": (
        {
            "topic_messages": make_message_rows(
                *((DISK, seconds, 99, 1) for seconds in (10, 10, 20, 30, 90))
            ),
            "disk_data": make_raw_rows(
                "a", (0, 1), (10, 1), (30, 1), (30, 1), (30, 1), (40, 1)
            ),
        },
        [("disk", "a", 2, 2, 3)],
    ),
    "resample_memory": (
        {
            "mem_data": make_raw_rows(
                "a", (5, 10), (25, 20), (25, 40), (30, 50), (95, 1), (100, -1)
            )
        },
        [
            ("a", timestamp_after(10), 15.0, False),
            ("a", timestamp_after(20), 25.0, False),
            ("a", timestamp_after(30), 50.0, True),
        ],
    ),
    "server_clock_leads": (
        {
            "topic_messages": make_message_rows(
                (CPU, 10, 7.5, 1), (CPU, 20, 19, 1), (CPU, 30, 31, 1)
            )
        },
        [("a", 3, 2, 2.5)],
    ),
    "server_id_aliases": (
        {
            "cpu_data": make_raw_rows("web", (0, 1), (9, 1))
            + make_raw_rows("WEB ", (5, 1))
            + make_raw_rows("db", (0, 1))
        },
        [("WEB ", "web", 1, timestamp_after(5), timestamp_after(5))],
    ),
    "stuck_readings": (
        {
            "disk_data": make_raw_rows(
                "a", (0, 7), (10, 7), (10, 3), (20, None), (30, 7), (40, 8), (90, 8)
            )
            + make_raw_rows("b", (0, 5), (10, 5), (29, 5))
        },
        [("a", timestamp_after(0), timestamp_after(30), 3, 7.0)],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def run_query(name: str):
        return QUERIES[name](
            spark, write_tables(root / name, **CASES[name][0])
        ).toArrow()

    yield from prefetch_results(request, run_query)


@pytest.mark.parametrize("name", CASES)
def test_query_matches_hand_calculated_result(results, name):
    assert_same_rows(results[name].result(), CASES[name][1])
