"""Test that skew handling, forced on with low thresholds, does not change the results."""

import math
import random
from collections import defaultdict
from dataclasses import replace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    expr,
    spark_partition_id,
)

from fleetpulse.config import CPU_MEM, SlidingWindow
from fleetpulse.layouts import CPU, MEM
from fleetpulse.operators import skew, timeliness
from fleetpulse.operators.alerts import alert_windows
from fleetpulse.operators.alignment import asof_join
from fleetpulse.operators.components import component_roots
from fleetpulse.operators.drift import compute_distribution_drift
from fleetpulse.operators.groups import (
    join_group_aggregates,
    salt_column,
    aggregate_salted,
)
from fleetpulse.operators.messages import messages_to_readings
from fleetpulse.operators.numbering import add_row_number
from fleetpulse.operators.pairing import join_breaching_samples, join_samples
from fleetpulse.operators.quantiles import exact_percentiles
from fleetpulse.operators.readings import SAMPLE_KEY
from fleetpulse.operators.skew import (
    HOT_KEY_ROWS,
    SkewProfile,
    Lookup,
    measure_crowding,
    repeat_rows,
)
from fleetpulse.operators.smoothing import smooth_exponentially
from fleetpulse.operators.totals import compute_running_aggregates
from fleetpulse.operators.traffic import mark_out_of_order
from fleetpulse.plans.catalog import QUERIES
from tests.building import (
    timestamp_at,
    make_df,
    make_messages,
    make_payload,
    make_readings,
    write_tables,
)
from tests.comparison import assert_matches_statement, assert_same_rows, collect_rows


@pytest.fixture
def uncoalesced(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


JOINS = {
    "pairs": lambda cpu, mem: join_samples(cpu, mem, CPU_MEM),
    "breaches": lambda cpu, mem: join_breaching_samples(cpu, mem, CPU_MEM),
    "as of": lambda cpu, mem: asof_join(cpu, mem, "mem_pct", "mem_time"),
    "lookup": lambda cpu, mem: Lookup(mem, *SAMPLE_KEY, broadcast_bytes=0).attach(cpu),
}


@pytest.mark.parametrize(
    "join, cpu_copies, mem_copies, splits",
    [
        ("pairs", 5_000, 5_000, 1),
        ("pairs", 20, 200_000, 1),
        ("breaches", 200_000, 20, 1),
        ("as of", 200_000, 1, 1),
        ("lookup", 3 * HOT_KEY_ROWS, 1, 16),
    ],
)
def test_join_splits_hot_key_without_losing_rows(
    uncoalesced, join, cpu_copies, mem_copies, splits
):
    def make_skewed_readings(metric: str, copies: int):
        """Build one reading per second, with the first appearing ``copies`` times."""
        return uncoalesced.range(1 - copies, 100, 1, splits).selectExpr(
            "'a' AS server_id",
            "timestamp_seconds(greatest(id, 0)) sample_time",
            f"99D {metric}",
        )

    joined = JOINS[join](
        make_skewed_readings("cpu_pct", cpu_copies),
        make_skewed_readings("mem_pct", mem_copies),
    )
    partition_counts = (
        joined.filter("mem_pct = 99")
        .groupBy("sample_time", spark_partition_id())
        .count()
    )
    hot_key_stats, *other_key_stats = sorted(
        collect_rows(
            partition_counts.groupBy("sample_time").agg(F.sum("count"), F.max("count"))
        )
    )
    assert [row[1:] for row in other_key_stats] == [(1, 1)] * 99
    assert (
        hot_key_stats[1] == cpu_copies * mem_copies
        and hot_key_stats[2] < 0.4 * hot_key_stats[1]
    )


def test_join_splits_hot_key_with_many_distinct_values(uncoalesced):
    cpu, mem = (
        uncoalesced.range(0, 1500, 1, 1).selectExpr(
            "'a' server_id",
            "timestamp_seconds(0) sample_time",
            f"nullif(double(id), 0) {metric}",
        )
        for metric in ("cpu_pct", "mem_pct")
    )
    by_partition = join_samples(cpu, mem, CPU_MEM).groupBy(spark_partition_id())
    _, pair_counts, sums = zip(
        *collect_rows(by_partition.agg(count("*"), expr("sum(cpu_pct * mem_pct)")))
    )
    assert (sum(pair_counts), sum(sums)) == (1500**2, sum(range(1500)) ** 2)
    assert max(pair_counts) < 0.2 * sum(pair_counts)


@pytest.fixture(scope="module")
def dense_minute(tmp_path_factory) -> str:
    """Write a minute of 100 Hz readings for one server whose disk sensor flatlines after ~10 s."""
    rng = random.Random(7)
    times = [
        timestamp_at("21:00:00", step / 100).time().isoformat() for step in range(6000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("dense"),
        cpu_data=[(ts, "gateway", 100 * rng.random() ** 9) for ts in times],
        mem_data=[(ts, "gateway", 100 * rng.random()) for ts in times[:2500:170]],
        disk_data=[
            (ts, "gateway", float(min(n // 7, 150))) for n, ts in enumerate(times)
        ],
    )


def shuffled_bytes(df) -> list[list[int]]:
    """Return the partition sizes in bytes for each shuffle of an already executed DataFrame."""
    shuffle_sizes = []
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "ShuffleQueryStage":
            shuffle_sizes.append(list(node.mapStats().get().bytesByPartitionId()))
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return shuffle_sizes


def shuffled_rows(df) -> int:
    """Count the shuffle records written by an executed DataFrame. A reused shuffle counts once."""
    records_written = {}
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        if node.nodeName() == "ShuffleQueryStage":
            metric = node.shuffle().metrics().apply("shuffleRecordsWritten")
            records_written[metric.id()] = metric.value()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return sum(records_written.values())


def test_drift_shuffles_unskewed_readings_once(spark):
    baseline, current = (
        spark.range(20_000).selectExpr(
            "string(id % 200) server_id",
            "'disk_io' metric",
            f"double(id div 200 + {shift}) value",
        )
        for shift in (1, 51)
    )
    drift = compute_distribution_drift(baseline, current)
    server_rows = [
        (str(server_id), "disk_io", 100, 100, 50.0, 100.0, 0.5)
        for server_id in range(200)
    ]
    assert_same_rows(
        drift, [*server_rows, ("", "disk_io", 20_000, 20_000, 50.0, 100.0, 0.5)]
    )
    assert shuffled_rows(drift) < 1.2 * 40_000


def make_high_readings(session, num_samples: int, server_expr: str):
    """Build high CPU and memory readings at 10 Hz. ``server_expr`` is SQL over the sample ``id``."""
    return session.range(0, num_samples, 1, 8).selectExpr(
        f"{server_expr} AS server_id",
        f"explode(array('{CPU.topic}', '{MEM.topic}')) AS topic",
        "timestamp_millis(id * 100) AS sample_time",
        "timestamp_millis(id * 100 + 50) AS broker_ts",
        "99D AS cpu_pct",
        "99D AS mem_pct",
    )


def test_alert_history_shuffles_unskewed_readings_once(spark):
    history = timeliness.alert_history(
        make_high_readings(spark, 10_000, "string(id % 100)"), CPU_MEM
    )
    assert len(collect_rows(history)) == 100 * 102
    assert shuffled_rows(history) == 20_000


def test_alert_history_splits_hot_server_across_partitions(uncoalesced):
    readings = make_high_readings(
        uncoalesced, 30_000, "if(id % 5 = 0, string(id % 500), 'gateway')"
    )
    history = timeliness.alert_history(readings, CPU_MEM)
    assert sum(row[0] == "gateway" for row in collect_rows(history)) == 302
    large_shuffles = [
        sizes for sizes in shuffled_bytes(history) if sum(sizes) > 200_000
    ]
    assert len(large_shuffles) >= 3 and all(
        max(sizes) < 0.25 * sum(sizes) for sizes in large_shuffles
    )


@pytest.fixture(params=["true", "false"], ids=["crowded", "ordinary"])
def all_servers_alike(request, monkeypatch):
    skew_profile = SkewProfile(2, expr(f"(length(server_id) > 0) = {request.param}"))
    monkeypatch.setattr(timeliness, "measure_crowding", lambda *_: skew_profile)


@pytest.mark.usefixtures("all_servers_alike")
def test_alert_history_of_edge_case_messages_is_independent_of_skew(
    spark, awkward_tables
):
    query = QUERIES["alert_timeliness"]
    assert_matches_statement(query(spark, awkward_tables), query, awkward_tables)


@pytest.mark.usefixtures("all_servers_alike")
def test_alert_history_handles_ties_duplicates_nulls_and_uneven_windows(spark):
    def make_message_pair(
        server: str | None, sample_sec: int, arrival_sec: int, cpu: float | None
    ) -> list[tuple]:
        ts = timestamp_at("21:00:00", sample_sec).time().isoformat()
        return [
            (
                layout.topic,
                timestamp_at("21:00:00", arrival_sec),
                make_payload(layout, ts, server, value),
            )
            for layout, value in ((CPU, cpu), (MEM, 1))
        ]

    # Synthetic data. Either high-CPU pair from server "tied" would raise an alert on its own.
    messages = [
        *make_message_pair("tied", 1, 9, 99),
        *make_message_pair("tied", 2, 9, 1),
        *make_message_pair("tied", 3, 9, 99),
        *make_message_pair("web", 4, 6, 99) * 2,
        *make_message_pair("web", 5, 7, None),
        *make_message_pair("web", 5, 8, 1),
        *make_message_pair(None, 1, 2, 99),
        *make_message_pair("", 1, 2, 99),
        (CPU.topic, timestamp_at("21:00:00"), None),
    ]
    job = replace(CPU_MEM, window=SlidingWindow(45, 20))
    history = timeliness.alert_history(
        messages_to_readings(make_messages(spark, messages), job.layouts), job
    )
    spike_label = job.first.label
    raised_at = timestamp_at("21:00:06")
    cleared_at = timestamp_at("21:00:08")
    expected = [
        (
            "web",
            timestamp_at("20:59:20"),
            raised_at,
            raised_at,
            spike_label,
            spike_label,
            1.0,
        ),
        (
            "web",
            timestamp_at("20:59:40"),
            raised_at,
            cleared_at,
            spike_label,
            "",
            -19.0,
        ),
        (
            "web",
            timestamp_at("21:00:00"),
            raised_at,
            cleared_at,
            spike_label,
            "",
            -39.0,
        ),
    ]
    assert_same_rows(history, expected)


def test_running_totals_merge_ties_identically_with_and_without_blocks(spark):
    rng = random.Random(5)
    rows = [
        (rng.choice(["a", "", None]), rng.randrange(20), rng.choice([n, None]))
        for n in range(200)
    ]
    df = make_df(spark, "key string, step bigint, size_sum bigint", rows)
    without_blocks, with_blocks = (
        compute_running_aggregates(df, ["key"], "step", block)
        for block in (None, col("step"))
    )
    assert_same_rows(
        without_blocks, collect_rows(with_blocks.select(without_blocks.columns))
    )


@pytest.mark.parametrize("crowded", ["true", "false", "key = 'a'", "key IS NULL"])
def test_running_totals_are_independent_of_which_keys_are_split(spark, crowded):
    rng = random.Random(3)
    rows = [
        (rng.choice(["a", "b", None]), rng.randrange(30), n + 1) for n in range(200)
    ]

    def sum_before(key: str | None, end_step: int) -> int | None:
        return (
            sum(
                size
                for row_key, step, size in rows
                if row_key == key and step < end_step
            )
            or None
        )

    expected = {
        (k, n, sum_before(k, n), sum_before(k, n + 1), sum_before(k, 30))
        for k, n, _ in rows
    }
    df = make_df(spark, "key string, step bigint, size_sum bigint", rows)
    skew_profile = SkewProfile(4, expr(crowded))
    result = compute_running_aggregates(
        df, ["key"], "step", expr("step div 4"), skew_profile
    )
    assert_same_rows(
        result.select("key", "step", "old_size_sum", "new_size_sum", "all_size_sum"),
        list(expected),
    )


def test_running_totals_split_hot_key_and_duplicate_rows_across_partitions(uncoalesced):
    df = uncoalesced.range(0, 90_000, 1, 32).selectExpr(
        "if(id % 10 = 0, id, 0) AS key",
        "if(id % 10 = 1, id, 0) AS step",
        "id AS size_sum",
    )
    skew_profile = measure_crowding(df, "key")
    result = compute_running_aggregates(
        df, ["key"], "step", expr("step div 100"), skew_profile
    )
    assert len(collect_rows(result)) == 18_000
    large_shuffles = [sizes for sizes in shuffled_bytes(result) if sum(sizes) > 60_000]
    assert len(large_shuffles) >= 3 and all(
        max(sizes) < 0.4 * sum(sizes) for sizes in large_shuffles
    )


def test_running_totals_scale_partition_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(skew, "_PARTITION_ROWS", 500)
    df = spark.range(15_000).selectExpr(
        "id div 5 AS key", "id AS step", "1L AS size_sum"
    )
    result = compute_running_aggregates(
        df, ["key"], "step", col("step"), measure_crowding(df, "key")
    )
    partition_sizes = [
        size for _, size in collect_rows(result.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 15_000 and max(partition_sizes) < 750


def test_salted_join_attaches_hot_group_total_in_every_partition(uncoalesced):
    df = uncoalesced.range(9000).select(
        expr("if(id % 3 = 0, 0, id) AS key"), salt_column("id")
    )
    joined = join_group_aggregates(
        df, aggregate_salted(df, ["key"], size=count("*")), ["key"]
    )
    by_size = joined.withColumn("task", spark_partition_id()).groupBy("size")
    result = by_size.agg(count("*"), count_distinct("task"))
    assert_same_rows(result, [(1, 6000, 8), (3000, 3000, 8)])


def test_add_row_number_splits_large_group_across_partitions(uncoalesced):
    df = uncoalesced.range(1000).selectExpr("id < 990 AS is_large", "id")
    expected = [(n < 990, n, (990 if n < 990 else 1000) - n) for n in range(1000)]
    numbered = add_row_number(df, "place", "is_large", desc("id"))
    assert_same_rows(numbered, expected)
    assert len(numbered.inputFiles()) == 8


def test_alert_windows_weight_duplicates_without_materializing_pairs(spark):
    duplicates = spark.range(1_000_000).selectExpr(
        "'a' AS server_id",
        "timestamp_seconds(0) AS sample_time",
        "id % 2 * 10D AS value",
    )
    cpu, mem = (
        duplicates.withColumnRenamed("value", name) for name in ("cpu_pct", "mem_pct")
    )
    assert collect_rows(
        alert_windows(cpu, mem, CPU_MEM).select("avg_cpu", "avg_mem")
    ) == [(5.0, 5.0)]


def test_histogram_refinement_finds_exact_percentiles(spark):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.uniform(-1, 1) * 10.0 ** rng.randrange(-300, 300) for _ in range(300)
        ],
        "crowded": [1 + step * 2.0**-50 for step in range(300)],
        "repeated": [rng.choice([-1.0, 0.0, 0.0, 2.5]) for _ in range(300)],
        "single": [7.0],
    }
    expected = []
    for name, values in groups.items():
        for percentile in (1, 50, 95, 100):
            value = sorted(values)[math.ceil(percentile * len(values) / 100) - 1]
            expected.append(
                (name, percentile, value, len(values), sum(v > value for v in values))
            )

    rows = [(name, value) for name, values in groups.items() for value in values]
    result = exact_percentiles(
        make_df(spark, "name string, value double", rows),
        ["name"],
        (1, 50, 95, 100),
        sort_limit=4,
    )
    assert sorted(collect_rows(result)) == sorted(expected)


def test_lookup_too_large_to_broadcast_splits_hot_key(uncoalesced):
    df = uncoalesced.range(0, 30_000, 1, 16).selectExpr("if(id % 3 = 0, 0, id) AS key")
    group_counts = df.groupBy("key").agg(
        expr("count(*) AS group_rows"), expr("count(*) AS size")
    )
    joined = Lookup(group_counts, "key", broadcast_bytes=0).attach(df, "key != 1")

    by_size = joined.withColumn("task", spark_partition_id()).groupBy("size")
    cold_key_stats, hot_key_stats = sorted(
        collect_rows(by_size.agg(count("*"), count_distinct("task")))
    )
    assert cold_key_stats[:2] == (1, 19_999) and hot_key_stats[:2] == (10_000, 10_000)
    assert hot_key_stats[2] >= 4


def test_repeat_rows_produces_exact_counts_across_chunks(spark):
    counts = [("one", 1), ("even", 8), ("odd", 9)]
    repeated = repeat_rows(
        make_df(spark, "name string, copies bigint", counts), "copies", portion=4
    )
    assert_same_rows(repeated.groupBy("name").count(), counts)


def test_detects_out_of_order_messages_per_partition_across_blocks(spark):
    rng = random.Random(4)
    max_seconds = defaultdict(int)
    rows = []
    expected = []
    for offset in range(-20, 300):
        partition = rng.randrange(2)
        second = max(offset - rng.choice([0, 0, 1, 40]), 0)
        rows.append(("topic", partition, offset, timestamp_at("21:00:00", second)))
        expected.append((offset, second < max_seconds[partition]))
        max_seconds[partition] = max(max_seconds[partition], second)
    schema = (
        "topic string, partition_id bigint, msg_offset bigint, sample_time timestamp"
    )
    marked = mark_out_of_order(make_df(spark, schema, rows), block_offsets=7)
    assert_same_rows(marked.select("msg_offset", "out_of_order"), expected)


@pytest.mark.parametrize("half_life", [1, 30])
def test_blockwise_smoothing_matches_recurrence_over_long_series(spark, half_life):
    rng = random.Random(6)
    second = 0
    smoothed = None
    rows = []
    expected = []
    for _ in range(3000):
        interval = rng.choices([0.25, 2, 9, 30_000], [50, 40, 9, 1])[0]
        value = rng.uniform(0, 99)
        second = second + interval
        weight = 0.5 ** (interval / half_life)
        smoothed = (
            value if smoothed is None else weight * smoothed + (1 - weight) * value
        )
        rows.append(("a", second, value))
        expected.append(("a", timestamp_at("21:00:00", second), value, smoothed))
    assert_same_rows(
        smooth_exponentially(
            make_readings(spark, "cpu_pct", rows), "cpu_pct", half_life
        ),
        expected,
    )


def test_connected_components_handle_long_chains_and_high_degree_nodes(spark):
    chain = random.Random(8).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:]),
        *((1500, n) for n in range(1000, 2000)),
        (5000, 5000),
    ]
    expected = [
        *((n, 0) for n in range(1, 200)),
        *((n, 1000) for n in range(1001, 2000)),
    ]
    assert_same_rows(
        component_roots(make_df(spark, "one bigint, other bigint", edges)), expected
    )
