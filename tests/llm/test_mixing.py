"""Tests for hash-threshold source mixing against a sort-based reference."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from fleetpulse.llm import mixing, queries
from fleetpulse.sources.scratch import materialize
from tests.building import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import make_corpus, edge_case_rows, with_clashing_columns

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def test_redistributes_source_shortfall_by_weight(spark):
    cases = [
        ("a", 10, 5.0, 30.0),
        ("b", 40, 1.0, 120.0),
        ("c", 1000, 8.0, 1080.0),
        (None, 950, 2.0, 270.0),
        ("empty", 0, 9.0, 0.0),
        ("unweighted", 5, None, 0.0),
    ]
    sources = make_df(spark, SOURCES_SCHEMA, [case[:3] for case in cases])
    assert_same_rows(mixing.allocate_budget(sources, 1500), cases)
    with pytest.raises(ValueError, match="negative"):
        mixing.allocate_budget(make_df(spark, SOURCES_SCHEMA, [("a", 10, -1.0)]), 10)


def test_assigns_weights_round_robin_in_code_point_order_with_nulls_last(spark):
    names = [
        *sorted(
            f"{prefix}{n or ''}" for prefix in ("", "Z", "～", "😀") for n in range(25)
        ),
        None,
    ]
    weighted = mixing.assign_weights_round_robin(
        make_df(spark, "source string", list(zip(names))), (5, 2, 1)
    )
    assert_same_rows(weighted, zip(names, [5.0, 2.0, 1.0] * len(names)))


def test_threshold_sampling_matches_sorting_and_smaller_mixes_are_subsets(spark):
    rng = random.Random(1)
    rows = [
        (n, "w " * rng.randrange(30), "en", ["hot", "hot", None][n % 3])
        for n in range(9000)
    ]
    measured = materialize(mixing.measure_documents(make_corpus(spark, rows)))
    sizes = mixing.source_sizes(measured)
    sorted_rows = collect_rows(measured.orderBy("draw"))
    previous_mix = Counter()
    for epochs in (0.3, 1.0, 17 / 7):
        remaining = {
            source: round(size * epochs) % size for source, size in collect_rows(sizes)
        }
        expected = Counter()
        for doc_id, source, size, _ in sorted_rows:
            expected[doc_id] = size * (int(epochs) + (2 * remaining[source] >= size))
            remaining[source] -= size

        targets = sizes.withColumn("target", col("source_size") * epochs)
        mixed = mixing.with_copy_counts(measured, mixing.plan_mix(measured, targets))
        assert_same_rows(mixed.selectExpr("doc_id", "copies * size"), expected.items())
        assert previous_mix <= expected
        previous_mix = expected


def test_mix_approximates_targets_with_too_many_sources_to_broadcast(
    spark, monkeypatch
):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    docs = spark.range(180_000).selectExpr(
        "id AS doc_id",
        "repeat('w ', int(id % 9)) AS text",
        "if(id % 3 = 0, NULL, concat('host', id)) AS source",
    )
    measured = materialize(mixing.measure_documents(docs))
    mixed = mixing.with_copy_counts(measured, queries.build_weighted_mix_plan(measured))
    sources = mixed.groupBy("source", "target").agg(
        count("*").alias("rows"), expr("abs(sum(copies * size) - target) AS miss")
    )
    row_count, target_words, max_error = sources.agg(
        F.sum("rows"), F.sum("target"), F.max("miss")
    ).first()
    assert (row_count, target_words) == (
        180_000,
        pytest.approx(720_000),
    ) and max_error <= 4.5


def test_upsampling_repeats_edge_case_rows_unchanged(spark):
    docs = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    measured = materialize(mixing.measure_documents(docs))
    sources = mixing.source_sizes(measured).withColumn("weight", lit(1))
    plan = mixing.plan_mix(measured, mixing.allocate_budget(sources, 10**9))
    assert_same_rows(mixing.apply_mix_plan(docs, plan), collect_rows(docs) * 3)


def test_mix_is_empty_when_corpus_has_no_words(spark, no_documents):
    for docs in (no_documents, make_corpus(spark, [(1, None), (2, " ")])):
        assert mixing.apply_mix_plan(
            docs, queries.build_weighted_mix_plan(mixing.measure_documents(docs))
        ).isEmpty()


def test_generated_corpus_mix_approximates_each_source_target(spark, generated_tables):
    mix = queries.source_mix(spark, generated_tables).toArrow().to_pandas()
    sources = mix.groupby("source").agg(
        target=("target", "max"), taken=("taken", "sum"), longest=("size", "max")
    )
    assert sources.target.sum() == pytest.approx(mix["size"].sum())
    assert list(sources.target[:4] / sources.target.iloc[2]) == pytest.approx(
        [5, 2, 1, 5]
    )
    assert ((sources.taken - sources.target).abs() <= sources.longest / 2 + 1).all()
    assert (mix.taken <= 3 * mix["size"]).all()
