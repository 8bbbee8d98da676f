"""Tests for quality metrics, policies and rule ablations on hand-computed and synthetic cases."""

import pytest

from fleetpulse.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    compute_rule_ablations,
    apply_policy,
    compute_quality_metrics,
    rule_mask,
)
from tests.building import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def test_metrics_match_hand_computed_values(spark):
    cases = [
        (None, 0, 0, 0, 0, 0),
        ("a# <b>\n\n \na# <b>\n \na# <b> ", 6, 15, 9, 1, 0),
        ("😀 é\tx", 2, 4, 0, 0, 0),
        ("a " * 8, 8, 8, 0, 0, 0),
        ("a " * 9, 9, 9, 0, 0, 9),
        ("1 2 3 4 5 6 7 8 9 x 1 2 3 4\n5 6 7 8 9 y 1 2 3 4 5 6 7", 27, 27, 0, 0, 18),
    ]
    metrics = compute_quality_metrics(
        make_corpus(spark, [(n, case[0]) for n, case in enumerate(cases)])
    )
    actual = metrics.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    )
    assert_same_rows(actual, [(n, *case[1:]) for n, case in enumerate(cases)])


def test_each_rule_sets_its_own_bit_and_policies_check_only_enabled_rules(spark):
    cases = [
        (random_text(1, 20), []),
        (random_text(1, 19), ["too_few_words"]),
        (f"{random_text(2, 15)} {random_text(3, 70)} {random_text(2, 15)}", []),
        (
            f"{random_text(2, 15)} {random_text(3, 69)} {random_text(2, 15)}",
            ["repeated_passages"],
        ),
        (random_text(1, 30) + "####", ["many_symbols"]),
        (random_text(1, 30) + "\nagain" * 5, ["duplicate_lines"]),
        (" ".join(word[:2] for word in random_text(1, 30).split()), ["short_words"]),
        (" ".join(word * 3 for word in random_text(1, 30).split()), ["long_words"]),
        (" ".join(map(str, range(1000, 1030))), ["few_letters"]),
        (random_text(1, 30).upper(), ["shouting"]),
    ]
    metrics = compute_quality_metrics(
        make_corpus(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    )
    expected = [(n, rule_mask(*rules)) for n, (_, rules) in enumerate(cases)]
    assert_same_rows(metrics.select("doc_id", "failed_rules"), expected)
    for policy, expected_ids in (
        (BASE_POLICY, [0, 2, 4, 5, 6, 7, 8, 9]),
        (CURRENT_POLICY, [0, 2, 6, 7]),
    ):
        assert_same_rows(
            apply_policy(metrics, policy).filter("kept").select("doc_id"),
            zip(expected_ids),
        )


def test_ablation_recovers_only_documents_no_other_rule_rejects(spark):
    few_words_mask, uppercase_mask, long_words_mask = (
        rule_mask(name) for name in ("too_few_words", "shouting", "long_words")
    )
    rows = [
        (0, 100),
        (uppercase_mask, 30),
        (uppercase_mask, 30),
        (uppercase_mask | long_words_mask, 50),
        (uppercase_mask | few_words_mask, 5),
    ]
    actual = collect_rows(
        compute_rule_ablations(
            make_df(spark, "failed_rules bigint, n_words bigint", rows)
        )
    )
    assert {row for row in actual if row[1]} == {
        ("shouting", 4, 3, 110, uppercase_mask),
        ("too_few_words", 1, 0, 0, uppercase_mask | few_words_mask),
        ("long_words", 1, 0, 0, uppercase_mask | long_words_mask),
    }


def test_computes_edge_case_metrics_without_shuffle_or_python_udfs(
    spark, no_documents, capsys
):
    metrics = compute_quality_metrics(
        with_clashing_columns(make_corpus(spark, edge_case_rows()))
    )
    expected = [
        (doc_id, 60_000 if doc_id == 9 else 0) for doc_id, _ in edge_case_rows()
    ]
    assert_same_rows(metrics.select("doc_id", "n_repeat_words"), expected)
    metrics.explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "Python" not in plan
    assert compute_rule_ablations(compute_quality_metrics(no_documents)).isEmpty()


def test_unknown_rule_raises_value_error():
    with pytest.raises(ValueError, match="unknown rules"):
        rule_mask("too_dull")
