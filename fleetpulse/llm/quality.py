"""Document quality rules, with failures recorded as a bitmask.

``compute_quality_metrics`` scans the text once. Policies and ablations then use the stored bitmask,
so evaluating another policy only scans a few numeric columns per document.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    bit_and,
    bitwise_not,
    col,
    count,
    get,
    inline,
    least,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from fleetpulse.llm.expressions import WORD, non_blank_lines, let, null_to_empty
from fleetpulse.operators.sharing import add_optimizer_barrier

REPEAT_WINDOW = 8

# Failure condition for each rule. Append only: a rule's position is its bit in stored bitmasks.
RULES = {
    "too_few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "duplicate_lines": "2 * n_dup_lines > n_lines",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "few_letters": "2 * n_letters < word_chars",
    "shouting": "2 * n_capitals > n_letters",
}


def rule_mask(*rules: str) -> int:
    """Return the bitmask for the named rules."""
    if unknown := set(rules) - set(RULES):
        raise ValueError(f"unknown rules: {sorted(unknown)}")
    return sum(1 << bit for bit, name in enumerate(RULES) if name in rules)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned rule set. A document is kept if it passes every rule in ``mask``."""

    version: int
    mask: int

    def keeps(self, failed_rules: Column) -> Column:
        return failed_rules.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, rule_mask("too_few_words", "repeated_passages"))

# Word length is recorded but not enforced, as it reflects the writing system more than quality.
CURRENT_POLICY = QualityPolicy(
    2,
    BASE_POLICY.mask
    | rule_mask("many_symbols", "duplicate_lines", "few_letters", "shouting"),
)


def compute_quality_metrics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, the quality metrics and the ``failed_rules`` bitmask for each row.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by any eight-word window that occurs more than once. Null text is treated as
    empty: all metrics are zero and ``too_few_words`` fails. IDs are passed through, including nulls
    and duplicates, and other columns are ignored. Text is never truncated, empty input produces
    empty output, and no shuffle is required.
    """
    text = null_to_empty("text")
    tokenized_df = docs.select(
        "doc_id",
        regexp_extract_all(text, lit(WORD), 0).alias("words"),
        non_blank_lines(text).alias("lines"),
        _count_characters(text, "[#*$%&|<>]").alias("n_symbols"),
        _count_characters(text, r"[\p{L}\p{M}]").alias("n_letters"),
        _count_characters(text, r"\p{Lu}").alias("n_capitals"),
    )
    metric_exprs = {
        "n_words": size("words"),
        "word_chars": length(array_join("words", "")),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": size("lines") - size(array_distinct("lines")),
        "n_repeat_words": let(col("words"), _count_repeated_words),
        "n_lines": size("lines"),
        "n_letters": col("n_letters"),
        "n_capitals": col("n_capitals"),
    }
    metrics_df = tokenized_df.select(
        "doc_id",
        *(expr.cast("long").alias(name) for name, expr in metric_exprs.items()),
    )
    failure_bits = (
        shiftleft(F.expr(rule).cast("long"), bit)
        for bit, rule in enumerate(RULES.values())
    )
    return add_optimizer_barrier(metrics_df).withColumn(
        "failed_rules", reduce(lambda a, b: a.bitwiseOR(b), failure_bits)
    )


def apply_policy(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Add the ``kept`` flag and the ``policy_version`` that produced it."""
    return metrics_df.withColumns(
        {
            "kept": policy.keeps(col("failed_rules")),
            "policy_version": lit(policy.version),
        }
    )


def compute_rule_ablations(
    metrics_df: DataFrame, policy: QualityPolicy = CURRENT_POLICY
) -> DataFrame:
    """Compute the effect of removing each rule from a policy. Empty input produces no rows.

    ``n_failing`` counts the documents that fail the rule. ``n_regained`` and ``words_regained``
    count the additional documents and words that would be kept without it. ``always_with`` is the
    bitmask of rules failed by every document that fails this one.
    """
    counts_by_mask = metrics_df.groupBy("failed_rules").agg(
        count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    rules = array(
        *(struct(lit(name), lit(rule_mask(name)).cast("long")) for name in RULES)
    )
    failed_rules = col("failed_rules")
    rule_bit = col("bit")
    fails_rule = failed_rules.bitwiseAND(rule_bit) != 0
    is_regained = ~policy.keeps(failed_rules) & policy.keeps(
        failed_rules.bitwiseAND(bitwise_not(rule_bit))
    )
    return (
        counts_by_mask.select("*", inline(rules).alias("rule", "bit"))
        .groupBy("rule")
        .agg(
            F.sum(when(fails_rule, col("documents")).otherwise(0)).alias("n_failing"),
            F.sum(when(is_regained, col("documents")).otherwise(0)).alias("n_regained"),
            F.sum(when(is_regained, col("words")).otherwise(0)).alias("words_regained"),
            bit_and(when(fails_rule, failed_rules)).alias("always_with"),
        )
    )


def _count_characters(text: Column, character_class: str) -> Column:
    return length(text) - length(regexp_replace(text, f"{character_class}++", ""))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated windows.

    A cheap hash check rules out most texts. Only the rest have their windows compared as strings.
    """
    starts = sequence(lit(1), size(words) - (REPEAT_WINDOW - 1))
    window_hashes = let(
        transform(words, lambda word: xxhash64(word)),
        lambda word_hashes: transform(
            starts, lambda pos: xxhash64(F.slice(word_hashes, pos, REPEAT_WINDOW))
        ),
    )
    windows = transform(
        starts,
        lambda pos: struct(
            array_join(F.slice(words, pos, REPEAT_WINDOW), " ").alias("window"),
            pos.alias("at"),
        ),
    )
    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(window_hashes)) == size(starts), 0)
        .otherwise(
            _count_covered_words(let(sort_array(windows), _repeated_window_starts))
        )
    )


def _repeated_window_starts(in_order: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        previous = get(in_order, index - 1)
        following = get(in_order, index + 1)
        return (entry["window"] == previous["window"]) | (
            entry["window"] == following["window"]
        )

    return sort_array(F.filter(in_order, is_duplicate)["at"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words in the union of the windows. ``starts`` must be sorted ascending."""

    def make_state(covered: Column, last_start: Column) -> Column:
        return struct(covered.alias("covered"), last_start.alias("last"))

    return aggregate(
        starts,
        make_state(lit(0), lit(-REPEAT_WINDOW)),
        lambda acc, pos: make_state(
            acc["covered"] + least(pos - acc["last"], lit(REPEAT_WINDOW)), pos
        ),
        lambda acc: acc["covered"],
    )
