"""Mix sources to target weights using deterministic hash-based sampling.

Every document has a fixed sampling hash, ``draw``. A source is repeated for as many full epochs as
fit in its target, plus a partial epoch of the documents whose hash is below the source's threshold.
That threshold is found from word count histograms over the leading hash bits; only the bucket in
which the budget runs out is refined, using the next bits. Documents are never sorted by hash.
The hashes do not depend on the budget, so a smaller mix is a subset of every larger one.

There may be as many sources as web hosts. The source table is broadcast if its measured size is
small, which avoids shuffling documents; otherwise the join is salted for the large sources.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    regexp_count,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from fleetpulse.llm.expressions import WORD, null_to_empty
from fleetpulse.llm.ranges import partition_by_range, range_prefix_sum
from fleetpulse.operators.sharing import union_all
from fleetpulse.operators.skew import BROADCAST_BYTES, Lookup
from fleetpulse.sources.scratch import output_folder, materialize, work_folder

_DRAW_BITS = 60
_LEVEL_BITS = 10


def measure_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, word count (``size``) and sampling hash (``draw``).

    Null texts have size 0, and long texts are counted in full. Rows with null or duplicate ids are
    kept, a null source is treated as a separate source, and other columns are ignored. Empty input
    gives an empty plan and mix. Planning reads the result several times, so materialize it.
    """
    word_count = regexp_count(null_to_empty("text"), lit(WORD)).cast("long")
    return docs.select(
        "doc_id", "source", word_count.alias("size"), _sampling_hash(seed).alias("draw")
    )


def source_sizes(doc_stats: DataFrame) -> DataFrame:
    """Return the total word count of each ``source`` as ``source_size``."""
    return doc_stats.groupBy("source").agg(F.sum("size").alias("source_size"))


def assign_weights_round_robin(
    sources: DataFrame, weights: Sequence[float]
) -> DataFrame:
    """Assign each source a ``weight`` round-robin, in code point order with nulls last."""
    partitioned = partition_by_range(_with_source_key(sources), "source_key")
    index_in_range = (
        row_number().over(Window.partitionBy("range").orderBy("source_key")) - 1
    )
    weight_index = (range_prefix_sum(partitioned, lit(1)) + index_in_range) % len(
        weights
    )
    weight = get(lit([float(w) for w in weights]), weight_index.cast("int"))
    return partitioned.withColumn("weight", weight).drop("source_key", "range")


def allocate_budget(
    sources: DataFrame, budget: int | None = None, max_epochs: float = 3
) -> DataFrame:
    """Add each source's ``target``: its share of ``budget`` words in proportion to ``weight``,
    capped at ``max_epochs`` times its ``source_size``. The budget defaults to the total word count.

    A capped source's shortfall is redistributed to the others. A source with null or zero weight
    gets 0. ``sources`` is read several times, so materialize it first.
    """
    weight = coalesce(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * float(max_epochs)
    total_words, min_weight = (
        sources.agg(F.sum("source_size"), F.min(weight)).fillna(0).first()
    )
    budget = total_words if budget is None else budget
    if min(budget, min_weight, max_epochs) < 0:
        raise ValueError("the budget, the weights and the epochs must not be negative")

    def recompute_rate(rate: float) -> float:
        """Return the words per unit weight after capping the sources exhausted at ``rate``."""
        is_capped = capacity <= weight * rate
        remaining_words = budget - F.sum(when(is_capped, capacity).otherwise(0))
        remaining_weight = F.sum(when(~is_capped, weight))
        return sources.agg(remaining_words / remaining_weight).first()[0] or rate

    rate = 0.0
    while (next_rate := recompute_rate(rate)) > rate:
        rate = next_rate
    return sources.withColumn("target", least(weight * rate, capacity))


def plan_mix(doc_stats: DataFrame, targets: DataFrame) -> DataFrame:
    """Compute full ``epochs`` and a partial-epoch ``threshold`` per source of ``allocate_budget``.

    The sampled word count differs from the target by at most half the size of the document at the
    threshold, which is included on a tie. Duplicate rows have the same sampling hash, so they are
    included or excluded together.
    """
    target_sql = "bigint(bround(target))"
    size_sql = "nullif(source_size, 0)"
    sources = _with_source_key(targets).selectExpr(
        "source_key",
        "source",
        "source_size",
        "target",
        f"nvl({target_sql} div {size_sql}, 0) AS epochs",
        f"{target_sql} % {size_sql} AS budget",
    )
    with work_folder(doc_stats.sparkSession, "thresholds") as folder:
        budgets = sources.filter("budget > 0").select("source_key", "budget")
        thresholds = _find_sampling_thresholds(
            _with_source_key(doc_stats.select("source", "size", "draw")),
            budgets,
            folder,
        )
        plan = sources.join(thresholds, "source_key", "left").fillna({"threshold": 0})
        return materialize(plan.drop("source_key", "budget"))


def with_copy_counts(doc_stats: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and each row's number of ``copies`` in the mix."""
    plan_lookup = _build_source_lookup(
        _with_source_key(plan).drop("source"), output_folder(plan.sparkSession, "plan")
    )
    copies = col("epochs") + (col("draw") < col("threshold")).cast("long")
    return plan_lookup.attach(_with_source_key(doc_stats)).select(
        *doc_stats.columns, "source_size", "target", copies.alias("copies")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame, seed: int = 0) -> DataFrame:
    """Repeat each row as many times as the plan specifies, preserving all columns.

    ``seed`` must match the one passed to ``measure_documents``.
    """
    hashed_docs = docs.select(
        struct("*").alias("row"), "source", _sampling_hash(seed).alias("draw")
    )
    return with_copy_counts(hashed_docs, plan).select(
        expr("inline(array_repeat(row, int(copies)))")
    )


def _sampling_hash(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 64 - _DRAW_BITS)


def _with_source_key(df: DataFrame) -> DataFrame:
    """Add ``source_key``, a non-null join key that sorts like ``source`` with nulls last."""
    return df.withColumn("source_key", expr("nvl(concat('0', source), '1')"))


def _build_source_lookup(table: DataFrame, folder: str, **metrics: Column) -> Lookup:
    return Lookup(
        table, "source_key", folder=folder, broadcast_bytes=BROADCAST_BYTES, **metrics
    )


def _find_sampling_thresholds(
    doc_stats: DataFrame, budgets: DataFrame, folder: str
) -> DataFrame:
    """Find the hash threshold that brings each source's sampled words closest to its budget."""
    levels = []
    boundaries = _build_source_lookup(
        budgets.withColumn("bucket", lit(0).cast("long")), folder
    )
    pending_docs = boundaries.attach(doc_stats)
    for shift in reversed(range(0, _DRAW_BITS, _LEVEL_BITS)):
        n_unresolved = expr("count_if(lowest < highest)")
        boundaries = _build_source_lookup(
            _refine_boundary_buckets(pending_docs, shift), folder, n_open=n_unresolved
        )
        levels.append(boundaries.table)
        if not boundaries.measured["n_open"]:
            break
        pending_docs = boundaries.attach(doc_stats, "lowest < highest")
    resolved = union_all(levels).filter("lowest = highest")
    return resolved.selectExpr(
        "source_key", "lowest + int(2 * budget >= words) AS threshold"
    )


def _refine_boundary_buckets(df: DataFrame, shift: int) -> DataFrame:
    """Split each source's boundary ``bucket`` and keep the sub-bucket where its budget runs out."""
    histogram = (
        df.filter(shiftright("draw", shift + _LEVEL_BITS) == col("bucket"))
        .groupBy("source_key", "budget", shiftright("draw", shift).alias("bucket"))
        .agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("lowest"),
            F.max("draw").alias("highest"),
        )
    )
    cumulative_words = F.sum("words").over(
        Window.partitionBy("source_key").orderBy("bucket")
    )
    remaining = histogram.withColumn(
        "budget", col("budget") - cumulative_words + col("words")
    )
    return remaining.filter("budget >= 0 AND budget < words")
