"""Line deduplication by per-host document frequency.

A line is boilerplate on a host if a large enough fraction of that host's pages contain it. The same
line is kept on hosts where it is rare.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    first,
    inline,
    isnull,
    lit,
    md5,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from fleetpulse.llm.expressions import let, null_to_empty, trimmed
from fleetpulse.operators.groups import (
    join_group_aggregates,
    salt_column,
    aggregate_salted,
)
from fleetpulse.sources.scratch import materialize, work_folder


def remove_boilerplate(
    docs: DataFrame,
    host: Column | str = "source",
    max_ratio: float = 0.01,
    min_pages: int = 3,
    id_column: str = "doc_id",
) -> DataFrame:
    """Remove boilerplate lines from ``text`` and record the count in ``n_dropped_lines``.

    A line is removed if it appears in strictly more than ``max_ratio`` of its host's pages and in
    at least ``min_pages`` pages. Lines are compared after trimming whitespace, and blank lines are
    always kept. Rows with the same host and text count as one page, so duplicating a page does not
    turn it into boilerplate.

    Null hosts form their own group. Null text stays null and counts as an empty page. The ID is
    only used to salt duplicates across tasks and may be null or non-unique. All rows are kept and
    other columns pass through, except that an existing ``n_dropped_lines`` is overwritten. Text is
    processed without truncation, and empty input produces an empty result.

    Lines are counted by hash. Text is shuffled only once, to join it with the line indices to drop.
    """
    host_hash = xxhash64(host, isnull(host))
    keyed_df = docs.select(
        struct("*").alias("row"),
        host_hash.alias("site"),
        unhex(md5(null_to_empty("text"))).alias("page"),
        salt_column(id_column),
    )
    with work_folder(docs.sparkSession, "boilerplate") as work_dir:
        hashed_df = keyed_df.select(
            "site", "page", "salt", _line_hashes(col("row.text")).alias("lines")
        )
        pages_df = materialize(
            aggregate_salted(hashed_df, ["site", "page"], lines=first("lines")),
            work_dir,
        )
        drop_indices_df = materialize(
            _find_boilerplate_lines(pages_df, max_ratio, min_pages)
        )

    text = col("row.text")
    drop_indices = col("dropped")
    cleaned_row = (
        col("row")
        .withField(
            "text",
            when(drop_indices.isNull(), text).otherwise(
                _remove_lines(text, drop_indices)
            ),
        )
        .withField(
            "n_dropped_lines", coalesce(array_size(drop_indices), lit(0)).cast("long")
        )
    )
    joined_df = join_group_aggregates(
        keyed_df, drop_indices_df, ["site", "page"], "left"
    )
    return joined_df.select(inline(array(cleaned_row)))


def _line_hashes(text: Column) -> Column:
    """Hash each trimmed line, returning null for blank lines."""
    return transform(
        split(null_to_empty(text), "\n"),
        lambda line: when(trimmed(line) != "", xxhash64(trimmed(line))),
    )


def _find_boilerplate_lines(
    pages_df: DataFrame, max_ratio: float, min_pages: int
) -> DataFrame:
    """Return each page that contains boilerplate, with the line indices in ``dropped``."""
    pages_df = pages_df.select("*", salt_column("page"))
    with_totals_df = join_group_aggregates(
        pages_df, aggregate_salted(pages_df, ["site"], site_pages=count("*")), ["site"]
    )
    distinct_lines_df = with_totals_df.select(
        "site", "site_pages", "salt", explode(array_distinct("lines")).alias("line")
    ).dropna()
    line_counts_df = aggregate_salted(
        distinct_lines_df,
        ["site", "line"],
        pages=count("*"),
        site_pages=F.max("site_pages"),
    )
    boilerplate_df = line_counts_df.filter(
        (col("pages") >= min_pages) & (col("pages") / col("site_pages") > max_ratio)
    )
    lines_df = pages_df.select(
        "site", "page", "salts", "salt", posexplode("lines").alias("at", "line")
    )
    return (
        join_group_aggregates(lines_df, boilerplate_df, ["site", "line"])
        .groupBy("site", "page", "salts")
        .agg(collect_list("at").alias("dropped"))
    )


def _remove_lines(text: Column, drop_indices: Column) -> Column:
    def join_remaining_lines(lines: Column) -> Column:
        keep_indices = array_except(sequence(lit(0), size(lines) - 1), drop_indices)
        return array_join(transform(keep_indices, lambda i: lines[i]), "\n")

    return let(split(text, "\n"), join_remaining_lines)
