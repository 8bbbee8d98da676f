"""Main-text extraction by diffing each page against its nearest neighbour by URL.

Pages with adjacent paths on the same host share a template. Their lines are aligned by longest
common subsequence and the shared lines are removed, regardless of how the template marks them up.

Diffing alone makes two kinds of error, which markup heuristics then correct. Neighbours may share
real paragraphs, so a shared line is kept if it matches the container and class of the page's unique
text and is structurally separate from the rest. Comments, ads and teasers vary between pages, so
they are removed if the markup identifies them or they fall outside the article.

Pages are range-partitioned by host and path, so a large host is spread across many tasks. Each page
is shuffled once. A run of consecutive duplicates is paired as a unit with the pages before and
after it, even if it spans several ranges. Each task keeps only a few parsed pages in memory; long
runs spill to disk.
"""

import pickle
from collections import Counter
from collections.abc import Container, Iterator
from os.path import commonprefix
from tempfile import SpooledTemporaryFile
from typing import IO, NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    expr,
    length,
    lit,
    regexp_extract,
    xxhash64,
)

from fleetpulse.llm.alignment import longest_common_subsequence
from fleetpulse.llm.batches import MAX_CHUNK_BYTES
from fleetpulse.llm.expressions import extract_host, null_to_empty
from fleetpulse.llm.html_lines import Line, extract_visible_lines
from fleetpulse.llm.ranges import with_overlapping_ranges

_RESULT_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_shared_lines": pa.int64(),
    }
)


class _Page(NamedTuple):
    page_id: int | None
    url: str | None
    host: str
    path: str
    is_borrowed: bool
    lines: list[Line]


def extract_text(pages_df: DataFrame) -> DataFrame:
    """Extract the main ``text`` from each row of ``page_id``, ``url`` and ``html``.

    ``text`` has one line per block, and ``n_chars`` is its length in code points. ``partner_id`` is
    the page it was diffed against, and ``n_shared_lines`` is the number of shared lines removed.

    Duplicates (pages with the same text, ignoring boilerplate and links) are all skipped when
    choosing a partner. The candidates are the nearest distinct same-host page on each side, and the
    one with the longer common path prefix is used. Ties prefer an adjacent page, then the earlier
    one. A candidate containing all of the page's text is rejected. Pages with no partner, such as
    those without a URL, are extracted using markup alone.

    Null or empty HTML produces empty text. Duplicate rows and rows with null ids are preserved, and
    other columns are ignored. Pages are never truncated, and empty input returns no rows.
    """
    host = extract_host("url")
    path = regexp_extract(null_to_empty("url"), r"^(?:[^/?#]*//)?[^/?#]*([^?#]*)", 1)
    sort_key = concat_ws(" ", host, path, F.hex(xxhash64("page_id", "url")))
    keyed_df = pages_df.select(
        "page_id",
        "url",
        "html",
        host.alias("host"),
        path.alias("path"),
        sort_key.alias("place"),
    )
    ranged_df, num_ranges = with_overlapping_ranges(keyed_df, "place")
    partitioned_df = _extend_overlap_past_duplicates(
        ranged_df, keyed_df
    ).repartitionById(num_ranges, col("range"))
    sorted_df = partitioned_df.sortWithinPartitions("side", "place", "html")
    extracted_df = sorted_df.drop("range", "place").mapInArrow(
        _extract_batches,
        "page_id bigint, url string, text string, partner_id bigint, n_shared_lines bigint",
    )
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted_df.select(
        "page_id", "url", "text", n_chars, "partner_id", "n_shared_lines"
    )


def _extend_overlap_past_duplicates(
    ranged_df: DataFrame, keyed_df: DataFrame
) -> DataFrame:
    """Add the next distinct page to the overlap where a range boundary splits a run of duplicates.

    Only boundary keys are collected to the driver, and only the affected hosts are read twice.
    """
    overlap_df = ranged_df.filter("side != 0 AND host != ''")
    boundaries_df = _with_content_digests(
        overlap_df.select("range", "side", "host", "place", "html")
    ).distinct()
    boundaries = boundaries_df.collect()
    boundary_keys = {(row.range, row.side, row.host, row.digest) for row in boundaries}
    splits = [
        row
        for row in boundaries
        if (row.range + row.side, -row.side, row.host, row.digest) in boundary_keys
    ]
    if not splits:
        return ranged_df
    spark = keyed_df.sparkSession
    splits_df = spark.createDataFrame(splits, boundaries_df.schema).toDF(
        "range", "side", "host", "cut", "copied"
    )
    host_pages_df = keyed_df.filter(
        col("host").isin(sorted({split.host for split in splits}))
    )
    next_distinct_df = (
        _with_content_digests(host_pages_df.select("host", "place", "html"))
        .join(broadcast(splits_df), "host")
        .filter("digest != copied AND if(side < 0, place <= cut, place >= cut)")
        .groupBy("range", "side", "copied")
        .agg(expr("if(side < 0, max(place), min(place)) AS place"))
        .drop("copied")
    )
    # Collect first so the broadcast does not time out while the pages are being parsed.
    extra_keys_df = spark.createDataFrame(
        next_distinct_df.distinct().collect(), next_distinct_df.schema
    )
    return ranged_df.unionByName(keyed_df.join(broadcast(extra_keys_df), "place"))


def _with_content_digests(pages_df: DataFrame) -> DataFrame:
    """Replace ``html`` with a content ``digest`` that is identical for duplicate pages."""
    schema = pages_df.drop("html").withColumn("digest", lit("")).schema
    return pages_df.mapInArrow(_digest_batches, schema)


def _digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        contents = (
            _content_text(extract_visible_lines(html.as_py())) for html in batch["html"]
        )
        digests = [xxhash.xxh3_128_hexdigest(content.encode()) for content in contents]
        yield batch.drop_columns("html").append_column(
            "digest", pa.array(digests, pa.string())
        )


def _content_text(lines: list[Line]) -> str:
    return "\n".join(
        line.text for line in lines if not (line.is_furniture or line.is_link)
    )


def _extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, estimated_bytes = [], 0
    for page, *neighbours in _with_distinct_neighbours(_parse_pages(batches)):
        if not page.is_borrowed:
            rows.append(_diff_page(page, *neighbours))
            estimated_bytes += len(rows[-1]["text"]) + len(page.url or "") + 100
        if estimated_bytes >= MAX_CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)
            rows, estimated_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, _RESULT_SCHEMA)


def _with_distinct_neighbours(
    pages: Iterator[_Page],
) -> Iterator[tuple[_Page, _Page | None, _Page | None]]:
    """Yield each page with the two pages surrounding its run of duplicates, in tie-break order."""
    prev_page, page, num_buffered = None, next(pages, None), 0
    with SpooledTemporaryFile(MAX_CHUNK_BYTES) as spill_file:
        while page:
            next_page = next(pages, None)
            if (
                next_page
                and next_page.host == page.host
                and _content_text(next_page.lines) == _content_text(page.lines)
            ):
                _spill_page(page, spill_file)
                num_buffered += 1
            else:
                spill_file.seek(0)
                yield from (
                    (_load_spilled_page(spill_file), prev_page, next_page)
                    for _ in range(num_buffered)
                )
                yield (
                    (page, next_page, prev_page)
                    if num_buffered
                    else (page, prev_page, next_page)
                )
                spill_file.seek(0)
                prev_page, num_buffered = page, 0
            page = next_page


def _spill_page(page: _Page, file: IO[bytes]) -> None:
    """Serialize a page as plain tuples, since classes shipped by value cannot be pickled."""
    pickle.dump((*page[:-1], [tuple(line) for line in page.lines]), file)


def _load_spilled_page(file: IO[bytes]) -> _Page:
    *fields, lines = pickle.load(file)
    return _Page(*fields, [Line(*line) for line in lines])


def _parse_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_Page]:
    for batch in batches:
        for row, html in zip(batch.drop_columns("html").to_pylist(), batch["html"]):
            yield _Page(
                is_borrowed=row.pop("side") != 0,
                lines=extract_visible_lines(html.as_py()),
                **row
            )


def _diff_page(page: _Page, *neighbours: _Page | None) -> dict:
    partner, shared_indices = _align_with_nearest(page, *neighbours)
    main_indices = _select_main_lines(page.lines, shared_indices)
    return {
        "page_id": page.page_id,
        "url": page.url,
        "text": "\n".join(page.lines[i].text for i in main_indices),
        "partner_id": partner and partner.page_id,
        "n_shared_lines": len(shared_indices.difference(main_indices)),
    }


def _align_with_nearest(
    page: _Page, *neighbours: _Page | None
) -> tuple[_Page | None, set[int]]:
    """Return the neighbour to diff against and the indices of the lines shared with it."""
    candidates = [
        other for other in neighbours if other and page.host and other.host == page.host
    ]
    texts = [line.text for line in page.lines]
    content_indices = {
        i
        for i, line in enumerate(page.lines)
        if not (line.is_furniture or line.is_link)
    }
    for other in sorted(
        candidates, key=lambda other: -len(commonprefix([page.path, other.path]))
    ):
        shared_indices = set(
            longest_common_subsequence(texts, [line.text for line in other.lines])
        )
        if not content_indices <= shared_indices:
            return other, shared_indices
    return None, set()


def _select_main_lines(lines: list[Line], shared_indices: set[int]) -> list[int]:
    """Return the indices of the main-text lines: the unshared lines, corrected using markup."""
    content_lines = {i: line for i, line in enumerate(lines) if not line.is_furniture}
    unique_lines = {
        i: line
        for i, line in content_lines.items()
        if i not in shared_indices and (line.is_headline or not line.is_link)
    }
    article_indices = _locate_article(lines, unique_lines)
    layout_keys = {
        (line.container, name)
        for line in unique_lines.values()
        for name in (line.block_class, "")
    }
    has_layout = len({line.container for line in lines}) > 1

    def matches_content_layout(i: int, line: Line) -> bool:
        in_content_region = line.in_article or (has_layout and line.container != 0)
        is_menu = i in shared_indices and line.is_link
        return (
            in_content_region
            and not is_menu
            and (line.container, line.block_class) in layout_keys
        )

    return [
        i
        for i, line in content_lines.items()
        if i in article_indices
        and (i in unique_lines or matches_content_layout(i, line))
    ]


def _locate_article(lines: list[Line], unique_lines: dict[int, Line]) -> Container[int]:
    """Find the article's line indices from markup, or else from the headline and longest text."""
    headline_indices = [i for i, line in unique_lines.items() if line.is_headline]
    if any(line.in_article for line in unique_lines.values()):
        article_indices = [i for i, line in enumerate(lines) if line.in_article]
        title_indices = (
            []
            if set(headline_indices) & set(article_indices)
            else [i for i in headline_indices if i < article_indices[0]]
        )
        return {*title_indices[-1:], *article_indices}

    text_lengths = Counter()
    for line in unique_lines.values():
        text_lengths[line.container] += 0 if line.is_headline else len(line.text)
    main_container = max(text_lengths, key=text_lengths.get, default=None)
    body_indices = [
        i
        for i, line in unique_lines.items()
        if line.container == main_container and not line.is_headline
    ]
    title_indices = [
        i for i in headline_indices if body_indices and i < body_indices[-1]
    ]
    if not title_indices:
        return range(len(lines))

    # Expand to the lowest common ancestor of the title and body, which covers the adjacent lines
    # joined at the same depth or deeper.
    start, end = min(title_indices[-1], body_indices[0]), body_indices[-1] + 1
    ancestor_depth = min(line.joint_depth for line in lines[start + 1 : end])
    while start > 0 and lines[start].joint_depth >= ancestor_depth:
        start -= 1
    while end < len(lines) and lines[end].joint_depth >= ancestor_depth:
        end += 1
    return range(start, end)
