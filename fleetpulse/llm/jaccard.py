"""Jaccard similarity self-join on word n-grams, using MinHash LSH banding.

1. Documents with the same n-gram set are exact duplicates, represented by their minimum id.
2. The band hashes are shuffled. The anchor of a bucket with several members is its minimum id.
3. A text is shuffled to each of its anchors once, however many bands they share. An anchor with
   many members is split into tiles of bounded size, which are distributed across executors.
4. Each tile verifies its candidate pairs on their full n-gram sets. A pair is assigned to its first
   matching band, so it is counted once. The tile returns only link counts and a spanning forest.
5. The connected components of those forests are the near-duplicate clusters.

Bucket sizes are not capped. Exact link counts take time quadratic in the size of a group of
distinct but similar texts. Clustering alone does not: a few tiles connect most of such a group, and
only the remaining documents are compared with all members.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    posexplode,
    size,
    struct,
    xxhash64,
)

from fleetpulse.llm.batches import chunk_batches
from fleetpulse.llm.minhash import Banding, ngram_sets
from fleetpulse.operators.components import component_roots
from fleetpulse.operators.groups import (
    join_group_aggregates,
    salt_column,
    aggregate_salted,
)
from fleetpulse.operators.skew import repartition_round_robin
from fleetpulse.sources.scratch import materialize, work_folder

# Approximate limits on the documents and n-grams per block. A tile compares two blocks.
BLOCK_DOCUMENTS = 256
_BLOCK_GRAMS = 500_000

_MATRIX_COLUMNS = 4096


def jaccard_join(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    recall: float = 0.999999,
    block_documents: int = BLOCK_DOCUMENTS,
    *,
    count_links: bool = True,
) -> DataFrame:
    """Cluster near duplicates and return one row per ``doc_id`` with ``class_id`` and ``n_links``.

    Two documents are linked if their sets of lower-cased word n-grams have a Jaccard similarity of
    at least ``threshold``. There are no false positives, and a pair exactly at the threshold is
    found with probability ``recall``. A cluster is a connected component, and ``class_id`` is its
    minimum id. ``n_links`` counts the other directly linked documents, including exact duplicates.
    If ``count_links`` is false, that column is omitted; the clusters are the same and much cheaper
    to compute.

    A text with fewer than ``n`` words is linked only to texts with the same words; null and empty
    texts are duplicates of each other. Rows that share an id are deduplicated by keeping the lowest
    text hash. Rows with a null id are dropped, and other columns are ignored.
    """
    banding = Banding.for_recall(threshold, recall)
    docs_with_id = docs.filter("doc_id IS NOT NULL")
    texts = docs_with_id.select("doc_id", "text", xxhash64("text").alias("version"))
    with work_folder(docs.sparkSession, "jaccard") as folder:
        sketches = materialize(_compute_sketches(texts, n, banding), folder)
        members = materialize(_with_representatives(sketches), folder)
        candidates = materialize(
            _find_candidates(members.filter("doc_id = representative")), folder
        )
        assignments = _assign_blocks(candidates, block_documents)
        deduped_texts = texts.groupBy("doc_id").agg(
            min_by("text", "version").alias("text")
        )
        candidate_texts = materialize(
            deduped_texts.join(candidates.hint("merge"), "doc_id", "left_semi"), folder
        )

        def verify_tiles(tiles: DataFrame) -> DataFrame:
            return materialize(
                _verify_candidates(tiles, candidate_texts, n, threshold), folder
            )

        results = candidates.select("doc_id", "salts")
        columns = ["doc_id", "coalesce(root, representative) AS class_id"]
        if count_links:
            edges = verify_tiles(
                assignments.withColumn("others", expr("sequence(0, blocks - 1)"))
            )
            link_counts = edges.groupBy("doc_id").agg(F.sum("links").alias("links"))
            results = results.join(link_counts, "doc_id").join(
                _resolve_roots(edges), "doc_id", "left"
            )
            columns.append("copies - 1 + coalesce(links, 0) AS n_links")
        else:
            results = results.join(
                _resolve_roots_in_two_passes(assignments, verify_tiles), "doc_id"
            )
        results = results.withColumnRenamed("doc_id", "representative")
        clusters = join_group_aggregates(
            members.drop("salts"), results, ["representative"], "left"
        )
        return materialize(clusters.selectExpr(*columns))


def drop_near_duplicates(docs: DataFrame, clusters: DataFrame) -> DataFrame:
    """Keep one row per ``jaccard_join`` cluster: the one with the minimum id, with all its columns.

    Rows with a null id belong to no cluster and are kept.
    """
    rows = docs.select(
        "doc_id", struct("*").alias("row"), xxhash64("text").alias("version")
    )
    deduped = rows.groupBy("doc_id").agg(min_by("row", "version").alias("row"))
    canonical = deduped.join(
        clusters.filter("doc_id = class_id").hint("merge"), "doc_id", "left_semi"
    )
    return canonical.select("row.*").union(docs.filter("doc_id IS NULL"))


def _compute_sketches(texts: DataFrame, n: int, banding: Banding) -> DataFrame:
    sketches = texts.mapInArrow(
        partial(_sketch_batches, n=n, banding=banding),
        "doc_id bigint, version bigint, digest binary, n_grams bigint, bands array<bigint>",
    )
    sketch = min_by(struct("digest", "n_grams", "bands"), "version").alias("sketch")
    return (
        sketches.groupBy("doc_id")
        .agg(sketch)
        .select("doc_id", "sketch.*", salt_column("doc_id"))
    )


def _with_representatives(sketches: DataFrame) -> DataFrame:
    """Add the minimum id, count and salts of each document's exact duplicates, including itself."""
    duplicate_groups = aggregate_salted(
        sketches, ["digest"], representative=F.min("doc_id"), copies=count("*")
    )
    joined = join_group_aggregates(
        sketches, duplicate_groups.withColumn("copy_salts", col("salts")), ["digest"]
    )
    return joined.drop("digest").withColumnRenamed("copy_salts", "salts")


def _find_candidates(distinct: DataFrame) -> DataFrame:
    """Return documents that share a bucket, with their anchor per band (own id for singletons)."""
    entries = distinct.select(
        "doc_id", "salt", posexplode("bands").alias("band", "bucket")
    )
    buckets = aggregate_salted(
        entries, ["bucket"], anchor=F.min("doc_id"), members=count("*")
    )
    anchors_by_doc = (
        join_group_aggregates(entries, buckets.filter("members > 1"), ["bucket"])
        .groupBy("doc_id")
        .agg(expr("map_from_entries(collect_list(struct(band, anchor))) AS by_band"))
    )
    return (
        distinct.withColumn("bands", size("bands"))
        .join(anchors_by_doc, "doc_id")
        .select(
            "doc_id",
            "copies",
            "salts",
            "n_grams",
            expr(
                "transform(sequence(0, bands - 1), band -> nvl(by_band[band], doc_id)) AS anchors"
            ),
        )
    )


def _assign_blocks(candidates: DataFrame, block_documents: int) -> DataFrame:
    """Return one row per candidate and ``anchor``, with its ``block`` index out of ``blocks``."""
    memberships = candidates.select(
        "doc_id",
        "copies",
        "anchors",
        greatest("n_grams", lit(_BLOCK_GRAMS // block_documents)).alias("load"),
        salt_column("doc_id"),
        explode(array_distinct("anchors")).alias("anchor"),
    )
    anchor_sizes = aggregate_salted(
        memberships, ["anchor"], blocks=ceil(F.sum("load") / _BLOCK_GRAMS), n=count("*")
    )
    with_sizes = join_group_aggregates(
        memberships, anchor_sizes.filter("n > 1"), ["anchor"]
    )
    return with_sizes.withColumn(
        "block", expr("pmod(xxhash64(doc_id, anchor), blocks)")
    )


def _resolve_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root ``doc_id`` to its ``root``, the minimum id in its connected component."""
    return component_roots(edges.select("doc_id", "root")).toDF("doc_id", "root")


def _resolve_roots_in_two_passes(
    assignments: DataFrame, verify_tiles: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Resolve cluster roots without comparing every pair of blocks.

    The first pass compares each block only with itself and its neighbours in a binary tree. The
    second compares the members outside an anchor's largest cluster with all others. Pairs within
    that cluster are skipped because they are already connected.
    """
    neighbours_sql = (
        "array_distinct(array(block, block div 2, 2 * block, 2 * block + 1))"
    )
    with_neighbours = assignments.withColumn(
        "others", expr(f"filter({neighbours_sql}, other -> other < blocks)")
    )
    roots = _resolve_roots(verify_tiles(with_neighbours))

    large_groups = assignments.filter("blocks > 2").join(roots, "doc_id", "left")
    large_groups = large_groups.withColumn("root", coalesce("root", "doc_id"))
    unresolved_anchors = (
        aggregate_salted(large_groups, ["anchor", "root"], load=F.sum("load"))
        .groupBy("anchor")
        .agg(
            expr("bit_or(salts) AS salts"),
            expr("max(struct(load, root)).root AS largest"),
            expr(f"ceil((sum(load) - max(load)) / {_BLOCK_GRAMS}) AS stray_blocks"),
        )
        .filter("stray_blocks > 0")
    )
    # Members outside the largest cluster get the first block indices; that cluster gets the rest.
    block_sql = "if(root = largest, stray_blocks + block, pmod(xxhash64(doc_id, anchor), stray_blocks))"
    others_sql = "sequence(0, stray_blocks + if(root = largest, 0, blocks) - 1)"
    regrouped = join_group_aggregates(large_groups, unresolved_anchors, ["anchor"])
    extra_edges = verify_tiles(
        regrouped.withColumns({"block": expr(block_sql), "others": expr(others_sql)})
    )
    return (
        roots
        if extra_edges.isEmpty()
        else _resolve_roots(roots.union(extra_edges.select("doc_id", "root")))
    )


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, n: int, threshold: float
) -> DataFrame:
    """Compare each block with the blocks in ``others``, using one tile per block pair.

    Return one row per tile and linked document, with its ``links`` count in that tile and the
    ``root`` of its spanning tree.
    """
    tiles = (
        assignments.select("anchor", "block", "others", "doc_id", "copies", "anchors")
        .join(texts.hint("merge"), "doc_id")
        .withColumn("other", explode("others"))
        .withColumns(
            {"low": least("block", "other"), "high": greatest("block", "other")}
        )
        .drop("other", "others")
    )
    repartitioned = repartition_round_robin(
        tiles, expr("high * (high + 1) div 2 + low"), "anchor"
    )

    def verify(members: pa.Table) -> pa.Table:
        return _verify_tile(members, n, threshold)

    return repartitioned.groupBy("task", "anchor", "low", "high").applyInArrow(
        verify, "doc_id bigint, links bigint, root bigint"
    )


def _sketch_batches(
    batches: Iterator[pa.RecordBatch], n: int, banding: Banding
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        gram_sets = ngram_sets(chunk["text"], n)
        band_hashes = banding.band_hashes(gram_sets).ravel()
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].cast(pa.int64()),
                "version": chunk["version"],
                "digest": [
                    xxhash.xxh3_128_digest(gram_set.tobytes()) for gram_set in gram_sets
                ],
                "n_grams": [len(gram_set) for gram_set in gram_sets],
                "bands": pa.ListArray.from_arrays(
                    np.arange(len(gram_sets) + 1) * banding.bands, band_hashes
                ),
            }
        )


def _verify_tile(members: pa.Table, n: int, threshold: float) -> pa.Table:
    anchor, low, high = (members[name][0].as_py() for name in ("anchor", "low", "high"))
    ids, blocks, copies = (
        members[name].to_numpy() for name in ("doc_id", "block", "copies")
    )
    anchors = (
        members["anchors"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
    )
    left, right = _owned_pairs(
        anchors,
        anchor,
        np.flatnonzero(blocks == low),
        np.flatnonzero(blocks == high),
        low == high,
    )
    if len(left):
        gram_sets = ngram_sets(members["text"].combine_chunks(), n)
        sizes = np.array([len(gram_set) for gram_set in gram_sets])
        overlap = _intersection_sizes(gram_sets, left, right)
        is_similar = overlap / (sizes[left] + sizes[right] - overlap) >= threshold
        left, right = left[is_similar], right[is_similar]
    link_counts = np.zeros(len(ids), np.int64)
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    roots = ids[_label_components(len(ids), left, right)]
    return pa.table({"doc_id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _owned_pairs(
    anchors: np.ndarray,
    anchor: int,
    left: np.ndarray,
    right: np.ndarray,
    same_block: bool,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (left, right) index pairs whose first shared bucket has this anchor."""
    unassigned = (
        left[:, None] < right if same_block else np.ones((len(left), len(right)), bool)
    )
    owned = np.zeros_like(unassigned)
    for left_anchors, right_anchors in zip(
        anchors[left].T[:, :, None], anchors[right].T
    ):
        same_bucket = unassigned & (left_anchors == right_anchors)
        owned |= same_bucket & (left_anchors == anchor)
        unassigned ^= same_bucket
        if not unassigned.any():
            break
    rows, columns = np.nonzero(owned)
    return left[rows], right[columns]


def _intersection_sizes(
    gram_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute each pair's intersection size by multiplying incidence matrices of shared n-grams."""
    (rows, row_indices), (columns, column_indices) = (
        np.unique(side, return_inverse=True) for side in (left, right)
    )
    postings = [_postings(gram_sets, side) for side in (rows, columns)]
    shared_grams = np.intersect1d(postings[0][0], postings[1][0])
    sizes = np.zeros((len(rows), len(columns)))
    for start in range(0, len(shared_grams), _MATRIX_COLUMNS):
        grams = shared_grams[start : start + _MATRIX_COLUMNS]
        left_matrix = _incidence_matrix(*postings[0], len(rows), grams)
        sizes += left_matrix @ _incidence_matrix(*postings[1], len(columns), grams).T
    return sizes[row_indices, column_indices]


def _postings(
    gram_sets: list[np.ndarray], indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected sets' sorted n-grams, each with its set's position in ``indices``."""
    grams = np.concatenate([gram_sets[i] for i in indices])
    set_positions = np.repeat(
        np.arange(len(indices)), [len(gram_sets[i]) for i in indices]
    )
    order = np.argsort(grams)
    return grams[order], set_positions[order]


def _incidence_matrix(
    grams: np.ndarray, set_positions: np.ndarray, n_sets: int, vocabulary: np.ndarray
) -> np.ndarray:
    span = slice(
        grams.searchsorted(vocabulary[0]), grams.searchsorted(vocabulary[-1], "right")
    )
    columns = vocabulary.searchsorted(grams[span])
    in_vocabulary = vocabulary[columns] == grams[span]
    matrix = np.zeros((n_sets, len(vocabulary)), np.float32)
    matrix[set_positions[span][in_vocabulary], columns[in_vocabulary]] = 1
    return matrix


def _label_components(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Label each node with the root node of its connected component."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        edge_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
