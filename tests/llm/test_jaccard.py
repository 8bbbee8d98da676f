"""Tests for the n-gram Jaccard join against a brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from fleetpulse.llm.expressions import WORD
from fleetpulse.llm.jaccard import drop_near_duplicates, jaccard_join
from fleetpulse.llm.minhash import Banding, ngram_sets
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def brute_force_classes(texts: dict[int, str | None]) -> list[tuple]:
    ngrams = {}
    for doc_id, text in texts.items():
        words = re.findall(WORD, (text or "").lower())
        ngrams[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))
        }
    classes, link_counts = {doc_id: {doc_id} for doc_id in ngrams}, dict.fromkeys(
        ngrams, 0
    )
    for a, b in combinations(ngrams, 2):
        intersection_size = len(ngrams[a] & ngrams[b])
        if 5 * intersection_size >= 4 * (
            len(ngrams[a]) + len(ngrams[b]) - intersection_size
        ):
            link_counts[a] += 1
            link_counts[b] += 1
            classes |= dict.fromkeys(merged := classes[a] | classes[b], merged)
    return [(doc_id, min(classes[doc_id]), link_counts[doc_id]) for doc_id in ngrams]


def mutate_text(text: str, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), rng.randint(0, 5)):
        words[i] = f"new{rng.randrange(3)}"
    return " ".join(words)


def test_large_tiled_group_and_long_chain_match_brute_force(spark):
    chain_words = random_text(2, 500).split()
    texts = [
        *(mutate_text(random_text(1, 150), seed) for seed in range(150)),
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 400, 8)),
        *(random_text(seed, 40) for seed in range(3, 50)),
    ]
    ids = random.Random(0).sample(range(-(2**61), 2**61), len(texts))
    docs = make_corpus(spark, zip(ids, texts))
    expected = brute_force_classes(dict(zip(ids, texts)))
    assert len({link_count for *_, link_count in expected}) > 20
    assert_same_rows(jaccard_join(docs, block_documents=16), expected)
    classes = jaccard_join(docs, block_documents=4, count_links=False)
    assert_same_rows(classes, [row[:2] for row in expected])


def test_deduplicates_edge_case_rows_and_pairs_at_exact_threshold(spark):
    words = random_text(1, 104).split()
    rows = [
        *edge_case_rows(),
        (100, " ".join(words)),
        (101, " ".join(words[:84])),
        (102, " ".join(words[21:])),
        (103, "WORD"),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows))
    classes = jaccard_join(docs)
    expected = brute_force_classes(
        {doc_id: text for doc_id, text in rows if doc_id is not None}
    )
    assert {(101, 100, 1), (102, 102, 0), (103, 3, 1), (2, 0, 2)} <= set(expected)
    assert_same_rows(classes, expected)

    deduplicated = drop_near_duplicates(docs, classes)
    assert deduplicated.columns == docs.columns
    assert_same_rows(
        deduplicated.select("doc_id"),
        {(None,), *((class_id,) for _, class_id, _ in expected)},
    )


def test_empty_corpus_returns_no_classes(no_documents):
    assert collect_rows(jaccard_join(no_documents)) == []


@pytest.mark.parametrize(
    "threshold, recall", [(0.8, 0.999999), (0.5, 0.99), (1.0, 0.9)]
)
def test_banding_meets_target_recall_with_minimum_bands(threshold, recall):
    banding = Banding.for_recall(threshold, recall)
    assert banding.bands * banding.rows <= 256
    assert (
        Banding(banding.bands - 1, banding.rows).recall(threshold)
        < recall
        <= banding.recall(threshold)
    )


def test_band_collision_rate_matches_theoretical_probability():
    texts = [random_text(seed, 104) for seed in range(400)]
    truncated = [" ".join(text.split()[:84]) for text in texts]
    banding = Banding(35, 5)
    left, right = (
        banding.band_hashes(ngram_sets(pa.array(side), 5))
        for side in (texts, truncated)
    )
    collisions = (left == right).sum(axis=1)
    assert collisions.mean() == pytest.approx(35 * 0.8**5, rel=0.05)
    assert collisions.std() == pytest.approx(
        np.sqrt(35 * 0.8**5 * (1 - 0.8**5)), rel=0.15
    )
