"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib
from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from fleetpulse.sources import scratch
from fleetpulse.sources.scratch import materialize
from tests.comparison import collect_rows
from tests.llm.samples import make_corpus, random_text, with_clashing_columns


def test_each_stage_transforms_previous_stage_output(spark, no_documents, tmp_path):
    regular_rows = [
        (n, f"{random_text(n, 200)}\nall rights reserved", "en", "abbcccc"[n % 7])
        for n in range(70)
    ]
    edge_cases = [
        (None, random_text(500, 200), None, None),
        (90, random_text(90, 30_000), "en", None),
    ]
    duplicates = [
        regular_rows[1],
        (80, regular_rows[2][1], "en", "a"),
        (81, f"{random_text(3, 200)} more", "en", "a"),
    ]
    rejected = [(82, None), (83, ""), (84, "погода была хорошая " * 20, "ru", "a")]
    docs = with_clashing_columns(
        make_corpus(spark, regular_rows + edge_cases + duplicates + rejected)
    )
    results = []
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, ""), str(tmp_path))
        results.append(collect_rows(docs))
        assert docs.dtypes == no_documents.dtypes or len(results) == 5
    language_filtered, cleaned, deduplicated, mixed, encoded = results

    def count_ids(rows: list[tuple]) -> Counter:
        return Counter(row[0] for row in rows)

    assert (
        count_ids(language_filtered)
        == count_ids(cleaned)
        == count_ids(regular_rows + edge_cases + duplicates)
    )
    assert all(
        "rights" not in text and n_chars == len(text)
        for _, text, *_, n_chars in cleaned
    )
    assert count_ids(deduplicated) == count_ids(regular_rows + edge_cases)
    assert set(mixed) <= set(deduplicated)
    assert {count_ids(mixed)[n] for n in range(0, 70, 7)} == {3}
    digests = Counter(
        (row[0], hashlib.sha256(row[1].encode()).hexdigest()) for row in mixed
    )
    assert Counter((row[0], row[-1]) for row in encoded) == digests


def test_pipeline_handles_empty_corpus_and_removes_intermediate_outputs(
    spark, no_documents, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_folder", lambda _: str(tmp_path))
    pq.write_table(no_documents.toArrow(), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
    assert len(list((tmp_path / "fleetpulse").iterdir())) == 1
