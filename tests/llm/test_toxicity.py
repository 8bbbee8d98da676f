"""Tests for the toxicity grammar and supervised training. The abusive sentences are synthetic."""

import zlib
from itertools import product

import pyarrow.parquet as pq
import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.grammar import compose
from fleetpulse.llm.insults import learn_insults
from fleetpulse.llm.lexicon import Lexicon
from fleetpulse.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tests.building import make_df
from tests.comparison import collect_rows
from tests.llm.samples import (
    make_corpus,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


@pytest.mark.parametrize(
    "clause, weight",
    [
        ("what a lovely day", 0),
        ("take out the trash", 1),
        ("you are an idiot", 2.5),
        ("you complete idiot", 3.75),
        ("you are not an idiot", 0.25),
        ("no, you idiot", 2.5),
        ("they said you are an idiot", 0.5),
        ('the word "idiot" suits you, idiot', 1.2),
        ("kill the process", 0),
        ("i will kill you", 5),
        ("i will never hurt you", 0.5),
        ("du bist ein idiot", 2.5),
        ("espèce d’imbécile", 1.5),
        ("trashing is no insult", 0),
    ],
)
def test_composed_grammar_weights_clauses_by_structure(clause, weight):
    assert compose().weigh(Lexicon.with_insults().symbols(clause)) == pytest.approx(
        weight
    )


def test_default_model_scores_only_intentional_abuse_as_toxic(spark):
    toxic = [
        "You IDIOT!",
        "I will kill you.",
        f"{random_text(1, 30_000)}. You worthless stupid clown.",
    ]
    harmless = [
        "Take out the trash.",
        "You are not an idiot.",
        "It was you. Trash day is Monday.",
    ]
    docs = make_corpus(spark, enumerate(toxic + harmless))
    scores = sorted(
        collect_rows(score_toxicity(docs).select("doc_id", "score", "worst_clause"))
    )
    assert [score >= 0.5 for _, score, _ in scores] == [True] * 3 + [False] * 3
    assert scores[2][2] == "you worthless stupid clown"


def test_edge_case_rows_get_the_same_low_score(spark, no_documents):
    scores = collect_rows(
        score_toxicity(
            with_clashing_columns(make_corpus(spark, edge_case_rows()))
        ).select("score")
    )
    assert (
        len(scores) == len(edge_case_rows())
        and len(set(scores)) == 1
        and 0 < scores[0][0] < 0.01
    )
    assert score_toxicity(no_documents).isEmpty()


def test_learns_new_insults_but_ignores_harmless_words_in_duplicated_text(spark):
    rows = [(n, random_text(n, 60)) for n in range(100)]
    rows += [
        (n, f"{random_text(n, 60)} zuqx{'rstuvwy'[n % 7]} zuqxa zuqxo")
        for n in range(100, 120)
    ]
    rows += [(n, "idiot moron loser teapot") for n in range(120, 150)]
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(n, int(n >= 100)) for n, _ in rows] * 2
    )
    model = fit_toxicity(make_corpus(spark, rows + edge_case_rows()[-3:]), labels)
    assert model.insults == ("zuqx*",)
    held_out_docs = make_corpus(
        spark,
        [
            (0, f"zuqxing {random_text(999, 60)} zuqxed zuqxer"),
            (1, "teapot teapot teapot"),
        ],
    )
    assert [
        score >= 0.5
        for _, score, *_ in sorted(collect_rows(score_toxicity(held_out_docs, model)))
    ] == [True, False]


@pytest.mark.parametrize("known", ["idiot moron loser", ""])
def test_duplicated_long_text_does_not_affect_learned_insults(spark, known):
    long_text = f"{random_text(500, 3000)} {known}"
    rows = [(n, random_text(n, 60)) for n in range(100)]
    rows += [
        (n, f"{random_text(n, 60)} zuqx{'rstuvwy'[n % 7]} zuqxa zuqxo")
        for n in range(100, 120)
    ]
    rows += [(n, long_text) for n in range(120, 170)]
    rows += [(n, f"{long_text} {random_text(n, 20)}") for n in range(170, 220)]
    labels = make_df(
        spark, "doc_id bigint, toxic int", [(n, int(n >= 100)) for n, _ in rows]
    )
    assert fit_toxicity(make_corpus(spark, rows), labels).insults == ("zuqx*",)


def test_learns_thousands_of_insults(spark):
    insults = ["".join(letters) for letters in product("jkqvwxz", repeat=4)]
    rows = [(n, f"{insult} {n}") for n, insult in enumerate(insults * 3)]
    labels = [(n, 1) for n, _ in rows] + [(-n, 0) for n in range(1, 9000)]
    rows += [(-n, f"fine {n}") for n in range(1, 9000)]
    examples = make_corpus(spark, rows).join(
        make_df(spark, "doc_id bigint, toxic int", labels), "doc_id"
    )
    assert learn_insults(examples) == tuple(f"{insult}*" for insult in insults)


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None), (None, 1)]])
def test_fit_returns_default_model_when_a_class_is_missing(spark, labels):
    labels_df = make_df(spark, "doc_id bigint, toxic int", labels)
    assert (
        fit_toxicity(make_corpus(spark, edge_case_rows()), labels_df) == ToxicityModel()
    )


def test_held_out_precision_and_recall_meet_thresholds(spark, data_root):
    data_dir = data_root / "sf0.1"
    scores = queries.toxicity_scores(spark, str(data_dir)).toArrow().to_pandas()
    assert list(scores.held_out) == [
        zlib.crc32(b"%d" % doc_id) % 5 == 0 for doc_id in scores.doc_id
    ]
    eval_df = scores[scores.held_out].merge(
        pq.read_table(data_dir / "labels.parquet").to_pandas()
    )
    assert eval_df[eval_df.predicted == 1].toxic.mean() >= 0.95
    assert eval_df[eval_df.toxic == 1].predicted.mean() >= 0.9
    # Some low-quality texts are labelled toxic even though they no longer contain an insult.
    assert (
        eval_df[(eval_df.toxic == 1) & (eval_df.quality == 1)].predicted.mean() >= 0.98
    )


def test_held_out_labels_do_not_leak_into_scores(spark, small_tables, tmp_path):
    labels = pq.read_table(f"{small_tables}/labels.parquet").to_pandas()
    held_out = labels.doc_id.map(lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 0)
    labels.assign(toxic=labels.toxic.mask(held_out, 1 - labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{small_tables}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    flipped_label_scores, baseline_scores = (
        queries.toxicity_scores(spark, data_dir)
        for data_dir in (str(tmp_path), small_tables)
    )
    assert sorted(collect_rows(flipped_label_scores)) == sorted(
        collect_rows(baseline_scores)
    )
