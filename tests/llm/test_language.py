"""Tests for language identification: held-out accuracy and each signal in isolation."""

from itertools import product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit

from fleetpulse.llm import queries, tables
from fleetpulse.llm.language import declared_language, drop_rejected, identify_languages
from fleetpulse.llm.trigrams import fit_trigrams
from tests.building import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import make_corpus, edge_case_rows, with_clashing_columns

# Two synthetic texts with the same letter count and one word in common.
ENGLISH = "the weather was fine and they walked through the hotel"
GERMAN = "das wetter war schön und sie gingen zu ihrem alt hotel"
AMBIGUOUS_TEXT = "hotel"


@pytest.fixture(scope="module")
def model(spark):
    return fit_trigrams(
        make_corpus(spark, [(0, ENGLISH, "en-GB"), (1, GERMAN, "DE")] * 3)
    )


def test_identifies_held_out_documents_from_text_alone(spark, generated_tables):
    docs = tables.read_documents(spark, generated_tables)
    fitted_model = fit_trigrams(docs.where("doc_id % 2 = 0"), sample_documents=40)
    held_out_docs = docs.where("doc_id % 2 = 1")
    actual = identify_languages(
        held_out_docs, fitted_model, declared=lit(""), host=lit("")
    )
    accuracy = expr("avg(int(accepted AND language = lang))")
    assert actual.join(held_out_docs, "doc_id").agg(accuracy).first()[0] >= 0.98


def test_metadata_resolves_ambiguous_text_but_does_not_override_unambiguous_text(
    spark, model
):
    background = [
        *((n, ENGLISH, "en", "news.english.com") for n in range(100, 130)),
        *((n, GERMAN, "de", "news.deutsch.com") for n in range(200, 230)),
    ]
    cases = [
        (AMBIGUOUS_TEXT, "de", "one.com", "de"),
        (AMBIGUOUS_TEXT, "en", "two.com", "en"),
        (AMBIGUOUS_TEXT, None, "new.de", "de"),
        (AMBIGUOUS_TEXT, None, "new.co.uk", "en"),
        (AMBIGUOUS_TEXT, None, "news.deutsch.com", "de"),
        (AMBIGUOUS_TEXT, None, "news.english.com", "en"),
        (AMBIGUOUS_TEXT, None, "shop.deutsch.com", "de"),
        (AMBIGUOUS_TEXT, None, "shop.english.com", "en"),
        (ENGLISH, "de", "news.deutsch.com", "en"),
        (
            "погода была хорошая и они гуляли по парку весь день",
            "en",
            "news.english.com",
            "und",
        ),
    ]
    docs = make_corpus(
        spark, [*background, *((n, *case[:3]) for n, case in enumerate(cases))]
    )
    actual = (
        identify_languages(docs, model)
        .where("doc_id < 100")
        .select("doc_id", "language")
    )
    assert_same_rows(actual, [(n, case[3]) for n, case in enumerate(cases)])


def test_learns_and_accepts_hundreds_of_languages(spark):
    # Synthetic languages with disjoint 20-character alphabets.
    codes = ["".join(letters) for letters in product("abcdefghijklmno", repeat=2)]
    rows = [
        (n, "".join(chr(0x4E00 + 20 * n + i) for i in range(20)), code)
        for n, code in enumerate(codes)
    ] * 3
    docs = make_corpus(spark, rows)
    actual = identify_languages(docs, fit_trigrams(docs)).select(
        "doc_id", "language", "accepted"
    )
    assert_same_rows(actual, [(n, code, True) for n, _, code in rows])


def test_filters_each_row_by_text_despite_duplicate_or_null_ids(spark, model):
    accepted = [
        (1, ENGLISH, None, None),
        (1, ENGLISH, None, None),
        (None, GERMAN),
        (2, ENGLISH * 5000),
    ]
    rejected = [
        (1, None),
        (None, ""),
        (3, "12 + 34 = 46"),
        (4, "日本語のテキストです、よろしくお願いします"),
    ]
    docs = with_clashing_columns(make_corpus(spark, accepted + rejected))
    expected = collect_rows(with_clashing_columns(make_corpus(spark, accepted)))
    assert_same_rows(drop_rejected(docs, identify_languages(docs, model)), expected)


def test_empty_model_rejects_only_texts_without_letters(spark, no_documents):
    empty_model = fit_trigrams(no_documents)
    actual = identify_languages(make_corpus(spark, edge_case_rows()), empty_model)
    expected = [
        (doc_id, "und", doc_id not in (0, 1, 2)) for doc_id, _ in edge_case_rows()
    ]
    assert_same_rows(actual.select("doc_id", "language", "accepted"), expected)
    assert identify_languages(no_documents, empty_model).isEmpty()


def test_reads_declared_language_from_html_element(spark):
    cases = [
        ('<HTML class=x LANG="de-AT">', "de-AT"),
        ("<html><p lang=fr>", ""),
        (None, ""),
    ]
    pages = make_df(spark, "html string, expected string", cases)
    assert pages.where(declared_language("html") != col("expected")).isEmpty()


def test_detected_language_matches_declared_language_for_most_pages(
    spark, generated_tables
):
    pages = pq.read_table(f"{generated_tables}/pages.parquet").to_pandas()
    actual = pages.merge(
        queries.page_languages(spark, generated_tables).toArrow().to_pandas()
    )
    assert len(actual) == len(pages)
    assert (actual.html.str.extract('lang="(..)"')[0] == actual.language).mean() >= 0.98
