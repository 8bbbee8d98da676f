"""Tests for per-host line deduplication, with hand-computed expected results."""

from fleetpulse.llm.boilerplate import remove_boilerplate
from fleetpulse.llm.expressions import extract_host
from tests.building import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import make_corpus, edge_case_rows, with_clashing_columns


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    cases = [
        ("a", "menu\none\n\nhalf\nmenu", "one\n\nhalf", 2),
        ("a", " menu\r\ntwo\n\nhalf", "two\n\nhalf", 1),
        ("a", "menu", "", 1),
        ("a", "echo\necho\n\necho", "echo\necho\n\necho", 0),
        ("b", "menu\nthree", "menu\nthree", 0),
        ("b", None, None, 0),
        (None, "legal\nfour", "four", 1),
        (None, "five\nlegal", "five", 1),
        *[("c", "a page\nand its copies", "a page\nand its copies", 0)] * 5,
    ]
    docs = make_corpus(
        spark, [(n, text, "en", host) for n, (host, text, *_) in enumerate(cases)]
    )
    cleaned = remove_boilerplate(docs, max_ratio=0.5, min_pages=2)
    expected = [(n, *case[2:]) for n, case in enumerate(cases)]
    assert_same_rows(cleaned.select("doc_id", "text", "n_dropped_lines"), expected)


def test_removes_boilerplate_from_all_duplicate_pages(spark):
    rows = [
        (n, f"https://User@Site.example:8080/{n}", f"menu\n{min(n, 3)}")
        for n in range(300)
    ]
    pages = make_df(spark, "page_id bigint, url string, text string", rows)
    cleaned = remove_boilerplate(pages, host=extract_host("url"), id_column="page_id")
    assert_same_rows(
        cleaned.select("page_id", "text"), [(n, str(min(n, 3))) for n in range(300)]
    )
    assert set(collect_rows(pages.select(extract_host("url")))) == {("site.example",)}


def test_preserves_edge_case_rows_and_extra_columns(spark, no_documents):
    docs = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    assert_same_rows(
        remove_boilerplate(docs), [(*row, 0) for row in collect_rows(docs)]
    )
    assert remove_boilerplate(no_documents).isEmpty()
