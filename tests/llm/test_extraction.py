"""Tests for article extraction from handwritten and generated HTML pages."""

import html
import random
import re
from functools import cache

import pyarrow.parquet as pq
import pytest

from fleetpulse.llm import queries
from fleetpulse.llm.alignment import longest_common_subsequence
from fleetpulse.llm.extraction import extract_text
from fleetpulse.llm.html_lines import extract_visible_lines
from fleetpulse.llm.tables import PAGES_SCHEMA
from tests.building import make_df
from tests.comparison import assert_same_rows, collect_rows
from tests.llm.samples import random_text, with_clashing_columns


def make_non_semantic_page(section: str, *paragraphs: str) -> str:
    """Build a page whose markup does not distinguish the template from the article."""
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
    footer = f"<p>{section}: {random_text(0, 90)}</p>"
    return f"<div>Welcome to {section}</div><div>{body}</div><div>{footer}</div>"


def extract_page_texts(spark, rows, *columns):
    return extract_text(make_df(spark, PAGES_SCHEMA, rows)).select(
        "page_id", "text", *columns
    )


def test_diffing_alone_removes_section_templates_across_range_partitions(spark):
    rows = [
        (
            n,
            f"https://big.example/{'ab'[n % 2]}/{n}",
            make_non_semantic_page("ab"[n % 2], random_text(n, 9)),
        )
        for n in range(1, 201)
    ]
    expected = [(n, random_text(n, 9), 2) for n in range(1, 201)]
    assert_same_rows(extract_page_texts(spark, rows, "n_shared_lines"), expected)


def test_partner_is_nearest_non_duplicate_page_on_same_host(spark):
    rows = [
        (
            1,
            "http://a.example/blog/1",
            make_non_semantic_page("blog", "one", "a quotation"),
        ),
        (
            2,
            "http://a.example/blog/2",
            make_non_semantic_page("blog", "two", "a quotation"),
        ),
        (3, "http://a.example/shop/1", make_non_semantic_page("shop", "three")),
        (4, "http://a.example/shop/20", make_non_semantic_page("shop", "four")),
        (5, "https://A.example/shop/21?print", make_non_semantic_page("shop", "four")),
        (6, "http://a.example/shop/3", make_non_semantic_page("shop", "six")),
        (7, "http://b.example/shop/3", "<p>Welcome to shop</p>"),
    ]
    expected = [
        (1, "one\na quotation", 2),
        (2, "two\na quotation", 1),
        (3, "three", 4),
        (4, "four", 3),
        (5, "four", 6),
        (6, "six", 5),
        (7, "Welcome to shop", None),
    ]
    assert_same_rows(extract_page_texts(spark, rows, "partner_id"), expected)


@pytest.mark.parametrize("copies", [3, 200])
@pytest.mark.parametrize("address", ["shop/2{:03}", "shop/2?visit={}"])
def test_consecutive_duplicates_are_diffed_against_nearest_distinct_page(
    spark, copies, address
):
    """Long runs of duplicates span several range partitions. The duplicates differ in their ads."""
    rows = [
        (
            n,
            f"http://a.example/{address.format(n)}",
            f"{make_non_semantic_page('shop', 'four')}<aside>{n // 2}",
        )
        for n in range(copies)
    ]
    rows += [
        (-1, "http://a.example/blog/1", make_non_semantic_page("blog", "one")),
        (-2, "http://a.example/shop/3", make_non_semantic_page("shop", "six")),
        (-3, "http://a.example/shop/4", make_non_semantic_page("shop", "seven")),
        *((n, f"http://b.example/{n}", "<p>only copies") for n in range(1000, 1040)),
    ]
    expected = [(n, "four", -2) for n in range(copies)]
    expected += [(n, "only copies", None) for n in range(1000, 1040)]
    actual = collect_rows(extract_page_texts(spark, rows, "partner_id"))
    assert len(actual) == len(rows)
    assert sorted(row for row in actual if row[0] >= 0) == expected


def test_removes_page_specific_boilerplate_identified_by_markup(spark):
    def make_page(n: int) -> str:
        return f"""<body class="has-sidebar"><header><h1>Site</h1></header>
            <div id=cookieNotice>{n} ok?</div>
            <main><article><header><h1>Title {n}</h1></header><p>Text <a href=x>{n}</a>.
            <div class="ad-slot">Buy {n}</div><p>The end.<div>Tell a friend</div>
            <section class=comments><article><p>Comment {n}</p></article></section></article>
            <div>Teaser {n}</div></main>
            <aside>Aside {n}</aside><form>Form {n}</form><footer>{n}</footer>"""

    rows = [(n, f"http://a.example/{n}", make_page(n)) for n in (1, 2)]
    assert_same_rows(
        extract_page_texts(spark, rows),
        [(n, f"Title {n}\nText {n}.\nThe end.") for n in (1, 2)],
    )


def test_extracts_articles_from_non_semantic_layouts(spark):
    """In each layout, A and B are the article's paragraphs and C is a reader's comment."""
    layouts = [
        "<p>Site menu</p><h1>T</h1><p>A</p><p>B</p><p>Small print</p>",
        "<div><p>Site menu</p><h1>T</h1><p>A</p><p>B</p><p>Small print</p></div>",
        "<div>Site</div><div><h1>T</h1><p>A<p class=k>Join us<p>B</div><div><p>C</div>",
        "<h1>Site</h1><div><h1><a href=x>T</a></h1><div>A</div><div>B</div></div><div>C</div>",
        "<div><section><h1>T</h1><p>A</section><section><p>B</section></div><section>C</section>",
        "<table><tr><td>Site<td><h1>T</h1>A<br>B<tr><td>C<td>Small print</table>",
    ]
    rows, expected = [], []
    for page_id in range(2 * len(layouts)):
        parts = {
            name: random_text(10 * page_id + size, size)
            for name, size in zip("TABC", (2, 9, 8, 3))
        }
        page = re.sub(
            r"\b[TABC]\b", lambda match: parts[match[0]], layouts[page_id // 2]
        )
        rows.append((page_id, f"http://host{page_id // 2}.example/{page_id}", page))
        expected.append((page_id, "\n".join(parts[name] for name in "TAB")))
    assert_same_rows(extract_page_texts(spark, rows), expected)


@pytest.mark.parametrize(
    "markup, content",
    [
        (
            "<form><nav>Menu</nav><h1>T</h1><p>{}</p><form>Search</form></form>",
            ["T", "{}"],
        ),
        (
            "<div class=content-sidebar-wrap><h1>T</h1><p>{}<div class=sidebar>Tags",
            ["T", "{}"],
        ),
        ("<div class=header><h1>Site</h1>Motto</div><p>{}", ["{}"]),
        ("<p>Short</p><div class=comments><h1>Comments</h1><p>{}</div>", ["Short"]),
        ("<header><h1>Site</h1></header><form>{}</form>", []),
    ],
    ids=["form", "layout", "masthead", "comments", "no article"],
)
def test_only_page_wrappers_are_exempt_from_boilerplate_name_matching(markup, content):
    lines = extract_visible_lines(markup.format(random_text(1, 20)))
    expected = [text.format(random_text(1, 20)) for text in content]
    assert [line.text for line in lines if not line.is_furniture] == expected


def test_preserves_rows_for_edge_case_pages(spark):
    paragraphs = [random_text(n, 3) for n in range(20_000)]
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (None, None, "<p>no id", "no id"),
        (3, "not an address", "😀 &#x1F600;", "😀 😀"),
        *[(4, "http://b.example/", "<p>twice", "twice")] * 2,
        (5, "http://a.example/3", "<p>".join(paragraphs), "\n".join(paragraphs)),
    ]
    pages = with_clashing_columns(
        make_df(spark, PAGES_SCHEMA, [case[:3] for case in cases])
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in cases]
    assert_same_rows(
        extract_text(pages).select("page_id", "url", "text", "n_chars"), expected
    )
    assert extract_page_texts(spark, []).isEmpty()


@pytest.mark.parametrize(
    "markup, lines",
    [
        ("<p>a <b>bo</b>ld\n\t word<p>next<br>line", ["a bold word", "next", "line"]),
        ("&lt;p&gt; &amp;amp; &eacute;&nbsp;&#65;", ["<p> &amp; é A"]),
        (
            '<title>t</title><script>x="</p><p>"</script><style>p{}</style><!-- <p>c -->y',
            ["y"],
        ),
        ("</div><ul><li>one<li>two</ul><![bogus[ x ]]>three", ["one", "two", "three"]),
        ('<p hidden>no<p style="display: none">no<p>yes', ["yes"]),
        ("<div>" * 50_000 + "deep", ["deep"]),
    ],
    ids=["blocks", "references", "unshown", "broken", "hidden", "deep"],
)
def test_extracts_visible_lines_from_markup(markup, lines):
    assert [line.text for line in extract_visible_lines(markup)] == lines


def test_alignment_finds_a_longest_common_subsequence():
    @cache
    def lcs_length(a: str, b: str) -> int:
        if not (a and b):
            return 0
        return (
            1 + lcs_length(a[1:], b[1:])
            if a[0] == b[0]
            else max(lcs_length(a[1:], b), lcs_length(a, b[1:]))
        )

    rng = random.Random(1)
    for _ in range(300):
        left, right = (
            "".join(rng.choices("abcde", k=rng.randrange(14))) for _ in range(2)
        )
        indices, right_iter = longest_common_subsequence(left, right), iter(right)
        assert indices == sorted(set(indices)) and all(
            left[i] in right_iter for i in indices
        )
        assert len(indices) == lcs_length(left, right)


def test_extracts_exact_article_from_every_generated_page(spark, data_root):
    expected = []
    for page in pq.read_table(data_root / "sf0.1" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        expected.append((page["page_id"], "\n".join(filter(None, blocks))))
    actual = queries.page_texts(spark, str(data_root / "sf0.1"))
    assert_same_rows(actual.select("page_id", "text"), expected)
