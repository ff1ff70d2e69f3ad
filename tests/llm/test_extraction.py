from html.parser import HTMLParser
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockledger.llm import html_blocks
from dockledger.llm.extraction import (
    BoilerplateRule,
    extract_main_text,
    count_pages_per_ngram,
)
from dockledger.llm.html_blocks import extract_visible_blocks
from dockledger.llm.suffixes import append_sentinels
from dockledger.session import create_local_df
from tests.llm.corpora import generate_text, with_colliding_columns
from tests.support import assert_same_rows, get_physical_plan, collect_tuples

MENU, NOTICE, QUOTE, ADVERT = (generate_text(seed, 12) for seed in (-1, -2, -3, -4))


def extract(spark, rows: list[tuple], rule: BoilerplateRule = BoilerplateRule()):
    pages_df = create_local_df(spark, rows, "page_id long, url string, html string")
    return extract_main_text(with_colliding_columns(pages_df), rule)


def wrap_in_divs(*blocks: str) -> str:
    return "".join(f"<div>{block}</div>" for block in blocks)


def make_article_paragraphs(seed: int) -> list[str]:
    return [generate_text(1000 + seed, 40), generate_text(2000 + seed, 30)]


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d<br>e<p> &lt;f&gt;&#233;&amp;amp; ",
            ["a bc d e", "<f>é&amp;"],
        ),
        (
            "<title>t</title><script>x='</p><p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        (
            "<p>a<button>press</button> b<span hidden>c<span>d</span>e</span></p>",
            ["a b"],
        ),
        (
            '<p title="1 > 0">1 < 2</i></div><ul><li>x<li hidden>y<li>z</ul>',
            ["1 < 2", "x", "z"],
        ),
        ("<p hidden>a<p>b<hr>c", ["b", "c"]),
    ],
)
def test_extracts_visible_blocks(html, blocks):
    assert [text for text, _ in extract_visible_blocks(html)] == blocks


def test_well_formed_tags_use_fast_path():
    html = """<MAIN><p id=a data-x='1 > 0'>a &amp; <a href=/b/>b</a><br />c<p hidden>d<p CLASS="&#97;d">e</p></MAIN>"""
    with patch.object(HTMLParser, "parse_starttag", None), patch.object(
        HTMLParser, "parse_endtag", None
    ):
        assert extract_visible_blocks(html) == [
            ("a & b c", html_blocks.MAIN),
            ("e", html_blocks.FURNITURE),
        ]


# Synthetic markup, much of it intentionally malformed.
TAGS = st.tuples(
    st.sampled_from(["<", "<", "</", "</ "]),
    st.sampled_from(
        "p P a br li div nav main article script STYLE title x-y x_y".split()
    ),
    st.lists(
        st.sampled_from(
            [
                " class",
                " ID",
                " hidden",
                "=ad",
                "='ad'",
                '="&#97;d"',
                '=">"',
                '=""',
                *" \n\xa0=/'\"",
            ]
        ),
        max_size=4,
    ).map("".join),
    st.sampled_from([">", ">", "/>", ""]),
).map("".join)
TEXTS = st.sampled_from(
    [
        "a",
        " b ",
        "\xa0",
        "&lt;",
        "&am",
        "<",
        ">",
        "'",
        "<!--",
        "-->",
        "<!doctype html>",
        "\x00",
    ]
)


@settings(deadline=None, max_examples=500)
@given(st.lists(TAGS | TEXTS).map("".join))
def test_fast_path_matches_stdlib_parser_on_arbitrary_markup(html):
    actual = extract_visible_blocks(html)
    with patch.object(
        html_blocks._BlockReader, "parse_starttag", HTMLParser.parse_starttag
    ):
        assert actual == extract_visible_blocks(html)


@settings(deadline=None)
@given(st.lists(st.text("ab", max_size=20), min_size=1, max_size=6), st.integers(1, 5))
def test_ngram_page_counts_match_brute_force(pages, ngram_size):
    sizes = np.array([len(page) for page in pages])
    stream = append_sentinels(np.frombuffer("".join(pages).encode(), np.uint8), sizes)
    ngrams = [page[i : i + ngram_size] for page in pages for i in range(len(page) + 1)]
    expected = [
        sum(ngram in page for page in pages) if len(ngram) == ngram_size else 1
        for ngram in ngrams
    ]
    assert (
        count_pages_per_ngram(
            stream, np.repeat(np.arange(len(pages)), sizes + 1), ngram_size
        ).tolist()
        == expected
    )


@pytest.mark.parametrize("slice_pages", [1000, 20])
def test_detects_repeated_boilerplate_without_markup_hints(spark, slice_pages):
    bodies = [
        [
            make_article_paragraphs(n)[0],
            *[QUOTE] * (n % 10 == 0),
            make_article_paragraphs(n)[1],
        ]
        for n in range(200)
    ]
    rows = [
        (
            n,
            f"https://news.example/{n}",
            wrap_in_divs(
                MENU, *[ADVERT] * (n % 4 == 0), body[0], NOTICE, *body[1:], MENU
            ),
        )
        for n, body in enumerate(bodies)
    ]
    rows.append((200, "https://other.example/", wrap_in_divs(MENU)))
    expected = [(n, "\n\n".join(body), 0) for n, body in enumerate([*bodies, [MENU]])]
    extracted_df = extract(spark, rows, BoilerplateRule(slice_pages=slice_pages))
    assert_same_rows(
        collect_tuples(extracted_df, "page_id", "text", "marked_chars"), expected
    )


def test_pages_are_counted_exactly_across_host_slices_and_parsed_once(spark):
    # With ten slices, some ads appear on only one page within a slice.
    adverts = [ADVERT] * 20 + [QUOTE] * 19 + [""] * 961
    rows = [
        (n, "https://big.example/", wrap_in_divs(advert, *make_article_paragraphs(n)))
        for n, advert in enumerate(adverts)
    ]
    extracted_df = extract(spark, rows)
    assert_same_rows(
        [(row.page_id, row.text) for row in extracted_df.collect()],
        [(n, "\n\n".join(make_article_paragraphs(n))) for n in range(len(adverts))],
    )
    assert (
        get_physical_plan(extracted_df)
        .partition("Initial Plan")[0]
        .count("ArrowEvalPython")
        == 1
    )


@pytest.mark.parametrize("slice_pages", [1000, 100, 7])
def test_large_host_removes_blocks_shared_by_two_pages_but_preserves_duplicate_pages(
    spark, slice_pages
):
    # Pages 2n and 2n + 1 share an ad. The last 100 pages are pairs of exact duplicates.
    bodies = [
        make_article_paragraphs(n if n < 300 else n // 2 + 300) for n in range(400)
    ]
    adverts = [generate_text(5000 + n // 2, 12) if n < 300 else "" for n in range(400)]
    rows = [
        (n, "https://big.example/", wrap_in_divs(adverts[n], *body))
        for n, body in enumerate(bodies)
    ]
    extracted_df = extract(spark, rows, BoilerplateRule(slice_pages=slice_pages))
    expected = [
        (n, "\n\n".join(body), len(adverts[n])) for n, body in enumerate(bodies)
    ]
    assert_same_rows(
        collect_tuples(extracted_df, "page_id", "text", "repeated_chars"), expected
    )


def test_ngrams_do_not_cross_page_boundaries_or_match_pages_without_a_host(spark):
    rows = [
        (n, "https://short.example/", wrap_in_divs("Not found") * (n % 3 > 0))
        for n in range(30)
    ]
    rows += [
        (n, None, wrap_in_divs(MENU, *make_article_paragraphs(n)))
        for n in range(30, 40)
    ]
    assert (
        collect_tuples(
            extract(spark, rows, BoilerplateRule(slice_pages=2)), "repeated_chars"
        )
        == [(0,)] * 40
    )


def test_removes_sitewide_notice_but_preserves_duplicate_articles_and_quotes(spark):
    bodies = [make_article_paragraphs(0)] * 20 + [
        [*make_article_paragraphs(0), "Updated."],
        *([*make_article_paragraphs(n), QUOTE] for n in (1, 2)),
        make_article_paragraphs(3),
        make_article_paragraphs(4),
    ]
    rows = [
        (n, "http://a.example", f"<article>{wrap_in_divs(*body, NOTICE)}</article>")
        for n, body in enumerate(bodies)
    ]
    assert_same_rows(
        collect_tuples(extract(spark, rows), "page_id", "text"),
        enumerate(map("\n\n".join, bodies)),
    )


def test_trims_repeated_blocks_from_main_element_but_preserves_quotes_and_duplicate_pages(
    spark,
):
    bodies = [
        [
            make_article_paragraphs(n)[0],
            *[QUOTE] * (n < 3),
            make_article_paragraphs(n)[1],
        ]
        for n in [0, 0, *range(18)]
    ]
    blocks = [
        [*[ADVERT] * (n < 5), *body, *[NOTICE] * (n in (7, 8))]
        for n, body in enumerate(bodies)
    ]
    rows = [
        (n, "http://a.example", f"<main>{wrap_in_divs(*page)}</main>")
        for n, page in enumerate(blocks)
    ]
    assert_same_rows(
        collect_tuples(extract(spark, rows), "page_id", "text"),
        enumerate(map("\n\n".join, bodies)),
    )


def test_removes_non_repeated_boilerplate_using_markup_hints(spark):
    html = (
        '<body class="has-sidebar"><header>Site</header><nav>Home</nav><div id="cookieBanner">Accept</div>'
        '<div class="with-sidebar"><article><header><h1>Title</h1><p>By someone</p></header><p>Text'
        '<div class="ad-slot">Buy</div><p class="lead">More<form>Search</form></article></div>'
        '<aside><article>Teaser</article></aside><ol class="comments"><li><article>First!</article></ol><footer>End'
    )
    assert collect_tuples(
        extract(spark, [(1, "http://a.example", html)]), "text", "n_chars"
    ) == [("Title\n\nText\n\nMore", 17)]


def test_edge_case_pages(spark):
    long_text = generate_text(5, 50_000)
    pages = [(1, None, None), (2, "", ""), (None, "no address", MENU), (3, None, MENU)]
    pages += [
        (4, "//h", "<div>" * 5000 + long_text),
        *[(5, "http://b.example", wrap_in_divs(*make_article_paragraphs(1)))] * 2,
    ]
    texts = [
        "",
        "",
        MENU,
        MENU,
        long_text,
        *["\n\n".join(make_article_paragraphs(1))] * 2,
    ]
    expected = [
        (page_id, url, text, len(text)) for (page_id, url, _), text in zip(pages, texts)
    ]
    assert_same_rows(
        collect_tuples(extract(spark, pages), "page_id", "url", "text", "n_chars"),
        expected,
    )
    assert extract(spark, []).count() == 0
