"""Tests for HTML main-text extraction. All pages and reader comments are synthetic."""

import re
from html import unescape

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    create_duckdb_connection,
    edge_case_texts,
    prose,
    with_clashing_columns,
)
from tests.support.tables import bag
from unitledger.llm import queries
from unitledger.llm.html_blocks import parse_blocks
from unitledger.llm.html_extraction import (
    TemplateRule,
    extract_main_text,
    extract_host_texts,
    compute_repeat_page_counts,
    build_suffix_array,
)

PAGE_SCHEMA = "page_id long, url string, html string"


def extract_texts(*pages: str) -> list[str]:
    return [
        text
        for text, _ in extract_host_texts(
            [parse_blocks(page) for page in pages], TemplateRule()
        )
    ]


def story(number: int) -> list[str]:
    return [prose(number, 4, "de"), prose(number + 1000, 40), prose(number + 2000, 25)]


def unmarked_page(number: int) -> str:
    """Build a page with no semantic markup to distinguish the article from the surrounding template."""
    header = f"<div>{prose(-1, 90, 'ru')}</div><div>Home</div><div>About us</div><div>Shop</div>"
    footer = f"<div>Page {number} was made for you by the people of Example Limited, all rights reserved</div>"
    return f"<body>{header}{''.join(f'<div>{block}</div>' for block in story(number))}{footer}"


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.integers(0, 2), min_size=1, max_size=60), st.integers(1, 7))
def test_suffix_array_and_repeat_counts_match_brute_force(tokens, length):
    page_ids = [pos // 9 for pos in range(len(tokens))]
    ngrams = [tokens[pos : pos + length] for pos in range(len(tokens))]
    page_counts = [
        len({page_id for page_id, other in zip(page_ids, ngrams) if other == ngram})
        for ngram in ngrams
    ]

    assert build_suffix_array(np.array(tokens), length)[0].tolist() == sorted(
        range(len(tokens)), key=ngrams.__getitem__
    )
    assert compute_repeat_page_counts(
        np.array(tokens), np.array(page_ids), length
    ).tolist() == [
        max(page_counts[max(pos - length + 1, 0) : pos + 1])
        for pos in range(len(tokens))
    ]


@pytest.mark.parametrize(
    "numbers", [[1, 2], [1, 1, 1, 2, 3], list(range(40)) + [7] * 30]
)
def test_repeat_detection_removes_template_and_keeps_duplicate_articles(numbers):
    assert extract_texts(*map(unmarked_page, numbers)) == [
        "\n".join(story(number)) for number in numbers
    ]


def test_removes_unique_ads_and_comments_outside_main_container():
    articles = [story(n) + [prose(-5, 12)] * (n % 2) for n in range(12)] + [
        ["Short", "Very short"]
    ]
    pages = [
        f"<div class=q1>{prose(n + 3000, 8)}</div><div class=q2><h1>{title}</h1></div>"
        f"<div class=q3><p>{'<p>'.join(body)}</div><div class=q4><div><p>{prose(n + 4000, 30)}</div></div>"
        for n, (title, *body) in enumerate(articles)
    ]
    assert extract_texts(*pages) == ["\n".join(blocks) for blocks in articles]


def test_article_blocks_are_removed_only_if_repeated_on_most_pages():
    quote = prose(-5, 12)
    share_prompt = "Please pass this story on to your friends and family"
    articles = [story(n) + [quote] * (n % 2) for n in range(10)]
    pages = [
        f"<article><p>{'<p>'.join(blocks)}<p>{share_prompt}</article>"
        for blocks in articles
    ]

    assert extract_texts(*pages) == ["\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><p> a \n<b>b</b>c<!-- d --></p>",
            "a bc",
        ),
        (
            "<p>&lt;&amp;amp;&#233;&#x1F600;&nbsp;&bogus;<br>next<li>one<li>two",
            "<&amp;é😀 &bogus;\nnext\none\ntwo",
        ),
        (
            "<header>h</header><nav>n</nav><div class='x cookie-bar'>c</div><p>kept<form>f</form><aside>a</aside>",
            "kept",
        ),
        (
            "<p>out</p><article><header><h1>Title</h1>by me</header>body<div id=comments><p>Nice!</div>",
            "Title\nbody",
        ),
        (
            "<main><p>in</main><section class=comments><article>First!</article></section><p>out",
            "in",
        ),
        (
            "<div class='has-sidebar'><p>see <a href=x>this</a> page</p><p><a href=y>Next</a></p></div>",
            "see this page",
        ),
        (
            "<p hidden>a</p><p style='display: none'>b</p><p class=ad>c<p>d</span></div><![x]><svg><text>e",
            "d",
        ),
        ("<nav>only a menu</nav>", ""),
    ],
)
def test_single_page_is_extracted_using_markup_rules(html, text):
    assert extract_texts(html) == [text]


def test_query_returns_full_article_text(spark, sample_dir):
    def extract_article(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("<article>(.*)</article>", html, re.S)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages = (
        create_duckdb_connection(sample_dir, "pages")
        .execute("SELECT page_id, url, html FROM pages")
        .fetchall()
    )
    expected = bag(
        (page_id, url, extract_article(html), len(extract_article(html)))
        for page_id, url, html in pages
    )
    assert (
        bag(queries.html_extraction(spark, sample_dir).drop("template_blocks"))
        == expected
    )


def test_removes_template_from_sharded_host_without_affecting_other_hosts(spark):
    pages = [(n, f"http://big.example/{n}", unmarked_page(n)) for n in range(300)]
    pages.append((300, "http://other.example/", unmarked_page(0)))
    rows = (
        extract_main_text(spark.createDataFrame(pages, PAGE_SCHEMA), shard_bytes=1)
        .orderBy("page_id")
        .collect()
    )

    assert [(row.text, row.template_blocks) for row in rows[:300]] == [
        ("\n".join(story(n)), 5) for n in range(300)
    ]
    assert "About us" in rows[300].text


def make_borderline_hosts() -> dict[str, list[str]]:
    """Build hosts whose repeated blocks, duplicates and main container cannot be inferred from a subset of pages."""

    def make_page(n: int, tag: str, extra_html: str = "") -> str:
        return f"<{tag} class=q1><p>{'<p>'.join(story(n))}</p>{extra_html}</{tag}>"

    ad = f"<div>{prose(-6, 12)}</div>"
    quote = f"<div>{prose(-7, 12)}</div>"
    nested_pages = [
        make_page(n, "div", ad * (n % 100 == 0) + quote * (n % 120 == 1))
        for n in range(600)
    ]
    return {
        "nested": nested_pages,
        "copied": nested_pages + nested_pages[:2] * 20 + [""] * 3,
        "marked": [
            make_page(n, "article", ad * (n < 182) + quote * (n % 5 > 1))
            for n in range(300)
        ],
        "columns": [
            make_page(n, "div")
            + f"<div class=q2>{prose(n + 3000, 3 if n else 30_000)}</div>"
            for n in range(200)
        ],
        "single": [make_page(0, "div")] * 120,
        "blank": [""] * 120,
    }


@pytest.mark.parametrize("shard_bytes", [1, 200_000, 1 << 30])
def test_results_are_independent_of_shard_size(spark, shard_bytes):
    pages, expected = [], {}
    for host, htmls in make_borderline_hosts().items():
        urls = [f"http://{host}.example/{n}" for n in range(len(htmls))]
        pages += zip(range(len(htmls)), urls, htmls)
        expected |= zip(
            urls, extract_host_texts(list(map(parse_blocks, htmls)), TemplateRule())
        )
    rows = extract_main_text(
        spark.createDataFrame(pages, PAGE_SCHEMA), shard_bytes=shard_bytes
    ).collect()

    assert sorted(row.url for row in rows) == sorted(expected)
    assert [
        row.url for row in rows if (row.text, row.template_blocks) != expected[row.url]
    ] == []
    assert expected["http://nested.example/0"][0] == "\n".join(story(0))
    assert expected["http://nested.example/1"][0] == "\n".join(
        [*story(1), prose(-7, 12)]
    )
    assert expected["http://marked.example/3"][0] == "\n".join(
        [*story(3), prose(-7, 12)]
    )


def test_handles_edge_cases_and_empty_input(spark):
    htmls = [*edge_case_texts(), "<div>" * 20_000 + "deep", "<p>twice", "<p>twice"]
    pages = with_clashing_columns(
        spark.createDataFrame([(None, None, html) for html in htmls], PAGE_SCHEMA)
    )
    expected_texts = [
        " ".join(re.sub("<div>|<p>", "", html or "").split()) for html in htmls
    ]

    assert bag(extract_main_text(pages)) == bag(
        (None, None, text, len(text), 0) for text in expected_texts
    )
    assert extract_main_text(pages.limit(0)).collect() == []


@pytest.mark.parametrize("pages", [1, 6])
@pytest.mark.parametrize(
    "layout",
    [
        "<div class=content-sidebar-wrap><article>{story}</article><div class=sidebar>{other}</div></div>",
        "<div class=right-sidebar><div class=q1>{story}</div><div class=widget-area>{other}</div></div>",
        "<article class='post comments-open'>{story}<ol class=comment-list><li>{other}</ol></article>",
        "<form><div class=q1>{story}</div><div class=q2>{other}</div></form>",
        "<article>{story}<form>{other}</form></article>",
        "<article>{other}</article><main>{story}</main>",
        "<article><section id=social-impact><div id=related-work>{story}</div></section></article>",
        *[
            f"{'<div>' * depth}<div class=q1>{{story}}</div><div class=q2>{{other}}</div>"
            for depth in (38, 40, 3000)
        ],
    ],
    ids=lambda layout: f"{len(layout)}",
)
def test_extracts_article_regardless_of_wrapper_elements(layout, pages):
    htmls = [
        layout.format(story=f"<p>{'<p>'.join(story(n))}</p>", other=prose(n + 5000, 9))
        for n in range(pages)
    ]

    assert extract_texts(*htmls) == ["\n".join(story(n)) for n in range(pages)]


def test_preserves_code_comments_and_rare_inline_elements_within_blocks():
    code = "<pre><code>x = 1 <span class=comment># one</span></code></pre>"
    inline = "<p>a <ruby>b<rt>c</rt></ruby> <nobr>d</nobr> <acronym>e</acronym> f"

    assert extract_texts(f"<article><h2 id=related-work>Work</h2>{code}{inline}") == [
        "Work\nx = 1 # one\na bc d e f"
    ]


@pytest.mark.parametrize(("with_advert", "pages"), [(4, 4), (5, 5), (16, 20)])
def test_removing_ad_embedded_in_most_articles_requires_repeat_detection(
    with_advert, pages
):
    ad = f"<p>{prose(-8, 12)}"
    htmls = [
        f"<article><p>{'<p>'.join(story(n))}{ad * (n < with_advert)}</article>"
        for n in range(pages)
    ]
    no_repeat_detection = TemplateRule(covered_share=2)

    assert extract_texts(*htmls) == ["\n".join(story(n)) for n in range(pages)]
    assert extract_host_texts(list(map(parse_blocks, htmls)), no_repeat_detection)[0][
        0
    ].endswith(prose(-8, 12))
