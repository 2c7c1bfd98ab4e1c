"""Text extraction removes site templates and preserves article content. All pages are synthetic."""

import html
import re

import pytest
from pyspark.sql.functions import col

from reviewlens.llm import jobs
from reviewlens.llm.html_tree import Page
from reviewlens.llm.site_templates import (
    extract_main_text,
    find_templates,
    extract_host,
)
from tests.llm.corpus import SCHEMAS, read_table_rows
from tests.support import FORCE_SHUFFLE_CONF, assert_same_rows, create_df, settings

ARTICLE_HTML = "<h1>Title</h1><p>The story itself, which is told at some length.</p>"
STORY_TEXT = "Title The story itself, which is told at some length."


@pytest.mark.parametrize(
    ("source", "text"),
    [
        (
            "<p>a &amp; b&#33; &eacute;&#x1F60D; &lt;p&gt; &amp;lt; &nosuch;",
            "a & b! é😍 <p> &lt; &nosuch;",
        ),
        (
            "<P>un<b>bro</b>ken\n\t word<BR>next<p>block<ul><li>1<li>2</ul>end",
            "unbroken word next block 1 2 end",
        ),
        (
            "<title>t</title><style>p{}</style><script>if (a<b) x='</p>'</script>a<!-- <p>no -->b",
            "ab",
        ),
        (
            "<p title='a>b'>1 < 2 > 0</p></div></p>after<p class=\"cut",
            "1 < 2 > 0 after",
        ),
        ("<table><tr><td class=menu>m<td>cell<tr><td>row</table>", "cell row"),
        (
            "<p hidden>a</p><p style='display: none'>b</p><p class='shadow read'>c</p><script>open",
            "c",
        ),
        ("<nav>Menu</nav><article></article><div>Small print</div>", ""),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", "A\N{REPLACEMENT CHARACTER}"),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_parses_html_leniently(source, text):
    assert Page(source).main_text() == text


@pytest.mark.parametrize(
    "source",
    [
        f"<header><h1>Site</h1></header><article>{ARTICLE_HTML}<footer>Tags</footer></article><div>Sale</div>",
        f"<main><article>{ARTICLE_HTML}<section id=comments><article>First!</article></section></article></main>",
        f"<aside><article>Teaser</article></aside><article>Other</article><article>{ARTICLE_HTML}</article>",
        f"<body class=nav-open><div class='has-sidebar'>{ARTICLE_HTML}<div class=ad-slot>Buy</div></div>",
        f"<form><div><a href=/>Home</a> | <a href=/b>About us</a></div>{ARTICLE_HTML}<button>Send</button></form>",
        f"<div class=x1><div class=x2>{ARTICLE_HTML}</div><div class=x3><p>I disagree.</p></div></div>",
        "<article>"
        + ARTICLE_HTML.replace("<h1>", "<header><h1>").replace(
            "</h1>", "</h1></header>"
        )
        + "</article>",
    ],
    ids=range(7),
)
def test_removes_single_page_boilerplate_by_markup_and_position(source):
    assert Page(source).main_text() == STORY_TEXT


def test_removes_unmarked_subtrees_repeated_within_host(spark):
    def make_page(page_number, body):
        offer_html = f"<div>Offer {page_number % 3}</div>"
        return f"<div class=p{page_number}>Our <b>shop</b></div>{offer_html}<div>{body}<p>Follow us</p></div>"

    bodies = [
        f"<p>Story <b>of</b> {n}</p>" + "<p>A popular quote</p>" * (n < 8)
        for n in range(20)
    ]
    bodies += ["<div>A much copied story</div>"] * 40
    rows = [
        (n, f"https://Shop.example.org:8080/{n}", make_page(n % 20 * (n < 20), body))
        for n, body in enumerate(bodies)
    ]
    rows += [
        (60, "https://other.example.org/", make_page(0, "Alone")),
        (61, None, make_page(0, "Alone")),
    ]
    pages = create_df(spark, rows, SCHEMAS["pages"]).repartition(3)
    with settings(spark, FORCE_SHUFFLE_CONF):
        actual = [
            row.text
            for row in sorted(extract_main_text(pages, find_templates(pages)).collect())
        ]
    assert actual[:60] == [
        " ".join(re.sub("<.*?>", " ", body).split()) for body in bodies
    ]
    assert actual[60:] == ["Our shop Offer 0 Alone Follow us"] * 2


def test_removes_rotating_boilerplate_on_small_fraction_of_host_pages(spark):
    rows, expected = [], []
    for n in range(204):
        # Each offer and quote appears on five pages, except the last pair: four pages is below the template threshold.
        offer = f"Offer {n // 5}"
        story = f"Story {n}"
        quote = f"Quote {n // 5}"
        source = f"<div><h1>{story}</h1><div>{offer}</div><p>{quote}</p><div>Our shop</div></div>"
        rows.append((n % 3 or None, "https://example.org/", source))
        expected.append(
            (
                *rows[-1][:2],
                f"{story} {quote}" if n < 200 else f"{story} {offer} {quote}",
            )
        )
    rows += [
        (7, "https://other.example.org/", rows[0][2]),
        (8, rows[0][1], f"<article>{rows[0][2]}</article>"),
    ]
    expected += [
        (*row[:2], "Story 0 Offer 0 Quote 0" + suffix)
        for row, suffix in zip(rows[-2:], [" Our shop", ""])
    ]
    pages = create_df(spark, rows, SCHEMAS["pages"]).repartition(3)
    with settings(spark, FORCE_SHUFFLE_CONF):
        assert_same_rows(extract_main_text(pages, find_templates(pages)), expected)


def test_extract_host_handles_edge_case_urls(spark):
    urls = [
        "HTTP://u:p@A.example.org:80/x@y",
        "//example.org?q",
        "http://[::1]:80/",
        "example.org/x",
        "",
        None,
    ]
    hosts = (
        create_df(spark, zip(urls), "url string")
        .select(extract_host(col("url")))
        .collect()
    )
    assert [host for (host,) in hosts] == [
        "a.example.org",
        "example.org",
        "[::1]",
        None,
        None,
        None,
    ]


def test_page_texts_job_returns_full_articles(spark, medium_dir):
    expected = []
    for page_id, url, source in read_table_rows(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<.*?>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, medium_dir), expected)


def test_page_texts_job_returns_text_for_every_edge_case_row(spark, odd_corpus):
    pages = read_table_rows(odd_corpus, "pages")
    expected = [
        (page_id, url, Page(source or "").main_text()) for page_id, url, source in pages
    ]
    assert (None, "https://example.org/None", "Body & soul") in expected
    assert_same_rows(
        jobs.page_texts(spark, odd_corpus), [(*row, len(row[2])) for row in expected]
    )
