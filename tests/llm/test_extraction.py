"""Tests for article extraction on synthetic sites and the pages table."""

from __future__ import annotations

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from pricewright.llm import queries
from pricewright.llm.extraction import article_text, extract_articles
from pricewright.llm.markup import parse_page
from tests.llm.support import collect_by_doc_id, prose
from tests.support import frame, load

MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "News", "About")
)
LAYOUTS = {
    "semantic": (
        "<header><h1>The Site</h1><nav><ul>{menu}</ul></nav></header><main><article><header><h1>{title}</h1></header>"
        "{lead}<aside>{side}</aside>{body}<form><label>Mail<input></label></form></article>"
        '<section id="comments"><article><p>{reply}</p></article></section></main><footer>{side}</footer>'
    ),
    "named": (
        '<div class="page has-sidebar"><div id="cookieBar">{side}</div><ul class="x">{menu}</ul><div class="post">'
        '<h1>{title}</h1><div class="entry-content">{lead}<div class="ad-slot">{side}</div>{body}</div></div>'
        '<div class="sidebar"><p>{side}</p></div><div class="comment-list"><p>{reply}</p></div></div>'
    ),
    "unnamed": (
        "<div><ul>{menu}</ul></div><div><div><h1>{title}</h1>{lead}{body}</div><div><h3>More</h3><p>{side}</p></div>"
        "</div><div><div><b>ann</b><p>{reply}</p></div><div><b>bo</b><p>{side}</p></div></div><div>© Site</div>"
    ),
    "sections": (
        '<div class="content-sidebar-wrap"><div class="k1"><h1>{title}</h1>{lead}</p><section>{body}</section></div>'
        '<div class="k2"><p>{side}</p></div></div><ul>{menu}</ul>'
    ),
    "table": (
        "<form><table><tr><td><ul>{menu}</ul><td><h1>{title}</h1>{lead}{body}<td><p>{side}<p>Call us."
        "<tr><td>© Site</table></form>"
    ),
}


def page(layout: str, seed: int, boilerplate: str = "") -> tuple[str, str]:
    """Return the HTML of a synthetic page and its expected article text."""
    title, lead, *paragraphs = [
        prose(seed * 20 + i, 30 if i else 5) for i in range(3 + seed % 4)
    ]
    body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs) + boilerplate
    fields = {
        "title": title,
        "lead": f"<p>{lead}",
        "side": prose(-seed, 20),
        "reply": prose(seed + 999, 70),
    }
    return LAYOUTS[layout].format(menu=MENU, body=body, **fields), " ".join(
        [title, lead, *paragraphs]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_single_page(layout):
    page_html, expected = page(layout, 1)
    assert article_text(parse_page(page_html)) == expected


def test_site_template_removes_boilerplate_without_markup_hints(any_size):
    def make_boilerplate(seed):
        return f'<p>Thank you for reading.</p><div class="k9"><h4>Readers say</h4><p>{prose(seed + 77, 15)}</p></div>'

    cases = [
        (layout, *page(layout, seed, make_boilerplate(seed)))
        for layout in LAYOUTS
        for seed in range(6)
    ]
    fields = ("title", "lead", "side", "reply")
    static_html = make_boilerplate(0).replace(prose(77, 15), "")
    cases.append(
        (
            "unnamed",
            LAYOUTS["unnamed"].format(
                menu=MENU, body=static_html, **dict.fromkeys(fields, "")
            ),
            "",
        )
    )
    copies = [
        ("copies", f"{page('unnamed', 1)[0]}<!-- {i} -->", page("unnamed", 1)[1])
        for i in range(4)
    ]
    rows = [
        (i, f"https://{host}.example/{i}", page_html)
        for i, (host, page_html, _) in enumerate(cases + copies)
    ]
    articles_df = extract_articles(
        frame(any_size, "doc_id bigint, url string, html string", rows)
    )
    assert collect_by_doc_id(articles_df, "text") == [
        article for _, _, article in cases + copies
    ]


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("<p>a&amp;lt;b &#233;&#x1F600; <i>c</i>d\n\t e<br>f", "a&lt;b é😀 cd e f"),
        (
            '<title>t</title><script>x="</p><p>no"</script><P title="a>b">1 < 2<!-- <p>no --></P>',
            "1 < 2",
        ),
        (
            "<article><p hidden>no<p>yes<button>no</button><span class=ad>no<p>no</span></article>",
            "yes",
        ),
        ("plain text", "plain text"),
        ("<nav><a href=/>Home</a></nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=range(6),
)
def test_html_parsing_matches_browser_behavior(source, text):
    assert article_text(parse_page(source)) == text


@pytest.mark.parametrize("depth", [250, 20_000])
def test_handles_boilerplate_and_end_tags_in_deeply_nested_html(depth):
    elements = '<nav>no</nav><div class="advert">no</div><p hidden>no</p><article><p>inner</p></article>'
    page_html = f"<article><h1>Title</h1>{'<div>word ' * depth}{elements}{'</div>' * depth}<p>end</article><footer>no"
    assert article_text(parse_page(page_html)).split() == [
        "Title",
        *["word"] * depth,
        "inner",
        "end",
    ]


@given(
    st.lists(
        st.sampled_from(
            [
                "<p>",
                "</p>",
                "<div",
                ">",
                "<article>",
                "</div>",
                "<h1>",
                "x",
                "&",
                '="',
                "<svg>",
            ]
        )
    )
)
def test_parser_tolerates_malformed_html(fragments):
    assert isinstance(article_text(parse_page("".join(fragments))), str)


def test_page_articles_query_matches_article_elements(spark, medium_tables):
    def extract_expected_text(page_html):
        inner_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = load(medium_tables, "pages")
    actual = (
        queries.page_articles(spark, medium_tables).select("page_id", "text").collect()
    )
    assert dict(actual) == dict(
        zip(pages.page_id, map(extract_expected_text, pages.html))
    )
