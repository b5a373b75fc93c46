"""Tests for main text extraction on synthetic sites with known article text."""

import time

import pytest

from basketbook.llm.page_outline import parse_outline
from basketbook.llm.style_tree import extract_main_text
from tests.llm.support import LARGE_SCALE_SETTINGS, generate_text, with_extra_columns
from tests.support import assert_same_rows, collect_rows, settings

PAGE_SCHEMA = "page_id long, url string, html string"

# No semantic markup: boilerplate can only be detected by comparing pages from the same site.
NON_SEMANTIC_HTML = """<body><div class="q">Welcome to the finest site around, since 1999</div>
    <div class="w"><h2>{title}</h2><p>{body}</p><div class="x">Printed on page {number}</div></div>
    <div class="z"><p>{terms}</p><div class="y">{changing}</div></div>"""
TABLE_LAYOUT_HTML = (
    "<table><tr><td>{terms}<td>{title}<br>{body}<tr><td>Imprint and so on</table>"
)
# Generated class names, one containing "ad". Only the title distinguishes the article from replies.
GENERATED_HTML = """<form><div class="c1">{changing}</div><div class="c2 x4ad7 post-{number}000">
    <div class="k"><h1>{title}</h1></div><p>{body}</div><div class="c3"><p>{changing}</div>"""
# The boilerplate varies between pages, so only the markup identifies the article.
SEMANTIC_HTML = """<!DOCTYPE html><title>{changing}</title><script>a = "</p>{changing}"</script>
    <header>{changing}</header><ul><li><a href=/a>{changing}</a><li><a href='/b>'>more</a></ul>
    <div class="has-sidebar"><article><header><h1><a>{title}</a></h1></header><p><b>{body}<br>
    <div class="ad-slot">{changing}</div><button>Share</button><p hidden>{changing}</p>
    <section id="userComments"><article><p>{changing}</p></article></section></article>
    <aside>{changing}</aside><div>{changing}</div></div><form>{changing}</form><footer>{changing}"""


def site(host, template, article_ids):
    for page_number, article_id in enumerate(article_ids):
        title = generate_text(f"title {article_id}", 5)
        body = generate_text(article_id, 30 + 9 * article_id)
        boilerplate = {
            "terms": generate_text(host, 70),
            "changing": generate_text(f"{host} {page_number}", 4),
        }
        html = template.format(
            title=title, body=body, number=page_number, **boilerplate
        )
        yield f"https://{host}/{page_number}", html, f"{title}\n{body}"


def test_extracts_only_article_text(spark):
    long_text = generate_text("long", 100_000)
    cases = [
        *site("unmarked.example", NON_SEMANTIC_HTML, [*range(8), *[3] * 5]),
        *site("tables.example", TABLE_LAYOUT_HTML, range(6)),
        *site("generated.example", GENERATED_HTML, range(4)),
        *site("marked.example", SEMANTIC_HTML, range(6)),
        *site("single.example", SEMANTIC_HTML, [1]),
        *site("mirror.example", SEMANTIC_HTML, [2] * 30),
        (None, None, ""),
        (None, None, ""),
        ("empty.example", "<nav>Home</nav><article></article>", ""),
        ("plain.example", " a &amp;\n&#x1F600;&nbsp;b < c<i>d</i>", "a & 😀 b < cd"),
        ("deep.example", "<div>" * 20_000 + long_text, long_text),
    ]
    rows = [(i // 2 or None, url, html) for i, (url, html, _) in enumerate(cases)]
    pages_df = with_extra_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA), "layout", "own"
    )
    with settings(spark, LARGE_SCALE_SETTINGS):
        actual = collect_rows(extract_main_text(pages_df))
    expected = [
        (*row[:2], "layout", "own", text) for row, (*_, text) in zip(rows, cases)
    ]
    assert_same_rows(actual, expected)


def test_extracts_article_from_single_page_using_markup_only(spark):
    layouts = [
        "<article><h1>{title}</h1><p>{body}<section><article>{other}</article></section></article>",
        "<main><article>{other}</article><article><h1>{title}</h1><p>{body}</article></main>",
        "<article><h2>{title}</h2><p>{body}</article><article>{other}</article>",
        "<div><h1>{title}</h1><p>{body}</div><section><article>{other}</article></section>",
        "<article><h1>{title}</h1><article><p>{body}</article></article><div>{other}</div>",
        "<div class='page has-sidebar'><article class='tag-social'><h2>{title}</h2><p>{body}",
        "<header><h1>{other}</h1></header><div class=with-sidebar><h2>{title}</h2><p>{body}",
        "<header><h1>{other}</h1></header><div><h1>{title}</h1><p>{body}</div><div>{other}</div>",
        "<article><h2 id=social-history class=section-header>{title}</h2><p>{body}</article>",
        "<article><h1>{title}</h1><p>{body}<div aria-label='Advertisement'>{other}</div></article>",
        "<article aria-label='Share prices'><h2>{title}</h2>{body}<p itemprop=comment>{other}",
    ]
    title = generate_text("title", 4)
    body = generate_text("body", 80)
    html_pages = [
        layout.format(title=title, body=body, other=generate_text("other", 20))
        for layout in layouts
    ]
    rows = [
        (page_id, f"site{page_id}.example", html)
        for page_id, html in enumerate(html_pages)
    ]
    result_df = extract_main_text(spark.createDataFrame(rows, PAGE_SCHEMA))
    assert_same_rows(
        collect_rows(result_df), [(*row[:2], f"{title}\n{body}") for row in rows]
    )


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], PAGE_SCHEMA)).isEmpty()


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a<p>b</div></span>c<P>d", ["a", "b", "c", "d"]),
        ("<b><p>a</b>b</p>", ["ab"]),
        ("a<!-- <p>x -->b<style>p>a{}</STYLE >c<!-- open", ["abc"]),
        ('<p title="a>b" lang=it\'s>c</p>&lt;p&gt;', ["c", "<p>"]),
        ("<svg/>a<svg><text>x</text></svg><select><option>x</select>b", ["ab"]),
    ],
)
def test_parses_malformed_html(html, blocks):
    assert [text for _, text, _ in parse_outline(html)["blocks"]] == blocks


def test_character_references_may_have_any_number_of_digits():
    # The references are intentionally overlong.
    zeros, nines = "0" * 9_000, "9" * 9_000
    ((_, text, _),) = parse_outline(f"&#{zeros}65;&#{nines};&#x{nines};&#{zeros}b")[
        "blocks"
    ]
    assert text == "A\ufffd\ufffd\ufffdb"


@pytest.mark.parametrize(
    "piece", ["<a ", "<!--", "<script ", '<p a="', "</b>", "<b>", "<nav><div>", "<"]
)
def test_parses_pathological_html_in_linear_time(piece):
    start_time = time.process_time()
    parse_outline(piece * 50_000)
    assert time.process_time() - start_time < 5
