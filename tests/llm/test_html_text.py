import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reeltag.llm import queries
from reeltag.llm.html_text import extract_text, render
from reeltag.llm.html_tree import parse_html
from reeltag.llm.tables import read_table
from tests.helpers import create_df, collect_sorted
from tests.llm.corpora import with_conflicting_columns

SOUP_TAGS = (
    "p b a li ul ol table tr td thead tbody tfoot caption pre h1 dd br div".split()
)


def html_to_text(source):
    return render(parse_html(source).root)


@pytest.mark.parametrize(
    "source, expected",
    [
        (
            "<h1>Title</h1><p>One <b>bo</b>ld\n word.<p>Two",
            "Title\n\nOne bold word.\n\nTwo",
        ),
        ("<div>a</div> <div><div>b </div></div>c", "a\nb\nc"),
        ("a<br>b<br><br>c</br>d</p>e", "a\nb\n\nc\nd\n\ne"),
        ("a<pre>\n  x  y\n\n z</pre>", "a\n\n  x  y\n\n z"),
        ("&lt;p&gt; &amp;amp; &#233;&nbsp;1 < 2", "<p> &amp; é\xa01 < 2"),
        (
            "<ul><li>a<br>b<ol start=9><li>c<li>d</ol><li>e</ul>",
            "* a\n  b\n  9. c\n  10. d\n* e",
        ),
        ("<ol><li></li><li value=5>a<li>b</ol>c", "5. a\n6. b\n\nc"),
        ("<dl><dt>term<dd>meaning<dt>next</dl>", "term\n  meaning\nnext"),
        ("<ol reversed><li>a<li hidden>b<li>c</ol>", "2. a\n1. c"),
        ("<ol type=a start=26><li>a<li>b<li value=0>c</ol>", "z. a\naa. b\n0. c"),
        ("<ol type=I start=1994><li>a<li value=4000>b</ol>", "MCMXCIV. a\n4000. b"),
        ("<b><p>one</b> two</p>three", "one two\n\nthree"),
        ("<font><ul><li>a</font> b<li>c</ul>", "* a b\n* c"),
        (
            "<div style='white-space: pre-wrap'>a  <b>b\n c</b></div>d  e",
            "a  b\n c\nd e",
        ),
        ("<p style=white-space:pre-line>a  b \n  c", "a b\nc"),
        ("<pre>a  <i style=white-space:normal>b \n c</i></pre>", "a  b c"),
        ("<details><summary>a</summary>b</details>", "a\nb"),
        ("<h1>a</h2>b<blockquote>c</blockquote>", "a\n\nb\n\n  c"),
    ],
)
def test_renders_blocks_and_lists(source, expected):
    assert html_to_text(source) == expected


@pytest.mark.parametrize(
    "rows, expected",
    [
        (
            "<caption>T<th>Name<th>Qty<tr><td>Apples<td>3",
            ["T", "Name    Qty", "Apples  3"],
        ),
        ("<tr><td>a<br>bbb<td>c<tr><td><td>d", ["a    c", "bbb", "     d"]),
        (
            "<tr><td colspan=2>wide one<td>c<tr><td>a<td>b<td>d",
            ["wide one  c", "a  b      d"],
        ),
        ("<tr><td rowspan=2>aa<td>b<tr><td>c", ["aa  b", "    c"]),
        ("<tr><td rowspan=0>a<td>b<tr><td>c<tr><td>d", ["a  b", "   c", "   d"]),
        ("<thead><tr><td rowspan=3>a<td>b<tbody><tr><td>c<td>d", ["a  b", "c  d"]),
        ("<tfoot><td>foot</tfoot><td>body<thead><td>head", ["head", "body", "foot"]),
        (
            "<tr><td><table><td>a<td>b</table><td>c<tr><td>d<td>e",
            ["a  b  c", "d     e"],
        ),
        ("<thead><tr hidden><td>gone<tbody><tr><td>a<td hidden>gone<td>b", ["a  b"]),
    ],
)
def test_table_cells_are_aligned(rows, expected):
    assert html_to_text(f"<table>{rows}</table>").split("\n") == expected


@pytest.mark.parametrize(
    "source",
    [
        "<!DOCTYPE html><head><title>gone</title><style>p{}</style><p>seen",
        '<script>"</p><p>gone"</SCRIPT >seen<!-- <p>gone --><noscript>gone</noscript>',
        "<p hidden>gone<b>gone<p>seen",
        '<div style="color: red; DISPLAY : none"><div>gone</div>gone</div>seen',
        "<div style='visibility:hidden'>gone<i style=visibility:visible>seen</i></div>",
        '<i style="opacity:0">gone</i><i style="opacity:0.5" title="a > hidden">seen</i>',
        "<template><p>gone</template><dialog>gone</dialog><img hidden><svg><title/></svg>seen",
        "<svg><desc>gone</desc><defs><text>gone</text></defs><text>seen</text></svg>",
        "<math><mi>se</mi><annotation>gone</annotation></math><desc>en</desc>",
        "<p style='display:none;display:block'>seen",
        "<p style='display:none !important;display:block'>gone<p>seen",
        "<p hidden style='display:block'>seen<p style='opacity:.0'>gone",
        "<a hidden><p>gone</a>seen",
        "<div hidden><b><div>gone</b>gone</div>gone</div>seen",
        "seen<!-- never closed <p>gone",
    ],
)
def test_extracts_only_visible_text(source):
    assert html_to_text(source) == "seen"


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(SOUP_TAGS)), st.randoms())
def test_malformed_html_does_not_drop_or_duplicate_text(tags, rng):
    source = "".join(
        f"<{rng.choice(['', '', '/'])}{tag}>[{n}]" for n, tag in enumerate(tags)
    )
    assert sorted(map(int, re.findall(r"\[(\d+)]", html_to_text(source)))) == list(
        range(len(tags))
    )


@pytest.mark.parametrize(
    "opening", ["<div>", "<ul><li>", "<b><p>", "<table><td>", "</i>"]
)
def test_handles_deeply_nested_html(opening):
    text = html_to_text(f"{opening}x " * 3000)
    assert text.count("x") == 3000 and len(text) < 3000 * 50


def test_handles_edge_case_pages(spark):
    rows = [(1, None), (2, ""), (None, "<html lang=fr>a"), (3, "<p>b" * 50_000)] + [
        (4, "c")
    ] * 2
    rows.append((5, '<meta http-equiv="Content-Language" content="de">&#' + "9" * 5000))
    pages = with_conflicting_columns(
        create_df(spark, rows, "page_id bigint, html string")
    )
    expected = [(1, "", None), (2, "", None), (3, "\n\n".join("b" * 50_000), None)]
    expected += [(4, "c", None), (4, "c", None), (5, "\ufffd", "de"), (None, "a", "fr")]
    assert (
        collect_sorted(extract_text(pages.withColumn("text", pages["html"])))
        == expected
    )
    assert extract_text(pages.limit(0)).collect() == []


def test_query_preserves_all_visible_characters(spark, medium_dir):
    def strip_formatting(text):
        return re.sub(r"[\s*]", "", text)

    pages = read_table(spark, medium_dir, "pages").collect()
    bodies = {
        page.page_id: re.sub("<.*?>", "", page.html.split("<body>")[1])
        for page in pages
    }
    actual = {
        row.page_id: strip_formatting(row.text)
        for row in queries.page_texts(spark, medium_dir).collect()
    }
    assert actual == {
        page_id: strip_formatting(html.unescape(body))
        for page_id, body in bodies.items()
    }
