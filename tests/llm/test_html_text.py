"""Test HTML-to-text rendering. The malformed markup is synthetic."""

import html

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from basketlab.llm import queries
from basketlab.llm.html_text import extract_text, render_page
from tests.llm.corpora import LONG_TEXT, get_executed_plan

RENDERING_CASES = {
    "white space collapses": ("  a \n\t b<b> c</b>d <i> e</i> ", "a b cd e"),
    "entities": ("&lt;a&gt; &amp; &#233;&nbsp;&copy; a < b", "<a> & é\xa0© a < b"),
    "endless reference": (f"a&#{'9' * 5_000};b", "a\ufffdb"),
    "block spacing": (
        "<h1>T</h1><div>a</div><div>b</div><p>c</p>d",
        "T\n\na\nb\n\nc\n\nd",
    ),
    "line breaks": ("<br>a<br>b<br><br>c<br><p>d", "a\nb\n\nc\n\nd"),
    "implied paragraph ends": ("<p hidden>a<p>b<div>c</div>", "b\n\nc"),
    "stray paragraph end": ("a</p>b</span>c", "a\n\nbc"),
    "misnested formatting": ("<b><p>one</b> two</p>three", "one two\n\nthree"),
    "preformatted": ("a<pre>\n x  y\n\n  z\n</pre>b", "a\n\n x  y\n\n  z\n\nb"),
    "scripts and comments": (
        '<script>t="</p>"</script><style>p{}</style><!-- no -->a',
        "a",
    ),
    "odd markup": ('a<![if x]><?b?><!--><i title="1>2">c</>d<!-- e', "acd"),
    "raw text": ("<textarea><b>&lt;</TEXTAREA><xmp><i>&lt;</xmp>", "<b><\n\n<i>&lt;"),
    "text in an open head": ("<head><title>T</title><meta charset=x>a", "a"),
    "inline styles": ('a<p style="color:red; DISPLAY: none">b</p>c', "ac"),
    "visible inside hidden": (
        '<div style="visibility:hidden">a<b style="visibility:visible">b</b>c</div>',
        "b",
    ),
    "set display": (
        'a<div style="display:inline">b</div><i style="display:block">c',
        "ab\nc",
    ),
    "folded details": (
        "<details><summary>s</summary>a</details><details open>b</details>",
        "s\nb",
    ),
    "dialogs and templates": (
        "<dialog>a</dialog><template><p>b</template><dialog open>c",
        "c",
    ),
    "implied item ends": (
        "<ul><li>a<li hidden>b<li>c<br>d</ul>e",
        "* a\n* c\n  d\n\ne",
    ),
    "numbered and nested": (
        "<ol start=9><li>a<ul><li>b</ul><li>c<li value=3>d<li>e</ol>",
        "9. a\n   * b\n10. c\n3. d\n4. e",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "implied table parts": (
        "<table><td>name<td>n<tr><td>a<td>b</table>",
        "name  n\na     b",
    ),
    "right alignment": (
        "<table><tr><td>100<td>x<tr><td align=right>7<td>y",
        "100  x\n  7  y",
    ),
    "spans": (
        "<table><tr><td rowspan=2>r<td colspan=2>both<tr><td>a<td>b<tr><td>x<td>yy<td>z",
        "r  both\n   a   b\nx  yy  z",
    ),
    "cells of several lines": (
        "<table><tr><td>a<td>b<br>c<tr><td>dd<td>e",
        "a   b\n    c\ndd  e",
    ),
    "wide characters": ("<table><tr><td>日本<td>a<tr><td>b<td>c", "日本  a\nb     c"),
    "caption and stray text": ("<table><caption>c<tr>s<td>a</table>", "c\ns\na"),
    "nested table": (
        "<table><td>a<td><table><td>b<td>c</table><td>d</table>",
        "a  b  c  d",
    ),
}
STYLED_BODY = (
    '<body class=home><div id=top class="x y"><b class=x>1 </b><span><b>2 </b></span></div>'
    '<b class=y style="display:inline">3 </b><i class=X>4</i>'
)
VISIBLE_TEXT_BY_STYLESHEET = {
    ".x{display:none}": "34",
    "B, .X {color:red; DISPLAY : none}": "3",
    "b.x, .x.y.z{display:none}": "234",
    "#top b{display:none}": "34",
    "#top>b, body > span{display:none}": "234",
    "html .home > * > * b{display:none}": "134",
    "b{display:none} b{display:inline}": "1234",
    "#top .x{display:inline} div.x.y b{display:none}": "134",
    ".y{display:none !important}": "4",
    "div{visibility:hidden} span b{visibility:visible}": "234",
    "@import 'a;b'; /* b{display:none} */ p{content:'{'} i{display:none}": "123",
    "@media print, i{b{color:red;display:none}} span{display:none}": "134",
    "b:hover, b + i, [id], :not(a, b, c), i{display:none}": "123",
    "body{display:none} }} b{display:none": "1234",
}
VISIBLE_TAGS = (
    "a b br caption dd div dl h1 h2 li ol p pre span table tbody td th tr ul".split()
)


@pytest.mark.parametrize("case", RENDERING_CASES)
def test_renders_expected_text(case):
    page, expected = RENDERING_CASES[case]
    assert render_page(page)[1] == expected


@pytest.mark.parametrize("sheet", VISIBLE_TEXT_BY_STYLESHEET)
def test_css_rules_hide_matching_elements(sheet):
    visible_text = render_page(f"{STYLED_BODY}<style>{sheet}</style>")[1]
    assert "".join(visible_text.split()) == VISIBLE_TEXT_BY_STYLESHEET[sheet]


def test_only_active_css_rules_affect_layout():
    inactive_styles = "<style media=print>i{display:none}</style><template><style>b{display:none}</style>"
    page = f"<style>i{{display:block;white-space:pre}}</style><b>a</b><i>b  c</i>{inactive_styles}"
    assert render_page(page)[1] == "a\nb  c"


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from([*"{};,>*.#@()'\" b", "/*", "*/", "{display:none}"])))
def test_renderer_tolerates_malformed_css(fragments):
    assert render_page(f"<style>{''.join(fragments)}</style>kept <b><b>a")[
        1
    ].startswith("kept")


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sampled_from(["<", "<", "</"]), st.sampled_from(VISIBLE_TAGS))
    )
)
def test_arbitrary_visible_tags_render_each_word_once(tags):
    page = "".join(f"{prefix}{tag}> w{i} " for i, (prefix, tag) in enumerate(tags))
    visible_words = [
        word for word in render_page(page)[1].split() if word.startswith("w")
    ]
    assert sorted(visible_words) == sorted(f"w{i}" for i in range(len(tags)))


@pytest.mark.parametrize(
    "nesting", ["<div>", "<b>", "<ul><li>", "<table><td>", "<td rowspan=9>"]
)
def test_deep_or_wide_pages_preserve_all_text(nesting):
    assert render_page("<table>" + f"{nesting}word " * 2_000)[1].count("word") == 2_000


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from([*"<>![]-/?&#;='\" ax\0", "CDATA", "script", "td", "9" * 5_000])
    )
)
def test_renderer_tolerates_malformed_html(fragments):
    assert render_page("kept " + "".join(fragments))[1].startswith("kept")


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    long_page = f"<title> A\n&amp; B </title><p>{html.escape(LONG_TEXT)}"
    rows = [(1, None), (2, ""), (3, long_page), (4, "<p>a"), (4, "<p>a"), (None, "b")]
    pages_df = spark.createDataFrame(rows, "page_id long, html string")
    pages_df = pages_df.selectExpr("*", "0 AS text", "7 AS derived")
    rendered_df = extract_text(pages_df)
    assert [
        tuple(row) for row in rendered_df.select("page_id", "title", "text").collect()
    ] == [
        (1, None, None),
        (2, None, ""),
        (3, "A & B", LONG_TEXT),
        (4, None, "a"),
        (4, None, "a"),
        (None, None, "b"),
    ]
    assert rendered_df.first().derived == 7 and "Exchange" not in get_executed_plan(
        rendered_df
    )
    assert extract_text(pages_df.limit(0)).count() == 0
    invalid_utf8_df = spark.sql("SELECT string(X'61FF') AS html")
    assert extract_text(invalid_utf8_df).select("text").first().text == "a\ufffd"


def test_sample_pages_render_text_without_markup_or_scripts(spark, small_folder):
    for page in queries.page_texts(spark, small_folder).collect():
        assert "©" in page.text and "<p>" not in page.text and "track(" not in page.text
