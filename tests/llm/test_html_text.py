"""Tests that HTML extraction matches browser-rendered text. The malformed markup is synthetic."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from clickloom.llm.html_text import extract_text, render_html
from tests.comparing import assert_rows
from tests.rows import table_of

LAYOUTS = {
    "white space": (" a \n <b>b</b>c<i> d </i> e&nbsp;&nbsp;f ", "a bc d e  f"),
    "entities": ("1 &lt; 2 &amp 3 < 4 &#233;&#x20AC;", "1 < 2 & 3 < 4 é€"),
    "blocks": ("<h1>T</h1><div>a</div><div>b</div><p>c</p>d", "T\n\na\nb\n\nc\n\nd"),
    "line breaks": ("a<br>b<br><br>c</br>d", "a\nb\n\nc\nd"),
    "implied end of paragraphs": (
        "<p><b>a<br><p>b<div>c</div>d</p>e",
        "a\n\nb\n\nc\nd\n\ne",
    ),
    "misnested inline": ("<b>a<p>b</b>c</p>", "a\n\nbc"),
    "lists": (
        "<ul><li>a<ol start=9><li>b<li>c<br>d</ol><li><p>e</ul>",
        "* a\n  9. b\n  10. c\n      d\n\n* e",
    ),
    "numbering": (
        "<ol reversed><li>a<li hidden>x<li>b</ol><ol><li value=5>c<li>d</ol>",
        "2. a\n1. b\n\n5. c\n6. d",
    ),
    "definitions": ("<dl><dt>a<dd>b<dt>c<dd>d</dl>", "a\n  b\nc\n  d"),
    "preformatted": ("x<pre>\n  a  b\n\n<b>c</b></pre>y", "x\n\n  a  b\n\nc\n\ny"),
    "table with implied tags": (
        "<table><td>a<td>bbb<tr><th>cccc<td>d<tr><td><td>e</table>",
        "a     bbb\ncccc  d\n      e",
    ),
    "spans": (
        "<table><tr><td rowspan=2>a<td colspan=2>wide cell<td>z<tr><td>b<td>c<td>y</table>",
        "a  wide cell  z\n   b  c       y",
    ),
    "wide characters": (
        "<table><tr><td>漢字<td>a<tr><td>x<td>b</table>",
        "漢字  a\nx     b",
    ),
    "nested table": (
        "<table><td><table><tr><td>a<tr><td>bb</table><td>c</table>",
        "a   c\nbb",
    ),
    "parts of a table": (
        "<table><caption>c</caption><tfoot><td>f</tfoot><tr><td>b</tr>stray</table>",
        "c\nstray\nb\nf",
    ),
    "cells outside a table": ("<td>a<tr>b", "ab"),
    "scripts and comments": (
        'a<script>"</p><!--"</script><style>p{}</style><!-- <p>x -->b<!-- open',
        "ab",
    ),
    "quoted bracket": ("<a title='>' href=\"x>y\">a</a>", "a"),
    "hidden": (
        "<p hidden>x<p>a<span style='color:red; DISPLAY : none !important'>x</span><template><p>x</template>",
        "a",
    ),
    "visibility": (
        "<div style=visibility:hidden>x<b style='visibility: visible'>a</b></div><i aria-hidden>b</i>",
        "a\nb",
    ),
    "folded": (
        "<details><summary>a</summary>x<p>x</details><details open>b</details><dialog>x</dialog>",
        "a\nb",
    ),
    "vector image": ("<svg><defs/><title>x</title><text>a</text></svg>", "a"),
}
MARKUP = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div b ul li table tr td caption pre br h1 a dd".split()
]


@pytest.mark.parametrize("case", LAYOUTS)
def test_layout(case):
    html, text = LAYOUTS[case]
    assert render_html(html) == (None, text)


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from([*MARKUP, *" \n", *["w"] * 8]), max_size=60))
def test_arbitrary_tag_order_does_not_drop_or_duplicate_text(parts):
    assert render_html("".join(parts))[1].count("w") == parts.count("w")


@pytest.mark.parametrize(
    "unit",
    ["<div>w", "<ul><li>w", "<table><td>w", "<b>w</i>", "w<pre>", "<p>w &#" + "9" * 99],
)
def test_deeply_nested_and_long_pages_are_not_truncated(unit):
    assert render_html(unit * 10_000)[1].count("w") == 10_000


def test_extract_text_preserves_other_columns_for_edge_case_rows(spark):
    schema = "page_id long, text int, html string"
    page = (1, 0, "<head><title> A &amp;\nB </title></head><p>é")
    result_df = extract_text(
        table_of(spark, schema, page, page, (None, 0, None), (2, None, ""))
    )
    assert_rows(
        result_df, (1, "A & B", "é"), (1, "A & B", "é"), (None, None, ""), (2, None, "")
    )
    assert_rows(extract_text(table_of(spark, schema)))
