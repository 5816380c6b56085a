import time

import pytest

from feedforge.llm.page_text import render, render_pages


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain &amp; simple", "plain & simple"),
        ("<p>One<p>Two <b>bold</b>text<br>next", "One\n\nTwo boldtext\nnext"),
        ("<div>a</div><div>b</div>c", "a\nb\nc"),
        ("<head><title>no</title></head><body>yes<script>var t='</p>';</script><!-- no --><style>p{}</style>!", "yes!"),
        ("a<span hidden>b</span><i style='color:red; display: none'>c<b>d</b></i>e", "ae"),
        ("<div class='nav hidden lg:block'>a</div><a title=\"the hidden cost\">b</a><b aria-hidden=true>c</b><i data-style='display:none'>d</i>", "a\nbcd"),
        ("a<b class=x hidden>b</b><b HIDDEN=''>c</b><b style=display:none>d</b><b title='>' style = \"Visibility : hidden\">e</b>f", "af"),
        ("<b style='display:none; display:inline'>a</b><b style='display:none !important; display:inline'>b</b>", "a"),
        ("<head><title>T</title><p>Hello", "Hello"),
        ("<html><head>\n<meta charset=utf-8><template><p>no</p></template>\n<style>p{}</style>\nHello <b>you</b>", "Hello you"),
        ("<ul><li>a<li>b<ol><li>x</li><li>y</ol></ul>end", "- a\n- b\n  1. x\n  2. y\n\nend"),
        ("<table><tr><th>Name<th>No<tr><td>long name<td>1<tr><td>x<td>22</table>", "Name       No\nlong name  1\nx          22"),
        ("<table><tr><td><table><tr><td>in</table><td>out</table>", "in  out"),
        ("<pre>a  b\n  c</pre>", "a  b\n  c"),
        ("</td></p>1 < 2 <b", "1 < 2"),
        ("<textarea><b>kept</b></textarea>", "<b>kept</b>"),
        ("<td>loose</td> cell", "loose cell"),
        ("<ul><li><p>one</p><p>two</p></li><li></li><li><div>three</div></ul>", "- one\n\ntwo\n\n-\n- three"),
        ("<ol><li><ul><li>in</ul></ol>", "1.\n  - in"),
        ("<table><tr><td colspan=2>wide<td>c<tr><td>a<td rowspan='2'>b<td>c<tr><td>a2<td>c2</table>", "wide   c\na   b  c\na2     c2"),
        ("<table><tr><td colspan=2>a long heading<tr><td>1<td>2</table>", "a long heading\n1  2"),
        ("<svg><title>no</title><defs>no</defs><text>label</text></svg>", "label"),
        ("a<div style='visibility:hidden'>b<b style='visibility: visible'>c</b>d</div>e", "a\nc\ne"),
    ],
)
def test_layout(html, text):
    assert render(html) == text


def test_deep_and_broken_pages_end_soon():
    start = time.time()
    for html in ("<div>" * 50_000 + "x", "<p a='" * 20_000, "<" * 100_000, "<b>" * 20_000 + "</i>" * 20_000, "<!--" * 20_000, "<table><tr><td>" * 3_000 + "x"):
        render(html)
    assert time.time() - start < 20


def test_pages_of_a_table(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.001/pages.parquet")
    rows = render_pages(spark, pages).collect()
    assert len(rows) == pages.count()
    assert all("<p>" not in r.text and "track(" not in r.text for r in rows)
    assert not render_pages(spark, pages.limit(0)).collect()
