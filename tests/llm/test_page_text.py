"""Layout of rendered pages; all pages here are made up."""

from __future__ import annotations

import re
from html.parser import HTMLParser

import pytest

from pricelens.llm.page_text import extract_text, render


@pytest.mark.parametrize(("html", "text"), [
    ("<p>One<p>two <b>bold</b>,\n three<br>four", "One\n\ntwo bold, three\nfour"),
    ("<head><title>t</title></head><body>a<script>'</p>'</script><div hidden>x<p>y</div><div style='display: none'>z</div>b", "ab"),
    ("<ul><li>a<li>b<ol><li>c<li>d</ol></ul>e", "- a\n- b\n  1. c\n  2. d\n\ne"),
    ("<table><tr><th>Name<th>No<tr><td>Anna Maria<td>7<tr><td>B<td>10</table>", "Name        No\nAnna Maria  7\nB           10"),
    ("<table><tr><td rowspan=2>x<td>1<tr><td>2</table>", "x  1\n   2"),
    ("<pre>a  b\n c</pre>", "a  b\n c"),
    ("1 &lt; 2 &amp; 3 < 4<!-- gone --> <div>x</div><div>y", "1 < 2 & 3 < 4\nx\ny"),
    ("</p></table></td><td>stray<li>item", "stray\n- item"),
    ("<a href='unclosed", ""),
    ("<head><title>t</title><p>Text", "Text"),
    ("<head><meta charset=utf-8>\n<noscript><p>no</p></noscript><style>p {}</style> Text<p>more", "Text\n\nmore"),
    ("<a title=it's>shown</a><p>rest", "shown\n\nrest"),
    ('<img alt="x"">rest <b title = "a > b" class=\'>\'>bold</b>', "rest bold"),
    ('<p title=a"hidden">shown<p title="x"hidden>not', "shown"),
])
def test_layout(html, text):
    assert render(html) == text


class _Words(HTMLParser):
    """All text outside unshown elements, without any layout."""

    def __init__(self) -> None:
        super().__init__()
        self.depth, self.found = 0, []

    def handle_starttag(self, tag, attrs):
        self.depth += tag in ("head", "script", "style", "noscript", "template")
        self.found.append(" ")

    def handle_endtag(self, tag):
        self.depth -= tag in ("head", "script", "style", "noscript", "template")
        self.found.append(" ")

    def handle_data(self, data):
        if not self.depth:
            self.found.append(data)


def test_no_visible_letter_is_lost(spark, data_root):
    pages = spark.read.parquet(f"{data_root}/sf0.01/pages.parquet")
    for row in extract_text(pages).join(pages.select("page_id", "html"), "page_id").collect():
        parser = _Words()
        parser.feed(row.html or "")
        parser.close()
        bare = re.sub(r"(?m)^\s*(-|\d+\.) ", "", row.text)
        assert sorted(re.sub(r"\s|-|\d|\.", "", bare)) == sorted(re.sub(r"\s|-|\d|\.", "", "".join(parser.found)))


def test_odd_pages(spark):
    frame = spark.createDataFrame([(1, None, "x"), (1, "", "x"), (None, "<p>a", "x"), (2, "<div>" * 50_000 + "deep", "x"), (3, "<" * 100_000, "x")], "page_id long, html string, text string")
    assert [r.text for r in extract_text(frame).collect()] == ["", "", "a", "deep", "<" * 100_000]
    assert extract_text(frame.limit(0)).count() == 0


def test_visible_parts_of_hidden_elements_are_kept():
    hidden = '<div style="visibility:hidden">a<b style="visibility: visible">b</b><p>c</p></div><p>d</p>'
    assert render(hidden) == "b\n\nd"
    assert render('<div style="display:none">a<b style="visibility:visible">b</b></div>c') == "c"
    assert render("<details><summary>more</summary>closed<p>closed</p></details><details open><summary>s</summary>open</details>") == "more\ns\nopen"
    assert render("<dialog>closed</dialog><dialog open>shown</dialog>") == "shown"
    assert render('<div style="visibility:hidden"><details><summary>no</summary></details></div>x') == "x"


def test_long_cells_stay_in_their_columns():
    long = " ".join(f"word{k}" for k in range(20))
    lines = render(f"<table><tr><td>{long}<td>right<tr><td>short<td>also right</table>").split("\n")
    assert lines[0].index("right") == lines[-1].index("also right") and lines[0].startswith("word0 word1")
    assert " ".join(" ".join(lines[:-1]).replace("right", "").split()) == long
    assert render(f"<table><tr><td>a<td>{long}</table>") == f"a  {long}"
    address = "https://example.org/" + "x" * 100
    lines = render(f"<table><tr><td>{address} y<td>1<tr><td>b<td>2</table>").split("\n")
    assert lines[0] == f"{address}  1" and lines[1] == "y" and lines[2].index("2") == len(address) + 2
