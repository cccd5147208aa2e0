"""All test pages are synthetic, and several are intentionally malformed."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ledgerloom.functions import markup
from ledgerloom.functions.markup import find_body, find_links
from ledgerloom.plans.policy.corpus import LAYOUTS


@pytest.mark.parametrize(
    "html, container, text",
    [
        (
            '<div id="article">b</div><div class="x col-xs-12 y col-sm-8">a</div>',
            "column",
            "a",
        ),
        ('<div class="col-sm-8 col-xs-12">a</div>b', "page", "a b"),
        (
            "<div class='release-info'>a</div><DIV ID=article>b</DIV><div id=article>c</div>",
            "article",
            "b",
        ),
        ('<div id="Article">a</div><p id="article">b</p>', "page", "a b"),
        (
            '<div class="release-info-bar">a</div><div class="wide\nrelease-info">b</div>',
            "release_info",
            "b",
        ),
        ("<div id=article>a<div>b</div>c</div>d", "article", "a b c"),
        ("<div id=article><p>a<p>b</span></br>c</div>d", "article", "a b c"),
        ("<section><div id=article>a</section>b", "article", "a"),
        (
            "<div id=article>a<!-- </div> -->b<script>'</div><p>x'</script>c<style>p {}</style>",
            "article",
            "a b c",
        ),
        ("<script>'<div id=article>x</div>'</script><title>T</title>", "page", "T"),
        (
            "<div id=article>&nbsp;a  &amp;\nb < c&#8217;&eacute; </div>",
            "article",
            "a  &\nb < c’é",
        ),
        ("<div id=article></div>a", "article", ""),
        ("<!DOCTYPE html><?xml x?><![odd]>a<![CDATA[x]]>", "page", "a"),
        ("<div id=article>cut off in R&D", "article", "cut off in R&D"),
        ('<div id=article>cut off<p class="x', "article", "cut off"),
        ("<div id=article>cut off<!-- in a comment", "article", "cut off"),
        ("<div class id>", "page", ""),
    ],
)
def test_find_body_returns_container_and_text(html, container, text):
    assert find_body(html, LAYOUTS) == {"container": container, "text": text}


def test_find_links_handles_anchor_syntax_variants():
    html = """
        <A HREF=/a>One</A> <a title="x > y" data-href="/no" href='/b?x=1&amp;y=2'> Press <i>Release</i> </a>
        <a name="top">none</a> <!-- <a href="/no">hidden</a> --> <script>"<a href='/no'>code</a>"</script>
        <li><a href="/c">unclosed</li> after"""
    actual = [(link["href"], link["text"]) for link in find_links(html)]
    assert actual == [("/a", "One"), ("/b?x=1&y=2", "PressRelease"), ("/c", "unclosed")]


def test_find_links_skips_text_extraction_for_unmatched_anchors(monkeypatch):
    calls = []
    monkeypatch.setattr(
        markup._Page, "text_of", lambda page, element: calls.append(element) or []
    )
    assert find_links(
        '<a href="/other">unclosed' * 5000 + '<a href="/wanted/1">', "/wanted"
    ) == [{"href": "/wanted/1", "text": ""}]
    assert len(calls) == 1


def test_deep_nesting_does_not_exceed_recursion_limit():
    assert (
        find_body(
            "<div id=article>" + "<b>" * 20_000 + "x" + "</i>" * 20_000 + "</div>y",
            LAYOUTS,
        )["text"]
        == "x"
    )


FRAGMENTS = [
    "<",
    ">",
    "</",
    "<div",
    " id=article",
    "<a href=",
    "<!",
    "[",
    "--",
    "&#",
    "9" * 5000,
    "x",
    '"',
    "<script>",
]


@settings(database=None, deadline=None, derandomize=True, max_examples=400)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join))
def test_malformed_html_does_not_raise(html):
    find_links(html)
    assert find_body(html, LAYOUTS)["text"] is not None
