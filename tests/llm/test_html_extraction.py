"""Tests for HTML text extraction. All pages, hosts and reader comments are synthetic."""

import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import assert_same, rows
from tests.llm import corpora
from tests.llm.corpora import CONFLICTING_COLUMNS, with_conflicting_columns
from tillbook.llm.html_extraction import extract_text, page_texts, select_content_paths
from tillbook.llm.html_page import Page


def words(seed, count=40):
    return " ".join(corpora.prose(seed, count).split())


A, B, LONG = words(1), words(2), words(3, 400)
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>About us</a></ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{A}<p>{B}</p>"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1>{MENU}</header><main><article>{ARTICLE_HTML}</article></main>"
    f"<aside>{LONG}</aside><footer>{LONG}</footer>",
    "named divs": f"<div id=page><div class=topNav>{MENU}</div><div class='post-7 post'>{ARTICLE_HTML}"
    f"</div><div id=comments><article><p>{LONG}</article></div><div class=sidebar>{LONG}</div>",
    "bare divs": f"<div>{MENU}</div><div>{ARTICLE_HTML}</div><div>Copyright by nobody</div>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td colspan=2>Small print</table>",
    "headline apart": f"<div class=x><h1>Title</h1><div class=content><p>{A}</p>{B}</div></div>",
    "sections": f"<article><header><h1>Title</h1><p>By someone</header><section>{A}</section>"
    f"<section><div>{B}</div></section><footer>Tags</footer></article>",
    "furniture inside": f"<article><h1>Title</h1><div class=ad-slot>Buy</div><p>{A}</p>{MENU}"
    f"<form><label>Mail</label><button>Go</button></form><p hidden>x<p>{B}<span class=ad>Buy</span>"
    f"<div class=cookie-notice>Accept</div><section class=comments>{LONG}</section></article>",
    "wrapped in a form": f"<form><div class=menu>{LONG}</div><div>{ARTICLE_HTML}</div></form>",
    "misleading names": f"<div class='layout has-sidebar'><div class=tag-menu>{ARTICLE_HTML}</div></div>",
    "wrapper named for its sidebar": f"<div class=content-sidebar-wrap><main>{ARTICLE_HTML}</main></div>"
    "<div>Small print</div>",
    "no container": f"<nav>{MENU}</nav>{ARTICLE_HTML}<footer>End</footer>",
    "unclosed": f"<DIV CLASS=story><H1>Title</H1><P><B>{A}<BR>{B}",
}


def extract_top_container_text(markup):
    page = Page(markup)
    return page.text_at(page.containers[0].path) if page.containers else ""


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_single_page(layout):
    markup = f"<!DOCTYPE html><html><head><title>Title | Site</title></head><body>{LAYOUTS[layout]}"
    assert extract_top_container_text(markup) == f"Title {A} {B}"


@pytest.mark.parametrize(
    ("markup", "text"),
    [
        (
            "<p>a&amp;lt;b &#233;&#x1F642; &eacute &bogus; 1 < 2</p>",
            "a&lt;b é🙂 é &bogus; 1 < 2",
        ),
        ("<p> in<b>li</b>ne\n\t x&nbsp;y</p><p></p><li>z", "inline x y z"),
        (
            "<p title='a > b'>x<!-- <p>y --><script>'</p>'</script><style>p{}</style>z",
            "xz",
        ),
        (
            "<p>see <a href=/x>this link</a><p><a href=/y>and this</a>",
            "see this link and this",
        ),
        (
            "<p>a<svg><title>icon</title><path/></svg>b<script src=x />c<script>never closed",
            "abc",
        ),
        ("<p>cut off in a <a href='x", "cut off in a"),
        ("plain text", "plain text"),
        (f"<nav>{MENU}</nav><footer><div>Small print</div></footer>", ""),
    ],
)
def test_decodes_entities_and_normalizes_whitespace(markup, text):
    assert extract_top_container_text(markup) == text


TAGS = "p div li td tr a b article header h1 button nav body table span".split()
HTML_FRAGMENTS = [
    "x",
    "<",
    "&",
    "<b hidden>",
    *(f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")),
]


@settings(max_examples=500, deadline=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=40))
def test_malformed_html_does_not_crash_or_duplicate_text(parts):
    assert extract_top_container_text("".join(parts)).count("x") <= parts.count("x")


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_top_container_text("<article>" + "<div>x" * 20_000) == " ".join(
        "x" * 20_000
    )
    assert extract_top_container_text("<div>" + "<p><b>x" * 50_000) == " ".join(
        "x" * 50_000
    )


@pytest.mark.parametrize("corpus", ["sample_corpus", "empty_corpus"])
def test_extracted_text_matches_article_element(spark, request, like_a_cluster, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    expected = []
    columns = (
        corpora.column(corpus_dir, "pages", name) for name in ("page_id", "url", "html")
    )
    for page_id, url, markup in zip(*columns):
        article = re.sub(
            "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", markup)[1]
        )
        text = " ".join(html.unescape(article).split())
        expected.append((page_id, url, text, len(text)))
    assert_same(page_texts(spark, corpus_dir), expected)


def make_non_semantic_page(article, boilerplate):
    return f"<div class='k1 item-{len(article)}'><p>{article}</div><div class=zz><p>{boilerplate}</div>"


def test_host_content_path_overrides_page_heuristic(spark, tmp_path):
    typical_pages = [
        (f"http://a.test/{n}", make_non_semantic_page(words(n), words(-n, 5)))
        for n in range(1, 6)
    ]
    misleading = make_non_semantic_page("Short news", LONG)
    edge_cases = [("https://me@A.test:80/x", misleading)] * 9 + [
        (None, misleading),
        ("x", misleading),
    ]
    edge_cases += [
        ("http://a.test/other", f"<main>{A}</main>"),
        ("http://a.test/", None),
    ]
    actual = sorted(
        rows(
            page_texts(spark, corpora.write_pages(tmp_path, typical_pages + edge_cases))
        )
    )
    expected = [*map(words, range(1, 6)), *["Short news"] * 9, LONG, LONG, A, ""]
    assert [text for _, _, text, _ in actual] == expected


def test_long_repeated_boilerplate_is_not_selected_as_content(spark):
    pages = [
        (f"http://a.test/{n}", make_non_semantic_page(words(n), LONG))
        for n in range(30)
    ]
    paths_df = select_content_paths(
        spark.createDataFrame(pages, "url string, html string")
    )
    assert rows(paths_df) == [("a.test", [{"share": 1, "path": "page>div.item-0.k0"}])]


def test_handles_mixed_host_layouts_with_overlapping_paths(spark, tmp_path):
    layouts = ["<p>{}"] * 9 + ["<div>{}</div><div>Small print</div>"] * 7
    layouts += ["<div>Welcome</div><section>{}</section>"] * 6
    layouts += ["<div>Welcome</div><div class=k><div class=q><h1>{}</h1></div></div>"]
    pages = [
        ("http://a.test", layout.format(words(n))) for n, layout in enumerate(layouts)
    ]
    actual = sorted(rows(page_texts(spark, corpora.write_pages(tmp_path, pages))))
    assert [text for _, _, text, _ in actual] == list(map(words, range(len(layouts))))


def test_preserves_extra_columns(spark):
    pages_df = spark.createDataFrame(
        [("http://a.test", "<p>x", "old")] * 2, ["url", "html", "text"]
    )
    expected = [
        ("http://a.test", "<p>x", "x", *["mine"] * len(CONFLICTING_COLUMNS))
    ] * 2
    assert_same(extract_text(with_conflicting_columns(pages_df)), expected)
