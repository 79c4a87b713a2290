"""Tests for separating article text from boilerplate on pages not seen in training."""

from itertools import product
from random import Random

import pytest

from floorboard.llm.dom import parse
from floorboard.llm.layouts import generate_synthetic_page
from floorboard.llm.main_text import (
    extract_main_text,
    fit_extractor,
    select_content_nodes,
    extract_main_text_batch,
)
from tests.comparing import assert_same_rows
from tests.llm.prose import generate_text

PAGES_SCHEMA = "page_id long, url string, html string"
FIRST, SECOND, REMARK = (generate_text(Random(seed), 60) for seed in range(3))
LINKS = (
    "<ul><li><a href=/>Home</a><li><a href=/n>News</a><li><a href=/a>About us</a></ul>"
)
ARTICLE_HTML = f"<h1>A headline</h1><p>{FIRST}<h2>More</h2><p>{SECOND}</p><p>End.</p>"

# Synthetic page layouts, each containing the same article.
LAYOUTS = {
    "landmarks": f"""<header><a href=/>Site</a><nav>{LINKS}</nav></header><main><article>{ARTICLE_HTML}
        <aside>{REMARK}</aside><footer>Filed under news</footer></article><section id="comments">
        <h2>2 comments</h2><article><p>{REMARK}</p></article><article><p>{REMARK}</p></article>
        </section></main><footer>&copy; Site</footer>""",
    "class names": f"""<div class="cookieNotice"><p>This site uses cookies to work.</p></div>
        <div id="top-menu">{LINKS}</div><div class="page has-sidebar"><div class="post">{ARTICLE_HTML}
        <div class="ad-slot">Buy this now and save</div></div><div class="sidebar"><p>{REMARK}</div>
        <div class="comment-list"><div class="comment"><p>{REMARK}</p></div></div></div>""",
    "no hints": f"<div>{LINKS}</div><div>{ARTICLE_HTML}</div><div>{LINKS}</div><div>&copy; Site</div>",
    "table": f"<table><tr><td>{LINKS}<td>{ARTICLE_HTML}<tr><td><a href=/c>Contact</a></table>",
    "in a form": f"""<form><nav>{LINKS}</nav><article>{ARTICLE_HTML}<form>Your address, please
        <input></form></article></form>""",
    "bare": f"<html><head><title>Site</title></head><body>{ARTICLE_HTML}</body></html>",
    "unwrapped": f"<nav>{LINKS}</nav>{ARTICLE_HTML}<footer>&copy; Site</footer>",
}


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(spark.createDataFrame([], PAGES_SCHEMA))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_text(model, layout):
    assert extract_main_text_batch([LAYOUTS[layout]], model) == [
        f"A headline\n{FIRST}\nMore\n{SECOND}\nEnd."
    ]


def test_accuracy_on_unseen_layouts(model):
    pages = [generate_synthetic_page(seed) for seed in range(10_000, 10_200)]
    expected = [
        "\n".join(n.text for n in parse(page) if n.text and n.answer) for page in pages
    ]
    assert sum(
        map(str.__eq__, extract_main_text_batch(pages, model), expected)
    ) >= 0.85 * len(pages)


def test_handles_edge_case_pages(spark, model):
    rows = [
        (1, None, None),
        (2, "u", ""),
        (None, "u", "<script>if (a < b) {}</script><!-- <p>note</p> --><![odd]]>"),
        (4, "u", f"<article>{f'<p>{FIRST}' * 5000}</article>"),
        *[(5, "u", f"{'<div>' * 5000}<article>{ARTICLE_HTML}")] * 2,
    ]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).selectExpr("*", "0 AS text")
    article_text = f"A headline\n{FIRST}\nMore\n{SECOND}\nEnd."
    texts = ["", "", "", "\n".join([FIRST] * 5000), article_text, article_text]
    expected = [(*row[:2], text) for row, text in zip(rows, texts)]
    assert_same_rows(extract_main_text(pages, model).collect(), expected)


def test_parses_text_blocks_from_malformed_html():
    html = """<P> a<b>b </b>&lt;c&gt;&#233;&amp;amp;<br>d\n\te<span hidden>no</span><p><i>f
        <div>g</i>h</div>i</p>j<style>p {}</style><div style="display: none"><p>no</div></span>k
        <hr>l"""
    blocks = [node.text for node in parse(html) if node.text]
    assert blocks == ["ab <c>é&amp; d e", "f", "gh", "i", "jk", "l"]


def test_parses_long_numeric_character_references():
    assert parse(f"&#{'0' * 5000}65;&#{'9' * 5000};")[1].text == "A\ufffd"


@pytest.mark.parametrize("ending", ["", "<a ", "<!--", "<![", "<?"])
def test_parses_truncated_html(ending):
    assert [node.text for node in parse("<p>R&D" + ending * 50_000) if node.text] == [
        "R&D"
    ]


def test_random_tag_soup_parses_to_valid_tree():
    tags = "p div a b li ul td tr table button script h1 body br dd".split() + [
        "span hidden"
    ]
    parts = [f"<{slash}{tag}>" for tag in tags for slash in ("", "/")]
    parts += [
        "x",
        "y ",
        "<",
        "<!",
        "<![",
        "<!--",
        "-->",
        "&",
        "&#",
        "</>",
        "<?",
        "<p/>",
        "<a b=",
    ]
    rng = Random(1)
    for _ in range(2000):
        nodes = parse("".join(rng.choices(parts, k=30)))
        for index, node in enumerate(nodes[1:], 1):
            assert node.parent < index < node.end <= nodes[node.parent].end


@pytest.mark.parametrize("seed", range(10))
def test_selects_highest_scoring_rooted_subtree(seed):
    nodes = parse("<div><p>a</p><div>b<p>c</p></div></div><p>d</p>")
    rng = Random(seed)
    log_odds = [rng.gauss(0, 1) for _ in nodes]
    subtrees = [
        [n for n, is_selected in enumerate(mask) if is_selected]
        for mask in product([True], *[[True, False]] * (len(nodes) - 1))
        if all(
            mask[node.parent] for node, is_selected in zip(nodes, mask) if is_selected
        )
    ]
    best = max(subtrees, key=lambda subtree: sum(log_odds[n] for n in subtree))
    assert select_content_nodes(nodes, log_odds) == [nodes[n] for n in best]
