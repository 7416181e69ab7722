"""Test main text extraction on synthetic HTML pages with a variety of layouts."""

import html
import random
import re
import time

import pytest

from marketframe.llm import queries
from marketframe.llm.main_text import (
    find_max_subarray,
    extract_main_text,
    fit_token_weights,
    label_by_markup,
    extract_page_text,
    compute_token_weights,
)
from marketframe.llm.tables import CORPUS_TABLE_SCHEMAS, read_corpus_table
from tests.building import table
from tests.llm.building import (
    prose,
    collect_sorted_rows,
    read_sample_rows,
    with_clashing_columns,
)

TITLE = "A made-up headline of seven plain words"
FIRST = prose(1, 30)
SECOND = prose(2, 30)
OTHER = prose(3, 30)
ARTICLE = f"{TITLE}\n{FIRST}\n{SECOND}"
PARTS = {
    "h1": f"<h1>{TITLE}</h1>",
    "one": f"<p>{FIRST}</p>",
    "two": f"<p>{SECOND}</p>",
    "other": f"<p>{OTHER}</p>",
    "links": "".join(f'<li><a href="/{i}">Section {i}</a></li>' for i in range(6)),
}
LAYOUTS = {
    "landmarks": "<header><h1>Site</h1><nav>{links}</nav></header><main><article><header>{h1}</header>{one}{two}"
    "<footer>{other}</footer></article><aside>{other}</aside></main><footer>{other}</footer>",
    "classes": '<div id="topNav">{links}</div><div class="cookie-bar">{other}</div><div class="post tag-ads">{h1}{one}'
    '<div class="ad_slot"><ul>{links}</ul>{other}</div>{two}</div><div id=comments>{other}{other}{other}</div>',
    "no names": "<div><ul>{links}</ul></div><div><div>{h1}{one}{two}</div><div><div>{other}</div></div></div>",
    "flat": "<ul>{links}</ul>{h1}{one}{two}<div><ul>{links}</ul></div><div>Terms apply</div>",
    "table": "<table><tr><td>{links}<td>{h1}{one}{two}<tr><td>{other}</table>",
    "wrapped": '<form><div class="page sidebar-left"><div>{h1}{one}{two}</div><aside>{other}</aside></div></form>',
    "comments as articles": '<article>{h1}{one}{two}<section class="comments"><article>{other}{other}{other}'
    "</article></section></article><section>{other}{other}</section>",
    "site name as headline": "<div><div><h1>Site</h1><ul>{links}</ul></div><div>{h1}{one}{two}</div>"
    "<div><ul>{links}</ul></div><div>Terms apply</div></div>",
    "headline above the article": "<main><ul>{links}</ul>{h1}<article>{one}{two}</article><div>{other}</div></main>",
    "links inside": "<article><ul>{links}</ul>{h1}{one}<div><a href=x>Buy now</a></div>{two}<ul>{links}</ul></article>",
    "comments by heading": "<div>{h1}{one}{two}<div><h3>2 Comments</h3>{other}{other}</div></div>",
    "many comments": '<div class="content sidebar-right"><div class="entry-header">{h1}</div>{one}{two}</div>'
    '<ol class="comment-list">{other}{other}{other}{other}{other}</ol>',
    "hidden": "<article>{h1}<script>if (a < b) write('</p>')</script>{one}<!-- {other} --><p hidden>x</p>"
    '<div style="display: none">{other}</div><form><label>Mail</label><input></form><style>p > a {{}}</style>{two}',
}


@pytest.fixture(scope="module")
def learnt(spark, tables):
    return fit_token_weights(label_by_markup(read_corpus_table(spark, tables, "pages")))


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(learnt, layout):
    page = f"<!DOCTYPE html><html><head><title>Site</title></head><body>{LAYOUTS[layout].format(**PARTS)}"
    assert (
        extract_page_text(page, learnt)
        == extract_page_text(page, compute_token_weights())
        == ARTICLE
    )


def test_fitted_weights_are_positive_for_words_and_negative_for_tags(learnt):
    assert learnt != compute_token_weights()
    assert all(
        weight > 0 if token_type.startswith("word") else weight < 0
        for token_type, weight in learnt.items()
    )


def test_explicit_labels_improve_extraction_when_markup_is_ambiguous(spark):
    def make_labeled_page(seed: int) -> tuple[str, int, int]:
        prefix = f"<ul><li>{prose(seed, 30)}</li></ul><div>"
        content = prose(seed + 100, 20)
        return f"{prefix}{content}</div>", len(prefix), len(prefix) + len(content)

    weights = fit_token_weights(
        table(
            spark,
            "html string, content_start int, content_end int",
            map(make_labeled_page, range(90)),
        )
    )
    for held_out, start, end in map(make_labeled_page, range(90, 99)):
        assert (
            extract_page_text(held_out, weights)
            == held_out[start:end]
            != extract_page_text(held_out, compute_token_weights())
        )


def test_handles_html_entities_whitespace_and_block_elements(learnt):
    page = f"""<ARTICLE><h1>A</h1><p title='a>b'> Caf&eacute;&nbsp;&#38;\n<b>bo</b>ld &amp;lt; <a href=x>link</a>
        1 < 2<br>next &#{"9" * 5000};</p><ul><li>one<li>two</ul><p>.</p></ARTICLE>"""
    assert (
        extract_page_text(page, learnt)
        == "A\nCafé & bold &lt; link 1 < 2\nnext �\none\ntwo\n."
    )


def test_inline_links_do_not_truncate_block(learnt):
    page = f'<p><a href="a">Go</a> {FIRST} <a href="b">here</a></p>'
    assert extract_page_text(page, learnt) == f"Go {FIRST} here"


def test_max_subarray_matches_brute_force():
    rng = random.Random(0)
    for scores in (
        [rng.randint(-3, 3) for _ in range(size % 12)] for size in range(400)
    ):
        sums = (
            sum(scores[start:stop])
            for stop in range(len(scores) + 1)
            for start in range(stop + 1)
        )
        assert sum(scores[find_max_subarray(scores)]) == max(sums)
    assert find_max_subarray([0, 2, -2, 2, 0]) == slice(1, 2)


# Deliberately malformed HTML.
@pytest.mark.parametrize(
    "unit", ["<div>a", "<a ", '<a b="', "<!--", "</p>", "<", "<script>", "&", "<title "]
)
def test_parses_pathological_html_in_linear_time(unit):
    start_time = time.process_time()
    extract_page_text(unit * 50_000, compute_token_weights())
    assert time.process_time() - start_time < 5


def test_returns_one_row_per_edge_case_page(spark):
    long_text = prose(0, 100_000)
    rows = [
        (None, None, "<p>No id here</p>", "No id here"),
        (1, "u", None, ""),
        (2, "u", "", ""),
        (3, "u", "<nav>Only a menu</nav>", ""),
        *[(4, "u", "plain 😀", "plain 😀")] * 2,
        (
            5,
            "u",
            "<article><p>" + long_text.replace("\n", "<p>") + "</article>",
            long_text,
        ),
    ]
    pages_df = with_clashing_columns(
        table(spark, f"{CORPUS_TABLE_SCHEMAS['pages']}, text string", rows)
    )
    actual_df = extract_main_text(
        pages_df, fit_token_weights(label_by_markup(pages_df))
    )
    assert collect_sorted_rows(actual_df, "*") == [
        (page_id, url, text, len(text)) for page_id, url, _, text in rows
    ]


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages_df = table(spark, CORPUS_TABLE_SCHEMAS["pages"], [])
    assert (
        fit_token_weights(label_by_markup(pages_df)) == compute_token_weights()
        and extract_main_text(pages_df).isEmpty()
    )


def test_extracts_articles_from_sample_pages(spark, tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = sorted(
        (page_id, extract_article(page))
        for page_id, page in read_sample_rows(tables, "pages", "page_id", "html")
    )
    assert (
        collect_sorted_rows(queries.page_main_text(spark, tables), "page_id", "text")
        == expected
    )
