"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from casecast.llm.html_extraction import (
    find_best_region,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
)
from casecast.llm.queries import main_texts
from casecast.llm.tables import TABLES, load
from tests.building import make_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import generate_text, with_conflicting_columns

FIRST = generate_text(1, 40)
SECOND = generate_text(2, 30)
NOISE = generate_text(3, 90)
MENU_HTML = "<ul>" + "<li><a href='/a>b'>Some page</a>" * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<div class='ad-slot'><p>{NOISE}</p></div><p>{SECOND}</p><p>End.</p>"

LAYOUTS = {
    "semantic": f"<header>{NOISE}</header><main><article>{ARTICLE_HTML}</article><aside>{NOISE}</aside></main><p>{NOISE}</p>",
    "comments inside": f"<article>{ARTICLE_HTML}<section id=comments><article><p>{NOISE}</p></article></section></article>",
    "classes only": f"<div class=cookie>{NOISE}</div><div class='page has-sidebar'>{ARTICLE_HTML}</div><div id=footer>{NOISE}",
    "no hints": f"<div>{MENU_HTML}</div><div>{ARTICLE_HTML}</div><div>{MENU_HTML}</div>",
    "form wrapper": f"<FORM><nav>{MENU_HTML}</nav><ARTICLE>{ARTICLE_HTML}<form><p>{NOISE}</p></form></ARTICLE></FORM>",
    "form without landmark": f"<form id=page><nav>{MENU_HTML}</nav><div>{ARTICLE_HTML}</div><footer>{NOISE}</footer></form>",
    "sidebar wrapper": f"<div class=content-sidebar-wrap><div>{ARTICLE_HTML}</div><div class=sideBar>{NOISE}</div></div>",
    "headline in sidebar": f"<div class=sidebar><h1>Site</h1><p>{NOISE}</p></div><article>{ARTICLE_HTML}</article>",
    "camel case": f"<div class=mainMenu>{NOISE}</div><div class=hasMenu>{ARTICLE_HTML}</div><div ID=UserComments>{NOISE}",
    "state class": f"<article class='post comments-open'>{ARTICLE_HTML}</article>",
    "article header": f"<article>{ARTICLE_HTML.replace('<h1>Title</h1>', '<header><h1>Title</h1>By us</header>')}</article>",
    "unshown": f"<title>{NOISE}</title><script>a='<p>{NOISE}'</script><!-- <p>{NOISE} -->{ARTICLE_HTML}<style>{NOISE}",
}


@pytest.fixture(scope="module")
def weights(spark, sample_dir):
    return fit_weights(label_by_markup(load(spark, sample_dir, "pages")))


def test_query_returns_article_text_for_each_page(spark, sample_dir):
    expected = []
    for page in load(spark, sample_dir, "pages").collect():
        fragments = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (" ".join(html.unescape(fragment).split()) for fragment in fragments),
            )
        )
        expected.append((page.page_id, page.url, text, len(text)))
    assert_rows_equal(main_texts(spark, sample_dir), expected)


def test_words_score_positive_and_tags_negative(weights):
    assert weights and all(
        (value > 0) == name.startswith("#") for (name, *_), value in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_generalizes_to_unseen_layouts(weights, layout):
    assert (
        extract_page_text(LAYOUTS[layout], weights) == f"Title\n{FIRST}\n{SECOND}\nEnd."
    )


def test_learns_content_boundary_from_labels():
    def make_labeled_page(seed: int) -> tuple[str, str]:
        return (
            f"<p>{generate_text(seed, 30)}</p><hr><p>{generate_text(-seed - 99, 9)}</p>",
            generate_text(seed, 30),
        )

    held_out_page, expected = make_labeled_page(1_000)
    assert extract_page_text(held_out_page, {}) != expected
    assert (
        extract_page_text(
            held_out_page,
            fit_weights(
                make_df(map(make_labeled_page, range(60)), "html string, text string")
            ),
        )
        == expected
    )


def test_handles_html_entities_whitespace_and_inline_tags(weights):
    page = "<article><p> a &amp;lt;\n\tb<b>c</b> <i>&#x1F600;</i> 1 < 2<br>next&nbsp;line </p><p> </p></article>"
    assert extract_page_text(page, weights) == "a &lt; bc 😀 1 < 2\nnext line"


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_best_region_returns_maximum_subarray(scores):
    max_sum = max(
        sum(scores[start:stop])
        for stop in range(len(scores) + 1)
        for start in range(stop + 1)
    )
    assert sum(scores[index] for index in find_best_region(scores)) == max_sum


def test_handles_edge_case_rows(weights):
    text_by_html = {
        None: "",
        "": "",
        f"<nav>{MENU_HTML}</nav>": "",
        "bare": "bare",
        "<p>cut <a href='": "cut",
        "<" * 5 + "!" * 9: "<<<<",
    }
    text_by_html["<article>" + "<div><p>two words" * 50_000 + "</span>" * 50_000] = (
        "\n".join(["two words"] * 50_000)
    )
    pages = with_conflicting_columns(
        make_df([(None, None, page) for page in text_by_html] * 2, TABLES["pages"]),
        "text",
        "draw",
    )
    assert_rows_equal(
        extract_main_text(pages, weights).select("html", "text"),
        [*text_by_html.items()] * 2,
    )
    assert label_by_markup(pages).count() == 2


def test_handles_empty_input():
    pages = make_df([], TABLES["pages"])
    assert extract_main_text(pages, fit_weights(label_by_markup(pages))).collect() == []
