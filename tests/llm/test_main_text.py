"""Tests for density-based article extraction, with and without semantic markup. All pages are synthetic."""

from itertools import count
from math import e, log
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadworthy.llm.main_text import composite_density, extract_main_text, main_text
from roadworthy.llm.queries import page_articles
from tests.llm import plain
from tests.llm.corpora import prose
from tests.support.tables import assert_same_rows, read_rows

PARAGRAPHS = [prose(seed, 60) for seed in range(4)]
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
STORY = f"<h1>The title</h1>{BODY}"
EXPECTED = " ".join(["The title", *PARAGRAPHS])
LINKS = "".join(
    f'<a href="/{word}">{word}</a> | ' for word in prose("links", 12).split()
)
COMMENTS_HTML = "".join(
    f'<div><a href="/u">reader</a><span>{prose(seed, 7)}</span></div>'
    for seed in "abcde"
)
LONG_DISTRACTOR_TEXT = prose("not the article", 400)
TEASER = "<article><h1>Next</h1><p>teaser</p></article>"

LAYOUTS = {
    "nameless": f"<div>{LINKS}</div><div><div>{STORY}</div><div>{COMMENTS_HTML}</div></div><div>(c) {LINKS}</div>",
    "table": f"<table><tr><td>{LINKS}<td>{STORY}<tr><td>Printed in 2026 {LINKS}</table>",
    "bare": STORY,
    "in two parts": f"<div>{LINKS}</div><div><h1>The title</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</div>"
    f"<div>{LINKS}</div><div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div>",
    "title apart": f"<div>{LINKS}</div><div><h1>The title</h1><div>{BODY}</div></div>",
    "article with a header": f"<header><h1>Site</h1></header><article><header><h1>The title</h1></header>"
    f"<div>{BODY}</div><footer>Filed under news</footer></article>",
    "longer comments": f'<div>{STORY}</div><section id="readerComments"><article><p>{LONG_DISTRACTOR_TEXT}</p></article></section>',
    "article named for its comments": f'<div>{LINKS}</div><article class="post has-comments">{STORY}</article>',
    "content named for its sidebar": f'<div class="content has-sidebar"><h2>The title</h2>{BODY}</div>'
    f'<div class="sidebar"><h3>About</h3><p>{prose("about", 70)}</p></div><div><p>Printed in 2026</p></div>',
    "body named for its buttons": f'<article><h1>The title</h1><div class="entry share-enabled">{BODY}</div></article>',
    "comments in the article": f'<article>{STORY}<section id="comments"><h2>Said</h2><p>{LONG_DISTRACTOR_TEXT}</p></section></article>',
    "longer sidebar": f'<div>{STORY}</div><div class="sidebar"><h3>About</h3><p>{LONG_DISTRACTOR_TEXT}</p></div>',
    "trailing teaser": f"<article>{STORY}</article>{TEASER}",
    "teasers around a plain story": f"{TEASER}<div>{STORY}</div>{TEASER}",
    "sibling articles": f"<article><h1>The title</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</article>"
    f"<article><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</article>",
    "continued outside the article": f"<article><h1>The title</h1><p>{PARAGRAPHS[0]}<p>{PARAGRAPHS[1]}</article>"
    f"<div><p>{PARAGRAPHS[2]}<p>{PARAGRAPHS[3]}</div>",
    "only the title in an article": f"<article><h1>The title</h1></article><div><div>{BODY}</div></div>",
    "styled words": f'<div><h1>The <span class="comment">title</span></h1>{BODY}</div>',
    "furniture": f'<div class="cookie-notice">{LONG_DISTRACTOR_TEXT}</div><aside>{LONG_DISTRACTOR_TEXT}</aside><main>{STORY}<form>{LONG_DISTRACTOR_TEXT}</form>'
    f'<div class="ad">{LONG_DISTRACTOR_TEXT}</div><ul>{LINKS.replace("|", "")}</ul></main><div role="contentinfo">{LONG_DISTRACTOR_TEXT}</div>',
    "wrapped": f'<form><div class="with-sidebar"><div>{STORY}</div><div class="sidebar">More</div></div></form>',
    "unseen": f'<title>{LONG_DISTRACTOR_TEXT}</title><div>{STORY}<script>"</p>{LONG_DISTRACTOR_TEXT}"</script><!-- {LONG_DISTRACTOR_TEXT} --><p hidden>{LONG_DISTRACTOR_TEXT}</div>',
    "cut off": f'<div>{STORY}<a href="/nex',
}


def test_density_matches_formula_and_decreases_with_link_text():
    assert composite_density(200, 4, 50, 2, 0.25) == pytest.approx(
        50 * log(8) / log(log(200 / 150 * 50 + 50 + e))
    )
    densities = [
        composite_density(200, 4, link_chars, 4, 0.25)
        for link_chars in (0, 20, 100, 200)
    ]
    assert densities == sorted(densities, reverse=True) and densities[-1] == 0


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


def test_filters_additional_articles_by_density_threshold():
    page = f"<article>{STORY}</article><article>{COMMENTS_HTML}</article><article><p>{prose('more', 100)}</p></article>"
    assert main_text(page) == f"{EXPECTED} {prose('more', 100)}"


@pytest.mark.parametrize("around", ["article", "main", "div"])
def test_keeps_sections_regardless_of_id(around):
    section_ids = ["introduction", "related-work", "social-impact", "discussion"]
    sections = (
        f'<section id="{section_id}"><h2>{section_id}</h2><p>{text}</p></section>'
        for section_id, text in zip(section_ids, PARAGRAPHS)
    )
    expected = " ".join(
        f"{section_id} {text}" for section_id, text in zip(section_ids, PARAGRAPHS)
    )
    assert (
        main_text(f"<{around}><h1>Title</h1>{''.join(sections)}</{around}>")
        == f"Title {expected}"
    )


@pytest.mark.parametrize("paragraphs", [1, 2])
def test_filters_unlabeled_text_after_article_by_density_only(paragraphs):
    assert (
        main_text(
            f"<article>{STORY}</article><div>{'<p>A short note.</p>' * paragraphs}</div>"
        )
        == EXPECTED
    )
    actual = main_text(
        f"<article>{STORY}</article><div>{f'<p>{LONG_DISTRACTOR_TEXT}</p>' * paragraphs}</div>"
    )
    assert actual == " ".join([EXPECTED, *[LONG_DISTRACTOR_TEXT] * paragraphs])


def test_density_tie_selects_first_element():
    page = f'<div class="widget"><p>{"a" * 200}</p></div><div class="widget"><p>{"b" * 200}</p></div>'
    assert main_text(page) == "a" * 200


@pytest.mark.parametrize("seed", range(10))
def test_selection_matches_recursive_reference_implementation(seed):
    rng, leaf_ids = Random(seed), count()

    def generate_tree(depth):
        if depth and (depth > 3 or rng.random() < 0.5):
            return (
                f"{next(leaf_ids)}:{'x' * rng.randint(10, rng.choice([30, 900]))}",
                "y" * rng.choice([0, 25]),
            )
        return [generate_tree(depth + 1) for _ in range(rng.randint(1, 4))]

    def render_html(node):
        if isinstance(node, tuple):
            return f"<p>{node[0]}{node[1] and f'<a>{node[1]}</a>'}</p>"
        return f"<div>{''.join(map(render_html, node))}</div>"

    for body in (generate_tree(0) for _ in range(50)):
        assert main_text("".join(map(render_html, body))) == plain.extract_densest_text(
            body, composite_density
        )


def test_density_alone_matches_most_sample_articles_and_full_body_matches_none(
    sample_dir, monkeypatch
):
    def compute_match_rate():
        pages = [page["html"] for page in read_rows(f"{sample_dir}/pages.parquet")]
        return sum(
            main_text(page) == plain.extract_article(page) for page in pages
        ) / len(pages)

    for constant_name in (
        "_FURNITURE_TAGS",
        "_FURNITURE_ROLES",
        "_FURNITURE_WORDS",
        "_COMMENT_WORDS",
    ):
        monkeypatch.setattr(f"roadworthy.llm.main_text.{constant_name}", frozenset())
    assert compute_match_rate() > 0.9
    monkeypatch.setattr("roadworthy.llm.main_text._content", set)
    assert compute_match_rate() == 0


def test_keeps_article_alongside_denser_text():
    assert (
        main_text(
            f"<div><h1>Site</h1><p>{LONG_DISTRACTOR_TEXT}</p></div><article>{STORY}</article>"
        )
        == f"Site {LONG_DISTRACTOR_TEXT} {EXPECTED}"
    )


def test_decodes_entities_and_separates_words_only_at_block_and_br_tags():
    page = '<article><p> a&amp;b &#233;&#x1F695;\n\t<b>c</b><a href="/">d</a><br>e<p>f<ul><li>g<li>h</ul>i &lt;p&gt;'
    assert main_text(page) == "a&b é🚕 cd e f g h i <p>"


@settings(deadline=None, database=None, max_examples=500)
@given(
    page=st.sampled_from(list(LAYOUTS.values())),
    at=st.integers(0, 900),
    junk=st.text("<>/![-='\"&#;pa div9"),
)
def test_extraction_tolerates_malformed_html(page, at, junk):
    for malformed_html in (
        page[:at],
        page[:at] + junk + page[at:],
        page[:at] + "&#" + "9" * 5000 + page[at:],
    ):
        assert main_text(malformed_html) == " ".join(main_text(malformed_html).split())


def test_page_articles_matches_reference_on_sample_pages(spark, sample_dir):
    pages = [
        page | {"text": plain.extract_article(page["html"])}
        for page in read_rows(f"{sample_dir}/pages.parquet")
    ]
    assert_same_rows(
        page_articles(spark, sample_dir),
        [page | {"n_chars": len(page["text"])} for page in pages],
    )


def test_extract_main_text_handles_edge_cases(spark):
    expected_by_html = {
        None: "",
        "": "",
        f"<nav>{LINKS}</nav><footer>Only furniture</footer>": "",
        "no markup": "no markup",
        "<div>" * 30_000 + "deep": "deep",
        "<p>x</p>" * 30_000: " ".join("x" * 30_000),
    }
    rows = [(None, None, html, "theirs") for html in expected_by_html] * 2
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string, text string"
    )
    assert [row.text for row in extract_main_text(pages_df).collect()] == list(
        expected_by_html.values()
    ) * 2
    assert extract_main_text(pages_df.limit(0)).collect() == []
