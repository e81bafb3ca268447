"""Tests for HTML main-text extraction. All pages are synthetic."""

import html
import itertools
import random
import re

import pyarrow.parquet as pq
import pytest

from tests.llm.corpora import (
    generate_text,
    collect_rows_by_key,
    with_conflicting_columns,
)
from tillroll.llm import jobs
from tillroll.llm.corpus import read_corpus_table
from tillroll.llm.html_blocks import parse_blocks
from tillroll.llm.html_extraction import (
    PRIOR_WEIGHTS,
    bootstrap_block_weights,
    extract_main_text,
    fit_block_weights,
)
from tillroll.llm.min_cut import minimum_cut

MENU = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'
LAYOUTS = [
    "<header><h1>Site</h1><nav>{menu}</nav></header><main><article><header><h1>{title}</h1></header>{first}"
    '<div class="ad-slot">{noise}</div>{rest}<footer>{noise}</footer><section><article><p>{noise}</article></section>'
    "</article></main><aside><article><p>{noise}</p></article></aside><footer>{noise}</footer>",
    '<div id="cookieNotice">{noise}</div><div class="page with-sidebar"><div class="post"><h1>{title}</h1>{first}'
    '<form><label>{noise}</label><button>Go</button></form>{rest}</div><div id="comments"><p>{noise}<p>{noise}'
    '<p>{noise}</div><div class="sidebar"><p>{noise}</div></div>',
    "<form><table><tr><td>{menu}<td><h2>{title}</h2>{first}{rest}{menu}<tr><td>&copy; Site</table></form>",
    "<div><div>{menu}</div><div><h1>{title}</h1><div>{first}</div><div>{rest}</div></div>"
    "<div><div><p>{noise}</div><div><p>{noise}</div></div><div>We use cookies. <a href=/ok>Accept</a></div></div>",
]


def generate_page(rng: random.Random, layout: str) -> tuple[str, str]:
    title = generate_text(rng, 5)
    paragraphs = [generate_text(rng, num_words) for num_words in (60, 2, 40, 1, 70)]
    html_paragraphs = [f"<p>{text}</p>" for text in paragraphs]
    fields = {
        "menu": MENU,
        "title": title,
        "first": html_paragraphs[0],
        "rest": "".join(html_paragraphs[1:]),
        "noise": generate_text(rng, 30),
    }
    return layout.format(**fields), " ".join([title, *paragraphs])


def create_pages_df(spark, pages: list[str | None]):
    rows = [(1, None, markup) for markup in pages]
    return with_conflicting_columns(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def extract_texts(spark, pages: list[str | None], weights=PRIOR_WEIGHTS) -> list[str]:
    return [
        " ".join(row["blocks"])
        for row in extract_main_text(create_pages_df(spark, pages), weights).collect()
    ]


def test_minimum_cut_finds_optimal_labelling():
    rng = random.Random(10)
    for _ in range(200):
        gains = [rng.randint(-9, 9) for _ in range(7)]
        edges = [(*rng.sample(range(7), 2), rng.randint(0, 6)) for _ in range(10)]
        scores = {
            labels: sum(itertools.compress(gains, labels))
            - sum(cost for a, b, cost in edges if labels[a] != labels[b])
            for labels in itertools.product((False, True), repeat=7)
        }
        assert scores[tuple(minimum_cut(gains, edges))] == max(scores.values())


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        (
            "<P>a<b>b</B> \n c<br>d<p>&lt;e&gt; &amp;amp; &#233;&#x1F600;",
            ["ab c d", "<e> &amp; é😀"],
        ),
        (
            '<title>x</title><script>"</p><p>"</script><style>p{}</style><!-- <p>x -->a < b',
            ["a < b"],
        ),
        (
            '<div title="a>b">one</span><p hidden>x</p><p style="display: none">x<p>two</div>3',
            ["one", "two", "3"],
        ),
        ("<p>cut <a href='off", ["cut"]),
        ("kept<!-- never closed <p>x", ["kept"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
    ids=range(6),
)
def test_parses_malformed_html(markup, blocks):
    assert [block.text for block in parse_blocks(markup)[0]] == blocks


def test_extracts_articles_from_multiple_layouts(spark):
    pages, expected = zip(
        *[
            generate_page(random.Random(seed), layout)
            for seed in range(5)
            for layout in LAYOUTS
        ]
    )
    assert extract_texts(spark, pages) == list(expected)


def test_keeps_single_link_between_content_blocks_but_drops_link_list(spark):
    text = generate_text(random.Random(11), 50)
    markup = f'<article><p>{text}<p><a href="/x">Source</a><p>{text}{MENU}</article>'
    assert extract_texts(spark, [markup]) == [f"{text} Source {text}"]


def test_handles_edge_case_pages(spark):
    pages = [
        None,
        "",
        "plain words",
        f"<nav>{MENU}</nav>",
        "<div>" * 50_000 + "deep",
        "<article>" + "<p>on" * 50_000,
    ]
    assert extract_texts(spark, pages) == [
        "",
        "",
        "plain words",
        "",
        "deep",
        " ".join(["on"] * 50_000),
    ]
    assert extract_texts(spark, []) == []


def test_fitted_weights_keep_links_labelled_as_content(spark):
    layout = "<nav>Start</nav><article><h1>{title}</h1>{first}{rest}{menu}</article><footer>{noise}</footer>"
    pages = [generate_page(random.Random(seed), layout) for seed in range(30)]
    pages = [(markup, f"{text} Home News About us") for markup, text in pages]
    weights = fit_block_weights(
        spark.createDataFrame([*pages[:20], (None, None)], "html string, text string"),
        200,
    )
    assert extract_texts(spark, [markup for markup, _ in pages[20:]], weights) == [
        text for _, text in pages[20:]
    ]


def test_bootstrapped_weights_remove_boilerplate_without_semantic_tags(spark):
    layout = (
        "<{box}><h1>{{title}}</h1>{{first}}{{rest}}</{box}><p>{{noise}} {{noise}}</p>"
    )
    semantic_pages = [
        generate_page(random.Random(seed), layout.format(box="article"))[0]
        for seed in range(60)
    ]
    pages, expected = zip(
        *[
            generate_page(random.Random(seed), layout.format(box="div"))
            for seed in range(60, 70)
        ]
    )
    assert extract_texts(spark, pages) != list(expected)
    weights = bootstrap_block_weights(
        create_pages_df(spark, [*semantic_pages, *pages, None]), max_train_pages=50
    )
    assert extract_texts(spark, pages, weights) == list(expected)


@pytest.mark.parametrize(
    "pages", [[], [None, "", "plain words", MENU]], ids=["empty", "unmarked"]
)
def test_bootstrap_falls_back_to_prior_without_semantic_tags(spark, pages):
    assert bootstrap_block_weights(create_pages_df(spark, pages)) == pytest.approx(
        PRIOR_WEIGHTS
    )


def test_bootstrapped_weights_generalise_to_unseen_layouts(spark, larger_dir):
    weights = bootstrap_block_weights(read_corpus_table(spark, larger_dir, "pages"))
    text = generate_text(random.Random(11), 50)
    cases = [
        generate_page(random.Random(seed), layout)
        for seed in range(5)
        for layout in LAYOUTS
    ]
    cases += [("word", "word")]
    cases += [
        (
            f'<article><p>{text}<p><a href="/x">Source</a><p>{text}{MENU}',
            f"{text} Source {text}",
        )
    ]
    pages, expected = zip(*cases)
    assert extract_texts(spark, pages, weights) == list(expected)


def test_job_extracts_article_text_from_each_page(spark, larger_dir):
    actual = collect_rows_by_key(jobs.html_extraction(spark, larger_dir), "page_id")
    for row in pq.read_table(f"{larger_dir}/pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", row.pop("html"), re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        assert actual[row["page_id"]] == row | {"text": text, "n_chars": len(text)}
