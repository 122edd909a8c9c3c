"""Tests for main text extraction and boilerplate removal. All pages are synthetic."""

import html
import itertools
import random
import re

import numpy as np
import pytest

from doctriage.llm import main_text, queries
from doctriage.llm.dom import Forest
from doctriage.llm.dom_features import TreeTopology
from doctriage.llm.page_layouts import example_page
from tests.llm.support import prose, with_clashing_columns
from tests.support import rows

ONE = prose(60, 1)
TWO = prose(40, 2)
OTHER = prose(30, 3)
STORY = f"<h1>Title</h1><p>{ONE}</p><p>{TWO}</p>"
TEXT = f"Title {ONE} {TWO}"
LINKS = "<ul>" + "<li><a href='/'>Some section</a>" * 5 + "</ul>"
READER_COMMENTS = f"<div><b>Some reader</b><p>{OTHER}</p></div>" * 6

CASES = {
    "unnamed comments beside the article": (
        f"<nav>{LINKS}</nav><main><article>{STORY}</article><section>{READER_COMMENTS}</section></main>",
        TEXT,
    ),
    "unnamed comments without any hint": (
        f"<div>{LINKS}</div><div><div>{STORY}</div><div><h3>Your say</h3>{READER_COMMENTS}</div></div>",
        TEXT,
    ),
    "comments as nested articles": (
        f"<nav>{LINKS}</nav><article>{STORY}<section><h2>Your say</h2>"
        f"{f'<article><footer>Some reader</footer><p>{OTHER}</article>' * 4}</section></article>",
        TEXT,
    ),
    "sections that are no comments": (
        f"<div>{LINKS}</div><div><h1>Title</h1>{f'<div><h3>Part</h3><p>{TWO}</div>' * 4}</div>",
        "Title" + f" Part {TWO}" * 4,
    ),
    "story right in the body": (
        f"<body><header>Site<nav>{LINKS}</nav></header>{STORY}<aside><p>{OTHER}</aside></body>",
        TEXT,
    ),
    "semantic": (
        f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{STORY}</article>"
        f"<section id=comments><h2>Comments</h2>"
        f"{f'<article><p>{OTHER}</p></article>' * 9}</section>"
        f"</main><aside><p>{OTHER}</p></aside><footer>{OTHER}</footer>",
        TEXT,
    ),
    "class names": (
        f"<body class='single has-sidebar'><div id=cookieNotice>{OTHER}</div>"
        f"<div class=menu>{LINKS}</div>"
        f"<div class=wrap><div class=post-content>{STORY}</div><div class=sidebar><p>{OTHER}</div>"
        f"<div class=comments><div class=comment-body><p>{ONE}</div></div></div>"
        "<div id=footer>x</div>",
        TEXT,
    ),
    "no hints": (
        f"<div>{LINKS}</div><div>{STORY}</div><div>{LINKS}</div><div>© Town</div>",
        TEXT,
    ),
    "table layout": (
        f"<TABLE><TR><TD>{LINKS}<TD>{STORY}<TR><TD><A HREF=/>Top</A></TABLE>",
        TEXT,
    ),
    "clutter inside": (
        f"<article><h1>Title</h1><p>{ONE}<div class='ad-slot'>{OTHER}</div>"
        f"<form><label>Mail</label><input><button>Go</button></form><p hidden>{OTHER}"
        f"<p>{TWO} <span class=sponsored>Buy</span><div class=share>{LINKS}</div></article>",
        TEXT,
    ),
    "not shown": (
        "<title>No</title><article><script>a='</p><p>'</script><!-- <p>no -->"
        f"{STORY}<style>p{{}}</style>",
        TEXT,
    ),
    "inline markup": (
        f"<article>{STORY}<p title='a>b'>Un<b>bro</b>ken &amp;lt; caf&eacute;&#33;"
        "<br>1 < 2\n\t<a href=/>ok</a>",
        f"{TEXT} Unbroken &lt; café! 1 < 2 ok",
    ),
    "plain text": (ONE, ONE),
    "one paragraph": ("<p>Hello there.</p>", "Hello there."),
    "deep": ("<div>" * 2000 + STORY, TEXT),
    "long": (
        f"<nav>{LINKS}</nav><article>{f'<p>{ONE}' * 5000}</article>",
        " ".join([ONE] * 5000),
    ),
    "only clutter": (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}


def extracted(spark, pages, model=None):
    df = spark.createDataFrame(enumerate(pages), "page_id long, html string")
    extracted_df = main_text.extract_main_text(with_clashing_columns(df, "text"), model)
    return [row.text for row in extracted_df.orderBy("page_id").collect()]


@pytest.fixture(scope="module")
def outcomes(spark):
    return dict(
        zip(CASES, extracted(spark, [page for page, _ in CASES.values()]), strict=True)
    )


@pytest.mark.parametrize("case", CASES)
def test_extracts_main_text_for_each_layout(outcomes, case):
    assert outcomes[case] == CASES[case][1]


def test_extracts_articles_from_sample_data(spark, sample_folder):
    def extract_article(page):
        inner_html = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = [
        (row["page_id"], row["url"], extract_article(row["html"]))
        for row in rows.read(sample_folder, "pages")
    ]
    rows.assert_same_rows(
        queries.page_texts(spark, sample_folder), [(*p, len(p[2])) for p in pages]
    )


def test_generalizes_to_held_out_layouts(spark):
    pages, expected_texts = zip(*map(example_page, range(10**6, 10**6 + 500)))
    actual = "".join(extracted(spark, pages))
    expected = "".join(expected_texts)
    assert actual.count("m") > 0.98 * expected.count("m") and actual.count(
        "x"
    ) < 0.03 * len(actual)


def test_custom_model_learns_site_specific_main_text(spark):
    pages = [
        (
            f"<article>{prose(30, n)}</article><footer>{prose(9, -n)}</footer>",
            prose(9, -n),
        )
        for n in range(1, 40)
    ]
    model = main_text.fit_extractor(
        spark.createDataFrame(pages, "html string, text string")
    )
    assert extracted(
        spark, [f"<article>{ONE}</article><footer>Small print.</footer>"], model
    ) == ["Small print."]


def test_decode_finds_highest_scoring_valid_assignment():
    trees = TreeTopology(Forest(["<div>a<p>b</p><p></p></div><ul><li>c<li>d</ul>"]))
    nodes = np.arange(len(trees.parents))
    parents = trees.parents
    assignments = np.array(list(itertools.product([False, True], repeat=len(nodes))))
    has_selected_child = assignments[:, 1:] @ (parents[1:, None] == nodes)
    valid_assignments = assignments[
        ((assignments == has_selected_child) | trees.is_text).all(axis=1)
    ]
    for scores in np.random.default_rng(0).normal(size=(200, len(nodes))):
        assert np.array_equal(
            trees.decode(scores),
            valid_assignments[(valid_assignments @ scores).argmax()],
        )


def test_handles_malformed_html_and_empty_input(spark):
    rng = random.Random(0)
    fragments = (
        "< > </ <p> </p> <li> <td> </div> <a href=' \" <!-- <script> x &# &#x".split()
    )
    fragments += ["<span class=ad>", "</span>"]
    pages = [
        "".join(rng.choices([*fragments, " ", "9" * 5000], k=40)) for _ in range(500)
    ]
    assert len(extracted(spark, pages)) == 500 and extracted(spark, []) == []
