"""Tests for leaf block parsing, the network and main text extraction. Test pages are synthetic."""

import html
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dockcast.llm import tables
from dockcast.llm.extraction import network
from dockcast.llm.extraction.blocks import extract_leaf_blocks
from dockcast.llm.extraction.examples import LayoutGenerator
from dockcast.llm.extraction.labeller import (
    TrainingConfig,
    extract_main_text,
    train_labeller,
)
from dockcast.llm.queries import main_texts
from tests.builders import create_df
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    prose,
    collect_sorted_dicts,
    get_unchanged_columns,
    with_conflicting_columns,
)

TITLE, FIRST, SUBTITLE, SECOND = ARTICLE = [
    prose(6, 1),
    prose(90, 2),
    prose(3, 3),
    prose(60, 4),
]
NOTE = prose(25, 5)
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><h2>{SUBTITLE}</h2><p>{SECOND}</p>"
LINKS = "".join(f'<li><a href="/">{word}</a>' for word in prose(5, 6).split())

HTML_FRAGMENTS = [
    *"<p> </p> <a> </a> <li> <td> <tr> </div> <div> <br/> <svg> </html> <script> </script>".split(),
    *"< > </ <! <? <![ <!-- --> & &#xD800; &#0; = ' x".split(),
    " ",
    "<b class",
    "&#" + "9" * 5000,
]

LAYOUTS = {
    "elements": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header>
        <main><article>{BODY}</article><section id="comments"><h3>Replies</h3>
        <article><p>{FIRST}</p></article></section></main><aside><p>{NOTE}</p></aside>
        <form><p>{NOTE}</p><button>Send</button></form><footer>{NOTE}</footer>""",
    "class names": f"""<div class="page has-sidebar"><div class="cookieNotice">{NOTE}</div>
        <div id="menu"><ul>{LINKS}</ul></div><div class="post-body">{BODY}</div>
        <div class="comment-list"><div><p>{NOTE}</p></div></div><div class="footer">{NOTE}</div>""",
    "clutter inside": f"""<article><header><h1>{TITLE}</h1></header><p>{FIRST}</p>
        <div class="ad-slot">{NOTE}</div><h2>{SUBTITLE}</h2><aside>{NOTE}</aside><p>{SECOND}</p>
        <div class="comments"><p>{NOTE}</p></div></article>""",
    "no names": f"""<div class="x1"><ul>{LINKS}</ul></div><div class="x2">{BODY}</div>
        <div class="x3"><ul>{LINKS}</ul></div><div class="x4">&copy; {prose(5, 7)}</div>""",
}


def create_html_pages_df(spark, html_pages: list):
    return create_df(spark, list(enumerate(html_pages)), "page_id BIGINT, html STRING")


@pytest.fixture(scope="module")
def labeller(spark, sample_data):
    return train_labeller(tables.read_pages(spark, sample_data))


@pytest.mark.parametrize(
    ("markup", "texts"),
    [
        ("<p> a\n\t<b>b</b>c &amp;lt; &#233;&nbsp;</p>", ["a bc &lt; é"]),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- c -->a",
            ["a"],
        ),
        ("<p><b>a<br>b<p>c<ul><li>d<li>e</ul>f", list("abcdef")),
        ('a<div hidden><p>x</div><i style="display: none">y</i>b', ["ab"]),
        ("</div>a < b<![if x]> c<p", ["a < b c"]),
    ],
)
def test_extracts_visible_text_as_leaf_blocks(markup, texts):
    assert [
        block.text.removesuffix("<p") for block in extract_leaf_blocks(markup)
    ] == texts


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=25))
def test_parser_handles_malformed_html(fragments):
    for block in extract_leaf_blocks("".join(fragments)):
        assert (
            block.text == " ".join(block.text.split()) != ""
            and 0 <= block.link_share <= 1
        )


def test_omitted_optional_end_tags_do_not_nest_elements():
    blocks = extract_leaf_blocks(
        '<div id="mainText"><p><b>a<p>b<table><tr><td>c<tr><th>d</table></div>'
    )
    paths = [
        block.element.path - {"<div>", "main", "text", "<table>", "<tr>"}
        for block in blocks
    ]
    assert paths == [{"<p>"}, {"<p>"}, {"<td>"}, {"<th>"}]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        name: w.astype(float) for name, w in network.init_weights(5, rng).items()
    }
    features = rng.normal(size=(9, 5))
    lengths = np.array([2, 6, 1])
    labels = np.arange(9) % 2

    def compute_loss(perturbed_weights: dict) -> float:
        probabilities = network.predict_proba(
            weights | perturbed_weights, [features], lengths
        )
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()

    for name, gradient in network.compute_gradients(
        weights, features, lengths, labels
    ).items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_network_learns_bidirectional_dependencies():
    rng = np.random.default_rng(2)
    lengths = rng.integers(4, 10, 500)
    end_signs = rng.choice([-1, 1], (500, 2))
    sequences = [np.zeros((length, 1), np.float32) for length in lengths]
    for sequence, signs in zip(sequences, end_signs, strict=True):
        sequence[[0, -1], 0] = signs
    labels = [
        np.full(n, signs.min() > 0) for n, signs in zip(lengths, end_signs, strict=True)
    ]
    weights = network.train(sequences[:400], labels[:400], steps=150, seed=0)
    predicted = network.predict_proba(weights, sequences[400:], lengths[400:]) > 0.5
    assert np.array_equal(predicted, np.concatenate(labels[400:]))


def test_labeller_is_accurate_on_held_out_layouts(labeller):
    generator = LayoutGenerator(prose(5000, 1).split(), seed=99)
    pages, labels = zip(*(generator.example() for _ in range(300)), strict=True)
    assert (
        np.mean(np.concatenate(labeller.label(pages)) == np.concatenate(labels)) > 0.97
    )


def test_extracts_article_from_handwritten_layouts(spark, labeller):
    rows = collect_sorted_dicts(
        extract_main_text(create_html_pages_df(spark, list(LAYOUTS.values())), labeller)
    )
    actual = {
        name: row["text"].split("\n") for name, row in zip(LAYOUTS, rows, strict=True)
    }
    assert actual == dict.fromkeys(LAYOUTS, ARTICLE)


def test_main_text_matches_article_element_on_sample_data(spark, sample_data):
    pages = collect_sorted_dicts(tables.read_pages(spark, sample_data))
    for row, page in zip(
        collect_sorted_dicts(main_texts(spark, sample_data)), pages, strict=True
    ):
        parts = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            text,
            len(text),
        )


def test_handles_edge_case_pages_duplicates_and_conflicting_columns(spark, labeller):
    paragraphs = [prose(30, seed) for seed in range(6000)]
    long_page = f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>"
    nested_page = f"{'<div>' * 5000}<article>{BODY}"
    html_pages = [
        None,
        "",
        "<script>never closed",
        f"<nav>{LINKS}</nav>",
        long_page,
        nested_page,
        nested_page,
    ]
    rows = collect_sorted_dicts(
        extract_main_text(
            with_conflicting_columns(create_html_pages_df(spark, html_pages)), labeller
        )
    )
    expected = [[]] * 4 + [paragraphs, ARTICLE, ARTICLE]
    assert [row["text"].splitlines() for row in rows] == expected
    assert get_unchanged_columns(rows) == set(CONFLICTING_COLUMN_NAMES)


def test_training_accepts_empty_input_and_is_order_independent(spark):
    config = TrainingConfig(layouts=20, steps=3)
    html_pages = [None, *LAYOUTS.values()]
    empty_df = create_html_pages_df(spark, [])
    assert extract_main_text(empty_df, train_labeller(empty_df, config)).collect() == []
    model_a, model_b = (
        train_labeller(create_html_pages_df(spark, pages), config)
        for pages in (html_pages, html_pages[::-1] * 2)
    )
    assert all(
        np.array_equal(model_a.weights[name], model_b.weights[name])
        for name in model_a.weights
    )
