"""Tests for HTML block parsing, the LSTM labeller and main text extraction on synthetic pages."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from evenkeel.llm import html_extraction, lstm
from evenkeel.llm.html_blocks import leaf_blocks
from evenkeel.llm.html_extraction import (
    BlockLabeller,
    LabellerSettings,
    PageFeatures,
    extract_main_text,
    train_block_labeller,
)
from evenkeel.llm.page_layouts import generate_page
from evenkeel.llm.queries import read_table
from tests.llm.corpus import EDGE_CASE_PAGES, random_text, with_conflicting_columns
from tests.support.frames import frame, collect_sorted_rows

FIRST_PARAGRAPH = "The council voted on Monday to rebuild the old harbour wall, which storms broke twice."
SECOND_PARAGRAPH = "Work is to begin in spring and will take two years, according to the engineers in charge."
READER_COMMENT = "I have lived by this harbour for forty years, and nobody ever asked us what we wanted."
ARTICLE = f"Harbour wall to rise again\n{FIRST_PARAGRAPH}\nCosts\nStone\nLabour\n{SECOND_PARAGRAPH}"
BODY = (
    f"<h1>Harbour wall to <em>rise</em> again</h1><p>{FIRST_PARAGRAPH}</p>{{}}<h2>Costs</h2>"
    f"<ul><li>Stone<li>Labour</ul><p>{SECOND_PARAGRAPH.replace('spring', '<a href=/s>spring</a>')}</p>"
)
LINKS = "<ul><li><a href=/>Start</a></li><li><a href=/w>World</a></li><li><a href=/s>Sport</a></ul>"
LAYOUTS = {
    "standard tags": (
        f"<header><h1>Daily Tide</h1><nav>{LINKS}</nav></header><main><article>"
        f"{BODY.format(f'<aside><h3>See also</h3>{LINKS}</aside>')}</article>"
        f"<section id=comments><h2>2 comments</h2><article><p>{READER_COMMENT}</p></article></section>"
        "</main>"
        "<form><label>Get our letter</label><input><button>Go</button></form>"
        "<footer><p>Published by Tide Media since 1901.</p></footer>"
    ),
    "class names": (
        "<div class=cookieBanner><p>This site stores small files on your device.</p></div>"
        f"<div id=main-menu>{LINKS}</div><div class='container wide'><div class=post_content>"
        f"{BODY.format('<div class=ad-slot>Boats at half price, this week only!</div>')}</div>"
        f"<div class=comment-list><div class=comment><p>{READER_COMMENT}</p></div></div>"
        f"<div class=sidebar><h3>Weather</h3><p>Rain all week.</p></div></div>"
        "<div class=footer>Published by Tide Media.</div>"
    ),
    "no hints": (
        f"<div class=x1>{LINKS}</div><div class=q7>{BODY.format('')}</div>"
        "<div class=z3><a href=/i>Imprint</a> | <a href=/p>Privacy</a></div>"
    ),
    "nothing but the article": BODY.format(""),
}


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return train_block_labeller(read_table(spark, sample_dir, "pages"))


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        ("a<b>b</b> \n c&nbsp;&lt;d&#x3e;&amp;amp; e&copy", ["ab c <d>&amp; e©"]),
        (
            "<p><b>one<br><p>two</b> more<div>three</div>four",
            ["one", "two more", "three", "four"],
        ),
        ('<script>t="</p>"</script><style>p{}</style><!-- <p>x -->1 < 2', ["1 < 2"]),
        (
            "<p>a<svg><title>b</title><p>c</svg>d<span hidden>e</span><p style='display: none'>f",
            ["ad"],
        ),
        ("<table><tr><td>a<td>b<tr><td><ul><li>c<li>d</table>e", [*"abcde"]),
        ("<p hidden>a<p>b<br/>c<!-- never closed <p>d", ["b", "c"]),
    ],
)
def test_leaf_blocks_match_visible_text(html, texts):
    assert [block.text for block in leaf_blocks(html)] == texts


def test_unclosed_elements_are_closed_with_their_parent():
    html = "<nav class=topBar><ul><li><a>x<li>y</nav><p><b>bold<p>plain <a>it</a>"
    assert [
        (block.tag, sorted(block.path), *block[3:]) for block in leaf_blocks(html)
    ] == [
        ("li", [".bar", ".top", "a", "li", "nav", "ul"], 1, 0, 3),
        ("li", [".bar", ".top", "li", "nav", "ul"], 0, 1, 1),
        ("p", ["b", "p"], 0, 3, 1),
        ("p", ["p"], 0.25, 1, 1),
    ]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/&#;![]-?='\" \0xp9", "<p>", "</p>", "<a", "<li>", "</svg>"]
        )
    )
)
def test_parses_arbitrary_markup_without_error(fragments):
    assert all(
        block.text == block.text.strip() != ""
        for block in leaf_blocks("".join(fragments))
    )


def test_bidirectional_lstm_matches_per_sequence_reference():
    rng = np.random.default_rng(1)
    lengths = np.array([3, 0, 5, 1, 5])
    weights = lstm.init_weights(4, 3, rng)
    inputs = rng.normal(size=(lengths.sum(), 4))

    def run_lstm(sequence, direction):
        state = cell = np.zeros(3)
        for x in sequence:
            gates = (
                x @ weights["from_input"][direction]
                + state @ weights["from_state"][direction]
            )
            *gate_logits, candidate = np.split(
                gates + weights["gate_bias"][direction, 0], 4
            )
            input_gate, forget_gate, output_gate = (
                1 / (1 + np.exp(-logits)) for logits in gate_logits
            )
            cell = forget_gate * cell + input_gate * np.tanh(candidate)
            yield (state := output_gate * np.tanh(cell))

    expected = [
        np.append(forward, backward)
        for sequence in np.split(inputs, lengths.cumsum()[:-1])
        for forward, backward in zip(
            run_lstm(sequence, 0),
            reversed(list(run_lstm(sequence[::-1], 1))),
            strict=True,
        )
    ]
    assert np.allclose(
        lstm.bidirectional_forward(weights, inputs, lengths)[0], expected
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(2)
    words = random_text(1, 200).split()
    pages = [generate_page(words, random.Random(seed)) for seed in range(3)]
    labeller = BlockLabeller.fit(
        pages, LabellerSettings(hash_bits=5, hidden_size=3, epochs=3)
    )
    weights = {name: values.astype(float) for name, values in labeller.weights.items()}
    features = PageFeatures.of([page.blocks for page in pages], 5)

    def compute_margins(**overrides):
        return BlockLabeller(labeller.settings, weights | overrides).margins(features)

    upstream_gradient = rng.normal(size=features.lengths.sum())
    gradients = compute_margins()[1](upstream_gradient)
    for name, values in weights.items():
        delta = 1e-6 * rng.normal(size=values.shape)
        margins_plus, margins_minus = (
            compute_margins(**{name: values + sign * delta})[0] for sign in (1, -1)
        )
        expected = (gradients[name] * delta).sum()
        assert upstream_gradient @ (margins_plus - margins_minus) / 2 == pytest.approx(
            expected, 1e-4
        )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(model, layout):
    assert list(model.main_texts([LAYOUTS[layout]])) == [ARTICLE]


def test_accuracy_on_held_out_layouts_with_unseen_vocabulary(model):
    rng = random.Random(77)
    words = random_text(5, 5000).split()
    pages = [generate_page(words, rng) for _ in range(300)]
    predictions = np.concatenate(model.label([page.blocks for page in pages]))
    assert (
        np.mean(predictions == np.concatenate([page.is_main for page in pages])) > 0.985
    )


def test_block_label_depends_on_context(model):
    blocks = leaf_blocks(LAYOUTS["no hints"])
    duplicate = next(block for block in blocks if block.text == "Labour")
    page = [*blocks[:2], duplicate, *blocks[2:]]
    (labels,) = model.label([page])
    duplicate_labels = [
        label for block, label in zip(page, labels, strict=True) if block == duplicate
    ]
    assert duplicate_labels == [False, True]


def test_extraction_handles_edge_cases_and_very_long_pages(spark, model):
    paragraphs = [random_text(seed % 100, 30) for seed in range(10_000)]
    cases = [
        *EDGE_CASE_PAGES.items(),
        *[(LAYOUTS["standard tags"], ARTICLE)] * 2,
        (
            f"<nav>{LINKS}</nav><article><p>{'<p>'.join(paragraphs)}</article>",
            "\n".join(paragraphs),
        ),
        (
            f"<article><p>{'<span>' * 20_000}{random_text(1, 100_000)}",
            random_text(1, 100_000),
        ),
    ]
    rows = [(page_id, html, "old") for page_id, (html, _) in enumerate(cases)]
    pages = with_conflicting_columns(
        frame(spark, "page_id int, html string, text string", rows)
    )
    result = extract_main_text(pages, model)
    assert result.columns == pages.columns
    assert collect_sorted_rows(result, "page_id", "text") == list(
        enumerate(text for _, text in cases)
    )


def test_page_sample_respects_limits_and_ignores_row_order(spark):
    texts = [random_text(seed, 20) for seed in range(200)] + ["x" * 900]

    def collect_sample(rows, **limits):
        pages = frame(spark, "html string", zip(rows))
        return html_extraction._sample_pages(pages, "html", LabellerSettings(**limits))

    assert len(collect_sample(texts, sample_pages=30)) == 30
    small_sample = collect_sample(texts * 2, sample_bytes=3000)
    assert 2800 < sum(map(len, small_sample)) <= 3000 and set(small_sample) < set(
        texts[:-1]
    )
    assert collect_sample(texts[::-1], sample_bytes=3000) == small_sample
