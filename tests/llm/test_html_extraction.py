from itertools import pairwise, product

import numpy as np
import pytest

from gaugeline.llm.crf import ChainCrf, compute_marginals
from gaugeline.llm.html_blocks import parse_blocks
from gaugeline.llm.html_extraction import (
    extract_text,
    train_extractor,
    train_extractor_on_markup,
)
from gaugeline.llm.page_labels import label_pages
from gaugeline.llm.queries import read_table
from tests.llm.corpus import collect_sorted_by_id, generate_text, table

PAGE_SCHEMA = {"page_id": "int64", "url": "string", "html": "string", "text": "string"}
ONE, TWO, THREE, OTHER = (f"{generate_text(seed, 45)}." for seed in range(4))
NAV_HTML = '<ul><li><a href="/">Home</a><li><a href="/news">News</a><li><a href="/about">About us</a></ul>'


@pytest.fixture(scope="module")
def model(spark, sample_snapshot):
    return train_extractor_on_markup(read_table(spark, sample_snapshot, "pages"))


def run_extraction(spark, model, pages):
    rows = collect_sorted_by_id(
        extract_text(
            table(
                spark,
                PAGE_SCHEMA,
                [(page_id, None, html) for page_id, html in enumerate(pages)],
            ),
            model,
        )
    )
    assert all(row.n_chars == len(row.text) for row in rows)
    return [row.text for row in rows]


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p>a <b>bo</b>ld\n\t word<P>next<br/>line", ["a bold word", "next", "line"]),
        ("&lt;p&gt; &amp;amp; &#233;&#x1F600;&nbsp;&nope;", ["<p> &amp; é😀 &nope;"]),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>no -->yes',
            ["yes"],
        ),
        ('<div title="a>b">1 < 2</div></span></div>after', ["1 < 2", "after"]),
        (
            "<p>a<svg><text>no</text></svg>b<span hidden>n<span>o</span>!</span>c<svg/>d",
            ["abcd"],
        ),
        ('<div style="display: none"><p>no</div>yes<!-- open', ["yes"]),
        ("<table><tr><td>a<td>b<tr><td>c</table><p>cut <a hre", ["a", "b", "c", "cut"]),
        pytest.param(
            "<div>" * 20_000 + "deep" + "</span>" * 20_000, ["deep"], id="deep"
        ),
        pytest.param("&#" + "9" * 5000 + ";", ["\ufffd"], id="endless reference"),
    ],
)
def test_parse_blocks_handles_markup_edge_cases(html, blocks):
    assert [block.text for block in parse_blocks(html)] == blocks


def test_crf_decoding_and_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    for length in range(1, 8):
        scores, transitions = rng.normal(0, 2, 8), rng.normal(0, 2, (2, 2))
        label_sequences = np.array(list(product([0, 1], repeat=length)))
        sequence_scores = label_sequences @ scores[:length] + [
            sum(transitions[pair] for pair in pairwise(labels))
            for labels in label_sequences
        ]
        crf = ChainCrf(
            {str(i): score for i, score in enumerate(scores.tolist())},
            transitions.tolist(),
        )
        assert (
            crf.decode([str(i), "unseen"] for i in range(length))
            == label_sequences[sequence_scores.argmax()].tolist()
        )

        probabilities = np.exp(sequence_scores) / np.exp(sequence_scores).sum()
        marginals, transition_counts = compute_marginals(
            scores[:, None], np.arange(8)[:, None] < length, transitions
        )
        assert marginals[:length, 0] == pytest.approx(probabilities @ label_sequences)
        assert transition_counts[0, 1] == pytest.approx(
            probabilities @ (np.diff(label_sequences) == 1).sum(axis=1)
        )


def test_extracts_main_text_from_unseen_layouts(spark, model):
    article_html = f"<h1>Title</h1><p>{ONE}</p><p>Yes.</p><p>{TWO}</p>"
    pages = [
        f"""<header><h1>Site</h1><nav>{NAV_HTML}</nav></header><main><article>{article_html}<div class="ad-slot">{OTHER}</div>
        <p>{THREE}</p><section id="comments"><article><p>{OTHER}</p></article></section></article>
        <aside><p>{OTHER}</p></aside></main><form><label>Mail</label><input></form><footer>{OTHER}</footer>""",
        f"""<body class="has-sidebar"><div id="cookieBanner">We use cookies.</div><div class="top-menu">{NAV_HTML}</div>
        <div class="post-body">{article_html}<blockquote>{THREE}</blockquote></div><div class="sidebar"><p>{OTHER}</p></div>
        <div class="comment-list">{f"<p>{OTHER}</p>" * 9}</div><div id="footer">Contact</div>""",
        f"<div>{NAV_HTML}</div><div>{article_html}<p>{THREE}</p></div><div>{NAV_HTML}</div><div>&copy; 2020 Someone</div>",
        f"<table><tr><td>{NAV_HTML}<td><h1>Title</h1>{ONE}<br>Yes.<br>{TWO}<br><br>{THREE}</table><p>Copyright 2020",
        f'<form><div class="nav">{NAV_HTML}</div><div id="content">{article_html}<ul><li>{THREE}</ul></div></form>',
        f"""<nav>{NAV_HTML}</nav><div class="layout sidebar-left"><div class="sidebar"><p>{OTHER}</p></div>
        <article class="comments-open">{article_html}<p>{THREE}</p></article></div><footer>Contact</footer>""",
        f"{article_html}<p>{THREE}",
    ]
    assert run_extraction(spark, model, pages) == [
        f"Title\n{ONE}\nYes.\n{TWO}\n{THREE}"
    ] * len(pages)


def test_keeps_all_article_text_and_drops_boilerplate(spark, model):
    lines = [
        "a | b | c",
        "All rights reserved.",
        "same",
        "same",
        *map(str, range(5000)),
    ]
    pages = [
        f"<nav>{NAV_HTML}</nav><article><p>{'<p>'.join(lines)}</article>",
        "<article>x</article>",
    ]
    pages += [None, "", "<p> </p>", f"<nav>{NAV_HTML}</nav>"]
    pages += [f"<nav>{NAV_HTML}</nav><article></article><footer>{ONE}</footer>"]
    assert run_extraction(spark, model, pages) == [
        "\n".join(lines),
        "x",
        "",
        "",
        "",
        "",
        "",
    ]


def test_precision_and_recall_on_held_out_layouts(spark, model):
    source_html = "".join(f"<p>{generate_text(seed, 5 + seed)}." for seed in range(80))
    pages = list(label_pages([source_html], layouts=300, seed=99))
    predicted_lines = [
        set(text.split("\n"))
        for text in run_extraction(spark, model, [page.html for page in pages])
    ]
    expected_lines = [set(page.text.split("\n")) for page in pages]
    true_positives = sum(
        len(predicted & expected)
        for predicted, expected in zip(predicted_lines, expected_lines)
    )
    assert true_positives > 0.97 * sum(map(len, expected_lines))
    assert true_positives > 0.97 * sum(map(len, predicted_lines))


def test_training_labels_determine_main_text(spark):
    def make_page(seed):
        return f"<article><p>{generate_text(seed)}</p></article><aside><p>{generate_text(-seed, 9)}</p></aside>"

    trained_model = train_extractor(
        table(
            spark,
            PAGE_SCHEMA,
            [(i, None, make_page(i), generate_text(-i, 9)) for i in range(1, 20)],
        )
    )
    assert run_extraction(spark, trained_model, [make_page(50)]) == [
        generate_text(-50, 9)
    ]
