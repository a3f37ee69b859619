"""Test HTML parsing, inference against brute-force enumeration, and extraction from unseen layouts."""

from __future__ import annotations

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhaul.llm.corpus import read_table
from tallyhaul.llm.dom import parse_page
from tallyhaul.llm.html_extraction import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    extract_page_texts,
)
from tallyhaul.llm.page_features import PRIOR_MODEL
from tallyhaul.llm.tree_model import Forest, TreeModel
from tests.llm.layouts import LAYOUTS, MAIN_TEXT
from tests.llm.support import LONG_TEXT, make_df, generate_text
from tests.support import to_sorted_tuples, nulls_first

FRAGMENTS = "<p> </p> <div> </div> <a> <li> <td> <h1> <script> </script> <!-- --> <![ < > & &#x <br/> <x-y> a".split()


def make_pages_df(spark, rows: list[tuple]):
    return make_df(spark, rows, "page_id long, url string, html string")


@pytest.fixture(scope="module")
def model(spark, data_root) -> TreeModel:
    return fit_extractor(
        label_by_markup(read_table(spark, str(data_root / "sf0.01"), "pages"))
    )


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a\n b&nbsp;<b>c</b>d<br>e </p>f<hr>g", ["a b cd e", "f", "g"]),
        (
            "<p>&lt;b&gt; &amp;amp; &#233;&#xE9;&eacute; &#00000000065;",
            ["<b> &amp; ééé A"],
        ),
        (
            '<title>t</title><script>var p = "</p>";</script><style>p{}</style><!-- <p>c -->shown',
            ["shown"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul><table><tr><td>e<td>f<tr><td>g",
            list("abcdefg"),
        ),
        ("</div><p hidden>a<p>b<span hidden>c</span><![bogus[ x ]]>", ["b"]),
    ],
)
def test_parser_extracts_visible_text_blocks(markup, blocks):
    assert [node.text for node in parse_page(markup) if node.text] == blocks


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=30))
def test_arbitrary_markup_parses_to_valid_tree(fragments):
    root, *descendants = nodes = parse_page("".join(fragments))
    assert root.parent == -1
    assert all(
        nodes[node.parent].depth == node.depth - 1 and not nodes[node.parent].text
        for node in descendants
    )


def test_sum_product_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(4)
    parents = np.array([0, 0, 1, 1, 0, 4, 5, 7, 7])
    depths = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    features = rng.normal(size=(9, 3))
    edge_types = rng.integers(2, size=9)
    model = TreeModel(rng.normal(size=3), rng.normal(size=(2, 2, 2)))
    states = np.array(list(product((0, 1), repeat=9)))
    weights = np.exp(
        states @ features @ model.weights
        + model.edges[edge_types, states[:, parents], states] @ (depths > 0)
    )
    node_marginals, edge_marginals = model.marginals(
        Forest(parents, depths), features, edge_types
    )
    assert node_marginals == pytest.approx(weights @ states / weights.sum())
    assert edge_marginals[:, 0, 1] == pytest.approx(
        weights @ (states > states[:, parents]) / weights.sum()
    )


def test_model_trained_on_one_site_generalizes_to_unseen_layouts(spark, model):
    pages = make_pages_df(
        spark,
        [
            (page_id, name, markup)
            for page_id, (name, markup) in enumerate(LAYOUTS.items())
        ],
    )
    assert dict(
        to_sorted_tuples(extract_main_text(pages, model), "url", "text")
    ) == dict.fromkeys(LAYOUTS, MAIN_TEXT)


def test_training_labels_determine_extracted_content(spark):
    def make_labelled_page(seed: int) -> tuple[str, str]:
        headline = generate_text(seed, 6)
        first = generate_text(seed + 100, 40)
        second = generate_text(seed + 200, seed)
        return (
            f"<article><h1>{headline}</h1><p>{first}</p><p>{second}</p></article>",
            f"{first}\n\n{second}",
        )

    train_df = make_df(
        spark,
        [*map(make_labelled_page, range(1, 20)), (None, "x"), ("<p>x", None)],
        "html string, main_text string",
    )
    markup, body_text = make_labelled_page(25)
    test_df = make_pages_df(spark, [(1, "", markup)])
    assert to_sorted_tuples(
        extract_main_text(test_df, fit_extractor(train_df)), "text"
    ) == [(body_text,)]
    assert to_sorted_tuples(extract_main_text(test_df, PRIOR_MODEL), "text") != [
        (body_text,)
    ]


def test_extracts_edge_case_pages_without_truncation(spark):
    paragraphs = [generate_text(seed, 20) for seed in range(3000)]
    cases = [
        (None, None, None, ""),
        (1, "empty", "", ""),
        (2, "no article", "<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
        *[(3, "twice", "<p>Only this line.", "Only this line.")] * 2,
        (4, "long", f"<article><p>{LONG_TEXT}", LONG_TEXT),
        (5, "wide", "<article><p>" + "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        (6, "deep", "<article>" + "<div>" * 3000 + paragraphs[0], paragraphs[0]),
    ]
    pages = make_pages_df(spark, [case[:3] for case in cases])
    extracted_df = extract_main_text(pages, fit_extractor(label_by_markup(pages)))
    assert to_sorted_tuples(extracted_df) == sorted(
        ((page_id, url, text) for page_id, url, _, text in cases), key=nulls_first
    )


def test_empty_input_returns_no_rows(spark):
    pages = make_pages_df(spark, [])
    assert (
        to_sorted_tuples(
            extract_main_text(pages, fit_extractor(label_by_markup(pages)))
        )
        == []
    )


def test_query_extracts_article_text_from_each_sample_page(spark, data_root):
    def extract_article_text(markup: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    data_dir = str(data_root / "sf0.1")
    pages = read_table(spark, data_dir, "pages").collect()
    expected = sorted(
        (page_id, url, text := extract_article_text(markup), len(text))
        for page_id, url, markup in pages
    )
    assert to_sorted_tuples(extract_page_texts(spark, data_dir)) == expected
