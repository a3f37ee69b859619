"""Main content extraction from web pages, using a graphical model over each page's DOM tree.

Each node has a binary content label. Parent-child potentials let a short line inherit the label of its enclosing
article, and a long one that of its sidebar. Sum-product computes each block's content probability given the whole page.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhaul.llm.corpus import sample_labelled_rows, read_table, sanitize_text
from tallyhaul.llm.dom import ARTICLE, CHROME, CONTENT_NAME, Node, parse_page
from tallyhaul.llm.page_features import PRIOR_MODEL, Pages
from tallyhaul.llm.tree_model import TreeModel
from tallyhaul.llm.workers import sliced_udf
from tallyhaul.sources.scratch import stash

BLOCK_SEPARATOR = "\n\n"
MAX_TRAINING_PAGES = 200
MAX_TRAINING_PAGE_BYTES = 256 << 10
MAX_TRAINING_PAGE_DEPTH = 100
PRIOR_STRENGTH = 0.02

_MARKUP_HINT_FLAGS = ARTICLE | CONTENT_NAME | CHROME

type _Example = tuple[list[Node], list[bool]]


def label_by_markup(
    pages: DataFrame, sample_size: int = MAX_TRAINING_PAGES
) -> DataFrame:
    """Derive weak labels from markup for a deterministic sample of pages, returning ``html`` and ``main_text``.

    Intended for unlabelled corpora: text inside an article or main element and outside boilerplate, such as
    navigation or adverts, is treated as the main text. Sampled pages with no such text are dropped.
    """

    def extract_article_text(column: pa.Array) -> pa.Array:
        parsed = _parse_pages(column)
        features = parsed.features()
        return _join_blocks(
            parsed.texts(features["in_article"] & ~features["in_chrome"])
        )

    sample = sample_labelled_rows(
        pages, pages.select("page_id").distinct(), "page_id", "html", sample_size
    )
    labelled = sample.select(
        "html",
        sliced_udf(pages.sparkSession, extract_article_text, "string")("html").alias(
            "main_text"
        ),
    )
    return stash(labelled).filter(F.col("main_text") != "")


def fit_extractor(
    labelled: DataFrame,
    max_pages: int = MAX_TRAINING_PAGES,
    max_page_bytes: int = MAX_TRAINING_PAGE_BYTES,
) -> TreeModel:
    """Train on up to ``max_pages`` pages with a known ``main_text`` and at most ``max_page_bytes`` of ``html`` each.

    A block is labelled as content if it matches a blank-line-delimited block of the main text. Rows with nulls and
    pages nested deeper than ``MAX_TRAINING_PAGE_DEPTH`` are skipped. Returns the prior model if no pages remain.
    """
    valid_pages = (
        labelled.select("html", "main_text")
        .dropna()
        .filter(F.octet_length("html") <= max_page_bytes)
    )
    sample = [
        _build_labelled_tree(*page)
        for page in stash(
            valid_pages.orderBy(F.xxhash64("html")).limit(max_pages)
        ).collect()
    ]
    examples = [
        (nodes, labels)
        for nodes, labels in sample
        if all(node.depth <= MAX_TRAINING_PAGE_DEPTH for node in nodes)
    ]
    if not examples:
        return PRIOR_MODEL
    trees, labels = zip(
        *(variant for example in examples for variant in _augment_example(*example))
    )
    pages = Pages(trees)
    return PRIOR_MODEL.fitted(
        pages.forest,
        pages.matrix(),
        pages.kinds,
        pages.states(np.concatenate(labels)),
        PRIOR_STRENGTH,
    )


def extract_main_text(
    pages: DataFrame, model: TreeModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` per row, keeping blocks whose content probability exceeds ``threshold``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined by blank lines.
    Pages are parsed in full regardless of length or depth. Null or empty ``html``, or a page with no article, yields
    an empty string. Ids and URLs pass through unchanged, even if null or duplicated. No shuffle is required.
    """

    def extract_batch(column: pa.Array) -> pa.Array:
        parsed = _parse_pages(column)
        probabilities, _ = model.marginals(parsed.forest, parsed.matrix(), parsed.kinds)
        return _join_blocks(parsed.texts(probabilities > threshold))

    text = sliced_udf(pages.sparkSession, extract_batch, "string")(
        sanitize_text("html")
    )
    return pages.select("page_id", "url", text.alias("text"))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing menus, adverts, comments and markup."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_extractor(label_by_markup(pages)))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def _parse_pages(column: pa.Array) -> Pages:
    return Pages([parse_page(html) for html in column.to_pylist()])


def _join_blocks(pages: list[list[str]]) -> pa.Array:
    return pa.array(map(BLOCK_SEPARATOR.join, pages), pa.string())


def _build_labelled_tree(html: str, main_text: str) -> _Example:
    """Return the page's nodes and labels indicating which ones appear in ``main_text``.

    If a block occurs more often in the page than in the main text, only the most probable occurrences are content.
    """
    page = Pages([parse_page(html)])
    probabilities, _ = PRIOR_MODEL.marginals(page.forest, page.matrix(), page.kinds)
    remaining_counts = Counter(
        " ".join(block.split())
        for block in main_text.split(BLOCK_SEPARATOR)
        if block.strip()
    )
    labels = [False] * len(probabilities)
    for index in np.argsort(-probabilities, kind="stable"):
        labels[index] = remaining_counts[page.nodes[index].text] > 0
        remaining_counts[page.nodes[index].text] -= 1
    return page.nodes, labels


def _augment_example(nodes: list[Node], labels: list[bool]) -> Iterator[_Example]:
    """Yield a labelled page and synthetic variants of it, so the model generalises from a few layouts.

    One variant strips the markup hints, forcing the model to rely on text features. The other copies the content into
    a comment section beside the last paragraph, as a negative example of prose inside an article.
    """
    yield nodes, labels
    yield [
        replace(node, marks=node.marks & ~_MARKUP_HINT_FLAGS) for node in nodes
    ], labels
    if content := [node for node, label in zip(nodes, labels) if label]:
        container_index = max(nodes[content[-1].parent].parent, 0)
        depth = nodes[container_index].depth
        augmented = [*nodes, Node(container_index, depth + 1, CHROME)]
        for block in content:
            augmented += [
                Node(len(nodes), depth + 2),
                replace(block, parent=len(augmented), depth=depth + 3),
            ]
        yield augmented, labels + [False] * (len(augmented) - len(nodes))
