"""Per-node markup and text features for the content extraction model."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tallyhaul.llm.dom import ARTICLE, CHROME, CONTENT_NAME, HEADING, TITLE, Node
from tallyhaul.llm.ragged import lengths_to_offsets
from tallyhaul.llm.tree_model import Forest, TreeModel

# Feature weights before training. This is a weak prior that only persists where the labelled pages give no signal.
PRIOR_WEIGHTS = {
    "bias": -0.5,
    "in_article": 2.0,
    "beside_article": -2.0,
    "in_chrome": -4.0,
    "in_content_name": 1.0,
    "in_densest": 1.5,
    "above_densest": 0.0,
    "in_heading": 0.0,
    "in_title": 1.0,
    "link_share": -1.0,
    "block_length": 0.0,
    "page_share": 0.0,
}
# There are two edge types: to an element and to a text block. Both initially favour matching parent and child labels.
PRIOR_MODEL = TreeModel(
    np.array(list(PRIOR_WEIGHTS.values())), np.array([np.eye(2), np.eye(2)])
)

_TYPICAL_BLOCK_CHARACTERS = 80
_HEADLINE_FACTOR = 5


class Pages:
    """A batch of parsed pages, stored as a single forest of DOM trees."""

    def __init__(self, pages: Sequence[list[Node]]) -> None:
        self.nodes = [node for page in pages for node in page]
        self.offsets = lengths_to_offsets([len(page) for page in pages])
        node_attrs = [
            (node.parent, node.depth, node.marks, len(node.text), node.linked)
            for node in self.nodes
        ]
        parents, depths, self._marks, self._own_length, self._own_linked = np.array(
            node_attrs
        ).T
        self._root = np.repeat(self.offsets[:-1], np.diff(self.offsets))
        self.forest = Forest(np.maximum(parents, 0) + self._root, depths)
        self.is_text = self._own_length > 0
        self.kinds = self.is_text.astype(int)

    def features(self) -> dict[str, np.ndarray]:
        """Compute each feature in ``PRIOR_WEIGHTS`` for every node."""
        gather_up = self.forest.gather_up
        pass_down = self.forest.pass_down
        text_length = np.maximum(gather_up(self._own_length), 1)
        link_length = gather_up(self._own_linked)
        in_chrome = pass_down(self._chrome(text_length))
        prose_length = (self._own_length - self._own_linked) * ~in_chrome
        is_article = self._marked(ARTICLE) & ~in_chrome
        article_counts = gather_up(is_article.astype(int))
        # When a main element contains an article, the innermost element is the stronger signal.
        in_article = pass_down(is_article & (article_counts == 1))
        is_densest = self._densest(prose_length)
        return {
            "bias": np.ones(len(text_length)),
            "in_article": in_article,
            "beside_article": (article_counts[self._root] > 0)
            & (article_counts == 0)
            & ~pass_down(is_article),
            "in_chrome": in_chrome,
            "in_content_name": pass_down(self._marked(CONTENT_NAME)),
            "in_densest": pass_down(is_densest),
            "above_densest": gather_up(is_densest, np.maximum) & ~is_densest,
            "in_heading": pass_down(self._marked(HEADING)),
            "in_title": pass_down(self._marked(TITLE)),
            "link_share": link_length / text_length,
            "block_length": np.tanh(
                np.log(
                    text_length
                    / np.maximum(gather_up(self.kinds), 1)
                    / _TYPICAL_BLOCK_CHARACTERS
                )
            ),
            "page_share": gather_up(prose_length)
            / np.maximum(gather_up(prose_length)[self._root], 1),
        }

    def matrix(self) -> np.ndarray:
        """Return the feature matrix, with one row per node."""
        features = self.features()
        return np.column_stack([features[name] for name in PRIOR_WEIGHTS])

    def states(self, is_content: np.ndarray) -> np.ndarray:
        """Propagate text labels to elements: 1 on the paths from the innermost element containing all content to each block."""
        content_counts = self.forest.gather_up((is_content & self.is_text).astype(int))
        states = (content_counts > 0).astype(int)
        contains_all = (
            (content_counts == content_counts[self._root])
            & ~self.is_text
            & (np.arange(len(content_counts)) != self._root)
        )
        states[self.forest.parents[contains_all]] = 0
        return states

    def texts(self, is_content: np.ndarray) -> list[list[str]]:
        """Return the selected text blocks of each page, in document order."""
        content_indices = np.flatnonzero(is_content & self.is_text)
        indices_by_page = np.split(
            content_indices, np.searchsorted(content_indices, self.offsets[1:-1])
        )
        return [
            [self.nodes[index].text for index in page_indices.tolist()]
            for page_indices in indices_by_page
        ]

    def _marked(self, flags: int) -> np.ndarray:
        return self._marks & flags > 0

    def _chrome(self, text_length: np.ndarray) -> np.ndarray:
        """Return a mask of boilerplate elements, excluding those that wrap the article or its headline.

        Whole pages can be wrapped in forms or in classes like "with-sidebar", and headlines in headers.
        """
        gather_up = self.forest.gather_up
        pass_down = self.forest.pass_down
        has_title, has_article = (
            gather_up(self._marked(flag), np.maximum) for flag in (TITLE, ARTICLE)
        )
        running_count = np.cumsum(self._marked(ARTICLE | TITLE))
        wraps_first_article = has_article & (
            running_count - self._marked(ARTICLE | TITLE) == running_count[self._root]
        )
        wraps_page = (has_title | wraps_first_article) & (
            2 * text_length > text_length[self._root]
        )
        wraps_headline = has_title & pass_down(self._marked(ARTICLE | CONTENT_NAME))
        return self._marked(CHROME) & ~wraps_page & ~wraps_headline

    def _densest(self, prose_length: np.ndarray) -> np.ndarray:
        """Flag the element on each page with the most prose in its own text blocks and single-block children.

        Prose next to a headline is upweighted so that a long notice does not outscore a short article.
        """
        parents = self.forest.parents
        is_paragraph = np.bincount(parents, minlength=len(parents)) == 1
        container = np.where(is_paragraph[parents], parents[parents], parents)
        scores = np.bincount(container, prose_length, len(parents))
        n_headlines = np.bincount(
            container, self.is_text & self._marked(TITLE)[parents], len(parents)
        )
        scores[
            (n_headlines > 0)
            & (np.bincount(container, prose_length > 0, len(parents)) > n_headlines)
        ] *= _HEADLINE_FACTOR
        max_scores = np.maximum.reduceat(scores, self.offsets[:-1]).repeat(
            np.diff(self.offsets)
        )
        return (scores == max_scores) & (scores > 0)
