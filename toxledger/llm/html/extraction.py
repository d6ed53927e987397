"""Train the DOM node classifier and select a consistent set of content nodes from its scores."""

import math
from collections.abc import Iterable
from functools import cache
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from toxledger.llm.html.boosting import BoostedTrees, fit_boosted_trees
from toxledger.llm.html.dom import Forest, join_text_pieces, parse_pages
from toxledger.llm.html.features import ForestIndex, compute_node_features
from toxledger.llm.html.layouts import generate_example_pages
from toxledger.llm.html.names import NameModel
from toxledger.llm.workers import with_computed_columns, encode_utf8


class ContentModel(NamedTuple):
    """Attribute token weights, and the boosted trees that include them among their features."""

    names: NameModel
    trees: BoostedTrees


def extract_main_text(pages: DataFrame, model: ContentModel | None = None) -> DataFrame:
    """Add a ``text`` column with each full ``html`` page's article, minus menus, ads and comments.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A ``<br>`` ends a block. The default ``model`` is :func:`layout_model`.

    A null or empty page, or one without an article, gives an empty string, and empty input gives
    empty output. Rows are processed independently, regardless of id, with no shuffle. An existing
    ``text`` column is replaced, and all other columns are preserved.
    """
    model = model or layout_model()

    def extract_batch(documents: list[bytes]) -> dict:
        return {
            "text": predict_main_texts(
                [html.decode(errors="replace") for html in documents], model
            )
        }

    return with_computed_columns(
        pages, [encode_utf8("html")], extract_batch, "text string"
    )


def fit_content_model(labeled_pages: DataFrame, max_pages: int = 1_000) -> ContentModel:
    """Train on a hash-based sample of up to ``max_pages`` rows of ``html`` and its main ``text``."""
    valid_pages = labeled_pages.select("html", "text").dropna()
    sample = valid_pages.orderBy(xxhash64("html", "text")).limit(max_pages).collect()
    if not sample:
        raise ValueError("There is no labelled page to learn from")
    return _fit(sample)


@cache
def layout_model(pages: int = 1_500) -> ContentModel:
    """Return a model trained on the given number of synthetic pages with common layouts."""
    return _fit(generate_example_pages(pages))


def predict_main_texts(pages: list[str], model: ContentModel) -> list[str]:
    """Return the main text of each page."""
    forest = parse_pages(pages, model.names.is_suspect)
    parents = forest.parents.tolist()
    log_odds = model.trees.log_odds(compute_node_features(forest, model.names))
    is_selected = select_best_subtrees(parents, log_odds.tolist(), forest.texts)
    lines = {node: text for node, text in enumerate(forest.texts) if is_selected[node]}
    for first_leaf, pieces in forest.spliced.items():
        lines |= {leaf: "" for leaf, _ in pieces}
        lines[first_leaf] = join_text_pieces(
            data if leaf and is_selected[leaf] else " " for leaf, data in pieces
        )

    lines_by_page: list[list[str]] = []
    for node, parent in enumerate(parents):
        if parent < 0:
            lines_by_page.append([])
        if line := lines.get(node):
            lines_by_page[-1].append(line)
    return ["\n".join(page_lines) for page_lines in lines_by_page]


def select_best_subtrees(
    parents: list[int], log_odds: list[float], texts: list[str]
) -> list[bool]:
    """Return a mask of the most likely set of content nodes that satisfies the tree constraints.

    A node can be selected only with its parent, and an element only with at least one child. Gains
    are accumulated bottom-up, and the selection is then recovered top-down.
    """
    gains = list(log_odds)
    best_child = [-1] * len(parents)
    best_gain = [-math.inf] * len(parents)
    for node in reversed(range(len(parents))):
        if not texts[node]:
            gains[node] += min(0.0, best_gain[node])
        if (parent := parents[node]) >= 0:
            gains[parent] += max(0.0, gains[node])
            if gains[node] >= best_gain[parent]:
                best_child[parent], best_gain[parent] = node, gains[node]

    is_selected: list[bool] = []
    for node, (parent, gain) in enumerate(zip(parents, gains)):
        if parent < 0:
            is_selected.append(gain > 0)
        else:
            is_selected.append(
                is_selected[parent] and (gain > 0 or best_child[parent] == node)
            )
    return is_selected


def _fit(examples: Iterable[tuple[str, str]]) -> ContentModel:
    """Fit the token weights on unsplit blocks, then reparse the pages and fit the trees.

    The token weights come first because they determine which inline elements become nodes.
    """
    pages, articles = zip(*examples)
    forest = parse_pages(pages)
    is_text = np.array([bool(text) for text in forest.texts])
    elements = np.flatnonzero(~is_text & (ForestIndex(forest).below(is_text) > 0))
    tokens = [forest.names[node] for node in elements]
    name_model = NameModel.fit(tokens, _label_nodes(forest, articles)[elements])

    forest = parse_pages(pages, name_model.is_suspect)
    trees = fit_boosted_trees(
        compute_node_features(forest, name_model), _label_nodes(forest, articles)
    )
    return ContentModel(name_model, trees)


def _label_nodes(forest: Forest, articles: Iterable[str]) -> np.ndarray:
    """Label a node positive if a leaf in its subtree is a line of the main text, or part of one."""
    lines_by_page = [set(article.split("\n")) - {""} for article in articles]
    page_indices = np.cumsum(forest.parents < 0) - 1
    is_main = np.array(
        [text in lines_by_page[page] for text, page in zip(forest.texts, page_indices)]
    )
    for first_leaf, pieces in forest.spliced.items():
        if (
            join_text_pieces(data for _, data in pieces)
            in lines_by_page[page_indices[first_leaf]]
        ):
            is_main[[leaf for leaf, _ in pieces if leaf]] = True
    return ForestIndex(forest).below(is_main) > 0
