"""Compute features for each DOM node from its subtree, attributes, depth, siblings and position."""

import numpy as np

from toxledger.llm import arrays
from toxledger.llm.html.dom import BLOCK_KINDS, KIND_IDS, Forest
from toxledger.llm.html.names import SIGNIFICANT_WEIGHT, NameModel

_ENCLOSING_KINDS = ("article", "header", "form", "furniture", "list")


class ForestIndex:
    """Vectorized aggregations and lookups over all nodes of a forest, fast even for deep trees."""

    def __init__(self, forest: Forest):
        self.nodes = np.arange(len(forest.parents))
        self.ends = forest.ends
        self.roots = np.maximum.accumulate(np.where(forest.parents < 0, self.nodes, 0))
        self.parents = np.where(forest.parents < 0, self.nodes, forest.parents)

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = arrays.lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def above(self, flags: np.ndarray) -> np.ndarray:
        """Count the flagged nodes among each node and its ancestors."""
        end_counts = np.bincount(self.ends[flags], minlength=len(flags) + 1)[:-1]
        return np.cumsum(flags - end_counts)

    def nearest(self, flags: np.ndarray) -> np.ndarray:
        """Return each node's nearest flagged ancestor, including itself, or its root if none."""
        pointers = np.where(flags, self.nodes, self.parents)
        while not np.array_equal(next_pointers := pointers[pointers], pointers):
            pointers = next_pointers
        return pointers

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """For each node, return the highest-scoring node of its page. Ties go to the first."""
        return np.lexsort((-scores, self.roots))[self.roots]

    def contains(self, outer: np.ndarray, inner: np.ndarray) -> np.ndarray:
        """Return whether each ``inner`` node is the ``outer`` node or one of its descendants."""
        return (outer <= inner) & (inner < self.ends[outer])


def compute_node_features(forest: Forest, name_model: NameModel) -> np.ndarray:
    """Return a matrix with a row per feature and a column per node. Text is used only for length."""
    index = ForestIndex(forest)
    is_text = np.array([bool(text) for text in forest.texts])
    own_chars = np.array([len(text) for text in forest.texts])
    is_kind = {kind: forest.kinds == KIND_IDS[kind] for kind in BLOCK_KINDS}
    scores_by_tokens = {
        tokens: name_model.scores(tokens) for tokens in set(forest.names)
    }
    name_scores = np.array([scores_by_tokens[tokens] for tokens in forest.names]).T
    has_positive_name = name_scores[0] > SIGNIFICANT_WEIGHT
    has_negative_name = name_scores[0] < -SIGNIFICANT_WEIGHT

    char_counts = index.below(own_chars)
    block_counts = index.below(is_text)
    link_density = _safe_ratio(index.below(forest.link_chars), char_counts)
    page_share = _safe_ratio(char_counts, char_counts[index.roots])
    is_body = ~is_text & (is_kind["article"] | is_kind["main"])
    is_content = is_body | (~is_text & has_positive_name)

    # A nested article is a reply, and a comment thread contains only replies and headings.
    in_reply = index.above(~is_text & is_kind["article"]) > 1
    reply_share = _safe_ratio(index.below(own_chars * in_reply), char_counts)
    is_thread = (reply_share > 0) & (
        index.below(is_text & ~in_reply & ~is_kind["heading"]) == 0
    )
    is_boilerplate = is_kind["furniture"] | is_kind["header"] | is_kind["form"]
    is_boilerplate = ~is_text & (is_boilerplate | has_negative_name | is_thread)

    # Apparent boilerplate with a title and other content, e.g. class="with-sidebar", is a wrapper.
    title_counts = index.below(is_text & is_kind["title"])
    content_counts = index.below(is_content)
    paragraph_counts = index.below(is_text & is_kind["paragraph"])
    is_wrapper = (
        (title_counts > 0)
        & (block_counts > 1)
        & ((content_counts > 0) | (paragraph_counts > 1))
    )
    in_boilerplate = index.above(is_boilerplate & ~is_wrapper) > 0
    nearest_boilerplate = index.nearest(is_boilerplate)
    content_depth = index.above(is_content)
    own_plain_chars = np.where(in_boilerplate, 0, own_chars - forest.link_chars)
    plain_char_counts = index.below(own_plain_chars)

    title_node = index.best_of_page(
        is_text * is_kind["title"] * (1 + ~in_boilerplate + content_depth)
    )
    has_title = title_counts[index.roots] > 0
    body_depth = index.above(is_body) + index.above(
        is_content & index.contains(index.nodes, title_node)
    )
    densest_node = _find_densest_elements(
        index,
        own_plain_chars
        * (1 + content_depth + 4 * body_depth)
        * (1 + is_kind["paragraph"]),
    )
    titled_ancestor = index.nearest(
        index.contains(index.nodes, np.where(has_title, title_node, densest_node))
    )[densest_node]

    features = [
        is_text,
        *is_kind.values(),
        *name_scores,
        has_positive_name,
        has_negative_name,
        *(
            index.above(flags & ~is_text)
            for flags in (has_positive_name, has_negative_name)
        ),
        name_scores[0][nearest_boilerplate],
        in_reply,
        reply_share,
        reply_share[index.parents],
        *(index.above(is_kind[kind]) > 0 for kind in _ENCLOSING_KINDS),
        index.above(~is_text),
        char_counts,
        block_counts,
        link_density,
        link_density[index.parents],
        page_share,
        _safe_ratio(char_counts, block_counts),
        _safe_ratio(char_counts, index.ends - index.nodes),
        _safe_ratio(plain_char_counts, char_counts),
        _safe_ratio(plain_char_counts, plain_char_counts[index.roots]),
        title_counts,
        content_counts,
        paragraph_counts,
        has_title,
        in_boilerplate,
        content_depth,
        index.above(is_body),
        index.below(is_body & ~in_boilerplate)[index.roots],
        index.below(is_content & ~in_boilerplate)[index.roots],
        index.nearest(is_content) > nearest_boilerplate,
        page_share[nearest_boilerplate],
        index.contains(nearest_boilerplate, densest_node),
        index.contains(nearest_boilerplate, title_node),
        *_compute_position_features(index, densest_node),
        *_compute_position_features(index, titled_ancestor),
        *_compute_position_features(index, index.nearest(is_content)[densest_node]),
        *_compute_position_features(index, index.parents[title_node]),
        index.contains(index.nodes, title_node),
        *_compute_sibling_stats(
            forest.parents, [char_counts, link_density, is_kind["paragraph"]]
        ),
        _safe_ratio(char_counts, char_counts[index.parents]),
    ]
    return np.array(features, np.float32)


def _find_densest_elements(index: ForestIndex, weights: np.ndarray) -> np.ndarray:
    """Find the element of each page with the most descendant text, discounting deeper text."""
    scores = np.zeros(len(weights))
    ancestors = index.parents
    for decay in (1, 0.6, 0.4):
        above_root = ancestors == index.parents[ancestors] if decay < 1 else False
        ancestors = index.parents[ancestors]
        scores += decay * np.bincount(
            ancestors, np.where(above_root, 0, weights), len(weights)
        )
    return index.best_of_page(scores)


def _compute_position_features(
    index: ForestIndex, reference_node: np.ndarray
) -> list[np.ndarray]:
    return [
        index.contains(reference_node, index.nodes),
        index.contains(index.nodes, reference_node),
        index.contains(index.parents[reference_node], index.nodes),
        index.parents == index.parents[reference_node],
        index.nodes - reference_node,
    ]


def _compute_sibling_stats(
    parents: np.ndarray, metrics: list[np.ndarray]
) -> list[np.ndarray]:
    """Return sibling counts before and after each node, and each metric's lag, lead and mean."""
    order = np.argsort(parents, kind="stable")
    is_first_sibling = arrays.run_start_mask(parents[order])
    group_ids = np.cumsum(is_first_sibling) - 1
    group_sizes = np.bincount(group_ids)[group_ids]
    num_preceding = np.arange(len(order)) - np.flatnonzero(is_first_sibling)[group_ids]
    features = [num_preceding, group_sizes - num_preceding - 1]
    for metric in metrics:
        values = metric[order].astype(float)
        features.append(np.where(is_first_sibling, -1, np.roll(values, 1)))
        features.append(
            np.where(np.roll(is_first_sibling, -1), -1, np.roll(values, -1))
        )
        features.append(np.bincount(group_ids, values)[group_ids] / group_sizes)
    inverse_order = np.argsort(order)
    return [feature[inverse_order] for feature in features]


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
