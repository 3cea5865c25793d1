"""DOM node features for the content model: subtree density, hints, depth, siblings and page position.

No feature depends on the vocabulary of the text, so one model works for every language.
"""

import numpy as np

from ratingflow.llm.arrays import lengths_to_offsets
from ratingflow.llm.dom import HINTS, KINDS, Forest, Node

_CONTENT_HINT_BIT = 1 << HINTS.index("content")
_SENTENCE_TERMINATORS = tuple('.!?…。！？"”»')
_COPYRIGHT_SIGN = "©"
_SHORT_RUN, _LONG_RUN = 30, 80
# A page's main container is the element with the most non-link text, weighted by each text run's depth below it.
_WEIGHT_BY_DISTANCE = (1.0, 1.0, 0.5, 0.25)
_MARGIN_DISCOUNT = 0.02


def node_features(forest: Forest) -> dict[str, np.ndarray]:
    """Return an array of per-node values for each feature, in a fixed feature order."""
    trees = _ForestArrays(forest)
    extractors = (
        _subtree_features,
        _hint_features,
        _sibling_features,
        _position_features,
    )
    return {
        name: values.astype(np.float32)
        for extract in extractors
        for name, values in extract(trees).items()
    }


class _ForestArrays:
    """Array representation of a forest, with the aggregations and ancestor lookups used to compute features."""

    def __init__(self, forest: Forest) -> None:
        self.own = Node(
            *np.array(forest.nodes, np.int64).reshape(-1, len(Node._fields)).T
        )
        self.index, self.end, self.parent = (
            np.arange(len(forest.nodes)),
            np.array(forest.ends, int),
            self.own.parent,
        )
        self.is_text = self.own.kind == KINDS.index("text")
        self.in_heading = self.is_text & self.is_a("title", "heading")[self.parent]
        self.root = self.nearest(self.parent == self.index)
        self.ends_sentence = np.array(
            [text.endswith(_SENTENCE_TERMINATORS) for text in forest.texts], bool
        )
        self.claims_rights = np.array(
            [_COPYRIGHT_SIGN in text for text in forest.texts], bool
        )
        self.chars, self.runs = self.below(self.own.chars), self.below(self.is_text)
        self.plain = self.chars - self.below(self.own.link_chars)
        self.link_share = 1 - _safe_ratio(self.plain, self.chars)
        self.page_share = _safe_ratio(self.plain, self.plain[self.root])
        self.titles, self.articles = self.below(self.is_a("title")), self.below(
            self.is_a("article")
        )
        self.controls = self.below(self.own.controls)
        # Non-link text that matches the page title counts as the headline only if no heading matches it.
        in_headline = (self.own.echoes_title > 0) & self.in_heading
        allows_fallback = (self.below(in_headline)[self.root] == 0) & (
            self.own.link_chars == 0
        )
        self.is_echo = in_headline | (self.own.echoes_title > 0) & allows_fallback
        self.echoes = self.below(self.is_echo)
        self.has_content_hint = self.own.hints & _CONTENT_HINT_BIT > 0
        has_boilerplate_hint = self.own.hints > _CONTENT_HINT_BIT
        # A boilerplate hint, such as a "sidebar-right" class or a form, can appear on the article or an ancestor.
        has_most_text = (self.runs > 4) & (self.page_share > 0.5) | (
            self.chars == self.chars[self.root]
        )
        self.is_wrapper = (
            has_boilerplate_hint
            & (self.titles > 0)
            & (has_most_text | (self.articles > 0))
        )
        self.margin = self.nearest(has_boilerplate_hint & ~self.is_wrapper)
        self.in_margin = self.margin != self.root
        unmarked_chars = self.below(
            (self.own.chars - self.own.link_chars) * ~self.in_margin
        )
        self.unmarked_share = _safe_ratio(unmarked_chars, unmarked_chars[self.root])

    def is_a(self, *kinds: str) -> np.ndarray:
        """Return a mask of the nodes whose kind is in ``kinds``."""
        return np.isin(self.own.kind, [KINDS.index(kind) for kind in kinds])

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, mask: np.ndarray) -> np.ndarray:
        """Count each node's ancestors selected by ``mask``, including the node itself."""
        return np.cumsum(
            mask - np.bincount(self.end[mask], minlength=len(mask) + 1)[:-1]
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor selected by ``mask``, including itself, or its root if there is none."""
        ancestors = np.where(mask, self.index, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def best_of_page(self, scores: np.ndarray) -> np.ndarray:
        """Return the highest-scoring node on each node's page, breaking ties by document order."""
        order = np.lexsort((-scores, self.root))
        return order[self.root]

    def holds(self, descendant: np.ndarray) -> np.ndarray:
        """Return whether each node is ``descendant`` or one of its ancestors."""
        return (self.index <= descendant) & (descendant < self.end)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _subtree_features(trees: _ForestArrays) -> dict[str, np.ndarray]:
    element = np.where(trees.is_text, trees.parent, trees.index)
    return {
        "is_text": trees.is_text,
        **{f"is_{kind}": trees.is_a(kind)[element] for kind in KINDS[1:]},
        "chars": trees.chars,
        "runs": trees.runs,
        "text_density": _safe_ratio(
            trees.chars, trees.below(trees.own.inline_tags + ~trees.is_text)
        ),
        "mean_run": _safe_ratio(trees.chars, trees.runs),
        "long_run_share": _safe_ratio(
            trees.below(trees.own.chars >= _LONG_RUN), trees.runs
        ),
        "sentence_share": _safe_ratio(trees.below(trees.ends_sentence), trees.runs),
        "link_share": trees.link_share,
        "page_share": trees.page_share,
        "unmarked_share": trees.unmarked_share,
        "controls": trees.controls,
        "copyright_share": _safe_ratio(
            trees.below(trees.own.chars * trees.claims_rights), trees.chars
        ),
        "titles": trees.titles,
        "articles": trees.articles,
        "title_echoes": trees.echoes,
        "title_echoes_elsewhere": trees.echoes[trees.root] - trees.echoes,
    }


def _hint_features(trees: _ForestArrays) -> dict[str, np.ndarray]:
    margin = trees.margin
    in_margin = trees.in_margin
    depth = trees.own.depth
    content_ancestor = trees.nearest(trees.own.hints == _CONTENT_HINT_BIT)
    hint_masks = {
        name: (trees.own.hints >> bit & 1 > 0) & ~trees.is_wrapper
        for bit, name in enumerate(HINTS)
    }
    return {
        **{f"under_{name}": trees.above(mask) > 0 for name, mask in hint_masks.items()},
        "under_article": trees.above(trees.is_a("article")),
        "has_content_hint": trees.has_content_hint,
        "is_wrapper": trees.is_wrapper,
        "in_margin": in_margin,
        "margin_page_share": in_margin * trees.page_share[margin],
        "margin_titles": in_margin * trees.titles[margin],
        "margin_articles": in_margin * trees.articles[margin],
        "content_below_margin": depth[content_ancestor] - depth[margin],
        "margin_share": _safe_ratio(
            trees.below(trees.own.chars * in_margin), trees.chars
        ),
        **{
            f"page_has_{name}": trees.below(hint_masks[name])[trees.root] > 0
            for name in ("footer", "sidebar", "comment")
        },
        "page_articles": trees.articles[trees.root],
        "page_margins": trees.below(margin == trees.index)[trees.root] - 1,
    }


def _sibling_features(trees: _ForestArrays) -> dict[str, np.ndarray]:
    """Compute sibling features. A node with all of its parent's text uses the nearest ancestor with text siblings."""
    num_nodes = len(trees.index)
    num_kinds = len(KINDS)
    unit = trees.nearest(trees.chars < trees.chars[trees.parent])
    parent = trees.parent[unit]
    is_child = (trees.chars > 0) & (trees.parent != trees.index)
    group_key = trees.parent * num_kinds + trees.own.kind
    children = np.flatnonzero(is_child)
    children = children[np.argsort(trees.parent[children], kind="stable")]
    has_same_parent = trees.parent[children[1:]] == trees.parent[children[:-1]]
    prev_nodes = children[:-1][has_same_parent]
    next_nodes = children[1:][has_same_parent]

    def get_neighbour_values(
        values: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
    ) -> np.ndarray:
        result = np.full(num_nodes, -1.0)
        result[nodes] = values[neighbours]
        return result[unit]

    sibling_counts = np.bincount(trees.parent[children], minlength=num_nodes)[parent]
    return {
        "siblings": sibling_counts,
        "like_sibling_share": _safe_ratio(
            np.bincount(group_key[children], minlength=num_nodes * num_kinds)[
                group_key[unit]
            ],
            sibling_counts,
        ),
        "share_of_parent": _safe_ratio(trees.chars, trees.chars[parent]),
        "unit_is_box": trees.is_a("box", "cell", "table")[unit],
        "parent_link_share": trees.link_share[parent],
        "parent_page_share": trees.page_share[parent],
        "parent_unmarked_share": trees.unmarked_share[parent],
        "parent_mean_run": _safe_ratio(trees.chars, trees.runs)[parent],
        "parent_controls": _safe_ratio(trees.controls, trees.runs)[parent],
        "parent_titles": trees.titles[parent],
        "parent_title_echoes": trees.echoes[parent],
        "previous_chars": get_neighbour_values(trees.chars, next_nodes, prev_nodes),
        "next_chars": get_neighbour_values(trees.chars, prev_nodes, next_nodes),
        "next_link_share": get_neighbour_values(
            trees.link_share, prev_nodes, next_nodes
        ),
    }


def _position_features(trees: _ForestArrays) -> dict[str, np.ndarray]:
    """Compute each node's position relative to the page's main container and most likely headline."""
    index = trees.index
    depth = trees.own.depth
    char_offsets = lengths_to_offsets(trees.own.chars)[:-1]
    weight = (trees.own.chars - trees.own.link_chars) * np.where(
        trees.in_margin, _MARGIN_DISCOUNT, 1
    )
    scores, ancestor = np.zeros(len(index)), index
    for distance_weight in _WEIGHT_BY_DISTANCE:
        weight = weight * (ancestor != trees.root)
        ancestor = trees.parent[ancestor]
        scores += distance_weight * np.bincount(ancestor, weight, len(index))
    main = trees.best_of_page(
        scores
        * ~trees.is_a("paragraph", "title", "heading", "item")
        * (1 + 1e-6 * depth)
    )
    is_headline = trees.is_a("title") & (trees.chars > 0) | trees.is_a("heading") & (
        trees.echoes > 0
    )
    is_title = is_headline | trees.is_echo & ~trees.in_heading & ~trees.in_margin
    title = trees.best_of_page(
        is_title * (trees.echoes + is_headline / 2 + 1 / (3 + np.abs(index - main)))
    )

    features = {
        "depth": depth,
        "position": _safe_ratio(
            char_offsets - char_offsets[trees.root], trees.chars[trees.root]
        ),
    }
    for name, target, exists in (
        ("main", main, True),
        ("title", title, is_title[title]),
    ):
        common_ancestor = trees.nearest(trees.holds(target))
        relations = {
            "levels_up_from": depth[target] - depth[common_ancestor],
            "levels_down_from": depth - depth[common_ancestor],
            "after": index > target,
            "page_share_with": trees.page_share[common_ancestor],
            "depth_shared_with": depth[common_ancestor],
        }
        features |= {
            f"{relation}_{name}": np.where(exists, values, -1)
            for relation, values in relations.items()
        }
    features |= {
        "credit_share": _safe_ratio(scores, scores[main]),
        "main_page_share": trees.page_share[main],
    }
    return features | _branch_features(
        trees, main, np.where(is_title[title], title, main)
    )


def _branch_features(
    trees: _ForestArrays, main: np.ndarray, title: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute features of each node's branch, the largest enclosing subtree that excludes the main container.

    A branch that continues the article consists of plain paragraphs. Comments have an author line every few
    paragraphs, a sidebar starts with a heading or contains links, and a footer comes last.
    """
    branch = trees.nearest(trees.holds(main)[trees.parent])
    is_run = trees.is_text & ~trees.in_margin
    chars = trees.own.chars * is_run
    is_paragraph = trees.is_a("paragraph")[trees.parent]
    at_main_text_depth = trees.own.depth == trees.own.depth[main] + 2
    runs_before = lengths_to_offsets(trees.is_text)
    run_nodes = np.append(np.flatnonzero(trees.is_text), 0)
    first_run = run_nodes[runs_before[:-1]]
    features = {
        "paragraph_share": _safe_ratio(
            trees.below(chars * is_paragraph), trees.below(chars)
        ),
        "level_share": _safe_ratio(
            trees.below(chars * is_paragraph * at_main_text_depth), trees.below(chars)
        ),
        "short_run_share": _safe_ratio(
            trees.below(is_run & (chars < _SHORT_RUN)), trees.below(is_run)
        ),
        "relative_run": _safe_ratio(
            _safe_ratio(trees.chars, trees.runs),
            _safe_ratio(trees.chars, trees.runs)[main],
        ),
        "link_share": trees.link_share,
        "runs": trees.runs,
        "starts_with_heading": trees.in_heading[first_run],
        "holds_title": trees.holds(title),
        "copyrights": trees.below(trees.claims_rights),
        "runs_after": runs_before[trees.end[trees.root]] - runs_before[trees.end],
    }
    return {f"branch_{name}": values[branch] for name, values in features.items()}
