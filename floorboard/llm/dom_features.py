"""Vectorized feature extraction for the DOM nodes of a batch of pages."""

import numpy as np

from floorboard.llm.arrays import lengths_to_offsets
from floorboard.llm.dom import HINT_FLAGS, KIND_IDS, Node

_BOILERPLATE_KINDS = [KIND_IDS["header"], KIND_IDS["form"], KIND_IDS["margin"]]
_LINE_KINDS = [KIND_IDS["paragraph"], KIND_IDS["headline"], KIND_IDS["heading"]]


class Forest:
    """The nodes of multiple pages, concatenated into columnar arrays."""

    def __init__(self, pages: list[list[Node]]):
        sizes = [len(page) for page in pages]
        self.root = np.repeat(lengths_to_offsets(sizes)[:-1], sizes)
        self.index = np.arange(len(self.root))
        rows = [
            (
                n.parent,
                n.end,
                n.kind,
                n.hints,
                n.answer,
                len(n.text),
                n.link_chars,
                n.inline_tags,
            )
            for page in pages
            for n in page
        ]
        parent, end, self.kind, self.hints, self.answer, *own_counts = np.array(
            rows, np.int64
        ).T
        self.own_chars, self.own_link_chars, self.own_inline_tags = own_counts
        self.parent, self.end = parent + self.root, end + self.root
        self.is_clutter = (self.hints > HINT_FLAGS["content"]) | np.isin(
            self.kind, _BOILERPLATE_KINDS
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        sums_by_end = np.bincount(self.end, values, len(values) + 1)[:-1]
        return np.cumsum(values - sums_by_end)

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        ancestors = np.where(mask, self.index, self.parent)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its siblings."""
        return np.bincount(self.parent, values * (self.index != self.root))[self.parent]


def extract_node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with shape ``(n_features, n_nodes)``."""
    parent = forest.parent
    root = forest.root
    kind = forest.kind
    ones = np.ones_like(forest.kind)
    chars = forest.below(forest.own_chars)
    page_share = _safe_ratio(chars, chars[root])
    link_density = _safe_ratio(forest.below(forest.own_link_chars), chars)
    text_density = _safe_ratio(chars, forest.below(1 + forest.own_inline_tags))
    blocks = forest.below(kind == KIND_IDS["text"])
    depth = forest.above(ones)
    headlines, articles = (
        forest.below(kind == KIND_IDS[name]) for name in ("headline", "article")
    )
    subtree_features = [
        chars,
        page_share,
        link_density,
        text_density,
        blocks,
        headlines > 0,
        articles > 0,
    ]

    chars_before = lengths_to_offsets(forest.own_chars)[:-1]
    headlines_before = lengths_to_offsets(kind == KIND_IDS["headline"])[:-1]
    paragraph_chars = np.bincount(
        parent, chars * (kind == KIND_IDS["paragraph"]), len(kind)
    )
    max_paragraph_chars = np.zeros(len(kind))
    np.maximum.at(max_paragraph_chars, root, paragraph_chars)
    # A text block uses the depth of its enclosing paragraph or heading.
    effective_depth = depth - (
        (kind == KIND_IDS["text"]) & np.isin(kind[parent], _LINE_KINDS)
    )

    def distance_to_ancestor(mask: np.ndarray) -> np.ndarray:
        ancestor = forest.nearest(mask)
        return np.where(mask[ancestor], effective_depth - depth[ancestor], -1)

    position_features = [
        depth,
        distance_to_ancestor(headlines > 0),
        distance_to_ancestor(
            np.bincount(parent, kind == KIND_IDS["headline"], len(kind)) > 0
        ),
        distance_to_ancestor(paragraph_chars == max_paragraph_chars[root]),
        _safe_ratio(chars_before - chars_before[root], chars[root]),
        _safe_ratio(chars_before - chars_before[root] + chars, chars[root]),
        headlines_before > headlines_before[root],
        headlines[root] > 0,
        articles[root] > 0,
    ]

    sibling_count = forest.among_siblings(ones)
    sibling_mean = _safe_ratio(chars[parent], sibling_count)
    parent_kind_key = parent * len(KIND_IDS) + kind
    context_features = [
        sibling_count,
        _safe_ratio(chars, chars[parent]),
        sibling_mean,
        _safe_ratio(forest.among_siblings(np.abs(chars - sibling_mean)), chars[parent]),
        _safe_ratio(np.bincount(parent_kind_key)[parent_kind_key], sibling_count),
        _safe_ratio(paragraph_chars[parent], chars[root]),
        kind[parent[parent]],
        kind[parent],
        *(
            feature[parent]
            for feature in (page_share, link_density, text_density, headlines > 0)
        ),
    ]

    boilerplate_ancestor = forest.nearest(forest.is_clutter)
    content_ancestor = forest.nearest(
        (kind == KIND_IDS["article"]) | (forest.hints == HINT_FLAGS["content"])
    )

    def get_ancestor_features(
        ancestor: np.ndarray, *features: np.ndarray
    ) -> list[np.ndarray]:
        return [
            np.where(ancestor != root, feature[ancestor], -1) for feature in features
        ]

    markup_features = [
        kind,
        *(forest.hints & hint > 0 for hint in HINT_FLAGS.values()),
        forest.above(forest.hints & HINT_FLAGS["comment"] > 0),
        forest.above(kind == KIND_IDS["article"]),
        forest.above(kind == KIND_IDS["margin"]),
        forest.above(forest.is_clutter & (headlines == 0) & (articles == 0)),
        np.sign(depth[content_ancestor] - depth[boilerplate_ancestor]),
        *get_ancestor_features(
            boilerplate_ancestor, kind, page_share, headlines, blocks
        ),
        *get_ancestor_features(content_ancestor, kind, page_share, headlines),
    ]
    return np.array(
        [*subtree_features, *position_features, *context_features, *markup_features],
        np.float32,
    )


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
