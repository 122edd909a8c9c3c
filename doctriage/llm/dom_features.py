"""Compute DOM node features and decode node scores into a consistent selection.

Aggregates are propagated up and down all trees in a batch, one level at a time.
"""

from __future__ import annotations

import numpy as np

from doctriage.llm import arrays
from doctriage.llm.dom import HINT_BITS, TEXT, Forest

# Tags grouped by their role on a page.
_ROLES = {
    "text": TEXT,
    "article": "article",
    "main": "main",
    "outskirts": "address aside dialog footer menu nav",
    "header": "header",
    "form": "fieldset form",
    "control": "audio button canvas label legend object option select svg video",
    "paragraph": "blockquote p pre",
    "headline": "h1",
    "heading": "h2",
    "subheading": "h3 h4 h5 h6",
    "list": "dd dl dt li ol ul",
    "table": "caption table tbody td th thead tr",
}
_ROLE_BITS = {role: 1 << (len(HINT_BITS) + bit) for bit, role in enumerate(_ROLES)}
_ROLE_BITS_BY_TAG = {
    tag: _ROLE_BITS[role] for role, tags in _ROLES.items() for tag in tags.split()
}

_CONTENT_MASK = HINT_BITS["content"] | _ROLE_BITS["article"] | _ROLE_BITS["main"]
_HEADER_MASK = HINT_BITS["header"] | _ROLE_BITS["header"]
_BOILERPLATE_MASK = sum(
    bit
    for name, bit in HINT_BITS.items()
    if name not in ("content", "prose", "header", "layout")
) | sum(_ROLE_BITS[role] for role in ("outskirts", "form", "control"))
_HEADING_MASK = sum(_ROLE_BITS[role] for role in ("headline", "heading", "subheading"))

# A text run shorter than this may be a commenter's name.
_NAME_CHARACTERS = 40


class TreeTopology:
    """The structure of a ``Forest``, with methods to propagate values. A root is its own parent."""

    def __init__(self, forest: Forest) -> None:
        self.parents = np.array(forest.parents)
        self.depths = np.array(forest.depths)
        self.roots = np.flatnonzero(self.depths == 0)
        self.pages = np.cumsum(self.depths == 0) - 1
        self.is_text = np.array([bool(text) for text in forest.texts])
        by_depth = np.argsort(self.depths, kind="stable")
        self.levels = np.split(
            by_depth, arrays.run_offsets(self.depths[by_depth])[1:-1]
        )[1:]

    def upwards(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Aggregate values bottom-up over each node's subtree."""
        values = values.copy()
        for level in reversed(self.levels):
            combine.at(values, self.parents[level], values[level])
        return values

    def downwards(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate values top-down over each node and its ancestors."""
        values = values.copy()
        for level in self.levels:
            values[level] = combine(values[level], values[self.parents[level]])
        return values

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        return self.downwards(
            (mask | (self.depths == 0)) * np.arange(len(mask)), np.maximum
        )

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Select the consistent set of nodes with the highest total log odds.

        A selected node contains main content, so its parent must be selected, and a selected
        element must have a selected child. The best score of each subtree is computed bottom-up,
        then nodes are selected top-down.
        """
        best = np.where(self.is_text, log_odds, -np.inf)
        gains = np.zeros(len(best))
        best_child = np.full(len(best), -np.inf)
        for level in reversed(self.levels):
            parents = self.parents[level]
            np.add.at(gains, parents, np.maximum(best[level], 0))
            np.maximum.at(best_child, parents, best[level])
            best[parents] = (
                log_odds[parents] + gains[parents] + np.minimum(best_child[parents], 0)
            )
        is_best_child = (best == best_child[self.parents]) & (self.depths > 0)
        return self.downwards((best > 0) | is_best_child, np.logical_and)


def compute_node_features(forest: Forest, trees: TreeTopology) -> np.ndarray:
    """Return language-independent features as a matrix of shape ``(n_features, n_nodes)``."""
    stats = _NodeStats(forest, trees)
    groups = (
        stats.markup(),
        stats.density(),
        stats.relation_to_core(),
        stats.siblings(),
    )
    groups += (stats.relation_to_articles(), stats.openings())
    return np.array([feature for group in groups for feature in group], np.float32)


class _NodeStats:
    """Per-node statistics for a batch of pages, used to derive the feature groups."""

    def __init__(self, forest: Forest, trees: TreeTopology) -> None:
        self.forest = forest
        self.trees = trees
        self.page = trees.roots[trees.pages]
        self.own_size = np.array([len(text.strip()) for text in forest.texts], float)
        self.size = trees.upwards(self.own_size)
        self.page_share = self.size / (self.size[self.page] + 1)
        self.link_density = trees.upwards(np.array(forest.linked, float)) / (
            self.size + 1
        )
        self.runs = trees.upwards(trees.is_text * 1.0)

        flags = np.array(forest.hints) | np.array(
            [_ROLE_BITS_BY_TAG.get(tag, 0) for tag in forest.tags]
        )
        self.below = trees.upwards(flags, np.bitwise_or)
        self.has_headline = self.below & _ROLE_BITS["headline"] > 0
        # Ignore boilerplate flags on wrappers around the article, e.g. a form or "sidebar-layout".
        is_wrapper = self.has_headline | (self.below & _ROLE_BITS["main"] > 0)
        is_wrapper &= self.page_share > 0.5
        is_wrapper |= (
            (self.page_share > 0.98) & (self.runs > 2) & (self.link_density < 0.5)
        )
        self.marks = np.where(is_wrapper, flags & ~_BOILERPLATE_MASK, flags)
        self.above = trees.downwards(self.marks, np.bitwise_or)

        # Prose is non-link text outside known boilerplate. A frame contains several text runs.
        outside_boilerplate = self.above & (_BOILERPLATE_MASK | _HEADER_MASK) == 0
        self.own_prose = (
            np.maximum(self.own_size - np.array(forest.linked), 0) * outside_boilerplate
        )
        self.prose = trees.upwards(self.own_prose)
        is_frame = (self.runs > 1) | (self.marks & _CONTENT_MASK > 0)
        is_block = self.marks & (_ROLE_BITS["paragraph"] | _ROLE_BITS["list"]) > 0
        self.is_frame = is_frame & ~is_block
        self.frame = trees.nearest(self.is_frame)

        start_tags = zip(forest.tags, forest.attributes, trees.pages.tolist())
        tag_hashes = np.array(list(map(hash, start_tags))).view(np.uint64)
        _, self.path = np.unique(
            trees.downwards(tag_hashes, arrays.combine_hashes), return_inverse=True
        )
        self.alike = np.bincount(self.path)[self.path]

    def markup(self) -> list[np.ndarray]:
        """Return tag and attribute features of each node, its ancestors, descendants and page."""
        depths, roles = self.trees.depths, _ROLE_BITS
        boilerplate = self.trees.nearest(self.marks & _BOILERPLATE_MASK > 0)
        content = self.trees.nearest(self.marks & _CONTENT_MASK > 0)
        page_flags = self.below[self.page]
        return [
            *(self.marks & bit > 0 for bit in roles.values()),
            *(
                self.above & bits > 0
                for bits in (
                    *roles.values(),
                    _BOILERPLATE_MASK,
                    _CONTENT_MASK,
                    _HEADER_MASK,
                )
            ),
            *(
                self.above & HINT_BITS[name] > 0
                for name in ("prose", "layout", "comment")
            ),
            *(
                self.below & bits > 0
                for bits in (_BOILERPLATE_MASK, _CONTENT_MASK, roles["control"])
            ),
            *(
                page_flags & bits > 0
                for bits in (
                    _CONTENT_MASK,
                    _BOILERPLATE_MASK,
                    roles["article"],
                    roles["headline"],
                )
            ),
            *(self.has_headline[node] for node in (slice(None), content, self.frame)),
            self.below[self.frame] & roles["control"] > 0,
            depths[content] - depths[boilerplate],
            self.page_share[boilerplate],
            self.prose[content] / (self.prose[self.page] + 1),
        ]

    def density(self) -> list[np.ndarray]:
        """Return text length and link density features for each subtree."""
        return [
            self.size,
            self.size / (self.runs + 1),
            self.page_share,
            self.prose / (self.prose[self.page] + 1),
            self.runs[self.frame],
            *(
                self.link_density[node]
                for node in (slice(None), self.trees.parents, self.frame)
            ),
        ]

    def relation_to_core(self) -> list[np.ndarray]:
        """Return position features relative to the headline and the frame with the most prose."""
        trees, depths = self.trees, self.trees.depths
        has_heading = self.below & _ROLE_BITS["heading"] > 0
        frame_scores = (
            np.bincount(self.frame, self.own_prose, len(depths))
            * (1 - self.link_density) ** 3
        )
        frame_scores *= (1 + has_heading + 2 * self.has_headline) * (
            1 + 2 * (self.above & _CONTENT_MASK > 0)
        )
        relative_scores = self._share_of_best(frame_scores)
        has_core = trees.upwards(relative_scores > 0.999, np.logical_or)
        branch = trees.nearest(has_core[trees.parents])
        headline_frame = trees.nearest(self.has_headline & self.is_frame)
        return [
            has_core,
            has_core[trees.parents],
            has_core[headline_frame],
            relative_scores[self.frame],
            trees.downwards(relative_scores, np.maximum),
            depths,
            depths - depths[branch],
            depths - depths[headline_frame],
            self.page_share[headline_frame],
            self.size[branch],
            self.prose[branch] / (self.size[branch] + 1),
            self.marks[branch] & (_ROLE_BITS["paragraph"] | _ROLE_BITS["heading"]) > 0,
            self.link_density[branch],
            self.link_density[trees.parents[branch]],
            self.page_share[trees.parents[branch]],
        ]

    def siblings(self) -> list[np.ndarray]:
        """Return features comparing each node to its siblings and nodes with the same tag path."""
        trees, parents = self.trees, self.trees.parents
        sibling_counts = np.bincount(parents, minlength=len(parents))[parents]
        text_offsets = np.cumsum(self.own_size) - self.own_size
        path_share = self._share_of_best(
            np.bincount(self.path, self.own_prose)[self.path]
        )
        return [
            sibling_counts,
            self.size[parents] / sibling_counts,
            self.size / (self.size[parents] + 1),
            self.alike,
            trees.upwards(path_share, np.maximum),
            (text_offsets - text_offsets[self.page]) / (self.size[self.page] + 1),
            self.size[self.page] - (text_offsets - text_offsets[self.page]) - self.size,
        ]

    def relation_to_articles(self) -> list[np.ndarray]:
        """Return features for article nesting and position relative to the headline's article."""
        trees = self.trees
        is_article = self.marks & _ROLE_BITS["article"] > 0
        nesting = trees.downwards(is_article * 1, np.add)
        is_main_article = is_article & self.has_headline
        has_main_article = trees.upwards(is_main_article, np.logical_or)
        in_main_article = trees.downwards(is_main_article, np.logical_or)
        return [
            nesting,
            nesting * (trees.upwards(is_article * 1)[self.page] == 1),
            trees.upwards(self.own_size * (nesting > 1)) / (self.size + 1),
            in_main_article & (self.above & _ROLE_BITS["headline"] > 0),
            has_main_article[self.page] & ~has_main_article & ~in_main_article,
            trees.upwards(self.prose * is_article, np.maximum)[self.page]
            * (nesting == 0),
        ]

    def openings(self) -> list[np.ndarray]:
        """Return features of the first text run in each node's group of runs.

        Comments tend to start with an author name, and sections with a heading.
        """
        trees = self.trees
        nodes = np.arange(len(self.size))
        group = trees.nearest(self.runs > 1)
        first_run = trees.upwards(
            np.where(trees.is_text, nodes, len(nodes)), np.minimum
        )
        first_run = np.where(self.runs > 0, first_run, nodes)
        has_title = self.has_headline | (
            self.marks[trees.parents[first_run]] & _HEADING_MASK > 0
        )
        has_byline = (
            (self.runs > 1) & (self.own_size[first_run] < _NAME_CHARACTERS) & ~has_title
        )
        bylined_share = trees.upwards(self.own_size * has_byline[group]) / (
            self.size + 1
        )
        is_headline_group = np.isin(
            nodes, group[self.marks & _ROLE_BITS["headline"] > 0]
        )
        return [
            self.own_size[first_run[group]],
            self.marks[trees.parents[first_run[group]]] & _ROLE_BITS["paragraph"] > 0,
            has_title[group],
            self.alike[group],
            bylined_share,
            bylined_share[trees.parents[group]],
            bylined_share[group],
            is_headline_group[group]
            | (is_headline_group[trees.parents[group]] & has_title[group]),
        ]

    def _share_of_best(self, values: np.ndarray) -> np.ndarray:
        return values / (
            np.maximum.reduceat(values, self.trees.roots)[self.trees.pages] + 1e-9
        )
