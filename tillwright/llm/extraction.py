"""Main text extraction from web pages, using gradient-boosted trees over DOM nodes.

The model predicts the log-odds that each element and text block contains main text. Its features cover subtree text
density, attribute keywords, depth, and comparisons with siblings and ancestors. Decoding then selects the most likely
set of nodes in which no descendant of a dropped node is kept. Extraction is one pass over the pages, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, size

from tillwright.llm.arrays import to_list_array, flatten_list_array, counts_to_offsets
from tillwright.llm.boosting import BoostedTrees, fit_trees
from tillwright.llm.dom import ATTRIBUTE_WORDS, CUES, TAG_ROLES, DomForest, cue_mask
from tillwright.llm.frames import collect_within_budget, sample_by_hash
from tillwright.llm.layouts import generate_labelled_pages
from tillwright.llm.words import sanitize_text, text_udf

# For each page section, a bitmask of the tags and attribute keywords that identify it.
_SECTION_MASKS = {
    name: cue_mask(name, *([f"<{name}>"] if name in TAG_ROLES else []))
    for name in ATTRIBUTE_WORDS
}
_CONTENT_MASK = cue_mask("<article>", "<main>", "content")
_BOILERPLATE_MASK = sum(
    mask for name, mask in _SECTION_MASKS.items() if name != "content"
)

_SHORT_CHARS = 30
_EXAMPLES_SCHEMA = "features binary, labels array<float>, weights array<float>"


def fit_extractor(
    pages: DataFrame,
    labelled: DataFrame | None = None,
    *,
    max_pages: int = 300,
    max_labelled: int = 2200,
    max_nodes: int = 180_000,
    seed: int = 0,
) -> BoostedTrees:
    """Train the extractor on ``labelled`` pages and on those ``pages`` with unambiguous article markup.

    In labelled pages, text is main text if its nearest annotated ancestor has ``data-main="1"`` rather than ``"0"``.
    If ``labelled`` is omitted, synthetic pages are used instead. Training uses a random sample of at most
    ``max_labelled`` labelled and ``max_pages`` unlabelled pages, each truncated once it reaches ``max_nodes`` nodes.
    """
    if labelled is None:
        labelled = generate_labelled_pages(pages.sparkSession, max_labelled, seed)
    sample = pa.concat_tables(
        [
            _sample_training_examples(
                labelled,
                lambda dom: dom.is_text & dom.labels,
                max_labelled,
                max_nodes,
                seed,
            ),
            _sample_training_examples(
                pages, _NodeTable.declared_main, max_pages, max_nodes, seed
            ),
        ]
    )
    labels, offsets = flatten_list_array(sample["labels"])
    features = np.empty(
        (len(_NodeTable(pa.array([""])).features()), len(labels)), np.float32
    )
    for compressed, (start, end) in zip(sample["features"], pairwise(offsets)):
        values = np.frombuffer(zstandard.decompress(compressed.as_buffer()), np.float32)
        features[:, start:end] = values.reshape(len(features), end - start)
    return fit_trees(
        features, labels, flatten_list_array(sample["weights"])[0], seed=seed
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Add a ``text`` column with the main text blocks of the full ``html``, one per line in document order.

    Character references are decoded, whitespace within a block is collapsed, and ``<br>`` ends a block. Malformed HTML
    is parsed on a best-effort basis, and a null, empty or boilerplate-only page gives an empty string. A node with
    even odds is dropped. Duplicate rows get the same result, and empty input gives empty output. An existing ``text``
    column is overwritten; all other columns are preserved.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        dom = _NodeTable(htmls)
        is_main_text = decode(dom.parents, model.log_odds(dom.features())) & dom.is_text
        lines = [[] for _ in range(len(htmls))]
        for node in np.flatnonzero(is_main_text).tolist():
            lines[dom.pages[node]].append(dom.texts[node])
        return pa.array(map("\n".join, lines), pa.string())

    return pages.withColumn("text", text_udf(extract, "string")(sanitize_text("html")))


def decode(parents: np.ndarray, log_odds: np.ndarray) -> np.ndarray:
    """Return the node mask that maximizes total log-odds, subject to every selected node's parent being selected.

    Parents must precede their children, and a root is its own parent. A bottom-up pass computes each node's gain as
    its log-odds plus its children's positive gains. A top-down pass then selects each node that has a positive gain
    and a selected parent.
    """
    parent_ids = parents.tolist()
    gains = log_odds.tolist()
    for node in range(len(parent_ids) - 1, -1, -1):
        if gains[node] > 0 and parent_ids[node] != node:
            gains[parent_ids[node]] += gains[node]
    selected = [True] * len(parent_ids)
    for node, parent in enumerate(parent_ids):
        selected[node] = selected[parent] and gains[node] > 0
    return np.array(selected, bool)


def _sample_training_examples(
    pages: DataFrame,
    main_blocks: Callable[[_NodeTable], np.ndarray],
    max_pages: int,
    max_nodes: int,
    seed: int,
) -> pa.Table:
    sampled_ids = sample_by_hash(pages.select("page_id"), "page_id", max_pages, seed)
    examples_udf = text_udf(
        partial(_build_training_examples, main_blocks=main_blocks), _EXAMPLES_SCHEMA
    )
    examples = pages.join(broadcast(sampled_ids), "page_id", "left_semi").select(
        "page_id", examples_udf(sanitize_text("html")).alias("nodes")
    )
    sample = collect_within_budget(
        examples.select("page_id", "nodes.*"), "page_id", size("labels"), max_nodes
    )
    return sample.drop_columns("page_id")


def _build_training_examples(
    htmls: pa.Array, main_blocks: Callable[[_NodeTable], np.ndarray]
) -> pa.Array:
    """Return compressed node features, labels and sample weights per page, all empty for pages with no main text.

    A node's weight grows with the text that misclassifying it would add or lose, relative to the article length.
    """
    dom = _NodeTable(htmls)
    main_chars = dom.subtree(dom.own_chars * main_blocks(dom))
    labels = main_chars > 0
    weights = 0.2 + 2 * dom.chars / (dom.chars + main_chars[dom.roots])
    page_has_main = labels[dom.roots]
    offsets = counts_to_offsets(
        np.bincount(dom.pages[page_has_main], minlength=len(htmls))
    )
    page_features = np.split(dom.features()[:, page_has_main], offsets[1:-1], axis=1)
    compressed = pa.array(
        [zstandard.compress(features.tobytes(), 1) for features in page_features],
        pa.binary(),
    )
    list_arrays = [
        to_list_array(values[page_has_main].astype(np.float32), offsets)
        for values in (labels, weights)
    ]
    return pa.StructArray.from_arrays(
        [compressed, *list_arrays], ["features", "labels", "weights"]
    )


class _NodeTable:
    """Columnar representation of the DOM nodes in a batch of pages."""

    def __init__(self, htmls: pa.Array) -> None:
        forest = DomForest()
        for page in htmls.to_pylist():
            forest.add_page(page)
        self.texts = forest.texts
        self.labels = np.array(forest.labels)
        self.parents, self.ends, self.depths = map(
            np.array, (forest.parents, forest.ends, forest.depths)
        )
        self.cues = np.array(forest.cues)
        self.inherited_cues = np.array(forest.inherited_cues)
        self.nodes, self.is_text = np.arange(len(self.texts)), self.has(
            cue_mask("text")
        )
        self.pages = np.cumsum(self.depths == 0) - 1
        self.roots = np.flatnonzero(self.depths == 0)[self.pages]

        self.own_chars = np.fromiter(map(len, self.texts), int, len(self.texts))
        self.chars, self.blocks = np.maximum(
            self.subtree(self.own_chars), 1
        ), self.subtree(self.is_text)
        self.tags = self.subtree(np.array(forest.inline_tags) + 1)
        non_link_chars = self.subtree(self.own_chars - forest.link_chars)
        self.link_density, self.page_share = (
            1 - non_link_chars / self.chars,
            non_link_chars / np.maximum(non_link_chars[self.roots], 1),
        )
        # Share of the page's non-link text, down-weighted for each boilerplate cue inherited from an ancestor.
        penalty_bits = 4 * np.bitwise_count(
            self.inherited_cues & _BOILERPLATE_MASK
        ).clip(max=4)
        weighted_chars = self.subtree(
            (self.own_chars - forest.link_chars) << (16 - penalty_bits)
        )
        self.unnamed_share = weighted_chars / np.maximum(weighted_chars[self.roots], 1)
        # The portion of that share in an element's direct child paragraphs and text blocks.
        self.prose = self.children(
            self.unnamed_share
            * ((self.blocks == 1) | self.has(cue_mask("<paragraph>")))
        )

    def has(self, mask: int) -> np.ndarray:
        """Return whether each node has any of the cues in ``mask``."""
        return self.cues & mask != 0

    def subtree(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree, including the node itself."""
        prefix_sums = counts_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(self.parents, values * (self.depths > 0), len(self.nodes))

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self where ``mask`` is true, falling back to the root."""
        ancestors = np.where(mask, self.nodes, self.parents)
        while not np.array_equal(ancestors, next_ancestors := ancestors[ancestors]):
            ancestors = next_ancestors
        return ancestors

    def declared_main(self) -> np.ndarray:
        """Flag the article's non-boilerplate text blocks on pages whose only ``<article>`` contains the headline."""
        is_article = self.has(cue_mask("<article>"))
        headlines = self.subtree(self.has(cue_mask("<headline>")))
        container = self.nearest(
            is_article | self.has(_BOILERPLATE_MASK) & (headlines == 0)
        )
        return (
            self.is_text
            & (is_article & (headlines > 0))[container]
            & (self.subtree(is_article)[self.roots] == 1)
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with one row per feature and one column per node."""
        groups = self._density(), self._siblings(), self._position(), self._names()
        return np.array([feature for group in groups for feature in group], np.float32)

    def _make_up(self) -> list[np.ndarray]:
        """Return each subtree's fractions of short, link-heavy and paragraph blocks, and mean relative block depth."""
        in_paragraph = self.inherited_cues & cue_mask("<paragraph>") != 0
        metrics = (
            self.own_chars < _SHORT_CHARS,
            self.link_density > 0.5,
            in_paragraph,
            self.depths,
        )
        *shares, mean_depth = (
            self.subtree(self.is_text * metric) / np.maximum(self.blocks, 1)
            for metric in metrics
        )
        return [*shares, mean_depth - self.depths]

    def _density(self) -> list[np.ndarray]:
        punct_counts = np.fromiter(
            (text.count(".") + text.count(",") for text in self.texts),
            int,
            len(self.texts),
        )
        return [
            self.chars,
            self.blocks,
            self.link_density,
            self.page_share,
            self.unnamed_share,
            self.prose,
            self.chars / np.maximum(self.blocks, 1),
            self.chars / self.tags,
            self.subtree(punct_counts) / self.chars,
            *self._make_up(),
        ]

    def _siblings(self) -> list[np.ndarray]:
        parents = self.parents
        order = np.argsort(
            np.where(self.depths > 0, parents, -1 - self.nodes), kind="stable"
        )
        prev_idx = np.flatnonzero(
            (parents[order][1:] == parents[order][:-1]) & (self.depths[order][:-1] > 0)
        )
        siblings = np.full((2, len(order)), -1)
        siblings[0, order[prev_idx + 1]], siblings[1, order[prev_idx]] = (
            order[prev_idx],
            order[prev_idx + 1],
        )
        sibling_counts = np.maximum(self.children(np.ones(len(order)))[parents], 1)
        paragraph_share = (
            self.children(self.chars * self.has(cue_mask("<paragraph>"))) / self.chars
        )
        return [
            sibling_counts,
            self.chars / self.chars[parents],
            self.chars[parents] / sibling_counts,
            paragraph_share[parents],
            paragraph_share[parents[parents]],
            self.link_density[parents],
            *np.where(siblings >= 0, self.chars[siblings], -1),
            *np.where(siblings >= 0, self.link_density[siblings], -1),
            *(
                metric[idx]
                for metric in (self.unnamed_share, self.prose)
                for idx in (parents, parents[parents])
            ),
        ]

    def _position(self) -> list[np.ndarray]:
        is_h1 = self.has(cue_mask("<headline>"))
        roots = self.roots
        is_headline = is_h1 | self.has(cue_mask("<heading>")) & (
            self.subtree(is_h1)[roots] == 0
        )
        headlines = self.subtree(is_headline)
        content_counts = self.subtree(self.has(_CONTENT_MASK))
        chars_before = counts_to_offsets(self.own_chars)[:-1]
        headlines_before = counts_to_offsets(is_headline)[:-1]
        links_before = counts_to_offsets(self.is_text & (self.link_density > 0.5))
        last_headline = np.maximum.accumulate(np.where(is_headline, self.nodes, roots))
        features = [
            self.depths,
            links_before[:-1] - links_before[last_headline],
            self.depths - self.depths[last_headline],
            self.nodes < self.ends[self.parents[last_headline]],
            (chars_before - chars_before[roots]) / self.chars[roots],
            headlines,
            headlines[roots],
            headlines[roots] - headlines - (headlines_before - headlines_before[roots]),
            content_counts,
            content_counts[roots],
        ]
        # A node's branch is its nearest ancestor-or-self whose parent's subtree contains a headline.
        branch = self.nearest(headlines[self.parents] > 0)
        container = self.parents[branch]
        features += [
            metric[branch]
            for metric in (*self._make_up(), self.blocks, self.has(cue_mask("<box>")))
        ]
        features += [
            self.depths[last_headline] - self.depths[container],
            self.children(content_counts > 0)[container],
        ]
        has_title = self.children((headlines > 0) & (self.blocks <= 3)) > 0
        for mask in (
            self.has(_BOILERPLATE_MASK),
            self.has(_CONTENT_MASK),
            has_title,
            headlines > 0,
            self.blocks > 1,
        ):
            ancestors = self.nearest(mask)
            metrics = [
                metric[ancestors]
                for metric in (self.unnamed_share, self.prose, headlines, has_title)
            ]
            features.extend(
                np.where(
                    mask[ancestors],
                    [self.depths - self.depths[ancestors], *metrics],
                    -1,
                )
            )
        return features

    def _names(self) -> list[np.ndarray]:
        return [
            *(
                self.has(cue_mask(cue))
                for cue in CUES
                if not cue_mask(cue) & _BOILERPLATE_MASK
            ),
            *(
                (self.cues | self.inherited_cues) & mask != 0
                for mask in (*_SECTION_MASKS.values(), cue_mask("<article>"))
            ),
            *(
                self.inherited_cues & cue_mask(f"<{role}>") != 0
                for role in ("headline", "paragraph", "item")
            ),
        ]
