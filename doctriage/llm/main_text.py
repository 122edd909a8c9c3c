"""Extract the main text of web pages with gradient-boosted trees over their DOM nodes.

The model scores how likely each node is to contain main text, based on its subtree's density, the
words in its own and its ancestors' attributes, its depth, its siblings and how its text begins. A
decoder then finds the best-scoring selection in which no selected node has a dropped ancestor.
Each page is processed in the task that reads it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doctriage.llm import arrays
from doctriage.llm.boosting import BoostedTrees, fit_boosted_trees
from doctriage.llm.dom import Forest
from doctriage.llm.dom_features import TreeTopology, compute_node_features
from doctriage.llm.page_layouts import example_page
from doctriage.llm.words import iter_chunk_slices
from doctriage.operators.partitions import repartition_small_input

MAX_TRAINING_NODES = 200_000
SYNTHETIC_PAGES = 2000


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Add or replace ``text`` with the article from each row's full ``html``, minus boilerplate.

    Character references are decoded, whitespace is collapsed, and blocks are joined in page order
    with a single space. The text is empty if the HTML is null or contains no article. Malformed
    markup is parsed on a best-effort basis. ``model`` defaults to ``layout_model()``.
    """
    classifier = layout_model() if model is None else model

    @F.arrow_udf("string")
    def main_text(html: pa.Array) -> pa.Array:
        text_chunks = (
            _extract_main_texts(html[chunk].to_pylist(), classifier)
            for chunk in iter_chunk_slices(html)
        )
        return pa.concat_arrays([pa.array(texts, pa.string()) for texts in text_chunks])

    html = F.make_valid_utf8(F.col("html").cast("string"))
    return repartition_small_input(pages).withColumn("text", main_text(html))


@cache
def layout_model(pages: int = SYNTHETIC_PAGES) -> BoostedTrees:
    """Return a site-agnostic model trained on ``pages`` synthetic layouts."""
    html, main_texts = zip(*map(example_page, range(pages)))
    return fit_boosted_trees(*_label_nodes(html, main_texts))


def fit_extractor(
    labelled_pages: DataFrame, max_training_nodes: int = MAX_TRAINING_NODES
) -> BoostedTrees:
    """Train an extractor on pages with ``html`` and the expected ``text``.

    Spark computes features for all nodes, then samples at most ``max_training_nodes`` for training.
    """

    def featurize_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["html"]):
                feature_columns, labels = _label_nodes(
                    *batch[chunk].to_pydict().values()
                )
                offsets = np.arange(len(labels) + 1) * len(feature_columns)
                features = arrays.to_list_array(offsets, feature_columns.ravel("F"))
                yield pa.record_batch({"features": features, "label": labels})

    schema = "features array<float>, label boolean"
    nodes = labelled_pages.select("html", "text").mapInArrow(featurize_nodes, schema)
    sample = (
        nodes.orderBy(F.xxhash64("features", "label"))
        .limit(max_training_nodes)
        .toArrow()
    )
    if len(sample) == 0:
        raise ValueError("there are no labelled pages to train on")
    feature_columns = (
        arrays.flatten_lists(sample["features"]).reshape(len(sample), -1).T
    )
    return fit_boosted_trees(feature_columns, sample["label"].to_numpy())


def _label_nodes(
    html: list[str | None], main_texts: list[str | None]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's features and whether it contains a segment of its page's main text."""
    forest = Forest(html)
    topology = TreeTopology(forest)
    expected = [f" {_normalize_whitespace(text or '')} " for text in main_texts]
    segments = zip(forest.texts, topology.pages)
    is_main = np.array(
        [
            bool(segment) and f" {_normalize_whitespace(segment)} " in expected[page]
            for segment, page in segments
        ]
    )
    return compute_node_features(forest, topology), topology.upwards(
        is_main, np.logical_or
    )


def _extract_main_texts(html: list[str | None], model: BoostedTrees) -> list[str]:
    forest = Forest(html)
    topology = TreeTopology(forest)
    is_selected = topology.decode(
        model.log_odds(compute_node_features(forest, topology))
    )
    text_nodes = np.flatnonzero(is_selected & topology.is_text)
    break_counts = np.cumsum(topology.is_text & ~np.array(forest.joins))[text_nodes]
    page_segments = [[] for _ in html]
    for node, page, gap in zip(
        text_nodes.tolist(),
        topology.pages[text_nodes],
        np.diff(break_counts, prepend=0),
    ):
        page_segments[page] += (
            (" ", forest.texts[node]) if gap else (forest.texts[node],)
        )
    return [_normalize_whitespace("".join(segments)) for segments in page_segments]


def _normalize_whitespace(text: str) -> str:
    return " ".join(text.split())
