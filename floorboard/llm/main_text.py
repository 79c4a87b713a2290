"""Extract the main text of web pages.

Gradient-boosted trees predict the log odds that each DOM node contains main text. Classifying nodes
independently could keep a paragraph inside a dropped sidebar, so each page is decoded jointly to
find the most likely selection in which every selected node's parent is also selected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from floorboard.llm.arrays import split_batches, to_byte_strings
from floorboard.llm.boosting import BoostedTrees, fit_trees
from floorboard.llm.dom import KIND_IDS, Node, parse
from floorboard.llm.dom_features import Forest, extract_node_features
from floorboard.llm.frames import sample_by_hash, text_or_empty
from floorboard.llm.layouts import generate_synthetic_page

BATCH_BYTES = 1 << 20


def fit_extractor(
    pages: DataFrame,
    sample_size: int = 150,
    max_page_bytes: int = 200_000,
    n_synthetic_pages: int = 500,
    n_trees: int = 60,
    depth: int = 6,
) -> BoostedTrees:
    """Train the main-text node classifier on synthetic pages and a sample of ``pages``.

    Samples the ``sample_size`` pages with the lowest id hashes. Those with exactly one
    ``<article>`` and at most ``max_page_bytes`` are weakly labelled using that landmark. Training
    still works if no sampled page qualifies.
    """
    has_landmark = F.regexp_count("html", F.lit("<article[ >]")) == 1
    eligible_html = F.when(
        (F.octet_length("html") <= max_page_bytes) & has_landmark, F.col("html")
    )
    candidates = pages.select("page_id", eligible_html.alias("html"))
    sample = sample_by_hash(candidates, "page_id", sample_size).dropna(subset="html")
    synthetic_pages = [
        parse(generate_synthetic_page(seed)) for seed in range(n_synthetic_pages)
    ]
    sampled_pages = [
        parse(page) for page in sorted({row.html for row in sample.collect()})
    ]
    forest = Forest(synthetic_pages + sampled_pages)
    is_synthetic = forest.index < sum(map(len, synthetic_pages))
    is_main = np.where(is_synthetic, forest.answer, _within_landmark(forest))
    labels = forest.below(is_main * forest.own_chars) > 0
    has_text = forest.below(forest.own_chars) > 0
    return fit_trees(
        extract_node_features(forest)[:, has_text], labels[has_text], n_trees, depth
    )


def extract_main_text(pages: DataFrame, model: BoostedTrees) -> DataFrame:
    """Return each row's ``page_id``, ``url`` and the main ``text`` of its full ``html``.

    Character references are decoded, whitespace and ``<br>`` within a block collapse to one space,
    and blocks are joined by newlines in document order. The text is empty if the HTML is null,
    empty or has no main text. Unclosed and unmatched tags are tolerated at any depth. Nodes that
    are equally likely to be content or boilerplate are dropped. All rows are preserved, including
    duplicates and rows with null ids or URLs. Other columns are ignored.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "html", BATCH_BYTES):
            html_pages = [
                page.decode("utf-8-sig", "replace")
                for page in to_byte_strings(batch["html"])
            ]
            yield batch.drop_columns("html").append_column(
                "text", extract_main_text_batch(html_pages, model)
            )

    html_df = pages.select("page_id", "url", text_or_empty("html").alias("html"))
    return html_df.mapInArrow(
        extract_partition, html_df.withColumnRenamed("html", "text").schema
    )


def extract_main_text_batch(pages: list[str], model: BoostedTrees) -> list[str]:
    """Extract the main text from each HTML page in a batch."""
    parsed_pages = [parse(page) for page in pages]
    forest = Forest(parsed_pages)
    log_odds = model.log_odds(extract_node_features(forest))
    log_odds[forest.below(forest.own_chars) == 0] = 0
    log_odds_by_page = np.split(log_odds, np.unique(forest.root)[1:])
    return [
        "\n".join(
            node.text
            for node in select_content_nodes(nodes, scores.tolist())
            if node.text
        )
        for nodes, scores in zip(parsed_pages, log_odds_by_page)
    ]


def select_content_nodes(nodes: list[Node], log_odds: list[float]) -> list[Node]:
    """Return the subtree containing the root that maximizes total log odds, in document order."""
    subtree_scores = list(log_odds)
    for index in range(len(nodes) - 1, 0, -1):
        if subtree_scores[index] > 0:
            subtree_scores[nodes[index].parent] += subtree_scores[index]
    selected = [True]
    for node, score in zip(nodes[1:], subtree_scores[1:]):
        selected.append(score > 0 and selected[node.parent])
    return [node for node, is_selected in zip(nodes, selected) if is_selected]


def _within_landmark(forest: Forest) -> np.ndarray:
    """Flag nodes in an innermost article, excluding nested boilerplate that has no headline."""
    article_ancestor = forest.nearest(forest.kind == KIND_IDS["article"])
    contains_headline = forest.below(forest.kind == KIND_IDS["headline"]) > 0
    is_innermost = (
        forest.below(forest.kind == KIND_IDS["article"])[article_ancestor] == 1
    )
    return is_innermost & (
        article_ancestor > forest.nearest(forest.is_clutter & ~contains_headline)
    )
