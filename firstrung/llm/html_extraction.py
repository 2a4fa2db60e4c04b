"""Extract the main text of web pages by minimum-cut labelling of their blocks.

A classifier gives each block its log odds of being content, which become the block's capacity from
the source or to the sink. Adjacent blocks and blocks that share a parent are connected by edges
whose weight increases with their proximity in the DOM tree. Unlike classifying each block
independently, the minimum cut keeps a short line inside an article and drops an isolated sentence
between menus.

The classifier needs no manual labels. It is trained on pages with article markup and generalizes to
pages without it. Where such markup exists, it is added to the log odds as further evidence.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from firstrung.llm.documents import sanitize_text
from firstrung.llm.html_blocks import (
    HEADING_TAGS,
    PARAGRAPH_TAGS,
    Block,
    Element,
    parse_blocks,
)
from firstrung.llm.html_layout import Layout
from firstrung.llm.min_cut import find_source_partition

# Default feature weights. Training is regularized toward these values.
PRIOR_WEIGHTS = {
    "constant": -5.0,
    "log_words": 0.6,
    "link_share": -3.0,
    "ends_sentence": 0.7,
    "is_paragraph": 0.7,
    "is_title": 6.0,
    "in_densest_part": 5.5,
}

# Log-odds adjustments for boilerplate, article and link-only blocks, and the clipping bound for the classifier.
_FURNITURE = -20.0
_IN_ARTICLE = 5.0
_ALL_LINKS = -6.0
_CLASSIFIER_LIMIT = 3.0

# Cut costs in log odds: between adjacent sibling blocks, and between siblings that may be further apart.
_ADJACENCY, _SIBLINGS = 1.5, 0.5

# Cap on the tree distance between adjacent blocks, in levels.
_FAR = 8


def extract_main_text(
    html: Column | str, weights: Sequence[float] = tuple(PRIOR_WEIGHTS.values())
) -> Column:
    """Return the content blocks of a full HTML page, in document order and joined by blank lines.

    Null pages, empty pages and pages without content produce an empty string. Blocks whose label is
    tied are excluded. The column expression processes each row independently, does not affect other
    columns and requires no shuffle.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [
                "\n\n".join(extract_content_blocks(page.as_py(), weights))
                for page in pages
            ],
            pa.string(),
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each expression that uses the text.
    return extract.asNondeterministic()(sanitize_text(html))


def fit_block_classifier(
    pages_df: DataFrame, sample_pages: int = 2000, reg_strength: float = 0.05
) -> list[float]:
    """Fit logistic regression weights on the pages with article markup in a sample of the ``html`` column.

    About ``sample_pages`` rows are sampled by hash, so the result is reproducible. Spark counts the
    blocks for each of the few combinations of label and features, and the weights are fitted to those
    counts. ``reg_strength`` controls regularization toward the prior weights, which are returned
    unchanged if no sampled page has article markup.
    """
    html = sanitize_text("html")
    stride = pages_df.count() // sample_pages + 1
    sample_df = (
        pages_df.select(html.alias("html"))
        .filter(xxhash64("html") % stride == 0)
        .distinct()
    )
    examples_df = sample_df.mapInArrow(
        _extract_labelled_blocks, "features array<double>, is_content boolean"
    )
    example_counts = sorted(
        examples_df.groupBy("features", "is_content").count().collect()
    )
    weights = prior = np.array(list(PRIOR_WEIGHTS.values()))
    if example_counts:
        features, labels, counts = map(np.array, zip(*example_counts))
        frequencies = counts / counts.sum()
        # The second derivative of the logistic loss is at most 1/4, so these steps cannot overshoot.
        hessian_bound = features.T * frequencies @ features / 4 + reg_strength * np.eye(
            len(prior)
        )
        for _ in range(500):
            errors = 1 / (1 + np.exp(-features @ weights)) - labels
            weights = weights - np.linalg.solve(
                hessian_bound,
                features.T @ (frequencies * errors) + reg_strength * (weights - prior),
            )
    return weights.tolist()


def extract_content_blocks(html: str, weights: Sequence[float]) -> list[str]:
    """Return the text of each block that the minimum cut labels as content."""
    elements, blocks = parse_blocks(html)
    layout = Layout(elements, blocks)
    terminal_capacities = [
        round(100 * _log_odds(block, layout, weights)) for block in blocks
    ]
    edges = [(u, v, round(100 * cost)) for u, v, cost in _smoothness(blocks)]
    return [
        blocks[index].text
        for index in sorted(find_source_partition(terminal_capacities, edges))
    ]


def _extract_features(block: Block, layout: Layout) -> list[float]:
    """Return the block's features in ``PRIOR_WEIGHTS`` order, quantized to keep their cardinality low."""
    tag = block.element.box.tag
    return [
        1.0,
        min(round(2 * math.log(block.text.count(" ") + 1)) / 2, 4.5),
        0.0 if tag in HEADING_TAGS else round(block.link_share, 1),
        float(block.text[-1] in ".!?…。"),
        float(tag in PARAGRAPH_TAGS),
        float(tag == "h1"),
        float(block.element in layout.densest),
    ]


def _log_odds(block: Block, layout: Layout, weights: Sequence[float]) -> float:
    logit = math.sumprod(weights, _extract_features(block, layout))
    logit = max(-_CLASSIFIER_LIMIT, min(logit, _CLASSIFIER_LIMIT))
    if block.element in layout.furniture:
        return logit + _FURNITURE
    if block.element in layout.article:
        return (
            logit
            + _IN_ARTICLE
            + (
                0
                if block.element.box.tag in HEADING_TAGS
                else _ALL_LINKS * block.link_share**2
            )
        )
    return logit + (-_IN_ARTICLE if layout.article else 0)


def _smoothness(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    boxes = [block.element.box for block in blocks]
    for index, (left, right) in enumerate(pairwise(boxes)):
        yield index, index + 1, _ADJACENCY / _common_ancestor_distance(left, right)
    last_child: dict[Element | None, int] = {}
    for index, box in enumerate(boxes):
        if box.parent in last_child:
            yield last_child[box.parent], index, _SIBLINGS
        last_child[box.parent] = index


def _common_ancestor_distance(one: Element, other: Element) -> int:
    """Return the number of levels to the lowest common ancestor (1 for siblings), capped at ``_FAR``."""
    one_ancestors, other_ancestors = {one}, {other}
    for levels in range(1, _FAR):
        one = one.parent or one
        other = other.parent or other
        one_ancestors.add(one)
        other_ancestors.add(other)
        if one in other_ancestors or other in one_ancestors:
            return levels
    return _FAR


def _extract_labelled_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for page in batch["html"]:
            elements, blocks = parse_blocks(page.as_py())
            layout = Layout(elements, blocks)
            if layout.article:
                labels = [
                    block.element in layout.article
                    and block.element not in layout.furniture
                    for block in blocks
                ]
                features = [_extract_features(block, layout) for block in blocks]
                yield pa.record_batch({"features": features, "is_content": labels})
