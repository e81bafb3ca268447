"""Extract the main text of web pages using a minimum cut between content and boilerplate.

A linear classifier predicts each block's log odds of being content, which set its edge capacity to the source or
sink. Smoothness edges connect neighbouring blocks, weighted by DOM proximity, so a short line within an article is
kept and a long one among menus is dropped. Pages are processed independently, so no shuffle is needed.
"""

import math
import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, regexp_replace, xxhash64

from tillroll.llm.corpus import hash_sample
from tillroll.llm.html_blocks import (
    ARTICLE,
    FURNITURE,
    HEADER,
    HEADING_TAGS,
    MAIN,
    Block,
    Element,
    parse_blocks,
)
from tillroll.llm.logistic import fit_logistic
from tillroll.llm.min_cut import minimum_cut
from tillroll.llm.tokens import slice_batches
from tillroll.sources.scratch import stage

# Prior weight of each block feature, in log odds of being content, before any training on labelled pages.
PRIOR_WEIGHTS = {
    "constant": -3.5,
    "log_words": 0.7,
    "links": -8.0,
    "ends_sentence": 0.8,
    "heading": 1.5,
    "notice_words": -3.0,
    "in_marked_content": 4.0,
    "beside_marked_content": -3.0,
    "in_densest": 4.0,
    "in_furniture": -20.0,
}
# Cut costs, in log odds, for adjacent blocks with the same parent and for non-adjacent siblings of the same type.
ADJACENT_COST, SIBLING_COST = 2.0, 0.7

# Regularisation strength towards the prior; pseudo-labels from markup are less reliable than ground truth.
_TRUST_AGAINST_LABELS = 0.1
_TRUST_AGAINST_MARKS = 10.0
_CAPACITY_SCALE_FACTOR = 20
_MAX_TREE_DISTANCE = 8
_NOTICE_PATTERN = re.compile(
    r"©|all rights reserved|cookies|privacy policy|terms of (?:use|service)|newsletter|advertisement"
)


def extract_main_text(
    pages: DataFrame, weights: Mapping[str, float] = PRIOR_WEIGHTS
) -> DataFrame:
    """Parse each row's full ``html`` and return ``page_id``, ``url`` and its content ``blocks`` in document order.

    Menus, headers, footers, sidebars, notices, adverts, forms, comments, scripts and hidden text are removed.
    Pages that are null, empty or have no content yield no blocks. Malformed markup is parsed on a best-effort basis.
    """
    html_pages = pages.select("page_id", "url", col("html").cast("string"))
    schema = html_pages.select(
        "page_id", "url", lit(None).cast("array<string>").alias("blocks")
    ).schema
    return html_pages.mapInArrow(partial(_extract_batches, _as_vector(weights)), schema)


def fit_block_weights(
    pages: DataFrame, max_train_blocks: int = 100_000
) -> dict[str, float]:
    """Fit classifier weights on pages with ``html`` and ground-truth main ``text``, starting from the prior.

    At most ``max_train_blocks`` blocks are sampled by hash and collected to the driver for training.
    """
    text = regexp_replace("text", r"\s+", " ").alias("text")
    return _fit_weights(
        pages.select("html", text),
        _examples_from_text,
        max_train_blocks,
        _TRUST_AGAINST_LABELS,
    )


def bootstrap_block_weights(
    pages: DataFrame, max_train_pages: int = 1_000, max_train_blocks: int = 100_000
) -> dict[str, float]:
    """Fit classifier weights on unlabelled pages, using semantic markup as weak supervision.

    Blocks are pseudo-labelled using the markup, and the classifier is trained with markup features masked so that
    it generalises to pages without them. Adverts and footers thus provide examples of text-heavy boilerplate.

    Training uses at most ``max_train_blocks`` blocks from ``max_train_pages`` pages, both sampled by hash. Null pages
    and pages without content markup are skipped; if none remain, the prior weights are returned.
    """
    sample = hash_sample(
        pages.select("page_id", col("html").cast("string")),
        max_train_pages,
        "page_id",
        "html",
    )
    return _fit_weights(
        sample.select("html"),
        _examples_from_markup,
        max_train_blocks,
        _TRUST_AGAINST_MARKS,
    )


def _examples_from_text(
    blocks: list[Block], elements: list[Element], text: str
) -> np.ndarray:
    return np.column_stack(
        [
            _build_features(blocks, elements),
            [f" {block.text} " in f" {text} " for block in blocks],
        ]
    )


def _examples_from_markup(blocks: list[Block], elements: list[Element]) -> np.ndarray:
    features = _build_features(blocks, elements)
    labels = _label_blocks_by_min_cut(blocks, features @ _as_vector(PRIOR_WEIGHTS))
    examples = np.column_stack(
        [_build_features(blocks, elements, see_marks=False), labels]
    )
    return (
        examples
        if features[:, list(PRIOR_WEIGHTS).index("in_marked_content")].any()
        else examples[:0]
    )


def _fit_weights(
    pages: DataFrame,
    build_examples: Callable[..., np.ndarray],
    max_blocks: int,
    penalty: float,
) -> dict[str, float]:
    """Fit weights on the labelled feature rows ``build_examples`` derives from each parsed page and its other columns."""

    def featurize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, text="html"):
            for page in batch.to_pylist():
                page_hash, (blocks, elements) = page.pop("lot"), parse_blocks(
                    page.pop("html")
                )
                if blocks and (rows := list(build_examples(blocks, elements, **page))):
                    yield pa.record_batch(
                        {"lot": page_hash ^ np.arange(len(rows)), "row": rows}
                    )

    examples = (
        pages.dropna()
        .withColumn("lot", xxhash64("html"))
        .mapInArrow(featurize, "lot long, row array<double>")
    )
    sample = hash_sample(stage(examples), max_blocks, "lot").toArrow()
    rows = (
        sample["row"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(PRIOR_WEIGHTS) + 1)
    )
    weights = fit_logistic(
        rows[:, :-1], rows[:, -1], _as_vector(PRIOR_WEIGHTS), penalty=penalty
    )
    return dict(zip(PRIOR_WEIGHTS, weights.tolist()))


def _as_vector(weights: Mapping[str, float]) -> np.ndarray:
    return np.array([weights[name] for name in PRIOR_WEIGHTS])


def _extract_batches(
    weights: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, 1 << 20, "html"):
        content = [
            _extract_content_blocks(html or "", weights)
            for html in batch["html"].to_pylist()
        ]
        yield batch.drop_columns("html").append_column(
            "blocks", pa.array(content, pa.list_(pa.string()))
        )


def _extract_content_blocks(html: str, weights: np.ndarray) -> list[str]:
    blocks, elements = parse_blocks(html)
    if not blocks:
        return []
    return [
        block.text
        for block in compress(
            blocks,
            _label_blocks_by_min_cut(
                blocks, _build_features(blocks, elements) @ weights
            ),
        )
    ]


def _label_blocks_by_min_cut(blocks: list[Block], log_odds: np.ndarray) -> list[bool]:
    """Return whether each block is on the content side of the minimum cut."""
    terminal_capacities = (
        np.rint(log_odds * _CAPACITY_SCALE_FACTOR).astype(int).tolist()
    )
    edges = [
        (u, v, round(cost * _CAPACITY_SCALE_FACTOR))
        for u, v, cost in _build_smoothness_edges(blocks)
    ]
    return minimum_cut(terminal_capacities, edges)


def _build_smoothness_edges(blocks: list[Block]) -> Iterator[tuple[int, int, float]]:
    for index, (left, right) in enumerate(pairwise(blocks)):
        yield index, index + 1, ADJACENT_COST / max(
            _tree_distance(left.element, right.element) - 1, 1
        )
    last_index: dict[tuple, int] = {}
    for index, block in enumerate(blocks):
        sibling_key = (block.element.parent, block.element.tag, block.element.part)
        if last_index.get(sibling_key, index) < index - 1:
            yield last_index[sibling_key], index, SIBLING_COST
        last_index[sibling_key] = index


def _tree_distance(first: Element, second: Element) -> int:
    distance = 0
    while first is not second and distance < _MAX_TREE_DISTANCE:
        first, second = (
            (first.parent, second)
            if first.depth > second.depth
            else (first, second.parent)
        )
        distance += 1
    return distance


def _build_features(
    blocks: list[Block], elements: list[Element], see_marks: bool = True
) -> np.ndarray:
    """Return one feature row per block, in ``PRIOR_WEIGHTS`` order. ``see_marks`` enables semantic markup features."""
    boilerplate = _find_boilerplate_elements(blocks, elements) if see_marks else set()
    candidates = [block for block in blocks if block.element not in boilerplate]
    char_counts = _count_non_link_chars(candidates, elements)
    title_counts = _count_titles(candidates, elements)
    marked_content = _collect_subtree_elements(
        _find_marked_content(elements, char_counts, title_counts) if see_marks else (),
        elements,
    )
    main_subtree = _collect_subtree_elements(
        _find_main_container(candidates, elements, char_counts, title_counts), elements
    )
    rows = []
    for block in blocks:
        element = block.element
        word_count = block.text.count(" ") + 1
        text_features = (
            math.log1p(min(word_count, 60)),
            block.link_share**2,
            block.text[-1] in '.!?…。"”',
            element.tag in HEADING_TAGS,
            word_count < 60 and bool(_NOTICE_PATTERN.search(block.text.lower())),
        )
        is_outside_content = bool(marked_content) and element not in marked_content
        dom_features = (
            element in marked_content,
            is_outside_content,
            element in main_subtree and not is_outside_content,
            element in boilerplate,
        )
        rows.append((1, *text_features, *dom_features))
    return np.array(rows, dtype=float)


def _sum_by_subtree(
    values: Iterable[tuple[Element, float]], elements: list[Element]
) -> Counter[Element]:
    """Sum the values in each element's subtree."""
    totals: Counter[Element] = Counter()
    for element, value in values:
        totals[element] += value
    for element in reversed(elements):
        if element.parent and element in totals:
            totals[element.parent] += totals[element]
    return totals


def _count_non_link_chars(
    blocks: list[Block], elements: list[Element]
) -> Counter[Element]:
    return _sum_by_subtree(
        ((block.element, len(block.text) * (1 - block.link_share)) for block in blocks),
        elements,
    )


def _count_titles(blocks: list[Block], elements: list[Element]) -> Counter[Element]:
    return _sum_by_subtree(
        ((block.element, 1) for block in blocks if block.element.tag == "h1"), elements
    )


def _collect_subtree_elements(
    roots: Iterable[Element], elements: list[Element]
) -> set[Element]:
    subtree_elements = set(roots)
    for element in elements if subtree_elements else ():
        if element.parent in subtree_elements:
            subtree_elements.add(element)
    return subtree_elements


def _find_boilerplate_elements(
    blocks: list[Block], elements: list[Element]
) -> set[Element]:
    """Return the elements that the markup identifies as boilerplate.

    A form or a container with boilerplate keywords is exempt if it wraps the page's main content. A nested article
    is treated as a comment. Headers are boilerplate, except for their headings when they are inside the content.
    """
    char_counts = _count_non_link_chars(blocks, elements)
    title_counts = _count_titles(blocks, elements)
    main_counts = _sum_by_subtree(
        ((element, 1) for element in elements if element.tag == "main"), elements
    )
    article_elements = _collect_subtree_elements(
        (element for element in elements if element.part == ARTICLE), elements
    )
    content_elements = article_elements | _collect_subtree_elements(
        (element for element in elements if element.part == MAIN), elements
    )

    def is_boilerplate(element: Element) -> bool:
        text_ratio = char_counts[element] / (char_counts[elements[0]] or 1)
        is_wrapper = (
            main_counts[element]
            or (title_counts[element] and text_ratio > 0.25)
            or (element.tag == "form" and text_ratio > 0.9)
        )
        if element.part == FURNITURE:
            return element.tag in ("aside", "footer", "nav") or not is_wrapper
        return (
            element.part == ARTICLE
            and element.parent in article_elements
            and not title_counts[element]
            and text_ratio < 0.5
        )

    headers = _collect_subtree_elements(
        (
            element
            for element in elements
            if element.part == HEADER and not main_counts[element]
        ),
        elements,
    )
    content_headings = {
        element for element in headers & content_elements if element.tag in HEADING_TAGS
    }
    boilerplate = _collect_subtree_elements(
        (element for element in elements if element.part and is_boilerplate(element)),
        elements,
    )
    return boilerplate | (headers - content_headings)


def _find_marked_content(
    elements: list[Element],
    char_counts: Counter[Element],
    title_counts: Counter[Element],
) -> list[Element]:
    """Return articles, or failing that main regions, with a title or much of the text. This excludes teasers."""
    for region in (ARTICLE, MAIN):
        candidates = [
            element
            for element in elements
            if element.part == region and char_counts[element]
        ]
        with_title = [element for element in candidates if title_counts[element]]
        if region == ARTICLE and with_title:
            return with_title
        max_chars = max((char_counts[element] for element in candidates), default=0)
        large_candidates = [
            element for element in candidates if char_counts[element] >= max_chars / 2
        ]
        if (
            sum(char_counts[element] for element in large_candidates)
            > char_counts[elements[0]] / 4
        ):
            return with_title + large_candidates
    return []


def _find_main_container(
    blocks: list[Block],
    elements: list[Element],
    char_counts: Counter[Element],
    title_counts: Counter[Element],
) -> list[Element]:
    """Find the deepest multi-block container with a title and at least 25% of the non-link text, or else 60% of it."""
    block_counts = _sum_by_subtree(((block.element, 1) for block in blocks), elements)
    total_chars = char_counts[elements[0]]
    containers = [
        element for element in elements if block_counts[element] >= min(2, len(blocks))
    ]
    with_title = [
        element
        for element in containers
        if title_counts[element] and char_counts[element] >= total_chars / 4
    ]
    candidates = with_title or [
        element for element in containers if char_counts[element] >= 0.6 * total_chars
    ]
    return [max(candidates, key=lambda element: element.depth)]
