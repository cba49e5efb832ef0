"""Extract the main text of web pages by maximum subsequence segmentation.

Follows Pasternack and Roth (WWW 2009): words get positive scores, tags get negative scores, and a
single pass finds the contiguous region with the highest total.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import partial
from math import log

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc

from tallyhouse.llm.frames import sanitize_text
from tallyhouse.llm.markup import Element, Page, read_page
from tallyhouse.llm.words import chunk_batches

# Prior probability that a tag is inside an article, for these prose tags and for all other tags.
_PROSE_TAGS = set(
    "b blockquote br code em h1 h2 h3 h4 h5 h6 i p pre strong sub sup u".split()
)
_PROSE_PRIOR, _OTHER_PRIOR = 0.9, 0.05
# Content probability (inside, outside) the article, for labelled and for inferred articles.
_LABELLED, _GUESSED = (0.999, 0.001), (0.95, 0.05)
# Strength of those priors, as pseudo-counts of labelled tags or words.
_TAG_EVIDENCE, _WORD_EVIDENCE = 10, 50
_LINK_WORD_WEIGHT = 0.2


@dataclass(frozen=True)
class PageWeights:
    """In-article and total counts per feature: tags keyed by name, words by their container."""

    counts: Mapping[str, tuple[int, int]] = field(default_factory=dict)

    def scores(self, page: Page) -> Iterator[float]:
        """Yield a score for each token.

        A word scores the probability that its container is content. A tag is penalized by its
        in-article surprisal, times the probability that its container is not content.
        """
        labelled_root = _find_labelled_article(page)
        article_root = labelled_root or _infer_article(page)
        inside_prob, outside_prob = _LABELLED if labelled_root else _GUESSED
        content_probs = {None: outside_prob}
        for element in page.elements:
            inherited = (
                inside_prob
                if element is article_root
                else content_probs[element.parent]
            )
            smoothed = self._share(element.signature, inherited, _WORD_EVIDENCE)
            if labelled_root:
                smoothed = (
                    inherited if element is article_root else min(smoothed, inherited)
                )
            content_probs[element] = smoothed
        for token in page.tokens:
            element = token.element
            prob = content_probs[token.element]
            if token.text is None:
                prior = _PROSE_PRIOR if element.name in _PROSE_TAGS else _OTHER_PRIOR
                yield (1 - prob) * log(self._share(element.name, prior, _TAG_EVIDENCE))
            else:
                yield prob * len(token.text.split()) * (
                    _LINK_WORD_WEIGHT if element.in_link else 1
                )

    def _share(self, feature: str, prior: float, pseudo_count: int) -> float:
        inside, total = self.counts.get(feature, (0, 0))
        return (inside + prior * pseudo_count) / (total + pseudo_count)


def learn_page_weights(pages: DataFrame, *, max_features: int = 50_000) -> PageWeights:
    """Learn weights from pages whose ``html`` labels the article, skipping unlabelled pages.

    The labels are the landmarks ``<article>``, ``<main>``, ``role="main"`` and
    ``itemprop="articleBody"``. To train on the layout of a site that has none, add one to some of
    its pages. The model keeps the ``max_features`` most frequent tags and containers.
    """
    counts = (
        pages.select(sanitize_text("html"))
        .mapInArrow(_count_features, "feature string, inside long, total long")
        .groupBy("feature")
        .agg(F.sum("inside"), F.sum("total").alias("total"))
        .orderBy(desc("total"), "feature")
        .limit(max_features)
    )
    return PageWeights(
        {feature: (inside, total) for feature, inside, total in counts.collect()}
    )


def extract_main_text(
    pages: DataFrame, weights: PageWeights = PageWeights()
) -> DataFrame:
    """Return ``page_id``, ``url`` and ``text`` per row, without deduplicating or shuffling.

    Scripts, styles, forms, navigation, notices, ads and reader comments are removed, even from
    within the article. Character references are decoded, and words and blocks are separated by
    single spaces. Ties between regions go to the first. The text is empty if the page is null or
    has no words.
    """
    sources = pages.select(
        "page_id", col("url").cast("string"), sanitize_text("html").alias("text")
    )
    return sources.mapInArrow(partial(_extract_text_batches, weights), sources.schema)


def find_max_sum_region(scores: Iterable[float]) -> slice:
    """Return the first slice with the highest positive sum, or an empty slice if there is none."""
    best_sum = 0.0
    region = slice(0, 0)
    running_sum = 0.0
    start = 0
    for index, score in enumerate(scores):
        if running_sum <= 0:
            running_sum, start = 0.0, index
        running_sum += score
        if running_sum > best_sum:
            best_sum = running_sum
            region = slice(start, index + 1)
    return region


def _count_subtree_words(page: Page, included: set[Element] | None = None) -> Counter:
    """Count the words in each element's subtree, restricted to ``included`` elements if given."""
    word_counts = Counter()
    for token in page.tokens:
        if token.text and (included is None or token.element in included):
            word_counts[token.element] += len(token.text.split())
    for element in reversed(page.elements):
        word_counts[element.parent] += word_counts[element]
    return word_counts


def _find_labelled_article(page: Page) -> Element | None:
    """Return the innermost landmark containing more than half of the primary landmark's words.

    The primary landmark is the one with the most words, preferring ancestors of the title.
    """
    landmarks = [element for element in page.elements if element.is_landmark]
    if len(landmarks) > 1:
        word_counts = _count_subtree_words(page)
        title_ancestors = set(_get_title_ancestors(page))
        primary = max(landmarks, key=lambda e: (e in title_ancestors, word_counts[e]))
        subtree = _get_subtree(page, primary)
        landmarks = [
            e
            for e in landmarks
            if e in subtree and 2 * word_counts[e] > word_counts[primary]
        ]
    return landmarks[-1] if landmarks else None


def _infer_article(page: Page) -> Element:
    """Infer the article element of an unlabelled page.

    Use the title's nearest ancestor with at least a third of the non-link words. Otherwise use the
    innermost element with several text blocks and over 60% of those words, or else the root.
    """
    root = page.elements[0]
    word_counts = _count_subtree_words(
        page, {e for e in page.elements if not e.in_link and e.name != "h1"}
    )
    if title_ancestors := [
        e for e in _get_title_ancestors(page) if 3 * word_counts[e] >= word_counts[root]
    ]:
        return title_ancestors[0]
    block_counts = Counter(
        e.parent for e in page.elements if word_counts[e] and e.is_block
    )
    candidates = [
        e
        for e in page.elements
        if 5 * word_counts[e] > 3 * word_counts[root] and block_counts[e] > 1
    ]
    return candidates[-1] if candidates else root


def _get_title_ancestors(page: Page) -> list[Element]:
    """Return the ancestors of the page's last ``<h1>``, nearest first."""
    titles = [element for element in page.elements if element.name == "h1"]
    path = titles[-1:]
    while path and path[-1].parent:
        path.append(path[-1].parent)
    return path[1:]


def _get_subtree(page: Page, root: Element) -> set[Element]:
    elements = {root}
    for element in page.elements:
        if element.parent in elements:
            elements.add(element)
    return elements


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches, "html"):
        inside, total = Counter(), Counter()
        for page in map(read_page, chunk["html"].to_pylist()):
            if not (article_root := _find_labelled_article(page)):
                continue
            article = _get_subtree(page, article_root)
            containers = [element for element in page.elements if element.signature]
            for counts, included in ((total, None), (inside, article)):
                word_counts = _count_subtree_words(page, included) if containers else {}
                for element in containers:
                    counts[element.signature] += word_counts[element]
            total.update(element.name for element in page.elements[1:])
            inside.update(
                element.name for element in article if element.parent in article
            )
        if total:
            columns = [
                list(total),
                [inside[feature] for feature in total],
                list(total.values()),
            ]
            yield pa.record_batch(columns, ["feature", "inside", "total"])


def _extract_text_batches(
    weights: PageWeights, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        texts = []
        for page in map(read_page, chunk["text"].to_pylist()):
            region = page.tokens[find_max_sum_region(weights.scores(page))]
            texts.append(" ".join("".join(token.rendered for token in region).split()))
        yield chunk.drop_columns("text").append_column(
            "text", pa.array(texts, chunk["text"].type)
        )
