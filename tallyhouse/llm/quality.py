"""Document quality filtering: fixed thresholds, then outlier detection per language and source."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    coalesce,
    col,
    explode,
    lit,
    log,
    max_by,
    size,
    sqrt,
    struct,
    xxhash64,
)

from tallyhouse.llm.frames import prepare_lookup, doc_id, stored, sanitize_text
from tallyhouse.llm.outliers import (
    chi_square_quantile,
    fit_robust_covariance,
    squared_mahalanobis_distance,
)
from tallyhouse.llm.words import chunk_batches, split_words
from tallyhouse.operators.skew import skew_join

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_non_letters",
    "n_echoes",
)
_REPEAT_WINDOW = 5
# (numerator, denominator, smallest meaningful spread after the arcsine square root transform)
_RATIO_FEATURES = (
    ("n_symbols", "word_chars", 0.03),
    ("n_capitals", "word_chars", 0.06),
    ("n_non_letters", "word_chars", 0.10),
    ("n_dup_lines", "n_lines", 0.15),
    ("n_repeat_words", "n_words", 0.15),
    ("n_echoes", "n_words", 0.08),
)
_WORD_LENGTH_SPREAD = 0.10
# Smoothing added to every denominator, so one unusual word does not make a short text an outlier.
_DAMPING = 10
_DIMENSIONS = len(_RATIO_FEATURES) + 1


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and outlier detection settings.

    Estimates are fitted on the ``support`` fraction of groups with at least ``min_group``
    documents. ``tail`` is the expected rejection rate for normally distributed features.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    support: float = 0.6
    min_group: int = 50
    tail: float = 1e-6


def assess_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id``, the ``STATISTICS``, ``base_failed``, ``kept`` and ``distance`` per row.

    Words are split on ASCII whitespace. ``n_dup_lines`` counts non-blank lines that duplicate an
    earlier line, ``n_repeat_words`` counts words covered by repeated five-word shingles, and
    ``n_echoes`` counts words equal to the previous word. Empty texts fail the fixed thresholds.

    Documents that pass are compared with those of the same language and source, using the
    Mahalanobis ``distance`` of their transformed statistics. Null is a regular grouping value. A
    small source falls back to its language, and a small language to the whole corpus. If that is
    also too small, the distance is null and the document is kept. Duplicates are each assessed
    but count once when fitting, so heavy duplication cannot shift the baseline.
    """
    return _compute_quality_results(docs_df, rules).select(
        "doc_id", *STATISTICS, "base_failed", "kept", "distance"
    )


def drop_low_quality(
    docs_df: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``assess_quality``, preserving all input columns."""
    join_key = struct("doc_id", "content").alias("key")
    rejected_df = stored(
        _compute_quality_results(docs_df, rules).filter(~col("kept")).select(join_key),
        "rejected",
    )
    keyed_df = docs_df.select(
        doc_id(), _content_hash(), struct("*").alias("row")
    ).select(join_key, "row")
    return keyed_df.join(prepare_lookup(rejected_df), "key", "left_anti").select(
        "row.*"
    )


def _content_hash() -> Column:
    """Hash all inputs to the quality result, to distinguish rows whose ids are not unique."""
    return xxhash64("lang", sanitize_text(), "source").alias("content")


def _compute_quality_results(docs_df: DataFrame, rules: QualityRules) -> DataFrame:
    origin = struct(
        *[col(name).cast("string").alias(name) for name in ("lang", "source")]
    )
    texts_df = docs_df.select(
        doc_id(), _content_hash(), origin.alias("origin"), sanitize_text()
    )
    schema = (
        texts_df.drop("text")
        .withColumns(dict.fromkeys(STATISTICS, col("doc_id")))
        .schema
    )
    n_words = col("n_words")
    fails_thresholds = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * n_words
    )
    stats_df = stored(
        texts_df.mapInArrow(_append_statistics, schema), "statistics"
    ).withColumns({"base_failed": fails_thresholds, "vector": _feature_vector()})

    passed_df = stats_df.filter(~col("base_failed")).select(
        "content", "origin", *STATISTICS
    )
    features_df = stored(passed_df.distinct(), "peers").select(
        "content",
        _feature_vector().alias("vector"),
        explode(_peer_groups()).alias("group"),
    )
    estimates_df = fit_robust_covariance(
        features_df, _DIMENSIONS, support=rules.support, min_rows=rules.min_group
    )
    most_specific_estimate = max_by(struct("center", "whitening"), size("group")).alias(
        "estimate"
    )
    origin_estimates_df = (
        stats_df.select("origin")
        .distinct()
        .withColumn("group", explode(_peer_groups()))
        .join(estimates_df, "group")
        .groupBy("origin")
        .agg(most_specific_estimate)
        .select("origin", "estimate.*")
    )
    max_distance = chi_square_quantile(1 - rules.tail, _DIMENSIONS) ** 0.5
    is_inlier = coalesce(col("distance") <= max_distance, lit(True))
    return (
        skew_join(
            stats_df,
            stored(origin_estimates_df.hint("rebalance"), "judges"),
            ["origin"],
        )
        .withColumn("distance", sqrt(squared_mahalanobis_distance(_DIMENSIONS)))
        .withColumn("kept", ~col("base_failed") & is_inlier)
    )


def _peer_groups() -> Column:
    """Return a document's grouping keys: whole corpus, language, and language plus source."""
    group_keys = array("origin.lang", "origin.source")
    return array(*[F.slice(group_keys, 1, depth) for depth in range(3)])


def _feature_vector() -> Column:
    """Convert the statistics to ratios and apply variance-stabilising transforms."""
    log_word_length = log(
        (col("word_chars") + 5 * _DAMPING) / (col("n_words") + _DAMPING)
    )
    ratios = [
        asin(sqrt(col(numerator) / (col(denominator) + _DAMPING))) / spread
        for numerator, denominator, spread in _RATIO_FEATURES
    ]
    return array(log_word_length / _WORD_LENGTH_SPREAD, *ratios)


def _append_statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        statistics = _compute_text_statistics(chunk["text"])
        result = chunk.drop_columns("text")
        for name in STATISTICS:
            result = result.append_column(name, pa.array(statistics[name], pa.int64()))
        yield result


def _compute_text_statistics(texts: pa.Array) -> dict[str, np.ndarray | list[int]]:
    words = split_words(texts)

    def count_matching_chars(pattern: str) -> np.ndarray:
        return words.sum_per_text(pc.count_substring_regex(words.vocabulary, pattern))

    lines_per_text = [
        [line for line in text.split(b"\n") if line.strip()]
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]
    text_indices = words.owners()
    repeats_previous = (np.diff(words.codes) == 0) & (np.diff(text_indices) == 0)
    return {
        "n_words": words.counts,
        "word_chars": words.sum_per_text(pc.utf8_length(words.vocabulary)),
        "n_symbols": count_matching_chars("[#*$%&|<>]"),
        "n_dup_lines": [len(lines) - len(set(lines)) for lines in lines_per_text],
        "n_repeat_words": list(
            map(_count_repeated_words, words.shingles(_REPEAT_WINDOW))
        ),
        "n_lines": list(map(len, lines_per_text)),
        "n_capitals": count_matching_chars(r"\p{Lu}"),
        "n_non_letters": count_matching_chars(r"[^\p{L}\p{M}]"),
        "n_echoes": np.bincount(
            text_indices[1:][repeats_previous], minlength=len(texts)
        ),
    }


def _count_repeated_words(windows: np.ndarray) -> int:
    sorted_shingles = np.sort(windows)
    duplicates = sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
    if not len(duplicates):
        return 0
    start_indices = np.flatnonzero(np.isin(windows, duplicates))
    return (
        int(np.minimum(np.diff(start_indices), _REPEAT_WINDOW).sum()) + _REPEAT_WINDOW
    )
