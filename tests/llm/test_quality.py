"""Tests for quality filtering. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.outliers import fit_robust_covariance
from tallyhouse.llm.quality import assess_quality, drop_low_quality
from tests.llm.brute_force import generate_words, compute_quality_statistics
from tests.support import collect_sorted_rows

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def test_statistics_match_brute_force(table):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "A ",
        "\n",
        "\n",
        " \n",
        "\r",
        "é😀",
        "#",
        "<|",
        "\x0b",
        "\u00a0",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(500)]
    repeated_words = generate_words(1, 5)
    texts += [
        None,
        *[
            " ".join(repeated_words + generate_words(2, gap) + repeated_words)
            for gap in (39, 40)
        ],
    ]
    actual = collect_sorted_rows(
        assess_quality(table(enumerate(texts))), "doc_id", *BASE_COLUMNS
    )
    assert actual == [
        (doc_id, *compute_quality_statistics(text)) for doc_id, text in enumerate(texts)
    ]
    assert [row[-1] for row in actual[-2:]] == [True, False]


@pytest.mark.usefixtures("cluster_plans")
def test_robust_covariance_tolerates_one_third_outliers(table):
    rng = np.random.default_rng(1)
    inliers = rng.multivariate_normal([100, -50], [[400, 360], [360, 400]], 2000)
    points = np.vstack([inliers, rng.normal([150, -100], 3, (1000, 2))])
    rows = [("large", point.tolist()) for point in points] + [("small", [0.0, 0.0])]
    vectors_df = table(rows, "group string, vector array<double>")
    (estimate,) = fit_robust_covariance(
        vectors_df, 2, support=0.6, min_rows=50
    ).collect()

    whitened = (points - estimate.center) @ np.reshape(estimate.whitening, (2, 2)).T
    support_indices = np.argsort((whitened**2).sum(axis=1))[:1800]
    assert support_indices.max() < 2000
    assert estimate.center == pytest.approx(
        points[support_indices].mean(axis=0), abs=0.3
    )
    assert estimate.center == pytest.approx([100, -50], abs=2)
    assert abs(np.corrcoef(whitened[support_indices].T)[0, 1]) < 0.05


def test_outliers_are_detected_per_language_and_source(table):
    def make_text(seed, separator=" "):
        return separator.join(generate_words(seed, 30 + seed % 90))

    valid_rows = [(doc_id, make_text(doc_id), "en", "prose") for doc_id in range(200)]
    valid_rows += [
        (doc_id, make_text(doc_id, " | "), "en", "tables") for doc_id in range(200, 260)
    ]
    valid_rows += [(300, make_text(300), "en", None), (301, make_text(301), None, None)]
    low_quality_rows = [
        (-1, make_text(1, " | "), "en", "prose"),
        *[(-2, make_text(2).upper(), "en", "prose")] * 600,
        (-3, make_text(3, "$$$ "), "en", "tiny source"),
        (-4, make_text(4, "### "), "tiny language", None),
        (-5, "Too short.", "en", "prose"),
        (None, None, None, None),
    ]
    assert (
        collect_sorted_rows(drop_low_quality(table(valid_rows + low_quality_rows)))
        == valid_rows
    )


def test_quality_verdicts_query_matches_reference_and_labels(
    spark, sample_dir, sample_texts, sample_labels
):
    rows_by_id = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert {doc_id: row[1:7] for doc_id, row in rows_by_id.items()} == {
        doc_id: compute_quality_statistics(text)
        for doc_id, text in sample_texts.items()
    }
    assert not any(row.kept for row in rows_by_id.values() if row.base_failed)
    evaluated_ids = [
        doc_id for doc_id in sample_labels if not rows_by_id[doc_id].base_failed
    ]
    correct_ids = [
        doc_id
        for doc_id in evaluated_ids
        if rows_by_id[doc_id].kept == sample_labels[doc_id]["quality"]
    ]
    assert len(correct_ids) >= 0.99 * len(evaluated_ids)
