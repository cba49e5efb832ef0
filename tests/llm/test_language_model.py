import random

import pytest
from pyspark.sql.functions import col

from tallyhouse.llm import block_counts, queries
from tallyhouse.llm.language_model import NgramModel, cross_entropy_difference
from tests.llm.brute_force import compute_model_losses
from tests.support import collect_sorted_rows
from tests.test_models import area_under_roc


def assert_matches_brute_force(table, rows, model, partitions=4):
    docs = table(rows, "doc_id long, text string, good boolean").repartition(partitions)
    expected = compute_model_losses(rows, model)
    assert collect_sorted_rows(cross_entropy_difference(docs, col("good"), model)) == [
        pytest.approx(
            (
                doc_id,
                len((text or "").split()) + 1,
                target_loss,
                background_loss,
                target_loss - background_loss,
            )
        )
        for doc_id, text, _ in rows
        for target_loss, background_loss in [expected[doc_id]]
    ]


def make_small_corpus(seed, has_target=True):
    rng = random.Random(seed)
    words = ["the", "The", "a", "É", "é", "cat", "sat", "on", "mat", "rare", "odd"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(30))) for _ in range(24)]
    texts += [None, "", " ", texts[0], "once"]
    return [
        (doc_id, text, [has_target, False, None][doc_id % 3])
        for doc_id, text in enumerate(texts)
    ]


@pytest.mark.parametrize(
    "order, has_target", [(1, True), (2, True), (4, True), (3, False)]
)
def test_losses_match_brute_force(table, order, has_target):
    model = NgramModel(order, min_count=10, prior=5.0)
    assert_matches_brute_force(table, make_small_corpus(order, has_target), model)


@pytest.mark.usefixtures("cluster_plans")
def test_multilevel_count_aggregation_preserves_losses(table, monkeypatch):
    monkeypatch.setattr(block_counts, "_MAX_FAN", 3)
    rows = make_small_corpus(7)
    assert_matches_brute_force(
        table, rows, NgramModel(3, min_count=10), partitions=len(rows)
    )


def test_large_vocabulary_is_not_truncated(table):
    words = [f"w{i}" for i in range(70_000)]
    texts = map(" ".join, [words, words, words[::-40]])
    rows = [(doc_id, text, doc_id < 2) for doc_id, text in enumerate(texts)]
    assert_matches_brute_force(table, rows, NgramModel(order=4))


def test_low_quality_documents_score_higher(
    spark, sample_dir, sample_labels, sample_texts
):
    scores = dict(
        collect_sorted_rows(
            queries.language_model_scores(spark, sample_dir), "doc_id", "score"
        )
    )
    assert scores.keys() == sample_texts.keys()
    scores_and_labels = [
        (scores[doc_id], label["quality"] == 0)
        for doc_id, label in sample_labels.items()
    ]
    assert area_under_roc(*zip(*scores_and_labels)) >= 0.8
