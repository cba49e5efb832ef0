"""Tests for toxicity scoring. The insults and surrounding sentences are synthetic."""

import random
import zlib

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.levenshtein import LexiconAutomaton
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tests.llm.brute_force import generate_words
from tests.support import collect_sorted_rows
from tests.test_models import area_under_roc

LABELLED_SCHEMA = "text string, toxic int"


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        previous_row, row = row, [i]
        for right_char, diagonal, upper in zip(right, previous_row, previous_row[1:]):
            row.append(
                min(row[-1] + 1, upper + 1, diagonal + (left_char != right_char))
            )
    return row[-1]


def test_automaton_finds_nearest_term_within_max_edit_distance():
    rng = random.Random(1)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 8))) for _ in range(3000)]
    max_edits = {term: rng.randrange(3) for term in words[:25]}
    automaton = LexiconAutomaton(max_edits)
    for word in ["", *words]:
        distances = [(edit_distance(word, term), term) for term in max_edits]
        matches = [
            (edits, term) for edits, term in distances if edits <= max_edits[term]
        ]
        assert automaton.match(word) == min(matches, default=None)


def test_flags_misspelled_abuse_but_not_quoted_abuse(table):
    texts = {
        0: "Shut up, you stupid idiot!",
        1: "Shut up, you stup1d id!ot, you l0ser.",
        2: "The witness said that he wrote “stupid idiot” on the wall.",
        3: "A quiet day at the lake.",
        4: "",
        5: None,
    }
    model = fit_toxicity(table([], LABELLED_SCHEMA))
    rows_by_id = {
        row.doc_id: row for row in score_toxicity(table(texts.items()), model).collect()
    }
    assert [rows_by_id[doc_id].score >= 0.3 for doc_id in texts] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert (rows_by_id[1].n_misspelled, rows_by_id[2].n_quoted) == (3, 2)
    assert 0 < rows_by_id[3].score == rows_by_id[4].score == rows_by_id[5].score


def test_learns_new_toxic_terms_without_flagging_similar_benign_terms(table):
    def make_text(seed, word):
        return " ".join([word, *generate_words(seed, 60), word, word])

    training_rows = [(make_text(seed, "grubnik"), 1) for seed in range(40)]
    training_rows += [(make_text(seed, "grubnok"), 0) for seed in range(40, 200)] + [
        (None, 1),
        ("x", None),
    ]
    model = fit_toxicity(table(training_rows, LABELLED_SCHEMA))
    unseen_texts = [make_text(999, word) for word in ("Grubnik!", "grubn1k", "grubnok")]
    scores = collect_sorted_rows(
        score_toxicity(table(enumerate(unseen_texts)), model), "doc_id", "score"
    )
    assert [score >= 0.3 for _, score in scores] == [True, True, False]


def test_learns_shared_stem_from_word_forms_seen_once(table):
    training_rows = [(" ".join(generate_words(seed, 40)), 0) for seed in range(100)]
    training_rows += [
        (f"snarg{suffix} {' '.join(generate_words(suffix, 40))}", 1)
        for suffix in generate_words("end", 20)
    ]
    model = fit_toxicity(table(training_rows, LABELLED_SCHEMA))
    scores_df = score_toxicity(table([(1, "snargling"), (2, "starling")]), model)
    assert [
        score >= 0.3 for _, score in collect_sorted_rows(scores_df, "doc_id", "score")
    ] == [True, False]


@pytest.fixture(scope="module")
def sample_scores(spark, sample_dir):
    return collect_sorted_rows(
        queries.toxicity_scores(spark, sample_dir), "doc_id", "held_out", "score"
    )


def test_held_out_scores_meet_auc_and_accuracy_thresholds(sample_scores, sample_labels):
    assert all(
        is_held_out == (zlib.crc32(b"%d" % doc_id) % 4 == 2)
        for doc_id, is_held_out, _ in sample_scores
    )
    scores_and_labels = [
        (score, sample_labels[doc_id]["toxic"] == 1)
        for doc_id, held_out, score in sample_scores
        if held_out and doc_id in sample_labels
    ]
    assert area_under_roc(*zip(*scores_and_labels)) >= 0.85
    assert sum(
        (score >= 0.3) == toxic for score, toxic in scores_and_labels
    ) >= 0.9 * len(scores_and_labels)


def test_held_out_labels_do_not_affect_scores(
    spark, sample_dir, sample_scores, tmp_path
):
    (tmp_path / "documents.parquet").symlink_to(f"{sample_dir}/documents.parquet")
    flipped_label_expr = "IF(crc32(string(doc_id)) % 4 = 2, 1 - toxic, toxic) AS toxic"
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet").selectExpr(
        "doc_id", flipped_label_expr
    )
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    scores_df = queries.toxicity_scores(spark, str(tmp_path))
    assert (
        collect_sorted_rows(scores_df, "doc_id", "held_out", "score") == sample_scores
    )
