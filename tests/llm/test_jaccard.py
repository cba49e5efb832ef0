import random
from collections import Counter

import pytest

from tallyhouse.llm import jaccard, queries
from tallyhouse.llm.jaccard import drop_near_duplicates, jaccard_join
from tallyhouse.llm.shingle_sets import SimilarityRule
from tests.llm.brute_force import (
    replace_random_words,
    find_jaccard_components,
    find_similar_pairs,
    generate_words,
    build_shingle_set,
)
from tests.support import collect_sorted_rows


def make_near_duplicate_texts():
    """Build texts with large and small clusters, a similarity chain, a shared prefix and edge cases."""
    cluster_words = generate_words("crowd", 150)
    shared_prefix = generate_words("passage", 60)
    chain_words = generate_words("chain", 400)
    texts = [replace_random_words(cluster_words, seed % 5, seed) for seed in range(150)]
    texts += [chain_words[start : start + 100] for start in range(0, 300, 6)]
    texts += [
        replace_random_words(
            generate_words(seed // 3, 40 + seed // 3 * 9), seed % 3, seed
        )
        for seed in range(60)
    ]
    texts += [shared_prefix + generate_words(seed, seed) for seed in range(1, 40)]
    texts += [random.Random(seed).choices("ab", k=5 + seed) for seed in range(60)]
    texts = [
        *map(" ".join, texts),
        None,
        "",
        " \n",
        "",
        "One two",
        "one\tTWO ",
        "É",
        "é",
    ]
    random.Random(0).shuffle(texts)
    return dict(enumerate(texts))


@pytest.mark.usefixtures("cluster_plans")
@pytest.mark.parametrize("width, percent", [(4, 85), (5, 80)])
def test_pairs_and_components_match_brute_force(table, monkeypatch, width, percent):
    monkeypatch.setattr(jaccard, "_BLOCK_SETS", 16)
    texts = make_near_duplicate_texts()
    join = jaccard_join(
        table(texts.items()), SimilarityRule(width, percent, counter_bits=10)
    )
    assert collect_sorted_rows(join.components()) == find_jaccard_components(
        texts, width, percent
    )

    min_id_by_shingles = {
        build_shingle_set(texts[doc_id], width): doc_id
        for doc_id in sorted(texts, reverse=True)
    }
    expected = find_similar_pairs(
        {doc_id: shingles for shingles, doc_id in min_id_by_shingles.items()}, percent
    )
    assert collect_sorted_rows(join.pairs()) == [
        (*pair, expected[pair]) for pair in sorted(expected)
    ]


def test_link_counts_match_brute_force(table):
    texts = make_near_duplicate_texts()
    pairs = find_similar_pairs(
        {doc_id: build_shingle_set(text, 5) for doc_id, text in texts.items()}, 80
    )
    expected = Counter(doc_id for pair in pairs for doc_id in pair)
    counts_df = jaccard_join(table([(None, texts[0]), *texts.items()])).link_counts()
    assert collect_sorted_rows(counts_df) == [
        (None, 0),
        *[(doc_id, expected[doc_id]) for doc_id in texts],
    ]


def test_similarity_threshold_is_inclusive(table):
    first = generate_words(1, 103)
    second = generate_words(2, 103)
    texts = map(" ".join, [first, first[:88], second, second[:87]])
    components_df = jaccard_join(
        table(enumerate(texts)), SimilarityRule(4, 85)
    ).components()
    assert collect_sorted_rows(components_df) == [
        (0, 100, 0),
        (1, 85, 0),
        (2, 100, 2),
        (3, 84, 3),
    ]


def test_deduplication_keeps_one_row_with_min_id_per_component(table):
    words = generate_words(1, 200)
    text = " ".join(words)
    near_duplicate = " ".join(replace_random_words(words, 1, 1))
    rows = [
        (5, text),
        (3, near_duplicate),
        (3, near_duplicate),
        (9, text),
        (None, text),
        (7, None),
        (8, None),
    ]
    deduplicated_ids = collect_sorted_rows(drop_near_duplicates(table(rows)), "doc_id")
    assert deduplicated_ids == [(None,), (3,), (7,), (8,)]


def test_near_duplicate_groups_query_matches_brute_force(
    spark, sample_dir, sample_texts
):
    actual = collect_sorted_rows(queries.near_duplicate_groups(spark, sample_dir))
    assert actual == find_jaccard_components(sample_texts, 4, 85)
