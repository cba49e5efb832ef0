import math
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import (
    LeakRule,
    drop_contaminated,
    find_leaks,
    join_within_hamming_radius,
)
from tests.llm.brute_force import replace_random_words, generate_words, build_ngrams
from tests.support import collect_sorted_rows

ITEMS_SCHEMA = "item_id long, text string"


def find_contamination_brute_force(texts, items, rule):
    """Compare every document window with every benchmark item, without indexing or prefiltering."""
    shingles_by_item = {
        item_id: build_ngrams(words, rule.shingle_words)
        for item_id, words in items.items()
    }
    item_frequencies = Counter(
        shingle
        for item_shingles in shingles_by_item.values()
        for shingle in set(item_shingles)
    )

    def compute_idf_weight(shingle):
        idf = math.log1p(len(items) / item_frequencies.get(shingle, 1)) / math.log1p(
            len(items)
        )
        return math.ceil(15 * idf)

    def compute_simhash(shingles):
        bit_sums = [0] * 60
        for shingle in shingles:
            shingle_hash, weight = 42, compute_idf_weight(shingle)
            for word in shingle:
                shingle_hash = xxhash.xxh64_intdigest(word.encode(), shingle_hash)
            bit_sums = [
                total + (weight if shingle_hash >> bit + 4 & 1 else -weight)
                for bit, total in enumerate(bit_sums)
            ]
        return sum(1 << bit for bit, total in enumerate(bit_sums) if total > 0)

    leaks = {doc_id: [] for doc_id in texts}
    for doc_id, words in texts.items():
        doc_shingles = build_ngrams(words, rule.shingle_words)
        for item_id, item_shingles in shingles_by_item.items():
            matches = []
            for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
                window_set = set(doc_shingles[start : start + len(item_shingles)])
                item_set = set(item_shingles)
                similarity = sum(map(compute_idf_weight, window_set & item_set)) / sum(
                    map(compute_idf_weight, window_set | item_set)
                )
                if similarity >= rule.min_similarity:
                    distance = (
                        compute_simhash(window_set) ^ compute_simhash(item_set)
                    ).bit_count()
                    matches += [(item_id, start, distance, similarity)] * (
                        distance <= rule.radius
                    )
            leaks[doc_id] += sorted(matches, key=lambda match: -match[3])[:1]
    return leaks


@pytest.mark.parametrize("radius", [0, 6, 15])
def test_hamming_join_returns_exactly_the_pairs_within_radius(table, radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(60) for _ in range(5)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(60), n % 20)) for n in range(400)
    ]
    probes = [rng.choice(items) ^ mask for mask in flip_masks]
    matches_df = join_within_hamming_radius(
        table(
            [(1, fingerprint) for fingerprint in probes], "size int, fingerprint long"
        ),
        table(
            [(1, fingerprint) for fingerprint in items],
            "size int, item_fingerprint long",
        ),
        radius,
    )
    assert collect_sorted_rows(matches_df, "fingerprint", "item_fingerprint") == sorted(
        (probe, item)
        for probe in probes
        for item in items
        if (probe ^ item).bit_count() <= radius
    )


@pytest.mark.usefixtures("cluster_plans")
def test_find_leaks_matches_brute_force(table):
    instruction = generate_words("instruction", 8)
    items = {
        item_id: instruction * (item_id % 2)
        + generate_words(f"item{item_id}", 12 + item_id * 5)
        for item_id in range(8)
    }
    texts = {
        doc_id: generate_words(doc_id, doc_id % 4 * 9)
        + replace_random_words(items[doc_id % 8], doc_id // 16, doc_id)
        + generate_words(-doc_id, doc_id % 3)
        for doc_id in range(80)
    }
    texts |= {
        80: items[7][:-5],
        81: items[0] + items[2] + items[0],
        82: instruction * 9,
        83: [],
    }
    docs = table([(doc_id, " ".join(words)) for doc_id, words in texts.items()])
    benchmark = table(
        [(item_id, " ".join(words)) for item_id, words in items.items()], ITEMS_SCHEMA
    )
    leaks = dict(collect_sorted_rows(find_leaks(docs, benchmark), "doc_id", "leaks"))
    assert leaks == find_contamination_brute_force(texts, items, LeakRule())
    assert (
        all(leaks[doc_id] for doc_id in [*range(16), *range(20, 24), 80])
        and not leaks[82]
    )


def test_drop_contaminated_ignores_case_and_punctuation_and_keeps_clean_rows(table):
    item_words = generate_words("item", 20)
    clean_text = " ".join(generate_words("clean", 50))
    leaked_text = f"{clean_text}\n“{', '.join(item_words).upper()}!”"
    benchmark = table(
        [
            (None, " ".join(item_words)),
            (1, None),
            (2, " ".join(clean_text.split()[:2])),
        ],
        ITEMS_SCHEMA,
    )
    docs = table(
        [
            (1, leaked_text),
            (1, leaked_text),
            (None, leaked_text),
            (None, clean_text),
            (2, None),
        ]
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert collect_sorted_rows(clean_df, "doc_id", "text") == [
        (None, clean_text),
        (2, None),
    ]


def test_keeps_clean_document_sharing_id_with_contaminated_document(table):
    item_text = " ".join(generate_words("item", 20))
    clean_text = " ".join(generate_words("clean", 50))
    docs = table([(1, item_text), (1, clean_text)])
    benchmark = table([(7, item_text)], ITEMS_SCHEMA)
    assert collect_sorted_rows(
        drop_contaminated(docs, benchmark), "doc_id", "text"
    ) == [(1, clean_text)]
    assert collect_sorted_rows(
        find_leaks(docs, benchmark), "doc_id", "contaminated"
    ) == [(1, False), (1, True)]


def test_benchmark_leaks_query_flags_contaminated_sample_documents(
    spark, sample_dir, sample_texts
):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    assert dict(
        collect_sorted_rows(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "contaminated"
        )
    ) == {
        doc_id: any(item.lower() in text.lower() for item in items)
        for doc_id, text in sample_texts.items()
    }
