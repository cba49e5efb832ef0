"""Tests for PII detection. All addresses, numbers and handles are synthetic."""

import hashlib
import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.personal_data import LEARNED_KIND, find_personal_data
from tests.llm.brute_force import PII_PATTERNS, format_spans, generate_words


def find_spans_by_doc_id(docs, **options):
    rows = find_personal_data(docs, **options).collect()
    return {row.doc_id: [(s.kind, s.start, s.end) for s in row.spans] for row in rows}


@pytest.mark.usefixtures("cluster_plans")
def test_fixed_format_spans_match_reference_regexes(table):
    rng = random.Random(1)
    fragments = [
        *(
            "a@b.co",
            "x.y+z@mail.example.com",
            "1.2.3.4",
            "255.0000255.0.1",
            "256.1.1.1",
        ),
        *(
            "4111 1111 1111 1111",
            "4111-1111-1111-1112",
            "+1 (555) 010-0000",
            "+123456789",
        ),
        *"@.+-_ \n0é😀",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(1500)]
    texts += [None, "a@b.co_c@d.org", "+4111111111111111", "30569309025904@1.2.3.4"]
    spans_by_id = find_spans_by_doc_id(
        table([*enumerate(texts), (7, texts[7])]), iterations=0
    )
    fixed_format_spans = [
        [span for span in spans_by_id[doc_id] if span[0] != LEARNED_KIND]
        for doc_id in range(len(texts))
    ]
    assert fixed_format_spans == list(map(format_spans, texts))


def test_long_repetitive_inputs_do_not_overflow_or_hang(table):
    prefixes = ["7" * 300_000, "7 " * 150_000, "a" * 300_000, "+" + "(" * 300_000]
    texts = [f"{prefix}; a@b.co" for prefix in prefixes] + [
        "a@" + "b." * 150_000,
        "a@b.co " * 20_000,
    ]
    spans_by_id = find_spans_by_doc_id(table(enumerate(texts)))
    assert [len(spans_by_id[doc_id]) for doc_id in range(6)] == [1, 1, 1, 1, 1, 20_000]
    assert spans_by_id[0] == [("email", 300_002, 300_008)]


def test_context_bootstrapping_finds_new_identifiers_each_iteration(table):
    texts = [
        f"Write to me at user{n}@example.com {generate_words(n, 1)[0]}"
        for n in range(80)
    ]
    texts += [
        f"Write to me at @handle_{n} {generate_words(n, 1)[0]}" for n in range(30)
    ]
    texts += [f"Our forum name: user{n}@example.com" for n in range(25)]
    texts += [f"Our forum name: @handle_{n}" for n in range(30)]
    texts += [f"It weighs about {10_000 + n} tonnes in all" for n in range(200)]
    docs = table(
        [*enumerate(texts), (-1, "Our forum name: zed_99!"), (-2, "I met @handle_3.")]
    )
    first_pass_spans = find_spans_by_doc_id(docs, iterations=1)
    second_pass_spans = find_spans_by_doc_id(docs, iterations=2)
    assert (first_pass_spans[-2], first_pass_spans[-1]) == ([(LEARNED_KIND, 6, 15)], [])
    assert second_pass_spans[-1] == [(LEARNED_KIND, 16, 22)]
    assert second_pass_spans[0] == [("email", 15, 32)]
    assert not any(
        second_pass_spans[doc_id]
        for doc_id, text in enumerate(texts)
        if "tonnes" in text
    )


def test_personal_data_spans_query_matches_reference(spark, sample_dir, sample_texts):
    rows = queries.personal_data_spans(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(sample_texts)
    for row in rows:
        spans = format_spans(sample_texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert list(row[1:5]) == [
            sum(span[0] == kind for span in spans) for kind in PII_PATTERNS
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert set(serialized_spans) <= set(row.spans.split(","))
