from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import col, expr, lit

from tallyhouse.llm.mixing import Mixture, mix_documents, plan_mixture
from tests.support import configured, collect_sorted_rows

# Document counts by (language, source). Each document has ten words.
SIZES = {("en", "a"): 3, ("en", "b"): 100, ("de", "a"): 5, ("en", "c"): 200}
MIXTURE = Mixture(
    domains={"a": "web", "b": "web", "c": "books"},
    domain_weights={"web": 3},
    tokens=400,
    max_epochs=2,
)


@pytest.fixture
def docs(table):
    leaves = [leaf for leaf, size in SIZES.items() for _ in range(size)]
    return table([(doc_id, "word " * 10, *leaf) for doc_id, leaf in enumerate(leaves)])


@pytest.mark.parametrize(
    "changes, quotas",
    [
        ({"tokens": 160}, [30, 30, 60, 40]),
        # German is exhausted, so its shortfall is reallocated to English in the same domain.
        ({"tokens": 280}, [55, 55, 100, 70]),
        # One English source is also exhausted, so its shortfall goes to its sibling source.
        ({"tokens": 400}, [60, 140, 100, 100]),
        # Quota moves to the other domain only once the whole domain is exhausted.
        ({"tokens": 4000}, [60, 2000, 100, 1840]),
        ({"tokens": 10**9}, [60, 2000, 100, 4000]),
        ({"tokens": 0}, [0, 0, 0, 0]),
        ({"source_weights": {"b": 0}}, [60, 0, 100, 240]),
        ({"tokens": None, "corpus_share": 0.5}, [60, 995, 100, 385]),
    ],
)
def test_shortfall_is_reallocated_to_siblings_before_ancestors(docs, changes, quotas):
    plan = plan_mixture(docs, replace(MIXTURE, **changes))
    actual_quotas = {
        (row.leaf.lang, row.leaf.source): row.quota for row in plan.collect()
    }
    assert [actual_quotas[leaf] for leaf in SIZES] == quotas


def test_rounded_quotas_sum_to_token_budget(docs):
    mixture = Mixture(source_weights={"a": 0.1, "b": 0.7, "c": 1 / 3}, tokens=97)
    assert sum(row.quota for row in plan_mixture(docs, mixture).collect()) == 97


@pytest.mark.usefixtures("cluster_plans")
def test_leaf_quota_is_filled_with_full_epochs_then_partial_epoch(table):
    docs = table([(doc_id, "word " * (1 + doc_id % 7)) for doc_id in range(700)])
    mixture = Mixture(tokens=6500, max_epochs=3, seed=4)
    expected = [(doc_id, epoch) for doc_id in range(700) for epoch in (0, 1)]
    remaining_tokens = 6500 - 2 * 2800
    for (doc_id,) in (
        docs.orderBy(expr("xxhash64(4, 2L, doc_id)")).select("doc_id").collect()
    ):
        if remaining_tokens > 0:
            expected.append((doc_id, 2))
            remaining_tokens -= 1 + doc_id % 7
    assert collect_sorted_rows(
        mix_documents(docs, mixture), "doc_id", "epoch"
    ) == sorted(expected)


def test_sampling_depends_on_seed_but_not_partitioning(spark, docs):
    sampled_rows = collect_sorted_rows(mix_documents(docs, MIXTURE))
    assert Counter(row[2:4] for row in sampled_rows) == dict(
        zip(SIZES, [6, 14, 10, 10])
    )
    with configured(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            collect_sorted_rows(mix_documents(docs.repartition(5), MIXTURE))
            == sampled_rows
        )
    assert (
        collect_sorted_rows(mix_documents(docs, replace(MIXTURE, seed=1)))
        != sampled_rows
    )


def test_accepts_token_count_column(docs):
    docs_with_counts = docs.withColumn("size", lit(20))
    assert (
        mix_documents(
            docs_with_counts, replace(MIXTURE, tokens=800), col("size")
        ).count()
        == 40
    )
