"""Test the pipeline, plus each query and stage on edge-case and empty tables. Texts are synthetic."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.functions import create_map, lit
from pyspark.sql.types import StructType

import corpus_pipeline
from tallyhouse.llm import queries
from tests.llm.brute_force import DOCUMENT_SCHEMA, replace_random_words, generate_words
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    write_parquet,
    written_plans,
)

SCHEMAS = {
    "documents": DOCUMENT_SCHEMA,
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, html string, url string",
}
BENCHMARK_TEXT = " ".join(generate_words("item", 30))
EDGE_CASE_ROWS = [
    (None, None, None, None),
    (None, " ".join(generate_words(0, 40)), "en", None),
    (1, "", None, "src0"),
    (2, " \n\t", "en", "src0"),
    *[(3, " ".join(generate_words(3, 40)), "en", "src0")] * 3,
    (4, " ".join(generate_words(3, 40)), "de", "src1"),
    (4, BENCHMARK_TEXT, "de", "src1"),
    (-(2**63), " ".join(generate_words(5, 60_000)), "en", "src0"),
    (2**63 - 1, "😀" * 50_000, "", ""),
]
# Column names that the operators use internally, added to the inputs to catch collisions.
CONFLICTING_COLUMNS = (
    "size shard slot score kept row key leaf epoch digest identity document tokens group block "
    "value spans is_good toxic quality lot count part in_target component_id _salt _piece"
).split()
ROW_PRESERVING_QUERIES = [
    queries.token_counts,
    queries.near_duplicate_groups,
    queries.toxicity_scores,
    queries.language_model_scores,
    queries.personal_data_spans,
    queries.page_texts,
    queries.benchmark_leaks,
    queries.quality_verdicts,
    queries.document_shards,
]


def write_input_tables(data_dir, **tables):
    for name, ddl in SCHEMAS.items():
        extra_fields = [
            f"{column} string" for column in CONFLICTING_COLUMNS if column not in ddl
        ]
        full_schema = StructType.fromDDL(", ".join([ddl, *extra_fields]))
        write_parquet(data_dir / f"{name}.parquet", full_schema, tables.get(name, []))
    return str(data_dir)


@pytest.fixture(scope="module", params=[EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def odd_runs(request, spark, tmp_path_factory):
    """Return the input rows, input columns and a (columns, rows) future per query and stage."""
    rows = request.param
    data_dir = write_input_tables(
        tmp_path_factory.mktemp("odd"),
        documents=rows,
        pages=rows,
        benchmark=rows
        and [(1, BENCHMARK_TEXT), (1, BENCHMARK_TEXT), (None, None), (2, "")],
        labels=rows
        and [(None, 1, 1), (1, 1, 1), (3, 1, 0), (3, 1, 0), (4, None, None)],
    )
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    docs = docs.withColumn("odd.name", create_map(lit("key"), lit(1)))

    def run_and_collect(func, *args):
        result_df = func(spark, *args, data_dir)
        return result_df.columns, result_df.collect()

    with ThreadPoolExecutor(4) as pool:
        futures = {
            query: pool.submit(run_and_collect, query)
            for query in [*ROW_PRESERVING_QUERIES, queries.training_mix]
        }
        futures |= {
            stage: pool.submit(run_and_collect, stage, docs)
            for _, stage in corpus_pipeline.STAGES
        }
    return rows, docs.columns, futures


def ids(rows):
    return sorted((row[0] for row in rows), key=str)


@pytest.mark.parametrize("query", [*ROW_PRESERVING_QUERIES, corpus_pipeline.sharding])
def test_returns_one_output_row_per_input_row(odd_runs, query):
    input_rows, _, futures = odd_runs
    columns, output_rows = futures[query].result()
    assert ids(output_rows) == ids(input_rows)
    assert len(set(columns)) == len(columns)


@pytest.mark.parametrize(
    "stage, kept",
    [
        (corpus_pipeline.quality_rules, [1, 4, 5, 6, 7, 8, 9]),
        (corpus_pipeline.near_duplicates, [0, 1, 2, 3, 4, 8, 9, 10]),
        (corpus_pipeline.decontamination, [0, 1, 2, 3, 4, 5, 6, 7, 9, 10]),
    ],
)
def test_filters_keep_expected_rows_and_preserve_columns(odd_runs, stage, kept):
    input_rows, input_columns, futures = odd_runs
    columns, output_rows = futures[stage].result()
    assert columns == input_columns
    assert ids(output_rows) == ids(
        row for index, row in enumerate(input_rows) if index in kept
    )


def test_mixing_samples_only_non_blank_texts(odd_runs):
    input_rows, input_columns, futures = odd_runs
    columns, output_rows = futures[corpus_pipeline.mixing].result()
    assert columns == input_columns and bool(output_rows) == bool(input_rows)
    assert all(row.text.strip() and row[:4] in input_rows for row in output_rows)
    assert ids(futures[queries.training_mix].result()[1]) == ids(output_rows)


def test_each_stage_consumes_previous_stage_output(spark, tmp_path):
    texts = {doc_id: " ".join(generate_words(doc_id, 100)) for doc_id in range(200)}
    clean_rows = [
        (doc_id, text, "en", f"src{doc_id % 20}") for doc_id, text in texts.items()
    ]
    bad_texts = [
        "Too short.",
        "$$$ ".join(generate_words("junk", 80)),
        texts[0],
        " ".join(replace_random_words(texts[1].split(), 1, 1)),
        " ".join([*generate_words("leak", 50), BENCHMARK_TEXT]),
    ]
    dirty_rows = clean_rows + [
        (1000 + n, text, "en", "src19") for n, text in enumerate(bad_texts)
    ]
    data_dir = write_input_tables(
        tmp_path / "dirty", documents=dirty_rows, benchmark=[(1, BENCHMARK_TEXT)]
    )
    sharded_df = corpus_pipeline.run(spark, data_dir)
    expected_df = queries.training_mix(
        spark, write_input_tables(tmp_path / "clean", documents=clean_rows)
    )
    assert collect_sorted_rows(sharded_df, "doc_id") == collect_sorted_rows(
        expected_df, "doc_id"
    )
    assert sharded_df.select("shard").distinct().count() == 40


def test_pii_leak_and_mixing_queries_run_no_python_on_executors(spark, sample_dir):
    with written_plans(spark) as plans:
        for query in (
            queries.personal_data_spans,
            queries.benchmark_leaks,
            queries.training_mix,
        ):
            plans.append(get_physical_plan(query(spark, sample_dir)))
    forbidden_operators = (
        "Python",
        "Arrow",
        "Pandas",
        "ExistingRDD",
        "Cartesian",
        "NestedLoop",
    )
    assert not [name for name in forbidden_operators for plan in plans if name in plan]
