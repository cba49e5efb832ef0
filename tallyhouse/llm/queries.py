"""Run corpus operators with production settings on a directory of ``<table>.parquet`` tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    coalesce,
    col,
    concat_ws,
    crc32,
    get,
    length,
    lit,
    sha2,
    size,
    transform,
)

from tallyhouse.llm.decontamination import find_leaks
from tallyhouse.llm.frames import prepare_lookup, stored
from tallyhouse.llm.jaccard import jaccard_join
from tallyhouse.llm.language_model import cross_entropy_difference
from tallyhouse.llm.main_text import extract_main_text, learn_page_weights
from tallyhouse.llm.mixing import Mixture, mix_documents, word_count
from tallyhouse.llm.personal_data import LEARNED_KIND, SEED_FORMATS, find_personal_data
from tallyhouse.llm.quality import assess_quality
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.shingle_sets import SimilarityRule
from tallyhouse.llm.token_counts import Tokenizer, count_tokens
from tallyhouse.llm.toxicity import fit_toxicity, score_toxicity
from tallyhouse.sources.scratch import new_scratch_path
from tallyhouse.sources.tables import ParquetFolder

TOKENIZER_FILE = "word_bpe_49k.json"
TOKEN_CACHE_SETTING = "spark.tallyhouse.llm.tokenCache"
CONTEXT_TOKENS = 2048
TOXICITY_THRESHOLD = 0.3
SHARDS = 40

# Source numbers in each domain.
_DOMAINS = {
    "web": range(10),
    "news": range(10, 14),
    "books": range(14, 18),
    "wiki": range(18, 20),
}
TRAINING_MIX = Mixture(
    domains={
        f"src{source_id}": domain
        for domain, source_ids in _DOMAINS.items()
        for source_id in source_ids
    },
    domain_weights={"web": 8, "news": 4, "books": 5, "wiki": 3},
    lang_weights={"en": 10, "de": 4, "es": 3, "fr": 3},
    corpus_share=0.8,
    max_epochs=2,
)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and tokens, and flag those that exceed the context length.

    ``tokenizer_dir`` defaults to the ``TOKENIZER_DIR`` environment variable. Counts are cached
    across runs if the session config ``spark.tallyhouse.llm.tokenCache`` is set to a directory.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    cache_dir = spark.conf.get(TOKEN_CACHE_SETTING, None) or new_scratch_path(
        spark, "token-cache"
    )
    tokenizer = Tokenizer.from_file(tokenizer_path, wordwise=True)
    over_limit = (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(_read_documents(spark, data_dir), tokenizer, cache_dir).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components at 85% Jaccard similarity of four-word shingles."""
    rule = SimilarityRule(shingle_words=4, percent=85)
    return jaccard_join(_read_documents(spark, data_dir), rule).components()


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs_df = _read_documents(spark, data_dir).select("doc_id", "text")
    is_held_out = (crc32(col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(2)
    labels_df = ParquetFolder(spark, data_dir).read("labels").select("doc_id", "toxic")
    model = fit_toxicity(
        docs_df.join(prepare_lookup(labels_df.filter(~is_held_out)), "doc_id")
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return score_toxicity(docs_df, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "score",
        predicted,
        "n_hits",
        "n_misspelled",
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference against those labelled good, in bits per token."""
    labels_df = ParquetFolder(spark, data_dir).read("labels")
    reference_df = labels_df.filter(col("quality") == 1).select(
        "doc_id", lit(True).alias("is_good")
    )
    reference_df = prepare_lookup(stored(reference_df.distinct(), "good"))
    docs_df = (
        _read_documents(spark, data_dir)
        .select("doc_id", "text")
        .join(reference_df, "doc_id", "left")
    )
    return cross_entropy_difference(docs_df, col("is_good"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a digest of the fixed-format matches."""

    def serialize_spans(spans: Column) -> Column:
        parts = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(parts, ",")

    def count_spans(kind: str) -> Column:
        return size(F.filter("spans", lambda span: span["kind"] == kind)).cast("long")

    seed_spans = F.filter("spans", lambda span: span["kind"] != LEARNED_KIND)
    return find_personal_data(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[count_spans(kind).alias(f"n_{kind}") for kind in SEED_FORMATS],
        sha2(serialize_spans(seed_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text using weights learned from pages with article markup."""
    pages_df = ParquetFolder(spark, data_dir).read("pages")
    texts_df = extract_main_text(pages_df, learn_page_weights(pages_df))
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def training_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training mix, with one row per sampled document and epoch."""
    mixed_df = mix_documents(_read_documents(spark, data_dir), TRAINING_MIX)
    annotated_df = mixed_df.select(
        "doc_id", "epoch", TRAINING_MIX.leaf(), word_count().alias("n_tokens")
    )
    return annotated_df.select("doc_id", "epoch", "leaf.*", "n_tokens")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, benchmark match count and closest match."""
    benchmark_df = ParquetFolder(spark, data_dir).read("benchmark")
    max_similarity = array_max("leaks.similarity")
    best_match = get(
        F.filter("leaks", lambda leak: leak["similarity"] == max_similarity), 0
    )
    return find_leaks(_read_documents(spark, data_dir), benchmark_df).select(
        "doc_id",
        "contaminated",
        size("leaks").cast("long").alias("n_items"),
        coalesce(max_similarity, lit(0.0)).alias("similarity"),
        best_match["item_id"].alias("item_id"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the quality rules."""
    stat_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *stat_columns, "base_failed", "kept", "distance"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot."""
    return shard_listing(_read_documents(spark, data_dir))


def shard_listing(docs_df: DataFrame) -> DataFrame:
    """Assign documents to shards balanced by byte size.

    ``grown_shard`` is null because assignments depend on all rows and cannot be predicted.
    """
    return assign_shards(docs_df, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ParquetFolder(spark, data_dir).read("documents")
