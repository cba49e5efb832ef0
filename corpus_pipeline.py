"""Pipeline that turns raw documents into training shards.

Each stage consumes the full output of the previous one. All but the last preserve their input
columns. Each operator documents how it handles null, empty and duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.llm.decontamination import drop_contaminated
from tallyhouse.llm.jaccard import drop_near_duplicates
from tallyhouse.llm.mixing import mix_documents
from tallyhouse.llm.quality import drop_low_quality
from tallyhouse.llm.queries import TRAINING_MIX, shard_listing
from tallyhouse.llm.shingle_sets import SimilarityRule
from tallyhouse.sources.scratch import create_scratch_tables, temporary_scratch
from tallyhouse.sources.tables import ParquetFolder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or outliers for their language and source."""
    return drop_low_quality(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (80% similarity on five-word shingles)."""
    return drop_near_duplicates(docs, SimilarityRule(shingle_words=5, percent=80))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table in ``sf_dir``."""
    return drop_contaminated(docs, ParquetFolder(spark, sf_dir).read("benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mix. A document used in two epochs appears twice."""
    return mix_documents(docs, TRAINING_MIX, epoch_column=None)


def sharding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row to a shard and a slot."""
    return shard_listing(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("mixing", mixing),
    ("sharding", sharding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, materializing each output as Parquet.

    Outputs go to shared scratch storage. A stage's intermediate tables are cleaned up when it ends.
    """
    docs = ParquetFolder(spark, sf_dir).read("documents")
    outputs = create_scratch_tables(spark, "corpus")
    for name, stage in STAGES:
        with temporary_scratch(spark):
            docs = outputs.write(name, stage(spark, docs, sf_dir))
    return docs
