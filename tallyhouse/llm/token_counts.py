"""Token counts, computed once per distinct text and tokenizer and cached across runs."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from importlib.metadata import version
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    isnull,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    trim,
    unhex,
)

from tallyhouse.llm.frames import document_join_key, stored, sanitize_text
from tallyhouse.llm.words import chunk_batches, split_words
from tallyhouse.operators.skew import skew_join
from tallyhouse.sources import files

_LIBRARY_BY_EXTENSION = {".json": "tokenizers", ".model": "sentencepiece"}
_CACHE_SCHEMA = "digest binary, n_tokens long"
_MAX_CACHED_WORDS = 500_000
_TEXTS_PER_CALL = 256
_WHITESPACE_TEST_TEXT = " It's  12.5 km,\n\n\tisn't it ?\r\n"

TokenCounter = Callable[[list[str]], list[int]]


@dataclass(frozen=True)
class Tokenizer:
    """A serialized tokenizer definition that is sent to the executors with the job.

    Set ``wordwise`` if the tokenizer discards whitespace and no token spans it. Whitespace is then
    normalised before a text is hashed, and each task encodes frequent words only once.
    """

    library: str
    definition: bytes = field(repr=False)
    wordwise: bool = False

    @classmethod
    def from_file(cls, path: str, *, wordwise: bool = False) -> Tokenizer:
        """Load a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        file = Path(path)
        if file.suffix not in _LIBRARY_BY_EXTENSION:
            raise ValueError(f"{path} is neither a .json nor a .model tokenizer")
        tokenizer = cls(_LIBRARY_BY_EXTENSION[file.suffix], file.read_bytes(), wordwise)
        if wordwise:
            total, *per_word = tokenizer.counter()(
                [_WHITESPACE_TEST_TEXT, *_WHITESPACE_TEST_TEXT.split()]
            )
            if total != sum(per_word):
                raise ValueError(
                    f"{path} encodes white space, so it cannot count word by word"
                )
        return tokenizer

    @property
    def version(self) -> str:
        """A digest of everything that a cached count depends on besides the text."""
        config = f"{self.library} {version(self.library)} wordwise={self.wordwise}\n"
        return hashlib.sha256(config.encode() + self.definition).hexdigest()

    def normalised(self, text: Column) -> Column:
        """Collapse and trim whitespace if ``wordwise``, where it cannot affect the token count."""
        return (
            trim(regexp_replace(text, r"\s\s+|[\t-\r]", " ")) if self.wordwise else text
        )

    def counter(self) -> TokenCounter:
        """Return a token-counting function with special tokens, truncation and padding disabled."""
        if self.library == "sentencepiece":
            processor = sentencepiece.SentencePieceProcessor(
                model_proto=self.definition
            )
            encode = partial(processor.encode, num_threads=1)
        else:
            hf_tokenizer = tokenizers.Tokenizer.from_buffer(self.definition)
            hf_tokenizer.no_truncation()
            hf_tokenizer.no_padding()
            encode = partial(hf_tokenizer.encode_batch_fast, add_special_tokens=False)
        return lambda texts: [
            len(tokens)
            for start in range(0, len(texts), _TEXTS_PER_CALL)
            for tokens in encode(texts[start : start + _TEXTS_PER_CALL])
        ]


def count_tokens(docs: DataFrame, tokenizer: Tokenizer, cache_dir: str) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens`` and ``cached`` per row, including duplicates.

    ``cache_dir`` holds counts from earlier runs, keyed by tokenizer version and SHA-256 of the
    normalised text. Only digests are joined to the cache. For each cache miss, one text is fetched
    and encoded in full, and its count is appended. Concurrent runs and retries are safe because
    entries are deduplicated on read. An empty text has zero bytes and zero tokens.
    """
    spark = docs.sparkSession
    cache_path = f"{cache_dir.rstrip('/')}/tokenizer={tokenizer.version}"
    digest = unhex(sha2(tokenizer.normalised(sanitize_text()), 256)).alias("digest")
    n_bytes = octet_length(sanitize_text()).cast("long").alias("n_bytes")
    digests = stored(docs.select(document_join_key(), n_bytes, digest), "digests")

    unique_digests = digests.groupBy("digest").agg(F.min("identity").alias("identity"))
    lookups = stored(
        unique_digests.join(_read_cache(spark, cache_path), "digest", "left"), "lookups"
    )
    misses = lookups.filter(isnull("n_tokens")).select("identity", "digest")
    counts = lookups.dropna(subset="n_tokens").select(
        "digest", "n_tokens", lit(True).alias("cached")
    )
    if not misses.isEmpty():
        texts = (
            docs.select(document_join_key(), sanitize_text())
            .join(misses, "identity")
            .drop("identity")
        )
        batch_counts = texts.mapInArrow(
            partial(_count_batch_tokens, tokenizer), _CACHE_SCHEMA
        )
        new_counts = stored(batch_counts.distinct(), "counts")
        new_counts.hint("rebalance").write.mode("append").parquet(cache_path)
        counts = counts.unionByName(new_counts.withColumn("cached", lit(False)))
    return skew_join(digests, counts, ["digest"]).select(
        "identity.doc_id", "n_bytes", "n_tokens", "cached"
    )


def _read_cache(spark: SparkSession, cache_path: str) -> DataFrame:
    paths = [cache_path] if files.exists(spark, cache_path) else []
    entries = spark.read.schema(_CACHE_SCHEMA).parquet(*paths)
    return entries.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def _count_batch_tokens(
    tokenizer: Tokenizer, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer multithreading, since Spark already runs a task on every core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    counter, word_cache = tokenizer.counter(), {}
    for chunk in chunk_batches(map(_deduplicate_batch, batches)):
        if tokenizer.wordwise:
            words = split_words(chunk["text"])
            totals = words.sum_per_text(
                _count_tokens_per_word(words.vocabulary, counter, word_cache)
            )
        else:
            totals = counter(chunk["text"].to_pylist())
        yield pa.record_batch(
            {"digest": chunk["digest"], "n_tokens": pa.array(totals, pa.int64())}
        )


def _deduplicate_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Deduplicate by digest within the batch to avoid a shuffle.

    The upstream join returns every copy of rows that have the same id and text.
    """
    _, first_indices = np.unique(
        batch["digest"].dictionary_encode().indices, return_index=True
    )
    return batch if len(first_indices) == len(batch) else batch.take(first_indices)


def _count_tokens_per_word(
    vocabulary: pa.Array, counter: TokenCounter, word_cache: dict[str, int]
) -> np.ndarray:
    """Count tokens per word, caching the first words seen because frequent words appear early."""
    words = vocabulary.to_pylist()
    counts = np.array([word_cache.get(word, -1) for word in words], np.int64)
    miss_indices = np.flatnonzero(counts < 0)
    new_words = [words[index] for index in miss_indices.tolist()]
    counts[miss_indices] = new_counts = counter(new_words)
    if len(word_cache) < _MAX_CACHED_WORDS:
        word_cache.update(
            pair for pair in zip(new_words, new_counts) if len(pair[0]) <= 32
        )
    return counts
