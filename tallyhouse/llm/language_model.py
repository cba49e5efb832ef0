"""Score documents by the cross-entropy difference between target and background n-gram models.

The vocabulary and count tables grow with the corpus, so they stay distributed. Documents are read
once and stored as *blocks* of a few megabytes. A join maps each block's words to vocabulary ids.
Each block then emits its pre-aggregated n-gram counts and receives the corpus-wide totals.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    xxhash64,
)

from tallyhouse.llm.block_counts import (
    MESSAGE_SCHEMA,
    DistributedCounter,
    pack_integers,
    unpack_integers,
)
from tallyhouse.llm.frames import (
    prepare_lookup,
    doc_id,
    stored,
    sanitize_text,
    with_preceding_total,
)
from tallyhouse.llm.words import (
    chunk_batches,
    sizes_to_offsets,
    sort_with_indices,
    split_words,
)

# Ids start at 1 so that n-grams of different lengths have different keys.
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 1, 2, 3
_BLOCK_SCHEMA = (
    "doc_ids array<long>, in_target array<boolean>, codes binary, words binary, "
    "target_tokens long, tokens long"
)
_WORD_SCHEMA = "block long, code long, word long, in_target long"
_SCORE_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double, score double"


@dataclass(frozen=True)
class NgramModel:
    """Hyperparameters shared by the target and background models.

    The vocabulary is every word that occurs at least ``min_count`` times in the target; all other
    words are counted and scored as a single unknown token. Each order is smoothed with ``prior``
    pseudo-counts from the next lower order, and unigrams use add-one smoothing.
    """

    order: int = 2
    min_count: int = 2
    prior: float = 1000.0

    def __post_init__(self) -> None:
        if min(self.order, self.min_count, self.prior) <= 0:
            raise ValueError("order, min_count and prior must be positive")


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, model: NgramModel = NgramModel()
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    The target model is trained on rows where ``in_target`` is true. The background model is trained
    on all rows, with counts scaled to the target's size so that both are smoothed equally. Losses
    are in bits per token, and the score is target minus background loss: lower means closer to the
    target (Moore and Lewis, ACL 2010). Scoring is leave-one-out, so a document gains no advantage
    from being in the target; its duplicates are still counted.

    Text is lowercased, split on ASCII whitespace and given an end token, so null or empty text has
    one token. Words and n-grams are compared by 64-bit keys. With no target rows, all words are
    unknown and the target model is uniform. Empty input returns an empty result.
    """
    target_flag = coalesce(in_target, lit(False)).alias("in_target")
    blocks = docs.select(doc_id(), target_flag, sanitize_text()).mapInArrow(
        _encode_blocks, _BLOCK_SCHEMA
    )
    # Hashing a single long is one-to-one, so block ids are both unique and evenly distributed.
    block_id = xxhash64(monotonically_increasing_id())
    blocks = stored(blocks.withColumn("block", block_id), "blocks")
    n_blocks, *sums = blocks.agg(
        count("*"), F.sum("target_tokens"), F.sum("tokens")
    ).first()
    tally = DistributedCounter.for_blocks(n_blocks)
    totals = np.array([total or 0 for total in sums])

    words = blocks.select("block", "words").mapInArrow(_count_block_words, _WORD_SCHEMA)
    vocabulary = _build_vocabulary(words, model)
    vocab_size = vocabulary.count() + 2
    word_ids = words.join(prepare_lookup(vocabulary), "word").select(
        "block", "code", "id"
    )
    word_ids = stored(
        word_ids.groupBy("block").applyInArrow(_pack_ids, "block long, ids binary"),
        "ids",
    )
    blocks = blocks.select("block", "doc_ids", "in_target", "codes").join(
        word_ids, "block", "left"
    )

    responses = tally.answers(
        blocks.mapInArrow(
            partial(_build_count_requests, model, tally, vocab_size), MESSAGE_SCHEMA
        )
    )
    score_fn = partial(_score_block, model, tally, totals, vocab_size)
    return (
        blocks.groupBy("block").cogroup(responses).applyInArrow(score_fn, _SCORE_SCHEMA)
    )


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Dictionary-encode each block into one row. Word codes start at 1, and 0 ends a document."""
    for chunk in chunk_batches(batches):
        words = split_words(pc.utf8_lower(chunk["text"]))
        codes = np.insert(words.codes + 1, words.offsets[1:], 0)
        in_target = chunk["in_target"].to_numpy(zero_copy_only=False)
        hashes = words.vocabulary_hashes().view(np.int64)
        counts = np.bincount(
            words.codes[in_target[words.owners()]], minlength=len(hashes)
        )
        yield pa.record_batch(
            {
                "doc_ids": pa.ListArray.from_arrays([0, len(chunk)], chunk["doc_id"]),
                "in_target": [in_target],
                "codes": [pack_integers(codes)],
                "words": [pack_integers(np.concatenate((hashes, counts)))],
                "target_tokens": [int((words.counts + 1)[in_target].sum())],
                "tokens": [len(codes)],
            }
        )


def _count_block_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct words with their counts in its target documents."""
    for batch in batches:
        for block_id, packed in zip(batch["block"].to_pylist(), batch["words"]):
            hashes, counts = (
                unpack_integers(packed.as_py()).view(np.int64).reshape(2, -1)
            )
            columns = [
                np.full(len(hashes), block_id),
                np.arange(len(hashes)) + 1,
                hashes,
                counts,
            ]
            yield pa.record_batch(columns, ["block", "code", "word", "in_target"])


def _build_vocabulary(words: DataFrame, model: NgramModel) -> DataFrame:
    """Assign an ``id`` to each vocabulary ``word``. Contiguous ids keep n-gram keys short."""
    frequent_words = (
        words.filter(col("in_target") > 0)
        .groupBy("word")
        .agg(F.sum("in_target").alias("count"))
        .filter(col("count") >= model.min_count)
    )
    frequent_words = stored(
        frequent_words.select("word", lit(0).alias("group")), "frequent"
    )
    indexed_words = with_preceding_total(frequent_words, "group", "word", lit(1))
    word_id = (col("total_before") + _FIRST_WORD).alias("id")
    return stored(indexed_words.select("word", word_id), "vocabulary")


def _pack_ids(known: pa.Table) -> pa.Table:
    known = known.sort_by("code")
    code_deltas = np.diff(known["code"].to_numpy(), prepend=0)
    ids = pack_integers(np.concatenate((code_deltas, known["id"].to_numpy())))
    return pa.table({"block": known["block"].slice(0, 1), "ids": [ids]})


class _Ngrams(NamedTuple):
    """A block's distinct n-grams of one order, with counts and end positions grouped by key."""

    keys: np.ndarray
    counts: np.ndarray
    ends: np.ndarray


class _TokenBlock:
    """The tokens of a stored block, encoded as indices into its sorted distinct vocabulary ids."""

    def __init__(self, rows: pa.RecordBatch | pa.Table, row_index: int) -> None:
        codes = unpack_integers(rows["codes"][row_index].as_py()).view(np.int64)
        ids = np.full(codes.max() + 1, _UNKNOWN, np.uint64)
        ids[0] = _BOUNDARY
        if packed_ids := rows["ids"][row_index].as_py():
            code_deltas, word_ids = unpack_integers(packed_ids).reshape(2, -1)
            ids[np.cumsum(code_deltas)] = word_ids
        self.ids, ranks = np.unique(ids, return_inverse=True)
        self.tokens = ranks[codes]
        self.lengths = np.diff(np.flatnonzero(codes == 0), prepend=-1)
        self.starts = sizes_to_offsets(self.lengths)[:-1]
        self.in_target = np.array(rows["in_target"][row_index].as_py())

    def per_token(self, doc_values: np.ndarray) -> np.ndarray:
        return np.repeat(doc_values, self.lengths)

    def ngrams(self, order: int, symbols: int) -> Iterator[_Ngrams]:
        """Yield the n-grams of each length up to ``order``.

        A key encodes the ids as digits in an odd base, so that no digit is lost on overflow.
        A document's first word follows a boundary token, and no n-gram extends back past it.
        """
        base = np.uint64((symbols + 1) | 1)
        n_ids = len(self.ids)
        keys = np.zeros(1, np.uint64)
        key_indices = np.zeros_like(self.tokens)
        for context_len in range(order):
            codes = np.roll(key_indices, 1) * n_ids + self.tokens
            if context_len > 1:
                positions = np.arange(len(codes)) - self.per_token(self.starts)
                codes[positions < context_len - 1] = len(keys) * n_ids
            codes, ends = sort_with_indices(codes)
            ends = ends[: np.searchsorted(codes, len(keys) * n_ids)]
            run_starts = np.flatnonzero(np.diff(codes[: len(ends)], prepend=-1))
            prefixes, last_tokens = np.divmod(codes[run_starts], n_ids)
            keys = keys[prefixes] * base + self.ids[last_tokens]
            counts = np.diff(run_starts, append=len(ends))
            yield _Ngrams(keys, counts, ends)
            if context_len + 1 < order:
                key_indices[ends] = np.repeat(np.arange(len(keys)), counts)

    def counts_elsewhere(
        self, ngrams: _Ngrams, totals: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield each token's n-gram count in other target documents, then all other documents."""
        doc_indices = self.per_token(np.arange(len(self.lengths), dtype=np.int32))[
            ngrams.ends
        ]
        is_key_start = np.zeros(len(doc_indices), bool)
        is_key_start[sizes_to_offsets(ngrams.counts)[:-1]] = True
        run_starts = np.flatnonzero(
            is_key_start | (doc_indices != np.roll(doc_indices, 1))
        )
        run_lengths = np.diff(run_starts, append=len(doc_indices))
        key_indices = np.cumsum(is_key_start[run_starts]) - 1
        for total, held_out in zip(
            totals, (run_lengths * self.in_target[doc_indices[run_starts]], run_lengths)
        ):
            counts = np.zeros(len(self.tokens), np.int64)
            counts[ngrams.ends] = np.repeat(total[key_indices] - held_out, run_lengths)
            yield counts


def _build_count_requests(
    model: NgramModel,
    tally: DistributedCounter,
    symbols: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield count requests for each block's n-grams, with its local target and overall counts."""
    for batch in batches:
        for row_index, block_id in enumerate(batch["block"].to_pylist()):
            block = _TokenBlock(batch, row_index)
            keys, counts, ends = map(
                np.concatenate, zip(*block.ngrams(model.order, symbols))
            )
            in_target = block.per_token(block.in_target)[ends]
            target_counts = np.diff(
                sizes_to_offsets(in_target)[sizes_to_offsets(counts)]
            )
            yield from tally.requests(
                block_id, keys, np.array([target_counts, counts])
            ).to_batches()


def _score_block(
    model: NgramModel,
    tally: DistributedCounter,
    totals: np.ndarray,
    symbols: int,
    rows: pa.Table,
    answers: pa.Table,
) -> pa.Table:
    block = _TokenBlock(rows, 0)
    ngrams = list(block.ngrams(model.order, symbols))
    keys = [order_ngrams.keys for order_ngrams in ngrams]
    global_counts = tally.totals(np.concatenate(keys), answers)
    counts_by_order = np.split(
        global_counts, sizes_to_offsets(list(map(len, keys)))[1:-1], axis=1
    )
    target_counts, background_counts = zip(
        *map(block.counts_elsewhere, ngrams, counts_by_order)
    )

    def compute_loss(
        counts_by_order: tuple[np.ndarray, ...],
        n_other_tokens: np.ndarray,
        scale: float,
    ) -> np.ndarray:
        context_counts = block.per_token(n_other_tokens)
        prob = 1 / symbols
        prior = symbols / scale
        for context_len, counts in enumerate(counts_by_order):
            prob = (counts + prior * prob) / (context_counts + prior)
            context_counts = np.roll(counts, 1)
            prior = model.prior / scale
            # A first word's only context is the boundary token; zero counts leave prob unchanged.
            context_counts[block.starts] = (
                0 if context_len else counts[block.starts + block.lengths - 1]
            )
        return -np.add.reduceat(np.log2(prob), block.starts) / block.lengths

    target_loss = compute_loss(
        target_counts, totals[0] - block.in_target * block.lengths, 1
    )
    background_loss = compute_loss(
        background_counts, totals[1] - block.lengths, totals[0] / totals[1] or 1
    )
    return pa.table(
        {
            "doc_id": rows["doc_ids"][0].values,
            "n_tokens": block.lengths,
            "target_loss": target_loss,
            "background_loss": background_loss,
            "score": target_loss - background_loss,
        }
    )
