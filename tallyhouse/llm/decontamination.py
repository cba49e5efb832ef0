"""Detect exact and near-duplicate copies of benchmark items anywhere within documents."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    bit_count,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    count_distinct,
    explode,
    floor,
    from_json,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    log1p,
    lower,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.frames import (
    prepare_lookup,
    evaluate_once,
    doc_id,
    stored,
    sanitize_text,
)
from tallyhouse.operators.skew import skew_join

# A term is packed into a long: the shingle hash in the high 60 bits and its weight in the low 4.
FINGERPRINT_BITS = 60
MAX_WEIGHT = 15
_WEIGHT_BITS = 4
_BLOCKS = 4
_BLOCK_BITS = FINGERPRINT_BITS // _BLOCKS


@dataclass(frozen=True)
class LeakRule:
    """Thresholds for matching a benchmark item to a document window of the same length.

    They match if their SimHash fingerprints differ in at most ``radius`` of 60 bits and the
    weighted Jaccard similarity of their shingle sets is at least ``min_similarity``.
    """

    shingle_words: int = 3
    radius: int = 15
    min_similarity: float = 0.6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.radius < 0
            or not 0 < self.min_similarity <= 1
        ):
            raise ValueError("shingle_words, radius or min_similarity is out of range")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``leaks`` for every row, including duplicates.

    ``benchmark`` has ``item_id`` and ``text`` columns. A leak is the document's best-matching
    window for an item, with ties broken by earliest position. Its fields are ``item_id``,
    ``first_word``, ``distance`` (Hamming distance in bits) and ``similarity``.

    Text is tokenized into lowercase alphanumeric words. Shingles are weighted by inverse item
    frequency, which downweights shared instructions. Items and texts shorter than a shingle never
    match, and a text shorter than an item is treated as a single window. Each row is evaluated on
    its own text, even if its id is duplicated or null.
    """
    leak = struct("item_id", "first_word", "distance", "similarity")
    leaks_by_document = (
        _find_best_windows(docs, benchmark, rule)
        .groupBy("document")
        .agg(sort_array(collect_list(leak)).alias("leaks"))
    )
    return (
        docs.select(doc_id(), _document_key())
        .join(leaks_by_document, "document", "left")
        .select(
            "doc_id",
            isnotnull("leaks").alias("contaminated"),
            coalesce("leaks", array()).alias("leaks"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule = LeakRule()
) -> DataFrame:
    """Drop the rows that ``find_leaks`` flags as contaminated, preserving all input columns."""
    contaminated_keys = stored(
        _find_best_windows(docs, benchmark, rule).select("document").distinct(),
        "leaking",
    )
    rows = docs.select(_document_key(), struct("*").alias("row"))
    return rows.join(prepare_lookup(contaminated_keys), "document", "left_anti").select(
        "row.*"
    )


def simhash(terms: Column) -> Column:
    """Compute the SimHash fingerprint, setting each bit by a weighted majority of the terms."""

    def build_fingerprint(total_weight: Column) -> Column:
        def append_bit(bits: Column, mask: Column) -> Column:
            bit_weight = _sum_term_weights(
                F.filter(terms, lambda term: term.bitwiseAND(mask) != 0)
            )
            return bits * 2 + (bit_weight * 2 > total_weight).cast("long")

        bit_positions = sequence(lit(63), lit(_WEIGHT_BITS))
        one = lit(1).cast("long")
        masks = transform(
            bit_positions, lambda pos: call_function("shiftleft", one, pos)
        )
        return aggregate(masks, lit(0).cast("long"), append_bit)

    return evaluate_once(_sum_term_weights(terms), build_fingerprint)


def join_within_hamming_radius(
    windows: DataFrame, items: DataFrame, radius: int
) -> DataFrame:
    """Join windows to items of equal ``size`` within Hamming distance ``radius``, once per pair.

    If ``fingerprint`` and ``item_fingerprint`` differ in at most ``radius`` bits, at least one of
    their four blocks differs in at most ``radius // 4``. Items are indexed under every block value
    within that distance, so an equi-join finds all pairs (multi-index hashing; Norouzi, Punjani
    and Fleet, CVPR 2012).
    """
    block_radius = radius // _BLOCKS

    def split_blocks(bits: Column) -> Column:
        values = [
            shiftright(bits, block_index * _BLOCK_BITS)
            for block_index in range(_BLOCKS)
        ]
        return array(*[value.bitwiseAND((1 << _BLOCK_BITS) - 1) for value in values])

    flip_masks = [
        mask for mask in range(1 << _BLOCK_BITS) if mask.bit_count() <= block_radius
    ]
    index = (
        items.select(
            "*", posexplode(split_blocks(col("item_fingerprint"))).alias("block", "own")
        )
        .withColumn("flip", explode(from_json(lit(str(flip_masks)), "array<long>")))
        .select(
            *items.columns, "block", col("own").bitwiseXOR(col("flip")).alias("bits")
        )
    )
    probes = windows.select(
        "*", posexplode(split_blocks(col("fingerprint"))).alias("block", "bits")
    )
    diff_bits = col("fingerprint").bitwiseXOR(col("item_fingerprint"))
    block_matches = transform(
        split_blocks(diff_bits), lambda bits: bit_count(bits) <= block_radius
    )
    return (
        skew_join(probes, stored(index, "index"), ["size", "block", "bits"], "inner")
        .withColumn("distance", bit_count(diff_bits))
        .filter(col("distance") <= radius)
        .filter(array_position(block_matches, True) == col("block") + 1)
        .drop("block", "bits")
    )


def _document_key() -> Column:
    """Hash the id and text into a join key that works even with null or duplicate ids."""
    return xxhash64(doc_id(), sanitize_text()).alias("document")


def _find_best_windows(
    docs: DataFrame, benchmark: DataFrame, rule: LeakRule
) -> DataFrame:
    texts = docs.select(_document_key(), sanitize_text())
    items, weights = _fingerprint_benchmark_items(benchmark, rule)
    candidate_spans = stored(_find_candidate_windows(texts, items, rule), "places")
    candidate_docs = stored(candidate_spans.select("document").distinct(), "suspects")
    texts = texts.join(prepare_lookup(candidate_docs), "document", "left_semi")
    terms = _build_term_sequences(texts, ["document"], weights, rule)

    first_word = col("first_word")
    size = col("size")
    spans_by_document = candidate_spans.groupBy("document").agg(
        collect_list(struct(first_word, size)).alias("at")
    )
    window_keys = ["document", "first_word", "size"]
    windows = (
        terms.join(spans_by_document, "document")
        .select("document", "terms", inline("at"))
        .filter(first_word <= greatest(F.size("terms") - size, lit(0)))
        .select(
            *window_keys,
            array_distinct(F.slice("terms", first_word + 1, size)).alias("terms"),
        )
    )
    windows = stored(
        windows.withColumn("fingerprint", simhash(col("terms"))), "windows"
    )
    candidates = join_within_hamming_radius(
        windows.drop("terms"),
        items.select("item", "size", "item_fingerprint"),
        rule.radius,
    )
    candidates = stored(
        candidates.select(*window_keys, "item", "distance"), "candidates"
    )

    intersection_weight = _sum_term_weights(array_intersect("terms", "item_terms"))
    similarity = intersection_weight / _sum_term_weights(
        array_union("terms", "item_terms")
    )
    best_match = F.min(
        struct((-col("similarity")).alias("order"), first_word, "distance")
    )
    item_terms = items.select("item", "item_id", "item_terms")
    return (
        skew_join(
            candidates.join(windows, window_keys),
            item_terms,
            ["item"],
            skewed_like=candidates,
        )
        .withColumn("similarity", similarity)
        .groupBy("document", "item_id")
        .agg(best_match.alias("best"), F.max("similarity").alias("similarity"))
        .filter(col("similarity") >= rule.min_similarity)
        .select("document", "item_id", "best.first_word", "best.distance", "similarity")
    )


def _explode_shingles(texts: DataFrame, keys: list[str], rule: LeakRule) -> DataFrame:
    """Return one row per shingle, with its word offset (``place``) and hash (``shingle``)."""
    words, offset = col("words"), col("place")
    tokens = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{N}\p{M}]+"), 0)
    max_offset = F.size(words) - rule.shingle_words
    shingle_hash = xxhash64(
        *[get(words, offset + i) for i in range(rule.shingle_words)]
    )
    return (
        texts.select(*keys, tokens.alias("words"))
        .withColumn(
            "place", explode(when(max_offset >= 0, sequence(lit(0), max_offset)))
        )
        .select(*keys, offset, shingle_hash.bitwiseAND(~MAX_WEIGHT).alias("shingle"))
    )


def _build_term_sequences(
    texts: DataFrame, keys: list[str], weights: DataFrame, rule: LeakRule
) -> DataFrame:
    """Build each text's ordered ``terms``. Shingles not in the benchmark get ``MAX_WEIGHT``."""
    term = (col("shingle") + coalesce("weight", lit(MAX_WEIGHT))).alias("term")
    return (
        _explode_shingles(texts.dropDuplicates(keys), keys, rule)
        .join(weights, "shingle", "left")
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct("place", term)))["term"].alias("terms"))
    )


def _sum_term_weights(terms: Column) -> Column:
    zero = lit(0).cast("long")
    return aggregate(
        terms, zero, lambda total, term: total + term.bitwiseAND(MAX_WEIGHT)
    )


def _fingerprint_benchmark_items(
    benchmark: DataFrame, rule: LeakRule
) -> tuple[DataFrame, DataFrame]:
    """Return the fingerprinted items and each shingle's ``weight`` (inverse item frequency)."""
    texts = benchmark.select("item_id", sanitize_text()).distinct()
    texts = texts.withColumn("item", xxhash64("item_id", "text"))
    n_items = lit(max(texts.count(), 1))
    idf = log1p(n_items / count_distinct("item")) / log1p(n_items)
    weights = _explode_shingles(texts, ["item"], rule).groupBy("shingle")
    weights = prepare_lookup(
        stored(weights.agg(ceil(MAX_WEIGHT * idf).alias("weight")), "weights")
    )
    items = _build_term_sequences(texts, ["item", "item_id"], weights, rule).select(
        "item",
        "item_id",
        F.size("terms").alias("size"),
        array_distinct("terms").alias("item_terms"),
    )
    items = items.withColumn("item_fingerprint", simhash(col("item_terms")))
    return stored(items, "items"), weights


def _find_candidate_windows(
    texts: DataFrame, items: DataFrame, rule: LeakRule
) -> DataFrame:
    """Find candidate windows to fingerprint, across all item sizes and word offsets.

    A window can only match if its weighted overlap with the union of all items of its size is at
    least ``min_similarity`` times their minimum total weight. Pruning the other windows does not
    change the result and avoids fingerprinting clean text at every word offset and item size.
    """
    size = col("size")
    offset = col("place")
    weight = col("weight")
    min_item_weight = F.min(_sum_term_weights(col("item_terms"))).over(
        Window.partitionBy(size)
    )
    item_shingles = (
        items.withColumn("needed", floor(min_item_weight * rule.min_similarity))
        .select(size, "needed", explode("item_terms").alias("term"))
        .distinct()
        .withColumn("weight", col("term").bitwiseAND(MAX_WEIGHT))
        .select((col("term") - weight).alias("shingle"), weight, size, "needed")
    )
    matches = _explode_shingles(texts, ["document"], rule).join(
        prepare_lookup(stored(item_shingles, "known")), "shingle"
    )
    window_starts = sequence(greatest(offset - size + 1, lit(0)), offset)
    window_keys = ["document", "size", "needed", "first_word"]
    return (
        matches.withColumn(
            "in_text", F.sum(weight).over(Window.partitionBy("document", size))
        )
        .filter(col("in_text") >= col("needed"))
        .withColumn("first_word", explode(window_starts))
        .select(*window_keys, "shingle", weight)
        .distinct()
        .groupBy(*window_keys)
        .agg(F.sum(weight).alias("in_window"))
        .filter(col("in_window") >= col("needed"))
        .select("document", "first_word", size)
    )
