"""Detect personal data (PII) with regexes, then bootstrap identifiers from shared contexts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    forall,
    greatest,
    inline,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    translate,
    try_element_at,
    when,
)

from tallyhouse.llm.frames import (
    evaluate_once,
    document_join_key,
    stored,
    sanitize_text,
)
from tallyhouse.operators.skew import skew_join

# Lookbehinds and possessive quantifiers do not change what these regexes match. They keep matching
# linear and avoid stack overflows on very long runs of letters or digits.
SEED_FORMATS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
    r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
LEARNED_KIND = "identifier"
KINDS = (*SEED_FORMATS, LEARNED_KIND)

# Candidate identifiers have five or more characters, including a digit, "@" or "_".
_IDENTIFIER_CHAR_PATTERN = r"[\p{L}0-9._@/#+-]"
_CANDIDATE_PATTERN = rf"(?<!{_IDENTIFIER_CHAR_PATTERN})(?={_IDENTIFIER_CHAR_PATTERN}*?[0-9@_]){_IDENTIFIER_CHAR_PATTERN}{{4,}}[\p{{L}}0-9]"
_CONTEXT_CHARS = 60
# The z-score for a two-sided 99% confidence interval.
_WILSON_Z_SCORE = 2.576


def find_personal_data(
    docs_df: DataFrame, *, iterations: int = 3, min_confidence: float = 0.5
) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for every row, including duplicates.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a
    ``confidence``. Spans are sorted by start, then in ``KINDS`` order. Empty texts have no spans.

    Valid matches of ``SEED_FORMATS`` are always reported and serve as seeds. A value's context
    patterns are the two words before it, the two after it, and one on each side. Patterns and
    their distinct values form a bipartite graph, over which scores propagate for up to
    ``iterations`` rounds. A pattern is trusted if, with 99% confidence, the mean score of its
    values exceeds both ``min_confidence`` and the mean score of all other values. A value takes
    the score of its best trusted pattern. Learned values are reported wherever they occur, with
    the kind ``"identifier"``.
    """
    mentions_df = stored(_extract_mentions(docs_df), "mentions")
    scores_df = _bootstrap_scores(mentions_df, iterations, min_confidence)
    is_seed = col("kind") != LEARNED_KIND
    seeds_df = mentions_df.filter(is_seed).withColumn("score", lit(1.0))
    learned_df = skew_join(mentions_df.filter(~is_seed), scores_df, ["value"], "inner")
    span = struct("start", "rank", "kind", "end", col("score").alias("confidence"))
    sorted_spans = transform(
        sort_array(collect_list(span)), lambda s: s.dropFields("rank")
    )
    spans_df = (
        seeds_df.unionByName(learned_df)
        .groupBy("identity")
        .agg(sorted_spans.alias("spans"))
    )
    return (
        docs_df.select(document_join_key())
        .join(spans_df, "identity", "left")
        .select("identity.doc_id", coalesce("spans", array()).alias("spans"))
    )


def _extract_mentions(docs_df: DataFrame) -> DataFrame:
    """Extract valid seeds and candidates that overlap no seed, with offsets and context patterns."""
    text = col("text")
    regexes = [*SEED_FORMATS.values(), _CANDIDATE_PATTERN]
    matches = concat(
        *[_extract_matches(text, rank, regex) for rank, regex in enumerate(regexes)]
    )
    matches_df = (
        docs_df.select(document_join_key(), sanitize_text())
        .select("identity", inline(when(text.rlike("[0-9@_]"), matches)))
        .distinct()
    )
    kind_window = Window.partitionBy("identity", "rank").orderBy("number")
    spans_df = (
        matches_df.withColumn(
            "end", F.sum(col("gap") + length("value")).over(kind_window)
        )
        .withColumn("start", col("end") - length("value"))
        .withColumn("kind", lit(list(KINDS))[col("rank")])
        .filter(_is_valid(col("kind"), col("value")))
    )

    is_seed = col("kind") != LEARNED_KIND
    doc_window = Window.partitionBy("identity")
    prev_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (prev_seed_end > col("start")) | (next_seed_start < col("end"))
    return (
        spans_df.withColumn("overlaps", coalesce(overlaps_seed, lit(False)))
        .filter(is_seed | ~col("overlaps"))
        .select(
            "identity",
            "kind",
            "rank",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _extract_matches(text: Column, rank: int, regex: str) -> Column:
    """Extract regex matches, each with the length of the preceding gap and its surrounding text."""

    def build_match_structs(gaps: Column) -> Column:
        search_text = when(size(gaps) > 1, text).otherwise("")
        return transform(
            regexp_extract_all(search_text, lit(regex), 0),
            lambda value, index: struct(
                lit(rank).alias("rank"),
                index.alias("number"),
                value.alias("value"),
                length(gaps[index]).alias("gap"),
                substring(gaps[index], -_CONTEXT_CHARS, _CONTEXT_CHARS).alias("before"),
                substring(gaps[index + 1], 1, _CONTEXT_CHARS).alias("after"),
            ),
        )

    return evaluate_once(split(text, regex), build_match_structs)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    octets_in_range = forall(
        split(value, r"\."), lambda octet: octet.cast("double") <= 255
    )
    return (
        when(kind == "ip", octets_in_range)
        .when(
            kind == "card",
            length(digits).between(14, 19) & evaluate_once(digits, _passes_luhn),
        )
        .when(kind == "phone", length(digits).between(10, 15))
        .otherwise(True)
    )


def _passes_luhn(digits: Column) -> Column:
    def to_checksum_term(digit: Column, index: Column) -> Column:
        doubled = translate(digit, "0123456789", "0246813579")
        return when(index % 2 == 1, doubled).otherwise(digit).cast("int")

    terms = transform(
        regexp_extract_all(reverse(digits), lit("."), 0), to_checksum_term
    )
    return aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0


def _context_patterns() -> Column:
    """Build a match's context patterns, lowercased and with numbers normalised to 0."""

    def tokenize(column_name: str) -> Column:
        normalized = regexp_replace(lower(column_name), "[0-9]+", "0")
        return regexp_extract_all(normalized, lit(r"[\p{L}0]+|[:=#]"), 0)

    left2, left1 = (
        try_element_at(tokenize("before"), lit(index)) for index in (-2, -1)
    )
    right1, right2 = (try_element_at(tokenize("after"), lit(index)) for index in (1, 2))
    space, placeholder = lit(" "), lit(" _ ")
    return array_compact(
        array(
            concat(left2, space, left1, placeholder),
            concat(left1, placeholder, right1),
            concat(placeholder, right1, space, right2),
        )
    )


def _bootstrap_scores(
    mentions_df: DataFrame, iterations: int, min_confidence: float
) -> DataFrame:
    """Compute a ``score`` for every ``value`` that is a seed or occurs in a trusted pattern."""
    edges_df = mentions_df.select(
        "value", explode("patterns").alias("pattern")
    ).distinct()
    edges_df = stored(edges_df, "contexts")
    n_values = edges_df.select("value").distinct().count()
    seeds_df = mentions_df.filter(col("kind") != LEARNED_KIND).select(
        "value", lit(1.0).alias("score")
    )
    scores_df = stored(seeds_df.distinct(), "scores")
    total_score = 0.0
    for _ in range(iterations):
        prev_total_score = total_score
        total_score = scores_df.agg(F.sum("score")).first()[0] or 0.0
        if total_score - prev_total_score < 1e-6:
            break
        n_pattern_values = count("*")
        score_sum = coalesce(F.sum("score"), lit(0.0))
        background_rate = (total_score - score_sum) / (n_values - n_pattern_values + 1)
        trusted_patterns_df = (
            skew_join(edges_df, scores_df, ["value"])
            .groupBy("pattern")
            .agg(
                _wilson_lower_bound(score_sum, n_pattern_values).alias("score"),
                background_rate.alias("outside"),
            )
            .filter(col("score") > greatest("outside", lit(min_confidence)))
        )
        propagated_df = skew_join(
            edges_df, stored(trusted_patterns_df, "patterns"), ["pattern"], "inner"
        )
        all_scores_df = seeds_df.unionByName(propagated_df.select("value", "score"))
        scores_df = stored(
            all_scores_df.groupBy("value").agg(F.max("score").alias("score")), "scores"
        )
    return scores_df


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    margin = _WILSON_Z_SCORE * sqrt(
        successes * (trials - successes) / trials + _WILSON_Z_SCORE**2 / 4
    )
    return F.round(
        (successes + _WILSON_Z_SCORE**2 / 2 - margin) / (trials + _WILSON_Z_SCORE**2), 6
    )
