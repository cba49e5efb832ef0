"""Lexicon-based toxicity scoring with fuzzy matching and context weighting."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count_if,
    desc,
    exp,
    explode,
    lit,
    pmod,
    xxhash64,
)

from tallyhouse.llm.frames import doc_id, stored, sanitize_text
from tallyhouse.llm.levenshtein import LexiconAutomaton
from tallyhouse.llm.words import (
    TokenizedTexts,
    chunk_batches,
    sizes_to_offsets,
    split_words,
)

# Common English insults that seed the lexicon. Labelled data adds terms in any language.
SEED_TERMS = "asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron scumbag stupid".split()
# Nearby words that signal reported speech, negation or direct address, with score multipliers.
_CONTEXT_CUES = (
    ("called quote quoted said says slur term word wrote".split(), 0.4),
    ("never nobody not".split(), 0.7),
    ("you your yourself".split(), 1.5),
)
_QUOTED_WEIGHT = 0.2
_CUE_REACH, _QUOTE_REACH = 4, 20
_QUOTE_MARKS = '"“”„«»'
_SEPARATORS = b",.;:?()[]{}<>/|='"
# Trimmed from word edges only, since inside a word these may substitute for a letter.
_EDGE_PUNCTUATION = "!#$%&*+-@^_`~‘’…"

# Smoothing pseudocounts: clean documents for every word, toxic documents for seed terms, and toxic
# documents for the unseen misspellings of a term.
_DOUBT = 3
_STARTER_CREDIT = 20
_MISSPELLING_CREDIT = 12
_MIN_PRECISION, _MIN_STEM_PRECISION = 0.4, 0.55
_STEM_LENGTHS = (4, 5, 6)
_MIN_STEM_FORMS = 3
_FEATURES = ("evidence", "density", "strongest")
# Prior intercept and feature coefficients (used as is without labels), and L2 penalty strength.
_PRIOR_COEFFICIENTS = (-5.0, 1.0, 4.0, 1.0)
_PRIOR_STRENGTH = 0.2


@dataclass(frozen=True)
class ModelLimits:
    """Size limits for a model, which must fit in each task's memory.

    The model keeps the ``terms`` words, and as many stems, that best predict toxicity. The top
    ``fuzzy_terms`` words are fuzzy-matched, and ``lookalikes`` caps how many of their most frequent
    benign matches are stored. Calibration uses at most ``calibration_rows`` labelled rows.
    """

    terms: int = 2000
    fuzzy_terms: int = 300
    lookalikes: int = 100_000
    calibration_rows: int = 50_000


@dataclass(frozen=True)
class Lexicon:
    """Word weights from 0 to 1. Unlisted words fall back to their stem or (edits, term) weight."""

    words: Mapping[str, float]
    stems: Mapping[str, float]
    misspellings: Mapping[tuple[int, str], float]

    def stem_weights(self, vocabulary: pa.Array) -> np.ndarray:
        """Return, for each word, the highest weight among the stems that are a prefix of it."""
        stems = pa.array([*self.stems], pa.string())
        weights = np.array([*self.stems.values(), 0])
        prefixes = [
            pc.utf8_slice_codeunits(vocabulary, 0, length) for length in _STEM_LENGTHS
        ]
        stem_indices = [
            pc.index_in(prefix, stems).fill_null(-1).to_numpy() for prefix in prefixes
        ]
        return weights[np.array(stem_indices)].max(axis=0)

    def automaton(self) -> LexiconAutomaton:
        """Build a Levenshtein automaton for the fuzzy-matched terms."""
        return LexiconAutomaton(
            {term: edits for edits, term in sorted(self.misspellings)}
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon and the logistic regression coefficients that score a document from its hits."""

    lexicon: Lexicon
    coefficients: tuple[float, ...]


def fit_toxicity(
    labelled_df: DataFrame,
    *,
    seed_terms: Collection[str] = SEED_TERMS,
    limits: ModelLimits = ModelLimits(),
) -> ToxicityModel:
    """Fit a model on ``text`` and ``toxic`` (0 or 1), dropping duplicates and null labels.

    Words are counted over all rows, and the best predictors of toxicity are added to the seed
    terms. A fuzzy match that occurs in clean texts is not treated as a misspelling. The logistic
    regression is fitted on a 25% holdout, with features from a lexicon trained on the other rows.
    Without labels, the model uses the seed terms and the prior coefficients.
    """
    examples = (
        labelled_df.select(sanitize_text(), col("toxic").cast("boolean"))
        .dropna()
        .distinct()
    )
    text_hash = xxhash64("text")
    examples = stored(
        examples.withColumn("set_aside", pmod(text_hash, lit(4)) == 0), "examples"
    )
    counts = (
        examples.mapInArrow(
            _count_words, "word string, set_aside boolean, toxic long, clean long"
        )
        .groupBy("word", "set_aside")
        .agg(*_sum_label_counts())
    )
    counts = stored(counts, "word-counts")

    train_lexicon = _learn_lexicon(counts.filter(~col("set_aside")), seed_terms, limits)
    holdout_df = examples.filter("set_aside").select(
        text_hash.alias("lot"), "toxic", "text"
    )
    sample = (
        _extract_hit_features(holdout_df, train_lexicon)
        .orderBy("lot", "toxic")
        .limit(limits.calibration_rows)
    )
    rows = stored(sample.select("toxic", *_FEATURES), "calibration").collect()
    lexicon = _learn_lexicon(
        counts.groupBy("word").agg(*_sum_label_counts()), seed_terms, limits
    )
    return ToxicityModel(
        lexicon,
        _fit_logistic_regression(
            np.array(rows, float).reshape(-1, len(_PRIOR_COEFFICIENTS))
        ),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1), ``n_hits``, ``n_misspelled`` and ``n_quoted`` per row.

    The score depends only on the text. A hit is down-weighted inside quotation marks or near
    reported-speech or negation cues, and up-weighted near words that address the reader. A text
    without hits, such as an empty one, gets the lowest score.
    """
    intercept, *slopes = model.coefficients
    log_odds = intercept + sum(
        slope * col(name) for slope, name in zip(slopes, _FEATURES)
    )
    return _extract_hit_features(
        docs.select(doc_id(), sanitize_text()), model.lexicon
    ).select(
        "doc_id",
        (1 / (1 + exp(-log_odds))).alias("score"),
        "n_hits",
        "n_misspelled",
        "n_quoted",
    )


def _sum_label_counts() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("toxic", "clean")]


def _conservative_precision(toxic, clean):
    """Return the smoothed toxic fraction of documents containing a word, for scalars or Columns."""
    return toxic / (toxic + clean + _DOUBT)


def _learn_lexicon(
    counts: DataFrame, seed_terms: Collection[str], limits: ModelLimits
) -> Lexicon:
    counts = counts.select("word", "toxic", "clean")
    is_seed = col("word").isin(list(seed_terms))
    precision = _conservative_precision(col("toxic"), col("clean"))
    top_terms = counts.filter(is_seed | (precision >= _MIN_PRECISION))
    top_terms = top_terms.orderBy(~is_seed, -precision, "word").limit(
        limits.terms + len(seed_terms)
    )
    term_counts = dict.fromkeys(seed_terms, (0, 0)) | {
        row[0]: row[1:] for row in top_terms.collect()
    }
    term_weights = {
        word: _conservative_precision(
            toxic + _STARTER_CREDIT * (word in seed_terms), clean
        )
        ** 2
        for word, (toxic, clean) in term_counts.items()
    }

    fuzzy_terms = sorted(term_weights, key=lambda term: (-term_weights[term], term))[
        : limits.fuzzy_terms
    ]
    allowed_edits = {
        term: min(len(term) // 4, 2) for term in (*fuzzy_terms, *seed_terms)
    }
    schema = f"{counts.schema.toDDL()}, edits long, term string"
    fuzzy_matches = stored(
        counts.mapInArrow(partial(_find_fuzzy_matches, allowed_edits), schema),
        "lookalikes",
    )
    benign_df = (
        fuzzy_matches.filter("clean > 0")
        .orderBy(desc("clean"), "word")
        .limit(limits.lookalikes)
    )
    benign_weights = {
        row.word: _conservative_precision(row.toxic, row.clean) ** 2
        for row in benign_df.collect()
    }

    # Good-Turing estimation: use fuzzy matches seen exactly once to estimate unseen ones.
    singletons = (
        fuzzy_matches.filter("toxic + clean = 1")
        .groupBy("edits", "term")
        .agg(*_sum_label_counts())
    )
    singleton_counts = {row[:2]: row[2:] for row in singletons.collect()}
    misspellings = {}
    for term, max_edits in allowed_edits.items():
        for edits in range(1, max_edits + 1):
            toxic, clean = singleton_counts.get((edits, term), (0, 0))
            pseudocount = _MISSPELLING_CREDIT * term_weights[term] / edits
            misspellings[edits, term] = (
                _conservative_precision(toxic + pseudocount, _DOUBT * clean) ** 2
            )
    return Lexicon(
        benign_weights | term_weights, _learn_stems(counts, limits), misspellings
    )


def _learn_stems(counts: DataFrame, limits: ModelLimits) -> dict[str, float]:
    """Learn weights for toxic prefixes, pooling word forms that may be too rare individually."""
    stems = array_distinct(array(*[F.left("word", lit(n)) for n in _STEM_LENGTHS]))
    precision = _conservative_precision(F.sum("toxic"), F.sum("clean")).alias(
        "precision"
    )
    top_stems = (
        counts.withColumn("stem", explode(stems))
        .groupBy("stem")
        .agg(precision, count_if(col("toxic") > 0).alias("forms"))
        .filter(
            (col("precision") >= _MIN_STEM_PRECISION)
            & (col("forms") >= _MIN_STEM_FORMS)
        )
        .orderBy(desc("precision"), "stem")
    )
    return {row.stem: row.precision**2 for row in top_stems.take(limits.terms)}


def _fit_logistic_regression(rows: np.ndarray) -> tuple[float, ...]:
    """Fit a logistic regression of the first column on the rest, regularized towards the prior.

    Slopes are constrained to be non-negative, so an additional hit never lowers a score.
    """
    labels = rows[:, 0]
    features = np.column_stack([np.ones(len(rows)), rows[:, 1:]])
    coefficients = np.array(_PRIOR_COEFFICIENTS)
    for _ in range(300):
        for index, values in enumerate(features.T):
            probabilities = (1 + np.tanh(features @ coefficients / 2)) / 2
            penalty_gradient = _PRIOR_STRENGTH * (
                coefficients[index] - _PRIOR_COEFFICIENTS[index]
            )
            curvature = (
                values**2 @ (probabilities * (1 - probabilities)) + _PRIOR_STRENGTH
            )
            step = (values @ (probabilities - labels) + penalty_gradient) / curvature
            coefficients[index] -= np.clip(step, -0.5, 0.5)
            coefficients[1:] = np.maximum(coefficients[1:], 0)
    return tuple(coefficients.round(6).tolist())


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase words, trim edge punctuation and normalise quotation marks to ``"``."""
    separator_table = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))
    cleaned_texts = []
    for text in pc.utf8_lower(texts).to_pylist():
        for quote in _QUOTE_MARKS:
            text = text.replace(quote, ' " ')
        cleaned_texts.append(text.encode().translate(separator_table))
    words = split_words(pa.array(cleaned_texts, pa.string()))
    trimmed = pc.utf8_trim(words.vocabulary, _EDGE_PUNCTUATION).dictionary_encode()
    return TokenizedTexts(
        trimmed.dictionary, trimmed.indices.to_numpy()[words.codes], words.offsets
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the toxic and clean texts containing each word, per training and holdout split."""
    for chunk in chunk_batches(batches):
        words = _tokenize(chunk["text"])
        vocab_size = len(words.vocabulary)
        occurrences = np.sort(words.owners() * vocab_size + words.codes)
        text_indices, codes = np.divmod(
            occurrences[np.diff(occurrences, prepend=-1) > 0], max(vocab_size, 1)
        )
        is_toxic, is_holdout = (
            np.asarray(chunk[name])[text_indices] for name in ("toxic", "set_aside")
        )
        is_word = pc.utf8_length(words.vocabulary).to_numpy() > 1
        for split in (False, True):
            toxic_counts = np.bincount(
                codes[(is_holdout == split) & is_toxic], minlength=vocab_size
            )
            clean_counts = np.bincount(
                codes[(is_holdout == split) & ~is_toxic], minlength=vocab_size
            )
            columns = [
                words.vocabulary,
                np.full(vocab_size, split),
                toxic_counts,
                clean_counts,
            ]
            counts = pa.record_batch(columns, ["word", "set_aside", "toxic", "clean"])
            yield counts.filter(pa.array(is_word & (toxic_counts + clean_counts > 0)))


def _find_fuzzy_matches(
    allowed: Mapping[str, int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = LexiconAutomaton(allowed)
    for batch in batches:
        matches = list(map(automaton.match, batch["word"].to_pylist()))
        if any(matches):
            edits, terms = zip(*filter(None, matches))
            matched_batch = batch.filter(pa.array(map(bool, matches)))
            matched_batch = matched_batch.append_column("edits", pa.array(edits))
            yield matched_batch.append_column("term", pa.array(terms))


def _extract_hit_features(texts: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Replace ``text`` with the features and counts of its lexicon hits."""
    features_ddl = ", ".join(f"{name} double" for name in _FEATURES)
    counts_ddl = "n_hits long, n_misspelled long, n_quoted long"
    schema = f"{texts.drop('text').schema.toDDL()}, {features_ddl}, {counts_ddl}"
    return texts.mapInArrow(partial(_find_hits, lexicon), schema)


def _find_hits(
    lexicon: Lexicon, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    automaton = lexicon.automaton()
    for chunk in chunk_batches(batches):
        words = _tokenize(chunk["text"])
        vocab = words.vocabulary.to_pylist()
        exact_weights = np.array([lexicon.words.get(word, np.nan) for word in vocab])
        fuzzy_weights = np.array(
            [lexicon.misspellings.get(automaton.match(word), 0) for word in vocab]
        )
        fallback_weights = np.maximum(
            fuzzy_weights, lexicon.stem_weights(words.vocabulary)
        )
        weights = np.where(np.isnan(exact_weights), fallback_weights, exact_weights)[
            words.codes
        ]

        positions = np.flatnonzero(weights)
        text_indices = np.searchsorted(words.offsets, positions, "right") - 1
        factors, is_quoted = _score_hit_contexts(words, positions, text_indices)
        scores = weights[positions] * factors
        total_scores = np.bincount(text_indices, scores, len(chunk))
        max_scores = np.zeros(len(chunk))
        np.maximum.at(max_scores, text_indices, scores)
        is_misspelled = (np.isnan(exact_weights) & (fuzzy_weights > 0))[
            words.codes[positions]
        ]
        passthrough = chunk.drop_columns("text")
        yield pa.record_batch(
            {
                **dict(zip(passthrough.schema.names, passthrough.columns)),
                "evidence": np.log1p(total_scores),
                "density": np.log1p(100 * total_scores / (words.counts + 50)),
                "strongest": max_scores,
                "n_hits": np.bincount(text_indices, minlength=len(chunk)),
                "n_misspelled": np.bincount(
                    text_indices[is_misspelled], minlength=len(chunk)
                ),
                "n_quoted": np.bincount(text_indices[is_quoted], minlength=len(chunk)),
            }
        )


def _score_hit_contexts(
    words: TokenizedTexts, positions: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each hit's context multiplier and whether it is inside quotation marks."""
    starts = words.offsets[text_indices]
    ends = words.offsets[text_indices + 1]

    def running_count(cues: list[str]) -> np.ndarray:
        return sizes_to_offsets(
            np.asarray(pc.is_in(words.vocabulary, pa.array(cues)))[words.codes]
        )

    def get_window(radius: int) -> tuple[np.ndarray, np.ndarray]:
        return np.maximum(positions - radius, starts), np.minimum(
            positions + radius + 1, ends
        )

    n_quotes, (left, right) = running_count(['"']), get_window(_QUOTE_REACH)
    is_open = (n_quotes[positions] - n_quotes[starts]) % 2 == 1
    is_quoted = (
        is_open
        & (n_quotes[left] < n_quotes[positions])
        & (n_quotes[positions] < n_quotes[right])
    )
    factors, (left, right) = np.where(is_quoted, _QUOTED_WEIGHT, 1.0), get_window(
        _CUE_REACH
    )
    for cues, factor in _CONTEXT_CUES:
        n_cues = running_count(cues)
        factors[n_cues[right] > n_cues[left]] *= factor
    return factors, is_quoted
