"""Brute-force reference implementations of the corpus operators, and synthetic text generators."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
LOWER_ASCII = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}
PII_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def generate_words(seed, num_words):
    """Generate a reproducible list of synthetic words that varies with the seed."""
    rng = random.Random(seed)
    syllables = "ba de fi go ku la me ni po ru sa te vi wo zu".split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def replace_random_words(words, num_replacements, seed):
    """Return a copy of ``words`` with randomly chosen entries replaced by unique tokens."""
    words = list(words)
    for index in random.Random(seed).sample(range(len(words)), num_replacements):
        words[index] = f"x{seed}y{index}"
    return words


def build_ngrams(words, n):
    return [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]


def build_shingle_set(text, shingle_size):
    words = WORD_PATTERN.findall((text or "").translate(LOWER_ASCII))
    return frozenset(
        build_ngrams(words, min(shingle_size, len(words))) if words else ()
    )


def find_similar_pairs(shingle_sets, threshold_percent):
    """Return the Jaccard similarity of each id pair that shares a shingle and meets the threshold."""
    inverted_index = defaultdict(list)
    for doc_id, shingles in sorted(shingle_sets.items()):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    similarities = {}
    for left, right in candidate_pairs:
        intersection_size = len(shingle_sets[left] & shingle_sets[right])
        union_size = (
            len(shingle_sets[left]) + len(shingle_sets[right]) - intersection_size
        )
        if 100 * intersection_size >= threshold_percent * union_size:
            similarities[left, right] = intersection_size / union_size
    return similarities


def find_jaccard_components(texts, shingle_size, threshold_percent):
    """Return (id, shingle count, smallest id in the connected component) for each document."""
    shingle_sets = {
        doc_id: build_shingle_set(text, shingle_size) for doc_id, text in texts.items()
    }
    parents = {doc_id: doc_id for doc_id in shingle_sets}

    def find_root(doc_id):
        while parents[doc_id] != doc_id:
            doc_id = parents[doc_id]
        return doc_id

    for pair in find_similar_pairs(shingle_sets, threshold_percent):
        min_root, max_root = sorted(map(find_root, pair))
        parents[max_root] = min_root
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), find_root(doc_id))
        for doc_id in shingle_sets
    )


def compute_quality_statistics(text):
    """Return word, word character, symbol, duplicate line and repeated word counts, and a low-quality flag."""
    text = text or ""
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngram_counts = Counter(build_ngrams(words, 5))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(build_ngrams(words, 5))
        for offset in range(5)
        if ngram_counts[ngram] > 1
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def is_valid_pii(pii_type, value):
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if pii_type == "ip":
        return all(float(octet) <= 255 for octet in value.split("."))
    if pii_type == "card":
        luhn_sum = sum(digits[::-2]) + sum(
            sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
        )
        return 14 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return pii_type == "email" or 10 <= len(digits) <= 15


def format_spans(text):
    """Return (type, start, end) for each valid match of ``PII_PATTERNS``."""
    spans = [
        (match.start(), priority, pii_type, match.end())
        for priority, (pii_type, pattern) in enumerate(PII_PATTERNS.items())
        for match in re.finditer(pattern, text or "")
        if is_valid_pii(pii_type, match[0])
    ]
    return [(pii_type, start, end) for start, _, pii_type, end in sorted(spans)]


def compute_model_losses(rows, model):
    """Return leave-one-out (target, background) losses by id, given (id, text, is_target) rows."""
    words = {
        doc_id: WORD_PATTERN.findall((text or "").lower()) for doc_id, text, _ in rows
    }
    target_counts = Counter(
        word for doc_id, _, is_target in rows if is_target for word in words[doc_id]
    )
    vocab = {word for word, count in target_counts.items() if count >= model.min_count}
    tokens = {
        doc_id: [0, *(w if w in vocab else 1 for w in doc_words), 0]
        for doc_id, doc_words in words.items()
    }

    def get_ngrams(doc_id):
        return [
            [
                tuple(tokens[doc_id][end - context_size : end + 1])
                for context_size in range(min(model.order, end + 1))
            ]
            for end in range(1, len(tokens[doc_id]))
        ]

    def compute_loss(doc_id, train_ids, scale):
        counts = Counter(
            ngram
            for other_id in train_ids - {doc_id}
            for ngrams in get_ngrams(other_id)
            for ngram in ngrams
        )
        context_counts = Counter()
        for ngram, count in counts.items():
            context_counts[ngram[:-1]] += count
        total_bits = 0
        for ngrams in get_ngrams(doc_id):
            probability = 1 / (len(vocab) + 2)
            prior = len(vocab) + 2
            for ngram in ngrams:
                ngram_count = scale * counts[ngram]
                context_count = scale * context_counts[ngram[:-1]]
                probability = (ngram_count + prior * probability) / (
                    context_count + prior
                )
                prior = model.prior
            total_bits -= math.log2(probability)
        return total_bits / len(get_ngrams(doc_id))

    target_ids = {doc_id for doc_id, _, is_target in rows if is_target}
    target_fraction = sum(len(get_ngrams(doc_id)) for doc_id in target_ids) / sum(
        len(get_ngrams(doc_id)) for doc_id in words
    )
    return {
        doc_id: (
            compute_loss(doc_id, target_ids, 1),
            compute_loss(doc_id, set(words), target_fraction or 1),
        )
        for doc_id in words
    }


def find_min_shard_capacity(sizes, num_shards):
    """Return the minimum size of the largest contiguous shard, trying every split point."""
    min_capacities = [sum(sizes[:end]) for end in range(len(sizes) + 1)]
    prefix_sums = list(min_capacities)
    for _ in range(num_shards - 1):
        min_capacities = [
            min(
                max(min_capacities[split], prefix_sums[end] - prefix_sums[split])
                for split in range(end + 1)
            )
            for end in range(len(sizes) + 1)
        ]
    return min_capacities[-1]
