import pytest
import sentencepiece
import tokenizers

from tallyhouse.llm import queries
from tallyhouse.llm.token_counts import Tokenizer, count_tokens
from tests.llm.brute_force import generate_words
from tests.support import sort_rows, collect_sorted_rows

TEXTS = [
    None,
    "",
    " \t\n",
    "It's 12.5 km,\r\n\x0bisn't it?",
    "a<|endoftext|>b <|startoftext|> </s>",
    "ΟΔΟΣ e\u0301 \u0301e no\u00a0break\u2003wide\x1c\x85\x00 日本語 😀",
    "x" * 5000,
    " ".join(generate_words(1, 30_000)),
]


def make_reference_token_counter(path):
    if path.endswith(".model"):
        encode = sentencepiece.SentencePieceProcessor(model_file=path).encode
        return lambda text: len(encode(text or ""))
    tokenizer = tokenizers.Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


@pytest.mark.parametrize(
    "file, wordwise",
    [
        ("word_bpe_49k.json", True),
        ("byte_bpe_50k.json", False),
        ("piece_bpe_32k.model", False),
    ],
)
def test_counts_match_reference_tokenizer(
    table, tokenizer_dir, tmp_path, file, wordwise
):
    path = f"{tokenizer_dir}/{file}"
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    tokenizer = Tokenizer.from_file(path, wordwise=wordwise)
    reference_counter = make_reference_token_counter(path)
    assert collect_sorted_rows(
        count_tokens(table(rows), tokenizer, str(tmp_path / "cache"))
    ) == sort_rows(
        (doc_id, len((text or "").encode()), reference_counter(text), False)
        for doc_id, text in rows
    )


def test_only_distinct_cache_misses_are_encoded_and_stored(
    spark, table, tokenizer_dir, tmp_path
):
    def run_with_cache(file, wordwise, *texts):
        tokenizer = Tokenizer.from_file(f"{tokenizer_dir}/{file}", wordwise=wordwise)
        counts_df = count_tokens(
            table(enumerate(texts)), tokenizer, str(tmp_path / "cache")
        )
        cache_hits = [
            cached for _, cached in collect_sorted_rows(counts_df, "doc_id", "cached")
        ]
        return cache_hits, spark.read.parquet(str(tmp_path / "cache")).count()

    assert run_with_cache("word_bpe_49k.json", True, "a b", " a\n b ", "c") == (
        [False] * 3,
        2,
    )
    assert run_with_cache("word_bpe_49k.json", True, "a\tb", "d", "d") == (
        [True, False, False],
        3,
    )
    assert run_with_cache("word_bpe_49k.json", True, "c", "d") == ([True, True], 3)
    assert run_with_cache("byte_bpe_50k.json", False, "a b", "a\tb") == (
        [False, False],
        5,
    )


def test_wordwise_mode_rejects_tokenizer_that_encodes_whitespace(tokenizer_dir):
    with pytest.raises(ValueError, match="encodes white space"):
        Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json", wordwise=True)


def test_token_counts_query_matches_reference_tokenizer(
    spark, sample_dir, sample_texts, tokenizer_dir
):
    reference_counter = make_reference_token_counter(
        f"{tokenizer_dir}/{queries.TOKENIZER_FILE}"
    )
    assert collect_sorted_rows(queries.token_counts(spark, sample_dir)) == sorted(
        (
            doc_id,
            len(text.encode()),
            token_count := reference_counter(text),
            token_count > 2048,
        )
        for doc_id, text in sample_texts.items()
    )
