"""Tests that token counts match running the tokenizer library on each full text."""

from __future__ import annotations

import random
from functools import cache

import pytest
from corpora import EDGE_CASE_TEXTS, documents, generate_text
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from support import collect_sorted_tuples
from tokenizers import Tokenizer

from tillhouse.llm import queries
from tillhouse.llm.token_counts import count_tokens, compute_pre_token_stats
from tillhouse.llm.vocabularies import (
    piece_counter,
    pre_token_splitter,
    resolve_tokenizer_path,
)

BYTE_BPE_TOKENIZER = resolve_tokenizer_path("byte_bpe_50k.json")
WORD_BPE_TOKENIZER = resolve_tokenizer_path("word_bpe_49k.json")
SENTENCEPIECE_TOKENIZER = resolve_tokenizer_path("piece_bpe_32k.model")
EDGE_CASE_STRATEGY = st.sampled_from(
    [*" \n\t\u00a0'stA1.!é漢😀\x1f▁", "<|endoftext|>", "<s>", "'ll", "  "]
)


@cache
def by_library(path: str):
    """Return a reference function that counts a full text's tokens with the tokenizer library."""
    if path.endswith(".model"):
        model = SentencePieceProcessor(model_file=path)
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    ("tokenizer", "common"),
    [
        (BYTE_BPE_TOKENIZER, 1 << 18),
        (BYTE_BPE_TOKENIZER, 5),
        (WORD_BPE_TOKENIZER, 0),
        (SENTENCEPIECE_TOKENIZER, 100),
    ],
)
def test_counts_match_full_text_tokenization(as_if_large, tokenizer, common):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 30_000),
        *(generate_text(rng, 40) for _ in range(30)),
    ]
    non_null_texts = [text or "" for text in texts]
    expected = zip(non_null_texts, map(by_library(tokenizer), non_null_texts))
    counts_df = count_tokens(
        documents(as_if_large, enumerate(texts)), tokenizer, common=common
    )
    assert collect_sorted_tuples(counts_df) == [
        (i, len(t.encode()), n) for i, (t, n) in enumerate(expected)
    ]


@settings(max_examples=400, deadline=None)
@given(
    st.lists(EDGE_CASE_STRATEGY | st.characters(codec="utf-8"), max_size=12).map(
        "".join
    )
)
def test_pre_token_counts_sum_to_full_text_count(text):
    for tokenizer in (BYTE_BPE_TOKENIZER, WORD_BPE_TOKENIZER, SENTENCEPIECE_TOKENIZER):
        count = piece_counter(tokenizer)
        assert sum(count(pre_token_splitter(tokenizer)(text))) == by_library(tokenizer)(
            text
        )


def test_pre_tokenization_matches_library_for_common_characters():
    texts = [
        f"a{c}. 1{c} {c}  {c}'s"
        for c in map(chr, (*range(0x3100), *range(0xFB00, 0x10100)))
    ]
    count = piece_counter(BYTE_BPE_TOKENIZER)
    split = pre_token_splitter(BYTE_BPE_TOKENIZER)
    assert [sum(count(split(text))) for text in texts] == count(texts)


def test_stats_have_one_row_per_distinct_pre_token(spark):
    docs = documents(spark, [(1, "the cat, the cat"), (2, "the")])
    assert collect_sorted_tuples(compute_pre_token_stats(docs, BYTE_BPE_TOKENIZER)) == [
        (" cat", 2, 1),
        (" the", 1, 1),
        (",", 1, 1),
        ("the", 2, 1),
    ]


def test_sentencepiece_pre_tokens_are_aggregated_across_documents(spark):
    docs = documents(spark, [(1, "the cat  the cat "), (2, "the")])
    assert collect_sorted_tuples(
        compute_pre_token_stats(docs, SENTENCEPIECE_TOKENIZER), "pre_token", "times"
    ) == [(" ", 1), ("  the", 1), (" cat", 2), (" the", 2)]


def test_sums_counts_for_duplicate_ids(spark):
    docs = documents(spark, [(1, "a b"), (1, "a b"), (None, "c"), (None, None)])
    assert collect_sorted_tuples(count_tokens(docs, BYTE_BPE_TOKENIZER)) == [
        (1, 6, 4),
        (None, 1, 1),
    ]


def test_empty_input(spark):
    assert count_tokens(documents(spark, []), BYTE_BPE_TOKENIZER).count() == 0


def test_flags_texts_over_512_token_context_limit(spark, tmp_path):
    documents(spark, [(n, " a" * n) for n in (0, 512, 513)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    counts = collect_sorted_tuples(
        queries.token_counts(spark, str(tmp_path)), "n_tokens", "over_limit"
    )
    assert counts == [(0, False), (512, False), (513, True)]
