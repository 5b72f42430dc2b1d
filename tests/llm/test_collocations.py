"""Test phrase counts and rankings against a brute-force reference implementation."""

from __future__ import annotations

import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from corpora import EDGE_CASE_TEXTS, generate_text, table, with_conflicting_columns
from support import collect_sorted_tuples

from tillhouse.llm.collocations import (
    mine_collocations,
    score_phrases,
    select_top_phrases,
)
from tillhouse.llm.phrase_counts import PhraseCounts, count_phrases

TEXT_TYPES = {"lang": pa.string(), "text": pa.string()}
COUNT_TYPES = {"lang": pa.string(), "phrase": pa.string(), "count": pa.int64()}


def generate_texts() -> list[tuple]:
    rng = random.Random(12)
    separators = [" "] * 12 + ["  ", "\t", ", ", ".", "\r\n", "\x0b", "?! "]
    terms = [
        "New York",
        "new york city hall",
        "É é",
        "ha ha ha ha ha",
        "of the",
        "of the",
    ]

    def generate_document(num_words: int) -> str:
        parts = generate_text(rng, num_words, 40).split() + rng.choices(
            terms, k=num_words // 3
        )
        return "".join(
            part + rng.choice(separators) for part in rng.sample(parts, len(parts))
        )

    rows = [
        (rng.choice(["en", "en", "fr", "", "und", None]), generate_document(60))
        for _ in range(120)
    ]
    return [
        *rows,
        *[("de", text) for text in EDGE_CASE_TEXTS] * 3,
        ("en", generate_document(20_000)),
        ("it", "una"),
    ]


def reference_counts(rows: list[tuple]) -> Counter:
    counts = Counter()
    for lang, text in rows:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for segment in re.split("[.,;:!?\n-\r]", lowercased):
            words = re.findall("[^ \t]+", segment)
            for size in range(1, 5):
                for start in range(len(words) - size + 1):
                    counts[
                        "und" if lang is None else lang, " ".join(words[start:][:size])
                    ] += 1
    return counts


def reference_ranking(counts: Counter, min_count: int, limit: int) -> list[tuple]:
    ranking = []
    for lang in sorted({lang for lang, _ in counts}):
        total_words = sum(
            count
            for (phrase_lang, phrase), count in counts.items()
            if phrase_lang == lang and " " not in phrase
        )
        frequent = {
            p: count
            for (phrase_lang, p), count in counts.items()
            if phrase_lang == lang and count >= min_count
        }
        rows = []
        for phrase, count in frequent.items():
            superphrase_counts = [
                n
                for p, n in frequent.items()
                if p != phrase and f" {phrase} " in f" {p} "
            ]
            split_points = [i for i, character in enumerate(phrase) if character == " "]
            if split_points and 100 * max(superphrase_counts, default=0) < 80 * count:
                split_counts = [
                    (frequent[phrase[:i]], frequent[phrase[i + 1 :]])
                    for i in split_points
                ]
                weakest_split = min(
                    split_counts, key=lambda pair: 2_000_000 * count // sum(pair)
                )
                rows.append(
                    (
                        phrase,
                        count,
                        *weakest_split,
                        total_words,
                        2_000_000 * count // sum(weakest_split),
                    )
                )
        rows.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        ranking += [(lang, rank, *row) for rank, row in enumerate(rows[:limit], 1)]
    return ranking


@pytest.mark.parametrize(
    "bucket_suffixes", [1 << 18, 150], ids=["roomy", "overflowing"]
)
def test_counts_and_ranks_match_reference(as_if_large, bucket_suffixes):
    rows = generate_texts()
    docs_df = with_conflicting_columns(table(as_if_large, TEXT_TYPES, rows))
    counts = count_phrases(docs_df, 4, 3, bucket_suffixes=bucket_suffixes)
    expected = reference_counts(rows)
    assert collect_sorted_tuples(counts.phrases) == sorted(
        (*key, n) for key, n in expected.items() if n >= 3
    )
    ranked_df = select_top_phrases(counts, score_phrases(counts, 4, 80), 150)
    assert collect_sorted_tuples(ranked_df) == reference_ranking(expected, 3, 150)


def test_counts_phrase_that_overflows_its_bucket_at_every_depth(spark):
    docs_df = table(spark, TEXT_TYPES, [("en", "a b c d")] * 30).repartition(6)
    phrases_df = count_phrases(docs_df, bucket_suffixes=1).phrases
    expected = reference_counts([("en", "a b c d")] * 30)
    assert collect_sorted_tuples(phrases_df) == sorted(
        (*key, n) for key, n in expected.items()
    )


def test_scoring_handles_int64_overflow_and_tied_splits(spark):
    large_count = 3 * 10**18
    counts = {
        "x": large_count + 1,
        "y": 3 * large_count,
        "z": large_count,
        "x y": large_count,
        "y z": large_count,
        "x y z": large_count - 1,
    }
    phrases_df = table(spark, COUNT_TYPES, [("en", *entry) for entry in counts.items()])
    scored_df = score_phrases(PhraseCounts(phrases_df, phrases_df), 4, 80)
    assert collect_sorted_tuples(scored_df) == [
        ("en", "x y z", large_count - 1, large_count + 1, large_count, 999_999)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", " .,")]], ids=["no rows", "no words"]
)
def test_input_without_words_returns_no_collocations(spark, rows):
    result_df = mine_collocations(table(spark, TEXT_TYPES, rows))
    assert result_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert result_df.count() == 0
