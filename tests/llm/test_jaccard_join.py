"""Test that every Jaccard join strategy finds the same links as an all-pairs comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from corpora import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    generate_text,
    split_words,
)
from support import collect_sorted_tuples

from tillhouse.llm.jaccard_join import JaccardJoin


def shingles(text: str | None, width: int) -> frozenset:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_join(texts: list, join: JaccardJoin) -> tuple[list, list]:
    shingle_sets = [shingles(text, join.words) for text in texts]
    links = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= join.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    component_ids = list(range(len(shingle_sets)))
    for a, b in links:
        min_id, max_id = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            min_id if component_id == max_id else component_id
            for component_id in component_ids
        ]
    link_counts = [
        sum(doc_id in link for link in links) for doc_id in range(len(shingle_sets))
    ]
    return (
        list(
            zip(
                range(len(shingle_sets)),
                map(len, shingle_sets),
                component_ids,
                link_counts,
            )
        ),
        links,
    )


def generate_corpus() -> list:
    rng = random.Random(5)
    texts = [*EDGE_CASE_TEXTS, None, "ONE", "two words", *[generate_text(rng, 12)] * 40]
    shared_prefix = generate_text(rng, 100)
    original = generate_text(rng, 150)
    long_text = generate_text(rng, 20_000)
    texts += [
        f"{shared_prefix} {generate_text(rng, rng.randrange(25))}" for _ in range(40)
    ]
    texts += [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(50)]
    texts += [
        long_text,
        apply_random_edits(rng, long_text, 40),
        long_text[: len(long_text) // 2],
    ]
    texts += [
        generate_text(rng, rng.randrange(1, 14), vocabulary=4) for _ in range(120)
    ]
    chain_words = generate_text(rng, 400, vocabulary=10**7).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "join",
    [
        JaccardJoin(words=3, percent=90),
        JaccardJoin(words=5, percent=80, boundary=100, block_sets=8),
        JaccardJoin(words=2, percent=50, boundary=6, subset_size=3),
    ],
)
def test_components_and_link_counts_match_brute_force(spark, join):
    texts = generate_corpus()
    expected, _ = brute_force_join(texts, join)
    assert (
        collect_sorted_tuples(join.components(documents(spark, enumerate(texts))))
        == expected
    )


def test_components_are_unchanged_without_link_counting(spark):
    texts = generate_corpus()
    join = JaccardJoin(words=5, percent=80, block_sets=6)
    components_df = join.components(
        documents(spark, enumerate(texts)), count_links=False
    )
    assert collect_sorted_tuples(components_df) == [
        row[:3] for row in brute_force_join(texts, join)[0]
    ]


def test_pairs_returns_each_link_between_distinct_sets_once(as_if_large):
    texts = generate_corpus()
    join = JaccardJoin(words=3, percent=80, boundary=0, block_sets=16)
    links_df, members_df = join.pairs(documents(as_if_large, enumerate(texts)))
    set_id_by_doc = dict(collect_sorted_tuples(members_df))
    assert len(set_id_by_doc) == len(texts)
    set_pairs = {
        tuple(sorted((set_id_by_doc[a], set_id_by_doc[b])))
        for a, b in brute_force_join(texts, join)[1]
    }
    assert collect_sorted_tuples(links_df, "left_id", "right_id") == sorted(
        (a, b) for a, b in set_pairs if a != b
    )


def test_handles_threshold_ties_duplicate_rows_and_null_ids(spark):
    nine_words = "a b c d e f g h i"
    rows = [
        (1, f"{nine_words} j"),
        (2, nine_words),
        (2, nine_words),
        (2, "z"),
        (3, "a b c d e f g h"),
        (None, nine_words),
    ]
    docs_df = documents(spark, rows)
    join = JaccardJoin(words=1, percent=90)
    assert collect_sorted_tuples(join.components(docs_df)) == [
        (1, 10, 1, 1),
        (2, 9, 1, 1),
        (3, 8, 3, 0),
    ]


def test_cost_based_boundary_grows_with_posting_list_length(spark):
    def compute_boundary(max_list_length: int) -> int:
        set_stats = [(size, size // 10 + 1, max_list_length) for size in range(1, 300)]
        schema = "n_shingles long, reach int, longest_list long"
        return JaccardJoin(percent=90).cheapest_boundary(
            spark.createDataFrame(set_stats, schema)
        )

    assert (
        compute_boundary(2)
        < 20
        < compute_boundary(2000)
        < 100
        < compute_boundary(20_000)
    )


def test_empty_input_returns_no_components(spark):
    assert JaccardJoin().components(documents(spark, [])).count() == 0
