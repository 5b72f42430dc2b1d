"""Extract collocations, such as names and technical terms, from exact phrase counts.

A phrase's score is the minimum Dice coefficient over all of its two-way splits. A phrase that
mostly occurs inside a single longer phrase is treated as a fragment and dropped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    col,
    concat_ws,
    explode,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    split,
    struct,
    when,
    xxhash64,
)

from tillhouse.llm.phrase_counts import PhraseCounts, count_phrases
from tillhouse.llm.steps import settle
from tillhouse.operators.lookups import Lookup, enrich

# Maximum score, reached when a phrase's left and right parts occur nowhere else.
SCORE_SCALE = 1_000_000


def mine_collocations(
    docs: DataFrame,
    *,
    most_words: int = 4,
    min_count: int = 30,
    fragment_percent: int = 80,
    limit: int = 2000,
) -> DataFrame:
    """Return the top ``limit`` phrases per ``lang`` that occur at least ``min_count`` times.

    The columns are ``lang``, 1-based ``rank``, ``phrase``, its count ``a``, the left and right
    counts ``l`` and ``r`` of its lowest-scoring split, the language's word count ``n``, and
    ``score``. Ties are broken by descending count, then by the phrase's byte order.

    A null ``lang`` becomes ``und``. Null and blank texts contribute no words, and long texts are
    not truncated. Duplicate rows are counted separately. Only ``lang`` and ``text`` are read, so
    other columns cannot cause name collisions. Empty input, or a language with no frequent phrase,
    produces no rows.
    """
    counts = count_phrases(docs, most_words, min_count)
    return select_top_phrases(
        counts, score_phrases(counts, most_words, fragment_percent), limit
    )


def score_phrases(
    counts: PhraseCounts, most_words: int, fragment_percent: int
) -> DataFrame:
    """Return ``a``, ``l``, ``r`` and ``score`` for each multi-word phrase's lowest-scoring split.

    Ties go to the first split. A phrase is dropped if a single longer phrase containing it accounts
    for at least ``fragment_percent`` percent of its count.
    """
    phrases = counts.phrases.select(
        "lang", "phrase", col("count").alias("a"), split("phrase", " ").alias("words")
    ).where(size("words") > 1)
    num_words = size("words")
    split_index = col("cut")
    splits = settle(
        phrases.withColumn("cut", explode(sequence(lit(1), num_words - 1)))
        .withColumns(
            {
                "left": _part(lit(1), split_index),
                "right": _part(split_index + 1, num_words),
            }
        )
        .drop("phrase", "words")
    )
    count_lookups = [
        Lookup(counts.phrases.toDF("lang", side, count_col), ("lang", side))
        for side, count_col in (("left", "l"), ("right", "r"))
    ]
    score = call_function(
        "div", _to_decimal("a") * (2 * SCORE_SCALE), _to_decimal("l") + _to_decimal("r")
    )
    scored = enrich(splits, *count_lookups).select(
        "lang",
        concat_ws(" ", "left", "right").alias("phrase"),
        struct(score.alias("score"), "cut", "a", "l", "r").alias("joint"),
    )
    subphrase_exprs = [
        when(
            (length < num_words) & (start + length - 1 <= num_words),
            _part(lit(start), lit(length)),
        )
        for length in range(2, most_words + 1)
        for start in range(1, most_words - length + 2)
    ]
    subphrases = phrases.select(
        "lang",
        explode(array(*subphrase_exprs)).alias("phrase"),
        col("a").alias("around"),
    ).where("phrase IS NOT NULL")
    return (
        scored.unionByName(subphrases, allowMissingColumns=True)
        .groupBy("lang", "phrase")
        .agg(F.min("joint").alias("joint"), F.max("around").alias("around"))
        .where(
            isnull("around")
            | (_to_decimal("around") * 100 < _to_decimal("joint.a") * fragment_percent)
        )
        .select("lang", "phrase", "joint.a", "joint.l", "joint.r", "joint.score")
    )


def select_top_phrases(
    counts: PhraseCounts, scored: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` phrases per language. No task ranks more than about twice as many.

    Phrases are hashed into ``2 * limit`` buckets, and the best phrases of the buckets are ranked.
    The one at rank ``limit`` sets a threshold that prunes most phrases before the final ranking.
    """
    sort_key = struct(-col("score"), -col("a"), col("phrase"))
    scored = settle(scored).withColumn("weakness", sort_key)
    rank = (
        row_number().over(Window.partitionBy("lang").orderBy("weakness")).cast("long")
    )
    thresholds = (
        scored.groupBy("lang", pmod(xxhash64("phrase"), lit(2 * max(limit, 1))))
        .agg(F.min("weakness").alias("weakness"))
        .withColumn("rank", rank)
        .where(col("rank") == limit)
        .select("lang", col("weakness").alias("bar"))
    )
    return (
        enrich(scored, Lookup(settle(thresholds), ("lang",), "left"))
        .where("bar IS NULL OR weakness <= bar")
        .withColumn("rank", rank)
        .where(col("rank") <= limit)
        .join(counts.totals, "lang")
        .select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
    )


def _part(start: Column, length: Column) -> Column:
    return array_join(F.slice("words", start, length), " ")


def _to_decimal(count_col: str) -> Column:
    """Cast a count column to decimal so that multiplication stays exact beyond 64 bits."""
    return col(count_col).cast("decimal(20,0)")
