"""Detect benchmark contamination in documents using only DataFrame functions.

Each sliding window of a document, sized to match a benchmark item, gets a 64-bit SimHash
(Charikar, 2002) of its weighted shingles. The fingerprint is split into blocks, and a lookup on
each block finds every item within a Hamming radius (multi-index hashing; Norouzi, Punjani and
Fleet, 2012). Candidates are then verified by the exact weighted Jaccard similarity of the shingles.

Every position of every text is shingled once, but most windows need no fingerprint. Each item has
anchor shingles whose combined weight is high enough that a window containing none of them cannot
reach the threshold. Only windows around an anchor are kept, and they are compared only with the
family of items sharing that anchor, so this filter loses no matches. Sliding the window adds one
shingle and removes another, so fingerprints and similarities are running sums, and the cost per
word is independent of item length.

Shingles are weighted by inverse item frequency, so a benchmark's question template contributes
little to similarity. Shingles are compared by 64-bit hashes and texts by 128-bit hashes.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    desc,
    explode,
    expr,
    floor,
    get,
    greatest,
    inline,
    lag,
    lead,
    least,
    lit,
    lower,
    md5,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from tillhouse.llm.steps import (
    broadcast_or_shuffle,
    bloom_filtered_join,
    settle,
    exclude_docs,
)
from tillhouse.llm.tasks import cast_to_long, sanitize_text

_WORD_REGEX = r"[a-z0-9\p{L}\p{M}\p{N}]+"
_BLOCKS, _BLOCK_BITS = 8, 8
# Pack two 32-bit counters into each long, so 32 sums cover the weights of all 64 bits.
_LANE_BITS = 32
# Identifies a range of windows in one text, starting at ``low``, matched against one item family.
_SPAN_KEYS = ("text_key", "family", "low")


@dataclass(frozen=True)
class Decontaminator:
    """Matches windows to items whose ``words``-word shingles are at least ``percent`` similar.

    Words are lower-cased runs of letters and digits, so matching ignores case, punctuation and
    spacing. Items and texts are never truncated, and a text shorter than an item is a single
    window. An item with fewer than ``words`` words requires an exact match. Every fingerprint
    within ``radius`` bits is found. With the defaults, about one in a thousand windows right at the
    threshold falls outside the radius; an exact copy never does.

    Null texts and items, and those with no words, match nothing. An empty benchmark flags nothing,
    and an empty document table returns no rows. Duplicate rows do not affect the result. Rows with
    the same ``doc_id`` share their matches, and null is treated as a regular id in both tables.
    Similarity ties go to the earliest window. Extra columns in either table are ignored, regardless
    of their names.
    """

    words: int = 5
    percent: int = 80
    radius: int = 19

    def __post_init__(self):
        if self.words < 1 or not 0 < self.percent <= 100 or not 0 <= self.radius <= 64:
            raise ValueError(
                "words must be positive, percent from 1 to 100, radius from 0 to 64"
            )

    def matches(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return the most similar window for each matching document and benchmark item.

        ``benchmark`` has ``item_id`` and ``text``. The result has ``doc_id``, ``item_id``, the
        window's ``first_word`` (zero-based) and ``span`` in words, and its ``similarity``.
        """
        items = settle(
            benchmark.select(cast_to_long("item_id"), _words().alias("words"))
            .withColumns({"item": xxhash64("words"), "span": size("words")})
            .where("span > 0")
        )
        n_items, n_distinct, n_words, widths = items.agg(
            count("*"),
            count_distinct("item"),
            coalesce(F.sum("span"), lit(0)),
            collect_set(self._width()),
        ).first()
        shingles = settle(self._weighed_shingles(items, n_distinct, n_words))
        anchors = settle(self._anchors(shingles, n_words))
        index = settle(
            shingles.groupBy("item")
            .agg(*simhash_bit_weights(F.sum))
            .select(
                "item", col("total").alias("item_total"), simhash("item_fingerprint")
            )
            .join(anchors.select("item", "family").distinct(), "item")
        )

        texts = docs.select(cast_to_long(), sanitize_text()).withColumn(
            "text_key", unhex(md5("text"))
        )
        anchor_ranges = settle(self._stretches(texts, anchors, widths or [self.words]))
        candidate_docs = settle(
            bloom_filtered_join(texts, anchor_ranges.select("text_key"), "text_key", 96)
        )
        weights = shingles.where("holders > 1").select("shingle", "weight").distinct()
        deltas = settle(
            self._steps(candidate_docs, anchor_ranges)
            .join(broadcast_or_shuffle(weights, 32 * n_words), "shingle", "left")
            .fillna({"weight": max(1, n_distinct.bit_length())})
            .withColumn("weight", col("weight") * col("sign"))
        )
        candidate_pairs = settle(
            self.within_radius(_fingerprint_windows(deltas), index, index.count())
        )
        item_shingles = broadcast_or_shuffle(
            shingles.select("item", "shingle"), 96 * n_words
        )
        item_lookup = broadcast_or_shuffle(
            items.select("item", "item_id", "span"), 64 * n_items
        )
        return (
            self._verified(candidate_pairs, deltas, item_shingles)
            .join(item_lookup, "item")
            .join(candidate_docs.select("text_key", "doc_id"), "text_key")
            .groupBy("doc_id", "item_id")
            .agg(F.max(struct("best.*", "span")).alias("best"))
            .selectExpr(
                "doc_id",
                "item_id",
                "-best.early AS first_word",
                "best.span",
                "best.similarity",
            )
        )

    def flag(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Return ``contaminated``, the highest ``similarity`` and ``item_ids`` per ``doc_id``."""
        doc_ids = docs.select(cast_to_long())
        return (
            self.matches(docs, benchmark)
            .unionByName(doc_ids, allowMissingColumns=True)
            .groupBy("doc_id")
            .agg(
                (count("similarity") > 0).alias("contaminated"),
                coalesce(F.max("similarity"), lit(0.0)).alias("similarity"),
                sort_array(collect_set("item_id")).alias("item_ids"),
            )
        )

    def keep_clean(self, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
        """Drop contaminated documents. Rows with a null id cannot be identified and are kept."""
        return exclude_docs(docs, self.matches(docs, benchmark))

    def _width(self) -> Column:
        """Return the number of words per shingle for a window of ``span`` words."""
        return least("span", lit(self.words))

    def _length(self) -> Column:
        """Return the number of shingles in a window of ``span`` words."""
        return col("span") - self._width() + 1

    def _shingled(
        self, df: DataFrame, first: Column, last: Column, width: Column
    ) -> DataFrame:
        """Explode ``words`` into one ``shingle`` hash per position (``place``) in the range."""
        tokens = [
            when(width > n, get("words", col("place") + n)) for n in range(self.words)
        ]
        exploded = df.withColumn("place", explode(sequence(first, last)))
        return exploded.withColumn("shingle", xxhash64(*tokens)).drop("words")

    def _weighed_shingles(
        self, items: DataFrame, n_items: int, n_words: int
    ) -> DataFrame:
        """Return each item's distinct shingles with item frequency (``holders``) and ``weight``."""
        centre_distance = F.min(F.abs(2 * col("place") - self._length())).alias(
            "off_centre"
        )
        item_shingles = (
            self._shingled(items, lit(0), self._length() - 1, self._width())
            .groupBy("item", "span", "shingle")
            .agg(centre_distance)
        )
        shared = (
            item_shingles.groupBy("shingle")
            .agg(count("*").alias("holders"))
            .where("holders > 1")
        )
        return (
            item_shingles.join(
                broadcast_or_shuffle(shared, 32 * n_words), "shingle", "left"
            )
            .fillna({"holders": 1})
            .withColumn("weight", F.length(F.bin(floor(n_items / col("holders")))))
        )

    def _anchors(self, shingles: DataFrame, n_words: int) -> DataFrame:
        """Select each item's anchor shingles by highest weight, then by proximity to its centre.

        An anchor's ``family`` is the smallest hash among the same-length items that share it.
        """
        by_item = Window.partitionBy("item")
        by_weight = by_item.orderBy(desc("weight"), "off_centre", "shingle")
        preceding_weight = F.sum("weight").over(by_weight) - col("weight")
        is_anchor = 100 * preceding_weight <= (100 - self.percent) * F.sum(
            "weight"
        ).over(by_item)
        anchors = shingles.withColumn("is_needed", is_anchor).where("is_needed")
        families = anchors.groupBy("shingle", "span").agg(F.min("item").alias("family"))
        return anchors.select("item", "shingle", "span").join(
            broadcast_or_shuffle(families, 96 * n_words), ["shingle", "span"]
        )

    def _stretches(
        self, texts: DataFrame, anchors: DataFrame, widths: list[int]
    ) -> DataFrame:
        """Group each text's anchor hits into ranges (``stretches``) from ``first`` to ``last``."""
        width = col("width")
        tokenized = texts.select("text_key", _words().alias("words"))
        tokenized = tokenized.withColumn("width", explode(lit(widths)))
        shingled = self._shingled(tokenized, lit(0), _last_window_start(width), width)
        hits = bloom_filtered_join(
            shingled, anchors.drop("item").distinct(), "shingle", 64
        )
        return (
            hits.groupBy(
                "text_key", "family", "span", floor(col("place") / self._length())
            )
            .agg(F.min("place").alias("first"), F.max("place").alias("last"))
            .groupBy("text_key")
            .agg(
                collect_list(struct("family", "span", "first", "last")).alias(
                    "stretches"
                )
            )
        )

    def _steps(self, candidate_docs: DataFrame, anchor_ranges: DataFrame) -> DataFrame:
        """Return the shingles added (``sign`` 1) or removed (-1) at each window ``start``."""
        length = self._length()
        last_pos = _last_window_start(self._width())
        pos = col("place")
        bounded = (
            candidate_docs.select("text_key", "text")
            .dropDuplicates(["text_key"])
            .join(anchor_ranges, "text_key")
            .select("text_key", "stretches", _words().alias("words"))
            .select("text_key", "words", inline("stretches"))
            .withColumn("low", greatest(col("first") - length + 1, lit(0)))
            .withColumn("high", least("last", greatest(last_pos - length + 1, "low")))
        )
        end = least(col("high") + length - 1, last_pos)
        shingled = self._shingled(bounded, col("low"), end, self._width())
        # Count duplicate shingles once: add one only after its previous occurrence is removed.
        prev_pos = lag("place").over(
            Window.partitionBy(*_SPAN_KEYS, "shingle").orderBy("place")
        )
        deltas = expr(
            "array((enters AS start, 1 AS sign), (place + 1 AS start, -1 AS sign))"
        )
        return (
            shingled.withColumn(
                "enters", greatest(pos - length + 1, prev_pos + 1, "low")
            )
            .select(*_SPAN_KEYS, "high", "shingle", inline(deltas))
            .where("start <= high")
            .drop("high")
        )

    def within_radius(
        self, windows: DataFrame, index: DataFrame, n_index_rows: int
    ) -> DataFrame:
        """Pair each window once with each item in its ``family`` within the Hamming ``radius``.

        The radius is divided among the blocks so that a pair exceeding every block's radius also
        exceeds the total. Items are indexed under all values within each block's radius.
        """
        base_radius, remainder = divmod(self.radius, _BLOCKS)
        block_radii = [base_radius - (block > remainder) for block in range(_BLOCKS)]
        probes = [
            block << _BLOCK_BITS | flip_mask
            for block, block_radius in enumerate(block_radii)
            for flip_mask in range(1 << _BLOCK_BITS)
            if flip_mask.bit_count() <= block_radius
        ]

        def extract_block(fingerprint: Column, block: Column) -> Column:
            shifted = call_function(
                "shiftrightunsigned", fingerprint, block * _BLOCK_BITS
            )
            return shifted.bitwiseAND((1 << _BLOCK_BITS) - 1)

        item_fingerprint = col("item_fingerprint")
        block = col("block")
        value = extract_block(item_fingerprint, block).bitwiseXOR(
            col("probe") % (1 << _BLOCK_BITS)
        )
        probe_table = (
            index.withColumn(
                "probe", explode(expr(f"array({', '.join(map(str, probes))})"))
            )
            .withColumn("block", shiftright("probe", _BLOCK_BITS))
            .select(*index.columns, "block", value.alias("value"))
            .transform(broadcast_or_shuffle, 128 * len(probes) * n_index_rows)
        )
        diff_bits = col("fingerprint").bitwiseXOR(item_fingerprint)
        first_matching_block = coalesce(
            *[
                when(bit_count(extract_block(diff_bits, lit(i))) <= block_radius, i)
                for i, block_radius in enumerate(block_radii)
            ]
        )
        return (
            windows.withColumn("block", explode(sequence(lit(0), lit(_BLOCKS - 1))))
            .withColumn("value", extract_block(col("fingerprint"), block))
            .join(probe_table, ["family", "block", "value"])
            .where(
                (bit_count(diff_bits) <= self.radius) & (first_matching_block == block)
            )
            .drop("block", "value", "fingerprint", "item_fingerprint")
        )

    def _verified(
        self, candidate_pairs: DataFrame, deltas: DataFrame, item_shingles: DataFrame
    ) -> DataFrame:
        """Return the ``best`` window per text and item that meets the similarity threshold."""
        shared_deltas = (
            deltas.join(
                candidate_pairs.select(*_SPAN_KEYS, "item").distinct(), list(_SPAN_KEYS)
            )
            .join(item_shingles, ["item", "shingle"], "semi")
            .select(*_SPAN_KEYS, "item", "start", "weight")
        )
        shared_weight = F.sum("weight").over(
            Window.partitionBy(*_SPAN_KEYS, "item").orderBy("start")
        )
        union_weight = col("total") + col("item_total") - col("shared")
        sort_keys = (col("shared") / union_weight).alias("similarity"), (
            -col("start")
        ).alias("early")
        return (
            candidate_pairs.unionByName(shared_deltas, allowMissingColumns=True)
            .withColumn("shared", shared_weight)
            .where(100 * col("shared") >= self.percent * union_weight)
            .groupBy("text_key", "item")
            .agg(F.max(struct(*sort_keys)).alias("best"))
        )


def _words() -> Column:
    return regexp_extract_all(lower(sanitize_text()), lit(_WORD_REGEX), 0)


def _last_window_start(width: Column) -> Column:
    return greatest(size("words") - width, lit(0))


def _fingerprint_windows(deltas: DataFrame) -> DataFrame:
    """Return each window's ``start``, ``total`` weight and SimHash ``fingerprint``."""
    by_start = Window.partitionBy(*_SPAN_KEYS).orderBy("start")
    is_last = ~lead("start").over(by_start).eqNullSafe(col("start"))
    sums = simhash_bit_weights(lambda addend: F.sum(addend).over(by_start))
    summed = deltas.select(*_SPAN_KEYS, "start", is_last.alias("is_last"), *sums).where(
        "is_last"
    )
    return summed.select(*_SPAN_KEYS, "start", "total", simhash("fingerprint"))


def simhash_bit_weights(sum_fn: Callable[[Column], Column]) -> list[Column]:
    """Build the ``total`` and per-bit weight sums from the ``shingle`` and ``weight`` columns."""
    lane_mask = 1 << _LANE_BITS | 1
    addends = [
        expr(f"((shingle >>> {n}) & {lane_mask}L) * weight") for n in range(_LANE_BITS)
    ]
    counters = [
        sum_fn(addend).alias(f"votes_{shift}") for shift, addend in enumerate(addends)
    ]
    return [sum_fn(col("weight")).alias("total"), *counters]


def simhash(name: str) -> Column:
    """Build a SimHash from ``simhash_bit_weights``, setting bits with over half the weight."""

    def append_bits(acc: Column, counters: Column) -> Column:
        low, high = counters.bitwiseAND((1 << _LANE_BITS) - 1), shiftright(
            counters, _LANE_BITS
        )
        low, high = ((2 * lane > col("total")).cast("long") for lane in (low, high))
        return shiftleft(acc, 1).bitwiseOR(low).bitwiseOR(shiftleft(high, _LANE_BITS))

    # Fold over an array, since unrolling 64 terms makes the plan costly to optimise and compile.
    counters_msb_first = array(
        *[f"votes_{shift}" for shift in reversed(range(_LANE_BITS))]
    )
    return aggregate(counters_msb_first, lit(0).cast("long"), append_bits).alias(name)
