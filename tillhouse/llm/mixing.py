"""Mix sources to target weights using only built-in DataFrame functions.

Each source's documents are concatenated in a seeded random order, over several epochs if needed,
until the resulting stream (of length ``tape``) reaches the source's target. The stream is split
into blocks of equal word count, and each document belongs to the block it starts in. This gives
every source an exact block quota. Documents are never split: a stream ends with the best fit.

Quotas are allocated to output shards by recursive binary splitting. Each node samples the blocks
for its left child from a multivariate hypergeometric distribution, which is equivalent to shuffling
all blocks. Each shard then takes its own range of a permutation of every source's blocks and
shuffles them locally. There is no global sort, and all randomness comes from seeded hashes, so
reruns and task retries are deterministic.

Each node holds one quota per stratum, and the number of strata is bounded. If there are more
sources than strata, adjacent sources share a stratum, and permuting its blocks yields the same
distribution.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    asc_nulls_last,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    sort_array,
    spark_partition_id,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from tillhouse.llm.steps import broadcast_or_shuffle, settle
from tillhouse.llm.tasks import cast_to_long, sanitize_text
from tillhouse.operators.lookups import Lookup, enrich
from tillhouse.operators.running import add_running_totals

_WORD_REGEX = r"[^\x20\x09-\x0D]+"
_BAND_BITS = 12
_SWAP_ROUNDS = 48
# A hypergeometric sample falls further than this from its mean with probability below 1e-14.
_MAX_STD_DEVIATIONS = 8


def weights_by_name(weights: Mapping[str | None, float]) -> Column:
    """Build an expression that maps source names to weights, defaulting to 0."""
    weight = lit(0.0)
    for name, value in weights.items():
        weight = when(col("source").eqNullSafe(name), float(value)).otherwise(weight)
    return weight


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign ``weights`` round-robin to sources in code point order, nulls last."""
    index = (col("number") % len(weights)).cast("int")
    return get(lit([float(weight) for weight in weights]), index)


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a weighted mix of sources.

    ``documents`` has ``doc_id``, ``source`` and ``size`` in words, and ``sources`` has ``source``,
    ``source_size`` and ``target``. ``draws`` has one row per sampled occurrence of a document, with
    its ``epoch``, ``size``, and output ``shard`` and ``position``.
    """

    documents: DataFrame
    sources: DataFrame
    draws: DataFrame

    def report(self) -> DataFrame:
        """Return each document's sampled word count (``taken``), source size and source target."""
        sampled_words = self.draws.groupBy("doc_id", "row_key").agg(
            F.sum("size").alias("taken")
        )
        return enrich(
            self.documents,
            Lookup(sampled_words, ("doc_id", "row_key"), "left", match_nulls=True),
            Lookup(self.sources, ("source",), match_nulls=True),
        ).selectExpr(
            "doc_id",
            "size",
            "source_size",
            "target",
            "coalesce(taken, 0) AS taken",
            "source",
        )

    def rows(self, docs: DataFrame) -> DataFrame:
        """Return one full row of ``docs`` per draw, partitioned by shard and sorted within it."""
        draws = self.draws.select("doc_id", "row_key", "shard", "position")
        draws = broadcast_or_shuffle(draws, 160 * draws.count())
        row_struct = struct(*[docs[f"`{name}`"] for name in docs.columns]).alias("row")
        keyed = docs.select(row_struct, cast_to_long().alias("id"), _row_key())
        join_condition = keyed.id.eqNullSafe(draws.doc_id) & (
            keyed.row_key == draws.row_key
        )
        is_first = (
            row_number().over(Window.partitionBy("shard", "position").orderBy("id"))
            == 1
        )
        return (
            keyed.join(draws, join_condition)
            .select("row", "id", "shard", "position")
            .repartition("shard")
            .withColumn("first_copy", is_first)
            .where("first_copy")
            .select("row.*")
        )


def plan_mix(
    docs: DataFrame,
    weight: Column,
    *,
    share: float = 1.0,
    most_epochs: int = 3,
    block_words: int = 2048,
    shard_blocks: int = 2048,
    strata: int = 256,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``share`` times the word count of ``docs``, split among sources by ``weight``.

    ``weight`` is an expression over ``source``, ``source_size`` and ``number``, the source's
    zero-based index in code point order. No source or document is sampled more than ``most_epochs``
    times; any excess is redistributed to the other sources by weight. A source deviates from its
    target by at most half of one of its documents, and usually by a few words. Words are delimited
    by ASCII whitespace.

    Null is treated as its own source and sorts last. Null or blank text has size 0 and is never
    sampled, nor is a source without a positive weight. Text is never truncated. Rows are
    deduplicated on id, source and text; rows that differ are separate documents even if their ids
    are equal or null. Ties are broken by the seed. Other columns are ignored, regardless of their
    names. Empty input produces an empty mix.
    """
    size = regexp_count(sanitize_text(), lit(_WORD_REGEX)).cast("long").alias("size")
    documents = settle(
        docs.select(
            cast_to_long(), _row_key(), col("source").cast("string"), size
        ).distinct()
    )
    source_sizes = settle(_index_sources(documents))
    sources = settle(
        _allocate_targets(source_sizes, weight, share, most_epochs)
        .withColumn("tape", F.round("target").cast("long"))
        .withColumn("quota", F.ceil(col("tape") / block_words))
        .transform(_assign_strata, strata, source_sizes.count())
    )
    quotas = sources.groupBy("stratum").agg(F.sum("quota").alias("quota"))
    n_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    shards = allocate_shard_quotas(
        quotas, n_blocks, max(1, ceil(n_blocks / shard_blocks)), seed
    )
    sharded_docs = (
        _assign_epoch_offsets(documents, sources, seed)
        .withColumn("block", col("first_block") + _div(col("start"), lit(block_words)))
        .join(
            broadcast_or_shuffle(
                _assign_blocks_to_shards(shards, seed), 128 * n_blocks
            ),
            ["stratum", "block"],
        )
    )
    shard_window = Window.partitionBy("shard").orderBy(
        xxhash64(lit(seed), "stratum", "block"), "stratum", "block", "start"
    )
    draws = sharded_docs.select(
        *("doc_id", "row_key", "source", "size", "epoch", "block", "shard"),
        (row_number().over(shard_window) - 1).alias("position"),
    )
    return MixPlan(
        documents, sources.select("source", "source_size", "target"), settle(draws)
    )


def _row_key() -> Column:
    source = col("source").cast("string")
    return xxhash64(cast_to_long(), source.isNull(), source, sanitize_text()).alias(
        "row_key"
    )


def _index_sources(documents: DataFrame) -> DataFrame:
    """Return each source's ``source_size`` and ``number``, indexed in parallel by range."""
    sort_order = asc_nulls_last("source")
    partitioned = settle(
        documents.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .repartitionByRange(sort_order)
        .withColumns({"range": spark_partition_id(), "sources": lit(1)})
    )
    indexed = add_running_totals(
        partitioned, ["sources"], band=col("range"), order=[sort_order]
    )
    return indexed.select(
        "source", "source_size", col("sources_before").alias("number")
    )


def _allocate_targets(
    source_sizes: DataFrame, weight: Column, share: float, most_epochs: int
) -> DataFrame:
    """Add each source's ``target``: its weight times a common scale factor, capped at its limit.

    Uses water-filling: excess from capped sources raises the scale until no more reach their cap.
    """
    weighted = source_sizes.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    ).withColumn(
        "limit", when(col("weight") > 0, col("source_size") * most_epochs).otherwise(0)
    )
    scale, next_scale = -1.0, 0.0
    while next_scale > scale:
        scale = next_scale
        is_capped = col("weight") * scale >= col("limit")
        remaining = F.sum("source_size") * share - F.sum(
            when(is_capped, col("limit")).otherwise(0)
        )
        next_scale = (
            weighted.agg(remaining / F.sum(when(~is_capped, col("weight")))).first()[0]
            or 0.0
        )
    target = least(col("weight") * scale, "limit").alias("target")
    return weighted.select(*source_sizes.columns, target)


def _assign_strata(sources: DataFrame, strata: int, n_sources: int) -> DataFrame:
    """Add each source's ``stratum`` and its block offset within it, ``first_block``."""
    cumulative_quota = F.sum("quota").over(
        Window.partitionBy("stratum").orderBy("number")
    )
    stratum = _div(col("number") * min(strata, n_sources), lit(max(n_sources, 1))).cast(
        "int"
    )
    stratified = sources.withColumn("stratum", stratum)
    return stratified.withColumn("first_block", cumulative_quota - col("quota"))


def _assign_epoch_offsets(
    documents: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Return the ``epoch`` and ``start`` offset of each document occurrence in a source stream."""
    shuffle_key = xxhash64(lit(seed), "row_key")
    with_offsets = add_running_totals(
        documents.where("size > 0"),
        ["size"],
        band=shiftright(shuffle_key, 64 - _BAND_BITS),
        order=[shuffle_key, "doc_id", "size"],
        within=["source"],
    )
    stream_size, offset, size, epoch_size = map(
        col, ("tape", "size_before", "size", "source_size")
    )
    with_repeats = (
        enrich(settle(with_offsets), Lookup(sources, ("source",), match_nulls=True))
        .withColumn("times", _div(stream_size - offset - size + epoch_size, epoch_size))
        .withColumn("room", stream_size - col("times") * epoch_size - offset)
    )
    output_cols = (
        "doc_id",
        "row_key",
        "source",
        "size",
        "stratum",
        "first_block",
        "epoch",
        "start",
    )
    occurrences = (
        with_repeats.where("times > 0")
        .withColumn("epoch", explode(sequence(lit(0), col("times") - 1)))
        .withColumn("start", col("epoch") * epoch_size + offset)
    )
    # At most one document per source straddles the end of the stream; omitting it leaves a gap.
    gaps = with_repeats.where("room > 0").selectExpr("source", "room AS gap")
    fit_error = F.abs(size - col("gap"))
    gap_fillers = (
        enrich(with_repeats, Lookup(settle(gaps), ("source",), match_nulls=True))
        .withColumns({"epoch": col("times"), "start": stream_size - col("gap")})
        .where(
            (col("times") == _div(stream_size, epoch_size)) & (fit_error < col("gap"))
        )
        .groupBy(col("source").alias("of"))
        .agg(F.min(struct(fit_error, offset, *output_cols)).alias("best"))
        .select("best.*")
    )
    return occurrences.select(*output_cols).union(gap_fillers.select(*output_cols))


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def sample_hypergeometric(
    population: Column,
    successes: Column,
    draws: Column,
    key: Column,
    finish: Callable[[Column], Column] = lambda sample: sample,
) -> Column:
    """Sample the number of successes in ``draws`` draws without replacement, seeded by ``key``.

    Uses single-pass weighted reservoir sampling over the possible outcomes. Each probability is
    derived from the previous one, and an outcome replaces the current choice in proportion to its
    share of the cumulative probability.
    """
    mean = draws * (successes / greatest(population, lit(1)))
    margin = _MAX_STD_DEVIATIONS * (
        sqrt(least(mean, successes - mean, draws - mean) + 1) + 1
    )
    lower = greatest(lit(0), draws + successes - population, floor(mean - margin))
    upper = least(draws, successes, F.ceil(mean + margin))

    def update_reservoir(acc: Column, k: Column) -> Column:
        uniform = shiftrightunsigned(xxhash64(key, k), 11) / float(1 << 53)
        total = acc["total"] + acc["odds"]
        pmf_ratio = (successes - k) / (k + 1) * (draws - k)
        pmf_ratio /= population - successes - draws + k + 1
        # Normalize odds and total by the running total to prevent overflow.
        return struct(
            (acc["odds"] * pmf_ratio / total).alias("odds"),
            lit(1.0).alias("total"),
            when(uniform * total < acc["odds"], k)
            .otherwise(acc["choice"])
            .alias("choice"),
        )

    initial = struct(
        lit(1.0).alias("odds"), lit(0.0).alias("total"), lower.alias("choice")
    )
    return aggregate(
        sequence(lower, upper),
        initial,
        update_reservoir,
        lambda acc: finish(acc["choice"]),
    )


def allocate_shard_quotas(
    strata: DataFrame, n_blocks: int, shards: int, seed: int
) -> DataFrame:
    """Distribute each stratum's ``quota``, ``n_blocks`` in total, across evenly sized shards.

    For each ``shard``, ``quotas`` holds its block count per stratum, and ``firsts`` holds the
    cumulative block count per stratum over all preceding shards.
    """
    first_shard = col("shard")
    n_shards = col("shards")
    n_left = _div(n_shards, lit(2))

    def get_block_offset(shard: Column) -> Column:
        return shard * (n_blocks // shards) + least(shard, lit(n_blocks % shards))

    def sample_stratum(acc: Column, quota: Column) -> Column:
        def update_state(sampled: Column) -> Column:
            return struct(
                (acc["blocks"] - quota).alias("blocks"),
                (acc["wanted"] - sampled).alias("wanted"),
                concat(acc["drawn"], array(sampled)).alias("drawn"),
            )

        key = xxhash64(lit(seed), first_shard, n_shards, F.size(acc["drawn"]))
        return sample_hypergeometric(
            acc["blocks"], quota, acc["wanted"], key, update_state
        )

    initial = struct(
        (
            get_block_offset(first_shard + n_shards) - get_block_offset(first_shard)
        ).alias("blocks"),
        (get_block_offset(first_shard + n_left) - get_block_offset(first_shard)).alias(
            "wanted"
        ),
        array().cast("array<long>").alias("drawn"),
    )
    left_quotas = aggregate("quotas", initial, sample_stratum)["drawn"]

    def build_node(
        shard: Column, size: Column, quotas: Column, offsets: Column
    ) -> Column:
        fields = {"shard": shard, "shards": size, "quotas": quotas, "firsts": offsets}
        return struct(*[value.alias(name) for name, value in fields.items()])

    children = array(
        build_node(first_shard, n_left, col("left"), col("firsts")),
        build_node(
            first_shard + n_left,
            n_shards - n_left,
            zip_with("quotas", "left", lambda quota, left_quota: quota - left_quota),
            zip_with("firsts", "left", lambda offset, left_quota: offset + left_quota),
        ),
    )
    quotas = sort_array(collect_list(struct("stratum", "quota")))["quota"]
    nodes = strata.agg(quotas.alias("totals")).select(
        lit(0).cast("long").alias("shard"),
        lit(shards).cast("long").alias("shards"),
        col("totals").alias("quotas"),
        transform("totals", lambda quota: quota * 0).alias("firsts"),
        "totals",
    )
    for level in range((shards - 1).bit_length()):
        nodes = (
            nodes.withColumn("left", left_quotas)
            .select(inline(children), "totals")
            .where(n_shards > 0)
        )
        if level % 6 == 5:
            nodes = nodes.repartition(
                nodes.sparkSession.sparkContext.defaultParallelism, "shard"
            )
    return nodes.drop("shards")


def permute_index(index: Column, size: Column, key: Column) -> Column:
    """Permute ``index`` in ``[0, size)`` by keyed swap-or-not (Hoang, Morris and Rogaway, 2012)."""

    def swap_or_not(current: Column, round_: Column) -> Column:
        partner = pmod(pmod(xxhash64(key, round_), size) - current, size)
        return when(
            xxhash64(key, round_, greatest(current, partner)) < 0, partner
        ).otherwise(current)

    return aggregate(sequence(lit(1), lit(_SWAP_ROUNDS)), index, swap_or_not)


def _assign_blocks_to_shards(shards: DataFrame, seed: int) -> DataFrame:
    """Return the ``shard`` assigned to each ``block`` of each ``stratum``."""
    per_stratum = posexplode(arrays_zip("firsts", "quotas", "totals")).alias(
        "stratum", "its"
    )
    offset, quota, total = (col("its")[name] for name in ("firsts", "quotas", "totals"))
    block = permute_index(col("place"), total, xxhash64(lit(seed), "stratum"))
    return (
        shards.repartition(shards.sparkSession.sparkContext.defaultParallelism, "shard")
        .select("shard", per_stratum)
        .where(quota > 0)
        .withColumn("place", explode(sequence(offset, offset + quota - 1)))
        .select("shard", "stratum", block.alias("block"))
    )
