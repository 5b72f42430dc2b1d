"""Graph algorithms using joins and aggregations, never collecting a node's neighbours in one task.

Both algorithms repeatedly merge nodes and contract the graph, so each pass processes less data than
the previous one. The merge history is then resolved to label the original nodes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    lit,
    row_number,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.operators.lookups import Lookup, enrich, global_aggregate
from tillhouse.operators.pairs import generate_blocked_pairs
from tillhouse.sources.scratch import RollingCheckpoint, materialize

_ENDPOINT_COLUMNS = ("source", "target")
_NODES_PER_BLOCK = 64


def to_bidirectional_edges(pairs: DataFrame, a: str, b: str, weight: str) -> DataFrame:
    """Expand each pair into a (``source``, ``target``, ``weight``) edge in each direction."""
    directions = [
        struct(col(source).alias("source"), col(target).alias("target"))
        for source, target in ((a, b), (b, a))
    ]
    return pairs.select(inline(array(*directions)), col(weight).alias("weight"))


def _join_endpoints(
    edges: DataFrame, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join the second column of ``nodes`` onto each edge as ``of_source`` and ``of_target``."""
    return enrich(
        edges,
        *[
            Lookup(nodes.toDF(end, f"of_{end}"), (end,), how)
            for end in _ENDPOINT_COLUMNS
        ],
    )


def _resolve_merges(merges: Sequence[DataFrame], name: str) -> DataFrame:
    """Compose the per-pass ``node`` to ``into`` mappings into each original node's final label."""
    resolved = merges[-1]
    for mapping in reversed(merges[:-1]):
        joined = enrich(
            mapping, Lookup(resolved.toDF("into", "final"), ("into",), "left")
        )
        resolved = joined.select("node", coalesce("final", "into").alias("into"))
    return resolved.withColumnRenamed("into", name)


def _select_min_neighbours(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each ``node`` ``into`` the minimum of itself and its neighbours, by hash if seeded."""
    if seed is None:
        min_endpoint = least(*_ENDPOINT_COLUMNS)
        min_neighbour = F.min("offer")
    else:
        sort_keys = [
            struct(xxhash64(lit(seed), end), col(end).alias("id"))
            for end in _ENDPOINT_COLUMNS
        ]
        min_endpoint = least(*sort_keys)
        min_neighbour = F.min("offer")["id"]
    candidates = edges.select(
        explode(array(*_ENDPOINT_COLUMNS)).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(min_neighbour.alias("into"))


def connected_components(edges: DataFrame, ordered_passes: int = 0) -> DataFrame:
    """Return each ``node`` and its ``component``, given undirected ``source``-``target`` edges.

    A component is labelled with one of its node IDs. Uses randomised contraction (Bögeholz,
    Brand and Todor, 2020): each node merges into whichever of itself and its neighbours has the
    smallest hash. Every pass removes a constant fraction of the nodes, so even a chain of n nodes
    takes only about log n passes.

    The first ``ordered_passes`` passes use the smallest node ID instead. When most edges lead to
    the smallest node in their component, one such pass replaces log n randomised passes.
    """
    merges: list[DataFrame] = []
    checkpoint = RollingCheckpoint()
    edges = checkpoint.keep(edges.select(*_ENDPOINT_COLUMNS))
    while not merges or not edges.isEmpty():
        seed = None if len(merges) < ordered_passes else len(merges)
        mapping = materialize(_select_min_neighbours(edges, seed))
        merges.append(mapping)
        endpoints = ("of_source", "of_target")
        edges = checkpoint.keep(
            _join_endpoints(edges, mapping)
            .where(col("of_source") != col("of_target"))
            .select(
                least(*endpoints).alias("source"), greatest(*endpoints).alias("target")
            )
            .distinct()
        )
    return _resolve_merges(merges, "component")


def communities(
    links: DataFrame, cliques: DataFrame | None = None, lots: DataFrame | None = None
) -> DataFrame:
    """Return each ``node`` and its ``community``, given edges with a ``weight`` in both directions.

    Uses greedy modularity maximisation (Clauset, Newman and Moore, 2004) with many merges per
    pass. Each node selects the neighbour with the highest modularity gain: the edge weight minus
    the weight expected from their strengths. This keeps hubs from absorbing the whole graph. Mutual
    best neighbours merge, along with any nodes that selected either. Stops when no merge improves
    modularity.

    ``cliques`` has one row of ``clique``, ``clique_size`` and ``node`` per member of a fully
    connected group with edge weight 1, and is equivalent to listing those edges explicitly.
    ``lots`` maps each ``node`` to a tiebreaker, ``lot``, which defaults to the node's hash. All
    three tables are read several times.
    """
    merges: list[DataFrame] = []
    node_checkpoint, neighbour_checkpoint, edge_checkpoint, clique_checkpoint = (
        RollingCheckpoint() for _ in range(4)
    )
    if cliques is not None:
        cliques = (
            None if cliques.isEmpty() else cliques.selectExpr("*", "1L AS members")
        )
    # Keep one direction per edge to halve the data shuffled and stored in each pass.
    edges = links.where("source <= target").select(*_ENDPOINT_COLUMNS, "weight")
    while True:
        nodes = node_checkpoint.keep(_compute_node_strengths(edges, cliques, lots))
        best_neighbours = neighbour_checkpoint.keep(
            _select_best_neighbours(edges, cliques, nodes)
        )
        merges.append(materialize(_merge_around_mutual_pairs(best_neighbours)))
        if best_neighbours.dropna().isEmpty():
            return _resolve_merges(merges, "community")
        edges = edge_checkpoint.keep(_contract_edges(edges, merges[-1]))
        if cliques is not None:
            cliques = clique_checkpoint.keep(
                enrich(cliques, Lookup(merges[-1], ("node",)))
                .groupBy("clique", "clique_size", col("into").alias("node"))
                .agg(F.sum("members").alias("members"))
            )


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    """Sum edge weights between merged nodes, counting new self-loops once per direction."""
    endpoints = ("of_source", "of_target")
    n_directions = expr("if(of_source = of_target AND source != target, 2, 1)")
    return (
        _join_endpoints(edges, mapping)
        .select(least(*endpoints), greatest(*endpoints), col("weight") * n_directions)
        .toDF(*_ENDPOINT_COLUMNS, "weight")
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
    )


def _to_directed_edges(edges: DataFrame) -> DataFrame:
    non_loop_edges = to_bidirectional_edges(
        edges.where("source != target"), *_ENDPOINT_COLUMNS, "weight"
    )
    return non_loop_edges.unionByName(edges.where("source = target"))


def _compute_node_strengths(
    edges: DataFrame, cliques: DataFrame | None, lots: DataFrame | None
) -> DataFrame:
    """Return each ``node`` with its ``strength`` (weighted degree) and ``lot`` (tiebreaker)."""
    weights = _to_directed_edges(edges).select(col("source").alias("node"), "weight")
    if cliques is not None:
        weights = weights.union(
            cliques.selectExpr("node", "members * (clique_size - 1)")
        )
    nodes = weights.groupBy("node").agg(
        F.sum("weight").cast("double").alias("strength")
    )
    if lots is None:
        return nodes.withColumn("lot", xxhash64("node"))
    return nodes.join(lots.select("node", "lot"), "node")


def _neighbour_tiebreaker(node: str, strength: str, priority: str) -> Column:
    """Build a globally consistent tiebreaker, so that both endpoints select the best edge."""
    return struct(
        (-col(strength)).alias("lightness"),
        col(priority).alias("lot"),
        col(node).alias("node"),
    )


def _select_best_neighbours(
    edges: DataFrame, cliques: DataFrame | None, nodes: DataFrame
) -> DataFrame:
    """Select the best merge ``target`` for each ``source``, or null if none improves modularity."""
    directions = [_ENDPOINT_COLUMNS, _ENDPOINT_COLUMNS[::-1]]
    if cliques is not None:
        edges, directions = _find_candidate_edges(
            _to_directed_edges(edges), cliques, nodes
        ), [_ENDPOINT_COLUMNS]
    strength_product = col("of_source.strength") * col("of_target.strength")
    gain = col("weight") - strength_product / global_aggregate(nodes, F.sum("strength"))

    def build_candidate(source: str, target: str) -> Column:
        tiebreaker = _neighbour_tiebreaker(
            target, f"of_{target}.strength", f"of_{target}.lot"
        ).alias("partner")
        return struct(
            col(source).alias("source"), struct("gain", tiebreaker).alias("offer")
        )

    node_attributes = nodes.select("node", struct("strength", "lot"))
    return (
        _join_endpoints(edges.where("source != target"), node_attributes)
        .withColumn("gain", gain)
        .where(col("gain") > 0)
        .select(
            inline(array(*[build_candidate(*direction) for direction in directions]))
        )
        .unionByName(
            nodes.select(col("node").alias("source")), allowMissingColumns=True
        )
        .groupBy("source")
        .agg(F.max("offer")["partner"]["node"].alias("target"))
    )


def _find_candidate_edges(
    links: DataFrame, cliques: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return every edge that could be a node's best, with its total weight including cliques.

    A clique adds the product of two nodes' ``members`` counts to their edge weight. Pair generation
    excludes each node's largest clique, but still finds all pairs that share two or more cliques.
    Among neighbours that share only one clique and have the same member count in it, only the one
    with the lowest strength can be the best.
    """
    largest = F.max(struct("clique_size", "clique", "members")).alias("aside")
    largest_cliques = materialize(cliques.groupBy("node").agg(largest))
    other_cliques = enrich(cliques, Lookup(largest_cliques, ("node",))).where(
        "clique != aside.clique"
    )
    other_cliques = materialize(
        other_cliques.select("clique", struct("node", "members").alias("end"))
    )
    block_counts = other_cliques.groupBy("clique").agg(
        ceil(count("*") / _NODES_PER_BLOCK).alias("blocks")
    )
    with_block_counts = enrich(other_cliques, Lookup(block_counts, ("clique",)))
    pairs = generate_blocked_pairs(
        with_block_counts, ["clique"], "end", col("blocks")
    ).withColumn("weight", col("a.members") * col("b.members"))

    # Keep two nodes per (clique, members), since the lowest-strength node also needs a candidate.
    tiebreaker = _neighbour_tiebreaker("node", "strength", "lot")
    window = Window.partitionBy("clique", "members").orderBy(tiebreaker.desc())
    lowest_strength_nodes = (
        enrich(cliques, Lookup(nodes, ("node",)))
        .withColumn("place", row_number().over(window))
        .where("place <= 2")
        .groupBy("clique")
        .agg(collect_list("node").alias("weakest"))
    )
    clique_candidates = enrich(cliques, Lookup(lowest_strength_nodes, ("clique",)))
    candidates = materialize(
        links.select(*_ENDPOINT_COLUMNS, "weight")
        .union(to_bidirectional_edges(pairs, "a.node", "b.node", "weight"))
        .union(clique_candidates.select("node", explode("weakest"), lit(0)))
        .groupBy(*_ENDPOINT_COLUMNS)
        .agg(F.sum("weight").alias("weight"))
    )

    # Add back the weight from each endpoint's excluded largest clique, for candidate pairs only.
    candidates = _join_endpoints(candidates, largest_cliques, "left").withColumns(
        {f"{end}_clique": col(f"of_{end}.clique") for end in _ENDPOINT_COLUMNS}
    )
    members = cliques.select("clique", "node", "members")
    member_lookups = [
        Lookup(members.toDF(*key, f"in_{end}_clique"), key, "left")
        for end, other_end in (_ENDPOINT_COLUMNS, _ENDPOINT_COLUMNS[::-1])
        for key in [(f"{end}_clique", other_end)]
    ]
    extra_weights = [
        col(f"of_{end}.members") * col(f"in_{end}_clique") for end in _ENDPOINT_COLUMNS
    ]
    extra_weights[1] = when(
        ~col("source_clique").eqNullSafe(col("target_clique")), extra_weights[1]
    )
    weight = col("weight") + zeroifnull(extra_weights[0]) + zeroifnull(extra_weights[1])
    return enrich(candidates, *member_lookups).select(
        *_ENDPOINT_COLUMNS, weight.alias("weight")
    )


def _merge_around_mutual_pairs(best_neighbours: DataFrame) -> DataFrame:
    mutual_pairs = best_neighbours.join(
        best_neighbours.toDF("target", "source"), list(_ENDPOINT_COLUMNS), "semi"
    )
    representatives = Lookup(
        mutual_pairs.select("target", least(*_ENDPOINT_COLUMNS).alias("core")),
        ("target",),
        "left",
    )
    return enrich(best_neighbours, representatives).select(
        col("source").alias("node"), coalesce("core", "source").alias("into")
    )
