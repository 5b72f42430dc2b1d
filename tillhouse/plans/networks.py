"""Graph analytics: product co-purchase networks and customer identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from tillhouse.functions.text import trim_and_lower
from tillhouse.operators.graphs import (
    to_bidirectional_edges,
    communities,
    connected_components,
)
from tillhouse.operators.lookups import HotKeys, Lookup, enrich, group_totals_lookup
from tillhouse.operators.shaping import add_row_ids
from tillhouse.plans.baskets import ORDINARY_BASKET, Baskets, generate_basket_pairs
from tillhouse.sources.scratch import RollingCheckpoint, materialize

_ENDPOINT_COLUMNS = ("source", "target")
_STEPS_PER_TABLE = 5


def resolve_customer_identities(customers: DataFrame) -> DataFrame:
    """Map each customer key to the smallest key and the size of its identity cluster.

    Keys match on an email containing "@", or on full name and postal code, ignoring case and
    padding. Each key is linked only to the smallest key per match value, avoiding all-pairs edges.
    """
    email = trim_and_lower("customer_email")
    address = [
        trim_and_lower(f"customer_{part}")
        for part in ("first_name", "last_name", "postal_code")
    ]
    is_complete = (address[0] != "") & (address[1] != "") & (address[2] != "")
    match_keys = array(
        when(email.contains("@"), array(email)), when(is_complete, array(*address))
    )
    identifiers = customers.select(
        col("customer_key").alias("source"),
        explode(array_compact(match_keys)).alias("detail"),
    )
    edges = enrich(
        identifiers,
        group_totals_lookup(identifiers, ["detail"], target=F.min("source")),
    )
    components = materialize(
        connected_components(edges.where(col("source") != col("target")))
    )
    identities = enrich(
        components,
        group_totals_lookup(
            components, ["component"], person_key=F.min("node"), person_keys=count("*")
        ),
    ).withColumnRenamed("node", "customer_key")
    return customers.join(identities, "customer_key", "left").select(
        "customer_key",
        coalesce("person_key", "customer_key").alias("person_key"),
        coalesce("person_keys", lit(1)).alias("person_keys"),
    )


def _build_pairs_and_hubs(baskets: Baskets) -> tuple[DataFrame, DataFrame]:
    """Return product pair counts for ordinary baskets and hub memberships for oversized ones."""
    is_hub = col("basket_size") > ORDINARY_BASKET
    pairs = (
        generate_basket_pairs(baskets.items.where(~is_hub)).groupBy("a", "b").count()
    )
    # Hubs get negative IDs so they can be used as nodes without colliding with product IDs.
    hub_id = (-1 - col("basket")).alias("hub")
    return pairs, baskets.items.where(is_hub).select("product", hub_id, "basket_size")


def product_pagerank(
    sales: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute product PageRank, weighting each edge by the number of shared baskets.

    Ordinary baskets are expanded into pairwise edges. An oversized basket becomes a hub node:
    each product sends its contribution to the hub and receives the sum minus its own. This gives
    the same scores in time linear, rather than quadratic, in the basket size.
    """
    baskets = Baskets.of(sales)
    pairs, memberships = _build_pairs_and_hubs(baskets)
    links = materialize(to_bidirectional_edges(pairs, "a", "b", "count"))
    members = memberships.select(
        col("product").alias("source"), col("hub").alias("target")
    )
    has_hubs = not members.isEmpty()
    nodes = materialize(
        baskets.items.groupBy(col("product").alias("source")).agg(
            F.sum(col("basket_size") - 1).alias("strength")
        )
    )
    num_nodes = max(nodes.count(), 1)

    hub_in_edges = members.withColumn("weight", lit(1))
    self_loops = members.groupBy("source").agg(
        col("source").alias("target"), -count("*")
    )
    weights = links.union(hub_in_edges).union(self_loops) if has_hubs else links
    share = (col("weight") / col("strength")).alias("share")
    hops = [
        materialize(
            enrich(weights, Lookup(nodes, ("source",))).select(
                *_ENDPOINT_COLUMNS, share
            )
        )
    ]
    if has_hubs:
        hub_out_edges = members.select("target", "source").union(
            nodes.select("source", "source")
        )
        hops.append(
            materialize(
                hub_out_edges.toDF(*_ENDPOINT_COLUMNS).withColumn("share", lit(1.0))
            )
        )

    hot_keys_by_hop = [HotKeys(hop) for hop in hops]
    scores = nodes.select("source", lit(1 / num_nodes).alias("score"))
    checkpoint = RollingCheckpoint()
    for iteration in range(1, iterations + 1):
        for hop, hot_keys in zip(hops, hot_keys_by_hop):
            scores = (
                enrich(hop, Lookup(scores, ("source",)), hot_keys=hot_keys)
                .groupBy(col("target").alias("source"))
                .agg(F.sum(col("score") * col("share")).alias("score"))
            )
        scores = scores.withColumn(
            "score", (1 - damping) / num_nodes + damping * col("score")
        )
        if iteration % _STEPS_PER_TABLE == 0:
            scores = checkpoint.keep(scores)

    if has_hubs:
        neighbours = _count_neighbours_with_hubs(
            links, memberships.toDF("source", "hub", "basket_size")
        )
    else:
        neighbours = links.groupBy("source").agg(count("*").alias("neighbours"))
    product_keys = baskets.products.withColumnRenamed("product", "source")
    ranked = neighbours.join(scores, "source").join(product_keys, "source")
    return ranked.select("product_key", "neighbours", "score")


def _count_neighbours_with_hubs(links: DataFrame, members: DataFrame) -> DataFrame:
    """Count each product's distinct neighbours, expanding each distinct set of hubs only once."""
    # Two sums of hashes identify a product's set of hubs without collecting it.
    hash_sums = [
        F.sum(xxhash64(lit(seed), "hub").cast("decimal(19,0)")) for seed in (1, 2)
    ]
    hub_sets = materialize(
        members.groupBy("source").agg(struct(*hash_sums).alias("hubs"))
    )
    # Group products with the same set of hubs; "circle" is the group's smallest product ID.
    group_id_lookup = group_totals_lookup(hub_sets, ["hubs"], circle=F.min("source"))
    hub_groups = materialize(enrich(hub_sets, group_id_lookup).drop("hubs"))
    # Salt the join so that no single task has to expand an entire hub.
    num_buckets = ceil(col("basket_size") / ORDINARY_BASKET)
    salt = pmod(xxhash64("source"), num_buckets).alias("block")
    reachable = materialize(
        members.join(hub_groups.where("source = circle"), "source")
        .select(
            "circle", "hub", explode(sequence(lit(0), num_buckets - 1)).alias("block")
        )
        .hint("merge")
        .join(
            members.select(col("source").alias("target"), "hub", salt), ["hub", "block"]
        )
        .select("circle", "target")
        .distinct()
    )
    via_hubs = enrich(
        hub_groups,
        group_totals_lookup(reachable, ["circle"], neighbours=count("*") - 1),
    )
    direct_only = (
        enrich(links, Lookup(hub_groups, ("source",), "left"))
        .withColumn("circle", coalesce("circle", "source"))
        .join(reachable, ["circle", "target"], "anti")
        .select("source", lit(1).alias("neighbours"))
    )
    return (
        direct_only.unionByName(via_hubs.drop("circle"))
        .groupBy("source")
        .agg(F.sum("neighbours").alias("neighbours"))
    )


def build_copurchase_graph(baskets: Baskets) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Build the co-purchase graph: product nodes, edges weighted by shared baskets, and cliques.

    Each product gets a numeric ``node`` ID that preserves key order but is much more compact.
    Ordinary baskets are expanded into bidirectional edges; oversized ones are kept as cliques.
    """
    products = add_row_ids(
        baskets.products.drop("support").orderBy("product_key"), "node"
    )
    nodes = products.select("product", "node")
    pairs, memberships = _build_pairs_and_hubs(baskets)
    lookups = [
        Lookup(nodes.toDF(endpoint, f"node_{endpoint}"), (endpoint,))
        for endpoint in "ab"
    ]
    links = to_bidirectional_edges(
        enrich(materialize(pairs), *lookups), "node_a", "node_b", "count"
    )
    members = enrich(memberships, Lookup(nodes, ("product",)))
    cliques = members.selectExpr("hub AS clique", "basket_size AS clique_size", "node")
    return products.drop("product"), materialize(links), materialize(cliques)


def product_communities(sales: DataFrame) -> DataFrame:
    """Detect communities of co-purchased products, labelled by their smallest ``product_key``.

    Every co-purchase has equal weight, regardless of basket size. An isolated product forms its
    own community. ``cohesion`` is the share of a product's edge weight within its community, or
    null if it has no edges.
    """
    products, links, cliques = build_copurchase_graph(Baskets.of(sales))
    # Break ties by key hash, since node IDs depend on how the rows were partitioned.
    tiebreakers = materialize(
        products.select("node", xxhash64("product_key").alias("lot"))
    )
    assignments = materialize(communities(links, cliques, tiebreakers))
    edge_weights = enrich(
        links,
        Lookup(assignments.toDF("source", "community"), ("source",)),
        Lookup(assignments.toDF("target", "other"), ("target",)),
    ).selectExpr(
        "source AS node", "if(community = other, weight, 0) AS inside", "weight"
    )
    clique_nodes = enrich(cliques, Lookup(assignments, ("node",)))
    peer_counts = group_totals_lookup(
        clique_nodes, ["clique", "community"], mates=count("*") - 1
    )
    cohesion = (
        edge_weights.union(
            enrich(clique_nodes, peer_counts).selectExpr(
                "node", "mates", "clique_size - 1"
            )
        )
        .groupBy("node")
        .agg((F.sum("inside") / F.sum("weight")).alias("cohesion"))
    )
    labelled = materialize(products.join(assignments, "node", "left"))
    stats = labelled.groupBy("community").agg(
        F.min("product_key").alias("first"), count("*").alias("size")
    )
    members = enrich(labelled, Lookup(stats, ("community",), "left")).join(
        cohesion, "node", "left"
    )
    return members.select(
        "product_key",
        coalesce("first", "product_key").alias("community_key"),
        coalesce("size", lit(1)).alias("community_size"),
        "cohesion",
    )
