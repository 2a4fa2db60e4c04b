"""PageRank and community detection on an undirected, weighted graph.

``edges`` has three columns: the two distinct endpoints of each edge, listed once, and its positive
weight. Sums over a node's neighbours are partially aggregated before the shuffle, so high-degree
nodes do not cause skew.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    monotonically_increasing_id,
    sqrt,
    struct,
    when,
)

from firstrung.operators.joins import lookup_join
from firstrung.operators.lineage import checkpoint, passing_stages, stage

DAMPING = 0.85

# Iterations that run as one Spark query before the lineage is truncated.
STEPS_PER_CHECKPOINT = 4


def _directed_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, as ``node``, ``neighbour`` and ``weight``."""
    src_col, dst_col, weight_col = edges.columns
    directions = (
        struct(col(src).alias("node"), col(dst).alias("neighbour"))
        for src, dst in ((src_col, dst_col), (dst_col, src_col))
    )
    return edges.select(inline(array(*directions)), col(weight_col).alias("weight"))


def _node_degrees(directed_edges: DataFrame) -> DataFrame:
    return directed_edges.groupBy("node").agg(
        count("*").alias("link_count"), F.sum("weight").alias("strength")
    )


def pagerank(
    edges: DataFrame, damping: float = DAMPING, tolerance: float = 1e-8
) -> DataFrame:
    """Return each ``node`` with its ``link_count`` and weighted PageRank, ``rank``. Ranks sum to 1.

    An undirected graph has real eigenvalues, so Chebyshev acceleration applies. It needs less
    than a third of the steps of power iteration, and the iteration count is derived from
    ``tolerance`` up front, so no convergence check is needed.
    """
    directed_edges = checkpoint(_directed_edges(edges))
    nodes = checkpoint(
        _node_degrees(directed_edges).withColumn("id", monotonically_increasing_id())
    )
    uniform_rank = 1 / max(nodes.count(), 1)
    transitions = stage(_transition_weights(directed_edges, nodes, damping))

    def node_state(col_name: str) -> Column:
        return F.max(when(col("share").isNull(), col(col_name)))

    power_step = (1 - damping) * uniform_rank + F.sum(col("share") * col("rank"))
    # Store the Chebyshev weight in a column so that all iterations compile to the same code.
    weight = node_state("weight")
    next_state = (
        (
            node_state("previous")
            + coalesce(weight, lit(1)) * (power_step - node_state("previous"))
        ).alias("rank"),
        node_state("rank").alias("previous"),
        (1 / (1 - damping**2 * coalesce(weight, lit(2)) / 4)).alias("weight"),
    )
    initial_state = {
        "rank": lit(uniform_rank),
        "previous": lit(uniform_rank),
        "weight": lit(None).cast("double"),
    }
    ranks = nodes.select("id").withColumns(initial_state)
    convergence_rate = damping / (1 + math.sqrt(1 - damping**2))
    for step in range(1, math.ceil(math.log(tolerance, convergence_rate)) + 1):
        ranks = (
            lookup_join(transitions, ranks, ["id"])
            .groupBy(col("target").alias("id"))
            .agg(*next_state)
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            ranks = checkpoint(ranks)
    return nodes.join(ranks, "id").select("node", "link_count", "rank")


def _transition_weights(
    directed_edges: DataFrame, nodes: DataFrame, damping: float
) -> DataFrame:
    """Compute the ``share`` of its rank that node ``id`` contributes to each ``target``.

    Every node also gets a self-loop with a null share. It carries the node's own state forward, so
    that each iteration references the previous one only once.
    """
    targets = nodes.select(col("node").alias("neighbour"), col("id").alias("target"))
    indexed_edges = lookup_join(
        lookup_join(directed_edges, nodes, ["node"], "left"),
        targets,
        ["neighbour"],
        "left",
    )
    transitions = indexed_edges.select(
        "id", "target", (damping * col("weight") / col("strength")).alias("share")
    )
    return transitions.union(nodes.select("id", "id", lit(None).cast("double")))


def detect_communities(edges: DataFrame, min_gain: float = 0.01) -> DataFrame:
    """Cluster nodes by optimising modularity. ``community`` is the smallest ``node`` in each cluster.

    As in the Louvain method, community merges alternate with single-node moves, here applied in
    parallel, until an iteration improves modularity by less than ``min_gain``. There is no
    randomness, and with integer weights the result does not depend on partitioning.
    """
    with passing_stages(edges.sparkSession) as stage_temp:
        directed = stage_temp(_directed_edges(edges))
        members = stage_temp(
            _node_degrees(directed).select(
                "node", "strength", col("node").alias("community")
            )
        )
        total = float(members.agg(F.sum("strength")).first()[0] or 1)
        community_edges, modularity = directed, -math.inf
        while True:
            moved = stage_temp(
                _move_nodes(
                    directed,
                    stage_temp(_merge_communities(members, community_edges, total)),
                    total,
                )
            )
            community_edges = stage_temp(_aggregate_community_edges(directed, moved))
            prev_modularity, modularity = modularity, _modularity(
                community_edges, total
            )
            if modularity >= prev_modularity:
                members = moved
            if modularity <= prev_modularity + min_gain:
                break
        members = stage(members)
    names = members.groupBy("community").agg(
        F.min("node").alias("name"), count("*").alias("community_size")
    )
    return lookup_join(members, names, ["community"]).select(
        "node", col("name").alias("community"), "community_size"
    )


def _community_volumes(members: DataFrame) -> DataFrame:
    return members.groupBy("community").agg(
        F.sum("strength").cast("double").alias("volume")
    )


def _merge_communities(
    members: DataFrame, community_edges: DataFrame, total_volume: float
) -> DataFrame:
    """Merge each community into its highest-gain neighbour, if that is the larger of the two.

    The gain is discounted by the target's volume so that hubs do not absorb everything at once.
    Merging only into larger communities prevents cycles. If a target is itself merged, the
    communities merged into it move with it.
    """
    volumes = _community_volumes(members)
    with_volumes = lookup_join(
        community_edges, volumes.toDF("node", "own_volume"), ["node"]
    )
    with_volumes = lookup_join(
        with_volumes, volumes.toDF("neighbour", "volume"), ["neighbour"]
    )
    gain = (col("weight") - col("own_volume") * col("volume") / total_volume) / sqrt(
        "volume"
    )
    target_is_larger = (col("volume") > col("own_volume")) | (
        (col("volume") == col("own_volume")) & (col("neighbour") < col("node"))
    )
    merges = checkpoint(
        with_volumes.filter((col("node") != col("neighbour")) & (gain > 0))
        .groupBy(col("node").alias("community"))
        .agg(
            F.min(struct(-gain, "neighbour", target_is_larger.alias("upward"))).alias(
                "best"
            )
        )
        .filter("best.upward")
        .select("community", col("best.neighbour").alias("partner"))
    )
    for _ in range(2):
        with_targets = lookup_join(members, merges, ["community"], "left")
        members = with_targets.select(
            "node", "strength", coalesce("partner", "community").alias("community")
        )
    return members


def _move_nodes(
    directed_edges: DataFrame, members: DataFrame, total_volume: float
) -> DataFrame:
    """Assign each node to the community, its own or a neighbour's, with the highest modularity gain."""
    community_weights = (
        lookup_join(
            directed_edges,
            members.select(col("node").alias("neighbour"), "community"),
            ["neighbour"],
        )
        .select("node", "community", "weight")
        .union(members.select("node", "community", lit(0)))
        .groupBy("node", "community")
        .agg(F.sum("weight").alias("weight"))
    )
    moves = lookup_join(community_weights, _community_volumes(members), ["community"])
    moves = lookup_join(moves, members.withColumnRenamed("community", "home"), ["node"])
    volume_without_node = col("volume") - when(
        col("community") == col("home"), col("strength")
    ).otherwise(0)
    gain = col("weight") - col("strength") * volume_without_node / total_volume
    return moves.groupBy("node", "strength").agg(
        F.min(struct(-gain, "community"))["community"].alias("community")
    )


def _aggregate_community_edges(
    directed_edges: DataFrame, members: DataFrame
) -> DataFrame:
    for endpoint in ("node", "neighbour"):
        labelled = lookup_join(
            directed_edges,
            members.select(col("node").alias(endpoint), "community"),
            [endpoint],
        )
        directed_edges = labelled.withColumn(endpoint, col("community")).drop(
            "community"
        )
    return directed_edges.groupBy("node", "neighbour").agg(
        F.sum("weight").alias("weight")
    )


def _modularity(community_edges: DataFrame, total: float) -> float:
    internal = F.sum(when(col("node") == col("neighbour"), col("weight")).otherwise(0))
    terms = community_edges.groupBy("node").agg(
        (internal / total - (F.sum("weight") / total) ** 2).alias("term")
    )
    # Decimal sums are order-independent, which keeps the stopping condition deterministic.
    return float(terms.agg(F.sum(col("term").cast("decimal(28,24)"))).first()[0] or 0)
