"""Iterative graph algorithms over edge tables with the bigint columns ``source`` and ``target``.

Every step is a join or an aggregation with a map-side combine, so the edges of a high-degree node are
never collected in a single task. Intermediate results are materialized in the shared workspace.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from drillbook.operators.joins import lookup_join
from drillbook.sources.workspace import materialize

_CHECKPOINT_INTERVAL = 5


def shortest_path_lengths(edges: DataFrame) -> DataFrame:
    """Return the minimum number of ``hops`` for every pair of distinct nodes connected by a path.

    A shortest path longer than ``max_hops`` starts with one of exactly that length, so each iteration
    doubles the distance covered.
    """
    paths = materialize(
        edges.filter("source != target").distinct().withColumn("hops", F.lit(1))
    )
    max_hops = 1
    while not (frontier := paths.filter(F.col("hops") == max_hops)).isEmpty():
        suffixes = paths.select(
            F.col("source").alias("via"),
            "target",
            (F.col("hops") + max_hops).alias("hops"),
        )
        extended = (
            frontier.select("source", F.col("target").alias("via"))
            .join(suffixes, "via")
            .drop("via")
        )
        paths = materialize(
            paths.unionByName(extended.filter("source != target"))
            .groupBy("source", "target")
            .agg(F.min("hops").alias("hops"))
        )
        max_hops *= 2
    return paths


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` that has an edge to another node with the smallest node id in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), until every component is a star centred on its smallest node.
    """
    links = edges.select(
        F.greatest("source", "target").alias("high"),
        F.least("source", "target").alias("low"),
    )
    links = materialize(links.filter("high != low").distinct())
    while not _is_star_forest(links):
        links = materialize(_small_star(_large_star(links)))
    leaves = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    centres = links.select(
        F.col("low").alias("node"), F.col("low").alias("component")
    ).distinct()
    return leaves.unionByName(centres)


def _smallest_neighbours(links: DataFrame, node_col: str) -> DataFrame:
    return (
        links.groupBy("high")
        .agg(F.min("low").alias("smallest"))
        .withColumnRenamed("high", node_col)
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined = lookup_join(links, _smallest_neighbours(links, "low"), "low", "left")
    return joined.select("high", F.coalesce("smallest", "low").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = lookup_join(links, _smallest_neighbours(links, "high"), "high")
    node = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(node.alias("high"), F.col("smallest").alias("low")).distinct()


def _is_star_forest(links: DataFrame) -> bool:
    endpoints = links.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    violates_star = (F.max("is_high") == 1) & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(violates_star.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def spanning_forest(sources: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Return a boolean mask selecting the edges of a spanning forest.

    Tasks use it to pass fewer edges to ``connected_components`` while preserving connectivity.
    """
    nodes, endpoints = np.unique(
        np.concatenate([sources, targets]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    root = np.arange(len(nodes))
    in_forest = np.zeros(len(sources), dtype=bool)
    while (
        cross_edges := np.flatnonzero(root[endpoints[0]] != root[endpoints[1]])
    ).size:
        low, high = np.sort(root[endpoints[:, cross_edges]], axis=0)
        by_low = np.argsort(low)
        selected = by_low[np.unique(high[by_low], return_index=True)[1]]
        in_forest[cross_edges[selected]] = True
        root[high[selected]] = low[selected]
        while not np.array_equal(root, root[root]):
            root = root[root]
    return in_forest


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node``; ``share`` is an edge's fraction of its source's outgoing weight.

    Sinks (nodes with no outgoing edges) distribute their score uniformly across all nodes. A virtual node
    tracks their total, so each iteration is a single join and aggregation with no separate global sum.
    """
    edges = materialize(edges.select("source", "target", "share"))
    nodes = materialize(
        edges.select(
            F.posexplode(F.array("target", "source")).alias("is_source", "node")
        )
        .groupBy("node")
        .agg((F.max("is_source") == 0).alias("is_sink"))
    )
    n_nodes, n_sinks = nodes.agg(F.count("*"), F.count_if("is_sink")).first()
    uniform_share = 1 / max(n_nodes, 1)
    transitions = materialize(_add_sink_total_node(edges, nodes, uniform_share))

    initial_score = F.when(F.col("is_total"), n_sinks * uniform_share).otherwise(
        uniform_share
    )
    scores = (
        transitions.select("node", "is_total")
        .distinct()
        .unionByName(
            nodes.filter("is_sink").select("node", F.lit(False).alias("is_total"))
        )
    )
    scores = scores.withColumn("score", initial_score)
    for iteration in range(1, iterations + 1):
        scores = (
            lookup_join(transitions, scores, ["node", "is_total"])
            .groupBy(F.col("target").alias("node"), F.col("to_total").alias("is_total"))
            .agg(F.sum(F.col("score") * F.col("share")).alias("received"))
            .select(
                "node",
                "is_total",
                ((1 - damping) * initial_score + damping * F.col("received")).alias(
                    "score"
                ),
            )
        )
        if iteration % _CHECKPOINT_INTERVAL == 0:
            scores = materialize(scores)
    return scores.filter(~F.col("is_total")).drop("is_total")


def _add_sink_total_node(
    edges: DataFrame, nodes: DataFrame, uniform_share: float
) -> DataFrame:
    """Add a virtual node, flagged ``is_total``, that links to every node and receives the total inflow of the sinks."""
    to_nodes = edges.select(
        F.col("source").alias("node"), F.lit(False).alias("is_total"), "target", "share"
    ).union(nodes.select(F.lit(0), F.lit(True), "node", F.lit(uniform_share)))
    to_total = (
        lookup_join(to_nodes, nodes.withColumnRenamed("node", "target"), "target")
        .filter(F.col("is_sink") | F.col("is_total"))
        .groupBy("node", "is_total")
        .agg(
            F.lit(0).alias("target"),
            F.sum(F.col("share") * F.col("is_sink").cast("int")).alias("share"),
        )
    )
    return to_nodes.withColumn("to_total", F.lit(False)).unionByName(
        to_total.withColumn("to_total", F.lit(True))
    )
