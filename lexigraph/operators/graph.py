"""Graph fixpoints on edge tables: bounded transitive closure, components, PageRank.

The first two are semi-naive loops run from the driver, one distributed job per
round: the last round's new rows are joined to the edges, rows already known
are removed with an anti-join, and the known set is checkpointed into the
shared checkpoint folder so the lineage stays one round long.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from lexigraph.runtime import cut_lineage, saved, scratch_dir


def transitive_closure(edges: DataFrame, max_depth: int | None = 20) -> DataFrame:
    """(src, dst, depth): dst reachable from src by 1..max_depth edges.

    ``edges`` has columns ``src`` and ``dst``.  ``depth`` is the fewest
    edges of such a path.  Paths longer than ``max_depth`` are ignored, none
    if it is None; cycles end in either case, and a node on one reaches itself
    at the cycle's length.

    Path doubling: each round joins the known pairs with themselves on the
    middle node and keeps the smaller depth per pair, so after round k every
    pair within 2^k edges has its exact depth.  A shortest path of length
    L <= max_depth splits into two halves that are themselves shortest, so
    capping the sums at ``max_depth`` loses nothing.  Rounds stop when the
    pair count and depth total no longer change (depths only decrease and
    pairs only appear), at most about log2(max_depth) + 1 rounds.
    """
    e = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    known = cut_lineage(e.withColumn("depth", F.lit(1)))
    stats = known.agg(F.count(F.lit(1)).alias("n"), F.sum("depth").alias("s")).first()
    while True:
        left = known.select("src", F.col("dst").alias("mid"), F.col("depth").alias("d1"))
        right = known.select(F.col("src").alias("mid"), "dst", F.col("depth").alias("d2"))
        step = left.join(right, "mid").select("src", "dst", (F.col("d1") + F.col("d2")).alias("depth"))
        if max_depth is not None:
            step = step.where(F.col("depth") <= max_depth)
        merged = cut_lineage(known.unionByName(step).groupBy("src", "dst").agg(F.min("depth").alias("depth")))
        new_stats = merged.agg(F.count(F.lit(1)).alias("n"), F.sum("depth").alias("s")).first()
        known = merged
        if (new_stats["n"], new_stats["s"]) == (stats["n"], stats["s"]):
            return known
        stats = new_stats


def _edge_state(edges: DataFrame) -> tuple:
    """Row count and order-free hash total: equal for equal edge sets."""
    digest = F.xxhash64("src", "dst").cast("decimal(38,0)")
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(digest)).first())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the node's smallest neighbour (itself included)."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.least("src", F.min("dst")).alias("root"))
    return both.where(F.col("dst") > F.col("src")).join(least, "src").select(F.col("dst").alias("src"), F.col("root").alias("dst"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    down = edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct()
    least = down.groupBy("src").agg(F.min("dst").alias("root"))
    moved = down.join(least, "src").where(F.col("dst") > F.col("root")).select(F.col("dst").alias("src"), F.col("root").alias("dst"))
    return moved.unionByName(least.select("src", F.col("root").alias("dst"))).distinct()


def connected_components(edges: DataFrame, nodes: DataFrame | None = None) -> DataFrame:
    """(node, component) with component = the smallest node label of its group.

    Edges are read as undirected.  Alternating large-star and small-star
    steps shrink every component to a star around its smallest node in a
    number of rounds that grows with the logarithm of its size, so long
    chains need no round limit.  A node's neighbours are never gathered: each
    step is an aggregate and an equi-join, which adaptive execution can split.
    ``nodes`` (column ``node``) adds isolated nodes.
    """
    links = edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    loops = links.where(F.col("src") == F.col("dst")).select(F.col("src").alias("node"))
    stars = cut_lineage(_small_star(links.where(F.col("src") != F.col("dst"))))
    state = _edge_state(stars)
    while True:
        stars = cut_lineage(_small_star(_large_star(stars)))
        new_state = _edge_state(stars)
        if new_state == state:
            break
        state = new_state
    members = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    alone = stars.select(F.col("dst").alias("node")).unionByName(loops)
    if nodes is not None:
        alone = alone.unionByName(nodes.select("node").where(F.col("node").isNotNull()))
    return (
        members.unionByName(alone.withColumn("component", F.col("node")))
        .groupBy("node").agg(F.min("component").alias("component"))
    )


def page_rank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-8) -> DataFrame:
    """(node, n_in, n_out, importance): PageRank of every node; importance sums to 1.

    Repeated edges count once, and a node without outgoing edges passes its
    importance to all nodes alike.

    That makes importance proportional to the sum of all walks that end in a
    node, each weighed by its chance, so walks are followed one step a round
    and a round only handles nodes that walks still reach.  Nodes without
    outgoing edges, in a graph of extracted triples nearly all, take no part in
    the rounds: one last step gives them their share.  Rounds stop when no node
    gains more than ``tolerance`` of what each starts with.
    """
    spark = edges.sparkSession
    links = saved(edges.select("src", "dst").where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct(), "links")
    sources = saved(links.groupBy("src").agg(F.count(F.lit(1)).alias("n_out")), "link-sources")
    inner = saved(links.join(sources.select(F.col("src").alias("dst")), "dst", "left_semi").join(sources, "src"), "inner-links")

    def step(weights: DataFrame, along: DataFrame) -> DataFrame:
        passed = F.lit(damping) * F.col("weight") / F.col("n_out")
        return weights.withColumnRenamed("node", "src").join(along, "src").groupBy(F.col("dst").alias("node")).agg(F.sum(passed).alias("weight"))

    walks = scratch_dir(spark, "walks")
    gained, length = sources.select(F.col("src").alias("node"), F.lit(1.0).alias("weight")), 0
    while True:
        path = os.path.join(walks, f"length={length}")
        seen = Observation()
        gained.observe(seen, F.max("weight").alias("most")).write.parquet(path)
        gained = spark.read.schema(gained.schema).parquet(path)
        if (seen.get["most"] or 0.0) <= tolerance:
            break
        gained, length = step(gained, inner), length + 1
    reached = spark.read.schema(gained.schema).parquet(walks).groupBy("node").agg(F.sum("weight").alias("weight"))
    arrived = step(reached, links.join(sources, "src"))
    in_degrees = links.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("n_in"))
    nodes = in_degrees.join(sources.withColumnRenamed("src", "node"), "node", "full_outer").join(arrived, "node", "left")
    ranked = saved(nodes.select(
        "node", F.coalesce("n_in", F.lit(0)).cast("long").alias("n_in"), F.coalesce("n_out", F.lit(0)).cast("long").alias("n_out"),
        (1 + F.coalesce("weight", F.lit(0.0))).alias("weight")), "ranked-nodes")
    return ranked.crossJoin(ranked.agg(F.sum("weight").alias("total"))).select(
        "node", "n_in", "n_out", (F.col("weight") / F.col("total")).alias("importance"))
