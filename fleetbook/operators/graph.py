"""Graph resolution with iterated joins: connected components and pointer
chains. Each round is one join and one aggregate over the whole edge or
node table; lineage is cut with a reliable checkpoint every round so the
plan stays flat however many rounds run.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetbook.session import checkpoint_root


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def star_components(edges: DataFrame) -> DataFrame:
    """``(src, dst)`` with dst the smallest id connected to src, for every
    other node of ``edges (src, dst)``; the smallest ids have no row.

    Each round links all larger neighbours of a node to its smallest one, then
    all smaller neighbours. That halves long paths, so the number of rounds
    grows with the logarithm of a component's diameter.
    """
    ends = edges.where(F.col("src") != F.col("dst"))
    stars = _cut(ends.select(F.greatest("src", "dst").alias("src"),
                             F.least("src", "dst").alias("dst")).distinct())
    before = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("src", "dst"))).first()
        if state == before:
            return stars
        before = state
        both = stars.unionByName(stars.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        smallest = both.groupBy("src").agg(F.min("dst").alias("m"))
        large = (both.join(smallest, "src").where(F.col("dst") > F.col("src"))
                 .select(F.col("dst").alias("src"), F.least("src", "m").alias("dst")).distinct())
        smallest = large.groupBy("src").agg(F.min("dst").alias("m"))
        small = large.join(smallest, "src").where(F.col("dst") != F.col("m")).select(
            F.col("dst").alias("src"), F.col("m").alias("dst"))
        stars = _cut(small.unionByName(smallest.withColumnRenamed("m", "dst")).distinct())


def connected_components(nodes: DataFrame, edges: DataFrame, node: str = "id") -> DataFrame:
    """``(node, component)`` with component the smallest node id connected to it.

    ``edges`` has columns ``src`` and ``dst``; build them as stars (each
    member to its group's smallest id) rather than all pairs.
    """
    labels = star_components(edges).withColumnRenamed("src", "v")
    return (nodes.select(F.col(node).alias("v")).distinct().join(labels, "v", "left")
            .select(F.col("v").alias(node), F.coalesce("dst", "v").alias("component")))


def _rounds(n: int) -> int:
    return max(1, math.ceil(math.log2(max(n, 1) + 1)) + 1)


def _walk(step: DataFrame) -> DataFrame:
    """Pointer doubling from ``(v, nxt)`` rows, ``nxt`` NULL at a root.

    Returns ``(v, p, d, done)``: for resolved nodes ``p`` is the root and
    ``d`` the steps to it. After round k every node within 2^k steps of a
    root is resolved; a round that resolves nothing new means the rest can
    never reach a root (they lead into cycles), so the loop stops there.
    Resolved rows leave the active set, so late rounds touch only deep paths.
    """
    state = _cut(step.select(
        "v", F.coalesce("nxt", "v").alias("p"),
        F.when(F.col("nxt").isNull(), 0).otherwise(1).alias("d")))
    roots = step.where(F.col("nxt").isNull()).select(F.col("v").alias("p")) \
        .withColumn("done", F.lit(True))
    state = _cut(state.join(roots, "p", "left")
                 .select("v", "p", "d", F.coalesce("done", F.lit(False)).alias("done")))
    finished = state.where("done")
    active = _cut(state.where(~F.col("done")))
    while active.limit(1).count() > 0:
        full = finished.unionByName(active)
        moved = _cut(active.alias("a").join(full.alias("b"), F.col("a.p") == F.col("b.v"))
                     .select(F.col("a.v").alias("v"), F.col("b.p").alias("p"),
                             (F.col("a.d") + F.col("b.d")).alias("d"),
                             F.col("b.done").alias("done")))
        newly = moved.where("done")
        if newly.limit(1).count() == 0:
            return finished.unionByName(active)
        finished = _cut(finished.unionByName(newly))
        active = _cut(moved.where(~F.col("done")))
    return finished


def resolve_chains(nodes: DataFrame, node: str, pointer: str) -> DataFrame:
    """Follow ``pointer`` from every node to its root.

    A root is a node whose pointer is NULL or names no node. A path that ends
    in a cycle resolves to the smallest node of that cycle. Returns
    ``(node, root, depth)`` with depth the number of steps taken.
    """
    ids = nodes.select(F.col(node).alias("v"))
    raw = nodes.select(F.col(node).alias("v"), F.col(pointer).alias("p"))
    known = raw.join(ids.withColumnRenamed("v", "p").withColumn("_fb_ok", F.lit(True)), "p",
                     "left")
    step = _cut(known.select("v", F.when(F.col("_fb_ok"), F.col("p")).alias("nxt")))
    walked = _walk(step)
    resolved = walked.where("done")
    stuck = walked.where(~F.col("done")).select("v")
    if stuck.limit(1).count() == 0:
        out = resolved
    else:
        # Only nodes leading into cycles remain; each points inside the set.
        sub = _cut(step.join(stuck, "v", "left_semi"))
        rounds = _rounds(sub.count())
        jump = sub.select("v", F.col("nxt").alias("p"))
        for _ in range(rounds):
            jump = _cut(jump.alias("a").join(jump.alias("b"), F.col("a.p") == F.col("b.v"))
                        .select(F.col("a.v").alias("v"), F.col("b.p").alias("p")))
        on_cycle = jump.select(F.col("p").alias("v")).distinct().join(sub, "v")
        cyc = _cut(on_cycle.select("v", F.col("nxt").alias("q"), F.least("v", "nxt").alias("m")))
        for _ in range(rounds):
            cyc = _cut(cyc.alias("a").join(cyc.alias("b"), F.col("a.q") == F.col("b.v"))
                       .select(F.col("a.v").alias("v"), F.col("b.q").alias("q"),
                               F.least("a.m", "b.m").alias("m")))
        cycle_roots = cyc.where(F.col("v") == F.col("m")).select("v") \
            .withColumn("_fb_croot", F.lit(True))
        broken = (sub.join(cycle_roots, "v", "left")
                  .select("v", F.when(F.col("_fb_croot"), F.lit(None))
                          .otherwise(F.col("nxt")).alias("nxt")))
        out = resolved.unionByName(_walk(broken))
    return out.select(F.col("v").alias(node), F.col("p").alias("root_id"),
                      F.col("d").cast("int").alias("depth"))
