"""Iterative graph algorithms on DataFrames: components, PageRank, hop distances.

Each iteration is a join plus a combinable aggregate (``min`` / ``sum``), so hot vertices
are reduced map-side.  Iteration state is checkpointed to the reliable checkpoint folder
every few rounds to keep lineage short and to survive executor loss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.session import ensure_checkpoint_dir


def _cut(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def connected_components(membership: DataFrame, member: str = "person_key", group: str = "bill_id") -> DataFrame:
    """Components of members linked through shared groups, labelled by their smallest member.

    Works on the member-group incidence table (a bipartite graph) instead of member
    pairs, so a group of g members costs g rows, not g*g.  Each round: every group takes
    the smallest label of its members, every member the smallest label of its groups,
    then every member jumps to its label's label (labels are members of the same
    component), which shortens long chains to a logarithmic number of rounds.  Rounds
    run until no label changes.  Returns ``member, component, component_size``.
    """
    links = _cut(membership.select(F.col(member).alias("m"), F.col(group).alias("g"))
                 .where(F.col("m").isNotNull()).distinct())
    labels = _cut(links.select("m").distinct().withColumn("label", F.col("m")))
    while True:
        group_min = links.join(labels, "m").groupBy("g").agg(F.min("label").alias("glabel"))
        proposed = links.join(group_min, "g").groupBy("m").agg(F.min("glabel").alias("proposed"))
        stepped = labels.join(proposed, "m", "left").select(
            "m", F.least("label", F.coalesce("proposed", "label")).alias("label"),
            F.col("label").alias("before"))
        hop = stepped.select(F.col("m").alias("label"), F.col("label").alias("label_of_label"))
        jumped = (stepped.join(hop, "label", "left")
                  .select("m", F.least("label", F.coalesce("label_of_label", "label")).alias("label"), "before"))
        jumped = _cut(jumped)
        changed = jumped.where(F.col("label") != F.col("before")).limit(1).count()
        labels = jumped.drop("before")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "label")
            .select(F.col("m").alias(member), F.col("label").alias("component"), "component_size"))


# Virtual vertex collecting the rank of vertices without out-edges.  Its name holds no
# space, so it can never equal a person key (``name + ' ' + state``).
_SINK = "\u0000dangling"


def weighted_pagerank(vertices: DataFrame, edges: DataFrame, damping: float = 0.85,
                      rel_tol: float = 1e-4, block: int = 10) -> DataFrame:
    """PageRank over ``edges(src, dst, w)`` with dangling mass spread evenly.

    rank(v) = (1-d)/V + d * (sum_u rank(u) w(u,v)/W(u) + D/V), ranks summing to 1.

    The dangling mass D is routed through a virtual sink vertex: every vertex without
    out-edges links to the sink, and the sink links to every vertex with weight 1/V.  A
    round is then one join and one sum with no global aggregate, so ``block`` rounds are
    chained lazily between checkpoints; the sink lags one round, which leaves the fixed
    point unchanged.  Every rank is at least (1-d)/V, and the iteration contracts by about
    d per round, so after a block whose L1 change is ``delta`` the remaining error is at
    most about ``delta * d**block / (1 - d**block)``; iteration stops once that is below
    ``rel_tol`` times (1-d)/V, i.e. every rank is within ``rel_tol`` relative of the fixed
    point.  Returns ``vertex, rank``.
    """
    spark = vertices.sparkSession
    vs = _cut(vertices.select(F.col("vertex")).distinct())
    n = vs.count()
    if n == 0:
        return spark.createDataFrame([], "vertex string, rank double")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("w_out"))
    real = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("w_out")).alias("p"))
    dangling = (vs.join(out_w.select(F.col("src").alias("vertex")), "vertex", "left_anti")
                .select(F.col("vertex").alias("src"), F.lit(_SINK).alias("dst"), F.lit(1.0).alias("p")))
    spread = vs.select(F.lit(_SINK).alias("src"), F.col("vertex").alias("dst"), F.lit(1.0 / n).alias("p"))
    aug = _cut(real.unionByName(dangling).unionByName(spread))
    # Teleport mass enters as one constant contribution row per vertex, scaled so that
    # rank = d * (sum of contributions); the sink keeps its raw sum.
    teleport = _cut(vs.select("vertex", F.lit((1 - damping) / (n * damping)).alias("c")))
    ranks = _cut(vs.select("vertex", F.lit(1.0 / n).alias("rank"))
                 .unionByName(spark.range(1).select(F.lit(_SINK).alias("vertex"), F.lit(0.0).alias("rank"))))
    while True:
        prev = ranks
        for _ in range(block):
            moved = (aug.join(ranks.withColumnRenamed("vertex", "src"), "src")
                     .select(F.col("dst").alias("vertex"), (F.col("p") * F.col("rank")).alias("c")))
            total = moved.unionByName(teleport).groupBy("vertex").agg(F.sum("c").alias("c"))
            ranks = total.select("vertex", F.when(F.col("vertex") == _SINK, F.col("c"))
                                 .otherwise(F.lit(damping) * F.col("c")).alias("rank"))
        ranks = _cut(ranks)
        delta = (ranks.join(prev.withColumnRenamed("rank", "old"), "vertex", "full_outer")
                 .agg(F.sum(F.abs(F.coalesce("rank", F.lit(0.0)) - F.coalesce("old", F.lit(0.0))))).first()[0])
        shrink = damping ** block
        if delta * shrink / (1 - shrink) < rel_tol * (1 - damping) / n:
            break
    return ranks.where(F.col("vertex") != _SINK)


def hop_distances(vertices: DataFrame, edges: DataFrame, start: DataFrame) -> DataFrame:
    """Breadth-first hop counts from the ``start`` vertex ids over undirected edges.

    ``edges(src, dst)`` are folded into a distinct undirected adjacency first.  Each
    round joins the frontier to the adjacency and removes visited vertices, until the
    frontier is empty.  Returns ``id, hops`` for reachable vertices.
    """
    adj = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    adj = _cut(adj.where(F.col("src") != F.col("dst")).distinct())
    visited = _cut(start.select(F.col("id")).distinct().withColumn("hops", F.lit(0)))
    frontier = visited.select("id")
    hop = 0
    while True:
        hop += 1
        nxt = (frontier.join(adj, frontier["id"] == adj["src"]).select(F.col("dst").alias("id")).distinct()
               .join(visited.select("id"), "id", "left_anti"))
        nxt = _cut(nxt)
        if nxt.limit(1).count() == 0:
            break
        visited = _cut(visited.unionByName(nxt.withColumn("hops", F.lit(hop))))
        frontier = nxt
    return visited
