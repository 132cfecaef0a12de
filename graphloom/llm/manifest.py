"""A Merkle manifest of a dataset: one digest for all rows, and a short proof for each row.

Every row is a leaf.  The leaves of a part (all rows of one source, say) are hashed 16 by
16 into parents until one digest is left, the part's root; the roots of all parts are
hashed the same way into the root of the dataset.  Whoever holds the root can check any
row with the row's proof, without the rest of the data.

A tree is built from aligned blocks of 256 nodes, so no task holds a whole part.  A block
keeps each level as one string of 64-character digests: parents are hashes of fixed-width
substrings, and the substrings beside a node are its siblings.  The digests of the blocks
are the nodes of the next, 256 times smaller tier.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.storage import Workspace
from graphloom.operators.ids import dense_ids

DIGEST = 64
RUN = 16
BLOCK = RUN * RUN


def record_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of a record; each field counts as its byte length, a colon and its text, or ``-`` if null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def proof_digest(path: Column) -> Column:
    """SHA-256 of all sibling digests of a proof, from the leaf up and from left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda s: F.concat(s["left"], s["right"])), ""), 256)


def fold_proof(leaf: Column, path: Column) -> Column:
    """The root that a leaf and the siblings of a proof lead to."""
    return F.aggregate(path, leaf, lambda digest, s: F.sha2(F.concat(s["left"], digest, s["right"]), 256))


def _parents(level: Column) -> Column:
    runs = F.sequence(F.lit(0), F.floor((F.length(level) - 1) / (RUN * DIGEST)).cast("int"))
    return F.array_join(F.transform(runs, lambda i: F.sha2(
        F.substr(level, i * (RUN * DIGEST) + 1, F.lit(RUN * DIGEST)), 256)), "")


def _siblings(level: Column, at: Column) -> Column:
    """The digests left and right of node ``at`` in its run of 16."""
    place = (at % RUN).cast("int")
    run = F.substr(level, (at - place) * DIGEST + 1, F.lit(RUN * DIGEST))
    return F.struct(F.substr(run, F.lit(1), place * DIGEST).alias("left"),
                    F.substr(run, (place + 1) * DIGEST + 1, F.lit(RUN * DIGEST)).alias("right"))


def _climb(ws: Workspace, nodes: DataFrame, largest: int, name: str) -> list[DataFrame]:
    """Blocks of every tier, lowest first, over ``nodes(tree, at, n, digest, row)``.

    ``n`` is the size of the node's tree and ``largest`` the greatest of them.  The last
    tier has one block for each tree, whose ``digest`` is the tree's root.
    """
    tiers = []
    while True:
        blocks = (nodes.groupBy("tree", F.floor(F.col("at") / BLOCK).alias("block"))
                  .agg(F.max("n").alias("n"), F.sort_array(F.collect_list(F.struct("at", "digest", "row"))).alias("nodes"))
                  .select("tree", "block", "n", F.col("nodes.row").alias("rows"),
                          F.array_join("nodes.digest", "").alias("level_0")))
        blocks = blocks.withColumn("level_1", F.when(F.col("n") > 1, _parents(F.col("level_0"))))
        blocks = blocks.withColumn("level_2", F.when(F.col("n") > RUN, _parents(F.col("level_1"))))
        tiers.append(ws.stage(blocks.withColumn("digest", F.coalesce("level_2", "level_1", "level_0")),
                              f"{name}-{len(tiers)}"))
        largest = -(-largest // BLOCK)
        if largest <= 1:
            return tiers
        nodes = tiers[-1].select("tree", F.col("block").alias("at"), F.ceil(F.col("n") / BLOCK).alias("n"), "digest",
                                 F.lit(0).alias("row"))


def _descend(tiers: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The nodes of the lowest tier with their paths: siblings of each level, lowest first.

    ``tops(tree, at, path, ...)`` has one row for each tree, with the path above its root;
    its other columns are handed down.
    """
    above = tops
    for tier in reversed(tiers):
        passed_on = [c for c in above.columns if c not in ("tree", "at", "path", "digest", "row")]
        found = (tier.drop("digest").withColumnRenamed("block", "at").join(above.drop("digest", "row"), ["tree", "at"])
                 .select("tree", "n", "level_0", "level_1", "path", *passed_on,
                         (F.col("at") * BLOCK).alias("first"), F.posexplode("rows").alias("place", "row")))
        own = F.array_compact(F.array(
            F.when(F.col("n") > 1, _siblings(F.col("level_0"), F.col("place"))),
            F.when(F.col("n") > RUN, _siblings(F.col("level_1"), F.floor(F.col("place") / RUN).cast("int")))))
        above = found.select("tree", (F.col("first") + F.col("place")).alias("at"), F.concat(own, "path").alias("path"),
                             F.substr("level_0", F.col("place") * DIGEST + 1, F.lit(DIGEST)).alias("digest"),
                             "row", *passed_on)
    return above


def dataset_manifest(rows: DataFrame, fields: Sequence[str], part: str = "source", order: str = "doc_id",
                     keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Every row's leaf digest, its part's root, the dataset's root and the row's proof.

    Leaves hash ``fields`` and stand in ascending ``order`` in their ``part``, nulls first;
    rows that tie are placed by their leaf, so repeated rows are leaves of their own with
    equal digests.  Parts stand in ascending order too, null first.  A null text and an
    empty one differ.  Returns the ``keep`` columns, which must be sortable, and ``leaf``,
    ``subroot``, ``root`` and ``path``, an array of ``left`` and ``right`` sibling digests
    for :func:`fold_proof`.  Other columns are ignored.  An empty table gives no rows.
    """
    ws = Workspace(rows.sparkSession, "manifest")
    leaves = rows.select(F.col(part).alias("part"), F.col(order).alias("place"),
                         record_digest([F.col(f) for f in fields]).alias("digest"), F.struct(*keep).alias("row"))
    leaves = dense_ids(leaves, [F.col("part").asc_nulls_first(), F.col("place").asc_nulls_first(), F.col("digest").asc()],
                       "number", stage_path=f"{ws.path}/numbered")
    parts = ws.stage(leaves.groupBy("part").agg(F.min("number").alias("first"), F.count(F.lit(1)).alias("n")), "parts")
    parts = ws.stage(dense_ids(parts, [F.col("first").asc()], "rank", stage_path=f"{ws.path}/ranked"), "ranks")
    n_parts, largest = parts.agg(F.count(F.lit(1)), F.max("n")).first()

    sizes = parts.select(F.col("part").alias("of"), (F.col("rank") - 1).alias("tree"), "first", "n")
    nodes = leaves.join(sizes, leaves["part"].eqNullSafe(sizes["of"])).select(
        "tree", (F.col("number") - F.col("first")).alias("at"), "n", "digest", "row")
    trees = _climb(ws, nodes, largest or 1, "part")
    subroots = trees[-1].select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("at"),
                                F.lit(n_parts).cast("bigint").alias("n"), "digest", F.lit(0).alias("row"))
    top = _climb(ws, subroots, n_parts, "top")
    root = top[-1].select("tree", F.col("block").alias("at"), F.col("digest").alias("root"),
                          F.array().cast("array<struct<left: string, right: string>>").alias("path"))
    tops = ws.stage(_descend(top, root).select(F.col("at").alias("tree"), F.lit(0).cast("bigint").alias("at"), "path",
                                               F.col("digest").alias("subroot"), "root"), "subroots")
    return _descend(trees, tops).select("row.*", F.col("digest").alias("leaf"), "subroot", "root", "path")
