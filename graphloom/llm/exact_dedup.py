"""Exact duplicate texts by deterministic block naming.

White space is removed from every text and the rest is cut into blocks of a fixed length.
Equal blocks get one integer name (the place of the first of them); then the names of
adjacent blocks are paired and each pair is named again, until one name stands for the
whole text.  Names are given by comparing the blocks and pairs themselves, so two texts
share an identity only if they are equal; no digest decides it.

A fingerprint only spares work: a block whose fingerprint occurs once is equal to no other
block and is its own name, so only repeated blocks are shuffled with their text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.storage import Workspace

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def _name(ws: Workspace, rows: DataFrame, keys: list[str], label: str) -> DataFrame:
    """Add ``name``: the smallest ``at`` among the rows with equal ``keys``.

    Only repeated keys travel back to the rows; any other row is its own first.
    """
    firsts = (rows.groupBy(*keys).agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .where("n > 1").drop("n"))
    firsts = ws.stage(firsts, label)
    return rows.join(firsts, keys, "left").withColumn("name", F.coalesce("first", "at")).drop("first", *keys)


def exact_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """Group rows whose texts are equal once white space is removed.

    Returns one row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.
    The row with the most code points stays, then the smallest ``doc_id``; among rows that
    tie in both, one.  A null text counts as empty; empty texts are equal to each other.  A
    null ``doc_id`` is an ordinary row that stays only if no other row ties with it.  Other
    columns of ``docs`` are ignored.
    """
    ws = Workspace(docs.sparkSession, "exact-dedup")
    text = F.coalesce(F.col("text"), F.lit(""))
    cut = (docs.select(F.col("doc_id").cast("bigint"), F.char_length(text).alias("n_points"),
                       F.regexp_replace(text, WHITE_SPACE, "").alias("norm"))
           .select("doc_id", "n_points", F.sha2("norm", 256).alias("text_sha256"),
                   F.regexp_extract_all("norm", F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0)).alias("blocks"),
                   F.monotonically_increasing_id().alias("doc"))
           .withColumn("n_blocks", F.size("blocks")))
    blocks = cut.select("*", F.posexplode_outer("blocks").alias("pos", "block")).drop("blocks")
    blocks = ws.stage(blocks.select(
        "doc", "doc_id", "n_points", "n_blocks", F.when(F.coalesce("pos", F.lit(0)) == 0, F.col("text_sha256"))
        .alias("text_sha256"), F.coalesce("pos", F.lit(0)).alias("pos"), F.coalesce("block", F.lit("")).alias("block"),
        F.xxhash64("block").alias("print"), F.monotonically_increasing_id().alias("at")), "blocks")

    seen_again = ws.stage(blocks.groupBy("print").count().where("count > 1").select("print"), "repeated-prints")
    place = ["doc", "n_blocks", "pos", "at"]
    repeated = blocks.select(*place, "print", "block").join(seen_again, "print", "left_semi").drop("print")
    single = blocks.select(*place, "print").join(seen_again, "print", "left_anti").drop("print")
    names = ws.stage(_name(ws, repeated, ["block"], "block-names")
                     .unionByName(single.withColumn("name", F.col("at"))), "names-0")

    whole = [names.where("n_blocks <= 1").select("doc", "name")]
    left, level = names.where("n_blocks > 1").withColumn("parts", F.col("n_blocks")), 0
    while not left.isEmpty():
        level += 1
        half = F.col("pos") % 2
        pairs = (left.groupBy("doc", "n_blocks", F.ceil(F.col("parts") / 2).cast("int").alias("parts"),
                              F.floor(F.col("pos") / 2).cast("int").alias("pos"))
                 .agg(F.min("at").alias("at"), F.max(F.when(half == 0, F.col("name"))).alias("a"),
                      F.coalesce(F.max(F.when(half == 1, F.col("name"))), F.lit(-1)).alias("b")))
        pairs = ws.stage(pairs, f"pairs-{level}")
        names = ws.stage(_name(ws, pairs, ["a", "b"], f"pair-names-{level}"), f"names-{level}")
        whole.append(names.where("parts = 1").select("doc", "name"))
        left = names.where("parts > 1")

    identity = whole[0]
    for part in whole[1:]:
        identity = identity.unionByName(part)
    rows = ws.stage(blocks.where("pos = 0").select("doc", "doc_id", "n_points", "n_blocks", "text_sha256")
                    .join(identity, "doc"), "identities")
    # The same name at another number of blocks is another text.
    groups = rows.groupBy("n_blocks", "name").agg(
        F.count(F.lit(1)).alias("group_size"),
        F.max(F.struct("n_points", (-F.col("doc_id")).alias("id_rank"), (-F.col("doc")).alias("doc_rank"))).alias("best"))
    groups = ws.stage(groups.where("group_size > 1"), "groups")
    found = rows.join(groups, ["n_blocks", "name"], "left")
    alone = F.col("group_size").isNull()
    return found.select(
        "doc_id", F.when(alone, F.col("doc_id")).otherwise(-F.col("best.id_rank")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("bigint").alias("group_size"),
        (alone | (F.col("doc") == -F.col("best.doc_rank"))).alias("kept"), "text_sha256")
