"""Keeping node ids stable across loads: comparing and extending an earlier dictionary."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.operators.ids import dense_ids
from graphloom.operators.nodes import NODE_TYPES, node_type_rank


def prior_entries(scanned: DataFrame, positive_only: bool = False) -> DataFrame:
    """Usable rows of an earlier dictionary: an id, a known type, smallest id per pair."""
    ok = F.col("node_id").isNotNull() & F.col("node_type").isin(list(NODE_TYPES))
    if positive_only:
        ok = ok & (F.col("node_id") > 0)
    return (scanned.where(ok).groupBy("key_value", "node_type")
            .agg(F.min("node_id").alias("node_id")))


def _match(old: DataFrame, new: DataFrame) -> DataFrame:
    """Full outer match on exact key and type, null keys matching each other."""
    o = old.select(F.col("key_value").alias("o_key"), F.col("node_type").alias("o_type"),
                   F.col("node_id").alias("old_id"))
    n = new.select(F.col("key_value").alias("n_key"), F.col("node_type").alias("n_type"),
                   F.col("node_id").alias("new_id") if "node_id" in new.columns else F.lit(True).alias("_new"))
    cond = o["o_key"].eqNullSafe(n["n_key"]) & (o["o_type"] == n["n_type"])
    j = o.join(n, cond, "full_outer")
    return j.select(F.when(F.col("o_type").isNotNull(), F.col("o_key")).otherwise(F.col("n_key")).alias("key_value"),
                    F.coalesce("o_type", "n_type").alias("node_type"), *[c for c in j.columns
                                                                          if c in ("old_id", "new_id", "_new")])


def prior_dictionary_diff(scanned_prior: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Keys added, removed, moved to another id, or kept with the same id."""
    m = _match(prior_entries(scanned_prior), dictionary)
    change = (F.when(F.col("old_id").isNull(), "added").when(F.col("new_id").isNull(), "removed")
              .when(F.col("old_id") == F.col("new_id"), "same").otherwise("moved"))
    return m.select("key_value", "node_type", "old_id", "new_id", change.alias("change"))


def extend_dictionary(scanned_prior: DataFrame, keys: DataFrame, stage_path: str) -> DataFrame:
    """Merge current keys into an earlier dictionary without renumbering known keys.

    Known pairs keep their old id, stale pairs keep theirs too (an id is never reused),
    and new pairs get ``M+1, M+2, ...`` after the largest old id ``M`` in type-then-key
    order.  An old id claimed by several pairs stays with the first pair in that order.
    """
    old = prior_entries(scanned_prior, positive_only=True)
    first_claim = Window.partitionBy("node_id").orderBy(node_type_rank().asc(), F.col("key_value").asc_nulls_first())
    old = (old.withColumn("_claim", F.row_number().over(first_claim)).where(F.col("_claim") == 1)
           .drop("_claim"))
    m = _match(old, keys)
    max_old = old.agg(F.max("node_id")).first()[0] or 0
    fresh = m.where(F.col("old_id").isNull()).select("key_value", "node_type")
    fresh = dense_ids(fresh.withColumn("_type_rank", node_type_rank()),
                      [F.col("_type_rank").asc(), F.col("key_value").asc_nulls_first()], "_seq",
                      stage_path=stage_path + "/new_ranked")
    fresh = fresh.select("key_value", (F.col("_seq") + F.lit(max_old)).alias("node_id"), "node_type",
                         F.lit("new").alias("origin"))
    known = m.where(F.col("old_id").isNotNull()).select(
        "key_value", F.col("old_id").alias("node_id"), "node_type",
        F.when(F.col("_new").isNotNull(), "kept").otherwise("stale").alias("origin"))
    merged = known.unionByName(fresh)
    merged.write.mode("overwrite").parquet(stage_path + "/dictionary")
    return merged.sparkSession.read.parquet(stage_path + "/dictionary")
