"""What each newer version of a bill changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.instants import iso_instant
from graphloom.functions.keys import concat_key

FIELDS = ("congress", "official_title", "subjects_top_term", "bill_type", "number", "introduced_at", "status", "status_at")


def _facts() -> Column:
    """The ``kind`` and ``value`` of everything that one record says."""
    def fact(kind: str, value: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), value.alias("value"))

    def listed(kind: str, values: Column) -> Column:
        return F.coalesce(F.transform(values, lambda v: fact(kind, v)), F.array().cast("array<struct<kind: string, value: string>>"))

    single = [fact(f, F.col(f)) for f in FIELDS]
    single += [fact("summary", F.col("summary.text")), fact("sponsor", concat_key("sponsor.name", "sponsor.state"))]
    people = F.transform("cosponsors", lambda c: concat_key(c["name"], c["state"]))
    return F.concat(F.array(*single), listed("subject", F.col("subjects")), listed("cosponsor", people))


def bill_change_log(versions: DataFrame) -> DataFrame:
    """Facts that a version of a bill has and the one before it has not, or the reverse.

    Only versions with an instant count; those of one instant are taken together.  Each
    fact looks for itself in the neighbouring versions, so no two versions are held side
    by side and a fact that never changes costs one row per version.  Versions are numbered
    before their facts are taken out, so facts move once.
    """
    dated = versions.withColumn("at", iso_instant("updated_at")).where(F.col("at").isNotNull())
    order = Window.partitionBy("bill_id").orderBy("at")
    instants = dated.select("bill_id", "at").distinct().select(
        "bill_id", "at", F.row_number().over(order).alias("number"), F.lead("at").over(order).alias("next_at"))
    facts = (dated.select("bill_id", "at", _facts().alias("facts")).join(instants, ["bill_id", "at"])
             .select("bill_id", "at", "number", "next_at", F.explode("facts").alias("fact"))
             .select("bill_id", "at", "number", "next_at", "fact.*").where("value != ''")
             .repartition("bill_id", "kind", "value").distinct())
    same = Window.partitionBy("bill_id", "kind", "value").orderBy("number")
    facts = facts.withColumn("before", F.lag("number").over(same)).withColumn("after", F.lead("number").over(same))
    added = (F.col("number") > 1) & ~F.col("before").eqNullSafe(F.col("number") - 1)
    removed = F.col("next_at").isNotNull() & ~F.col("after").eqNullSafe(F.col("number") + 1)
    changes = F.array_compact(F.array(
        F.when(added, F.struct(F.col("at").alias("changed_at"), F.lit("added").alias("change"))),
        F.when(removed, F.struct(F.col("next_at").alias("changed_at"), F.lit("removed").alias("change")))))
    return facts.select("bill_id", "kind", "value", F.explode(changes).alias("c")).select(
        "bill_id", "c.changed_at", "kind", "value", "c.change")
