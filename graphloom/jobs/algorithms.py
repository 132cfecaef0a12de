"""Jobs running graph algorithms over the cosponsorship network and the bill graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.keys import concat_key
from graphloom.jobs.common import bill_graph, bill_records
from graphloom.operators.flatten import flatten_records, person_roles
from graphloom.plans import algorithms


def cosponsor_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of legislators linked by shared bills."""
    people = person_roles(bill_records(spark, data_dir)).select("person_key", "bill_id")
    return algorithms.connected_components(people)


def cosponsorship_edges(bills: DataFrame) -> DataFrame:
    """Directed cosponsor -> sponsor edges weighted by distinct shared bills (no self-edges)."""
    sponsors = (bills.select("bill_id", concat_key("sponsor.name", "sponsor.state").alias("s"))
                .where(F.col("s").isNotNull()).distinct())
    cosponsors = (flatten_records(bills).select("bill_id", F.col("key_value").alias("c"))
                  .where(F.col("c").isNotNull()).distinct())
    pairs = cosponsors.join(sponsors, "bill_id").where(F.col("c") != F.col("s"))
    return pairs.groupBy(F.col("c").alias("src"), F.col("s").alias("dst")).agg(
        F.count(F.lit(1)).cast("double").alias("w"))


def legislator_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted PageRank of legislators in the cosponsorship graph."""
    bills = bill_records(spark, data_dir)
    vertices = person_roles(bills).select(F.col("person_key").alias("vertex"))
    ranks = algorithms.weighted_pagerank(vertices, cosponsorship_edges(bills))
    return ranks.select(F.col("vertex").alias("person_key"), "rank")


def most_prolific_sponsor(bills: DataFrame) -> str | None:
    """The sponsor key with the most distinct bills (ties to the smaller key)."""
    counts = (bills.select(concat_key("sponsor.name", "sponsor.state").alias("k"), "bill_id")
              .where(F.col("k").isNotNull()).distinct().groupBy("k").agg(F.count(F.lit(1)).alias("n")))
    top = counts.orderBy(F.col("n").desc(), F.col("k").asc()).limit(1).collect()
    return top[0]["k"] if top else None


def hop_distance_from_person(spark: SparkSession, data_dir: str, person: str | None = None) -> DataFrame:
    """Hops from a legislator's nodes to every reachable vertex of the bill graph."""
    g = bill_graph(spark, data_dir, "hop_distance_from_person")
    person = person if person is not None else most_prolific_sponsor(g.bills)
    v = g.vertices.select("id", "name", "label")
    start = v.where(F.col("name") == F.lit(person)).select("id")
    hops = algorithms.hop_distances(v, g.counted_edges, start)
    return (hops.join(v, "id").select(F.col("id").alias("node_id"), "name", "label",
                                      F.col("hops").cast("int")))
