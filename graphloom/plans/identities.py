"""One node per real legislator, bill and subject, however their keys are spelled."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.keys import concat_key, folded_key
from graphloom.functions.versions import BILL_PROPERTY_NAMES, renamed_properties, version_rank
from graphloom.operators.flatten import flatten_records, flatten_values
from graphloom.plans.algorithms import connected_components
from graphloom.sinks.files import stage


def appearances(bills: DataFrame) -> DataFrame:
    """Every distinct ``person_key, bill_id, role`` of sponsors and cosponsors."""
    sponsors = bills.select(concat_key("sponsor.name", "sponsor.state").alias("person_key"), "bill_id",
                            F.lit("sponsor_of").alias("role"))
    cosponsors = flatten_records(bills).select(F.col("key_value").alias("person_key"), "bill_id",
                                               F.lit("cosponsor_of").alias("role"))
    return sponsors.unionByName(cosponsors).where(F.col("person_key").isNotNull()).distinct()


def legislator_identities(bills: DataFrame, stage_dir: str) -> DataFrame:
    """Every person key with the legislator it stands for: ``person_key, legislator, n_bills``.

    Keys are one person if they differ only in case and white space, or if they sponsored
    bills under the same ``thomas_id``; both kinds of evidence chain.  The key found on
    most bills names the person.  Evidence is an incidence table of keys and what they
    share, so a group of spellings costs a row each, not a pair each.
    """
    seen = stage(appearances(bills), f"{stage_dir}/appearances")
    spelled = seen.select("person_key").distinct().select(
        "person_key", F.concat(F.lit("name "), F.coalesce(folded_key("person_key"), F.lit(""))).alias("evidence"))
    numbered = bills.where(folded_key("sponsor.thomas_id").isNotNull()).select(
        concat_key("sponsor.name", "sponsor.state").alias("person_key"),
        F.concat(F.lit("thomas_id "), "sponsor.thomas_id").alias("evidence"))
    people = connected_components(spelled.unionByName(numbered), "person_key", "evidence").select("person_key", "component")
    people = stage(people, f"{stage_dir}/people")

    on_bills = seen.select("person_key", "bill_id").distinct()
    per_key = on_bills.groupBy("person_key").agg(F.count(F.lit(1)).alias("n")).join(people, "person_key")
    names = per_key.groupBy("component").agg(F.min(F.struct(-F.col("n"), "person_key")).alias("best"))
    totals = (on_bills.join(people, "person_key").select("component", "bill_id").distinct()
              .groupBy("component").agg(F.count(F.lit(1)).alias("n_bills")))
    return people.join(names, "component").join(totals, "component").select(
        "person_key", F.col("best.person_key").alias("legislator"), "n_bills")


def resolved_graph(bills: DataFrame, stage_dir: str) -> dict[str, DataFrame]:
    """The bill graph with one node for all spellings of a key and one edge for parallel ones.

    Returns ``dictionary`` (every original key and type with its node), ``vertices`` (bills
    with the properties of their latest record) and ``edges``, whose ``n_bills`` counts the
    bills behind an edge.  Keys of white space alone make no node.
    """
    people = stage(legislator_identities(bills, stage_dir).where(folded_key("person_key").isNotNull()), f"{stage_dir}/identities")
    bill = folded_key("bill_id").alias("bill")
    roles = (appearances(bills).join(people, "person_key")
             .select("legislator", bill, "role").where(F.col("bill").isNotNull()).distinct())
    roles = stage(roles, f"{stage_dir}/roles")
    subjects = flatten_values(bills)
    congresses = bills.select(bill, folded_key("congress").alias("congress"))

    keys = [bills.select(F.col("congress").alias("key_value"), F.lit("congress").alias("node_type")),
            subjects.select("key_value", F.lit("subject").alias("node_type")),
            bills.select(F.col("bill_id").alias("key_value"), F.lit("bill").alias("node_type"))]
    names = reduce(DataFrame.unionByName, keys).distinct().select(
        "key_value", "node_type", folded_key("key_value").alias("name"), F.col("node_type").alias("label"))
    persons = appearances(bills).select("person_key", F.when(F.col("role") == "sponsor_of", "sponsor").otherwise(
        "MemberOfCongress").alias("node_type")).distinct().join(people, "person_key").select(
        F.col("person_key").alias("key_value"), "node_type", F.col("legislator").alias("name"),
        F.lit("MemberOfCongress").alias("label"))
    dictionary = stage(names.where(F.col("name").isNotNull()).unionByName(persons), f"{stage_dir}/names")
    latest = bills.groupBy(bill).agg(F.max(version_rank()).alias("v")).select(
        F.col("bill").alias("name"), F.lit("bill").alias("label"), *renamed_properties("v"))
    vertices = dictionary.select("name", "label").distinct().join(latest, ["name", "label"], "left").select(
        "name", "label", *BILL_PROPERTY_NAMES)

    def edges(facts, src, src_label, dst, dst_label, relationship, n=F.lit(1)):
        return facts.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).groupBy(src, dst, relationship).agg(
            n.cast("bigint").alias("n_bills")).select(
            F.col(src).alias("src_name"), F.lit(src_label).alias("src_label"), F.col(dst).alias("dst_name"),
            F.lit(dst_label).alias("dst_label"), "relationship", "n_bills")

    about = subjects.select(bill, folded_key("key_value").alias("subject"), F.lit("subject_of").alias("relationship"))
    members = (roles.select("legislator", "bill").distinct().join(congresses.distinct(), "bill")
               .withColumn("relationship", F.lit("member_of")))
    return {"dictionary": dictionary, "vertices": vertices, "edges": reduce(DataFrame.unionByName, [
        edges(about, "bill", "bill", "subject", "subject", "relationship"),
        edges(roles.withColumnRenamed("role", "relationship"), "legislator", "MemberOfCongress", "bill", "bill", "relationship"),
        edges(members, "legislator", "MemberOfCongress", "congress", "congress", "relationship", F.count(F.lit(1)))])}
