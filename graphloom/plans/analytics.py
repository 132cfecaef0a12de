"""Analyses over bill records and the built graph.

Aggregations are two-level where a group can be hot (one sponsor on a tenth of all rows,
one subject on a third of bills): distinct facts are formed first with partial
aggregation, then counted with map-side combining, so no group's rows meet in one task.
Pairs are only formed within one bill's set of people or subjects, a group bounded by
the bill's own lists, never within a hot subject or person.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.keys import concat_key
from graphloom.operators.flatten import flatten_records, flatten_values, person_roles
from graphloom.sources.bills import BILL_COLUMNS


def member_congress_activity(bills: DataFrame) -> DataFrame:
    """Per (person_key, congress): distinct bills sponsored and cosponsored."""
    facts = person_roles(bills).where(F.col("congress").isNotNull()).distinct()
    return facts.groupBy("person_key", "congress").agg(
        F.count(F.when(F.col("role") == "sponsor", 1)).cast("bigint").alias("n_sponsored"),
        F.count(F.when(F.col("role") == "cosponsor", 1)).cast("bigint").alias("n_cosponsored"))


def top_sponsors_per_congress(bills: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` sponsors with most distinct bills per congress (ties by key).

    The ranking window runs over the per-(congress, sponsor) counts, one row per sponsor
    of a congress; Spark applies the rank limit per partition before the window shuffle.
    """
    facts = (bills.select("congress", concat_key("sponsor.name", "sponsor.state").alias("person_key"), "bill_id")
             .where(F.col("congress").isNotNull() & F.col("person_key").isNotNull()).distinct())
    counts = facts.groupBy("congress", "person_key").agg(F.count(F.lit(1)).alias("n_bills"))
    w = Window.partitionBy("congress").orderBy(F.col("n_bills").desc(), F.col("person_key").asc())
    return (counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("congress", F.col("rank").cast("int"), "person_key", "n_bills"))


def bill_subjects(bills: DataFrame) -> DataFrame:
    """Distinct ``(bill_id, subject)`` over all records, non-null subjects only."""
    return (flatten_values(bills).where(F.col("key_value").isNotNull())
            .select("bill_id", F.col("key_value").alias("subject")).distinct())


def subject_frequency(bills: DataFrame) -> DataFrame:
    """Distinct bills listing each subject."""
    return bill_subjects(bills).groupBy("subject").agg(F.count(F.lit(1)).alias("n_bills"))


def subject_cooccurrence(bills: DataFrame, min_bills: int = 2) -> DataFrame:
    """Unordered subject pairs listed together on at least ``min_bills`` bills.

    A subject on fewer than ``min_bills`` bills cannot be in a qualifying pair, so such
    subjects are dropped before pairing; pairs are then formed per bill.
    """
    bs = bill_subjects(bills)
    frequent = bs.groupBy("subject").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_bills)
    bs = bs.join(frequent.select("subject"), "subject", "left_semi")
    a = bs.select("bill_id", F.col("subject").alias("subject_a"))
    b = bs.select("bill_id", F.col("subject").alias("subject_b"))
    pairs = a.join(b, "bill_id").where(F.col("subject_a") < F.col("subject_b"))
    return (pairs.groupBy("subject_a", "subject_b").agg(F.count(F.lit(1)).alias("n_bills"))
            .where(F.col("n_bills") >= min_bills))


def bill_people(bills: DataFrame) -> DataFrame:
    """Distinct ``(bill_id, person_key)`` of both roles over all records."""
    return person_roles(bills).select("bill_id", "person_key").distinct()


def cosponsor_pairs(bills: DataFrame) -> DataFrame:
    """Unordered pairs of people sharing a bill, with the number of shared bills."""
    bp = bill_people(bills)
    a = bp.select("bill_id", F.col("person_key").alias("person_a"))
    b = bp.select("bill_id", F.col("person_key").alias("person_b"))
    pairs = a.join(b, "bill_id").where(F.col("person_a") < F.col("person_b"))
    return pairs.groupBy("person_a", "person_b").agg(F.count(F.lit(1)).alias("n_bills"))


def people_both_roles(bills: DataFrame) -> DataFrame:
    """People who sponsor and cosponsor, with distinct bill counts per role."""
    facts = person_roles(bills).select("person_key", "role", "bill_id").distinct()
    counts = facts.groupBy("person_key").agg(
        F.count(F.when(F.col("role") == "sponsor", 1)).cast("bigint").alias("n_sponsored"),
        F.count(F.when(F.col("role") == "cosponsor", 1)).cast("bigint").alias("n_cosponsored"))
    return (counts.where((F.col("n_sponsored") > 0) & (F.col("n_cosponsored") > 0))
            .withColumnRenamed("person_key", "key_value"))


def bills_without_subjects(bills: DataFrame) -> DataFrame:
    """Bills none of whose records lists a usable (non-null, non-empty) subject."""
    per_bill = bills.groupBy("bill_id").agg(F.count(F.lit(1)).alias("n_records"))
    with_subject = bill_subjects(bills).select("bill_id")
    return per_bill.join(with_subject, "bill_id", "left_anti")


def duplicate_bills(bills: DataFrame) -> DataFrame:
    """Bills delivered more than once: records, distinct whole rows, distinct updated_at."""
    versions = bills.groupBy(*BILL_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
    per_bill = versions.groupBy("bill_id").agg(
        F.sum("copies").cast("bigint").alias("n_records"),
        F.count(F.lit(1)).cast("bigint").alias("n_distinct_rows"),
        F.count_distinct("updated_at").cast("bigint").alias("n_updated_at"))
    return per_bill.where(F.col("n_records") >= 2)


def key_collisions(dictionary: DataFrame) -> DataFrame:
    """Keys used by two or more node types, with their types and ids in type order.

    A key has at most one row per node type, so each group is bounded by five rows.
    """
    grouped = (dictionary.where(F.col("key_value").isNotNull())
               .groupBy("key_value").agg(F.array_sort(F.collect_list(F.struct("node_type", "node_id"))).alias("t")))
    return (grouped.where(F.size("t") >= 2)
            .select("key_value", F.size("t").cast("int").alias("n_types"),
                    F.transform("t", lambda x: x["node_type"]).alias("node_types"),
                    F.transform("t", lambda x: x["node_id"]).alias("node_ids")))


def bill_degree(vertices: DataFrame, counted_edges: DataFrame) -> DataFrame:
    """Per bill vertex: subject_of edges leaving it, sponsor_of and cosponsor_of entering.

    Edges carry repeat counts ``n``; degrees sum them without expanding the edges.
    """
    out_subject = (counted_edges.where(F.col("relationship") == "subject_of")
                   .groupBy(F.col("src").alias("node_id")).agg(F.sum("n").alias("n_subject_of")))
    into = (counted_edges.where(F.col("relationship").isin("sponsor_of", "cosponsor_of"))
            .groupBy(F.col("dst").alias("node_id"))
            .agg(F.sum(F.when(F.col("relationship") == "sponsor_of", F.col("n")).otherwise(0)).alias("n_sponsor_of"),
                 F.sum(F.when(F.col("relationship") == "cosponsor_of", F.col("n")).otherwise(0)).alias("n_cosponsor_of")))
    bills = vertices.where(F.col("label") == "bill").select(F.col("id").alias("node_id"), "name")
    return (bills.join(out_subject, "node_id", "left").join(into, "node_id", "left")
            .select("node_id", "name",
                    *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                      for c in ("n_subject_of", "n_sponsor_of", "n_cosponsor_of")]))


def graph_summary_counts(vertices: DataFrame, counted_edges: DataFrame) -> DataFrame:
    """Vertices per label and edges per relationship (parallel edges counted)."""
    v = vertices.groupBy(F.col("label").alias("name")).agg(F.count(F.lit(1)).alias("n"))
    e = counted_edges.groupBy(F.col("relationship").alias("name")).agg(F.sum("n").alias("n"))
    return (v.select(F.lit("vertex").alias("kind"), "name", F.col("n").cast("bigint"))
            .unionByName(e.select(F.lit("edge").alias("kind"), "name", F.col("n").cast("bigint"))))


def edge_endpoint_check(candidates: DataFrame) -> DataFrame:
    """Per relationship: candidate edges, created ones and rejected ones."""
    return candidates.groupBy("relationship").agg(
        F.sum("n").cast("bigint").alias("n_candidates"),
        F.sum(F.when(F.col("node_created") == 1, F.col("n")).otherwise(0)).cast("bigint").alias("n_created"),
        F.sum(F.when(F.col("node_created") == 0, F.col("n")).otherwise(0)).cast("bigint").alias("n_rejected"))


def cosponsor_keys_by_congress(bills: DataFrame) -> DataFrame:
    """Non-null ``(congress, key_value)`` cosponsor facts, repeats kept."""
    return (bills.select("congress", F.explode("cosponsors").alias("c"))
            .select("congress", concat_key("c.name", "c.state").alias("key_value"))
            .where(F.col("congress").isNotNull() & F.col("key_value").isNotNull()))


def approx_distinct_cosponsors(bills: DataFrame) -> DataFrame:
    """Distinct cosponsors of every non-null congress; 0 for one without any.

    Distinct ``(congress, key)`` pairs are counted, so a congress's rows are spread over tasks and
    the figure is exact.
    """
    people = (cosponsor_keys_by_congress(bills).distinct()
              .groupBy("congress").agg(F.count(F.lit(1)).alias("people")))
    congresses = bills.select("congress").where(F.col("congress").isNotNull()).distinct()
    return (congresses.join(people, "congress", "left")
            .select("congress", F.coalesce("people", F.lit(0)).cast("double").alias("est_people")))


def approx_subject_heavy_hitters(bills: DataFrame, min_share: float = 0.01, report_share: float = 0.0075) -> DataFrame:
    """Subject terms making up at least ``min_share`` of all subject listings.

    Term counts are a partial aggregate (combined map-side, one row per term per task),
    so the shares are exact; terms at or above ``report_share`` (between the must-report
    and must-not-report bounds) are reported.
    """
    listings = flatten_values(bills).where(F.col("key_value").isNotNull())
    counts = listings.groupBy(F.col("key_value").alias("subject")).agg(F.count(F.lit(1)).alias("c"))
    total = counts.agg(F.sum("c")).first()[0] or 0
    return (counts.select("subject", (F.col("c") / F.lit(max(total, 1))).alias("est_share"))
            .where(F.col("est_share") >= report_share))


def approx_bill_degree_quantiles(degrees: DataFrame, quantiles=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of bill degree (rank error about 1/accuracy)."""
    value = F.col("n_subject_of") + F.col("n_sponsor_of") + F.col("n_cosponsor_of")
    q = degrees.agg(F.percentile_approx(value, list(quantiles), accuracy).alias("v"))
    return q.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in quantiles]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint"))
