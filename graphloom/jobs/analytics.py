"""Jobs analysing bill records, the built graph and the change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.jobs.common import bill_graph, bill_records
from graphloom.operators.nodes import node_keys
from graphloom.plans import analytics, feed
from graphloom.plans import dictionary as dictionary_plans
from graphloom.session import new_run_dir
from graphloom.sources.tables import read_table
from graphloom.sources.tsv import parse_tsv_lines


def member_congress_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bills sponsored and cosponsored per legislator and congress."""
    return analytics.member_congress_activity(bill_records(spark, data_dir))


def top_sponsors_per_congress(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most prolific sponsors of each congress."""
    return analytics.top_sponsors_per_congress(bill_records(spark, data_dir))


def subject_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bills listing each subject term."""
    return analytics.subject_frequency(bill_records(spark, data_dir))


def subject_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject pairs listed together on at least two bills."""
    return analytics.subject_cooccurrence(bill_records(spark, data_dir))


def cosponsor_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of people on the same bill, weighted by shared bills."""
    return analytics.cosponsor_pairs(bill_records(spark, data_dir))


def people_both_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who both sponsor and cosponsor."""
    return analytics.people_both_roles(bill_records(spark, data_dir))


def bills_without_subjects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills that get no subject edge."""
    return analytics.bills_without_subjects(bill_records(spark, data_dir))


def duplicate_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bills delivered more than once, with copies and distinct versions."""
    return analytics.duplicate_bills(bill_records(spark, data_dir))


def key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node keys shared by several node types."""
    return analytics.key_collisions(bill_graph(spark, data_dir, "key_collisions").dictionary)


def bill_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject, sponsor and cosponsor edge counts per bill vertex."""
    g = bill_graph(spark, data_dir, "bill_degree")
    return analytics.bill_degree(g.vertices, g.counted_edges)


def graph_summary_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices per label and edges per relationship."""
    g = bill_graph(spark, data_dir, "graph_summary_counts")
    return analytics.graph_summary_counts(g.vertices, g.counted_edges)


def edge_endpoint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Created and rejected candidate edges per relationship."""
    return analytics.edge_endpoint_check(bill_graph(spark, data_dir, "edge_endpoint_check").candidates)


def approx_distinct_cosponsors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct cosponsoring legislators per congress."""
    return analytics.approx_distinct_cosponsors(bill_records(spark, data_dir))


def approx_subject_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subject terms with at least 1% of all subject listings, with their shares."""
    return analytics.approx_subject_heavy_hitters(bill_records(spark, data_dir))


def approx_bill_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of bill degree."""
    g = bill_graph(spark, data_dir, "approx_bill_degree_quantiles")
    return analytics.approx_bill_degree_quantiles(analytics.bill_degree(g.vertices, g.counted_edges))


def late_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change messages that arrived after a newer change of the same bill."""
    return feed.late_updates(read_table(spark, data_dir, "bill_updates"))


def bill_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per bill, its status changes in event-time order."""
    return feed.bill_status_history(read_table(spark, data_dir, "bill_updates"))


def bill_updates_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest known seven properties per bill from records and change messages (written)."""
    merged, unknown = feed.bill_updates_merge(bill_records(spark, data_dir),
                                              read_table(spark, data_dir, "bill_updates"))
    out = new_run_dir(spark, "bill_updates_merge")
    merged.write.mode("overwrite").parquet(f"{out}/bill_properties")
    unknown.write.mode("overwrite").parquet(f"{out}/unknown_bill_messages")
    return spark.read.parquet(f"{out}/bill_properties")


def prior_dictionary_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """An earlier node dictionary compared with the current one."""
    prior = parse_tsv_lines(read_table(spark, data_dir, "prior_node_lines"))
    return dictionary_plans.prior_dictionary_diff(prior, bill_graph(spark, data_dir, "prior_dictionary_diff").dictionary)


def node_dictionary_extend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current keys merged into an earlier dictionary, old ids kept, new ids appended."""
    prior = parse_tsv_lines(read_table(spark, data_dir, "prior_node_lines"))
    return dictionary_plans.extend_dictionary(prior, node_keys(bill_records(spark, data_dir)),
                                              new_run_dir(spark, "node_dictionary_extend"))
