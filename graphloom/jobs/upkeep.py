"""Jobs that load a bill graph from its feed and keep it right afterwards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.versions import BILL_PROPERTY_NAMES, BILL_PROPERTY_SOURCES
from graphloom.jobs.common import bill_records
from graphloom.plans import feed_job, identities, sync
from graphloom.plans.change_log import bill_change_log as changes_of_versions
from graphloom.session import new_run_dir
from graphloom.sinks.files import stage
from graphloom.sinks.published import PublishedTables
from graphloom.sources import json_lines
from graphloom.sources.tables import read_table
from graphloom.sources.tsv import parse_tsv_lines


def _delivered(spark: SparkSession, data_dir: str, run: str) -> DataFrame:
    """The feed's accepted lines as bill records.  Parsed lines are staged, so each is parsed once."""
    judged = stage(json_lines.validate(read_table(spark, data_dir, "bill_json_lines")).select("reason", "v"), f"{run}/judged")
    return stage(judged.where("reason = 'ok'").select(*json_lines.typed_fields(F.col("v"))), f"{run}/delivered")


def bill_feed_to_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bill lines and an earlier dictionary turned into a loaded graph; its edges as stored."""
    run = new_run_dir(spark, "bill_feed_to_store")
    feed_job.load_feed(read_table(spark, data_dir, "bill_json_lines"), parse_tsv_lines(read_table(spark, data_dir, "prior_node_lines")),
                       f"{run}/output", f"{run}/store")
    return feed_job.stored_edges(spark, f"{run}/store")


def legislator_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a legislator with the person it stands for and that person's bills."""
    return identities.legislator_identities(bill_records(spark, data_dir), new_run_dir(spark, "legislator_identities"))


def bill_graph_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bill graph with one node per real bill, subject and legislator, published; its edges."""
    run = new_run_dir(spark, "bill_graph_resolved")
    output = PublishedTables(spark, f"{run}/output")
    output.publish(identities.resolved_graph(bill_records(spark, data_dir), f"{run}/stage"))
    return output.read("edges")


def bill_graph_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """What deliveries, changes and withdrawals do to a loaded graph; applied to it, then returned."""
    run = new_run_dir(spark, "bill_graph_sync")
    old, updates = bill_records(spark, data_dir).select(*sync.RECORD), read_table(spark, data_dir, "bill_updates")
    delivered = _delivered(spark, data_dir, run).select(*sync.RECORD)
    current = sync.current_records(old, delivered, updates, read_table(spark, data_dir, "bill_withdrawals"))
    current = stage(current.select("bill_id", *BILL_PROPERTY_SOURCES), f"{run}/current")
    changes = stage(sync.graph_changes(old, current, delivered, updates, run), f"{run}/changes")
    store = PublishedTables(spark, f"{run}/store")
    sync.load_graph(store, old)
    sync.apply_changes(store, changes)
    return changes.select("kind", "change", "name", "label", "dst_name", "dst_label", "relationship", *BILL_PROPERTY_NAMES)


def bill_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each newer version of a bill changed, over the records and the accepted lines of the feed."""
    delivered = _delivered(spark, data_dir, new_run_dir(spark, "bill_change_log"))
    return changes_of_versions(bill_records(spark, data_dir).unionByName(delivered))
