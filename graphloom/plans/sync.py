"""Bringing a loaded bill graph up to date without building it anew.

What changed is worked out from the bills that changed.  Their old and new records give
two small graphs; what only one of them has is a change, unless a bill that did not change
has it too.  The graph is named by keys: vertices by name and label, edges by those of
both ends, parallel edges as one.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.instants import iso_instant
from graphloom.functions.keys import concat_key, is_created_key
from graphloom.functions.versions import BILL_PROPERTY_NAMES, BILL_PROPERTY_SOURCES, renamed_properties
from graphloom.operators.flatten import flatten_records, flatten_values
from graphloom.operators.lookup import DEFAULT_BROADCAST_BYTES, DEFAULT_BROADCAST_ROWS, ROW_BYTES
from graphloom.operators.nodes import node_keys
from graphloom.plans.feed import bill_updates_merge, latest_versions
from graphloom.sinks.files import stage
from graphloom.sinks.published import PublishedTables

ELEMENT = ["kind", "name", "label", "dst_name", "dst_label", "relationship"]
EDGE = ELEMENT[1:]
# The columns of a bill record that the graph is made of.
RECORD = ["bill_id", "congress", "sponsor", "subjects", "cosponsors", *BILL_PROPERTY_SOURCES]


def current_records(old: DataFrame, delivered: DataFrame, updates: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """The records that stand now.

    Delivered records replace all old ones of their bill.  A bill is gone if it was
    withdrawn after the last change known of it, from its records or from messages.
    """
    records = old.join(delivered.select("bill_id").distinct(), "bill_id", "left_anti").unionByName(delivered)
    changes = records.select("bill_id", "updated_at").unionByName(updates.select("bill_id", "updated_at"))
    notices = (withdrawals.select("bill_id", iso_instant("withdrawn_at").alias("t")).where(F.col("t").isNotNull())
               .groupBy("bill_id").agg(F.max("t").alias("withdrawn")))
    last = (changes.join(notices.select("bill_id"), "bill_id", "left_semi")
            .groupBy("bill_id").agg(F.max(iso_instant("updated_at")).alias("changed")))
    gone = notices.join(last, "bill_id").where(F.col("changed").isNull() | (F.col("withdrawn") > F.col("changed")))
    return records.join(gone.select("bill_id"), "bill_id", "left_anti")


def _edges(facts: DataFrame, src: str, src_label, dst: str, dst_label: str, relationship: str) -> DataFrame:
    return facts.where(is_created_key(src) & is_created_key(dst)).select(
        F.lit("edge").alias("kind"), F.col(src).alias("name"), src_label.alias("label"), F.col(dst).alias("dst_name"),
        F.lit(dst_label).alias("dst_label"), F.lit(relationship).alias("relationship"))


def _people(records: DataFrame) -> DataFrame:
    """Distinct ``bill_id, person, role``: the sponsor and the cosponsors of each bill."""
    return records.select("bill_id", concat_key("sponsor.name", "sponsor.state").alias("person"), F.lit("sponsor").alias("role")) \
        .unionByName(flatten_records(records).select("bill_id", F.col("key_value").alias("person"),
                                                     F.lit("MemberOfCongress").alias("role"))).distinct()


def _memberships(people: DataFrame, records: DataFrame) -> DataFrame:
    congresses = records.select("bill_id", "congress").distinct()
    members = people.join(congresses, "bill_id").select("person", "role", "congress").distinct()
    return _edges(members, "person", F.col("role"), "congress", "congress", "member_of")


def _vertices(records: DataFrame) -> DataFrame:
    none = F.lit(None).cast("string")
    return node_keys(records).where(is_created_key("key_value")).select(
        F.lit("vertex").alias("kind"), F.col("key_value").alias("name"), F.col("node_type").alias("label"),
        none.alias("dst_name"), none.alias("dst_label"), none.alias("relationship"))


def graph_elements(records: DataFrame) -> DataFrame:
    """Every vertex and edge of the typed graph over ``records``, each once.

    Repeats are removed from the short facts behind the elements, so no whole element is shuffled.
    """
    people = _people(records)
    role = F.col("role")
    return reduce(DataFrame.unionByName, [
        _vertices(records),
        _edges(flatten_values(records).select("bill_id", "key_value").distinct(), "bill_id", F.lit("bill"), "key_value", "subject", "subject_of"),
        _edges(people.where(role == "sponsor"), "person", role, "bill_id", "bill", "sponsor_of"),
        _edges(people.where(role != "sponsor"), "person", role, "bill_id", "bill", "cosponsor_of"),
        _memberships(people, records)])


def _elsewhere(records: DataFrame, elements: DataFrame) -> DataFrame:
    """Those of ``elements`` that ``records`` of other bills have too: vertices and memberships."""
    vertices = elements.where("kind = 'vertex' and label != 'bill'").select("name", "label")
    members = elements.where("relationship = 'member_of'").select(*EDGE)
    people = _people(records).join(members.select(F.col("name").alias("person"), F.col("label").alias("role")).distinct(),
                                   ["person", "role"], "left_semi")
    return (_vertices(records).join(vertices, ["name", "label"], "left_semi")
            .unionByName(_memberships(people, records).join(members, EDGE, "left_semi")).distinct())


def graph_changes(old: DataFrame, current: DataFrame, delivered: DataFrame, updates: DataFrame, stage_dir: str) -> DataFrame:
    """What must be added, removed or updated to turn the graph of ``old`` into that of ``current``.

    ``current`` comes from :func:`current_records`; only its ids and properties are read.  A bill that was neither delivered again
    nor withdrawn has the same records in both.  Properties are those of the latest record
    or message; those of the old graph come from its records alone.
    """
    gone = old.select("bill_id").distinct().join(current.select("bill_id").distinct(), "bill_id", "left_anti")
    touched = stage(delivered.select("bill_id").unionByName(gone).distinct(), f"{stage_dir}/touched")
    marked = stage(old.join(touched.withColumn("touched", F.lit(True)), "bill_id", "left"), f"{stage_dir}/marked")
    # Of the touched bills only delivered ones can still stand, and these have no other records.
    standing = stage(delivered.join(current.select("bill_id").distinct(), "bill_id", "left_semi"), f"{stage_dir}/standing")
    before = graph_elements(marked.where("touched")).withColumn("was", F.lit(1)).withColumn("is", F.lit(0))
    after = graph_elements(standing).withColumn("was", F.lit(0)).withColumn("is", F.lit(1))
    differ = (before.unionByName(after).groupBy(*ELEMENT).agg(F.max("was").alias("was"), F.max("is").alias("is"))
              .where("was != is"))
    differ = stage(differ, f"{stage_dir}/differ")
    shared = stage(_elsewhere(marked.where("touched is null"), differ), f"{stage_dir}/shared")
    same = reduce(lambda a, b: a & b, [F.col(f"d.{c}").eqNullSafe(F.col(f"s.{c}")) for c in ELEMENT])
    changes = differ.alias("d").join(shared.alias("s"), same, "left_anti").select(
        *ELEMENT, F.when(F.col("is") == 1, "add").otherwise("remove").alias("change"))

    named = touched.unionByName(updates.select("bill_id")).distinct()
    new, _ = bill_updates_merge(current.join(named, "bill_id", "left_semi"), updates)
    new = stage(new.select(F.col("bill_id").alias("name"), F.struct(*BILL_PROPERTY_NAMES).alias("new")), f"{stage_dir}/properties")
    was = latest_versions(old.join(named, "bill_id", "left_semi")).select(
        F.col("bill_id").alias("name"), F.struct(*renamed_properties("v")).alias("old"))
    updated = new.join(was, "name").where(is_created_key("name") & ~F.col("new").eqNullSafe(F.col("old")))
    none = F.lit(None).cast("string")
    updated = updated.select(F.lit("vertex").alias("kind"), F.lit("update").alias("change"), "name", F.lit("bill").alias("label"),
                             *[none.alias(c) for c in ELEMENT[3:]], *[F.col(f"new.{p}").alias(p) for p in BILL_PROPERTY_NAMES])
    added_bill = (F.col("kind") == "vertex") & (F.col("label") == "bill") & (F.col("change") == "add")
    added = changes.where(added_bill).join(new, "name", "left").select(
        *updated.columns[:7], *[F.col(f"new.{p}").alias(p) for p in BILL_PROPERTY_NAMES])
    others = changes.where(~added_bill).select(*updated.columns[:7], *[none.alias(p) for p in BILL_PROPERTY_NAMES])
    return updated.unionByName(added).unionByName(others)


def load_graph(store: PublishedTables, records: DataFrame) -> None:
    """Load the typed graph of ``records`` into a store: ``vertices`` with properties, and ``edges``."""
    elements = graph_elements(records)
    properties = latest_versions(records).select(F.col("bill_id").alias("name"), F.lit("bill").alias("label"), *renamed_properties("v"))
    store.publish({"vertices": elements.where("kind = 'vertex'").select("name", "label").join(properties, ["name", "label"], "left"),
                   "edges": elements.where("kind = 'edge'").select(*EDGE)})


def apply_changes(store: PublishedTables, changes: DataFrame) -> None:
    """Publish the stored graph with ``changes`` applied; applying them again changes nothing.

    Every vertex and edge named by a change is taken out, then the added and updated ones
    are put in.  Edges of a removed vertex go with it.  The removed vertices are sent to every
    executor unless they are very many, so the edges are not shuffled for each end.
    """
    vertices, edges = store.read("vertices"), store.read("edges")
    of_vertices, of_edges = changes.where("kind = 'vertex'"), changes.where("kind = 'edge'")
    new_vertices = (vertices.join(of_vertices, ["name", "label"], "left_anti")
                    .unionByName(of_vertices.where("change != 'remove'").select(*vertices.columns)))
    new_edges = edges.join(of_edges, EDGE, "left_anti").unionByName(of_edges.where("change = 'add'").select(*EDGE))
    removed = of_vertices.where("change = 'remove'").select("name", "label")
    rows, size = removed.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("name") + ROW_BYTES), F.lit(0))).first()
    if rows <= DEFAULT_BROADCAST_ROWS and size <= DEFAULT_BROADCAST_BYTES:
        removed = F.broadcast(removed)
    new_edges = new_edges.join(removed, ["name", "label"], "left_anti").join(
        removed.select(F.col("name").alias("dst_name"), F.col("label").alias("dst_label")), ["dst_name", "dst_label"], "left_anti")
    store.publish({"vertices": new_vertices, "edges": new_edges.select(*EDGE)})
