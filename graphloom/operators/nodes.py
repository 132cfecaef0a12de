"""Node keys, the dense node dictionary, node creation and bill property updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.keys import concat_key, is_created_key
from graphloom.functions.versions import BILL_PROPERTY_NAMES, renamed_properties, version_rank
from graphloom.operators.flatten import flatten_records, flatten_values
from graphloom.operators.ids import dense_ids

# Node types, in the order their ids are assigned.
NODE_TYPES = ("congress", "subject", "bill", "sponsor", "MemberOfCongress")


def node_type_rank(col: str = "node_type"):
    """0-based position of a node type in :data:`NODE_TYPES`."""
    return F.array_position(F.array(*[F.lit(t) for t in NODE_TYPES]), F.col(col))


def tagged_key_lists(bills: DataFrame, subjects: DataFrame | None = None) -> list[DataFrame]:
    """The five key lists ``(key_value, node_type)`` with duplicates, one per node type."""
    subjects = flatten_values(bills) if subjects is None else subjects
    cosponsors = flatten_records(bills)
    return [
        bills.select(F.col("congress").alias("key_value"), F.lit("congress").alias("node_type")),
        subjects.select("key_value", F.lit("subject").alias("node_type")),
        bills.select(F.col("bill_id").alias("key_value"), F.lit("bill").alias("node_type")),
        bills.select(concat_key("sponsor.name", "sponsor.state").alias("key_value"),
                     F.lit("sponsor").alias("node_type")),
        cosponsors.select("key_value", F.lit("MemberOfCongress").alias("node_type")),
    ]


def node_keys(bills: DataFrame, subjects: DataFrame | None = None) -> DataFrame:
    """Distinct ``(key_value, node_type)`` pairs of the five node sources.

    One aggregate over the union; partial aggregation removes duplicates map-side before
    the shuffle.  A null key is kept once per type.
    """
    lists = tagged_key_lists(bills, subjects)
    union = lists[0]
    for other in lists[1:]:
        union = union.unionByName(other)
    return union.distinct()


def node_dictionary(keys: DataFrame, stage_path: str | None = None) -> DataFrame:
    """Give each ``(key_value, node_type)`` a dense id 1..N.

    Order: node type as in :data:`NODE_TYPES`, then key ascending by code point with null
    first.  The ids do not depend on input order or partitioning.
    """
    ranked = keys.withColumn("_type_rank", node_type_rank())
    numbered = dense_ids(ranked, [F.col("_type_rank").asc(), F.col("key_value").asc_nulls_first()],
                         "node_id", stage_path=stage_path)
    return numbered.select("key_value", "node_id", "node_type")


def create_nodes(dictionary: DataFrame) -> DataFrame:
    """Dictionary rows with ``node_created``: 1 for a non-null, non-empty key, else 0."""
    return dictionary.select("key_value", "node_id", "node_type",
                             is_created_key("key_value").cast("int").alias("node_created"))


def latest_bill_versions(bills: DataFrame) -> DataFrame:
    """Per bill_id, the winning version of its seven properties (``bill_id, v``).

    ``max`` over the ranking struct is a partial aggregate, so duplicates collapse
    map-side before the shuffle on bill_id.
    """
    return bills.groupBy("bill_id").agg(F.max(version_rank()).alias("v"))


def bill_matches(dictionary: DataFrame, bills: DataFrame) -> DataFrame:
    """Every dictionary row paired with each record whose bill_id equals its key.

    Node types play no part; a null key never matches.
    """
    props = ["official_title", "updated_at", "bill_type", "number", "introduced_at", "status", "status_at"]
    return (dictionary.join(bills.select("bill_id", *props),
                            dictionary["key_value"] == bills["bill_id"], "inner")
            .select("key_value", "node_id", "node_type", "bill_id", *props))


def update_node_properties(dictionary: DataFrame, bills: DataFrame) -> DataFrame:
    """One row per node id with a matching record: the winning seven properties.

    Records are reduced to their winning version per bill_id before the join, so the
    join sees one row per bill instead of every delivery.  Ids that are null or 0 are
    never updated.  A null in the winner stays null.
    """
    winners = latest_bill_versions(bills)
    joined = dictionary.join(winners, dictionary["key_value"] == winners["bill_id"], "inner")
    ok = F.col("node_id").isNotNull() & (F.col("node_id") != 0)
    return joined.where(ok).select("node_id", *renamed_properties("v"))


def node_update_statuses(dictionary: DataFrame, bills: DataFrame) -> DataFrame:
    """One 0/1 ``nodeUpdated`` status per candidate pair of :func:`bill_matches`."""
    pairs = bill_matches(dictionary, bills)
    ok = F.col("node_id").isNotNull() & (F.col("node_id") != 0)
    return pairs.select(ok.cast("int").alias("nodeUpdated"))


def create_labelled_nodes(dictionary: DataFrame, bills: DataFrame) -> DataFrame:
    """Bill nodes carrying a real label ``[bill]`` and the seven properties in one step."""
    winners = latest_bill_versions(bills)
    nodes = dictionary.where((F.col("node_type") == "bill") & is_created_key("key_value"))
    return (nodes.join(winners, nodes["key_value"] == winners["bill_id"], "left")
            .select("node_id", F.col("key_value").alias("name"),
                    F.array(F.lit("bill")).alias("labels"),
                    F.lit(None).cast("string").alias("label"),
                    *renamed_properties("v")))


def vertices(nodes: DataFrame, properties: DataFrame) -> DataFrame:
    """Created nodes with name, label, empty real labels and their bill properties."""
    created = nodes.where(F.col("node_created") == 1).select(
        F.col("node_id").alias("id"), F.col("key_value").alias("name"),
        F.col("node_type").alias("label"))
    props = properties.withColumnRenamed("node_id", "id")
    return (created.join(props, "id", "left")
            .select("id", "name", "label", F.array().cast("array<string>").alias("labels"),
                    *BILL_PROPERTY_NAMES))
