"""Each job equals its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from graphloom.jobs import (
    algorithms,
    algorithms_sql,
    analytics,
    analytics_sql,
    graph,
    graph_sql,
    io,
    io_sql,
    relational,
    relational_sql,
    upkeep,
    upkeep_sql,
)
from tests.conftest import duckdb_over, rows_of, sql_rows

CASES = {
    "bill_feed_to_store": (upkeep.bill_feed_to_store, upkeep_sql.BILL_FEED_TO_STORE_SQL),
    "legislator_identities": (upkeep.legislator_identities, upkeep_sql.LEGISLATOR_IDENTITIES_SQL),
    "bill_graph_resolved": (upkeep.bill_graph_resolved, upkeep_sql.BILL_GRAPH_RESOLVED_SQL),
    "bill_change_log": (upkeep.bill_change_log, upkeep_sql.BILL_CHANGE_LOG_SQL),
    "bill_graph_sync": (upkeep.bill_graph_sync, upkeep_sql.BILL_GRAPH_SYNC_SQL),
    "node_keys": (graph.node_keys, graph_sql.NODE_KEYS_SQL),
    "node_dictionary": (graph.node_dictionary, graph_sql.NODE_DICTIONARY_SQL),
    "dense_ids": (graph.dense_ids, graph_sql.DENSE_IDS_SQL),
    "create_nodes": (graph.create_nodes, graph_sql.CREATE_NODES_SQL),
    "create_labelled_nodes": (graph.create_labelled_nodes, graph_sql.CREATE_LABELLED_NODES_SQL),
    "update_node_properties": (graph.update_node_properties, graph_sql.UPDATE_NODE_PROPERTIES_SQL),
    "inner_join": (graph.inner_join, graph_sql.INNER_JOIN_SQL),
    "create_relationships": (graph.create_relationships, graph_sql.CREATE_RELATIONSHIPS_SQL),
    "edges_subject_of": (graph.edges_subject_of, graph_sql.EDGES_SUBJECT_OF_SQL),
    "edges_sponsor_of": (graph.edges_sponsor_of, graph_sql.EDGES_SPONSOR_OF_SQL),
    "edges_cosponsor_of": (graph.edges_cosponsor_of, graph_sql.EDGES_COSPONSOR_OF_SQL),
    "edges_member_of_sponsor": (graph.edges_member_of_sponsor, graph_sql.EDGES_MEMBER_OF_SPONSOR_SQL),
    "edges_member_of_cosponsor": (graph.edges_member_of_cosponsor, graph_sql.EDGES_MEMBER_OF_COSPONSOR_SQL),
    "bill_vertices": (graph.bill_vertices, graph_sql.BILL_VERTICES_SQL),
    "bill_vertices_current": (graph.bill_vertices_current, graph_sql.BILL_VERTICES_CURRENT_SQL),
    "hop_distance_from_person": (algorithms.hop_distance_from_person, algorithms_sql.HOP_DISTANCE_FROM_PERSON_SQL),
    "cosponsor_components": (algorithms.cosponsor_components, algorithms_sql.COSPONSOR_COMPONENTS_SQL),
    "resolve_endpoints": (graph.resolve_endpoints, graph_sql.RESOLVE_ENDPOINTS_SQL),
    "bridge_join": (graph.bridge_join, graph_sql.BRIDGE_JOIN_SQL),
    "bill_graph_build": (graph.bill_graph_build, graph_sql.BILL_GRAPH_BUILD_SQL),
    "bill_graph_typed": (graph.bill_graph_typed, graph_sql.BILL_GRAPH_TYPED_SQL),
    "bill_graph_dedup": (graph.bill_graph_dedup, graph_sql.BILL_GRAPH_DEDUP_SQL),
    "bill_graph_restart": (graph.bill_graph_restart, graph_sql.BILL_GRAPH_BUILD_SQL),
    "audit_outputs": (graph.audit_outputs, graph_sql.AUDIT_OUTPUTS_SQL),
    "graph_export": (graph.graph_export, graph_sql.GRAPH_EXPORT_SQL),
    "flatten_values": (relational.flatten_values, relational_sql.FLATTEN_VALUES_SQL),
    "flatten_records": (relational.flatten_records, relational_sql.FLATTEN_RECORDS_SQL),
    "map_lookup": (relational.map_lookup, relational_sql.MAP_LOOKUP_SQL),
    "concat_key": (relational.concat_key, relational_sql.CONCAT_KEY_SQL),
    "literal_tag": (relational.literal_tag, relational_sql.LITERAL_TAG_SQL),
    "project_rename": (relational.project_rename, relational_sql.PROJECT_RENAME_SQL),
    "distinct_rows": (relational.distinct_rows, relational_sql.DISTINCT_ROWS_SQL),
    "union_all": (relational.union_all, relational_sql.UNION_ALL_SQL),
    "group_flatten": (relational.group_flatten, relational_sql.GROUP_FLATTEN_SQL),
    "order_by": (relational.order_by, relational_sql.ORDER_BY_SQL),
    "union_distinct": (relational.union_distinct, relational_sql.UNION_DISTINCT_SQL),
    "tsv_scan": (io.tsv_scan, analytics_sql.TSV_SCAN_SQL),
    "bill_json_validate": (io.bill_json_validate, io_sql.BILL_JSON_VALIDATE_SQL),
    "json_scan_typed": (io.json_scan_typed, io_sql.JSON_SCAN_TYPED_SQL),
    "bill_json_ingest": (io.bill_json_ingest, io_sql.BILL_JSON_INGEST_SQL),
    "tsv_sink": (io.tsv_sink, graph_sql.NODE_DICTIONARY_SQL),
    "stage_roundtrip": (io.stage_roundtrip, relational_sql.FLATTEN_VALUES_SQL),
    "member_congress_activity": (analytics.member_congress_activity, analytics_sql.MEMBER_CONGRESS_ACTIVITY_SQL),
    "top_sponsors_per_congress": (analytics.top_sponsors_per_congress, analytics_sql.TOP_SPONSORS_PER_CONGRESS_SQL),
    "subject_frequency": (analytics.subject_frequency, analytics_sql.SUBJECT_FREQUENCY_SQL),
    "subject_cooccurrence": (analytics.subject_cooccurrence, analytics_sql.SUBJECT_COOCCURRENCE_SQL),
    "cosponsor_pairs": (analytics.cosponsor_pairs, analytics_sql.COSPONSOR_PAIRS_SQL),
    "people_both_roles": (analytics.people_both_roles, analytics_sql.PEOPLE_BOTH_ROLES_SQL),
    "bills_without_subjects": (analytics.bills_without_subjects, analytics_sql.BILLS_WITHOUT_SUBJECTS_SQL),
    "duplicate_bills": (analytics.duplicate_bills, analytics_sql.DUPLICATE_BILLS_SQL),
    "key_collisions": (analytics.key_collisions, analytics_sql.KEY_COLLISIONS_SQL),
    "bill_degree": (analytics.bill_degree, analytics_sql.BILL_DEGREE_SQL),
    "graph_summary_counts": (analytics.graph_summary_counts, analytics_sql.GRAPH_SUMMARY_COUNTS_SQL),
    "edge_endpoint_check": (analytics.edge_endpoint_check, analytics_sql.EDGE_ENDPOINT_CHECK_SQL),
    "late_updates": (analytics.late_updates, analytics_sql.LATE_UPDATES_SQL),
    "bill_status_history": (analytics.bill_status_history, analytics_sql.BILL_STATUS_HISTORY_SQL),
    "bill_updates_merge": (analytics.bill_updates_merge, analytics_sql.BILL_UPDATES_MERGE_SQL),
    "prior_dictionary_diff": (analytics.prior_dictionary_diff, analytics_sql.PRIOR_DICTIONARY_DIFF_SQL),
    "node_dictionary_extend": (analytics.node_dictionary_extend, analytics_sql.NODE_DICTIONARY_EXTEND_SQL),
}

# The odd tables (nulls, repeated rows and keys) run the whole list; the graph core also
# runs on the smallest scale factor.
CORE = ["node_dictionary", "bill_graph_build", "bill_graph_typed", "bill_vertices", "update_node_properties",
        "create_relationships", "member_congress_activity", "cosponsor_pairs"]


def _odd(data_root: str) -> str:
    return os.path.join(data_root, "odd")


def _check(spark, folder, name):
    job, sql = CASES[name]
    df = job(spark, folder)
    cols, expected = sql_rows(duckdb_over(folder), sql)
    assert df.columns == cols
    got = rows_of(df)
    assert got == expected, f"{name}: {sum(got.values())} rows vs {sum(expected.values())}"


@pytest.mark.parametrize("name", sorted(CASES))
def test_odd_tables(spark, data_root, name):
    _check(spark, _odd(data_root), name)


@pytest.mark.parametrize("name", CORE)
def test_smallest_scale(spark, data_root, name):
    _check(spark, f"{data_root}/sf0.001", name)
