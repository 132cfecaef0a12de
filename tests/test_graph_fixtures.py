"""Small hand-worked bill sets: ids, vertices and edge counts under each option.

The records are invented for the tests.  Baker both sponsors and cosponsors, Cole
cosponsors twice in one congress, Diaz has no state, and the last bill repeats a subject
and lists an empty one.
"""

from __future__ import annotations

import collections
import json

import pytest
from pyspark.sql import functions as F

from graphloom.plans.bill_graph import BillGraph
from graphloom.session import new_run_dir
from graphloom.sources.bills import read_bills

BASE = [
    {"bill_id": "hr1-109", "congress": "109", "official_title": "First bill.",
     "updated_at": "2013-07-19T20:02:15-04:00", "bill_type": "hr", "number": "1", "introduced_at": "2005-01-04",
     "status": "REFERRED", "status_at": "2005-01-04", "sponsor": {"name": "Adams, Ann", "state": "NY", "district": "10"},
     "subjects": ["Health", "Taxation"],
     "cosponsors": [{"name": "Baker, Bo", "state": "CA", "district": "3"}, {"name": "Cole, Cy", "state": "TX", "district": "7"}]},
    {"bill_id": "hr2-109", "congress": "109", "sponsor": {"name": "Baker, Bo", "state": "CA", "district": "3"},
     "subjects": ["Health"], "cosponsors": [{"name": "Cole, Cy", "state": "TX", "district": "7"}]},
    {"bill_id": "s1-110", "congress": "110", "sponsor": {"name": "Adams, Ann", "state": "NY", "district": None},
     "subjects": [], "cosponsors": []},
    {"bill_id": "s2-110", "congress": "110", "sponsor": {"name": "Diaz, Di"}, "subjects": ["Health", "Health", ""],
     "cosponsors": []},
]
DUPLICATE = BASE + [BASE[1]]
COLLISION = BASE + [{"bill_id": "s3-110", "congress": "110", "sponsor": {"name": "Adams, Ann", "state": "NY"},
                     "subjects": ["109"], "cosponsors": []}]

# fixture, resolve -> (ids, E1..E5, all edges, edges with dedupe)
EXPECTED = {
    ("base", "key"): (14, [5, 4, 4, 4, 4], 21, 17),
    ("base", "typed"): (14, [5, 3, 3, 3, 3], 17, 15),
    ("duplicate", "key"): (14, [6, 6, 5, 10, 7], 34, 17),
    ("duplicate", "typed"): (14, [6, 4, 4, 6, 6], 26, 15),
    ("collision", "key"): (16, [7, 5, 4, 8, 8], 32, 24),
    ("collision", "typed"): (16, [6, 4, 3, 4, 3], 20, 17),
}
KINDS = ["subject_of", "sponsor_of", "cosponsor_of", "member_of_sponsor", "member_of_cosponsor"]


def _bills(spark, tmp_path, records):
    path = tmp_path / "bills.jsonl"
    path.write_text("\n".join(json.dumps(r) for r in records) + "\n", encoding="utf-8")
    return read_bills(spark, str(path))


@pytest.mark.parametrize("fixture,resolve", sorted(EXPECTED))
def test_counts(spark, tmp_path, fixture, resolve):
    records = {"base": BASE, "duplicate": DUPLICATE, "collision": COLLISION}[fixture]
    bills = _bills(spark, tmp_path, records)
    ids, per_kind, total, deduped = EXPECTED[(fixture, resolve)]
    g = BillGraph(bills, new_run_dir(spark, "fixture") + "/stage", resolve=resolve)
    assert g.dictionary.count() == ids
    created = g.candidates.where(F.col("node_created") == 1)
    sums = {r["edge_kind"]: r["n"] for r in created.groupBy("edge_kind").agg(F.sum("n").alias("n")).collect()}
    assert [sums.get(k, 0) for k in KINDS] == per_kind
    assert g.edges.count() == total
    d = BillGraph(bills, new_run_dir(spark, "fixture") + "/stage", resolve=resolve, dedupe=True)
    assert d.edges.count() == deduped


def test_base_dictionary_and_edges(spark, tmp_path):
    g = BillGraph(_bills(spark, tmp_path, BASE), new_run_dir(spark, "fixture") + "/stage")
    dictionary = {r["node_id"]: (r["key_value"], r["node_type"]) for r in g.dictionary.collect()}
    assert dictionary == {
        1: ("109", "congress"), 2: ("110", "congress"), 3: (None, "subject"), 4: ("Health", "subject"),
        5: ("Taxation", "subject"), 6: ("hr1-109", "bill"), 7: ("hr2-109", "bill"), 8: ("s1-110", "bill"),
        9: ("s2-110", "bill"), 10: (None, "sponsor"), 11: ("Adams, Ann NY", "sponsor"),
        12: ("Baker, Bo CA", "sponsor"), 13: ("Baker, Bo CA", "MemberOfCongress"),
        14: ("Cole, Cy TX", "MemberOfCongress")}
    assert sorted(r["id"] for r in g.vertices.collect()) == [1, 2, 4, 5, 6, 7, 8, 9, 11, 12, 13, 14]
    edges = collections.Counter((r["src"], r["dst"], r["relationship"]) for r in g.edges.collect())
    assert edges[(9, 4, "subject_of")] == 2
    assert edges[(13, 7, "sponsor_of")] == 1 and edges[(12, 6, "cosponsor_of")] == 1
    assert edges[(14, 1, "member_of")] == 2
    # every edge endpoint is a vertex
    vertex_ids = {r["id"] for r in g.vertices.collect()}
    assert all(s in vertex_ids and d in vertex_ids for s, d, _ in edges)


def test_typed_edges_are_a_sub_multiset(spark, tmp_path):
    bills = _bills(spark, tmp_path, COLLISION)
    key = collections.Counter(tuple(r) for r in BillGraph(bills, new_run_dir(spark, "f") + "/s").edges.collect())
    typed = collections.Counter(tuple(r) for r in
                                BillGraph(bills, new_run_dir(spark, "f") + "/s", resolve="typed").edges.collect())
    assert not typed - key


def test_latest_version_wins_and_nulls_overwrite(spark, tmp_path):
    records = [
        {"bill_id": "hr9-110", "congress": "110", "official_title": "Old", "updated_at": "2013-07-19T23:00:00Z"},
        {"bill_id": "hr9-110", "congress": "110", "official_title": None, "updated_at": "2013-07-19T20:02:15-04:00"},
        {"bill_id": "hr9-110", "congress": "110", "official_title": "Undated", "updated_at": "07/30/2013"},
    ]
    g = BillGraph(_bills(spark, tmp_path, records), new_run_dir(spark, "f") + "/s")
    props = g.properties.collect()
    assert len(props) == 1
    assert props[0]["title"] is None and props[0]["updateDate"] == "2013-07-19T20:02:15-04:00"


def test_creation_guards(spark):
    from graphloom.operators.nodes import create_nodes
    from graphloom.plans.bill_graph import with_edge_status
    d = spark.createDataFrame([(None, 1, "subject"), ("", 2, "subject"), (" ", 3, "subject"), ("0", 4, "subject")],
                              "key_value string, node_id bigint, node_type string")
    assert [r["node_created"] for r in create_nodes(d).orderBy("node_id").collect()] == [0, 0, 1, 1]
    c = spark.createDataFrame([(None, "a", 6, "b"), (0, "a", 6, "b"), (11, "a", 6, "b"), (11, "a", 6, "")],
                              "src bigint, src_name string, dst bigint, dst_name string")
    assert [r["node_created"] for r in with_edge_status(c).collect()] == [0, 0, 1, 0]
