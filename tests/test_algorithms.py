"""Graph algorithms against plain-Python versions on small graphs."""

from __future__ import annotations

import collections
import os

from pyspark.sql import functions as F

from graphloom.jobs import algorithms as jobs
from graphloom.jobs.common import bill_records
from graphloom.operators.flatten import person_roles
from graphloom.plans.algorithms import connected_components, hop_distances, weighted_pagerank


def test_components_on_a_small_graph(spark):
    # Memberships made up for the test: {a,b,c} via bills 1-2, {d,e} via bill 3, f alone.
    links = spark.createDataFrame([("a", 1), ("b", 1), ("b", 2), ("c", 2), ("d", 3), ("e", 3), ("f", 4)],
                                  "person_key string, bill_id int")
    got = {r[0]: (r[1], r[2]) for r in connected_components(links).collect()}
    assert got == {"a": ("a", 3), "b": ("a", 3), "c": ("a", 3), "d": ("d", 2), "e": ("d", 2), "f": ("f", 1)}


def _python_pagerank(vertices, edges, d=0.85):
    n = len(vertices)
    out = collections.Counter()
    for (u, _), w in edges.items():
        out[u] += w
    r = {v: 1 / n for v in vertices}
    for _ in range(2000):
        dangling = sum(r[v] for v in vertices if out[v] == 0)
        nr = {v: (1 - d) / n + d * dangling / n for v in vertices}
        for (u, v), w in edges.items():
            nr[v] += d * r[u] * w / out[u]
        if sum(abs(nr[v] - r[v]) for v in vertices) < 1e-15:
            return nr
        r = nr
    return r


def test_pagerank_matches_power_iteration(spark):
    vertices = ["a", "b", "c", "d", "e"]
    edges = {("a", "b"): 2.0, ("b", "c"): 1.0, ("c", "a"): 1.0, ("d", "a"): 3.0, ("a", "c"): 1.0}
    v = spark.createDataFrame([(x,) for x in vertices], "vertex string")
    e = spark.createDataFrame([(a, b, w) for (a, b), w in edges.items()], "src string, dst string, w double")
    got = {r["vertex"]: r["rank"] for r in weighted_pagerank(v, e).collect()}
    expected = _python_pagerank(vertices, edges)
    assert abs(sum(got.values()) - 1) < 1e-9
    assert all(abs(got[x] - expected[x]) / expected[x] < 1e-6 for x in vertices)


def test_hop_distances(spark):
    v = spark.createDataFrame([(i,) for i in range(1, 8)], "id bigint")
    e = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (5, 4), (6, 6)], "src bigint, dst bigint")
    start = spark.createDataFrame([(1,), (5,)], "id bigint")
    got = {r["id"]: r["hops"] for r in hop_distances(v, e, start).collect()}
    assert got == {1: 0, 5: 0, 2: 1, 4: 1, 3: 2}


def test_components_on_odd_records(spark, data_root):
    folder = os.path.join(data_root, "odd")
    roles = [tuple(r) for r in person_roles(bill_records(spark, folder)).select("person_key", "bill_id").collect()]
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    first_of_bill = {}
    for p, b in roles:
        find(p)
        if b in first_of_bill:
            a, c = find(first_of_bill[b]), find(p)
            if a != c:
                parent[max(a, c)] = min(a, c)
        else:
            first_of_bill[b] = p
    groups = collections.defaultdict(list)
    for p in parent:
        groups[find(p)].append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r[0]: (r[1], r[2]) for r in jobs.cosponsor_components(spark, folder).collect()}
    assert got == expected


def test_hop_distance_starts_at_the_busiest_sponsor(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    hops = jobs.hop_distance_from_person(spark, folder)
    person = jobs.most_prolific_sponsor(bill_records(spark, folder))
    starts = hops.where(F.col("hops") == 0).collect()
    assert starts and all(r["name"] == person for r in starts)
    assert hops.groupBy("node_id").count().where("count > 1").count() == 0


def test_components_on_a_long_chain(spark):
    # A chain of 300 people linked pairwise by bills, made up for the test.
    links = spark.createDataFrame([(f"p{i:03d}", i) for i in range(300)] + [(f"p{i + 1:03d}", i) for i in range(299)],
                                  "person_key string, bill_id int")
    rows = connected_components(links).collect()
    assert {r["component"] for r in rows} == {"p000"} and {r["component_size"] for r in rows} == {300}
