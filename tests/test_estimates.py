"""Estimates stay within their stated error of exact values computed by DuckDB."""

from __future__ import annotations

import os

from graphloom.jobs import analytics, analytics_sql, graph_sql
from tests.conftest import duckdb_over


def test_distinct_cosponsors_exact(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    exact = dict(duckdb_over(folder).execute(analytics_sql.APPROX_DISTINCT_COSPONSORS_SQL).fetchall())
    got = {r["congress"]: r["est_people"] for r in analytics.approx_distinct_cosponsors(spark, folder).collect()}
    assert set(got) == set(exact)
    for congress, true in exact.items():
        assert got[congress] == true


def test_heavy_hitters_bounds(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    con = duckdb_over(folder)
    shares = dict(con.execute(graph_sql.over_bill_records(
        "SELECT key_value, count(*) / sum(count(*)) OVER () FROM subj WHERE key_value IS NOT NULL "
        "GROUP BY key_value")).fetchall())
    got = {r["subject"]: r["est_share"] for r in analytics.approx_subject_heavy_hitters(spark, folder).collect()}
    assert {s for s, v in shares.items() if v >= 0.01} <= set(got)
    assert all(shares[s] >= 0.005 and abs(v - shares[s]) <= 0.05 * shares[s] for s, v in got.items())


def test_degree_quantiles_rank_error(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    degrees = sorted(r[0] for r in duckdb_over(folder).execute(graph_sql.over_bill_records(
        "SELECT (SELECT count(*) FROM edges e WHERE (e.relationship = 'subject_of' AND e.src = v.node_id) OR "
        "(e.relationship IN ('sponsor_of', 'cosponsor_of') AND e.dst = v.node_id)) FROM vert v "
        "WHERE v.node_type = 'bill'")).fetchall())
    n = len(degrees)
    got = {r["q"]: r["value"] for r in analytics.approx_bill_degree_quantiles(spark, folder).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        ranks = [i + 1 for i, d in enumerate(degrees) if d == value]
        assert ranks and any((q - 0.01) * n <= r <= (q + 0.01) * n for r in ranks)
