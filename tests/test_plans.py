"""Plan shape of the graph build: no Python in the hot path, no single-task funnels."""

from __future__ import annotations

import os
import re

from graphloom.jobs.common import bill_records
from graphloom.plans.bill_graph import BillGraph, Lookups, cosponsor_of_candidates, sponsor_of_candidates
from graphloom.session import new_run_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_graph_build_stays_in_the_jvm(spark, data_root):
    g = BillGraph(bill_records(spark, os.path.join(data_root, "sf0.001")), new_run_dir(spark, "plan") + "/s")
    for df in (g.candidates, g.vertices, g.edges):
        plan = _plan(df)
        assert "PythonUDF" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
        assert "SinglePartition" not in plan


def test_scan_prunes_columns(spark, data_root):
    bills = bill_records(spark, os.path.join(data_root, "sf0.001"))
    plan = _plan(bills.select("bill_id", "congress").where("congress = '110'"))
    assert "summary" not in plan.split("ReadSchema")[1].split("\n")[0]
    assert "PushedFilters: [IsNotNull(congress), EqualTo(congress,110)]" in plan


def test_long_keys_turn_the_broadcast_off(spark):
    facts = spark.createDataFrame([("s",)], "subject string")
    for length, hinted in ((10, True), (5000, False)):
        dictionary = spark.createDataFrame([("s" * length, 1, "subject")], "key_value string, node_id bigint, node_type string")
        for resolve in ("key", "typed"):
            joined = Lookups(dictionary, resolve, broadcast_bytes=1000).attach(facts, "subject", "dst", "subject_of", 1, domain="subject")
            assert ("strategy=broadcast" in joined._jdf.queryExecution().analyzed().toString()) == hinted


def test_bills_are_attached_while_facts_are_short(spark):
    dictionary = spark.createDataFrame([("b", 1, "bill"), ("A NY", 2, "sponsor")], "key_value string, node_id bigint, node_type string")
    bills = spark.createDataFrame([("b", ("A", "NY"))], "bill_id string, sponsor struct<name: string, state: string>")
    cosponsors = spark.createDataFrame([("b", "A NY")], "bill_id string, key_value string")
    lookups = Lookups(dictionary)
    for edges in (sponsor_of_candidates(bills, lookups), cosponsor_of_candidates(cosponsors, lookups)):
        # The outermost join comes first in the plan; the one on bill_id shuffles if there are many bills.
        joins = re.findall(r"Join Inner, \((\w+)#", edges._jdf.queryExecution().optimizedPlan().toString())
        assert joins == ["person_key", "bill_id"]
        assert [(r.src, r.dst, r.n) for r in edges.collect()] == [(2, 1, 1)]
