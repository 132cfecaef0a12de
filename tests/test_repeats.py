"""Counted rows are expanded in chunks of bounded size; congresses without people stay."""

from __future__ import annotations

import collections

from pyspark.sql import functions as F

from graphloom.operators.lookup import expand_repeats, expand_stored_repeats, repeat_chunks
from graphloom.plans.analytics import approx_distinct_cosponsors
from graphloom.plans.change_log import bill_change_log
from graphloom.plans.job import BillGraphJob
from graphloom.sources.bills import BILL_SCHEMA, conform_bills
from graphloom.sources.tsv import parse_tsv_lines


def test_large_count_is_spread(spark):
    df = spark.createDataFrame([("a", 25_000), ("b", 1), ("c", 0)], "k string, n bigint")
    out = expand_repeats(df, chunk=1000)
    assert {r.k: r["count"] for r in out.groupBy("k").count().collect()} == {"a": 25_000, "b": 1}
    assert out.where("k = 'a'").select(F.spark_partition_id().alias("p")).distinct().count() > 1


def test_count_beyond_an_int(spark):
    total = 3 * 2**31
    chunks = repeat_chunks(spark.createDataFrame([("a", total)], "k string, n bigint"), chunk=10**7)
    row = chunks.agg(F.sum("n"), F.max("n")).first()
    assert tuple(row) == (total, 10**7)


def test_congress_without_cosponsors(spark):
    bills = spark.createDataFrame([("113", [("A", "NY")]), ("114", []), ("115", None), (None, [("B", "NY")])],
                                  "congress string, cosponsors array<struct<name: string, state: string>>")
    assert {tuple(r) for r in approx_distinct_cosponsors(bills).collect()} == {("113", 1.0), ("114", 0.0), ("115", 0.0)}


def test_id_with_carriage_return_is_null(spark):
    lines = spark.createDataFrame([(1, "k\t7\r"), (2, "k\t7"), (3, "k\t-7\tbill")], "line_id bigint, line string")
    assert [r.node_id for r in parse_tsv_lines(lines).orderBy("line_id").collect()] == [None, 7, -7]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_stored_rows_are_repeated_where_they_are_read(spark, tmp_path):
    counts = {"a": 1, "b": 16, "c": 17, "d": 25_000, "e": 0, "f": None}
    spark.createDataFrame(list(counts.items()), "k string, n bigint").write.parquet(f"{tmp_path}/t")
    out = expand_stored_repeats(spark.read.parquet(f"{tmp_path}/t"), chunk=1000)
    assert {r.k: r["count"] for r in out.groupBy("k").count().collect()} == {k: n for k, n in counts.items() if n}
    moved = _plan(out).split("RoundRobinPartitioning")
    assert len(moved) == 2 and "(n#" in moved[1] and "> 16)" in moved[1]


def test_single_edges_are_not_dealt_out(spark, tmp_path):
    person = ("A", "NY", "1")
    rows = [(f"hr{i}-113", "113", (None, None, "A", "NY", None, "1"), ["x", "x"], [person, person]) for i in (1, 1, 2)]
    bills = conform_bills(spark.createDataFrame(
        rows, "bill_id string, congress string, sponsor struct<title: string, thomas_id: string, name: string, state: string, "
              "type: string, district: string>, subjects array<string>, cosponsors array<struct<name: string, state: string, "
              "district: string>>").selectExpr("*", *[f"cast(null as {f.dataType.simpleString()}) as `{f.name}`" for f in BILL_SCHEMA
                                                      if f.name not in ("bill_id", "congress", "sponsor", "subjects", "cosponsors")]))
    edges = BillGraphJob(bills, str(tmp_path), dedupe=True).edges
    got = [tuple(r) for r in edges.collect()]
    # Two people's nodes share a key, so each of their edges leaves from both.
    kinds = collections.Counter(e[-1] for e in got)
    assert len(set(got)) == len(got) and kinds == {"subject_of": 2, "sponsor_of": 4, "cosponsor_of": 4, "member_of": 2}
    assert "RoundRobinPartitioning" not in _plan(edges)


def test_facts_of_the_change_log_move_once(spark, tmp_path):
    spark.createDataFrame([], BILL_SCHEMA).write.parquet(f"{tmp_path}/t")
    plan = _plan(bill_change_log(spark.read.schema(BILL_SCHEMA).parquet(f"{tmp_path}/t")))
    moved = [line for line in plan.splitlines() if "Exchange" in line and "kind#" in line]
    assert len(moved) == 1
