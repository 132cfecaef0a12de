"""Sinks: partitioned export, batched graph-store loads, and reruns after a stop."""

from __future__ import annotations

import collections
import json
import os

from pyspark.sql import functions as F

from graphloom.plans.bill_graph import BillGraph, EDGE_COLUMNS
from graphloom.plans.job import AUDIT_TABLES, BillGraphJob
from graphloom.session import new_run_dir
from graphloom.sinks.files import export_graph, read_export
from graphloom.jobs.common import bill_records
from tests.conftest import rows_of


class RecordingStore:
    """A fake client recording every batch to a JSON file (made up for the test)."""

    def __init__(self, folder):
        self.folder = folder

    def _record(self, kind, rows):
        os.makedirs(self.folder, exist_ok=True)
        name = os.path.join(self.folder, f"{kind}-{os.getpid()}-{id(rows)}-{len(os.listdir(self.folder))}.json")
        with open(name, "w") as fh:
            json.dump({"kind": kind, "n": len(rows), "rows": rows}, fh, default=str)

    def upsert_vertices(self, rows):
        self._record("vertices", rows)

    def upsert_edges(self, rows):
        self._record("edges", rows)

    def close(self):
        pass


def test_export_twice_equals_once(spark, data_root):
    g = BillGraph(bill_records(spark, os.path.join(data_root, "sf0.001")), new_run_dir(spark, "exp") + "/s")
    target = new_run_dir(spark, "exp")
    for _ in range(2):
        export_graph(g.vertices, g.edges, target)
    back = read_export(spark, target)
    assert back["vertices"].count() == g.vertices.count()
    assert back["edges"].count() == g.edges.count()
    csv_target = new_run_dir(spark, "exp")
    export_graph(g.vertices, g.edges, csv_target, fmt="csv")
    export_graph(g.vertices, g.edges, csv_target, fmt="csv")
    assert read_export(spark, csv_target, fmt="csv")["vertices"].count() == g.vertices.count()


def test_rerun_after_stop_gives_one_clean_run(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    clean_dir = new_run_dir(spark, "clean")
    BillGraphJob(bill_records(spark, folder), clean_dir).run()
    out = new_run_dir(spark, "stopped")
    first = BillGraphJob(bill_records(spark, folder), out)
    first.run(("subjects", "dictionary", "candidates"))
    stopping = first.edges.where(F.when(F.spark_partition_id() >= 1, F.raise_error(F.lit("stop"))).isNull())
    try:
        stopping.repartition(3).write.mode("overwrite").parquet(f"{out}/edges")
    except Exception:
        pass
    BillGraphJob(bill_records(spark, folder), out).run()

    def rows(path, cols=None):
        df = spark.read.parquet(path)
        return rows_of(df.select(*cols) if cols else df)

    assert rows(f"{out}/edges", EDGE_COLUMNS) == rows(f"{clean_dir}/edges", EDGE_COLUMNS)
    assert rows(f"{out}/vertices") == rows(f"{clean_dir}/vertices")
    assert rows(f"{out}/stage/dictionary") == rows(f"{clean_dir}/stage/dictionary")
    for name in AUDIT_TABLES:
        a = spark.read.text(f"{out}/logs/{name}").count()
        b = spark.read.text(f"{clean_dir}/logs/{name}").count()
        assert a == b, name


def test_graph_with_prior_ids_keeps_known_ids(spark, data_root):
    from graphloom.jobs import graph as graph_jobs
    from graphloom.plans.dictionary import extend_dictionary
    from graphloom.operators.nodes import node_keys
    from graphloom.sources.tsv import parse_tsv_lines
    folder = os.path.join(data_root, "sf0.001")
    with_prior = graph_jobs.bill_graph_with_prior_ids(spark, folder)
    plain = graph_jobs.bill_graph_build(spark, folder)
    named = ["src_name", "src_label", "dst_name", "dst_label", "relationship"]
    assert rows_of(with_prior.select(*named)) == rows_of(plain.select(*named))
    prior = parse_tsv_lines(spark.read.parquet(os.path.join(folder, "prior_node_lines.parquet")))
    merged = extend_dictionary(prior, node_keys(bill_records(spark, folder)), new_run_dir(spark, "ext"))
    ids = {(r["key_value"], r["node_type"]): r["node_id"] for r in merged.collect()}
    for r in with_prior.collect():
        assert ids[(r["src_name"], r["src_label"])] == r["src"]
        assert ids[(r["dst_name"], r["dst_label"])] == r["dst"]
