"""The bill graph job: records in; dictionary, vertices, edges and audit tables out.

Outputs under ``output_path``::

    stage/subjects, stage/dictionary, stage/candidates   staged Parquet shared by later steps
    vertices/, edges/                                    Parquet graph tables
    logs/<13 audit tables>                               tab-separated text, gzipped

Every output is written with overwrite semantics through Spark's commit protocol, so a
rerun replaces a stopped run's partial output, and node ids (ordered by type and key) are
the same on every run over the same input.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.keys import concat_key
from graphloom.operators.lookup import expand_repeats, expand_stored_repeats
from graphloom.operators.nodes import bill_matches
from graphloom.plans.bill_graph import BillGraph, congress_facts, counted_edges_of
from graphloom.sinks.files import stage, write_tsv
from graphloom.sources.bills import BILL_COLUMNS, read_bills

AUDIT_TABLES = (
    "nodeBillDetails", "bills", "billsRel", "keyNodeList", "billRelID", "billRelValues",
    "billRelSponsorValues", "billRelCoSponsorValues", "relCongressSponsor",
    "relCongressCoSponsor", "congressSponsorlRel", "nodeBillUpdateDetails", "unionValues",
)

ALL_STEPS = ("subjects", "dictionary", "candidates", "vertices", "edges", "audit")


class BillGraphJob:
    """One run of the bill graph job over ``bills`` writing under ``output_path``."""

    def __init__(self, bills: DataFrame, output_path: str, *, resolve: str = "key", dedupe: bool = False):
        self.spark: SparkSession = bills.sparkSession
        self.output_path = output_path.rstrip("/")
        self.graph = BillGraph(bills, f"{self.output_path}/stage", resolve=resolve, dedupe=dedupe)

    # ---- staged intermediates -------------------------------------------------------
    @property
    def candidates(self) -> DataFrame:
        """Candidate edges with counts and status, staged once for the edges and audits."""
        if not hasattr(self, "_candidates"):
            self._candidates = stage(self.graph.candidates, f"{self.output_path}/stage/candidates")
        return self._candidates

    @property
    def edges(self) -> DataFrame:
        """The edge table: created candidates expanded to one row per edge."""
        counted = counted_edges_of(self.candidates, self.graph.dedupe)
        return counted.drop("n") if self.graph.dedupe else expand_stored_repeats(counted)

    # ---- audit tables ------------------------------------------------------------
    def _statuses(self, edge_kind: str) -> DataFrame:
        """One 0/1 creation status per candidate edge of one kind."""
        c = self.candidates.where(F.col("edge_kind") == edge_kind)
        return expand_stored_repeats(c.select("node_created", "n"))

    def audit_tables(self) -> dict[str, DataFrame]:
        """The 13 audit tables of one run, keyed by their folder name under ``logs/``.

        Node lists (``keyNodeList``, ``unionValues``, ``bills``), the key joins behind the
        subject edges (``billRelID``, ``billsRel``), the bill update join and its statuses
        (``nodeBillUpdateDetails``, ``nodeBillDetails``), the sponsor membership bridge
        (``congressSponsorlRel``) and one 0/1 status per candidate edge of each kind.
        """
        g = self.graph
        d = g.dictionary
        k = ["key_value", "node_id", "node_type"]
        pairs = bill_matches(d, g.bills)
        bill_rel_id = d.join(g.subjects.withColumnRenamed("key_value", "subject"),
                             d["key_value"] == F.col("bill_id"))
        subject_c = self.candidates.where(F.col("edge_kind") == "subject_of")
        bills_rel = expand_stored_repeats(subject_c.select("src_name", "src", "src_label", "dst_name", "dst", "dst_label", "n"))
        sponsor_rows = (g.bills.select(
            "bill_id",
            F.col("sponsor.name").alias("name"), F.col("sponsor.state").alias("state"),
            F.col("sponsor.district").alias("district"),
            concat_key("sponsor.name", "sponsor.state").alias("person_key"))
            .where(F.col("person_key").isNotNull())
            .groupBy("bill_id", "name", "state", "district", "person_key").agg(F.count(F.lit(1)).alias("n_p")))
        bridge = congress_facts(g.bills).join(sponsor_rows, "bill_id")
        bridge = g.lookups.attach(bridge, "congress", "c", "member_of_sponsor", 1, domain="congress")
        bridge = g.lookups.attach(bridge, "person_key", "p", "member_of_sponsor", 0, domain="person")
        congress_sponsor = expand_repeats(
            bridge.select("c_name", "c", "c_label", "congress", "bill_id",
                          F.col("bill_id").alias("sponsor_bill_id"), "name", "state", "district",
                          "person_key", "p_name", "p", "p_label",
                          (F.col("n") * F.col("n_p")).alias("n")))
        tables = {
            "nodeBillDetails": pairs.select(
                (F.col("node_id").isNotNull() & (F.col("node_id") != 0)).cast("int").alias("nodeUpdated")),
            "bills": g.nodes.select("node_created"),
            "billsRel": bills_rel,
            "keyNodeList": d.select(*k),
            "billRelID": bill_rel_id.select(*k, "bill_id", "subject"),
            "nodeBillUpdateDetails": d.join(g.bills, d["key_value"] == g.bills["bill_id"])
            .select(*k, *BILL_COLUMNS),
            # The dictionary holds exactly the distinct (key, type) pairs of the key union.
            "unionValues": d.select("key_value", "node_type"),
            "congressSponsorlRel": congress_sponsor,
        }
        tables["billRelValues"] = self._statuses("subject_of")
        tables["billRelSponsorValues"] = self._statuses("sponsor_of")
        tables["billRelCoSponsorValues"] = self._statuses("cosponsor_of")
        tables["relCongressSponsor"] = self._statuses("member_of_sponsor")
        tables["relCongressCoSponsor"] = self._statuses("member_of_cosponsor")
        return {name: tables[name] for name in AUDIT_TABLES}

    # ---- running ----------------------------------------------------------------
    def run(self, steps: Iterable[str] = ALL_STEPS, parallelism: int = 4) -> dict[str, str]:
        """Run the given steps (default: all) and return the output paths.

        Outputs that do not depend on each other (vertices and candidates; then the edge
        table and the 13 audit tables) are written as concurrent Spark jobs from a small
        driver thread pool, so short jobs overlap instead of queueing.
        """
        steps = tuple(steps)
        unknown = set(steps) - set(ALL_STEPS)
        if unknown:
            raise ValueError(f"unknown steps {sorted(unknown)}")
        out = self.output_path
        paths: dict[str, str] = {}
        if "subjects" in steps:
            _ = self.graph.subjects
            paths["subjects"] = f"{out}/stage/subjects"
        if "dictionary" in steps:
            _ = self.graph.dictionary
            paths["dictionary"] = f"{out}/stage/dictionary"
        first: dict[str, Callable[[], None]] = {}
        if "candidates" in steps:
            first["candidates"] = lambda: self.candidates
            paths["candidates"] = f"{out}/stage/candidates"
        if "vertices" in steps:
            first["vertices"] = lambda: self.graph.vertices.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/vertices")
            paths["vertices"] = f"{out}/vertices"
        _run_all(first, parallelism)
        second: dict[str, Callable[[], None]] = {}
        if "edges" in steps:
            second["edges"] = lambda: self.edges.write.mode("overwrite").option("compression", "zstd").parquet(f"{out}/edges")
            paths["edges"] = f"{out}/edges"
        if "audit" in steps:
            for name, table in self.audit_tables().items():
                second[name] = (lambda t=table, n=name: write_tsv(t, f"{out}/logs/{n}", compression="gzip"))
                paths[name] = f"{out}/logs/{name}"
        _run_all(second, parallelism)
        return paths


def _run_all(tasks: dict[str, Callable[[], object]], parallelism: int) -> None:
    """Run independent write steps as concurrent Spark jobs; re-raise the first failure."""
    if not tasks:
        return
    with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
        futures = [pool.submit(task) for task in tasks.values()]
        for f in futures:
            f.result()


def run_bill_graph_job(spark: SparkSession, input_path: str, output_path: str, *,
                       input_format: str = "json", resolve: str = "key", dedupe: bool = False,
                       steps: Iterable[str] = ALL_STEPS) -> dict[str, str]:
    """Read bills from ``input_path`` (JSON with the declared schema by default) and run
    the bill graph job into ``output_path``.  Returns the written paths."""
    bills = read_bills(spark, input_path, input_format)
    return BillGraphJob(bills, output_path, resolve=resolve, dedupe=dedupe).run(steps)
