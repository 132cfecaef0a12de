"""Jobs building the bill graph and its pieces."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.functions.versions import BILL_PROPERTY_NAMES
from graphloom.jobs.common import bill_graph, bill_records
from graphloom.operators.ids import dense_ids as number_densely
from graphloom.operators.lookup import expand_repeats, expand_stored_repeats
from graphloom.operators import nodes
from graphloom.plans.bill_graph import (
    EDGE_COLUMNS,
    congress_facts,
    sponsor_facts,
    subject_facts,
)
from graphloom.plans.feed import bill_updates_merge
from graphloom.plans.job import AUDIT_TABLES, BillGraphJob
from graphloom.session import new_run_dir
from graphloom.sinks.files import export_graph, read_export
from graphloom.sinks.graph_store import FolderGraphStore, load_graph, numbered_parallel_edges
from graphloom.sources.tables import read_table
from graphloom.sources.tsv import TSV_CSV_OPTIONS, parse_tsv_lines


def _edges_of(spark, data_dir, name, kind):
    g = bill_graph(spark, data_dir, name)
    c = g.candidates.where((F.col("edge_kind") == kind) & (F.col("node_created") == 1))
    return expand_repeats(c.select("src", "dst", "relationship", "n"))


def node_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct (key_value, node_type) pairs of the five node sources."""
    return nodes.node_keys(bill_records(spark, data_dir))


def node_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every distinct node key and type with its dense, deterministic id."""
    return bill_graph(spark, data_dir, "node_dictionary").dictionary


def dense_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct bill ids numbered 1..N in code point order, in parallel."""
    keys = bill_records(spark, data_dir).select("bill_id").distinct()
    stage = new_run_dir(spark, "dense_ids")
    return number_densely(keys, [F.col("bill_id").asc_nulls_first()], "id", stage_path=stage)


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def create_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary rows with their 0/1 node creation status; created nodes are written to
    the vertex table."""
    g = bill_graph(spark, data_dir, "create_nodes")
    g.vertices.write.mode("overwrite").parquet(f"{g.run_dir}/vertices")
    return g.nodes


def create_labelled_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill nodes with a real label and the seven winning properties."""
    g = bill_graph(spark, data_dir, "create_labelled_nodes")
    return nodes.create_labelled_nodes(g.dictionary, g.bills)


def update_node_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The winning seven properties per matched node id, with a 0/1 update status
    recorded per candidate (dictionary row, record) pair."""
    g = bill_graph(spark, data_dir, "update_node_properties")
    nodes.node_update_statuses(g.dictionary, g.bills).write.mode("overwrite").parquet(
        f"{g.run_dir}/update_statuses")
    return _written(g.properties, f"{g.run_dir}/properties")


def inner_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary rows paired with the records whose bill_id equals their key."""
    g = bill_graph(spark, data_dir, "inner_join")
    return nodes.bill_matches(g.dictionary, g.bills)


def create_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every candidate edge with its 0/1 creation status; created edges are written to
    the edge table."""
    g = bill_graph(spark, data_dir, "create_relationships")
    candidates = _written(g.candidates, f"{g.stage_dir}/candidates")
    expand_stored_repeats(candidates.where(F.col("node_created") == 1).select(*EDGE_COLUMNS, "n")) \
        .write.mode("overwrite").parquet(f"{g.run_dir}/edges")
    return expand_stored_repeats(candidates.select("src", "dst", "relationship", "node_created", "n"))


def edges_subject_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill-to-subject edges, one per listed subject."""
    return _edges_of(spark, data_dir, "edges_subject_of", "subject_of")


def edges_sponsor_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sponsor-to-bill edges."""
    return _edges_of(spark, data_dir, "edges_sponsor_of", "sponsor_of")


def edges_cosponsor_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosponsor-to-bill edges."""
    return _edges_of(spark, data_dir, "edges_cosponsor_of", "cosponsor_of")


def edges_member_of_sponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sponsor-to-congress membership edges through the bill."""
    return _edges_of(spark, data_dir, "edges_member_of_sponsor", "member_of_sponsor")


def edges_member_of_cosponsor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cosponsor-to-congress membership edges through the bill."""
    return _edges_of(spark, data_dir, "edges_member_of_cosponsor", "member_of_cosponsor")


def bill_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex table (written): created nodes with name, label and bill properties."""
    g = bill_graph(spark, data_dir, "bill_vertices")
    return _written(g.vertices, f"{g.run_dir}/vertices")


def resolve_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bill-subject pairs turned into id pairs through two dictionary lookups."""
    g = bill_graph(spark, data_dir, "resolve_endpoints")
    facts = subject_facts(g.subjects)
    r = g.lookups.attach(facts, "bill_id", "s", "subject_of", 0)
    r = g.lookups.attach(r, "subject", "d", "subject_of", 1, domain="subject")
    return expand_repeats(r.select(F.col("s").alias("src_id"), F.col("s_label").alias("src_type"),
                                   "bill_id", "subject", F.col("d").alias("dst_id"),
                                   F.col("d_label").alias("dst_type"), "n"))


def bridge_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Congress, bill and sponsor facts related through the bill (k*k for k deliveries)."""
    g = bill_graph(spark, data_dir, "bridge_join")
    people = sponsor_facts(g.bills, with_district=True).withColumnRenamed("n", "n_p")
    facts = congress_facts(g.bills).join(people, "bill_id")
    r = g.lookups.attach(facts, "congress", "c", "member_of_sponsor", 1, domain="congress")
    r = g.lookups.attach(r, "person_key", "p", "member_of_sponsor", 0, domain="person")
    return expand_repeats(r.select(
        F.col("c").alias("congress_node"), "congress", "bill_id", "person_key", "sponsor_district",
        F.col("p").alias("person_node"), F.col("p_label").alias("person_type"),
        (F.col("n") * F.col("n_p")).alias("n")))


def _run_and_read_edges(spark, data_dir, name, resolve="key", dedupe=False, steps=None):
    out = new_run_dir(spark, name)
    job = BillGraphJob(bill_records(spark, data_dir), out, resolve=resolve, dedupe=dedupe)
    paths = job.run() if steps is None else job.run(steps)
    return spark.read.parquet(paths["edges"]).select(*EDGE_COLUMNS)


def bill_graph_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job; returns the edge table read back from the output folder."""
    return _run_and_read_edges(spark, data_dir, "bill_graph_build")


def bill_graph_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with endpoints matched on key and node type."""
    return _run_and_read_edges(spark, data_dir, "bill_graph_typed", resolve="typed",
                               steps=("vertices", "edges"))


def bill_graph_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole job with parallel edges removed."""
    return _run_and_read_edges(spark, data_dir, "bill_graph_dedup", dedupe=True,
                               steps=("vertices", "edges"))


def audit_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 13 audit tables written as tab-separated text, with their read-back row counts."""
    out = new_run_dir(spark, "audit_outputs")
    paths = BillGraphJob(bill_records(spark, data_dir), out).run(("audit",))
    counts = [spark.read.option("multiLine", "true").options(**TSV_CSV_OPTIONS).csv(paths[name])
              .groupBy().count().select(F.lit(name).alias("name"), F.col("count").alias("n_rows"))
              for name in AUDIT_TABLES]
    return reduce(DataFrame.unionByName, counts)


def graph_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vertices and edges exported partitioned by label and relationship (written twice,
    the second replacing the first), with rows read back per partition."""
    job = BillGraphJob(bill_records(spark, data_dir), new_run_dir(spark, "graph_export"))
    target = new_run_dir(spark, "graph_export") + "/export"
    vertices = _written(job.graph.vertices, f"{job.output_path}/stage/vertices")
    export_graph(vertices, job.edges, target)
    export_graph(vertices, job.edges, target)
    back = read_export(spark, target)
    v = back["vertices"].groupBy(F.col("label").alias("part")).agg(F.count(F.lit(1)).alias("n_rows"))
    e = back["edges"].groupBy(F.col("relationship").alias("part")).agg(F.count(F.lit(1)).alias("n_rows"))
    return (v.select(F.lit("vertex").alias("kind"), "part", "n_rows")
            .unionByName(e.select(F.lit("edge").alias("kind"), "part", "n_rows")))


def bill_graph_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """A job stopped while writing its edges, then rerun into the same folder.

    The first run writes its staged tables and vertices, then fails partway through the
    edge write (every task raises after its first rows), leaving a partial edge folder.  The rerun replaces every
    output; the edge table read back equals one clean run's.
    """
    out = new_run_dir(spark, "bill_graph_restart")
    first = BillGraphJob(bill_records(spark, data_dir), out)
    first.run(("subjects", "dictionary", "candidates", "vertices"))
    stopping = first.edges.where(
        F.when(F.monotonically_increasing_id() % 2**33 >= 10, F.raise_error(F.lit("job stopped partway"))).isNull())
    try:
        stopping.write.mode("overwrite").parquet(f"{out}/edges")
    except Exception:  # the injected stop surfaces as a failed Spark job
        pass
    paths = BillGraphJob(bill_records(spark, data_dir), out).run()
    return spark.read.parquet(paths["edges"]).select(*EDGE_COLUMNS)


def bill_graph_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph loaded twice (a replay) in bounded batches into a folder-backed store.

    Returns, per kind, the rows stored after de-duplicating upserts, the batches written
    and the largest batch: the replay adds nothing and no batch exceeds the bound.
    """
    batch_size = 500
    g = bill_graph(spark, data_dir, "bill_graph_load")
    store = new_run_dir(spark, "bill_graph_load") + "/store"
    for _ in range(2):
        load_graph(g.vertices, g.counted_edges, lambda: FolderGraphStore(store), batch_size)
    summary = []
    edge_keys = numbered_parallel_edges(g.counted_edges)
    for kind, folder, keys in (("vertex", "vertices", g.vertices.select("id")), ("edge", "edges", edge_keys)):
        key = keys.columns
        df = spark.read.schema(keys.schema).json(f"{store}/{folder}").withColumn("_f", F.input_file_name())
        # Upserts: a replayed batch rewrites its own file, so distinct keys are the stored rows.
        per_file = df.groupBy("_f").agg(F.count(F.lit(1)).alias("c"))
        batches = per_file.agg(F.count(F.lit(1)), F.max("c")).first()
        stored = df.select(*key).distinct().count()
        summary.append((kind, stored, batches[0], batches[1]))
    return spark.createDataFrame(summary, "kind string, n_rows bigint, n_batches bigint, max_batch bigint")


def bill_graph_with_prior_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole graph with node ids carried over from an earlier load's dictionary.

    Known (key, type) pairs keep their earlier id, new pairs get ids after the largest
    earlier id; keys the data no longer has are left out of the graph.  Returns the edge
    table read back, with the same columns as the whole job.
    """
    prior = parse_tsv_lines(read_table(spark, data_dir, "prior_node_lines"))
    out = new_run_dir(spark, "bill_graph_with_prior_ids")
    job = BillGraphJob(bill_records(spark, data_dir), out)
    job.graph.prior_dictionary = prior
    paths = job.run(("subjects", "dictionary", "candidates", "vertices", "edges"))
    return spark.read.parquet(paths["edges"]).select(*EDGE_COLUMNS)


def bill_vertices_current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vertex table with bill properties brought up to date from the change feed.

    Each node whose key is a bill_id takes the latest version of that bill across its
    records and its change messages (repeated deliveries counted once); other vertices
    keep null properties.  Messages for bills with no record are ignored.
    """
    g = bill_graph(spark, data_dir, "bill_vertices_current")
    merged, _ = bill_updates_merge(g.bills, read_table(spark, data_dir, "bill_updates"))
    created = g.nodes.where(F.col("node_created") == 1)
    joined = created.join(merged, created["key_value"] == merged["bill_id"], "left")
    current = joined.select(F.col("node_id").alias("id"), F.col("key_value").alias("name"),
                            F.col("node_type").alias("label"),
                            F.array().cast("array<string>").alias("labels"), *BILL_PROPERTY_NAMES)
    return _written(current, f"{g.run_dir}/vertices_current")
