"""From raw bill lines to a loaded graph in one run.

A run reads the lines of a bill feed and the node dictionary of an earlier run, and
publishes under ``output``::

    records, quarantine      accepted lines as typed bill records; the others with their reason
    dictionary               the merged node dictionary, which the next run starts from
    vertices, edges          the graph, and its 13 audit tables under logs/

It then loads the graph into ``store``: vertices, then bill properties, then edges, with
parallel edges as one row and a count.  Both places switch to the new tables only when all
of them are written, so a run that stops halfway changes nothing that others read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.operators.lookup import expand_stored_repeats
from graphloom.plans.bill_graph import EDGE_COLUMNS, counted_edges_of
from graphloom.plans.job import BillGraphJob
from graphloom.sinks.published import PublishedTables
from graphloom.sources import json_lines
from graphloom.sources.bills import conform_bills
from graphloom.sources.tsv import parse_tsv_lines, read_tsv_lines


def read_feed(spark: SparkSession, path: str, fmt: str = "text") -> DataFrame:
    """Raw lines of a feed: text files, or a table with ``line_id``, ``source_file`` and ``line``."""
    if fmt != "text":
        return spark.read.format(fmt).load(path)
    return spark.read.text(path).select(F.monotonically_increasing_id().alias("line_id"),
                                        F.input_file_name().alias("source_file"), F.col("value").alias("line"))


def read_dictionary(spark: SparkSession, path: str | None, fmt: str = "output") -> DataFrame:
    """An earlier node dictionary: that of a run's ``output`` folder, or tab-separated text (``tsv``).

    Without a path the dictionary is empty, and ids start at 1.
    """
    if path is None:
        return spark.createDataFrame([], "key_value string, node_id bigint, node_type string")
    if fmt == "output":
        return PublishedTables(spark, path).read("dictionary").select("key_value", "node_id", "node_type")
    return parse_tsv_lines(read_tsv_lines(spark, path), keep=())


def load_feed(lines: DataFrame, earlier: DataFrame, output: str, store: str) -> None:
    """Run the whole job over ``lines(line_id, source_file, line)`` and an earlier dictionary."""
    spark = lines.sparkSession
    out = PublishedTables(spark, output)
    result = out.new_result()
    judged = json_lines.validate(lines).select("line_id", "source_file", "line", "reason", "v")
    judged.write.parquet(f"{result}/stage/judged")
    judged = spark.read.parquet(f"{result}/stage/judged")
    judged.where("reason != 'ok'").drop("v").write.parquet(f"{result}/quarantine")
    judged.where("reason = 'ok'").select("line_id", *json_lines.typed_fields(F.col("v"))).write.parquet(f"{result}/records")

    job = BillGraphJob(conform_bills(spark.read.parquet(f"{result}/records")), result)
    job.graph.prior_dictionary = earlier
    job.run()
    job.graph.merged_dictionary.write.parquet(f"{result}/dictionary")

    vertices = spark.read.parquet(f"{result}/vertices").select("id", "name", "label")
    PublishedTables(spark, store).publish({
        "vertices": vertices, "properties": job.graph.properties.join(vertices, F.col("node_id") == F.col("id"), "left_semi"),
        "edges": counted_edges_of(job.candidates)})
    out.remove_own(result, "stage")
    out.switch_to(result)


def stored_edges(spark: SparkSession, store: str) -> DataFrame:
    """The edges of a loaded graph, one row for each, parallel ones repeated."""
    return expand_stored_repeats(PublishedTables(spark, store).read("edges")).select(*EDGE_COLUMNS)
