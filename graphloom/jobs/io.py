"""Jobs for sources and sinks: JSON lines, tab-separated text and staged tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.jobs.common import bill_graph, bill_records
from graphloom.operators.flatten import flatten_values
from graphloom.session import new_run_dir
from graphloom.sinks.files import stage, write_tsv
from graphloom.sources import json_lines
from graphloom.sources.tables import read_table
from graphloom.sources.tsv import parse_tsv_lines, read_tsv


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "bill_json_lines")


def json_scan_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bill lines read into the 14 declared fields (non-objects give no row)."""
    return json_lines.scan_typed(_lines(spark, data_dir))


def json_scan_schemaless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw bill lines kept whole as one semi-structured value."""
    return json_lines.scan_schemaless(_lines(spark, data_dir))


def bill_json_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """A verdict per raw line; rejected lines are also written to a quarantine table."""
    checked = json_lines.validate(_lines(spark, data_dir)).select("line_id", "source_file", "line", "reason")
    checked = stage(checked, new_run_dir(spark, "bill_json_validate") + "/verdicts")
    checked.where(F.col("reason") != "ok").write.mode("overwrite").parquet(
        new_run_dir(spark, "bill_json_validate") + "/quarantine")
    return checked.select("line_id", "reason")


def bill_json_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines as typed bills (written), rejected lines to a quarantine (written)."""
    out = new_run_dir(spark, "bill_json_ingest")
    checked = stage(json_lines.validate(_lines(spark, data_dir)).select(
        "line_id", "source_file", "line", "reason", "v"), f"{out}/_parsed")
    accepted = checked.where(F.col("reason") == "ok").select("line_id", *json_lines.typed_fields(F.col("v")))
    quarantine = checked.where(F.col("reason") != "ok").select("line_id", "source_file", "line", "reason")
    accepted.write.mode("overwrite").parquet(f"{out}/bills")
    quarantine.write.mode("overwrite").parquet(f"{out}/quarantine")
    return spark.read.parquet(f"{out}/bills")


def tsv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The earlier node dictionary's lines split by position into key, id and type."""
    return parse_tsv_lines(read_table(spark, data_dir, "prior_node_lines"))


def tsv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node dictionary written as tab-separated text (twice, replacing) and read back."""
    dictionary = bill_graph(spark, data_dir, "tsv_sink").dictionary
    path = new_run_dir(spark, "tsv_sink") + "/keyNodeList"
    write_tsv(dictionary.select("key_value", "node_id", "node_type"), path)
    write_tsv(dictionary.select("key_value", "node_id", "node_type"), path)
    return read_tsv(spark, path, "key_value STRING, node_id BIGINT, node_type STRING")


def stage_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bill-to-subject list staged on shared storage and read back."""
    return stage(flatten_values(bill_records(spark, data_dir)),
                 new_run_dir(spark, "stage_roundtrip") + "/subjects")
