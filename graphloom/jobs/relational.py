"""Jobs for the relational building blocks over bill records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.jobs.common import bill_records
from graphloom.operators import flatten
from graphloom.operators.nodes import tagged_key_lists
from graphloom.operators.relational import group_flatten as regroup
from graphloom.operators.relational import ordered_positions, union_all as concat_tables
from graphloom.session import new_run_dir


def flatten_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed subject with its bill_id; empty subject as null."""
    return flatten.flatten_values(bill_records(spark, data_dir))


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per cosponsor element with name, state, district and person key."""
    return flatten.flatten_records(bill_records(spark, data_dir))


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sponsor's name, state and district out of each record."""
    return flatten.sponsor_fields(bill_records(spark, data_dir))


def concat_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sponsor's person key per record."""
    return flatten.sponsor_keys(bill_records(spark, data_dir))


def literal_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bill key tagged with the constant node type ``bill``."""
    return bill_records(spark, data_dir).select(F.col("bill_id").alias("key_value"),
                                                F.lit("bill").alias("node_type"))


def project_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """The congress-to-bill list, duplicates kept."""
    return bill_records(spark, data_dir).select(F.col("congress").alias("congress_id"), "bill_id")


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct tagged sponsor keys."""
    keys = flatten.sponsor_keys(bill_records(spark, data_dir))
    return keys.select("key_value", F.lit("sponsor").alias("node_type")).distinct()


def union_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sponsor keys followed by cosponsor keys, nulls and repeats kept."""
    bills = bill_records(spark, data_dir)
    return concat_tables([flatten.sponsor_keys(bills).select("key_value"),
                          flatten.flatten_records(bills).select("key_value")])


def group_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five distinct key lists gathered under one constant group and unnested."""
    lists = [k.distinct() for k in tagged_key_lists(bill_records(spark, data_dir))]
    return regroup(concat_tables(lists))


def order_by(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct subject keys sorted ascending (null first) with their 1-based position."""
    keys = (flatten.flatten_values(bill_records(spark, data_dir)).select("key_value").distinct()
            .withColumn("node_type", F.lit("subject")))
    ordered = ordered_positions(keys, [F.col("key_value").asc_nulls_first()],
                                stage_path=new_run_dir(spark, "order_by"))
    return ordered.select("position", "key_value", "node_type")


def union_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each legislator key once across both roles, in key order with its position."""
    bills = bill_records(spark, data_dir)
    keys = concat_tables([flatten.sponsor_keys(bills).select("key_value"),
                          flatten.flatten_records(bills).select("key_value")]).distinct()
    ordered = ordered_positions(keys, [F.col("key_value").asc_nulls_first()],
                                stage_path=new_run_dir(spark, "union_distinct"))
    return ordered.select("position", "key_value")
