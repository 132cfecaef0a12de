"""Shared inputs of the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.plans.bill_graph import BillGraph
from graphloom.session import new_run_dir
from graphloom.sources.bills import conform_bills
from graphloom.sources.tables import read_table


def bill_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed bill records table, conformed to the declared 14 fields."""
    return conform_bills(read_table(spark, data_dir, "bill_records"))


def bill_graph(spark: SparkSession, data_dir: str, name: str, *, resolve: str = "key",
               dedupe: bool = False) -> BillGraph:
    """A lazily built bill graph over the bill records, staged in a fresh run folder."""
    return BillGraph(bill_records(spark, data_dir), new_run_dir(spark, name) + "/stage",
                     resolve=resolve, dedupe=dedupe)
