"""Unnesting bill records into fact rows (one row per list element)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.functions.keys import concat_key, empty_to_null


def flatten_values(bills: DataFrame) -> DataFrame:
    """One row per subject listed on each record: ``bill_id, key_value``.

    The empty string becomes null; every other value is kept exactly (case, tabs,
    newlines, spaces).  ``explode`` yields nothing for an empty or null list.
    Repeated elements and repeated records give repeated rows.
    """
    return (bills.select("bill_id", F.explode("subjects").alias("subject"))
            .select("bill_id", empty_to_null("subject").alias("key_value")))


def flatten_records(bills: DataFrame) -> DataFrame:
    """One row per cosponsor element: bill_id, name, state, district and person key.

    A null element gives null fields and a null key; an empty or null list gives no row.
    """
    return (bills.select("bill_id", F.explode("cosponsors").alias("c"))
            .select(
                "bill_id",
                F.col("c.name").alias("co_sponsor_name"),
                F.col("c.state").alias("co_sponsor_state"),
                F.col("c.district").alias("co_sponsor_district"),
                concat_key("c.name", "c.state").alias("key_value"),
            ))


def sponsor_fields(bills: DataFrame) -> DataFrame:
    """The sponsor's name, state and district out of each record (null when absent)."""
    return bills.select(
        "bill_id",
        F.col("sponsor.name").alias("sponsor_name"),
        F.col("sponsor.state").alias("sponsor_state"),
        F.col("sponsor.district").alias("sponsor_district"),
    )


def sponsor_keys(bills: DataFrame) -> DataFrame:
    """One row per record: ``bill_id`` and the sponsor's person key (``key_value``)."""
    return bills.select("bill_id", concat_key("sponsor.name", "sponsor.state").alias("key_value"))


def person_roles(bills: DataFrame) -> DataFrame:
    """Non-null person facts of both roles: ``person_key, congress, bill_id, role``."""
    sponsors = bills.select(
        concat_key("sponsor.name", "sponsor.state").alias("person_key"),
        "congress", "bill_id", F.lit("sponsor").alias("role"))
    cosponsors = (bills.select("congress", "bill_id", F.explode("cosponsors").alias("c"))
                  .select(concat_key("c.name", "c.state").alias("person_key"),
                          "congress", "bill_id", F.lit("cosponsor").alias("role")))
    return sponsors.unionByName(cosponsors).where(F.col("person_key").isNotNull())
