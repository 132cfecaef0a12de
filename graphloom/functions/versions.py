"""Choosing the winning version of a bill's seven properties."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from graphloom.functions.instants import iso_instant

# Source columns of the seven bill properties, in column order, and their vertex names.
BILL_PROPERTY_SOURCES = (
    "official_title",
    "updated_at",
    "bill_type",
    "number",
    "introduced_at",
    "status",
    "status_at",
)
BILL_PROPERTY_NAMES = (
    "title",
    "updateDate",
    "billType",
    "billNumber",
    "introducedAt",
    "status",
    "statusDate",
)


def version_rank(prefix: str = "") -> Column:
    """Sortable struct ranking one version of a bill's properties.

    Fields: the parsed ``updated_at`` instant (null, the lowest, when not an instant),
    then the seven source values as strings.  Spark orders structs field by field with
    nulls lowest, so ``max`` of this struct picks the latest instant and breaks ties on
    the greatest property tuple.  The struct itself is never null, so ``max`` never
    skips an undated version.
    """
    fields = [iso_instant(F.col(prefix + "updated_at")).alias("instant")]
    fields += [F.col(prefix + c).alias(c) for c in BILL_PROPERTY_SOURCES]
    return F.struct(*fields)


def renamed_properties(struct_col: str) -> list[Column]:
    """Project the seven properties out of a ``version_rank`` struct, renamed."""
    return [
        F.col(f"{struct_col}.{src}").alias(dst)
        for src, dst in zip(BILL_PROPERTY_SOURCES, BILL_PROPERTY_NAMES)
    ]
