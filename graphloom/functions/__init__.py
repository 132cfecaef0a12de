"""Column expressions shared by the operators (all JVM-side, codegen friendly)."""

from graphloom.functions.keys import concat_key, empty_to_null, is_created_key
from graphloom.functions.instants import iso_instant
from graphloom.functions.versions import (
    BILL_PROPERTY_SOURCES,
    BILL_PROPERTY_NAMES,
    version_rank,
    renamed_properties,
)

__all__ = [
    "concat_key",
    "empty_to_null",
    "is_created_key",
    "iso_instant",
    "BILL_PROPERTY_SOURCES",
    "BILL_PROPERTY_NAMES",
    "version_rank",
    "renamed_properties",
]
