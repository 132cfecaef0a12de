"""Readers: columnar tables, bill JSON (typed or schemaless) and tab-separated text."""

from graphloom.sources.tables import read_table
from graphloom.sources.bills import BILL_SCHEMA, BILL_COLUMNS, conform_bills, read_bills, read_bills_schemaless

__all__ = ["read_table", "BILL_SCHEMA", "BILL_COLUMNS", "read_bills", "read_bills_schemaless", "conform_bills"]
