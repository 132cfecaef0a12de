"""Headerless tab-separated text, read by position."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.functions.keys import empty_to_null

# A decimal integer: optional minus sign, then digits only.
_INTEGER_TEXT = r"\A-?[0-9]+\z"

TSV_CSV_OPTIONS = {
    "sep": "\t",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "nullValue": "",
}


def parse_tsv_lines(lines: DataFrame, line_col: str = "line",
                    keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Split raw dictionary lines ``key <TAB> id <TAB> node_type`` by position.

    An empty line gives no row; a missing or empty field gives null; fields after the
    third are ignored.  Nothing is trimmed or unquoted, so spaces, quotes and a trailing
    carriage return stay in the text.  The id must be an optional minus sign and digits
    that fit in a signed 64-bit integer, else it is null.
    """
    fields = F.split(F.col(line_col), "\t", -1)

    def field(i: int):
        return empty_to_null(F.try_element_at(fields, F.lit(i + 1)))

    id_text = F.col("_id_text")
    node_id = F.when(id_text.rlike(_INTEGER_TEXT), id_text.try_cast("bigint"))
    return (lines.where(F.col(line_col) != "")
            .select(*keep, field(0).alias("key_value"), field(1).alias("_id_text"),
                    field(2).alias("node_type"))
            .select(*keep, "key_value", node_id.alias("node_id"), "node_type"))


def read_tsv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read unquoted tab-separated files as raw lines (``line`` column)."""
    return spark.read.text(path).withColumnRenamed("value", "line")


def read_tsv(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """Read tab-separated text written by :func:`graphloom.sinks.files.write_tsv`.

    Quoted values may hold tabs and newlines, so the reader runs in multi-line mode.
    """
    return (spark.read.schema(schema).options(**TSV_CSV_OPTIONS)
            .option("multiLine", "true").csv(path))
