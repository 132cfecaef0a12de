"""File sinks.  Every write replaces the previous output at the same path.

Spark's file commit protocol writes task output to a temporary folder and moves it into
place only when the job commits (then writes ``_SUCCESS``), so a stopped run never leaves a
half-written table that looks complete; the next run's overwrite replaces its leftovers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from graphloom.sources.tsv import TSV_CSV_OPTIONS


def _flat_text_columns(df: DataFrame) -> DataFrame:
    """Nested values (structs, arrays, maps) become JSON text; the CSV writer rejects them."""
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.StructType, T.ArrayType, T.MapType)):
            cols.append(F.to_json(F.col(f.name)).alias(f.name))
        else:
            cols.append(F.col(f.name))
    return df.select(*cols)


def write_tsv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write headerless tab-separated text, replacing what is at ``path``.

    Values keep leading and trailing spaces; values holding a tab, newline or quote are
    quoted so they read back intact.  Null and the empty string are both written empty.
    """
    (_flat_text_columns(df).write.mode("overwrite").options(**TSV_CSV_OPTIONS)
     .option("quoteAll", "false").option("compression", compression).csv(path))


def stage(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet on shared storage and return the staged copy.

    Later steps read the staged table, which cuts lineage and keeps every consumer on the
    same rows (a reliable alternative to caching that survives executor loss).
    """
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def export_graph(vertices: DataFrame, edges: DataFrame, path: str, fmt: str = "parquet") -> dict[str, str]:
    """Persist a graph: vertices partitioned by ``label``, edges by ``relationship``.

    ``fmt`` is ``parquet`` or ``csv``; CSV gets a header and list columns as JSON text.
    Each call replaces the previous export.  Returns the two table paths.
    """
    out = {"vertices": f"{path}/vertices", "edges": f"{path}/edges"}
    for name, df, part in (("vertices", vertices, "label"), ("edges", edges, "relationship")):
        if fmt == "parquet":
            df.write.mode("overwrite").option("compression", "zstd").partitionBy(part).parquet(out[name])
        elif fmt == "csv":
            (_flat_text_columns(df).write.mode("overwrite").partitionBy(part)
             .option("header", "true").options(**TSV_CSV_OPTIONS).option("sep", ",")
             .csv(out[name]))
        else:
            raise ValueError(f"unsupported export format {fmt!r}")
    return out


def read_export(spark: SparkSession, path: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """Read back an export written by :func:`export_graph`."""
    if fmt == "parquet":
        return {n: spark.read.parquet(f"{path}/{n}") for n in ("vertices", "edges")}
    return {n: spark.read.option("header", "true").options(**TSV_CSV_OPTIONS).option("sep", ",")
            .option("multiLine", "true").csv(f"{path}/{n}") for n in ("vertices", "edges")}
