"""A text corpus made ready for training, stage by stage.

Each stage is written as Parquet before the next one reads it.  All but the last return the
columns of the documents table, whatever these are called.  Repeated rows are documents like any
other to the quality rules; the later stages leave one of them.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.lines import remove_repeated_lines
from graphloom.llm.minhash import near_duplicates
from graphloom.llm.packing import pack_documents
from graphloom.llm.passages import remove_repeated_passages
from graphloom.llm.quality import judge_quality
from graphloom.llm.storage import Workspace
from graphloom.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; a null or empty text does not."""
    judged = judge_quality(_apart(docs))
    return judged.where("kept").select("document.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines that repeat an earlier line; those with nothing else are dropped."""
    return _with_text(docs, remove_repeated_lines(_apart(docs)))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which are at least 80% alike; those without words stay."""
    dropped = near_duplicates(docs, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without long passages that occur earlier; a character cut in two goes with them.

    Documents with nothing else are dropped.
    """
    found = remove_repeated_passages(_apart(docs))
    return _with_text(docs, found.withColumn("text", F.when(F.col("text").isNull(), F.col("text")).otherwise(
        F.regexp_replace(F.make_valid_utf8(F.col("kept_bytes").cast("string")), "\uFFFD", ""))))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)


def _apart(docs: DataFrame) -> DataFrame:
    """The text and its id, with all columns in ``document``, where no operator's own columns can clash with them."""
    return docs.select("doc_id", "text", F.struct(*docs.columns).alias("document"))


def _with_text(docs: DataFrame, changed: DataFrame) -> DataFrame:
    """The columns of ``docs`` with the changed text and its length, for documents that still have a word."""
    new = {"text": F.col("text"), "n_chars": F.length("text")}
    return changed.where(F.col("text").rlike(r"[^\x20\x09-\x0D]")).select(
        *[new.get(f.name, F.col("document").getField(f.name)).cast(f.dataType).alias(f.name) for f in docs.schema])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near dedup", keep_one_of_each),
    ("passage dedup", drop_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; the last one's result."""
    ws = Workspace(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = ws.stage(stage(spark, docs, data_dir), f"stage-{number}")
    return docs
