"""The operators applied to the tables of a data folder: ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.llm.exact_dedup import exact_duplicates
from graphloom.llm.licenses import find_licenses
from graphloom.llm.lines import remove_repeated_lines
from graphloom.llm.minhash import near_duplicates
from graphloom.llm.packing import pack_documents
from graphloom.llm.passages import remove_repeated_passages
from graphloom.llm.pieces import decode_documents, encode_documents
from graphloom.llm.quality import judge_quality
from graphloom.llm.token_files import token_ids
from graphloom.llm.toxicity import fit_classifier, score_toxicity
from graphloom.llm.warc import read_archives, write_archives
from graphloom.session import new_run_dir
from graphloom.sources.tables import read_table


def _tokenizer(name: str) -> str:
    """A public tokenizer file of the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to and the row that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token pieces with their places in sequences of 1,024 tokens."""
    return pack_documents(read_table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), end_id=2)


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's token ids as read back from the written files."""
    return token_ids(read_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=1)


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's base counts and whether the quality rules keep it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return judge_quality(docs).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                                      "base_failed", "kept")


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Known licence texts and notices in every document."""
    return find_licenses(read_table(spark, data_dir, "documents"))


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; one in five by its id's checksum is held out of the fit."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    model = fit_classifier(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its component of near-duplicates and whether it stays."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def passage_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of 100 bytes or more that occur earlier."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                                 F.sha2("kept_bytes", 256).alias("kept_sha256"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the lines that do not repeat an earlier line of the corpus."""
    return remove_repeated_lines(read_table(spark, data_dir, "documents"))


def piece_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document encoded into pieces and decoded again: counts and a checksum of the decoded text."""
    model = _tokenizer("piece_bpe_32k.model")
    encoded = encode_documents(read_table(spark, data_dir, "documents"), model)
    return decode_documents(encoded, model).select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                                                   F.hash("ids").alias("ids_hash"), F.crc32("text").alias("text_crc32"))


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as read back from the archives written of all pages."""
    archives = new_run_dir(spark, "archives")
    write_archives(read_table(spark, data_dir, "pages"), archives)
    return read_archives(spark, archives).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
