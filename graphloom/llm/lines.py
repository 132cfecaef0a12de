"""Removing lines that repeat, or nearly repeat, an earlier line of the corpus.

Lines are compared by their character shingles.  A line's signature is a MinHash: the smallest values
of several hash functions over its shingles.  A few of them together are a band; lines that agree in
one are in a group, in which whole shingle sets decide.  Confirmed links are joined into components,
and of each component the earliest line stays.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from graphloom.llm.alike import connect_alike
from graphloom.llm.rolling import BASE, mixed
from graphloom.llm.storage import Workspace

_BLOCK = 1 << 16  # characters signed at a time, so that they stay in the processor's cache


def _windows(lines: list[str], size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` characters, and where each line's begin and end.

    A line with fewer characters is one run.  Runs between an end and the next beginning span two lines.
    """
    n = np.array([len(line) for line in lines])
    padded = "".join(line.ljust(size, "\0") for line in lines) + "\0" * size
    chars = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    starts = np.cumsum(np.concatenate([[0], np.maximum(n, size)]))
    hashes = np.zeros(len(chars) - size + 1, np.uint64)
    for i in range(size):
        hashes *= np.uint64(BASE)
        hashes += chars[i:len(hashes) + i]
    short = n < size
    hashes[starts[:-1][short]] += mixed(n[short].astype(np.uint64) + np.uint64(1))
    return mixed(hashes), np.stack([starts[:-1], starts[1:] - size + 1], axis=1)


def line_shingles(lines: list[str], size: int) -> list[np.ndarray]:
    """For each line, the sorted distinct hashes of its runs of ``size`` characters."""
    hashes, edges = _windows(lines, size)
    runs = [np.sort(hashes[start:end]) for start, end in edges]
    return [run[np.append(True, run[1:] != run[:-1])] for run in runs]


def _signatures(size: int, bands: int, rows: int):
    factors, offsets = np.random.default_rng(5).integers(0, 2**32, (2, bands * rows), np.uint32)

    def of(lines: list[str]) -> np.ndarray:
        hashes, edges = _windows(lines, size)
        hashes = (hashes >> np.uint64(32)).astype(np.uint32)
        value, keys = np.empty_like(hashes), np.zeros((len(lines), bands), np.uint64)
        for i in range(bands * rows):
            np.bitwise_xor(hashes, offsets[i], out=value)
            np.multiply(value, factors[i] | np.uint32(1), out=value)
            band = i // rows
            keys[:, band] = mixed(keys[:, band] + np.minimum.reduceat(value, edges.ravel())[::2] + np.uint64(band << 32))
        return keys.view(np.int64)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = batch["line"].to_pylist()
            block = np.cumsum([len(line) for line in lines]) // _BLOCK
            cuts = [0, *(np.flatnonzero(np.diff(block)) + 1), len(lines)]
            keys = np.concatenate([of(lines[i:j]) for i, j in zip(cuts, cuts[1:]) if j > i] or [np.zeros((0, bands), np.int64)])
            ends = np.arange(0, keys.size + 1, bands, dtype=np.int32)
            yield pa.RecordBatch.from_arrays([batch[name] for name in ("doc", "twin", "no", "print")]
                                             + [pa.ListArray.from_arrays(ends, keys.ravel())],
                                             names=["doc", "twin", "no", "print", "bands"])
    return sign


def remove_repeated_lines(docs: DataFrame, similarity: float = 0.8, size: int = 9, bands: int = 12,
                          rows: int = 4) -> DataFrame:
    """Keep one line of each group of lines whose shingle sets are ``similarity`` alike.

    Returns ``docs`` with the remaining lines as ``text``, and ``n_lines`` and ``n_removed_lines``
    (columns of those names are replaced).  The line in the smallest ``doc_id`` stays, then the
    earliest in it.  Lines of white space are left alone; lines shorter than a shingle are compared
    whole.  A null text stays null.  Rows without ``doc_id`` come last; rows equal in ``doc_id`` and
    text count as one document and get the same result.
    """
    ws = Workspace(docs.sparkSession, "lines")
    place = [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("doc"), F.hash("text").alias("twin")]
    lines = (docs.where("text is not null").select(*place, F.posexplode(F.split("text", "\n")).alias("no", "line"))
             .where(F.col("line").rlike(r"[^\x20\x09-\x0D]")).withColumn("print", F.xxhash64("line")))
    signed = ws.stage(lines.mapInArrow(_signatures(size, bands, rows), "doc bigint, twin int, no int, print bigint, bands array<bigint>"),
                      "signed")
    firsts = ws.stage(signed.groupBy("print").agg(F.min(F.struct("doc", "twin", "no")).alias("first"), F.first("bands").alias("bands")),
                      "distinct-lines")
    ws.drop("signed")

    def texts(prints: DataFrame) -> DataFrame:
        places = ws.stage(firsts.select("print", "first.*").join(prints.toDF("print"), "print"), "places")
        return (lines.join(places, ["doc", "twin", "no", "print"], "left_semi").dropDuplicates(["print"])
                .select(F.col("print").alias("node"), F.col("line").alias("text")))

    parts = connect_alike(ws, firsts.select(F.explode("bands").alias("key"), F.col("print").alias("node")), texts,
                          partial(line_shingles, size=size), similarity).withColumnRenamed("node", "print")

    # Every line with the first place of its component.
    grouped = ws.stage(firsts.select("print", "first").join(parts, "print", "left")
                       .withColumn("component", F.coalesce("component", "print")), "grouped")
    kept = ws.stage(grouped.groupBy("component").agg(F.min("first").alias("kept")), "kept-lines")
    kept = ws.stage(grouped.join(kept, "component").select("print", "kept"), "kept-places")
    stays = F.struct("doc", "twin", "no") == F.col("kept")
    flags = ws.stage(lines.select("doc", "twin", "no", "print").join(kept, "print")
                     .groupBy("doc", "twin").agg(F.array_sort(F.collect_set(F.when(~stays, F.col("no")))).alias("gone"))
                     .where(F.size("gone") > 0), "removed")
    ws.drop_all_but("removed")
    result = (docs.drop("n_lines", "n_removed_lines").select("*", place[0].alias("_doc"), place[1].alias("_twin"))
              .join(flags.select(F.col("doc").alias("_doc"), F.col("twin").alias("_twin"), "gone"), ["_doc", "_twin"], "left")
              .withColumn("_lines", F.split("text", "\n"))
              .withColumn("n_lines", F.when(F.col("text").isNull(), F.lit(0)).otherwise(F.size("_lines")).cast("bigint"))
              .withColumn("n_removed_lines", F.when(F.col("gone").isNull(), F.lit(0)).otherwise(F.size("gone")).cast("bigint"))
              .withColumn("_cuts", F.concat("gone", F.array(F.col("n_lines").cast("int")))))

    def between(cut: Column, i: Column) -> Column:
        begin = F.coalesce(F.get("_cuts", i - 1) + 1, F.lit(0))
        return F.slice("_lines", begin + 1, cut - begin)

    rest = F.array_join(F.flatten(F.transform("_cuts", between)), "\n")
    return (result.withColumn("text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(rest))
            .select(*[c for c in docs.columns if c not in ("n_lines", "n_removed_lines")], "n_lines", "n_removed_lines"))
