"""Removing passages that already occur earlier in a corpus, exact to the byte.

A byte goes if a string of ``length`` bytes that covers it also starts earlier.  Strings are
compared by polynomial hashes.  Looking up every string of the corpus would move a row for every
byte, so strings are handled in runs:

1.  Each string is filed under its anchor, the ``seed`` bytes in it with the smallest hash.
    Neighbouring strings mostly share an anchor; such a run is one row.  Equal strings have equal
    anchors, so a run whose anchor occurs once holds nothing that repeats.
2.  Runs with equal contents are settled together: all but the earliest are repeats throughout.
3.  Where one anchor has runs with unlike contents (at the edges of a passage or an edit), the
    earliest runs are cut into pieces at fixed distances from the anchor.  All strings of a piece
    share a core, so a piece whose core occurs once holds nothing that repeats.  Most end here.
4.  Only the strings of pieces with a repeated core are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.rolling import mixed, prefix_hashes, span_hashes
from graphloom.llm.storage import Workspace

_CHUNK = 1 << 20
_PIECE = 8  # strings whose starts differ by less can share a piece
_RUN = "array<struct<lo: int, n: int, anchor: int, seed: bigint, content: bigint>>"


def _first_least(values: np.ndarray, size: int) -> np.ndarray:
    """For each window of ``size`` values the place of its first smallest one."""
    at = np.arange(len(values))
    reach = 1
    while reach < size:
        step = min(reach, size - reach)
        left, right = at[:len(at) - step], at[step:]
        at = np.where(values[left] <= values[right], left, right)
        reach += step
    return at


def runs(data: np.ndarray, length: int, seed: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, number of strings, anchor's distance from the start, anchor hash and content hash of each run in a text."""
    for begin in range(0, len(data) - length + 1, _CHUNK):
        part = data[begin:begin + _CHUNK + length - 1]
        prefix = prefix_hashes(part)
        at = np.arange(len(part) - seed + 1)
        seeds = span_hashes(prefix, at, at + seed)
        anchor = _first_least(seeds, length - seed + 1)
        lo = np.flatnonzero(np.diff(anchor, prepend=-1))
        n = np.diff(lo, append=len(anchor))
        # Equal contents with the anchor elsewhere would be filed elsewhere.
        content = mixed(span_hashes(prefix, lo, lo + n + length - 1) + (anchor[lo] - lo).astype(np.uint64))
        yield lo + begin, n, anchor[lo] - lo, seeds[anchor[lo]], content


def _find_runs(length: int, seed: int):
    kind = pa.struct([("lo", pa.int32()), ("n", pa.int32()), ("anchor", pa.int32()), ("seed", pa.int64()), ("content", pa.int64())])

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, ends = [], [0]
            for text in batch["text"]:
                parts = list(runs(np.frombuffer(text.as_buffer(), np.uint8), length, seed))
                found += parts
                ends.append(ends[-1] + sum(len(p[0]) for p in parts))
            columns = [np.concatenate([*(p[i] for p in found), np.zeros(0, t)]).astype(t).view(v) for i, (t, v) in enumerate(
                ((np.int32, np.int32), (np.int32, np.int32), (np.int32, np.int32), (np.uint64, np.int64), (np.uint64, np.int64)))]
            rows = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(kind))
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["twin"], pa.ListArray.from_arrays(np.array(ends, np.int32), rows)],
                                             names=["doc", "twin", "runs"])
    return find


def pieces(data: np.ndarray, runs: pa.StructArray, length: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Start, core hash and number of strings of each piece of some runs, and all their strings' hashes."""
    lo, n, anchor, seed = (runs.field(k).to_numpy(zero_copy_only=False) for k in ("lo", "n", "anchor", "seed"))
    order = np.argsort(lo)
    lo, n, anchor, seed = (x[order].astype(np.int64) for x in (lo, n, anchor, seed))
    start = np.arange(n.sum()) + np.repeat(lo - np.cumsum(n) + n, n)
    run = np.repeat(np.arange(len(n)), n)
    block = (lo + anchor)[run] - start
    block //= _PIECE
    for begin in range(0, len(data), _CHUNK):  # a long text is hashed in parts
        some = slice(*np.searchsorted(start, [begin, begin + _CHUNK]))
        at, own, part = start[some], run[some], block[some]
        if not len(at):
            continue
        prefix = prefix_hashes(data[begin:begin + _CHUNK + length])
        first = np.flatnonzero(np.concatenate([[True], (own[1:] != own[:-1]) | (part[1:] != part[:-1])]))
        core = (lo + anchor)[own[first]] - part[first] * _PIECE - begin
        hashes = span_hashes(prefix, core, core + length - _PIECE + 1)
        hashes = mixed(hashes + mixed(seed[own[first]].view(np.uint64) + part[first].astype(np.uint64)))
        yield at[first], hashes, np.diff(first, append=len(at)), span_hashes(prefix, at - begin, at - begin + length)


def _take_apart(length: int):
    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                data = np.frombuffer(batch["text"][row].as_buffer(), np.uint8)
                for lo, core, n, strings in pieces(data, batch["runs"][row].values, length):
                    lists = pa.ListArray.from_arrays(np.cumsum([0, *n]).astype(np.int32), pa.array(strings.view(np.int64)))
                    yield pa.RecordBatch.from_arrays(
                        [pa.repeat(batch["doc"][row], len(lo)), pa.repeat(batch["twin"][row], len(lo)), pa.array(lo.astype(np.int32)),
                         pa.array(core.view(np.int64)), lists], names=["doc", "twin", "lo", "core", "strings"])
    return split


def _remove(length: int):
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, numbers = [], []
            for text, spans in zip(batch["_bytes"], batch["_spans"]):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if not spans.is_valid:
                    kept.append(data.tobytes())
                    numbers.append((len(data), 0, 0))
                    continue
                lo, n = (spans.values.field(k).to_numpy(zero_copy_only=False) for k in ("lo", "n"))
                depth = np.zeros(len(data) + 1, np.int32)
                np.add.at(depth, lo, 1)
                np.add.at(depth, lo + n + length - 1, -1)
                gone = np.cumsum(depth[:-1]) > 0
                kept.append(data[~gone].tobytes())
                numbers.append((len(data), int(gone.sum()), int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum())))
            numbers = np.array(numbers, np.int64).reshape(-1, 3)
            rest = batch.drop_columns(["_bytes", "_spans"])
            for name, column in (("kept_bytes", pa.array(kept, pa.binary())), *(
                    (k, pa.array(numbers[:, i])) for i, k in enumerate(("n_bytes", "n_removed", "n_spans")))):
                rest = rest.append_column(name, column)
            yield rest
    return remove


def remove_repeated_passages(docs: DataFrame, length: int = 100, seed: int = 36) -> DataFrame:
    """Remove each byte that lies in a string of ``length`` bytes which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or before it in the same one.  Strings
    are judged on the texts as given, and matches do not cross documents.  Adds ``kept_bytes`` (what
    is left, joined), ``n_bytes``, ``n_removed`` and ``n_spans`` to the columns of ``docs``,
    replacing columns of those names.  A null text is empty.  Rows without ``doc_id`` come last; rows
    that share a ``doc_id`` are ordered by a hash of their texts; rows equal in both count as one
    document and get the same result.
    """
    ws = Workspace(docs.sparkSession, "passages")
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    place = [F.coalesce(F.col("doc_id").cast("bigint"), F.lit(2**63 - 1)).alias("doc"), F.hash("text").alias("twin")]
    texts = docs.select(*place, text.alias("text"))
    per_doc = ws.stage(texts.where(F.length("text") >= length).mapInArrow(
        _find_runs(length, seed), f"doc bigint, twin int, runs {_RUN}"), "runs")
    found = per_doc.select("doc", "twin", F.inline("runs"))

    again = ws.stage(per_doc.select(F.explode("runs.seed").alias("seed")).groupBy("seed").count()
                     .where("count > 1").select("seed"), "repeated-seeds")
    found = ws.stage(found.join(again, "seed"), "repeated-runs")
    ws.drop("runs")
    first = F.min(F.struct("doc", "twin", "lo", "n", "anchor")).alias("first")
    contents = ws.stage(found.groupBy("seed", "content").agg(first, F.count(F.lit(1)).alias("times")), "contents")
    here = F.struct("doc", "twin", "lo")
    there = F.struct("first.doc", "first.twin", "first.lo")
    settled = (found.join(contents.where("times > 1").select("seed", "content", "first"), ["seed", "content"])
               .where(here != there).select("doc", "twin", "lo", "n"))

    unlike = ws.stage(contents.groupBy("seed").count().where("count > 1").select("seed"), "unlike-seeds")
    edges = (contents.join(unlike, "seed").select("first.*", "seed").groupBy("doc", "twin")
             .agg(F.collect_list(F.struct("lo", "n", "anchor", "seed")).alias("runs")))
    parts = ws.stage(texts.dropDuplicates(["doc", "twin"]).join(ws.stage(edges, "edges"), ["doc", "twin"])
                     .select("doc", "twin", "text", "runs")
                     .mapInArrow(_take_apart(length), "doc bigint, twin int, lo int, core bigint, strings array<bigint>"), "pieces")
    cores = ws.stage(parts.groupBy("core").count().where("count > 1").select("core"), "repeated-cores")
    strings = ws.stage(parts.join(cores, "core").select("doc", "twin", "core", "lo", F.posexplode("strings").alias("i", "string"))
                       .select("doc", "twin", "core", (F.col("lo") + F.col("i")).alias("lo"), "string"), "strings")
    ws.drop("pieces")
    firsts = ws.stage(strings.groupBy("core", "string").agg(F.min(here).alias("first"), F.count(F.lit(1)).alias("times"))
                      .where("times > 1"), "first-strings")
    single = (strings.join(firsts, ["core", "string"]).where(here != F.col("first"))
              .select("doc", "twin", "lo", F.lit(1).alias("n")))

    spans = ws.stage(settled.unionByName(single).groupBy("doc", "twin")
                     .agg(F.collect_list(F.struct("lo", "n")).alias("_spans")), "spans")
    ws.drop_all_but("spans")
    added = ["kept_bytes", "n_bytes", "n_removed", "n_spans"]
    rest = docs.drop(*added)
    result = (rest.select("*", place[0].alias("_doc"), place[1].alias("_twin"), text.alias("_bytes"))
              .join(spans.select(F.col("doc").alias("_doc"), F.col("twin").alias("_twin"), "_spans"), ["_doc", "_twin"], "left")
              .drop("_doc", "_twin"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rest.schema)
    return result.mapInArrow(_remove(length), f"{fields}, kept_bytes binary, n_bytes bigint, n_removed bigint, n_spans bigint")
