"""Near-duplicate documents by MinHash with tensored bands.

Two small collections of hashes are computed for each document.  Every table key combines one
entry of the first with one of the second, so ``bands`` squared tables cost only twice
``bands`` entries.  Documents that share a key are candidates; links are confirmed on whole
shingle sets.

Equal sets are one node from the start.  Large groups of candidates are connected through few of
them and then divided by their shingles, so that no pair of a group is left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.alike import connect_alike
from graphloom.llm.rolling import mixed, prefix_hashes, span_hashes
from graphloom.llm.storage import Workspace

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def shingles(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct hashes of the text's word windows, A-Z taken as a-z.

    A text with fewer words is one shingle as a whole; without words it has none.
    """
    data = np.frombuffer((text or "").encode().lower(), np.uint8)
    word = np.concatenate([[False], ~_SPACE[data], [False]])
    edges = np.flatnonzero(word[1:] != word[:-1])
    if not len(edges):
        return np.zeros(0, np.uint64)
    h = span_hashes(prefix_hashes(data), edges[::2], edges[1::2])
    size = min(words, len(h))
    out = np.zeros(len(h) - size + 1, np.uint64)
    for i in range(size):
        out = mixed(out * np.uint64(3) + h[i:len(h) - size + 1 + i])
    return np.unique(out + np.uint64(size))


class _Entries:
    """The entries of a set in two collections of ``bands``, each of ``rows`` smallest hashes."""

    def __init__(self, bands: int, rows: int, seed: int):
        self.bands, self.rows = bands, rows
        self.factors = np.random.default_rng(seed).integers(1, 2**63, (2 * bands * rows, 1), np.uint64) * np.uint64(2) + np.uint64(1)

    def of(self, own: np.ndarray) -> np.ndarray:
        least = np.full(len(self.factors), 2**64 - 1, np.uint64)
        for first in range(0, len(own), 1 << 14):
            least = np.minimum(least, (mixed(own[first:first + (1 << 14)]) * self.factors).min(axis=1))
        least = least.reshape(2 * self.bands, self.rows)
        entry = np.zeros(2 * self.bands, np.uint64)
        for i in range(self.rows):
            entry = mixed(entry * np.uint64(5) + least[:, i])
        return entry.view(np.int64)

    def columns(self, entries: list[np.ndarray]) -> list[pa.Array]:
        flat = np.array(entries, np.int64).reshape(-1, 2, self.bands)
        ends = np.arange(0, flat.shape[0] * self.bands + 1, self.bands, dtype=np.int32)
        return [pa.ListArray.from_arrays(ends, flat[:, i].ravel()) for i in range(2)]


def _shingle_sets(texts: list[str | None], words: int) -> list[np.ndarray]:
    return [shingles(text, words) for text in texts]


def _signatures(words: int, bands: int, rows: int):
    entries_of = _Entries(bands, rows, 11)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, prints, entries = [], [], []
            for text in batch["text"].to_pylist():
                own = shingles(text, words)
                sizes.append(len(own))
                prints.append([int(x) for x in (own.sum(), (mixed(own) * entries_of.factors[0]).sum())] if len(own) else [0, 0])
                entries.append(entries_of.of(own))
            prints = np.array(prints, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(prints[:, 0]),
                                              pa.array(prints[:, 1]), *entries_of.columns(entries)],
                                             names=["doc_id", "n_shingles", "print1", "print2", "first", "second"])
    return sign


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 85, bands: int = 6, rows: int = 2) -> DataFrame:
    """Connect documents whose shingle sets are at least ``percent`` % alike.

    Returns one row per input row: ``doc_id, n_shingles, component_id, kept``.  The component's
    name is its smallest ``doc_id``, whose row stays.  Texts without words are linked with nothing.
    Rows that share a ``doc_id`` are one document; a row without one stays, in no component.  Other
    columns are ignored.
    """
    ws = Workspace(docs.sparkSession, "near-duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint"), "text")
    signed = ws.stage(texts.mapInArrow(_signatures(words, bands, rows),
                                       "doc_id bigint, n_shingles bigint, print1 bigint, print2 bigint, "
                                       "first array<bigint>, second array<bigint>"), "signatures")
    same = ["n_shingles", "print1", "print2"]
    nodes = ws.stage(signed.where("doc_id is not null and n_shingles > 0").groupBy(*same)
                     .agg(F.min("doc_id").alias("node"), F.first("first").alias("first"), F.first("second").alias("second")),
                     "nodes")

    keys = F.flatten(F.transform("first", lambda x, i: F.transform("second", lambda y, j: F.xxhash64(x, y, i, j))))

    def texts_of(some: DataFrame) -> DataFrame:
        return texts.join(some.toDF("doc_id"), "doc_id").dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("node"), "text")

    parts = connect_alike(ws, nodes.select(F.explode(keys).alias("key"), "node"), texts_of,
                          partial(_shingle_sets, words=words), percent / 100)
    named = nodes.select(*same, "node").join(parts, "node", "left").select(
        *same, F.coalesce("component", "node").alias("component"))
    named = ws.stage(named, "named")
    ws.drop_all_but("signatures", "named")
    # The same document in several rows belongs to one component.
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return signed.select("doc_id", *same).join(named, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept"))
