"""Connecting texts whose shingle sets are alike, from groups that may hold such texts.

Each text of a group is first compared with one other, the group's centre, which connects large groups
of copies at a cost in proportion to their size.  In groups that still hold several components, all pairs
of different components are compared if these are few for the group's size.

Larger groups are divided without losing a pair: with the shingles that the centre lacks first in order,
the beginnings of two sets that are alike must share a shingle.  Texts meet again in a group for each
shingle of their beginnings, until no group holds pairs that are neither connected nor compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.rolling import mixed
from graphloom.llm.storage import Workspace
from graphloom.plans.algorithms import connected_components

Shingles = Callable[[list[str]], list[np.ndarray]]  # the sorted distinct hashes of each text's shingles


def _compared(batch: pa.RecordBatch, shingles: Shingles) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """The pairs of a batch with their shingle sets, which are built for a few pairs at a time."""
    for first in range(0, batch.num_rows, 64):
        a, b, text_a, text_b = (column.to_pylist() for column in batch.slice(first, 64).columns)
        texts = dict(zip(a + b, text_a + text_b))
        sets = dict(zip(texts, shingles(list(texts.values()))))
        for x, y in zip(a, b):
            yield x, y, sets[x], sets[y]


def _similar(shingles: Shingles, similarity: float):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for _, _, own, other in _compared(batch, shingles):
                both = np.sort(np.concatenate([own, other]), kind="stable")
                common = int((both[1:] == both[:-1]).sum())
                keep.append(common >= similarity * (len(both) - common) - 1e-6)
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return compare


def _beginnings(shingles: Shingles, similarity: float):
    """Keys of a text's first shingles, those that its centre ``b`` lacks before others."""
    def divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node, centre, own, other in _compared(batch, shingles):
                own = own[np.argsort(np.isin(own, other), kind="stable")]
                own = own[:len(own) - math.ceil(similarity * len(own) - 1e-6) + 1]
                keys = mixed(own + mixed(np.array([centre], np.int64).view(np.uint64))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), node))], names=["key", "node"])
    return divide


def connect_alike(ws: Workspace, entries: DataFrame, texts: Callable[[DataFrame], DataFrame], shingles: Shingles,
                  similarity: float, small: int = 16) -> DataFrame:
    """Components of the nodes that share a key in ``entries`` (``key, node``) and are ``similarity`` alike.

    ``texts`` gives the texts (``node, text``) of a table of nodes.  Returns ``node, component``, the
    smallest node of each component, for nodes that are linked with others.  A group is divided further
    if more than ``small`` pairs for each of its nodes would have to be compared.
    """
    group = Window.partitionBy("key")
    entries = ws.stage(entries.select("key", "node", F.min("node").over(group).alias("centre"), F.max("node").over(group).alias("last"))
                       .where("centre != last").drop("last"), "entries")
    texts = ws.stage(texts(entries.select("node").distinct()), "texts")

    def with_texts(pairs: DataFrame) -> DataFrame:
        return (pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
                .select("a", "b", "text_a", "text_b"))

    def confirmed(pairs: DataFrame, label: str) -> DataFrame:
        return ws.stage(with_texts(pairs).mapInArrow(_similar(shingles, similarity), "a bigint, b bigint"), label)

    def components(links: DataFrame, label: str) -> DataFrame:
        ends = links.union(links.select("b", "b"))
        return ws.stage(connected_components(ends, "a", "b").select(F.col("a").alias("node"), "component"), label)

    tried = ws.stage(entries.where("node != centre").select(F.col("centre").alias("a"), F.col("node").alias("b")).distinct(), "pairs-0")
    links = confirmed(tried, "links-0")
    parts = components(links, "components-0")
    groups, turn = entries.select("key", "node"), 0
    while True:
        turn += 1
        placed = groups.join(parts, "node", "left").select("key", "node", F.coalesce("component", "node").alias("part"))
        # The second comparison draws another centre for each group, so that a large family is connected by many.
        rank = F.xxhash64("key", "node") if turn == 1 else F.lit(0)
        apart = ws.stage(placed.groupBy("key", "part").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(rank.alias("rank"), "node")).alias("first"))
                         .groupBy("key").agg(F.sum("n").alias("n"), ((F.sum("n") * F.sum("n") - F.sum(F.col("n") * F.col("n"))) / 2).alias("pairs"),
                                             F.max(F.struct("n", "part")).alias("largest"), F.min(F.struct("first", "part")).alias("first"))
                         .where("pairs > 0")
                         .select("key", (F.col("pairs") > small * 4**max(0, turn - 2) * F.col("n")).alias("crowded"),
                                 F.col("largest.part").alias("largest"), F.col("first.first.node").alias("centre"),
                                 F.col("first.part").alias("centre_part")), f"apart-{turn}")
        placed = ws.stage(placed.join(apart, "key"), f"placed-{turn}")
        crowded, rest = placed.where("crowded"), placed.where("not crowded")
        pairs = (rest.where("part != largest").select("key", F.col("node").alias("x"), F.col("part").alias("own"))
                 .join(rest.select("key", F.col("node").alias("y"), "part"), "key").where("own != part").select("x", "y")
                 .union(crowded.where("part != centre_part").select("node", "centre")))
        pairs = ws.stage(pairs.select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
                         .join(tried, ["a", "b"], "left_anti"), f"pairs-{turn}")
        found = confirmed(pairs, f"links-{turn}")
        tried = tried.union(pairs)
        if not found.isEmpty():
            links = links.union(found)
            parts = components(links, f"components-{turn}")
        if crowded.isEmpty():
            return parts
        groups = crowded.select("key", "node")
        if turn > 1:
            spokes = crowded.where("node != centre").select(F.col("node").alias("a"), F.col("centre").alias("b")).distinct()
            groups = ws.stage(with_texts(spokes).mapInArrow(_beginnings(shingles, similarity), "key bigint, node bigint"), f"groups-{turn}")
