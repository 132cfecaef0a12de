"""Packing token pieces into sequences of a fixed length by online best fit.

Documents are encoded where they are read and cut into pieces; only the short descriptions
of the pieces move.  Full pieces are sequences by themselves.  The others go to a packer
that keeps a fixed number of open sequences, indexed by free space in one integer used as a
bit set: the lowest set bit at or above a piece's length is the tightest fit.  When all are
open and none fits, the fullest closes.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.storage import Workspace
from graphloom.llm.tokenise import encoder_of


class BestFit:
    """Online best fit with at most ``open_bins`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, open_bins: int):
        self.capacity, self.open_bins = capacity, open_bins
        self.free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.bits = self.n_open = self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """The sequence a piece goes to and its offset there."""
        fits = self.bits >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            if self.n_open == self.open_bins:
                self._take((self.bits & -self.bits).bit_length() - 1)
            space, number = self.capacity, self.n_bins
            self.n_bins += 1
        if space > length:
            self.free[space - length].append(number)
            self.bits |= 1 << (space - length)
            self.n_open += 1
        return number, self.capacity - space

    def _take(self, space: int) -> int:
        number = self.free[space].pop()
        if not self.free[space]:
            self.bits &= ~(1 << space)
        self.n_open -= 1
        return number


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and cut it at ``capacity`` tokens.

    Returns ``doc_id, piece, start, length, ids_crc32`` (the CRC-32 of the piece's ids as
    little-endian unsigned 32-bit integers).  The first piece takes what the full ones leave.
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_of(tokenizer_file)
        for batch in batches:
            rows = []
            for row, ids in enumerate(encoder.encode(batch["text"].to_pylist())):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [(row, i, s, e - s, zlib.crc32(ids[s:e])) for i, (s, e) in enumerate(zip(cuts, cuts[1:]))]
            row, *columns = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(row)), *map(pa.array, columns)],
                                             names=["doc_id", "piece", "start", "length", "ids_crc32"])

    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return (texts.mapInArrow(pieces, "doc_id bigint, piece bigint, start bigint, length bigint, ids_crc32 bigint")
            .withColumn("piece", F.col("piece").cast("int")))


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 1024,
                   open_bins: int = 4096, pieces_per_task: int = 250_000) -> DataFrame:
    """Lay every document out in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id,
    offset``.  Pieces fill a sequence from 0 without gaps; only documents longer than
    ``capacity`` are cut.  A null or empty text is its end token alone; a null or repeated
    ``doc_id`` is packed like any other row; other columns are ignored.
    """
    ws = Workspace(docs.sparkSession, "packing")
    pieces = ws.stage(token_pieces(docs, tokenizer_file, end_id, capacity), "pieces")
    full = F.col("length") == capacity
    parts = pieces.where(~full)
    n_tasks = max(1, -(-parts.count() // pieces_per_task))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bins = BestFit(capacity, open_bins)
        for batch in batches:
            # Within a batch long pieces come first, so that the short ones can fill what those leave.
            batch = batch.take(pa.array(np.argsort(-batch["length"].to_numpy(), kind="stable")))
            placed = np.array([bins.place(n) for n in batch["length"].to_pylist()], np.int64).reshape(-1, 2)
            yield batch.append_column("number", pa.array(placed[:, 0])).append_column("offset", pa.array(placed[:, 1]))

    # Few large groups leave few half-filled sequences; a group's size is fixed.
    packed = parts.repartition(n_tasks).mapInArrow(
        pack, "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, number bigint, offset bigint")
    packed = packed.withColumn("task", F.spark_partition_id().cast("bigint"))
    alone = pieces.where(full).select("*", F.monotonically_increasing_id().alias("number"), F.lit(0).cast("bigint")
                                      .alias("offset"), F.lit(0).cast("bigint").alias("task"))
    # Even numbers for packed sequences, odd ones for full pieces; 40 bits count within a task.
    packed = packed.withColumn("sequence_id", (F.shiftleft("task", 40) + F.col("number")) * 2)
    alone = alone.withColumn("sequence_id", F.col("number") * 2 + 1)
    return packed.unionByName(alone).drop("number", "task").select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
