"""Token-id files in patched frame-of-reference blocks.

A file holds the ids of its documents one after another.  Every block of ``BLOCK`` ids
stores its minimum and each id's distance from it, packed at the width that holds a given
share of the distances; what does not fit keeps its low bits there and is stored whole in
the block's exception list.  A footer indexes where blocks start, so any run of ids can be
read without the rest, and lists the documents with their lengths.

Layout, little-endian: blocks; block starts (u64 each, and the end); document ids (i64),
whether they are null (u8) and lengths (u64); then the counts of blocks, documents and ids
(u64 each) and ``MAGIC``.  A block: minimum (u32), exceptions (u16), width (u8); one plane of
bytes for each full byte of the width and one of bits for each further bit; exceptions'
positions (u16) and distances (u32).
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.llm.storage import Workspace
from graphloom.llm.tokenise import encoder_of

BLOCK = 1024
MAGIC = b"idblock1"
_HEAD = struct.Struct("<IHB")
_TAIL = struct.Struct("<QQQ8s")


def pack_blocks(ids: np.ndarray, share: float) -> list[bytes]:
    """Blocks of ``BLOCK`` ids each; the last one is filled up with its smallest id."""
    if len(ids) % BLOCK:
        last = ids[len(ids) // BLOCK * BLOCK:]
        ids = np.concatenate([ids, np.full(BLOCK - len(last), last.min(), ids.dtype)])
    rows = ids.astype("<u4").reshape(-1, BLOCK)
    low = rows.min(axis=1)
    apart = rows - low[:, None]
    at_share = np.partition(apart, int(share * (BLOCK - 1)), axis=1)[:, int(share * (BLOCK - 1))]
    widths = np.frexp(at_share.astype(np.float64))[1]
    out: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        planes = apart[own].view(np.uint8).reshape(len(own), BLOCK, 4)
        packed = [planes[:, :, i] for i in range(width // 8)]
        packed += [np.packbits(planes[:, :, width // 8] >> i & 1, axis=1) for i in range(width % 8)]
        body = np.concatenate(packed, axis=1) if packed else np.zeros((len(own), 0), np.uint8)
        beyond = apart[own] >> width > 0 if width < 32 else np.zeros((len(own), BLOCK), bool)
        for i, row in enumerate(own.tolist()):
            where = np.flatnonzero(beyond[i])
            out[row] = (_HEAD.pack(low[row], len(where), width) + body[i].tobytes()
                        + where.astype("<u2").tobytes() + apart[row, where].tobytes())
    return out


def unpack_blocks(data: bytes, starts: np.ndarray) -> np.ndarray:
    """The ids of the blocks that begin at ``starts`` in ``data``."""
    buffer = np.frombuffer(data, np.uint8)
    heads = [_HEAD.unpack_from(data, s) for s in starts.tolist()]
    widths = np.array([h[2] for h in heads])
    out = np.zeros((len(heads), BLOCK, 4), np.uint8)
    for width in np.unique(widths).tolist():
        own = np.flatnonzero(widths == width)
        size = width // 8 * BLOCK + width % 8 * BLOCK // 8
        body = buffer[(starts[own] + _HEAD.size)[:, None].astype(np.int64) + np.arange(size)]
        for i in range(width // 8):
            out[own, :, i] = body[:, i * BLOCK:(i + 1) * BLOCK]
        if width % 8:
            bits = np.zeros((len(own), BLOCK), np.uint8)
            for i in range(width % 8):
                begin = width // 8 * BLOCK + i * BLOCK // 8
                bits |= np.unpackbits(body[:, begin:begin + BLOCK // 8], axis=1) << i
            out[own, :, width // 8] = bits
    ids = out.view("<u4")[:, :, 0]
    for row, (low, n, width) in enumerate(heads):
        if n:
            at = int(starts[row]) + _HEAD.size + width // 8 * BLOCK + width % 8 * BLOCK // 8
            ids[row, np.frombuffer(data, "<u2", n, at)] = np.frombuffer(data, "<u4", n, at + 2 * n)
        ids[row] += np.uint32(low)
    return ids.reshape(-1)


class TokenFileWriter:
    """Writes one file block by block; memory holds a run of ids and the document list."""

    def __init__(self, sink, share: float = 0.98, run: int = 1 << 20):
        self.sink, self.share, self.run = sink, share, run
        self.waiting: list[np.ndarray] = []
        self.n_waiting = self.n_ids = 0
        self.starts, self.docs, self.lengths = [0], [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.docs.append(doc_id)
        self.lengths.append(len(ids))
        self.waiting.append(ids)
        self.n_waiting += len(ids)
        if self.n_waiting >= self.run:
            self._flush(self.n_waiting // BLOCK * BLOCK)

    def _flush(self, n: int) -> None:
        ids = np.concatenate([*self.waiting, np.zeros(0, np.uint32)])
        if n:
            blocks = pack_blocks(ids[:n], self.share)
            self.sink.write(b"".join(blocks))
            self.starts += (self.starts[-1] + np.cumsum([len(b) for b in blocks])).tolist()
        self.n_ids += n
        self.waiting, self.n_waiting = [ids[n:]], len(ids) - n

    def close(self) -> None:
        self._flush(self.n_waiting)
        null = [d is None for d in self.docs]
        self.sink.write(np.array(self.starts, "<u8").tobytes() + np.array([d or 0 for d in self.docs], "<i8").tobytes()
                        + np.array(null, np.uint8).tobytes() + np.array(self.lengths, "<u8").tobytes()
                        + _TAIL.pack(len(self.starts) - 1, len(self.docs), self.n_ids, MAGIC))


def read_documents(source, run: int = 1024) -> Iterator[tuple[int | None, list[np.ndarray]]]:
    """Each document of a file with its ids, in the pieces that the block runs leave them in."""
    size = source.size()
    n_blocks, n_docs, n_ids, magic = _TAIL.unpack(source.read_at(_TAIL.size, size - _TAIL.size))
    if magic != MAGIC:
        raise ValueError("not a token-id file")
    footer = source.read_at(size - _TAIL.size - (at := size - _TAIL.size - 8 * (n_blocks + 1) - 17 * n_docs), at)
    starts = np.frombuffer(footer, "<u8", n_blocks + 1)
    docs = np.frombuffer(footer, "<i8", n_docs, 8 * (n_blocks + 1))
    null = np.frombuffer(footer, np.uint8, n_docs, 8 * (n_blocks + 1 + n_docs))
    lengths = np.frombuffer(footer, "<u8", n_docs, 8 * (n_blocks + 1) + 9 * n_docs)

    def runs() -> Iterator[np.ndarray]:
        for first in range(0, n_blocks, run):
            own = starts[first:first + run + 1]
            ids = unpack_blocks(source.read_at(int(own[-1] - own[0]), int(own[0])), own[:-1] - own[0])
            yield ids[:n_ids - first * BLOCK]

    ahead, ids, at = runs(), np.zeros(0, np.uint32), 0
    for doc_id, is_null, left in zip(docs.tolist(), null.tolist(), lengths.tolist()):
        parts = []
        while left:
            if at == len(ids):
                ids, at = next(ahead), 0
            parts.append(ids[at:at + left])
            at += len(parts[-1])
            left -= len(parts[-1])
        yield (None if is_null else doc_id), parts


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str) -> DataFrame:
    """Encode every whole text, end it with ``end_id`` and write the ids in ``doc_id`` order.

    Documents are split among files by ranges of ``doc_id`` (then of the text's hash, so
    that a repeated id does not fill one file); file names follow that order.  A file gets
    its name once it is complete, so a task that runs again leaves one file.  Returns the
    list of files: ``part, path, n_docs, n_ids``.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, writer = encoder_of(tokenizer_file), None
        part = TaskContext.get().partitionId()
        files, root = fs.FileSystem.from_uri(folder) if "://" in folder or folder.startswith("file:") else (
            fs.LocalFileSystem(), folder)
        path, unfinished = f"{root}/part-{part:06d}.ids", f"{root}/_{uuid.uuid4().hex}"
        for batch in batches:
            if writer is None and batch.num_rows:
                files.create_dir(root)
                writer = TokenFileWriter(files.open_output_stream(unfinished))
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                writer.add(doc_id, np.append(ids, np.uint32(end_id)))
        if writer is not None:
            writer.close()
            writer.sink.close()
            files.move(unfinished, path)
            yield pa.RecordBatch.from_pylist([{"part": part, "path": path, "n_docs": len(writer.docs), "n_ids": writer.n_ids}])

    order = [F.col("doc_id").asc_nulls_first(), F.xxhash64("text")]
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    return (texts.repartitionByRange(*order).sortWithinPartitions(*order)
            .mapInArrow(write, "part bigint, path string, n_docs bigint, n_ids bigint"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Digest what the files of :func:`write_token_files` hold, one row per document.

    Returns ``doc_id, start, n_tokens, ids_crc32``: ``start`` counts the ids of all
    documents before it, ``ids_crc32`` is over little-endian unsigned 32-bit ids.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = fs.FileSystem.from_uri(folder)[0] if "://" in folder or folder.startswith("file:") else fs.LocalFileSystem()
        for batch in batches:
            for file in batch.to_pylist():
                rows, start = [], file["first"]
                with store.open_input_file(file["path"]) as source:
                    for doc_id, parts in read_documents(source):
                        n, crc = 0, 0
                        for ids in parts:
                            n, crc = n + len(ids), zlib.crc32(ids.tobytes(), crc)
                        rows.append((doc_id, start, n, crc))
                        start += n
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)],
                                                 names=["doc_id", "start", "n_tokens", "ids_crc32"])

    # One row per file: the running sum is as small as the number of tasks that wrote.
    before = F.sum("n_ids").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = files.select("part", "path", F.coalesce(before, F.lit(0)).alias("first"))
    return offsets.repartitionByRange(max(1, files.count()), "part").mapInArrow(
        read, "doc_id bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def token_ids(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """Write the ids of all documents to files on shared storage and read them back.

    A null text counts as empty (its end token alone); null ids come first; rows that share a
    ``doc_id`` follow each other in the order of their texts' hashes; other columns are ignored.
    """
    ws = Workspace(docs.sparkSession, "token-files")
    files = ws.stage(write_token_files(docs, tokenizer_file, end_id, f"{ws.path}/ids"), "files")
    return read_token_files(files, f"{ws.path}/ids")
