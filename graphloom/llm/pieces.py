"""Encoding texts into a SentencePiece vocabulary, with the ids that the vocabulary's kind asks for.

A vocabulary made by merging (BPE) scores each piece by its merge rank.  Texts start as characters,
and the neighbours that make the best-ranked piece are joined, the leftmost first, until none can be.
Characters that no piece holds side by side are never joined, so a giant document is cut there and
its chunks are encoded in parallel.

In a unigram vocabulary a segmentation's score is the sum of its pieces' scores; the best one is a
longest path, a product of matrices in which addition is ``max`` and multiplication is ``+``.  That product is
associative, so a giant document is cut anywhere and its chunks are handled in parallel:

1.  each chunk yields its transfer matrix between border states, a state being how many
    characters the piece over the border reaches into the next chunk;
2.  a scan over a document's small matrices picks the state at each border;
3.  each chunk traces its own best path between its two states.

Where no piece of a vocabulary goes from a letter into a space, words are independent; they are
solved once and remembered.
"""

from __future__ import annotations

import heapq
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from graphloom.llm.storage import Workspace

SPACE = "▁"
_WORDS = re.compile(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
NEVER = -np.inf
_NONE = (NEVER, None)


class Pieces:
    """A vocabulary of pieces with scores, and bytes for characters that it lacks."""

    def __init__(self, model_file: str, remembered: int = 600_000):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        model = SentencePieceProcessor(model_file=model_file)
        ids = range(model.get_piece_size())
        plain = [i for i in ids if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.text = {i: model.id_to_piece(i) for i in plain}
        self.score = {p: (model.get_score(i), i) for i, p in self.text.items()}
        self.byte = {int(model.id_to_piece(i)[1:-1], 16): i for i in ids if model.is_byte(i)}
        self.value = {i: b for b, i in self.byte.items()}
        self.reach = max(map(len, self.score))
        self.missing = min(s for s, _ in self.score.values()) - 10
        self.meets = not any(re.search(f"[^{SPACE}]{SPACE}", p) for p in self.score)
        trainer = sentencepiece_model_pb2.ModelProto.FromString(model.serialized_model_proto()).trainer_spec
        self.merging = trainer.model_type == trainer.BPE
        self.joined = {p[i:i + 2] for p in self.score for i in range(len(p) - 1)}
        self.known: dict[str, tuple[float, bytes]] = {}
        self.remembered = remembered

    def words(self, text: str) -> list[str]:
        """Parts of an escaped text whose best paths are independent."""
        return _WORDS.findall(text) if self.meets else [text] if text else []

    def _steps(self, text: str, at: int, end: int) -> Iterator[tuple[int, float, tuple[int, ...]]]:
        """Pieces that start at ``at``: their length, score and ids."""
        for n in range(1, min(self.reach, end - at) + 1):
            found = self.score.get(text[at:at + n])
            if found:
                yield n, found[0], (found[1],)
            elif n == 1:
                yield 1, self.missing, tuple(self.byte[b] for b in text[at].encode())

    def path(self, text: str, begin: int, end: int) -> tuple[float, bytes]:
        """The best path from ``begin`` to ``end``: its score and ids (little-endian, 32 bits)."""
        best = [NEVER] * (end + 1)
        back: list = [None] * (end + 1)
        best[begin] = 0.0
        for i in range(begin, end):
            if best[i] > NEVER:
                for n, score, ids in self._steps(text, i, end):
                    if best[i] + score > best[i + n]:
                        best[i + n], back[i + n] = best[i] + score, (i, ids)
        out, i = [], end
        while i > begin and back[i]:
            i, ids = back[i]
            out.append(ids)
        return best[end], np.array([x for ids in reversed(out) for x in ids], "<i4").tobytes()

    def merge(self, text: str) -> tuple[float, bytes]:
        """The pieces left when neighbours are joined in the order of their ranks: their score and ids."""
        if len(text) <= 32:
            return self._total(self._merge_short(list(text)))
        parts, ends = list(text), list(range(1, len(text) + 1))
        before = list(range(-1, len(text) - 1))
        waiting: list[tuple[float, int, str, int]] = []

        def offer(left: int) -> None:
            right = ends[left]
            if right < len(text):
                found = self.score.get(parts[left] + parts[right])
                if found:
                    heapq.heappush(waiting, (-found[0], left, parts[left] + parts[right], ends[right]))

        for i in range(len(text) - 1):
            offer(i)
        while waiting:
            _, left, piece, end = heapq.heappop(waiting)
            right = ends[left]
            # Either neighbour may have been joined to another since.
            if not parts[left] or right >= len(text) or ends[right] != end or parts[left] + parts[right] != piece:
                continue
            parts[left], parts[right], ends[left] = piece, "", end
            if end < len(text):
                before[end] = left
                offer(left)
            if before[left] >= 0:
                offer(before[left])
        return self._total(filter(None, parts))

    def _merge_short(self, parts: list[str]) -> list[str]:
        """The same for a few characters, where looking at all neighbours again is faster than a queue."""
        ranks = [self.score.get(a + b, _NONE)[0] for a, b in zip(parts, parts[1:])]
        while ranks and (best := max(ranks)) > NEVER:
            i = ranks.index(best)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
            del ranks[i]
            if i:
                ranks[i - 1] = self.score.get(parts[i - 1] + parts[i], _NONE)[0]
            if i < len(ranks):
                ranks[i] = self.score.get(parts[i] + parts[i + 1], _NONE)[0]
        return parts

    def _total(self, parts: Iterable[str]) -> tuple[float, bytes]:
        """The score and ids of pieces and of characters that the vocabulary lacks."""
        total, ids = 0.0, []
        for piece in parts:
            score, own = self.score.get(piece, (self.missing, None))
            total += score
            ids += [self.byte[b] for b in piece.encode()] if own is None else [own]
        return total, np.array(ids, "<i4").tobytes()

    def cuts(self, text: str, size: int) -> list[int]:
        """Where chunks of an escaped text start: every ``size`` characters, or at the next place that no merge crosses."""
        starts = [0]
        while (at := starts[-1] + size) < len(text):
            while at < len(text) and text[at - 1:at + 1] in self.joined:
                at += 1
            if at == len(text):
                break
            starts.append(at)
        return starts

    def word(self, text: str) -> tuple[float, bytes]:
        found = self.known.get(text)
        if found is None:
            found = self.merge(text) if self.merging else self.path(text, 0, len(text))
            if len(self.known) < self.remembered:
                self.known[text] = found
        return found

    def encode(self, text: str) -> bytes:
        return b"".join([self.word(w)[1] for w in self.words(escape(text))])

    def decode(self, ids: np.ndarray) -> str:
        parts = [self.text[i].encode() if i in self.text else bytes([self.value[i]]) for i in ids.tolist()]
        return b"".join(parts).decode(errors="replace").replace(SPACE, " ")[1:]

    def transfer(self, text: str, ahead: str) -> np.ndarray:
        """Best scores from each entry state to each exit state of a chunk."""
        words, reach = self.words(text + ahead), self.reach
        total, at = None, 0
        for word in words:
            if at >= len(text):
                break
            inside = len(text) - at
            if at and len(word) <= inside:
                part = np.full((1, 1), self.word(word)[0])
            else:
                entries = range(1 if at else min(reach, len(word) + 1))
                part = np.full((len(entries), 1 if len(word) <= inside else reach), NEVER)
                for k in entries:
                    self._spread(word, k, min(inside, len(word)), part[k])
            total = part if total is None else (total[:, :, None] + part[None]).max(axis=1)
            at += len(word)
        out = np.full((reach, reach), NEVER)
        out[:total.shape[0], :total.shape[1]] = total
        return out

    def _spread(self, word: str, begin: int, end: int, out: np.ndarray) -> None:
        """Scores of paths whose last piece starts before ``end``, by how far they go beyond."""
        best = {begin: 0.0}
        for i in range(begin, end):
            if i in best:
                for n, score, _ in self._steps(word, i, len(word)):
                    best[i + n] = max(best.get(i + n, NEVER), best[i] + score)
        for i, score in best.items():
            if end <= i < end + len(out):
                out[i - end] = score


def escape(text: str) -> str:
    """Spaces as the vocabulary writes them, with one before the text."""
    return SPACE + text.replace(" ", SPACE) if text else ""


def scan(matrices: list[np.ndarray]) -> list[int]:
    """The state at each border (and both ends) of the best path through all chunks."""
    state, back = np.where(np.arange(len(matrices[0])) == 0, 0.0, NEVER), []
    for m in matrices:
        reached = state[:, None] + m
        back.append(reached.argmax(axis=0))
        state = reached.max(axis=0)
    borders = [0]
    for come in reversed(back):
        borders.append(int(come[borders[-1]]))
    return borders[::-1]


def encode_documents(docs: DataFrame, model_file: str, chunk: int = 1 << 16) -> DataFrame:
    """``doc_id`` and ``ids`` (array) of every whole text; longer ones than ``chunk`` in parallel.

    A null or empty text has no ids.  Rows are neither merged nor dropped, whatever repeats or is
    null in ``doc_id``; other columns are ignored.
    """
    ws = Workspace(docs.sparkSession, "pieces")
    texts = docs.select(F.col("doc_id").cast("bigint"), F.coalesce("text", F.lit("")).alias("text"))
    long = F.length("text") > chunk

    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["doc_id"], _lists([pieces.encode(t) for t in batch["text"].to_pylist()])],
                                             names=["doc_id", "ids"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        reach = 1 if pieces.merging else pieces.reach
        for batch in batches:
            for row in batch.to_pylist():
                text = escape(row["text"])
                # On a path, the last chunk is never shorter than a piece.
                starts = pieces.cuts(text, chunk) if pieces.merging else range(0, max(1, len(text) - reach), chunk)
                ends = [*starts[1:], len(text)]
                yield pa.RecordBatch.from_pylist([{"doc_id": row["doc_id"], "row": row["row"], "part": i, "text": text[s:e],
                                                   "ahead": text[e:e + reach - 1]} for i, (s, e) in enumerate(zip(starts, ends))],
                                                 schema=pa.schema([("doc_id", pa.int64()), ("row", pa.int64()), ("part", pa.int32()),
                                                                   ("text", pa.string()), ("ahead", pa.string())]))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in batches:
            found = [pieces.transfer(r["text"], r["ahead"]).tobytes() for r in batch.select(["text", "ahead"]).to_pylist()]
            yield batch.select(["row", "part"]).append_column("matrix", pa.array(found, pa.binary()))

    def choose(own: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("part")
        matrices = [np.frombuffer(m).reshape(int((len(m) // 8) ** 0.5), -1) for m in own["matrix"]]
        borders = scan(matrices)
        return own[["row", "part"]].assign(entry=borders[:-1], exit=borders[1:])

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in batches:
            ids = []
            for r in batch.to_pylist():
                text = (r["text"] + r["ahead"])[r["entry"]:len(r["text"]) + r["exit"]]
                ids.append(b"".join([pieces.word(w)[1] for w in pieces.words(text)]))
            yield batch.select(["doc_id", "row", "part"]).append_column("ids", _lists(ids))

    parts = ws.stage(texts.where(long).withColumn("row", F.monotonically_increasing_id())
                     .mapInArrow(cut, "doc_id bigint, row bigint, part int, text string, ahead string"), "chunks")
    spread = parts.repartition("row", "part")
    if Pieces(model_file).merging:
        placed = spread.withColumns({"entry": F.lit(0), "exit": F.lit(0)})
    else:
        matrices = ws.stage(spread.mapInArrow(measure, "row bigint, part int, matrix binary"), "matrices")
        # A document's matrices take less room than the document, which is itself one row.
        states = ws.stage(matrices.groupBy("row").applyInPandas(choose, "row bigint, part int, entry int, exit int"), "states")
        placed = parts.join(states, ["row", "part"])
    traced = ws.stage(placed.mapInArrow(trace, "doc_id bigint, row bigint, part int, ids array<int>"), "traced")
    joined = traced.groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.flatten(F.transform(
        F.array_sort(F.collect_list(F.struct("part", "ids"))), lambda x: x["ids"])).alias("ids"))
    return texts.where(~long).mapInArrow(whole, "doc_id bigint, ids array<int>").unionByName(joined.select("doc_id", "ids"))


def _lists(ids: list[bytes]) -> pa.ListArray:
    ends = np.cumsum([0, *(len(x) // 4 for x in ids)]).astype(np.int32)
    return pa.ListArray.from_arrays(ends, pa.array(np.frombuffer(b"".join(ids), np.int32)))


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``text`` that the ids stand for."""
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(model_file)
        for batch in batches:
            texts = [pieces.decode(x.values.to_numpy(zero_copy_only=False)) for x in batch["ids"]]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id bigint, ids array<int>, text string")
