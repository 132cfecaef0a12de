"""Encoding whole texts with a public tokenizer file, fast and unchanged.

The tokenizers used here never merge across the start of a ``" word"`` or of a run of
white space, so a text is a sequence of such units and its ids are theirs in order.  Units
are found and looked up in numpy; the tokenizers library encodes each unit that the
bounded table of this worker does not hold.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import cache

import numpy as np

from graphloom.llm.rolling import prefix_hashes, span_hashes

# White space beyond ASCII (in UTF-8) and separators on which libraries disagree.
_RARE_SPACE = (b"\x1c", b"\x1d", b"\x1e", b"\x1f", b"\xc2\x85", b"\xc2\xa0", b"\xe1\x9a\x80", b"\xe2\x81\x9f", b"\xe3\x80\x80")
_RARE_PUNCTUATION = re.compile(rb"\xe2\x80[\x80-\x8a\xa8\xa9\xaf]")
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
GROUP_BYTES = 1 << 20
# Longer units go to the library each time: hashes cannot tell some long, regular words apart.
LONGEST_KEPT = 64


class Encoder:
    """Encodes texts with one tokenizer file; its table of units has a fixed size."""

    def __init__(self, path: str, slot_bits: int = 21, most_ids: int = 1 << 24):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.shifts = np.uint64(64 - slot_bits), np.uint64(64 - 2 * slot_bits)
        self.mask = np.uint64((1 << slot_bits) - 1)
        self.key = np.zeros(1 << slot_bits, np.uint64)
        self.start = np.zeros(1 << slot_bits, np.int64)
        self.count = np.zeros(1 << slot_bits, np.int32)
        self.flat = np.zeros(most_ids, np.uint32)
        self.used = 0

    def _encoded(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.array([i for x in ids for i in x], np.uint32), count

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """Token ids of each whole text in order, without special tokens added."""
        group, size = [], 0
        for text in texts:
            data = text.encode()
            if _has_rare_space(data) or len(data) > GROUP_BYTES and b" " not in data:
                yield from self._group(group)
                group, size = [], 0
                yield self._encoded([text])[0]
                continue
            group.append(data)
            size += len(data)
            if size >= GROUP_BYTES:
                yield from self._group(group)
                group, size = [], 0
        yield from self._group(group)

    def _group(self, docs: list[bytes]) -> Iterator[np.ndarray]:
        if not docs:
            return
        joined = b"".join(docs)
        data = np.frombuffer(joined, np.uint8)
        ends = np.cumsum([len(d) for d in docs])
        first = np.concatenate([[0], ends[:-1]])
        start, end = _units(data, first[first < len(data)])
        key = span_hashes(prefix_hashes(data), start, end)
        long = end - start > LONGEST_KEPT
        key[long] = np.arange(1, long.sum() + 1)
        slot, other = (((key >> s) & self.mask).astype(np.int64) for s in self.shifts)
        slot = np.where((self.key[slot] == key) | (self.key[slot] == 0), slot, other)
        ids, at, count = self.flat, self.start[slot], self.count[slot].astype(np.int64)
        missing = np.flatnonzero((self.key[slot] != key) | long)
        if len(missing):
            new, which, back = np.unique(key[missing], return_index=True, return_inverse=True)
            where = missing[which]
            flat, n = self._encoded([joined[s:e].decode() for s, e in zip(start[where].tolist(), end[where].tolist())])
            begin = np.cumsum(n) - n + self.used
            if self.used + len(flat) <= len(self.flat):
                self.flat[self.used:self.used + len(flat)] = flat
                self.used += len(flat)
                self._keep(new, slot[where], begin, n, ~long[where])
            else:
                ids = np.concatenate([self.flat[:self.used], flat])
            at[missing], count[missing] = begin[back], n[back]
        lengths = np.cumsum(count)
        out = ids[np.arange(lengths[-1] if len(lengths) else 0) + np.repeat(at - lengths + count, count)]
        cuts = np.concatenate([[0], lengths])[np.searchsorted(start, ends)]
        before = 0
        for cut in cuts.tolist():
            yield out[before:cut]
            before = cut

    def _keep(self, key: np.ndarray, slot: np.ndarray, begin: np.ndarray, n: np.ndarray, short: np.ndarray) -> None:
        """Give new units the free slots (each has two).  Frequent units come early and so stay."""
        free = (self.key[slot] == 0) & short
        # Two new units may share a slot: the last one written holds it whole.
        self.key[slot[free]], self.start[slot[free]], self.count[slot[free]] = key[free], begin[free], n[free]


@cache
def encoder_of(path: str) -> Encoder:
    """This worker process's encoder for a tokenizer file; its table serves all tasks that the worker runs."""
    return Encoder(path)


def _has_rare_space(data: bytes) -> bool:
    return any(x in data for x in _RARE_SPACE) or b"\xe2\x80" in data and bool(_RARE_PUNCTUATION.search(data))


def _units(data: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Spans that are encoded alone.  ``first``: where the texts in ``data`` begin.

    One space belongs to the word after it; another last white-space byte before a word is
    a unit of its own, and so is what comes before it in its run.
    """
    space = _SPACE[data]
    after = np.zeros(len(data), bool)
    after[1:] = space[:-1]
    after[first] = False
    begins = space & ~after
    begins[first] = True
    word = np.flatnonzero(~space & after)
    begins[word - 1] = True
    begins[word[data[word - 1] != 32]] = True
    start = np.flatnonzero(begins)
    return start, np.append(start[1:], len(data))
