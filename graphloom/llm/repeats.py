"""Periodic runs: stretches of text that repeat the same words over and over.

A stretch with period q that cannot be extended shows up as a maximal pair: two places q
words apart whose following words agree for as long as the stretch lasts, and differ just
before and just after.  So runs are read off the pairs of the text's suffix order: its
intervals of equal prefixes are merged from the longest prefix up, and each time two
groups of places meet, only the nearest places of the other group can be close enough.

A run of at least four periods and six words agrees with itself for five words or more,
so only places whose next five words occur again in their document are put in order.
Documents are taken in batches; a document's words never equal those of another.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_PERIODS = 4
LEAST_WORDS = 6
AGREES = 5  # words on which the two places of any run's pair agree at least
BATCH_WORDS = 400_000
SCHEMA = ("doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, "
          "collapsed string")


def _suffix_order(words: np.ndarray) -> np.ndarray:
    """Places whose next five words occur again, sorted by all words that follow them."""
    n = len(words)
    if n <= AGREES:
        return np.empty(0, np.int64)
    padded = np.concatenate([words, np.full(AGREES, -1)])
    prints = np.zeros(n, np.uint64)
    for k in range(AGREES):
        prints = prints * np.uint64(0x9E3779B97F4A7C15) + padded[k:k + n].astype(np.uint64)
    by_print = np.argsort(prints)
    same = prints[by_print[1:]] == prints[by_print[:-1]]
    again = by_print[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
    if not len(again):
        return again
    # Comparing five words at a time never looks further than five words behind such a place.
    places = np.unique(np.concatenate([again, np.minimum(again + AGREES, n - 1)]))
    columns = [padded[places + k] for k in range(AGREES)]
    order = np.lexsort(columns[::-1])
    new = np.zeros(len(places), bool)
    new[0] = True
    for column in columns:
        new[1:] |= column[order[1:]] != column[order[:-1]]
    rank = np.zeros(n + 1, np.int64)
    rank[n] = -1
    rank[places[order]] = np.maximum.accumulate(np.where(new, np.arange(len(places)), 0))
    tied = places[order][~(new & np.append(new[1:], True))]
    step = AGREES
    while len(tied):
        key = rank[tied] * (n + 2) + rank[np.minimum(tied + step, n)] + 1
        order = np.argsort(key)
        tied, key = tied[order], key[order]
        group = rank[tied]
        at = np.arange(len(tied))
        first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), at, 0))
        new = np.append(True, key[1:] != key[:-1])
        rank[tied] = group + np.maximum.accumulate(np.where(new, at, 0)) - first
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 2
    again.sort()
    return again[np.argsort(rank[again])]


def _common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """For each place in suffix order, how many words it shares with the one before it."""
    before = dict(zip(order[1:], order))
    shared = dict.fromkeys(order, 0)
    last, length = -2, 0
    for place in sorted(order):
        # One word on, both places still agree on all but the first word, if both are in the order.
        length = length - 1 if place == last + 1 and length > AGREES else 0
        other = before.get(place)
        if other is None:
            length = 0
        else:
            end = len(words) - max(place, other)
            while length < end and words[place + length] == words[other + length]:
                length += 1
            shared[place] = length
        last = place
    return [shared[place] for place in order]


def find_runs(words: np.ndarray) -> dict[tuple[int, int], int]:
    """Smallest period of each run, by its start and end."""
    order = _suffix_order(words).tolist()
    runs: dict[tuple[int, int], int] = {}
    if not order:
        return runs
    word = words.tolist()
    shared = _common_prefixes(word, order)

    def pair(first: int, second: int, agree: int) -> None:
        period = second - first
        if period * (LEAST_PERIODS - 1) <= agree and period + agree >= LEAST_WORDS and (
                first == 0 or word[first - 1] != word[second - 1]):
            stretch = (first, second + agree)
            runs[stretch] = min(period, runs.get(stretch, period))

    def merge(one: list[int], other: list[int], agree: int) -> list[int]:
        """Both groups as one; their places agree on exactly ``agree`` words across groups."""
        small, large = (one, other) if len(one) < len(other) else (other, one)
        for place in small:
            at = bisect_left(large, place)
            if at:
                pair(large[at - 1], place, agree)
            if at < len(large):
                pair(place, large[at], agree)
        if len(small) * 16 < len(large):
            for place in small:
                insort(large, place)
        else:
            large += small
            large.sort()
        return large

    open_intervals: list[tuple[int, list[int]]] = []
    group = [order[0]]
    for place, agree in zip([*order[1:], -1], [*shared[1:], 0]):
        while open_intervals and open_intervals[-1][0] > agree:
            length, places = open_intervals.pop()
            group = merge(places, group, length)
        if agree < AGREES:
            open_intervals.clear()
        elif open_intervals and open_intervals[-1][0] == agree:
            open_intervals[-1] = agree, merge(open_intervals[-1][1], group, agree)
        else:
            open_intervals.append((agree, group))
        group = [place]
    return runs


def _without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> bytes:
    """The words without those that a run repeats after its first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs:
        keep[start + period:start + length] = False
    return b" ".join([w for w, kept in zip(words, keep.tolist()) if kept] if runs else words)


def _batch_rows(ids: list[int | None], texts: list[list[bytes]]) -> pa.RecordBatch:
    numbers, starts, names = [], [0], 0
    for words in texts:
        known: defaultdict[bytes, int] = defaultdict()
        known.default_factory = known.__len__
        numbers.append(np.fromiter(map(known.__getitem__, words), np.int64, len(words)) + names)
        names += len(known)
        starts.append(starts[-1] + len(words))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    bounds = np.array(starts)
    for (start, end), period in sorted(find_runs(np.concatenate(numbers)).items(), key=lambda r: (r[0][0], r[1])):
        doc = int(np.searchsorted(bounds, start, "right")) - 1
        runs[doc].append((start - starts[doc], end - start, period))
    return pa.RecordBatch.from_arrays([
        pa.array(ids, pa.int64()), pa.array([len(w) for w in texts], pa.int64()),
        pa.array([[dict(zip(("start", "length", "period"), r)) for r in found] for found in runs],
                 pa.list_(pa.struct([(f, pa.int64()) for f in ("start", "length", "period")]))),
        pa.array([_without_repeats(w, r).decode() for w, r in zip(texts, runs)], pa.string()),
    ], ["doc_id", "n_words", "runs", "collapsed"])


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, texts, size = [], [], 0
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            words = (text.as_py() or b"").split()
            ids.append(doc_id)
            texts.append(words)
            size += len(words)
            if size >= BATCH_WORDS:
                yield _batch_rows(ids, texts)
                ids, texts, size = [], [], 0
        if ids:
            yield _batch_rows(ids, texts)


def periodic_runs(docs: DataFrame) -> DataFrame:
    """Every document's runs, and its text with each run cut down to its first period.

    Words are what stands between ASCII white space, numbered from 0.  A run is a stretch
    of at least six words and four times its smallest period that no neighbouring word
    extends.  Returns one row per input row: ``doc_id``, ``n_words``, ``runs`` (``start``,
    ``length`` and ``period``, by start and then period) and ``collapsed``, the words that
    are kept, joined by single spaces.  A null or empty text has no words, no runs and an
    empty ``collapsed``.  Repeated rows are judged each by itself; other columns are ignored.
    """
    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary")).mapInArrow(_rows, SCHEMA)


def longest_run(runs: Column) -> Column:
    """The longest run, then the one that starts first, then the one with the smallest period; null if none."""
    best = F.array_max(F.transform(runs, lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    return F.when(best.isNotNull(), F.struct((-best["start"]).alias("start"), best["length"].alias("length"),
                                             (-best["period"]).alias("period")))
