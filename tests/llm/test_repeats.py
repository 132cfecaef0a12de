"""Periodic runs against a comparison of the words with themselves at every distance."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from graphloom.llm.repeats import find_runs, longest_run, periodic_runs

SCHEMA = "doc_id bigint, text string, runs int, words string"


def expected(words):
    runs, n = {}, len(words)
    for period in range(1, n // 4 + 1):
        start = 0
        while start < n - period:
            end = start
            while end + period < n and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                runs.setdefault((start, end + period), period)
            start = end + 1
    return runs


def test_random_words():
    draw = random.Random(3)
    for _ in range(1500):
        words = [draw.randrange(draw.choice([1, 2, 3, 5])) for _ in range(draw.randint(0, 60))]
        if words and draw.random() < 0.6:
            start = draw.randrange(len(words))
            period = 1 + (len(words) - start) // draw.randint(3, 9)
            words[start:] = [words[start + i % period] for i in range(len(words) - start)]
        assert find_runs(np.array(words, np.int64)) == expected(words), words


def test_documents(spark):
    texts = [None, "", " \t\n", "ha " * 6, "ha " * 5, "say it  again\n" * 4 + "no", "a b a b a b a b a b c c c c c c c",
             "x\u00a0y x\u00a0y x\u00a0y x\u00a0y x\u00a0y x\u00a0y", "ab \x1f " * 7]
    docs = [(i, t, 1, "w") for i, t in enumerate(texts)] + [(3, "ha " * 6, None, None), (None, "no no", None, None)]
    got = sorted((r.doc_id is None, r.doc_id or 0, r.n_words, [tuple(x) for x in r.runs], r.collapsed)
                 for r in periodic_runs(spark.createDataFrame(docs, SCHEMA)).collect())
    assert got == sorted([
        (False, 0, 0, [], ""), (False, 1, 0, [], ""), (False, 2, 0, [], ""), (False, 3, 6, [(0, 6, 1)], "ha"),
        (False, 3, 6, [(0, 6, 1)], "ha"), (False, 4, 5, [], "ha ha ha ha ha"),
        (False, 5, 13, [(0, 12, 3)], "say it again no"), (False, 6, 17, [(0, 10, 2), (10, 7, 1)], "a b c"),
        (False, 7, 6, [(0, 6, 1)], "x\u00a0y"), (False, 8, 14, [(0, 14, 2)], "ab \x1f"), (True, 0, 2, [], "no no")])


def test_a_very_long_text_and_no_rows(spark):
    period = " ".join(f"w{i}" for i in range(9000))
    text = f"{period} {period} {period} {period} {period} end"
    got = periodic_runs(spark.createDataFrame([(1, text, 0, "")], SCHEMA)).select("runs", "collapsed").first()
    assert [tuple(r) for r in got.runs] == [(0, 45000, 9000)] and got.collapsed == period + " end"
    assert periodic_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_longest_run(spark):
    runs = [(20, 8, 2), (3, 8, 2), (3, 8, 1), (0, 6, 1)]
    frame = spark.createDataFrame([(runs,), ([],)], "runs array<struct<start: bigint, length: bigint, period: bigint>>")
    got = [r.best and tuple(r.best) for r in frame.select(longest_run(F.col("runs")).alias("best")).collect()]
    assert got == [(3, 8, 1), None]
