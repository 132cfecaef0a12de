"""Removed passages against a scan over every string."""

from __future__ import annotations

import numpy as np
import pytest

from graphloom.llm import passages
from graphloom.llm.passages import remove_repeated_passages

SCHEMA = "doc_id bigint, text string, n_bytes string, lo int"


def expected(rows, length):
    seen, out = set(), set()
    for doc_id, text, *_ in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.add((doc_id, len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g)))
    return out


@pytest.mark.parametrize("chunk", [64, 1 << 20])
def test_against_every_string(spark, monkeypatch, chunk):
    monkeypatch.setattr(passages, "_CHUNK", chunk)
    rng = np.random.default_rng(4)
    make = lambda n: "".join(rng.choice(list("abé "), n))
    shared = [make(n) for n in (20, 35, 60, 200)]
    texts = [None, "", "a" * 90, "a" * 19, "ab" * 40, shared[3], shared[3], shared[3][5:150]]
    for _ in range(60):
        parts = [make(int(rng.integers(0, 40)))]
        for _ in range(int(rng.integers(0, 4))):
            parts += [shared[int(rng.integers(4))][int(rng.integers(0, 9)):], make(int(rng.integers(0, 30)))]
        texts.append("".join(parts))
    rows = [(int(i), t, "x", 1) for i, t in zip(rng.permutation(len(texts)), texts)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=20, seed=8).collect()
    want = expected(rows, 20)
    wrong = {(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept_bytes)) for r in got} ^ want
    assert not wrong, sorted(x[:4] for x in wrong)
    assert len(got) == len(rows) and {r.lo for r in got} == {1}


def test_odd_rows(spark):
    text = "".join(map(chr, range(97, 122))) * 2
    rows = [(None, text, "", 0), (3, text, "", 0), (3, text, "", 0), (3, "short", "", 0)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA), length=30, seed=8).collect()
    assert sorted((r.doc_id or 9, r.n_removed) for r in got) == [(3, 0), (3, 0), (3, 0), (9, 50)]
    assert remove_repeated_passages(spark.createDataFrame([], SCHEMA)).collect() == []
