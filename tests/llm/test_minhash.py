"""Near-duplicate components against all pairs."""

from __future__ import annotations

import re

import numpy as np

from graphloom.llm.alike import connect_alike
from graphloom.llm.minhash import near_duplicates, shingles
from graphloom.llm.storage import Workspace

SCHEMA = "doc_id bigint, text string, component_id string, node int"


def expected(rows, percent=85):
    sets = {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    label = {d: d for d in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            common = len(sets[a] & sets[b])
            if a < b and common and 100 * common >= percent * (len(sets[a]) + len(sets[b]) - common):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {k: new if v == old else v for k, v in label.items()}
    return {(d, len(sets[d]), label[d], label[d] == d) for d in ids}


def test_components(spark):
    rng = np.random.default_rng(0)
    texts = [None, "", " \n", "a b", "A  b", "a b c", "É x", "é x"]
    for group in range(12):
        base = [f"g{group}w{i}" for i in range(int(rng.integers(20, 300)))]
        for _ in range(int(rng.integers(1, 40))):
            copy = list(base)
            for _ in range(int(rng.integers(0, 4))):
                copy[int(rng.integers(len(copy)))] = f"n{rng.integers(1e9)}"
            texts.append(" ".join(copy).replace("w1", "W1") + " " * int(rng.integers(2)))
    rows = [(int(i) * 3, t, "x", 0) for i, t in zip(rng.permutation(len(texts)), texts)]
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {tuple(r) for r in got} == expected(rows) and len(got) == len(rows)


def test_pairs_in_a_large_family(spark):
    rng = np.random.default_rng(1)
    base, texts = [f"w{i}" for i in range(400)], []
    # Two copies share one changed passage, which makes them alike; all others are a little too far away.
    for pair in range(60):
        at = int(rng.integers(20, 180))
        for copy in range(2):
            own = int(rng.integers(200, 380))
            words = [f"p{pair}x{i}" if at <= i < at + 12 else f"c{pair}y{copy}z{i}" if own <= i < own + 10 else w
                     for i, w in enumerate(base)]
            texts.append(" ".join(words))
    rows = [(int(i), t, "x", 0) for i, t in zip(rng.permutation(len(texts)), texts)]
    assert {tuple(r) for r in near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()} == expected(rows)


def test_no_pair_of_a_large_group_is_lost(spark):
    rng = np.random.default_rng(4)
    texts = []
    # All texts share a key.  Each is just alike enough to one other, and nearly as much alike to all the rest.
    for pair in range(75):
        shared = set(rng.choice(80, 3, replace=False) * 11)
        for copy in range(2):
            own = set(rng.choice(80, 7, replace=False) * 11)
            texts.append(" ".join(f"c{pair}y{copy}z{i}" if i in own else f"p{pair}x{i}" if i in shared else f"w{i}"
                                  for i in range(900)))
    want = expected(list(enumerate(texts)))
    assert 50 < sum(not kept for *_, kept in want) < 120
    table = spark.createDataFrame(list(enumerate(texts)), "node bigint, text string")
    parts = connect_alike(Workspace(spark, "one-group"), table.selectExpr("7L AS key", "node"), lambda nodes: table.join(nodes, "node"),
                          lambda some: [shingles(text, 5) for text in some], 0.85)
    found = {r.node: r.component for r in parts.collect()}
    assert {node: found.get(node, node) for node in range(len(texts))} == {node: component for node, _, component, _ in want}


def test_odd_rows(spark):
    rows = [(None, "a b", "", 0), (None, "a b", "", 0), (4, "a b", "", 0), (4, "a b", "", 0), (3, None, "", 0)]
    got = sorted(map(tuple, near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert got == sorted([(None, 1, None, True)] * 2 + [(4, 1, 4, True)] * 2 + [(3, 0, 3, True)], key=str)
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
