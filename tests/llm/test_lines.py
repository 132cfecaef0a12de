"""Line de-duplication against all pairs of lines."""

from __future__ import annotations

import numpy as np

from graphloom.llm.lines import remove_repeated_lines

SCHEMA = "doc_id bigint, text string, n_lines string, kept int"


def expected(rows, similarity=0.8, size=9):
    lines = [(d, i, line) for d, text, *_ in sorted(rows, key=lambda r: r[0]) for i, line in enumerate((text or "").split("\n"))
             if line.strip(" \t\r\x0b\x0c")]
    sets = [{x[i:i + size] for i in range(len(x) - size + 1)} or {x} for *_, x in lines]
    label = list(range(len(lines)))
    for i in range(len(lines)):
        for j in range(i):
            common = len(sets[i] & sets[j])
            if common and common >= similarity * (len(sets[i]) + len(sets[j]) - common):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    gone = {lines[i][:2] for i in range(len(lines)) if label[i] != i}
    return {(d, None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone)) for d, t, *_ in rows}


def test_against_all_pairs(spark):
    rng = np.random.default_rng(8)
    make = lambda n: " ".join("".join(rng.choice(list("abdeilnorst"), rng.integers(2, 9))) for _ in range(n))
    base = [make(int(rng.integers(20, 60))) for _ in range(12)] + ["short", "ab cd"]
    rows = []
    for i in range(60):
        text = []
        for _ in range(int(rng.integers(0, 6))):
            line = base[int(rng.integers(len(base)))] if rng.random() < 0.4 else make(int(rng.integers(3, 30)))
            if rng.random() < 0.5 and len(line) > 140:
                line = line[:40] + "x" + line[41:]
            text.append(line)
        rows.append((i * 2, "\n".join(text) if i else None, "x", i))
    rows.append((500, "\n\n  \n" + base[0] + "\n\n", "x", 0))
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.doc_id, r.text) for r in got} == expected(rows) and len(got) == len(rows)
    before = {d: 0 if t is None else t.count("\n") + 1 for d, t, *_ in rows}
    assert all(r.n_lines == before[r.doc_id] and 0 <= r.n_removed_lines <= r.n_lines for r in got)


def test_variants_of_one_template(spark):
    rng = np.random.default_rng(3)
    make = lambda n: " ".join("".join(rng.choice(list("abdeilnorst"), rng.integers(2, 9))) for _ in range(n))
    # One long phrase in all lines; the rest of a line is shared, but for a little, with one other line only.
    phrase, rows = make(45), []
    for _ in range(150):
        rest = make(20)
        rows += [phrase + " " + rest, phrase + " " + rest[:-4] + make(1)]
    rows = [(int(i), line, "x", 0) for i, line in zip(rng.permutation(len(rows)), rows)]
    want = expected(rows)
    assert 100 < sum(text == "" for _, text in want) < 200
    assert {(r.doc_id, r.text) for r in remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()} == want


def test_odd_rows(spark):
    rows = [(None, "one line here", "", 0), (3, "one line here", "", 0), (3, "one line here", "", 0)]
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((r.doc_id or 9, r.text) for r in got) == [(3, "one line here"), (3, "one line here"), (9, "")]
    assert remove_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_repeated_rows_lose_the_same_lines(spark):
    rows = [(1, "one line here\none line here\nanother one", "", 0)] * 2
    got = remove_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert [(r.text, r.n_removed_lines) for r in got] == [("one line here\nanother one", 1)] * 2
