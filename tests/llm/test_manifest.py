"""The manifest against trees hashed in plain Python, and proofs checked against altered rows."""

from __future__ import annotations

import collections
import hashlib

from pyspark.sql import functions as F

from graphloom.llm.manifest import dataset_manifest, fold_proof, proof_digest

SCHEMA = "doc_id bigint, source string, text string, tree int, path string, at string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(doc_id, source, text):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, text)))


def tree(leaves):
    """The root of some leaves, and all siblings of each leaf in order."""
    siblings, level, span = ["" for _ in leaves], leaves, 1
    while len(level) > 1:
        for i in range(len(leaves)):
            at = i // span
            siblings[i] += "".join(level[at // 16 * 16:at] + level[at + 1:at // 16 * 16 + 16])
        level, span = [digest("".join(level[i:i + 16])) for i in range(0, len(level), 16)], span * 16
    return level[0], siblings


def expected(rows):
    parts = collections.defaultdict(list)
    for doc_id, source, text, *_ in rows:
        parts[source].append((doc_id is not None, doc_id or 0, leaf_of(doc_id, source, text), doc_id))
    order = sorted(parts, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf for _, _, leaf, _ in sorted(parts[s], key=lambda p: p[:3])]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return collections.Counter(
        (row[3], row[2], trees[s][0], root, digest(siblings + above[at]))
        for at, s in enumerate(order) for row, siblings in zip(sorted(parts[s], key=lambda p: p[:3]), trees[s][1]))


def manifest(spark, rows):
    return dataset_manifest(spark.createDataFrame(rows, SCHEMA), ["doc_id", "source", "text"])


def check(spark, rows):
    found = manifest(spark, rows)
    got = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("path")),
                       (fold_proof(F.col("leaf"), F.col("path")) == F.col("root")).alias("holds")).collect()
    assert all(r.holds for r in got)
    assert collections.Counter(tuple(r)[:5] for r in got) == expected(rows)


def test_parts_of_all_sizes(spark):
    sizes = {"one": 1, "run": 16, "more": 17, "block": 256, "next": 257, "tiers": 300, None: 3, "": 2, "é": 1}
    rows = [(i, source, f"text {i % 7}", 0, "", "") for source, n in sizes.items() for i in range(n)]
    check(spark, rows)


def test_many_parts(spark):
    check(spark, [(i, f"host {i}", "page", 0, "", "") for i in range(270)])


def test_nulls_repeated_rows_and_long_texts(spark):
    check(spark, [(None, None, None, None, None, None), (None, None, None, 1, "x", None), (1, "a", None, 1, "x", "y"),
                  (1, "a", "", 2, None, None), (1, "a", "", 2, None, None), (2, "a", "word " * 200_000, 0, "", "")])


def test_one_row_and_no_rows(spark):
    check(spark, [(5, "a", "alone", 0, "", "")])
    assert manifest(spark, []).collect() == []


def test_an_altered_row_does_not_verify(spark):
    rows = [(i, "a", f"Text {i}", 0, "", "") for i in range(40)]
    altered = F.when(F.col("doc_id") == 7, F.lit(leaf_of(7, "a", "text 7"))).otherwise(F.col("leaf"))
    got = manifest(spark, rows).select("doc_id", (fold_proof(altered, F.col("path")) == F.col("root")).alias("holds"))
    assert [r.doc_id for r in got.collect() if not r.holds] == [7]
