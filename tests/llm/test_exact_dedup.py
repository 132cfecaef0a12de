"""Exact de-duplication against a plain-Python grouping."""

from __future__ import annotations

import collections
import hashlib
import re

from graphloom.llm.exact_dedup import exact_duplicates

SCHEMA = "doc_id bigint, text string, name string, at int"


def expected(rows):
    groups = collections.defaultdict(list)
    for i, (doc_id, text, *_) in enumerate(rows):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id is None, doc_id or 0, i, doc_id))
    out = collections.Counter()
    for norm, members in groups.items():
        best = min(members)
        for m in members:
            out[m[4], best[4], len(members), hashlib.sha256(norm.encode()).hexdigest()] += 1
    return out, len(groups)


def check(spark, rows, **kw):
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA), **kw).collect()
    want, n_groups = expected(rows)
    assert collections.Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got) == want
    assert sum(r.kept for r in got) == n_groups


def test_blocks_pairs_and_ties(spark):
    long = "".join(chr(97 + i * 7 % 26) for i in range(90))
    texts = [long, long + "x", "x" + long, long[:45] + " \n" + long[45:], long, None, "", " \t\r\n", "ab", "a b", "ba",
             " ab", "ab" * 9, "ab" * 10, "ab" * 9 + "ac", "\U0001f600" * 12, "\U0001f600" * 12 + " ", "a\x1fb"]
    rows = [(100 - i, t, "extra", i) for i, t in enumerate(texts)] + [(None, "ab", None, 0), (None, "only", None, 0), (7, "twice", "", 1), (7, "twice", "", 1)]
    check(spark, rows, block_chars=4)
    check(spark, rows)


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], SCHEMA)).collect() == []
