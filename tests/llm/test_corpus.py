"""Each stage of the corpus pipeline, and all of them, on odd documents."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = ("doc_id bigint, text string, n_chars bigint, words string, gone int, lines string, n_lines string, n_bytes int, size int, "
          "kept string")
EXTRA = ("w", 7, "l", "n", 8, 9, "k")
WORDS = ("the river runs past old mills and under a stone bridge where people sit to watch boats go by in summer while "
         "others walk along its green banks with their dogs until evening comes and lamps are lit in every window").split()


def prose(seed, sentences=12):
    """Made-up sentences of common words, different for each seed."""
    draw = random.Random(seed)
    return "\n".join(" ".join(draw.sample(WORDS, 11)).capitalize() + f" {draw.choice(WORDS)}{seed}." for _ in range(sentences))


def frame(spark, texts):
    return spark.createDataFrame([(i, t, None if t is None else len(t), *EXTRA) for i, t in texts], SCHEMA)


def texts(docs):
    rows = docs.collect()
    assert docs.columns == [c.split()[0] for c in SCHEMA.split(", ")]
    assert all(tuple(r)[3:] == EXTRA and r.n_chars == len(r.text) for r in rows if r.text is not None)
    return sorted((r.doc_id, r.text) for r in rows)


def test_near_copies_above_80_percent_are_dropped(spark):
    words = [f"w{i}" for i in range(200)]
    # 177 of 215 shingles are common: 82%.
    near = " ".join(words[:90] + [f"n{i}" for i in range(15)] + words[105:])
    docs = frame(spark, [(1, " ".join(words)), (2, near), (3, "something else"), (4, None), (5, "")])
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs, "").orderBy("doc_id").collect()] == [1, 3, 4, 5]


def test_good_documents(spark):
    docs = frame(spark, [(1, prose(1)), (1, prose(1)), (2, None), (3, ""), (4, "# * $ % " * 40), (5, prose(5, 2000))])
    assert texts(corpus_pipeline.keep_good(spark, docs, "")) == [(1, prose(1)), (1, prose(1)), (5, prose(5, 2000))]


def test_repeated_lines_and_emptied_documents(spark):
    shared = "This line stands in several documents of the collection, always the same."
    docs = frame(spark, [(1, f"{shared}\n{prose(1, 2)}"), (2, f"{prose(2, 2)}\n{shared}"), (3, shared), (4, None), (5, " ")])
    assert texts(corpus_pipeline.drop_repeated_lines(spark, docs, "")) == [(1, f"{shared}\n{prose(1, 2)}"), (2, prose(2, 2))]


def test_repeated_passages_and_emptied_documents(spark):
    docs = frame(spark, [(1, prose(1)), (2, f"é {prose(1)} own end"), (3, prose(1)), (4, None), (5, "")])
    assert texts(corpus_pipeline.drop_repeated_passages(spark, docs, "")) == [(1, prose(1)), (2, "é  own end")]


@pytest.mark.parametrize("given", [[], [(1, prose(1)), (2, prose(2, 2000)), (3, None), (4, ""), (5, prose(1)), (6, "# " * 90)]])
def test_all_stages(spark, tmp_path, given):
    frame(spark, given).write.parquet(f"{tmp_path}/documents.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {r.doc_id for r in packed} == {i for i, _ in given if i in (1, 2)}
    assert all(r.length > 1 for r in packed)
