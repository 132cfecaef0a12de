"""The classifier on held-out texts with made-up abuse words."""

from __future__ import annotations

import numpy as np

from graphloom.llm.toxicity import Classifier, fit_classifier, score_toxicity

SCHEMA = "doc_id bigint, text string, score string, toxic string"


def test_held_out_accuracy(spark):
    rng = np.random.default_rng(3)
    # Words made up for the test; the first few stand for abuse.
    words = [f"{a}{b}" for a in ("grum", "blif", "sorn", "tarv") for b in "abcdefghijkl"]
    docs, labels = [], []
    for i in range(600):
        text = [words[j] for j in rng.integers(4, len(words), rng.integers(5, 200))] + ["the", "of"]
        if i % 3 == 0:
            text[rng.integers(len(text))] = words[rng.integers(4)].upper() + "!"
        docs.append((i, " ".join(text), "x", None))
        labels.append((i, int(i % 3 == 0)))
    docs += [(600, None, "", ""), (None, "", "", ""), (601, " ,. ", "", "")]
    train = spark.createDataFrame([r for r in labels if r[0] % 4] + [(9999, 1), (None, 1), (5, None)], "doc_id bigint, toxic int")
    frame = spark.createDataFrame(docs, SCHEMA)
    got = score_toxicity(frame, fit_classifier(frame, train)).collect()
    assert len(got) == len(docs) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    held = [r.predicted == (r.doc_id % 3 == 0) for r in got if r.doc_id is not None and r.doc_id < 600 and r.doc_id % 4 == 0]
    assert np.mean(held) > 0.9


def test_thresholds_from_all_labelled_texts(spark):
    rng = np.random.default_rng(4)
    words = [f"{a}{b}" for a in ("grum", "blif", "sorn", "tarv") for b in "abcdefghijkl"]
    docs = [(i, " ".join(words[j] for j in rng.integers(0 if i % 2 else 4, 4 if i % 2 else len(words), 9)), "", "") for i in range(400)]
    frame = spark.createDataFrame(docs, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(400)], "doc_id bigint, toxic int")
    one, again = (fit_classifier(frame, labels, 20) for _ in range(2))
    assert one.thresholds[0] != 0  # 20 texts alone are too few for one
    assert np.array_equal(one.flat(), again.flat()) and np.array_equal(one.thresholds, again.thresholds)


def test_thresholds_count_every_text():
    model = Classifier()
    groups, logits = np.array([1, 1, 1, 2]), np.array([3.0, -1.0, 1.0, 0.0])
    model.set_thresholds(groups, logits, np.array([30, 0, 2, 50]), np.array([0, 900, 100, 5]))
    assert model.thresholds.tolist() == [0, 2, 0, 0, 0]


def test_no_labels_and_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    model = fit_classifier(empty, spark.createDataFrame([], "doc_id bigint, toxic int"))
    assert score_toxicity(empty, model).collect() == []
