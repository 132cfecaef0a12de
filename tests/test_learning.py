"""Learning tasks: held-out accuracy and prediction shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from graphloom.jobs import learning
from graphloom.jobs.common import bill_records
from graphloom.plans.learning import TopTermModel, held_out, labelled_bills


def test_main_subject_accuracy_on_held_out_bills(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    pred = learning.top_term_classifier(spark, folder)
    labels = labelled_bills(bill_records(spark, folder))
    test = labels.where(held_out())
    train_labels = {r["label"] for r in labels.where(~held_out()).select("label").distinct().collect()}
    joined = pred.join(test, "bill_id")
    assert pred.count() == test.count() == joined.count()
    assert joined.where(F.col("predicted") == F.col("label")).count() >= 0.6 * test.count()
    assert {r["predicted"] for r in pred.select("predicted").distinct().collect()} <= train_labels


def test_link_prediction_shape(spark, data_root):
    out = learning.cosponsor_link_prediction(spark, os.path.join(data_root, "sf0.01"))
    assert out.columns == ["sponsor_key", "cosponsor_key", "score", "rank", "realized"]
    ranks = out.groupBy("sponsor_key").agg(F.max("rank").alias("last"), F.countDistinct("rank").alias("n"), F.count("*").alias("rows"))
    assert ranks.where("last != n or last != rows").count() == 0
    assert ranks.agg(F.max("last")).first()[0] > 10
    assert out.where(F.col("sponsor_key") == F.col("cosponsor_key")).count() == 0


def test_a_saved_model_without_scores_keeps_its_fallback(spark, tmp_path):
    """No bill lists its main subject, so only the most common label is left to predict."""
    bills = spark.createDataFrame([("a", ["x"]), ("b", None)], "bill_id string, subjects array<string>")
    labels = spark.createDataFrame([("a", "Health"), ("b", "Health"), ("c", "Taxes")], "bill_id string, label string")
    TopTermModel.fit(bills, labels).save(str(tmp_path / "model"))
    found = TopTermModel.load(spark, str(tmp_path / "model")).predict(bills, bills.select("bill_id"))
    assert {r.predicted for r in found.collect()} == {"Health"}
