"""Jobs training and applying the learning tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from graphloom.jobs.common import bill_records
from graphloom.plans.learning import TopTermModel, held_out, labelled_bills, predict_cosponsors
from graphloom.session import new_run_dir


def top_term_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each held-out bill's main subject with a model trained on the rest.

    The trained model is saved under a run folder and reloaded for prediction.
    """
    bills = bill_records(spark, data_dir).drop("subjects_top_term")
    labels = labelled_bills(bill_records(spark, data_dir))
    train = labels.where(~held_out())
    test = labels.where(held_out()).select("bill_id")
    path = new_run_dir(spark, "top_term_classifier") + "/model"
    TopTermModel.fit(bills, train).save(path)
    return TopTermModel.load(spark, path).predict(bills, test)


def cosponsor_link_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely cosponsors per sponsor for the latest congress, with whether they occurred."""
    return predict_cosponsors(bill_records(spark, data_dir))
