"""Learning tasks on bill records: main-subject assignment and cosponsor link prediction."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from graphloom.functions.keys import concat_key
from graphloom.operators.flatten import flatten_records, flatten_values


def labelled_bills(bills: DataFrame) -> DataFrame:
    """Bills whose records hold exactly one non-null main subject: ``bill_id, label``."""
    return (bills.where(F.col("subjects_top_term").isNotNull())
            .groupBy("bill_id").agg(F.count_distinct("subjects_top_term").alias("k"),
                                    F.min("subjects_top_term").alias("label"))
            .where(F.col("k") == 1).select("bill_id", "label"))


def held_out(bill_id: str = "bill_id", modulus: int = 5):
    """Test-set membership: CRC-32 of the UTF-8 bill id divisible by ``modulus``."""
    return (F.crc32(F.col(bill_id).cast("binary")) % modulus) == 0


def listed_subjects(bills: DataFrame) -> DataFrame:
    """Distinct non-null ``(bill_id, subject)`` listed on any of a bill's records."""
    return (flatten_values(bills).where(F.col("key_value").isNotNull())
            .select("bill_id", F.col("key_value").alias("subject")).distinct())


@dataclass
class TopTermModel:
    """How often a listed subject turns out to be the bill's main subject.

    ``scores(subject, score)`` holds the smoothed rate at which a subject listed on a
    training bill was its main subject, for subjects seen as a label in training;
    ``fallback`` is the most common training label, used for bills with no scored
    candidate.  Prediction picks the listed subject with the highest score.
    """

    scores: DataFrame
    fallback: str | None

    @classmethod
    def fit(cls, bills: DataFrame, labels: DataFrame, smoothing: float = 0.1) -> "TopTermModel":
        cand = listed_subjects(bills).join(labels, "bill_id")
        stats = cand.groupBy("subject").agg(
            F.count(F.when(F.col("subject") == F.col("label"), 1)).alias("top"),
            F.count(F.lit(1)).alias("listed"))
        seen = labels.select(F.col("label").alias("subject")).distinct()
        scores = (stats.join(seen, "subject", "left_semi")
                  .select("subject", ((F.col("top") + smoothing) / (F.col("listed") + 1.0)).alias("score")))
        top = labels.groupBy("label").agg(F.count(F.lit(1)).alias("n")).orderBy(
            F.col("n").desc(), F.col("label").asc()).limit(1).collect()
        return cls(scores, top[0]["label"] if top else None)

    def predict(self, bills: DataFrame, bill_ids: DataFrame) -> DataFrame:
        cand = listed_subjects(bills).join(bill_ids, "bill_id", "left_semi").join(self.scores, "subject")
        best = cand.groupBy("bill_id").agg(F.max_by("subject", F.struct("score", "subject")).alias("predicted"))
        return (bill_ids.select("bill_id").join(best, "bill_id", "left")
                .select("bill_id", F.coalesce("predicted", F.lit(self.fallback)).alias("predicted")))

    def save(self, path: str) -> None:
        """Write the scores, and the fallback label as a row without a score."""
        fallback = self.scores.sparkSession.createDataFrame([(self.fallback, None)], "subject string, score double")
        self.scores.unionByName(fallback).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TopTermModel":
        rows = spark.read.parquet(path)
        return cls(rows.where(F.col("score").isNotNull()), rows.where(F.col("score").isNull()).first()["subject"])


def cosponsorship_by_congress(bills: DataFrame) -> DataFrame:
    """Distinct ``(congress, cosponsor, sponsor, bill_id)`` facts, self-pairs dropped."""
    sponsors = (bills.select("bill_id", "congress", concat_key("sponsor.name", "sponsor.state").alias("sponsor"))
                .where(F.col("sponsor").isNotNull() & F.col("congress").isNotNull()).distinct())
    cos = flatten_records(bills).select("bill_id", F.col("key_value").alias("cosponsor")).where(
        F.col("cosponsor").isNotNull()).distinct()
    return (cos.join(sponsors, "bill_id").where(F.col("cosponsor") != F.col("sponsor"))
            .select("congress", "cosponsor", "sponsor", "bill_id").distinct())


def predict_cosponsors(bills: DataFrame) -> DataFrame:
    """Rank likely cosponsors of each sponsor's bills in the latest congress.

    Training facts are the congresses before the latest one.  A candidate (cosponsor,
    sponsor) scores its past shared bills plus half its reciprocal support (the sponsor
    cosponsoring the candidate), decayed by how long ago; only pairs with history are
    candidates, so no all-pairs table is formed.  Returns every scored pair with its rank for the
    sponsor and ``realized``: whether the pair occurred in the held-out latest congress.  A congress
    that is not a number counts as the one before the earliest.
    """
    facts = cosponsorship_by_congress(bills).withColumn("c_num", F.col("congress").try_cast("int"))
    earliest, latest = (x or 0 for x in facts.agg(F.min("c_num"), F.max("c_num")).first())
    facts = facts.withColumn("c_num", F.coalesce("c_num", F.lit(earliest - 1)))
    past = facts.where(F.col("c_num") < F.lit(latest))
    future = (facts.where(F.col("c_num") == F.lit(latest)).select("cosponsor", "sponsor").distinct()
              .withColumn("realized", F.lit(True)))
    weight = F.pow(F.lit(0.8), F.lit(latest) - F.col("c_num"))
    direct = past.groupBy("cosponsor", "sponsor").agg(F.sum(weight).alias("d"))
    reciprocal = past.groupBy(F.col("sponsor").alias("cosponsor"), F.col("cosponsor").alias("sponsor")).agg(
        F.sum(weight).alias("r"))
    scored = (direct.join(reciprocal, ["cosponsor", "sponsor"], "full_outer")
              .select("sponsor", "cosponsor",
                      (F.coalesce("d", F.lit(0.0)) + 0.5 * F.coalesce("r", F.lit(0.0))).alias("score")))
    w = Window.partitionBy("sponsor").orderBy(F.col("score").desc(), F.col("cosponsor").asc())
    ranked = scored.withColumn("rank", F.row_number().over(w))
    return (ranked.join(future, ["cosponsor", "sponsor"], "left")
            .select(F.col("sponsor").alias("sponsor_key"), F.col("cosponsor").alias("cosponsor_key"),
                    "score", F.col("rank").cast("int"),
                    F.coalesce("realized", F.lit(False)).alias("realized")))
