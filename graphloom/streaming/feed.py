"""Streaming jobs over the bill change feed.

Each job takes a streaming DataFrame of change messages (any source: a folder of files,
a message queue), writes to a sink folder and keeps its progress in a checkpoint folder,
so a stopped job resumes where it left off.  State lives in Spark's state store, which
is partitioned by key across executors (use the RocksDB provider for large state).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphloom.functions.instants import iso_instant
from graphloom.functions.versions import renamed_properties, version_rank
from graphloom.plans.feed import UPDATE_COLUMNS

UPDATE_SCHEMA = ("update_id BIGINT, bill_id STRING, received_at TIMESTAMP, updated_at STRING, "
                 "official_title STRING, bill_type STRING, number STRING, introduced_at STRING, "
                 "status STRING, status_at STRING")


def read_update_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Change messages arriving as Parquet files in ``folder``."""
    return (spark.readStream.schema(UPDATE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def dedup_update_feed(updates: DataFrame, output: str, checkpoint: str, *,
                      available_now: bool = True) -> StreamingQuery:
    """Pass each message on once, dropping repeated deliveries whenever they arrive.

    ``dropDuplicates`` keeps the seen update ids in the state store; the file sink commits
    each micro-batch exactly once, so a restart neither loses nor repeats a row.
    """
    deduped = updates.dropDuplicates(["update_id"]).select(*UPDATE_COLUMNS)
    return _run(deduped.writeStream.format("parquet").option("path", output).outputMode("append"),
                checkpoint, available_now)


def read_deduped_feed(spark: SparkSession, output: str) -> DataFrame:
    return spark.read.parquet(output)


def _append_versioned(output: str):
    """foreachBatch writer: each batch's changed rows under ``batch_id=N`` (idempotent)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite")
         .parquet(f"{output}/batch_id={batch_id}"))
    return write


def latest_rows(spark: SparkSession, output: str, key: list[str]) -> DataFrame:
    """Current table of an update-mode log: per key, the row of its latest batch."""
    log = spark.read.parquet(output)
    latest = log.groupBy(*key).agg(F.max("batch_id").alias("batch_id"))
    return log.join(latest, [*key, "batch_id"]).drop("batch_id")


def bill_state(updates: DataFrame, output: str, checkpoint: str, *,
               available_now: bool = True) -> StreamingQuery:
    """Keep each bill's current seven properties; the newest change wins even when late.

    A streaming ``max`` over the version-ranking struct holds one winner per bill in the
    state store; each micro-batch emits only the bills whose winner changed (update
    mode), appended as a versioned log.  A repeated or older message never changes a
    winner, so replays are harmless.
    """
    winners = (updates.groupBy("bill_id").agg(F.max(version_rank()).alias("v"))
               .select("bill_id", *renamed_properties("v")))
    return _run(winners.writeStream.outputMode("update").foreachBatch(_append_versioned(output)),
                checkpoint, available_now)


def read_bill_state(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, ["bill_id"])


def status_counts(updates: DataFrame, output: str, checkpoint: str, *,
                  available_now: bool = True) -> StreamingQuery:
    """Messages per UTC day of event time and status, revised as late messages arrive.

    Repeated deliveries are dropped first; no watermark is set, so no message is ever
    discarded for lateness (state holds one count per day and status, plus seen ids).
    """
    msgs = (updates.dropDuplicates(["update_id"])
            .withColumn("instant", iso_instant("updated_at")).where(F.col("instant").isNotNull()))
    counts = (msgs.groupBy(F.window("instant", "1 day").alias("w"), "status")
              .agg(F.count(F.lit(1)).alias("n"))
              .select(F.col("w.start").alias("window_start"), "status", "n"))
    return _run(counts.writeStream.outputMode("update").foreachBatch(_append_versioned(output)),
                checkpoint, available_now)


def read_status_counts(spark: SparkSession, output: str) -> DataFrame:
    log = spark.read.parquet(output)
    latest = log.groupBy("window_start", "status").agg(F.max("batch_id").alias("batch_id"))
    return (log.join(latest, [log["window_start"] == latest["window_start"],
                              log["status"].eqNullSafe(latest["status"]),
                              log["batch_id"] == latest["batch_id"]], "left_semi")
            .select("window_start", "status", "n"))


WITHDRAWAL_SCHEMA = "notice_id BIGINT, bill_id STRING, received_at TIMESTAMP, withdrawn_at STRING"


def read_withdrawal_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Withdrawal notices arriving as Parquet files in ``folder``."""
    return (spark.readStream.schema(WITHDRAWAL_SCHEMA).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(folder))


def standing_bills(updates: DataFrame, withdrawals: DataFrame, output: str, checkpoint: str, *,
                   available_now: bool = True) -> StreamingQuery:
    """Keep the bills that still stand, as changes and withdrawals arrive in any order.

    Both feeds meet in one aggregate that holds each bill's winning message and its latest
    withdrawal, so neither feed has to wait for the other and nothing is too late.  A bill
    is withdrawn while that withdrawal is newer than every message; each micro-batch logs
    the bills that changed, a withdrawn one as deleted.
    """
    version = version_rank()
    changes = updates.select("bill_id", version.alias("v"), F.lit(None).cast("timestamp").alias("withdrawn"))
    notices = withdrawals.select("bill_id", F.lit(None).alias("v"), iso_instant("withdrawn_at").alias("withdrawn"))
    bills = changes.unionByName(notices).groupBy("bill_id").agg(F.max("v").alias("v"), F.max("withdrawn").alias("withdrawn"))
    newer = F.coalesce(F.col("withdrawn") > F.col("v.instant"), F.col("withdrawn").isNotNull())
    rows = bills.where(F.col("v").isNotNull()).select("bill_id", *renamed_properties("v"), newer.alias("deleted"))
    return _run(rows.writeStream.outputMode("update").foreachBatch(_append_versioned(output)), checkpoint, available_now)


def read_standing_bills(spark: SparkSession, output: str) -> DataFrame:
    return latest_rows(spark, output, ["bill_id"]).where(~F.col("deleted")).drop("deleted")
