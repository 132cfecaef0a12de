"""The change feed of bill properties: lateness, status history and merging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from graphloom.functions.instants import iso_instant
from graphloom.functions.versions import renamed_properties, version_rank

UPDATE_COLUMNS = ("update_id", "bill_id", "received_at", "updated_at", "official_title", "bill_type",
                  "number", "introduced_at", "status", "status_at")


def distinct_messages(updates: DataFrame) -> DataFrame:
    """One row per update_id; rows equal in update_id are repeated deliveries."""
    return updates.dropDuplicates(["update_id"])


def _bucketed(msgs: DataFrame, bucket_seconds: int) -> DataFrame:
    """Add ``_t`` (instant in microseconds) and ``_b`` (its time bucket)."""
    return (msgs.withColumn("_t", F.unix_micros("instant"))
            .withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * 1_000_000))))


def late_updates(updates: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Messages that arrived after a newer change of the same bill had arrived.

    For each message the earliest arrival among strictly newer changes of its bill is a
    suffix minimum in instant order.  A bill may carry a large share of the feed, so the
    suffix minimum is computed in two levels: inside each (bill, time bucket) partition,
    and across the bill's buckets over a table of one row per bucket.  Both windows are
    running aggregates (linear), and no bill's messages meet in one task.
    """
    msgs = _bucketed(distinct_messages(updates).withColumn("instant", iso_instant("updated_at"))
                     .where(F.col("instant").isNotNull()), bucket_seconds)
    # Within a bucket: minimum arrival over strictly later instants (descending running min).
    inner = Window.partitionBy("bill_id", "_b").orderBy(F.col("_t").desc()).rangeBetween(
        Window.unboundedPreceding, -1)
    msgs = msgs.withColumn("_in_bucket", F.min("received_at").over(inner))
    # Across buckets: minimum arrival in strictly later buckets of the same bill.
    per_bucket = msgs.groupBy("bill_id", "_b").agg(F.min("received_at").alias("_bucket_min"))
    later = Window.partitionBy("bill_id").orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select("bill_id", "_b", F.min("_bucket_min").over(later).alias("_later_buckets"))
    msgs = msgs.join(per_bucket, ["bill_id", "_b"])
    first_newer = F.least("_in_bucket", "_later_buckets")
    late = msgs.withColumn("_first_newer", first_newer).where(F.col("_first_newer") < F.col("received_at"))
    lag = F.floor((F.unix_micros("received_at") - F.unix_micros("_first_newer")) / F.lit(1_000_000))
    return late.select("update_id", "bill_id", "received_at", lag.cast("bigint").alias("lag_seconds"))


def bill_status_history(updates: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Per bill, status changes in event-time order with repeats collapsed.

    Ordering and numbering run in two levels so a bill with a large share of the feed is
    spread over tasks: within each (bill, time bucket) the previous status and the local
    position come from windows; the bucket table (one row per bucket) supplies the last
    status of the preceding bucket and the number of kept changes before each bucket.
    """
    msgs = _bucketed(distinct_messages(updates).where(F.col("status").isNotNull())
                     .withColumn("instant", iso_instant("updated_at")).where(F.col("instant").isNotNull()),
                     bucket_seconds)
    inner = Window.partitionBy("bill_id", "_b").orderBy("_t", "update_id")
    msgs = msgs.withColumn("_prev", F.lag("status").over(inner))
    last = msgs.groupBy("bill_id", "_b").agg(F.max_by("status", F.struct("_t", "update_id")).alias("_last"))
    before = Window.partitionBy("bill_id").orderBy("_b")
    last = last.select("bill_id", "_b", F.lag("_last").over(before).alias("_prev_bucket_last"))
    msgs = msgs.join(last, ["bill_id", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    kept = msgs.where(prev.isNull() | (prev != F.col("status")))
    kept = kept.withColumn("_local", F.row_number().over(inner))
    counts = kept.groupBy("bill_id", "_b").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("bill_id", "_b", F.coalesce(F.sum("_n").over(
        before.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    return (kept.join(offsets, ["bill_id", "_b"])
            .select("bill_id", (F.col("_offset") + F.col("_local")).cast("int").alias("seq"), "status",
                    "update_id", F.col("instant").alias("changed_at")))


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per bill_id the winning ``v`` struct (latest instant, then greatest values)."""
    return versions.groupBy("bill_id").agg(F.max(version_rank()).alias("v"))


def bill_updates_merge(bills: DataFrame, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert the change feed into per-bill properties.

    Records and messages are each reduced to their winner per bill (partial aggregates)
    before the union, so a replayed message changes nothing and the shuffle carries one
    row per bill and source.  Returns ``(properties, unknown_bill_messages)``.
    """
    known = bills.select("bill_id").distinct()
    msgs = distinct_messages(updates)
    matched = msgs.join(known, "bill_id", "left_semi")
    unknown = msgs.join(known, "bill_id", "left_anti")
    merged = (latest_versions(bills).unionByName(latest_versions(matched))
              .groupBy("bill_id").agg(F.max("v").alias("v")))
    return merged.select("bill_id", *renamed_properties("v")), unknown
