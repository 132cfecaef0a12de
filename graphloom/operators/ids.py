"""Dense, gap-free ids assigned in parallel.

``row_number()`` over an unpartitioned window moves every row to one task.  Instead the
rows are range-partitioned on the order keys and sorted inside each partition; each row
then knows its partition and its position in it.  After the tagged rows are materialised
on reliable storage (range bounds are sampled, so a recomputation could move rows), the
per-partition row counts - one row per partition, a size bounded by the partition count -
are prefix-summed and broadcast, and ``id = offset(partition) + position + 1``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from graphloom.session import ensure_checkpoint_dir

_POSITION_BITS = (1 << 33) - 1  # low 33 bits of monotonically_increasing_id: row in partition


def dense_ids(df: DataFrame, order_by: Sequence[Column], id_col: str = "id", *,
              num_partitions: int | None = None, stage_path: str | None = None) -> DataFrame:
    """Add ``id_col`` numbering the rows 1..N in ``order_by`` order, without gaps.

    The order keys must be unique per row for the ids to be reproducible.  The tagged
    rows are written to ``stage_path`` (Parquet) when given, else checkpointed to the
    session's reliable checkpoint folder; they are never kept on executor-local disk.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (df.repartitionByRange(n, *order_by)
              .sortWithinPartitions(*order_by)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id().bitwiseAND(F.lit(_POSITION_BITS))))
    if stage_path:
        tagged.write.mode("overwrite").parquet(stage_path)
        tagged = spark.read.parquet(stage_path)
    else:
        ensure_checkpoint_dir(spark)
        tagged = tagged.checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: the window and the broadcast are bounded by the partition count.
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_offset"))
    return (tagged.join(F.broadcast(offsets), "_part")
            .withColumn(id_col, (F.col("_offset") + F.col("_pos") + F.lit(1)).cast("bigint"))
            .drop("_part", "_pos", "_offset"))
