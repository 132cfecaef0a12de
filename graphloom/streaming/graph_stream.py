"""Growing the bill graph as raw JSON lines arrive.

Each micro-batch (``foreachBatch``, keyed by its batch id so a retried batch overwrites its
own output) does the following under ``root``:

* ``quarantine/batch_id=N``   rejected lines with their reason;
* ``records/batch_id=N``      accepted lines as typed bill records;
* ``dictionary/batch_id=N``   node keys first seen in this batch, numbered after the largest
                              id so far - an assigned id never changes;
* ``candidates/batch_id=N``   candidate edges, recomputed for the bills this batch touches
                              (all their records, so repeated deliveries still multiply) and
                              for older bills whose keys gained a node of another type;
* ``properties/batch_id=N``   the winning seven properties of the nodes keyed by those bills.

The current graph takes, per bill, the candidates of the latest batch that computed it, and
per node the properties of the latest batch that computed them.

Every few batches each table is also written as one snapshot, without the rows that later
batches replaced.  A batch then reads the last snapshot and the few batches after it, not
one folder for every batch since the start.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from graphloom.functions.keys import concat_key
from graphloom.operators.flatten import flatten_records, flatten_values
from graphloom.operators.ids import dense_ids
from graphloom.operators.lookup import DEFAULT_BROADCAST_ROWS, expand_repeats
from graphloom.operators.nodes import create_nodes, node_keys, node_type_rank, update_node_properties
from graphloom.functions.versions import BILL_PROPERTY_NAMES
from graphloom.plans.bill_graph import candidates_for
from graphloom.sources import json_lines
from graphloom.sources.bills import BILL_COLUMNS

LINE_SCHEMA = "line_id BIGINT, source_file STRING, line STRING"


def read_line_stream(spark: SparkSession, folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Raw bill lines arriving as Parquet files in ``folder``."""
    return spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(folder)


def _fact_keys(bills: DataFrame) -> DataFrame:
    """Every key a bill's facts look up: ``bill_id, key``."""
    return reduce(DataFrame.unionByName, [
        bills.select("bill_id", F.col("bill_id").alias("key")),
        bills.select("bill_id", F.col("congress").alias("key")),
        bills.select("bill_id", concat_key("sponsor.name", "sponsor.state").alias("key")),
        flatten_values(bills).select("bill_id", F.col("key_value").alias("key")),
        flatten_records(bills).select("bill_id", F.col("key_value").alias("key")),
    ]).where(F.col("key").isNotNull())


class GraphStream:
    """The per-batch logic and the reader of the growing graph kept under ``root``."""

    # What a row of a later batch replaces; rows of the other tables all stay.
    REPLACED_BY = {"recomputed": ["bill_id"], "properties": ["node_id"]}
    TABLES = ("records", "dictionary", "recomputed", "properties", "candidates")

    def __init__(self, root: str, snapshot_every: int = 20):
        self.root = root.rstrip("/")
        self.snapshot_every = snapshot_every

    def _covered(self, last: int) -> int:
        """How many batches the newest snapshot as of batch ``last`` holds."""
        return (last + 1) // self.snapshot_every * self.snapshot_every

    def _read(self, spark: SparkSession, table: str, last: int, covered: int | None = None) -> DataFrame | None:
        """A table as of batch ``last``, with the ``batch_id`` of each row; None before the first batch.

        It is a snapshot of the first ``covered`` batches and the batches after them.
        """
        covered = self._covered(last) if covered is None else covered
        parts = []
        if covered:
            parts.append(spark.read.parquet(self._snapshot(table, covered)))
        if last >= covered:
            parts.append(spark.read.option("basePath", self._path(table)).parquet(
                *[self._path(table, n) for n in range(covered, last + 1)]))
        return reduce(DataFrame.unionByName, parts) if parts else None

    def _current(self, spark: SparkSession, table: str, last: int, covered: int | None = None) -> DataFrame:
        """A table as of batch ``last`` without replaced rows."""
        rows = self._read(spark, table, last, covered)
        if table == "candidates":
            return rows.join(self._current(spark, "recomputed", last, covered), ["bill_id", "batch_id"], "left_semi")
        keys = self.REPLACED_BY.get(table)
        if keys is None:
            return rows
        return rows.join(rows.groupBy(*keys).agg(F.max("batch_id").alias("batch_id")), [*keys, "batch_id"], "left_semi")

    def _snapshot(self, table: str, covered: int) -> str:
        return f"{self.root}/snapshots/{table}/{covered}"

    def _finish(self, spark: SparkSession, batch_id: int) -> None:
        """Write snapshots if they are due, then mark the batch as readable."""
        done = batch_id + 1
        if done % self.snapshot_every == 0:
            for table in self.TABLES:
                self._current(spark, table, batch_id, done - self.snapshot_every).write.mode("overwrite").parquet(
                    self._snapshot(table, done))
        marker = spark._jvm.org.apache.hadoop.fs.Path(f"{self._path('finished')}/{batch_id}")
        marker.getFileSystem(spark._jsc.hadoopConfiguration()).createNewFile(marker)

    def last_batch(self, spark: SparkSession) -> int:
        """The last batch whose tables are all written; -1 before the first."""
        folder = spark._jvm.org.apache.hadoop.fs.Path(self._path("finished"))
        fs = folder.getFileSystem(spark._jsc.hadoopConfiguration())
        return max((int(f.getPath().getName()) for f in fs.listStatus(folder)), default=-1) if fs.exists(folder) else -1

    def _path(self, table: str, batch_id: int | None = None) -> str:
        return f"{self.root}/{table}" + ("" if batch_id is None else f"/batch_id={batch_id}")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        spark = lines.sparkSession
        judged_path = self._path("_checked", batch_id)
        json_lines.validate(lines).select("line_id", "source_file", "line", "reason", "v") \
            .write.mode("overwrite").parquet(judged_path)
        checked = spark.read.parquet(judged_path)
        (checked.where(F.col("reason") != "ok").select("line_id", "source_file", "line", "reason")
         .write.mode("overwrite").parquet(self._path("quarantine", batch_id)))
        (checked.where(F.col("reason") == "ok").select("line_id", *json_lines.typed_fields(F.col("v")))
         .write.mode("overwrite").parquet(self._path("records", batch_id)))
        batch_bills = spark.read.parquet(self._path("records", batch_id)).select(*BILL_COLUMNS)

        # Extend the dictionary: keys first seen now get ids after the largest so far.
        old_dict = self._read(spark, "dictionary", batch_id - 1)
        keys = node_keys(batch_bills)
        max_id = 0
        if old_dict is not None:
            # A micro-batch's keys are usually few: then find which of them the old
            # dictionary knows by scanning it against the broadcast keys and drop those,
            # with no shuffle of the old dictionary.  A batch with more keys than the
            # broadcast bound falls back to a shuffled anti-join.
            cond = keys["key_value"].eqNullSafe(old_dict["key_value"]) & (keys["node_type"] == old_dict["node_type"])
            if keys.count() <= DEFAULT_BROADCAST_ROWS:
                small = F.broadcast(keys.select(F.col("key_value").alias("k"), F.col("node_type").alias("t")))
                known = (old_dict.join(small, old_dict["key_value"].eqNullSafe(small["k"])
                                       & (old_dict["node_type"] == small["t"]), "left_semi")
                         .select("key_value", "node_type"))
                cond = keys["key_value"].eqNullSafe(known["key_value"]) & (keys["node_type"] == known["node_type"])
                keys = keys.join(F.broadcast(known), cond, "left_anti")
            else:
                keys = keys.join(old_dict, cond, "left_anti")
            max_id = old_dict.agg(F.max("node_id")).first()[0] or 0
        fresh = dense_ids(keys.withColumn("_type_rank", node_type_rank()),
                          [F.col("_type_rank").asc(), F.col("key_value").asc_nulls_first()], "_seq",
                          stage_path=self._path("_ranked", batch_id))
        (fresh.select("key_value", (F.col("_seq") + F.lit(max_id)).alias("node_id"), "node_type")
         .write.mode("overwrite").parquet(self._path("dictionary", batch_id)))
        dictionary = spark.read.parquet(self._path("dictionary", batch_id))
        if old_dict is not None:
            dictionary = dictionary.unionByName(old_dict.drop("batch_id"))

        # Bills to recompute: those in this batch, plus older bills looking up a key that
        # just gained a node of another type.
        old_records = self._read(spark, "records", batch_id - 1)
        records = batch_bills if old_records is None else batch_bills.unionByName(old_records.select(*BILL_COLUMNS))
        affected = batch_bills.select("bill_id").distinct()
        if old_dict is not None:
            new_rows = spark.read.parquet(self._path("dictionary", batch_id))
            crossing = new_rows.join(old_dict, "key_value", "left_semi").select(F.col("key_value").alias("key"))
            if crossing.limit(1).count() > 0:
                older = _fact_keys(records).join(crossing, "key", "left_semi").select("bill_id")
                affected = affected.unionByName(older).distinct()
        bills = records.join(affected, "bill_id", "left_semi")
        candidates = candidates_for(bills, flatten_values(bills), flatten_records(bills), dictionary)
        candidates.write.mode("overwrite").parquet(self._path("candidates", batch_id))
        # Bills recomputed with no candidate at all still replace their older candidates.
        affected.write.mode("overwrite").parquet(self._path("recomputed", batch_id))
        update_node_properties(dictionary, bills).write.mode("overwrite").parquet(
            self._path("properties", batch_id))
        self._finish(spark, batch_id)

    def start(self, lines: DataFrame, checkpoint: str, available_now: bool = True) -> StreamingQuery:
        writer = lines.writeStream.foreachBatch(self.process).option("checkpointLocation", checkpoint)
        writer = writer.trigger(availableNow=True) if available_now else writer
        return writer.start()

    def edges(self, spark: SparkSession) -> DataFrame:
        """Current edges, one row per edge with repeats, named by endpoint keys and types."""
        cands = self._current(spark, "candidates", self.last_batch(spark))
        created = cands.where(F.col("node_created") == 1)
        return expand_repeats(created.select("src_name", "src_label", "dst_name", "dst_label",
                                             "relationship", "n"))

    def vertices(self, spark: SparkSession) -> DataFrame:
        """Current vertices: created nodes with their latest bill properties."""
        nodes = create_nodes(self.dictionary(spark).drop("batch_id")).where(F.col("node_created") == 1)
        props = self._current(spark, "properties", self.last_batch(spark)).drop("batch_id")
        return (nodes.join(props, "node_id", "left")
                .select(F.col("node_id").alias("id"), F.col("key_value").alias("name"),
                        F.col("node_type").alias("label"), *BILL_PROPERTY_NAMES))

    def dictionary(self, spark: SparkSession) -> DataFrame:
        return self._read(spark, "dictionary", self.last_batch(spark))

    def quarantine(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self._path("quarantine"))
