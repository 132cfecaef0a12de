"""Staged tables: the one way operators of this package cut lineage.

A staged table is written under the shared folder (``spark.checkpoint.dir``), so any
executor can read it and a lost executor costs only the tasks it was running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from graphloom.session import new_run_dir


# The staged table replaces the shuffle files it was made from, so they can go at once.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Workspace:
    """A fresh folder on shared storage for the intermediate tables of one run."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.path = new_run_dir(spark, name)
        self.staged: set[str] = set()

    def stage(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` as Parquet and return it read back.

        Aggregates are staged before they are joined to the rows they came from: the join
        then shuffles both sides itself, so adaptive execution can split a hot key.
        """
        path = f"{self.path}/{name}"
        self.staged.add(name)
        before = self.spark.conf.get(SHUFFLE_CLEANUP, "false")
        self.spark.conf.set(SHUFFLE_CLEANUP, "true")
        try:
            df.write.option("compression", "zstd").parquet(path)
        finally:
            self.spark.conf.set(SHUFFLE_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, name: str) -> None:
        """Remove a table that this run staged and that nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{name}")
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
        self.staged.discard(name)

    def drop_all_but(self, *names: str) -> None:
        """Remove what this run staged, except for the tables that its result reads."""
        for name in self.staged - set(names):
            self.drop(name)
