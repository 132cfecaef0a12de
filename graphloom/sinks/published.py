"""Several tables published as one result.

Under ``root``, every result has a folder of its own in ``results/``, and ``published/``
holds one empty file for each finished result, named by its number and folder.  The file
with the highest number names the current result.  Making that file is the one step that
switches all tables, so a run that stops before it leaves the earlier result as it was, on
file systems and object stores alike.

Earlier results stay readable until someone removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


class PublishedTables:
    """The current result under ``root``, and the way to replace it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _file(self, path: str):
        """A path and the file system it lies on."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def _markers(self) -> list[str]:
        fs, folder = self._file(f"{self.root}/published")
        return sorted(s.getPath().getName() for s in fs.listStatus(folder)) if fs.exists(folder) else []

    def current(self) -> str | None:
        """The folder of the current result; None before the first."""
        markers = self._markers()
        return f"{self.root}/results/{markers[-1].split('-', 1)[1]}" if markers else None

    def new_result(self) -> str:
        """A folder for the tables of a new result."""
        return f"{self.root}/results/{uuid.uuid4().hex[:12]}"

    def switch_to(self, result: str) -> None:
        """Make a finished result, whose folder came from :meth:`new_result`, the current one."""
        number = int(self._markers()[-1].split("-")[0]) + 1 if self._markers() else 1
        fs, marker = self._file(f"{self.root}/published/{number:012d}-{result.rsplit('/', 1)[1]}")
        if not fs.createNewFile(marker):
            raise RuntimeError(f"{marker} exists already")

    def publish(self, tables: dict[str, DataFrame]) -> None:
        """Write all tables as Parquet, in the order given, then switch to them."""
        result = self.new_result()
        for name, table in tables.items():
            table.write.option("compression", "zstd").parquet(f"{result}/{name}")
        self.switch_to(result)

    def read(self, name: str) -> DataFrame:
        """A Parquet table of the current result."""
        result = self.current()
        if result is None:
            raise FileNotFoundError(f"nothing is published under {self.root}")
        return self.spark.read.parquet(f"{result}/{name}")

    def remove_own(self, result: str, name: str) -> None:
        """Remove a working folder that this run made in its new result."""
        fs, folder = self._file(f"{result}/{name}")
        fs.delete(folder, True)
