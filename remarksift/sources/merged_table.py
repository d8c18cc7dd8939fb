"""A table on shared storage that is changed by merging rows into it."""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


class MergedTable:
    """Parquet snapshots in one folder; the last complete one is the table.

    A merge writes the whole new table to a folder of its own, which Spark marks
    when it is complete. Readers see the table before or after a merge, never
    half of it, and a merge that dies leaves nothing to repair. Each merge rewrites
    the table, so a large one should get few large batches.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str) -> None:
        self.spark, self.path = spark, path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._written: list[str] = []
        self._folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def _last(self) -> tuple[int, str | None]:
        """Number and folder of the last complete snapshot."""
        if not self._files.exists(self._folder):
            return -1, None
        names = sorted((f.getPath().getName() for f in self._files.listStatus(self._folder)), reverse=True)
        for name in names:
            folder = os.path.join(self.path, name)
            if self._files.exists(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
                return int(name.split("-")[0]), folder
        return -1, None

    def read(self) -> DataFrame:
        """The table; empty before the first merge."""
        _, folder = self._last()
        return self.spark.read.schema(self.schema).parquet(folder) if folder else self.spark.createDataFrame([], self.schema)

    def merge(self, change: Callable[[DataFrame], DataFrame], number: int | None = None) -> None:
        """Replace the table by ``change`` of it.

        With ``number``, such as a stream's batch id, a merge of that or a lower number
        that was done before is not repeated. Of the snapshots that this object
        wrote, the last two stay, so a reader of the one before can finish.
        """
        last, _ = self._last()
        if number is not None and number <= last:
            return
        folder = os.path.join(self.path, f"{last + 1 if number is None else number:012d}-{uuid.uuid4().hex}")
        change(self.read()).select(*self.schema.fieldNames()).write.parquet(folder)
        self._written.append(folder)
        if len(self._written) > 2:
            self._files.delete(self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written.pop(0)), True)
