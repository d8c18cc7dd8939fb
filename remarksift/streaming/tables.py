"""Batch-partitioned tables written by streams, and reading them back merged by key."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from remarksift.operators.feed import keep_latest


def write_batch(df: DataFrame, table: str, batch_id: int) -> None:
    """Write one micro-batch to ``table/batch_id=<id>``, replacing an earlier attempt of it."""
    df.write.mode("overwrite").parquet(os.path.join(table, f"batch_id={batch_id}"))


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_batches(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """All rows of a batch-partitioned table with their ``batch_id``; empty when nothing was written."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(0).cast("int"))
    return spark.read.schema(StructType([*schema.fields, StructField("batch_id", IntegerType())])).parquet(table)


def read_merged(spark: SparkSession, table: str, schema: StructType, key: list[str], order: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order`` across all batches."""
    rows = read_batches(spark, table, schema)
    return keep_latest(rows, key, order).select(*schema.fieldNames())


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, through the cluster's file system client."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_source(spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read one table of a tables folder as a file stream, with the batch table's schema.

    A table stored as a folder of Parquet files is streamed file by file as
    files land in it; a table stored as one file is picked out of the tables
    folder by name.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_to_end(writer, checkpoint: str) -> None:
    """Start a stream writer, process everything available now, and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
