"""Incremental feature extraction as new export files land.

A registry of processed export files lives beside the features table. Each run
selects only the files the registry does not list, extracts their features and
overwrites exactly those files' partitions of the table, then records them.
A run stopped after writing but before recording a file simply rewrites that
file's partition next time, so no line is lost or repeated.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from remarksift.functions.vectors import bits_string
from remarksift.plans.comment_files import line_features
from remarksift.session import materialize, read_table, scratch_path
from remarksift.sources.comment_lines import LINE_KEY, parse_comment_lines, quarantined_comment_lines
from remarksift.sources.dictionary import parse_dictionary
from remarksift.streaming.tables import path_exists

REGISTRY_SCHEMA = StructType([StructField("export_file", StringType())])
FEATURE_COLUMNS = ["export_file", "line_no", "label", "term_ids", "features"]


def pending_files(spark: SparkSession, lines: DataFrame, registry: str, limit: int | None = None) -> DataFrame:
    """Export files present in ``lines`` and absent from the registry; the first ``limit`` by name, if given.

    The names are written to the shared folder, so that they stay the same
    while the registry grows.
    """
    names = lines.select("export_file").distinct()
    if path_exists(spark, registry):
        names = names.join(spark.read.schema(REGISTRY_SCHEMA).parquet(registry), "export_file", "left_anti")
    return materialize(names.orderBy("export_file").limit(limit) if limit else names, "pending_files")


def process_files(spark: SparkSession, lines: DataFrame, terms: DataFrame, files: DataFrame, state_dir: str) -> None:
    """Extract features for ``files`` (column ``export_file``) and record them as processed.

    Rows are brought together by file before they are written, so a file's
    partition holds a few large parts; adaptive execution splits large files.
    """
    width = terms.count()
    chosen = lines.join(files, "export_file", "left_semi")
    feats = line_features(parse_comment_lines(chosen), terms).select(
        *LINE_KEY, "label", "term_ids", bits_string("term_ids", width).alias("features")
    )
    (
        feats.hint("rebalance", "export_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_file")
        .parquet(os.path.join(state_dir, "features"))
    )
    (
        quarantined_comment_lines(chosen)
        .hint("rebalance", "export_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("export_file")
        .parquet(os.path.join(state_dir, "quarantine"))
    )
    files.write.mode("append").parquet(os.path.join(state_dir, "registry"))


def incremental_extract_features(
    spark: SparkSession, tables_dir: str, state_dir: str | None = None, files_per_run: int | None = None
) -> DataFrame:
    """Process every export file not yet processed, ``files_per_run`` at a time, and return the table."""
    state_dir = state_dir or scratch_path(spark, "incremental_extract_features")
    lines = read_table(spark, tables_dir, "comment_lines")
    terms = parse_dictionary(read_table(spark, tables_dir, "dictionary_lines"))
    registry = os.path.join(state_dir, "registry")
    while not (files := pending_files(spark, lines, registry, files_per_run)).isEmpty():
        process_files(spark, lines, terms, files, state_dir)
    schema = "line_no bigint, label int, term_ids array<int>, features string, export_file string"
    return spark.read.schema(schema).parquet(os.path.join(state_dir, "features")).select(*FEATURE_COLUMNS)
