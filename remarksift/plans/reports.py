"""Data-quality and balance reports over the exported lines, the features file and the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarksift.operators.feed import current_versions
from remarksift.session import read_table
from remarksift.sources.comment_lines import (
    STATUS_BAD_SCORE,
    STATUS_MALFORMED,
    STATUS_VALID,
    classify_lines,
    parse_comment_lines,
)
from remarksift.sources.feature_lines import decode_feature_lines
from remarksift.functions.text import label_from_score


def _repeated_values(lines: DataFrame) -> DataFrame:
    """Line values held by two or more rows, with their count and first location."""
    return (
        lines.groupBy("value")
        .agg(F.count("*").alias("n"), F.min(F.struct("export_file", "line_no")).alias("first"))
        .where(F.col("n") >= 2)
    )


def repeated_comment_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line values exported more than once: how often, and the first file and line holding them."""
    rep = _repeated_values(read_table(spark, tables_dir, "comment_lines"))
    return rep.select("value", "n", F.col("first.export_file").alias("first_file"), F.col("first.line_no").alias("first_line"))


def comment_line_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per export file: lines, valid, malformed, bad-score, blank and repeated-elsewhere counts.

    Repeats are found by one aggregate on the value; only the repeated values
    (a small set) are joined back, so a value shared by many lines, such as the
    blank line, stays one row on the join's build side.
    """
    lines = read_table(spark, tables_dir, "comment_lines")
    repeated = _repeated_values(lines).select("value", F.lit(True).alias("_repeated"))
    tagged = classify_lines(lines).join(repeated, "value", "left")
    status = F.col("status")
    return tagged.groupBy("export_file").agg(
        F.count("*").alias("n_lines"),
        F.count(F.when(status == STATUS_VALID, 1)).alias("n_valid"),
        F.count(F.when(status == STATUS_MALFORMED, 1)).alias("n_malformed"),
        F.count(F.when(status == STATUS_BAD_SCORE, 1)).alias("n_bad_score"),
        F.count(F.when(F.col("value") == "", 1)).alias("n_blank"),
        F.count(F.when(F.col("_repeated"), 1)).alias("n_repeated"),
    )


def label_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label counts in each labelled source: comment lines, the features file and current comments."""
    lines = parse_comment_lines(read_table(spark, tables_dir, "comment_lines")).select(
        F.lit("comment_lines").alias("source"), "label"
    )
    feats = decode_feature_lines(read_table(spark, tables_dir, "feature_lines")).vectors.select(
        F.lit("feature_lines").alias("source"), F.col("label").cast("int").alias("label")
    )
    current = current_versions(read_table(spark, tables_dir, "comments")).where(F.col("score").isNotNull()).select(
        F.lit("comments").alias("source"), label_from_score("score").alias("label")
    )
    counts = lines.unionByName(feats).unionByName(current).groupBy("source", "label").agg(F.count("*").alias("n"))
    cells = spark.createDataFrame(
        [(s, lab) for s in ("comment_lines", "feature_lines", "comments") for lab in (0, 1)], "source string, label int"
    )
    return cells.join(counts, ["source", "label"], "left").fillna(0, subset=["n"]).select(
        "source", "label", F.col("n").cast("long")
    )
