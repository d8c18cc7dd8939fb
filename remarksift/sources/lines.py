"""Numbered lines of text files, read in parallel splits.

Line numbers come from the scan itself: every split of a file is read by one
task in order, so a line's number is the count of lines in the earlier splits
of its file plus its position in its split. Only one row per split is
aggregated and joined back; the lines themselves are never shuffled. Lines end
at a line feed only, so a CR is ordinary text, and a final line feed does not
start an empty line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def numbered_lines(spark: SparkSession, path: str, across_files: bool = False) -> DataFrame:
    """``file_name, line_no, value`` for every line under ``path`` (1-based).

    With ``across_files`` the numbering runs on through the files in path
    order instead of restarting at 1 in each file.
    """
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"),
        "value",
    )
    splits = raw.groupBy("_path", "_block").agg(F.min("_row").alias("_first"), F.count("*").alias("_n"))
    order = Window.orderBy("_path", "_block") if across_files else Window.partitionBy("_path").orderBy("_block")
    splits = splits.withColumn("_before", F.sum("_n").over(order) - F.col("_n"))
    numbered = raw.join(splits, ["_path", "_block"])
    return numbered.select(
        "file_name",
        (F.col("_before") + (F.col("_row") - F.col("_first")) + 1).cast("long").alias("line_no"),
        "value",
    )
