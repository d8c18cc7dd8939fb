"""Exported comment lines: ``<score> TAB <text>``, one comment per line.

A line is valid when, after removing the TABs at its end, it splits at TAB into
exactly two fields and the first is a plain signed 32-bit integer. Any other
number of fields (a blank line included) is malformed: it is kept with score 0,
no text and no tokens, so it counts as class 1 with an all-zero vector. A
two-field line whose score is not an integer is quarantined: it gives no
comment and is reported with its file, line number and value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarksift.functions.text import empty_string_array, label_from_score, parse_integer_field, tokenize
from remarksift.sources.lines import numbered_lines

LINE_KEY = ["export_file", "line_no"]

STATUS_VALID = "valid"
STATUS_MALFORMED = "malformed"
STATUS_BAD_SCORE = "bad_score"


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``score_field``, ``score``, ``text`` and ``status`` to raw lines.

    Narrow: no shuffle, so it runs in the scan's tasks. Each step reads the
    previous step's column, so the split runs once per line.
    """
    fields = lines.withColumn("_fields", F.split(F.rtrim("value", F.lit("\t")), "\t", -1))
    two = F.size("_fields") == 2
    parsed = fields.withColumn("score_field", F.when(two, F.element_at("_fields", 1))).withColumn(
        "_parsed", parse_integer_field("score_field")
    )
    status = (
        F.when(~two, F.lit(STATUS_MALFORMED))
        .when(F.col("_parsed").isNull(), F.lit(STATUS_BAD_SCORE))
        .otherwise(F.lit(STATUS_VALID))
    )
    valid = F.col("status") == STATUS_VALID
    return (
        parsed.withColumn("status", status)
        .withColumn("score", F.when(valid, F.col("_parsed")).otherwise(F.lit(0)).cast("int"))
        .withColumn("text", F.when(valid, F.element_at("_fields", 2)))
        .drop("_fields", "_parsed")
    )


def parse_comment_lines(lines: DataFrame) -> DataFrame:
    """Scored, labelled, tokenized comments from lines; quarantined lines are left out.

    Columns: export_file, line_no, score, label, text, malformed, tokens.
    """
    c = classify_lines(lines).where(F.col("status") != STATUS_BAD_SCORE)
    return c.select(
        "export_file",
        "line_no",
        "score",
        label_from_score("score").alias("label"),
        "text",
        (F.col("status") == STATUS_MALFORMED).alias("malformed"),
        F.when(F.col("text").isNull(), empty_string_array()).otherwise(tokenize("text")).alias("tokens"),
    )


def quarantined_comment_lines(lines: DataFrame) -> DataFrame:
    """The two-field lines whose score field is not an integer, with that field as written."""
    c = classify_lines(lines).where(F.col("status") == STATUS_BAD_SCORE)
    return c.select("export_file", "line_no", "value", "score_field")


def read_comment_files(spark: SparkSession, path: str) -> DataFrame:
    """Scan exported comment files (a file or a folder) into ``export_file, line_no, value``.

    Files are read in parallel splits and numbered per file (see
    :mod:`remarksift.sources.lines`). A CR is ordinary text.
    """
    return numbered_lines(spark, path).select(F.col("file_name").alias("export_file"), "line_no", "value")
