"""The term file that defines the features: one term per line, position = feature index.

Terms are upper-cased exactly like comment text and nothing else: not trimmed,
not deduplicated, not normalized. A blank line is the empty term, and a term
written twice occupies two indices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarksift.sources.lines import numbered_lines


def parse_dictionary(lines: DataFrame) -> DataFrame:
    """``term_idx int, term string`` from ``line_no`` (1-based) and ``value``."""
    return lines.select(
        (F.col("line_no") - 1).cast("int").alias("term_idx"),
        F.upper("value").alias("term"),
    )


def read_dictionary_file(spark: SparkSession, path: str) -> DataFrame:
    """Scan a term file into ``line_no, value``; one final line feed is not a blank term."""
    return numbered_lines(spark, path).select(F.col("line_no").cast("int").alias("line_no"), "value")
