"""Feature files: ``<label> TAB <bits>``, one labelled presence vector per line.

The label is 1.0 when the first character is '1' and 0.0 otherwise. Every
later character is one vector slot, 1 for '1' and 0 for anything else. The TAB
after the label is a slot too, so slot 0 is always 0 and term j is slot j + 1.
Lines a trainer cannot use are quarantined: empty lines ('blank') and lines
whose length differs from the file's most common length ('width').
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from remarksift.functions.vectors import ones_positions
from remarksift.sources.lines import numbered_lines


@dataclass(frozen=True)
class DecodedFeatures:
    """Usable vectors, quarantined lines and the line width W they were checked against."""

    vectors: DataFrame
    quarantine: DataFrame
    width: int

    @property
    def n_slots(self) -> int:
        return max(self.width - 1, 0)


def most_common_width(lines: DataFrame) -> int:
    """The most frequent character length among non-empty values (ties to the shorter)."""
    row = (
        lines.where(F.length("value") > 0)
        .groupBy(F.length("value").alias("w"))
        .count()
        .orderBy(F.desc("count"), "w")
        .first()
    )
    return int(row["w"]) if row is not None else 0


def decode_feature_lines(lines: DataFrame, width: int | None = None) -> DecodedFeatures:
    """Split ``line_id, value`` rows into vectors and quarantine.

    vectors: ``line_id, label double, term_ids array<int>, n_slots int`` where
    term_ids are the ascending slots holding 1. quarantine: ``line_id, value,
    reason``. The width scan is one small aggregate; decoding itself is narrow.
    """
    w = most_common_width(lines) if width is None else width
    n_slots = max(w - 1, 0)
    length = F.length("value")
    reason = F.when(length == 0, F.lit("blank")).when(length != w, F.lit("width"))
    tagged = lines.withColumn("reason", reason)
    vectors = tagged.where(F.col("reason").isNull()).select(
        "line_id",
        F.when(F.substring("value", 1, 1) == "1", 1.0).otherwise(0.0).alias("label"),
        ones_positions("value", 2, n_slots).alias("term_ids"),
        F.lit(n_slots).cast("int").alias("n_slots"),
    )
    quarantine = tagged.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
    return DecodedFeatures(vectors, quarantine, w)


def read_feature_file(spark: SparkSession, path: str) -> DataFrame:
    """Scan a features file or folder into ``line_id, value``.

    line_id is the 1-based line number running through the files in path
    order, so it is unique and rises in file order.
    """
    return numbered_lines(spark, path, across_files=True).select(F.col("line_no").alias("line_id"), "value")
