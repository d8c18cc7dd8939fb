"""Turning a classifier's raw output into the chance of label 1."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def calibrate(scored: DataFrame, learnt: DataFrame) -> DataFrame:
    """``scored`` with ``chance``, the chance of label 1 at its ``margin``.

    The chance is the non-decreasing function of margin with the least squared
    difference from the labels of ``learnt`` (``margin``, ``label``). It is linear
    between neighbouring margins, constant beyond the outermost, and null if there is
    nothing to learn from.
    """
    if learnt.isEmpty():
        return scored.withColumn("chance", F.lit(None).cast("double"))
    fitted = IsotonicRegression(featuresCol="margin", labelCol="label", predictionCol="chance").fit(learnt)
    # Interpolation may leave the range by a rounding error.
    return fitted.transform(scored).withColumn("chance", F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("chance"))))
