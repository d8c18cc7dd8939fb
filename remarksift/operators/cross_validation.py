"""Naive Bayes tested on rows that its training left out."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remarksift.functions.vectors import sparse_dot


def fold_totals(rows: DataFrame, width: int, smoothings: list[float]) -> DataFrame:
    """``rows`` once for each smoothing, with ``total_0`` and ``total_1`` from models of all other folds.

    ``rows`` has ``fold``, ``label`` (0 or 1) and ``slots`` below ``width``. A total is the
    class's log-prior plus the log-probabilities of all slots set, null if the other
    folds lack the class; folds whose others are empty give no rows. Naive Bayes needs
    only counts, so one aggregate over the rows serves all folds and smoothings.
    """
    slots = F.explode(F.concat(F.array(F.lit(-1)), "slots")).alias("slot")
    counted = rows.select("fold", "label", slots).groupBy("fold", "label", "slot").agg(F.count("*").alias("n")).collect()
    folds = sorted({r["fold"] for r in counted})
    counts = np.zeros((len(folds), 2, width + 1))
    for r in counted:
        counts[folds.index(r["fold"]), r["label"], r["slot"] + 1] = r["n"]
    models = []
    for fold, own in zip(folds, counts):
        others = counts.sum(axis=0) - own
        n, ones = others[:, 0], others[:, 1:]
        for s in smoothings if n.sum() else ():
            priors = np.log(n + s) - np.log(n.sum() + s * (n > 0).sum())
            thetas = np.log(ones + s) - np.log(ones.sum(axis=1) + s * width)[:, None]
            models.append((fold, float(s), *[float(p) if k else None for p, k in zip(priors, n)], *thetas.tolist()))
    schema = "fold int, smoothing double, prior_0 double, prior_1 double, theta_0 array<double>, theta_1 array<double>"
    fitted = rows.sparkSession.createDataFrame(models, schema)
    totals = [(F.col(f"prior_{c}") + sparse_dot("slots", F.col(f"theta_{c}"))).alias(f"total_{c}") for c in (0, 1)]
    # As many models as folds and smoothings, so the broadcast side is a few arrays of the model's width.
    return rows.join(F.broadcast(fitted), "fold").select(*rows.columns, "smoothing", *totals)


def predicted_label() -> F.Column:
    """The label with the larger total; ties and a missing class 1 go to 0."""
    return F.when(F.col("total_0").isNull() | (F.col("total_1") > F.col("total_0")), 1).otherwise(0)
