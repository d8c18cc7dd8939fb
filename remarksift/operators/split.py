"""Random train/held-out split that depends only on the row key and the seed.

A row goes to training when a hash of (seed, key) falls below the training
weight. Membership is repeatable, independent of partitioning and of the other
rows, and rows with equal values but different keys are placed independently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 30


def train_flag(keys: list[str], train_weight: float = 0.6, seed: int = 11) -> Column:
    """True for rows in the training part."""
    u = F.pmod(F.xxhash64(F.lit(seed), *[F.col(k) for k in keys]), F.lit(_BUCKETS)) / F.lit(float(_BUCKETS))
    return u < F.lit(float(train_weight))


def split_train_test(df: DataFrame, keys: list[str], weights=(0.6, 0.4), seed: int = 11) -> tuple[DataFrame, DataFrame]:
    """Disjoint, complete split of ``df`` into (training, held-out) by key hash."""
    share = weights[0] / (weights[0] + weights[1])
    flagged = df.withColumn("_is_train", train_flag(keys, share, seed))
    return (
        flagged.where(F.col("_is_train")).drop("_is_train"),
        flagged.where(~F.col("_is_train")).drop("_is_train"),
    )
