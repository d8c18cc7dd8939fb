"""Multinomial naive Bayes on 0/1 vectors given as their set slots.

With N rows, K present labels, n_c rows of label c, k_cj of them with slot j
set, W slots and smoothing s:

    log_prior(c)    = ln(n_c + s)  - ln(N + K s)
    log_theta(c, j) = ln(k_cj + s) - ln(sum_j k_cj + W s)

A vector x is given the label c with the largest log_prior(c) + sum_j x_j
log_theta(c, j), ties to the smaller label. Training is two group-bys whose
results are bounded by K x W rows; scoring is narrow.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from remarksift.functions.vectors import MAX_LITERAL_WEIGHTS, sparse_dot, weights_literal


def slot_counts(train: DataFrame) -> DataFrame:
    """``label, slot, n`` for every (label, slot) with at least one set slot."""
    return train.select("label", F.explode("slots").alias("slot")).groupBy("label", "slot").agg(F.count("*").alias("n"))


def naive_bayes_parameters(train: DataFrame, width: int, smoothing: float = 1.0) -> DataFrame:
    """``label, slot, log_prior, log_theta`` for each present label and every slot 0..W-1.

    train: ``label double, slots array<int>``; repeated rows count each time.
    """
    classes = train.groupBy("label").agg(F.count("*").alias("n_c"))
    everyone = Window.partitionBy()
    classes = classes.select(
        "label",
        "n_c",
        F.sum("n_c").over(everyone).alias("n_all"),
        F.count("*").over(everyone).alias("k"),
    )
    slots = F.sequence(F.lit(0), F.lit(width - 1)) if width > 0 else F.array().cast("array<int>")
    grid = classes.select("label", "n_c", "n_all", "k", F.explode(slots).alias("slot"))
    ones = slot_counts(train)
    full = grid.join(ones, ["label", "slot"], "left").fillna(0, subset=["n"])
    per_label = Window.partitionBy("label")
    s = F.lit(float(smoothing))
    return full.select(
        F.col("label").cast("double").alias("label"),
        F.col("slot").cast("int").alias("slot"),
        (F.log(F.col("n_c") + s) - F.log(F.col("n_all") + F.col("k") * s)).alias("log_prior"),
        (F.log(F.col("n") + s) - F.log(F.sum("n").over(per_label) + F.lit(width) * s)).alias("log_theta"),
    )


@dataclass(frozen=True)
class NaiveBayesModel:
    """Fitted parameters, held as small per-label arrays (K x W numbers)."""

    labels: tuple[float, ...]
    log_prior: tuple[float, ...]
    log_theta: tuple[tuple[float, ...], ...]

    @classmethod
    def from_parameters(cls, params: DataFrame) -> "NaiveBayesModel":
        rows = params.orderBy("label", "slot").collect()
        labels, priors, thetas = [], [], []
        for r in rows:
            if not labels or labels[-1] != r["label"]:
                labels.append(r["label"])
                priors.append(r["log_prior"])
                thetas.append([])
            thetas[-1].append(r["log_theta"])
        return cls(tuple(labels), tuple(priors), tuple(tuple(t) for t in thetas))

    @property
    def width(self) -> int:
        return len(self.log_theta[0]) if self.log_theta else 0

    def with_prediction(self, df: DataFrame, keys: list[str], slots: str = "slots", name: str = "prediction") -> DataFrame:
        """``df`` plus the predicted label of each row's vector.

        Within ``MAX_LITERAL_WEIGHTS`` slots the parameters ride in the plan as
        literals and scoring is narrow. Wider models join each row's set slots
        to a (slot, label, log_theta) table and pick the best label per row key.
        """
        if self.width <= MAX_LITERAL_WEIGHTS or not self.labels:
            return df.withColumn(name, self.predict(slots))
        spark = df.sparkSession
        theta = spark.createDataFrame(
            [(j, lab, float(t)) for lab, row in zip(self.labels, self.log_theta) for j, t in enumerate(row)],
            "_slot int, _label double, _v double",
        )
        classes = F.array(*[F.struct(F.lit(lab).alias("_label"), F.lit(p).alias("_v")) for lab, p in zip(self.labels, self.log_prior)])
        priors = df.select(*keys, F.explode(classes).alias("_c")).select(*keys, "_c._label", F.lit(-1).alias("_slot"), "_c._v")
        present = df.select(*keys, F.explode(slots).alias("_slot")).join(theta, "_slot").select(*keys, "_label", "_slot", "_v")
        # Added up in slot order, as the literals are, so that the result never depends on the shuffle.
        parts = priors.unionByName(present).groupBy(*keys, "_label").agg(F.array_sort(F.collect_list(F.struct("_slot", "_v"))).alias("_parts"))
        total = F.aggregate(F.slice("_parts", 2, F.size("_parts")), F.lit(0.0), lambda total, part: total + part["_v"])
        scores = parts.withColumn("_score", F.col("_parts")[0]["_v"] + total)
        best = scores.groupBy(*keys).agg(F.max(F.struct("_score", (-F.col("_label")).alias("_neg"))).alias("_best"))
        return df.join(best.select(*keys, (-F.col("_best._neg")).cast("double").alias(name)), keys, "left")

    def predict(self, slots: Column | str) -> Column:
        """The predicted label for a vector given by its set slots (null without labels)."""
        if not self.labels:
            return F.lit(None).cast("double")
        scored = [
            F.struct(
                (F.lit(prior) + sparse_dot(slots, weights_literal(theta))).alias("score"),
                F.lit(-label).alias("neg_label"),
            )
            for label, prior, theta in zip(self.labels, self.log_prior, self.log_theta)
        ]
        best = scored[0] if len(scored) == 1 else F.greatest(*scored)
        return (-best["neg_label"]).cast("double")


def fit_naive_bayes(train: DataFrame, width: int, smoothing: float = 1.0) -> NaiveBayesModel:
    """Train on ``label, slots`` rows with W = ``width`` slots."""
    return NaiveBayesModel.from_parameters(naive_bayes_parameters(train, width, smoothing))
